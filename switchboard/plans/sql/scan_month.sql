-- Legs of March 2026 (start text strictly inside the month) with their set id.
SELECT channel, contactid, initialcontactid, nextcontactid, previouscontactid, initiationmethod, disconnectreason, systemendpoint_address, customerendpoint_address, transferredtoendpoint_address, queue_name, agent_username, agent_routingprofile_name, agent_hierarchygroups_level1_groupname, agent_hierarchygroups_level2_groupname, agent_hierarchygroups_level3_groupname, agent_hierarchygroups_level4_groupname, agent_hierarchygroups_level5_groupname, initiationtimestamp, connectedtosystemtimestamp, agent_connectedtoagenttimestamp, queue_enqueuetimestamp, queue_dequeuetimestamp, transfercompletedtimestamp, agent_aftercontactworkstarttimestamp, agent_aftercontactworkendtimestamp, disconnecttimestamp, lastupdatetimestamp, queue_duration, agent_customerholdduration, agent_longestholdduration, agent_agentinteractionduration, agent_aftercontactworkduration, agent_numberofholds, agentconnectionattempts, attributes_servicename, attributes_finalservice, attributes_keypress, attributes_flowselection, attributes_outcome, attributes_formember, attributes_appname, attributes_numberofquestion, attributes_question1, attributes_question2, attributes_question3, attributes_question4, attributes_question5, attributes_question1response, attributes_question2response, attributes_question3response, attributes_question4response, attributes_question5response, attributes_nationalreason,
       coalesce(initialcontactid, contactid) AS pipe_ctr_setid
FROM ctr_legs
WHERE initiationtimestamp > '2026-03-01T00:00:00Z' AND initiationtimestamp < '2026-04-01T00:00:00Z'
