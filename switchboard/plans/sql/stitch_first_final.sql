-- Multi-leg sets as one row: the first 22 leg columns from leg 1, the last 32 from the final leg.
WITH legs AS (
  SELECT *, coalesce(initialcontactid, contactid) AS sid,
         row_number() OVER (PARTITION BY coalesce(initialcontactid, contactid)
                            ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC) AS legno,
         count(*) OVER (PARTITION BY coalesce(initialcontactid, contactid)) AS n
  FROM ctr_legs
)
SELECT f.sid AS pipe_ctr_setid, f.n AS legs,
       f.channel,
       f.contactid,
       f.initialcontactid,
       f.nextcontactid,
       f.previouscontactid,
       f.initiationmethod,
       f.disconnectreason,
       f.systemendpoint_address,
       f.customerendpoint_address,
       f.transferredtoendpoint_address,
       f.queue_name,
       f.agent_username,
       f.agent_routingprofile_name,
       f.agent_hierarchygroups_level1_groupname,
       f.agent_hierarchygroups_level2_groupname,
       f.agent_hierarchygroups_level3_groupname,
       f.agent_hierarchygroups_level4_groupname,
       f.agent_hierarchygroups_level5_groupname,
       f.initiationtimestamp,
       f.connectedtosystemtimestamp,
       f.agent_connectedtoagenttimestamp,
       f.queue_enqueuetimestamp,
       l.queue_dequeuetimestamp,
       l.transfercompletedtimestamp,
       l.agent_aftercontactworkstarttimestamp,
       l.agent_aftercontactworkendtimestamp,
       l.disconnecttimestamp,
       l.lastupdatetimestamp,
       l.queue_duration,
       l.agent_customerholdduration,
       l.agent_longestholdduration,
       l.agent_agentinteractionduration,
       l.agent_aftercontactworkduration,
       l.agent_numberofholds,
       l.agentconnectionattempts,
       l.attributes_servicename,
       l.attributes_finalservice,
       l.attributes_keypress,
       l.attributes_flowselection,
       l.attributes_outcome,
       l.attributes_formember,
       l.attributes_appname,
       l.attributes_numberofquestion,
       l.attributes_question1,
       l.attributes_question2,
       l.attributes_question3,
       l.attributes_question4,
       l.attributes_question5,
       l.attributes_question1response,
       l.attributes_question2response,
       l.attributes_question3response,
       l.attributes_question4response,
       l.attributes_question5response,
       l.attributes_nationalreason
FROM legs f JOIN legs l ON f.sid = l.sid AND l.legno = l.n
WHERE f.legno = 1 AND f.n > 1
