-- The clean all-text leg table: values trimmed, '' and NA as null, plus the month of the start.
WITH t AS (
  SELECT regexp_replace(CAST(channel AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_channel,
         regexp_replace(CAST(contactid AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_contactid,
         regexp_replace(CAST(initialcontactid AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_initialcontactid,
         regexp_replace(CAST(nextcontactid AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_nextcontactid,
         regexp_replace(CAST(previouscontactid AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_previouscontactid,
         regexp_replace(CAST(initiationmethod AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_initiationmethod,
         regexp_replace(CAST(disconnectreason AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_disconnectreason,
         regexp_replace(CAST(systemendpoint_address AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_systemendpoint_address,
         regexp_replace(CAST(customerendpoint_address AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_customerendpoint_address,
         regexp_replace(CAST(transferredtoendpoint_address AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_transferredtoendpoint_address,
         regexp_replace(CAST(queue_name AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_queue_name,
         regexp_replace(CAST(agent_username AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_agent_username,
         regexp_replace(CAST(agent_routingprofile_name AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_agent_routingprofile_name,
         regexp_replace(CAST(agent_hierarchygroups_level1_groupname AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_agent_hierarchygroups_level1_groupname,
         regexp_replace(CAST(agent_hierarchygroups_level2_groupname AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_agent_hierarchygroups_level2_groupname,
         regexp_replace(CAST(agent_hierarchygroups_level3_groupname AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_agent_hierarchygroups_level3_groupname,
         regexp_replace(CAST(agent_hierarchygroups_level4_groupname AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_agent_hierarchygroups_level4_groupname,
         regexp_replace(CAST(agent_hierarchygroups_level5_groupname AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_agent_hierarchygroups_level5_groupname,
         regexp_replace(CAST(initiationtimestamp AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_initiationtimestamp,
         regexp_replace(CAST(connectedtosystemtimestamp AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_connectedtosystemtimestamp,
         regexp_replace(CAST(agent_connectedtoagenttimestamp AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_agent_connectedtoagenttimestamp,
         regexp_replace(CAST(queue_enqueuetimestamp AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_queue_enqueuetimestamp,
         regexp_replace(CAST(queue_dequeuetimestamp AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_queue_dequeuetimestamp,
         regexp_replace(CAST(transfercompletedtimestamp AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_transfercompletedtimestamp,
         regexp_replace(CAST(agent_aftercontactworkstarttimestamp AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_agent_aftercontactworkstarttimestamp,
         regexp_replace(CAST(agent_aftercontactworkendtimestamp AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_agent_aftercontactworkendtimestamp,
         regexp_replace(CAST(disconnecttimestamp AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_disconnecttimestamp,
         regexp_replace(CAST(lastupdatetimestamp AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_lastupdatetimestamp,
         regexp_replace(CAST(queue_duration AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_queue_duration,
         regexp_replace(CAST(agent_customerholdduration AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_agent_customerholdduration,
         regexp_replace(CAST(agent_longestholdduration AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_agent_longestholdduration,
         regexp_replace(CAST(agent_agentinteractionduration AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_agent_agentinteractionduration,
         regexp_replace(CAST(agent_aftercontactworkduration AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_agent_aftercontactworkduration,
         regexp_replace(CAST(agent_numberofholds AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_agent_numberofholds,
         regexp_replace(CAST(agentconnectionattempts AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_agentconnectionattempts,
         regexp_replace(CAST(attributes_servicename AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_servicename,
         regexp_replace(CAST(attributes_finalservice AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_finalservice,
         regexp_replace(CAST(attributes_keypress AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_keypress,
         regexp_replace(CAST(attributes_flowselection AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_flowselection,
         regexp_replace(CAST(attributes_outcome AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_outcome,
         regexp_replace(CAST(attributes_formember AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_formember,
         regexp_replace(CAST(attributes_appname AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_appname,
         regexp_replace(CAST(attributes_numberofquestion AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_numberofquestion,
         regexp_replace(CAST(attributes_question1 AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_question1,
         regexp_replace(CAST(attributes_question2 AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_question2,
         regexp_replace(CAST(attributes_question3 AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_question3,
         regexp_replace(CAST(attributes_question4 AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_question4,
         regexp_replace(CAST(attributes_question5 AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_question5,
         regexp_replace(CAST(attributes_question1response AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_question1response,
         regexp_replace(CAST(attributes_question2response AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_question2response,
         regexp_replace(CAST(attributes_question3response AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_question3response,
         regexp_replace(CAST(attributes_question4response AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_question4response,
         regexp_replace(CAST(attributes_question5response AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_question5response,
         regexp_replace(CAST(attributes_nationalreason AS VARCHAR), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t_attributes_nationalreason
  FROM ctr_legs
)
SELECT CASE WHEN t_channel = '' OR t_channel = 'NA' THEN NULL ELSE t_channel END AS channel,
       CASE WHEN t_contactid = '' OR t_contactid = 'NA' THEN NULL ELSE t_contactid END AS contactid,
       CASE WHEN t_initialcontactid = '' OR t_initialcontactid = 'NA' THEN NULL ELSE t_initialcontactid END AS initialcontactid,
       CASE WHEN t_nextcontactid = '' OR t_nextcontactid = 'NA' THEN NULL ELSE t_nextcontactid END AS nextcontactid,
       CASE WHEN t_previouscontactid = '' OR t_previouscontactid = 'NA' THEN NULL ELSE t_previouscontactid END AS previouscontactid,
       CASE WHEN t_initiationmethod = '' OR t_initiationmethod = 'NA' THEN NULL ELSE t_initiationmethod END AS initiationmethod,
       CASE WHEN t_disconnectreason = '' OR t_disconnectreason = 'NA' THEN NULL ELSE t_disconnectreason END AS disconnectreason,
       CASE WHEN t_systemendpoint_address = '' OR t_systemendpoint_address = 'NA' THEN NULL ELSE t_systemendpoint_address END AS systemendpoint_address,
       CASE WHEN t_customerendpoint_address = '' OR t_customerendpoint_address = 'NA' THEN NULL ELSE t_customerendpoint_address END AS customerendpoint_address,
       CASE WHEN t_transferredtoendpoint_address = '' OR t_transferredtoendpoint_address = 'NA' THEN NULL ELSE t_transferredtoendpoint_address END AS transferredtoendpoint_address,
       CASE WHEN t_queue_name = '' OR t_queue_name = 'NA' THEN NULL ELSE t_queue_name END AS queue_name,
       CASE WHEN t_agent_username = '' OR t_agent_username = 'NA' THEN NULL ELSE t_agent_username END AS agent_username,
       CASE WHEN t_agent_routingprofile_name = '' OR t_agent_routingprofile_name = 'NA' THEN NULL ELSE t_agent_routingprofile_name END AS agent_routingprofile_name,
       CASE WHEN t_agent_hierarchygroups_level1_groupname = '' OR t_agent_hierarchygroups_level1_groupname = 'NA' THEN NULL ELSE t_agent_hierarchygroups_level1_groupname END AS agent_hierarchygroups_level1_groupname,
       CASE WHEN t_agent_hierarchygroups_level2_groupname = '' OR t_agent_hierarchygroups_level2_groupname = 'NA' THEN NULL ELSE t_agent_hierarchygroups_level2_groupname END AS agent_hierarchygroups_level2_groupname,
       CASE WHEN t_agent_hierarchygroups_level3_groupname = '' OR t_agent_hierarchygroups_level3_groupname = 'NA' THEN NULL ELSE t_agent_hierarchygroups_level3_groupname END AS agent_hierarchygroups_level3_groupname,
       CASE WHEN t_agent_hierarchygroups_level4_groupname = '' OR t_agent_hierarchygroups_level4_groupname = 'NA' THEN NULL ELSE t_agent_hierarchygroups_level4_groupname END AS agent_hierarchygroups_level4_groupname,
       CASE WHEN t_agent_hierarchygroups_level5_groupname = '' OR t_agent_hierarchygroups_level5_groupname = 'NA' THEN NULL ELSE t_agent_hierarchygroups_level5_groupname END AS agent_hierarchygroups_level5_groupname,
       CASE WHEN t_initiationtimestamp = '' OR t_initiationtimestamp = 'NA' THEN NULL ELSE t_initiationtimestamp END AS initiationtimestamp,
       CASE WHEN t_connectedtosystemtimestamp = '' OR t_connectedtosystemtimestamp = 'NA' THEN NULL ELSE t_connectedtosystemtimestamp END AS connectedtosystemtimestamp,
       CASE WHEN t_agent_connectedtoagenttimestamp = '' OR t_agent_connectedtoagenttimestamp = 'NA' THEN NULL ELSE t_agent_connectedtoagenttimestamp END AS agent_connectedtoagenttimestamp,
       CASE WHEN t_queue_enqueuetimestamp = '' OR t_queue_enqueuetimestamp = 'NA' THEN NULL ELSE t_queue_enqueuetimestamp END AS queue_enqueuetimestamp,
       CASE WHEN t_queue_dequeuetimestamp = '' OR t_queue_dequeuetimestamp = 'NA' THEN NULL ELSE t_queue_dequeuetimestamp END AS queue_dequeuetimestamp,
       CASE WHEN t_transfercompletedtimestamp = '' OR t_transfercompletedtimestamp = 'NA' THEN NULL ELSE t_transfercompletedtimestamp END AS transfercompletedtimestamp,
       CASE WHEN t_agent_aftercontactworkstarttimestamp = '' OR t_agent_aftercontactworkstarttimestamp = 'NA' THEN NULL ELSE t_agent_aftercontactworkstarttimestamp END AS agent_aftercontactworkstarttimestamp,
       CASE WHEN t_agent_aftercontactworkendtimestamp = '' OR t_agent_aftercontactworkendtimestamp = 'NA' THEN NULL ELSE t_agent_aftercontactworkendtimestamp END AS agent_aftercontactworkendtimestamp,
       CASE WHEN t_disconnecttimestamp = '' OR t_disconnecttimestamp = 'NA' THEN NULL ELSE t_disconnecttimestamp END AS disconnecttimestamp,
       CASE WHEN t_lastupdatetimestamp = '' OR t_lastupdatetimestamp = 'NA' THEN NULL ELSE t_lastupdatetimestamp END AS lastupdatetimestamp,
       CASE WHEN t_queue_duration = '' OR t_queue_duration = 'NA' THEN NULL ELSE t_queue_duration END AS queue_duration,
       CASE WHEN t_agent_customerholdduration = '' OR t_agent_customerholdduration = 'NA' THEN NULL ELSE t_agent_customerholdduration END AS agent_customerholdduration,
       CASE WHEN t_agent_longestholdduration = '' OR t_agent_longestholdduration = 'NA' THEN NULL ELSE t_agent_longestholdduration END AS agent_longestholdduration,
       CASE WHEN t_agent_agentinteractionduration = '' OR t_agent_agentinteractionduration = 'NA' THEN NULL ELSE t_agent_agentinteractionduration END AS agent_agentinteractionduration,
       CASE WHEN t_agent_aftercontactworkduration = '' OR t_agent_aftercontactworkduration = 'NA' THEN NULL ELSE t_agent_aftercontactworkduration END AS agent_aftercontactworkduration,
       CASE WHEN t_agent_numberofholds = '' OR t_agent_numberofholds = 'NA' THEN NULL ELSE t_agent_numberofholds END AS agent_numberofholds,
       CASE WHEN t_agentconnectionattempts = '' OR t_agentconnectionattempts = 'NA' THEN NULL ELSE t_agentconnectionattempts END AS agentconnectionattempts,
       CASE WHEN t_attributes_servicename = '' OR t_attributes_servicename = 'NA' THEN NULL ELSE t_attributes_servicename END AS attributes_servicename,
       CASE WHEN t_attributes_finalservice = '' OR t_attributes_finalservice = 'NA' THEN NULL ELSE t_attributes_finalservice END AS attributes_finalservice,
       CASE WHEN t_attributes_keypress = '' OR t_attributes_keypress = 'NA' THEN NULL ELSE t_attributes_keypress END AS attributes_keypress,
       CASE WHEN t_attributes_flowselection = '' OR t_attributes_flowselection = 'NA' THEN NULL ELSE t_attributes_flowselection END AS attributes_flowselection,
       CASE WHEN t_attributes_outcome = '' OR t_attributes_outcome = 'NA' THEN NULL ELSE t_attributes_outcome END AS attributes_outcome,
       CASE WHEN t_attributes_formember = '' OR t_attributes_formember = 'NA' THEN NULL ELSE t_attributes_formember END AS attributes_formember,
       CASE WHEN t_attributes_appname = '' OR t_attributes_appname = 'NA' THEN NULL ELSE t_attributes_appname END AS attributes_appname,
       CASE WHEN t_attributes_numberofquestion = '' OR t_attributes_numberofquestion = 'NA' THEN NULL ELSE t_attributes_numberofquestion END AS attributes_numberofquestion,
       CASE WHEN t_attributes_question1 = '' OR t_attributes_question1 = 'NA' THEN NULL ELSE t_attributes_question1 END AS attributes_question1,
       CASE WHEN t_attributes_question2 = '' OR t_attributes_question2 = 'NA' THEN NULL ELSE t_attributes_question2 END AS attributes_question2,
       CASE WHEN t_attributes_question3 = '' OR t_attributes_question3 = 'NA' THEN NULL ELSE t_attributes_question3 END AS attributes_question3,
       CASE WHEN t_attributes_question4 = '' OR t_attributes_question4 = 'NA' THEN NULL ELSE t_attributes_question4 END AS attributes_question4,
       CASE WHEN t_attributes_question5 = '' OR t_attributes_question5 = 'NA' THEN NULL ELSE t_attributes_question5 END AS attributes_question5,
       CASE WHEN t_attributes_question1response = '' OR t_attributes_question1response = 'NA' THEN NULL ELSE t_attributes_question1response END AS attributes_question1response,
       CASE WHEN t_attributes_question2response = '' OR t_attributes_question2response = 'NA' THEN NULL ELSE t_attributes_question2response END AS attributes_question2response,
       CASE WHEN t_attributes_question3response = '' OR t_attributes_question3response = 'NA' THEN NULL ELSE t_attributes_question3response END AS attributes_question3response,
       CASE WHEN t_attributes_question4response = '' OR t_attributes_question4response = 'NA' THEN NULL ELSE t_attributes_question4response END AS attributes_question4response,
       CASE WHEN t_attributes_question5response = '' OR t_attributes_question5response = 'NA' THEN NULL ELSE t_attributes_question5response END AS attributes_question5response,
       CASE WHEN t_attributes_nationalreason = '' OR t_attributes_nationalreason = 'NA' THEN NULL ELSE t_attributes_nationalreason END AS attributes_nationalreason,
       substr(CASE WHEN t_initiationtimestamp = '' OR t_initiationtimestamp = 'NA' THEN NULL
                   ELSE t_initiationtimestamp END, 1, 7) AS month
FROM t
