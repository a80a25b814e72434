-- Per leg column in table order: a summary row, then its 20 most frequent values with their share of rows.
WITH counts AS (
  SELECT 1 AS ord, 'channel' AS source, channel AS value, count(*) AS cnt FROM ctr_legs GROUP BY channel
  UNION ALL
  SELECT 2 AS ord, 'contactid' AS source, contactid AS value, count(*) AS cnt FROM ctr_legs GROUP BY contactid
  UNION ALL
  SELECT 3 AS ord, 'initialcontactid' AS source, initialcontactid AS value, count(*) AS cnt FROM ctr_legs GROUP BY initialcontactid
  UNION ALL
  SELECT 4 AS ord, 'nextcontactid' AS source, nextcontactid AS value, count(*) AS cnt FROM ctr_legs GROUP BY nextcontactid
  UNION ALL
  SELECT 5 AS ord, 'previouscontactid' AS source, previouscontactid AS value, count(*) AS cnt FROM ctr_legs GROUP BY previouscontactid
  UNION ALL
  SELECT 6 AS ord, 'initiationmethod' AS source, initiationmethod AS value, count(*) AS cnt FROM ctr_legs GROUP BY initiationmethod
  UNION ALL
  SELECT 7 AS ord, 'disconnectreason' AS source, disconnectreason AS value, count(*) AS cnt FROM ctr_legs GROUP BY disconnectreason
  UNION ALL
  SELECT 8 AS ord, 'systemendpoint_address' AS source, systemendpoint_address AS value, count(*) AS cnt FROM ctr_legs GROUP BY systemendpoint_address
  UNION ALL
  SELECT 9 AS ord, 'customerendpoint_address' AS source, customerendpoint_address AS value, count(*) AS cnt FROM ctr_legs GROUP BY customerendpoint_address
  UNION ALL
  SELECT 10 AS ord, 'transferredtoendpoint_address' AS source, transferredtoendpoint_address AS value, count(*) AS cnt FROM ctr_legs GROUP BY transferredtoendpoint_address
  UNION ALL
  SELECT 11 AS ord, 'queue_name' AS source, queue_name AS value, count(*) AS cnt FROM ctr_legs GROUP BY queue_name
  UNION ALL
  SELECT 12 AS ord, 'agent_username' AS source, agent_username AS value, count(*) AS cnt FROM ctr_legs GROUP BY agent_username
  UNION ALL
  SELECT 13 AS ord, 'agent_routingprofile_name' AS source, agent_routingprofile_name AS value, count(*) AS cnt FROM ctr_legs GROUP BY agent_routingprofile_name
  UNION ALL
  SELECT 14 AS ord, 'agent_hierarchygroups_level1_groupname' AS source, agent_hierarchygroups_level1_groupname AS value, count(*) AS cnt FROM ctr_legs GROUP BY agent_hierarchygroups_level1_groupname
  UNION ALL
  SELECT 15 AS ord, 'agent_hierarchygroups_level2_groupname' AS source, agent_hierarchygroups_level2_groupname AS value, count(*) AS cnt FROM ctr_legs GROUP BY agent_hierarchygroups_level2_groupname
  UNION ALL
  SELECT 16 AS ord, 'agent_hierarchygroups_level3_groupname' AS source, agent_hierarchygroups_level3_groupname AS value, count(*) AS cnt FROM ctr_legs GROUP BY agent_hierarchygroups_level3_groupname
  UNION ALL
  SELECT 17 AS ord, 'agent_hierarchygroups_level4_groupname' AS source, agent_hierarchygroups_level4_groupname AS value, count(*) AS cnt FROM ctr_legs GROUP BY agent_hierarchygroups_level4_groupname
  UNION ALL
  SELECT 18 AS ord, 'agent_hierarchygroups_level5_groupname' AS source, agent_hierarchygroups_level5_groupname AS value, count(*) AS cnt FROM ctr_legs GROUP BY agent_hierarchygroups_level5_groupname
  UNION ALL
  SELECT 19 AS ord, 'initiationtimestamp' AS source, initiationtimestamp AS value, count(*) AS cnt FROM ctr_legs GROUP BY initiationtimestamp
  UNION ALL
  SELECT 20 AS ord, 'connectedtosystemtimestamp' AS source, connectedtosystemtimestamp AS value, count(*) AS cnt FROM ctr_legs GROUP BY connectedtosystemtimestamp
  UNION ALL
  SELECT 21 AS ord, 'agent_connectedtoagenttimestamp' AS source, agent_connectedtoagenttimestamp AS value, count(*) AS cnt FROM ctr_legs GROUP BY agent_connectedtoagenttimestamp
  UNION ALL
  SELECT 22 AS ord, 'queue_enqueuetimestamp' AS source, queue_enqueuetimestamp AS value, count(*) AS cnt FROM ctr_legs GROUP BY queue_enqueuetimestamp
  UNION ALL
  SELECT 23 AS ord, 'queue_dequeuetimestamp' AS source, queue_dequeuetimestamp AS value, count(*) AS cnt FROM ctr_legs GROUP BY queue_dequeuetimestamp
  UNION ALL
  SELECT 24 AS ord, 'transfercompletedtimestamp' AS source, transfercompletedtimestamp AS value, count(*) AS cnt FROM ctr_legs GROUP BY transfercompletedtimestamp
  UNION ALL
  SELECT 25 AS ord, 'agent_aftercontactworkstarttimestamp' AS source, agent_aftercontactworkstarttimestamp AS value, count(*) AS cnt FROM ctr_legs GROUP BY agent_aftercontactworkstarttimestamp
  UNION ALL
  SELECT 26 AS ord, 'agent_aftercontactworkendtimestamp' AS source, agent_aftercontactworkendtimestamp AS value, count(*) AS cnt FROM ctr_legs GROUP BY agent_aftercontactworkendtimestamp
  UNION ALL
  SELECT 27 AS ord, 'disconnecttimestamp' AS source, disconnecttimestamp AS value, count(*) AS cnt FROM ctr_legs GROUP BY disconnecttimestamp
  UNION ALL
  SELECT 28 AS ord, 'lastupdatetimestamp' AS source, lastupdatetimestamp AS value, count(*) AS cnt FROM ctr_legs GROUP BY lastupdatetimestamp
  UNION ALL
  SELECT 29 AS ord, 'queue_duration' AS source, queue_duration AS value, count(*) AS cnt FROM ctr_legs GROUP BY queue_duration
  UNION ALL
  SELECT 30 AS ord, 'agent_customerholdduration' AS source, agent_customerholdduration AS value, count(*) AS cnt FROM ctr_legs GROUP BY agent_customerholdduration
  UNION ALL
  SELECT 31 AS ord, 'agent_longestholdduration' AS source, agent_longestholdduration AS value, count(*) AS cnt FROM ctr_legs GROUP BY agent_longestholdduration
  UNION ALL
  SELECT 32 AS ord, 'agent_agentinteractionduration' AS source, agent_agentinteractionduration AS value, count(*) AS cnt FROM ctr_legs GROUP BY agent_agentinteractionduration
  UNION ALL
  SELECT 33 AS ord, 'agent_aftercontactworkduration' AS source, agent_aftercontactworkduration AS value, count(*) AS cnt FROM ctr_legs GROUP BY agent_aftercontactworkduration
  UNION ALL
  SELECT 34 AS ord, 'agent_numberofholds' AS source, agent_numberofholds AS value, count(*) AS cnt FROM ctr_legs GROUP BY agent_numberofholds
  UNION ALL
  SELECT 35 AS ord, 'agentconnectionattempts' AS source, agentconnectionattempts AS value, count(*) AS cnt FROM ctr_legs GROUP BY agentconnectionattempts
  UNION ALL
  SELECT 36 AS ord, 'attributes_servicename' AS source, attributes_servicename AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_servicename
  UNION ALL
  SELECT 37 AS ord, 'attributes_finalservice' AS source, attributes_finalservice AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_finalservice
  UNION ALL
  SELECT 38 AS ord, 'attributes_keypress' AS source, attributes_keypress AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_keypress
  UNION ALL
  SELECT 39 AS ord, 'attributes_flowselection' AS source, attributes_flowselection AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_flowselection
  UNION ALL
  SELECT 40 AS ord, 'attributes_outcome' AS source, attributes_outcome AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_outcome
  UNION ALL
  SELECT 41 AS ord, 'attributes_formember' AS source, attributes_formember AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_formember
  UNION ALL
  SELECT 42 AS ord, 'attributes_appname' AS source, attributes_appname AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_appname
  UNION ALL
  SELECT 43 AS ord, 'attributes_numberofquestion' AS source, attributes_numberofquestion AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_numberofquestion
  UNION ALL
  SELECT 44 AS ord, 'attributes_question1' AS source, attributes_question1 AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_question1
  UNION ALL
  SELECT 45 AS ord, 'attributes_question2' AS source, attributes_question2 AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_question2
  UNION ALL
  SELECT 46 AS ord, 'attributes_question3' AS source, attributes_question3 AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_question3
  UNION ALL
  SELECT 47 AS ord, 'attributes_question4' AS source, attributes_question4 AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_question4
  UNION ALL
  SELECT 48 AS ord, 'attributes_question5' AS source, attributes_question5 AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_question5
  UNION ALL
  SELECT 49 AS ord, 'attributes_question1response' AS source, attributes_question1response AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_question1response
  UNION ALL
  SELECT 50 AS ord, 'attributes_question2response' AS source, attributes_question2response AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_question2response
  UNION ALL
  SELECT 51 AS ord, 'attributes_question3response' AS source, attributes_question3response AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_question3response
  UNION ALL
  SELECT 52 AS ord, 'attributes_question4response' AS source, attributes_question4response AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_question4response
  UNION ALL
  SELECT 53 AS ord, 'attributes_question5response' AS source, attributes_question5response AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_question5response
  UNION ALL
  SELECT 54 AS ord, 'attributes_nationalreason' AS source, attributes_nationalreason AS value, count(*) AS cnt FROM ctr_legs GROUP BY attributes_nationalreason
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ord ORDER BY cnt DESC, value ASC NULLS LAST) AS r,
         count(*) OVER (PARTITION BY ord) AS uniques
  FROM counts
), total AS (
  SELECT count(*) AS rows FROM ctr_legs
), lines AS (
  SELECT ord, 0 AS r, source,
         'summary - datatype :character, uniques : ' || uniques ||
           CASE WHEN uniques > 20 THEN ', max printed : 20' ELSE '' END AS info,
         '' AS dataset, uniques AS total, '' AS pcent
  FROM ranked WHERE r = 1
  UNION ALL
  SELECT ord, r, source, 'element', value, cnt,
         CAST(CAST(round_even(100.0 * cnt / (SELECT rows FROM total), 0) AS BIGINT) AS VARCHAR) || ' %'
  FROM ranked WHERE r <= 20
)
SELECT row_number() OVER (ORDER BY ord, r) AS seq, source, info, dataset, total, pcent FROM lines
