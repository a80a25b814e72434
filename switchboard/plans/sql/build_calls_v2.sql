-- The live rule set: one row per call.
-- Sets are typed by their first leg (INBOUND or OUTBOUND kept); a leg repeating
-- the previous leg's fingerprint is dropped; in inbound sets each TRANSFER leg
-- becomes a call of its own.  Per call: the exit label of its final leg before
-- DISCONNECT legs go, then (inbound) DISCONNECT and method-less legs removed,
-- or (outbound) leg 1 kept; queue path over the kept legs; the first 22 leg
-- columns from the first kept leg and the last 32 from the final kept leg.
WITH legs AS (
  SELECT *, coalesce(initialcontactid, contactid) AS sid,
         coalesce(initiationmethod, 'NA') || ':' || coalesce(initiationtimestamp, 'NA') || ':' ||
         coalesce(disconnectreason, 'NA') || ':' || coalesce(disconnecttimestamp, 'NA') AS fp,
         coalesce(initiationmethod, 'NA') || ' : ' || coalesce(disconnectreason, 'NA') AS label
  FROM ctr_legs
), typed AS (
  SELECT *,
         count(*) OVER (PARTITION BY sid) AS orig,
         first_value(initiationmethod) OVER (PARTITION BY sid ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC) AS set_type
  FROM legs
), kept_types AS (
  SELECT *,
         lag(fp) OVER (PARTITION BY sid ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC) AS prev_fp
  FROM typed WHERE set_type IN ('INBOUND', 'OUTBOUND')
), dedup AS (
  SELECT *, count(*) FILTER (WHERE fp = prev_fp) OVER (PARTITION BY sid) AS dropped
  FROM kept_types
), clean AS (
  SELECT *,
         set_type <> 'OUTBOUND' AND initiationmethod = 'TRANSFER' AS promoted
  FROM dedup WHERE prev_fp IS NULL OR fp <> prev_fp
), calls_legs AS (
  SELECT *,
         CASE WHEN promoted THEN contactid ELSE sid END AS call_id,
         CASE WHEN promoted THEN 'TRANSFER' ELSE set_type END AS call_type
  FROM clean
), numbered AS (
  SELECT *,
         row_number() OVER (PARTITION BY sid, call_id ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC) AS rn,
         count(*) OVER (PARTITION BY sid, call_id) AS n
  FROM calls_legs
), labelled AS (
  SELECT *, max(CASE WHEN rn = n AND n > 1 THEN label END) OVER (PARTITION BY sid, call_id) AS exit_label
  FROM numbered
), kept AS (
  SELECT *, row_number() OVER (PARTITION BY sid, call_id ORDER BY rn) AS k,
         count(*) OVER (PARTITION BY sid, call_id) AS kn
  FROM labelled
  WHERE CASE WHEN set_type = 'OUTBOUND' THEN rn = 1
             ELSE initiationmethod IS NOT NULL AND initiationmethod <> 'DISCONNECT' END
), paths AS (
  SELECT sid, call_id,
         string_agg(coalesce(queue_name, 'NA'), ', ' ORDER BY k) AS hops,
         string_agg(coalesce(queue_duration, 'NA'), ', ' ORDER BY k) AS durations,
         CASE WHEN count(*) = count(trunc(try_cast(queue_duration AS DOUBLE)))
              THEN CAST(sum(trunc(try_cast(queue_duration AS DOUBLE))) AS BIGINT) END AS total
  FROM kept GROUP BY sid, call_id
)
SELECT f.call_id AS pipe_ctr_setid, f.sid AS pipe_ctr_setid_orig, f.call_type AS pipe_call_type,
       f.orig AS pipe_ctr_orig, f.dropped AS pipe_ctr_junk,
       CASE WHEN f.kn = 1 THEN 'only' ELSE 'multiple' END AS pipe_ctr_type,
       f.label AS pipe_inout_first, f.exit_label AS pipe_inout_final, f.dropped > 0 AS dup_set,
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
       l.attributes_nationalreason,
       CASE WHEN f.set_type = 'OUTBOUND' THEN '' ELSE p.hops END AS pipe_queue_hops,
       CASE WHEN f.set_type = 'OUTBOUND' THEN '' ELSE p.durations END AS pipe_queue_duration,
       CASE WHEN f.set_type = 'OUTBOUND' THEN NULL ELSE p.total END AS pipe_queue_total
FROM kept f
JOIN kept l ON l.sid = f.sid AND l.call_id = f.call_id AND l.k = l.kn
JOIN paths p ON p.sid = f.sid AND p.call_id = f.call_id
WHERE f.k = 1
