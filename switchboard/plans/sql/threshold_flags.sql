-- Speed-of-answer, quick-abandon and call-length flags; waits compared as text.
WITH t AS (
  SELECT contactid, queue_duration AS wait,
         agent_connectedtoagenttimestamp IS NOT NULL AS answered,
         queue_enqueuetimestamp IS NOT NULL AND agent_connectedtoagenttimestamp IS NULL AS abandoned,
         coalesce(trunc(try_cast(agent_agentinteractionduration AS DOUBLE)), 0) AS a,
         coalesce(trunc(try_cast(agent_aftercontactworkduration AS DOUBLE)), 0) AS w,
         coalesce(trunc(try_cast(agent_customerholdduration AS DOUBLE)), 0) AS h
  FROM ctr_legs
)
SELECT contactid,
       CAST(coalesce(answered AND wait < '21', false) AS INTEGER) AS pipe_flag_answerin20,
       CAST(coalesce(answered AND wait < '31', false) AS INTEGER) AS pipe_flag_answerin30,
       CAST(coalesce(answered AND wait < '61', false) AS INTEGER) AS pipe_flag_answerin60,
       CAST(coalesce(abandoned AND wait < '11', false) AS INTEGER) AS pipe_flag_queued_abandoned10,
       CAST(a > 30 AS INTEGER) AS pipe_flag_calllonger30,
       CAST(answered AND a + w + h < 6 AS INTEGER) AS pipe_flag_talk_abandoned5
FROM t
