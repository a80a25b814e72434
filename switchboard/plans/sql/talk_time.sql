-- Talk, wrap-up and hold as whole seconds (non-numbers and nulls as 0) and their sum.
WITH t AS (
  SELECT contactid,
         coalesce(CAST(trunc(try_cast(agent_agentinteractionduration AS DOUBLE)) AS BIGINT), 0) AS a,
         coalesce(CAST(trunc(try_cast(agent_aftercontactworkduration AS DOUBLE)) AS BIGINT), 0) AS w,
         coalesce(CAST(trunc(try_cast(agent_customerholdduration AS DOUBLE)) AS BIGINT), 0) AS h
  FROM ctr_legs
)
SELECT contactid, a AS agent_agentinteractionduration, w AS agent_aftercontactworkduration,
       h AS agent_customerholdduration, a + w + h AS pipe_talk_total
FROM t
