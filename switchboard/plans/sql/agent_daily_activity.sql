-- Per agent and day: distinct legs handled and whole seconds of talk, hold and wrap-up, and holds.
SELECT agent_username,
       try_cast(substr(coalesce(agent_connectedtoagenttimestamp, initiationtimestamp), 1, 10) AS DATE) AS day,
       count(*) AS legs,
       CAST(sum(coalesce(trunc(try_cast(agent_agentinteractionduration AS DOUBLE)), 0)) AS BIGINT) AS talk_seconds,
       CAST(sum(coalesce(trunc(try_cast(agent_customerholdduration AS DOUBLE)), 0)) AS BIGINT) AS hold_seconds,
       CAST(sum(coalesce(trunc(try_cast(agent_aftercontactworkduration AS DOUBLE)), 0)) AS BIGINT) AS wrap_seconds,
       CAST(sum(coalesce(trunc(try_cast(agent_numberofholds AS DOUBLE)), 0)) AS BIGINT) AS holds
FROM (SELECT DISTINCT * FROM ctr_legs)
WHERE agent_username IS NOT NULL
GROUP BY 1, 2
