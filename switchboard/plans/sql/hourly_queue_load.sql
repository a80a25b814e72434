-- Per dialled number, enqueue date and hour: distinct legs queued, answered and abandoned.
SELECT systemendpoint_address,
       try_cast(substr(queue_enqueuetimestamp, 1, 10) AS DATE) AS date,
       CAST(substr(queue_enqueuetimestamp, 12, 2) AS INTEGER) AS hour,
       count(*) AS queued,
       count(agent_connectedtoagenttimestamp) AS answered,
       count(*) - count(agent_connectedtoagenttimestamp) AS abandoned
FROM (SELECT DISTINCT * FROM ctr_legs)
WHERE queue_enqueuetimestamp IS NOT NULL
GROUP BY 1, 2, 3
