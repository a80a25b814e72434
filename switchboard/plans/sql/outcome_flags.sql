-- Weekday, queueing, answer, abandonment and direction flags per call.
SELECT contactid,
       CAST(coalesce(isodow(try_cast(substr(initiationtimestamp, 1, 10) AS DATE)) <= 5, false) AS INTEGER) AS pipe_flag_weekday,
       CAST(queue_enqueuetimestamp IS NOT NULL AS INTEGER) AS pipe_flag_queued,
       CAST(queue_enqueuetimestamp IS NULL AS INTEGER) AS pipe_flag_queuednot,
       CAST(agent_connectedtoagenttimestamp IS NOT NULL AS INTEGER) AS pipe_flag_answer,
       CAST(queue_enqueuetimestamp IS NOT NULL AND agent_connectedtoagenttimestamp IS NULL AS INTEGER)
         AS pipe_flag_queued_abandoned,
       CAST(coalesce(initiationmethod = 'INBOUND', false) AS INTEGER) AS pipe_flag_inbound,
       CAST(coalesce(initiationmethod = 'OUTBOUND', false) AS INTEGER) AS pipe_flag_outbound,
       CAST(initiationmethod IS NULL OR initiationmethod NOT IN ('INBOUND', 'OUTBOUND') AS INTEGER) AS pipe_flag_other
FROM ctr_legs
