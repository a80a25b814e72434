-- Seconds from start to disconnection by clock time only (a call across midnight is negative).
WITH t AS (
  SELECT contactid,
         try_cast(substr(initiationtimestamp, 12, 8) AS TIME) AS t0,
         try_cast(substr(disconnecttimestamp, 12, 8) AS TIME) AS t1
  FROM ctr_legs
)
SELECT contactid,
       CAST((hour(t1) * 3600 + minute(t1) * 60 + second(t1)) - (hour(t0) * 3600 + minute(t0) * 60 + second(t0)) AS BIGINT)
         AS pipe_time_total
FROM t
