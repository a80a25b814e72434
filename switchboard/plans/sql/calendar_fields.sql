-- Calendar fields of each call cut from its start text (no zone shift).
WITH c AS (
  SELECT contactid, replace(substr(initiationtimestamp, 1, 19), 'T', ' ') AS s FROM ctr_legs
), d AS (
  SELECT contactid, s, try_cast(substr(s, 1, 10) AS DATE) AS dt FROM c
)
SELECT contactid,
       dt AS pipe_when_date,
       CASE WHEN dt IS NOT NULL THEN strftime(dt, '%Y') || '-' || strftime(dt, '%W') END AS pipe_when_week,
       CASE WHEN dt IS NOT NULL THEN dayname(dt) END AS pipe_when_day,
       CASE WHEN dt IS NOT NULL THEN strftime(dt, '%Y-%m') END AS pipe_when_month,
       CASE WHEN dt IS NOT NULL THEN substr(s, 12, 8) END AS pipe_when_time,
       CASE WHEN dt IS NOT NULL THEN substr(s, 12, 2) END AS pipe_when_hour,
       CASE WHEN dt IS NOT NULL THEN substr(s, 15, 2) END AS pipe_when_minute,
       CASE WHEN dt IS NOT NULL THEN substr(s, 18, 2) END AS pipe_when_second
FROM d
