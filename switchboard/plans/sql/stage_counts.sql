-- Legs and sets kept at each cleaning stage of the second rule set.
WITH legs AS (
  SELECT *, coalesce(initialcontactid, contactid) AS sid,
         coalesce(initiationmethod, 'NA') || ':' || coalesce(initiationtimestamp, 'NA') || ':' ||
         coalesce(disconnectreason, 'NA') || ':' || coalesce(disconnecttimestamp, 'NA') AS fp
  FROM ctr_legs
), typed AS (
  SELECT * FROM (
    SELECT *, first_value(initiationmethod) OVER (PARTITION BY sid ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC) AS t
    FROM legs) WHERE t IN ('INBOUND', 'OUTBOUND')
), dedup AS (
  SELECT * FROM (
    SELECT *, lag(fp) OVER (PARTITION BY sid ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC) AS prev_fp
    FROM typed) WHERE prev_fp IS NULL OR fp <> prev_fp
), stages AS (
  SELECT 1 AS i, 'raw' AS stage, count(*) AS legs, count(DISTINCT sid) AS sets FROM legs
  UNION ALL SELECT 2, 'typed', count(*), count(DISTINCT sid) FROM typed
  UNION ALL SELECT 3, 'deduplicated', count(*), count(DISTINCT sid) FROM dedup
)
SELECT stage, legs, sets, coalesce(lag(legs) OVER (ORDER BY i) - legs, 0) AS dropped_legs FROM stages
