-- Legs kept after dropping repeats of the leg just before, with their set's drop count.
WITH legs AS (
  SELECT contactid, coalesce(initialcontactid, contactid) AS sid,
         lag(fp) OVER (PARTITION BY coalesce(initialcontactid, contactid)
                       ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC) AS prev_fp, fp
  FROM (SELECT *, coalesce(initiationmethod, 'NA') || ':' || coalesce(initiationtimestamp, 'NA') || ':' ||
                  coalesce(disconnectreason, 'NA') || ':' || coalesce(disconnecttimestamp, 'NA') AS fp
        FROM ctr_legs)
), marked AS (
  SELECT *, coalesce(fp = prev_fp, false) AS dropped_leg,
         count(*) FILTER (WHERE fp = prev_fp) OVER (PARTITION BY sid) AS dropped
  FROM legs
)
SELECT contactid, sid AS pipe_ctr_setid, dropped > 0 AS dup_set, dropped
FROM marked WHERE NOT dropped_leg
