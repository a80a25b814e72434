-- Outbound sets reduced to their first leg with entry and exit labels.
WITH legs AS (
  SELECT *, coalesce(initialcontactid, contactid) AS sid,
         row_number() OVER (PARTITION BY coalesce(initialcontactid, contactid)
                            ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC) AS legno,
         count(*) OVER (PARTITION BY coalesce(initialcontactid, contactid)) AS n,
         coalesce(initiationmethod, 'NA') || ' : ' || coalesce(disconnectreason, 'NA') AS label
  FROM ctr_legs
)
SELECT f.sid AS pipe_ctr_setid, f.contactid, f.n AS pipe_ctr_orig, 'only' AS pipe_ctr_type,
       f.label AS pipe_inout_first,
       CASE WHEN f.n > 1 THEN l.label END AS pipe_inout_final,
       '' AS pipe_queue_hops, CAST(NULL AS BIGINT) AS pipe_queue_total
FROM legs f JOIN legs l ON f.sid = l.sid AND l.legno = l.n
WHERE f.legno = 1 AND f.initiationmethod = 'OUTBOUND'
