-- Per set: its size and the label of its final leg (null for one-leg sets).
WITH legs AS (
  SELECT coalesce(initialcontactid, contactid) AS sid,
         coalesce(initiationmethod, 'NA') || ' : ' || coalesce(disconnectreason, 'NA') AS label,
         row_number() OVER (PARTITION BY coalesce(initialcontactid, contactid)
                            ORDER BY initiationtimestamp DESC NULLS FIRST, contactid DESC) AS back,
         count(*) OVER (PARTITION BY coalesce(initialcontactid, contactid)) AS n
  FROM ctr_legs
)
SELECT sid AS pipe_ctr_setid, n AS legs, CASE WHEN n > 1 THEN label END AS pipe_inout_final
FROM legs WHERE back = 1
