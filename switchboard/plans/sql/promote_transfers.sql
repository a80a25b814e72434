-- Inbound sets with each TRANSFER leg promoted to a call keyed by its own contact id.
WITH legs AS (
  SELECT *, coalesce(initialcontactid, contactid) AS sid FROM ctr_legs
), typed AS (
  SELECT *,
         first_value(initiationmethod) OVER (PARTITION BY sid ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC) AS set_type,
         count(*) OVER (PARTITION BY sid) AS n
  FROM legs
)
SELECT contactid,
       sid AS pipe_ctr_setid_orig,
       CASE WHEN initiationmethod = 'TRANSFER' THEN contactid ELSE sid END AS pipe_ctr_setid,
       CASE WHEN initiationmethod = 'TRANSFER' THEN 'TRANSFER' ELSE 'INBOUND' END AS pipe_call_type,
       n AS pipe_ctr_orig
FROM typed
WHERE set_type = 'INBOUND'
