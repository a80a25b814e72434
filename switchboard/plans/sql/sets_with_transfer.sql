-- Per set: legs, TRANSFER legs and whether it has any.
SELECT coalesce(initialcontactid, contactid) AS pipe_ctr_setid, count(*) AS legs,
       count(*) FILTER (WHERE initiationmethod = 'TRANSFER') AS transfers,
       count(*) FILTER (WHERE initiationmethod = 'TRANSFER') > 0 AS has_transfer
FROM ctr_legs GROUP BY 1
