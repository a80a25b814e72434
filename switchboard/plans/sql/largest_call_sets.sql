-- The 20 call sets with the most legs (ties by set id) and their share of all legs.
SELECT row_number() OVER (ORDER BY legs DESC, pipe_ctr_setid ASC) AS rank, pipe_ctr_setid, legs,
       legs / (SELECT count(*) FROM ctr_legs) AS share
FROM (SELECT coalesce(initialcontactid, contactid) AS pipe_ctr_setid, count(*) AS legs FROM ctr_legs GROUP BY 1)
ORDER BY legs DESC, pipe_ctr_setid ASC
LIMIT 20
