-- The five smallest set ids with their leg counts.
SELECT coalesce(initialcontactid, contactid) AS pipe_ctr_setid, count(*) AS legs
FROM ctr_legs GROUP BY 1 ORDER BY 1 LIMIT 5
