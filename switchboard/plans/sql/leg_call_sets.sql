-- Each leg with its set id, set size, leg number and position in the set.
SELECT contactid,
       pipe_ctr_setid,
       count(*) OVER (PARTITION BY pipe_ctr_setid) AS pipe_ctr_orig,
       row_number() OVER w AS pipe_ctr_legid,
       CASE WHEN count(*) OVER (PARTITION BY pipe_ctr_setid) = 1 THEN 'only'
            WHEN row_number() OVER w = 1 THEN 'first'
            WHEN row_number() OVER w = count(*) OVER (PARTITION BY pipe_ctr_setid) THEN 'final'
            ELSE 'middle' END AS pipe_ctr_type
FROM (SELECT *, coalesce(initialcontactid, contactid) AS pipe_ctr_setid FROM ctr_legs)
WINDOW w AS (PARTITION BY pipe_ctr_setid ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC)
