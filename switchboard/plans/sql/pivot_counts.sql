-- Legs by method against their position in the set.
WITH legs AS (
  SELECT initiationmethod,
         row_number() OVER w AS legno,
         count(*) OVER (PARTITION BY coalesce(initialcontactid, contactid)) AS n
  FROM ctr_legs
  WINDOW w AS (PARTITION BY coalesce(initialcontactid, contactid) ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC)
)
SELECT initiationmethod,
       count(*) FILTER (WHERE n = 1) AS only,
       count(*) FILTER (WHERE n > 1 AND legno = 1) AS first,
       count(*) FILTER (WHERE n > 1 AND legno > 1 AND legno < n) AS middle,
       count(*) FILTER (WHERE n > 1 AND legno = n) AS final
FROM legs GROUP BY 1
