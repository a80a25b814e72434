-- Legs other than DISCONNECT with their original number and their position among the rest.
WITH legs AS (
  SELECT contactid, initiationmethod, coalesce(initialcontactid, contactid) AS sid,
         row_number() OVER (PARTITION BY coalesce(initialcontactid, contactid)
                            ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC) AS legno
  FROM ctr_legs
), rest AS (
  SELECT *, row_number() OVER (PARTITION BY sid ORDER BY legno) AS pos, count(*) OVER (PARTITION BY sid) AS n
  FROM legs WHERE initiationmethod IS NOT NULL AND initiationmethod <> 'DISCONNECT'
)
SELECT contactid, sid AS pipe_ctr_setid, legno AS pipe_ctr_legid,
       CASE WHEN n = 1 THEN 'only' WHEN pos = 1 THEN 'first' WHEN pos = n THEN 'final' ELSE 'middle' END AS pipe_ctr_type
FROM rest
