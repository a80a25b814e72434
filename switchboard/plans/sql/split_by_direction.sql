-- Legs of inbound and outbound sets with direction, leg number and position.
WITH legs AS (
  SELECT contactid, coalesce(initialcontactid, contactid) AS sid,
         first_value(initiationmethod) OVER w AS direction,
         row_number() OVER w AS legno,
         count(*) OVER (PARTITION BY coalesce(initialcontactid, contactid)) AS n
  FROM ctr_legs
  WINDOW w AS (PARTITION BY coalesce(initialcontactid, contactid) ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC)
)
SELECT contactid, sid AS pipe_ctr_setid, direction, legno AS pipe_ctr_legid,
       CASE WHEN n = 1 THEN 'only' WHEN legno = 1 THEN 'first' WHEN legno = n THEN 'final' ELSE 'middle' END AS pipe_ctr_type
FROM legs WHERE direction IN ('INBOUND', 'OUTBOUND')
