-- Raw legs of the three smallest set ids, with leg numbers and set sizes.
WITH legs AS (
  SELECT coalesce(initialcontactid, contactid) AS pipe_ctr_setid, contactid, initiationmethod, initiationtimestamp,
         row_number() OVER (PARTITION BY coalesce(initialcontactid, contactid)
                            ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC) AS pipe_ctr_legid,
         count(*) OVER (PARTITION BY coalesce(initialcontactid, contactid)) AS pipe_ctr_orig
  FROM ctr_legs
), ids AS (
  SELECT DISTINCT pipe_ctr_setid AS id FROM legs ORDER BY 1 LIMIT 3
), chosen AS (
  SELECT DISTINCT pipe_ctr_setid FROM legs WHERE pipe_ctr_setid IN (SELECT id FROM ids) OR contactid IN (SELECT id FROM ids)
)
SELECT * FROM legs WHERE pipe_ctr_setid IN (SELECT pipe_ctr_setid FROM chosen)
