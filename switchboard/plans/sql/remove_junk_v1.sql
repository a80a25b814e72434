-- First rule set: kept legs with their set's junk count, the last leg's reason and the split.
WITH legs AS (
  SELECT *, coalesce(initialcontactid, contactid) AS sid,
         coalesce(initiationmethod, 'NA') || ':' || coalesce(initiationtimestamp, 'NA') || ':' ||
         coalesce(disconnectreason, 'NA') || ':' || coalesce(disconnecttimestamp, 'NA') AS fp
  FROM ctr_legs
), ordered AS (
  SELECT *,
         row_number() OVER w AS legno,
         count(*) OVER (PARTITION BY sid) AS n,
         lag(fp) OVER w AS prev_fp
  FROM legs
  WINDOW w AS (PARTITION BY sid ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC)
), marked AS (
  SELECT *,
         CASE WHEN n = 1 AND initiationmethod = 'DISCONNECT' THEN 'SINGLE CTR DISCONNECT'
              WHEN n > 1 AND fp = prev_fp THEN 'DUPLICATE OF PREVIOUS CTR'
              WHEN n > 1 AND initiationmethod = 'OUTBOUND' AND legno > 1 THEN 'OUTBOUND NOT CTR 1'
         END AS reason
  FROM ordered
), per_set AS (
  SELECT sid, count(reason) AS junk, count(*) - count(reason) AS kept,
         coalesce(max(CASE WHEN legno = n THEN reason END), '') AS last_reason
  FROM marked GROUP BY sid
)
SELECT m.contactid, m.sid AS pipe_ctr_setid, s.junk AS pipe_ctr_junk, s.last_reason AS pipe_ctr_junk_reason,
       CASE WHEN s.kept = 1 THEN 'single' ELSE 'multiple' END AS split
FROM marked m JOIN per_set s ON m.sid = s.sid
WHERE m.reason IS NULL
