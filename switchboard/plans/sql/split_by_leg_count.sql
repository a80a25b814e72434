-- Every leg split into one-leg and multi-leg sets and typed under the first rule set.
WITH legs AS (
  SELECT contactid, initiationmethod, disconnectreason, coalesce(initialcontactid, contactid) AS sid,
         first_value(initiationmethod) OVER w AS first_method,
         row_number() OVER w AS legno,
         count(*) OVER (PARTITION BY coalesce(initialcontactid, contactid)) AS n
  FROM ctr_legs
  WINDOW w AS (PARTITION BY coalesce(initialcontactid, contactid) ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC)
)
SELECT contactid, sid AS pipe_ctr_setid,
       CASE WHEN n = 1 THEN 'single' ELSE 'multiple' END AS split,
       legno AS pipe_ctr_legid,
       CASE WHEN n = 1 THEN 'only' WHEN legno = 1 THEN 'first' WHEN legno = n THEN 'final' ELSE 'middle' END AS pipe_ctr_type,
       CASE WHEN n = 1 THEN initiationmethod
            WHEN first_method = 'INBOUND' THEN 'INBOUND'
            WHEN first_method = 'OUTBOUND' THEN 'OUTBOUND'
            ELSE 'OTHER' END AS pipe_call_type,
       coalesce(initiationmethod, 'NA') || ' : ' || coalesce(disconnectreason, 'NA') AS pipe_inout_first,
       CAST(0 AS BIGINT) AS pipe_ctr_junk
FROM legs
