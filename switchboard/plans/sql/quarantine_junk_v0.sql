-- Oldest rule set: the junk legs it quarantines and why.
WITH legs AS (
  SELECT *, coalesce(initialcontactid, contactid) AS sid,
         coalesce(initiationmethod, 'NA') || ':' || coalesce(initiationtimestamp, 'NA') || ':' ||
         coalesce(disconnectreason, 'NA') || ':' || coalesce(disconnecttimestamp, 'NA') AS fp
  FROM ctr_legs
), typed AS (
  SELECT *,
         CASE WHEN bool_or(initiationmethod = 'INBOUND') OVER (PARTITION BY sid) THEN 'INBOUND'
              WHEN bool_or(initiationmethod = 'OUTBOUND') OVER (PARTITION BY sid) THEN 'OUTBOUND'
              ELSE 'OTHER' END AS call_type
  FROM legs
), rest AS (
  SELECT *,
         row_number() OVER w AS pos,
         count(*) OVER (PARTITION BY sid) AS n,
         lag(fp) OVER w AS prev_fp
  FROM typed
  WHERE initiationmethod IS DISTINCT FROM 'DISCONNECT'
  WINDOW w AS (PARTITION BY sid ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC)
), judged AS (
  SELECT contactid, sid,
         CASE WHEN call_type = 'OUTBOUND' AND initiationmethod = 'TRANSFER'
                   AND disconnectreason IN ('CONTACT_FLOW_DISCONNECT', 'CUSTOMER_DISCONNECT')
                   THEN 'INBOUND TRANSFER TO CONTACT_FLOW_DISCONNECT'
              WHEN call_type = 'OUTBOUND' AND initiationmethod = 'TRANSFER' AND agent_username IS NULL
                   THEN 'OUTBOUND BLANK TRANSFERS'
              WHEN call_type = 'INBOUND' AND initiationmethod = 'TRANSFER' AND agent_username IS NULL
                   AND queue_name IS NULL THEN 'INBOUND BLANK TRANSFERS'
              WHEN pos > 1 AND initiationmethod = 'OUTBOUND' THEN 'OUTBOUND NOT POSITION 1 IN CTR SET'
              WHEN fp = prev_fp THEN 'DUPLICATE OF PREVIOUS CTR'
         END AS reason
  FROM rest WHERE n >= 2
)
SELECT contactid, sid AS pipe_ctr_setid, 'DISCONNECT CTR' AS reason
FROM ctr_legs l, LATERAL (SELECT coalesce(l.initialcontactid, l.contactid) AS sid)
WHERE initiationmethod = 'DISCONNECT'
UNION ALL
SELECT contactid, sid, reason FROM judged WHERE reason IS NOT NULL
