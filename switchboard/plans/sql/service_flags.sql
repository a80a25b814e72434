-- Per call row, each catalogue flag whose service is the phone's or the queue's service.
WITH c AS (
  SELECT row_number() OVER () AS rid, contactid, systemendpoint_address, queue_name,
         try_cast(substr(initiationtimestamp, 1, 10) AS DATE) AS d
  FROM ctr_legs
), ph AS (
  SELECT c.rid, p.ref_phone_service AS svc
  FROM c JOIN phone_lookup p
    ON c.systemendpoint_address = p.ref_phone
   AND c.d BETWEEN try_cast(p.ref_phone_start AS DATE)
               AND coalesce(try_cast(p.ref_phone_finish AS DATE), DATE '2026-06-30')
), qu AS (
  SELECT c.rid, q.ref_queue_service AS svc FROM c JOIN queue_lookup q ON c.queue_name = q.ref_queue
), svc AS (
  SELECT rid, svc FROM ph UNION SELECT rid, svc FROM qu
)
SELECT contactid, flag_name FROM (
  SELECT DISTINCT c.rid, c.contactid, s.flag_name
  FROM c JOIN svc ON c.rid = svc.rid
  JOIN service_catalog s ON s.valid_service = svc.svc AND s.flag_name IS NOT NULL
)
