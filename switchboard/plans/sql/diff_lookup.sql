-- (key, start, service) triples only in a sheet ('new') or only in its published lookup ('vanished').
WITH s AS (
  SELECT DISTINCT 'phone' AS lookup, phone_number AS key, date_added AS start, service FROM phone_sheet
  UNION ALL
  SELECT DISTINCT 'queue', queue, date_added, service FROM queue_sheet
), p AS (
  SELECT DISTINCT 'phone' AS lookup, ref_phone AS key, CAST(ref_phone_start AS VARCHAR) AS start,
         ref_phone_service AS service FROM phone_lookup
  UNION ALL
  SELECT DISTINCT 'queue', ref_queue, CAST(ref_queue_start AS VARCHAR), ref_queue_service FROM queue_lookup
)
SELECT lookup, 'new' AS change, key, start, service FROM (SELECT * FROM s EXCEPT SELECT * FROM p)
UNION ALL
SELECT lookup, 'vanished', key, start, service FROM (SELECT * FROM p EXCEPT SELECT * FROM s)
