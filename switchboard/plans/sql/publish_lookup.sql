-- Per lookup: sheet rows with an unpublished (key, start, service) triple, vanished published rows, and whether to publish.
WITH s AS (
  SELECT 'phone' AS lookup, phone_number AS key, date_added AS start, service FROM phone_sheet
  UNION ALL
  SELECT 'queue', queue, date_added, service FROM queue_sheet
), p AS (
  SELECT 'phone' AS lookup, ref_phone AS key, CAST(ref_phone_start AS VARCHAR) AS start,
         ref_phone_service AS service FROM phone_lookup
  UNION ALL
  SELECT 'queue', ref_queue, CAST(ref_queue_start AS VARCHAR), ref_queue_service FROM queue_lookup
), new_rows AS (
  SELECT lookup, count(*) AS n FROM s
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.lookup = s.lookup AND p.key IS NOT DISTINCT FROM s.key
                    AND p.start IS NOT DISTINCT FROM s.start AND p.service IS NOT DISTINCT FROM s.service)
  GROUP BY lookup
), gone AS (
  SELECT lookup, count(*) AS n FROM p
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE p.lookup = s.lookup AND p.key IS NOT DISTINCT FROM s.key
                    AND p.start IS NOT DISTINCT FROM s.start AND p.service IS NOT DISTINCT FROM s.service)
  GROUP BY lookup
)
SELECT l.lookup, coalesce(n.n, 0) AS new_rows, coalesce(g.n, 0) AS vanished_rows, coalesce(n.n, 0) > 0 AS published
FROM (VALUES ('phone'), ('queue')) l(lookup)
LEFT JOIN new_rows n ON n.lookup = l.lookup LEFT JOIN gone g ON g.lookup = l.lookup
