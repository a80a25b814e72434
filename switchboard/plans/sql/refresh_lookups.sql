-- Lookup refresh outcome: agents and members copied; phone and queue sheets invalid, published or unchanged.
WITH sheets AS (
  SELECT 'phones' AS lookup, count(*) AS rows,
         count(*) FILTER (WHERE date_added IS NULL
           OR NOT (regexp_full_match(substr(date_added, 1, 4) || substr(date_added, 6, 2) || substr(date_added, 9, 2), '[0-9]{8}')
                   AND try_cast(substr(date_added, 1, 4) || '-' || substr(date_added, 6, 2) || '-' || substr(date_added, 9, 2) AS DATE) IS NOT NULL)
           OR (date_removed IS NOT NULL
               AND NOT (regexp_full_match(substr(date_removed, 1, 4) || substr(date_removed, 6, 2) || substr(date_removed, 9, 2), '[0-9]{8}')
                        AND try_cast(substr(date_removed, 1, 4) || '-' || substr(date_removed, 6, 2) || '-' || substr(date_removed, 9, 2) AS DATE) IS NOT NULL))) AS bad_dates,
         (SELECT count(*) FROM (SELECT date_added AS s, lag(date_removed) OVER (PARTITION BY phone_number ORDER BY date_added ASC NULLS LAST, date_removed ASC NULLS LAST) AS p FROM phone_sheet) WHERE s <= p) AS overlap_rows,
         count(*) FILTER (WHERE service IS NULL OR service NOT IN (SELECT valid_service FROM service_catalog)) AS bad_services,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM phone_lookup p WHERE p.ref_phone IS NOT DISTINCT FROM s.phone_number
                 AND CAST(p.ref_phone_start AS VARCHAR) IS NOT DISTINCT FROM s.date_added
                 AND p.ref_phone_service IS NOT DISTINCT FROM s.service)) AS new_rows
  FROM phone_sheet s
  UNION ALL
  SELECT 'queues' AS lookup, count(*) AS rows,
         count(*) FILTER (WHERE date_added IS NULL
           OR NOT (regexp_full_match(substr(date_added, 1, 4) || substr(date_added, 6, 2) || substr(date_added, 9, 2), '[0-9]{8}')
                   AND try_cast(substr(date_added, 1, 4) || '-' || substr(date_added, 6, 2) || '-' || substr(date_added, 9, 2) AS DATE) IS NOT NULL)
           OR (date_removed IS NOT NULL
               AND NOT (regexp_full_match(substr(date_removed, 1, 4) || substr(date_removed, 6, 2) || substr(date_removed, 9, 2), '[0-9]{8}')
                        AND try_cast(substr(date_removed, 1, 4) || '-' || substr(date_removed, 6, 2) || '-' || substr(date_removed, 9, 2) AS DATE) IS NOT NULL))) AS bad_dates,
         (SELECT count(*) FROM (SELECT date_added AS s, lag(date_removed) OVER (PARTITION BY queue ORDER BY date_added ASC NULLS LAST, date_removed ASC NULLS LAST) AS p FROM queue_sheet) WHERE s <= p) AS overlap_rows,
         count(*) FILTER (WHERE service IS NULL OR service NOT IN (SELECT valid_service FROM service_catalog)) AS bad_services,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM queue_lookup p WHERE p.ref_queue IS NOT DISTINCT FROM s.queue
                 AND CAST(p.ref_queue_start AS VARCHAR) IS NOT DISTINCT FROM s.date_added
                 AND p.ref_queue_service IS NOT DISTINCT FROM s.service)) AS new_rows
  FROM queue_sheet s
)
SELECT 'agents' AS lookup, 'copied' AS status, (SELECT count(*) FROM agents) AS rows, CAST(0 AS BIGINT) AS new_rows
UNION ALL
SELECT 'members', 'copied', (SELECT count(*) FROM members), 0
UNION ALL
SELECT lookup,
       CASE WHEN bad_dates + overlap_rows + bad_services > 0 THEN 'invalid'
            WHEN new_rows > 0 THEN 'published' ELSE 'unchanged' END,
       rows,
       CASE WHEN bad_dates + overlap_rows + bad_services = 0 THEN new_rows ELSE 0 END
FROM sheets
