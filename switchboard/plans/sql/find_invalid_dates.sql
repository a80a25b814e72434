-- Sheet starts that are null or not real dates, and finishes present but not real dates.
WITH periods AS (
  SELECT 'phone' AS lookup, phone_number AS key, date_added AS start, date_removed AS finish FROM phone_sheet
  UNION ALL
  SELECT 'queue', queue, date_added, date_removed FROM queue_sheet
), checked AS (
  SELECT *,
         regexp_full_match(substr(start, 1, 4) || substr(start, 6, 2) || substr(start, 9, 2), '[0-9]{8}')
           AND try_cast(substr(start, 1, 4) || '-' || substr(start, 6, 2) || '-' || substr(start, 9, 2) AS DATE)
               IS NOT NULL AS start_ok,
         regexp_full_match(substr(finish, 1, 4) || substr(finish, 6, 2) || substr(finish, 9, 2), '[0-9]{8}')
           AND try_cast(substr(finish, 1, 4) || '-' || substr(finish, 6, 2) || '-' || substr(finish, 9, 2) AS DATE)
               IS NOT NULL AS finish_ok
  FROM periods
)
SELECT lookup, key, 'start' AS which, start AS value FROM checked WHERE start IS NULL OR NOT start_ok
UNION ALL
SELECT lookup, key, 'finish', finish FROM checked WHERE finish IS NOT NULL AND NOT finish_ok
