-- Sheet periods starting on or before the previous period's finish of the same key (text compare).
WITH periods AS (
  SELECT 'phone' AS lookup, phone_number AS key, date_added AS start, date_removed AS finish FROM phone_sheet
  UNION ALL
  SELECT 'queue', queue, date_added, date_removed FROM queue_sheet
), lagged AS (
  SELECT *, lag(finish) OVER (PARTITION BY lookup, key ORDER BY start ASC NULLS LAST, finish ASC NULLS LAST) AS previous_finish
  FROM periods
)
SELECT lookup, key, start, finish, previous_finish FROM lagged WHERE start <= previous_finish
