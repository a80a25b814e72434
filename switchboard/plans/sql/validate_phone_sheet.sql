-- Validation of the phone sheet: dates, then overlaps, then services; only the first failing check's rows.
-- (The header check is structural: this statement needs every header to exist.)
WITH sheet AS (
  SELECT phone_number AS key, date_added AS start, date_removed AS finish, service FROM phone_sheet
), dated AS (
  SELECT *,
         regexp_full_match(substr(start, 1, 4) || substr(start, 6, 2) || substr(start, 9, 2), '[0-9]{8}')
           AND try_cast(substr(start, 1, 4) || '-' || substr(start, 6, 2) || '-' || substr(start, 9, 2) AS DATE)
               IS NOT NULL AS start_ok,
         regexp_full_match(substr(finish, 1, 4) || substr(finish, 6, 2) || substr(finish, 9, 2), '[0-9]{8}')
           AND try_cast(substr(finish, 1, 4) || '-' || substr(finish, 6, 2) || '-' || substr(finish, 9, 2) AS DATE)
               IS NOT NULL AS finish_ok
  FROM sheet
), dates AS (
  SELECT 'dates' AS "check", key, start AS value FROM dated WHERE start IS NULL OR NOT start_ok
  UNION ALL
  SELECT 'dates', key, finish FROM dated WHERE finish IS NOT NULL AND NOT finish_ok
), overlap AS (
  SELECT 'overlap' AS "check", key, start AS value FROM (
    SELECT *, lag(finish) OVER (PARTITION BY key ORDER BY start ASC NULLS LAST, finish ASC NULLS LAST) AS prev
    FROM sheet) WHERE start <= prev
), vocabulary AS (
  SELECT DISTINCT 'vocabulary' AS "check", CAST(NULL AS VARCHAR) AS key, service AS value FROM sheet
  WHERE service IS NULL OR service NOT IN (SELECT valid_service FROM service_catalog)
)
SELECT * FROM dates
UNION ALL
SELECT * FROM overlap WHERE NOT EXISTS (SELECT 1 FROM dates)
UNION ALL
SELECT * FROM vocabulary WHERE NOT EXISTS (SELECT 1 FROM dates) AND NOT EXISTS (SELECT 1 FROM overlap)
