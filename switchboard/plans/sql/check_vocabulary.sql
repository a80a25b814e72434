-- Each distinct sheet service labelled ok (exactly in the catalogue) or new.
WITH services AS (
  SELECT DISTINCT 'phone' AS lookup, service FROM phone_sheet
  UNION
  SELECT DISTINCT 'queue', service FROM queue_sheet
)
SELECT lookup, service,
       CASE WHEN service IN (SELECT valid_service FROM service_catalog) THEN 'ok' ELSE 'new' END AS status
FROM services
