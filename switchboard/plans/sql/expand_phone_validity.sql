-- One row per dialled-number period and day, open periods closed on 2026-06-30.
SELECT CAST(d AS DATE) AS ref_phone_date, ref_phone, ref_phone_service
FROM (
  SELECT ref_phone, ref_phone_service,
         unnest(generate_series(CAST(try_cast(ref_phone_start AS DATE) AS TIMESTAMP),
                                CAST(coalesce(try_cast(ref_phone_finish AS DATE), DATE '2026-06-30') AS TIMESTAMP),
                                INTERVAL 1 DAY)) AS d
  FROM phone_lookup
)
