-- The dialled-number lookup as dated periods, open periods closed on 2026-06-30.
SELECT ref_phone, try_cast(ref_phone_start AS DATE) AS ref_phone_start,
       coalesce(try_cast(ref_phone_finish AS DATE), DATE '2026-06-30') AS ref_phone_finish,
       ref_phone_service, ref_phone_description
FROM phone_lookup
