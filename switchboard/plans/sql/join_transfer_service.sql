-- Service holding the transfer number on the call date; open periods end on 2026-06-30.
SELECT c.contactid, c.transferredtoendpoint_address, p.ref_phone_service AS ref_transfer_service
FROM (SELECT *, try_cast(substr(initiationtimestamp, 1, 10) AS DATE) AS d FROM ctr_legs) c
LEFT JOIN phone_lookup p
  ON c.transferredtoendpoint_address = p.ref_phone
 AND c.d BETWEEN try_cast(p.ref_phone_start AS DATE)
             AND coalesce(try_cast(p.ref_phone_finish AS DATE), DATE '2026-06-30')
