-- Service holding the dialled number on the call date; open periods end on 2026-06-30.
SELECT c.contactid, c.systemendpoint_address, c.pipe_when_date, p.ref_phone_service
FROM (SELECT *, try_cast(substr(initiationtimestamp, 1, 10) AS DATE) AS pipe_when_date FROM ctr_legs) c
LEFT JOIN phone_lookup p
  ON c.systemendpoint_address = p.ref_phone
 AND c.pipe_when_date BETWEEN try_cast(p.ref_phone_start AS DATE)
                          AND coalesce(try_cast(p.ref_phone_finish AS DATE), DATE '2026-06-30')
