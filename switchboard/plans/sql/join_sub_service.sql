-- Sub-service of each call's dialled number from the kept seed rows.
SELECT c.contactid, c.systemendpoint_address, s.ref_alink_service
FROM ctr_legs c
LEFT JOIN (SELECT * FROM sub_services WHERE remove = 0) s
  ON c.systemendpoint_address IS NOT DISTINCT FROM s.ref_alink_phone
