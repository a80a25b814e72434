-- Kept sub-service seed rows with the number of kept rows sharing their phone number.
SELECT ref_alink_phone, ref_alink_service,
       count(*) OVER (PARTITION BY ref_alink_phone) AS n
FROM sub_services WHERE remove = 0
