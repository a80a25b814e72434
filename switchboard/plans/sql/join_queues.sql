-- Queue service and description per call, validity dates ignored.
SELECT c.contactid, c.queue_name, q.ref_queue_service, q.ref_queue_description
FROM ctr_legs c LEFT JOIN queue_lookup q ON c.queue_name IS NOT DISTINCT FROM q.ref_queue
