-- Single-service group of each call's queue.
SELECT c.contactid, c.queue_name, s.single_group AS ref_single_group
FROM ctr_legs c LEFT JOIN single_queues s ON c.queue_name IS NOT DISTINCT FROM s.single_queue
