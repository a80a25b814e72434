-- Keys listed in two or more rows of each keyed lookup (null is one key).
SELECT 'agents' AS lookup, okta_id AS key, count(*) AS n FROM agents GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'members', member_aws, count(*) FROM members GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'advice_groups', member_aws, count(*) FROM advice_groups GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'single_queues', single_queue, count(*) FROM single_queues GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'sub_services', ref_alink_phone, count(*) FROM sub_services WHERE remove = 0 GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'queue_lookup', ref_queue, count(*) FROM queue_lookup GROUP BY 2 HAVING count(*) > 1
