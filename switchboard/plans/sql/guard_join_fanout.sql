-- Lookup keys held by two or more lookup rows that some call row uses, with the calls using them.
WITH pairs AS (
  SELECT 'agents' AS lookup, l.okta_id AS key, l.n, count(*) AS calls
  FROM ctr_legs c JOIN (SELECT okta_id, count(*) AS n FROM agents GROUP BY 1 HAVING count(*) > 1) l
    ON c.agent_username IS NOT DISTINCT FROM l.okta_id GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'members', l.member_aws, l.n, count(*)
  FROM ctr_legs c JOIN (SELECT member_aws, count(*) AS n FROM members WHERE member_aws IS NOT NULL
                        GROUP BY 1 HAVING count(*) > 1) l
    ON c.attributes_formember = l.member_aws GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'queue_lookup', l.ref_queue, l.n, count(*)
  FROM ctr_legs c JOIN (SELECT ref_queue, count(*) AS n FROM queue_lookup GROUP BY 1 HAVING count(*) > 1) l
    ON c.queue_name IS NOT DISTINCT FROM l.ref_queue GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'advice_groups', l.member_aws, l.n, count(*)
  FROM ctr_legs c JOIN (SELECT member_aws, count(*) AS n FROM advice_groups GROUP BY 1 HAVING count(*) > 1) l
    ON c.attributes_formember IS NOT DISTINCT FROM l.member_aws GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'single_queues', l.single_queue, l.n, count(*)
  FROM ctr_legs c JOIN (SELECT single_queue, count(*) AS n FROM single_queues GROUP BY 1 HAVING count(*) > 1) l
    ON c.queue_name IS NOT DISTINCT FROM l.single_queue GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'sub_services', l.ref_alink_phone, l.n, count(*)
  FROM ctr_legs c JOIN (SELECT ref_alink_phone, count(*) AS n FROM sub_services WHERE remove = 0
                        GROUP BY 1 HAVING count(*) > 1) l
    ON c.systemendpoint_address IS NOT DISTINCT FROM l.ref_alink_phone GROUP BY 1, 2, 3
)
SELECT lookup, key, n AS lookup_rows, calls FROM pairs
