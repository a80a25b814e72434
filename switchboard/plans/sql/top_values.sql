-- The 10 most frequent queue names, ties in value order with null last.
SELECT rank, value, n FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, queue_name ASC NULLS LAST) AS rank,
         queue_name AS value, count(*) AS n
  FROM ctr_legs GROUP BY queue_name
) WHERE rank <= 10
