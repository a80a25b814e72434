-- Per set: queues passed through in leg order, their waits and the total wait.
WITH legs AS (
  SELECT *, coalesce(initialcontactid, contactid) AS sid,
         row_number() OVER (PARTITION BY coalesce(initialcontactid, contactid)
                            ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC) AS legno
  FROM ctr_legs
), kept AS (
  SELECT * FROM legs WHERE initiationmethod IS NOT NULL AND initiationmethod <> 'DISCONNECT'
)
SELECT sid AS pipe_ctr_setid,
       string_agg(coalesce(queue_name, 'NA'), ', ' ORDER BY legno) AS pipe_queue_hops,
       string_agg(coalesce(queue_duration, 'NA'), ', ' ORDER BY legno) AS pipe_queue_duration,
       CASE WHEN count(*) = count(trunc(try_cast(queue_duration AS DOUBLE)))
            THEN CAST(sum(trunc(try_cast(queue_duration AS DOUBLE))) AS BIGINT) END AS pipe_queue_total
FROM kept
GROUP BY sid
