-- Each set typed INBOUND, OUTBOUND or OTHER from the methods of all its legs.
SELECT coalesce(initialcontactid, contactid) AS pipe_ctr_setid,
       CASE WHEN bool_or(initiationmethod = 'INBOUND') THEN 'INBOUND'
            WHEN bool_or(initiationmethod = 'OUTBOUND') THEN 'OUTBOUND'
            ELSE 'OTHER' END AS pipe_call_type
FROM ctr_legs
GROUP BY 1
