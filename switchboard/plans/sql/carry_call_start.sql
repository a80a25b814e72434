-- Every leg with the start text of its set's first leg.
SELECT contactid, pipe_ctr_setid,
       first_value(initiationtimestamp) OVER (PARTITION BY pipe_ctr_setid
                                              ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC) AS call_start
FROM (SELECT *, coalesce(initialcontactid, contactid) AS pipe_ctr_setid FROM ctr_legs)
