-- Legs of sets whose first leg is INBOUND or OUTBOUND, typed by that method.
SELECT contactid, pipe_ctr_setid, pipe_call_type FROM (
  SELECT contactid, coalesce(initialcontactid, contactid) AS pipe_ctr_setid,
         first_value(initiationmethod) OVER (PARTITION BY coalesce(initialcontactid, contactid)
                                             ORDER BY initiationtimestamp ASC NULLS LAST, contactid ASC) AS pipe_call_type
  FROM ctr_legs
) WHERE pipe_call_type IN ('INBOUND', 'OUTBOUND')
