-- Each leg's duplicate fingerprint: method, start, reason and end joined by ':' with NA for null.
SELECT contactid, coalesce(initialcontactid, contactid) AS pipe_ctr_setid,
       coalesce(initiationmethod, 'NA') || ':' || coalesce(initiationtimestamp, 'NA') || ':' ||
       coalesce(disconnectreason, 'NA') || ':' || coalesce(disconnecttimestamp, 'NA') AS dup_check
FROM ctr_legs
