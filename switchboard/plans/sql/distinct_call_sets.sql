-- Every distinct set id.
SELECT DISTINCT coalesce(initialcontactid, contactid) AS pipe_ctr_setid FROM ctr_legs
