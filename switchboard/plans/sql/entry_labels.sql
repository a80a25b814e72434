-- Each leg's entry/exit label: method ' : ' disconnect reason, NA for null.
SELECT contactid, coalesce(initiationmethod, 'NA') || ' : ' || coalesce(disconnectreason, 'NA') AS pipe_inout_first
FROM ctr_legs
