-- Calls per dialled number and service name, null and '' as groups of their own.
SELECT systemendpoint_address, attributes_servicename, count(*) AS n FROM ctr_legs GROUP BY 1, 2
