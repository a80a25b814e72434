-- Time of day (characters 12-19) of nine event times per call.
SELECT contactid,
       substr(connectedtosystemtimestamp, 12, 8) AS pipe_tm_conn,
       substr(queue_enqueuetimestamp, 12, 8) AS pipe_tm_quenq,
       substr(queue_dequeuetimestamp, 12, 8) AS pipe_tm_qudeq,
       substr(agent_connectedtoagenttimestamp, 12, 8) AS pipe_tm_agcon,
       substr(transfercompletedtimestamp, 12, 8) AS pipe_tm_tranf,
       substr(agent_aftercontactworkstarttimestamp, 12, 8) AS pipe_tm_agwrs,
       substr(agent_aftercontactworkendtimestamp, 12, 8) AS pipe_tm_agwre,
       substr(disconnecttimestamp, 12, 8) AS pipe_tm_disc,
       substr(lastupdatetimestamp, 12, 8) AS pipe_tm_updat
FROM ctr_legs
