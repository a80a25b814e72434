"""Column layouts of the leg table, the call tables and the analysis layout.

Exported contact trace records arrive with nested names flattened; every ``.``
of the export is written as ``_`` so Spark never reads a name as struct access.
"""

from __future__ import annotations

# The 54 leg columns, in export order.  Order matters: it decides which leg of a
# multi-leg call supplies each column of the collapsed call.
LEG_COLUMNS: list[str] = [
    "channel",
    "contactid",
    "initialcontactid",
    "nextcontactid",
    "previouscontactid",
    "initiationmethod",
    "disconnectreason",
    "systemendpoint_address",
    "customerendpoint_address",
    "transferredtoendpoint_address",
    "queue_name",
    "agent_username",
    "agent_routingprofile_name",
    "agent_hierarchygroups_level1_groupname",
    "agent_hierarchygroups_level2_groupname",
    "agent_hierarchygroups_level3_groupname",
    "agent_hierarchygroups_level4_groupname",
    "agent_hierarchygroups_level5_groupname",
    "initiationtimestamp",
    "connectedtosystemtimestamp",
    "agent_connectedtoagenttimestamp",
    "queue_enqueuetimestamp",
    "queue_dequeuetimestamp",
    "transfercompletedtimestamp",
    "agent_aftercontactworkstarttimestamp",
    "agent_aftercontactworkendtimestamp",
    "disconnecttimestamp",
    "lastupdatetimestamp",
    "queue_duration",
    "agent_customerholdduration",
    "agent_longestholdduration",
    "agent_agentinteractionduration",
    "agent_aftercontactworkduration",
    "agent_numberofholds",
    "agentconnectionattempts",
    "attributes_servicename",
    "attributes_finalservice",
    "attributes_keypress",
    "attributes_flowselection",
    "attributes_outcome",
    "attributes_formember",
    "attributes_appname",
    "attributes_numberofquestion",
    "attributes_question1",
    "attributes_question2",
    "attributes_question3",
    "attributes_question4",
    "attributes_question5",
    "attributes_question1response",
    "attributes_question2response",
    "attributes_question3response",
    "attributes_question4response",
    "attributes_question5response",
    "attributes_nationalreason",
]

# Times of a leg, in the order the clock fields are cut from them.
CLOCK_SOURCES: list[tuple[str, str]] = [
    ("pipe_tm_conn", "connectedtosystemtimestamp"),
    ("pipe_tm_quenq", "queue_enqueuetimestamp"),
    ("pipe_tm_qudeq", "queue_dequeuetimestamp"),
    ("pipe_tm_agcon", "agent_connectedtoagenttimestamp"),
    ("pipe_tm_tranf", "transfercompletedtimestamp"),
    ("pipe_tm_agwrs", "agent_aftercontactworkstarttimestamp"),
    ("pipe_tm_agwre", "agent_aftercontactworkendtimestamp"),
    ("pipe_tm_disc", "disconnecttimestamp"),
    ("pipe_tm_updat", "lastupdatetimestamp"),
]

QUESTION_COLUMNS = [f"attributes_question{k}" for k in range(1, 6)]
RESPONSE_COLUMNS = [f"attributes_question{k}response" for k in range(1, 6)]

# Which leg supplies which column when a multi-leg call is stitched together.
# Second rule set: the first 22 columns (through queue_enqueuetimestamp) come
# from the first leg, the last 32 from the final leg.
V2_FIRST_LEG_COLUMNS = LEG_COLUMNS[:22]
V2_FINAL_LEG_COLUMNS = LEG_COLUMNS[22:]
# First and oldest rule sets: the first nine columns (through
# customerendpoint_address) come from the first leg, the rest from the final
# leg.  The first rule set also keeps the first leg's start time.
V1_FIRST_LEG_COLUMNS = LEG_COLUMNS[:9] + ["initiationtimestamp"]
V1_FINAL_LEG_COLUMNS = [c for c in LEG_COLUMNS[9:] if c != "initiationtimestamp"]
V0_FIRST_LEG_COLUMNS = LEG_COLUMNS[:9]
V0_FINAL_LEG_COLUMNS = LEG_COLUMNS[9:]

# The analysis table: fixed columns in reading order.  The service flag
# columns (``pipe_dataset_<flag>``) follow, one per flag of the service
# catalogue, in flag-name order.
ANALYSIS_COLUMNS: list[str] = [
    "pipe_ctr_setid", "pipe_call_type",
    "pipe_ctr_orig", "pipe_ctr_junk", "pipe_ctr_type",
    "pipe_inout_first", "pipe_inout_final",
    "systemendpoint_address", "ref_phone_service", "ref_alink_service",
    "customerendpoint_address",
    "transferredtoendpoint_address", "ref_transfer_service",
    "queue_name", "ref_queue_service", "ref_queue_description",
    "queue_duration",
    "pipe_queue_hops", "pipe_queue_duration", "pipe_queue_total", "pipe_talk_total", "pipe_time_total",
    "attributes_nationalreason",
    "attributes_keypress",
    "agent_username", "ref_okta_advisername", "ref_okta_member", "ref_okta_office", "ref_okta_advicegroup",
    "agent_routingprofile_name",
    "agent_hierarchygroups_level1_groupname",
    "agent_hierarchygroups_level2_groupname",
    "agent_hierarchygroups_level3_groupname",
    "agent_hierarchygroups_level4_groupname",
    "agent_hierarchygroups_level5_groupname",
    "pipe_when_date", "pipe_when_week", "pipe_when_day", "pipe_when_month", "pipe_when_time",
    "pipe_when_hour", "pipe_when_minute", "pipe_when_second",
    "pipe_flag_weekday",
    "pipe_flag_queued", "pipe_flag_queuednot", "pipe_flag_answer",
    "pipe_flag_inbound", "pipe_flag_outbound", "pipe_flag_other",
    "pipe_flag_answerin20", "pipe_flag_answerin30", "pipe_flag_answerin60",
    "pipe_flag_calllonger30",
    "pipe_flag_queued_abandoned", "pipe_flag_queued_abandoned10",
    "pipe_flag_talk_abandoned5",
    "pipe_flag_survey",
    "agent_customerholdduration", "agent_longestholdduration", "agent_agentinteractionduration",
    "agent_aftercontactworkduration",
    "agent_numberofholds",
    "agentconnectionattempts",
    "attributes_servicename",
    "attributes_finalservice",
    "attributes_flowselection",
    "attributes_outcome",
    "attributes_formember", "ref_lss_fullname", "ref_lss_shortname", "ref_formember_advicegroup",
    "ref_single_group",
    "attributes_appname",
    "attributes_numberofquestion",
    *QUESTION_COLUMNS,
    *RESPONSE_COLUMNS,
    *[name for name, _ in CLOCK_SOURCES],
]

# Call types and leg methods named by the cleaning rules.
INBOUND = "INBOUND"
OUTBOUND = "OUTBOUND"
TRANSFER = "TRANSFER"
DISCONNECT = "DISCONNECT"
OTHER = "OTHER"

SET_ID = "pipe_ctr_setid"
