"""Clinical definitions, kept as data.

Everything specific to EHR in-basket workload lives here: the reporting
periods of the wide extract, the role recode, the metric labels of each
sheet and the panel measures they feed, and the blocks of the descriptive
summary table. Operators elsewhere take these as parameters, so the same
code runs on any entity-by-period panel.
"""

from __future__ import annotations

import datetime as _dt

# Period columns of the wide extract, July 2024 to June 2025. A column
# named myy_MM holds the period that starts on the first of 20yy-MM.
PERIODS: tuple[str, ...] = (
    "m24_07", "m24_08", "m24_09", "m24_10", "m24_11", "m24_12",
    "m25_01", "m25_02", "m25_03", "m25_04", "m25_05", "m25_06",
)


def period_start(label: str) -> _dt.date:
    """First day of the period a column label names ('m24_07' -> 2024-07-01)."""
    yy, mm = label[1:].split("_")
    return _dt.date(2000 + int(yy), int(mm), 1)


SHEETS: tuple[str, ...] = ("Messages", "Time")
"""Sheet names in source order: Messages rows come before Time rows."""

# Exported provider roles and the reporting role each becomes; any other
# value passes through unchanged.
ROLE_RECODE: dict[str, str] = {
    "PHYSICIAN + PSYCHIATRIST": "Attending Physician",
    "NURSE PRACTITIONER": "Nurse Practitioner",
    "RESIDENT + FELLOW": "Resident/Fellow",
}
TRAINEE_ROLE = "Resident/Fellow"

# Cleaned metric keys of the Messages sheet and the panel measure each
# feeds (None: delivered but not used by the panel).
MESSAGES_METRICS: dict[str, str | None] = {
    "count_of_patient_medical_advice_requests_messages_received": "msg_mar",
    "count_of_patient_call_messages_received": "msg_pcm",
    "count_of_result_messages_received": "msg_res",
    "count_of_rx_auth_messages_received": "msg_rxa",
    "count_of_patient_medical_advice_requests_messages_incomplete": "msg_mar_inc",
    "count_of_patient_call_messages_incomplete": "msg_pcm_inc",
    "count_of_result_messages_incomplete": "msg_res_inc",
    "average_days_until_patient_medical_advice_request_message_marked_done": "msg_mar_dtc",
    "average_days_until_patient_call_messages_marked_done": "msg_pcm_dtc",
    "average_days_until_result_message_marked_done": "msg_res_dtc",
    "average_days_until_rx_auth_message_marked_done": "msg_rxa_dtc",
    "count_of_staff_messages_received": None,
}

# Cleaned metric keys of the Time sheet. Some providers also carry a copy
# of the advice-request count here; the Messages copy wins.
TIME_METRICS: dict[str, str | None] = {
    "count_of_days_in_reporting_period": "obs_days",
    "count_of_appointments": "apt_n",
    "count_of_scheduled_days": "sch_days",
    "scheduled_hours_per_day": "sch_hpd",
    "count_of_minutes_active_outside_scheduled_time_30_min_buffer": "ah_ost",
    "count_of_minutes_active_on_unscheduled_days": "ah_oud",
    "count_of_minutes_active_outside_7am_to_7pm": "ah_7t7",
    "count_of_saturday_minutes": "ah_sat",
    "count_of_sunday_minutes": "ah_sun",
    "count_of_days_in_system": "sys_days",
    "count_of_days_of_afterhours_activity": "sys_days_wah",
    "count_of_minutes_in_the_system": "sys_hrs",
    "count_of_in_basket_minutes": "sys_ib_hrs",
    "minutes_in_clinical_review_per_appointment": "mpa_cr",
    "minutes_in_notes_letters_per_appointment": "mpa_nl",
    "minutes_in_orders_per_appointment": "mpa_od",
    "minutes_in_in_basket_per_appointment": "mpa_ib",
    "minutes_in_clinical_review_per_day": "mpd_cr",
    "minutes_in_in_basket_per_day": "mpd_ib",
    "minutes_in_other_per_day": "mpd_ot",
    "minutes_in_secure_chat_per_day": None,
    "count_of_patient_medical_advice_requests_messages_received": "msg_mar",
}

SHEET_METRICS: dict[str, dict[str, str | None]] = {
    "Messages": MESSAGES_METRICS,
    "Time": TIME_METRICS,
}

# Metric key -> measure, over both sheets (a key names the same measure
# on either sheet).
METRIC_MEASURES: dict[str, str] = {
    key: measure
    for sheet in SHEETS
    for key, measure in SHEET_METRICS[sheet].items()
    if measure is not None
}

# Measures delivered in minutes and reported in hours.
MINUTE_MEASURES: frozenset[str] = frozenset(
    {"ah_ost", "ah_oud", "ah_7t7", "ah_sat", "ah_sun", "sys_hrs", "sys_ib_hrs"}
)

# Input measures in the order the panel build reads them.
INPUT_MEASURES: tuple[str, ...] = tuple(dict.fromkeys(METRIC_MEASURES.values()))

# After-hours parts whose sum is the after-hours total.
AFTER_HOURS_PARTS: tuple[str, ...] = ("ah_ost", "ah_oud", "ah_7t7", "ah_sat", "ah_sun")

# The 52 double measures of the panel, in column order.
PANEL_MEASURES: tuple[str, ...] = (
    "obs_days", "obs_weeks",
    "apt_n", "sch_days", "sch_hpd", "sch_hrs",
    "ah_ost", "ah_oud", "ah_7t7", "ah_sat", "ah_sun",
    "sys_days", "sys_days_wah", "sys_days_wbh", "sys_hrs", "sys_aft_hrs", "sys_ib_hrs",
    "msg_mar", "msg_pcm", "msg_res", "msg_rxa", "msg_all",
    "msg_mar_inc", "msg_pcm_inc", "msg_res_inc", "msg_all_inc",
    "msg_mar_dtc", "msg_pcm_dtc", "msg_res_dtc", "msg_rxa_dtc", "msg_all_dtc",
    "msg_mar_crt", "msg_pcm_crt", "msg_res_crt", "msg_all_crt",
    "mpa_cr", "mpa_nl", "mpa_od", "mpa_ib", "mpa_all",
    "mpd_cr", "mpd_ib", "mpd_ot", "mpd_all",
    "psh_sys_hrs", "psh_sys_aft_hrs", "psh_sys_ib_hrs",
    "psh_msg_mar", "psh_msg_pcm", "psh_msg_res", "psh_msg_rxa", "psh_msg_all",
)

PANEL_KEYS: tuple[str, ...] = ("id", "type", "login_dept", "month")
PANEL_COLUMNS: tuple[str, ...] = ("id", "type", "group", "login_dept", "month") + PANEL_MEASURES
FULL_PANEL_COLUMNS: tuple[str, ...] = PANEL_COLUMNS + ("prv_n", "bsn_days", "fte")

# Measures the per-scheduled-hour block divides by sch_hrs.
PER_SCHEDULED_HOUR: tuple[str, ...] = (
    "sys_hrs", "sys_aft_hrs", "sys_ib_hrs",
    "msg_mar", "msg_pcm", "msg_res", "msg_rxa", "msg_all",
)

# Measures summed per month in the monthly overview.
MONTHLY_TOTALS: tuple[str, ...] = (
    "sch_hrs", "apt_n",
    "sys_hrs", "sys_aft_hrs", "sys_ib_hrs",
    "msg_mar", "msg_pcm", "msg_res", "msg_rxa", "msg_all",
    "msg_mar_inc", "msg_pcm_inc", "msg_res_inc", "msg_all_inc",
)

# Blocks of the descriptive summary table: (block, measures, base of the
# share column or None, whether the block has a sum). The days block reads
# the monthly calendar; all others read full-panel rows.
SUMMARY_BLOCKS: tuple[tuple[str, tuple[str, ...], str | None, bool], ...] = (
    ("days", ("bsn_days", "obs_days"), "obs_days", True),
    ("schedule", ("sch_hrs", "apt_n"), None, True),
    ("system_days", ("sys_days_wah", "sys_days_wbh", "sys_days"), "sys_days", True),
    ("system_hours", ("sys_aft_hrs", "sys_ib_hrs", "sys_hrs"), "sys_hrs", True),
    ("per_appointment", ("mpa_cr", "mpa_nl", "mpa_od", "mpa_ib", "mpa_all"), "mpa_all", True),
    ("per_day", ("mpd_cr", "mpd_ib", "mpd_ot", "mpd_all"), "mpd_all", True),
    ("received", ("msg_mar", "msg_pcm", "msg_res", "msg_rxa", "msg_all"), "msg_all", True),
    ("incomplete", ("msg_mar_inc", "msg_pcm_inc", "msg_res_inc", "msg_all_inc"), "msg_all_inc", True),
    ("turnaround", ("msg_mar_dtc", "msg_pcm_dtc", "msg_res_dtc", "msg_rxa_dtc", "msg_all_dtc"), None, False),
)

# Constants the report uses to express in-basket time as cost: working
# weeks a year, hours a week, clinical share of effort, revenue per
# clinical hour, and visit length in minutes.
COST_WEEKS = 54
COST_HOURS_PER_WEEK = 40
COST_CLINICAL_EFFORT = 0.9
COST_RATE_PER_HOUR = 137
COST_VISIT_MINUTES = 30

# Monthly in-basket hours above which a provider-month is an outlier for
# the after-hours fit, and the working days in a scheduled week.
INBASKET_OUTLIER_HOURS = 40.0
DAYS_PER_WEEK = 5
