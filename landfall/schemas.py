"""Fixed schemas of the tables the jobs read and write.

The export is read with an explicit nested schema so that a changed upstream
layout fails loudly instead of silently turning columns into NULLs. The report
schema carries a description per column, stored as column metadata.
"""

from __future__ import annotations

from pyspark.sql import types as T

from landfall.spec import PRESET, AttributionSpec

S, L, D = T.StringType(), T.LongType(), T.DoubleType()

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", S),
        T.StructField("int_value", L),
        T.StructField("float_value", D),
        T.StructField("double_value", D),
    ]
)

EVENT_PARAM = T.StructType([T.StructField("key", S), T.StructField("value", PARAM_VALUE)])

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("shard_date", S),
        T.StructField("event_date", S),
        T.StructField("event_timestamp", L),
        T.StructField("event_name", S),
        T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
        T.StructField("event_previous_timestamp", L),
        T.StructField("event_server_timestamp_offset", L),
        T.StructField("event_bundle_sequence_id", L),
        T.StructField("user_pseudo_id", S),
        T.StructField("user_id", S),
        T.StructField(
            "device",
            T.StructType([T.StructField(n, S) for n in ("category", "operating_system", "browser", "language")]),
        ),
        T.StructField("geo", T.StructType([T.StructField(n, S) for n in ("country", "region", "city")])),
        T.StructField("traffic_source", T.StructType([T.StructField(n, S) for n in ("name", "medium", "source")])),
        T.StructField("platform", S),
        T.StructField("stream_id", S),
    ]
)

EVENT_FIELDS = [
    ("event_date", T.DateType()),
    ("upid", S),
    ("event_name", S),
    ("device_category", S),
    ("event_ts", T.TimestampType()),
    ("traffic_source_name", S),
    ("traffic_source_medium", S),
    ("traffic_source_source", S),
]

FLAT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("upid", S),
        T.StructField("event_name", S),
        T.StructField("device_category", S),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("params_key", S),
        T.StructField("string_value", S),
        T.StructField("int_value", L),
        T.StructField("float_value", D),
        T.StructField("double_value", D),
        T.StructField("traffic_source_name", S),
        T.StructField("traffic_source_medium", S),
        T.StructField("traffic_source_source", S),
    ]
)
FLAT_COLUMNS = FLAT_SCHEMA.fieldNames()

HIT_COLUMNS = [
    "upid",
    "event_date",
    "event_ts",
    "event_name",
    "device_category",
    "ga_session_id",
    "page_location",
    "Click_Classes",
    "traffic_source",
]

ANCHORED_COLUMNS = [
    "event_date",
    "event_ts",
    "event_name",
    "page_location",
    "splited_page_location",
    "Click_Classes",
    "utm_source",
    "device_category",
    "user_unique_session_id",
    "anchor_event_page",
]

FLAG_COLUMNS = [
    "user_unique_session_id",
    "device_category",
    "is_logged_in_at_official_events",
    "is_registered_at_official_events",
    "entrance_source",
]

REPORT_KEYS = ["event_date", "entrance_source", "event_page_location", "device_category"]


def mart_columns(spec: AttributionSpec = PRESET) -> list[str]:
    return REPORT_KEYS + spec.count_columns() + spec.rate_columns()


def mart_schema(spec: AttributionSpec = PRESET) -> T.StructType:
    fields = [
        T.StructField("event_date", T.DateType()),
        T.StructField("entrance_source", S),
        T.StructField("event_page_location", S),
        T.StructField("device_category", S),
    ]
    fields += [T.StructField(c, L) for c in spec.count_columns()]
    fields += [T.StructField(c, D) for c in spec.rate_columns()]
    return T.StructType(fields)


_SEGMENT_TEXT = {
    "All": "all sessions",
    "login": "sessions already logged in when they landed",
    "UnloginAll": "sessions not logged in when they landed",
    "UnloginNew": "sessions not logged in when they landed that reached login or registration after landing",
}

_STEP_TEXT = {
    "official_events": "viewed the landing page itself",
    "questionnaire_entrance": "opened the survey form",
    "questionnaire_complete": "finished the survey",
    "LP_after_questionnaire_complete": "viewed the follow-up page after the survey",
}

_CLICK_TEXT = {
    "event_participation": "join-button clicks",
    "questionnaire_complete_event_participation": "join-button clicks after the survey",
    "googleform_event_participation": "external form clicks",
}


def column_descriptions(spec: AttributionSpec = PRESET) -> dict[str, str]:
    """A human description for every report column."""
    out = {
        "event_date": "Tokyo calendar date of the hits counted in the row",
        "entrance_source": "traffic source of the session: X, instagram or Organic",
        "event_page_location": "landing page URL without query; NULL on an empty filler row",
        "device_category": "device category of the session",
    }
    for g in spec.segments:
        who = _SEGMENT_TEXT.get(g.name, f"sessions of segment {g.name}")
        for s in spec.steps:
            what = _STEP_TEXT.get(s.name, f"reached step {s.name}")
            out[spec.session_measure(g.name, s)] = f"distinct {who} credited to the page that {what} on the date"
        for c in spec.clicks:
            what = _CLICK_TEXT.get(c.name, f"{c.name} clicks")
            out[spec.click_measure(g.name, c)] = f"{what} by {who}, repeats counted"
        out[spec.participation_rate(g.name)] = (
            f"survey entrances per landing session, {who}; 4 decimals, 0 when nobody landed"
        )
        out[spec.completion_rate(g.name)] = (
            f"survey completions per survey entrance, {who}; 4 decimals, 0 when nobody entered"
        )
    return out
