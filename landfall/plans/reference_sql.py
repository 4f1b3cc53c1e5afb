"""Reference SQL for DuckDB over the same tables, used to test the jobs.

Each query is written the direct way: ``count(DISTINCT ...)`` per measure,
one window per whole session, joins where the definition says "with its
session row". The jobs compute the same results with a different, scalable
plan, so agreement checks the plan and not only the rules. Tables are
registered as views named ``export_events``, ``flat_params``,
``funnel_mart``, ``device_master`` and ``source_master``.

``QUERIES`` maps a job name to its SQL. Jobs with a refresh window take the
same default ``as_of`` as the jobs: two days after the newest flat date.
"""

from __future__ import annotations

from landfall.spec import PRESET, RATE_LABELS

SPEC = PRESET
SEGMENT_SQL = {
    "All": "TRUE",
    "login": "is_logged_in_at_official_events = 0",
    "UnloginAll": "is_logged_in_at_official_events = 1",
    "UnloginNew": "is_logged_in_at_official_events = 1 AND is_registered_at_official_events = 1",
}
STEP_SQL = {
    "official_events": "splited_page_location = anchor_event_page",
    "questionnaire_entrance": "contains(page_location, 'surveys') AND contains(page_location, 'responses/new')",
    "questionnaire_complete": "contains(page_location, 'surveys') AND regexp_matches(page_location, 'responses/[0-9]')",
    "LP_after_questionnaire_complete": "contains(page_location, 'surveys') AND contains(page_location, 'content')",
}
CLICK_SQL = {
    "event_participation": "event_name = 'OfficialEventsClick' AND contains(Click_Classes, 'participateBtn')",
    "questionnaire_complete_event_participation": "event_name = 'OfficialEventsClick' AND contains(Click_Classes, 'squareBtnM')",
    "googleform_event_participation": "event_name = 'AfterQuestionnaireGoogleFormClick'",
}

KEYS = "event_date, entrance_source, event_page_location, device_category"
SESSION_MEASURES = [(g.name, s.name) for g in SPEC.segments for s in SPEC.steps]
CLICK_MEASURES = [(g.name, c.name) for g in SPEC.segments for c in SPEC.clicks]
COUNT_COLUMNS = SPEC.count_columns()
RATE_COLUMNS = SPEC.rate_columns()

HITS = """
hits AS (
  SELECT upid, event_date, event_ts, event_name,
         min(device_category) AS device_category,
         max(CASE WHEN params_key = 'ga_session_id' THEN int_value END) AS ga_session_id,
         max(CASE WHEN params_key = 'page_location' THEN string_value END) AS page_location,
         max(CASE WHEN params_key = 'Click_Classes' THEN string_value END) AS Click_Classes,
         max(CASE WHEN params_key = 'traffic_source_source' THEN string_value END) AS traffic_source
  FROM flat_params
  GROUP BY upid, event_date, event_ts, event_name
),
fields AS (
  SELECT *,
         split_part(page_location, '?', 1) AS splited_page_location,
         lower(nullif(regexp_extract(page_location, 'utm_source=([^&]+)', 1), '')) AS utm_source,
         upid || '-' || CAST(ga_session_id AS VARCHAR) AS user_unique_session_id,
         CASE WHEN regexp_matches(page_location, 'official-events/[0-9]')
              THEN split_part(page_location, '?', 1) END AS candidate
  FROM hits
),
anchored AS (
  SELECT *,
         last_value(candidate IGNORE NULLS) OVER (
           PARTITION BY upid, ga_session_id
           ORDER BY event_ts ASC NULLS FIRST, (candidate IS NOT NULL) DESC,
                    event_name ASC NULLS FIRST, event_date ASC NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anchor_event_page
  FROM fields
)"""

FLAG_PARTS = """
parts AS (
  SELECT user_unique_session_id,
         min(device_category) AS device_category,
         min(CASE WHEN contains(page_location, 'official-events') THEN event_ts END) AS v,
         min(CASE WHEN contains(page_location, '/users/add') THEN event_ts END) AS l,
         min(CASE WHEN contains(page_location, 'new_users/which') THEN event_ts END) AS r,
         bool_or(contains(page_location, 'official-events')
                 AND (contains(page_location, 'utm_source=twitter') OR utm_source IN ('t.co', 'x'))) AS model_x,
         bool_or(contains(page_location, 'official-events')
                 AND (contains(page_location, 'utm_source=insta') OR utm_source = 'insta')) AS model_insta,
         bool_or((contains(page_location, 'official-events') AND contains(page_location, 'utm_source=twitter'))
                 OR utm_source IN ('t.co', 'x')) AS script_x,
         bool_or((contains(page_location, 'official-events') AND contains(page_location, 'utm_source=insta'))
                 OR utm_source = 'insta') AS script_insta
  FROM anchored
  GROUP BY user_unique_session_id
)"""


def _flags(rules: str) -> str:
    x, i = ("model_x", "model_insta") if rules == "model" else ("script_x", "script_insta")
    return f"""
flags AS (
  SELECT user_unique_session_id, device_category,
         CAST(CASE WHEN l >= v THEN 1 ELSE 0 END AS BIGINT) AS is_logged_in_at_official_events,
         CAST(CASE WHEN least(l, r) >= v THEN 1 ELSE 0 END AS BIGINT) AS is_registered_at_official_events,
         CASE WHEN {x} THEN 'X' WHEN {i} THEN 'instagram' ELSE 'Organic' END AS entrance_source
  FROM parts
)"""


def _session_counts() -> str:
    cols = ",\n         ".join(
        f"CAST(count(DISTINCT CASE WHEN ({SEGMENT_SQL[g]}) AND ({STEP_SQL[s]}) THEN user_unique_session_id END) AS BIGINT)"
        f" AS {g}_{s}_session"
        for g, s in SESSION_MEASURES
    )
    return f"""
flagged AS (
  SELECT a.*, f.device_category AS session_device_category, f.is_logged_in_at_official_events,
         f.is_registered_at_official_events, f.entrance_source
  FROM anchored a LEFT JOIN flags f ON a.user_unique_session_id = f.user_unique_session_id
  WHERE a.anchor_event_page IS NOT NULL
),
session_counts AS (
  SELECT event_date, entrance_source, anchor_event_page AS event_page_location,
         session_device_category AS device_category,
         {cols}
  FROM flagged
  WHERE user_unique_session_id IS NOT NULL
  GROUP BY event_date, entrance_source, anchor_event_page, session_device_category
)"""


def _click_counts() -> str:
    cols = ",\n         ".join(
        f"CAST(count_if(coalesce(({SEGMENT_SQL[g]}) AND ({CLICK_SQL[c]}), FALSE)) AS BIGINT) AS Click_{g}_{c}"
        for g, c in CLICK_MEASURES
    )
    return f"""
click_counts AS (
  SELECT event_date, entrance_source, anchor_event_page AS event_page_location,
         session_device_category AS device_category,
         {cols}
  FROM flagged
  GROUP BY event_date, entrance_source, anchor_event_page, session_device_category
)"""


def _rate(n: str, d: str) -> str:
    return (
        f"CASE WHEN {n} IS NULL OR {d} IS NULL OR {d} = 0 THEN 0.0 "
        f"ELSE CAST((20000 * {n} + {d}) // (2 * {d}) AS DOUBLE) / 10000 END"
    )


def _rate_select(prefix: str = "") -> str:
    out = []
    for g in SPEC.segments:
        out.append(f"{_rate(prefix + g.name + '_questionnaire_entrance_session', prefix + g.name + '_official_events_session')} AS {g.name}_events_participate_rate")
    for g in SPEC.segments:
        out.append(f"{_rate(prefix + g.name + '_questionnaire_complete_session', prefix + g.name + '_questionnaire_entrance_session')} AS {g.name}_questionnaire_complete_rate")
    return ",\n       ".join(out)


def _mart(rules: str = "model", flat: str = "flat_params", prefix: str = "") -> str:
    """The report over ``flat`` (a table or a CTE named in ``prefix``)."""
    counts = ",\n       ".join(f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in COUNT_COLUMNS)
    session_cols = ", ".join(f"s.{g}_{st}_session" for g, st in SESSION_MEASURES)
    click_cols = ", ".join(f"c.Click_{g}_{cl}" for g, cl in CLICK_MEASURES)
    return (
        "WITH "
        + prefix
        + HITS.replace("FROM flat_params", f"FROM {flat}")
        + ","
        + FLAG_PARTS
        + ","
        + _flags(rules)
        + ","
        + _session_counts()
        + ","
        + _click_counts()
        + f""",
spine AS (
  SELECT d.event_date, sm.entrance_source, dm.device_category
  FROM (SELECT DISTINCT event_date FROM {flat}) d
  CROSS JOIN source_master sm CROSS JOIN device_master dm
),
dense AS (
  SELECT sp.event_date, sp.entrance_source, s.event_page_location, sp.device_category, {session_cols}
  FROM spine sp LEFT JOIN session_counts s
    ON sp.event_date = s.event_date AND sp.entrance_source = s.entrance_source
   AND sp.device_category = s.device_category
),
attached AS (
  SELECT dense.*, {click_cols}
  FROM dense LEFT JOIN click_counts c
    ON dense.event_date = c.event_date AND dense.entrance_source = c.entrance_source
   AND dense.event_page_location = c.event_page_location AND dense.device_category = c.device_category
),
filled AS (
  SELECT {KEYS},
       {counts}
  FROM attached
)
SELECT *,
       {_rate_select()}
FROM filled"""
    )


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


ANCHORED_SELECT = (
    "SELECT event_date, event_ts, event_name, page_location, splited_page_location, Click_Classes, "
    "utm_source, device_category, user_unique_session_id, anchor_event_page FROM anchored"
)

AS_OF = "(SELECT max(event_date) + 2 FROM flat_params)"

ATTRIBUTION_MART = _mart("model")
ATTRIBUTION_MART_SCRIPT_RULES = _mart("script")

PIVOT_PARAMS = "WITH " + HITS + "\nSELECT upid, event_date, event_ts, event_name, device_category, ga_session_id, page_location, Click_Classes, traffic_source FROM hits"
ATTRIBUTE_TO_ANCHOR = "WITH " + HITS + "\n" + ANCHORED_SELECT
SESSION_FLAGS = _with(HITS, FLAG_PARTS, _flags("model")) + "\nSELECT * FROM flags"
SESSION_FLAGS_SCRIPT = _with(HITS, FLAG_PARTS, _flags("script")) + "\nSELECT * FROM flags"
FUNNEL_SESSION_COUNTS = (
    _with(HITS, FLAG_PARTS, _flags("model"), _session_counts())
    + f"\nSELECT {KEYS}, "
    + ", ".join(f"{g}_{s}_session" for g, s in SESSION_MEASURES)
    + " FROM session_counts"
)
CLICK_COUNTS = (
    _with(HITS, FLAG_PARTS, _flags("model"), _session_counts(), _click_counts())
    + f"\nSELECT {KEYS}, "
    + ", ".join(f"Click_{g}_{c}" for g, c in CLICK_MEASURES)
    + " FROM click_counts"
)

MART_WITHOUT_FILLER = (
    "SELECT * FROM (" + ATTRIBUTION_MART + f") m WHERE event_date BETWEEN {AS_OF} - 7 AND {AS_OF} - 2 "
    "AND event_page_location IS NOT NULL"
)

DAILY_FLAT_VOLUME = """
SELECT event_date, CAST(dayofweek(event_date) + 1 AS BIGINT) AS weekday_num, CAST(count(*) AS BIGINT) AS row_count
FROM flat_params GROUP BY event_date"""

VALID_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END"

DAILY_RAW_VOLUME = f"""
SELECT {VALID_DATE.format(c='shard_date')} AS event_date,
       CAST(count(*) AS BIGINT) AS raw_event_cnt,
       CAST(sum(len(event_params)) AS BIGINT) AS raw_param_cnt
FROM export_events GROUP BY shard_date"""

PREVIOUS_DAY_VOLUME = f"""
SELECT *, lag(row_count) OVER (ORDER BY event_date) AS prev_day_row_count
FROM ({DAILY_FLAT_VOLUME}) d"""

JOIN_DAILY_VOLUMES = f"""
SELECT f.event_date, f.weekday_num, f.row_count AS flat_row_count, r.raw_event_cnt, r.raw_param_cnt
FROM ({DAILY_FLAT_VOLUME}) f LEFT JOIN ({DAILY_RAW_VOLUME}) r ON f.event_date = r.event_date"""

RECONCILE_RAW_FLAT = f"""
SELECT coalesce(f.event_date, r.event_date) AS event_date,
       CAST(coalesce(f.row_count, 0) AS BIGINT) AS flat_row_count,
       r.raw_param_cnt,
       CAST(r.raw_param_cnt - coalesce(f.row_count, 0) AS BIGINT) AS diff_from_raw_param_cnt
FROM ({DAILY_FLAT_VOLUME}) f FULL JOIN ({DAILY_RAW_VOLUME}) r ON f.event_date = r.event_date"""

RAW_FLAT_AUDIT = f"""
SELECT f.event_date, f.weekday_num, f.row_count AS flat_row_count, r.raw_param_cnt,
       CAST(r.raw_param_cnt - f.row_count AS BIGINT) AS diff_from_raw_param_cnt
FROM ({DAILY_FLAT_VOLUME}) f
LEFT JOIN ({DAILY_RAW_VOLUME}) r
  ON f.event_date = r.event_date AND r.event_date BETWEEN {AS_OF} - 30 AND {AS_OF} - 2
WHERE f.event_date >= {AS_OF} - 30"""

CHECK_NULL_ANCHOR = """
SELECT CAST(count_if(event_page_location IS NULL
                     AND coalesce(All_official_events_session > 0 OR Click_All_event_participation > 0, FALSE)) AS BIGINT) AS bad_rows
FROM funnel_mart"""

CHECK_GRAIN = f"""
SELECT {KEYS}, CAST(count(*) AS BIGINT) AS row_count
FROM funnel_mart GROUP BY {KEYS} HAVING count(*) > 1"""

CHECK_RATE_UPPER_BOUND = (
    "SELECT CAST(count_if("
    + " OR ".join(f"coalesce({c} > 1, FALSE)" for c in RATE_COLUMNS)
    + ") AS BIGINT) AS bad_rows FROM funnel_mart"
)

MEASURES = [(s.label, "_" + s.name + "_session", "{g}_" + s.name + "_session", "mart_session", "int_session") for s in SPEC.steps] + [
    (c.label, "Click__" + c.name, "Click_{g}_" + c.name, "mart_click", "int_click") for c in SPEC.clicks
]


def _z(col: str) -> str:
    return f"coalesce({col}, 0)"


def _sum_rule(pattern: str) -> str:
    a, lg, u = (pattern.format(g=g) for g in ("All", "login", "UnloginAll"))
    return f"{_z(a)} <> {_z(lg)} + {_z(u)}"


def _range_rule(pattern: str) -> str:
    a, lg, u, n = (pattern.format(g=g) for g in ("All", "login", "UnloginAll", "UnloginNew"))
    return f"({_z(a)} < {_z(lg)} OR {_z(a)} < {_z(u)} OR {_z(u)} < {_z(n)})"


CHECK_SEGMENT_TOTALS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS measure, CAST(sum({pat.format(g='All')}) AS BIGINT) AS all_total, "
    f"CAST(sum({pat.format(g='login')}) + sum({pat.format(g='UnloginAll')}) AS BIGINT) AS parts_total, "
    f"CAST(sum({pat.format(g='All')}) - (sum({pat.format(g='login')}) + sum({pat.format(g='UnloginAll')})) AS BIGINT) AS difference "
    "FROM funnel_mart"
    for _, name, pat, _, _ in MEASURES
)

CHECK_SEGMENT_SUM = "\nUNION ALL\n".join(
    f"SELECT '{label}' AS metric, 'sum_mismatch' AS error_type, * FROM funnel_mart WHERE {_sum_rule(pat)}"
    for label, _, pat, _, _ in MEASURES
)

CHECK_SEGMENT_CONTAINMENT = "\nUNION ALL\n".join(
    f"SELECT '{label}' AS metric, 'invalid_range' AS error_type, * FROM funnel_mart WHERE {_range_rule(pat)}"
    for label, _, pat, _, _ in MEASURES
)

CHECK_RATE_BOUNDS = "\nUNION ALL\n".join(
    f"SELECT '{label}' AS metric, 'invalid_rate' AS error_type, * FROM funnel_mart WHERE {c} < 0 OR {c} > 1"
    for label, c in zip(RATE_LABELS, RATE_COLUMNS)
)

MART_LAYER_CHECKS = "\nUNION ALL\n".join(
    [
        f"SELECT '{layer}' AS layer, '{label}' AS metric, 'sum_mismatch' AS error_type, {KEYS} FROM funnel_mart WHERE {_sum_rule(pat)}"
        for label, _, pat, layer, _ in MEASURES
    ]
    + [
        f"SELECT '{layer}' AS layer, '{label}' AS metric, 'invalid_range' AS error_type, {KEYS} FROM funnel_mart WHERE {_range_rule(pat)}"
        for label, _, pat, layer, _ in MEASURES
    ]
    + [
        f"SELECT 'mart_rate' AS layer, '{label}' AS metric, 'invalid_rate' AS error_type, {KEYS} FROM funnel_mart WHERE {c} < 0 OR {c} > 1"
        for label, c in zip(RATE_LABELS, RATE_COLUMNS)
    ]
)

_INT_BRANCHES = "\nUNION ALL\n".join(
    [
        f"SELECT '{ilayer}' AS layer, '{label}' AS metric, '{err}' AS error_type, {KEYS} FROM "
        f"{'session_counts' if ilayer == 'int_session' else 'click_counts'} WHERE {rule(pat)}"
        for err, rule in (("sum_mismatch", _sum_rule), ("invalid_range", _range_rule))
        for label, _, pat, _, ilayer in MEASURES
    ]
)

INT_LAYER_CHECKS = _with(HITS, FLAG_PARTS, _flags("model"), _session_counts(), _click_counts()) + "\n" + _INT_BRANCHES

MART_CHECK_SUITE = INT_LAYER_CHECKS + "\nUNION ALL\n" + MART_LAYER_CHECKS

PARTICIPATION_RATE = (
    f"SELECT {KEYS}, "
    + ", ".join(
        f"{_rate(g.name + '_questionnaire_entrance_session', g.name + '_official_events_session')} AS {g.name}_events_participate_rate"
        for g in SPEC.segments
    )
    + " FROM funnel_mart"
)

COMPLETION_RATE = (
    f"SELECT {KEYS}, "
    + ", ".join(
        f"{_rate(g.name + '_questionnaire_complete_session', g.name + '_questionnaire_entrance_session')} AS {g.name}_questionnaire_complete_rate"
        for g in SPEC.segments
    )
    + " FROM funnel_mart"
)

OBSERVED_DATES = "SELECT DISTINCT event_date FROM flat_params"

DIMENSION_SPINE = """
SELECT d.event_date, sm.entrance_source, dm.device_category
FROM (SELECT DISTINCT event_date FROM flat_params) d CROSS JOIN source_master sm CROSS JOIN device_master dm"""

EXPORT_FIELDS = f"""
{VALID_DATE.format(c='event_date')} AS event_date, user_pseudo_id AS upid, event_name,
device.category AS device_category, make_timestamp(event_timestamp) AS event_ts,
traffic_source.name AS traffic_source_name, traffic_source.medium AS traffic_source_medium,
traffic_source.source AS traffic_source_source"""

PROJECT_EVENT_FIELDS = f"SELECT {EXPORT_FIELDS} FROM export_events WHERE {VALID_DATE.format(c='event_date')} IS NOT NULL"

FLATTEN_PARAMS = f"""
SELECT event_date, upid, event_name, device_category, event_ts,
       p.key AS params_key, p.value.string_value AS string_value, p.value.int_value AS int_value,
       p.value.float_value AS float_value, p.value.double_value AS double_value,
       traffic_source_name, traffic_source_medium, traffic_source_source
FROM (SELECT {EXPORT_FIELDS}, unnest(event_params) AS p
      FROM export_events WHERE {VALID_DATE.format(c='event_date')} IS NOT NULL) x"""

QUERIES = {
    "attribution_mart": ATTRIBUTION_MART,
    "attribution_mart_script_rules": ATTRIBUTION_MART_SCRIPT_RULES,
    "mart_without_filler": MART_WITHOUT_FILLER,
    "pivot_params": PIVOT_PARAMS,
    "attribute_to_anchor": ATTRIBUTE_TO_ANCHOR,
    "session_flags": SESSION_FLAGS,
    "session_flags_script": SESSION_FLAGS_SCRIPT,
    "funnel_session_counts": FUNNEL_SESSION_COUNTS,
    "click_counts": CLICK_COUNTS,
    "daily_flat_volume": DAILY_FLAT_VOLUME,
    "daily_raw_volume": DAILY_RAW_VOLUME,
    "previous_day_volume": PREVIOUS_DAY_VOLUME,
    "join_daily_volumes": JOIN_DAILY_VOLUMES,
    "reconcile_raw_flat": RECONCILE_RAW_FLAT,
    "raw_flat_audit": RAW_FLAT_AUDIT,
    "check_null_anchor": CHECK_NULL_ANCHOR,
    "check_grain": CHECK_GRAIN,
    "check_rate_upper_bound": CHECK_RATE_UPPER_BOUND,
    "check_segment_totals": CHECK_SEGMENT_TOTALS,
    "check_segment_sum": CHECK_SEGMENT_SUM,
    "check_segment_containment": CHECK_SEGMENT_CONTAINMENT,
    "check_rate_bounds": CHECK_RATE_BOUNDS,
    "mart_layer_checks": MART_LAYER_CHECKS,
    "int_layer_checks": INT_LAYER_CHECKS,
    "mart_check_suite": MART_CHECK_SUITE,
    "union_violations": MART_CHECK_SUITE,
    "participation_rate": PARTICIPATION_RATE,
    "completion_rate": COMPLETION_RATE,
    "observed_dates": OBSERVED_DATES,
    "dimension_spine": DIMENSION_SPINE,
    "project_event_fields": PROJECT_EVENT_FIELDS,
    "flatten_params": FLATTEN_PARAMS,
}

# Per-stage views of the anchored hits and sessions -------------------------

HIT_COLUMNS = "upid, event_date, event_ts, event_name, device_category, ga_session_id, page_location, Click_Classes, traffic_source"
ANCHORED_COLUMNS = (
    "event_date, event_ts, event_name, page_location, splited_page_location, Click_Classes, "
    "utm_source, device_category, user_unique_session_id, anchor_event_page"
)

STRIP_URL_QUERY = "WITH " + HITS + f"\nSELECT {HIT_COLUMNS}, splited_page_location FROM fields"
EXTRACT_UTM_SOURCE = "WITH " + HITS + f"\nSELECT {HIT_COLUMNS}, utm_source FROM fields"
SESSION_KEY = "WITH " + HITS + f"\nSELECT {HIT_COLUMNS}, user_unique_session_id FROM fields"
MARK_ANCHORS = "WITH " + HITS + f"\nSELECT {HIT_COLUMNS}, candidate FROM fields"
FILTER_ANCHORED = ATTRIBUTE_TO_ANCHOR + " WHERE anchor_event_page IS NOT NULL"

CLASSIFY_STEPS = (
    "WITH " + HITS + f"\nSELECT {ANCHORED_COLUMNS}, "
    + ", ".join(f"coalesce({STEP_SQL[s.name]}, FALSE) AS is_{s.name}" for s in SPEC.steps)
    + " FROM anchored"
)
CLASSIFY_CLICKS = (
    "WITH " + HITS + f"\nSELECT {ANCHORED_COLUMNS}, "
    + ", ".join(f"coalesce({CLICK_SQL[c.name]}, FALSE) AS is_{c.name}" for c in SPEC.clicks)
    + " FROM anchored"
)
VISIT_COLUMNS = "event_date, device_category, user_unique_session_id, page_location, anchor_event_page, splited_page_location"
DISTINCT_VISITS = "WITH " + HITS + f"\nSELECT DISTINCT {VISIT_COLUMNS} FROM anchored"

_FLAGS = _with(HITS, FLAG_PARTS, _flags("model"))
SESSION_DEVICE = _FLAGS + "\nSELECT user_unique_session_id, device_category FROM flags"
FLAG_LOGIN_AFTER_ANCHOR = _FLAGS + "\nSELECT user_unique_session_id, is_logged_in_at_official_events FROM flags"
FLAG_REGISTERED_AFTER_ANCHOR = _FLAGS + "\nSELECT user_unique_session_id, is_registered_at_official_events FROM flags"
ENTRANCE_SOURCE = _FLAGS + "\nSELECT user_unique_session_id, entrance_source FROM flags"
ENTRANCE_SOURCE_ANY_PAGE = SESSION_FLAGS_SCRIPT.replace("SELECT * FROM flags", "SELECT user_unique_session_id, entrance_source FROM flags")
ASSIGN_SEGMENTS = _FLAGS + "\nSELECT user_unique_session_id, " + ", ".join(
    f"coalesce({SEGMENT_SQL[g.name]}, FALSE) AS seg_{g.name}" for g in SPEC.segments
) + " FROM flags"
SOURCE_RULE_DIFF = _with(HITS, FLAG_PARTS) + """
SELECT user_unique_session_id,
       CASE WHEN model_x THEN 'X' WHEN model_insta THEN 'instagram' ELSE 'Organic' END AS entrance_source,
       CASE WHEN script_x THEN 'X' WHEN script_insta THEN 'instagram' ELSE 'Organic' END AS entrance_source_script
FROM parts
WHERE (CASE WHEN model_x THEN 'X' WHEN model_insta THEN 'instagram' ELSE 'Organic' END)
   <> (CASE WHEN script_x THEN 'X' WHEN script_insta THEN 'instagram' ELSE 'Organic' END)"""
VISITS_WITH_FLAGS = _FLAGS + f"""
SELECT v.*, f.device_category AS session_device_category, f.is_logged_in_at_official_events,
       f.is_registered_at_official_events, f.entrance_source
FROM (SELECT DISTINCT {VISIT_COLUMNS} FROM anchored) v
JOIN flags f ON v.user_unique_session_id = f.user_unique_session_id
WHERE v.anchor_event_page IS NOT NULL"""
EVENTS_WITH_FLAGS = _FLAGS + f"""
SELECT {', '.join('a.' + c.strip() for c in ANCHORED_COLUMNS.split(','))},
       f.device_category AS session_device_category, f.is_logged_in_at_official_events,
       f.is_registered_at_official_events, f.entrance_source
FROM anchored a LEFT JOIN flags f ON a.user_unique_session_id = f.user_unique_session_id
WHERE a.anchor_event_page IS NOT NULL"""

# Report stages ------------------------------------------------------------

_COUNTS = _with(HITS, FLAG_PARTS, _flags("model"), _session_counts(), _click_counts())
_SESSION_COLS = ", ".join(f"s.{g}_{st}_session" for g, st in SESSION_MEASURES)
_CLICK_COLS = ", ".join(f"c.Click_{g}_{cl}" for g, cl in CLICK_MEASURES)
_SPINE = """spine AS (
  SELECT d.event_date, sm.entrance_source, dm.device_category
  FROM (SELECT DISTINCT event_date FROM flat_params) d CROSS JOIN source_master sm CROSS JOIN device_master dm
)"""
_DENSE = f"""dense AS (
  SELECT sp.event_date, sp.entrance_source, s.event_page_location, sp.device_category, {_SESSION_COLS}
  FROM spine sp LEFT JOIN session_counts s
    ON sp.event_date = s.event_date AND sp.entrance_source = s.entrance_source AND sp.device_category = s.device_category
)"""
_ATTACHED = f"""attached AS (
  SELECT dense.*, {_CLICK_COLS}
  FROM dense LEFT JOIN click_counts c
    ON dense.event_date = c.event_date AND dense.entrance_source = c.entrance_source
   AND dense.event_page_location = c.event_page_location AND dense.device_category = c.device_category
)"""
DENSIFY = _COUNTS + ",\n" + _SPINE + ",\n" + _DENSE + "\nSELECT * FROM dense"
ATTACH_CLICK_COUNTS = _COUNTS + ",\n" + _SPINE + ",\n" + _DENSE + ",\n" + _ATTACHED + "\nSELECT * FROM attached"
_SESSION_ORDER = [f"{g}_{s}_session" for g, s in SESSION_MEASURES] + [f"Click_{g}_{c}" for g, c in CLICK_MEASURES]
ZERO_FILL = (
    _COUNTS + ",\n" + _SPINE + ",\n" + _DENSE + ",\n" + _ATTACHED
    + f"\nSELECT {KEYS}, " + ", ".join(f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in _SESSION_ORDER) + " FROM attached"
)
SOURCE_DIMENSION = "SELECT entrance_source FROM source_master"
DEVICE_DIMENSION = "SELECT device_category FROM device_master"
CONFORM_SCHEMA = "SELECT " + ", ".join([*KEYS.split(", "), *COUNT_COLUMNS, *RATE_COLUMNS]) + " FROM funnel_mart"
ORDER_BY_DATE = f"""
SELECT {KEYS}, CAST(row_number() OVER (ORDER BY event_date, entrance_source, event_page_location NULLS FIRST, device_category) AS BIGINT) AS row_position
FROM funnel_mart"""

# Export and flat table ----------------------------------------------------

WINDOW_LO, WINDOW_HI = f"({AS_OF} - 7)", f"({AS_OF} - 2)"
SHARD_IN_WINDOW = f"{VALID_DATE.format(c='shard_date')} BETWEEN {WINDOW_LO} AND {WINDOW_HI}"
SCAN_DATE_SHARDS = f"SELECT * FROM export_events WHERE {SHARD_IN_WINDOW}"
SCAN_FLAT_RANGE = "SELECT * FROM flat_params"

_FLAT_COLUMNS = (
    "event_date, upid, event_name, device_category, event_ts, params_key, string_value, int_value, "
    "float_value, double_value, traffic_source_name, traffic_source_medium, traffic_source_source"
)
_WINDOW_FLATTENED = FLATTEN_PARAMS.replace(
    f"FROM export_events WHERE {VALID_DATE.format(c='event_date')} IS NOT NULL",
    f"FROM export_events WHERE {VALID_DATE.format(c='event_date')} IS NOT NULL AND {SHARD_IN_WINDOW}",
)
REFRESH_FLAT = f"""
SELECT {_FLAT_COLUMNS} FROM flat_params WHERE NOT (event_date BETWEEN {WINDOW_LO} AND {WINDOW_HI})
UNION ALL
SELECT {_FLAT_COLUMNS} FROM ({_WINDOW_FLATTENED}) n"""

VALIDATE_EXPORT_SHARDS = "\nUNION ALL\n".join(
    f"SELECT shard_date, event_date, event_timestamp, event_name, user_pseudo_id, '{rule}' AS rule FROM export_events WHERE coalesce({cond}, FALSE)"
    for rule, cond in [
        ("bad_event_date", f"{VALID_DATE.format(c='event_date')} IS NULL"),
        ("shard_mismatch", f"{VALID_DATE.format(c='event_date')} IS NOT NULL AND event_date <> shard_date"),
        ("no_timestamp", "event_timestamp IS NULL"),
        ("no_params", "coalesce(len(event_params), 0) = 0"),
        ("no_session_id", "NOT coalesce(len(list_filter(event_params, lambda p: p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL)) > 0, FALSE)"),
        ("no_user", "user_pseudo_id IS NULL"),
    ]
)

LATE_HIT_LOSS = f"""
SELECT d AS event_date, CAST(count(*) AS BIGINT) AS hits,
       CAST(count_if(coalesce(up > epoch_us(CAST(d + 7 AS TIMESTAMP)), FALSE)) AS BIGINT) AS lost_hits,
       CAST(coalesce(sum(CASE WHEN coalesce(up > epoch_us(CAST(d + 7 AS TIMESTAMP)), FALSE)
                              THEN coalesce(len(event_params), 0) END), 0) AS BIGINT) AS lost_params
FROM (SELECT {VALID_DATE.format(c='event_date')} AS d, event_timestamp + event_server_timestamp_offset AS up, event_params
      FROM export_events) x
WHERE d IS NOT NULL
GROUP BY d"""

# Stored report refreshes --------------------------------------------------

_MART_COLUMNS = ", ".join([*KEYS.split(", "), *COUNT_COLUMNS, *RATE_COLUMNS])
_NEW_IN_WINDOW = f"SELECT * FROM ({ATTRIBUTION_MART}) m WHERE event_date BETWEEN {WINDOW_LO} AND {WINDOW_HI}"

OVERWRITE_PARTITIONS = f"""
WITH new_rows AS ({_NEW_IN_WINDOW})
SELECT {_MART_COLUMNS} FROM funnel_mart WHERE event_date NOT IN (SELECT event_date FROM new_rows)
UNION ALL SELECT {_MART_COLUMNS} FROM new_rows"""
REFRESH_MART_INCREMENTAL = OVERWRITE_PARTITIONS

REPLACE_DATE_RANGE = f"""
SELECT {_MART_COLUMNS} FROM funnel_mart WHERE NOT (event_date BETWEEN {WINDOW_LO} AND {WINDOW_HI})
UNION ALL SELECT {_MART_COLUMNS} FROM ({_NEW_IN_WINDOW}) n"""

UPSERT_MART_BY_GRAIN = f"""
WITH new_rows AS ({_NEW_IN_WINDOW})
SELECT {_MART_COLUMNS} FROM funnel_mart s
WHERE NOT EXISTS (
  SELECT 1 FROM new_rows n
  WHERE n.event_date IS NOT DISTINCT FROM s.event_date AND n.entrance_source IS NOT DISTINCT FROM s.entrance_source
    AND n.event_page_location IS NOT DISTINCT FROM s.event_page_location AND n.device_category IS NOT DISTINCT FROM s.device_category)
UNION ALL SELECT {_MART_COLUMNS} FROM new_rows"""

WRITE_CLUSTERED = ATTRIBUTION_MART

_WINDOW_FLAT = f"win_flat AS (SELECT * FROM flat_params WHERE event_date BETWEEN {WINDOW_LO} AND {WINDOW_HI}),"
REFRESH_MART_WINDOW = f"""
SELECT {_MART_COLUMNS} FROM funnel_mart WHERE NOT (event_date BETWEEN {WINDOW_LO} AND {WINDOW_HI})
UNION ALL SELECT {_MART_COLUMNS} FROM ({_mart("script", "win_flat", _WINDOW_FLAT)}) n"""

_NEW_FLAT = f"new_flat AS ({REFRESH_FLAT}),"
DAILY_REFRESH_RUN = f"""
WITH new_rows AS (
  SELECT * FROM ({_mart("model", "new_flat", _NEW_FLAT)}) m WHERE event_date BETWEEN {WINDOW_LO} AND {WINDOW_HI})
SELECT {_MART_COLUMNS} FROM funnel_mart WHERE event_date NOT IN (SELECT event_date FROM new_rows)
UNION ALL SELECT {_MART_COLUMNS} FROM new_rows"""

QUERIES.update(
    {
        "strip_url_query": STRIP_URL_QUERY,
        "extract_utm_source": EXTRACT_UTM_SOURCE,
        "session_key": SESSION_KEY,
        "mark_anchors": MARK_ANCHORS,
        "filter_anchored": FILTER_ANCHORED,
        "classify_steps": CLASSIFY_STEPS,
        "classify_clicks": CLASSIFY_CLICKS,
        "distinct_visits": DISTINCT_VISITS,
        "session_device": SESSION_DEVICE,
        "flag_login_after_anchor": FLAG_LOGIN_AFTER_ANCHOR,
        "flag_registered_after_anchor": FLAG_REGISTERED_AFTER_ANCHOR,
        "entrance_source": ENTRANCE_SOURCE,
        "entrance_source_any_page": ENTRANCE_SOURCE_ANY_PAGE,
        "assign_segments": ASSIGN_SEGMENTS,
        "source_rule_diff": SOURCE_RULE_DIFF,
        "visits_with_flags": VISITS_WITH_FLAGS,
        "events_with_flags": EVENTS_WITH_FLAGS,
        "densify": DENSIFY,
        "attach_click_counts": ATTACH_CLICK_COUNTS,
        "zero_fill": ZERO_FILL,
        "source_dimension": SOURCE_DIMENSION,
        "device_dimension": DEVICE_DIMENSION,
        "conform_schema": CONFORM_SCHEMA,
        "order_by_date": ORDER_BY_DATE,
        "scan_date_shards": SCAN_DATE_SHARDS,
        "scan_flat_range": SCAN_FLAT_RANGE,
        "refresh_flat": REFRESH_FLAT,
        "validate_export_shards": VALIDATE_EXPORT_SHARDS,
        "late_hit_loss": LATE_HIT_LOSS,
        "overwrite_partitions": OVERWRITE_PARTITIONS,
        "refresh_mart_incremental": REFRESH_MART_INCREMENTAL,
        "replace_date_range": REPLACE_DATE_RANGE,
        "upsert_mart_by_grain": UPSERT_MART_BY_GRAIN,
        "write_clustered": WRITE_CLUSTERED,
        "refresh_mart_window": REFRESH_MART_WINDOW,
        "daily_refresh_run": DAILY_REFRESH_RUN,
    }
)

# Streams: the batch definitions over the flattened export ------------------

_EXPORT_FLAT = f"export_flat AS ({FLATTEN_PARAMS}),"
STREAM_FLATTEN_PARAMS = FLATTEN_PARAMS
STREAM_ANCHOR_ATTRIBUTION = "WITH " + _EXPORT_FLAT + HITS.replace("FROM flat_params", "FROM export_flat") + "\n" + ANCHORED_SELECT
STREAM_SESSION_FLAGS = (
    "WITH " + _EXPORT_FLAT + ",".join([HITS.replace("FROM flat_params", "FROM export_flat"), FLAG_PARTS, _flags("model")])
    + "\nSELECT * FROM flags"
)
STREAM_DAILY_CLICK_COUNTS = f"""
WITH rows AS (
  SELECT user_pseudo_id, {VALID_DATE.format(c='event_date')} AS d, event_timestamp, event_name,
         max(list_max(list_transform(list_filter(event_params, lambda p: p.key = 'Click_Classes'), lambda p: p.value.string_value))) AS Click_Classes
  FROM export_events
  WHERE {VALID_DATE.format(c='event_date')} IS NOT NULL
    AND (event_server_timestamp_offset IS NULL
         OR coalesce(event_timestamp + event_server_timestamp_offset
                     < epoch_us(CAST({VALID_DATE.format(c='event_date')} + 3 AS TIMESTAMP) - INTERVAL 9 HOUR), FALSE))
  GROUP BY user_pseudo_id, d, event_timestamp, event_name
),
kinds AS (
  SELECT d, 'event_participation' AS click FROM rows WHERE coalesce({CLICK_SQL['event_participation']}, FALSE)
  UNION ALL
  SELECT d, 'questionnaire_complete_event_participation' FROM rows WHERE coalesce({CLICK_SQL['questionnaire_complete_event_participation']}, FALSE)
  UNION ALL
  SELECT d, 'googleform_event_participation' FROM rows WHERE coalesce({CLICK_SQL['googleform_event_participation']}, FALSE)
)
SELECT d AS event_date, click, CAST(count(*) AS BIGINT) AS clicks FROM kinds GROUP BY d, click"""

QUERIES.update(
    {
        "stream_flatten_params": STREAM_FLATTEN_PARAMS,
        "stream_anchor_attribution": STREAM_ANCHOR_ATTRIBUTION,
        "stream_session_flags": STREAM_SESSION_FLAGS,
        "stream_daily_click_counts": STREAM_DAILY_CLICK_COUNTS,
    }
)

# Window edge loss: the script report over all history against the report
# over the window's rows only, per key and count column.

_COUNT_LIST = ", ".join(COUNT_COLUMNS)
WINDOW_EDGE_LOSS = f"""
WITH full_rows AS (
  SELECT * FROM ({ATTRIBUTION_MART_SCRIPT_RULES}) m WHERE event_date BETWEEN {WINDOW_LO} AND {WINDOW_HI}
),
window_rows AS (
  SELECT * FROM ({_mart("script", "win_flat", _WINDOW_FLAT)}) n
),
long_rows AS (
  SELECT {KEYS}, measure, value, 'full' AS side FROM (UNPIVOT (SELECT {KEYS}, {_COUNT_LIST} FROM full_rows) ON {_COUNT_LIST} INTO NAME measure VALUE value)
  UNION ALL
  SELECT {KEYS}, measure, value, 'window' AS side FROM (UNPIVOT (SELECT {KEYS}, {_COUNT_LIST} FROM window_rows) ON {_COUNT_LIST} INTO NAME measure VALUE value)
)
SELECT {KEYS}, measure,
       CAST(coalesce(sum(CASE WHEN side = 'full' THEN value END), 0) AS BIGINT) AS full_value,
       CAST(coalesce(sum(CASE WHEN side = 'window' THEN value END), 0) AS BIGINT) AS window_value
FROM long_rows
GROUP BY {KEYS}, measure
HAVING coalesce(sum(CASE WHEN side = 'full' THEN value END), 0) <> coalesce(sum(CASE WHEN side = 'window' THEN value END), 0)"""

QUERIES["window_edge_loss"] = WINDOW_EDGE_LOSS

SOURCE_MIX_BY_DEVICE = _FLAGS + """
SELECT d.event_date, f.device_category, count(*) AS sessions,
       count_if(f.entrance_source = 'X') / count(*) AS x_share,
       count_if(f.entrance_source = 'instagram') / count(*) AS instagram_share,
       count_if(f.entrance_source = 'Organic') / count(*) AS organic_share
FROM (SELECT DISTINCT event_date, user_unique_session_id FROM anchored) d
JOIN flags f USING (user_unique_session_id)
GROUP BY d.event_date, f.device_category"""

LANDING_PAGE_TREND = """
WITH report AS (
  SELECT DISTINCT *, (SELECT max(event_date) FROM funnel_mart) AS newest FROM funnel_mart
),
pages AS (
  SELECT DISTINCT event_page_location, newest FROM report
  WHERE event_page_location IS NOT NULL AND event_date > newest - 28
),
weeks AS (
  SELECT p.event_page_location, w.range AS back, CAST(p.newest - CAST(7 * w.range + 6 AS INTEGER) AS DATE) AS week_start,
         CAST(coalesce(sum(r.All_official_events_session), 0) AS BIGINT) AS s,
         CAST(coalesce(sum(r.All_questionnaire_entrance_session), 0) AS BIGINT) AS e
  FROM pages p CROSS JOIN range(5) w
  LEFT JOIN report r ON r.event_page_location = p.event_page_location
    AND r.event_date BETWEEN p.newest - CAST(7 * w.range + 6 AS INTEGER) AND p.newest - CAST(7 * w.range AS INTEGER)
  GROUP BY ALL
),
rated AS (
  SELECT *, CASE WHEN s = 0 THEN 0.0::DOUBLE ELSE ((2 * e * 10000 + s) // (2 * s)) / 10000.0::DOUBLE END AS rate FROM weeks
)
SELECT a.event_page_location, a.week_start, a.s AS sessions, a.e AS survey_entrances, a.rate AS participation_rate,
       a.s - b.s AS sessions_change, a.e - b.e AS survey_entrances_change, a.rate - b.rate AS participation_rate_change
FROM rated a JOIN rated b ON a.event_page_location = b.event_page_location AND b.back = a.back + 1"""

_VIEWS = ["pivot_params", "attribute_to_anchor", "session_flags", "funnel_session_counts", "click_counts", "observed_dates"]
PUBLISH_VIEWS = "\nUNION ALL\n".join(
    [f"SELECT '{v}' AS view_name, count(*) AS row_count FROM ({QUERIES[v]}) t" for v in _VIEWS]
    + [f"SELECT '{v}_dimension', count(DISTINCT {c}) FROM {v}_master" for v, c in (("source", "entrance_source"), ("device", "device_category"))]
)

QUERIES |= {
    "source_mix_by_device": SOURCE_MIX_BY_DEVICE,
    "landing_page_trend": LANDING_PAGE_TREND,
    "publish_views": PUBLISH_VIEWS,
}

# What visitors do under each landing page ----------------------------------

_MET = STEP_SQL | CLICK_SQL
_ORDER = """ORDER BY event_ts ASC NULLS FIRST, (candidate IS NOT NULL) DESC, event_name ASC NULLS FIRST, event_date ASC NULLS FIRST"""
_CREDITED = f"""
credited AS (
  SELECT *, row_number() OVER (PARTITION BY user_unique_session_id {_ORDER}) AS place,
         {", ".join(f"coalesce({sql}, FALSE) AS met_{name}" for name, sql in _MET.items())}
  FROM anchored WHERE user_unique_session_id IS NOT NULL AND anchor_event_page IS NOT NULL
)"""


def _reached(k: int) -> str:
    """Per session and page, the earliest time at which step k (from 0) is reached in order."""
    before = f"JOIN reached_{k - 1} b USING (user_unique_session_id, anchor_event_page) WHERE h.event_ts >= b.reached_at AND" if k else "WHERE"
    return f"""
reached_{k} AS (
  SELECT user_unique_session_id, anchor_event_page, min(h.event_ts) AS reached_at FROM credited h {before} met_{SPEC.path[k]} GROUP BY ALL
)"""


_STEPS = "\nUNION ALL\n".join(
    f"SELECT anchor_event_page, {k} AS k, '{name}' AS step, count(reached_at) AS sessions "
    f"FROM (SELECT DISTINCT anchor_event_page FROM credited WHERE event_ts IS NOT NULL) p LEFT JOIN reached_{k} USING (anchor_event_page) GROUP BY ALL"
    for k, name in enumerate(SPEC.path)
)
ORDERED_FUNNEL = (
    _with(HITS, _CREDITED, *(_reached(k) for k in range(len(SPEC.path))))
    + f""", steps AS ({_STEPS})
SELECT anchor_event_page AS event_page_location, CAST(k + 1 AS BIGINT) AS step_no, step, sessions,
       CASE WHEN k = 0 THEN 1.0::DOUBLE WHEN before = 0 THEN 0.0::DOUBLE ELSE sessions / before END AS share_of_previous
FROM (SELECT *, lag(sessions) OVER (PARTITION BY anchor_event_page ORDER BY k) AS before FROM steps) s"""
)

ATTRIBUTION_INTERVALS = (
    _with(HITS, _CREDITED)
    + """, marked AS (
  SELECT *, lag(anchor_event_page) OVER (PARTITION BY user_unique_session_id ORDER BY place) IS DISTINCT FROM anchor_event_page AS starts FROM credited
), numbered AS (
  SELECT *, CAST(count_if(starts) OVER (PARTITION BY user_unique_session_id ORDER BY place) AS BIGINT) AS interval_no FROM marked
)
SELECT user_unique_session_id, interval_no, anchor_event_page AS event_page_location, min(event_ts) AS started_at, max(event_ts) AS ended_at,
       count(*) AS hits, bool_or(met_questionnaire_entrance) AS entered_survey, bool_or(met_questionnaire_complete) AS completed_survey,
       CAST(count_if(met_event_participation) AS BIGINT) AS participation_clicks
FROM numbered GROUP BY user_unique_session_id, interval_no, anchor_event_page"""
)

LANDING_CREDIT_MODELS = (
    _with(HITS, _CREDITED)
    + """, conversions AS (
  SELECT user_unique_session_id, min(place) AS conversion FROM credited WHERE met_questionnaire_complete GROUP BY ALL
), touches AS (
  SELECT user_unique_session_id, anchor_event_page, min(place) AS first_place, bool_or(place = conversion) AS is_last
  FROM credited JOIN conversions USING (user_unique_session_id) WHERE place <= conversion GROUP BY ALL
), shared AS (
  SELECT *, count(*) OVER s AS n, min(first_place) OVER s AS earliest FROM touches WINDOW s AS (PARTITION BY user_unique_session_id)
)
SELECT anchor_event_page AS event_page_location, CAST(count_if(first_place = earliest) AS BIGINT) AS first_touch,
       CAST(count_if(is_last) AS BIGINT) AS last_touch, sum(1 / n) AS linear
FROM shared GROUP BY anchor_event_page"""
)

QUERIES |= {
    "ordered_funnel": ORDERED_FUNNEL,
    "attribution_intervals": ATTRIBUTION_INTERVALS,
    "landing_credit_models": LANDING_CREDIT_MODELS,
}

# Repairs --------------------------------------------------------------------

_REPAIRED = f"""
given AS ({FLATTEN_PARAMS}),
faulty AS (
  SELECT g.event_date FROM (SELECT event_date, count(*) AS n FROM given GROUP BY event_date) g
  LEFT JOIN (SELECT event_date, count(*) AS n FROM flat_params GROUP BY event_date) s ON g.event_date = s.event_date
  WHERE g.n IS DISTINCT FROM s.n
),
repaired AS (
  SELECT * FROM flat_params WHERE event_date NOT IN (FROM faulty)
  UNION ALL BY NAME SELECT * FROM given WHERE event_date IN (FROM faulty)
)"""
REPAIR_FLAT_LOADS = f"WITH {_REPAIRED} SELECT * FROM repaired"

REPAIR_REPORT = f"""
WITH {_REPAIRED},
before AS ({ATTRIBUTION_MART}),
after AS ({_mart("model", "repaired")}),
stale AS (
  SELECT event_date FROM (FROM before EXCEPT ALL FROM after) UNION SELECT event_date FROM (FROM after EXCEPT ALL FROM before)
)
SELECT * FROM funnel_mart WHERE event_date NOT IN (FROM stale)
UNION ALL BY NAME SELECT * FROM after WHERE event_date IN (FROM stale)"""

QUERIES |= {"repair_flat_loads": REPAIR_FLAT_LOADS, "repair_report": REPAIR_REPORT}

# Visitors -------------------------------------------------------------------

VISITOR_RETENTION = (
    _with(HITS, FLAG_PARTS, _flags("model"))
    + """, visits AS (
  SELECT upid, user_unique_session_id, min(event_date) AS day, min(event_ts) AS began FROM anchored WHERE user_unique_session_id IS NOT NULL GROUP BY ALL
), placed AS (
  SELECT v.*, entrance_source, row_number() OVER (PARTITION BY upid ORDER BY day, began NULLS FIRST, user_unique_session_id) AS n
  FROM visits v JOIN flags USING (user_unique_session_id)
), cohorts AS (
  SELECT upid, CAST(date_trunc('week', day) AS DATE) AS cohort_week, entrance_source AS first_source FROM placed WHERE n = 1
), grid AS (
  SELECT cohort_week, first_source, count(*) AS visitors,
         unnest(range(0, 1 + date_diff('day', cohort_week, (SELECT CAST(date_trunc('week', max(day)) AS DATE) FROM visits)) // 7)) AS weeks_later
  FROM cohorts GROUP BY cohort_week, first_source
), back AS (
  SELECT cohort_week, first_source, date_diff('day', cohort_week, CAST(date_trunc('week', day) AS DATE)) // 7 AS weeks_later, count(DISTINCT upid) AS returned
  FROM visits JOIN cohorts USING (upid) GROUP BY ALL
)
SELECT cohort_week, first_source, weeks_later, visitors, coalesce(returned, 0) AS returned, coalesce(returned, 0) / visitors AS return_rate
FROM grid LEFT JOIN back USING (cohort_week, first_source, weeks_later)"""
)

RELATED_EVENTS = (
    _with(HITS)
    + """, viewed AS (
  SELECT DISTINCT upid, regexp_extract(split_part(page_location, '?', 1), 'official-events/([0-9]+)', 1) AS event_id
  FROM hits WHERE upid IS NOT NULL AND regexp_matches(split_part(page_location, '?', 1), 'official-events/[0-9]')
), sizes AS (
  SELECT event_id, count(*) AS n FROM viewed GROUP BY event_id
), pairs AS (
  SELECT a.event_id, b.event_id AS related_event_id, count(*) AS shared_visitors
  FROM viewed a JOIN viewed b ON a.upid = b.upid AND a.event_id <> b.event_id GROUP BY ALL
), rated AS (
  SELECT p.*, shared_visitors / (s.n + r.n - shared_visitors) AS similarity
  FROM pairs p JOIN sizes s ON p.event_id = s.event_id JOIN sizes r ON p.related_event_id = r.event_id
)
SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY similarity DESC, shared_visitors DESC, related_event_id) AS position,
       related_event_id, shared_visitors, similarity
FROM rated QUALIFY position <= 10"""
)

QUERIES |= {"visitor_retention": VISITOR_RETENTION, "related_events": RELATED_EVENTS}
