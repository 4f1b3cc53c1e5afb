"""Session attributes: device, login and registration state at landing, and
entrance source.

Attributes look at the whole session, so a later hit can relabel earlier
ones. They are built from per-hit parts that combine with ``min`` and
``max`` only. The parts can therefore be reduced in any grouping first
(map-side, or per time slice of a session) and combined later, and the
result is the same. That lets a session of any size be classified without
gathering it in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.spec import PRESET, AttributionSpec, Segment

KEY = "user_unique_session_id"


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def hit_parts(spec: AttributionSpec = PRESET) -> dict[str, tuple[str, Column]]:
    """Per-hit parts of the session attributes, each with how it combines.

    ``_v``, ``_l``, ``_r``: the hit time when the URL is a landing, login or
    registration page (NULL otherwise). ``_m{i}`` / ``_s{i}``: whether the
    hit meets source rule i under the model's or the script's reading.
    """
    url, utm, ts = F.col("page_location"), F.col("utm_source"), F.col("event_ts")
    landing = F.coalesce(url.contains(spec.landing_contains), F.lit(False))
    parts: dict[str, tuple[str, Column]] = {
        "_dev": ("min", F.col("device_category")),
        "_v": ("min", F.when(landing, ts)),
        "_l": ("min", F.when(url.contains(spec.login_contains), ts)),
        "_r": ("min", F.when(url.contains(spec.registration_contains), ts)),
    }
    for i, rule in enumerate(spec.source_rules):
        on_url = F.coalesce(_any([url.contains(s) for s in rule.url_contains]), F.lit(False))
        on_utm = F.coalesce(utm.isin(*rule.utm_values), F.lit(False))
        parts[f"_m{i}"] = ("max", landing & (on_url | on_utm))
        parts[f"_s{i}"] = ("max", (landing & on_url) | on_utm)
    return parts


def combine(kind: str, c: Column) -> Column:
    return F.min(c) if kind == "min" else F.max(c)


def part_aggregates(spec: AttributionSpec = PRESET, reduced: bool = False) -> list[Column]:
    """Aggregates of the parts over hits, or, with ``reduced``, over rows
    that already hold reduced part columns of the same names."""
    return [combine(kind, F.col(name) if reduced else expr).alias(name) for name, (kind, expr) in hit_parts(spec).items()]


def login_flag() -> Column:
    v, l_ = F.col("_v"), F.col("_l")
    return F.when(v.isNotNull() & l_.isNotNull() & (l_ >= v), F.lit(1)).otherwise(F.lit(0)).cast("long")


def registered_flag() -> Column:
    v = F.col("_v")
    m = F.least(F.col("_l"), F.col("_r"))
    return F.when(v.isNotNull() & m.isNotNull() & (m >= v), F.lit(1)).otherwise(F.lit(0)).cast("long")


def source_of(spec: AttributionSpec = PRESET, rules: str = "model") -> Column:
    """First rule met by any hit of the session wins; rule order, not time."""
    prefix = "_m" if rules == "model" else "_s"
    if rules not in ("model", "script"):
        raise ValueError("rules must be 'model' or 'script'")
    out = None
    for i, rule in enumerate(spec.source_rules):
        cond = F.coalesce(F.col(f"{prefix}{i}"), F.lit(False))
        out = F.when(cond, F.lit(rule.source)) if out is None else out.when(cond, F.lit(rule.source))
    return F.lit(spec.default_source) if out is None else out.otherwise(F.lit(spec.default_source))


def flag_columns(spec: AttributionSpec = PRESET, rules: str = "model") -> list[Column]:
    return [
        F.col("_dev").alias("device_category"),
        login_flag().alias("is_logged_in_at_official_events"),
        registered_flag().alias("is_registered_at_official_events"),
        source_of(spec, rules).alias("entrance_source"),
    ]


def session_flags(hits: DataFrame, spec: AttributionSpec = PRESET, rules: str = "model") -> DataFrame:
    """One row per session key of the hits (the NULL key as one session).

    ``hits`` carries ``page_location``, ``utm_source``, ``event_ts``,
    ``device_category`` and ``user_unique_session_id``. A grouped aggregate
    with map-side combining: a hot session costs one row per map task.
    """
    return hits.groupBy(KEY).agg(*part_aggregates(spec)).select(KEY, *flag_columns(spec, rules))


def source_mix_by_device(hits: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Sessions and the share of each entrance source, per date and session device.

    A session counts on every date on which it has a hit. Its dates are gathered in
    the aggregate that finds its attributes, so the hits are read and shuffled once.
    """
    dated = (
        hits.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(*part_aggregates(spec), F.collect_set("event_date").alias("dates"))
        .select("dates", *flag_columns(spec, "model"))
        .select(F.explode("dates").alias("event_date"), "device_category", "entrance_source")
    )
    share = lambda source: F.count_if(F.col("entrance_source") == source) / F.count("*")
    return dated.groupBy("event_date", "device_category").agg(
        F.count("*").alias("sessions"),
        share("X").alias("x_share"),
        share("instagram").alias("instagram_share"),
        share("Organic").alias("organic_share"),
    )


def session_device(flags: DataFrame) -> DataFrame:
    return flags.select(KEY, "device_category")


def flag_login_after_anchor(flags: DataFrame) -> DataFrame:
    return flags.select(KEY, "is_logged_in_at_official_events")


def flag_registered_after_anchor(flags: DataFrame) -> DataFrame:
    return flags.select(KEY, "is_registered_at_official_events")


def entrance_source(flags: DataFrame) -> DataFrame:
    return flags.select(KEY, "entrance_source")


def segment_condition(seg: Segment, login: Column, registered: Column) -> Column:
    """Whether a session with these flags is in the segment (NULL flags: no)."""
    cond = F.lit(True)
    if seg.login_flag is not None:
        cond = cond & (login == F.lit(seg.login_flag))
    if seg.registered_flag is not None:
        cond = cond & (registered == F.lit(seg.registered_flag))
    return F.coalesce(cond, F.lit(False))


def assign_segments(flags: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    login, reg = F.col("is_logged_in_at_official_events"), F.col("is_registered_at_official_events")
    return flags.select(KEY, *[segment_condition(g, login, reg).alias(f"seg_{g.name}") for g in spec.segments])


def source_rule_diff(hits: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Sessions whose entrance source differs between the model's and the
    script's rule reading. Both readings come from the same parts, so one
    grouped aggregate gives both without a join."""
    return (
        hits.groupBy(KEY)
        .agg(*part_aggregates(spec))
        .select(
            KEY,
            source_of(spec, "model").alias("entrance_source"),
            source_of(spec, "script").alias("entrance_source_script"),
        )
        .where(F.col("entrance_source") != F.col("entrance_source_script"))
    )


# Session sizes, in buckets of hits per session: 1, 2-5, 6-20, 21-100, 101-1000, more.
SIZE_BOUNDS = (1, 5, 20, 100, 1000)


def session_length_profile(hits: DataFrame, slice_micros: int = PRESET.slice_micros) -> DataFrame:
    """How long sessions are: per bucket of hits per session, the number of
    sessions and hits, the largest session, and the most time slices and
    hours any session spans. Hits without a session key form the bucket
    ``no_session``. Used to choose the anchor scan's slice width and to see
    how skewed sessions are; two grouped aggregates, both combined map-side.
    """
    us = F.unix_micros(F.col("event_ts"))
    per_session = hits.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct(F.floor(us / F.lit(slice_micros))).alias("slices"),
        ((F.max(us) - F.min(us)) / F.lit(3_600_000_000)).alias("hours"),
    )
    bucket = F.when(F.col(KEY).isNull(), F.lit("no_session"))
    low = 1
    for high in SIZE_BOUNDS:
        label = f"{low}" if low == high else f"{low}-{high}"
        bucket = bucket.when(F.col("hits") <= high, F.lit(label))
        low = high + 1
    bucket = bucket.otherwise(F.lit(f"{low}+"))
    return per_session.groupBy(bucket.alias("hits_per_session")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("hits").cast("long").alias("hits"),
        F.max("hits").cast("long").alias("largest_session_hits"),
        F.max("slices").cast("long").alias("most_slices"),
        F.round(F.max("hours"), 2).alias("longest_hours"),
    )
