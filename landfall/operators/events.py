"""From the nested export to one normalized row per hit.

export --project--> typed event fields
export --flatten--> one row per event parameter (the flat table)
flat   --pivot----> one row per hit with its session id, URL and click classes
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.dates import parse_yyyymmdd
from landfall.functions.url import anchor_candidate, session_key, strip_query, utm_source
from landfall.schemas import HIT_COLUMNS
from landfall.spec import PRESET, AttributionSpec


def _event_fields() -> list[Column]:
    return [
        parse_yyyymmdd(F.col("event_date")).alias("event_date"),
        F.col("user_pseudo_id").alias("upid"),
        F.col("event_name"),
        F.col("device.category").alias("device_category"),
        F.timestamp_micros(F.col("event_timestamp")).alias("event_ts"),
        F.col("traffic_source.name").alias("traffic_source_name"),
        F.col("traffic_source.medium").alias("traffic_source_medium"),
        F.col("traffic_source.source").alias("traffic_source_source"),
    ]


def valid_date_rows(export: DataFrame) -> DataFrame:
    """Export rows whose event_date is an existing ``yyyyMMdd`` date."""
    return export.where(parse_yyyymmdd(F.col("event_date")).isNotNull())


def project_event_fields(export: DataFrame) -> DataFrame:
    """Typed date and timestamp, user id renamed, device and traffic fields
    lifted out of their structs. Rows with an unparseable date are left out."""
    return valid_date_rows(export).select(*_event_fields())


def flatten_params(export: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One flat row per element of ``event_params``.

    ``explode`` (not ``explode_outer``) drops hits whose list is NULL or
    empty, so the output row count equals the total element count. Hits with
    an unparseable date are left out; ``valid_date_rows`` finds them.
    ``carry`` names export columns to keep after the flat columns.
    """
    p = F.col("p")
    return (
        valid_date_rows(export)
        .select(*_event_fields(), *carry, F.explode("event_params").alias("p"))
        .select(
            "event_date",
            "upid",
            "event_name",
            "device_category",
            "event_ts",
            p["key"].alias("params_key"),
            p["value"]["string_value"].alias("string_value"),
            p["value"]["int_value"].alias("int_value"),
            p["value"]["float_value"].alias("float_value"),
            p["value"]["double_value"].alias("double_value"),
            "traffic_source_name",
            "traffic_source_medium",
            "traffic_source_source",
            *carry,
        )
    )


HIT_KEY = ["upid", "event_date", "event_ts", "event_name"]
# Parameter keys read from the string slot by the pivot.
STRING_KEYS = ("page_location", "Click_Classes", "traffic_source_source")


def pivot_params(flat: DataFrame) -> DataFrame:
    """One row per hit ``(upid, event_date, event_ts, event_name)``.

    Each read parameter takes the largest value among the hit's rows with
    that exact key, and the device the smallest non-NULL one. Value slots
    differ in type, so this is a conditional aggregate rather than
    ``pivot``. Repeated flat rows change nothing, and hits sharing all four
    key values merge.

    Largest strings are found by sorting the rows, so these are dealt out by
    hit first: a task then sorts what a shuffle gives it, not all rows that it
    scans, whose number depends on how the files compress.
    """
    key = F.col("params_key")
    # Values of keys the pivot never reads (titles, referrers, ...) are
    # blanked before the shuffle; every row still counts for the device.
    flat = flat.select(
        *HIT_KEY,
        "device_category",
        "params_key",
        F.when(key.isin(*STRING_KEYS), F.col("string_value")).alias("string_value"),
        F.when(key == "ga_session_id", F.col("int_value")).alias("int_value"),
    )

    def largest(k: str, slot: str) -> Column:
        return F.max(F.when(key == k, F.col(slot)))

    return flat.repartition(*HIT_KEY).groupBy(*HIT_KEY).agg(
        F.min("device_category").alias("device_category"),
        largest("ga_session_id", "int_value").alias("ga_session_id"),
        largest("page_location", "string_value").alias("page_location"),
        largest("Click_Classes", "string_value").alias("Click_Classes"),
        largest("traffic_source_source", "string_value").alias("traffic_source"),
    ).select(*HIT_COLUMNS)


def strip_url_query(hits: DataFrame) -> DataFrame:
    return hits.withColumn("splited_page_location", strip_query(F.col("page_location")))


def extract_utm_source(hits: DataFrame) -> DataFrame:
    return hits.withColumn("utm_source", utm_source(F.col("page_location")))


def add_session_key(hits: DataFrame) -> DataFrame:
    return hits.withColumn("user_unique_session_id", session_key(F.col("upid"), F.col("ga_session_id")))


def mark_anchors(hits: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Hits on numbered landing pages carry their URL without query as
    ``candidate``; the pattern sees the query string too."""
    return hits.withColumn("candidate", anchor_candidate(F.col("page_location"), spec.anchor_regex))


def hit_fields(hits: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """All per-hit derived columns at once: stripped URL, utm_source,
    session key and anchor candidate."""
    url = F.col("page_location")
    return hits.withColumns(
        {
            "splited_page_location": strip_query(url),
            "utm_source": utm_source(url),
            "user_unique_session_id": session_key(F.col("upid"), F.col("ga_session_id")),
            "candidate": anchor_candidate(url, spec.anchor_regex),
        }
    )
