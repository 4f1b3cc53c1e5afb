"""Small hand-built inputs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from landfall.schemas import EXPORT_SCHEMA, FLAT_SCHEMA

JST = dt.timezone(dt.timedelta(hours=9))
DAY1 = dt.date(2026, 2, 17)


def hit(user, session, device, day, hhmm, event, url, classes=None):
    """One hit as (upid, session id, device, JST datetime, event, url, classes)."""
    h, m = (int(x) for x in hhmm.split(":"))
    local = dt.datetime.combine(DAY1 + dt.timedelta(days=day - 1), dt.time(h, m), JST)
    return (user, session, device, local, event, url, classes)


CLICK, FORM, VIEW = "OfficialEventsClick", "AfterQuestionnaireGoogleFormClick", "page_view"

# The hand-worked case: 22 hits of six users over two days.
GOLDEN_HITS = [
    hit("u1", 1, "mobile", 1, "10:00", VIEW, "/home"),
    hit("u1", 1, "mobile", 1, "10:01", VIEW, "/official-events/12?utm_source=twitter"),
    hit("u1", 1, "mobile", 1, "10:02", CLICK, "/official-events/12", "participateBtn"),
    hit("u1", 1, "mobile", 1, "10:03", VIEW, "/surveys/7/responses/new"),
    hit("u1", 1, "mobile", 1, "10:04", VIEW, "/surveys/7/responses/55"),
    hit("u1", 1, "mobile", 1, "10:05", CLICK, "/surveys/7/responses/55", "squareBtnM"),
    hit("u1", 1, "mobile", 1, "10:06", VIEW, "/surveys/7/content"),
    hit("u1", 1, "mobile", 1, "10:07", FORM, "/surveys/7/content"),
    hit("u2", 1, "mobile", 1, "11:00", VIEW, "/official-events/12"),
    hit("u2", 1, "mobile", 1, "11:01", VIEW, "/official-events/13"),
    hit("u2", 1, "mobile", 1, "11:02", CLICK, "/official-events/13", "participateBtn"),
    hit("u2", 1, "mobile", 1, "11:03", CLICK, "/official-events/13", "participateBtn"),
    hit("u2", 1, "mobile", 1, "11:04", VIEW, "/users/add"),
    hit("u2", 1, "mobile", 1, "11:05", VIEW, "/surveys/8/responses/new"),
    hit("u3", 1, "desktop", 1, "23:57", VIEW, "/new_users/which"),
    hit("u3", 1, "desktop", 1, "23:58", VIEW, "/official-events/12?utm_source=instagram"),
    hit("u3", 1, "desktop", 2, "00:01", VIEW, "/users/add"),
    hit("u3", 1, "desktop", 2, "00:02", VIEW, "/surveys/7/responses/new"),
    hit("u4", 1, "mobile", 1, "12:00", VIEW, "/users/add?utm_source=x"),
    hit("u4", 1, "mobile", 1, "12:01", VIEW, "/official-events/13"),
    hit("u5", None, "mobile", 1, "13:00", CLICK, "/official-events/12", "participateBtn"),
    hit("u6", 1, "smart tv", 1, "14:00", VIEW, "/official-events/12"),
]


def flat_rows(hits) -> list[tuple]:
    """Flat parameter rows of the hits: session id, URL and click classes."""
    rows = []
    for user, session, device, local, event, url, classes in hits:
        base = (local.date(), user, event, device, local.astimezone(dt.timezone.utc))
        params = [("page_location", url, None)]
        if session is not None:
            params.append(("ga_session_id", None, session))
        if classes is not None:
            params.append(("Click_Classes", classes, None))
        for key, s, i in params:
            rows.append((*base, key, s, i, None, None, "(direct)", "(none)", "(direct)"))
    return rows


def flat_frame(spark: SparkSession, hits) -> DataFrame:
    return spark.createDataFrame(flat_rows(hits), FLAT_SCHEMA)


def export_row(shard, event_date, ts_micros, name, params, user="1.1", device="mobile"):
    """One export row; ``params`` is a list of (key, string, int) or None."""
    plist = None if params is None else [(k, (s, i, None, None)) for k, s, i in params]
    return (
        shard,
        event_date,
        ts_micros,
        name,
        plist,
        None,
        None,
        1,
        user,
        None,
        (device, "Android", "Chrome", "ja-jp"),
        ("Japan", "Tokyo", "Shibuya"),
        ("(direct)", "(none)", "(direct)"),
        "WEB",
        "s1",
    )


def export_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def dimension_frames(spark: SparkSession):
    sources = spark.createDataFrame([("X",), ("Organic",), ("instagram",)], "entrance_source string")
    devices = spark.createDataFrame([("mobile",), ("desktop",), ("tablet",), ("smart.tv",)], "device_category string")
    return sources, devices
