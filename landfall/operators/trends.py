"""Weekly trends of landing pages in the stored report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.rates import half_up_rate


def landing_page_trend(report: DataFrame, weeks: int = 4) -> DataFrame:
    """Sessions, survey entrances and participation rate per page and week, with the change since the week before.

    Weeks are blocks of seven days back from the newest date of the report. Every
    page stored in the last ``weeks`` of them gets a row for each; missing counts
    are 0. Repeated rows count once. One aggregate per page holds all weeks.
    """
    newest = F.lit(report.agg(F.max("event_date")).first()[0]).cast("date")
    rows = report.distinct().select(
        "event_page_location",
        F.floor(F.datediff(newest, "event_date") / 7).alias("back"),
        F.col("All_official_events_session").alias("sessions"),
        F.col("All_questionnaire_entrance_session").alias("entrances"),
    )
    total = lambda column, back: F.coalesce(F.sum(F.when(F.col("back") == back, F.col(column))), F.lit(0))
    pages = (
        rows.where(F.col("event_page_location").isNotNull() & (F.col("back") <= weeks))
        .groupBy("event_page_location")
        .agg(
            F.min("back").alias("latest"),
            F.array(*[F.struct(total("sessions", k).alias("s"), total("entrances", k).alias("e")) for k in range(weeks + 1)]).alias("week"),
        )
        .where(F.col("latest") < weeks)
    )
    paired = pages.select("event_page_location", "week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("back")).select(
        "event_page_location", "back", F.get("week", "back").alias("now"), F.get("week", F.col("back") + 1).alias("before")
    )
    rate = lambda week: half_up_rate(F.col(week)["e"], F.col(week)["s"])
    return paired.select(
        "event_page_location",
        F.date_sub(newest, F.col("back") * 7 + 6).alias("week_start"),
        F.col("now.s").alias("sessions"),
        F.col("now.e").alias("survey_entrances"),
        rate("now").alias("participation_rate"),
        (F.col("now.s") - F.col("before.s")).alias("sessions_change"),
        (F.col("now.e") - F.col("before.e")).alias("survey_entrances_change"),
        (rate("now") - rate("before")).alias("participation_rate_change"),
    )
