"""Connected components of links, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.runtime import materialize


def components(links: DataFrame) -> DataFrame:
    """``id`` and the least id of its component, for all ids in ``links`` (a, b).

    Each pass takes the least label among the neighbours and then follows labels
    one step, which halves long chains. Passes end when no label changes. Least
    values combine before the shuffle, so a row with very many links is no load
    on one task.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("label")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("label").alias("least"))
        lower = labels.join(near, F.col("id") == F.col("a")).select("id", "label", F.least("label", "least").alias("next"))
        ahead = labels.select(F.col("id").alias("at"), F.col("label").alias("ahead"))
        moved = materialize(lower.join(ahead, F.col("next") == F.col("at")).select("id", F.least("next", "ahead").alias("label"), (F.least("next", "ahead") < F.col("label")).alias("changed")), "labels")
        labels = moved.select("id", "label")
        if moved.where("changed").isEmpty():
            return labels
