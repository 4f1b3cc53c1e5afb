"""Crediting every hit to the latest landing page seen so far in its session.

A session is ``(upid, ga_session_id)``, NULL equal to NULL, so a user's hits
without a session id form one group. The date does not split a session, so
credit crosses midnight. Within a session, hits are ordered by time, then
landing hits before others, then event name, then date, and NULL times sort
first. A landing hit credits itself.

This is a running "last non-NULL value", which a window computes without a
join. To keep one huge session (a crawler, a client that never rotates its
session id) from landing in a single task, the scan splits each session into
time slices:

1. A window partitioned by (session, slice) carries the latest anchor within
   the slice, and marks the slice's last row with the slice's last anchor.
2. Those slice rows, one per (session, slice), go through a second window
   partitioned by session: the anchor carried in from earlier slices.
3. The carried-in anchors join back on (session, slice); a hit takes its
   in-slice anchor or, before the slice's first anchor, the carried one.

The result equals one running window over the whole session. Every task
holds at most one slice of one session. The slice rows are the only data
partitioned by whole session, and there is one of them per session and slice.
The same slice rows carry the session attributes (device, login and
registration state, entrance source) in reduced form, so the fused report
gets them without grouping the hits by session.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall import runtime
from landfall.operators import sessions
from landfall.schemas import ANCHORED_COLUMNS
from landfall.spec import PRESET, AttributionSpec

SESSION_PARTS = ["_ku", "_kun", "_ks", "_ksn"]
SLICE = "_kb"
SLICE_KEYS = SESSION_PARTS + [SLICE]
MIN_LONG = -(2**63)
#: Slices of hits without browser and session id that one task carries anchors through: an hour of them.
ANONYMOUS_PART = 3600

SESSION_ATTRIBUTES = [
    "session_device_category",
    "is_logged_in_at_official_events",
    "is_registered_at_official_events",
    "entrance_source",
]


def slice_keyed(hits: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Non-NULL join keys for the session and its time slice.

    Each nullable key becomes a value plus an is-NULL flag, so plain
    equality matches NULL to NULL and the keys stay usable for
    hash partitioning and co-partitioned joins. Hits without a time go to
    the first slice, as they sort first. Hits with neither browser id nor session
    id are the traffic of many visitors in one session, so their slices are shorter.
    """
    us = F.unix_micros(F.col("event_ts"))
    nobody = F.col("upid").isNull() & F.col("ga_session_id").isNull()
    width = F.when(nobody, F.lit(spec.anonymous_slice_micros)).otherwise(F.lit(spec.slice_micros))
    return hits.withColumns(
        {
            "_ku": F.coalesce(F.col("upid"), F.lit("")),
            "_kun": F.col("upid").isNull(),
            "_ks": F.coalesce(F.col("ga_session_id"), F.lit(0).cast("long")),
            "_ksn": F.col("ga_session_id").isNull(),
            SLICE: F.coalesce(((us - F.pmod(us, width)) / width).cast("long"), F.lit(MIN_LONG)),
            "_cand": F.col("candidate").isNotNull(),
        }
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """A reliable checkpoint in the session's shared checkpoint folder.

    Writing a checkpoint runs the plan a second time unless its rows are
    kept, so they are persisted (memory, spilling to disk) until the files
    are written, then released.
    """
    runtime.base_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def hit_order():
    return [
        F.col("event_ts").asc_nulls_first(),
        F.col("_cand").desc(),
        F.col("event_name").asc_nulls_first(),
        F.col("event_date").asc_nulls_first(),
    ]


def slice_window():
    """Each time slice of a session, in hit order."""
    return Window.partitionBy(*SLICE_KEYS).orderBy(*hit_order())


def _carry_over_hours(slices: DataFrame) -> DataFrame:
    """Fills ``_carry`` of hits without browser and session id from earlier hours.

    There is one row per hour of such traffic (under 100,000 in ten years), which
    bounds the window and the broadcast.
    """
    hour = F.col("_owner.hour")
    known = F.when(F.col("_slice_last").isNotNull(), F.col(SLICE))
    hours = slices.where(hour.isNotNull()).groupBy(hour.alias("_hour")).agg(F.max_by("_slice_last", known).alias("last"))
    earlier = F.last("last", ignorenulls=True).over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))
    joined = slices.join(F.broadcast(hours.select("_hour", earlier.alias("_earlier"))), hour == F.col("_hour"), "left")
    return joined.withColumn("_carry", F.coalesce("_carry", "_earlier")).drop("_hour", "_earlier")


def anchor_scan(
    hits: DataFrame,
    spec: AttributionSpec = PRESET,
    with_attributes: bool = False,
    rules: str = "model",
    with_slices: bool = False,
    keyed_only: bool = False,
) -> DataFrame:
    """Adds ``anchor_event_page`` to every hit, keeping the row count.

    ``hits`` is the output of ``events.hit_fields``. With
    ``with_attributes``, also adds the session's attributes
    (``SESSION_ATTRIBUTES``), NULL for hits without a session key.
    With ``with_slices``, keeps the columns that a window over each slice in
    hit order needs (``slice_window``); the rows are partitioned for it.
    ``keyed_only`` says that all hits have a browser and a session id.
    """
    keyed = slice_keyed(hits, spec)
    w = slice_window()
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    over = {
        "_in": F.last("candidate", ignorenulls=True).over(upto),
        "_slice_last": F.last("candidate", ignorenulls=True).over(whole),
        "_slice_end": F.lead(F.lit(1)).over(w).isNull(),
    }
    parts = sessions.hit_parts(spec)
    if with_attributes:
        for name, (kind, expr) in parts.items():
            over[name] = sessions.combine(kind, expr).over(whole)
    # Three readers use the windowed hits (the hits themselves, their slice
    # rows and, through those, the session attributes). A reliable checkpoint
    # computes the window once, keeps its hash partitioning on the slice keys
    # (so the join back needs no new shuffle of the hits) and bounds the
    # recomputation when an executor is lost.
    scanned = checkpoint(keyed.withColumns(over))

    slices = scanned.where(F.col("_slice_end")).select(
        *SLICE_KEYS, sessions.KEY, "_slice_last", *(parts if with_attributes else [])
    )
    # Slice rows are partitioned once, by the session key, or by the session
    # parts where the key is NULL (so NULL-key slices do not pile up in one
    # task). Both windows below need no other partitioning: the carried-in
    # anchor per (upid, session id) and the attributes per session key.
    # The traffic of nobody in particular is one session with a slice for every
    # second, so its slices are also parted by the hour.
    key = F.col(sessions.KEY)
    hour = F.when(F.col("_kun") & F.col("_ksn"), F.floor(F.col(SLICE) / ANONYMOUS_PART))
    owner = F.struct(key.alias("k"), *[F.when(key.isNull(), F.col(c)).alias(c) for c in SESSION_PARTS], hour.alias("hour"))
    slices = slices.withColumn("_owner", owner)
    before = Window.partitionBy("_owner", *SESSION_PARTS).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_carry", F.last("_slice_last", ignorenulls=True).over(before))
    if not keyed_only:
        slices = _carry_over_hours(slices)
    carried = ["_carry"]
    if with_attributes:
        session = Window.partitionBy("_owner")
        combined = slices.withColumns(
            {name: sessions.combine(kind, F.col(name)).over(session) for name, (kind, _) in parts.items()}
        )
        attributes = dict(zip(SESSION_ATTRIBUTES, sessions.flag_columns(spec, rules)))
        slices = combined.withColumns({name: F.when(key.isNotNull(), col) for name, col in attributes.items()})
        carried += SESSION_ATTRIBUTES
    slices = slices.select(*SLICE_KEYS, *carried)

    internal = {"_in", "_slice_last", "_slice_end", "_carry"} | set(parts)
    if not with_slices:
        internal |= {*SLICE_KEYS, "_cand"}
    return (
        scanned.join(slices, SLICE_KEYS, "left")
        .withColumn("anchor_event_page", F.coalesce(F.col("_in"), F.col("_carry")))
        .drop(*internal)
    )


def attribute_to_anchor(hits: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """The anchored event relation: every hit with the page it is credited to."""
    return anchor_scan(hits, spec).select(*ANCHORED_COLUMNS)


def filter_anchored(anchored: DataFrame) -> DataFrame:
    """Hits credited to a landing page; hits before a session's first one drop."""
    return anchored.where(F.col("anchor_event_page").isNotNull())
