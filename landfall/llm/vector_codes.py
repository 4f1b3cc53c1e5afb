"""Short codes for vectors: each vector is cut into parts, and each part named by
the nearest entry of a small codebook.

The nearest entry is found with bit masks. In every dimension of a part the entries
are sorted, and each place in that order carries a mask of the entries up to it. Two
masks give the entries within a radius in one dimension; ANDed over the dimensions,
they leave the few entries whose distance has to be computed. The radius is the
distance to one entry of the codebook, so the nearest entry is always among them.

Training is Lloyd's method on whole numbers. Tasks sum the parts of each entry, so
Spark sends one row per batch and entry, and the driver one codebook.

Defined results: vectors that are NULL or hold NULL, NaN or infinite components are
left out, as are those of another length than the vector with the smallest id, and
all vectors if that length can't be cut evenly. Rows with equal ids, or without id,
are vectors like any other. With fewer vectors than entries, there are fewer entries.
An empty table gives an empty result. Components of 2^19 and more are an error, as
their squares would not fit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.runtime import materialize

SCALE = 256
LIMIT = SCALE << 19
SUMS = "part int, entry int, n bigint, total array<bigint>"


def whole_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """``vec_id``, ``label`` and the components as whole numbers, ``vector``, of all vectors that can be coded."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = vectors.where(~F.exists("embedding", bad)).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")
    )
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    return whole.where(F.size("vector") == (first[0] if first and first[0] % parts == 0 else 0)).where(F.size("vector") > 0)


class Codebook:
    """The entries of one part (at most 64 rows of whole numbers), with masks to search them."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        self.masks = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])

    def distance(self, x: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return ((x - self.entries[entry]) ** 2).sum(1)

    def candidates(self, x: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each row of ``x``, a mask of the entries within ``radius`` in every dimension."""
        found = np.full(len(x), ~np.uint64(0))
        for d in range(x.shape[1]):
            low = np.searchsorted(self.sorted[:, d], x[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], x[:, d] + radius, "right")
            found &= self.masks[high, d] & ~self.masks[low, d]
        return found

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row, the first of equally near ones, and its squared distance."""
        # The entry next to it in the first dimension sets the radius.
        by_first = np.argsort(self.entries[:, 0], kind="stable")
        beside = np.searchsorted(self.sorted[:, 0], x[:, 0]).clip(max=len(by_first) - 1)
        best = by_first[beside]
        least = self.distance(x, best)
        open_masks = self.candidates(x, np.ceil(np.sqrt(least.astype(np.float64))).astype(np.int64) + 1)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(open_masks >> np.uint64(entry) & np.uint64(1))
            if len(rows):
                far = self.distance(x[rows], np.full(len(rows), entry))
                nearer = (far < least[rows]) | ((far == least[rows]) & (entry < best[rows]))
                best[rows[nearer]], least[rows[nearer]] = entry, far[nearer]
        return best, least


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """A column of equally long lists as an array of (part, row, dimension)."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), parts, -1)
    if len(rows) and max(-int(rows.min()), int(rows.max())) >= LIMIT:
        raise ValueError("vector components of 2^19 and more can't be coded")
    return rows.transpose(1, 0, 2)


def _entry_sums(whole: DataFrame, books: list[Codebook]) -> DataFrame:
    """Per part and entry, the number and the sum of the parts that are nearest to it."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part, x in enumerate(_matrix(batch.column(0), len(books))):
                code, _ = books[part].nearest(x)
                for entry in np.unique(code).tolist():
                    own = x[code == entry]
                    rows.append({"part": part, "entry": entry, "n": len(own), "total": own.sum(0).tolist()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))]))

    places = F.posexplode("total").alias("place", "value")
    local = whole.select("vector").mapInArrow(sums, SUMS).select("part", "entry", "n", places)
    return local.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("value").alias("total"))


def train(whole: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> list[Codebook]:
    """One codebook per part. They start as the vectors with the smallest ids; each
    round moves every entry to the mean of the parts nearest to it, rounded down."""
    if entries > 64:
        raise ValueError("masks hold 64 entries")
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    if not first.num_rows:
        return []
    books = [Codebook(x) for x in _matrix(first.column(0).combine_chunks(), parts)]
    for _ in range(rounds):
        moved = np.stack([b.entries for b in books])
        for r in _entry_sums(whole, books).collect():
            moved[r["part"], r["entry"], r["place"]] = r["total"] // r["n"]
        books = [Codebook(x) for x in moved]
    return books


def encode(whole: DataFrame, books: list[Codebook]) -> DataFrame:
    """``vec_id``, ``label``, the code (two hex digits per part) and the squared distance to what it stands for."""
    if not books:
        return whole.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))

    @F.arrow_udf("struct<code: string, error: bigint>")
    def coded(vectors: pa.Array) -> pa.Array:
        found = [books[part].nearest(x) for part, x in enumerate(_matrix(vectors, len(books)))]
        code = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
        error = np.sum([e for _, e in found], axis=0, dtype=np.int64)
        return pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in code], pa.string()), pa.array(error, pa.int64())], ["code", "error"])

    return whole.select("vec_id", "label", coded("vector").alias("found")).select("vec_id", "label", "found.*")


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """The code and error of every vector, the error of all vectors with its label, and a digest of the codebooks."""
    whole = whole_vectors(vectors, parts)
    books = train(whole, parts, entries, rounds)
    numbers = ",".join(str(x) for b in books for x in b.entries.ravel().tolist())
    coded = materialize(encode(whole, books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    )
