"""Helpers that several corpus operators share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.runtime import materialize

ROW = "_row"
#: What separates words, beside the blank.
SPACES = "\t\n\x0b\f\r"


def stored_rows(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared working folder and read back with a row
    number in ``_row``, unique and the same at every later read.

    Ids in the data can be missing or repeated, so joins back to single rows
    use this number. It is made of the part file's number and the row's place.
    """
    file = F.col("_metadata.file_name")
    part = F.regexp_extract(file, r"^part-(\d+)", 1).cast("long")
    piece = F.regexp_extract(file, r"-c(\d+)", 1).cast("long")
    row = F.shiftleft(part, 40) + F.shiftleft(piece, 32) + F.col("_metadata.row_index")
    return materialize(df, name).select("*", row.alias(ROW))


def packed(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` in one, ``doc``, so that their names clash with no others."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def unpacked(df: DataFrame, columns: list[str], text: Column | None = None) -> DataFrame:
    """The columns of ``doc`` again, with another ``text`` if one is given."""
    return df.select(*[(text if c == "text" and text is not None else F.col("doc")[c]).alias(c) for c in columns])


def words(text: Column) -> Column:
    """The words of a text as an array, cut at blanks and ``SPACES``; none for NULL."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), SPACES, F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(spaced, " "), "")
