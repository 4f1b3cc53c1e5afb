"""Exact token counts of whole texts, also of very long ones.

A long text is encoded in overlapping chunks with offsets. Two neighbours are
spliced at a boundary that both have and that is proven stable: a token that
starts after a blank starts a new word for the tokenizer, whatever stands before.
If the overlap has no such boundary, it is widened.

Defined results: NULL text is an empty text with no tokens; repeated rows are
counted each; strings of special tokens inside a text count as the library
treats them by default. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm.hashing import parts

CHUNK, OVERLAP = 1 << 16, 1 << 8
#: Words whose counts a task remembers.
REMEMBERED = 300_000


def chunked_count(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text`` without encoding more than about a chunk at once."""
    starts = lambda a, b: [a + x for x, _ in tokenizer.encode(text[a:b], add_special_tokens=False).offsets]
    total, spliced, end = 0, 0, min(chunk, len(text))  # tokens before ``spliced`` are counted
    left = starts(0, end)
    while end < len(text):
        width, common = overlap, None
        while not common and end - width > spliced:
            right_end = min(len(text), end + chunk)
            right = starts(end - width, right_end)
            common = {a for a in left if a > end - width and text[a - 1] in " \n"}.intersection(right)
            width *= 2
        if common:
            total += sum(a < max(common) for a in left)
            spliced = max(common)
            left, end = [a for a in right if a >= spliced], right_end
        else:  # one unbroken word since the last splice: encode it with twice as much text
            end = min(len(text), spliced + 2 * (end - spliced) + chunk)
            left = starts(spliced, end)
    return total + len(left)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, chunk: int = CHUNK) -> DataFrame:
    """doc_id, bytes, tokens, and whether there are more than ``limit`` tokens, for every document.

    Texts up to a chunk are counted by their blank-separated words. By the same
    rule as for splices, tokens never cross a blank, so counts of frequent words
    are remembered. The tokenizer must split words at blanks.
    """

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        known: dict[str, int] = {}
        for batch in batches:
            rows, out = batch.tolist(), []
            # Few texts at a time, as their words take many times the texts' own memory.
            for part in parts(rows):
                texts = rows[part]
                split = [t.replace("\n", " ").split(" ") if len(t) <= chunk else None for t in texts]
                new = list({w for words in split if words for w in words}.difference(known))
                if len(known) + len(new) > REMEMBERED:
                    known = {}
                    new = list({w for words in split if words for w in words})
                for k in range(0, len(new), 10_000):
                    some = new[k : k + 10_000]
                    known.update(zip(some, map(len, tokenizer.encode_batch_fast(some, add_special_tokens=False)), strict=True))
                out += [chunked_count(tokenizer, t, chunk) if w is None else sum(map(known.__getitem__, w)) for t, w in zip(texts, split, strict=True)]
            yield pd.Series(out, dtype="int64")

    count = F.pandas_udf(counts, "long")
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
