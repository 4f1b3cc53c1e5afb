"""Repeated strings in texts that share much, compared with a count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from landfall.llm import repeated_text


@pytest.mark.parametrize("group", [2_000, 2])
@pytest.mark.parametrize("seed", range(3))
def test_shared_parts_of_all_lengths_match_brute_force(spark, monkeypatch, seed, group):
    monkeypatch.setattr(repeated_text, "GROUP", group)
    pick = random.Random(seed)
    some = lambda n, letters: "".join(pick.choices(letters, k=n))
    shared = [some(n, "abcdefgh ") for n in (380, 399, 400, 401, 415, 600, 900)] + ["ab" * 260, some(3, "xyz") * 190]
    texts = ["".join(pick.choice((some(pick.randrange(300), "abcdefgh "), pick.choice(shared))) for _ in range(pick.randrange(1, 7))) for _ in range(60)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    seen = Counter(t[k : k + 400] for t in texts for k in range(len(t) - 399))
    lost = [len({k + i for k in range(len(t) - 399) if seen[t[k : k + 400]] > 1 for i in range(400)}) for t in texts]
    found = {r["doc_id"]: r["n_removed"] for r in repeated_text.remove_repeats(frame).collect()}
    assert sum(map(bool, lost)) > 20
    assert [found[k] for k in range(len(texts))] == lost
