"""Large ids beside missing ones stay exact, and benchmark items are searched within one document."""

import random

import numpy as np
import pytest

from landfall.llm import decontaminate, neural_lm

ITEM = "which river flows past the old glass works north of the winter road and how long is it"
BIG = [2**60 + 1, 2**60 + 3, None]


def test_ids_beside_missing_ones_stay_exact(spark):
    docs = spark.createDataFrame([(k, f"so tell me {ITEM} please") for k in BIG], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(2**60 + 5, ITEM), (None, ITEM)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(docs, items).collect()}
    assert found == {(d, i) for d in BIG for i in (2**60 + 5, None)}
    assert {r["doc_id"] for r in neural_lm.score_texts(docs).collect()} == set(BIG)
    assert decontaminate.contaminated(docs.limit(0), items).count() == 0


@pytest.mark.parametrize("cut", [12, 40, 70])
def test_an_item_split_over_two_documents_is_in_neither(spark, cut):
    rows = [(1, "a first text that ends in " + ITEM[:cut]), (2, ITEM[cut:] + " and then goes on"), (3, ITEM)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert [r["doc_id"] for r in decontaminate.drop_contaminated(docs, items).collect()] == [1, 2]
    assert [r["doc_id"] for r in decontaminate.contaminated(docs, items).collect()] == [3]


def fewest_edits(item: str, text: str) -> int:
    """Edit distance of ``item`` to the part of ``text`` that is nearest to it."""
    row = [0] * (len(text) + 1)
    for k, c in enumerate(item, 1):
        new = [k]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_matches_equal_plain_edit_distance():
    pick = random.Random(8)
    items = decontaminate.index_items([(1, ITEM), (2, ITEM[::-1])])
    texts = []
    for _ in range(150):
        letters = list(pick.choice((ITEM, ITEM[::-1])))
        for _ in range(pick.randrange(9)):
            k = pick.randrange(len(letters))
            letters[k : k + pick.randrange(2)] = pick.choice(("", "x", letters[k]))
        texts.append("".join(pick.choices("abc ", k=pick.randrange(40))).strip() + "." + "".join(letters) + ".")
    found = {(doc, item) for doc, item, *_ in decontaminate.find_items(texts, items)}
    plain = ["".join(map(chr, decontaminate._plain(t)[0])) for t in texts]
    wanted = {(d, i) for d, t in enumerate(plain) for i, item in ((1, ITEM), (2, ITEM[::-1])) if fewest_edits(item, t) <= items.edits[i - 1]}
    assert found == wanted and 20 < len(found) < 140
    assert np.all(items.edits == len(ITEM) // 20)
