"""Equal texts, word runs and vector codes against brute force on small made-up rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from landfall.llm import exact_duplicates, vector_codes, word_runs

SCHEMA = "doc_id long, text string, kept string, digest long"


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["Same Text", "same text", "SAME TEXT", "straße É", "STRASSE É", "straße é", "", None, " ", "x" * 300_000, "X" * 300_000, "𝄞Ⅷİ K", "same text"]
    rows = [(2**60 + k, t) for k, t in enumerate(texts)] + [(2**60, "Same Text"), (None, "Same text"), (None, "alone"), (None, "alone")]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("weak", [False, True])
def test_equal_texts(docs, monkeypatch, weak):
    if weak:  # different texts share a digest
        monkeypatch.setattr(exact_duplicates, "digest", lambda text: text.substr(1, 1))
    rows = [(r["doc_id"], lowered(r["text"])) for r in docs.collect()]
    size, best = Counter(t for _, t in rows), {}
    for doc_id, text in rows:
        best[text] = max((x for x in (best.get(text), doc_id) if x is not None), default=None)
    digest = (lambda t: t[:1]) if weak else (lambda t: hashlib.sha256(t.encode()).hexdigest())
    wanted = Counter((i, best[t], size[t], i == best[t], digest(t)) for i, t in rows)
    assert Counter(map(tuple, exact_duplicates.duplicate_groups(docs).collect())) == wanted


def plain_runs(words, shortest):
    """Every stretch with a period, by trying all periods; the smallest one counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(shortest, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("shortest", [1, 4, 12])
def test_runs_match_trying_all_periods(shortest):
    pick = random.Random(shortest)
    for _ in range(700):
        words = [b"%d" % pick.randrange(pick.randint(1, 4)) for _ in range(pick.randint(0, 60))]
        if pick.random() < 0.5 and len(words) > 3:
            start, period = pick.randrange(len(words)), pick.randint(1, 9)
            words = [w if k < start else words[start + (k - start) % period] for k, w in enumerate(words)]
        assert word_runs.runs_of(words, shortest) == plain_runs(words, shortest)


def test_runs_of_a_table(spark):
    looped = "start " + "one two three " * 6 + "end"
    rows = [(2**60 + 1, looped, 7), (2**60 + 1, looped, 7), (None, None, None), (3, "", None), (4, "\n\t ", 0), (5, "a " * 20_000, 1), (6, "né\x0bver  again", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, found int")
    left = [(r["doc_id"], r["text"], r["found"]) for r in word_runs.collapse_runs(frame).collect()]
    assert left == [(2**60 + 1, "start one two three end", 7)] * 2 + [(None, "", None), (3, "", None), (4, "", 0), (5, "a", 1), (6, "né ver again", 1)]
    found = word_runs.summarise_runs(frame).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[0]) == (2**60 + 1, 1, 1, 18, 3, 6000, sha("1,18,3\n"), sha("start one two three end"))
    assert tuple(found[2]) == (None, 0, None, None, None, None, sha(""), sha(""))
    assert word_runs.summarise_runs(frame.limit(0)).count() == word_runs.collapse_runs(frame.limit(0)).count() == 0


def test_nearest_entries_are_exact():
    pick = np.random.default_rng(4)
    for width, spread in ((4, 3), (4, 400), (1, 5), (7, 100_000)):
        entries = pick.integers(-spread, spread, (64, width))
        x = pick.integers(-2 * spread, 2 * spread, (3_000, width))
        far = ((x[:, None] - entries) ** 2).sum(-1)
        code, least = vector_codes.Codebook(entries).nearest(x)
        assert (code == far.argmin(1)).all() and (least == far.min(1)).all()


def test_vector_codes(spark):
    pick = np.random.default_rng(9)
    good = [(k, pick.normal(size=8).astype("float32").tolist(), None if k % 5 == 0 else k % 3) for k in range(90)] + [(7, [0.5] * 8, 1), (None, [0.5] * 8, 1)]
    odd = [(200, None, 1), (201, [None] + [1.0] * 7, 1), (202, [float("nan")] * 8, 1), (203, [float("inf")] * 8, 1), (204, [1.0] * 4, 1), (205, [], 1)]
    frame = spark.createDataFrame(good + odd, "vec_id long, embedding array<float>, label int").repartition(4)

    order = sorted(good, key=lambda r: (r[0] is None, r[0] or 0, np.floor(np.array(r[1]) * 256).tolist()))
    x = np.floor(np.array([r[1] for r in order]) * 256).astype(int).reshape(-1, 4, 2)
    books = x[:8].copy()
    nearest = lambda: ((x[:, None] - books) ** 2).sum(-1)
    for _ in range(2):
        code = nearest().argmin(1)
        for part in range(4):
            for entry in set(code[:, part]):
                own = x[code[:, part] == entry, part]
                books[entry, part] = own.sum(0) // len(own)
    code, error = nearest().argmin(1), nearest().min(1).sum(1)
    by_label = Counter()
    for r, e in zip(order, error.tolist(), strict=True):
        by_label[r[2]] += e
    digest = hashlib.sha256(",".join(str(v) for part in range(4) for v in books[:, part].ravel()).encode()).hexdigest()
    wanted = Counter((r[0], bytes(c.tolist()).hex(), e, by_label[r[2]], digest) for r, c, e in zip(order, code, error.tolist(), strict=True))
    assert Counter(map(tuple, vector_codes.compress(frame, parts=4, entries=8).collect())) == wanted
    assert vector_codes.compress(frame.limit(0)).count() == 0


def test_large_components_are_an_error(spark):
    frame = spark.createDataFrame([(1, [-1e30] * 16, 1)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(Exception, match="2\\^19"):
        vector_codes.compress(frame).collect()
