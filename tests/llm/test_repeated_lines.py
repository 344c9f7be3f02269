"""Shared lines against a plain version.  All texts are made up for the tests."""

import random
from hashlib import sha256

import numpy as np
import pytest

from wxframe.llm import hash_filter, repeated_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_drop(docs):
    """Texts without the lines that a smaller doc_id also has; no doc_id counts as the largest."""
    order = {doc: i for i, doc in enumerate(sorted({d for d, _ in docs}, key=lambda d: (d is None, d or 0)))}
    first = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            key = line.strip(SPACE).translate(LOWER)
            first[key] = min(first.get(key, 1 << 60), order[doc])
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        keys = [line.strip(SPACE).translate(LOWER) for line in lines]
        kept = [line for line, key in zip(lines, keys, strict=True) if len(key) < 10 or first[key] == order[doc]]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(8)
    lines = ["All rights reserved.", "ALL RIGHTS RESERVED. ", "short", "éééééééééé", "ééééééééé", "\x1cten chars\x1c", "long " * 900]
    lines += [" ".join(rng.choices(["sea", "wind", "rain"], k=6)) for _ in range(60)]
    texts = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 12)) + [f"line of document {i}"])) for i in range(80)]
    return [*texts, (3, texts[4][1]), (90, None), (91, ""), (92, "\n\n"), (None, texts[5][1]), (None, "nobody else has this line"),
            (None, "nobody else has this line"), (-5, "All rights reserved.\nAll rights reserved.")]


def test_shared_lines_equal_a_plain_version(spark, docs):
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    want = sorted((d is None, d or 0, n, gone, sha256(text.encode()).hexdigest()) for d, n, gone, text in plain_drop(docs))
    got = sorted((r[0] is None, r[0] or 0, *r[1:]) for r in repeated_lines.report_shared_lines(rows).collect())
    assert got == want
    assert sum(w[3] for w in want) > 100


def test_full_filters_suspect_more_but_change_nothing(spark, docs, monkeypatch):
    monkeypatch.setattr(hash_filter, "MOST_BITS", 1 << 10)
    monkeypatch.setattr(hash_filter, "BITS_EACH", 1)
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert sum(r["n_dropped"] for r in repeated_lines.report_shared_lines(rows).collect()) == sum(d[2] for d in plain_drop(docs))


def test_other_columns_stay(spark, docs):
    rows = [(t, d, i, "x") for i, (d, t) in enumerate(docs)]
    table = spark.createDataFrame(rows, "text string, doc_id long, gone long, digest string")
    got = repeated_lines.drop_shared_lines(table)
    assert got.columns == table.columns
    want = {i: None if docs[i][1] is None else text for i, (*_, text) in enumerate(plain_drop(docs))}
    assert {r["gone"]: r["text"] for r in got.collect()} == want
    assert repeated_lines.drop_shared_lines(table.limit(0)).collect() == []


def test_a_filter_misses_no_member(spark):
    members = np.random.default_rng(2).integers(-1 << 63, 1 << 63, 5000)
    words = hash_filter.fill_filter(spark.createDataFrame([(int(m),) for m in members], "h long"), len(members)).value
    assert hash_filter.may_hold(words, members.view(np.uint64)).all()
    others = np.random.default_rng(3).integers(0, 1 << 63, 50000).astype(np.uint64)
    assert hash_filter.may_hold(words, others).mean() < 0.03
