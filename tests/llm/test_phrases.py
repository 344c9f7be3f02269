"""Phrase mining against a plain count.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from wxframe.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(docs, least, longest, per_lang):
    found, total = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                found.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in found.items() if a >= least and len(p) > 2}
    inner = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) - 1 and found[p[0], *p[i:j]] == a}
    rows = defaultdict(list)
    for p, a in frequent.items():
        if p not in inner:
            score, _, left, right = min((1000 * a * total[p[0]] // (found[p[:k]] * found[p[0], *p[k:]]), k, found[p[:k]],
                                         found[p[0], *p[k:]]) for k in range(2, len(p)))
            rows[p[0]].append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, left, right, total[lang], -score) for lang, best in rows.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(best)[:per_lang], 1))


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    common = ["sea", "Wind", "rain", "é", "日本", "x" * 90, "sun"]
    fixed = "cold front moves in from the west"
    texts = []
    for i in range(300):
        words = rng.choices(common, range(1, 8), k=rng.randint(0, 60))
        if i % 3 == 0:
            words.insert(rng.randint(0, len(words)), fixed)
        texts.append((rng.choice(["en", "de", None]), "".join(w + rng.choice([" ", " ", " ", "\t", ", ", ".\n", " \x1c "]) for w in words)))
    return [*texts, *texts[:20], ("en", None), (None, ""), ("fr", "only once"), ("de", "\n\t ..")]


@pytest.mark.parametrize(("least", "longest", "per_lang"), [(20, 5, 2000), (5, 5, 7), (10, 2, 50)])
def test_phrases_equal_a_plain_count(spark, docs, least, longest, per_lang):
    rows = spark.createDataFrame(docs, "lang string, text string").repartition(4)
    got = phrases.find_phrases(rows, least, longest, per_lang).collect()
    want = plain_phrases(docs, least, longest, per_lang)
    assert sorted(map(tuple, got)) == want
    assert want


def test_no_texts_have_no_phrases(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_full_tables_burst_and_large_subtrees_are_written_first(monkeypatch):
    import numpy as np
    monkeypatch.setattr(phrases, "BURST", 8)
    rng = np.random.default_rng(5)
    words = rng.integers(1, 12, 4000).astype(np.uint64)
    trie = phrases.PhraseTrie(4)
    for size in (3, 4):
        trie.add(words, np.arange(len(words) - size + 1), size)
    held = sum(map(len, trie.tables.values()))
    assert any(table.after for table in trie.tables.values())
    found = Counter()
    for most in (held // 2, 0):
        for _, keys, counts in trie.runs(3, most):
            rows = np.frombuffer(keys, np.uint64).reshape(-1, 4).tolist()
            assert rows == sorted(rows)
            found.update(dict(zip(map(tuple, rows), np.frombuffer(counts, np.int64).tolist(), strict=True)))
        assert sum(map(len, trie.tables.values())) <= most
    listed = words.tolist()
    want = Counter((*listed[i:i + size], *[0] * (4 - size)) for size in (3, 4) for i in range(len(listed) - size + 1))
    assert found == want
