"""Small cases with known answers for each corpus operator.

All texts are made up for the tests.
"""

import gc
import hashlib
import math
import random
import re
import weakref
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pyspark.sql import functions as F
from wxframe.llm import (
    decontamination,
    html_text,
    language_model,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_text,
    token_counts,
    url_filter,
)
from wxframe.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, text string, lang string"
ODD = ["", None, " \n\t ", "one", "é́ x\x1cy 日本語 🫨", "a" * 30000, "the same words again and again " * 300]


def some_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) + rng.choice(["", "", ",", ".\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(4)
    base = [some_text(rng, rng.randint(5, 400)) for _ in range(40)]
    edited = [t.replace(" a", " b", 1) for t in base[:10]]
    return [*base, *edited, *base[:5], base[3][:300] + base[4][-300:], *ODD, *ODD]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], SCHEMA).repartition(3, "doc_id").checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_tokenizer(docs, texts, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    special = [*texts, "x<|endoftext|> y", "it's  don't\n\n 12³ “q” "]
    counter, tokenizer = token_counts.TokenCounter(path), Tokenizer.from_file(path)
    assert [counter.count(t or "") for t in special] == [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in special]
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs, path).collect()}
    assert len(rows) == len(texts) and rows[0].n_bytes == len(texts[0].encode())
    assert token_counts.count_tokens(empty, path).count() == 0


def test_packing_is_gapless_and_exact(docs, texts, empty):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, length=256).collect()
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in enumerate(texts)}
    places: dict = {}
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p["length"]))
        assert zlib.crc32(ids[p.doc_id][p.start:p.start + p["length"]].tobytes()) == p.ids_crc32
    assert Counter({i: len(x) for i, x in ids.items()}) == sum((Counter({p.doc_id: p["length"]}) for p in pieces), Counter())
    padding = 0
    for parts in places.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= 256
        padding += 0 if end & (end - 1) == 0 else 256 - end
    assert padding < 0.05 * sum(map(len, ids.values()))
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_encodes_plain_words_together():
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(5)
    # made-up texts of letters, marks and white space in any order
    plain = ["".join(rng.choices("abstrvelmdABÉéßÿ  \n\t''.,!?;:#$0129", k=40)) for _ in range(500)]
    plain += ["", " ", "It's 'REady', isn''t it? 'dogs'll 84.251!"]
    odd = [t + x for t in plain for x in ("×", "e\u0301 日本. ", "“Жи”", "\xa0", "<|endoftext|>x", "\x1c")]
    for texts in (plain, odd):
        encoder = packing.WordEncoder(path)
        for text, (ids, ends) in zip(texts, encoder.encode(t.encode() for t in texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
            clauses = [m.end() for m in re.finditer(r"[.!?,;:](?=[ \t\n]|$)", text)]
            assert ends == [len(tokenizer.encode(text[:end], add_special_tokens=False).ids) for end in (*clauses, len(text))]
        # only words with other characters are encoded one by one
        assert bool(encoder) == (texts is odd)


def test_repeats_equal_brute_force(docs, texts, empty):
    length = 200
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    for row in repeated_text.report_repeats(docs, length).collect():
        text = data[row.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        assert (row.n_removed, row.kept_sha256) == (gone.sum(), hashlib.sha256(kept).hexdigest())
        assert row.n_spans == len(re.findall("1+", "".join("01"[int(g)] for g in gone)))
    assert repeated_text.report_repeats(empty).count() == 0
    assert repeated_text.remove_repeats(docs).count() == len(texts)


def test_near_duplicates_equal_brute_force(docs, texts, empty):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x & y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[g] == g for g in group):
            break
    rows = near_duplicates.group_near_duplicates(docs, size=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_edited_copies_link_through_each_other(spark):
    """Chains of edits: many copies are too far from the original, but near to another copy."""
    rng = random.Random(21)
    base = [f"w{i}" for i in range(120)]
    copies = [base]
    for _ in range(220):
        words = list(rng.choice([base, *copies[-30:]]))
        for _ in range(rng.randint(1, 6)):
            at = rng.randrange(len(words))
            words[at:at + rng.choice([0, 1, 1, 2])] = rng.choice([[], [f"n{rng.randrange(10 ** 6)}"], [f"w{rng.randrange(9)}"]])
        copies.append(words)
    sets = [{tuple(w[i:i + 4]) for i in range(len(w) - 3)} for w in copies]
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 5
    docs = spark.createDataFrame([(i, " ".join(w), "en") for i, w in enumerate(copies)], SCHEMA)
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs, size=4).collect()}
    assert got == dict(enumerate(group))


def test_benchmark_passages_are_found_with_edits(spark, texts, empty):
    rng = random.Random(9)
    items = [some_text(rng, 40) for _ in range(20)]
    edited = [t[:50] + "zz" + t[51:] for t in items]
    rows = [(i, f"{texts[i]} {t.replace("a", "A")} {texts[i + 1]}", "en") for i, t in enumerate(edited)]
    clean = [(100 + i, t, "en") for i, t in enumerate(texts)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "short")], "item_id long, text string")
    docs = spark.createDataFrame(rows + clean, SCHEMA)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(20)}
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(clean)
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_passages(empty, benchmark).count() == 0


def test_quotes_are_found_wherever_they_start():
    rng = random.Random(3)
    items = [decontamination.normalized(some_text(rng, 70).encode()) for _ in range(8)]
    around = [decontamination.normalized(some_text(rng, 80).encode()) for _ in range(2)]
    passages = decontamination.Passages(list(enumerate(items)), 0.06)
    for i, item in enumerate(items):
        for start in range(0, len(item) - 128, 5):
            quote = item[start:start + 128]
            assert [(x, e) for x, e, _ in passages.search(quote.join(around))] == [(i, 0)]
            edited = quote[:20] + b"#" + quote[21:50] + quote[52:90] + b"##" + quote[90:]
            assert [(x, e) for x, e, _ in passages.search(edited.join(around))] == [(i, 5)]
        # half of a stretch is too little
        assert not passages.search(item[30:94].join(around))


def test_a_large_benchmark_is_searched_one_block_at_a_time(spark, monkeypatch):
    rng = random.Random(5)
    items = [some_text(rng, 40) for _ in range(12)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(items)], SCHEMA)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    alive, most, build = weakref.WeakSet(), [], decontamination.Passages.__init__

    def counted(self, *args):
        gc.collect()
        alive.add(self)
        most.append(len(alive))
        build(self, *args)

    monkeypatch.setattr(decontamination.Passages, "__init__", counted)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 500)
    found = decontamination.find_passages(docs, benchmark)
    assert len(most) > 2 and max(most) == 1
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(12)]


def test_language_model_beats_word_counts_on_held_out_text(spark, empty):
    rng = random.Random(2)
    # each word decides the next, which counts alone cannot see
    chain = [" ".join(f"w{(start + i) % 12}" for i in range(60)) for start in (rng.randrange(12) for _ in range(300))]
    docs = spark.createDataFrame([*((i, t, "en") for i, t in enumerate(chain)), (900, None, "en")], SCHEMA)
    rows = language_model.score_texts(docs, F.col("doc_id") % 10 == 0).collect()
    counts = Counter(w for i, t in enumerate(chain) if i % 10 for w in [*t.split(), ""])
    total = math.log10(counts.total() + 0.1 * (len(counts) + 1))
    for r in rows:
        words = [*(chain[r.doc_id].split() if r.doc_id < 900 else []), ""]
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 0.1) - total for w in words))
        assert r.n_tokens == len(words)
    held = [r for r in rows if r.held_out and r.doc_id < 900]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.score_texts(empty, F.lit(False)).count() == 0


def test_language_model_learns_what_follows_each_of_many_words(spark):
    rng = random.Random(7)
    # 400 words with one ending, each with one word that follows it
    chain = [" ".join(f"w{(start + i) % 400}ab" for i in range(100)) for start in (rng.randrange(400) for _ in range(4000))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(chain)], SCHEMA).coalesce(1)
    held = [r for r in language_model.score_texts(docs, F.col("doc_id") % 10 == 0).collect() if r.held_out]
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert gain > 1.5


def test_language_model_splits_and_numbers_words_together():
    # made-up texts: none, only white space, one-letter words, other letters and other white space
    texts = [b"", b" \t\n", b"a", b"A b\vC\x1cd  the\r\nThe ", "É é\xa0x ß".encode(), b"", b"end of The"]
    words = [[*re.findall(rb"[^\x20\x09-\x0D]+", t.lower()), b""] for t in texts]
    (found, lengths), = language_model.split_words(iter(texts))
    assert found.to_pylist() == [w for text in words for w in text] and lengths.tolist() == list(map(len, words))
    for own in ([b"the", b"", b"x"], []):
        numbers = language_model.Words(own).of(found).tolist()
        assert numbers == [own.index(w) if w in own else len(own) + zlib.crc32(w[-2:]) % language_model.SHARED_CLASSES
                           for w in found.to_pylist()]
    assert not list(language_model.split_words(iter([])))


def test_language_model_probabilities_of_all_words_sum_to_one():
    counts, rng = np.arange(400, 10, -1), np.random.default_rng(4)
    mass = np.concatenate([counts, np.full(language_model.SHARED_CLASSES, 5)]) + 0.1
    model = language_model.LogBilinear(language_model.first_members(counts), mass)
    model.start_training()
    for _ in range(5):
        model.train(rng.integers(0, len(mass) + 1, 3000).astype(np.int32), rng)
    for before in ([model.start] * 3, [5, 0, 399], [model.start, 300, len(mass) - 1]):
        texts = [np.array([*before, word], np.int32) for word in range(len(mass))]
        assert sum(math.exp(model.log_prob(ids)[-1]) for ids in texts) == pytest.approx(1, abs=1e-4)


def test_language_model_compares_each_word_with_few_others():
    counts = 10_000_000 // np.arange(1, 200_001)
    words, classes = language_model.first_members(counts)
    share = np.add.reduceat(counts, words[:np.searchsorted(words, len(counts))]) / counts.sum()
    in_group = np.repeat(np.diff(classes), np.diff(classes))
    scores = len(classes) - 1 + sum(share * (in_group[:len(share)] + np.diff(words)[:len(share)]))
    assert scores < 250


def test_components_equal_a_plain_search_with_few_shuffles(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)] + [(1000 + i, 1001 + i) for i in range(60)]
    lowest = {x: x for a, b in pairs if a != b for x in (a, b)}
    for _ in lowest:
        for a, b in pairs:
            if a != b:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    before = spark.sparkContext._jsc.sc().newShuffleId()
    found = near_duplicates.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == lowest
    assert spark.sparkContext._jsc.sc().newShuffleId() - before < 44


def test_pipeline_stages_judge_rows_without_or_with_repeated_ids(spark, monkeypatch):
    rng = random.Random(12)
    a, b, c, leak = (some_text(rng, 60) for _ in range(4))
    docs = spark.createDataFrame([(None, a, "en"), (1, b, "en"), (1, c, "en"), (1, c, "en"), (1, leak, "en"), (None, leak, "en")], SCHEMA)
    monkeypatch.setattr(corpus_pipeline.queries, "graded_documents",
                        lambda spark, folder, docs: docs.select("doc_id", (F.col("text") != b).alias("kept")))
    monkeypatch.setattr(corpus_pipeline, "read_input",
                        lambda spark, folder, name: spark.createDataFrame([(7, leak)], "item_id long, text string"))

    def left(stage) -> list:
        return sorted(r.text for r in stage(spark, docs, "").collect())

    assert left(corpus_pipeline.select_good) == sorted([a, c, c, leak, leak])
    assert left(corpus_pipeline.drop_near_duplicates) == sorted([a, b, c, leak])
    assert left(corpus_pipeline.drop_benchmark_leaks) == sorted([a, b, c, c])


def test_grades_follow_the_labels(spark, empty):
    rng = random.Random(6)
    def graded(i: int) -> tuple:
        text, grade = some_text(rng, 60), i % 3
        return i, text + [" rude words", " ### $$$", ""][grade], grade
    rows = [graded(i) for i in range(2200)]
    known = spark.createDataFrame(rows[:2000], "doc_id long, text string, grade int")
    model = quality_classifier.fit_model(known)
    judged = {r.doc_id: r.expected_grade for r in quality_classifier.grade_documents(
        spark.createDataFrame(rows[2000:], "doc_id long, text string, grade int"), model).collect()}
    right = sum(round(judged[i]) == grade for i, _, grade in rows[2000:])
    assert right > 0.9 * len(judged)
    assert quality_classifier.grade_documents(empty, model).count() == 0


def test_repetition_shows_at_any_length():
    # made-up junk of three words
    assert set(quality_classifier.features(b"cheap pills now " * 200)) == set(quality_classifier.features(b"cheap pills now " * 2000))


def test_quality_counts_and_cutoffs(spark, docs, texts, empty):
    labels = spark.createDataFrame([(i, True) for i in range(40)], "doc_id long, good boolean")
    for row in quality_rules.judge_quality(docs, labels).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert quality_rules.judge_quality(empty, labels).count() == 0


def test_junk_is_rejected_in_languages_with_few_labels(spark):
    rng = random.Random(8)
    plain = [(i, " ".join(rng.choices(["some", "plain", "words", "of", "long", "prose"], k=30)), ["en", "de", "fr"][i % 3])
             for i in range(3000)]
    # made-up junk, also in a language without any label
    junk = [(5000 + i, text + " ###$$$%%%", lang) for i, (_, text, _) in enumerate(plain[:40])
            for lang in [["en", "de", "fr", "es"][i % 4]]]
    labels = spark.createDataFrame([(i, i < 5000) for i, _, _ in plain + junk], "doc_id long, good boolean")
    rows = quality_rules.judge_quality(spark.createDataFrame(plain + junk, SCHEMA), labels).collect()
    assert not any(r.base_failed for r in rows)
    assert {r.doc_id for r in rows if r.kept} == {i for i, _, _ in plain}


def test_common_cutoffs_spare_a_language_that_differs(spark):
    # German words are longer here, and its 20 labels are too few for cutoffs of its own
    sizes = [("en", 5)] * 20000 + [("de", 12)] * 20
    good = spark.createDataFrame([(lang, 100, 100 * size, 0, 0, 0) for lang, size in sizes],
                                 ["stratum", *quality_rules.MEASURE_COUNTS])
    cutoffs = {r.stratum: r.word_length for r in quality_rules.fit_cutoffs(good).collect()}
    assert cutoffs == {"en": 500, "de": 1000, None: 500}


@pytest.mark.parametrize("k, n, rate", [(0, 50, 0.05), (3, 900, 0.01), (80, 20000, 0.005)])
def test_binomial_tail_is_exact(spark, k, n, rate):
    exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                         + i * math.log(rate) + (n - i) * math.log1p(-rate)) for i in range(k + 1))
    got = spark.range(1).select(quality_rules.binomial_tail(F.lit(float(k)), F.lit(float(n)), rate)).first()[0]
    assert got == pytest.approx(exact, rel=1e-6)


def test_url_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = ["https://WWW.example.com/en/1?x#y", "http://m.example.com/en/2", "http://a.com", "ftp://a.com/z", "nothing", None,
            *(f"http://bad.org/ads/{i}" for i in range(3))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([(f"http://bad.org/ads/{i}", True) for i in range(100)]
                                     + [(f"http://good.org/news/{i}", False) for i in range(100)], "url string, blocked boolean")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, labelled, rules).collect()}
    assert rows[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert rows[1] == ("m.example.com", "/en/2", "example.com/en/", "block")
    assert rows[2] == ("a.com", "", None, "allow")
    assert rows[3] == ("a.com", "/z", "com/", "allow")
    assert rows[4] == rows[5] == ("", "", None, "allow")
    assert rows[6][3] == "block"
    assert {r.verdict for r in url_filter.filter_urls(pages, labelled.limit(0), {}).collect()} == {"allow"}


def test_page_text_leaves_extras_out(spark):
    body = "".join(f"<p>Paragraph {i} of the article says a few things, and then more. It goes on.</p>" for i in range(6))
    page = (f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>"
            f"<div class=cookie-notice>We use cookies</div><article><h1>The &amp; title</h1>{body}</article>"
            f"<section class=comments><p>Nice post, thanks a lot. Really.</p></section><footer>Imprint</footer></body></html>")
    rows = [(0, "u", page), (1, "u", None), (2, "u", ""), (3, None, "<div>" * 4000 + "deep"), (4, "u", "<article><p>The only paragraph here has tags <b>without an end, as some pages do.")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got[0].split("\n")[0] == "The & title" and len(got[0].split("\n")) == 7
    assert "cookies" not in got[0] and "Nice post" not in got[0]
    assert (got[1], got[2], got[3], got[4]) == ("", "", "deep", "The only paragraph here has tags without an end, as some pages do.")
    assert html_text.extract_text(pages.limit(0)).count() == 0


ARTICLE = "<p>A first paragraph, with some words in it. It goes on.</p>{}<p>The last paragraph of it, which also has words.</p>"


@pytest.mark.parametrize("markup, shown", [
    ("<svg class='icon'/><p>After it, the text goes on.</p>", "After it, the text goes on."),
    ("<svg viewBox='0 0 9 9'><title>x</title><g><text>drawn</text></g></svg><p>Plain words follow here.</p>", "Plain words follow here."),
    ("<svg><path d='M0'><p>A drawing without an end, then words.</p>", "A drawing without an end, then words."),
    ("<p data-x=it's>An apostrophe, but no quote.</p>", "An apostrophe, but no quote."),
    ('<p>Before <img alt="5" tall"> and after, there is text.</p>', "Before and after, there is text."),
    ('<p title="a > b">A sign in a value, that is all.</p>', "A sign in a value, that is all."),
    ("<p>See <a href=/en/>the page</a>, if you like.</p>", "See the page, if you like.")])
def test_markup_is_read_as_browsers_do(markup, shown):
    page = f"<body><nav><a href=/>Home</a></nav><article>{ARTICLE.format(markup)}</article></body>"
    model = html_text.train([page])
    assert html_text.page_texts([page], model)[0].split("\n") == [
        "A first paragraph, with some words in it. It goes on.", shown, "The last paragraph of it, which also has words."]


def test_deep_pages_keep_their_parts_apart():
    page = ("<div>" * 3000 + f"<article>{ARTICLE.format('')}</article>" + "<footer class=footer><a href=/>Imprint</a></footer>"
            "<section class=comments><p>Nice one.</p></section>" + "</div></b>" * 3000)
    text = html_text.page_texts([page], html_text.train([page]))[0]
    assert text.startswith("A first") and text.endswith("has words.")
