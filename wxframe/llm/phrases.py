"""Finds collocations: phrases whose parts occur together far more often than alone.

A phrase can only be frequent if all its parts are, so texts are read three times: to count
words, then pairs of frequent words, then longer phrases whose pairs are all frequent.

Tasks count phrases in a trie with hash tables at its leaves (a HAT-trie).  The first word
chooses a table of how phrases go on; a table that fills up bursts into one for each next
word.  When a task holds too many phrases it writes its largest subtrees as sorted runs.
Spark sends the runs of phrases with the same first two words to one place, which merges them.

Words stand as 64-bit hashes of language and text, so tasks agree without sharing a dictionary.
Among 100 million different words, two have the same hash with a chance of one in 3,700.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxframe.llm.hash_filter import fill_filter, may_hold
from wxframe.llm.tokens import CACHE_ENTRIES
from wxframe.session import storage_root

# Entries at which a hash table bursts, and phrases a task holds before it writes the largest subtrees.
BURST, HELD = 1 << 14, 1 << 21
# Words looked at together, and bytes of text whose distinct words are held together.
CHUNK, TEXT_BYTES = 1 << 20, 1 << 26
# Phrase occurrences that one merging step takes.
MERGED = 1 << 20
WORD = 8                # bytes of a word's hash
BREAK = b"\xff"         # between pieces; no UTF-8 text holds this byte
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)


def split_words(text: bytes) -> list[bytes]:
    """Words of a text with a-z for A-Z, and ``BREAK`` where no phrase may go on."""
    return text.lower().translate(PIECE_ENDS).replace(BREAK, b" \xff ").split()


class WordHashes(dict):
    """Hash of each word of a language; 0 for a break."""

    def __init__(self, lang: str):
        self.start = lang.encode() + b"\x00"
        self[BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        value = int.from_bytes(blake2b(self.start + word, digest_size=WORD).digest(), "big") or 1
        if len(word) <= 64 and len(self) < CACHE_ENTRIES:
            self[word] = value
        return value


class Table:
    """How phrases go on after some words: a count for each ending, or a table for each next word."""

    __slots__ = ("counts", "after", "words")

    def __init__(self, words: int):
        self.counts, self.after, self.words = Counter(), None, words      # words: most words of an ending

    def add(self, endings: list[bytes]) -> None:
        if self.after is None:
            self.counts.update(endings)
            if self.words > 1 and len(self.counts) > BURST:
                full, self.counts, self.after = self.counts, Counter(), {}
                for ending, times in full.items():
                    self._next(ending).counts[ending[WORD:]] += times
            return
        groups = {}
        for ending in endings:
            groups.setdefault(ending[:WORD], []).append(ending)
        for group in groups.values():
            self._next(group[0]).add([ending[WORD:] for ending in group])

    def _next(self, ending: bytes) -> Table:
        return self.after.setdefault(ending[:WORD], Table(self.words - 1))

    def __len__(self) -> int:
        return len(self.counts) if self.after is None else sum(map(len, self.after.values()))

    def sorted_items(self, start: bytes = b"") -> Iterator[tuple[bytes, int]]:
        if self.after is None:
            yield from ((start + ending, times) for ending, times in sorted(self.counts.items()))
        else:
            for word, table in sorted(self.after.items()):
                yield from table.sorted_items(start + word)


class PhraseTrie:
    """Counts phrases of two to ``words`` words."""

    def __init__(self, words: int):
        self.words, self.tables = words, {}

    def add(self, hashes: np.ndarray, starts: np.ndarray, size: int) -> None:
        """Phrases of ``size`` words that start at ``starts`` in a row of word hashes."""
        starts = starts[np.argsort(hashes[starts], kind="stable")]
        endings = np.stack([hashes[starts + k] for k in range(1, size)], axis=1).astype(">u8")
        endings = endings.view(f"V{WORD * (size - 1)}").ravel().tolist()
        first, at = np.unique(hashes[starts], return_index=True)
        for word, start, end in zip(first.tolist(), at.tolist(), [*at[1:].tolist(), len(starts)], strict=True):
            if word not in self.tables:
                self.tables[word] = Table(self.words - 1)
            self.tables[word].add(endings[start:end])

    def runs(self, parts: int, most: int = 0) -> Iterator[tuple[int, bytes, bytes]]:
        """Removes the largest subtrees until ``most`` phrases are left.

        Gives part, phrases (padded to the longest) and counts, sorted by phrase; the first two words choose the part.
        """
        sizes = {word: len(table) for word, table in self.tables.items()}
        held, chosen = sum(sizes.values()), []
        for word in sorted(sizes, key=sizes.get, reverse=True):
            if held <= most:
                break
            held -= sizes[word]
            chosen.append(word)
        keys, counts = [], []
        for word in sorted(chosen):
            for phrase, times in self.tables.pop(word).sorted_items(word.to_bytes(WORD, "big")):
                keys.append(phrase.ljust(WORD * self.words, b"\x00"))
                counts.append(times)
        if not keys:
            return
        phrases = np.frombuffer(b"".join(keys), ">u8").reshape(-1, self.words).astype(np.uint64)
        counts = np.array(counts, np.int64)
        part = ((phrases[:, 0] ^ phrases[:, 1] * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        found, at = np.unique(part[order], return_index=True)
        for number, rows in zip(found.tolist(), np.split(order, at[1:]), strict=True):
            yield number, phrases[rows].tobytes(), counts[rows].tobytes()


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
        yield lang, text.as_py() or b""


def count_words(docs: DataFrame, least: int) -> DataFrame:
    """lang, word, hash and n of words found ``least`` times, and for each language a row without word with all its words."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), ("hash", pa.int64()), ("n", pa.int64())])

    def write(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            words.pop(BREAK, None)
            hashes = WordHashes(lang)
            columns = [[w.decode() for w in words] + [None], [hashes[w] for w in words] + [0], [*words.values(), sum(words.values())]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(columns[0])), pa.array(columns[0], pa.string()),
                 pa.array(np.array(columns[1], np.uint64).view(np.int64)), pa.array(columns[2], pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, read = {}, 0
        for batch in batches:
            for lang, text in _texts(batch):
                counts.setdefault(lang, Counter()).update(split_words(text))
                read += len(text)
                if read > TEXT_BYTES:
                    yield from write(counts)
                    counts, read = {}, 0
        yield from write(counts)

    words = docs.mapInArrow(count, "lang string, word string, hash long, n long")
    return words.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | F.isnull("word"))


def _pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """A hash of each word and the next."""
    out = hashes[:-1] * np.uint64(0xD6E8FEB86659FD93) + hashes[1:]
    out ^= out >> np.uint64(32)
    return out * np.uint64(0x9E3779B97F4A7C15)


def _count_phrases(docs: DataFrame, sizes: tuple[int, ...], frequent: Broadcast, parts: int, least: int) -> DataFrame:
    """words (an array of hashes) and n of phrases found ``least`` times.

    Pairs are made of words in the filter ``frequent``, longer phrases of pairs in it.
    """
    longest = max(sizes)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        hashes, held, count = {}, [], 0
        for batch in batches:
            for lang, text in _texts(batch):
                if lang not in hashes:
                    hashes[lang] = WordHashes(lang)
                words = split_words(text)
                words.append(BREAK)
                held.append(np.fromiter(map(hashes[lang].__getitem__, words), np.uint64, len(words)))
                count += len(words)
                if count > CHUNK:
                    yield np.concatenate(held)
                    held, count = [], 0
        if held:
            yield np.concatenate(held)

    def starts_of(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        if longest == 2:
            usable = (hashes != 0) & may_hold(frequent.value, hashes)
            yield 2, np.flatnonzero(usable[:-1] & usable[1:])
            return
        usable = (hashes[:-1] != 0) & (hashes[1:] != 0)
        usable &= may_hold(frequent.value, _pair_hashes(hashes))
        chain = usable
        for size in range(3, longest + 1):
            chain = chain[:-1] & usable[size - 2:]
            yield size, np.flatnonzero(chain)

    schema = pa.schema([("part", pa.int64()), ("phrases", pa.binary()), ("counts", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(longest)

        def write(most: int) -> Iterator[pa.RecordBatch]:
            for run in trie.runs(parts, most):
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(run, schema, strict=True)], schema=schema)

        for hashes in chunks(batches):
            for size, starts in starts_of(hashes):
                if len(starts):
                    trie.add(hashes, starts, size)
            if sum(map(len, trie.tables.values())) > HELD:
                yield from write(HELD // 2)
        yield from write(0)

    def merge_part(runs: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        phrases = np.frombuffer(b"".join(r[0] for r in runs), np.uint64).reshape(-1, longest)
        counts = np.frombuffer(b"".join(r[1] for r in runs), np.int64)
        order = np.lexsort(phrases.T[::-1])
        phrases, counts = phrases[order], counts[order]
        first = np.flatnonzero(np.append(True, (phrases[1:] != phrases[:-1]).any(axis=1)))
        total = np.add.reduceat(counts, first)
        phrases, total = phrases[first][total >= least], total[total >= least]
        ends = np.append(0, (phrases != 0).sum(axis=1).cumsum())
        words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(phrases[phrases != 0].view(np.int64)))
        return pa.RecordBatch.from_arrays([words, pa.array(total)], ["words", "n"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, runs = None, []
        for batch in batches:
            for part, *run in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != current and runs:
                    yield merge_part(runs)
                    runs = []
                current = part
                runs.append(run)
        if runs:
            yield merge_part(runs)

    runs = docs.mapInArrow(count, "part long, phrases binary, counts binary")
    return runs.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(merge, "words array<long>, n long")


def _pair_column() -> Column:
    """The same as ``_pair_hashes`` for the two words of ``words``, in Python tasks."""
    @F.arrow_udf("long")
    def pair(words: pa.Array) -> pa.Array:
        hashes = words.flatten().to_numpy().view(np.uint64)
        return pa.array(_pair_hashes(hashes)[::2].view(np.int64))

    return pair("words")


def find_phrases(docs: DataFrame, least: int = 100, longest: int = 5, per_lang: int = 2000) -> DataFrame:
    """The ``per_lang`` strongest phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has lang (NULL counts as ``und``) and text (NULL is empty).  Phrases have 2 to ``longest``
    words within a clause and occur ``a`` times, ``least`` or more.  Of the ways to cut a phrase in two,
    found ``l`` and ``r`` times, the one with the lowest ``1000 a n / (l r)`` counts, n being all words of
    the language.  A phrase that never occurs outside one longer phrase is left out.  Ties in score go
    to the more frequent phrase, then to the first in byte order.
    """
    storage_root(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = count_words(docs, least).checkpoint()
    words, totals = counted.filter("word is not null"), counted.filter("word is null").select("lang", F.col("n").alias("all"))
    parts = 1 + (totals.agg(F.sum("all")).first()[0] or 0) // MERGED
    frequent = fill_filter(words.select("hash"), words.count())
    pairs = _count_phrases(docs, (2,), frequent, parts, least).checkpoint()
    phrases = pairs
    if longest > 2:
        frequent = fill_filter(pairs.select(_pair_column()), pairs.count())
        phrases = pairs.union(_count_phrases(docs, tuple(range(3, longest + 1)), frequent, parts, least)).checkpoint()
    scored = _score(words, totals, phrases)
    order = [F.col("score").desc(), F.col("a").desc()]
    best = scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("place") <= per_lang)
    named = _spell(best.drop("place"), words)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return named.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= per_lang).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _score(words: DataFrame, totals: DataFrame, phrases: DataFrame) -> DataFrame:
    """lang, words, a, l, r, n and score of each phrase that also occurs by itself."""
    size = F.size("words")
    parts = phrases.union(words.select(F.array("hash"), "n"))
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.slice("words", 1, F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size).alias("right"))
    cuts = (cuts.join(parts.toDF("left", "l"), "left").join(parts.toDF("right", "r"), "right")
            .join(words.select("lang", F.col("hash").alias("first")), F.element_at("words", 1) == F.col("first"))
            .join(totals, "lang"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "all", "l", "r")}
    cuts = cuts.withColumn("top", 1000 * exact["a"] * exact["all"]).withColumn("below", exact["l"] * exact["r"])
    lowest = F.min(F.struct(F.expr("top div below").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "words", "a", F.col("all").alias("n")).agg(lowest)
    inside = phrases.filter(size > 2).select(F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size))).alias("words"),
                                             F.col("n").alias("a")).distinct()
    return scored.join(inside, ["words", "a"], "left_anti").select("lang", "words", "a", "cut.l", "cut.r", "n", "cut.score")


def _spell(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with their text."""
    spelled = phrases.select("*", F.posexplode("words").alias("at", "hash")).join(words.select("hash", "word"), "hash")
    texts = spelled.groupBy("words").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    text = F.array_join(F.transform("spelled", lambda word: word["word"]), " ")
    return phrases.join(texts.select("words", text.alias("phrase")), "words")
