"""Scores texts with a log-bilinear language model trained on the corpus.

Every word seen often enough has vectors of its own, so the model grows with the
corpus.  Words of similar frequency form classes, and similar classes form groups.
From the three words before it, a log-bilinear model predicts the group, then the class
within its group, then the word within its class:

    P(word | context) = P(group | context) * P(class | group, context) * P(word | class, context)

Words too rare to learn from share vectors by their last letters; their share of that
class is counted over the whole corpus.

Each partition trains on its own texts, by noise-contrastive estimation for groups and
by the full gradient within them.  Steps grow with the text seen: short ones learn fast
at first, long ones cost less.  What the partitions changed is averaged by the number of
words seen.  Scoring uses batched matrix products and full normalisation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.llm.tokens import text_bytes
from wxframe.session import storage_root

WHITE_SPACE = np.isin(np.arange(256), [*b"\t\n\v\f\r "])
# Texts are split into words together up to this many bytes.
BLOCK_BYTES = 1 << 23
# Words seen this often have vectors of their own; the others share these classes.
LEAST_SEEN, SHARED_CLASSES = 10, 48
CONTEXT, WIDTH = 3, 24
# Words a step learns from: at first, and at most.
FIRST_STEP, LONGEST_STEP = 4096, 1 << 17
RATE = 0.1
# Each batch of words shares so many noise groups.
BATCH, NOISE = 4096, 24
# Scores held at once, few enough for the processor's cache.
CELLS = 1 << 17
# Parameters are averaged in blocks of this many numbers.
BLOCK = 4096
# Counts and vectors of at most this many frequent words go to every task; other counts are joined.
FREQUENT = 200_000
SMOOTHING = 0.1


def split_words(texts: Iterator[bytes]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Words of many texts at a time, and how many each text has.

    Words stand between ASCII white space, with A-Z in lower case.  An empty one ends each text.
    """
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_BYTES:
            yield _split(block)
            block, size = [], 0
    if block:
        yield _split(block)


def _split(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    data = np.frombuffer(b"\n".join([b"", *texts, b""]).lower(), np.uint8)
    space = WHITE_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    before = np.searchsorted(edges[1::2], np.cumsum([len(x) + 1 for x in texts]) - 1, "right")
    lengths = np.insert(edges[1::2] - edges[::2], before, 0)
    offsets = np.append(0, lengths.cumsum()).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data[~space])])
    return words, np.diff(before, prepend=0) + 1


def count_words(texts: DataFrame) -> DataFrame:
    """word and n over all rows; counted within tasks first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in split_words(text for batch in batches for text in text_bytes(batch)):
            counts = words.value_counts()
            yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Words:
    """The number of each word: its own if frequent, else that of its last two bytes."""

    def __init__(self, own: list[bytes]):
        self.own = pa.array(own, pa.binary())
        one = [crc32(bytes([x])) % SHARED_CLASSES for x in range(256)]
        two = [crc32(bytes([x, y])) % SHARED_CLASSES for x in range(256) for y in range(256)]
        self.shared = len(own) + np.array([crc32(b"") % SHARED_CLASSES, *one, *two], np.int32)

    def of(self, words: pa.Array) -> np.ndarray:
        ids = _places(words, self.own)
        other = np.flatnonzero(ids < 0)
        _, offsets, data = words.buffers()
        start, end = (np.frombuffer(offsets, np.int32)[other + i] for i in range(2))
        data = np.append(np.frombuffer(data, np.uint8), [0, 0]).astype(np.int32)    # words may have no byte
        last, length = data[end - 1], end - start
        ids[other] = self.shared[np.where(length > 1, 257 + 256 * data[end - 2] + last, np.where(length, 1 + last, 0))]
        return ids


def _places(words: pa.Array, among: pa.Array) -> np.ndarray:
    """Where each word stands among others; -1 if it does not."""
    return pc.fill_null(pc.index_in(words, value_set=among), -1).to_numpy(zero_copy_only=False).copy()


def _numbers(words: Words, texts: Iterator[bytes]) -> Iterator[np.ndarray]:
    """The numbers of each text's words."""
    for found, lengths in split_words(texts):
        yield from np.split(words.of(found), lengths.cumsum()[:-1])


def _cuts(weights: np.ndarray, parts: int) -> np.ndarray:
    """Where parts of about equal weight start."""
    weight = weights.cumsum()
    return np.unique(np.searchsorted(weight, weight[-1] * np.arange(parts) / parts)) if parts else np.empty(0, int)


def first_members(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each class and the first class of each group, each with the end.

    For words in order of falling count.  Parts have about equal sums of square roots of
    counts, so frequent words have small ones.
    """
    words = _cuts(np.sqrt(counts), 2 * math.isqrt(len(counts)))
    of_class = np.add.reduceat(counts, words) if len(words) else counts
    classes = _cuts(np.sqrt(of_class), 2 * math.isqrt(len(words)))
    return (np.concatenate([words, len(counts) + np.arange(SHARED_CLASSES + 1)]).astype(np.int64),
            np.concatenate([classes, len(words) + np.arange(0, SHARED_CLASSES + 1, SHARED_CLASSES)]).astype(np.int64))


class LogBilinear:
    """Scores group, class or word x after context h as (sum_i C_i * R[h_i]) . Q[x] + b[x].

    ``first`` has the first word of each class and the first class of each group, each with
    the end; ``mass`` the count of each word.  Texts are arrays of word numbers; before each
    text stands ``start``, CONTEXT times.
    """

    def __init__(self, first: tuple[np.ndarray, np.ndarray], mass: np.ndarray, changes: np.ndarray | None = None):
        self.first, self.start = first, len(mass)
        self.parent, shares = [], []
        for cuts in first:
            parent, above = np.repeat(np.arange(len(cuts) - 1, dtype=np.int32), np.diff(cuts)), np.add.reduceat(mass, cuts[:-1])
            self.parent.append(parent)
            shares.append(mass / above[parent])
            mass = above
        self.unigram = mass / mass.sum()
        # words start with their share of the class in any context; the last column is b
        q = [np.column_stack([np.zeros((len(x), WIDTH)), np.log(x)]) for x in (*shares, self.unigram)]
        parts = [np.random.default_rng(5).normal(0, 0.1, (self.start + 1, WIDTH)), np.ones((CONTEXT, WIDTH)), *q]
        self.parameters = np.concatenate([x.ravel() for x in parts]).astype(np.float32)
        if changes is not None:
            self.parameters += changes
        self.shapes = [x.shape for x in parts]
        self.r, self.c, *self.q = self._split(self.parameters)

    def _split(self, values: np.ndarray) -> list[np.ndarray]:
        """Views of the parts, so that steps change the whole."""
        ends = np.cumsum([math.prod(x) for x in self.shapes])[:-1]
        return [x.reshape(shape) for x, shape in zip(np.split(values, ends), self.shapes, strict=True)]

    def _predict(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where each word is, in order of words, and a column for the prediction there, with a 1 at its end for b.

        Also the different words, which of them stands at each place, and their vectors as
        columns.  The first CONTEXT words are context only.
        """
        at = CONTEXT + np.flatnonzero(ids[CONTEXT:] != self.start)
        at = at[np.argsort(ids[at])]
        present = np.zeros(self.start + 1, bool)
        present[ids] = True
        seen, place = np.flatnonzero(present), (np.cumsum(present) - 1)[ids]
        vectors, before = np.ascontiguousarray(self.r[seen].T), [place[at - k - 1] for k in range(CONTEXT)]
        h = np.ones((WIDTH + 1, len(at)), np.float32)
        # one number of each vector at a time stays in the processor's cache
        for i, values in enumerate(vectors):
            h[i] = sum((values * self.c[k, i]).take(before[k]) for k in range(CONTEXT))
        return at, h, seen, place, vectors

    def _within(self, level: int, target: np.ndarray) -> Iterator[tuple[slice, list[slice]]]:
        """For each part with several members: its members, and the rows with one of them, some at a time."""
        first = self.first[level]
        edges = np.searchsorted(target, first)
        for i in np.flatnonzero((np.diff(edges) > 0) & (np.diff(first) > 1)):
            (low, high), (row, end) = first[i:i + 2].tolist(), edges[i:i + 2].tolist()
            size = max(64, CELLS // (high - low))
            yield slice(low, high), [slice(at, min(at + size, end)) for at in range(row, end, size)]

    def log_prob(self, ids: np.ndarray) -> np.ndarray:
        """Natural log of the normalised probability of each word, or of its class if words share it.

        Zero for the first CONTEXT words and for ``start``.
        """
        at, h, *_ = self._predict(ids)
        target, found = ids[at], np.zeros(len(at), np.float32)
        for level in range(len(self.first)):
            for members, batches in self._within(level, target):
                q = self.q[level][members]
                for rows in batches:
                    found[rows] += _log_softmax(h[:, rows].T @ q.T, target[rows] - members.start)
            target = self.parent[level][target]
        for low in range(0, len(target), BATCH):
            rows = slice(low, low + BATCH)
            found[rows] += _log_softmax(h[:, rows].T @ self.q[-1].T, target[rows])
        out = np.zeros(len(ids))
        out[at] = found
        return out

    def start_training(self) -> None:
        self.squares = np.full(len(self.parameters), 1e-9, np.float32)
        self.r_squares, self.c_squares, *self.q_squares = self._split(self.squares)

    def train(self, ids: np.ndarray, rng) -> None:
        """One step."""
        at, h, seen, place, vectors = self._predict(ids)
        if not len(at):
            return
        n, target, dh = np.float32(len(at)), ids[at], np.zeros((WIDTH, len(at) + 1), np.float32)
        for level in range(len(self.first)):
            for members, batches in self._within(level, target):
                q, dq = self.q[level][members], 0
                for rows in batches:
                    some = h[:, rows].T
                    miss, shown = some @ q.T, _cells(target[rows] - members.start, len(q))
                    total = _exp_sums(miss)
                    miss.reshape(-1)[shown] -= total
                    scale = -1 / total
                    dh[:, rows] += (q[:, :-1].T @ miss.T) * scale
                    dq = dq + miss.T @ (some * scale[:, None])
                _step(self.q[level], self.q_squares[level], members, dq / n)
            target = self.parent[level][target]
        _step(self.q[-1], self.q_squares[-1], slice(None), self._contrast(h, target, dh, rng) / n)

        # back from predictions to the words before them; only words of the step move, whatever the vocabulary's size
        which = np.full(len(ids) + CONTEXT, len(at))
        which[at] = np.arange(len(at))
        order = np.argsort(place)
        runs = np.searchsorted(place[order], np.arange(len(seen)))
        dc, dr = np.empty_like(self.c), np.empty_like(vectors)
        for i, values in enumerate(vectors):
            back, here, change = dh[i].take(which), values.take(place), 0
            for k in range(CONTEXT):
                after = back[k + 1:len(ids) + k + 1]
                dc[k, i] = after @ here
                change += self.c[k, i] * after
            dr[i] = np.add.reduceat(change.take(order), runs)
        _step(self.r, self.r_squares, seen, dr.T / n)
        _step(self.c, self.c_squares, slice(None), dc / n)

    def _contrast(self, h: np.ndarray, target: np.ndarray, dh: np.ndarray, rng) -> np.ndarray:
        """Tells the groups of words from noise groups; adds to ``dh`` and returns the same for Q."""
        q, dq, log_k = self.q[-1], np.zeros_like(self.q[-1]), np.log(NOISE * self.unigram).astype(np.float32)
        edges = np.searchsorted(target, np.arange(len(q) + 1))
        for group in np.flatnonzero(np.diff(edges)).tolist():
            for low in range(edges[group], edges[group + 1], BATCH):
                rows, noise = slice(low, min(low + BATCH, edges[group + 1])), rng.choice(len(q), NOISE, p=self.unigram)
                some, shown = h[:, rows].T, np.append(noise, group)
                # 1 for the group itself, 0 for noise, less what the model holds likely
                miss = -1 / (1 + np.exp(log_k[shown] - some @ q[shown].T))
                miss[:, -1] += 1
                dh[:, rows] += q[shown, :-1].T @ miss.T
                np.add.at(dq, shown, miss.T @ some)
        return dq


def _step(values: np.ndarray, squares: np.ndarray, where, up: np.ndarray) -> None:
    """Moves some rows up, less the more they have moved."""
    up = up.astype(np.float32, copy=False)
    total = squares[where] + up * up
    squares[where] = total
    values[where] += RATE * up / np.sqrt(total)


def _cells(column: np.ndarray, width: int) -> np.ndarray:
    """Where one column of each row lies in a flat array."""
    return np.arange(0, len(column) * width, width) + column


def _exp_sums(scores: np.ndarray) -> np.ndarray:
    """Replaces scores by their exponentials, within the range of the type; returns the sum of each row."""
    np.exp(scores.clip(-60, 60, out=scores), out=scores)
    return scores @ np.ones(scores.shape[1], np.float32)


def _log_softmax(scores: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of the share of each row's target; changes ``scores``."""
    total = _exp_sums(scores)
    return np.log(scores.reshape(-1)[_cells(target, scores.shape[1])] / total)


def _streams(texts: Iterator[np.ndarray], start: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of whole texts, each text after CONTEXT times ``start``, and where each text begins.

    At least ``size`` words at a time, then a quarter of those before, up to LONGEST_STEP.
    """
    before, parts, n, done = np.full(CONTEXT, start, np.int32), [], 0, 0

    def stream() -> tuple[np.ndarray, np.ndarray]:
        lengths = [len(x) + CONTEXT for x in parts]
        return np.concatenate([x for part in parts for x in (before, part)]), np.cumsum([CONTEXT, *lengths[:-1]])

    for ids in texts:
        parts.append(ids)
        n += len(ids)
        if n >= min(max(size, done // 4), LONGEST_STEP):
            yield stream()
            parts, n, done = [], 0, done + n
    if parts:
        yield stream()


def _pieces(stream: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Equal parts of LONGEST_STEP words or a little more: where they lie, and their words after CONTEXT others."""
    size = -(-(len(stream) - CONTEXT) // max(1, len(stream) // LONGEST_STEP))
    for at in range(CONTEXT, len(stream), size):
        yield slice(at, at + size), stream[at - CONTEXT:at + size]


def train_model(texts: DataFrame, own: list[bytes], first: tuple[np.ndarray, np.ndarray], mass: np.ndarray) -> np.ndarray | None:
    """What the partitions change in the model by training on their own texts, on average.

    Changes travel in half precision.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model, seen = Words(own), LogBilinear(first, mass), 0
        before = model.parameters.copy()
        model.start_training()
        rng = np.random.default_rng(TaskContext.get().partitionId())
        numbered = _numbers(words, (text for batch in batches for text in text_bytes(batch)))
        for stream, _ in _streams(numbered, model.start, FIRST_STEP):
            for _, ids in _pieces(stream):
                model.train(ids, rng)
            seen += int((stream != model.start).sum())
        if seen:
            changes = (model.parameters - before).astype(np.float16)
            blocks = [changes[i:i + BLOCK].tobytes() for i in range(0, len(changes), BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary()),
                 pa.array([seen] * len(blocks), pa.int64())], ["i", "value", "seen"])

    def average(block: pa.Table) -> pa.Table:
        seen = block["seen"].to_pylist()
        total = sum(np.frombuffer(v.as_py(), np.float16).astype(float) * n for v, n in zip(block["value"], seen, strict=True))
        mean = (total / sum(seen)).astype(np.float16).tobytes()
        return pa.table({"i": block["i"][:1], "value": pa.array([mean], pa.binary())})

    blocks = texts.select("text").mapInArrow(train, "i int, value binary, seen long").groupBy("i").applyInArrow(
        average, "i int, value binary").toArrow().sort_by("i")["value"].to_pylist()
    return np.frombuffer(b"".join(blocks), np.float16) if blocks else None


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Log10 probabilities of every text under the model and under word counts.

    ``docs`` has doc_id and text; rows where the column ``held_out`` is true are scored
    but not learned from.  Returns doc_id, held_out, n_tokens, n_known (seen in
    training), train_tokens, base_score (smoothed word counts) and score (the model).
    A NULL text is empty and has only its end.  Each row gives one row.
    """
    storage_root(docs.sparkSession)
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    texts = docs.filter(~F.col("held_out"))
    counts = count_words(texts).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent, n = top["word"].to_pylist(), top["n"].to_numpy()

    # what share of the tokens each own word has, and all others that end alike
    own = frequent[:int((n >= LEAST_SEEN).sum())]
    known, log_known = frequent[len(own):], np.log10(n[len(own):] + SMOOTHING)
    ending = F.expr("substring(word, greatest(length(word) - 1, 1), 2)")
    shared = counts.join(F.broadcast(docs.sparkSession.createDataFrame(pa.table({"word": pa.array(own, pa.binary())}))),
                         "word", "left_anti")
    sizes = shared.groupBy(F.pmod(F.crc32(ending), F.lit(SHARED_CLASSES)).cast("int").alias("c")).agg(
        F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    mass = np.full(len(own) + SHARED_CLASSES, SMOOTHING)
    mass[:len(own)] += n[:len(own)]
    for c, words, different in sizes:
        mass[len(own) + c] += words + SMOOTHING * different
    first = first_members(n[:len(own)])
    changes = train_model(texts, own, first, mass)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, model, row = Words(own), LogBilinear(first, mass, changes), TaskContext.get().partitionId() << 33
        known_words = pa.array(known, pa.binary())
        # nothing for what stands before a text
        log_mass = np.append(np.log10(mass), 0)
        log_own = np.where(np.arange(len(log_mass)) < len(own), log_mass, 0)
        for batch in batches:
            counted, rare, sums = [np.empty((3, 0))], [pa.array([], pa.binary())], [np.empty((2, 0))]

            def numbered(texts: Iterator[bytes], counted: list = counted, rare: list = rare) -> Iterator[np.ndarray]:
                for words, lengths in split_words(texts):
                    ids, text = numbers.of(words), np.arange(len(lengths)).repeat(lengths)
                    other = np.flatnonzero(ids >= len(own))
                    others = words.take(pa.array(other))
                    at = _places(others, known_words)
                    seen = at >= 0
                    counted.append(np.stack([lengths, np.bincount(text[other[~seen]], minlength=len(lengths)),
                                             np.bincount(text[other[seen]], log_known[at[seen]], len(lengths))]))
                    rare.append(others.filter(pa.array(~seen)))
                    yield from np.split(ids, lengths.cumsum()[:-1])

            for stream, starts in _streams(numbered(text_bytes(batch)), model.start, LONGEST_STEP):
                shares = -log_mass[stream]
                for where, ids in _pieces(stream):
                    shares[where] += model.log_prob(ids)[CONTEXT:] / np.log(10)
                sums.append(np.stack([np.add.reduceat(log_own[stream], starts), np.add.reduceat(shares, starts)]))
            (n_tokens, n_rare, log_counts), (log_frequent, log_shares) = np.hstack(counted), np.hstack(sums)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(np.arange(row, row + len(n_tokens))),
                 pa.array(n_tokens.astype(np.int64)), pa.array((n_tokens - n_rare).astype(np.int64)),
                 pa.array(log_counts + log_frequent), pa.array(log_shares),
                 pa.ListArray.from_arrays(np.append(0, n_rare.cumsum()).astype(np.int32), pa.concat_arrays(rare))],
                ["doc_id", "held_out", "row", "n_tokens", "n_frequent", "log_counts", "log_shares", "rare"])
            row += len(n_tokens)

    scored = docs.mapInArrow(
        score, f"doc_id {id_type}, held_out boolean, row long, n_tokens long, n_frequent long, log_counts double, "
               "log_shares double, rare array<binary>").checkpoint()
    others = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("log_rare"))
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    per_token = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return scored.drop("rare").join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (log_counts - F.col("n_tokens") * per_token).alias("base_score"),
        (log_counts + F.col("log_shares")).alias("score"))
