"""Packs tokenized documents into training sequences of a fixed length.

Documents stay in table order.  Their ids form one stream, and dynamic
programming picks where to cut it: a window may end at a document or sentence
end, and the cuts minimise padding plus a penalty for each cut inside a document.
A monotone queue gives each step's best predecessor in constant time.
"""

from __future__ import annotations

import json
import re
import string
import zlib
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wxframe.llm.tokens import CACHE_ENTRIES, byte_letters, load_tokenizer, text_bytes

ID_BYTES = 4
# Windows planned at once; memory and delay do not grow with the partition.
PLAN_WINDOWS = 64
# A cut at the end of a sentence or clause costs as much as this many padded positions.
CLAUSE_PENALTY = 4
# Only longer stretches without such an end may be cut inside, at this distance and cost.
STRETCH, STRETCH_PENALTY = 128, 64
CLAUSE_ENDS = np.isin(np.arange(256), [*b".!?,;:"])

# A faster library merges most words.  It needs the pieces of words that this pattern
# finds in lower case, and it knows no piece ends, so each UTF-8 byte becomes one
# character, and the last byte of a piece becomes another.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SHORTENED = re.compile(rb"(?<![!-/:-@\[-`{-~])'(?:[stmd]|re|ve|ll)")
SPACE, LETTER, DIGIT, MARK, OTHER = range(5)
# bytes of A-Z and of the Latin letters whose first byte is C3, in lower case
LOWER = bytes(b + 32 if b in range(0x41, 0x5B) or b in range(0x80, 0x9F) else b for b in range(256))
_LATIN = [0xC3, *range(0x9F, 0xC0)]
KIND = np.full(256, OTHER, np.uint8)
KIND[[*b"\t\n\v\f\r "]] = SPACE
KIND[[*string.ascii_letters.encode(), 0xC3, *range(0x80, 0xC0)]] = LETTER
KIND[[*string.digits.encode()]] = DIGIT
KIND[[*string.punctuation.encode()]] = MARK
# Characters for bytes inside a piece and at its end; the ASCII ones are faster.
INNER = dict(zip([*string.ascii_lowercase.encode(), *_LATIN, *string.punctuation.encode()],
                 [*range(0x40, 0x80), *range(0x100, 0x200)], strict=False))
LAST = dict(zip([*string.ascii_lowercase.encode(), *string.digits.encode(), *string.punctuation.encode(), *_LATIN],
                [*range(0x40), *range(0x200, 0x300)], strict=False))
PIECE = r"[\x40-\x7f\u0100-\u01ff]*[\x00-\x3f\u0200-\u02ff]"
CODES = np.zeros(512, np.uint16)
CODES[list(INNER)] = list(INNER.values())
CODES[[256 + b for b in LAST]] = list(LAST.values())
# stands for a word that the tokenizer itself encodes
WORD = "\uffff"
# Texts are encoded together up to this many bytes, few enough for the processor's cache.
BLOCK_BYTES = 1 << 18


def _merger(tokenizer) -> tuple[tiktoken.Encoding, np.ndarray] | None:
    """A merger for coded pieces, and which ids end a piece; None if the tokenizer works in another way."""
    spec = json.loads(tokenizer.to_str())
    model, splits = spec["model"], (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
    made = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in model.get("merges", [])]
    if (not end or {"Regex": SPLIT} not in [x.get("pattern") for x in splits]
            or {"type": "Lowercase"} not in (spec["normalizer"] or {}).get("normalizers", [])
            or any(vocab[token] != 512 + i for i, token in enumerate(made))):
        return None
    to_byte, ranks, word = byte_letters(), {}, max(vocab.values()) + 1
    ends = np.ones(word + 1, bool)
    for token, i in vocab.items():
        last = token.endswith(end) and token != end
        data = [to_byte.get(c, -1) for c in (token[:-len(end)] if last else token)]
        ends[i] = last
        if i < 512 + len(made) and all(b in INNER for b in data[:-1]) and data[-1] in (LAST if last else INNER):
            codes = [INNER[b] for b in data[:-1]] + [(LAST if last else INNER)[data[-1]]]
            ranks["".join(map(chr, codes)).encode()] = i
    return tiktoken.Encoding("pieces", pat_str=PIECE, mergeable_ranks=ranks, special_tokens={WORD: word}), ends


class WordEncoder(dict):
    """Ids of texts as little-endian 32-bit numbers.

    The tokenizer drops white space and never merges across it, so a text's ids
    are those of its words.  Words of ASCII characters and common Latin letters are
    encoded many at a time; the tokenizer encodes each other new word once.
    """

    def __init__(self, path: str):
        super().__init__()
        self.older = {}
        self.tokenizer = load_tokenizer(path)
        special = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(special) or b"(?!)")
        self.merger, self.piece_ends = _merger(self.tokenizer) or (None, None)

    def __missing__(self, word: bytes) -> bytes:
        data = self.older.get(word)
        if data is None:
            data = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        if len(word) <= 64:
            self[word] = data
        return data

    def encode(self, texts: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each text's ids, and the number of ids before the end of each clause."""
        block, size = [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK_BYTES:
                yield from self._encode(block)
                block, size = [], 0
        if block:
            yield from self._encode(block)

    def _encode(self, texts: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        if len(self) > CACHE_ENTRIES:       # words still in use come back from the older half
            self.older = dict(self)
            self.clear()
        raw = b" ".join([*texts, b""])
        text = raw.translate(LOWER)
        data = np.frombuffer(text, np.uint8)
        kind = KIND[data]
        last = np.append(kind[1:] != kind[:-1], False) | (kind == DIGIT)
        if b"'" in text:
            for found in SHORTENED.finditer(text):
                last[found.start()], last[found.end() - 1] = False, True
        kept = kind != SPACE
        last &= kept
        codes = CODES[data + np.uint16(256) * last]

        words, at = self._other_words(raw, kind)
        if words:
            inside = np.zeros(len(data) + 1, np.int8)
            inside[at[0]], inside[at[1]] = 1, -1
            inside = inside[:-1].cumsum(dtype=np.int8) > 0
            kept[inside] = last[inside] = False
            kept[at[1] - 1] = last[at[1] - 1] = True
            codes[at[1] - 1] = ord(WORD)
        ids = np.zeros(0, np.uint32)
        if kept.any():
            coded = codes[kept].tobytes().decode("utf-16-le")
            ids = self.merger.encode_to_numpy(coded, allowed_special={WORD}) if self.merger else np.zeros(len(words), np.uint32)
        ends = np.append(0, np.flatnonzero(self.piece_ends[ids]) + 1) if self.merger else np.arange(len(ids) + 1)
        if words:
            encoded = [self[word] for word in words]
            other = ids == len(self.piece_ends) - 1 if self.merger else np.ones(len(ids), bool)
            width = np.ones(len(ids), np.int64)
            width[other] = [len(x) // ID_BYTES for x in encoded]
            ends = np.append(0, width.cumsum())[ends]
            ids = ids.repeat(width)
            ids[other.repeat(width)] = np.frombuffer(b"".join(encoded), np.uint32)

        # ends[k] is the number of ids in the first k pieces
        places = np.flatnonzero(last)
        clause = np.flatnonzero(CLAUSE_ENDS[data[places]] & (kind[places + 1] == SPACE)) + 1
        until = np.searchsorted(places, np.cumsum([len(x) + 1 for x in texts]))
        data, start = ids.tobytes(), 0
        clauses, parts = ends[clause], np.searchsorted(clause, until, "right").tolist()
        first = 0
        for end, part in zip(ends[until].tolist(), parts, strict=True):
            yield data[start * ID_BYTES:end * ID_BYTES], [*(clauses[first:part] - start).tolist(), end - start]
            start, first = end, part

    def _other_words(self, raw: bytes, kind: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """Words for the tokenizer itself, and where they start and end."""
        odd = kind == OTHER
        if not self.merger:
            odd = kind != SPACE
        elif b"\xc3\x97" in raw or b"\xc3\xb7" in raw:        # signs among the Latin letters
            data = np.frombuffer(raw, np.uint8)
            odd[:-1] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))
        for found in self.special.finditer(raw):
            odd[found.start()] = True
        if not odd.any():
            return [], np.empty((2, 0), int)
        spaces = np.append(-1, np.flatnonzero(kind == SPACE))
        after = np.unique(np.searchsorted(spaces, np.flatnonzero(odd)))
        at = np.stack([spaces[after - 1] + 1, spaces[after]])
        return [raw[start:end] for start, end in at.T.tolist()], at


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def plan_cuts(ends: list[int], penalties: list[int], length: int) -> list[int]:
    """Where to cut a stream that starts at 0 into windows of at most ``length``.

    ``ends`` are the allowed positions, rising by at most ``length`` each.
    Minimises padding plus penalties.  What follows the last cut is shorter than a
    window and stays open.
    """
    # cost[j] = penalty[j] + length - end[j] + min(cost[i] + end[i]) over i within reach
    previous, costs = [], []
    queue = deque([(0, 0, -1)])      # (cost + end, end, index), rising in both
    for j, (end, penalty) in enumerate(zip(ends, penalties, strict=True)):
        while queue[0][1] < end - length:
            queue.popleft()
        best, _, i = queue[0]
        previous.append(i)
        total = best + penalty + length
        costs.append(total - end)
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, end, j))
    near = [j for j in range(len(ends)) if ends[j] > ends[-1] - length]
    j = min(near, key=costs.__getitem__) if ends[-1] >= length else -1
    cuts = []
    while j >= 0:
        cuts.append(ends[j])
        j = previous[j]
    return cuts[::-1]


def powers_of_two(start: int, end: int) -> list[int]:
    """Ends of windows over ``start`` to ``end`` whose lengths are falling powers of two."""
    cuts = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        cuts.append(start)
    return cuts


class Packer:
    """Packs a stream of documents; gives out the pieces of each finished window."""

    def __init__(self, length: int):
        self.length = length
        self.docs: deque = deque()     # (doc_id, first position, ids) of the open documents
        self.ends: list[int] = []
        self.penalties: list[int] = []
        self.start = self.end = 0      # of the ids not yet packed
        self.windows = 0

    def add(self, doc_id, ids: bytes, clause_ends: list[int]) -> Iterator[tuple]:
        n = len(ids) // ID_BYTES
        self.docs.append((doc_id, self.end, ids))
        last = self.end
        for at in clause_ends:
            at += self.end
            while at - last > STRETCH:
                last += STRETCH
                self._allow(last, STRETCH_PENALTY)
            if last < at < self.end + n:
                self._allow(at, CLAUSE_PENALTY)
                last = at
        self.end += n
        self._allow(self.end, 0)
        if self.end - self.start > PLAN_WINDOWS * self.length:
            yield from self._pack(final=False)

    def _allow(self, end: int, penalty: int) -> None:
        self.ends.append(end)
        self.penalties.append(penalty)

    def finish(self) -> Iterator[tuple]:
        if self.end > self.start:
            yield from self._pack(final=True)

    def _pack(self, final: bool) -> Iterator[tuple]:
        cuts = [self.start + c for c in
                plan_cuts([e - self.start for e in self.ends], self.penalties, self.length)]
        if final:       # the rest would be padded; powers of two need no padding
            cuts += powers_of_two(cuts[-1] if cuts else self.start, self.end)
        for cut in cuts:
            yield from self._window(cut)
        kept = next((i for i, e in enumerate(self.ends) if e > self.start), len(self.ends))
        del self.ends[:kept], self.penalties[:kept]

    def _window(self, cut: int) -> Iterator[tuple]:
        offset = 0
        while self.start < cut:
            doc_id, first, ids = self.docs[0]
            total = len(ids) // ID_BYTES
            skipped = self.start - first
            n = min(cut, first + total) - self.start
            piece = ids[skipped * ID_BYTES:(skipped + n) * ID_BYTES]
            yield doc_id, skipped, n, zlib.crc32(piece), total, self.windows, offset
            offset += n
            self.start += n
            if skipped + n == total:
                self.docs.popleft()
        self.windows += 1


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents laid into sequences of at most ``length`` ids.

    ``docs`` has doc_id and text; ``tokenizer`` is the path of a ``.json`` file that
    every executor can read and that drops white space.  ``end_id`` follows each
    document.  Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id
    and offset.  Sequences are to be padded to ``length`` unless they are a power
    of two long.  A NULL text is empty and gives its end id; repeated rows are
    packed once each.  No shuffle: each partition packs its own rows, and
    sequence_id holds the partition's number in its upper bits.
    """
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    end = end_id.to_bytes(ID_BYTES, "little")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(tokenizer), Packer(length)
        base = TaskContext.get().partitionId() << 40
        arrow_id = None

        def table(pieces: list[tuple]) -> pa.RecordBatch:
            doc_ids, *rest = zip(*pieces, strict=True)
            rest[4] = [base + w for w in rest[4]]
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, arrow_id), *(pa.array(c, pa.int64()) for c in rest)], columns)

        for batch in batches:
            arrow_id = batch.column("doc_id").type
            pieces = []
            for doc_id, (ids, ends) in zip(batch.column("doc_id").to_pylist(), encoder.encode(text_bytes(batch)), strict=True):
                pieces.extend(packer.add(doc_id, ids + end, ends))
            if pieces:
                yield table(pieces)
        if rest := list(packer.finish()):
            yield table(rest)

    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {id_type}, " + ", ".join(f"`{c}` long" for c in columns[1:]))
