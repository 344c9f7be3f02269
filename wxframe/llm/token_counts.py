"""Token counts of texts under a byte-level BPE tokenizer.

BPE merges only inside a pre-token, so a text's count is the sum over its
pre-tokens.  Most pre-tokens are single tokens.  Which vocabulary strings those
are is proved once, by encoding each string with the tokenizer; a text's
matching pre-tokens are then counted by lookup, and only the others are merged.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.llm.tokens import CACHE_ENTRIES, byte_letters, load_tokenizer

# How byte-level BPE vocabularies of this family split a text before merging.
PRE_TOKENS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The same for texts of Latin letters only, where explicit classes are twice as fast.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", r"\x09-\x0d\x20\x85\xa0"
LATIN_PRE_TOKENS = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
LAST_LATIN = "ɏ"


@lru_cache(maxsize=1 << 16)
def _is_settled(char: str) -> bool:
    """Whether all Unicode versions since 3.2 put the character in one class."""
    old = unicodedata.ucd_3_2_0.category(char)
    return old != "Cn" and old == unicodedata.category(char)


class TokenCounter:
    """Counts tokens exactly as the tokenizer does."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = self._prove_whole_tokens()
        self.merge = self._merger()
        self.merged: dict[str, int] = {}

    def _prove_whole_tokens(self) -> set[str]:
        """Vocabulary strings that are one pre-token and encode as one token."""
        ids = range(self.tokenizer.get_vocab_size())
        texts = [t for t in self.tokenizer.decode_batch([[i] for i in ids]) if t and t not in self.special]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return {t for t, e in zip(texts, encoded, strict=True) if len(e) == 1}

    def _merger(self) -> Callable[[str], list[int]]:
        """Merges one pre-token.

        Where each merge made the next id, ids are merge ranks, and a plain
        rank-based merger gives the same tokens several times faster.
        """
        model = json.loads(self.tokenizer.to_str())["model"]
        vocab, merges = model["vocab"], model["merges"]
        pairs = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in merges]
        letters = byte_letters()
        if any(vocab[pair] != 256 + i for i, pair in enumerate(pairs)) or len(vocab) != 256 + len(pairs):
            return lambda piece: self.tokenizer.encode(piece, add_special_tokens=False).ids
        ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items()}
        return tiktoken.Encoding("merge", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        if text.isascii() or max(text) <= LAST_LATIN:
            pieces = LATIN_PRE_TOKENS.findall(text)
        elif all(map(_is_settled, set(text))):
            pieces = PRE_TOKENS.findall(text)
        else:    # the two libraries may class a character differently
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        whole, merged = self.whole, self.merged
        rest = [p for p in pieces if p not in whole]
        if len(merged) > CACHE_ENTRIES:
            merged.clear()
        for piece in rest:
            if piece not in merged:
                merged[piece] = len(self.merge(piece))
        return len(pieces) - len(rest) + sum(map(merged.__getitem__, rest))


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit``) of each text.

    ``tokenizer`` is the path of a ``.json`` file that every executor can read.  A
    NULL text is empty and has no tokens.  Each row gives one row, with its
    doc_id, NULL or not.  No shuffle, and no more than one batch of texts in
    memory.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return texts.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
