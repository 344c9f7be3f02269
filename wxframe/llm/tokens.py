"""Tokenizer files and text batches, shared by the operators that run in Python tasks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa

# Distinct strings a task remembers before it starts anew: tens of MB at most.
CACHE_ENTRIES = 1 << 18


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, read once per Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"    # Spark already runs a task per core
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if visible, else from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The UTF-8 bytes of a text column, one text at a time; NULL is empty."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""
