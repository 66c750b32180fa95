"""Token ids of whole texts by a tokenizer file, with the work of repeated words saved.

In a byte-level BPE a space that stands between other characters always opens a new
piece, so a text can be cut before its spaces and each unit encoded once. Texts where a
space has white space on both sides are encoded whole, because there a piece may span
several spaces.
"""

from __future__ import annotations

import ctypes
import gc
import json
import os
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Units remembered per worker before the older half is let go.
CACHE_UNITS = 900_000
#: How a byte-level BPE cuts text into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WIDE_GAP = re.compile(r"\s (?!\S)")
_LOADED: dict[int, object] = {}


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(other)) for b in range(256)]


BYTE_SYMBOLS = _byte_symbols()


def tokenizer_path(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_file(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file's text for every executor; only the driver needs to see the path."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def only(key: int, make):
    """What ``make`` returned for ``key``. A worker process keeps one such object, the last one used."""
    if key not in _LOADED:
        forget()
        _LOADED[key] = make()
    return _LOADED[key]


def forget() -> None:
    """Let go of what an earlier stage left in this worker process, and of memory it no longer uses.

    Workers are kept and used again. Their allocators hold on to freed memory unless told.
    """
    if _LOADED:
        _LOADED.clear()
        gc.collect()  # an encoder and its remembered words refer to each other
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def loaded(shared: Broadcast, kind):
    """``kind(text)`` of a shared file, built once in each worker process."""
    key = hash((kind.__name__, crc32(shared.value[:4096].encode()), len(shared.value)))
    return only(key, lambda: kind(shared.value))


class UnitCache(dict):
    """Results by unit, in two generations: when the younger is full it becomes the older."""

    def __init__(self, make, units: int = CACHE_UNITS):
        super().__init__()
        self.make, self.older, self.half = make, {}, units // 2

    def __missing__(self, unit: str):
        found = self.older.get(unit)
        if found is None:
            found = self.make(unit)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[unit] = found
        return found


def units(text: str) -> list[str] | None:
    """The text cut before its spaces, spaces dropped; None where that isn't safe.

    All units but the first stand for a space and themselves.
    """
    return None if _WIDE_GAP.search(text) else text.split(" ")


class Encoder:
    """Token ids as little-endian bytes of ``width`` (2 while the vocabulary fits, else 4)."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        config = json.loads(tokenizer_json)
        before = config.get("pre_tokenizer") or {}
        self.by_unit = (
            config["model"].get("type", "BPE") == "BPE" and config.get("normalizer") is None
            and before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
        )
        self.special = [t["content"] for t in config.get("added_tokens", [])]
        self.cache, self.pieces = UnitCache(self._unit), UnitCache(self._piece)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _unit(self, unit: str) -> bytes:
        pieces = PIECES.findall(" " + unit)
        return self._piece(pieces[0]) if len(pieces) == 1 else b"".join(map(self.pieces.__getitem__, pieces))

    def _piece(self, piece: str) -> bytes:
        symbols = piece.encode("utf-8", "replace").decode("latin-1").translate(BYTE_SYMBOLS)
        return np.array([t.id for t in self.tokenizer.model.tokenize(symbols)], self.kind).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one whole text, without special tokens added around it."""
        if not text:
            return np.zeros(0, self.kind)
        parts = units(text) if self.by_unit and not any(s in text for s in self.special) else None
        if parts is None:
            return np.frombuffer(self._whole(text), self.kind)
        return np.frombuffer(self._whole(parts[0]) + b"".join(map(self.cache.__getitem__, parts[1:])), self.kind)


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids written as little-endian unsigned 32-bit integers."""
    return crc32(ids.astype("<u4").tobytes())
