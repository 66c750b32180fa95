"""Online packing of tokenised documents by the sum of squares of equally filled windows.

Documents arrive one at a time. Each goes to the fill level that leaves the smallest sum of
squared counts of partially filled windows, so that no level gathers many of them. An array
holds how many windows stand at each level, so a choice costs the same however many are open.

Each task packs the documents it reads, without a shuffle, and keeps a bounded number of
windows open. When it has too many, and at its end, it pours the emptiest windows into the
fullest, cutting documents where a window is full. One window may remain; it is cut into
lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchledger.llm.tokens import Encoder, ids_crc32, loaded, shared_file, tokenizer_path

#: Windows that a task keeps open; bounds its memory.
MOST_OPEN = 4096
_FAR = np.int64(1 << 40)
#: A piece of a document: its row, where it starts, its ids, and the document's length.
Piece = tuple[object, int, np.ndarray, int]


class Windows:
    """Windows of ``length`` tokens being filled; ``closed`` gathers the finished ones."""

    def __init__(self, length: int):
        self.length = length
        self.counts = np.zeros(length + 1, np.int64)
        self.levels: list[list[list[Piece]]] = [[] for _ in range(length)]
        self.closed: list[list[Piece]] = []

    def level_for(self, size: int) -> int:
        """The fill level (0: a new window) from which adding ``size`` leaves the smallest sum of squares."""
        c = self.counts
        leave = np.where(c > 0, 1 - 2 * c, _FAR)
        leave[0] = 0
        arrive = 2 * c + 1
        arrive[self.length] = 0  # a full window counts no more
        change = leave[: self.length - size + 1] + arrive[size:]
        return int(len(change) - 1 - np.argmin(change[::-1]))  # the fullest among equals

    def add(self, row: object, ids: np.ndarray) -> None:
        """Place a document: full windows of its own, and what is left where it fits best."""
        at = 0
        while len(ids) - at >= self.length:
            self.closed.append([(row, at, ids[at : at + self.length], len(ids))])
            at += self.length
        size = len(ids) - at
        if not size:
            return
        level = self.level_for(size)
        window = self.levels[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append((row, at, ids[at:].copy() if at else ids, len(ids)))
        if level + size == self.length:
            self.closed.append(window)
        else:
            self.levels[level + size].append(window)
            self.counts[level + size] += 1
        if self.counts.sum() > MOST_OPEN:
            self.settle()

    def settle(self) -> None:
        """Close all windows: the emptiest fill up the others, and the last one is cut at powers of two."""
        still = [(level, window) for level, windows in enumerate(self.levels) for window in windows]
        full, empty = len(still) - 1, 0
        while empty < full:
            fill, target = still[full]
            size, source = still[empty]
            piece = source.pop()
            head, tail = _cut(piece, self.length - fill)
            target.append(head)
            still[full] = fill + len(head[2]), target
            if tail:
                source.append(tail)
            still[empty] = size - len(head[2]), source
            if still[full][0] == self.length:
                self.closed.append(target)
                full -= 1
            empty += not source
        if still and empty == full and still[full][1]:
            size, pieces = still[full]
            for part in [1 << i for i in range(size.bit_length()) if size >> i & 1]:
                window = []
                while part:
                    head, tail = _cut(pieces.pop(), part)
                    window.append(head)
                    part -= len(head[2])
                    if tail:
                        pieces.append(tail)
                self.closed.append(window)
        self.levels = [[] for _ in range(self.length)]
        self.counts[:] = 0


def _cut(piece: Piece, room: int) -> tuple[Piece, Piece | None]:
    row, start, ids, total = piece
    if len(ids) <= room:
        return piece, None
    return (row, start, ids[:room], total), (row, start + room, ids[room:], total)


def pack_online(docs: DataFrame, length: int = 1024, end_id: int = 0, id: str = "doc_id", text: str = "text",
                tokenizer: str | None = None) -> DataFrame:
    """Every document's place in windows of ``length`` tokens, one row per piece.

    Columns: the id, ``start`` and ``length`` of the piece in its document, ``ids_crc32``,
    ``doc_tokens`` (the document with its ``end_id``), ``sequence_id`` and ``offset`` there.
    Windows are full or hold a power of two of tokens. Null text counts as empty; repeated rows
    and rows without an id are packed like any other.
    """
    shared = shared_file(docs.sparkSession, tokenizer_path(tokenizer, "byte_bpe_50k.json"))
    numbers = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    schema = T.StructType([T.StructField("_id", docs.schema[id].dataType), *[T.StructField(n, T.LongType()) for n in numbers]])

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, windows = loaded(shared, Encoder), Windows(length)
        next_id = TaskContext.get().partitionId() << 33

        def finished() -> pd.DataFrame:
            nonlocal next_id
            out = []
            for window in windows.closed:
                offset = 0
                for row, start, ids, total in window:
                    out.append((row, start, len(ids), ids_crc32(ids), total, next_id, offset))
                    offset += len(ids)
                next_id += 1
            windows.closed.clear()
            return pd.DataFrame(out, columns=["_id", *numbers])

        for frame in frames:
            for row, t in zip(frame["_id"].astype(object).where(frame["_id"].notna(), None), frame["_text"]):
                windows.add(row, np.append(encoder.encode(t), encoder.kind.type(end_id)))
            yield finished()
        windows.settle()
        yield finished()

    rows = docs.select(F.col(f"`{id}`").alias("_id"), F.col(f"`{text}`").alias("_text"))
    return rows.mapInPandas(packed, schema).withColumnRenamed("_id", id)
