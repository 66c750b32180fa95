"""Token counts by byte-pair merging with a heap over a linked list of symbols.

A piece of text starts as one symbol per byte. The adjacent pair of lowest merge rank is
popped from a heap and joined, its new neighbours are pushed, and so on until no pair has
a rank. Each merge shortens the piece by one, so the count is the number of bytes minus
the number of merges; no token ids are made.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.llm.tokens import BYTE_SYMBOLS, PIECES, UnitCache, loaded, shared_file, tokenizer_path, units

def merge_count(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many merges byte-pair encoding makes in ``symbols``, lowest rank first, then leftmost."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
    heapify(heap)
    merges = 0
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if j >= n or (symbols[i], symbols[j]) != pair:
            continue  # one of the two was merged meanwhile
        merges += 1
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (rank := ranks.get(p := (symbols[i], symbols[k]))) is not None:
                heappush(heap, (rank, i, p))
        if (h := before[i]) >= 0 and (rank := ranks.get(p := (symbols[h], symbols[i]))) is not None:
            heappush(heap, (rank, h, p))
    return merges


class Counter:
    """Counts the tokens of whole texts as the tokenizer file's own library would."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model, before = config["model"], config.get("pre_tokenizer") or {}
        added = config.get("added_tokens", [])
        if (model.get("type", "BPE") != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
                or config.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("only plain byte-level BPE files can be counted")
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.ranks = {pair: i for i, pair in enumerate(pairs)}
        names = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.names = names
        self.pieces = UnitCache(self._piece)
        self.units = UnitCache(lambda unit: self._pieces(" " + unit))

    def _piece(self, piece: str) -> int:
        data = piece.encode("utf-8", "replace")
        return len(data) - merge_count([BYTE_SYMBOLS[b] for b in data], self.ranks)

    def _pieces(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, PIECES.findall(text)))

    def count(self, text: str | None) -> int:
        """Tokens of one whole text; a special token's string inside it counts as one."""
        if not text:
            return 0
        if self.special is not None and any(s in text for s in self.names):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self._part, parts))
        return self._part(text)

    def _part(self, text: str) -> int:
        if not text:
            return 0
        parts = units(text)
        if parts is None:
            return self._pieces(text)
        return self._pieces(parts[0]) + sum(map(self.units.__getitem__, parts[1:]))


def with_token_counts(docs: DataFrame, text: str = "text", tokenizer: str | None = None,
                      into: str = "n_tokens") -> DataFrame:
    """``docs`` with a long column ``into``: the tokens of each whole text (null or empty: 0).

    ``tokenizer`` is the path of a byte-level BPE file. One pass without a shuffle; every
    input column and row is kept, and an existing column named ``into`` is replaced.
    """
    shared = shared_file(docs.sparkSession, tokenizer_path(tokenizer, "byte_bpe_50k.json"))

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        counter = loaded(shared, Counter)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.withColumn(into, counted(F.col(f"`{text}`")))
