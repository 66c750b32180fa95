"""Benchmark passages in documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words, each a set of short shingles.
A document holds a window only if it has all of the window's shingles, so one of them is a
sufficient prefix to join on. Shingles are ordered by how often they occur in all
documents, and each window joins on its rarest. Where a document has that shingle, its
place in the window says where the window would have to begin; places outside the text are
dismissed, and the rest are verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.llm.storage import stored
from matchledger.llm.tokens import forget
from matchledger.llm.words import WordBatch, batches, folded, window_hashes

#: Words in a shingle, fewer only in windows that are shorter.
SHINGLE = 3
#: Windows handled in one pass over the documents; about 20 MB go to each worker.
WINDOWS_PER_PASS = 100_000
_FILTER_BITS = 22


def item_windows(items: DataFrame, width: int, id: str, text: str) -> DataFrame:
    """(item, window) rows: each run of ``width`` words of an item, or all its words if fewer."""

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            w = folded(t).split()
            out.append([b" ".join(w[i : i + width]) for i in range(max(1, len(w) - width + 1))] if w else [])
        return pd.Series(out)

    return items.select(F.col(f"`{id}`").cast("string").alias("item"), F.explode(cut(F.col(f"`{text}`"))).alias("window")).distinct()


@dataclass
class Windows:
    """Windows of one pass, with the shingle that each joins on once that is chosen."""

    items: list[str | None]
    texts: list[list[bytes]]
    shingles: dict[int, np.ndarray]  # by shingle width: the distinct hashes, sorted
    hashes: list[np.ndarray]  # of each window's shingles
    prefixes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] | None = None  # hash, window, place, sorted by hash

    @classmethod
    def of(cls, rows: list) -> Windows:
        texts = [bytes(r["window"]).split() for r in rows]
        hashes = [window_hashes(WordBatch([b" ".join(t)]).words, min(SHINGLE, len(t))) for t in texts]
        widths = {min(SHINGLE, len(t)) for t in texts}
        by_width = {w: np.unique(np.concatenate([h for t, h in zip(texts, hashes) if min(SHINGLE, len(t)) == w])) for w in widths}
        return cls([r["item"] for r in rows], texts, by_width, hashes)

    def choose(self, counts: dict[tuple[int, int], int]) -> None:
        """Let each window join on the shingle that occurs least; ``counts`` by width and number."""
        found: dict[int, list[tuple[int, int, int]]] = {w: [] for w in self.shingles}
        for i, (t, h) in enumerate(zip(self.texts, self.hashes)):
            w = min(SHINGLE, len(t))
            often = [counts.get((w, int(k)), 0) for k in np.searchsorted(self.shingles[w], h)]
            place = int(np.argmin(often))
            found[w].append((int(h[place]), i, place))
        self.prefixes = {}
        for w, rows in found.items():
            rows.sort()
            self.prefixes[w] = (np.array([r[0] for r in rows], np.uint64), np.array([r[1] for r in rows]), np.array([r[2] for r in rows]))


def _located(wanted: np.ndarray, have: np.ndarray) -> np.ndarray:
    """Places in ``have`` whose value is in the sorted ``wanted``."""
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    shift = np.uint64(64 - _FILTER_BITS)
    maybe[wanted >> shift] = True
    at = np.flatnonzero(maybe[have >> shift])
    k = np.minimum(np.searchsorted(wanted, have[at]), len(wanted) - 1)
    return at[wanted[k] == have[at]]


def _shingle_counts(docs: DataFrame, windows, text: str) -> dict[tuple[int, int], int]:
    """How often the shingles of a pass occur in all documents."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget()
        wanted = windows.value.shingles
        totals = {w: np.zeros(len(s), np.int64) for w, s in wanted.items()}
        for frame in frames:
            for a, b in batches(frame["text"]):
                batch = WordBatch([folded(t) for t in frame["text"].iloc[a:b]])
                for w, s in wanted.items():
                    have = batch.windows(w)[0]
                    np.add.at(totals[w], np.searchsorted(s, have[_located(s, have)]), 1)
        for w, n in totals.items():
            seen = np.flatnonzero(n)
            yield pd.DataFrame({"width": w, "shingle": seen, "n": n[seen]})

    rows = docs.select(F.col(f"`{text}`").alias("text")).mapInPandas(count, "width int, shingle long, n long")
    return {(r["width"], r["shingle"]): r["n"] for r in rows.groupBy("width", "shingle").agg(F.sum("n").alias("n")).collect()}


def _occurrences(batch: WordBatch, windows: Windows) -> Iterator[tuple[int, int, int]]:
    """(text, first word within it, window) of every window that stands in a text."""
    for w, (hashes, which, place) in windows.prefixes.items():
        have, owner, word = batch.windows(w)
        for at in _located(hashes, have):
            a, b = np.searchsorted(hashes, have[at], "left"), np.searchsorted(hashes, have[at], "right")
            text = owner[at]
            for i in range(a, b):
                start, words = word[at] - place[i], windows.texts[which[i]]
                if batch.first[text] <= start and start + len(words) <= batch.first[text + 1]:
                    end = batch.at[start + len(words) - 1] + len(words[-1])
                    if batch.data[batch.at[start] : end + 1].split() == words:
                        yield int(text), int(start - batch.first[text]), int(which[i])


def with_matches(docs: DataFrame, items: DataFrame, width: int = 13, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", into: str = "matches", windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """``docs`` with a struct column ``into``: which benchmark items stand in each whole text.

    Its fields: ``n_words``; ``hits``, the (start, length) runs of words that are covered by
    windows; ``items``, the distinct ids of their items as strings, sorted. An item without
    words matches nothing; one without an id covers words but isn't listed. Null text has no
    words. Every row and column of ``docs`` is kept.

    ``docs`` is read twice for each pass of ``windows_per_pass`` windows.
    """
    spark = docs.sparkSession
    windows = stored(item_windows(items, width, item_id, item_text))
    passes = -(-windows.count() // windows_per_pass) or 1
    part = F.pmod(F.xxhash64("item", "window"), F.lit(passes))
    schema = "struct<n_words:long,hits:array<struct<start:long,length:long>>,items:array<string>>"
    out = docs.withColumn(into, F.lit(None).cast(schema))
    for k in range(passes):
        if k:
            out = stored(out)
        chosen = Windows.of(windows.where(part == k).collect())  # about windows_per_pass short rows
        first = spark.sparkContext.broadcast(chosen)
        chosen.choose(_shingle_counts(docs, first, text) if chosen.texts else {})
        first.unpersist()
        out = out.withColumn(into, _matching(spark.sparkContext.broadcast(chosen), schema)(F.col(f"`{text}`"), F.col(f"`{into}`")))
    return out


def _matching(shared, schema: str):
    @F.pandas_udf(schema)
    def match(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        windows, rows = shared.value, []
        for a, b in batches(texts):
            batch = WordBatch([folded(t) for t in texts.iloc[a:b]])
            found: dict[int, list[tuple[int, int]]] = {}
            for t, start, i in _occurrences(batch, windows):
                found.setdefault(t, []).append((start, i))
            for t, n in enumerate(np.diff(batch.first)):
                hits, ids = before["hits"].iloc[a + t], before["items"].iloc[a + t]
                runs = [] if hits is None else [(h["start"], h["length"]) for h in hits]
                names = set() if ids is None else set(ids)
                if t in found:
                    runs = joined_runs(runs + [(s, len(windows.texts[i])) for s, i in found[t]])
                    names |= {windows.items[i] for _, i in found[t]} - {None}
                rows.append((n, [{"start": s, "length": m} for s, m in runs], sorted(names)))
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return match


def joined_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """(start, length) runs with overlapping and touching ones made one."""
    out: list[list[int]] = []
    for start, n in sorted(runs):
        if out and start <= out[-1][0] + out[-1][1]:
            out[-1][1] = max(out[-1][1], start + n - out[-1][0])
        else:
            out.append([start, n])
    return [(s, n) for s, n in out]


def contamination(docs: DataFrame, items: DataFrame, id: str = "doc_id", **options) -> DataFrame:
    """Per document: how many of its words stand in benchmark passages, and the verdict.

    A document is contaminated if such words are at least a twentieth of all its words.
    """
    m = with_matches(docs.select(F.col(f"`{id}`").alias("_id"), F.col(f"`{options.get('text', 'text')}`").alias("text")),
                     items, **{k: v for k, v in options.items() if k != "text"})
    hit = F.aggregate("matches.hits", F.lit(0).cast("long"), lambda n, h: n + h["length"])
    rows = m.select(F.col("_id").alias(id), F.col("matches.n_words").alias("n_words"), hit.alias("n_hit"), F.col("matches.items").alias("items"))
    return rows.select(
        id, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated"),
    )
