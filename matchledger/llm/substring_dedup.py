"""Removal of word sequences that an earlier document already has.

Every window of a fixed number of consecutive words gets a Rabin-Karp hash. Spark brings
equal hashes together and finds, for each, the smallest document id. In all other documents
the window is repeated; overlapping repeated windows merge into maximal intervals.

Hashes travel in packed rows. Tasks read documents in batches, settle what repeats within
the batch themselves and send only one document per hash on, so a passage that most
documents share stays small. A window's bucket follows from one hash and 56 bits of a second,
independent one tell it from the others there. As the number of buckets follows the size of the
input, so do the bits that two windows must share to be taken for one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchledger.llm.tokens import forget
from matchledger.llm.words import WordBatch, batches, covered, plain, window_hashes

#: Characters whose hashes a task sorts at a time, and characters hashed at a time.
BATCH_CHARS = 1 << 22
_HASHED_CHARS = 1 << 20
_CHARS_PER_BUCKET = 1 << 21
_CHARS_PER_GROUP = 1 << 22
_LEAST_BUCKET_BITS = 11
#: Bytes of hashes judged at a time, more only if one bucket has more.
_JUDGED_BYTES = 1 << 22
_SECOND_BASE = 0xAF251AF3B0F025B5
#: Bytes of a window's second hash that are kept.
_WIDTH = 7
_PRIME = 2_147_483_647
_RUNS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))


def _packed(values: np.ndarray, width: int) -> bytes:
    """Little-endian numbers of ``width`` bytes, byte by byte, so that like bytes compress."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<u8")[:, 0]


def _second_hashes(batch: WordBatch, at: np.ndarray, width: int) -> np.ndarray:
    """The second hash of the windows that begin at the words ``at``."""
    return window_hashes(batch.words, width, _SECOND_BASE)[at] >> np.uint64(64 - 8 * _WIDTH)


def _docs_packed(ids: np.ndarray) -> bytes:
    """Ids in ascending order, as steps from one to the next."""
    return _packed(np.diff(ids, prepend=np.int64(0)).astype(np.uint64), 8)


def _docs_unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, 8).astype(np.int64))


def _group(ids: np.ndarray, groups: int) -> np.ndarray:
    """The numpy twin of ``_group_column``."""
    return ids % _PRIME * 48_271 % _PRIME % groups


def _group_column(id: Column, groups: int) -> Column:
    return F.pmod(id, F.lit(_PRIME)) * 48_271 % _PRIME % groups


def _split(keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(key, columns) for each distinct key, order kept within a key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    cuts = np.r_[0, np.flatnonzero(np.diff(keys)) + 1, len(keys)] if len(keys) else np.zeros(1, int)
    columns = [c[order] for c in columns]
    for a, b in zip(cuts, cuts[1:]):
        yield (int(keys[a]), *(c[a:b] for c in columns))


def _hashed(width: int, bits: int):
    """Task function: packed rows of (bucket, settled, hashes, docs) from (id, text) rows."""

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget()
        turn = count(TaskContext.get().partitionId() * 7919)
        held: list[tuple[np.ndarray, ...]] = []
        size = 0

        def rows() -> Iterator[pd.DataFrame]:
            hashes, seconds, docs = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((docs, hashes))
            hashes, seconds, docs = hashes[order], seconds[order], docs[order]
            fresh = np.r_[True, hashes[1:] != hashes[:-1]]
            lowest = docs[np.maximum.accumulate(np.where(fresh, np.arange(len(docs)), 0))]
            later = (docs != lowest) & np.r_[True, (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])]
            out = []
            by_doc = np.argsort(docs[fresh], kind="stable")
            h, s, d = hashes[fresh][by_doc], seconds[fresh][by_doc], docs[fresh][by_doc]
            for bucket, low, ids in _split((h >> np.uint64(64 - bits)).astype(np.int64), s, d):
                out.append((bucket, False, _packed(low, _WIDTH), _docs_packed(ids)))
            by_doc = np.argsort(docs[later], kind="stable")
            h, d = seconds[later][by_doc], docs[later][by_doc]
            for at in range(0, len(h), 100_000):  # spread over the buckets
                out.append((next(turn) * 31 % (1 << bits), True, _packed(h[at : at + 100_000], _WIDTH), _docs_packed(d[at : at + 100_000])))
            for at in range(0, len(out), 2000):
                yield pd.DataFrame(out[at : at + 2000], columns=["bucket", "settled", "hashes", "docs"])

        for frame in frames:
            for a, b in batches(frame["text"], _HASHED_CHARS):
                texts = frame["text"].iloc[a:b]
                batch = WordBatch([plain(t) for t in texts])
                found, owner, at = batch.windows(width)
                if len(found):
                    held.append((found, _second_hashes(batch, at, width), frame["id"].to_numpy(np.int64)[a:b][owner]))
                size += sum(len(t) for t in texts if t is not None)
                if size >= BATCH_CHARS and held:
                    yield from rows()
                    held.clear()
                    size = 0
        if held:
            yield from rows()
            held.clear()
        forget()

    return hashed


def _judged(groups: int):
    """Task function: per group of documents, the hashes repeated there; reads rows in order of bucket."""

    def answer(held: list[pd.DataFrame]) -> pd.DataFrame:
        parts = []
        for frame in held:
            for bucket, settled, hashes, docs in zip(frame["bucket"], frame["settled"], frame["hashes"], frame["docs"]):
                low = _unpacked(hashes, _WIDTH)
                parts.append((np.full(len(low), settled), np.full(len(low), bucket), low, _docs_unpacked(docs)))
        settled, buckets, hashes, docs = (np.concatenate(x) for x in zip(*parts))
        b, h, d = buckets[~settled], hashes[~settled], docs[~settled]
        order = np.lexsort((d, h, b))
        b, h, d = b[order], h[order], d[order]
        fresh = np.ones(len(h), bool)
        fresh[1:] = (h[1:] != h[:-1]) | (b[1:] != b[:-1])
        lowest = d[np.maximum.accumulate(np.where(fresh, np.arange(len(d)), 0))]
        repeated = d != lowest
        h, d = np.r_[h[repeated], hashes[settled]], np.r_[d[repeated], docs[settled]]
        by_doc = np.argsort(d, kind="stable")
        h, d = h[by_doc], d[by_doc]
        rows = [(g, _packed(low, _WIDTH), _docs_packed(ids)) for g, low, ids in _split(_group(d, groups), h, d)]
        return pd.DataFrame(rows, columns=["group", "hashes", "docs"])

    def judged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            edges = np.r_[0, np.flatnonzero(np.diff(frame["bucket"])) + 1, len(frame)]
            for a, b in zip(edges, edges[1:]):
                part = frame.iloc[a:b]
                if size >= _JUDGED_BYTES and held[-1]["bucket"].iloc[-1] != part["bucket"].iloc[0]:
                    yield answer(held)
                    held, size = [], 0
                held.append(part)
                size += int(part["hashes"].map(len).sum())
        if held:
            yield answer(held)
            held.clear()
        forget()

    return judged


def without_repeats(docs: DataFrame, width: int = 13, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated words cut out of the text, and two more columns about them.

    A word (anything between ASCII white space) is cut if it is covered by a window of
    ``width`` words that also stands in a document with a smaller id; windows are judged on
    the texts as given. ``n_words`` counts the words before, ``repeats`` holds the maximal
    (start, length) runs of words that were cut. Texts without repeats stay unchanged.

    Ids are whole numbers. Documents without an id count as later than all others, in an
    order given by their texts; rows that share an id never repeat each other. Null text
    stays null and has no words. Every row and column is kept, but columns named
    ``n_words`` or ``repeats`` are replaced.
    """
    docs = docs.drop("n_words", "repeats")
    total = docs.agg(F.sum(F.length(F.col(f"`{text}`")))).first()[0] or 0
    bits = max(_LEAST_BUCKET_BITS, (total // _CHARS_PER_BUCKET).bit_length())
    groups = 1 + total // _CHARS_PER_GROUP
    names = [f"c{i}" for i in range(len(docs.columns))]
    own, body = names[docs.columns.index(id)], names[docs.columns.index(text)]
    unnamed = F.lit(1 << 62) + F.pmod(F.xxhash64(body), F.lit(1 << 61))
    dealt = docs.toDF(*names).withColumn("_id", F.coalesce(F.col(own).cast("long"), unnamed))
    dealt = dealt.withColumn("_group", _group_column(F.col("_id"), groups))

    sent = dealt.select(F.col("_id").alias("id"), F.col(body).alias("text")).mapInPandas(
        _hashed(width, bits), "bucket long, settled boolean, hashes binary, docs binary")
    answers = sent.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(
        _judged(groups), "`group` long, hashes binary, docs binary")

    def cut(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        by_doc = _by_doc(found)
        texts, n_words, repeats = [], [], []
        for a, b in batches(rows[body], _HASHED_CHARS):
            part = rows[body].iloc[a:b]
            batch = WordBatch([plain(t) for t in part])
            runs = _runs(batch, width, [by_doc.get(k) for k in rows["_id"].iloc[a:b]])
            n_words += np.diff(batch.first).tolist()
            repeats += [[{"start": s, "length": e - s} for s, e in r] for r in runs]
            texts += [_without(t, batch, i, r) if r else t for i, (t, r) in enumerate(zip(part, runs))]
        return rows[names].assign(**{body: texts}, n_words=n_words, repeats=repeats)

    schema = docs.toDF(*names).schema.add("n_words", "long").add("repeats", _RUNS)
    out = dealt.groupBy("_group").cogroup(answers.groupBy("group")).applyInPandas(cut, schema)
    return out.toDF(*docs.columns, "n_words", "repeats")


def _by_doc(answers: pd.DataFrame) -> dict[int, np.ndarray]:
    """The repeated hashes of each document of a group."""
    hashes = np.concatenate([np.zeros(0, np.uint64), *(_unpacked(x, _WIDTH) for x in answers["hashes"])])
    docs = np.concatenate([np.zeros(0, np.int64), *(_docs_unpacked(x) for x in answers["docs"])])
    return {k: low for k, low in _split(docs, hashes)}


def _runs(batch: WordBatch, width: int, repeated: list[np.ndarray | None]) -> list[list[tuple[int, int]]]:
    """For each text of a batch, the (start, end) runs of words covered by repeated windows."""
    _, owner, at = batch.windows(width)
    have = _second_hashes(batch, at, width)
    cuts, out = np.searchsorted(owner, np.arange(len(repeated) + 1)), []
    for i, gone in enumerate(repeated):
        if gone is None:
            out.append([])
            continue
        mine, first = slice(cuts[i], cuts[i + 1]), batch.first[i]
        inside = covered(at[mine][np.isin(have[mine], gone)] - first, width, int(batch.first[i + 1] - first))
        edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
        out.append(list(zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist())))
    return out


def _without(text: str, batch: WordBatch, i: int, runs: list[tuple[int, int]]) -> str:
    """``text`` without the given runs of words and the white space after each."""
    data, first, kept, done = text.encode("utf-8", "replace"), batch.first[i], [], 0
    n, begin = batch.first[i + 1] - first, batch.begin[i]
    for start, end in runs:
        kept.append(data[done : batch.at[first + start] - begin])
        done = batch.at[first + end] - begin if end < n else len(data)
    return b"".join([*kept, data[done:]]).decode("utf-8")
