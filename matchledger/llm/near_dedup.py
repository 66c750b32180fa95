"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

A document is the weighted set of its word shingles. Improved consistent weighted sampling
draws a fixed number of samples from it, so that two documents agree in a sample with a
probability equal to their weighted Jaccard similarity. Samples are joined into bands; documents
that share a band are candidates, and the weighted Jaccard similarity of the full sets decides.

Documents that bands connect form a circle of candidates, and only these can link. The sets of
a circle meet in one task, or block by block in several if it is large, where products of
incidence matrices give all similarities at once. A task answers with the smallest linked id of
each document, never with pairs. In a large circle the blocks are first compared within
themselves; most near copies are connected then, and only those outside the largest group
meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.llm.components import components
from matchledger.llm.storage import stored
from matchledger.llm.tokens import forget
from matchledger.llm.words import WordBatch, batches, folded, window_hashes

BANDS, SAMPLES_PER_BAND = 25, 6
#: Shingles in a larger share of documents than this weigh less.
COMMON = 0.2
_COUNTERS = 1 << 15
_CHUNK = 1 << 15
#: Characters of text whose shingles are taken at once; the arrays for them take about a hundred times as many bytes.
_CHARACTERS = 1 << 19
#: Documents compared at once, and shingles held in a matrix at a time; they bound a task's memory.
BLOCK, BLOCK_BYTES, _MEMBERS = 1024, 1 << 22, 1 << 12


@cache
def _draws() -> tuple[np.ndarray, ...]:
    """Tables of the random numbers r, ln c and beta by 16 bits of hash, ln a at weight 1 in order, and ranks in it."""
    rng, n = np.random.default_rng(11), 1 << 16
    r, log_c, beta = (x.astype(np.float32) for x in (rng.gamma(2, 1, n), np.log(rng.gamma(2, 1, n)), rng.random(n)))
    log_a = _log_a(r, log_c, beta, np.zeros(n, np.float32))
    rank = np.empty(n, np.uint32)
    rank[np.argsort(log_a, kind="stable")] = np.arange(n)
    return r, log_c, beta, np.sort(log_a), rank << np.uint32(16)


def _log_a(r: np.ndarray, log_c: np.ndarray, beta: np.ndarray, t: np.ndarray) -> np.ndarray:
    return log_c - r * (t - beta + np.float32(1))


@cache
def _multipliers() -> np.ndarray:
    return np.random.default_rng(12).integers(1 << 31, 1 << 32, BANDS * SAMPLES_PER_BAND, dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, how often each occurs, where each text's begin, and text hashes.

    A text with fewer words than ``width`` has one shingle, all its words; one without words none.
    """
    batch = WordBatch(texts)
    found, owner, _ = batch.windows(width)
    n = np.diff(batch.first)
    whole = np.zeros(len(n), np.uint64)
    for i in np.flatnonzero(n):
        w = batch.words[batch.first[i] : batch.first[i + 1]]
        if len(w) < width:
            whole[i] = window_hashes(w, len(w))[0]
        else:
            part = found[np.searchsorted(owner, i) : np.searchsorted(owner, i, "right")]
            whole[i] = np.bitwise_xor.reduce(part * (2 * np.arange(len(part), dtype=np.uint64) + np.uint64(1)))
    short = np.flatnonzero((n > 0) & (n < width))
    found, owner = np.r_[found, whole[short]], np.r_[owner, short]
    # 32 bits tell the shingles of two documents apart; the text's number above them keeps each text together.
    keys, times = np.unique(owner.astype(np.uint64) << np.uint64(32) | found >> np.uint64(32), return_counts=True)
    first = np.searchsorted(keys >> np.uint64(32), np.arange(len(n) + 1, dtype=np.uint64))
    return keys.astype(np.uint32), times, first, whole


def _weights(shingles: np.ndarray, times: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return (times * idf[shingles % np.uint32(_COUNTERS)]).astype(np.float32)


def signatures(shingles: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of samples for each text; texts must have a shingle.

    A sample is the shingle of smallest a, told by the rank of its a and 16 more bits of its hash.
    """
    r, log_c, beta, log_a, ranks = _draws()
    out = np.empty((len(_multipliers()), len(first) - 1), np.uint32)
    i = 0
    while i < len(first) - 1:
        j = max(i + 1, int(np.searchsorted(first, first[i] + _CHUNK, "right")) - 1)
        x, w, begin = shingles[first[i] : first[j]], weights[first[i] : first[j]], first[i:j] - first[i]
        other = np.flatnonzero(w != 1)
        log_w = np.log(w[other])
        h, draw, value = (np.empty_like(x) for _ in range(3))
        for k, m in enumerate(_multipliers()):
            np.multiply(np.bitwise_xor(x, m, out=h), m, out=h)
            np.right_shift(h, np.uint32(16), out=draw)
            np.take(ranks, draw, out=value, mode="wrap")
            if len(other):
                d = draw[other]
                t = np.floor(log_w / r[d] + beta[d])
                at = np.searchsorted(log_a, _log_a(r[d], log_c[d], beta[d], t))
                value[other] = np.minimum(at, len(log_a) - 1).astype(np.uint32) << np.uint32(16)
            np.bitwise_or(value, np.bitwise_and(h, np.uint32(0xFFFF), out=h), out=value)
            out[k, i:j] = np.minimum.reduceat(value, begin)
        i = j
    return out.T


def _bands(samples: np.ndarray) -> np.ndarray:
    bits = samples.astype(np.uint64).reshape(len(samples), BANDS, SAMPLES_PER_BAND)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bits.shape[:2]).copy()
    for i in range(SAMPLES_PER_BAND):
        out = (out ^ bits[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def _inverse_frequencies(rows: DataFrame, width: int) -> np.ndarray:
    """Weight of a shingle by counter: 1, or less if over a fifth of all documents have it.

    Shingles share a fixed number of counters. The counts that others add are small beside a
    fifth of all documents, however many there are.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget()
        totals, docs = np.zeros(_COUNTERS, np.int64), 0
        for frame in frames:
            for a, b in batches(frame["text"], _CHARACTERS):
                shingles, _, first, _ = shingle_sets([folded(t) for t in frame["text"].iloc[a:b]], width)
                totals += np.bincount(shingles % np.uint32(_COUNTERS), minlength=_COUNTERS)
                docs += int(np.count_nonzero(np.diff(first)))
        forget()
        yield pd.DataFrame({"counter": np.arange(-1, _COUNTERS), "n": np.r_[docs, totals]})

    counted = rows.select("text").mapInPandas(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    n = {r["counter"]: r["n"] for r in counted.collect()}  # a fixed number of counters
    share = np.array([n.get(i, 0) for i in range(_COUNTERS)]) / max(1, n.get(-1, 0))
    return np.log1p(1 / np.maximum(share, COMMON)) / np.log1p(1 / COMMON)


class Sets:
    """Weighted shingle sets of several documents, as sorted lists of (shingle, occurrence)."""

    def __init__(self, frame: pd.DataFrame, idf: np.ndarray):
        self.ids = frame["id"].to_numpy(np.int64)
        shingles, times = (np.frombuffer(b"".join(frame[c]), "<u4") for c in ("shingles", "times"))
        sizes = frame["shingles"].map(len).to_numpy() // 4
        # A shingle that occurs n times counts as n members, so that smaller weights add up.
        owner = np.repeat(np.repeat(np.arange(len(frame)), sizes), times)
        first = np.repeat(np.cumsum(times, dtype=np.int64) - times, times)
        nth = np.arange(len(owner)) - first
        members = np.repeat(shingles, times).astype(np.uint64) << np.uint64(32) | nth.astype(np.uint64)
        weights = idf[np.repeat(shingles, times) % np.uint32(_COUNTERS)]
        self.total = np.bincount(owner, weights, len(frame))
        order = np.argsort(members, kind="stable")
        self.members, self.owner, self.weights = members[order], owner[order], weights[order]


def similarities(a: Sets, b: Sets) -> np.ndarray:
    """Weighted Jaccard similarity of every document of ``a`` and of ``b``."""
    shared = np.zeros((len(a.ids), len(b.ids)))
    common = np.intersect1d(a.members, b.members)
    if a is b:  # members of a single document link nothing
        common = common[np.searchsorted(a.members, common, "right") - np.searchsorted(a.members, common) > 1]
    for at in range(0, len(common), _MEMBERS):
        part = common[at : at + _MEMBERS]
        tables = []
        for side in (a,) if a is b else (a, b):
            x = np.zeros((len(side.ids), len(part)), np.float32)
            mine = slice(np.searchsorted(side.members, part[0]), np.searchsorted(side.members, part[-1], "right"))
            column = np.searchsorted(part, side.members[mine])
            held = part[column] == side.members[mine]
            x[side.owner[mine][held], column[held]] = side.weights[mine][held]
            tables.append(x)
        shared += tables[0] @ (tables[-1] > 0).astype(np.float32).T
    return shared / np.maximum(a.total[:, None] + b.total - shared, 1e-300)


def linked_to(found: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links (a, b) from each id to the smallest one that the links in the table ``found`` lead to."""
    left, right, none = a.copy(), b.copy(), np.iinfo(np.int64).max
    while True:
        before = left.copy(), right.copy()
        for at in range(0, len(left), 256):
            part = slice(at, at + 256)
            left[part] = np.minimum(left[part], np.where(found[part], right, none).min(1, initial=none))
            right = np.minimum(right, np.where(found[part], left[part, None], none).min(0, initial=none))
        if (left == before[0]).all() and (right == before[1]).all():
            out = pd.DataFrame({"a": np.r_[a, b], "b": np.r_[left, right]})
            return out[out["a"] != out["b"]].drop_duplicates()


def _links(banded: DataFrame, sets: DataFrame, similarity: float, idf) -> DataFrame:
    """Links (a, b) that connect all documents alike in ``similarity`` or more among rows (band, id)."""
    first = banded.groupBy("band").agg(F.min("id").alias("first"))
    circles = components(banded.join(first, "band").select("id", "first")).toDF("id", "circle")
    sizes = circles.join(sets.select("id", F.octet_length("shingles").alias("n")), "id").groupBy("circle").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n") / BLOCK_BYTES)).alias("blocks"))
    placed = circles.join(sizes, "circle").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    met = stored(sets.join(placed, "id"))

    def within(frame: pd.DataFrame) -> pd.DataFrame:
        own = Sets(frame, idf.value)
        return linked_to(similarities(own, own) >= similarity, own.ids, own.ids)

    links = stored(met.groupBy("circle", "block").applyInPandas(within, "a long, b long"))
    large = met.where("blocks > 1")
    if large.isEmpty():
        return links
    grouped = large.join(components(links).toDF("id", "found"), "id", "left").withColumn("found", F.coalesce("found", "id"))
    largest = grouped.groupBy("circle", "found").count().groupBy("circle").agg(F.max_by("found", "count").alias("largest"))
    outside = grouped.join(largest, "circle").where("found != largest").drop("found", "largest")
    lanes = outside.groupBy("circle").agg(F.ceil(F.count("*") / BLOCK).alias("lanes"))
    asked = outside.join(lanes, "circle").select(
        "circle", "id", "shingles", "times", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("id"), F.col("lanes")).alias("lane"), F.lit(True).alias("asks"))
    base = large.join(lanes, "circle").select(
        "circle", "id", "shingles", "times", "block", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"), F.lit(False).alias("asks"))

    def across(frame: pd.DataFrame) -> pd.DataFrame:
        one, other = Sets(frame[frame["asks"]], idf.value), Sets(frame[~frame["asks"]], idf.value)
        return linked_to(similarities(one, other) >= similarity, one.ids, other.ids)

    return links.union(stored(asked.union(base).groupBy("circle", "block", "lane").applyInPandas(across, "a long, b long")))


def _shared(rows: DataFrame) -> DataFrame:
    """Rows (band, id) whose band has another id."""
    several = rows.groupBy("band").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi").select("band")
    return rows.join(several, "band", "left_semi")


def duplicate_groups(docs: DataFrame, similarity: float = 0.8, width: int = 5, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every document: id, ``component_id`` (its smallest id) and ``kept``.

    Documents are linked if the weighted Jaccard similarity of their shingles of ``width``
    words is ``similarity`` or more, and groups are what links connect. ``kept`` marks each
    group's document of smallest id. Case and punctuation don't count. Texts without words,
    null included, are alone. Ids are whole numbers; rows that share an id are one document
    and come back as often as they are given, and rows without an id are alone.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    idf = spark.sparkContext.broadcast(_inverse_frequencies(rows, width))  # a fixed size

    @F.pandas_udf("struct<same:long,bands:array<long>>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        forget()
        same, bands = [], []
        for a, b in batches(texts, _CHARACTERS):
            shingles, times, first, whole = shingle_sets([folded(t) for t in texts.iloc[a:b]], width)
            full = np.flatnonzero(np.diff(first))
            own = [None] * (b - a)
            if len(full):
                found = _bands(signatures(shingles, _weights(shingles, times, idf.value), np.r_[first[full], first[-1]]))
                for i, values in zip(full, found):
                    own[i] = values
            same += [None if x is None else int(h) for x, h in zip(own, whole.view(np.int64))]
            bands += own
        forget()  # workers stay while Spark's joins need memory
        return pd.DataFrame({"same": pd.Series(same, dtype="Int64"), "bands": bands})

    # Filtered once stored: a filter on what ``sign`` returns would run it a second time.
    signed = stored(rows.where("id is not null").select("id", sign("text").alias("s")).select("id", "s.*")).where("same is not null")
    first = signed.groupBy("same").agg(F.min("id").alias("first"))
    copies = signed.select("id", "same").join(first, "same").where("id != first").select("id", "first")
    firsts = signed.join(first.select(F.col("first").alias("id"), "same"), ["id", "same"], "left_semi")
    banded = stored(_shared(firsts.select(F.explode("bands").alias("band"), "id").distinct()))

    @F.pandas_udf("struct<shingles:binary,times:binary>")
    def sets(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            shingles, times, _, _ = shingle_sets([folded(t)], width)
            out.append((shingles.astype("<u4").tobytes(), times.astype("<u4").tobytes()))
        return pd.DataFrame(out, columns=["shingles", "times"])

    wanted = banded.select("id").distinct()
    needed = rows.join(wanted, "id", "left_semi").select("id", sets("text").alias("s")).select("id", "s.*")
    links = _links(banded, stored(needed.dropDuplicates(["id"])), similarity, idf).union(copies.toDF("a", "b"))
    found = components(links).toDF("id", "component_id")
    out = rows.select("id").join(found, "id", "left").select("id", F.coalesce("component_id", "id").alias("component_id"))
    return out.select(F.col("id").alias(id), "component_id", F.expr("component_id <=> id").alias("kept"))
