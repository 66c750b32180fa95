"""Hard negatives for chosen anchors: rows of other labels that score almost like the positives.

Vectors are rounded to whole numbers and score by their inner product, which is then exact.
Every row stores its angles to a few fixed reference directions. By the triangle inequality on
the sphere, the angle between an anchor and a row lies between the difference and the sum of
their angles to each reference. Multiplied by both lengths, the cosines of these limits bound
the score. Only rows whose bounds overlap the wanted range of scores are scored.

Rows are packed into blocks, sorted by their angle to the first reference, and anchors into
smaller ones. A label or a heap of equal vectors is spread over blocks like any other rows.
All anchors visit every block, which keeps the best few candidates for each, and Spark picks
the best of all blocks. So the work grows with the number of anchors times that of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchledger.llm.storage import stored

ROWS, ANCHORS = 8192, 1024
REFERENCES = 4
#: Bytes of anchors that every task holds at a time.
WAVE_BYTES = 1 << 25
#: The largest score told apart; a hundred times as much still fits 64 bits.
MOST = 1 << 55
#: What rounding of angles and cosines can add to a score, as a share of both lengths.
_SLACK = 1e-5
_NONE = -np.inf
_BLOCK = "block int, size int, ids binary, labels binary, x binary, norms binary, angles binary, wanted binary, positives binary"


def directions(size: int) -> np.ndarray:
    """The reference directions for vectors of ``size`` components, one in each column."""
    d = np.random.default_rng(size).normal(size=(size, REFERENCES))
    return d / np.maximum(np.linalg.norm(d, axis=0), 1e-300)


class Block:
    """Rows sorted by their angle to the first reference."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, wanted: np.ndarray, positives: np.ndarray):
        norms = np.linalg.norm(x, axis=1)
        cosines = (x @ directions(x.shape[1])) / np.maximum(norms, 1e-300)[:, None]
        angles = np.arccos(np.clip(cosines, -1, 1))
        order = np.argsort(angles[:, 0], kind="stable")
        self.columns = [c[order] for c in (ids, labels, x, norms, angles, wanted, positives)]
        self._name()

    def _name(self) -> None:
        self.ids, self.labels, self.x, self.norms, self.angles, self.wanted, self.positives = self.columns

    def packed(self, block: int) -> tuple:
        columns = list(self.columns)
        if np.abs(self.x).max(initial=0) < 1 << 24:  # such whole numbers fit half the bytes
            columns[2] = self.x.astype(np.float32)
        return (block, self.x.shape[1], *(np.ascontiguousarray(c).tobytes() for c in columns))

    @classmethod
    def read(cls, row) -> "Block":
        self, n = cls.__new__(cls), len(row[2]) // 8
        short = n and row[1] and len(row[4]) < 8 * n * row[1]
        kinds = (np.int64, np.int64, np.float32 if short else np.float64, np.float64, np.float64, np.int64, np.int64)
        flat = [np.frombuffer(data, kind) for data, kind in zip(row[2:], kinds)]
        self.columns = [c if i in (0, 1, 3) else c.reshape(n, -1 if n else 0) for i, c in enumerate(flat)]
        self.columns[2] = flat[2].reshape(n, row[1])
        self._name()
        return self

    def scores(self, other: "Block", i: int, low: float, high: float, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Positions of ``other`` rows that may score from ``low`` to ``high`` with row i, and their scores.

        ``among`` narrows the search to some positions, in ascending order.
        """
        length, mine = self.norms[i], self.angles[i]
        longest = length * (other.norms.max() if len(other.norms) else 0)
        reach = np.arccos(np.clip(low / longest - _SLACK, -1, 1)) + _SLACK if longest > 0 and low > _NONE else np.pi
        first = other.angles[:, 0] if among is None else other.angles[among, 0]
        a, b = np.searchsorted(first, [mine[0] - reach, mine[0] + reach + _SLACK])
        at = np.arange(a, b) if among is None else among[a:b]
        theirs, limit = other.angles[at], length * other.norms[at]
        near = np.abs(theirs - mine).max(1, initial=0)
        total = theirs + mine
        far = np.minimum(total, 2 * np.pi - total).min(1, initial=np.pi)
        at = at[(limit * (np.cos(near) + _SLACK) >= low) & (limit * (np.cos(far) - _SLACK) <= high)]
        return at, _products(other.x[at], self.x[i], longest)


def _products(x: np.ndarray, a: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products of whole-numbered vectors; larger ones than MOST count as MOST."""
    if longest < 1 << 23:
        return (x.astype(np.float32, copy=False) @ a.astype(np.float32, copy=False)).astype(np.int64)
    if longest < 1 << 52:
        return (x.astype(np.float64, copy=False) @ a.astype(np.float64, copy=False)).astype(np.int64)
    whole, most = [int(v) for v in a], MOST
    return np.array([max(-most, min(most, sum(int(p) * q for p, q in zip(row, whole)))) for row in x], np.int64)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller id."""
    at = np.arange(len(ids))
    if len(ids) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows (id, label, x, wanted, positives) packed into blocks of about ``size``."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [f for f in frames if len(f)]
        out = []
        if frames:
            every = pd.concat(frames)
            for _, f in every.groupby(every["x"].map(len)):
                column = lambda name, kind: np.array(f[name].to_list(), kind).reshape(len(f), -1)
                out.append(Block(f["id"].to_numpy(np.int64), f["label"].to_numpy(np.int64), np.floor(column("x", np.float64)),
                                 column("wanted", np.int64), column("positives", np.int64)).packed(TaskContext.get().partitionId()))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in _BLOCK.split(", ")])

    parts = rows.count() // size + 1
    return stored(rows.repartition(parts, F.xxhash64("id")).mapInPandas(pack, _BLOCK))


def _met(anchors: DataFrame, blocks: DataFrame, found, schema: str) -> DataFrame:
    """``found(anchor block, block)`` for every pair of blocks.

    Rows stay where they are stored. Anchors come to them in waves of a bounded size.
    """
    spark, names = anchors.sparkSession, [c.split()[0] for c in schema.split(", ")]
    last, most = anchors.agg(F.max("block"), F.max(F.octet_length("x"))).first()
    wave = max(1, WAVE_BYTES // max(1, most or 0))
    answers = spark.createDataFrame([], schema)
    for first in range(0, (last or 0) + 1, wave):
        asked = spark.sparkContext.broadcast([tuple(r) for r in anchors.where(F.col("block").between(first, first + wave - 1)).collect()])

        def answer(frames: Iterator[pd.DataFrame], asked=asked) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for row in frame.itertuples(index=False):
                    block = Block.read(row)
                    for a in asked.value:
                        if a[1] == row[1]:
                            yield pd.DataFrame(found(Block.read(a), block), columns=names)

        answers = answers.union(stored(blocks.mapInPandas(answer, schema)))
    return answers


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (80, 100),
                        scale: int = 256, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For every anchor and each of its positives, the hardest negatives.

    Components x count as floor(``scale`` * x). An anchor's positives are its highest-scoring
    other rows of the same label. Hard negatives are rows of another label that score no more
    than the positive, and at least ``share`` (as a fraction) of it; the highest come first.
    Ties go to the smaller id. Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``.

    Ids and labels are whole numbers. Rows without an id, label or vector, and those with a null
    or non-finite component, take no part; only vectors of equal length are compared. Anchors
    without a positive, and positives without a hard negative, give no row.
    """
    x = F.transform(F.col(f"`{vector}`"), lambda v: v.cast("double"))
    rows = vectors.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"), x.alias("x"),
                          F.coalesce(anchor, F.lit(False)).alias("anchor"))
    sound = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    none = F.array().cast("array<long>")
    scaled = F.transform("x", lambda v: v * scale)  # rounded down when packed
    rows = stored(rows.where("id IS NOT NULL AND label IS NOT NULL AND x IS NOT NULL").where(sound).select(
        "id", "label", scaled.alias("x"), none.alias("wanted"), none.alias("positives"), "anchor"))
    blocks = _blocks(rows.drop("anchor"), ROWS)
    asked = rows.where("anchor").drop("anchor")

    def alike(a: Block, b: Block) -> list[tuple]:
        out, groups = [], {k: np.flatnonzero(b.labels == k) for k in np.unique(a.labels)}
        for i, k in enumerate(a.labels):
            among = groups[k][b.ids[groups[k]] != a.ids[i]]
            # The rows nearest by angle give a score to beat; then only rows that could beat it count.
            near = np.searchsorted(b.angles[among, 0], a.angles[i, 0])
            tried = among[max(0, near - 4 * positives) : near + 4 * positives]
            first = _products(b.x[tried], a.x[i], a.norms[i] * b.norms.max(initial=0))
            low = np.sort(first)[-positives] if len(first) >= positives else _NONE
            at, scores = a.scores(b, i, low, np.inf, among)
            out += [(a.ids[i], b.ids[at[j]], scores[j]) for j in best(b.ids[at], scores, positives)]
        return out

    def almost(a: Block, b: Block) -> list[tuple]:
        out, (least, most) = [], share
        for i, (scores, ids) in enumerate(zip(a.wanted, a.positives)):
            real = scores > -2 * MOST
            at, found = a.scores(b, i, scores[real].min() * least / most, scores[real].max())
            other = b.labels[at] != a.labels[i]
            at, found = at[other], found[other]
            for p, score in zip(ids[real], scores[real]):
                fit = np.flatnonzero((least * score <= most * found) & (found <= score))
                out += [(a.ids[i], p, score, b.ids[at[j]], found[j]) for j in fit[best(b.ids[at[fit]], found[fit], negatives)]]
        return out

    scored = _met(_blocks(asked, ANCHORS), blocks, alike, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = scored.withColumn("k", F.row_number().over(order)).where(F.col("k") <= positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("k", "positive_id", "positive_score"))).alias("p"))
    filled = lambda name: F.transform(
        F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get(f"p.{name}", i), F.lit(-2 * MOST)))
    ready = asked.drop("wanted", "positives").join(chosen, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "x", filled("positive_score").alias("wanted"), filled("positive_id").alias("positives"))
    near = _met(_blocks(stored(ready), ANCHORS), blocks, almost,
                "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
