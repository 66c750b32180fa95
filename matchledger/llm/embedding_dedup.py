"""Near-duplicate vectors, found by comparing all vectors that lie near the same centre.

Vectors of a label are dealt into overlapping shards around centres, so that both vectors of
every linked pair meet in a shard. A shard's vectors are compared pair by pair, block by block:
no link is missed, however rare or frequent links are. A pair that meets in several shards is
found in each and counts in the first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.llm.components import components
from matchledger.llm.storage import stored

#: Vectors aimed at in a shard, and the largest part of a shard that is compared at once.
SHARD = 2000
BLOCK = 4096
MOST_CENTRES = 16_384
#: Vectors compared with a block, and pairs compared in double precision, at a time; they bound a task's memory.
_QUERIES, _PAIRS = 256, 1 << 14


def linked_pairs(y: np.ndarray, x: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors of ``y`` and ``x`` have a cosine of ``cosine`` or more, as a boolean table.

    Cosines are computed in single precision, and again in double where rounding could matter.
    """
    found = np.zeros((len(y), len(x)), bool)
    short, others = y.astype(np.float32), x.astype(np.float32).T
    rounding = (x.shape[1] + 8) * 2.0**-23
    for a in range(0, len(y), _QUERIES):
        away = short[a : a + _QUERIES] @ others - np.float32(cosine)
        found[a : a + _QUERIES] = away >= 0
        q, b = np.nonzero(np.abs(away) <= rounding)
        for at in range(0, len(q), _PAIRS):
            i, j = q[at : at + _PAIRS] + a, b[at : at + _PAIRS]
            found[i, j] = np.einsum("ad,ad->a", y[i], x[j]) >= cosine
    return found


def _smallest_linked(found: np.ndarray, mine: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each id of the rows and of the columns of ``found``, the smallest one that links lead to."""
    a, b, none = mine.copy(), ids.copy(), np.iinfo(np.int64).max
    while True:
        before = a.copy(), b.copy()
        for at in range(0, len(a), _QUERIES):
            part = slice(at, at + _QUERIES)
            a[part] = np.minimum(a[part], np.where(found[part], b, none).min(1))
            b = np.minimum(b, np.where(found[part], a[part, None], none).min(0))
        if (a == before[0]).all() and (b == before[1]).all():
            return a, b


def _in_earlier(lists: pd.Series, shard: int) -> np.ndarray:
    """A row for each vector: which of the shards before ``shard`` it is in."""
    out = np.zeros((len(lists), shard), np.float32)
    for i, k in enumerate(lists):
        out[i, [s for s in k if s < shard]] = 1
    return out


def _centres(vectors: DataFrame) -> dict[object, np.ndarray]:
    """Centres of the labels that have vectors for several shards; at most MOST_CENTRES in all."""
    total = vectors.count()
    size = max(SHARD, total / MOST_CENTRES)
    large = vectors.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") >= 2 * size)
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    picked = vectors.join(F.broadcast(large), "label").where(chance < 1 / size).select("label", "x").collect()
    out: dict[object, list[np.ndarray]] = {}
    for r in picked:
        x = np.array(r["x"])
        x /= np.linalg.norm(x)
        if all(x @ c < 0.95 for c in out.get(r["label"], [])):  # one centre for a heap of near copies
            out.setdefault(r["label"], []).append(x)
    return {k: np.stack(v) for k, v in out.items()}


def linked_vectors(vectors: DataFrame, cosine: float = 0.98, id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """Links and component of every vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label are linked if their cosine is ``cosine`` or more. ``n_links`` counts
    the others a vector is linked with, ``component_id`` is the smallest id that links lead
    to, and ``kept`` marks the vector that has this id. Vectors that are null, zero, or hold
    null or non-finite components link with nothing, nor do those without label or id. Every
    row comes back; equal rows count as one vector, and rows that share an id share a result.
    """
    spark = vectors.sparkSession
    x = F.transform(F.col(f"`{vector}`"), lambda v: v.cast("double"))
    rows = vectors.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{label}`").alias("label"), x.alias("x"))
    sound = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("x", lambda v: v != 0)
    good = stored(rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound).distinct())
    shared = spark.sparkContext.broadcast(_centres(good))
    overlap = np.arccos(cosine) + 1e-9  # then the centre nearest to the middle of a linked pair has both

    @F.pandas_udf("array<int>")
    def shards(labels: pd.Series, xs: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(labels))
        for k, at in labels.groupby(labels.to_numpy()).indices.items():
            centres = shared.value.get(k)
            if centres is not None:
                unit = _unit(xs.iloc[at])
                if unit.shape[1] != centres.shape[1]:
                    continue
                step = max(1, (1 << 21) // len(centres))
                for a in range(0, len(at), step):
                    angle = np.arccos(np.clip(unit[a : a + step] @ centres.T, -1, 1))
                    near = angle <= angle.min(1, keepdims=True) + overlap
                    for i, row in zip(at[a : a + step], near):
                        out.iat[i] = np.flatnonzero(row).tolist()
        return out

    placed = good.withColumn("size", F.size("x")).withColumn("shards", shards("label", "x")).withColumn("shard", F.explode("shards"))
    counts = placed.groupBy("label", "size", "shard").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = stored(placed.join(counts, ["label", "size", "shard"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))

    keys = ["label", "size", "shard", "base", "asked"]
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    base = placed.withColumn("base", F.col("block")).withColumn("asked", every).withColumn("asks", F.lit(False))
    asked = placed.withColumn("asked", F.col("block")).withColumn("base", every).withColumn("asks", F.lit(True))
    columns = [*keys, "id", "x", "shards", "asks"]

    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        base, asked = frame[~frame["asks"]], frame[frame["asks"]]
        if not len(base) or not len(asked):
            return pd.DataFrame({"id": [], "n": [], "root": []})
        ids, mine = base["id"].to_numpy(), asked["id"].to_numpy()
        found = linked_pairs(_unit(asked["x"]), _unit(base["x"]), cosine)
        found &= mine[:, None] != ids
        roots = np.concatenate(_smallest_linked(found, mine, ids))
        # A pair that shares several shards counts in the first of them only.
        shard = int(base["shard"].iloc[0])
        if shard:
            asked_in, base_in = _in_earlier(asked["shards"], shard), _in_earlier(base["shards"], shard)
            used = np.flatnonzero(asked_in.any(0) & base_in.any(0))
            found &= asked_in[:, used] @ base_in[:, used].T == 0
        out = pd.DataFrame({"id": np.r_[mine, ids], "n": np.r_[found.sum(1), np.zeros(len(ids), np.int64)], "root": roots})
        return out[(out["n"] > 0) | (out["root"] != out["id"])]

    met = base.select(columns).union(asked.select(columns)).groupBy(*keys)
    links = stored(met.applyInPandas(linked, "id long, n long, root long"))
    reached = components(links.select("id", "root")).toDF("id", "component_id")
    counted = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    out = rows.select("id").join(counted, "id", "left").join(reached, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.select(F.col("id").alias(id), "n_links", "component_id", F.expr("component_id <=> id").alias("kept"))


def _unit(xs: pd.Series) -> np.ndarray:
    x = np.stack(xs.to_list()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # squares of very large or small numbers stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)
