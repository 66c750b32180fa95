"""Best-fit packing of tokenised documents into training sequences of fixed length.

Documents become pieces no longer than a sequence. Packing runs in supersteps, one per
piece length from the longest down: the waiting pieces of that length are swept against
the gaps in order of size, each going to its successor, the smallest gap that holds it;
pieces after the same gaps are told apart by their rank; then the gaps are updated.

Lengths are whole numbers up to the sequence length, so the sorted pieces and gaps are
held as runs of equal length. The runs are few however many pieces there are, and a sweep
over them settles every piece of a superstep at once. The pieces themselves stay in
Spark: they are counted and ranked by length there, and find their place by joining their
rank with the settled ranges.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import window as W

from matchledger.llm.storage import stored
from matchledger.llm.tokens import Encoder, ids_crc32, loaded, shared_file, tokenizer_path

#: Shares into which the pieces of one length are dealt for ranking, at least.
_SHARES = 64
_ROWS_PER_SHARE = 1_000_000


def piece_bounds(n: int, length: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all of full length but perhaps the first."""
    first = n % length or min(n, length)
    return [(0, first)] + [(at, length) for at in range(first, n, length)]


def token_pieces(docs: DataFrame, length: int = 2048, end_id: int = 0, id: str = "doc_id",
                 text: str = "text", tokenizer: str | None = None, apart: str | None = None) -> DataFrame:
    """One row per piece: the id column, ``apart`` if given, ``piece``, ``start``, ``length``, ``ids_crc32``."""
    shared = shared_file(docs.sparkSession, tokenizer_path(tokenizer, "byte_bpe_50k.json"))
    schema = T.ArrayType(T.StructType([
        T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
    ]))

    @F.pandas_udf(schema)
    def cut(texts: pd.Series) -> pd.Series:
        encoder, out = loaded(shared, Encoder), []
        for t in texts:
            ids = np.append(encoder.encode(t), encoder.kind.type(end_id))
            out.append([
                {"piece": i, "start": at, "length": n, "ids_crc32": ids_crc32(ids[at : at + n])}
                for i, (at, n) in enumerate(piece_bounds(len(ids), length))
            ])
        return pd.Series(out)

    kept = [id] if apart is None else [id, apart]
    pieces = docs.select(*[F.col(f"`{c}`").alias(c) for c in kept], F.explode(cut(F.col(f"`{text}`"))).alias("_p"))
    return pieces.select(*[f"`{c}`" for c in kept], "_p.*")


def best_fit(counts: dict[int, int], length: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, end rank, sequence, copies, offset).

    The piece of rank r stands in ``sequence + (r - first) // copies``, after ``offset`` and
    the ``(r - first) % copies`` equal pieces before it.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of (first sequence, how many)
    sizes: list[int] = []  # the keys of gaps, sorted
    opened = 0

    def leave(free: int, first: int, many: int) -> None:
        if free and many:
            if free not in gaps:
                insort(sizes, free)
            gaps.setdefault(free, []).append((first, many))

    for size in sorted(counts, reverse=True):
        rank, total = 0, counts[size]
        while rank < total:
            at = bisect_left(sizes, size)  # the successor among the gaps
            if at < len(sizes):
                free = sizes[at]
                first, many = gaps[free].pop()
                if not gaps[free]:
                    del gaps[free], sizes[at]
            else:
                free, first = length, opened
                many = -(-(total - rank) // (length // size))
                opened += many
            copies = free // size
            full = min(many, (total - rank) // copies)
            if full:
                yield size, rank, rank + full * copies, first, copies, length - free
                rank += full * copies
                leave(free - copies * size, first, full)
            if full < many and rank < total:  # fewer pieces than one more gap could take
                yield size, rank, total, first + full, total - rank, length - free
                leave(free - (total - rank) * size, first + full, 1)
                rank, full = total, full + 1
            leave(free, first + full, many - full)


def _settled(counts: dict[str, dict[int, int]], length: int) -> Iterator[tuple]:
    """The ranges of ``best_fit`` for each kind of pieces, their sequences numbered one kind after the other."""
    opened = 0
    for kind in sorted(counts):
        end = opened
        for size, first, last, sequence, copies, offset in best_fit(counts[kind], length):
            yield kind, size, first, last, opened + sequence, copies, offset
            end = max(end, opened + sequence - (first - last) // copies)
        opened = end


def pack(pieces: DataFrame, length: int = 2048, key: tuple[str, ...] = ("doc_id", "piece"), apart: str | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a place in a sequence of ``length`` tokens.

    ``pieces`` has a column ``length`` of whole numbers from 1 to ``length``; ``key`` orders
    pieces of equal length. It is read several times, so it should be a stored table. Pieces that
    differ in the column ``apart``, which has few values, never share a sequence.
    """
    spark, size = pieces.sparkSession, F.col("length")
    kind = F.lit("") if apart is None else F.to_json(F.struct(F.col(f"`{apart}`").alias("v")))  # null is a kind too
    dealt = pieces.withColumn("_kind", kind)
    counts: dict[str, dict[int, int]] = {}
    for r in dealt.groupBy("_kind", "length").count().collect():  # one row per kind and length
        counts.setdefault(r["_kind"], {})[r["length"]] = r["count"]
    places = spark.createDataFrame(
        list(_settled(counts, length)),
        "_of string, _length long, _first long, _end long, _sequence long, _copies long, _offset long",
    )
    shares = max(_SHARES, sum(sum(c.values()) for c in counts.values()) // _ROWS_PER_SHARE)
    dealt = dealt.withColumn("_share", F.pmod(F.xxhash64(*key), F.lit(shares)))
    before = dealt.groupBy("_kind", "length", "_share").count().withColumn(
        "_before", F.sum("count").over(W.Window.partitionBy("_kind", "length").orderBy("_share")) - F.col("count")
    ).drop("count")
    within = F.row_number().over(W.Window.partitionBy("_kind", "length", "_share").orderBy(*key)) - 1
    ranked = dealt.withColumn("_within", within).join(before, ["_kind", "length", "_share"])
    ranked = ranked.withColumn("_rank", F.col("_within") + F.col("_before"))
    # The number of settled ranges depends on the sequence length, not on the number of pieces.
    placed = ranked.join(F.broadcast(places), (F.col("_kind") == F.col("_of")) & (size == F.col("_length")) & (F.col("_rank") >= F.col("_first"))
                         & (F.col("_rank") < F.col("_end")))
    nth = F.col("_rank") - F.col("_first")
    return placed.select(
        *[F.col(f"`{c}`") for c in pieces.columns],
        (F.col("_sequence") + F.floor(nth / F.col("_copies"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_copies") * size).alias("offset"),
    )


def pack_documents(docs: DataFrame, length: int = 2048, end_id: int = 0, id: str = "doc_id",
                   text: str = "text", tokenizer: str | None = None, apart: str | None = None) -> DataFrame:
    """Pack every document into as few sequences of ``length`` tokens as best fit finds.

    A document is its token ids and ``end_id``; null text counts as empty. Repeated rows
    and rows without an id are packed like any other. One row per piece comes back. With
    ``apart``, a sequence holds documents of one value of that column only, and rows carry it.
    """
    pieces = stored(token_pieces(docs, length, end_id, id, text, tokenizer, apart))
    return pack(pieces, length, (id, "piece", "ids_crc32"), apart)
