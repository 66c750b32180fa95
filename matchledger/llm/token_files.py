"""Token ids in compressed files: range asymmetric numeral coding with shared tables.

A file set is a Parquet table whose rows are segments. A segment holds consecutive
documents and one frequency table, shared by its blocks. A block is a fixed number of
tokens coded on its own by many interleaved coder states: token i belongs to state
``i % lanes``, so numpy advances all states together. Each block keeps the states and the
position from which it can be decoded without the others, and a checksum of its ids.

Coder states are 32 bits wide, table frequencies add up to 2**16, and states give out or
take in 16 bits at a time. Vocabularies of up to 65,536 ids fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import window as W

from matchledger.llm.tokens import Encoder, ids_crc32, loaded, shared_file, tokenizer_path

SCALE = 1 << 16
BLOCK_TOKENS = 1 << 19
SEGMENT_TOKENS = 1 << 21
_LANES = 4096
_TOKENS_PER_LANE = 64


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur and their frequencies, each at least 1, scaled to add up to SCALE."""
    counts = np.bincount(ids)
    seen = np.flatnonzero(counts)
    share = np.maximum(1, counts[seen] * SCALE // max(1, len(ids)))
    order = np.argsort(-share, kind="stable")
    spare = SCALE - int(share.sum())
    if spare >= 0:
        share[order[0]] += spare
    for i in order:  # the most frequent ids give back what the rarest were raised by
        if spare >= 0:
            break
        less = min(-spare, int(share[i]) - 1, max(1, int(share[i]) // 4))
        share[i] -= less
        spare += less
    while spare < 0:
        i = int(np.argmax(share))
        share[i] -= 1
        spare += 1
    return seen.astype("<u2"), share.astype("<u4")


def encode_block(symbols: np.ndarray, share: np.ndarray, begin: np.ndarray) -> tuple[bytes, bytes]:
    """Final states and 16-bit words of one block; ``symbols`` are positions in the table."""
    n = len(symbols)
    lanes = max(1, min(_LANES, n // _TOKENS_PER_LANE))
    state, words = np.full(lanes, SCALE, np.uint32), []
    for at in range((n - 1) // lanes * lanes, -1, -lanes):
        s = symbols[at : at + lanes]
        x, f = state[: len(s)], share[s]
        out = x.astype(np.uint64) >= f.astype(np.uint64) << np.uint64(16)
        words.append(x[out].astype("<u2"))
        x = np.where(out, x >> np.uint32(16), x)
        q = x // f
        state[: len(s)] = (q << np.uint32(16)) + begin[s] + (x - q * f)
    return state.astype("<u4").tobytes(), np.concatenate(words[::-1]).tobytes()


def decode_block(n: int, states: bytes, words: bytes, share: np.ndarray, begin: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The table positions that ``encode_block`` was given."""
    state, words = np.frombuffer(states, "<u4").copy(), np.frombuffer(words, "<u2")
    lanes, out, taken = len(state), np.empty(n, slots.dtype), 0
    for at in range(0, n, lanes):
        x = state[: min(lanes, n - at)]
        low = x & np.uint32(SCALE - 1)
        s = slots[low]
        out[at : at + lanes] = s
        x = share[s] * (x >> np.uint32(16)) + low - begin[s]
        short = np.flatnonzero(x < SCALE)
        x[short] = x[short] << np.uint32(16) | words[taken : taken + len(short)]
        taken += len(short)
        state[: len(x)] = x
    return out


def _starts(share: np.ndarray) -> np.ndarray:
    return (np.cumsum(share) - share).astype(np.uint32)


def encode_segment(ids: np.ndarray) -> dict:
    """Table and blocks of one segment."""
    seen, share = frequency_table(ids)
    where = np.zeros(SCALE, np.uint16)
    where[seen] = np.arange(len(seen))
    begin, blocks = _starts(share), []
    for at in range(0, len(ids), BLOCK_TOKENS):
        part = ids[at : at + BLOCK_TOKENS]
        states, words = encode_block(where[part], share, begin)
        blocks.append({"first_token": at, "n_tokens": len(part), "states": states, "words": words,
                       "checksum": crc32(part.astype("<u2").tobytes())})
    return {"symbols": seen.tobytes(), "shares": share.tobytes(), "blocks": blocks}


def decode_segment(symbols: bytes, shares: bytes, blocks: list[dict]) -> np.ndarray:
    """All ids of a segment; a block whose checksum differs is an error."""
    seen, share = np.frombuffer(symbols, "<u2"), np.frombuffer(shares, "<u4")
    begin, slots, out = _starts(share), np.repeat(np.arange(len(share), dtype=np.uint16), share), []
    for b in blocks:
        part = seen[decode_block(b["n_tokens"], b["states"], b["words"], share, begin, slots)]
        if crc32(part.tobytes()) != b["checksum"]:
            raise ValueError(f"damaged block at token {b['first_token']}")
        out.append(part)
    return np.concatenate(out) if out else np.zeros(0, "<u2")


def _segment_type(id_type: T.DataType) -> T.StructType:
    block = T.StructType([
        T.StructField("first_token", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("states", T.BinaryType()), T.StructField("words", T.BinaryType()),
        T.StructField("checksum", T.LongType()),
    ])
    return T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("segment", T.IntegerType()),
        T.StructField("before", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.ArrayType(id_type)),
        T.StructField("lengths", T.ArrayType(T.LongType())), T.StructField("symbols", T.BinaryType()),
        T.StructField("shares", T.BinaryType()), T.StructField("blocks", T.ArrayType(block)),
    ])


def write_tokens(docs: DataFrame, path: str, end_id: int = 2, id: str = "doc_id", text: str = "text",
                 tokenizer: str | None = None) -> None:
    """Write the token ids of every document, each followed by ``end_id``, in order of id.

    Null text counts as empty. Rows without an id come first; rows that share an id are
    ordered by their text.
    """
    shared = shared_file(docs.sparkSession, tokenizer_path(tokenizer, "byte_bpe_50k.json"))
    schema = _segment_type(docs.schema[id].dataType)

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, segment = loaded(shared, Encoder), TaskContext.get().partitionId(), 0
        if encoder.kind.itemsize > 2:
            raise ValueError("the vocabulary has more than 65,536 ids")
        names, held, total, before = [], [], 0, 0

        def row() -> pd.DataFrame:
            ids = np.concatenate(held)
            return pd.DataFrame([{"part": part, "segment": segment, "before": before, "n_tokens": len(ids), "ids": names,
                                  "lengths": [len(x) for x in held], **encode_segment(ids)}])

        for frame in frames:
            for name, t in zip(frame["id"].astype(object).where(frame["id"].notna(), None), frame["text"]):
                names.append(name)
                held.append(np.append(encoder.encode(t), np.uint16(end_id)))
                total += len(held[-1])
                if total >= SEGMENT_TOKENS:
                    yield row()
                    names, held, total, segment, before = [], [], 0, segment + 1, before + total
        if held:
            yield row()

    rows = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"), "text")
    ordered.mapInPandas(encoded, schema).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch], digest: bool, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
            ids = decode_segment(row["symbols"], row["shares"], row["blocks"])
            ends = np.cumsum(row["lengths"])
            docs = np.split(ids, ends[:-1])
            yield pa.RecordBatch.from_arrays([
                pa.array(row["ids"], kind),
                pa.array(ends - row["lengths"] + row["before"], pa.int64()),
                pa.array(row["lengths"], pa.int64()),
                pa.array([ids_crc32(d) for d in docs], pa.int64()) if digest else pa.array([d.astype("<i4") for d in docs], pa.list_(pa.int32())),
            ], names=["id", "start", "n_tokens", "ids_crc32" if digest else "ids"])


def read_tokens(spark: SparkSession, path: str, digest: bool = False, id: str = "doc_id") -> DataFrame:
    """The documents of a file set: id, ``start`` (tokens before it), ``n_tokens`` and ``ids``.

    With ``digest``, the column ``ids_crc32`` stands in place of the ids. Segments are decoded
    in parallel. A segment knows how many tokens its part has before it, so only the totals of
    the parts are added up, one for each task that wrote.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    segments = spark.read.parquet(path)
    id_type = segments.schema["ids"].dataType.elementType
    totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = totals.select("part", (F.sum("n").over(W.Window.orderBy("part")) - F.col("n")).alias("earlier"))
    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_crc32", T.LongType()) if digest else T.StructField("ids", T.ArrayType(T.IntegerType())),
    ])
    kind = to_arrow_type(id_type)
    # Two numbers for each task that wrote, however many tokens there are.
    placed = segments.join(F.broadcast(earlier), "part").withColumn("before", F.col("before") + F.col("earlier")).drop("earlier")
    return placed.mapInArrow(lambda batches: _documents(batches, digest, kind), schema).withColumnRenamed("id", id)
