"""Token counts, packed sequences and token files against the tokenizer library itself."""

from __future__ import annotations

import os
import weakref
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from llm.samples import documents, empty_documents, odd_documents, odd_texts, words
from tokenizers import Tokenizer

from matchledger.llm import packing, token_counts, token_files, tokens
from matchledger.llm.storage import new_path


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(library, text, end):
    return [*library.encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return crc32(np.array(ids, "<u4").tobytes())


def test_counts_equal_the_library(spark, library):
    docs = odd_documents(spark)
    got = token_counts.with_token_counts(docs)
    assert got.columns == [*docs.columns, "n_tokens"]
    rows = got.collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["n_tokens"] == len(ids_of(library, r["text"], 0)) - 1, r["text"][:50]
    assert token_counts.with_token_counts(empty_documents(spark)).count() == 0


def test_merges_take_the_lowest_rank_first():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "bc"): 2}
    assert token_counts.merge_count(list("abc"), ranks) == 2
    assert token_counts.merge_count(list("aab"), ranks) == 1
    assert token_counts.merge_count([], ranks) == 0


def test_pieces_hold_every_token_and_sequences_have_no_gaps(spark, library):
    docs = odd_documents(spark)
    rows = packing.pack_documents(docs, length=64, end_id=0).collect()
    left = defaultdict(list)
    for r in docs.collect():
        left[r["doc_id"]].append(ids_of(library, r["text"], 0))
    pieces, want = defaultdict(int), defaultdict(int)
    for r in rows:
        pieces[r["doc_id"], r["start"], r["length"], r["ids_crc32"]] += 1
    for key, texts in left.items():
        for ids in texts:
            for at, n in packing.piece_bounds(len(ids), 64):
                want[key, at, n, crc(ids[at : at + n])] += 1
                assert n == 64 or at == 0
    assert pieces == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end
            end += n
        assert end <= 64
    assert packing.pack_documents(empty_documents(spark)).count() == 0


def one_by_one(lengths, length):
    """Sequences that best fit needs when pieces come one at a time, longest first."""
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, f in enumerate(free) if f >= n]
        if fits:
            free[min(fits, key=lambda i: free[i])] -= n
        else:
            free.append(length - n)
    return len(free)


@pytest.mark.parametrize("seed", range(6))
def test_best_fit_needs_as_few_sequences_as_one_by_one(seed):
    chance = np.random.default_rng(seed)
    lengths = chance.integers(1, 65 if seed % 2 else 40, 300).tolist()
    counts = {n: lengths.count(n) for n in set(lengths)}
    used = set()
    for _, first, end, sequence, copies, _ in packing.best_fit(counts, 64):
        used |= {sequence + (r - first) // copies for r in range(first, end)}
    assert len(used) == one_by_one(lengths, 64)


@pytest.mark.parametrize("ids", [
    [5], [65_535] * 1000, list(range(3000)), np.random.default_rng(1).zipf(1.3, 700_000).clip(0, 50_000).tolist(),
])
def test_coded_segments_come_back(ids):
    ids = np.array(ids, "<u2")
    coded = token_files.encode_segment(ids)
    assert (token_files.decode_segment(**coded) == ids).all()
    coded["blocks"][0]["checksum"] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_segment(**coded)


def test_files_hold_documents_in_order_of_id(spark, library):
    docs = odd_documents(spark)
    path = new_path(spark, "tokens")
    token_files.write_tokens(docs, path, end_id=2)
    rows = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted([r["doc_id"] for r in docs.collect()], key=lambda x: -1 if x is None else x)
    texts, at = odd_texts(), 0
    for r in rows:
        assert (r["start"], r["n_tokens"]) == (at, len(r["ids"]))
        at += r["n_tokens"]
        if r["doc_id"] is not None:
            assert r["ids"] == ids_of(library, texts[r["doc_id"]], 2)
    digests = {(r["start"], r["ids_crc32"]) for r in token_files.read_tokens(spark, path, digest=True).collect()}
    assert digests == {(r["start"], crc(r["ids"])) for r in rows}


def test_files_of_no_documents(spark):
    path = new_path(spark, "tokens")
    token_files.write_tokens(empty_documents(spark), path)
    assert token_files.read_tokens(spark, path).count() == 0


def test_made_up_words_count_alike(spark, library):
    text = words(9, 5000, "aeioustnrlmdzß ")
    assert token_counts.Counter(library.to_str()).count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_a_worker_lets_go_of_an_encoder(library):
    encoder = tokens.only(1, lambda: tokens.Encoder(library.to_str()))
    encoder.encode("some words to remember")
    left = weakref.ref(encoder)
    del encoder
    tokens.only(2, dict)
    assert left() is None


def test_token_files_of_many_segments_keep_every_place(spark, library, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", 50)
    texts = [words(i, 5 + i % 30) for i in range(200)]
    path = new_path(spark, "tokens")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_files.write_tokens(documents(spark, texts), path, end_id=2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(path)
    assert files.select("part").distinct().count() > 1 and files.agg({"segment": "max"}).first()[0] > 1
    place = 0
    for r in sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r["doc_id"]):
        want = ids_of(library, texts[r["doc_id"]], 2)
        assert (r["start"], r["n_tokens"], r["ids"]) == (place, len(want), want)
        place += len(want)
