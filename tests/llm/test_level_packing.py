"""Online packing: every token once, full windows, and choices equal to a plain search."""

from __future__ import annotations

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from llm.samples import empty_documents, odd_documents
from tokenizers import Tokenizer

from matchledger.llm import level_packing
from matchledger.llm.level_packing import Windows, pack_online


def test_each_choice_leaves_the_smallest_sum_of_squares():
    chance, windows = np.random.default_rng(1), Windows(24)
    for size in chance.integers(1, 24, 400):
        counts = windows.counts.copy()

        def after(level):
            c = counts.copy()
            c[level] -= level > 0
            c[level + size] += level + size < 24
            return (c**2).sum()

        options = [h for h in range(24 - size + 1) if h == 0 or counts[h]]
        assert after(windows.level_for(int(size))) == min(map(after, options))
        windows.add(0, np.zeros(size, np.uint16))


@pytest.mark.parametrize("most_open", [3, 4096])
def test_every_token_has_one_place(spark, monkeypatch, most_open):
    monkeypatch.setattr(level_packing, "MOST_OPEN", most_open)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = odd_documents(spark)
    rows = pack_online(docs, length=128, end_id=0).collect()
    texts = defaultdict(list)
    for r in docs.collect():
        texts[r["doc_id"]].append([*library.encode(r["text"] or "", add_special_tokens=False).ids, 0])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    for key, many in texts.items():
        assert sum(map(len, many)) == sum(r["length"] for r in pieces[key])
        for r in pieces[key]:
            assert any(len(ids) == r["doc_tokens"] and r["ids_crc32"] == crc32(np.array(
                ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes()) for ids in many)
        if len(many) == 1:
            spans = sorted((r["start"], r["length"]) for r in pieces[key])
            assert [s for s, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]]
    for places in sequences.values():
        at = 0
        for offset, n in sorted(places):
            assert offset == at
            at += n
        assert at <= 128 and at & (at - 1) == 0
    assert pack_online(empty_documents(spark)).count() == 0
