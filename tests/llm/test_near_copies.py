"""Near-duplicate documents and vectors against comparisons of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from llm.samples import documents, empty_documents, odd_documents, words

from matchledger.llm import embedding_dedup, near_dedup
from matchledger.llm.components import components


def smallest_reachable(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def edited(text: str, seed: int, every: int) -> str:
    chance, w = random.Random(seed), text.split()
    for i in range(0, len(w), every):
        w[min(len(w) - 1, i + chance.randrange(every))] = f"new{seed}x{i}"
    return " ".join(w)


def plain_similarity(a: str, b: str) -> float:
    """Jaccard similarity of the five-word shingles of two texts, repeated ones counted."""
    x, y = (Counter(zip(*(t.lower().split()[i:] for i in range(5)))) for t in (a, b))
    return (x & y).total() / (x | y).total()


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    # One group of copies edited more and more, of which many match the first text but not each other.
    base, other = words(1, 300), words(2, 300)
    texts = [edited(base, i, 300 // (1 + i % 7)) for i in range(60)] + [edited(other, 100 + i, 40) for i in range(20)]
    texts += [f"{base} {words(200 + i, 60 + 10 * i)}" for i in range(10)] + [words(300 + i, 20) for i in range(400)]
    links = [(i, j) for i in range(90) for j in range(i) if plain_similarity(texts[i], texts[j]) >= 0.8]
    want = smallest_reachable(range(490), links)
    assert 5 < len({want[i] for i in range(90)}) < 85
    for block in (1024, 9):  # a group in one task, and over many blocks
        monkeypatch.setattr(near_dedup, "BLOCK", block)
        got = {r["doc_id"]: r["component_id"] for r in near_dedup.duplicate_groups(documents(spark, texts)).collect()}
        assert got == want


def test_copies_are_grouped_and_others_left_alone(spark):
    base = [words(i, 400) for i in range(12)]
    texts = base + [edited(base[i % 4], 50 + i, 130) for i in range(40)] + [base[0].upper(), edited(base[5], 7, 12)]
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.duplicate_groups(documents(spark, texts)).collect()}
    assert got == {i: i if i < 12 else (i - 12) % 4 for i in range(52)} | {52: 0, 53: 53}


def test_each_step_runs_its_python_function_once(spark, monkeypatch):
    plans, stored = [], near_dedup.stored

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df)

    monkeypatch.setattr(near_dedup, "stored", noted)
    near_dedup.duplicate_groups(documents(spark, [words(i, 50) for i in range(4)])).collect()
    assert max(plan.count("ArrowEvalPython") for plan in plans) == 1


def test_copies_with_a_very_frequent_shingle_are_grouped(spark):
    long_run, rest = " ".join(["0"] * 70_000), words(1, 300)
    texts = [f"{long_run} {rest}", f"{long_run} {edited(rest, 2, 60)}"] + [words(i, 300) for i in range(2, 14)]
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.duplicate_groups(documents(spark, texts)).collect()}
    assert got == {i: i for i in range(14)} | {1: 0}


def test_rows_without_words_or_id_are_alone(spark):
    docs = odd_documents(spark)
    rows = near_dedup.duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    got = {r["doc_id"]: r["component_id"] for r in rows}
    assert got[None] is None and got[9] == 8 and got[12] == 10 and got[20] == 19
    assert all(got[i] == i for i in range(9))
    assert near_dedup.duplicate_groups(empty_documents(spark)).count() == 0


def test_samples_agree_as_often_as_weighted_sets_are_alike():
    a = words(1, 3000).split()
    texts = [" ".join(a), " ".join(a[:2600] + words(2, 400).split())]
    shingles, times, first, _ = near_dedup.shingle_sets([t.encode() for t in texts], 5)
    weights = times.astype(np.float32)
    x, y = near_dedup.signatures(shingles, weights, first)
    alike = plain_similarity(*texts)
    assert abs((x == y).mean() - alike) < 0.12


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_vectors_link_like_all_pairs(spark):
    chance = np.random.default_rng(3)
    centre = chance.normal(size=(30, 16))
    x = np.concatenate([centre[i % 30] + chance.normal(size=(1, 16)) * (0.12 if i % 2 else 1) for i in range(500)])
    x[7], x[8] = 0, np.nan
    labels = [None if i % 50 == 3 else i % 3 for i in range(500)]
    rows = [(i, [float(v) for v in x[i]], labels[i], i) for i in range(500)]
    rows += [(500, None, 1, 0), (501, [1.0, None], 1, 0), (None, [1.0] * 16, 1, 0), (502, [1e300] * 16, 1, 0), (503, [1e-300] * 16, 1, 0), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, shard long")
    norm = x / np.linalg.norm(x, axis=1, keepdims=True).clip(1e-9)
    links = [(a, b) for a in range(500) for b in range(a) if labels[a] is not None and labels[a] == labels[b] and norm[a] @ norm[b] >= 0.98]
    assert len(links) > 50
    links.append((502, 503))
    root = smallest_reachable(range(504), links)
    got = embedding_dedup.linked_vectors(table).collect()
    assert len(got) == len(rows)
    for r in got:
        if r["vec_id"] is not None:
            i = r["vec_id"]
            assert (r["n_links"], r["component_id"], r["kept"]) == (sum(i in k for k in links), root[i], root[i] == i)
    assert embedding_dedup.linked_vectors(table.limit(0)).count() == 0


def test_rare_links_are_found_beside_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SHARD", 10_000)
    chance = np.random.default_rng(5)
    x = chance.normal(size=(5000, 128))
    x[3000:4600] = x[3000] + chance.normal(size=(1600, 128)) * 0.05
    x[4600:] = x[:400] + chance.normal(size=(400, 128)) * 0.1
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98).sum(1) - 1
    assert linked[:400].min() == 1 and linked[3000] == 1599
    got = {r["vec_id"]: r["n_links"] for r in embedding_dedup.linked_vectors(table).collect()}
    assert got == dict(enumerate(linked.tolist()))
