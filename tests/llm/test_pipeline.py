"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from llm.samples import words

SCHEMA = "doc_id long, lang string, text string, n_chars long"


def test_without_labels_only_texts_without_a_letter_go(spark):
    texts = ["one two", "été", "汉字", "12 ...", "", None]
    docs = spark.createDataFrame([(i, None, t, len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    got = corpus_pipeline.in_a_language(spark, docs, "")
    assert got.columns == docs.columns
    assert {(r["doc_id"], r["lang"]) for r in got.collect()} == {(0, None), (1, None), (2, None)}


def test_documents_without_a_language_get_the_predicted_one(spark):
    a, b = (words(i, 60, letters) for i, letters in enumerate(("abcdefgh", "stuvwxyz")))
    rows = [(i, "ab"[i % 2], (a, b)[i % 2], 1) for i in range(8)] + [(8, None, a, 1), (9, None, b, 1), (10, "b", a, 1)]
    got = corpus_pipeline.in_a_language(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r["doc_id"]: r["lang"] for r in got} == {i: "ab"[i % 2] for i in range(8)} | {8: "a", 9: "b", 10: "b"}


def _odd(spark):
    text = words(1, 200)
    texts = [text, None, "", " ", text, None, f"{words(2, 100)} {text[:400]}", words(3, 100), "12"]
    return spark.createDataFrame([(i, "a", t, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def _kept(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


def test_stages_keep_empty_texts_and_act_on_repeated_ones(spark, workdir):
    docs = _odd(spark)
    given = _kept(docs)
    near = corpus_pipeline.without_near_copies(spark, docs, "")
    assert near.columns == docs.columns and _kept(near) == {k: v for k, v in given.items() if k != 4}
    cut = corpus_pipeline.without_repeated_passages(spark, docs, "")
    found = _kept(cut)
    assert cut.columns == docs.columns and found[4] == "" and found[1] is None and len(found[6]) < len(given[6])
    assert {k: v for k, v in found.items() if k not in (4, 6)} == {k: v for k, v in given.items() if k not in (4, 6)}
    assert all(r["n_chars"] == len(r["text"] or "") for r in cut.where("text IS NOT NULL").collect())
    spark.createDataFrame([("q", given[7][:300])], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmark_text(spark, docs, workdir)
    assert clean.columns == docs.columns and _kept(clean) == {k: v for k, v in given.items() if k != 7}
    packed = corpus_pipeline.packed(spark, docs, "").collect()
    assert {r["doc_id"] for r in packed} == set(given) and sum(r["length"] for r in packed if r["doc_id"] in (1, 2, 5)) == 3


def test_documents_of_different_languages_share_no_sequence(spark):
    rows = [(i, ("a", "b", None)[i % 3], words(i, 30 + i), 1) for i in range(40)] + [(99, "b", words(9, 3000), 1)]
    got = corpus_pipeline.packed(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r["doc_id"] for r in got} == {r[0] for r in rows}
    held = {}
    for r in got:
        held.setdefault(r["sequence_id"], []).append(r)
    for pieces in held.values():
        assert len({rows[r["doc_id"]][1] if r["doc_id"] < 99 else "b" for r in pieces}) == 1
        ends = [0]
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == ends[-1]
            ends.append(r["offset"] + r["length"])
        assert ends[-1] <= 2048


def test_all_stages_in_order(spark, workdir):
    docs = _odd(spark)
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([("q", _kept(docs)[7][:300])], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, workdir).collect()} == {0, 6}
