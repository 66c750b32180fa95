"""Repeated passages and benchmark passages against plain loops over all windows."""

from __future__ import annotations

import re

from llm.samples import documents, empty_documents, odd_documents, odd_texts, words

from matchledger.llm import decontamination, substring_dedup

PLAIN = re.compile(r"[^\x20\x09-\x0D]+")
FOLDED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def kept_words(docs: dict[int, str | None], width: int) -> dict[int, list[str]]:
    """What stays of each document when earlier documents' windows are cut, one window at a time."""
    seen: dict[tuple, int] = {}
    split = {k: PLAIN.findall(t or "") for k, t in docs.items()}
    for k in sorted(split):
        for i in range(len(split[k]) - width + 1):
            seen.setdefault(tuple(split[k][i : i + width]), k)
    out = {}
    for k, w in split.items():
        gone = {j for i in range(len(w) - width + 1) if seen[tuple(w[i : i + width])] < k for j in range(i, i + width)}
        out[k] = [x for j, x in enumerate(w) if j not in gone]
    return out


def test_repeats_are_cut_like_by_a_plain_loop(spark):
    texts = odd_texts() + [f"{words(i % 5, 25)} {words(100 + i, 9)} {words(i % 3, 20)}" for i in range(60)]
    docs = documents(spark, texts, first=-5)
    want = kept_words({i - 5: t for i, t in enumerate(texts)}, 13)
    got = substring_dedup.without_repeats(docs, width=13)
    assert got.columns == [*[c for c in docs.columns if c != "n_words"], "n_words", "repeats"]
    rows = got.collect()
    assert len(rows) == len(texts)
    for r in rows:
        before = texts[r["doc_id"] + 5]
        assert PLAIN.findall(r["text"] or "") == want[r["doc_id"]]
        assert (r["text"] is None) == (before is None)
        assert r["n_words"] == len(PLAIN.findall(before or ""))
        assert r["n_words"] - sum(n for _, n in r["repeats"]) == len(want[r["doc_id"]])
        if not r["repeats"]:
            assert r["text"] == before


def test_rows_without_id_come_last_and_rows_of_one_id_do_not_repeat_each_other(spark):
    docs = odd_documents(spark)
    rows = substring_dedup.without_repeats(docs, width=13).collect()
    assert len(rows) == docs.count()
    assert all(r["repeats"] for r in rows if r["doc_id"] is None and len(PLAIN.findall(r["text"] or "")) != len(PLAIN.findall(odd_texts()[6])))
    assert len({r["text"] for r in rows if r["doc_id"] == 11}) == 1
    assert substring_dedup.without_repeats(empty_documents(spark)).count() == 0


def benchmark_hits(text: str | None, items: list[tuple], width: int) -> tuple[int, int, set[str]]:
    """(words, words hit, items found) of one text, comparing every window at every place."""
    fold = lambda t: FOLDED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    w, hit, found = fold(text), set(), set()
    for name, item in items:
        v = fold(item)
        for i in range(max(1, len(v) - width + 1) if v else 0):
            window = v[i : i + width]
            for at in range(len(w) - len(window) + 1):
                if w[at] == window[0] and w[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found |= {name} - {None}
    return len(w), len(hit), found


def test_benchmark_passages_equal_a_plain_loop(spark):
    texts = [t for t in odd_texts() if t is None or len(t) < 10_000] + [f"{words(40 + i, 50)} {words(i % 4, 16)}" for i in range(20)]
    items = [("a", words(0, 16)), ("b", words(1, 40)), ("c", "ONE"), ("d", None), ("e", "..."), ("f", words(2, 30)),
             (None, words(3, 16)), ("a", words(0, 16)), ("g", "same same same"), ("h", " ".join(["same"] * 14))]
    bench = spark.createDataFrame([(a, b, 1) for a, b in items], "item_id string, text string, doc_id int")
    for per_pass in (100_000, 20):
        got = decontamination.with_matches(documents(spark, texts).drop("matches"), bench, windows_per_pass=per_pass).collect()
        for r in got:
            n, hit, found = benchmark_hits(texts[r["doc_id"]], items, 13)
            m = r["matches"]
            assert (m["n_words"], sum(h["length"] for h in m["hits"]), m["items"]) == (n, hit, sorted(found)), r["doc_id"]


def test_contamination_starts_at_a_twentieth(spark):
    passage = words(0, 13)
    bench = spark.createDataFrame([("a", passage)], "item_id string, text string")
    docs = documents(spark, [f"{passage} {words(7, 247)}", f"{passage} {words(7, 248)}", None])
    got = {r["doc_id"]: r["contaminated"] for r in decontamination.contamination(docs, bench).collect()}
    assert got == {0: True, 1: False, 2: False}
    assert not decontamination.contamination(docs, bench.where("false")).where("contaminated").count()
    assert decontamination.contamination(empty_documents(spark), bench).count() == 0
