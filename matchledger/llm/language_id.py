"""Language identification by cross-parsing against suffix automata of labelled text.

For each language a suffix automaton is built over words of labelled documents. A text is
parsed greedily into the longest phrases that occur in a language's words; a phrase never
crosses the end of a word, so the phrases of each distinct word are counted once. The
number of phrases times the logarithm of the language's training size estimates how many
bits the text needs in that language. The language needing the fewest wins.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.llm.tokens import UnitCache, forget, only

WORD = regex.compile(r"\p{L}+")
#: Words whose parses a worker remembers.
CACHE_WORDS = 150_000
#: The answer for texts without a letter.
UNDETERMINED = "und"
#: Bits set aside for each language's phrase count in a packed sum.
_FIELD = 48
_NOWHERE: dict[str, int] = {}


class SuffixAutomaton:
    """All substrings of a set of words, as a graph whose paths from state 0 spell them."""

    def __init__(self, words: list[str]):
        self.next: list[dict[str, int]] = [{}]
        link, length = [-1], [0]
        for word in words:
            last = 0
            for c in word:
                last = self._extend(last, c, link, length)
        # Most states have one way on. Two flat arrays hold those in a small part of a dict's memory.
        single = [next(iter(s.items())) if len(s) == 1 else ("\0", 0) for s in self.next]
        self.letter, self.to = "".join(c for c, _ in single), array("i", [to for _, to in single])
        self.next = {i: s for i, s in enumerate(self.next) if len(s) > 1}

    def _extend(self, last: int, c: str, link: list[int], length: list[int]) -> int:
        step = self.next
        known = step[last].get(c)
        if known is not None and length[known] == length[last] + 1:
            return known
        new, p = None, last
        if known is None:
            new = len(step)
            step.append({})
            length.append(length[last] + 1)
            link.append(0)
            while p >= 0 and c not in step[p]:
                step[p][c] = new
                p = link[p]
            if p < 0:
                return new
        q = step[p][c]
        if length[q] != length[p] + 1:
            copy = len(step)
            step.append(dict(step[q]))
            length.append(length[p] + 1)
            link.append(link[q])
            link[q] = copy
            while p >= 0 and step[p].get(c) == q:
                step[p][c] = copy
                p = link[p]
            q = copy
        if new is None:
            return q
        link[new] = q
        return new

    def phrases(self, word: str) -> int:
        """How many longest matches spell ``word``; a character never seen is one by itself."""
        step, letter, only, state, count = self.next, self.letter, self.to, 0, 1
        for c in word:
            to = only[state] if letter[state] == c else step.get(state, _NOWHERE).get(c)
            if to is None:
                count += state != 0
                to = only[0] if letter[0] == c else step.get(0, _NOWHERE).get(c)
                if to is None:
                    count += 1
                    to = 0
            state = to
        return count - (state == 0)


@dataclass(frozen=True)
class LanguageModel:
    """The training words of each language, most documents first."""

    words: dict[str, list[str]]


class Parser:
    """Parses texts against every language of a model at once."""

    def __init__(self, model: LanguageModel):
        self.languages = sorted(model.words)
        automata = [SuffixAutomaton([f" {w} " for w in model.words[k]]) for k in self.languages]
        self.bits = [math.log2(2 + sum(len(w) + 1 for w in model.words[k])) for k in self.languages]
        self.packed = UnitCache(
            lambda w: sum(a.phrases(f" {w} ") << _FIELD * i for i, a in enumerate(automata)), CACHE_WORDS
        )

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score; the score is how much more the second-best language needs."""
        words = WORD.findall(text.lower()) if text else []
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        total = sum(map(self.packed.__getitem__, words))
        need = [(total >> _FIELD * i & (1 << _FIELD) - 1) * b for i, b in enumerate(self.bits)]
        best = min(range(len(need)), key=need.__getitem__)
        rest = min((x for i, x in enumerate(need) if i != best), default=0.0)
        return self.languages[best], 1 - need[best] / rest if rest else 1.0


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = 1500,
        chars_per_language: int = 120_000) -> LanguageModel:
    """Learn from labelled rows; rows whose text or language is null are left out.

    The model is fitted on a bounded sample, spread over all rows by a hash of the text:
    about ``docs_per_language`` documents of each language, and of their distinct words,
    those in most documents first, ``chars_per_language`` characters. A word counts for a
    language only if no other language has it in over three times as large a share of its
    documents, so that a few wrong labels do no harm. No rows give an empty model.
    """
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").cast("string").alias("lang")).dropna()
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return LanguageModel({})
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, docs_per_language / n))])
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    @F.pandas_udf("array<string>")
    def distinct(texts: pd.Series) -> pd.Series:
        forget()
        return texts.map(lambda t: sorted(set(WORD.findall(t.lower()))))

    in_docs = picked.select("lang", F.explode(distinct("text")).alias("word")).groupBy("lang", "word").count()
    seen: dict[str, Counter] = {k: Counter() for k in counts}
    for r in in_docs.where(F.col("count") > 1).collect():  # words of the bounded sample
        seen[r["lang"]][r["word"]] = r["count"] / min(counts[r["lang"]], docs_per_language)
    model = {}
    for k, words in seen.items():
        size, kept = 0, []
        for w, part in sorted(words.items(), key=lambda x: (-x[1], x[0])):
            if all(part * 3 >= other[w] for other in seen.values()):
                size += len(w) + 1
                kept.append(w)
            if size >= chars_per_language:
                break
        if kept:
            model[k] = kept
    return LanguageModel(model)


def predicted(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct column (lang, score) for the whole text of each row of ``docs``.

    ``lang`` is a learned language, or ``und`` with score 0 where the text is null or has
    no letter or nothing was learned. The score runs from 0 (a tie) to 1.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(model), hash(str(model))

    @F.pandas_udf("struct<lang:string,score:double>")
    def parse(texts: pd.Series) -> pd.DataFrame:
        parser = only(key, lambda: Parser(shared.value))
        return pd.DataFrame([parser.predict(t) for t in texts], columns=["lang", "score"])

    return parse(F.col(f"`{text}`"))
