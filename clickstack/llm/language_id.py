"""Language identification by words first and shorter and shorter letter groups after.

A word seen in training scores by its logarithmic frequency in each language.  An
unseen word is cut into letter groups, its ends marked; the longest length at
which any of its groups was seen gives the score, as the mean over those groups.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstack.llm.staging import sample_of_each

#: A letter and the letters and marks after it.
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNDETERMINED = "und"
#: Words whose scores a task remembers.
REMEMBERED = 1 << 18


def groups_of(word: str, length: int) -> list[str]:
    """Letter groups of one length; ``^`` and ``$`` mark the word's ends."""
    marked = f"^{word}$"
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies: a row of ``scores`` for each word and for each letter group of 1 to ``longest`` letters."""

    languages: list[str]
    words: dict[str, int]
    groups: dict[str, int]
    scores: np.ndarray
    longest: int

    def word_score(self, word: str) -> np.ndarray:
        """One log score per language; zeros if not even a single letter was seen."""
        known = self.words.get(word)
        if known is not None:
            return self.scores[known]
        for length in range(self.longest, 0, -1):
            found = [self.groups[g] for g in groups_of(word, length) if g in self.groups]
            if found:
                return self.scores[found].mean(axis=0)
        return np.zeros(len(self.languages))


def fit(labelled: DataFrame, max_documents: int = 4000, max_entries: int = 40_000, longest: int = 4) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of about ``max_documents`` documents, as many of each language, chosen by a hash of their text.

    Rows with a null text or lang are left out.  For each language the
    ``max_entries`` most frequent words and as many letter groups are kept, which
    bounds the model that is sent to the tasks.  Without any labelled text the
    model knows no language, and every prediction is undetermined.
    """
    usable = labelled.where("text is not null and lang is not null").select("text", "lang")
    sample = sample_of_each(usable, "lang", max_documents)

    def count(batches: Iterator) -> Iterator:
        for batch in batches:
            by_language: dict[str, Counter] = {}
            for text, lang in zip(batch["text"], batch["lang"]):
                by_language.setdefault(lang, Counter()).update(LETTERS.findall(text.lower()))
            counts: Counter = Counter()
            for lang, words in by_language.items():
                for word, times in words.items():
                    counts[lang, 0, word] = times
                    for length in range(1, longest + 1):
                        for group in groups_of(word, length):
                            counts[lang, length, group] += times
            yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["lang", "length", "entry", "n"])

    counted = sample.mapInPandas(count, "lang string, length int, entry string, n long")
    totals = counted.groupBy("lang", "length", "entry").agg(F.sum("n").alias("n")).where("n > 1")
    first = Window.partitionBy("lang", F.col("length") == 0).orderBy(F.desc("n"), "entry")
    rows = totals.withColumn("place", F.row_number().over(first)).where(F.col("place") <= max_entries).collect()
    return _model(rows, longest)


def _model(rows: list, longest: int) -> LanguageModel:
    languages = sorted({r.lang for r in rows})
    sums: Counter = Counter()
    for r in rows:
        sums[r.lang, r.length] += r.n
    words: dict[str, int] = {}
    groups: dict[str, int] = {}
    scores: list[list[float]] = []
    for r in rows:
        table = groups if r.length else words
        if r.entry not in table:
            table[r.entry] = len(scores)
            scores.append([-math.log(2.0 * max(1, sums[lang, r.length])) for lang in languages])
        scores[table[r.entry]][languages.index(r.lang)] = math.log(r.n / sums[r.lang, r.length])
    return LanguageModel(languages, words, groups, np.array(scores), longest)


def predicted(text: str, model: LanguageModel) -> Column:
    """(lang_pred, score) of a text column.

    ``score`` is the language's share when the scores of all words are turned into
    probabilities (equal beforehand).  A null text, one without letters, or a model
    without languages gives ``und`` and 0.  Equal scores go to the first language
    by code point.
    """
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = np.zeros((REMEMBERED, max(1, len(model.languages))))
        places: dict[str, int] = {}

        def place(word: str) -> int:
            table[len(places)] = model.word_score(word)
            places[word] = len(places)
            return places[word]

        for batch in batches:
            found = []
            for text in batch:
                words = LETTERS.findall(text.lower()) if text else []
                if not words or not model.languages:
                    found.append((UNDETERMINED, 0.0))
                    continue
                total = np.zeros(table.shape[1])
                for start in range(0, len(words), REMEMBERED // 2):
                    part = words[start : start + REMEMBERED // 2]
                    if len(places) + len(part) > REMEMBERED:
                        places.clear()
                    total += table[[places[w] if w in places else place(w) for w in part]].sum(axis=0)
                odds = np.exp(total - total.max())
                best = int(total.argmax())
                found.append((model.languages[best], float(odds[best] / odds.sum())))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return F.pandas_udf(label, "lang_pred string, score double")(text)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and score, as ``predicted`` gives them."""
    return docs.select("doc_id", predicted("text", model).alias("found")).select("doc_id", "found.*")
