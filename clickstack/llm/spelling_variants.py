"""Groups of spelling variants: words one letter apart, each led to the form that is used most.

Letters fall into groups, and a word is described by how many letters of each group it has.  Words
are arranged in a tree by these counts, one group a level.  One inserted, deleted or
replaced letter changes at most one count upwards and one downwards, so a search from the root
may spend one surplus and one deficit on its way.  It spends the surplus first: the other word
of the pair finds what lies the other way round.  The words at the leaves it reaches are compared letter by letter.  The top levels of the tree are spread over tasks: a word visits
those branches that it can reach, and each task searches its branch.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstack.llm.staging import staged

#: Letters of the groups, spread so that counts vary; all others form the last group.
GROUPS = ("e", "a", "n", "t", "i", "o", "r", "s", "h", "dl", "ucm", "gbpf", "wvyk")
#: Latin-1 bytes of text: letters in lower case (A-Z only), all others as spaces.
LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))


def word_counts(docs: DataFrame, shortest: int, noise: int | None = None) -> DataFrame:
    """(word, n): the runs of Latin letters in all texts, with A-Z in lower case, of ``shortest`` letters or more.

    With ``noise``, occurrences whose checksum with doc_id it divides lose one letter before they are counted, which
    plants known misspellings to measure the grouping by.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = (text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split()
                words = [w for w in words if len(w) >= shortest]
                if noise:
                    words = with_noise(doc_id, words, noise)
                counts.update(words)
            kept = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= shortest]
            columns = zip(*kept) if kept else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64()))], ["word", "n"])

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def with_noise(doc_id: int | None, words: list[bytes], noise: int) -> list[bytes]:
    """The Latin-1 words, without one letter where ``noise`` divides the CRC-32 of ``doc_id:word``, which also picks the letter."""
    start = zlib.crc32(f"{doc_id}:".encode())
    changed = []
    for word in words:
        checksum = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if checksum % noise == 0:
            at = checksum % len(word)
            word = word[:at] + word[at + 1 :]
        changed.append(word)
    return changed


GROUP_OF = {ord(letter): i for i, letters in enumerate(GROUPS) for letter in letters}


@lru_cache(1 << 17)
def letter_counts(word: str) -> tuple[int, ...]:
    """How many letters of each group the word has."""
    counts = [0] * (len(GROUPS) + 1)
    for letter in word:
        counts[GROUP_OF.get(ord(letter), len(GROUPS))] += 1
    return tuple(counts)


def reachable(counts: tuple[int, ...]) -> Iterator[tuple[tuple[int, ...], int, int]]:
    """The counts that a surplus and after it a deficit lead to, and how much of either is left."""
    yield counts, 1, 1
    for i, count in enumerate(counts):
        more = counts[:i] + (count + 1,) + counts[i + 1 :]
        yield more, 0, 1
        for j in range(i + 1, len(counts)):
            if counts[j]:
                yield more[:j] + (counts[j] - 1,) + more[j + 1 :], 0, 0


def grown(words: list[str], n: list[int], top: int) -> dict:
    """The tree of the levels below ``top``; leaves are lists of (word, n)."""
    tree: dict = {}
    for word, times in zip(words, n):
        *path, last = letter_counts(word)[top:]
        node = tree
        for count in path:
            node = node.setdefault(count, {})
        node.setdefault(last, []).append((word, times))
    return tree


def search(node, counts: tuple[int, ...], surplus: int, deficit: int, level: int = 0) -> Iterator[tuple[list, int]]:
    """The leaves that can be reached with the surplus and deficit that are left, and the surplus left there."""
    if level == len(counts):
        yield node, surplus
        return
    count = counts[level]
    if count in node:
        yield from search(node[count], counts, surplus, deficit, level + 1)
    if surplus and count + 1 in node:
        yield from search(node[count + 1], counts, 0, deficit, level + 1)
    if deficit and not surplus and count - 1 in node:
        yield from search(node[count - 1], counts, 0, 0, level + 1)


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one replaced letter, or one inserted into ``a``, turns ``a`` into ``b``."""
    half, longer = len(a) // 2, len(b) - len(a)
    if a[:half] != b[:half]:
        if a[half:] != b[half + longer :]:
            return False
        a, b = a[:half], b[: half + longer]
    elif a == b:
        return False
    at = 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    return a[at + 1 - longer :] == b[at + 1 :]


def near_words(words: DataFrame, branch_words: int = 20_000) -> DataFrame:
    """(word, near, near_n) for all pairs of words (word, n) that are one letter apart, in both directions.

    So many levels are spread over tasks that a branch holds about ``branch_words`` words.
    """
    total, top = words.count(), 1
    while top < 6 and total > branch_words * 3**top:
        top += 1

    def branch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(branch=[list(letter_counts(w)[:top]) for w in batch["word"]])

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(w, n, *visit) for w, n in zip(batch["word"], batch["n"]) for visit in reachable(letter_counts(w)[:top])]
            yield pd.DataFrame(rows, columns=["word", "n", "branch", "surplus", "deficit"])

    def meet(own: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        tree = grown(own["word"].tolist(), own["n"].tolist(), top) if len(own) else {}
        found = []
        for word, n, surplus, deficit in zip(*(visitors[c].tolist() for c in ("word", "n", "surplus", "deficit"))):
            for leaf, same in search(tree, letter_counts(word)[top:], surplus, deficit) if tree else ():
                for near, near_n in leaf:
                    if one_letter_apart(word, near) and (not same or word < near):  # words with the same counts find each other
                        found += [(word, near, near_n), (near, word, n)]
        return pd.DataFrame(found, columns=["word", "near", "near_n"])

    own = words.mapInPandas(branch, "word string, n long, branch array<int>").groupBy("branch")
    visitors = words.mapInPandas(visits, "word string, n long, branch array<int>, surplus int, deficit int").groupBy("branch")
    return own.cogroup(visitors).applyInPandas(meet, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of (word, n).

    ``form`` is the most frequent word one letter away (the first by code point of equally frequent ones), if it is at least ``times``
    as frequent, else null; ``root`` is where following forms ends, the word itself if it has none.  ``n_near`` counts the words
    one letter away.  An empty table gives no rows.
    """
    words = staged(words, "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    has_form = -F.col("best.less") >= times * F.col("n")
    forms = staged(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n")), "forms")
    # Every form is more frequent than its word, so chains end, and each round doubles the steps followed.
    steps = staged(forms.where("form is not null").select("word", F.col("form").alias("root")), "steps")
    roots = steps
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = staged(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "steps")
        steps = roots = joined.select("word", "root")
        if joined.where("next is not null").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
