"""Spelling variants against all pairs of words, over words made up for these tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from clickstack.llm import spelling_variants


def apart(a: str, b: str) -> bool:
    """Whether the edit distance is one, by trying every edit."""
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    letters = set(b)
    return a != b and b in {
        *(x + y[1:] for x, y in cuts if y), *(x + c + y for x, y in cuts for c in letters),
        *(x + c + y[1:] for x, y in cuts if y for c in letters)}


def made_up_words() -> dict[str, int]:
    pick = random.Random(2)
    words = {"".join(pick.choices("aeinrstéçk", k=pick.randrange(3, 7))) for _ in range(150)}
    for word in list(words)[:80]:
        at = pick.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + "e" + word[at:], word[:at] + "n" + word[at + 1 :]}
    return {w: pick.choice([1, 1, 2, 5, 9, 25, 130, 700]) for w in sorted(words) if w}


def test_forms_equal_those_of_all_pairs(spark):
    words = made_up_words()
    forms, near = {}, {}
    for word, n in words.items():
        others = [w for w in words if apart(word, w)]
        near[word] = len(others)
        best = min(others, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 5 * n else None
    expected = set()
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        expected.add((word, forms[word], root, n, near[word], words.get(forms[word])))
    table = spark.createDataFrame([*words.items()], "word string, n long")
    assert {tuple(r) for r in spelling_variants.spelling_variants(table).collect()} == expected
    deeper = spelling_variants.near_words(table, branch_words=1).groupBy("word").count().collect()
    assert {r.word: r["count"] for r in deeper} == {w: n for w, n in near.items() if n}
    assert spelling_variants.spelling_variants(table.limit(0)).count() == 0


def test_word_counts_with_planted_misspellings(spark):
    pick = random.Random(4)
    texts = [None, "", "İstanbul Straße×÷ ÀÉabc ÉCOLE œuvre 日本 ABCdef", *(" ".join(pick.choices(
        ["Window", "élève", "garden,", "don't", "x2yabc", "Ünder-way"], k=60)) for _ in range(40))]
    expected: Counter = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{word}".encode())
            expected[word[: h % len(word)] + word[h % len(word) + 1 :] if h % 7 == 0 else word] += 1
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.word: r.n for r in spelling_variants.word_counts(docs, 4, noise=7).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 4}
