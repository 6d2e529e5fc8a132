"""Tokens split like Java's String.split(" "), checked on fixed cases and against a brute-force splitter."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from clickstack.plans import text


def java_split(line: str) -> list[str]:
    """Reference splitter: cut at every space, drop trailing empty tokens; '' gives ['']."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


CASES = [
    ("a b", ["a", "b"]),
    (" a", ["", "a"]),
    ("a  b", ["a", "", "b"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("été  \U0001f600 ", ["été", "", "\U0001f600"]),
]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("value", T.StringType())]))


def _tokens_by_line(df):
    out: dict[int, list] = {}
    for r in df.collect():
        out.setdefault(r.line, []).append((r.pos, r.token))
    return {line: [t for _, t in sorted(toks)] for line, toks in out.items()}


def test_fixed_cases(spark):
    got = _tokens_by_line(text.tokenize(_lines(spark, [c for c, _ in CASES])))
    for line, expected in CASES:
        assert got.get(line, []) == expected, line


def test_tokens_rejoin_to_line_without_trailing_spaces(spark):
    got = _tokens_by_line(text.tokenize(_lines(spark, ["x  y z   ", " lead", "tab\there "])))
    for line, tokens in got.items():
        assert " ".join(tokens) == line.rstrip(" ")


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "B", " ", "\t", ",", "é"]), max_size=12), max_size=30))
def test_word_count_matches_brute_force(spark, lines):
    expected = Counter(token for line in lines for token in java_split(line))
    got = {r.word: r["count"] for r in text.word_count(_lines(spark, lines)).collect()}
    assert got == dict(expected)


def test_word_count_lines_round_trip(spark):
    counts = text.word_count(_lines(spark, ["(a,b) c", "c,", ""]))
    lines = {r.value for r in text.word_count_lines(counts).collect()}
    assert lines == {"((a,b),1)", "(c,1)", "(c,,1)", "(,1)"}


def test_tokens_with_line_key(spark):
    lines = _lines(spark, ["a b", "a b", "c"])
    keyed = text.tokenize(lines, line_key=True)
    assert keyed.columns == ["line_key", "pos", "token"]
    assert keyed.count() == 5
    assert keyed.select("line_key").distinct().count() == 2


def test_written_tokens_store_each_line_once(spark, tmp_path):
    # Made-up lines of random tokens; 2 MB of text, which 66 tokens a line would repeat to 130 MB.
    pick = random.Random(5)
    lines = [" ".join(f"{pick.getrandbits(56):014x}" for _ in range(66)) for _ in range(2000)]
    text.tokenize(_lines(spark, lines).coalesce(1)).select("line").write.parquet(str(tmp_path / "tokens"))
    written = sum(f.stat().st_size for f in (tmp_path / "tokens").glob("*.parquet"))
    assert written < 2 * sum(map(len, lines))
    assert spark.read.parquet(str(tmp_path / "tokens")).count() == 66 * len(lines)
