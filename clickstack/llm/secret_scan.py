"""Secrets in texts, and which of them look live.

Candidates are found by patterns in plain DataFrame operations.  A value that
stands in documents of many owners is a copied example; one that a single owner
uses looks live, however many documents it stands in.  So the owners of every value
are counted over the whole corpus, and that decides about the long random-looking
strings which no pattern names.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstack.llm.staging import staged

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Runs below the least length are skipped by the patterns themselves, as they hold no other match.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: Long strings; those count that mix upper case, lower case and digits.
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}+"
MIXED = ("[A-Z]", "[a-z]", "[0-9]")
KINDS = ("assign", "access", "hex", "opaque")
QUICK = r"(?i)(password|passwd|secret|token|api_?key)[\"'\x20:=]|AKIA|[A-Za-z0-9+/_-]{24}"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value); code points, end exclusive.

    Splitting at the pattern gives the text between the matches, whose lengths add
    up to the places.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    parts = F.arrays_zip(between.alias("gap"), whole.alias("whole"), values.alias("value"))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")

    def step(done: Column, part: Column) -> Column:
        last = F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0))
        start = last + part["gap"]
        found = F.struct(
            start.alias("start"), (start + F.char_length(part["whole"])).alias("end"), part["value"].alias("value")
        )
        return F.when(part["whole"].isNull(), done).otherwise(F.concat(done, F.array(found)))

    return F.when(F.size(whole) == 0, empty).otherwise(F.aggregate(parts, empty, step))


def candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: doc_id, owner, digest (of the whole text), kind (place in KINDS), start, end, value."""
    likely = docs.where(F.col("text").rlike(QUICK))
    kinds = [
        F.filter(matches(F.col("text"), ASSIGN, 2), lambda m: F.char_length(m["value"]) >= 6),
        matches(F.col("text"), ACCESS),
        matches(F.col("text"), HEX),
        F.filter(matches(F.col("text"), OPAQUE), lambda m: reduce(and_, (m["value"].rlike(c) for c in MIXED))),
    ]

    def labelled(kind: int, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"], m["value"]))

    found = F.explode(F.concat(*map(labelled, range(len(kinds)), kinds))).alias("c")
    return likely.select("doc_id", "owner", F.xxhash64("text").alias("digest"), found).select("doc_id", "owner", "digest", "c.*")


def find_secrets(docs: DataFrame, owner: str = "source", max_owners: int = 2) -> DataFrame:
    """The secrets of every whole text: doc_id and spans.

    Takes ``doc_id``, ``text`` and the ``owner`` column.  A span has kind, start, end,
    owners, documents (equal texts count once) and live: whether at most
    ``max_owners`` owners hold the value.  Named secrets (assign, access, hex) are
    always returned; opaque strings only where they look live and no named span
    overlaps them.  Null owners count as one owner.  Texts without secrets,
    null and empty texts have an empty array.  Spans come by start, then kind.
    """
    named = docs.select("doc_id", "text", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"))
    found = staged(
        candidates(named).withColumn("value", F.xxhash64("value")), "secret-candidates"
    )
    spread = staged(
        found.groupBy("value").agg(
            F.count_distinct("owner").alias("owners"), F.count_distinct("digest").alias("documents")
        ),
        "secret-owners",
    )
    judged = found.join(spread, "value").withColumn("live", F.col("owners") <= max_owners)
    spans = judged.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end", "owners", "documents", "live"))).alias("spans")
    )
    opaque = KINDS.index("opaque")

    def stays(span: Column) -> Column:
        overlapped = F.exists("spans", lambda s: (s["kind"] < opaque) & (s["start"] < span["end"]) & (span["start"] < s["end"]))
        return (span["kind"] < opaque) | (span["live"] & ~overlapped)

    kept = spans.select("doc_id", F.filter("spans", stays).alias("spans"))
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,owners:bigint,documents:bigint,live:boolean>>)")
    return docs.select("doc_id").join(kept, "doc_id", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))
