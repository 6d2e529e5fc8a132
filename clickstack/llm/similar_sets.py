"""Documents whose sets of word n-grams are similar, by rare-first prefix filtering.

All n-grams of the corpus are put in one order, rare ones first.  Two sets whose Jaccard
similarity reaches the threshold then share an n-gram within the first part, the prefix,
of each, so documents meet on prefix n-grams alone.  An n-gram that no other
document has brings none together, and as these come first they fill most prefixes.  Before two
sets are compared, their lengths, the places of the shared n-gram, and how the n-grams behind it (the
suffixes) spread over ranges of codes must allow enough common n-grams.

Frequencies are counted over all documents.  Blocks of documents send the codes of their n-grams as packed
arrays to the tasks that own those codes and get one byte back for each, so a frequent n-gram
costs no more than a rare one.  N-grams are compared by 64-bit codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstack.llm.linking import linked_classes
from clickstack.llm.repeated_passages import ranges
from clickstack.llm.staging import staged
from clickstack.llm.word_codes import as_bytes, coded_words, mix, window_codes

#: Bytes of a code that are sent for counting, besides those its owner stands for; a chance match only changes the order.
SENT = 5
#: Ranges of codes over which suffixes are compared.
RANGES = 8
#: Text that is coded at a time.
CHUNK = 2 << 20


def ngram_sets(texts: list[bytes], n: int):
    """The distinct word n-grams of texts: which text (rising) and which code, one for each.

    A-Z count as lower case.  A text with fewer than ``n`` words has one n-gram of all its words; one without words has none.
    """
    owners, codes, start = [np.zeros(0, "i8")], [np.zeros(0, "u8")], 0
    while start < len(texts):
        end, size = start + 1, len(texts[start])
        while end < len(texts) and size + len(texts[end]) <= CHUNK:
            size, end = size + len(texts[end]), end + 1
        owner, code = _chunk_sets(texts[start:end], n)
        owners.append(owner + start)
        codes.append(code)
        start = end
    return np.concatenate(owners), np.concatenate(codes)


def _chunk_sets(texts: list[bytes], n: int):
    starts, words = coded_words(b"\n".join(texts).lower())
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts], dtype="i8"))
    firsts = np.concatenate([[0], ends[:-1]]).astype("i8")
    counts = ends - firsts
    owner = np.repeat(np.arange(len(texts)), counts)
    whole = window_codes(words, n)
    inside = owner[: len(whole)] == owner[n - 1 :][: len(whole)]
    owners, codes = [owner[: len(whole)][inside]], [whole[inside]]
    for few in range(1, n):
        short = np.flatnonzero(counts == few)
        if len(short):
            owners.append(short)
            codes.append(mix(window_codes(words, few)[firsts[short]], np.uint64(few)))
    owner, code = np.concatenate(owners), np.concatenate(codes)
    order = np.lexsort((code, owner))
    owner, code = owner[order], code[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], code[new]


def _texts(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def set_sizes(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles, and a 128-bit digest of the set (high, low), null for an empty one."""

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, code = ngram_sets(_texts(batch["text"]), n)
            sizes = np.bincount(owner, minlength=batch.num_rows)
            sums = []
            for part in (code, mix(code, code, seed=1)):
                running = np.concatenate([np.zeros(1, "u8"), np.cumsum(part, dtype="u8")])
                ends = np.cumsum(sizes)
                sums.append(pa.array((running[ends] - running[ends - sizes]).view("i8"), mask=sizes == 0))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), *sums], ["doc_id", "n_shingles", "high", "low"])

    return docs.select("doc_id", "text").mapInArrow(sized, "doc_id long, n_shingles long, high long, low long")


MESSAGE = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("codes", pa.binary()), ("counts", pa.binary())])
ANSWER = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("classes", pa.binary())])
ENTRY = pa.schema([
    ("bucket", pa.int64()), ("id", pa.int64()), ("rank", pa.float64()), ("opens", pa.bool_()), ("size", pa.int32()),
    ("place", pa.int32()), ("suffix", pa.list_(pa.int32()))])


def _counted(messages: pa.Table) -> pa.Table:
    """For every code of a bucket's messages its frequency class: 0 for one document, rising with the logarithm."""
    rows = messages.to_pylist()
    sizes = [len(r["counts"]) // 2 for r in rows]
    wide = np.zeros((sum(sizes), 8), "u1")
    wide[:, :SENT] = np.frombuffer(b"".join(r["codes"] for r in rows), "u1").reshape(-1, SENT)
    codes = wide.view("<u8")[:, 0]
    counts = np.frombuffer(b"".join(r["counts"] for r in rows), "<u2").astype("i8")
    order = np.argsort(codes)
    starts = np.flatnonzero(np.concatenate([[True], codes[order[1:]] != codes[order[:-1]]]))
    totals = np.add.reduceat(counts[order], starts)
    classes = np.empty(len(codes), "u1")
    classes[order] = np.repeat(np.minimum(8 * np.log2(totals), 255).astype("u1"), np.diff([*starts, len(codes)]))
    parts = np.split(classes, np.cumsum(sizes)[:-1])
    return pa.table([messages["bucket"], messages["block"], pa.array([p.tobytes() for p in parts], pa.binary())], ANSWER)


def _among(table: pa.Table, ids: pa.Table) -> pa.Table:
    """The rows of a table whose id is one of ``ids``."""
    return table.filter(pc.is_in(table["id"], ids["id"].combine_chunks(), skip_nulls=True))


def prefix_entries(
    texts: DataFrame, wanted: DataFrame, n: int, percent: int, block_bytes: int, bucket_words: int
) -> DataFrame:
    """(bucket, id, rank, opens, size, place, suffix) for each n-gram in the prefix of a text that another text has too.

    Only the texts whose ``id`` is in ``wanted`` count.  They are picked out within each block, which spares a join that moves every text.
    ``bucket`` is the n-gram's code, ``place`` its 0-based place in the text's set, ``suffix`` how many of the n-grams behind it fall
    in each range of codes, and ``rank`` the share of n-grams that only this text has.  ``opens`` marks the shorter prefix that
    suffices for the smaller of two sets.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = max(16, size // block_bytes), max(16, size // 6 // bucket_words)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    dealt = texts.select("id", "text", block).groupBy("block")
    picked = wanted.select("id", block)

    def send(table: pa.Table, ids: pa.Table) -> pa.Table:
        table = _among(table, ids)
        if not table.num_rows:
            return MESSAGE.empty_table()
        codes, counts = np.unique(ngram_sets(_texts(table["text"]), n)[1], return_counts=True)
        packed, counts = as_bytes(codes)[:, :SENT], np.minimum(counts, 65535).astype("<u2")
        block = table["block"][0].as_py()
        rows = [(b, block, packed[s:e].tobytes(), counts[s:e].tobytes()) for b, s, e in ranges(codes, buckets)]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), MESSAGE.types)], MESSAGE)

    def select(table: pa.Table, notes: pa.Table) -> pa.Table:
        table, answers = _among(table, notes), notes.filter(notes["bucket"].is_valid())
        if not table.num_rows:
            return ENTRY.empty_table()
        owner, code = ngram_sets(_texts(table["text"]), n)
        distinct, which = np.unique(code, return_inverse=True)
        given = dict(zip(answers["bucket"].to_pylist(), answers["classes"].to_pylist()))
        classes = np.concatenate([np.frombuffer(given[b], "u1") for b, _, _ in ranges(distinct, buckets)])[which]
        order = np.lexsort((code, classes, owner))
        code, classes = code[order], classes[order]
        sizes = np.bincount(owner, minlength=table.num_rows)
        ends = np.cumsum(sizes)
        place = np.arange(len(code)) - (ends - sizes)[owner]
        at = np.flatnonzero((classes > 0) & (place <= sizes[owner] - -(-percent * sizes[owner] // 100)))
        own = owner[at]
        suffix = np.empty((len(at), RANGES), "i4")
        part = (code >> np.uint64(61)).astype("u1")
        for r in range(RANGES):
            running = np.cumsum(part == r)
            suffix[:, r] = running[ends[own] - 1] - running[at]
        alone = np.bincount(owner, classes == 0, minlength=table.num_rows) / np.maximum(sizes, 1)
        ids = table["id"].to_numpy()
        return pa.table([
            pa.array(code[at].view("i8")), pa.array(ids[own], pa.int64()), pa.array(alone[own]),
            pa.array(place[at] <= sizes[own] - -(-2 * percent * sizes[own] // (100 + percent))),
            pa.array(sizes[own], pa.int32()), pa.array(place[at], pa.int32()),
            pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * RANGES, pa.int32()), pa.array(suffix.ravel())),
        ], ENTRY)

    messages = dealt.cogroup(picked.groupBy("block")).applyInArrow(send, "bucket int, block long, codes binary, counts binary")
    answers = staged(messages.groupBy("bucket").applyInArrow(_counted, "bucket int, block long, classes binary"), "frequencies")
    notes = answers.unionByName(picked, allowMissingColumns=True)
    return dealt.cogroup(notes.groupBy("block")).applyInArrow(
        select, "bucket long, id long, rank double, opens boolean, size int, place int, suffix array<int>")


def enough_in_common(percent: int):
    """Whether the sets of two entries of one n-gram, the first they share, can reach the similarity: length, positional and suffix filter."""

    def may_link(a: Column, b: Column) -> Column:
        x, y = a["size"], b["size"]
        needed = F.ceil(percent * (x + y) / (100 + percent))
        behind_x, behind_y = x - a["place"] - 1, y - b["place"] - 1
        apart = sum((F.abs(a["suffix"][r] - b["suffix"][r]) for r in range(RANGES)), F.lit(0))
        return (
            (100 * F.least(x, y) >= percent * F.greatest(x, y))
            & (1 + F.least(behind_x, behind_y) >= needed)
            & (apart <= behind_x + behind_y - 2 * (needed - 1))
        )

    return may_link


def similar_classes(
    docs: DataFrame, n: int = 5, percent: int = 80, block_bytes: int = 8 << 20, bucket_words: int = 1 << 20
) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored.  Two documents are linked if their sets of distinct n-grams
    of ``n`` words have at least ``percent`` per cent of their union in common; component_id is the
    smallest doc_id that links lead to.  Null texts and texts without words have no n-grams and are
    linked with nothing.  Equal sets are compared with others once.
    """
    sets = staged(set_sizes(docs, n), "sets")
    filled = sets.where("n_shingles > 0")
    distinct = staged(filled.groupBy("high", "low").agg(F.min("doc_id").alias("id")), "distinct-sets")
    texts = docs.select(F.col("doc_id").alias("id"), F.encode("text", "UTF-8").alias("text"))

    def ngrams(text: bytes):
        return ngram_sets([text], n)[1]

    def close(a, b) -> bool:
        common = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * common >= percent * (len(a) + len(b) - common)

    moves = linked_classes(
        prefix_entries(texts, distinct, n, percent, block_bytes, bucket_words), texts, ngrams, close, enough_in_common(percent))
    classes = distinct.join(moves, "id", "left").select(
        "high", "low", F.coalesce("class_id", "id").alias("component_id"))
    return filled.join(classes, ["high", "low"]).select("doc_id", "n_shingles", "component_id").union(
        sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
