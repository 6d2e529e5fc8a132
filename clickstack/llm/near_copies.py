"""Near copies of texts by order-preserving min-hashing and banded alignment.

A text's k-mers are its runs of ``k`` words, labelled with how often they occurred
before.  Each of several hash functions picks the few smallest labelled k-mers,
and a sketch is their sequence in text order.  Texts with few edits between them
share sketches; texts that share only a long passage, or scattered or reordered ones, rarely do.
Texts with a common sketch are candidates, and an alignment of their words that
stays near the diagonal decides.  ``linking`` compares them without meeting all pairs of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstack.llm.linking import linked_classes
from clickstack.llm.staging import keyed, staged
from clickstack.llm.word_codes import coded_words, mix, window_codes

#: Places over which the words of a text are spread to bound how many words two texts do not share.
PLACES = 1024
#: Texts that are signed at a time.
TOGETHER = 512


def smallest(numbers, few: int):
    """The columns of the ``few`` smallest numbers in each of at most 64 rows of evenly spread 64-bit numbers."""
    rows, count = numbers.shape
    if count > 8 * few:
        below = np.flatnonzero((numbers < np.uint64((3 * few << 64) // count)).ravel())
        row = below // count
        found = np.bincount(row, minlength=rows)
        if found.min() >= few:
            order = np.argsort((row.astype("u8") << np.uint64(58)) | (numbers.ravel()[below] >> np.uint64(6)))
            return (below - row * count)[order[(np.cumsum(found) - found)[:, None] + np.arange(few)]]
    return np.argpartition(numbers, few - 1, axis=1)[:, :few]


#: A hash function is the product with an odd number; k-mers are spread evenly before.
FACTORS = mix(np.arange(1, 1025, dtype="u8"), np.arange(1, 1025, dtype="u8"), seed=3) | np.uint64(1)


def labelled(codes):
    """The codes, repeats labelled with the number of earlier ones."""
    order = np.argsort(codes, kind="stable")
    ranked = codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if new.all():
        return codes
    place = np.arange(len(codes))
    times = np.empty(len(codes), "u8")
    times[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return np.where(times > 0, mix(codes, times), codes)


def sketches(codes, k: int, count: int, picked: int):
    """``count`` order-preserving sketches of a text given as word codes, as signed 64-bit numbers."""
    kmers = labelled(window_codes(codes, min(k, len(codes))))
    few, rows = min(picked, len(kmers)), min(64, max(1, (1 << 20) // len(kmers)))
    sketch = FACTORS[:count].copy()
    for start in range(0, count, rows):
        hashed = kmers * FACTORS[start : min(count, start + rows), None]
        chosen = kmers[np.sort(smallest(hashed, few), axis=1)]
        for i in range(few):
            sketch[start : start + rows] = mix(sketch[start : start + rows], chosen[:, i])
    return sketch.view("i8")


def similarity(a: list, b: list, least: float) -> float:
    """Common words in order over all words of both texts, or 0 if that is below ``least``.

    Two texts this similar differ by few enough insertions that matching words stand within a
    band around the diagonal; others are ignored.
    """
    if len(a) > len(b):
        a, b = b, a
    total = len(a) + len(b)
    if not a or len(a) < least * len(b):
        return 0.0
    start, end = 0, 0
    while start < len(a) and a[start] == b[start]:
        start += 1
    while end < len(a) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    band = int((1 - least) / (1 + least) * total) + 1
    common = start + end + common_in_band(a[start : len(a) - end], b[start : len(b) - end], band)
    ratio = common / (total - common)
    return ratio if ratio >= least else 0.0


def common_in_band(a: list, b: list, band: int) -> int:
    """Length of the longest common subsequence whose words stand at most ``band`` places apart.

    The places of ``a`` near the current word of ``b`` are bits of one number, so each
    word of ``b`` takes a few operations on as many bits as the band is wide.
    """
    places: dict = {}
    for i, word in enumerate(a):
        places.setdefault(word, []).append(i)
    near = {word: [0, 0, 0] for word in places}
    width = 2 * band + 1
    top, full = 1 << width - 1, (1 << width) - 1
    open_, common = full, 0
    for j, word in enumerate(b):
        if j:
            common += not open_ & 1
            open_ = open_ >> 1 | top
        if word in near:
            bits, moved_at, following = near[word]
            bits >>= j - moved_at
            at = places[word]
            while following < len(at) and at[following] <= j + band:
                if at[following] >= j - band:
                    bits |= 1 << at[following] - j + band
                following += 1
            near[word] = [bits, j, following]
            step = open_ & bits
            open_ = (open_ + step | open_ - step) & full
    return common + width - open_.bit_count()


def parities(codes):
    """For each of PLACES places that words are spread over, whether an odd number of the text's words falls there.

    A word that only one of two texts has changes one bit, so texts with few such words differ in few bits.
    Each repeat of a word has a place of its own; otherwise two more repeats would leave no trace.
    """
    odd = np.bincount((labelled(codes) % np.uint64(PLACES)).astype("i8"), minlength=PLACES) & 1
    return np.packbits(odd.astype(bool)).view("i8")


def signed(docs: DataFrame, k: int, count: int, picked: int) -> DataFrame:
    """id, number of words, a digest of the words, parities and sketches; texts without words have only id and size."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, TOGETHER) for b in batches for at in range(0, b.num_rows, TOGETHER)):
            rows = []
            for id_, text in zip(batch["id"].to_pylist(), batch["text"]):
                data = (text.as_py() or "").encode()
                words = data.split()
                if words:
                    codes = coded_words(data)[1]
                    rows.append((id_, len(words), *word_digest(words), parities(codes), sketches(codes, k, count, picked)))
                else:
                    rows.append((id_, 0, None, None, None, None))
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "size", "high", "low", "odd", "sketches"])

    schema = "id long, size long, high long, low long, odd array<long>, sketches array<long>"
    return docs.select("id", "text").mapInArrow(sign, schema)


def word_digest(words: list[bytes]) -> tuple[int, int]:
    """A 128-bit digest of the words as two signed numbers."""
    digest = hashlib.blake2b(b" ".join(words), digest_size=16).digest()
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def near_copy_classes(docs: DataFrame, least: float = 0.8, k: int = 2, count: int = 64, picked: int = 8) -> DataFrame:
    """doc_id and class_id of every document; class_id is the smallest doc_id of its near copies.

    Takes ``doc_id`` (unique) and ``text``.  Two texts are linked if the words they
    have in common, in order, make up ``least`` or more of the words of both; a class is all that
    links connect.  Texts with the same words are always linked.  Null texts and texts without
    words are each a class of their own.  Of texts edited in scattered places to just above
    0.8, about 9 in 10 pairs share one of the sketches; at 0.87 and above practically all do.
    All pairs that share one are compared, unless links already connect them.
    """
    return _classes(docs.select(F.col("doc_id").alias("id"), "text"), least, k, count, picked).toDF("doc_id", "class_id")


def _classes(docs: DataFrame, least: float, k: int, count: int, picked: int) -> DataFrame:
    """(id, class_id) for documents with a unique ``id``."""
    rows = staged(signed(docs, k, count, picked), "sketches")
    worded = rows.where("size > 0")
    owners = staged(worded.groupBy("high", "low", "size").agg(
        F.min("id").alias("id"), F.min_by(F.struct("odd", "sketches"), "id").alias("s")).select(
        "high", "low", "size", "id", "s.*"), "distinct-texts")
    entries = staged(_entries(owners), "shared-sketches")
    texts = docs.select("id", F.encode("text", "UTF-8").alias("text"))

    def may_link(a: Column, b: Column) -> Column:
        most = (1 - least) / (1 + least) * (a["size"] + b["size"]) + 1e-6  # words that only one of the texts may have
        apart = sum((F.bit_count(a["odd"][i].bitwiseXOR(b["odd"][i])) for i in range(PLACES // 64)), F.lit(0))
        return (F.abs(a["size"] - b["size"]) <= most) & (apart <= most)

    moves = linked_classes(entries, texts, bytes.split, lambda a, b: similarity(a, b, least) > 0, may_link, shared=True)
    classes = owners.join(moves, "id", "left").select("high", "low", F.coalesce("class_id", "id").alias("class_id"))
    return worded.join(classes, ["high", "low"]).select("id", "class_id").union(
        rows.where("size = 0").select("id", F.col("id").alias("class_id")))


def _entries(owners: DataFrame) -> DataFrame:
    """The texts that share sketches, each with the list of those; of sketches with the same texts only one is kept.

    A text in many large buckets has a small rank.
    """
    every = owners.select("id", F.explode(F.array_distinct("sketches")).alias("bucket")).where("bucket is not null")
    all_ = every.repartition("bucket")  # dealt out once, both for counting and for the join
    buckets = all_.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("id").alias("first"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("sum"))
    kept = buckets.where("n > 1").groupBy("n", "first", "sum").agg(F.min("bucket").alias("bucket"), F.count("*").alias("times"))
    shared = staged(all_.join(kept.select("bucket", (F.col("n") * F.col("times")).alias("met")), "bucket"), "shared")
    listed = shared.groupBy("id").agg(F.collect_list("bucket").alias("bucket"), (-F.sum("met")).cast("double").alias("rank"))
    return listed.join(owners.select("id", "size", "odd"), "id").select(
        "bucket", "id", "rank", F.lit(True).alias("opens"), "size", "odd")


def without_near_copies(
    docs: DataFrame, least: float = 0.8, k: int = 2, count: int = 64, picked: int = 8
) -> DataFrame:
    """One document of each class, the one with the smallest doc_id (null last), with all its columns."""
    rows = keyed(docs)
    classes = _classes(rows.select(F.col("key").alias("id"), "row.text"), least, k, count, picked)
    members = classes.withColumnRenamed("id", "key").join(rows.select("key", "row.doc_id"), "key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    kept = members.groupBy("class_id").agg(first.alias("first")).select("first.key")
    return rows.join(kept, "key", "left_semi").select("row.*")
