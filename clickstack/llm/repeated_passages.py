"""Passages that stand earlier in the corpus, found by doubling the length of repeated windows.

Documents are dealt into blocks.  On each level every block sends the codes of its
candidate windows to the tasks that own those codes, and gets back one bit for each:
whether the window is repeated elsewhere.  Only where two adjoining windows are both
repeated can the window of twice the length be repeated, so only those go to the
next level.  On the last level the answer is whether an earlier document holds the
same window.

Codes travel as packed arrays, one row for each block and task, so the shuffle
carries few bytes a window and frequent windows cost no more than rare ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstack.llm.staging import staged
from clickstack.llm.word_codes import as_bytes, coded_words, mix, window_codes

MESSAGE = "level int, bucket int, block long, codes binary, owners binary"
ANSWER = "level int, bucket int, block long, bits binary"
MESSAGE_TYPES = [
    ("level", pa.int32()), ("bucket", pa.int32()), ("block", pa.int64()), ("codes", pa.binary()), ("owners", pa.binary())
]
#: Bytes of a code sent before the last level, where a chance match costs only work, and on it.
SHORT, FULL = 5, 12


class Block:
    """Words of the documents of one block, in order of doc_id, and their candidate windows."""

    def __init__(self, doc_ids, texts, first: int, window: int):
        order = np.argsort(np.array(doc_ids, "i8"), kind="stable")
        self.doc_ids = np.array(doc_ids, "i8")[order]
        self.texts = [(texts[i].as_py() or "").encode() for i in order]
        starts, self.words_codes = coded_words(b"\n".join(self.texts))
        text_ends = np.cumsum([len(t) + 1 for t in self.texts], dtype="i8")
        self.ends = np.searchsorted(starts, text_ends)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype("i8")
        counts = self.ends - self.starts
        self.length, self.window = first, window
        self.codes = window_codes(self.words_codes, first)
        #: Number of words from each word to its document's end.
        self.left = np.repeat(self.ends, counts) - np.arange(len(self.words_codes))
        self.at = np.flatnonzero((np.repeat(counts, counts) >= window) & (self.left >= first))

    def distinct(self):
        """The distinct candidate codes in rising order, the first candidate that has each, and which of them each candidate has."""
        codes = self.codes[self.at]
        order = np.argsort(codes)
        ranked = codes[order]
        new = np.ones(len(codes), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        starts = np.flatnonzero(new)
        which = np.empty(len(codes), "i8")
        which[order] = np.cumsum(new) - 1
        first = np.minimum.reduceat(order, starts) if len(starts) else starts
        return ranked[starts], first, which

    def messages(self, buckets: int) -> Iterator[tuple]:
        """(bucket, codes, owners): distinct codes by the task that owns their range."""
        codes, first, _ = self.distinct()
        packed, owners = as_bytes(codes)[:, :SHORT], None
        if self.length == self.window:
            other = window_codes(self.words_codes, self.window, seed=1)[self.at[first]]
            packed = np.hstack([as_bytes(codes), as_bytes(other)])[:, :FULL]
            owners = np.repeat(self.doc_ids, self.ends - self.starts)[self.at[first]].astype("<i8")
        for bucket, start, end in ranges(codes, buckets):
            yield bucket, packed[start:end].tobytes(), b"" if owners is None else owners[start:end].tobytes()

    def answered(self, answers: dict[int, bytes], buckets: int):
        """For each candidate whether its bit is set, and the first candidate of this block with the same code."""
        codes, first, which = self.distinct()
        bits = np.zeros(len(codes), bool)
        for bucket, start, end in ranges(codes, buckets):
            bits[start:end] = np.unpackbits(np.frombuffer(answers[bucket], "u1"), count=end - start)
        return bits[which], first[which]

    def double(self, answers: dict[int, bytes], buckets: int) -> None:
        """Keeps the candidates of twice the length whose two halves are both repeated."""
        elsewhere, first = self.answered(answers, buckets)
        again = first < np.arange(len(first))
        repeated = np.zeros(len(self.codes) + self.length, bool)
        repeated[self.at[elsewhere | again]] = True
        repeated[self.at[first[again]]] = True
        count = max(0, len(self.codes) - self.length)
        both = repeated[:count] & repeated[self.length : self.length + count]
        self.codes = mix(self.codes[:count], self.codes[self.length : self.length + count])
        self.length *= 2
        self.at = np.flatnonzero(both & (self.left[:count] >= self.length))

    def removed(self, answers: dict[int, bytes], buckets: int):
        """Which words lie in a window that stands earlier."""
        earlier, first = self.answered(answers, buckets)
        covered = np.zeros(len(self.words_codes) + 1, "i8")
        found = self.at[earlier | (first < np.arange(len(first)))]
        np.add.at(covered, found, 1)
        np.add.at(covered, found + self.window, -1)
        return np.cumsum(covered[:-1]) > 0


def ranges(codes, buckets: int) -> Iterator[tuple[int, int, int]]:
    """(bucket, start, end) of the sorted codes: buckets own equal ranges of the highest 24 bits."""
    owner = ((codes >> np.uint64(40)) * np.uint64(buckets)) >> np.uint64(24)
    starts = np.flatnonzero(np.diff(owner, prepend=np.uint64(2**63)))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(codes)]):
        yield int(owner[start]), start, end


def answer(messages):
    """For every code of a bucket's messages: whether another block has it, or on the last level an earlier document."""
    rows = messages.to_pylist()
    last = bool(rows[0]["owners"])
    width = FULL if last else SHORT
    sizes = [len(r["codes"]) // width for r in rows]
    packed = np.frombuffer(b"".join(r["codes"] for r in rows), "u1").reshape(-1, width)
    wide = np.zeros((len(packed), 16 if last else 8), "u1")
    wide[:, :width] = packed
    codes = wide.view("<u8")
    if last:
        owners = np.frombuffer(b"".join(r["owners"] for r in rows), "<i8")
        order = np.lexsort((owners, codes[:, 1], codes[:, 0]))
        ranked = codes[order]
        bits = np.zeros(len(codes), bool)
        bits[order[1:]] = (ranked[1:] == ranked[:-1]).all(axis=1)
    else:
        order = np.argsort(codes[:, 0])
        ranked = codes[order, 0]
        same = ranked[1:] == ranked[:-1]
        bits = np.zeros(len(codes), bool)
        bits[order[1:]] = same
        bits[order[:-1]] |= same
    parts = np.split(bits, np.cumsum(sizes)[:-1])
    return pa.table({
        "level": pa.array([r["level"] for r in rows], pa.int32()),
        "bucket": pa.array([r["bucket"] for r in rows], pa.int32()),
        "block": pa.array([r["block"] for r in rows], pa.int64()),
        "bits": pa.array([np.packbits(p).tobytes() for p in parts], pa.binary()),
    })


def without_repeats(
    docs: DataFrame, window: int = 20, first: int = 10, block_bytes: int = 4 << 20, bucket_words: int = 1 << 20
) -> DataFrame:
    """Every document without the words of passages that stand earlier.

    Takes ``doc_id`` (unique) and ``text``.  A word goes if a window of ``window``
    consecutive words that covers it also starts in a document of smaller doc_id, or
    earlier in the same one.  ``window`` is ``first`` times a power of two.  Returns doc_id,
    n_words, n_removed and text, the kept words joined by one space; null texts have no
    words.  A block holds whole documents of about ``block_bytes`` together, so memory
    grows with the longest document only.
    """
    levels = int(math.log2(window // first))
    if first << levels != window:
        raise ValueError("window must be first times a power of two")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = max(16, size // block_bytes), max(16, size // 6 // bucket_words)
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))

    def rebuilt(table, answers: list[dict], upto: int) -> tuple[Block, dict[int, dict[int, bytes]]]:
        given: dict[int, dict[int, bytes]] = {}
        for row in answers:
            given.setdefault(row["level"], {})[row["bucket"]] = row["bits"]
        block = Block(table["doc_id"].to_pylist(), table["text"], first, window)
        for level in range(upto):
            block.double(given.get(level, {}), buckets)
        return block, given

    def sending(level: int):
        """The function that sends a level's candidates of one block, given the answers to earlier levels."""

        def sent(table: pa.Table, answers: pa.Table) -> pa.Table:
            if not table.num_rows:
                return pa.table({name: pa.array([], kind) for name, kind in MESSAGE_TYPES})
            number = table["block"][0].as_py()
            block, _ = rebuilt(table, answers.to_pylist(), level)
            rows = [(level, b, number, codes, owners) for b, codes, owners in block.messages(buckets)]
            columns = zip(*rows) if rows else [[]] * len(MESSAGE_TYPES)
            return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(MESSAGE_TYPES, columns)})

        return sent

    def finished(table, answers):
        if not table.num_rows:
            return pa.table({k: pa.array([], t) for k, t in result})
        block, given = rebuilt(table, answers.to_pylist(), levels)
        gone = block.removed(given.get(levels, {}), buckets)
        texts = []
        for text, start, end in zip(block.texts, block.starts, block.ends):
            words, here = text.split(), gone[start:end]
            texts.append(b" ".join([w for w, g in zip(words, here) if not g] if here.any() else words))
        totals = [int(gone[s:e].sum()) for s, e in zip(block.starts, block.ends)]
        return pa.table({
            "doc_id": pa.array(block.doc_ids, pa.int64()),
            "n_words": pa.array(block.ends - block.starts, pa.int64()),
            "n_removed": pa.array(totals, pa.int64()),
            "text": pa.array([t.decode() for t in texts], pa.string()),
        })

    result = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]
    answers = docs.sparkSession.createDataFrame([], ANSWER)
    for level in range(levels + 1):
        messages = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(sending(level), MESSAGE)
        new = staged(messages.groupBy("bucket").applyInArrow(answer, ANSWER), "repeated-windows")
        answers = new if not level else answers.unionByName(new)
    schema = "doc_id long, n_words long, n_removed long, text string"
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finished, schema)
