"""Packing tokenised documents into sequences of a fixed size.

Only the number of pieces of each length matters for a packing, and there are at
most as many lengths as a sequence has tokens, so the driver plans on that small
histogram whatever the number of documents:

1. Large pieces are sorted by length and cut into groups of equal cardinality;
   within a group every length counts as the group's largest (linear grouping).
2. Over those few sizes, the fullest combination that fits is chosen and
   repeated as often as the groups allow, until all large pieces are placed.
3. Actual lengths take the place of the rounded ones, which frees space.
4. Small pieces go, longest first, where they leave the least space.

What counts as small decides how well this goes: pieces of around a third and a half of a sequence
combine well, evenly spread lengths are better placed one by one.  So a plan is made for each of a few limits, and the one
with the fewest sequences is used.

The plan is a list of runs: "the pieces number a to b of length L go to sequences
s to s + b - a at offset o".  Documents then find their run by the number of
their piece within its length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstack.llm.numbering import numbered
from clickstack.llm.staging import staged

#: Most chunks whose ids a task remembers, and most that it leaves to the next one.
REMEMBERED, LEFT = 400_000, 50_000
#: Characters of text whose new chunks are learned at a time.
TOGETHER = 1 << 17
#: Words that are encoded as one text.
LINE = 500
PUNCTUATION = ".,;:!?%*#$&)(-"
#: Punctuation between a letter and a space.  In lower case, İ ends with a mark that counts as punctuation.
FINAL = re.compile(r"[.,;:!?](?<=[^\W\d_İ].)[.,;:!?]*(?= )")
#: Words that no step before the merging of letters changes or takes apart.
PLAIN = re.compile("[a-zß-öø-ÿ]+")


class ChunkIds:
    """Token ids by chunk of text, as bytes of little-endian 32-bit numbers.

    For tokenizers that split at white space and between letters and punctuation,
    and that ignore case.  Each chunk is then encoded once, and chunks that differ
    in the case of A-Z or in final punctuation share the work.  New words are encoded
    many at a time and told apart by the tokens that end a word.  Plain lower-case words
    go to the same tokenizer without its normalizer and its search for word limits.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # every core has a task of its own
        self.known: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.of_words = Tokenizer.from_str(json.dumps(json.loads(tokenizer_json) | {"normalizer": None}))
        by_bytes = [ByteLevel(add_prefix_space=False, use_regex=False)] * ('"ByteLevel"' in tokenizer_json)
        self.of_words.pre_tokenizer = Sequence([WhitespaceSplit(), *by_bytes])
        vocabulary = self.tokenizer.get_vocab()
        #: By token id, whether the token ends a word.
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def of_text(self, text: str) -> bytes:
        return next(self.of_texts([text]))

    def of_texts(self, texts: Iterable[str]) -> Iterator[bytes]:
        waiting, size = [], 0
        for text in texts:
            waiting.append(chunks_of(text))
            size += len(text)
            if size > TOGETHER:
                yield from self.of_chunks(waiting)
                waiting, size = [], 0
        yield from self.of_chunks(waiting)

    def of_chunks(self, texts: list[list[str]]) -> list[bytes]:
        distinct = set().union(*texts)
        new = distinct.difference(self.known)
        if new:
            if len(self.known) > REMEMBERED:
                self.known.clear()
                new = distinct
            self.learn(new)
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in texts]

    def rest(self) -> None:
        """Frees the memory of many chunks, as the process may go on with other work."""
        if len(self.known) > LEFT:
            self.known.clear()

    def learn(self, chunks: set[str]) -> None:
        plain = list(filter(PLAIN.fullmatch, chunks))
        self.encode_words(self.of_words, plain)
        parts = {}
        for chunk in chunks.difference(plain):
            stem = chunk.rstrip(PUNCTUATION)
            if not stem[-1:].isalpha() or stem[-1] == "İ":
                stem = chunk
            parts[chunk] = (stem.lower() if stem.isascii() and "<" not in stem else stem, chunk[len(stem) :])
        known = self.known
        new = {part for pair in parts.values() for part in pair if part not in known}
        words = [c for c in new if c.isalpha()]
        self.encode_words(self.tokenizer, words)
        self.encode(list(new.difference(words)))
        for chunk, (stem, end) in parts.items():
            known[chunk] = known[stem] + known[end]

    def encode_words(self, tokenizer, words: list[str]) -> None:
        lines = [words[i : i + LINE] for i in range(0, len(words), LINE)]
        for line, encoded in zip(lines, tokenizer.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(line):  # a word of letters that the tokenizer takes apart
                self.encode(line)
                continue
            packed, at = ids.tobytes(), 0
            for word, end in zip(line, (4 * ends).tolist()):
                self.known[word] = packed[at:end]
                at = end

    def encode(self, chunks: list[str]) -> None:
        for chunk, encoded in zip(chunks, self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)):
            self.known[chunk] = np.array(encoded.ids, "<u4").tobytes()


def chunks_of(text: str) -> list[str]:
    """Parts of a text that can be encoded one by one."""
    text = text.replace("\n", " ")
    if "<" not in text and is_latin(text):
        text = text.lower()
    return FINAL.sub(r" \g<0>", text).split(" ")


def is_latin(text: str) -> bool:
    """Whether all characters are below U+0100, where lower case does not depend on what stands nearby."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=1)
def chunk_ids(tokenizer_json: str) -> ChunkIds:
    """The chunks known so far, shared by the tasks that one Python worker runs."""
    return ChunkIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` token ids: each document's ids and then ``end_id``, cut only if longer.

    Takes ``doc_id`` and ``text`` (null: empty).  Returns doc_id, piece, start,
    length, ids_crc32 and, if asked for, ids.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = chunk_ids(tokenizer_json)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            texts = (text.as_py() or "" for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), known.of_texts(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    more = (np.frombuffer(part, "<u4").astype("i4"),) if with_ids else ()
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), *more))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            columns = zip(*rows) if rows else [[]] * (5 + with_ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names[: 5 + with_ids])
        known.rest()

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


@dataclass
class Bins:
    """Sequences under construction, as runs of consecutive sequences with equal free space."""

    capacity: int
    opened: int = 0
    by_space: list[list[tuple[int, int]]] = field(default_factory=list)
    #: (length, number of the first piece, first sequence, offset, how many)
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    placed: dict[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.by_space = [[] for _ in range(self.capacity + 1)]

    def open(self, count: int) -> tuple[int, int]:
        self.opened += count
        return self.opened - count, count

    def put(self, length: int, first: int, count: int, space: int) -> int:
        """Places the next ``count`` pieces of a length, one in each sequence from ``first``; returns the space left."""
        number = self.placed.get(length, 0)
        self.runs.append((length, number, first, self.capacity - space, count))
        self.placed[length] = number + count
        return space - length

    def best_fit(self, length: int, count: int) -> None:
        """Places pieces of one length where they leave the least space; opens sequences when nothing fits."""
        space = length
        while count:
            while space <= self.capacity and not self.by_space[space]:
                space += 1
            if space > self.capacity:
                self.by_space[self.capacity].append(self.open(-(-count // (self.capacity // length))))
                space = self.capacity
            first, free = self.by_space[space].pop()
            taken = min(free, count)
            if free > taken:
                self.by_space[space].append((first + taken, free - taken))
            left = self.put(length, first, taken, space)
            self.by_space[left].append((first, taken))
            count -= taken
            if left >= length:
                space = left


def fullest(sizes: list[int], available: list[int], capacity: int) -> list[int]:
    """How many of each size make the largest sum within the capacity; each size at most as often as available."""
    sums, steps = 1, []
    mask = (1 << (capacity + 1)) - 1
    for i, size in enumerate(sizes):
        for _ in range(min(available[i], capacity // size)):
            steps.append((i, sums))
            sums |= sums << size & mask
    rest, chosen = sums.bit_length() - 1, [0] * len(sizes)
    for i, before in reversed(steps):
        if not before >> rest & 1:
            chosen[i] += 1
            rest -= sizes[i]
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = 48, small: float = 1 / 2) -> Bins:
    """Packs ``counts`` pieces by length; see the module's description. ``small`` is the share of a sequence below which a piece is small."""
    bins = Bins(capacity)
    if counts.get(capacity):
        bins.put(capacity, *bins.open(counts[capacity]), capacity)
    large = sorted((n for n in counts if small * capacity < n < capacity), reverse=True)
    per_group = max(1, -(-sum(counts[n] for n in large) // groups))
    members: list[list[list[int]]] = []
    room = 0
    for length in large:
        left = counts[length]
        while left:
            if not room:
                members.append([])
                room = per_group
            taken = min(left, room)
            members[-1].append([length, taken])
            left, room = left - taken, room - taken
    sizes, available = [m[0][0] for m in members], [sum(c for _, c in m) for m in members]
    while any(available):
        chosen = fullest(sizes, available, capacity)
        times = min(a // c for a, c in zip(available, chosen) if c)
        first, _ = bins.open(times)
        stretches = [(first, times, capacity)]
        for i, copies in enumerate(chosen):
            available[i] -= copies * times
            for _ in range(copies):
                stretches = substitute(bins, stretches, members[i])
        for first, count, space in stretches:
            bins.by_space[space].append((first, count))
    for length in sorted((n for n in counts if n <= small * capacity), reverse=True):
        bins.best_fit(length, counts[length])
    return bins


def fewest_sequences(counts: dict[int, int], capacity: int, limits: tuple[float, ...] = (1 / 2, 1 / 4)) -> Bins:
    """The plan with the fewest sequences among those for several limits of small pieces; the first of equal ones."""
    return min((plan_sequences(counts, capacity, small=small) for small in limits), key=lambda bins: bins.opened)


def substitute(bins: Bins, stretches: list[tuple[int, int, int]], members: list[list[int]]) -> list[tuple[int, int, int]]:
    """Gives every sequence of the stretches one actual piece of a group; stretches split where the length changes."""
    out = []
    for first, count, space in stretches:
        while count:
            length, left = members[0]
            taken = min(left, count)
            out.append((first, taken, bins.put(length, first, taken, space)))
            first, count = first + taken, count - taken
            members[0][1] -= taken
            if not members[0][1]:
                members.pop(0)
    return out


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a staged table of pieces with doc_id, piece and length (1 to ``capacity``)."""
    counts = {int(r.length): int(r.n) for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    by_length: dict[int, tuple[list[int], list[int], list[int]]] = {}
    for length, number, first, offset, _ in fewest_sequences(counts, capacity).runs:
        for into, value in zip(by_length.setdefault(length, ([], [], [])), (number, first, offset)):
            into.append(value)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = [], []
            for length, n in zip(batch["length"].tolist(), batch["n"].tolist()):
                numbers, firsts, offsets = by_length[length]
                run = bisect_left(numbers, n + 1) - 1
                sequence.append(firsts[run] + n - numbers[run])
                offset.append(offsets[run])
            yield batch.drop(columns="n").assign(sequence_id=sequence, offset=offset)

    rows = numbered(pieces, "length", ["doc_id", "piece"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return rows.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def packed(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Packs whole documents into sequences of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text``; null and empty texts are one end token.  Returns
    one row per piece: doc_id, piece, start, length, ids_crc32, optionally ids,
    sequence_id and offset; a sequence's pieces follow each other without gaps.
    The driver reads ``tokenizer_file`` and sends its content to the tasks.  An
    empty table gives no rows; repeated rows are packed as often as they occur.
    """
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    return assign_sequences(staged(token_pieces(docs, content, capacity, with_ids=with_ids), "pieces"), capacity)
