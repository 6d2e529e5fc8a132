"""Plans of sequences: every piece has its place, and the limit of small pieces that suits the lengths is used."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from clickstack.llm.packing import fewest_sequences, plan_sequences

CAPACITY = 2048


def lengths(kind: str) -> Counter:
    """Made-up piece lengths: around a third and a half of a sequence, or evenly spread."""
    pick = random.Random(3)
    if kind == "fractions":
        return Counter(pick.choice((CAPACITY // 3, CAPACITY // 2)) + pick.randint(-60, 60) for _ in range(20_000))
    return Counter(pick.randint(1, CAPACITY) for _ in range(20_000))


@pytest.mark.parametrize("kind, better, worse", [("fractions", 1 / 4, 1 / 2), ("even", 1 / 2, 1 / 4)])
def test_the_better_limit_is_used(kind, better, worse):
    counts = lengths(kind)
    opened = {small: plan_sequences(counts, CAPACITY, small=small).opened for small in (better, worse)}
    assert opened[better] < opened[worse]
    assert fewest_sequences(counts, CAPACITY).opened == opened[better]


@pytest.mark.parametrize("kind", ["fractions", "even"])
def test_every_piece_has_one_place_without_gaps(kind):
    counts = lengths(kind)
    plan = fewest_sequences(counts, CAPACITY)
    places, numbers = {}, {length: set() for length in counts}
    for length, number, first, offset, count in plan.runs:
        for i in range(count):
            places.setdefault(first + i, []).append((offset, length))
            numbers[length].add(number + i)
    assert {length: len(n) for length, n in numbers.items()} == counts
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= CAPACITY
    assert fewest_sequences({}, CAPACITY).opened == 0
