"""The search for fewer bins ends on every input and comes close to the least number."""

from __future__ import annotations

import time

import numpy as np

from logsignal.llm.packing import best_fit, empty_bins, pack


def least_bins(lengths: list[int], size: int) -> int:
    """The true minimum, by trying every placement."""
    best = len(lengths)

    def place(i: int, fills: list[int]) -> None:
        nonlocal best
        if len(fills) >= best:
            return
        if i == len(lengths):
            best = len(fills)
            return
        for k in range(len(fills)):
            if fills[k] + lengths[i] <= size and fills[k] not in fills[:k]:
                place(i + 1, fills[:k] + [fills[k] + lengths[i]] + fills[k + 1:])
        place(i + 1, fills + [lengths[i]])

    place(0, [])
    return best


def test_search_ends_when_nothing_can_be_gained():
    bins = empty_bins(np.array([6, 6, 6, 1]), np.array([0, 1, 2, 3]), 10)
    assert len(set(bins.tolist())) == 3


def test_small_sets_against_the_true_minimum():
    rng = np.random.default_rng(4)
    above = 0
    for _ in range(1500):
        lengths = rng.integers(1, 11, rng.integers(1, 11))
        bins = pack(lengths, 10)
        assert np.bincount(bins, lengths).max() <= 10
        used, least = len(set(bins.tolist())), least_bins(sorted(lengths.tolist(), reverse=True), 10)
        assert used <= least + 1
        above += used > least
    assert above <= 15


def test_search_empties_bins_that_best_fit_leaves():
    lengths = np.random.default_rng(5).integers(500, 1500, 5000)
    first = best_fit(lengths, 2048)
    assert len(set(empty_bins(lengths, first, 2048).tolist())) < len(set(first.tolist()))


def test_many_short_and_equal_pieces_pack_in_seconds():
    lengths = np.random.default_rng(6).integers(20, 200, 20_000)
    lengths[:6000] = 100
    started = time.time()
    bins = pack(lengths, 2048)
    assert time.time() - started < 20
    assert len(set(bins.tolist())) <= -(-int(lengths.sum()) // 2048) + 2
