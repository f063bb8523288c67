"""The fit of packing patterns against a plain solver, on made-up lengths."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from orderlake.llm import packing


def test_patterns_fill_sequences_with_known_lengths():
    histogram = np.zeros(101, np.int64)
    histogram[[7, 10, 25, 40, 100]] = 3, 50, 9, 4, 2
    shapes = packing.patterns(histogram, 100)
    assert (shapes.sum(1) == 100).all() and len(np.unique(shapes, axis=0)) == len(shapes)
    assert set(np.unique(shapes)) <= {0, 7, 10, 25, 40, 100}
    assert {(10,) * 10, (25, 25, 25, 25), (100,)} <= {tuple(r[r > 0].tolist()) for r in shapes}
    assert len(packing.patterns(np.zeros(101, np.int64), 100)) == 0


@pytest.mark.parametrize("seed", range(5))
def test_fit_is_as_near_as_a_plain_solver_comes(seed):
    draw = np.random.default_rng(seed)
    shapes = np.sort(draw.integers(0, 8, (7, 3)), 1)
    histogram = draw.integers(0, 50, 8).astype(float)
    uses = np.stack([np.bincount(r, minlength=8) for r in shapes], 1)[1:].astype(float)

    def miss(x):
        return float(((uses @ x - histogram[1:]) ** 2).sum())

    best = miss(np.zeros(7))
    for chosen in product([False, True], repeat=7):  # the best fit is the plain one of some patterns
        if any(chosen):
            x = np.zeros(7)
            x[list(chosen)] = np.linalg.lstsq(uses[:, chosen], histogram[1:], rcond=None)[0]
            if (x >= -1e-9).all():
                best = min(best, miss(x))
    found = packing.fit_repeats(shapes, histogram)
    assert (found >= 0).all() and miss(found) <= best * 1.01 + 0.5


@pytest.mark.parametrize("copies", [1, 500])
def test_plans_place_every_piece_and_waste_little(copies):
    draw = np.random.default_rng(1)
    histogram = np.bincount(np.minimum(draw.lognormal(4, 1, 3000).astype(int) + 1, 512), minlength=513) * copies
    plan = packing.plan_sequences(histogram, 512)
    filled = np.zeros(int(histogram.sum()) + 1, np.int64)
    for length in np.flatnonzero(histogram):
        rows = plan[plan[:, 0] == length]
        rows = rows[np.argsort(rows[:, 1])]
        ends = np.append(rows[1:, 1], histogram[length])
        for (_, start, each, first, _), end in zip(rows, ends):
            assert (end - start) % each == 0
            filled[first:first + (end - start) // each] += each * length
    used = filled[filled > 0]
    assert used.max() <= 512 and used.sum() == (histogram * np.arange(513)).sum()
    assert len(used) <= -(-used.sum() // 512) * 1.002 + 1
