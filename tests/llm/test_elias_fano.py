"""Packed sorted integers against plain ones."""

from __future__ import annotations

import numpy as np
import pytest

from crawlframe.llm.elias_fano import EliasFano


@pytest.mark.parametrize("most", [0, 1, 7, 1000, 10**6, 10**13])
@pytest.mark.parametrize("n", [1, 2, 63, 64, 65, 3000])
def test_values_come_back_and_are_found(n, most):
    rng = np.random.default_rng(n + most)
    values = np.sort(rng.integers(0, most + 1, n))
    packed = EliasFano(EliasFano.build(values, "x"), "x")
    everywhere = np.arange(n)
    assert (packed.get(everywhere) == values).all()
    sought = np.concatenate([values, rng.integers(0, 2 * most + 2, 500)])
    start = rng.integers(0, n + 1, len(sought))
    end = np.minimum(start + rng.integers(0, n + 1, len(sought)), n)
    for value, a, b, at in zip(sought, start, end, packed.find(sought, start, end)):
        here = np.flatnonzero(values[a:b] == value)
        assert at == (a + here[0] if len(here) else -1)
