"""Hashes of spans: equal for equal values anywhere, different for texts that are made to collide."""

import numpy as np
import pytest

from eventide.llm.arrays import prefix_hashes, span_hashes


@pytest.mark.parametrize("kind", [np.uint8, np.uint64])
def test_spans(kind):
    rng = np.random.default_rng(3)
    data = rng.integers(0, 3, size=400).astype(kind) * kind(85 if kind == np.uint8 else 6148914691236517205)
    starts = rng.integers(0, 380, size=3000)
    ends = np.minimum(starts + rng.integers(0, 9, size=3000), 400)
    hashes = span_hashes(prefix_hashes(data), starts, ends)
    spans = [data[a:b].tobytes() for a, b in zip(starts, ends)]
    assert len(set(hashes)) == len(set(spans)) == len(set(zip(hashes, spans)))


def test_values_that_collide_modulo_powers_of_two():
    parity = np.array([i.bit_count() % 2 for i in range(1024)], dtype=np.uint8)
    data = np.concatenate([97 + parity, 98 - parity])
    one, other = span_hashes(prefix_hashes(data), np.array([0, 1024]), np.array([1024, 2048]))
    assert one != other
