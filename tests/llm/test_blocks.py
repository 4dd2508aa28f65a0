"""Keys dealt to parts of the key space."""

import numpy as np
import pytest

from forumlens.llm.blocks import by_part


@pytest.mark.parametrize("parts", [1, 2, 7, 10_000_000])
def test_parts_cover_all_keys_in_order(parts):
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 64, 1_000, dtype=np.uint64, endpoint=False))
    keys[-1] = (1 << 64) - 1
    cuts = list(by_part(keys, parts))
    assert np.array_equal(np.concatenate([keys[cut] for _, cut in cuts]), keys)
    width = (1 << 64) // parts + 1
    assert all(0 <= k < parts and int(key) // width == k for k, cut in cuts for key in keys[cut])
    assert list(by_part(keys[:0], parts)) == []
