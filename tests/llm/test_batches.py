"""Test that rebatching keeps groups intact across Arrow batch boundaries."""

from itertools import groupby, pairwise

import pyarrow as pa
import pytest

from cutbook.llm.batches import rebatch_by_group


@pytest.mark.parametrize("size", [1, 2, 3, 5, 100])
def test_rebatch_preserves_groups(size):
    keys = [-(2**63), 1, 1, 1, 1, 1, 1, 2, 3, 4, 4, 2**63 - 1]
    batches = pa.table({"key": keys}).to_batches(size)
    actual = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatch_by_group(iter([batches[0][:0], *batches]), "key")
        for start, end in pairwise(offsets)
    ]
    assert actual == [list(group) for _, group in groupby(keys)]
