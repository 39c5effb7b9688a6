"""The image decoder's memory, on image files made up for the test."""

import io
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from fieldcredit.sources import arrays


@pytest.fixture(scope="module")
def landed():
    """300 images of 50,000 values, 120 MB once decoded, beside a note and a damaged file."""
    out = io.BytesIO()
    np.save(out, np.arange(50_000, dtype=np.uint8))
    content = [out.getvalue()] * 300 + [b"a note", b"damaged"]
    paths = [f"F{i}.npy" for i in range(300)] + ["readme.txt", "bad.npy"]
    return pa.RecordBatch.from_pydict({"path": paths, "length": [len(c) for c in content], "content": content})


@pytest.mark.parametrize("decode", [arrays._decode_batches, arrays._describe_batches])
def test_decoder_holds_few_images_at_a_time(landed, decode):
    tracemalloc.start()
    statuses = []
    for batch in decode(iter([landed])):
        statuses += batch.column(1).to_pylist()
        assert "data" not in batch.schema.names or len(batch.column(4).flatten()) <= arrays.BATCH_VALUES + 50_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert statuses == ["ok"] * 300 + ["skipped", "corrupt"]
    assert peak < 40_000_000
