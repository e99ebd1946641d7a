"""Tests that the decoder buffers a bounded number of cells in Python."""

import datetime

import pyarrow as pa

from medtally.sources.workbooks import decode_workbooks
from medtally.tables import INBOX_FILES
from tests.support.building import build_workbook


def test_decoder_limits_cells_per_batch(spark, monkeypatch):
    files = INBOX_FILES.empty(spark)
    monkeypatch.setattr(type(files), "mapInArrow", lambda _, function, schema: function)
    decode = decode_workbooks(files, ["S"])
    content = build_workbook(
        {"S": {row_no: list(range(20)) for row_no in range(1, 101)}}
    )
    file = {
        "arrived": datetime.datetime(2023, 6, 1),
        "sha256": "",
        "delivery": "",
        "content": content,
    }
    input_batch = pa.RecordBatch.from_pylist(
        [{"name": str(number), **file} for number in range(50)]
    )

    cell_counts = [
        len(batch["cells"].flatten()) for batch in decode(iter([input_batch]))
    ]

    assert sum(cell_counts) == 100_000 and max(cell_counts) <= 20_000
