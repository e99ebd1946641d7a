"""Test the size of the Arrow batches that pass workbooks to Python. File contents are synthetic."""

import pytest
from pyspark.accumulators import AddingAccumulatorParam

from medtally.sources.workbooks import decode_workbooks

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
FILES, FILE_BYTES = 300, 100_000


@pytest.fixture
def batch_sizes(spark, monkeypatch):
    """Return an accumulator that records the size in bytes of each mapInArrow input batch."""
    sizes = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_batch_size(batch):
        sizes.add((batch.nbytes,))
        return batch

    def patched_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
    return sizes


def create_single_partition_files_df(session):
    return session.range(0, FILES, 1, 1).selectExpr(
        "format_string('s%03d-Jan_2017.xlsx', id) AS file_name",
        "TIMESTAMP_NTZ '2017-02-01' AS modified_at",
        f"binary(rpad(string(id), {FILE_BYTES}, 'x')) AS file_bytes",
    )


def test_decode_workbooks_splits_large_partition_into_small_batches(spark, batch_sizes):
    assert (
        decode_workbooks(
            create_single_partition_files_df(spark.newSession()), ["S"]
        ).count()
        == FILES
    )
    assert (
        sum(batch_sizes.value) >= FILES * FILE_BYTES
        and max(batch_sizes.value) < 4 << 20
    )


def test_decode_workbooks_preserves_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "1000000")
    decode_workbooks(create_single_partition_files_df(session), ["S"])
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "1000000"
