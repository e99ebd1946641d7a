"""Tests for how much data each incremental run sends to Python workers. The corrupt files are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from medtally.layouts import CONSUMPTION
from medtally.plans import ingest
from medtally.plans.checks import LoadOptions
from medtally.sources.inbox import parquet_inbox
from medtally.sources.workbooks import decode_workbooks
from tests.support.small_store import create_small_store

FILE_BYTES = 50_000


def test_each_run_decodes_only_pending_files_in_small_partitions(
    spark, tmp_path, monkeypatch
):
    store = create_small_store(spark, tmp_path)
    sizes_by_run = []

    def record_sizes_and_decode(files, *args, **kwargs):
        partition_sizes = files.groupBy(spark_partition_id()).agg(
            F.sum(octet_length("file_bytes"))
        )
        sizes_by_run.append([size for _, size in partition_sizes.collect()])
        return decode_workbooks(files, *args, **kwargs)

    monkeypatch.setattr(ingest, "decode_workbooks", record_sizes_and_decode)
    for file_count in (200, 1_800, 1_800):
        files = spark.range(file_count).selectExpr(
            "format_string('s%d-Jan_2017.xlsx', id) AS file_name",
            "TIMESTAMP_NTZ '2017-02-01' AS modified_at",
            f"binary(rpad(string(id), {FILE_BYTES}, 'x')) AS file_bytes",
        )
        ingest.ingest_files(parquet_inbox(files), store, LoadOptions([CONSUMPTION]))

    assert list(map(sum, sizes_by_run)) == [200 * FILE_BYTES, 1_600 * FILE_BYTES]
    assert max(map(max, sizes_by_run)) < 6 << 20
