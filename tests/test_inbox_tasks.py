"""Tests for partition sizing when fetching inbox workbooks."""

import pytest

from medtally.sources.inbox import Inbox


@pytest.mark.parametrize("files", [30_000, 300_000])
def test_partition_count_scales_with_inbox_size(spark, files):
    listing = spark.range(files).selectExpr(
        "string(id) AS file_name", "10000L AS size_bytes"
    )
    fetched = Inbox(
        listing, lambda df, num_partitions: df.repartition(num_partitions)
    ).fetch(listing)
    assert files * 10_000 / fetched.rdd.getNumPartitions() <= 4 << 20
