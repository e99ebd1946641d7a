"""File-level and sender-level audits of the inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    last_day,
    least,
    lit,
    median,
    octet_length,
    struct,
    when,
)

from medtally.functions.numbers import ratio
from medtally.functions.periods import (
    file_month,
    file_month_start,
    file_sender,
    file_year,
    is_badly_named,
)
from medtally.operators.joins import skew_safe_join, union_all
from medtally.operators.validation import RECORD_REASONS
from medtally.sources.inbox import with_digest
from medtally.sources.staging import materialize


def report_periods(files: DataFrame) -> DataFrame:
    """Parse the reporting period, if any, from each distinct ``file_name``."""
    return (
        files.select("file_name")
        .distinct()
        .withColumns(
            {
                "bad_file_name": is_badly_named("file_name"),
                "period_month": file_month("file_name"),
                "year_text": file_year("file_name"),
                "month_start": file_month_start("file_name"),
            }
        )
    )


def inbox_listing(files: DataFrame) -> DataFrame:
    """List each file's size and hash, the number of files with identical content, and the earliest of them."""
    size_bytes = octet_length("file_bytes").cast("long").alias("size_bytes")
    listing = materialize(
        with_digest(files).select("file_name", "modified_at", size_bytes, "sha256")
    )
    earliest_file = F.min(struct("modified_at", "file_name"))["file_name"]
    duplicate_stats = listing.groupBy("sha256").agg(
        count("*").alias("copies"), earliest_file.alias("first_copy")
    )
    enriched = skew_safe_join(listing, duplicate_stats, ["sha256"])
    return enriched.select("file_name", "size_bytes", "sha256", "copies", "first_copy")


def report_timeliness(files: DataFrame) -> DataFrame:
    """Summarise the delay in days from month end to each sender's first file, per reporting month."""
    reports = files.select(
        file_month_start("file_name").alias("month_start"),
        file_sender("file_name").alias("sender"),
        "modified_at",
    )
    delay_days = datediff(col("modified_at").cast("date"), last_day("month_start"))
    return (
        reports.filter(isnotnull("month_start"))
        .groupBy("month_start", "sender")
        .agg(count("*").alias("files"), F.min(delay_days).alias("delay"))
        .groupBy("month_start")
        .agg(
            F.sum("files").alias("file_count"),
            count("*").alias("senders"),
            # Spark's exact median keeps one counter per distinct delay rather than buffering every value.
            median("delay").alias("median_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def sender_scorecard(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count each sender's files, failed files, records and rejects, and find the most common reject reason.

    Ties between reasons are broken by validation order.
    """
    file_stats = (
        union_all(
            [files.select("file_name"), records.select("file_name", "target", "reason")]
        )
        .groupBy("file_name")
        .agg(
            count("target").alias("record_count"),
            count("reason").alias("rejected"),
            *(
                count_if(col("reason") == reason).alias(reason)
                for reason in RECORD_REASONS
            ),
        )
    )
    reason_sort_keys = (
        struct(-F.sum(reason), lit(priority), lit(reason).alias("reason"))
        for priority, reason in enumerate(RECORD_REASONS)
    )
    return file_stats.groupBy(file_sender("file_name").alias("sender")).agg(
        count("*").alias("files"),
        count_if(is_badly_named("file_name") | (col("rejected") > 0)).alias(
            "failed_files"
        ),
        F.sum("record_count").alias("record_count"),
        F.sum("rejected").alias("rejected"),
        ratio(F.sum("rejected"), F.sum("record_count")).alias("reject_rate"),
        when(F.sum("rejected") > 0, least(*reason_sort_keys)["reason"]).alias(
            "main_reason"
        ),
    )
