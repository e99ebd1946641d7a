"""Facility register audits: entity resolution and name history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from medtally.functions.periods import file_month_start
from medtally.functions.text import normalize_stored_key
from medtally.operators.components import connected_components
from medtally.operators.dedupe import first_wins
from medtally.operators.joins import skew_safe_join
from medtally.tables import Table

LISTING_HISTORY = Table(
    "facility_listing_history",
    {
        "mflcode": "string",
        "valid_from": "date",
        "valid_to": "date",
        "facility_name": "string",
        "county_name": "string",
        "months_listed": "bigint",
    },
)


def identity_clusters(register: DataFrame) -> DataFrame:
    """Cluster facilities that are transitively linked by a shared code, or a shared name and subcounty."""
    code_key = struct(
        normalize_stored_key("mflcode").alias("text"),
        lit(None).cast("long").alias("place"),
    )
    name_key = struct(
        normalize_stored_key("facility_name").alias("text"),
        col("subcounty_id").alias("place"),
    )
    match_keys = array(code_key, when(isnotnull("subcounty_id"), name_key))
    keyed = register.select("facility_id", explode(match_keys).alias("mark")).filter(
        col("mark.text") != ""
    )

    # Link each facility to the lowest id with the same match key, so only one edge per row is needed.
    key_stats = keyed.groupBy("mark").agg(
        F.min("facility_id").alias("lowest"), count("*").alias("holders")
    )
    edges = skew_safe_join(keyed, key_stats.filter("holders > 1"), ["mark"]).select(
        "facility_id", "lowest"
    )
    members = connected_components(edges).toDF("facility_id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )

    clustered = register.join(members, "facility_id", "left").select(
        "facility_id", coalesce("cluster_id", "facility_id").alias("cluster_id")
    )
    return skew_safe_join(clustered, cluster_sizes, ["cluster_id"], "left").select(
        "facility_id",
        "cluster_id",
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def listing_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each facility code's name and county from the monthly listings."""
    dated = listings.withColumn("month_start", file_month_start("file_name"))
    monthly = first_wins(
        dated.filter("mflcode <> '' AND month_start IS NOT NULL"),
        ["mflcode", "month_start"],
    )

    # After deduplication, each code has at most one row per calendar month.
    code_window = Window.partitionBy("mflcode").orderBy("month_start")
    attributes = struct("facility_name", "county_name")
    changes = monthly.withColumns(
        {
            "is_new": ~attributes.eqNullSafe(lag(attributes).over(code_window)),
            "month_no": row_number().over(code_window),
            "months": count("*").over(
                code_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    ).filter("is_new")
    next_start = coalesce(lead("month_no").over(code_window), col("months") + 1)
    return changes.select(
        "mflcode",
        col("month_start").alias("valid_from"),
        lead("month_start").over(code_window).alias("valid_to"),
        "facility_name",
        "county_name",
        (next_start - col("month_no")).alias("months_listed"),
    )
