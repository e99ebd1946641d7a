"""An incrementally refreshed summary table of consumption by county, drug and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from medtally.analytics.figures import as_date, get_monthly_consumption, with_area_ids
from medtally.sources.staging import Staging
from medtally.sources.store import Store, collect_partition_values
from medtally.tables import BY_MONTH_START, DRUG_TOTALS, FACILITY, SUBCOUNTY, Table

_GROUP_KEY = ("county_id", "drug_id", "month_start")
_SOURCE_TABLES = (DRUG_TOTALS, FACILITY, SUBCOUNTY)

# ``source_versions`` holds the fact, facility and subcounty table versions that a row was computed from.
COUNTY_CONSUMPTION = Table(
    "county_consumption",
    {
        "county_id": "bigint",
        "drug_id": "bigint",
        "month_start": "date",
        "figures": "bigint",
        "total": "bigint",
        "source_versions": "array<int>",
    },
    BY_MONTH_START,
)


def aggregate_county_consumption(
    drug_totals: DataFrame, facilities: DataFrame, subcounties: DataFrame
) -> DataFrame:
    """Count and sum the consumption values per county, drug and month."""
    return (
        with_area_ids(get_monthly_consumption(drug_totals), facilities, subcounties)
        .groupBy("county_id", "drug_id", "month")
        .agg(count("*").alias("figures"), F.sum("consumption").alias("total"))
        .select("county_id", "drug_id", as_date(), "figures", "total")
    )


def refresh_summary(store: Store) -> DataFrame:
    """Refresh the summary table, and return the groups that changed.

    Loads only insert new keys, so a refresh after loads aggregates just the new facts and overwrites just their
    month partitions. The first refresh, and any after a correction or repair, is a full recompute.
    """
    processed_versions = (
        store.read(COUNTY_CONSUMPTION).agg(F.max("source_versions")).first()[0]
    )
    current_versions = [store.version(table) for table in _SOURCE_TABLES]
    area_dimensions = store.read(FACILITY), store.read(SUBCOUNTY)
    versions_column = lit(current_versions).alias("source_versions")

    if (
        processed_versions is None
        or processed_versions[-1] != current_versions[-1]
        or not all(map(store.only_appended, _SOURCE_TABLES, processed_versions))
    ):
        before = store.read(COUNTY_CONSUMPTION)
        store.replace(
            COUNTY_CONSUMPTION,
            aggregate_county_consumption(
                store.read(DRUG_TOTALS), *area_dimensions
            ).select("*", versions_column),
        )
        return _diff_summaries(before, store.read(COUNTY_CONSUMPTION))

    with Staging(store.spark) as staging:
        increment = staging.save(
            aggregate_county_consumption(
                store.added(DRUG_TOTALS, after=processed_versions[0]), *area_dimensions
            )
        )
        months = collect_partition_values(increment, COUNTY_CONSUMPTION)
        before = store.read(COUNTY_CONSUMPTION, months)
        if months:
            sums = (F.sum(name).alias(name) for name in ("figures", "total"))
            merged = (
                before.drop("source_versions")
                .unionByName(increment)
                .groupBy(*_GROUP_KEY)
                .agg(*sums, versions_column)
            )
            store.replace_partitions(COUNTY_CONSUMPTION, merged)
    return _diff_summaries(before, store.read(COUNTY_CONSUMPTION, months))


def _diff_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.selectExpr(
        *_GROUP_KEY, "-figures AS added_figures", "total AS total_before"
    )
    new = after.selectExpr(
        *_GROUP_KEY, "figures AS added_figures", "total AS total_after"
    )
    return (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy(*_GROUP_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("added_figures", "total_before", "total_after")
            )
        )
        .filter("added_figures <> 0 OR total_before IS DISTINCT FROM total_after")
    )
