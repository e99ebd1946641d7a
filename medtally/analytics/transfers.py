"""Plan transfers from overstocked facilities to out-of-stock facilities in the same county."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, greatest, isnotnull, struct, when

from medtally.analytics.figures import (
    as_date,
    drug_figures,
    with_area_ids,
    with_rolling_totals,
)
from medtally.operators.ordering import with_running_min, with_running_sum

_TRANSFER_GROUP_KEYS = ("county_id", "drug_id", "month")


def stock_transfers(
    drug_totals: DataFrame,
    facilities: DataFrame,
    subcounties: DataFrame,
    months_to_hold: int = 3,
    window_size: int = 3,
) -> DataFrame:
    """Compute the ``packs`` to transfer from donors to receivers for each county, drug and month.

    A facility's target is ``months_to_hold`` times the mean of its last ``window_size`` positive consumption
    values. An out-of-stock facility needs its full target, and one above target can donate the surplus.
    Needs and surpluses are matched greedily, largest first, with ties broken by lowest facility id.

    Running sums map needs and surpluses to two sets of contiguous intervals. Each overlap between the sets
    is a transfer and ends at an interval endpoint, which avoids a cross join of donors and receivers.
    """
    rolling_totals = with_rolling_totals(
        drug_figures(drug_totals),
        when(col("consumption") > 0, col("consumption")),
        window_size,
    )
    target_stock = expr(f"({months_to_hold} * packs + months - 1) DIV months")
    targets = rolling_totals.withColumn(
        "target", when(col("months") > 0, target_stock)
    ).filter("months > 0")
    with_areas = with_area_ids(
        targets.filter("stock <= 0 OR stock > target"), facilities, subcounties
    )
    candidates = with_areas.filter(isnotnull("county_id")).selectExpr(
        *_TRANSFER_GROUP_KEYS,
        "facility_id",
        "stock > 0 AS gives",
        "IF(stock > 0, stock - target, target) AS amount",
    )
    intervals = with_running_sum(
        candidates,
        [*_TRANSFER_GROUP_KEYS, "gives"],
        [desc("amount"), "facility_id"],
        col("amount"),
        "stop",
    )

    interval = struct(
        "stop", (col("stop") - col("amount")).alias("start"), "facility_id"
    )
    is_donor = col("gives")
    descending_order = [desc("stop"), "gives"]
    matched = with_running_min(
        intervals,
        _TRANSFER_GROUP_KEYS,
        descending_order,
        donor=when(is_donor, interval),
        receiver=when(~is_donor, interval),
    )
    overlaps = matched.filter("donor.start < stop AND receiver.start < stop")
    return overlaps.select(
        "county_id",
        "drug_id",
        as_date(),
        col("donor.facility_id").alias("from_facility_id"),
        col("receiver.facility_id").alias("to_facility_id"),
        (col("stop") - greatest("donor.start", "receiver.start")).alias("packs"),
    )
