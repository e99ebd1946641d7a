"""Tests for the yearly consumption pivot."""

from medtally.analytics.consumption import yearly_consumption
from medtally.plans.checks import read_catalog
from medtally.tables import DRUG_TOTALS, FACILITY
from tests.support.comparing import values
from tests.support.small_store import create_small_store


def test_aggregates_facts_once_and_only_after_rebalance(spark, tmp_path, capsys):
    max_int = 2**31 - 1
    monthly_totals = [
        ("Jan", 5),
        ("JAN", max_int),
        ("Feb", max_int),
        ("Mar", 0),
        ("Dec", -3),
    ]
    store = create_small_store(
        spark,
        tmp_path,
        drug_totals=[(1, 1, "consumption", 2017, *entry) for entry in monthly_totals],
    )

    yearly_df = yearly_consumption(
        store.read(DRUG_TOTALS), store.read(FACILITY), read_catalog(store)
    )

    assert values(yearly_df, "m01", "m02", "m03", "m04", "m12", "year_total") == [
        (max_int, max_int, 0, None, -3, 2 * max_int - 3)
    ]
    yearly_df.explain()
    downstream_plan, rebalance_marker, upstream_plan = (
        capsys.readouterr().out.partition("REBALANCE_PARTITIONS_BY_COL")
    )
    assert (
        rebalance_marker
        and downstream_plan.count("HashAggregate") == 2
        and "HashAggregate" not in upstream_plan
    )
