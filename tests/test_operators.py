"""Test the generic operators against brute-force reference implementations."""

import functools
import random

import pytest
from pyspark.sql.functions import col, pmod, xxhash64

from medtally.operators.components import connected_components
from medtally.operators.facilities import assign_facility_ids
from medtally.operators.joins import split_by_bloom_filter, skew_safe_join
from medtally.operators.ordering import with_lag
from medtally.operators.similarity import fuzzy_join
from medtally.queries.quality import suggest_drug_matches
from tests.support.comparing import assert_same_rows, run_sql, values


@functools.cache
def edit_distance(one: str, other: str) -> int:
    costs = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(other, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (a != b))
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("partitions_merge", "task_edges"), [("true", 10_000), ("false", 230)]
)
def test_connected_components_handles_chain_star_and_random_graphs(
    spark, configure, partitions_merge, task_edges
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": partitions_merge})
    rng = random.Random(3)
    chain = rng.sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((1_500, n) for n in range(1_000, 2_000)),
        (-(2**63), 2**63 - 1),
    ]
    edges += [
        (rng.randrange(3_000, 3_400), rng.randrange(3_000, 3_400)) for _ in range(200)
    ]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)

    actual = values(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"), task_edges=task_edges
        )
    )

    assert actual == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def test_connected_components_is_empty_with_only_self_loops(spark):
    assert connected_components(
        spark.createDataFrame([(1, 1)], "a bigint, b bigint")
    ).isEmpty()


def test_with_lag_spans_range_partitions_of_skewed_group(spark):
    df = spark.range(3_000).selectExpr("IF(id % 3 = 0, id % 7, -1) AS team", "id")
    expected, last_id_by_team = [], {}
    for team, row_id in sorted(map(tuple, df.collect())):
        expected.append((team, row_id, last_id_by_team.get(team)))
        last_id_by_team[team] = row_id
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    uncoalesced_df = session.createDataFrame(df.collect())

    lagged_df = with_lag(uncoalesced_df, ["team"], ["id"], col("id"), "previous")

    assert values(lagged_df, "team", "id", "previous") == expected


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_fuzzy_join_finds_all_pairs_within_max_edits(spark, max_edits):
    rng = random.Random(max_edits)
    texts = sorted(
        {"".join(rng.choices("ab😀", k=rng.randrange(11))) for _ in range(250)}
    )
    df = spark.createDataFrame([(text,) for text in texts], "text string")

    pairs_df = fuzzy_join(
        df.toDF("probe"), "probe", df.toDF("entry"), "entry", [], max_edits
    )

    expected = {
        (a, b, edit_distance(a, b))
        for a in texts
        for b in texts
        if edit_distance(a, b) <= max_edits
    }
    assert set(values(pairs_df, "probe", "entry", "distance")) == expected


def test_drug_suggestions_match_brute_force_search(spark, data_dir):
    catalog = [
        drug
        for drug in run_sql(data_dir, "drug_catalog")
        if drug["pack_size"] is not None
    ]
    expected = []
    for unresolved in run_sql(data_dir, "unresolved_labels"):
        if unresolved["dimension"] == "drug" and unresolved["label"]:
            distances = [
                (
                    edit_distance(
                        unresolved["label"], drug["drug_name"].rstrip(" ").upper()
                    ),
                    drug["drug_id"],
                )
                for drug in catalog
                if drug["pack_size"].rstrip(" ").upper() == unresolved["pack_size"]
            ]
            distance, drug_id = min(
                (pair for pair in distances if pair[0] <= 3), default=(None, None)
            )
            label_fields = {
                name: unresolved[name]
                for name in ("label", "pack_size", "record_count")
            }
            expected.append(label_fields | {"drug_id": drug_id, "distance": distance})
    assert any(row["drug_id"] for row in expected)
    assert_same_rows(suggest_drug_matches(spark, data_dir), expected)


def test_assign_facility_ids_rehashes_on_collision(spark):
    codes_df = spark.range(12).selectExpr("CAST(id AS string) AS mflcode")
    facilities_df = spark.range(20).toDF("facility_id")

    def hash_to_small_range(code, attempt):
        return pmod(xxhash64(code, attempt), 64)

    ids = [
        row.facility_id
        for row in assign_facility_ids(
            codes_df, facilities_df, hash_to_small_range
        ).collect()
    ]

    assert len(set(ids)) == 12 and min(ids) >= 20


def test_joins_match_int_and_bigint_keys(spark):
    bigint_df = spark.createDataFrame([(1,), (2,), (None,)], "id bigint")
    int_df = spark.createDataFrame([(1, "one"), (None, "none")], "id int, name string")
    assert values(skew_safe_join(bigint_df, int_df, ["id"], "left")) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    assert list(map(values, split_by_bloom_filter(bigint_df, int_df, ["id"]))) == [
        [(None,), (1,)],
        [(2,)],
    ]
