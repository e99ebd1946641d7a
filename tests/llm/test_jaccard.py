"""Tests for the Jaccard similarity join, using a brute-force pairwise comparison as the reference."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, lit

from medtally.llm import group_links, queries
from medtally.llm.chosen_path import RecallModel
from medtally.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from medtally.llm.shingles import (
    compute_minhash_signatures,
    hash_shingles,
    compute_pairwise_jaccard,
)
from tests.llm.support import conflicting_columns, make_corpus, generate_text, words


def brute_force_clusters(
    rows: list[tuple[int, str]], threshold: float = 0.8, width: int = 5
) -> list[tuple[int, int, int]]:
    """Compare all pairs and return each document's ID, cluster ID and link count."""
    words_by_id = {doc_id: (text or "").lower().split() for doc_id, text in rows}
    shingles = {
        n: {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))}
        for n, w in words_by_id.items()
        if w
    }
    link_counts = Counter()
    clusters = {doc_id: {doc_id} for doc_id in words_by_id}
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            link_counts.update([a, b])
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return sorted(
        (doc_id, min(members), link_counts[doc_id])
        for doc_id, members in clusters.items()
    )


def apply_random_edits(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.random()}"
    return edited


def make_mixed_corpus() -> list[tuple[int, str]]:
    """Generate a large near-duplicate group, a revision chain, exact duplicates and texts sharing only a passage."""
    rng, base = random.Random(1), words(150, "base")
    texts = [apply_random_edits(base, rng.randrange(5), rng) for _ in range(120)]
    texts += itertools.accumulate(
        range(40),
        lambda text, _: apply_random_edits(text, 2, rng),
        initial=words(120, "chain"),
    )
    texts += [words(30, "copy")] * 100 + [
        words(25, "footer") + words(rng.randrange(60), n) for n in range(150)
    ]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def test_minhash_approximates_jaccard_similarity():
    text = words(60_004, 1)
    shingles = hash_shingles(
        pa.array([" ".join(text[:40_004]), "", " ".join(text[10_000:])]), 5
    )
    signatures = compute_minhash_signatures(*shingles)
    assert compute_pairwise_jaccard(*shingles)[0].tolist() == [1, 0, 0.5]
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(0.5, abs=0.15)


def test_required_runs_increase_with_depth_and_target_recall():
    recall_model = RecallModel(0.8, 0.999)
    num_runs = recall_model.runs_to_add([])
    assert (
        recall_model.missed([4] * num_runs)
        <= 0.001
        < recall_model.missed([4] * (num_runs - 1))
    )
    assert (
        recall_model.runs_to_add([2] * num_runs)
        == 0
        < recall_model.runs_to_add([9] * num_runs)
    )
    assert (
        RecallModel(0.8, 0.999999).runs_to_add([])
        > num_runs
        > RecallModel(1, 0.999).runs_to_add([])
        == 1
    )


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(threshold=0.6, words=3),
        JoinSettings(bucket_sets=12, block_docs=25, block_shingles=2000),
    ],
    ids=["another similarity", "tiny tasks"],
)
def test_finds_all_links(spark, settings):
    rows = make_mixed_corpus()
    result = cluster_near_duplicates(make_corpus(spark, rows), settings).select(
        "doc_id", "class_id", "n_links"
    )
    assert sorted(result.collect()) == brute_force_clusters(
        rows, settings.threshold, settings.words
    )


@pytest.fixture
def rim_sizes(monkeypatch) -> list[int]:
    """Record the input row count of each block comparison (``_rim_links`` call)."""
    original_rim_links = group_links._rim_links
    row_counts = []

    def spy_rim_links(block_pairs_df, threshold):
        row_counts.append(block_pairs_df.count())
        return original_rim_links(block_pairs_df, threshold)

    monkeypatch.setattr(group_links, "_rim_links", spy_rim_links)
    return row_counts


def test_links_large_near_duplicate_group_without_pairwise_comparison(spark, rim_sizes):
    page = generate_text(60, "page")
    docs = spark.range(30_000).select(
        col("id").alias("doc_id"), concat(lit(f"{page} no. "), "id").alias("text")
    )
    assert cluster_near_duplicates(docs).groupBy(
        "class_id", "n_links"
    ).count().collect() == [(0, 29_999, 30_000)]
    # Neither the ungrouped texts nor those grouped by kind need a block comparison.
    assert rim_sizes == [0, 0]


def test_grouping_templated_pages_by_kind_preserves_all_links(spark):
    rng = random.Random(2)
    template = words(100, "template")
    texts = [
        apply_random_edits(template, rng.randrange(4) // 3, rng)
        + words(rng.randrange(45), n % 250)
        for n in range(300)
    ]
    rows = list(enumerate(map(" ".join, texts + texts[:20])))
    result = cluster_near_duplicates(
        make_corpus(spark, rows), JoinSettings(block_docs=40, kinds_above=2)
    )
    assert sorted(
        result.select("doc_id", "class_id", "n_links").collect()
    ) == brute_force_clusters(rows)


def test_long_revision_chain_needs_few_comparisons_per_document(spark, rim_sizes):
    story = words(6 * 3000 + 98, "story")
    # A revision shares 94 of its 100 shingles with the next and 88 with the one after, just below the threshold.
    docs = make_corpus(
        spark, [" ".join(story[6 * n : 6 * n + 104]) for n in range(3000)]
    )
    result = (
        cluster_near_duplicates(docs, JoinSettings(block_docs=50))
        .groupBy("class_id", "n_links")
        .count()
    )
    assert sorted(result.collect()) == [(0, 1, 2), (0, 2, 2998)]
    # Comparing all block pairs would take 60 rows per document.
    assert sum(rim_sizes) < 10 * 3000


def test_neighbour_pruning_preserves_links_in_dense_clusters_and_chains(spark):
    rng, base = random.Random(3), words(150, "base")
    texts = list(
        itertools.accumulate(
            range(60), lambda text, _: apply_random_edits(text, 1, rng), initial=base
        )
    )
    texts += [
        apply_random_edits(text, rng.randrange(3), rng)
        for text in [base] * 150 + texts[-1:] * 40
    ]
    rows = list(enumerate(map(" ".join, texts)))
    settings = JoinSettings(
        bucket_sets=30, block_docs=10, kinds_above=1, neighbours_above=1
    )
    result = cluster_near_duplicates(make_corpus(spark, rows), settings)
    assert sorted(
        result.select("doc_id", "class_id", "n_links").collect()
    ) == brute_force_clusters(rows)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(300_000, "long")
    nine_words = words(9, "nine")
    expected = [
        (1, None, 1, 0),
        (2, "", 2, 0),
        (3, " \n", 3, 0),
        (4, "two words", 4, 3),
        (4, "two words", 4, 3),
        (4, "Two\n WORDS", 4, 3),
        (None, "two words", 4, 3),
        (None, "alone", None, 0),
        (6, f"{long_text} end", 5, 1),
        (5, long_text, 5, 1),
        (7, " ".join(nine_words), 7, 1),
        (8, " ".join(nine_words[:8]), 7, 1),
        (9, " ".join(nine_words[:7]), 9, 0),
    ]
    docs = make_corpus(
        spark,
        [row[:2] for row in expected],
        **conflicting_columns("key", "node", "class_id", "leads"),
    )
    assert Counter(
        cluster_near_duplicates(docs)
        .select("doc_id", "text", "class_id", "n_links")
        .collect()
    ) == Counter(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 3, 4, None, 5, 7, 9]
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_corpus(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_clusters(list(zip(docs["doc_id"], docs["text"])))
    assert (
        sorted(queries.near_duplicate_classes(spark, sample_dir).collect()) == expected
    )
