"""Cluster near-duplicate documents with a self-join on the Jaccard similarity of word n-grams.

1. Exact duplicates are collapsed into one shingle set with a row count.
2. ``chosen_path`` builds candidate groups of similar sets. Most sets are in no group and need no comparison.
3. ``group_links`` verifies the pairs in each group on full shingle sets and counts the links per text.
4. The clusters are the connected components of those links.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
)

from medtally.llm.chosen_path import SKETCH, RecallModel, find_candidates, sketch
from medtally.llm.frames import (
    Workspace,
    checkpoint_result,
    map_text_batches,
    temp_column_name,
    sanitized_text,
    left_join_by_key,
)
from medtally.llm.group_links import ComparisonSettings, find_links_within_groups
from medtally.operators.components import connected_components
from medtally.operators.joins import (
    disable_broadcast,
    split_by_bloom_filter,
    skew_safe_join,
)


@dataclass(frozen=True)
class JoinSettings(ComparisonSettings):
    """Settings for linking texts whose shingles of ``words`` words have a Jaccard similarity of at least ``threshold``.

    Links are verified exactly, so there are no false positives. A pair at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. The other settings only limit task size: the number
    of sets per bucket whose samples are compared, and the approximate number of documents and shingles per block.
    """

    recall: float = 0.999999
    bucket_sets: int = 256

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.words > 0
            and self.bucket_sets > 0
        ):
            raise ValueError(f"These settings are out of range: {self}")


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Add ``n_links``, the number of other rows linked to each row, and ``class_id``, the lowest id in its cluster.

    Texts are tokenized on whitespace, ignoring case. A text shorter than one shingle counts as a single shingle. A
    text without words has no links and gets its own id as ``class_id``. Repeated rows are treated like any other
    duplicates. ``class_id`` is null only if every id in the cluster is null.
    """
    clustered = left_join_by_key(
        docs,
        disable_broadcast(_cluster_distinct_texts(docs, settings).drop("leads")),
        _text_digest(),
    )
    return clustered.withColumns(
        {
            "class_id": coalesce("class_id", "doc_id"),
            "n_links": coalesce("n_links", lit(0)),
        }
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one row, with the lowest id, from each cluster found by ``cluster_near_duplicates``."""
    cluster_col = temp_column_name()
    clusters = _cluster_distinct_texts(docs, settings).select(
        "key", struct("key", "class_id", "leads").alias(cluster_col)
    )
    clustered = left_join_by_key(docs, disable_broadcast(clusters), _text_digest())
    cluster = col(cluster_col)
    retained = clustered.filter(
        cluster.isNull() | (cluster.leads & cluster.class_id.eqNullSafe(col("doc_id")))
    )
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return retained.drop(cluster_col)
    return (
        retained.filter(cluster.isNull())
        .unionByName(retained.filter(cluster.isNotNull()).dropDuplicates([cluster_col]))
        .drop(cluster_col)
    )


def _text_digest() -> Column:
    return substring(unhex(sha2(coalesce("text", lit("")), 256)), 1, 16)


def _cluster_distinct_texts(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``class_id``, ``n_links`` and a cluster representative flag (``leads``) per linked text digest (``key``)."""
    texts = docs.select(
        _text_digest().alias("key"), "doc_id", sanitized_text().alias("text")
    )
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.save(_sketch_distinct_texts(texts, settings.words))
        candidates = find_candidates(
            sketches,
            RecallModel(settings.threshold, settings.recall),
            settings.bucket_sets,
            workspace,
        )
        members = workspace.save(
            _get_group_members(
                connected_components(candidates.links, workspace), sketches, settings
            )
        )
        members = workspace.save(_with_texts(members, texts))
        verified_links = workspace.save(
            find_links_within_groups(members, candidates.buckets, settings, workspace)
        )
        return checkpoint_result(
            _classes(
                sketches,
                verified_links,
                connected_components(verified_links.select("node", "other"), workspace),
            )
        )


def _sketch_distinct_texts(texts: DataFrame, shingle_width: int) -> DataFrame:
    """Return one ``node`` per distinct text that has words, with its lowest id, row count (``copies``) and sketch."""
    sketched = texts.withColumn(
        "sketch",
        map_text_batches(partial(sketch, width=shingle_width), SKETCH, col("text")),
    )
    distinct = sketched.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("sketch").alias("sketch"),
    )
    node = monotonically_increasing_id().alias("node")
    return distinct.filter("sketch.size > 0").select(
        node, "key", "doc_id", "copies", "sketch.*"
    )


def _get_group_members(
    components: DataFrame, sketches: DataFrame, settings: ComparisonSettings
) -> DataFrame:
    """Return the members of each candidate ``group``, with the number of ``blocks`` the group is split into."""
    roots = components.select(col("root").alias("node"), "root").distinct()
    members = components.unionByName(roots).withColumnRenamed("root", "group")
    members = members.join(
        sketches.select("node", "key", "doc_id", "copies", "size"), "node"
    )
    block_counts = members.groupBy("group").agg(
        settings.blocks_for(col("size")).alias("blocks")
    )
    return skew_safe_join(members, block_counts, ["group"])


def _with_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each member to the text of one of its rows. A Bloom filter drops most other texts before the shuffle."""
    join_key = struct("key", "doc_id").alias("row")
    keyed_members = members.select(join_key, "node", "copies", "group", "blocks")
    candidate_texts = split_by_bloom_filter(
        texts.select(join_key, "text"), keyed_members, ["row"]
    )[0].dropDuplicates(["row"])
    return candidate_texts.join(disable_broadcast(keyed_members), "row").drop("row")


def _classes(
    sketches: DataFrame, verified_links: DataFrame, components: DataFrame
) -> DataFrame:
    link_counts = verified_links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = (
        sketches.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "key",
            coalesce("root", "node").alias("root"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            struct(isnull("doc_id").alias("no_id"), "doc_id", "key").alias("place"),
        )
    )
    linked = linked.filter("n_links > 0")
    clusters = skew_safe_join(
        linked, linked.groupBy("root").agg(F.min("place").alias("first")), ["root"]
    )
    return clusters.selectExpr(
        "key", "first.doc_id AS class_id", "n_links", "first.key = key AS leads"
    )
