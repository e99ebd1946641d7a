"""Compute exact similarity links within candidate groups of any size.

A group that fits in one block is compared in a single task. For a larger group, a *centre* is computed: the
shingles present in most texts of its first block. Texts are then shuffled as symmetric differences from the centre,
which are only a few shingles for near-duplicates. Jaccard distance satisfies the triangle inequality, so texts within
half the maximum distance of the centre (the *core*) are all linked without being compared. Only the remaining texts
(the *rim*) are compared with each other and with the core, one block pair per task.

This is expensive for groups with very many blocks, such as pages generated from one template. In those groups,
shingles that appear in only one text's difference are replaced by a count. Texts with too many of them cannot have
links and are pruned. The rest form *equivalence classes* by difference and counts, and each class is compared once.

The rim can still be very large, for example when each revision of a page resembles only the next few. Texts that
shared a Chosen Path bucket are then co-located in a block, and each text is compared only with blocks holding such
neighbours. The cost therefore scales with a text's number of neighbours rather than with the size of its group.

Tasks emit each text's link count and a spanning forest, never the full list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from medtally.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
)
from medtally.llm.frames import Workspace
from medtally.llm.shingles import (
    deduplicate_shingles,
    hash_shingles,
    compute_pairwise_jaccard,
)
from medtally.operators.components import find_component_roots
from medtally.operators.joins import disable_broadcast, skew_safe_join, union_all

_LINKS_SCHEMA = "node bigint, other bigint, links bigint"
_EQUIVALENCE_KEYS = ["group", "size", "difference", "unshared", "in_core"]

# Neighbours are assigned to blocks in bins, this many per block, to keep block sizes balanced.
_BINS_PER_BLOCK = 4

# Margin subtracted from the core radius so that rounding never links a pair below the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class ComparisonSettings:
    """Similarity criteria and approximate limits on the documents and shingles per block.

    Groups with more than ``kinds_above`` blocks are first collapsed into equivalence classes, with the same result.
    Above ``neighbours_above`` rim blocks, pairs that shared no bucket may be skipped, which preserves the target recall.
    """

    threshold: float = 0.8
    words: int = 5
    block_docs: int = 512
    block_shingles: int = 500_000
    kinds_above: int = 16
    neighbours_above: int = 16

    def blocks_for(self, num_shingles: Column, bins_per_block: int = 1) -> Column:
        """Return an aggregate for the number of blocks (or bins) needed by the rows with non-null ``num_shingles``."""
        return ceil(
            bins_per_block
            * greatest(
                count(num_shingles) / self.block_docs,
                F.sum(num_shingles) / self.block_shingles,
            )
        )


def find_links_within_groups(
    members: DataFrame,
    buckets: DataFrame,
    settings: ComparisonSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return rows of ``node``, a connected node ``other`` and a partial ``links`` count, to be summed per node.

    ``members`` has the columns ``node``, ``text``, ``copies`` (the weight of a link to the node), ``group`` and
    ``blocks`` (the group's block count). In ``buckets``, similar nodes share a ``bucket``.
    """

    def compare_group(group: pa.Table) -> pa.Table:
        similarities = compute_pairwise_jaccard(
            *hash_shingles(group["text"].combine_chunks(), settings.words)
        )
        return _links(group, similarities >= settings.threshold)

    small_group_links = (
        members.filter("blocks = 1")
        .groupBy("group")
        .applyInArrow(compare_group, _LINKS_SCHEMA)
    )
    large_groups = members.filter("blocks > 1")
    if large_groups.isEmpty():
        return small_group_links
    with_centres = skew_safe_join(
        large_groups,
        disable_broadcast(_compute_group_centres(large_groups, settings.words)),
        ["group"],
        "left",
    )
    differences = workspace.save(_with_centre_differences(with_centres, settings))
    needs_classes = col("blocks") > settings.kinds_above
    assigned = _assign_blocks(
        differences.filter(~needs_classes).withColumn("unshared", lit(0)), settings
    )
    links = [
        small_group_links,
        _build_core_links(assigned),
        _rim_links(_replicate_to_all_blocks(assigned), settings.threshold),
    ]
    if not differences.filter(needs_classes).isEmpty():
        links.append(
            _link_by_equivalence_class(
                differences.filter(needs_classes), buckets, settings, workspace
            )
        )
    return union_all(links)


def _link_by_equivalence_class(
    members: DataFrame,
    buckets: DataFrame,
    settings: ComparisonSettings,
    workspace: Workspace,
) -> DataFrame:
    """Compare one representative per equivalence class and propagate its links to the other members."""
    size, unshared = col("size"), col("unshared")
    members = workspace.save(
        _count_unshared(members).filter(size / (size + unshared) >= settings.threshold)
    )
    classes = workspace.save(
        members.groupBy(_EQUIVALENCE_KEYS).agg(
            F.min("node").alias("node"), F.sum("copies").alias("copies")
        )
    )
    assigned = workspace.save(_assign_blocks(classes, settings))
    has_large_rim = col("rim_blocks") > settings.neighbours_above
    replicas = [_replicate_to_all_blocks(assigned.filter(~has_large_rim))]
    if not assigned.filter(has_large_rim).isEmpty():
        replicas.append(
            _replicate_to_neighbour_blocks(
                assigned.filter(has_large_rim), buckets, settings, workspace
            )
        )
    class_links = workspace.save(
        _build_core_links(assigned).unionByName(
            _rim_links(union_all(replicas), settings.threshold)
        )
    )
    classes = classes.join(
        class_links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    members = skew_safe_join(
        members,
        classes.withColumnsRenamed({"node": "other", "copies": "of_kind"}),
        _EQUIVALENCE_KEYS,
    )
    inter_class_count = expr("IF(node = other, 0, coalesce(links, 0))")
    intra_class_count = when(
        (size - unshared) / (size + unshared) >= settings.threshold,
        expr("of_kind - copies"),
    )
    member_links = members.select(
        "node",
        "other",
        (inter_class_count + intra_class_count.otherwise(0)).alias("links"),
    )
    return class_links.unionByName(member_links.filter("links > 0"))


def _count_unshared(members: DataFrame) -> DataFrame:
    """Remove shingles that occur in only one ``difference`` in their group, and store their count as ``unshared``."""
    shingles = members.select("group", "node", explode("difference").alias("shingle"))
    shingle_counts = shingles.groupBy("group", "shingle").agg(
        F.min("node").alias("node"), count("*").alias("holders")
    )
    unshared = (
        shingle_counts.filter("holders = 1")
        .groupBy("node")
        .agg(collect_list("shingle").alias("own"))
    )
    members = members.join(disable_broadcast(unshared), "node", "left").withColumn(
        "own", coalesce("own", array())
    )
    new_columns = {
        "difference": array_except("difference", "own"),
        "unshared": F.size("own"),
    }
    return members.withColumns(new_columns).drop("own")


def _compute_group_centres(members: DataFrame, words: int) -> DataFrame:
    """Compute each group's ``centre``. The choice of centre affects only the number of comparisons, not the links."""

    def find_majority_shingles(block: pa.Table) -> pa.Table:
        shingle_sets = deduplicate_shingles(
            *hash_shingles(block["text"].combine_chunks(), words)
        )
        shingles, doc_counts = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        centre = shingles[2 * doc_counts > len(shingle_sets)].view(np.int64)
        return pa.table(
            {
                "group": block["group"][:1],
                "centre": to_list_array(centre, np.array([0, len(centre)])),
            }
        )

    first_block = members.filter(pmod(xxhash64("node"), "blocks") == 0).select(
        "group", "text"
    )
    return first_block.groupBy("group").applyInArrow(
        find_majority_shingles, "group bigint, centre array<bigint>"
    )


def _with_centre_differences(
    members: DataFrame, settings: ComparisonSettings
) -> DataFrame:
    """Compute each text's distinct shingle count (``size``), symmetric ``difference`` from the centre and ``in_core`` flag."""

    def compute_differences(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = deduplicate_shingles(
            *hash_shingles(batch["text"], settings.words)
        )
        centres = (centre.values.to_numpy() for centre in batch["centre"])
        diffs = [
            np.setxor1d(shingles.view(np.int64), centre, assume_unique=True)
            for shingles, centre in zip(shingle_sets, centres)
        ]
        set_sizes, diff_sizes = (
            np.array([len(shingles) for shingles in sets])
            for sets in (shingle_sets, diffs)
        )
        distance = (
            2
            * diff_sizes
            / (
                set_sizes
                + pc.list_value_length(batch["centre"]).to_numpy()
                + diff_sizes
            )
        )
        new_columns = {
            "size": set_sizes,
            "difference": to_list_array(
                np.concatenate(diffs), lengths_to_offsets(diff_sizes)
            ),
            "in_core": distance <= (1 - settings.threshold) / 2 - _EPSILON,
        }
        return pa.record_batch(
            {name: batch[name] for name in ("group", "blocks", "node", "copies")}
            | new_columns
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            yield from (
                compute_differences(batch[row_slice])
                for row_slice in slice_by_size(sizes, SLICE_BYTES)
            )

    new_fields = "size bigint, difference array<bigint>, in_core boolean"
    inputs = members.select(
        "group",
        "blocks",
        "node",
        "copies",
        "text",
        coalesce("centre", array()).alias("centre"),
    )
    return inputs.mapInArrow(
        process_batches,
        f"group bigint, blocks bigint, node bigint, copies bigint, {new_fields}",
    )


def _assign_blocks(members: DataFrame, settings: ComparisonSettings) -> DataFrame:
    """Assign each text a ``block``, numbering rim blocks first, and add its group's rim and core statistics."""
    in_core = col("in_core")
    num_shingles = F.size("difference")
    group_stats = members.groupBy("group").agg(
        settings.blocks_for(when(~in_core, num_shingles)).alias("rim_blocks"),
        settings.blocks_for(when(in_core, num_shingles)).alias("core_blocks"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        F.min(when(in_core, col("node"))).alias("first_of_core"),
    )
    return skew_safe_join(members, group_stats, ["group"]).withColumn(
        "block", _block_id(xxhash64("node"))
    )


def _block_id(hash_value: Column) -> Column:
    core_block = col("rim_blocks") + pmod(hash_value, "core_blocks")
    return when(col("in_core"), core_block).otherwise(pmod(hash_value, "rim_blocks"))


def _replicate_to_all_blocks(assigned: DataFrame) -> DataFrame:
    """Replicate each text once per ``partner`` block: every rim block, plus every core block for rim texts."""
    partners = expr("sequence(0, rim_blocks + IF(in_core, 0, core_blocks) - 1)")
    return assigned.filter("rim_blocks > 0").withColumn("partner", explode(partners))


def _replicate_to_neighbour_blocks(
    assigned: DataFrame,
    buckets: DataFrame,
    settings: ComparisonSettings,
    workspace: Workspace,
) -> DataFrame:
    """Like ``_replicate_to_all_blocks``, but only to ``partner`` blocks that contain a text from a shared bucket."""
    blocks = workspace.save(_assign_blocks_by_min_bucket(assigned, buckets, settings))
    bucket_members = buckets.join(disable_broadcast(blocks), "node")
    blocks_by_bucket = bucket_members.groupBy("group", "bucket").agg(
        collect_set("block").alias("partners")
    )
    with_partners = skew_safe_join(
        bucket_members, disable_broadcast(blocks_by_bucket), ["group", "bucket"]
    )
    partners = with_partners.withColumn("partner", explode("partners")).filter(
        "NOT in_core OR partner < rim_blocks"
    )
    return disable_broadcast(assigned.drop("block")).join(
        partners.select("node", "block", "partner").distinct(), "node"
    )


def _assign_blocks_by_min_bucket(
    assigned: DataFrame, buckets: DataFrame, settings: ComparisonSettings
) -> DataFrame:
    """Assign each node a ``block`` by its minimum bucket hash (``home``), which neighbours tend to share."""
    min_buckets = buckets.groupBy("node").agg(F.min(xxhash64("bucket")).alias("home"))
    nodes = assigned.select(
        "node",
        "group",
        "in_core",
        "rim_blocks",
        "core_blocks",
        F.size("difference").alias("weight"),
    )
    nodes = nodes.join(disable_broadcast(min_buckets), "node")
    bin_counts = nodes.groupBy("home").agg(
        settings.blocks_for(col("weight"), _BINS_PER_BLOCK).alias("lots")
    )
    block = _block_id(xxhash64("home", pmod(xxhash64("node"), "lots"))).alias("block")
    return skew_safe_join(nodes, bin_counts, ["home"]).select(
        "node", "group", "in_core", "rim_blocks", block
    )


def _build_core_links(assigned: DataFrame) -> DataFrame:
    return assigned.filter("in_core").selectExpr(
        "node", "first_of_core AS other", "core_copies - copies AS links"
    )


def _rim_links(meetings: DataFrame, threshold: float) -> DataFrame:
    """Compare the texts in each ``block`` with those in their ``partner`` block. Each pair is counted at most once."""

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        differences = block_pair["difference"].combine_chunks()
        block = block_pair["block"].to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(differences).to_numpy())
        counts = (block_pair[name].to_numpy() for name in ("size", "unshared"))
        adjacency = (
            compute_pairwise_jaccard(differences.flatten().to_numpy(), offsets, *counts)
            >= threshold
        )
        return _links(
            block_pair,
            (
                adjacency
                if block_pair["low"][0] == block_pair["high"][0]
                else adjacency & (block[:, None] != block)
            ),
        )

    low = least("block", "partner").alias("low")
    high = greatest("block", "partner").alias("high")
    block_pairs = meetings.select(
        "group", low, high, "block", "node", "copies", "size", "unshared", "difference"
    )
    return block_pairs.groupBy("group", "low", "high").applyInArrow(
        compare_block_pair, _LINKS_SCHEMA
    )


def _links(texts: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Reduce a symmetric adjacency matrix to one row per linked text, with its component root and weighted link count."""
    np.fill_diagonal(adjacency, False)
    nodes = texts["node"].to_numpy()
    roots = nodes[
        find_component_roots(len(nodes), np.array(np.nonzero(np.triu(adjacency))))
    ]
    links = pa.table(
        {"node": nodes, "other": roots, "links": adjacency @ texts["copies"].to_numpy()}
    )
    return links.filter(adjacency.any(axis=1))
