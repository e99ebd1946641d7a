"""Chosen Path candidate generation, based on Christiani et al., "Scalable and Robust Set Similarity Join" (2018).

Each set is represented by a fixed-length MinHash signature. A run starts with all sets in one bucket. A bucket
samples 1 / threshold signature positions on average and splits on the value at each, so two similar sets share
at least one child bucket in expectation. Splitting needs no shuffle, but counting does, so bucket sizes are only
computed after a *step* of several splits. Each bucket is then handled according to its contents:

- singleton: dropped;
- small: signatures are compared pairwise, and pairs with enough matching positions are linked;
- large and mostly similar: splitting would not separate the sets, so all are linked to the minimum node;
- large otherwise: split for another step, along two branches to limit the recall lost to the extra depth.

Runs are repeated until a pair at the threshold is linked with the target probability, given the depth reached.
Links are emitted as spanning forests, so a bucket never produces more links than it has sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from medtally.llm.arrays import (
    to_list_array,
    to_byte_buffer,
    to_string_array,
    to_struct_array,
    rebatch_by_key,
)
from medtally.llm.frames import Workspace
from medtally.llm.shingles import (
    NUM_PERMUTATIONS,
    compute_minhash_signatures,
    hash_shingles,
)
from medtally.operators.components import find_component_roots
from medtally.operators.joins import disable_broadcast, split_by_bloom_filter, union_all

SKETCH = "struct<size: bigint, tokens: array<int>, brief: binary, bits: bigint>"

_SPLITS_PER_STEP = 3
_BRANCHING_FACTOR = 2
_PLANNED_DEPTH = 4
_SIMILARITY_THRESHOLD_FACTOR = 0.6


def sketch(texts: pa.Array, width: int) -> pa.Array:
    """Compute each text's shingle count, MinHash ``tokens``, 8-bit MinHash (``brief``) and 64 1-bit MinHashes (``bits``)."""
    hashes, offsets = hash_shingles(texts, width)
    signatures = compute_minhash_signatures(hashes, offsets)
    signature_offsets = np.arange(len(texts) + 1) * NUM_PERMUTATIONS
    byte_signatures = signatures.astype(np.uint8)
    return to_struct_array(
        size=np.diff(offsets),
        tokens=to_list_array(signatures.view(np.int32).ravel(), signature_offsets),
        brief=to_string_array(byte_signatures.ravel(), signature_offsets).cast(
            pa.binary()
        ),
        bits=np.packbits(byte_signatures[:, :64] & 0x80, axis=1).view(np.int64).ravel(),
    )


@dataclass(frozen=True)
class RecallModel:
    """Models the probability of missing a pair with similarity ``threshold``, which must not exceed 1 - ``recall``."""

    threshold: float
    recall: float

    def least_agreement(self) -> int:
        """Return the minimum signature matches needed to link a pair. This cutoff uses at most half the miss budget."""
        return int(
            np.searchsorted(self._agreements().cumsum(), (1 - self.recall) / 2, "right")
        )

    def missed(self, depths: list[int]) -> float:
        """Return the probability that runs of these depths all miss, conditioning on match count as they share signatures."""
        miss_probs = np.ones(NUM_PERMUTATIONS + 1)
        for depth in set(depths):
            miss_probs *= (1 - self._together(depth)) ** depths.count(depth)
        miss_probs[: self.least_agreement()] = 1
        return float(self._agreements() @ miss_probs)

    def runs_to_add(self, depths: list[int]) -> int:
        """Return the number of additional runs needed, assuming each reaches the greatest planned or observed depth."""
        planned_depths = [max([_PLANNED_DEPTH, *depths])]
        if self.missed(depths + planned_depths * 10_000) > 1 - self.recall:
            raise ValueError(
                f"A recall of {self.recall} cannot be reached at a threshold of {self.threshold}."
            )
        return next(
            num_runs
            for num_runs in range(10_001)
            if self.missed(depths + planned_depths * num_runs) <= 1 - self.recall
        )

    def _agreements(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching signature positions."""
        p = self.threshold
        return np.array(
            [
                math.comb(NUM_PERMUTATIONS, n)
                * p**n
                * (1 - p) ** (NUM_PERMUTATIONS - n)
                for n in range(NUM_PERMUTATIONS + 1)
            ]
        )

    def _together(self, depth: int) -> np.ndarray:
        """Return the collision probability after ``depth`` steps for each match count, working back from the last step."""
        match_rate = np.arange(NUM_PERMUTATIONS + 1) / NUM_PERMUTATIONS
        survival_prob = np.ones(NUM_PERMUTATIONS + 1)
        num_draws, extra_draw_prob = divmod(1 / self.threshold, 1)
        for _ in range(depth):
            collision_prob = survival_prob
            for _ in range(_SPLITS_PER_STEP):
                miss_prob = 1 - match_rate * collision_prob
                collision_prob = 1 - miss_prob**num_draws * (
                    1 - extra_draw_prob + extra_draw_prob * miss_prob
                )
            survival_prob = 1 - (1 - collision_prob) ** _BRANCHING_FACTOR
        return collision_prob


class Candidates(NamedTuple):
    """Candidate ``links`` (``node``, ``other``) between similar sets, and their final ``buckets`` (``node``, ``bucket``)."""

    links: DataFrame
    buckets: DataFrame


def find_candidates(
    sketches: DataFrame,
    recall_model: RecallModel,
    bucket_limit: int,
    workspace: Workspace,
) -> Candidates:
    """Run Chosen Path over ``sketches`` until similar sets share a bucket with the probability ``recall_model`` requires."""
    depths: list[int] = []
    small_buckets, links = [], []
    while num_runs := recall_model.runs_to_add(depths):
        roots = sequence(
            lit(len(depths)).cast("bigint"), lit(len(depths) + num_runs - 1)
        )
        frontier = sketches.select("node", "tokens", explode(roots).alias("path"))
        depth = 0
        while frontier is not None:
            assignments = _drop_singleton_buckets(
                _extend_paths(frontier, recall_model.threshold), workspace
            )
            small_buckets.append(
                assignments.filter(col("count") <= bucket_limit).drop("count")
            )
            large_buckets = assignments.filter(col("count") > bucket_limit).drop(
                "count"
            )
            similar_links, frontier = _split_large_buckets(
                large_buckets, sketches, recall_model.threshold, workspace
            )
            links.append(similar_links)
            depth += 1
        depths += [depth] * num_runs
    all_small_buckets = union_all(small_buckets)
    similar_links = union_all(links)
    return Candidates(
        links=similar_links.unionByName(
            _link_similar_sketches(
                all_small_buckets, sketches, recall_model.least_agreement()
            )
        ),
        buckets=all_small_buckets.unionByName(
            similar_links.withColumnRenamed("other", "bucket").distinct()
        ),
    )


def _extend_paths(frontier: DataFrame, threshold: float) -> DataFrame:
    """Return each set's buckets after one step. Sampling is seeded by ``path``, so sets on a path use the same positions."""
    uniform = pmod(xxhash64("path"), lit(1 << 30)) / (1 << 30)
    token = get(
        "tokens", pmod(xxhash64("path", "draw"), lit(NUM_PERMUTATIONS)).cast("int")
    )
    for _ in range(_SPLITS_PER_STEP):
        draws = frontier.withColumn(
            "draw", explode(lit(list(range(math.ceil(1 / threshold)))))
        )
        sampled = draws.filter(col("draw") + uniform < 1 / threshold)
        frontier = sampled.select(
            "node", "tokens", xxhash64("path", "draw", token).alias("path")
        )
    return frontier.select("node", col("path").alias("bucket"))


def _drop_singleton_buckets(assignments: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep assignments to buckets with more than one set, adding the bucket size as ``count``."""
    bucket_sizes = workspace.save(
        assignments.groupBy("bucket").count().filter("count > 1")
    )
    non_singletons = workspace.save(assignments.join(bucket_sizes, "bucket"))
    workspace.discard(bucket_sizes)
    return non_singletons


def _split_large_buckets(
    large_buckets: DataFrame,
    sketches: DataFrame,
    threshold: float,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame | None]:
    """Return links for buckets with high mean similarity, and the next frontier for the rest (None if there are none)."""
    if large_buckets.isEmpty():
        return large_buckets.limit(0).withColumnRenamed("bucket", "other"), None
    is_similar = _mean_similarity() >= _SIMILARITY_THRESHOLD_FACTOR * threshold
    by_bucket = large_buckets.join(
        disable_broadcast(sketches.select("node", "bits")), "node"
    ).groupBy("bucket")
    bucket_stats = workspace.save(
        by_bucket.agg(F.min("node").alias("other"), is_similar.alias("alike"))
    )
    similar_links = large_buckets.join(bucket_stats.filter("alike"), "bucket").select(
        "node", "other"
    )
    if bucket_stats.filter("NOT alike").isEmpty():
        return similar_links, None
    frontier = large_buckets.join(bucket_stats.filter("NOT alike"), "bucket")
    frontier = frontier.join(
        disable_broadcast(
            split_by_bloom_filter(
                sketches.select("node", "tokens"), frontier, ["node"]
            )[0]
        ),
        "node",
    )
    branches = array(
        *(xxhash64("bucket", lit(branch)) for branch in range(_BRANCHING_FACTOR))
    )
    return similar_links, frontier.select(
        "node", "tokens", explode(branches).alias("path")
    )


def _mean_similarity() -> Column:
    """Return an aggregate estimating mean pairwise similarity. ``bits`` match with probability (1 + similarity) / 2."""
    bit_sums = [f"sum(2 * getbit(bits, {position}) - 1)" for position in range(64)]
    sum_of_squares = aggregate(
        array(*map(expr, bit_sums)), lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    bucket_size = count("*").cast("double")
    return (sum_of_squares / 64 - bucket_size) / (bucket_size * (bucket_size - 1))


def _link_similar_sketches(
    buckets: DataFrame, sketches: DataFrame, min_matches: int
) -> DataFrame:
    """Compare 8-bit signatures within each small bucket and return a spanning forest of pairs reaching ``min_matches``."""

    def compare_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", 4096):
            bucket_ids = batch["bucket"].to_numpy()
            signatures = to_byte_buffer(batch["brief"])[0].reshape(-1, NUM_PERMUTATIONS)
            nodes, node_indices = np.unique(
                batch["node"].to_numpy(), return_inverse=True
            )
            remaining = np.searchsorted(bucket_ids, bucket_ids, "right") - np.arange(
                len(bucket_ids)
            )
            edges = [np.empty((2, 0), np.int64)]
            for offset in range(1, remaining.max()):
                left = np.flatnonzero(remaining > offset)
                left = left[
                    (signatures[left] == signatures[left + offset]).sum(
                        axis=1, dtype=np.uint8
                    )
                    >= min_matches
                ]
                edges.append(node_indices[np.stack([left, left + offset])])
            roots = nodes[
                find_component_roots(len(nodes), np.concatenate(edges, axis=1))
            ]
            yield pa.record_batch({"node": nodes, "other": roots}).filter(
                nodes != roots
            )

    members = buckets.join(disable_broadcast(sketches.select("node", "brief")), "node")
    return (
        members.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(compare_signatures, "node bigint, other bigint")
    )
