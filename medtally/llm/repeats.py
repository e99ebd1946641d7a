"""Exact substring deduplication using suffix arrays and longest previous factors.

A suffix array for a whole corpus is too large for one machine. However, suffixes that share their first
``min_bytes`` have the same anchor (see ``suffix_arrays``), so it can be partitioned by anchor into independent buckets:

1. Count anchors. Windows whose anchor occurs only once are unique, which filters out most of the text.
2. Extract the text around each remaining anchor as a fragment, and deduplicate identical fragments.
3. Split buckets with too many distinct fragments using longer anchors, up to the full window.
4. Sort each bucket's suffixes. A longest previous factor of at least ``min_bytes`` marks a later occurrence.

Hashes are only used to group candidates. Duplicates are always confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    inline,
    isnull,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from medtally.llm.arrays import to_struct_array, rebatch_by_key
from medtally.llm.frames import (
    Workspace,
    checkpoint_result,
    map_text_batches,
    row_key,
    with_struct_fields,
    left_join_by_key,
)
from medtally.llm.suffix_arrays import (
    ANCHORED_RUNS_SCHEMA,
    FIRST,
    LATER,
    UNIQUE,
    anchored_runs,
    classify_windows,
)
from medtally.operators.joins import disable_broadcast, split_by_bloom_filter, union_all

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_MAX_WINDOWS_PER_ANCHOR = 100


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    bucket_fragments: int = 512,
) -> DataFrame:
    """Remove duplicate substrings from ``docs``, keeping the first occurrence only if ``keep_first`` is set.

    Adds the columns from ``find_duplicate_substrings``, the ``removed`` spans and the remaining bytes as ``kept``.
    ``text`` is replaced with those bytes, using U+FFFD where a removal splits a multibyte character.
    """
    df = find_duplicate_substrings(docs, min_bytes, bucket_fragments)
    df = df.withColumn("removed", col("later_copies" if keep_first else "repeats"))
    df = df.withColumn("kept", _slice_outside_spans(_text_as_binary(), col("removed")))
    valid_text = array_join(
        transform("kept", lambda segment: make_valid_utf8(segment)), ""
    )
    return df.withColumns(
        {
            "text": when(size("removed") > 0, valid_text).otherwise(col("text")),
            "kept": array_join("kept", "").cast("binary"),
        }
    )


def find_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, bucket_fragments: int = 512
) -> DataFrame:
    """Annotate ``docs`` with the maximal UTF-8 byte spans (``end`` exclusive) covered by duplicate substrings.

    ``repeats`` covers every substring of length ``min_bytes`` that also occurs elsewhere, in the same document or
    another; ``later_copies`` covers those that also occur earlier, ordered by ``doc_id`` (nulls first) and offset.
    Matches never cross document boundaries, so null, empty and short texts have no spans. Rows with identical id
    and text are duplicates of each other, but neither counts as the later copy. Each task sorts about
    ``bucket_fragments`` fragments at a time, which bounds memory usage without affecting the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    texts = docs.select(row_key().alias("key"), _text_as_binary().alias("content"))
    anchor_lengths = _anchor_lengths(min_bytes)
    with Workspace(docs.sparkSession) as workspace:
        candidates = workspace.save(
            _find_duplicate_anchor_runs(texts, min_bytes, anchor_lengths[0], workspace)
        )
        candidate_texts = split_by_bloom_filter(texts, candidates, ["key"])[0].join(
            disable_broadcast(candidates), "key"
        )
        fragments = _split_into_fragments(
            candidate_texts.withColumns({"start": lit(0), "copies": lit(1)}), min_bytes
        )
        buckets = _split_oversized_buckets(
            fragments, min_bytes, anchor_lengths[1:], bucket_fragments, workspace
        )
        spans = checkpoint_result(
            _windows_to_spans(
                candidates,
                _find_first_occurrences(buckets, min_bytes, bucket_fragments),
                min_bytes,
            )
        )
    joined = left_join_by_key(docs, disable_broadcast(spans), row_key())
    return joined.withColumns(
        {
            name: coalesce(name, array().cast(_SPANS_SCHEMA))
            for name in ("repeats", "later_copies")
        }
    )


def _text_as_binary() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _anchor_lengths(window: int) -> list[int]:
    """Return increasing anchor lengths, ending at the window size. Longer anchors produce smaller buckets."""
    slack = min(window // 2, _MAX_WINDOWS_PER_ANCHOR)
    return sorted({window - slack, window - slack // 10, window})


def _compute_anchored_runs(window: int, anchor_length: int) -> Column:
    return map_text_batches(
        partial(anchored_runs, window=window, anchor_length=anchor_length),
        ANCHORED_RUNS_SCHEMA,
        col("content"),
    )


def _find_duplicate_anchor_runs(
    texts: DataFrame, window: int, anchor_length: int, workspace: Workspace
) -> DataFrame:
    """Return each document's ``runs`` of windows whose anchor occurs more than once."""
    runs = texts.select("key", inline(_compute_anchored_runs(window, anchor_length)))
    duplicate_anchors = workspace.save(
        runs.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidate_runs = runs.join(
        disable_broadcast(duplicate_anchors), "anchor", "left_semi"
    )
    return candidate_runs.groupBy("key").agg(
        collect_set(struct("anchor", "start", "windows")).alias("runs")
    )


def _split_into_fragments(df: DataFrame, window: int) -> DataFrame:
    """Extract a fragment of ``content`` for each entry in ``runs`` and deduplicate, keeping the earliest position."""

    def extract_fragment(run: Column) -> Column:
        content = substring("content", run.start + 1, run.windows + window - 1)
        return struct(
            run.anchor.alias("anchor"),
            content.alias("content"),
            run.start.alias("offset"),
        )

    fragments = df.select(
        "key", "start", "copies", inline(transform("runs", extract_fragment))
    )
    position = struct("key", (col("start") + col("offset")).alias("start"))
    deduped = fragments.groupBy("anchor", "content").agg(
        F.min(position).alias("place"), F.sum("copies").alias("copies")
    )
    return deduped.select("anchor", "content", "place.*", "copies")


def _split_oversized_buckets(
    fragments: DataFrame,
    window: int,
    anchor_lengths: list[int],
    limit: int,
    workspace: Workspace,
) -> DataFrame:
    """Recursively split buckets with more than ``limit`` fragments, and flag single-fragment buckets as ``alone``."""
    fragments = workspace.save(fragments)
    bucket_sizes = workspace.save(
        fragments.groupBy("anchor").count().filter("count > 1")
    )
    with_sizes = fragments.join(bucket_sizes, "anchor", "left").withColumn(
        "alone", isnull("count")
    )
    is_oversized = coalesce("count", lit(1)) > limit
    if not anchor_lengths or bucket_sizes.filter(is_oversized).isEmpty():
        return with_sizes
    to_split = fragments.join(bucket_sizes.filter(is_oversized), "anchor", "left_semi")
    subfragments = _split_into_fragments(
        to_split.withColumn("runs", _compute_anchored_runs(window, anchor_lengths[0])),
        window,
    )
    return union_all(
        [
            with_sizes.filter(~is_oversized),
            _split_oversized_buckets(
                subfragments, window, anchor_lengths[1:], limit, workspace
            ),
        ]
    )


def _find_first_occurrences(
    buckets: DataFrame, window: int, batch_size: int
) -> DataFrame:
    """Return the runs of windows that have no earlier occurrence, with their ``state``."""

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor", batch_size):
            row_ids, offset, windows, state = classify_windows(
                batch["content"], batch["copies"].to_numpy(), window
            )
            start = batch["start"].to_numpy()[row_ids] + offset
            runs = {
                "start": start.astype(np.int32),
                "windows": windows.astype(np.int32),
                "state": state,
            }
            yield pa.record_batch({"key": batch["key"].take(row_ids), **runs}).filter(
                state != LATER
            )

    singleton_runs = buckets.filter("alone").select(
        "key",
        "start",
        (length("content") - window + 1).alias("windows"),
        when(col("copies") > 1, FIRST).otherwise(UNIQUE).alias("state"),
    )
    shared_buckets = buckets.filter("NOT alone").select(
        "anchor", "key", "start", "content", "copies"
    )
    shared_buckets = shared_buckets.repartition("anchor").sortWithinPartitions(
        "anchor", "key", "start"
    )
    return singleton_runs.unionByName(
        shared_buckets.mapInArrow(
            classify_partition, singleton_runs.schema.toNullable()
        )
    )


def _windows_to_spans(
    candidates: DataFrame, first_occurrences: DataFrame, window: int
) -> DataFrame:
    """Convert each document's windows to byte spans. Candidates not in ``first_occurrences`` are later copies."""
    candidate_runs = (
        candidates.select("key", inline("runs"))
        .drop("anchor")
        .withColumn("state", lit(LATER))
    )
    runs = sort_array(collect_list(array("state", "start", "windows")))
    runs_by_doc = (
        candidate_runs.unionByName(first_occurrences)
        .groupBy("key")
        .agg(flatten(runs).alias("runs"))
    )

    def build_spans(documents: pa.Array) -> pa.Array:
        repeats, later_copies = [], []
        for document in documents:
            runs = document.values.to_numpy().reshape(-1, 3)
            states = np.full((runs[:, 1] + runs[:, 2]).max(), UNIQUE, np.int8)
            for state, start, windows in runs.tolist():
                states[start : start + windows] = state
            repeats.append(_merge_marked_windows(states != UNIQUE, window))
            later_copies.append(_merge_marked_windows(states == LATER, window))
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return to_struct_array(
            repeats=pa.array(repeats, spans_type),
            later_copies=pa.array(later_copies, spans_type),
        )

    spans_col = arrow_udf(
        build_spans, f"struct<repeats: {_SPANS_SCHEMA}, later_copies: {_SPANS_SCHEMA}>"
    )("runs")
    return with_struct_fields(runs_by_doc, spans_col).drop("runs")


def _merge_marked_windows(mask: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge the windows selected by ``mask`` into maximal byte spans."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    starts = edges[0::2]
    ends = edges[1::2] + window - 1
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return list(zip(starts[is_gap[:-1]].tolist(), ends[is_gap[1:]].tolist()))


def _slice_outside_spans(content: Column, spans: Column) -> Column:
    """Return the segments before, between and after ``spans``, as strings that may not be valid UTF-8."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(content)))

    def slice_segments(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    # Bind the content to a lambda variable so the text is cast to binary once rather than once per segment.
    return transform(array(content), slice_segments)[0]
