"""Edit-distance similarity join that avoids comparing all pairs.

If two strings are at most k edits apart and one is split into k + 1 segments, at least one segment appears
unchanged in the other at a nearby offset. An equi-join on segments therefore generates candidates with no
false negatives (Li et al., "Pass-Join: A Partition-based Method for Similarity Joins", 2011).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, length, levenshtein, lit

from medtally.operators.joins import skew_safe_join

_SEGMENT_KEY = ("_length", "_piece_no", "_piece")


def fuzzy_join(
    probe_df: DataFrame,
    probe_col: str,
    lookup_df: DataFrame,
    lookup_col: str,
    on: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Join rows that match exactly on the ``on`` columns and whose strings are at most ``max_edits`` apart.

    Adds the Levenshtein ``distance``. Pairs are not deduplicated: each appears once per matching segment.
    """
    num_segments = max_edits + 1
    segments = lookup_df.select(
        "*", explode(lit(list(range(num_segments)))).alias("_piece_no")
    )
    segments = segments.withColumn("_length", length(lookup_col)).withColumn(
        "_piece", _extract_segment(lookup_col, num_segments, lit(0))
    )

    # Prune the offsets: at least one unchanged segment has no more edits on each side than segments on that side.
    offsets_sql = ", ".join(
        f"struct({length_diff} AS _extra, {segment_no} AS _piece_no, {shift} AS _shift)"
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_no in range(num_segments)
        for shift in range(-segment_no, segment_no + 1)
        if abs(length_diff - shift) <= max_edits - segment_no
    )
    probe_segments = (
        probe_df.selectExpr("*", f"inline(array({offsets_sql}))")
        .withColumn("_length", length(probe_col) - col("_extra"))
        .withColumn("_piece", _extract_segment(probe_col, num_segments, col("_shift")))
    )
    pairs = skew_safe_join(probe_segments, segments, [*on, *_SEGMENT_KEY]).drop(
        *_SEGMENT_KEY, "_extra", "_shift"
    )
    return pairs.withColumn("distance", levenshtein(probe_col, lookup_col)).filter(
        col("distance") <= max_edits
    )


def _extract_segment(text_col: str, num_segments: int, shift: Column) -> Column:
    """Extract segment ``_piece_no`` of ``text_col``, using the bounds for a string of ``_length`` offset by ``shift``."""
    start, end = (
        expr(f"CAST((_piece_no + {boundary}) * _length DIV {num_segments} AS int)")
        for boundary in (0, 1)
    )
    return col(text_col).substr(start + shift + 1, end - start)
