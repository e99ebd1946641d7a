"""Label audits for dimension maintenance and data entry training: spelling variants and failed lookups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    upper,
    when,
)

from medtally.functions.cells import cell_text
from medtally.functions.logic import any_of
from medtally.functions.text import (
    clean_key,
    clean_label,
    month_label,
    normalize_stored_key,
)
from medtally.layouts import Layout
from medtally.operators.lookups import (
    DRUGS,
    Dimension,
    get_referenced_dimensions,
    is_unmatched,
)
from medtally.operators.similarity import fuzzy_join
from medtally.sources.staging import materialize


def cell_spellings(rows: DataFrame) -> DataFrame:
    """Return each distinct cell value with its count and the output of each cleaning rule."""
    cells = rows.select(inline("cells")).filter(isnotnull("text"))
    text = cell_text(struct("kind", "text"))
    return (
        cells.groupBy("kind", "text")
        .agg(count("*").alias("cell_count"))
        .select(
            "kind",
            col("text").alias("raw_text"),
            "cell_count",
            text.alias("cell_text"),
            clean_key(text).alias("key_form"),
            clean_label(text).alias("label_form"),
            month_label(text).alias("month_form"),
        )
    )


def ambiguous_keys(entries: DataFrame, dimension: Dimension) -> DataFrame:
    """Find duplicate lookup keys in a dimension. Records that reference these keys are rejected."""
    match_key, pack_key = (*map(col, dimension.keys), lit(""))[:2]
    return (
        dimension.keyed(entries)
        .groupBy(
            lit(dimension.name).alias("dimension"),
            match_key.alias("match_key"),
            pack_key.alias("pack_key"),
        )
        .agg(
            count("*").alias("entries"),
            F.min(dimension.id).alias("lowest_id"),
            F.max(dimension.id).alias("highest_id"),
        )
        .filter(col("entries") > 1)
    )


def unresolved_labels(
    resolved: DataFrame,
    layouts: Sequence[Layout],
    dimensions: Sequence[Dimension] | None = None,
) -> DataFrame:
    """Return the labels in ``resolved`` that have no dimension match, with record and file counts."""
    dimensions = dimensions or get_referenced_dimensions(layouts)

    def build_unmatched_label(dimension: Dimension) -> Column:
        label, pack_size = (
            *(coalesce(upper(name), lit("")) for name in dimension.labels),
            lit(""),
        )[:2]
        fields = (
            lit(dimension.name).alias("dimension"),
            label.alias("label"),
            pack_size.alias("pack_size"),
        )
        return when(is_unmatched(dimension, layouts), struct(*fields))

    group_cols = ("dimension", "label", "pack_size")
    return (
        resolved.filter(
            any_of(is_unmatched(dimension, layouts) for dimension in dimensions)
        )
        .select("file_name", inline(array(*map(build_unmatched_label, dimensions))))
        .filter(isnotnull("dimension"))
        .groupBy(*group_cols, "file_name")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("record_count"),
            count("*").alias("file_count"),
            F.min("file_name").alias("first_file"),
        )
    )


def suggest_drug_matches(
    unresolved: DataFrame, catalog: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Match unresolved drug labels to the nearest catalogue entry of the same pack size, within ``max_edits``."""
    unmatched_drugs = unresolved.filter(
        (col("dimension") == DRUGS.name) & (col("label") != "")
    )
    unmatched_drugs = materialize(
        unmatched_drugs.select("label", "pack_size", "record_count")
    )
    entries = catalog.withColumns(
        {label: normalize_stored_key(label) for label in DRUGS.labels}
    )
    best_matches = (
        fuzzy_join(
            unmatched_drugs, "label", entries, "drug_name", ["pack_size"], max_edits
        )
        .groupBy("label", "pack_size")
        .agg(F.min(struct("distance", "drug_id")).alias("nearest"))
    )
    suggestions = unmatched_drugs.join(best_matches, ["label", "pack_size"], "left")
    return suggestions.select(
        "label", "pack_size", "record_count", "nearest.drug_id", "nearest.distance"
    )


def frequent_bad_values(records: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find values that account for at least ``min_support`` of the measure cells that fail integer parsing.

    Uses a single-pass, fixed-size frequent-items sketch with an error well below ``min_support / 4``.
    All values that meet the threshold are returned, and none with a frequency below half of it.
    """
    top_k = math.ceil(2 / min_support)
    max_tracked = math.ceil(100 / min_support)
    sketch = records.filter(isnotnull("total_text") & isnull("total")).agg(
        count("*").alias("bad_cells"),
        expr(f"approx_top_k(total_text, {top_k}, {max_tracked})").alias("top"),
    )
    values = sketch.select("bad_cells", inline("top").alias("bad_text", "record_count"))
    return values.filter(
        col("record_count") >= 0.75 * min_support * col("bad_cells")
    ).drop("bad_cells")
