"""Dimension lookups that resolve the codes and names in reports to ids."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    lower,
    rtrim,
    struct,
    upper,
    when,
)

from medtally.functions.logic import any_of
from medtally.functions.text import drug_label
from medtally.layouts import Layout
from medtally.operators.joins import skew_safe_join
from medtally.operators.reshape import unpivot
from medtally.operators.sheets import distinct_field_names
from medtally.operators.validation import (
    AMBIGUOUS_KEY,
    UNRESOLVED_KEY,
    validate_records,
)
from medtally.tables import COUNTY, DRUG, FACILITY, REGIMEN, Table


@dataclass(frozen=True)
class Dimension:
    """A dimension table that reports reference by its natural key, ``labels``, case-normalized with ``fold``."""

    name: str
    table: Table
    labels: tuple[str, ...]
    fold: Callable[[Column | str], Column] = upper

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def matches(self) -> str:
        """Name of the column that holds a lookup's match count."""
        return f"{self.name}_matches"

    @property
    def keys(self) -> list[str]:
        """Names of the normalized join key columns."""
        return [f"{label}_key" for label in self.labels]

    def keyed(self, dimension_df: DataFrame) -> DataFrame:
        """Drop rows with a null label and add case-normalized join keys with trailing spaces trimmed."""
        keys = {
            key: self.fold(rtrim(label)) for key, label in zip(self.keys, self.labels)
        }
        return dimension_df.dropna(subset=list(self.labels)).withColumns(keys)

    def index(self, dimension_df: DataFrame) -> DataFrame:
        """Build a lookup index with one row per key: its match count and its id, or null if ambiguous."""
        match_count = count("*")
        unique_id = when(match_count == 1, F.min(self.id))
        return (
            self.keyed(dimension_df)
            .groupBy(self.keys)
            .agg(unique_id.alias(self.id), match_count.alias(self.matches))
        )

    def index_with_newcomers(
        self, existing_df: DataFrame, new_df: DataFrame, by_arrival: bool
    ) -> DataFrame:
        """Build a lookup index over existing and new entries. New keys must be unique across both inputs.

        With ``by_arrival``, a new entry is visible only to the file that introduced it and to later files.
        """
        known_from = (
            [struct("arrived_at", "file_name").alias("known_from")]
            if by_arrival
            else []
        )
        new_index_df = self.keyed(new_df).select(
            *self.keys, self.id, lit(1).alias(self.matches), *known_from
        )
        return self.index(existing_df).unionByName(
            new_index_df, allowMissingColumns=True
        )

    def look_up(self, records: DataFrame, index_df: DataFrame) -> DataFrame:
        """Add the dimension id and match count, both null if unmatched. No record is dropped or duplicated."""
        keyed_df = records.withColumns(
            {key: self.fold(label) for key, label in zip(self.keys, self.labels)}
        )
        return skew_safe_join(keyed_df, index_df, self.keys, "left").drop(*self.keys)


FACILITIES = Dimension("facility", FACILITY, ("mflcode",))
COUNTIES = Dimension("county", COUNTY, ("county_name",), lower)
REGIMENS = Dimension("regimen", REGIMEN, ("regimen_code",))
DRUGS = Dimension("drug", DRUG, ("drug_name", "pack_size"))
DIMENSIONS = {
    dimension.name: dimension for dimension in (FACILITIES, COUNTIES, REGIMENS, DRUGS)
}


def drug_catalog(
    drugs: DataFrame, generics: DataFrame, formulations: DataFrame
) -> DataFrame:
    """Return each drug's name and pack size as used in reports. Drugs missing a generic or formulation are dropped."""
    joined_df = skew_safe_join(
        skew_safe_join(drugs, generics, ["generic_id"]),
        formulations,
        ["formulation_id"],
    )
    parts = map(col, ("generic_name", "abbreviation", "strength", "formulation_name"))
    return joined_df.select(
        "drug_id",
        drug_label(*parts).alias("drug_name"),
        col("packsize").alias("pack_size"),
    )


def get_referenced_dimensions(layouts: Sequence[Layout]) -> list[Dimension]:
    """Return the dimensions referenced by the given cross-tab layouts."""
    return [
        DIMENSIONS[name]
        for name in distinct_field_names(layout.table.dimensions for layout in layouts)
    ]


def is_unmatched(dimension: Dimension, layouts: Sequence[Layout]) -> Column:
    """Return true where a record's target requires ``dimension`` and the lookup found no match."""
    targets = [
        layout.target for layout in layouts if dimension.name in layout.table.dimensions
    ]
    return isnull(dimension.matches) & col("target").isin(targets)


def resolve_records(
    rows: DataFrame,
    layouts: Sequence[Layout],
    indexes: Mapping[str, DataFrame],
    blank_as_zero: bool = False,
    keep_unresolved: bool = False,
    outlines: DataFrame | None = None,
) -> DataFrame:
    """Unpivot and validate the cross-tabs and resolve their dimension ids. ``reason`` is null for valid records.

    ``indexes`` holds a ``Dimension.index`` for each dimension that the layouts reference.
    With ``keep_unresolved``, a record with an unmatched key is valid and has null for that id.
    """
    dimensions = get_referenced_dimensions(layouts)

    def add_dimension_ids(df: DataFrame) -> DataFrame:
        for dimension in dimensions:
            if dimension.labels[0] in df.columns:
                df = dimension.look_up(df, indexes[dimension.name])
                df = _mask_future_entries(df, dimension)
        return df

    records = validate_records(
        unpivot(rows, layouts, add_dimension_ids, outlines), layouts, blank_as_zero
    )
    lookup_error = when(
        any_of(col(dimension.matches) > 1 for dimension in dimensions), AMBIGUOUS_KEY
    )
    if not keep_unresolved:
        lookup_error = lookup_error.when(
            any_of(is_unmatched(dimension, layouts) for dimension in dimensions),
            UNRESOLVED_KEY,
        )
    return records.withColumn("reason", coalesce("reason", lookup_error))


def _mask_future_entries(df: DataFrame, dimension: Dimension) -> DataFrame:
    if "known_from" not in df.columns:
        return df
    is_visible = isnull("known_from") | (
        col("known_from") <= struct("arrived_at", "file_name")
    )
    masked_cols = {
        name: when(is_visible, col(name)) for name in (dimension.id, dimension.matches)
    }
    return df.withColumns(masked_cols).drop("known_from")
