"""Cluster facilities by regimen mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from medtally.analytics.figures import patient_figures
from medtally.operators.joins import skew_safe_join
from medtally.operators.ordering import with_running_sum
from medtally.sources.staging import materialize


def segment_facilities(
    patient_totals: DataFrame, year: int, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign a segment to each facility with patients in ``year``, using k-means on its regimen shares.

    k-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` seeded runs is used.
    """
    features = materialize(regimen_shares(patient_totals, year))
    if features.isEmpty():
        return features.select("facility_id", "patient_months", lit(0).alias("segment"))
    kmeans = KMeans(
        k=num_segments, featuresCol="mix", predictionCol="segment", maxIter=50
    )
    models = (kmeans.setSeed(seed).fit(features) for seed in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select(
        "facility_id", "patient_months", "segment"
    )


def regimen_shares(patient_totals: DataFrame, year: int) -> DataFrame:
    """Return each facility's ``patient_months`` in ``year`` and their shares by regimen as the vector ``mix``.

    Each regimen has its own index. The vector is sparse, so it stores only the regimens a facility uses.
    """
    yearly_totals = materialize(
        patient_figures(patient_totals.filter(col("period_year") == year))
        .filter(col("patients") > 0)
        .groupBy("facility_id", "regimen_id")
        .agg(F.sum("patients").alias("patients"))
    )
    regimen_indices = with_running_sum(
        yearly_totals.select("regimen_id").distinct(),
        [],
        ["regimen_id"],
        lit(1),
        "place",
    )
    entry = struct((col("place") - 1).cast("int").alias("place"), "patients")
    by_facility = (
        skew_safe_join(yearly_totals, regimen_indices, ["regimen_id"])
        .groupBy("facility_id")
        .agg(
            F.sum("patients").alias("patient_months"),
            sort_array(collect_list(entry)).alias("entries"),
        )
    )
    shares = transform(
        "entries.patients", lambda patients: patients / col("patient_months")
    )
    mix_vector = _sparse_vector(regimen_indices.count(), col("entries.place"), shares)
    return by_facility.select("facility_id", "patient_months", mix_vector.alias("mix"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column through a JSON round trip, since no built-in function creates one."""
    header_fields = lit(0).alias("type"), lit(size).alias("size")
    vector_struct = struct(
        *header_fields, indices.alias("indices"), values.alias("values")
    )
    return from_json(
        to_json(struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    ).vector
