"""Select the listed facilities to add to the register, and assign their subcounties and ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from medtally.operators.dedupe import first_wins
from medtally.operators.joins import skew_safe_join, union_all
from medtally.operators.lookups import COUNTIES, FACILITIES
from medtally.operators.outcomes import INSERTED, REJECTED, SKIPPED
from medtally.operators.validation import (
    AMBIGUOUS_KEY,
    TOO_LONG,
    UNRESOLVED_KEY,
    is_too_long,
)
from medtally.sources.staging import materialize
from medtally.tables import ARRIVAL_ORDER


def validate_listings(
    listings: DataFrame, register: DataFrame, counties: DataFrame
) -> DataFrame:
    """Look up each listing's code and county, and add any rejection ``reason`` independent of other listings."""
    enriched = FACILITIES.look_up(listings, FACILITIES.index(register))
    enriched = COUNTIES.look_up(enriched, COUNTIES.index(counties))
    reason = (
        when(is_too_long(listings), TOO_LONG)
        .when(coalesce("mflcode", lit("")) == "", UNRESOLVED_KEY)
        .when(col(FACILITIES.matches) > 1, AMBIGUOUS_KEY)
    )
    return enriched.withColumn("reason", reason)


def select_new_facilities(validated: DataFrame) -> DataFrame:
    """Return the earliest valid listing for each code that is not in the register."""
    eligible = validated.filter(_has_new_code() & ~_has_ambiguous_county())
    return first_wins(
        eligible.select("mflcode", *ARRIVAL_ORDER, "facility_name", "county_id"),
        ["mflcode"],
    )


def with_listing_outcome(validated: DataFrame) -> DataFrame:
    """Add the ``outcome`` and final ``reason`` to each validated listing.

    A listing with an ambiguous county is rejected only while its code is unregistered. Once an earlier
    listing has registered the code, the county is ignored.
    """
    position = struct(*ARRIVAL_ORDER)
    registered_at = col("registered_at")
    registered = select_new_facilities(validated).select(
        "mflcode", position.alias("registered_at")
    )
    candidates = skew_safe_join(
        validated.filter(_has_new_code()), registered, ["mflcode"], "left"
    )
    reason = when(registered_at.isNull() | (position < registered_at), AMBIGUOUS_KEY)
    all_listings = union_all(
        [candidates.withColumn("reason", reason), validated.filter(~_has_new_code())]
    )
    outcome = (
        when(isnotnull("reason"), REJECTED)
        .when(position == registered_at, INSERTED)
        .otherwise(SKIPPED)
    )
    return all_listings.withColumn("outcome", outcome).drop("registered_at")


def default_subcounties(subcounties: DataFrame) -> DataFrame:
    """Return each county's lowest ``subcounty_id``, the default for new facilities since listings specify none."""
    with_county = subcounties.filter(col("county_id").isNotNull())
    return with_county.groupBy("county_id").agg(
        F.min("subcounty_id").alias("subcounty_id")
    )


def assign_subcounties(facilities: DataFrame, subcounties: DataFrame) -> DataFrame:
    """Add ``subcounty_id``, which is null if the county is unknown or has no subcounty."""
    return skew_safe_join(
        facilities, default_subcounties(subcounties), ["county_id"], "left"
    )


def hashed_id(code: Column, attempt: Column) -> Column:
    """Hash a code to an id of at least 2**62, far above sequential ids and orphaned foreign keys in old facts."""
    return shiftrightunsigned(xxhash64(code, attempt), 2) + 2**62


def assign_facility_ids(
    facilities: DataFrame,
    register: DataFrame,
    make_id: Callable[[Column, Column], Column] = hashed_id,
) -> DataFrame:
    """Assign a unique ``facility_id`` to each new code.

    The id is a hash of the code, so it needs no counter and does not depend on how reports are batched
    into runs. In the rare event of a collision, the affected codes are rehashed.
    """
    candidate_id = make_id(col("mflcode"), col("attempt"))
    facilities = facilities.withColumn("attempt", lit(0))
    while True:
        facilities = facilities.withColumn("facility_id", candidate_id)
        ids = facilities.select("facility_id").unionByName(
            register.select("facility_id")
        )
        collisions = (
            ids.groupBy("facility_id")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        if (
            collisions.isEmpty()
            or facilities.join(collisions, "facility_id", "left_semi").isEmpty()
        ):
            return facilities.drop("attempt")
        next_attempt = col("attempt") + isnotnull("holders").cast("int")
        retried = facilities.join(collisions, "facility_id", "left").withColumn(
            "attempt", next_attempt
        )
        facilities = materialize(retried.drop("holders"))


def _has_new_code() -> Column:
    return isnull("reason") & isnull(FACILITIES.matches)


def _has_ambiguous_county() -> Column:
    return coalesce(COUNTIES.matches, lit(0)) > 1
