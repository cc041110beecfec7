"""Data quality audits for archives that pass validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from orebook.functions.text import concat_matching_labels
from orebook.operators.dedup import keep_last
from orebook.operators.sequences import forward_fill
from orebook.plans.claims.cleaning import clean_claims
from orebook.register import ARCHIVE_KEY, CLAIM_KEY, CLEAN_FIELDS, VERSION_KEY
from orebook.runtime import materialize

# A state's record count rarely drops by this fraction between consecutive versions.
SHRINKAGE_THRESHOLD = 0.25


def archive_shrinkage(
    validated: DataFrame, min_loss: float = SHRINKAGE_THRESHOLD
) -> DataFrame:
    """Find valid versions with at least the fraction `min_loss` fewer records than the previous.

    An export truncated at the source is still a well-formed file, and loading it would remove most
    of a state from the register. Archives of the same version are deduplicated to the one that a
    refresh would load.
    """
    valid_archives = validated.filter("status = 'ok'").select(
        *VERSION_KEY, "archive_id", "n_live"
    )
    with_previous = forward_fill(
        materialize(keep_last(valid_archives, VERSION_KEY, ["archive_id"])),
        "previous",
        struct("modified_at", "n_live"),
        keys=ARCHIVE_KEY,
        order=["modified_at"],
        period=col("modified_at").cast("date"),
    )
    return with_previous.selectExpr(
        *VERSION_KEY,
        "archive_id",
        "n_live AS n_records",
        "previous.modified_at AS previous_at",
        "previous.n_live AS n_previous",
        "1 - try_divide(n_live, previous.n_live) AS lost_share",
    ).filter(col("lost_share") >= min_loss)


def site_conflicts(records: DataFrame) -> DataFrame:
    """Find claims whose raw records conflict across sites, and list the columns that differ.

    The register publishes only the version from the lowest `site_id`, which hides the conflict.
    """
    value_columns = [name for name in CLEAN_FIELDS if name not in CLAIM_KEY]
    return (
        clean_claims(records, order=["rec"], within=["site_id"])
        .groupBy(*CLAIM_KEY)
        .agg(
            count("*").alias("n_sites"),
            F.min("site_id").alias("published_site_id"),
            concat_matching_labels(
                {name: _has_conflicting_values(name) for name in value_columns}
            ).alias("differing_columns"),
        )
        .filter("differing_columns IS NOT NULL")
    )


def _has_conflicting_values(column: str) -> Column:
    """Check whether a column has multiple distinct values in a group, counting null as a value."""
    return (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1)
