"""Email validation: format, lower-casing, cross-person duplicates and status.

Duplicate detection is an aggregate per lower-cased address (min and max
person) joined back to the rows.  The address column is skewed by design (one
placeholder address can hold a tenth of all rows), so the join back is a
``salted_join`` driven by the per-address row counts the aggregate already
produces: no extra pass, and no task receives a hot address whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peopledq.functions import patterns as P
from peopledq.functions.skew import ROWS, salted_join
from peopledq.functions.text import yn

ADDR_KEY = "_addr"


def address_stats(emails: DataFrame) -> DataFrame:
    """Per non-null lower-cased address: rows, and smallest and largest non-null person."""
    return (
        emails.where(F.col("email_address").isNotNull())
        .groupBy(F.lower("email_address").alias(ADDR_KEY))
        .agg(
            F.count(F.lit(1)).alias(ROWS),
            F.min("person_id").alias("_min_person"),
            F.max("person_id").alias("_max_person"),
        )
    )


def validate_emails(emails: DataFrame, *, salts: int = 32) -> DataFrame:
    """Format flag, lower-cased address, duplicate flag, status and domain for each row.

    ``is_duplicate`` is 'Y' when a different non-null person holds the same
    lower-cased address; rows without a person are never duplicates.
    """
    stats = address_stats(emails)
    keyed = emails.withColumn(ADDR_KEY, F.lower("email_address"))
    joined = salted_join(
        keyed,
        stats.select(ADDR_KEY, "_min_person", "_max_person"),
        [ADDR_KEY],
        "left",
        salt_by=["email_address_id", "person_id"],
        key_counts=stats.select(ADDR_KEY, ROWS),
        salts=salts,
    )
    valid_format = F.col("email_address").isNull() | F.col("email_address").rlike(P.EMAIL)
    duplicate = (
        F.col("person_id").isNotNull()
        & F.col(ADDR_KEY).isNotNull()
        & (F.col("_min_person") != F.col("_max_person"))
    )
    lowered = F.col(ADDR_KEY)
    out = joined.select(
        *[c for c in emails.columns if c != "email_address"],
        F.col("email_address").alias("_original_address"),
        lowered.alias("email_address"),
        yn(valid_format).alias("is_valid_format"),
        yn(duplicate).alias("is_duplicate"),
    )
    return out.withColumns({
        "email_status": F.when(F.col("is_valid_format") == "N", "INVALID")
        .when(F.col("is_duplicate") == "Y", "DUPLICATE")
        .otherwise("VALID"),
        "email_domain": F.when(
            F.col("email_address").contains("@"), F.substring_index("email_address", "@", -1)
        ),
    })


def email_status_with_domains(validated: DataFrame, allowed_domains: Sequence[str]) -> DataFrame:
    """Status with a domain policy: valid, unduplicated addresses outside the list are NON_STANDARD_DOMAIN."""
    allowed = list(allowed_domains)
    status = (
        F.when(F.col("is_valid_format") == "N", "INVALID")
        .when(F.col("is_duplicate") == "Y", "DUPLICATE")
        .when(F.col("email_domain").isNull() | ~F.col("email_domain").isin(allowed), "NON_STANDARD_DOMAIN")
        .otherwise("VALID")
    )
    return validated.select("email_address_id", "email_address", "email_domain", status.alias("email_status"))


def duplicate_email_groups(emails: DataFrame) -> DataFrame:
    """Addresses (lower-cased) held by two or more people, most frequent first."""
    return (
        emails.where(F.col("email_address").isNotNull())
        .groupBy(F.lower("email_address").alias("email_address"))
        .agg(
            F.count(F.lit(1)).alias("occurrence_count"),
            F.count_distinct("person_id").alias("distinct_people"),
        )
        .where(F.col("distinct_people") >= 2)
        .orderBy(F.col("occurrence_count").desc(), F.col("email_address").asc())
    )


EMAIL_COLUMNS = (
    "email_address_id", "person_id", "email_address", "is_valid_format", "is_duplicate", "email_status", "email_domain",
)
