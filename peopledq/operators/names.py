"""Name cleansing: trimming, suffixes, casing, surname patterns and consistency flags.

The steps run in a fixed order and each keeps its result in its own column, so
later steps and the step log read an intermediate instead of re-running the
regular expressions.  Everything is one projection over the input: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peopledq.functions import text as X

NAME_FIELDS = ("first_name", "middle_names", "last_name", "known_as")
TRIMMED_FIELDS = ("first_name", "middle_names", "last_name")
VERSION = ("person_id", "effective_start_date", "effective_end_date")


def trim_name(c: str | Column) -> Column:
    """Outer spaces/tabs removed; blank becomes null."""
    return X.blank_to_null(X.trim_ws(c))


def clean_suffix(c: str | Column) -> Column:
    """Null a suffix containing a digit or a space."""
    c = X.col_(c)
    return F.when(~c.rlike("[0-9 ]") | c.isNull(), c)


def case_name(c: str | Column) -> Column:
    """White-space runs collapsed, then title-cased."""
    return X.title_case(X.collapse_ws(c))


def surname_patterns(c: str | Column) -> Column:
    """Collapse spaces, drop spaces around '-' and apostrophes, capitalise after a leading Mc or Mac."""
    c = X.collapse_ws(c)
    c = F.regexp_replace(c, r"[ \t]*([-'])[ \t]*", "$1")
    mac = F.concat(F.substring(c, 1, 3), F.upper(F.substring(c, 4, 1)), c.substr(F.lit(5), F.length(c)))
    mc = F.concat(F.substring(c, 1, 2), F.upper(F.substring(c, 3, 1)), c.substr(F.lit(4), F.length(c)))
    return F.when(c.startswith("Mac"), mac).when(c.startswith("Mc"), mc).otherwise(c)


def name_consistency(first: Column, last: Column, known_as: Column) -> Column:
    """True when known-as is present and matches neither the first name nor initial + last name."""
    ka = F.lower(known_as)
    same_first = F.coalesce(ka == F.lower(first), F.lit(False))
    same_initial = F.coalesce(ka == F.lower(F.concat(F.substring(first, 1, 1), last)), F.lit(False))
    return known_as.isNotNull() & ~same_first & ~same_initial


def with_name_steps(df: DataFrame) -> DataFrame:
    """Add every intermediate of the name cleansing as ``_s<step>_<field>`` columns.

    Step 1 trims first, middle and last names; step 2 cleans the suffix; step 3
    collapses and title-cases first, middle and known-as names and title-cases
    the last name; step 4 applies the surname patterns.  Also adds the two flags.
    """
    out = df.withColumns({f"_s1_{f}": trim_name(f) for f in TRIMMED_FIELDS})
    out = out.withColumn("_s2_suffix", clean_suffix("suffix"))
    out = out.withColumns({
        "_s3_first_name": case_name("_s1_first_name"),
        "_s3_middle_names": case_name("_s1_middle_names"),
        "_s3_last_name": X.title_case("_s1_last_name"),
        "_s3_known_as": case_name(trim_name("known_as")),
    })
    out = out.withColumn("_s4_last_name", surname_patterns("_s3_last_name"))
    out = out.withColumns({
        "_inconsistent": name_consistency(F.col("_s3_first_name"), F.col("_s4_last_name"), F.col("_s3_known_as")),
        "_missing": F.col("_s3_first_name").isNull() | F.col("_s4_last_name").isNull(),
    })
    return out


def clean_names(df: DataFrame, keep: tuple[str, ...] = VERSION) -> DataFrame:
    """Cleansed names with ``has_name_inconsistency`` and ``has_missing_required`` flags."""
    return with_name_steps(df).select(*cleaned_columns(keep))


def cleaned_columns(keep: tuple[str, ...] = VERSION) -> list[str | Column]:
    """The columns of ``clean_names`` over the rows of ``with_name_steps``."""
    return [
        *keep,
        F.col("_s3_first_name").alias("first_name"),
        F.col("_s3_middle_names").alias("middle_names"),
        F.col("_s4_last_name").alias("last_name"),
        F.col("_s3_known_as").alias("known_as"),
        F.col("_s2_suffix").alias("suffix"),
        X.yn(F.col("_inconsistent")).alias("has_name_inconsistency"),
        X.yn(F.col("_missing")).alias("has_missing_required"),
    ]


def _changed(before: str, after: str) -> Column:
    return ~F.col(before).eqNullSafe(F.col(after))


def name_step_counts(df: DataFrame) -> list[tuple[str, str, Column]]:
    """(operation, field, count expression) for each step of the name job, in step order."""
    steps = []
    for f in TRIMMED_FIELDS:
        steps.append(("trim_spaces", f.upper(), F.count_if(_changed(f, f"_s1_{f}"))))
    steps.append(("clean_suffix", "SUFFIX", F.count_if(F.col("suffix").isNotNull() & F.col("_s2_suffix").isNull())))
    for f in TRIMMED_FIELDS:
        steps.append(("standardize_case", f.upper(), F.count_if(_changed(f"_s1_{f}", f"_s3_{f}"))))
    steps.append(("standardize_case", "KNOWN_AS", F.count_if(_changed("known_as", "_s3_known_as"))))
    steps.append(("clean_patterns", "LAST_NAME", F.count_if(_changed("_s3_last_name", "_s4_last_name"))))
    steps.append(("check_consistency", "KNOWN_AS", F.count_if(F.col("_inconsistent"))))
    steps.append(("validate_required", "FIRST_NAME,LAST_NAME", F.count_if(F.col("_missing"))))
    return steps


def optional_name_stats(cleaned: DataFrame) -> DataFrame:
    """How often the optional name fields are filled after cleansing (one row)."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count("middle_names").alias("middle_name_count"),
        F.count("known_as").alias("known_as_count"),
        F.count("suffix").alias("suffix_count"),
    )
