"""Birth-date validation: integrity, plausibility, transposed and century-shifted dates, age bands.

One ordered ``when`` chain decides the status (the first rule that applies
wins), with the fractional age computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peopledq.functions.dates import age_fraction, date_lit, to_date
from peopledq.functions.text import is_blank

# Age bands in order: (label, lower bound inclusive); the last band is open-ended.
AGE_BANDS = (
    ("Under 20", None), ("20-29", 20), ("30-39", 30), ("40-49", 40), ("50-59", 50), ("60-69", 60), ("70+", 70),
)

STATUS_ORDER = (
    "NULL", "TRANSPOSED", "INVALID", "FUTURE", "CENTURY_ERROR", "IMPLAUSIBLE", "WARNING", "SENIOR",
    "CROSS_ERROR", "CROSS_WARNING", "VALID",
)

MESSAGES = {
    "NULL": "Date of birth is missing",
    "TRANSPOSED": "Day and month appear transposed",
    "INVALID": "Date of birth is not a valid date or is out of range",
    "FUTURE": "Date of birth is in the future",
    "CENTURY_ERROR": "Date of birth appears to be a century out",
    "IMPLAUSIBLE": "Age is over 110",
    "WARNING": "Age is under 16",
    "SENIOR": "Age is over 67",
    "CROSS_ERROR": "Started before being born",
    "CROSS_WARNING": "Under 16 at start date",
    "VALID": "Valid date of birth",
}


def transposed_date(raw: Column, as_of) -> Column:
    """The swapped date when ``raw`` is yyyy-MM-dd with month 13-31 and day 1-12 and the swap exists."""
    shaped = raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    year = F.substring(raw, 1, 4).try_cast("int")
    month = F.substring(raw, 6, 2).try_cast("int")
    day = F.substring(raw, 9, 2).try_cast("int")
    swapped = F.try_to_date(
        F.concat(F.substring(raw, 1, 4), F.lit("-"), F.substring(raw, 9, 2), F.lit("-"), F.substring(raw, 6, 2)),
        "yyyy-MM-dd",
    )
    ok = (
        shaped
        & month.between(13, 31)
        & day.between(1, 12)
        & year.between(1900, to_date(as_of).year)
    )
    return F.when(ok, swapped)


def age_band(age_years: Column) -> Column:
    """Label of the band holding ``age_years``: the highest band whose lower bound it reaches."""
    bounded = [(label, lower) for label, lower in AGE_BANDS if lower is not None]
    expr = None
    for label, lower in reversed(bounded):
        expr = F.when(age_years >= lower, label) if expr is None else expr.when(age_years >= lower, label)
    return expr.otherwise(AGE_BANDS[0][0])


def with_dob_status(
    df: DataFrame,
    as_of,
    *,
    min_age: float = 16,
    senior_age: float = 67,
    max_age: float = 110,
) -> DataFrame:
    """Add ``dob_validation_status``, ``dob_validation_message``, ``adjusted_date_of_birth``,
    ``age_years`` and ``age_group`` to rows that carry ``date_of_birth``, ``date_of_birth_raw``
    and ``effective_start_date``."""
    d = date_lit(as_of)
    as_of_year = to_date(as_of).year
    dob = F.col("date_of_birth")
    raw = F.col("date_of_birth_raw")
    base = df.withColumns({
        "_age": age_fraction("date_of_birth", d),
        "_shifted_age": age_fraction(F.add_months(dob, 1200), d),
        "_age_at_start": age_fraction(dob, F.col("effective_start_date")),
        "_swapped": transposed_date(raw, as_of),
    })
    age = F.col("_age")
    shifted = F.col("_shifted_age")
    century = ((age > max_age) & shifted.between(18, 65)) | (
        (F.year(dob) < 1950) & (age > 70) & shifted.between(0, 30)
    )
    status = (
        F.when(dob.isNull() & is_blank(raw), "NULL")
        .when(dob.isNull() & F.col("_swapped").isNotNull(), "TRANSPOSED")
        .when(dob.isNull() | (F.year(dob) < 1900) | (F.year(dob) > as_of_year), "INVALID")
        .when(dob > d, "FUTURE")
        .when(century, "CENTURY_ERROR")
        .when(age > max_age, "IMPLAUSIBLE")
        .when(age < min_age, "WARNING")
        .when(age > senior_age, "SENIOR")
        .when(F.col("effective_start_date") < dob, "CROSS_ERROR")
        .when(F.col("_age_at_start") < min_age, "CROSS_WARNING")
        .otherwise("VALID")
    )
    with_status = base.withColumn("dob_validation_status", status)
    st = F.col("dob_validation_status")
    unaged = st.isin("NULL", "TRANSPOSED", "INVALID", "FUTURE")
    age_years = F.when(~unaged, F.floor(age).cast("int"))
    messages = F.create_map(*[x for k, v in MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    return with_status.withColumns({
        "dob_validation_message": messages[st],
        "adjusted_date_of_birth": F.when(st == "TRANSPOSED", F.col("_swapped"))
        .when(st == "CENTURY_ERROR", F.add_months(dob, 1200)),
        "age_years": age_years,
        "age_group": F.when(~unaged, age_band(age_years)),
    }).drop("_age", "_shifted_age", "_age_at_start", "_swapped")


DOB_COLUMNS = (
    "person_id", "effective_start_date", "effective_end_date", "date_of_birth", "dob_validation_status",
    "adjusted_date_of_birth", "age_years", "age_group",
)


def validate_birth_dates(people: DataFrame, as_of, **limits) -> DataFrame:
    """Status, message, adjusted date, whole-year age and age group for each row."""
    return with_dob_status(people, as_of, **limits).select(*DOB_COLUMNS, "dob_validation_message")


def age_demographics(validated: DataFrame) -> DataFrame:
    """Rows and share per non-null age group, with the band's position (small result)."""
    order = F.create_map(*[x for i, (label, _) in enumerate(AGE_BANDS, 1) for x in (F.lit(label), F.lit(i))])
    counts = validated.where(F.col("age_group").isNotNull()).groupBy("age_group").agg(
        F.count(F.lit(1)).alias("record_count")
    )
    total = counts.agg(F.sum("record_count").alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select(
            "age_group",
            order[F.col("age_group")].cast("int").alias("band_order"),
            "record_count",
            F.round(F.col("record_count") * 100.0 / F.col("_total"), 2).alias("percentage"),
        )
        .orderBy("band_order")
    )


def dob_fix_report(validated: DataFrame, as_of) -> DataFrame:
    """Rows with a suggested date, with whole-year ages for the original and the suggestion."""
    d = date_lit(as_of)
    return validated.where(F.col("adjusted_date_of_birth").isNotNull()).select(
        "person_id",
        "effective_start_date",
        "effective_end_date",
        "dob_validation_status",
        "date_of_birth",
        "adjusted_date_of_birth",
        F.floor(age_fraction("date_of_birth", d)).cast("int").alias("original_age"),
        F.floor(age_fraction("adjusted_date_of_birth", d)).cast("int").alias("suggested_age"),
    )
