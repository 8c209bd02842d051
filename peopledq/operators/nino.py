"""UK National Insurance number standardisation, classification and typo repair.

All rules are one projection: the compact form is computed once, the status and
message come from one ordered ``when`` chain, and the suggestion is a
``translate`` of the six-character body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peopledq.functions import patterns as P
from peopledq.functions.text import is_blank

# Prefixes reserved for administrative use; 'PP' is administrative only with digits 999999.
ADMINISTRATIVE_PREFIXES = ("OO", "FY", "NC", "PZ", "PY")
TEMPORARY_PREFIX = "TN"
BAD_FIRST_LETTERS = ("D", "F", "I", "Q", "U", "V")
BAD_SECOND_LETTERS = ("D", "F", "I", "O", "Q", "U", "V")
BAD_PREFIXES = ("BG", "GB", "KN", "NK", "NT", "ZZ")
GOOD_SUFFIXES = ("A", "B", "C", "D")


def compact_nino(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.replace(c, F.lit(" "), F.lit("")))


def layout(compact: Column) -> Column:
    """'AB 123456C' layout of a nine-character compact number."""
    return F.concat(F.substring(compact, 1, 2), F.lit(" "), F.substring(compact, 3, 6), F.substring(compact, 9, 1))


def nino_status(compact: Column) -> tuple[Column, Column]:
    prefix = F.substring(compact, 1, 2)
    first = F.substring(compact, 1, 1)
    second = F.substring(compact, 2, 1)
    digits = F.substring(compact, 3, 6)
    suffix = F.substring(compact, 9, 1)
    rules = [
        (~compact.rlike(P.NINO), "INVALID", "Not written as two letters, six digits and a letter"),
        (prefix.isin(*ADMINISTRATIVE_PREFIXES) | ((prefix == "PP") & (digits == "999999")),
         "ADMINISTRATIVE", "Set aside for administration"),
        (prefix == TEMPORARY_PREFIX, "TEMPORARY", "Stands in for a number yet to be given"),
        (first.isin(*BAD_FIRST_LETTERS), "INVALID", "Starts with a letter that is never used there"),
        (second.isin(*BAD_SECOND_LETTERS), "INVALID",
         "Has a second letter that is never used there"),
        (prefix.isin(*BAD_PREFIXES), "INVALID", "Starts with a pair of letters that is never given"),
        (~suffix.isin(*GOOD_SUFFIXES), "INVALID", "Ends with a letter beyond D"),
    ]
    status = F.lit("VALID")
    message = F.lit("Well formed")
    for cond, st, msg in reversed(rules):
        status = F.when(cond, st).otherwise(status)
        message = F.when(cond, msg).otherwise(message)
    return status, message


def typo_hints(compact: Column) -> Column:
    """Hints for letters typed in place of digits in the body (O for 0, S for 5, I for 1)."""
    body = F.substring(compact, 3, 6)
    return F.concat_ws(
        "; ",
        F.when(body.contains("O"), F.lit("letter O typed for digit 0")),
        F.when(body.contains("S"), F.lit("letter S typed for digit 5")),
        F.when(body.contains("I"), F.lit("letter I typed for digit 1")),
    )


def with_nino_status(df: DataFrame, column: str = "national_identifier") -> DataFrame:
    """Add ``nino_standard``, ``nino_validation_status``, ``nino_validation_message`` and
    ``suggested_nino``; all are null where the number is blank."""
    present = ~is_blank(column)
    with_compact = df.withColumn("_compact", F.when(present, compact_nino(column)))
    compact = F.col("_compact")
    status, message = nino_status(compact)
    # Columns of their own, so that the rules run once however often their outcome is used.
    judged = with_compact.withColumns({"_status": status, "_message": message})
    fixable = compact.rlike(P.NINO_TYPO) & F.substring(compact, 3, 6).rlike("[OSI]")
    judged = judged.withColumn("_repairable", (F.col("_status") == "INVALID") & fixable)
    repaired = F.concat(
        F.substring(compact, 1, 2), F.translate(F.substring(compact, 3, 6), "OSI", "051"), F.substring(compact, 9, 1)
    )
    present, status, message, repairable = compact.isNotNull(), F.col("_status"), F.col("_message"), F.col("_repairable")
    return judged.withColumns({
        "nino_standard": F.when(compact.rlike(P.NINO), layout(compact)).otherwise(compact),
        "nino_validation_status": F.when(present, status),
        "nino_validation_message": F.when(
            present,
            F.when(repairable, F.concat(message, F.lit(". Possible typo: "), typo_hints(compact))).otherwise(message),
        ),
        "suggested_nino": F.when(present & repairable, layout(repaired)),
    }).drop("_compact", "_status", "_message", "_repairable")


NINO_COLUMNS = (
    "person_id", "effective_start_date", "effective_end_date", "national_identifier", "nino_validation_status",
    "nino_validation_message", "suggested_nino",
)


def validate_ni_numbers(people: DataFrame) -> DataFrame:
    """Standardised number, status, message and suggested repair for rows with a non-blank number."""
    rows = with_nino_status(people.where(~is_blank("national_identifier")))
    return rows.select(
        "person_id", "effective_start_date", "effective_end_date",
        F.col("nino_standard").alias("national_identifier"),
        "nino_validation_status", "nino_validation_message", "suggested_nino",
    )


def nino_fix_report(people: DataFrame) -> DataFrame:
    """Numbers with a suggested repair, and which letters stand for digits in them."""
    rows = with_nino_status(people.where(~is_blank("national_identifier"))).where(F.col("suggested_nino").isNotNull())
    body = F.substring("nino_standard", 3, 6)
    hints = [F.when(body.contains(letter), F.lit(f"{letter}/{digit}")) for letter, digit in zip("OSI", "051")]
    return rows.select(
        "person_id", "effective_start_date", "effective_end_date", "employee_number",
        F.replace("nino_standard", F.lit(" "), F.lit("")).alias("original_nino"), "suggested_nino",
        F.concat_ws(", ", *hints).alias("typo_hints"))
