"""Reading the HR tables with declared schemas.

``read_table`` checks the file's own schema against the declared one before the
scan is planned (a metadata-only read of the Parquet footers), so a drifted
column fails the load with every offending column named, instead of failing
deep inside a job.  The returned DataFrame is a plain lazy Parquet scan:
Catalyst still prunes columns and pushes filters into it.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peopledq.functions.frames import COPY_KEYS, distinct_rows
from peopledq.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""

    def __init__(self, table: str, problems: list[str]):
        self.table = table
        self.problems = problems
        super().__init__(f"schema mismatch in {table}: " + "; ".join(problems))


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def _compatible(found: T.DataType, wanted: T.DataType) -> bool:
    if found == wanted:
        return True
    # A date column stored as a timestamp keeps only its day on load.
    if isinstance(wanted, T.DateType) and isinstance(found, (T.TimestampType, T.TimestampNTZType)):
        return True
    if isinstance(wanted, T.TimestampType) and isinstance(found, T.TimestampNTZType):
        return True
    # Narrower integers widen to long without loss.
    if isinstance(wanted, T.LongType) and isinstance(found, (T.IntegerType, T.ShortType, T.ByteType)):
        return True
    return False


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` naming every missing or mistyped column (names compared ignoring case)."""
    by_name = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        got = by_name.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
        elif not _compatible(got, field.dataType):
            problems.append(f"column {field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(name, problems)


def conform(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Lower-case the names and cast to the declared types (dates keep only the day)."""
    lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in declared.fields:
        src = F.col(f"`{lower[field.name]}`")
        cols.append(src.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table from ``<base_dir>/<name>.parquet`` under its declared schema."""
    declared = SCHEMAS[name]
    raw = spark.read.parquet(table_path(base_dir, name))
    check_schema(name, raw.schema, declared)
    if all(
        f.name in raw.columns and raw.schema[f.name].dataType == f.dataType for f in declared.fields
    ) and len(raw.columns) == len(declared.fields):
        return raw.select(*[f.name for f in declared.fields])
    return conform(raw, declared)


def table_columns(spark: SparkSession, base_dir: str, name: str) -> list[str] | None:
    """Column names stored for a table (read from the file footers), or None when the table is absent."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(table_path(base_dir, name)).columns
    except AnalysisException:
        return None


class Tables:
    """Lazy, memoised access to the tables of one folder: ``Tables(spark, dir).people``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def many(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}

    def distinct(self, name: str, where: Column | None = None) -> DataFrame:
        """The table with exact repeats removed (compared on the columns that identify copies).

        Copies are equal in every column, so ``where`` picks rows first: it reaches the
        scan, and only what it keeps is shuffled.
        """
        if where is not None:
            return distinct_rows(self[name].where(where), COPY_KEYS.get(name))
        key = f"{name}#distinct"
        if key not in self._cache:
            self._cache[key] = distinct_rows(self[name], COPY_KEYS.get(name))
        return self._cache[key]


def register_views(spark: SparkSession, base_dir: str, names: Iterable[str] | None = None) -> list[str]:
    """Register each table of ``base_dir`` as a temporary view under its own name."""
    names = list(names or SCHEMAS)
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
    return names


def run_query(spark: SparkSession, base_dir: str, sql: str, params: dict | None = None) -> DataFrame:
    """Run parameterised SQL over the tables of ``base_dir``; parameters are bound, never pasted into the text."""
    register_views(spark, base_dir)
    return spark.sql(sql, args=params or {})
