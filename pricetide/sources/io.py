"""Reading declared sources: Parquet folders, catalog tables and JDBC schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.sources.schemas import SOURCES


class SchemaMismatch(ValueError):
    """A declared source column is missing or has an incompatible type."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, T.LongType) and isinstance(found, integral):
        return True
    if isinstance(declared, T.IntegerType) and isinstance(found, integral[:3]):
        return True
    if isinstance(declared, T.DecimalType) and isinstance(found, T.DecimalType):
        return (found.scale <= declared.scale
                and found.precision - found.scale <= declared.precision - declared.scale)
    if isinstance(declared, T.DecimalType) and isinstance(found, integral):
        return declared.precision - declared.scale >= 19
    return False


def conform_source(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, widening compatible types.

    Fails before any row is read when a column is missing or mistyped; extra
    columns are dropped. Values are never trimmed, re-cased or shifted.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(found[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[
        F.col(f"`{f.name}`") if found[f.name] == f.dataType
        else F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def read_source(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet location (or a catalog table name) against a declared schema."""
    if "/" in location or location.endswith(".parquet"):
        raw = spark.read.parquet(location)
    else:
        raw = spark.table(location)
    return conform_source(raw, schema)


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read source ``name`` from ``folder/name.parquet`` with its declared schema."""
    return read_source(spark, f"{folder.rstrip('/')}/{name}.parquet", SOURCES[name])


def import_tables(spark: SparkSession, url: str, schema: str, tables: list[str],
                  only: list[str] | None = None, properties: dict | None = None,
                  partitioning: dict[str, dict] | None = None,
                  fetchsize: int = 10_000) -> dict[str, DataFrame]:
    """Expose tables of a remote relational schema as DataFrames.

    ``tables`` names the schema's tables; ``only`` narrows them to an
    allow-list. ``partitioning`` maps a table to JDBC range-partitioning
    options (``partitionColumn``, ``lowerBound``, ``upperBound``,
    ``numPartitions``) so that large tables are read by many tasks in parallel.
    Reads are lazy: filters and column choices are pushed to the source.
    """
    wanted = [t for t in tables if only is None or t in set(only)]
    missing = [t for t in (only or []) if t not in tables]
    if missing:
        raise KeyError(f"not in schema {schema}: {', '.join(missing)}")
    result = {}
    for table in wanted:
        reader = (spark.read.format("jdbc")
                  .option("url", url)
                  .option("dbtable", f"{schema}.{table}" if schema else table)
                  .option("fetchsize", str(fetchsize)))
        for key, value in (properties or {}).items():
            reader = reader.option(key, value)
        for key, value in (partitioning or {}).get(table, {}).items():
            reader = reader.option(key, str(value))
        result[table] = reader.load()
    return result
