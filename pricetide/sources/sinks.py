"""Publishing results: tables replaced in full or by date, and views.

Layers are catalog databases: ``raw`` for loaded sources, ``staging`` for
cleaned data, ``metrics`` for consumer-ready metrics and ``marts`` for facts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("raw", "staging", "metrics", "marts")
#: Files that a task writes at once, and the bytes that each may hold in memory.
OPEN_FILES = 32
ROW_GROUP_BYTES = 16 * 1024 * 1024


def ensure_layer(spark: SparkSession, layer: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")


def _layer_location(spark: SparkSession, layer: str) -> str:
    return spark.catalog.getDatabase(layer).locationUri.rstrip("/")


def write_files(df: DataFrame, location: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` to the new folder ``location``.

    A task keeps one file open for each of up to ``OPEN_FILES`` partitions and sorts only
    the rows beyond them. Rows thus keep their order, in which equal values lie together,
    and no copy of them is spilled to disk for sorting. Zstandard halves hashes in
    hexadecimal, which Spark's default compression leaves as they are.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, OPEN_FILES)
    try:
        (df.write.mode("errorifexists").option("compression", "zstd").option("parquet.block.size", ROW_GROUP_BYTES)
         .partitionBy(*partition_by).parquet(location))
    finally:
        conf.set(setting, before)


def write_table(df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...] = (),
                built: dict[str, str] | None = None) -> str:
    """Replace table ``layer.name`` in full with ``df``; returns the table name.

    The content is written to a fresh version folder below the layer's location.
    Only when that has succeeded and a table over it stands does that table take
    the place of the old one, so a failed write leaves the previous table as it
    was. A run stopped between the last two statements, the drop and the rename,
    leaves the content under the fresh name; running it again mends that.
    ``built`` notes what the content was made from; see ``built_from``.
    """
    spark = df.sparkSession
    ensure_layer(spark, layer)
    location = f"{_layer_location(spark, layer)}/{name}/v-{uuid.uuid4().hex}"
    write_files(df, location, partition_by)
    full, fresh = f"`{layer}`.`{name}`", f"`{layer}`.`{name}_{uuid.uuid4().hex}`"
    spark.sql(f"CREATE TABLE {fresh} USING parquet LOCATION '{location}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {fresh}")
    if built:
        note_built(spark, fresh, built)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {full}")
    spark.catalog.refreshTable(f"{layer}.{name}")
    return f"{layer}.{name}"


def note_built(spark: SparkSession, table: str, built: dict[str, str]) -> None:
    """Note with ``table`` what its content was made from."""
    noted = ", ".join("'built.{}' = '{}'".format(key, str(value).replace("'", "\\'"))
                      for key, value in built.items())
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({noted})")


def built_from(spark: SparkSession, table: str, built: dict[str, str]) -> bool:
    """True when ``table`` exists and was made from exactly this."""
    if not spark.catalog.tableExists(table):
        return False
    noted = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return all(noted.get(f"built.{key}") == str(value) for key, value in built.items())


def partition_values(spark: SparkSession, table: str) -> set[str]:
    """The partitions of a table partitioned by one column, as text."""
    return {row[0].partition("=")[2] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def replace_partitions(df: DataFrame, layer: str, name: str, partition: str) -> set[str]:
    """Replace the partitions present in ``df`` of a table partitioned by the one
    column ``partition``, and return them as text. They are written to new folders first
    and the table's partitions are then pointed there, so a stop at any time loses no
    rows, and ``df`` may read the table."""
    spark = df.sparkSession
    full = f"`{layer}`.`{name}`"
    location = f"{_layer_location(spark, layer)}/{name}/v-{uuid.uuid4().hex}"
    rows = df.select(*spark.table(full).columns)
    write_files(rows, location, (partition,))
    stored = partition_values(spark, full)
    # With a given schema, a folder without any rows can be read as well.
    written = {str(row[0]) for row in
               spark.read.schema(rows.schema).parquet(location).select(partition).distinct().collect()}
    for value in sorted(written):
        part = f"PARTITION (`{partition}` = '{value}')"
        place = f"LOCATION '{location}/{partition}={value}'"
        spark.sql(f"ALTER TABLE {full} {part} SET {place}" if value in stored
                  else f"ALTER TABLE {full} ADD IF NOT EXISTS {part} {place}")
    spark.catalog.refreshTable(f"{layer}.{name}")
    return written


def publish_view(spark: SparkSession, layer: str, name: str, sql: str | None = None,
                 df: DataFrame | None = None) -> str:
    """Publish a view that is recomputed on every read.

    With ``sql`` (a query over catalog tables) the view is a persistent
    ``layer.name`` view. A DataFrame-built view can only be session-scoped in
    Spark, so ``df`` is registered as temporary view ``name``; publish it again
    after the tables under it are rebuilt.
    """
    if sql is not None:
        ensure_layer(spark, layer)
        spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {sql}")
        return f"{layer}.{name}"
    if df is None:
        raise ValueError("publish_view needs sql or df")
    df.createOrReplaceTempView(name)
    return name
