"""Loading polygon boundary files (ESRI shapefile pairs) into a boundary table.

The files come as rows of a table, or from a folder by Spark's ``binaryFile``
source. Their ``.shp`` and ``.dbf`` members are paired by stem, and each pair is
decoded on an executor, a few records at a time, so many files load in parallel
and no file passes through the driver. Rings are
kept as closed rings of planar coordinates; the table is tagged with the
coordinate reference system the files are in (EPSG:3347 by default).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Attribute columns of the census division files, and their table names.
DIVISION_FIELDS = {
    "CDUID": "cduid",
    "DGUID": "dguid",
    "CDNAME": "cdname",
    "CDTYPE": "cdtype",
    "LANDAREA": "landarea",
    "PRUID": "pruid",
}

_DECODED = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("record", T.IntegerType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("coords", T.ArrayType(T.DoubleType())),
    T.StructField("ring_sizes", T.ArrayType(T.IntegerType())),
])

#: Records turned into rows at a time.
SLICE = 500


def parse_shp(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of every record of a polygon main file all coordinates (x0, y0, x1, y1, ...)
    and the number of points of each ring; a null shape has neither."""
    (file_words,) = struct.unpack(">i", content[24:28])
    end, pos = min(len(content), file_words * 2), 100
    while pos + 8 <= end:
        _, words = struct.unpack_from(">ii", content, pos)
        pos += 8
        (kind,) = struct.unpack_from("<i", content, pos)
        if kind not in (0, 5, 15, 25):
            raise ValueError(f"shape type {kind} is not a polygon")
        n_parts, n_points = struct.unpack_from("<ii", content, pos + 36) if kind else (0, 0)
        starts = np.frombuffer(content, "<i4", n_parts, pos + 44 if kind else 0)
        coords = np.frombuffer(content, "<f8", 2 * n_points, pos + 44 + 4 * n_parts if kind else 0)
        yield coords, np.diff(starts, append=n_points) if n_parts else starts
        pos += words * 2


def parse_dbf(content: bytes, encoding: str = "utf-8") -> Iterator[dict[str, str | None] | None]:
    """Attribute records of a dBASE table as text: None for a blank field, and for
    a record marked as deleted."""
    n_records, header_len, record_len = struct.unpack("<IHH", content[4:12])
    fields, pos = [], 32
    while content[pos] != 0x0D:
        name = content[pos:pos + 11].split(b"\x00")[0].decode("ascii")
        fields.append((name, content[pos + 16]))
        pos += 32
    for start in range(header_len, header_len + n_records * record_len, record_len):
        if content[start:start + 1] == b"*":
            yield None
            continue
        row, offset = {}, start + 1
        for name, width in fields:
            row[name] = content[offset:offset + width].decode(encoding).strip(" \x00") or None
            offset += width
        yield row


def _decode(batches: Iterator[pd.DataFrame], encoding: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for stem, shp, dbf in zip(batch["stem"], batch["shp"], batch["dbf"]):
            if shp is None or dbf is None:
                raise ValueError(f"{stem}: a .shp and a .dbf file are both required")
            # A deleted record keeps its shape, so both files go on in step.
            records = enumerate(zip(parse_shp(bytes(shp)), parse_dbf(bytes(dbf), encoding), strict=True))
            rows = ((stem, i, row, *shape) for i, (shape, row) in records if row is not None)
            for part in batched(rows, SLICE):
                yield pd.DataFrame(part, columns=_DECODED.names)


def files_below(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` and ``content`` of all files below a folder."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select(F.col("path").alias("file_name"), "content"))


def read_boundary_files(files: DataFrame, encoding: str = "utf-8") -> DataFrame:
    """One row per polygon record: source stem, record number, attribute map,
    all coordinates as one flat x, y list and the number of points per ring."""
    def members(suffix: str) -> DataFrame:
        return files.where(F.lower("file_name").endswith(f".{suffix}")).select(
            F.regexp_replace("file_name", r"\.[A-Za-z]+$", "").alias("stem"), F.col("content").alias(suffix))

    pairs = members("shp").join(members("dbf"), "stem", "full")
    return pairs.mapInPandas(lambda batches: _decode(batches, encoding), _DECODED)


def read_boundaries(files: DataFrame, srid: int = 3347,
                    fields: dict[str, str] = DIVISION_FIELDS, encoding: str = "utf-8") -> DataFrame:
    """The boundary table: the attribute columns named in ``fields``, closed
    rings of (x, y) structs as ``geom`` and the ``srid`` tag."""
    decoded = read_boundary_files(files, encoding)
    sizes = F.col("ring_sizes")

    def ring(k):
        first = F.aggregate(F.slice(sizes, 1, k), F.lit(0), lambda acc, n: acc + n)
        return F.transform(F.sequence(F.lit(0), sizes[k] - 1),
                           lambda i: F.struct(F.col("coords")[2 * (first + i)].alias("x"),
                                              F.col("coords")[2 * (first + i) + 1].alias("y")))
    rings = F.transform(F.filter(F.sequence(F.lit(0), F.size(sizes) - 1), lambda k: sizes[k] > 0), ring)
    rings = F.when(F.size(sizes) > 0, rings).otherwise(F.array().cast(
        "array<array<struct<x:double,y:double>>>"))
    columns = [F.col("attributes")[src].alias(dst) for src, dst in fields.items()]
    table = decoded.select(*columns, rings.alias("geom"), F.lit(srid).alias("srid"))
    if "landarea" in fields.values():
        table = table.withColumn("landarea", F.col("landarea").cast("double"))
    return table
