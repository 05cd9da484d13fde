"""Census division and store dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.json_fields import address_region, coordinates
from pricetide.functions.projection import EPSG_3347, LambertConformalConic
from pricetide.functions.regions import PROVINCE_IDS, region_from_id, region_from_label
from pricetide.operators.spatial import DEFAULT_BAND, DEFAULT_CELL, covers_pairs
from pricetide.plans.sql_common import DIM_DIVISION_CTE, DIM_STORE_CTES, region_from_id_sql

DIM_STORE_COLUMNS = [
    "id", "retailer_name", "parent_retailer_name", "store_address", "version", "r_id",
    "r_store_attributes", "census_division_id", "region_code", "created_at", "updated_at", "md5_key",
]


def division_dimension(boundaries: DataFrame) -> DataFrame:
    """One row per division: id, name, type, land area and province code; no geometry."""
    return boundaries.select(
        F.col("cduid").alias("id"),
        F.col("cdname").alias("name"),
        F.col("cdtype").alias("type"),
        F.col("landarea").alias("land_area"),
        region_from_id(F.col("pruid")).alias("region_code"),
    )


def division_dimension_sql(table: str) -> str:
    """The same dimension as Spark SQL over a stored boundary table, for a
    persistent view that re-reads the table on every query."""
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in PROVINCE_IDS.items())
    return (
        "SELECT cduid AS id, cdname AS name, cdtype AS type, landarea AS land_area, "
        f"CASE pruid {cases} ELSE 'Unknown' END AS region_code FROM {table}"
    )


def with_coordinates(stores: DataFrame, json_col: str = "r_store_attributes") -> DataFrame:
    lat, lon = coordinates(F.col(json_col))
    return stores.withColumn("latitude", lat).withColumn("longitude", lon)


def with_projection(df: DataFrame, lon: str = "longitude", lat: str = "latitude",
                    crs: LambertConformalConic = EPSG_3347) -> DataFrame:
    x, y = crs.columns(F.col(lon), F.col(lat))
    return df.withColumn("x", x).withColumn("y", y)


def store_divisions(stores: DataFrame, boundaries: DataFrame,
                    cell_size: float = DEFAULT_CELL, band_height: float = DEFAULT_BAND) -> DataFrame:
    """Stores rows (with ``longitude``/``latitude``) paired with every division
    covering their projected point; rows with no point or no cover keep one
    row with NULL ``census_division_id``."""
    points = with_projection(stores.select("longitude", "latitude")
                             .where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()))
    pairs = covers_pairs(points, boundaries, ["longitude", "latitude"],
                         cell_size=cell_size, band_height=band_height)
    # Stores without a point stay out of the join: they would all share one key.
    has_point = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    located = stores.where(has_point).join(pairs, ["longitude", "latitude"], "left")
    return located.unionByName(stores.where(~has_point), allowMissingColumns=True).withColumnRenamed(
        "area_id", "census_division_id")


def store_dimension(stores: DataFrame, boundaries: DataFrame,
                    cell_size: float = DEFAULT_CELL, band_height: float = DEFAULT_BAND) -> DataFrame:
    """Every store row with the province of its address and the division(s)
    covering its coordinates. A point on a shared border gives two rows."""
    located = store_divisions(with_coordinates(stores), boundaries, cell_size, band_height)
    return located.withColumn(
        "region_code", region_from_label(address_region(F.col("store_address")))
    ).select(*DIM_STORE_COLUMNS)


# Reference SQL (DuckDB) stating what the dimensions return.

DIM_CENSUS_DIVISION_SQL = f"WITH {DIM_DIVISION_CTE} SELECT * FROM dim_census_division"
DIM_STORE_SQL = f"WITH {DIM_STORE_CTES} SELECT * EXCLUDE (rid) FROM dim_store"
SPATIAL_COVERS_JOIN_SQL = f"WITH {DIM_STORE_CTES} SELECT id, version, census_division_id FROM dim_store"
REGION_ID_TO_CODE_SQL = (f"SELECT cduid, pruid, {region_from_id_sql('pruid')} AS region_code "
                         "FROM census_divisions")
