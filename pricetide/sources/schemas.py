"""Declared schemas of the raw sources."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_PRICE = T.DecimalType(18, 6)


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


STORES = _fields(
    ("id", T.LongType()), ("retailer_name", _S), ("parent_retailer_name", _S),
    ("store_address", _S), ("version", T.IntegerType()), ("r_id", _S),
    ("r_store_attributes", _S), ("created_at", _TS), ("updated_at", _TS), ("md5_key", _S),
)

LISTING_HISTORY = _fields(
    ("listing_id", T.LongType()), ("store_id", T.LongType()), ("product_id", T.LongType()),
    ("currency", _S), ("unit", _S), ("price", _PRICE),
    ("effective_from", _TS), ("effective_to", _TS), ("extracted_at", _TS),
)

_POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

CENSUS_DIVISIONS = _fields(
    ("cduid", _S), ("dguid", _S), ("cdname", _S), ("cdtype", _S), ("landarea", T.DoubleType()),
    ("pruid", _S), ("geom", T.ArrayType(T.ArrayType(_POINT))),
)

_OBSERVATION_TAIL = (
    ("UOM", _S), ("SCALAR_FACTOR", _S), ("VECTOR", _S), ("COORDINATE", _S), ("VALUE", _PRICE),
    ("STATUS", _S), ("SYMBOL", _S), ("TERMINATED", _S), ("DECIMALS", T.IntegerType()),
)

CPI_OBSERVATIONS = _fields(
    ("REF_DATE", _S), ("GEO", _S), ("DGUID", _S), ("PRODUCT_GROUP", _S), *_OBSERVATION_TAIL,
)

FOOD_PRICE_OBSERVATIONS = _fields(
    ("REF_DATE", _S), ("GEO", _S), ("DGUID", _S), ("Products", _S), *_OBSERVATION_TAIL,
)

STORE_DIRECTORY = _fields(
    ("id", T.LongType()), ("retailer_name", _S), ("store_address", _S), ("r_store_attributes", _S),
)

BOUNDARY_FILES = _fields(("file_id", T.LongType()), ("file_name", _S), ("content", T.BinaryType()))

SOURCES = {
    "stores": STORES,
    "product_listings_history": LISTING_HISTORY,
    "census_divisions": CENSUS_DIVISIONS,
    "cpi_observations": CPI_OBSERVATIONS,
    "food_price_observations": FOOD_PRICE_OBSERVATIONS,
    "store_directory": STORE_DIRECTORY,
    "boundary_files": BOUNDARY_FILES,
}
