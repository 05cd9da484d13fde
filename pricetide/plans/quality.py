"""Data-quality checks; an empty result means the check passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.regions import PROVINCE_CODES
from pricetide.plans.sql_common import DIM_STORE_CTES

# Accepted division type.
DIVISION_TYPES = ("CDR",)


def unexpected_values(df: DataFrame, col: str, allowed) -> DataFrame:
    """Each non-NULL value of ``col`` outside ``allowed`` with its row count.
    Comparison is exact: case and spaces count."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
            .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n")))


def misassigned(dim_store: DataFrame) -> DataFrame:
    """Store ids covered by no division or by several (over all their rows)."""
    return (dim_store.groupBy("id").agg(F.countDistinct("census_division_id").alias("n"))
            .where(F.col("n") != 1))


def data_tests(dim_division: DataFrame, daily: DataFrame) -> DataFrame:
    """The declared accepted-values tests, one row per test and failing value."""
    tests = [
        ("division_type", dim_division, "type", DIVISION_TYPES),
        ("division_region_code", dim_division, "region_code", PROVINCE_CODES),
        ("metrics_region_code", daily, "region_code", PROVINCE_CODES),
    ]
    parts = [unexpected_values(df, col, allowed).select(F.lit(name).alias("test"), "value", "n")
             for name, df, col, allowed in tests]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) stating what the checks return.
_CODES = ", ".join(f"'{c}'" for c in PROVINCE_CODES)

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH {DIM_STORE_CTES}
SELECT region_code AS value, count(*) AS n FROM dim_store
WHERE region_code IS NOT NULL AND region_code NOT IN ({_CODES}) GROUP BY region_code"""

CHECK_SPATIAL_ASSIGNMENT_SQL = f"""
WITH {DIM_STORE_CTES}
SELECT id, count(DISTINCT census_division_id) AS n FROM dim_store GROUP BY id
HAVING count(DISTINCT census_division_id) <> 1"""
