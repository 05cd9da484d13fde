"""Building blocks of the reference SQL (DuckDB dialect) that states what the
queries return, written the plain way: range joins instead of signed changes,
a cross join of points and edges instead of the grid join.

The SQL reads the raw sources as relations named after them (``stores``,
``product_listings_history``, ``census_divisions``, ``cpi_observations``,
``food_price_observations``).
"""

from __future__ import annotations

from pricetide.functions.projection import EPSG_3347
from pricetide.functions.regions import PROVINCE_IDS, PROVINCE_LABELS

AS_OF = "2024-12-31"
START = "2023-07-25"
END = "2025-01-01"  # as_of + 1


def region_from_label_sql(expr: str) -> str:
    by_code: dict[str, list[str]] = {}
    for label, code in PROVINCE_LABELS.items():
        by_code.setdefault(code, []).append(label)
    whens = " ".join(
        "WHEN {e} IN ({labels}) THEN '{code}'".format(
            e=expr, code=code, labels=", ".join("'" + v.replace("'", "''") + "'" for v in labels))
        for code, labels in by_code.items())
    return f"(CASE WHEN {expr} = 'Canada' THEN NULL {whens} ELSE 'Unknown' END)"


def region_from_id_sql(expr: str) -> str:
    whens = " ".join(f"WHEN {expr} = '{k}' THEN '{v}'" for k, v in PROVINCE_IDS.items())
    return f"(CASE {whens} ELSE 'Unknown' END)"


NUMBER_RE = r"-?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def json_number_sql(doc: str, path: str) -> str:
    text = f"(CASE WHEN json_valid({doc}) THEN json_extract_string({doc}, '{path}') END)"
    return f"(CASE WHEN regexp_full_match({text}, '{NUMBER_RE}') THEN CAST({text} AS DOUBLE) END)"


def json_text_sql(doc: str, path: str) -> str:
    return f"(CASE WHEN json_valid({doc}) THEN json_extract_string({doc}, '{path}') END)"


def projection_sql(lon: str, lat: str) -> tuple[str, str]:
    """EPSG:3347 x and y of longitude/latitude columns, written out in SQL."""
    import math
    crs = EPSG_3347
    n, a_f, rho0 = crs.cone()
    f = 1 / crs.inverse_flattening
    e = math.sqrt(2 * f - f * f)
    phi = f"radians({lat})"
    t = (f"(tan(pi() / 4 - {phi} / 2) / pow((1 - {e!r} * sin({phi})) / (1 + {e!r} * sin({phi})), "
         f"{e / 2!r}))")
    rho = f"({a_f!r} * pow({t}, {n!r}))"
    theta = f"({n!r} * (radians({lon}) - {math.radians(crs.origin_lon)!r}))"
    x = f"({crs.false_easting!r} + {rho} * sin({theta}))"
    y = f"({crs.false_northing + rho0!r} - {rho} * cos({theta}))"
    return x, y


STORE_POINTS_SQL = """
SELECT s.*, {lat} AS latitude, {lon} AS longitude, row_number() OVER () AS rid
FROM stores s
""".format(lat=json_number_sql("s.r_store_attributes", "$.geo.latitude"),
           lon=json_number_sql("s.r_store_attributes", "$.geo.longitude"))

_X, _Y = projection_sql("longitude", "latitude")

EDGES_SQL = """
SELECT cduid, r[i].x AS x1, r[i].y AS y1, r[(i % len(r)) + 1].x AS x2, r[(i % len(r)) + 1].y AS y2
FROM (SELECT cduid, r, unnest(generate_series(1, len(r))) AS i
      FROM (SELECT cduid, unnest(geom) AS r FROM census_divisions) rings
      WHERE len(r) > 0) numbered
"""

COVERED_SQL = f"""
SELECT p.rid, e.cduid
FROM (SELECT rid, {_X} AS x, {_Y} AS y FROM store_points
      WHERE longitude IS NOT NULL AND latitude IS NOT NULL) p, edges e
GROUP BY p.rid, e.cduid
HAVING sum(CASE WHEN ((e.y1 > p.y) <> (e.y2 > p.y))
                      AND p.x < e.x1 + (p.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
                THEN 1 ELSE 0 END) % 2 = 1
    OR bool_or((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1) = 0
               AND p.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
               AND p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))
"""

DIM_STORE_BODY = """
SELECT sp.id, sp.retailer_name, sp.parent_retailer_name, sp.store_address, sp.version, sp.r_id,
       sp.r_store_attributes, c.cduid AS census_division_id,
       {region} AS region_code, sp.created_at, sp.updated_at, sp.md5_key, sp.rid
FROM store_points sp LEFT JOIN covered c ON sp.rid = c.rid
""".format(region=region_from_label_sql(json_text_sql("sp.store_address", "$.addressRegion")))

# CTEs every store query starts from: store points, ring edges, covers and dim_store.
DIM_STORE_CTES = (f"store_points AS ({STORE_POINTS_SQL}), edges AS ({EDGES_SQL}), "
                  f"covered AS ({COVERED_SQL}), dim_store AS ({DIM_STORE_BODY})")

DIM_DIVISION_CTE = (
    "dim_census_division AS (SELECT cduid AS id, cdname AS name, cdtype AS type, "
    f"landarea AS land_area, {region_from_id_sql('pruid')} AS region_code FROM census_divisions)"
)

def ratio_sql(num: str, den: str, places: int) -> str:
    """num / den rounded half away from zero (inputs with up to six decimals),
    in exact integer arithmetic."""
    n = f"CAST(({num}) * 1000000 AS HUGEINT)"
    d = f"CAST(({den}) * 1000000 AS HUGEINT)"
    q = f"((2 * {10 ** places} * abs({n}) + abs({d})) // (2 * abs({d})))"
    unit = f"CAST('0.{'0' * (places - 1)}1' AS DECIMAL({places + 1},{places}))"
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST(CAST(sign({n}) * sign({d}) * {q} AS DECIMAL(28,0)) * {unit} AS DECIMAL(38,{places})) END)")
