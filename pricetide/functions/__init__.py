"""Column expressions shared by the datasets; all run inside the JVM."""

from pricetide.functions.regions import (
    PROVINCE_CODES,
    region_from_id,
    region_from_label,
    with_region_from_id,
    with_region_from_name,
)
from pricetide.functions.json_fields import address_region, coordinates
from pricetide.functions.projection import EPSG_3347, LambertConformalConic, project
from pricetide.functions.keys import (
    exact_ratio,
    hex_key,
    month_start,
    round_half_away,
)

__all__ = [
    "PROVINCE_CODES",
    "region_from_id",
    "region_from_label",
    "with_region_from_id",
    "with_region_from_name",
    "address_region",
    "coordinates",
    "EPSG_3347",
    "LambertConformalConic",
    "project",
    "exact_ratio",
    "hex_key",
    "month_start",
    "round_half_away",
]
