"""Fields read from the JSON documents carried by store records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number, or a string holding a decimal number (optionally with exponent).
_NUMBER = r"^-?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _number(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER), text.cast("double"))


def coordinates(attributes: Column) -> tuple[Column, Column]:
    """(latitude, longitude) as doubles from ``geo.latitude`` / ``geo.longitude``.

    Numbers and numeric strings are accepted; a missing key, JSON null, other
    strings or objects, a missing ``geo`` object and a NULL or unparsable
    document give NULL. The two coordinates are read independently.
    """
    lat = F.get_json_object(attributes, "$.geo.latitude")
    lon = F.get_json_object(attributes, "$.geo.longitude")
    return _number(lat), _number(lon)


def address_region(address: Column) -> Column:
    """``addressRegion`` of an address document as unquoted text."""
    return F.get_json_object(address, "$.addressRegion")
