"""Province and territory codes for Canadian region labels and ids.

Both mappings are exact string matches: case, accents and spaces count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The thirteen province and territory codes, in official id order.
PROVINCE_CODES = ("NL", "PE", "NS", "NB", "QC", "ON", "MB", "SK", "AB", "BC", "YT", "NT", "NU")

# Official province ids (as text) and their codes.
PROVINCE_IDS = {
    "10": "NL",
    "11": "PE",
    "12": "NS",
    "13": "NB",
    "24": "QC",
    "35": "ON",
    "46": "MB",
    "47": "SK",
    "48": "AB",
    "59": "BC",
    "60": "YT",
    "61": "NT",
    "62": "NU",
}

# Accepted English and French region labels and their codes. "ON" is the only
# abbreviation accepted; the capital-city forms appear in official series.
PROVINCE_LABELS = {
    "Newfoundland and Labrador": "NL",
    "Terre-Neuve et Labr.": "NL",
    "Prince Edward Island": "PE",
    "Île-du-Prince-Édouard": "PE",
    "Nova Scotia": "NS",
    "Nouvelle-Écosse": "NS",
    "New Brunswick": "NB",
    "Nouveau-Brunswick": "NB",
    "Quebec": "QC",
    "Québec": "QC",
    "Ontario": "ON",
    "ON": "ON",
    "Manitoba": "MB",
    "Saskatchewan": "SK",
    "Alberta": "AB",
    "British Columbia": "BC",
    "Colombie-Britannique": "BC",
    "Yukon": "YT",
    "Whitehorse, Yukon": "YT",
    "Northwest Territories": "NT",
    "Terr. du Nord-Ouest": "NT",
    "Yellowknife, Northwest Territories": "NT",
    "Nunavut": "NU",
    "Iqaluit, Nunavut": "NU",
}

# The label that stands for the whole country and maps to no province.
COUNTRY_LABEL = "Canada"
UNKNOWN = "Unknown"


def _lookup(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(v) for kv in mapping.items() for v in kv])


def region_from_label(label: Column, mapping: dict[str, str] = PROVINCE_LABELS) -> Column:
    """Code for a raw region label: the country label gives NULL, anything else
    that is not an accepted label (NULL included) gives 'Unknown'."""
    return (
        F.when(label == F.lit(COUNTRY_LABEL), F.lit(None).cast("string"))
        .otherwise(F.coalesce(_lookup(mapping)[label], F.lit(UNKNOWN)))
    )


def region_from_id(region_id: Column, mapping: dict[str, str] = PROVINCE_IDS) -> Column:
    """Code for an official province id; any other value, NULL included, gives 'Unknown'."""
    return F.coalesce(_lookup(mapping)[region_id], F.lit(UNKNOWN))


def with_region_from_name(df: DataFrame, col: str, out: str = "region_code",
                          mapping: dict[str, str] = PROVINCE_LABELS) -> DataFrame:
    return df.withColumn(out, region_from_label(F.col(col), mapping))


def with_region_from_id(df: DataFrame, col: str, out: str = "region_code",
                        mapping: dict[str, str] = PROVINCE_IDS) -> DataFrame:
    return df.withColumn(out, region_from_id(F.col(col), mapping))
