"""The nearest store of another owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.plans.stores import latest_versions, projected_points, retailer_ultimate_parent
from pricetide.session import cut_lineage

#: Side of the first grid's cells in metres, and how much wider the next grid is.
SIDE, WIDER = 1_000.0, 4


def store_owners(latest: DataFrame, stores: DataFrame) -> DataFrame:
    """Id and owner of each of the ``latest`` store versions that has a banner."""
    owners = retailer_ultimate_parent(stores).select("retailer_name", "ultimate_parent")
    return latest.select("id", "retailer_name").join(owners, "retailer_name").select(
        "id", F.coalesce("ultimate_parent", "retailer_name").alias("owner"))


def owned_places(stores: DataFrame) -> DataFrame:
    """Latest version of each store with a banner and a point: id, owner, x and y."""
    latest = latest_versions(stores).where(F.col("retailer_name").isNotNull())
    points = projected_points(latest).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return store_owners(latest, stores).join(points, "id").select("id", "owner", "x", "y")


def nearest_competitor(stores: DataFrame) -> DataFrame:
    """Each store with the nearest one of another owner and its distance in metres;
    of equally near ones, that with the smallest id.

    Places look for competitors in their own and the neighbouring cells of a grid.
    One found within a cell's side is the nearest; the other places look again in a
    wider grid. An owner's stores at one point search once, and cells are first
    matched by owner, so that stores of one owner never meet.
    """
    owned = cut_lineage(owned_places(stores))
    places = cut_lineage(owned.groupBy("owner", "x", "y").agg(F.min("id").alias("place")))
    extent = places.agg(F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))).first()[0] or 0.0
    side, searching, found = SIDE, places, None
    while True:
        cell = [F.floor(F.col(axis) / side).alias(f"c{axis}") for axis in "xy"]
        cells = places.select(F.col("owner").alias("other"), F.col("x").alias("ox"), F.col("y").alias("oy"),
                              F.col("place").alias("competitor_id"), *[c for c in cell])
        around = (searching.select("owner", "x", "y", *cell)
                  .withColumn("cx", F.explode(F.array(*[F.col("cx") + i for i in (-1, 0, 1)])))
                  .withColumn("cy", F.explode(F.array(*[F.col("cy") + i for i in (-1, 0, 1)]))))
        owners = cells.select("cx", "cy", "other").distinct()
        distance = F.sqrt(F.pow(F.col("x") - F.col("ox"), 2) + F.pow(F.col("y") - F.col("oy"), 2))
        nearest = (around.join(owners, ["cx", "cy"]).where(F.col("owner") != F.col("other"))
                   .join(cells, ["cx", "cy", "other"])
                   .groupBy("owner", "x", "y").agg(F.min(F.struct(distance.alias("distance_m"), "competitor_id"))
                                                   .alias("nearest")))
        looked = cut_lineage(searching.select("owner", "x", "y").join(nearest, ["owner", "x", "y"], "left"))
        last = side >= extent
        sure = F.lit(True) if last else F.coalesce(F.col("nearest.distance_m") <= side, F.lit(False))
        found = looked.where(sure) if found is None else found.union(looked.where(sure))
        searching = looked.where(~sure)
        if last or searching.isEmpty():
            break
        side *= WIDER
    return owned.join(found, ["owner", "x", "y"]).select("id", "nearest.competitor_id", "nearest.distance_m")
