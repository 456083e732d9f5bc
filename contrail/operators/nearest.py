"""The nearest of the places that have something on offer, on a sphere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_root

EARTH_RADIUS_KM = 6371.0
#: Widths of the cells searched one after another, in radii of the sphere; cells of the last one reach everywhere.
WIDTHS = (0.1, 0.5, 2.0)


def _cell(latitude: str, longitude: str, width: float) -> list[Column]:
    """Which cube of space a point of the unit sphere lies in; has no seam at the poles or the date line."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.floor(axis / width) for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest(wanted: DataFrame, offered: DataFrame, key: str, place: str, latitude: str = "latitude",
            longitude: str = "longitude", distance: str = "distance_km") -> DataFrame:
    """Rows of ``wanted`` with the nearest ``place`` of ``offered`` that has the same ``key``, and its distance.

    Both tables hold a position in degrees. Equal distances go to the first
    ``place``. Repeated rows of ``wanted`` become one; rows whose key isn't on
    offer, or without a position, get nulls.

    Every row first meets only offers in cells around its own. Rows that find
    none as near as a cell is wide try again with wider cells, so that far
    pairs are only looked at for places that are remote.
    """
    checkpoint_root(wanted.sparkSession)
    columns = wanted.columns
    offers = offered.select(F.col(key).alias("__key"), F.col(place).alias("__place"), F.col(latitude).alias("__lat"),
                            F.col(longitude).alias("__lon")).dropna()
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    across = half(latitude, "__lat") + F.cos(F.radians(latitude)) * F.cos(F.radians("__lat")) * half(longitude, "__lon")
    # The length of the chord through the sphere, of which cells bound the search.
    chord = 2 * F.sqrt(F.least(across, F.lit(1.0)))
    found, left = None, wanted.distinct()
    for width in WIDTHS:
        x, y, z = _cell(latitude, longitude, width)
        around = F.expr("sequence(-1, 1)")
        cells = F.flatten(F.flatten(F.transform(around, lambda i: F.transform(around, lambda j: F.transform(
            around, lambda k: F.struct((x + i).alias("x"), (y + j).alias("y"), (z + k).alias("z")))))))
        near = left.select(*columns, F.explode_outer(cells).alias("__cell"))
        at = offers.withColumn("__at", F.struct(*[c.alias(n) for c, n in zip(_cell("__lat", "__lon", width), "xyz")]))
        met = near.join(at, (near[key] == at["__key"]) & (near["__cell"] == at["__at"]), "left")
        best = F.min(F.when(F.col("__place").isNotNull(), F.struct(chord.alias("chord"), F.col("__place").alias("place"))))
        tried = met.groupBy(*columns).agg(best.alias("__best")).checkpoint()
        done = F.lit(True) if width == WIDTHS[-1] else F.coalesce(F.col("__best.chord") < width * (1 - 1e-9), F.lit(False))
        found = tried.where(done) if found is None else found.union(tried.where(done))
        left = tried.where(~done).select(*columns)
    return found.select(*columns, F.col("__best.place").alias(place),
                        (2 * EARTH_RADIUS_KM * F.asin(F.col("__best.chord") / 2)).alias(distance))
