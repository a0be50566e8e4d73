"""Great-circle distance calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def great_circle_m(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance in metres between coordinates in degrees. Numerically stable at short distances."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    lng_term = (
        F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * haversine(lng_b - lng_a)
    )
    half_chord = F.sqrt(haversine(lat_b - lat_a) + lng_term)
    return (
        2 * EARTH_RADIUS_M * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
