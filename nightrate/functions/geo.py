"""Great-circle geometry on coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    conv,
    cos,
    floor,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    when,
)

from nightrate.domain import CENTRE_LAT, CENTRE_LON, EARTH_RADIUS_KM


def haversine_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the great-circle distance in km, or null if any coordinate is null."""
    sin_half_dlat = sin((radians(other_lat) - radians(lat)) / 2)
    sin_half_dlon = sin(radians(other_lon - lon) / 2)
    hav = sin_half_dlat * sin_half_dlat + cos(radians(lat)) * cos(
        radians(other_lat)
    ) * (sin_half_dlon * sin_half_dlon)
    # Rounding error can push the haversine just outside [0, 1], where sqrt or asin returns NaN.
    hav = when(hav > 1, 1.0).otherwise(F.abs(hav))
    return 2 * EARTH_RADIUS_KM * asin(sqrt(hav))


def km_to_center(lat: Column, lon: Column) -> Column:
    return haversine_km(lat, lon, lit(CENTRE_LAT), lit(CENTRE_LON))


def to_unit_vector(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert coordinates to a 3D unit vector.

    Chord distance preserves great-circle distance ordering and avoids longitude wraparound.
    """
    lat_rad, lon_rad = radians(lat), radians(lon)
    return {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }


def to_lat_lon(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a unit vector to latitude in [-90, 90] and longitude in [-180, 180]."""
    return F.degrees(atan2(z, sqrt(x * x + y * y))), F.degrees(atan2(y, x))


def z_order(lat: Column, lon: Column) -> Column:
    """Return the Z-order (Morton) code on a 4 cm grid. Close codes usually mean nearby points."""

    def spread_bits(degrees: Column) -> Column:
        cell = floor(pmod(degrees + 180, lit(360.0)) * (2**30 / 360))
        return conv(F.bin(cell), 4, 10).cast("bigint")

    return spread_bits(lat) * 2 + spread_bits(lon)
