"""Factories for small test tables. All listings, places and requests are synthetic."""

import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from nightrate.domain import ROOM_TYPES
from nightrate.sources import schemas
from tests.brute_force import km_to_centre

NOON = datetime(2026, 3, 1, 12, tzinfo=UTC)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.BY_TABLE[name]))


def frame(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(output_dir, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), f"{output_dir}/{name}.parquet")
    return str(output_dir)


def listings(count: int, seed: int = 0) -> list[dict]:
    """Generate listings with some nulls and noisy prices based on guests, distance and room type."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        lat = round(rng.gauss(41.9, 0.03), 5)
        lon = round(rng.gauss(12.48, 0.04), 5)
        guests = rng.randint(1, 6)
        km = round(km_to_centre(lat, lon), 3)
        room_type = rng.choices([*ROOM_TYPES[:3], None], [12, 6, 2, 1])[0]
        price = (
            130
            + 28 * guests
            - 9 * km
            + 45 * (room_type == ROOM_TYPES[0])
            + rng.gauss(0, 9)
        )
        rows.append(
            {
                "listing_id": 2**55 + 7 * i,
                "accommodates": float(guests),
                "bedrooms": rng.choice([None, 1.0, 1.0, 2.0, 3.0]),
                "beds": float(rng.randint(1, 4)),
                "bathrooms": rng.choice([1.0, 1.5, 2.0]),
                "bathroom_shared": 0.0,
                "amenities_count": float(rng.randint(0, 40)),
                "minimum_nights": float(rng.randint(1, 3)),
                "availability_365": float(rng.randint(0, 365)),
                "number_of_reviews": float(rng.randint(0, 90)),
                "review_scores_rating": None,
                "host_is_superhost": rng.choice([None, 0.0, 1.0]),
                "latitude": lat,
                "longitude": lon,
                "km_to_center": km,
                "room_type": room_type,
                "neighbourhood": rng.choice(
                    [None, "Città d'Alto", "a=b"]
                    + ["Nord" if lat > 41.9 else "Sud"] * 7
                ),
                "price_eur": round(max(price, 20.0), 2),
            }
        )
    return rows


def make_listing(listing_id: int, **overrides) -> dict:
    return (
        listings(1)[0]
        | {"listing_id": listing_id, "room_type": ROOM_TYPES[0]}
        | overrides
    )


def make_scrape(listing_id: int, **overrides) -> dict:
    defaults = {
        "id": listing_id,
        "last_scraped": NOON,
        "neighbourhood_cleansed": "Nord",
        "latitude": 41.91,
        "longitude": 12.47,
        "room_type": ROOM_TYPES[1],
        "accommodates": 2,
        "price": "$75.00",
        "price_quote_checkin_date": "2026-04-01",
        "price_quote_checkout_date": "2026-04-03",
    }
    return defaults | overrides


def make_request(request_id: int, **overrides) -> dict:
    defaults = dict.fromkeys(["room_type", "guests", "bedrooms", "beds", "bathrooms"])
    return (
        {"request_id": request_id, "requested_at": NOON, "place": "3"}
        | defaults
        | overrides
    )


PLACES = [
    {"place_id": 3, "name": "Porta della Città Nuova", "lat": 41.9, "lon": 12.48},
    {"place_id": 5, "name": "Città", "lat": 41.95, "lon": 12.55},
    {"place_id": 8, "name": "Oﬃcina Weißstraße 12 (100%)", "lat": 41.85, "lon": 12.4},
    {"place_id": 40, "name": "Isola_2", "lat": -41.9, "lon": -167.5},
]
