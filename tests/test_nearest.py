import math
import random
from unittest.mock import patch

import pytest

from nightrate.operators import nearest
from nightrate.operators.bounded import create_local_df
from nightrate.plans import places
from tests import brute_force, factories
from tests.helpers import assert_rows_equal, records, shuffle_row_types, table

_SITES_SCHEMA = "pool string, listing_id long, latitude double, longitude double"


def make_edge_case_sites() -> list[tuple]:
    """Build sites covering a dense cluster, both poles, the date line and null coordinates.

    About a third of the sites share one point to simulate skew.
    """
    rng = random.Random(4)
    coords = [
        (round(rng.gauss(41.9, 0.01), 3), round(rng.gauss(12.5, 0.01), 3))
        for _ in range(330)
    ]
    coords += [(41.9, 12.5)] * 200 + [(None, 12.5), (41.9, None), (None, None)] * 4
    coords += [(rng.uniform(-1, 1), rng.choice([-179.99, 179.99])) for _ in range(30)]
    coords += [(rng.choice([-89.99, 89.99]), rng.uniform(-180, 180)) for _ in range(30)]
    rng.shuffle(coords)
    sparse_sites = [
        ("few", 1, 0.0, 0.0),
        ("few", 2, None, None),
        ("few", 0, None, 3.0),
        (None, 3, 1.0, 1.0),
    ]
    return [
        ("town", 2**60 + i, *coord) for i, coord in enumerate(coords)
    ] + sparse_sites


def test_duplicate_coordinates_reduce_to_k_sites_and_one_query_point(spark):
    sites_df = create_local_df(
        spark, [("town", i, 41.9, 12.5) for i in range(500)], _SITES_SCHEMA
    )
    with patch.object(
        nearest, "_answer_inside", side_effect=nearest._answer_inside
    ) as search_spy:
        actual = records(nearest.with_nearest(sites_df, sites_df, 3))
    assert search_spy.call_args.args[0].count() == 3 + 1
    assert [[n["listing_id"] for n in row["neighbours"]] for row in actual] == [
        [0, 1, 2]
    ] * 500


def test_area_votes_do_not_shuffle_neighbour_arrays(spark, data_dir, monkeypatch):
    expected = records(places.dump_area_votes(spark, data_dir))
    monkeypatch.setattr(nearest, "ZONE_ROWS", 200)
    votes_df = places.dump_area_votes(spark, data_dir)
    shuffled_types = shuffle_row_types(votes_df)
    assert shuffled_types and not any(
        "neighbours" in row_type for row_type in shuffled_types
    )
    assert_rows_equal(votes_df, expected)


def expected_comparables(listings: list[dict]) -> list[dict]:
    eligible = [
        r
        for r in listings
        if None not in (r["latitude"], r["longitude"], r["room_type"])
    ]
    pools, rows = brute_force.pools(eligible), []
    for row in eligible:
        exact_pool = pools[row["room_type"], row["accommodates"]]
        pool = exact_pool if len(exact_pool.rows) > 1 else pools[row["room_type"],]
        neighbours = pool.nearest(
            row["latitude"], row["longitude"], 5, without=row["listing_id"]
        )
        for rank, (neighbour, km) in enumerate(neighbours, start=1):
            rows.append(
                {
                    "listing_id": row["listing_id"],
                    "nearness": rank,
                    "comparable_id": neighbour["listing_id"],
                    "km": km,
                    "comparable_eur": neighbour["price_eur"],
                    "used_fallback": pool is not exact_pool,
                }
            )
    return rows


def test_place_labels_match_brute_force(spark, data_dir):
    expected = brute_force.label_places(
        table(data_dir, "places"), table(data_dir, "listings")
    )
    assert_rows_equal(places.place_area_labels(spark, data_dir), expected)


@pytest.mark.parametrize(
    "areas", [[], [None], ["b", "É", "É", "b", "a", None, None, None]]
)
def test_place_labels_with_few_listings(spark, tmp_path, areas):
    listings = [
        factories.make_listing(i, neighbourhood=a, latitude=None)
        for i, a in enumerate(areas)
    ]
    input_dir = factories.write_tables(
        tmp_path, listings=listings, places=factories.PLACES
    )
    expected = brute_force.label_places(factories.PLACES, listings)
    assert_rows_equal(places.place_area_labels(spark, input_dir), expected)


def test_dump_area_votes_match_brute_force(spark, data_dir):
    pool = brute_force.Pool(table(data_dir, "listings"))
    expected = []
    for row in table(data_dir, "raw_listings"):
        if None not in (row["latitude"], row["longitude"]):
            neighbours = pool.nearest(
                row["latitude"], row["longitude"], 25, without=row["id"]
            )
            (voted, votes), stated = (
                brute_force.majority_vote(neighbours),
                row["neighbourhood_cleansed"],
            )
            agrees = voted is not None and voted == stated
            expected.append(
                dict(
                    listing_id=row["id"],
                    stated=stated,
                    voted=voted,
                    votes=votes,
                    agrees=agrees,
                )
            )
    assert_rows_equal(places.dump_area_votes(spark, data_dir), expected)
