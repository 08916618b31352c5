"""Search the place catalog by text and assign areas to coordinates by nearest-neighbour vote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_max,
    col,
    collect_set,
    expr,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from nightrate.domain import N_NEIGHBOURS
from nightrate.functions import geo, text
from nightrate.operators.joins import lookup_join
from nightrate.operators.lineage import settle, with_columns_no_pushdown
from nightrate.operators.nearest import with_nearest, with_nearest_others
from nightrate.sources.tables import load

# Maximum length of the character n-grams used to index place names.
NGRAM_LENGTH = 8
# Use a single pool so that every listing is a candidate neighbour of every point.
_SINGLE_POOL_EXPR = "'' AS pool"


def with_place_matches(
    df: DataFrame, places: DataFrame, place_id: Column, query: Column
) -> DataFrame:
    """Add ``matches``: the place with ``place_id`` if set, else those whose name contains ``query``.

    Matching ignores case and accents and preserves catalog order. A query is compared only with
    names that contain its leading n-gram. The join is stateless, so it also supports streaming.
    """
    ngrams = (
        f"flatten(transform(sequence(1, greatest(length(folded), 1)), start ->"
        f" transform(sequence(1, {NGRAM_LENGTH}), size -> 'name ' || substr(folded, start, size))))"
    )
    index = (
        places.withColumn("folded", text.normalise_text(col("name")))
        .withColumn("clue", expr(f"explode(array_append({ngrams}, 'id ' || place_id))"))
        .groupBy("clue")
        .agg(
            sort_array(collect_set(struct("place_id", "name", "folded"))).alias(
                "matches"
            )
        )
    )
    # Materialize the index when streaming to avoid rebuilding it for every micro-batch.
    index = settle(index) if df.isStreaming else index
    index_size = places.selectExpr(
        f"sum(octet_length(name) * {NGRAM_LENGTH} + 1)"
    ).first()[0]
    join_key = f"coalesce('id ' || wanted_id, 'name ' || nullif(left(needle, {NGRAM_LENGTH}), ''))"
    queries = df.withColumns(
        {"wanted_id": place_id, "needle": text.normalise_text(query)}
    )
    substring_matches = "filter(matches, hit -> contains(hit.folded, needle))"
    verified_matches = (
        f"IF(length(needle) > {NGRAM_LENGTH}, {substring_matches}, matches)"
    )
    return (
        lookup_join(
            queries.withColumn("clue", expr(join_key)),
            index,
            ["clue"],
            index_size or 0,
            "left",
        )
        .withColumn("matches", expr(f"coalesce({verified_matches}, array())"))
        .drop("clue", "wanted_id", "needle")
    )


def search(queries: DataFrame, places: DataFrame) -> DataFrame:
    """Return one row per distinct query in ``typed`` and place whose name contains it."""
    distinct_queries = queries.select("typed").dropna().distinct()
    return (
        with_place_matches(
            distinct_queries, places, lit(None).cast("bigint"), text.trim(col("typed"))
        )
        .select("typed", posexplode_outer("matches").alias("index", "hit"))
        .filter("hit IS NOT NULL")
        .selectExpr("typed", "hit.place_id", "hit.name", "index + 1 AS hit_no")
    )


def resolve_places(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``method``, ``place_id``, ``name`` and ``n_matches`` for each request's ``place``.

    Numeric input is treated as an id and never searched as a name. Other text resolves to its
    first match.
    """
    query = col("place")
    digits = text.extract_digits(query)
    method = (
        when(text.is_blank(query), "blank").when(digits != "", "id").otherwise("name")
    )
    place_id = when(expr("method = 'id'"), digits.try_cast("bigint"))
    name = when(expr("method = 'name'"), text.trim(query))
    return with_place_matches(
        requests.withColumn("method", method), places, place_id, name
    ).selectExpr(
        *requests.columns,
        "method",
        "get(matches, 0).place_id AS place_id",
        "get(matches, 0).name AS name",
        "size(matches) AS n_matches",
    )


def label(places: DataFrame, listings: DataFrame) -> DataFrame:
    """Label each place with its nearest listings' most common area, in the model's vocabulary."""
    points = places.selectExpr(
        "place_id", "name", "lat AS latitude", "lon AS longitude", _SINGLE_POOL_EXPR
    )
    labelled = _with_majority_area(
        with_nearest(
            points, _prepare_voting_sites(listings), N_NEIGHBOURS, few_points=True
        )
    )
    return labelled.select(
        "place_id",
        "name",
        "latitude",
        "longitude",
        col("voted").alias("neighbourhood"),
        "votes",
        array_max("neighbours.km").alias("reach_km"),
        geo.km_to_center(col("latitude"), col("longitude")).alias("km_to_center"),
    )


def area_votes(dump: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare each geolocated dump row's stated area with the vote of its nearest other listings."""
    points = dump.dropna(subset=["latitude", "longitude"]).selectExpr(
        "id AS listing_id",
        "neighbourhood_cleansed AS stated",
        "latitude",
        "longitude",
        _SINGLE_POOL_EXPR,
    )
    return _with_majority_area(
        with_nearest_others(points, _prepare_voting_sites(listings), N_NEIGHBOURS)
    ).selectExpr(
        "listing_id",
        "stated",
        "voted",
        "votes",
        "coalesce(stated = voted, false) AS agrees",
    )


def _prepare_voting_sites(listings: DataFrame) -> DataFrame:
    """Select candidate neighbours. Ties on distance and id are broken by area, nulls last."""
    area_columns = "neighbourhood IS NULL AS abstains", "neighbourhood"
    return listings.selectExpr(
        _SINGLE_POOL_EXPR, "listing_id", "latitude", "longitude", *area_columns
    )


def _with_majority_area(df: DataFrame) -> DataFrame:
    """Add the neighbours' most common area and its ``votes``, breaking ties by ascending name."""
    winner = expr(
        "array_min(transform(array_distinct(ballots),"
        " area -> struct(size(array_remove(ballots, area)) AS against, area)))"
    )
    with_areas = with_columns_no_pushdown(
        df, ballots=array_compact("neighbours.neighbourhood")
    )
    vote_count = "coalesce(size(ballots) - winner.against, 0) AS votes"
    return with_columns_no_pushdown(with_areas, winner=winner).selectExpr(
        "*", "winner.area AS voted", vote_count
    )


def place_area_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each catalog place with the most common area among its 25 nearest listings."""
    labelled = label(load(spark, data_dir, "places"), load(spark, data_dir, "listings"))
    return labelled.drop("latitude", "longitude")


def place_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all places whose name contains a search query from the price requests."""
    queries = load(spark, data_dir, "price_requests").selectExpr("place AS typed")
    return search(queries, load(spark, data_dir, "places"))


def request_place_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to at most one place and report the match method."""
    requests = (
        load(spark, data_dir, "price_requests").select("request_id", "place").distinct()
    )
    return resolve_places(requests, load(spark, data_dir, "places")).drop("place")


def dump_area_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the dump's stated areas are missing or differ from nearby snapshot listings."""
    return area_votes(
        load(spark, data_dir, "raw_listings"), load(spark, data_dir, "listings")
    )
