"""Exact k-nearest-neighbour joins on the sphere, with no distance limit.

Both sides have ``pool``, ``latitude`` and ``longitude``, and a row is matched only with sites in
the same pool. Sites also have a ``listing_id`` and any payload columns to return. They are ordered
by distance rounded to a millimetre, then by id and payload; sites without coordinates sort last.

1. Query points are deduplicated, and only the first k sites at a location are candidates, so a
   location that holds a third of the table costs no more than any other.
2. Points and sites are partitioned into similarly sized *zones* along a Z-order curve, so dense
   areas get small zones. Each zone runs a local search and groups its sites into small *tiles*.
3. A point's current k-th distance is its search radius (``reach``). The few points whose radius
   extends beyond their zone traverse a bounding-box tree, one join per level, to find candidate
   tiles. Candidate sites from those tiles are shuffled to the points' zone for a second search.

Neighbour lists are k times the size of the table, so rows are shuffled with their point to where
its list is computed. Only rows at *hot* (skewed) points get their list through a lookup join.
Locations are shuffled to zones and tiles in degrees, then converted to unit vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    broadcast,
    coalesce,
    col,
    collect_list,
    cos,
    degrees,
    explode,
    expr,
    inline,
    least,
    lit,
    radians,
    row_number,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from nightrate.functions import geo
from nightrate.operators import bounded, proximity
from nightrate.operators.joins import lookup_join, union_by_name
from nightrate.operators.lineage import settle, materialize_and_count
from nightrate.operators.proximity import AXES, DEGREES, MISSING_COORDINATE, TIE
from nightrate.operators.zones import compute_z_order_ranges
from nightrate.session import ship_package

ZONE_ROWS = 8_192
TILE_SITES = 256
FAN_OUT = 16
MAX_SCANNED_POINTS = 50_000
MAX_SCANNED_POINTS_PER_POOL = 1_000

_POINT_COLUMNS = ["pool", "latitude", "longitude"]
_SITE_COLUMNS = [*DEGREES, "site"]
_BBOX_COLUMNS = [f"{axis}_{end}" for end in ("low", "high") for axis in AXES]
_IS_HOT_POINT = "isnull(rows[0])"


def with_nearest(
    rows: DataFrame,
    sites: DataFrame,
    k: int,
    *,
    few_points: bool = False,
    exact: bool = True,
) -> DataFrame:
    """Add ``neighbours``: up to ``k`` sites, nearest first, with their ``km`` and rounded ``mm``.

    ``few_points`` hints that the rows have few distinct locations, such as catalog places. If a
    size check confirms this, the sites are scanned once without being shuffled. When ``exact`` is
    false, the search only extends beyond a point's zone if that zone has fewer than ``k`` sites.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    ship_package(rows.sparkSession)
    points = _with_unit_vectors(rows.select(*_POINT_COLUMNS).dropna().distinct())
    payload = struct(
        "listing_id", *sites.drop("listing_id", *_POINT_COLUMNS).columns
    ).alias("site")
    sites = _with_unit_vectors(
        sites.where("pool IS NOT NULL").select(*_POINT_COLUMNS, payload)
    )

    local_points = (
        points.limit(MAX_SCANNED_POINTS + 1).toArrow() if few_points else None
    )
    if local_points is not None and _can_scan(local_points):
        joined = lookup_join(
            rows,
            _knn_by_scan(local_points, sites, k),
            _POINT_COLUMNS,
            len(local_points) * k,
            "left",
        )
    else:
        joined = _knn_join_by_zone(rows, sites, k, exact)
    return joined.withColumn("neighbours", coalesce("neighbours", array()))


def with_nearest_others(
    rows: DataFrame, sites: DataFrame, k: int, exact: bool = True
) -> DataFrame:
    """Like ``with_nearest``, but exclude the site with the row's own ``listing_id``."""
    exclude_self = (
        f"slice(filter(neighbours, site -> site.listing_id <> listing_id), 1, {k})"
    )
    return with_nearest(rows, sites, k + 1, exact=exact).withColumn(
        "neighbours", expr(exclude_self)
    )


def _with_unit_vectors(rows: DataFrame) -> DataFrame:
    has_coords = expr("latitude IS NOT NULL AND longitude IS NOT NULL")
    axes = geo.to_unit_vector(col("latitude"), col("longitude")).items()
    return rows.withColumns(
        {
            axis: when(has_coords, coord).otherwise(MISSING_COORDINATE)
            for axis, coord in axes
        }
    )


def _neighbours_schema(sites: DataFrame) -> StructType:
    """Build the schema of a point and its neighbours, whose first two fields are the sort key."""
    payload_fields = [*sites.schema["site"].dataType]
    neighbour_type = StructType([StructField("mm", DoubleType()), *payload_fields]).add(
        "km", "double"
    )
    point_schema = sites.select(_POINT_COLUMNS).schema.toNullable()
    return point_schema.add("neighbours", ArrayType(neighbour_type.toNullable()))


def _merge_top_k(k: int) -> Column:
    return expr(
        f"slice(sort_array(flatten(collect_list(neighbours))), 1, {k}) AS neighbours"
    )


def _can_scan(points: pa.Table) -> bool:
    pool_counts = points["pool"].value_counts().field("counts").to_numpy()
    return len(points) <= MAX_SCANNED_POINTS and all(
        pool_counts <= MAX_SCANNED_POINTS_PER_POOL
    )


def _knn_by_scan(points: pa.Table, sites: DataFrame, k: int) -> DataFrame:
    """Broadcast the points, find their k nearest sites per partition, and merge the results."""
    schema = _neighbours_schema(sites)
    broadcast_points = sites.sparkSession.sparkContext.broadcast(points)
    arrow_schema = to_arrow_schema(schema)

    def filter_by_pool(table: pa.Table, pool: str) -> pa.Table:
        return table.filter(pc.equal(table["pool"], pool))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates_by_pool = {}
        for batch in map(pa.table, batches):
            for pool in batch["pool"].unique().to_pylist():
                if pool not in candidates_by_pool:
                    candidates_by_pool[pool] = proximity.NeighbourCandidates(
                        filter_by_pool(broadcast_points.value, pool), k
                    )
                candidates_by_pool[pool].offer(filter_by_pool(batch, pool))
        for candidates in candidates_by_pool.values():
            results = proximity.find_neighbours(
                candidates.points, candidates.sites(), k
            )
            yield from results.select(schema.names).cast(arrow_schema).to_batches()

    relevant_sites = sites.where(col("pool").isin(points["pool"].unique().to_pylist()))
    return (
        relevant_sites.mapInArrow(scan_partition, schema)
        .withColumn("share", expr("spark_partition_id() div 1024"))
        .groupBy(*_POINT_COLUMNS, "share")
        .agg(_merge_top_k(k))
        .groupBy(*_POINT_COLUMNS)
        .agg(_merge_top_k(k))
    )


def _knn_join_by_zone(
    rows: DataFrame, sites: DataFrame, k: int, exact: bool
) -> DataFrame:
    """Add ``neighbours`` to every row, or null if the row has no pool or no coordinates."""
    has_coords = " AND ".join(f"nanvl({name}, NULL) IS NOT NULL" for name in DEGREES)
    is_valid = expr(f"pool IS NOT NULL AND {has_coords}")
    points = rows.where(is_valid).select(
        *_POINT_COLUMNS, struct(*rows.drop(*_POINT_COLUMNS).columns).alias("row")
    )
    sparse_points, hot_points, n_hot = _search_zones(
        _with_unit_vectors(points), sites, k, exact
    )
    exploded = sparse_points.withColumn("row", explode("rows")).select(
        *_POINT_COLUMNS, "row.*", "neighbours"
    )
    joined = lookup_join(
        rows, hot_points.drop("rows"), _POINT_COLUMNS, n_hot * k, "left"
    )
    return union_by_name(
        [joined.where(col("neighbours").isNotNull() | ~is_valid), exploded]
    )


def _search_zones(points: DataFrame, sites: DataFrame, k: int, exact: bool):
    """Return sparse-point results with their ``rows``, hot-point results, and the hot-point count."""
    row_type = points.schema["row"].dataType.toNullable()
    schema = _neighbours_schema(sites).add("rows", ArrayType(row_type))
    local_results = _answer_inside(*_assign_curve_ranges(points, sites, k), schema, k)
    needs_wider_search = ~_radius_within_zone() if exact else size("neighbours") < k
    flagged = local_results.withColumn(
        "is_open", expr("n_zones > 1") & needs_wider_search
    )
    first_pass = settle(
        flagged.withColumn("neighbours", expr("IF(is_open, NULL, neighbours)"))
    )
    n_hot, n_unresolved, n_tiles, n_sites, max_zone = first_pass.selectExpr(
        f"count_if(reach IS NOT NULL AND {_IS_HOT_POINT})",
        "count_if(is_open)",
        "count(tile)",
        "coalesce(sum(n_sites), 0)",
        "max(zone)",
    ).first()
    resolved = first_pass.where("NOT is_open AND reach IS NOT NULL").select(
        schema.names
    )
    sparse = resolved.where(f"NOT {_IS_HOT_POINT}")
    hot = resolved.where(_IS_HOT_POINT)
    if not n_unresolved:
        return sparse, hot, n_hot

    tiles = first_pass.where("tile IS NOT NULL")
    unresolved = first_pass.where("is_open")
    candidates = _fetch_candidate_sites(
        _find_candidate_tiles(unresolved, tiles, k, n_tiles, max_zone),
        tiles,
        n_sites,
        k,
    )
    sparse = sparse.union(
        _resolve_remaining_points(
            unresolved.where(f"NOT {_IS_HOT_POINT}"), candidates, schema, k
        )
    )
    hot = hot.union(
        _resolve_remaining_points(
            unresolved.where(_IS_HOT_POINT), candidates, schema, k
        )
    )
    return sparse, hot, n_hot


def _radius_within_zone() -> Column:
    """Check that the search box fits in the zone. Its SW and NE corners bound its Z-order values."""
    lat, lon = geo.to_lat_lon(*map(col, AXES))
    delta_lat = degrees(2 * asin(least(col("reach") / 2, lit(1.0))))
    delta_lon = delta_lat / cos(radians(F.abs(lat) + delta_lat))
    return (
        (F.abs(lat) + delta_lat < 89)
        & (F.abs(lon) + delta_lon < 180)
        & (geo.z_order(lat - delta_lat, lon - delta_lon) > col("curve_low"))
        & (geo.z_order(lat + delta_lat, lon + delta_lon) < col("curve_high"))
    )


def _assign_curve_ranges(
    points: DataFrame, sites: DataFrame, k: int
) -> tuple[DataFrame, int]:
    """Return points and sites partitioned by Z-order ``range``, and the zone count per range."""
    z_value = geo.z_order(*geo.to_lat_lon(*map(col, AXES)))
    curve = when(col("z") == MISSING_COORDINATE, 2**62).otherwise(z_value)
    locations = union_by_name([sites, points])
    # A location usually contributes two rows: a point and a site.
    ranges, per_range = compute_z_order_ranges(
        locations.withColumn("curve", curve), ZONE_ROWS // 2
    )
    capped = _cap_hot_points(locations, k).withColumn("curve", curve)
    with_ranges = capped.withColumns(
        {"range": ranges.range, "n_zones": ranges.n_ranges * per_range}
    )
    return with_ranges.drop(*AXES).repartition("range", "pool"), per_range


def _cap_hot_points(locations: DataFrame, k: int) -> DataFrame:
    """Reduce locations with over k rows and sites to their first k sites and one null ``row``."""
    # Degrees hash identically on every machine, whereas sines may differ in the last bit.
    location_key = when(col("z") < MISSING_COORDINATE, struct(*DEGREES))
    # A hash collision may flag a point as hot, which changes its join strategy but not its result.
    hashed = locations.withColumn("spot", F.hash("pool", location_key))
    hot_keys, n_hot_keys = bounded.materialize_by_size(
        hashed.groupBy("spot").count().where(f"count > {k}")
    )
    flagged = lookup_join(hashed, hot_keys, ["spot"], n_hot_keys, "left")
    sparse = flagged.where("count IS NULL")
    hot = flagged.where("count IS NOT NULL")
    site_rank = row_number().over(Window.partitionBy(*AXES, "pool").orderBy("site"))
    sites = (
        hot.where("site IS NOT NULL")
        .withColumn("turn", site_rank)
        .where(f"turn <= {k}")
    )
    points = hot.where("site IS NULL").select(*_POINT_COLUMNS, *AXES).distinct()
    return union_by_name([sparse, sites, points]).select(locations.columns)


def _answer_inside(
    zoned: DataFrame, per_range: int, answer: StructType, k: int
) -> DataFrame:
    """Search each zone locally, returning a row per point (with ``reach``) and per ``tile``."""
    long_cols = ["zone", "n_zones", "curve_low", "curve_high", "tile", "n_sites"]
    extra_fields = [StructField(name, LongType()) for name in long_cols]
    extra_fields += [
        StructField(name, DoubleType()) for name in (*AXES, "reach", *_BBOX_COLUMNS)
    ]
    sites_type = ArrayType(zoned.select(_SITE_COLUMNS).schema.toNullable())
    schema = StructType([*answer, *extra_fields]).add("sites", sites_type)
    arrow_schema = to_arrow_schema(schema)
    max_tile_size = TILE_SITES

    def search_zone(zone: pa.Table) -> pa.Table:
        is_site = zone["site"].is_valid()
        points = zone.filter(pc.invert(is_site))
        sites = zone.filter(is_site)
        for name, agg_fn in {"curve_low": pc.min, "curve_high": pc.max}.items():
            points = points.append_column(
                name, pa.repeat(agg_fn(zone["curve"]), len(points))
            )
        parts = [proximity.find_neighbours(points, sites, k)]
        # A NaN would propagate to its tile's bounding box and to every ancestor box.
        valid_idx = np.flatnonzero(~np.isnan(sites["x"].to_numpy()))
        if len(valid_idx):
            z_values = zone["curve"].filter(is_site).to_numpy()
            tile_members = proximity.grid_cells(z_values, valid_idx, max_tile_size)
            parts.append(
                _build_tile_table(zone.select(["pool", "zone"]), sites, tile_members)
            )
        parts.append(arrow_schema.empty_table())
        padded = pa.concat_tables(parts, promote_options="permissive")
        return padded.select(schema.names).cast(arrow_schema)

    def search_range(rows: pa.Table) -> pa.Table:
        rows = proximity.on_sphere(_group_rows_by_point(rows))
        rows = rows.sort_by([(name, "ascending") for name in ("curve", *AXES)])
        first_zone = rows["range"][0].as_py() * per_range
        zone_size = math.ceil(len(rows) / per_range)
        rows = rows.append_column(
            "zone", pa.array(first_zone + np.arange(len(rows)) // zone_size)
        )
        return pa.concat_tables(
            search_zone(rows.slice(start, zone_size))
            for start in range(0, len(rows), zone_size)
        )

    return zoned.groupBy("range", "pool").applyInArrow(search_range, schema)


def _sort_by_coordinates(table: pa.Table) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in DEGREES])


def _group_rows_by_point(locations: pa.Table) -> pa.Table:
    """Deduplicate points, collecting their ``rows`` into a list. Sites pass through."""
    is_site = locations["site"].is_valid()
    points = _sort_by_coordinates(locations.filter(pc.invert(is_site)))
    sites = locations.filter(is_site)
    deltas = np.diff(proximity.coordinates(points, DEGREES), axis=0, prepend=np.nan)
    group_starts = np.flatnonzero(deltas.any(axis=1))
    rows = pa.ListArray.from_arrays(
        np.append(group_starts, len(points)), points["row"].combine_chunks()
    )
    points = points.take(group_starts).append_column("rows", rows)
    return pa.concat_tables([sites, points], promote_options="default").drop_columns(
        "row"
    )


def _build_tile_table(
    keys: pa.Table, sites: pa.Table, tile_members: list[np.ndarray]
) -> pa.Table:
    offsets = np.cumsum([0, *map(len, tile_members)])
    ordered = sites.take(np.concatenate(tile_members))
    coords = proximity.coordinates(ordered)
    bounds = np.hstack(
        [ufunc.reduceat(coords, offsets[:-1]) for ufunc in (np.minimum, np.maximum)]
    )
    site_structs = ordered.select(_SITE_COLUMNS).to_struct_array().combine_chunks()
    return pa.table(
        {
            **{name: keys[name][: len(tile_members)] for name in keys.column_names},
            **dict(zip(_BBOX_COLUMNS, bounds.T)),
            "tile": np.arange(len(tile_members)),
            "n_sites": np.diff(offsets),
            "sites": pa.ListArray.from_arrays(offsets, site_structs),
        }
    )


def _find_candidate_tiles(
    points: DataFrame, tiles: DataFrame, k: int, n_tiles: int, max_zone: int
):
    """Pair each point with the tiles in its radius, pruning by zone group, zone, then tile."""
    tiles = settle(tiles.select("pool", "zone", "tile", "n_sites", *_BBOX_COLUMNS))
    bbox_aggs = [
        expr(f"{'min' if 'low' in name else 'max'}({name}) AS {name}")
        for name in _BBOX_COLUMNS
    ]
    n_levels = math.ceil(math.log(max_zone + 1.5, FAN_OUT))
    levels = [f"zone div {FAN_OUT**level}" for level in range(n_levels, -1, -1)] + [
        "tile"
    ]
    passthrough_cols = [*_POINT_COLUMNS, *AXES, "reach", "home"]
    frontier = points.selectExpr(*passthrough_cols[:-1], "zone AS home", "0L AS box")
    for parent, box in pairwise(levels):
        boxes = tiles.groupBy(
            "pool", expr(parent).alias("parent"), expr(box).alias("box")
        )
        boxes = boxes.agg(F.sum("n_sites").alias("n_sites"), *bbox_aggs)
        frontier = frontier.selectExpr(*passthrough_cols, "box AS parent")
        frontier = _prune_by_radius(
            lookup_join(frontier, boxes, ["pool", "parent"], n_tiles), k
        )
    return frontier.selectExpr(*passthrough_cols, "parent AS zone", "box AS tile")


def _prune_by_radius(pairs: DataFrame, k: int) -> DataFrame:
    """Drop boxes outside the radius. The far corner of any box with k sites caps the radius."""

    def build_norm_expr(template: str) -> str:
        return "sqrt({})".format(
            " + ".join(f"pow({template.format(axis)}, 2)" for axis in AXES)
        )

    min_distance = build_norm_expr("greatest({0}_low - {0}, {0} - {0}_high, 0D)")
    max_distance = build_norm_expr("greatest({0} - {0}_low, {0}_high - {0})")
    with_distances = pairs.selectExpr(
        *pairs.drop("n_sites", *_BBOX_COLUMNS).columns,
        f"{min_distance} AS gap",
        f"IF(n_sites >= {k}, least(reach, {max_distance}), reach) AS vouched",
    )
    min_radius = F.min("vouched").over(
        Window.partitionBy("latitude", "longitude", "pool")
    )
    in_radius = f"gap <= reach + {TIE}D"
    return (
        with_distances.where(in_radius).withColumn("reach", min_radius).where(in_radius)
    )


def _fetch_candidate_sites(
    point_tile_pairs: DataFrame, tiles: DataFrame, n_sites: int, k: int
) -> DataFrame:
    """Return candidate sites per ``zone``. Points are grouped by source zone to bound group size."""
    keys = ["pool", "zone", "tile"]
    schema = tiles.select("pool", "zone", inline("sites")).schema
    arrow_schema = to_arrow_schema(schema)
    points_agg = collect_list(struct(*DEGREES, "reach")).alias("points")
    query_groups = point_tile_pairs.groupBy(*keys, "home").agg(points_agg)
    if n_sites > bounded.MAX_BROADCAST_ROWS:
        # The tiles will be shuffled, so first drop those that no point queries.
        query_groups, n_groups = materialize_and_count(query_groups)
        if n_groups <= bounded.MAX_BROADCAST_ROWS:
            tiles = tiles.join(broadcast(query_groups.select(keys)), keys, "left_semi")

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pool, source_zone, *points_and_sites in zip(*batch.columns):
                sides = (
                    pa.Table.from_struct_array(side.values) for side in points_and_sites
                )
                candidates = proximity.wanted(
                    *map(proximity.on_sphere, sides), k
                ).select(_SITE_COLUMNS)
                key_cols = [
                    pa.repeat(key, len(candidates)) for key in (pool, source_zone)
                ]
                yield from pa.table(
                    [*key_cols, *candidates.columns], schema=arrow_schema
                ).to_batches()

    joined = lookup_join(
        query_groups,
        tiles.select(*keys, "sites"),
        keys,
        n_sites,
        items_per_row=ZONE_ROWS,
    )
    return joined.select("pool", "home", "points", "sites").mapInArrow(
        select_candidates, schema
    )


def _resolve_remaining_points(
    points: DataFrame, candidates: DataFrame, schema: StructType, k: int
) -> DataFrame:
    """Find neighbours for each zone's unresolved points among its candidate sites."""
    arrow_schema = to_arrow_schema(schema)

    def search_zone(queries: pa.Table, sites: pa.Table) -> pa.Table:
        if not len(queries):
            return arrow_schema.empty_table()
        queries = proximity.on_sphere(queries)
        sites = proximity.on_sphere(_sort_by_coordinates(sites))
        return (
            proximity.find_neighbours(queries, sites, k)
            .select(schema.names)
            .cast(arrow_schema)
        )

    zones = points.select(*_POINT_COLUMNS, "zone", "rows").groupBy("pool", "zone")
    return zones.cogroup(candidates.groupBy("pool", "zone")).applyInArrow(
        search_zone, schema
    )
