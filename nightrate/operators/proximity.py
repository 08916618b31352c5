"""In-memory, vectorized nearest-neighbour search over bounded sets of query points and sites.

Tables have ``latitude``, ``longitude`` and unit-sphere coordinates. Sites also have a ``site``
struct whose first field is ``listing_id``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightrate.domain import EARTH_RADIUS_KM

AXES = ("x", "y", "z")
DEGREES = ("latitude", "longitude")
# Per-axis sentinel that puts sites without coordinates farther away than any on the unit sphere.
MISSING_COORDINATE = 9.0
# Chord lengths that differ by less than this may round to the same millimetre.
TIE = 2e-6 / EARTH_RADIUS_KM
# Upper bound on the error in a chord length computed by a matrix product of distant points.
_ROUNDING_TOLERANCE = 1e-7
_PATCH_SITES = 256
_SITE_BATCH_SIZE = 1_000


def coordinates(table: pa.Table, columns: tuple[str, ...] = AXES) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in columns])


def on_sphere(table: pa.Table) -> pa.Table:
    """Add unit-sphere coordinates computed from latitude and longitude."""
    lat, lon = np.radians(coordinates(table, DEGREES)).T
    has_coords = pc.and_(*(table[name].is_valid() for name in DEGREES)).to_numpy()
    xyz = np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
    for axis, values in zip(AXES, xyz):
        table = table.append_column(
            axis, pa.array(np.where(has_coords, values, MISSING_COORDINATE))
        )
    return table


def grid_cells(
    z_values: np.ndarray, indices: np.ndarray, max_size: int
) -> list[np.ndarray]:
    """Split row indices into Z-order grid cells of at most ``max_size`` rows each."""
    if len(indices) <= max_size:
        return [indices]
    split_bit = int(z_values[indices].min() ^ z_values[indices].max()).bit_length() - 1
    is_upper = (
        z_values[indices] >> split_bit & 1
        if split_bit >= 0
        else np.arange(len(indices)) % 2
    )
    return [
        cell
        for side in (0, 1)
        for cell in grid_cells(z_values, indices[is_upper == side], max_size)
    ]


class NeighbourCandidates:
    """Incrementally track the sites that may be among the k nearest to any query point."""

    def __init__(self, points: pa.Table, k: int):
        self.points = points
        self._at = coordinates(points)
        self._k = k
        self._reach = np.full(len(points), np.inf)
        self._kept = []
        self._n_new = 0

    def offer(self, sites: pa.Table) -> None:
        for start in range(0, len(sites), _SITE_BATCH_SIZE):
            batch = sites.slice(start, _SITE_BATCH_SIZE)
            sq_norms, pair_terms = _squared_chords(self._at, coordinates(batch))
            self._kept.append(
                batch.filter(
                    (pair_terms <= (self._reach**2 - sq_norms)[:, None]).any(axis=0)
                )
            )
            self._n_new += len(self._kept[-1])
            if self._n_new >= len(self._kept[0]) or len(self._kept) > _SITE_BATCH_SIZE:
                self._kept, self._n_new = [self.sites()], 0

    def sites(self) -> pa.Table:
        sites, k = pa.concat_tables(self._kept), self._k
        site_xyz = coordinates(sites)
        order = np.lexsort((_tie_break_order(sites), *site_xyz.T))
        order = np.delete(
            order,
            np.flatnonzero((site_xyz[order[k:]] == site_xyz[order[:-k]]).all(axis=1))
            + k,
        )
        keep_mask = np.zeros(len(order), bool)
        for group, candidates, in_radius, radius in _iter_candidates(
            self._at, site_xyz[order], k
        ):
            self._reach[group] = radius + _ROUNDING_TOLERANCE
            keep_mask[candidates] |= in_radius.any(axis=0)
        return sites.take(order[keep_mask])


def find_neighbours(points: pa.Table, sites: pa.Table, k: int) -> pa.Table:
    """Add ``neighbours`` and the search radius ``reach``, which is infinite with under k sites."""
    point_xyz = coordinates(points)
    site_xyz = coordinates(sites)
    tie_ranks = _tie_break_order(sites)
    degrees = [coordinates(table, DEGREES) for table in (points, sites)]
    shape = len(points), min(k, len(sites))
    neighbour_idx = np.empty(shape, int)
    km = np.empty(shape)
    radius = np.full(len(points), np.inf)
    for group, candidates, in_radius, group_radius in _iter_candidates(
        point_xyz, site_xyz, k
    ):
        radius[group] = group_radius
        point_idx, site_idx = np.nonzero(in_radius)
        distance = _haversine_km(
            degrees[0][group[point_idx]], degrees[1][candidates[site_idx]]
        )
        order = np.lexsort(
            (tie_ranks[candidates[site_idx]], _millimetres(distance), point_idx)
        )
        top_k = order[
            np.searchsorted(point_idx, np.arange(len(group)))[:, None]
            + np.arange(shape[1])
        ]
        neighbour_idx[group], km[group] = candidates[site_idx[top_k]], distance[top_k]

    payload = sites["site"].combine_chunks().take(neighbour_idx.ravel())
    entries = pa.StructArray.from_arrays(
        [
            _millimetres(km.ravel()),
            *payload.flatten(),
            pa.array(km.ravel(), from_pandas=True),
        ],
        ["mm", *payload.type.names, "km"],
    )
    neighbours = pa.ListArray.from_arrays(
        np.arange(len(points) + 1) * shape[1], entries
    )
    return points.append_column("neighbours", neighbours).append_column(
        "reach", pa.array(radius)
    )


def wanted(points: pa.Table, sites: pa.Table, k: int) -> pa.Table:
    """Filter a small site table to those among some point's k nearest and within its ``reach``."""
    point_xyz = coordinates(points)
    site_xyz = coordinates(sites)
    sq_norms, pair_terms = _squared_chords(point_xyz, site_xyz)
    in_radius = (
        pair_terms
        <= (np.square(points["reach"].to_numpy() + _ROUNDING_TOLERANCE) - sq_norms)[
            :, None
        ]
    )
    return sites.filter(
        (in_radius & _within_kth_distance(point_xyz, site_xyz, k)[0]).any(axis=0)
    )


def _iter_candidates(point_xyz: np.ndarray, site_xyz: np.ndarray, k: int):
    """Yield point indices, candidate site indices, an in-radius mask and radii per point group."""
    by_axis = site_xyz.T.copy()
    for group, candidates in _patches(
        point_xyz, site_xyz, np.arange(len(point_xyz)), np.arange(len(site_xyz)), k
    ):
        if len(candidates) < len(site_xyz):
            radius = _within_kth_distance(point_xyz[group], site_xyz[candidates], k)[1][
                :, None
            ]
            low = (point_xyz[group] - radius).min(axis=0)
            high = (point_xyz[group] + radius).max(axis=0)
            candidates = np.flatnonzero(
                ((low[:, None] <= by_axis) & (by_axis <= high[:, None])).all(0)
            )
        yield group, candidates, *_within_kth_distance(
            point_xyz[group], site_xyz[candidates], k
        )


def _patches(
    point_xyz: np.ndarray,
    site_xyz: np.ndarray,
    point_idx: np.ndarray,
    site_idx: np.ndarray,
    k: int,
):
    """Split points k-d tree style into groups with enough nearby sites to bound the search radius."""
    if len(point_idx) and len(site_idx) > max(_PATCH_SITES, 2 * k):
        axis = np.ptp(site_xyz[site_idx], axis=0).argmax()
        lower, upper = np.array_split(site_idx[site_xyz[site_idx, axis].argsort()], 2)
        is_below = point_xyz[point_idx, axis] < site_xyz[upper[0], axis]
        yield from _patches(point_xyz, site_xyz, point_idx[is_below], lower, k)
        yield from _patches(point_xyz, site_xyz, point_idx[~is_below], upper, k)
    elif len(point_idx) and len(site_idx):
        yield point_idx, site_idx


def _within_kth_distance(
    points: np.ndarray, sites: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of sites within each point's k-th chord length, with ties, and that length."""
    if len(sites) < k:
        return np.ones((len(points), len(sites)), bool), np.full(len(points), np.inf)
    sq_norms, pair_terms = _squared_chords(points, sites)
    kth_squared = np.abs(np.partition(pair_terms, k - 1)[:, k - 1] + sq_norms)
    radius = np.sqrt(kth_squared + 1e-13 * (kth_squared + sq_norms)) + TIE
    return pair_terms <= (np.square(radius) - sq_norms)[:, None], radius


def _squared_chords(
    points: np.ndarray, sites: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-point and pairwise terms that sum to the squared chord lengths."""
    # Shift to a nearby origin to limit rounding error in the matrix product.
    points, sites = points - points[0], sites - points[0]
    pair_terms = points @ (-2 * sites.T)
    pair_terms += np.square(sites).sum(axis=1)
    return np.square(points).sum(axis=1), pair_terms


def _tie_break_order(sites: pa.Table) -> np.ndarray:
    """Rank sites by id, then by their remaining payload fields, to break distance ties."""
    payload = pa.Table.from_struct_array(sites["site"].combine_chunks())
    sort_keys = [(name, "ascending") for name in payload.column_names]
    return np.argsort(
        pc.sort_indices(payload, sort_keys, null_placement="at_start").to_numpy()
    )


def _millimetres(km: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(km), np.inf, np.rint(km * 1e6))


def _haversine_km(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    hav_lat, hav_lon = np.square(np.sin(np.radians(end - start) / 2)).T
    hav_angle = hav_lat + hav_lon * np.cos(np.radians(start[:, 0])) * np.cos(
        np.radians(end[:, 0])
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(hav_angle.clip(0, 1)))
