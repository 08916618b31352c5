"""Brute-force reference implementations of the Spark jobs in plain Python."""

import math
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import numpy as np

from nightrate.domain import CATEGORY_FEATURES, NUMERIC_FEATURES, ROOM_TYPES


def distance_km(lat, lon, other_lat, other_lon):
    """Return the haversine distance in kilometres for scalars or arrays."""
    delta_lat = np.radians(other_lat - lat)
    delta_lon = np.radians(other_lon - lon)
    cos_product = np.cos(np.radians(lat)) * np.cos(np.radians(other_lat))
    return 12742.0176 * np.arcsin(
        np.sqrt(np.sin(delta_lat / 2) ** 2 + cos_product * np.sin(delta_lon / 2) ** 2)
    )


def km_to_centre(lat: float, lon: float) -> float:
    return float(distance_km(lat, lon, 41.8962, 12.4823))


class Pool:
    """Candidate listings for exhaustive nearest-neighbour search."""

    def __init__(self, rows):
        self.rows = list(rows)
        self.ids = np.array([row["listing_id"] for row in self.rows], dtype=np.int64)
        self.at = [
            np.array([row[c] for row in self.rows], float)
            for c in ("latitude", "longitude")
        ]

    def nearest(self, lat, lon, k, without=None) -> list[tuple[dict, float | None]]:
        km = distance_km(lat, lon, *self.at)
        order = np.lexsort((self.ids, km.round(6)))
        order = order[self.ids[order] != without][:k]
        return [
            (self.rows[i], None if np.isnan(km[i]) else float(km[i])) for i in order
        ]


def pools(listings) -> dict[tuple, Pool]:
    """Group listings into pools keyed by (room type, guests) and by (room type,)."""
    groups = defaultdict(list)
    for row in listings:
        groups[row["room_type"],].append(row)
        if row["accommodates"] is not None:
            groups[row["room_type"], row["accommodates"]].append(row)
    return defaultdict(
        lambda: Pool([]), {key: Pool(rows) for key, rows in groups.items()}
    )


def majority_vote(neighbours) -> tuple[str | None, int]:
    votes = Counter(
        row["neighbourhood"]
        for row, _ in neighbours
        if row["neighbourhood"] is not None
    )
    return min(votes.items(), key=lambda item: (-item[1], item[0]), default=(None, 0))


def label_places(places, listings) -> list[dict]:
    pool, labels = Pool(listings), []
    for place in places:
        neighbours = pool.nearest(place["lat"], place["lon"], 25)
        neighbourhood, votes = majority_vote(neighbours)
        labels.append(
            {
                "place_id": place["place_id"],
                "name": place["name"],
                "neighbourhood": neighbourhood,
                "votes": votes,
                "reach_km": max(
                    (km for _, km in neighbours if km is not None), default=None
                ),
                "km_to_center": km_to_centre(place["lat"], place["lon"]),
            }
        )
    return labels


def normalize_text(text: str) -> str:
    base_chars = [
        char
        for char in unicodedata.normalize("NFKD", text)
        if unicodedata.combining(char) == 0
    ]
    return "".join(base_chars).casefold()


class Catalog:
    def __init__(self, places):
        self.places = sorted(places, key=lambda place: place["place_id"])
        self.names = [normalize_text(place["name"]) for place in self.places]

    def search(self, query: str) -> list[dict]:
        term = normalize_text(query.strip())
        return [
            place
            for place, name in zip(self.places, self.names)
            if term and term in name
        ]

    def candidates(self, query: str | None) -> tuple[str, list[dict]]:
        query = (query or "").strip()
        if re.fullmatch("[0-9]+", query):
            return (
                "id",
                [
                    p
                    for p in self.places
                    if str(p["place_id"]) == (query.lstrip("0") or "0")
                ],
            )
        return ("name" if query else "blank"), self.search(query)


def request_status(place_id, room_type, guests, bedrooms, beds, bathrooms) -> str:
    if place_id is None:
        return "unknown_place"
    if room_type not in ROOM_TYPES:
        return "unknown_room_type"
    if None in (guests, bedrooms, beds, bathrooms):
        return "unreadable_number"
    checks = {
        "bad_guests": guests in range(1, 17),
        "bad_bedrooms": bedrooms in range(17),
        "bad_beds": beds in range(1, 17),
        "bad_bathrooms": bathrooms * 2 in range(33),
    }
    return next(
        (reason for reason, is_valid in checks.items() if not is_valid), "accepted"
    )


def design_value(row: dict, label: str, medians: dict) -> float:
    feature, is_category, category = label.partition("=")
    if is_category:
        return float(row.get(feature) == category)
    return medians[feature] if row.get(feature) is None else row[feature]


class SavedModels:
    def __init__(self, models, nodes):
        self.models = {model["model_name"]: model for model in models}
        self.trees = defaultdict(lambda: defaultdict(dict))
        for node in sorted(nodes, key=lambda node: node["tree_no"]):
            self.trees[node["model_name"]][node["tree_no"]][node["node_no"]] = node

    def verdicts(self, name: str, rows: list[dict]) -> np.ndarray:
        """Return per-tree predictions with shape (n_trees, n_rows)."""
        labels = {
            node["cut_column"]
            for tree in self.trees[name].values()
            for node in tree.values()
        }
        medians = self.models[name]["medians"]
        leaf_values = []
        for row in rows:
            values = {
                label: design_value(row, label, medians) for label in labels - {""}
            }
            for tree in self.trees[name].values():
                node = tree[0]
                while node["left_no"] != -1:
                    child_key = (
                        "left_no"
                        if values[node["cut_column"]] <= node["threshold"]
                        else "right_no"
                    )
                    node = tree[node[child_key]]
                leaf_values.append(node["leaf_value"])
        return np.reshape(leaf_values, (len(rows), -1)).T

    def predict(self, name: str, rows: list[dict]) -> np.ndarray:
        model = self.models[name]
        tree_predictions = self.verdicts(name, rows)
        if model["recipe"] == "boosting":
            return model["base_price"] + tree_predictions.sum(axis=0)
        return tree_predictions.mean(axis=0)

    def quotes(self, rows: list[dict]) -> list[dict]:
        quotes = []
        for raw in zip(
            *(self.predict(name, rows).tolist() for name in ("point", "low", "high"))
        ):
            price, low, high = (max(value, 20.0) for value in raw)
            quotes.append(
                {
                    "price_eur": price,
                    "low_eur": min(low, price),
                    "high_eur": max(high, price),
                    "floored": min(raw) < 20,
                    "widened": not low <= price <= high,
                }
            )
        return quotes


def design(train: list[dict]) -> tuple[list[str], dict]:
    """Return the design matrix column labels and the medians used for imputation."""
    medians = {
        name: statistics.median(
            [row[name] for row in train if row[name] is not None] or [0.0]
        )
        for name in NUMERIC_FEATURES
    }
    labels = list(NUMERIC_FEATURES)
    for name in CATEGORY_FEATURES:
        labels += [
            f"{name}={value}" for value in sorted({row[name] for row in train} - {None})
        ]
    return labels, medians


class ExactTree:
    """Regression tree that evaluates every threshold of every feature at each node."""

    def __init__(self, train: list[dict], depth: int = 3, min_leaf: int = 1):
        self.min_leaf = min_leaf
        self.labels, self.medians = design(train)
        features = [
            [design_value(row, label, self.medians) for label in self.labels]
            for row in train
        ]
        self.nodes = []
        self._grow(
            np.array(features), np.array([row["price_eur"] for row in train]), 0, depth
        )

    def _grow(
        self, features: np.ndarray, prices: np.ndarray, depth: int, max_depth: int
    ) -> int:
        node = dict.fromkeys(["cut_column", "threshold", "left_no", "right_no"])
        node |= dict(
            node_no=len(self.nodes),
            depth=depth,
            n_rows=len(prices),
            mean_price=prices.mean(),
        )
        self.nodes.append(node)
        splits = []
        for col_idx, column in enumerate(
            features.T if depth < max_depth and np.ptp(prices) else []
        ):
            distinct = np.unique(column)
            for threshold in (distinct[1:] + distinct[:-1]) / 2:
                left = prices[column <= threshold]
                right = prices[column > threshold]
                gain = (
                    len(left)
                    * len(right)
                    / len(prices)
                    * (left.mean() - right.mean()) ** 2
                )
                if min(len(left), len(right)) >= self.min_leaf:
                    splits.append((col_idx, threshold, gain))
        if splits:
            best_gain = max(gain for *_, gain in splits)
            col_idx, threshold, _ = min(
                s for s in splits if s[2] >= best_gain * (1 - 1e-9)
            )
            left_mask = features[:, col_idx] <= threshold
            node |= {"cut_column": self.labels[col_idx], "threshold": float(threshold)}
            for child_key, mask in (("left_no", left_mask), ("right_no", ~left_mask)):
                node[child_key] = self._grow(
                    features[mask], prices[mask], depth + 1, max_depth
                )
        return node["node_no"]

    def path(self, row: dict) -> list[dict]:
        path = [self.nodes[0]]
        while (node := path[-1])["cut_column"]:
            goes_left = (
                design_value(row, node["cut_column"], self.medians) <= node["threshold"]
            )
            path.append(self.nodes[node["left_no" if goes_left else "right_no"]])
        return path

    def misses(self, rows: list[dict], depth: int) -> np.ndarray:
        return np.array(
            [r["price_eur"] - self.path(r)[: depth + 1][-1]["mean_price"] for r in rows]
        )


class WeakestLinkPruner:
    """Cost-complexity pruning of a stored tree, collapsing one weakest link at a time."""

    def __init__(self, nodes: list[dict]):
        self.nodes = {node["node_no"]: node for node in nodes}
        self.alphas = {}
        while internal_nodes := self._below(0, self.alphas)[0]:
            alpha, weakest = min(
                (self._strength(node_no), node_no) for node_no in internal_nodes
            )
            for node_no in self._below(weakest, self.alphas)[0]:
                self.alphas[node_no] = alpha if alpha >= 1e-12 else 0.0

    def risk(self, node_no: int) -> float:
        return (
            self.nodes[node_no]["impurity"]
            * self.nodes[node_no]["n_rows"]
            / self.nodes[0]["n_rows"]
        )

    def leaves_at(self, alpha: float) -> list[int]:
        return self._below(
            0, {n for n, a in self.alphas.items() if a <= alpha * (1 + 1e-6)}
        )[1]

    def _below(self, root: int, collapsed) -> tuple[list[int], list[int]]:
        internal_nodes, leaves, queue = [], [], [root]
        for node_no in queue:
            if self.nodes[node_no]["left_no"] == -1 or node_no in collapsed:
                leaves.append(node_no)
            else:
                internal_nodes.append(node_no)
                queue += self.nodes[node_no]["left_no"], self.nodes[node_no]["right_no"]
        return internal_nodes, leaves

    def _strength(self, node_no: int) -> float:
        leaves = self._below(node_no, self.alphas)[1]
        return (self.risk(node_no) - math.fsum(map(self.risk, leaves))) / (
            len(leaves) - 1
        )
