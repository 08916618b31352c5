import numpy as np

from nightrate.domain import FEATURES
from nightrate.models import trees, walks


def test_traverse_follows_only_permuted_paths_that_diverge():
    rng = np.random.default_rng(0)
    nodes = np.zeros(127, trees.NODE_DTYPE)
    nodes["left"] = np.where(np.arange(127) < 63, 2 * np.arange(127) + 1, -1)
    nodes["feature"], nodes["high"] = rng.integers(len(FEATURES), size=127), 4
    code_fields = [(name, "u1", len(FEATURES)) for name in ("codes", "donor")]
    rows = np.zeros(500, [*code_fields, ("node", "i4"), ("walks", "i8")])
    rows["codes"], rows["donor"] = rng.integers(10, size=(2, 500, len(FEATURES)))
    rows["walks"] = walks.EVERY_WALK

    base_leaves, divergences = walks.traverse(trees.RoutingTable(nodes), rows)
    assert np.array_equal(
        base_leaves, trees.descend(nodes, rows["node"], rows["codes"])
    )
    expected = []
    for feature in range(len(FEATURES)):
        permuted_codes = np.where(
            np.arange(len(FEATURES)) == feature, rows["donor"], rows["codes"]
        )
        leaves = trees.descend(nodes, rows["node"], permuted_codes)
        expected += [
            (feature, row, leaves[row]) for row in np.flatnonzero(leaves != base_leaves)
        ]
    assert (
        sorted(zip(divergences.feature, divergences.row, divergences.leaf)) == expected
    )
