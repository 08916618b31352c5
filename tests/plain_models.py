"""In-memory reference implementation of gradient boosting, used to validate the batched fit."""

import numpy as np

from nightrate.models.encoding import N_NUMERIC


def find_best_split(
    codes: np.ndarray, gradient: np.ndarray, bins_per_feature: np.ndarray
):
    """Return the gain, feature and bin code of the best split. Ties go to the first candidate."""
    best = (0, None)
    total = gradient.sum()
    n_rows = len(gradient)
    for feature, (column, n_bins) in enumerate(zip(codes.T, bins_per_feature)):
        counts, sums = (
            np.bincount(column, weights, n_bins)[:-1] for weights in (None, gradient)
        )
        if feature < N_NUMERIC:
            counts, sums = counts.cumsum(), sums.cumsum()
        gains = sums**2 / (counts + 1) + (total - sums) ** 2 / (n_rows - counts + 1)
        gains = (gains - total**2 / (n_rows + 1)) * (counts > 0) * (counts < n_rows)
        if gains.max(initial=0) > best[0] + 1e-7:
            best = gains.max(), (feature, (gains > gains.max() - 1e-7).argmax())
    return best


def assign_leaves_best_first(
    codes, gradient, bins_per_feature, n_leaves: int = 8, max_depth: int = 7
) -> np.ndarray:
    """Fit a best-first tree on the first ``len(gradient)`` rows and return leaf indices for all rows."""
    n_train = len(gradient)
    leaves = np.zeros(len(codes), int)
    depths = [0]
    splits = {}
    for new_leaf in range(1, n_leaves):
        for leaf in set(range(new_leaf)) - set(splits):
            row_mask = (leaves[:n_train] == leaf) & (depths[leaf] < max_depth)
            splits[leaf] = find_best_split(
                codes[:n_train][row_mask], gradient[row_mask], bins_per_feature
            )
        leaf = max(range(new_leaf), key=lambda leaf: splits[leaf][0])
        if not splits[leaf][0]:
            break
        feature, code = splits.pop(leaf)[1]
        split_mask = (
            codes[:, feature] <= code
            if feature < N_NUMERIC
            else codes[:, feature] == code
        )
        leaves[split_mask & (leaves == leaf)] = new_leaf
        depths[leaf] += 1
        depths.append(depths[leaf])
    return leaves


def compute_boosting_loss_curve(
    codes, prices, n_train: int, bins_per_feature, level: float | None, n_rounds: int
):
    """Return the per-round loss on rows after ``n_train``. Leaves use the residual mean or quantile."""

    def mean_or_quantile(values):
        return values.mean() if level is None else np.quantile(values, level)

    residuals = prices - mean_or_quantile(prices[:n_train])
    curve = []
    for _ in range(n_rounds):
        train_residuals = residuals[:n_train]
        leaves = assign_leaves_best_first(
            codes,
            train_residuals if level is None else level - (train_residuals < 0),
            bins_per_feature,
        )
        leaf_values = np.array(
            [
                mean_or_quantile(train_residuals[leaves[:n_train] == leaf])
                for leaf in range(leaves.max() + 1)
            ]
        )
        residuals = residuals - 0.1 * leaf_values[leaves]
        test_residuals = residuals[n_train:]
        curve.append(
            2 * np.mean(test_residuals * ((level or 0.5) - (test_residuals < 0)))
        )
    return curve
