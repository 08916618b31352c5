"""Grow several candidate tree structures together from histograms of the full training set."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from nightrate.models.encoding import N_NUMERIC, Encoding
from nightrate.models.shapes import L2_REGULARIZATION, ROOT, Split, Path


class _Choice(NamedTuple):
    gain: float
    cut: Split
    moves_fewer: bool


class CandidateTrees:
    """A batch of candidate tree structures, each grown by splitting its highest-gain leaf.

    The first is exactly the tree that standard boosting would add next. Each later candidate
    subtracts the expected effect of earlier splits from the gradient and fits the residual.
    Histograms are computed once per shared node, and only for the smaller of two siblings.
    """

    def __init__(
        self,
        encoding: Encoding,
        n_candidates: int,
        n_leaves: int,
        depth: int,
        learning_rate: float,
    ):
        self._encoding = encoding
        self._n_leaves = n_leaves
        self._depth = depth
        self._rate = learning_rate
        self._sums: dict[Path, np.ndarray] = {}
        self._sized: dict[Path, tuple[np.ndarray, np.ndarray]] = {}
        self._choices: list[dict[Path, _Choice]] = [{} for _ in range(n_candidates)]
        self._taken = np.zeros(encoding.first_slot[-1])

    def wanted(self) -> list[Path]:
        """Return the nodes that need histograms next; empty once all candidates are complete."""
        smaller_siblings = (
            path and (*path[:-1], (path[-1][0], choices[path[:-1]].moves_fewer))
            for choices in self._choices
            for path in self._best_first(choices)[1]
        )
        return list(dict.fromkeys(smaller_siblings))

    def absorb(self, paths: list[Path], histograms: np.ndarray) -> None:
        """Store each node's per-slot row counts and gradient sums, then choose the splits."""
        for path, histogram in zip(
            paths, histograms.reshape(len(paths), 2, -1), strict=True
        ):
            self._sums[path] = histogram
            if path:
                parent, (split, matched) = path[:-1], path[-1]
                self._sums[*parent, (split, not matched)] = (
                    self._sums[parent] - histogram
                )
        for index, choices in enumerate(self._choices):
            while ready := [
                path for path in self._best_first(choices)[1] if path in self._sums
            ]:
                choices |= {path: self._choose(path, index > 0) for path in ready}

    def shapes(self) -> np.ndarray:
        """Return the distinct tree structures, starting with the standard boosting tree."""
        structures = np.array(
            [self._best_first(choices)[0] for choices in self._choices]
        )
        return structures[np.sort(np.unique(structures, axis=0, return_index=True)[1])]

    def _best_first(
        self, choices: dict[Path, _Choice]
    ) -> tuple[np.ndarray, list[Path]]:
        """Return the structure built from known splits and the leaves that could still alter it."""
        structure = np.full((self._n_leaves - 1, 4), -1)
        leaves = [ROOT]
        pending = []
        for row in structure:
            pending = [
                path
                for path in leaves
                if path not in choices and len(path) < self._depth
            ]
            gains = [choices[path].gain if path in choices else 0 for path in leaves]
            if max(gains) <= 0:
                break
            leaf = gains.index(max(gains))
            path, split = leaves[leaf], choices[leaves[leaf]].cut
            row[:] = leaf, *split
            leaves[leaf] = (*path, (split, False))
            leaves.append((*path, (split, True)))
        return structure, pending

    def _sides(self, sums: np.ndarray) -> np.ndarray:
        """Return three rows of sums for a split at each slot: matched, unmatched and total."""
        offsets = self._encoding.first_slot
        widths = self._encoding.widths
        totals = np.add.reduceat(sums, offsets[:-1])
        categories = slice(offsets[N_NUMERIC], None)
        matched, unmatched, combined = sides = np.empty((3, len(sums)))
        np.subtract(
            sums.cumsum(), (totals.cumsum() - totals).repeat(widths), out=matched
        )
        matched[categories], combined[:] = sums[categories], totals.repeat(widths)
        np.subtract(combined, matched, out=unmatched)
        return sides

    def _sizes(self, path: Path) -> tuple[np.ndarray, np.ndarray]:
        """Return row counts per side and a mask of invalid splits, cached across candidates."""
        if path not in self._sized:
            counts = self._sums[path][0]
            sizes = self._sides(counts)
            invalid = (counts == 0) | (sizes[1] == 0)
            # A feature's last code is its top bin or the unknown category; neither can split.
            invalid[self._encoding.first_slot[1:] - 1] = True
            self._sized[path] = sizes, invalid
        return self._sized[path]

    def _choose(self, path: Path, use_residual: bool) -> _Choice:
        (counts, gradients), (sizes, invalid) = self._sums[path], self._sizes(path)
        sums = self._sides(
            gradients - counts * self._taken if use_residual else gradients
        )
        means = sums / (sizes + L2_REGULARIZATION)
        sums *= means
        gains = sums[0] + sums[1] - sums[2]
        gains[invalid] = 0

        slot = int(gains.argmax())
        feature, (n_matched, n_unmatched, n_total) = (
            int(self._encoding.slot_feature[slot]),
            sizes[:, slot],
        )
        start, end = self._encoding.first_slot[feature : feature + 2].tolist()
        low = start if feature < N_NUMERIC else slot
        if gains[slot] > 0:
            n_rows = self._sums[ROOT][0, start:end].sum()
            step = self._rate * (means[0, slot] - means[1, slot]) / n_rows
            self._taken[low : slot + 1] += step * n_total
            self._taken[start:end] -= step * n_matched
        split = feature, low - start, slot - start
        return _Choice(float(gains[slot]), split, bool(n_matched < n_unmatched))
