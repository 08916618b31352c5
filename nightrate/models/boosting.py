"""Gradient boosting with squared, absolute and quantile loss, in a few dozen passes.

One Spark job per level of every tree would take over ten thousand jobs for 3,000 trees. Trees are
therefore added in *batches*, and every job in a batch aggregates over all training rows:

1. Candidate tree structures (*shapes*) are grown together from merged gradient histograms, one
   job per level.
2. Statistics are aggregated for each leaf and each pair of leaves across all candidates.

These statistics are sufficient for boosting restricted to the candidates. A batch starts with the
tree that standard boosting would add, whose leaves take the mean or quantile of their residuals.
In each later round, the pairwise sums update the gradients of all other leaves, and the candidate
with the highest gain is added. The update is exact for squared loss and linearised for the others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from nightrate.models.blocks import FIT, VALIDATION, Blocks
from nightrate.models.candidates import CandidateTrees
from nightrate.models.encoding import Encoding
from nightrate.models.ensemble import Ensemble
from nightrate.models.losses import (
    EARLY_STOPPING_ROUNDS,
    Loss,
    find_best_round,
    quantize,
)
from nightrate.models.shapes import (
    ROOT,
    Path,
    shape_to_tree,
    build_histograms,
    assign_leaves,
)
from nightrate.models.tallies import LeafStats, compute_block_stats
from nightrate.operators.lineage import settle
from nightrate.operators.vectors import collect_vector_sums, map_records, take_unchecked

LEARNING_RATE = 0.1
MAX_LEAVES = 8

MAX_CANDIDATES = 32
# Batches start small, while residuals change quickly, and grow as training progresses.
MIN_BATCH_ROUNDS, MAX_BATCH_ROUNDS = 4, 250
BATCHES_PER_CHECKPOINT = 6
# Checkpoint residuals early once replaying shapes on every pass costs more than both writing a
# row (measured in shapes) and launching a job (measured in shapes times rows).
REPLAYED_SHAPES, REPLAYED_CELLS = 64, 50_000_000


class Batch(NamedTuple):
    """A batch's tree shapes, with the selected shape index and leaf values of each round."""

    shapes: np.ndarray
    chosen: np.ndarray
    values: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        """Leaf values summed over all rounds, for each shape."""
        totals = np.zeros((len(self.shapes), self.values.shape[1]))
        np.add.at(totals, self.chosen, self.values)
        return totals


@dataclass
class Booster:
    """Training state of a boosted model. ``curves`` has each held-out role's mean error per round.

    Each tree level costs one job per batch, so ``max_depth`` defaults to the smallest depth
    that fits ``max_leaves``. Setting ``batch_rounds=1`` gives standard gradient boosting.
    """

    name: str
    loss: Loss
    max_rounds: int
    stop_early: bool = False
    learning_rate: float = LEARNING_RATE
    max_leaves: int = MAX_LEAVES
    max_depth: int | None = None
    batch_rounds: int = MAX_BATCH_ROUNDS
    batches: list[Batch] = field(default_factory=list)
    curves: dict[int, list[float]] = field(default_factory=lambda: defaultdict(list))

    @property
    def n_rounds(self) -> int:
        return sum(len(batch.chosen) for batch in self.batches)

    @property
    def kept_rounds(self) -> int:
        return (
            find_best_round(self.curves[VALIDATION])
            if self.stop_early
            else self.n_rounds
        )

    @property
    def wants_more(self) -> bool:
        should_stop = (
            self.stop_early
            and len(self.curves[VALIDATION]) - self.kept_rounds >= EARLY_STOPPING_ROUNDS
        )
        return self.n_rounds < self.max_rounds and not should_stop

    @property
    def next_rounds(self) -> int:
        target_rounds = max(self.n_rounds // 2, MIN_BATCH_ROUNDS)
        return min(target_rounds, self.batch_rounds, self.max_rounds - self.n_rounds)

    def candidates(self, encoding: Encoding) -> CandidateTrees:
        depth = self.max_depth or (self.max_leaves - 1).bit_length()
        n_candidates = min(2 * self.next_rounds - 1, MAX_CANDIDATES)
        learning_rate = self.learning_rate * min(self.next_rounds / n_candidates, 1)
        return CandidateTrees(
            encoding, n_candidates, self.max_leaves, depth, learning_rate
        )

    def elect(self, shapes: np.ndarray, leaf_stats: LeafStats) -> None:
        """Select a candidate tree for each round of the next batch and append the batch."""
        selected, leaf_values = [], []
        for _ in range(self.next_rounds):
            selected.append(leaf_stats.most_gainful() if selected else 0)
            leaf_values.append(leaf_stats.add(selected[-1], self.learning_rate))
        used_idx, selected = np.unique(selected, return_inverse=True)
        self.batches.append(Batch(shapes[used_idx], selected, np.array(leaf_values)))

    def ensemble(self, encoding: Encoding, n_train: int) -> Ensemble:
        """Convert the retained rounds to an ``Ensemble`` for persistence and inference."""
        rounds = [
            (batch.shapes[shape_idx], values)
            for batch in self.batches
            for shape_idx, values in zip(batch.chosen, batch.values)
        ]
        trees = [
            shape_to_tree(shape, values, encoding)
            for shape, values in rounds[: self.kept_rounds]
        ]
        base_score = self.loss.start(encoding)
        return Ensemble(
            self.name, "boosting", 0, 0, n_train, base_score, encoding.medians, trees
        )


def boost(blocks: Blocks, boosters: Sequence[Booster]) -> None:
    """Train the boosters together on cohort 0, sharing every pass over the blocks."""
    jobs, active = _BoostingJobs(blocks, boosters), range(len(boosters))
    while True:
        root_stats, errors = jobs.open_batch(active)
        for (index, role), curve in errors.items():
            boosters[index].curves[role].extend(curve)
        if not (active := [index for index in active if boosters[index].wants_more]):
            return
        candidates = {
            index: boosters[index].candidates(blocks.encodings[0]) for index in active
        }
        for index in active:
            candidates[index].absorb([ROOT], root_stats[index].histogram)
        while pending_paths := {
            index: paths for index in active if (paths := candidates[index].wanted())
        }:
            for index, histograms in jobs.count(pending_paths).items():
                candidates[index].absorb(pending_paths[index], histograms)
        shapes = {index: candidates[index].shapes() for index in active}
        for index, leaf_stats in jobs.tally(shapes, root_stats).items():
            boosters[index].elect(shapes[index], leaf_stats)
        jobs.end_batch()


class _RootStats(NamedTuple):
    """Mean absolute residual and gradient histogram over all training rows."""

    mean_size: float
    histogram: np.ndarray


class _Residuals:
    """Computes a block's residuals in a task by replaying the batches since the last checkpoint."""

    def __init__(
        self, blocks: Blocks, boosters: Sequence[Booster], n_checkpointed: int
    ):
        self._row_type = blocks.row_type
        self._starts = np.array(
            [booster.loss.start(blocks.encodings[0]) for booster in boosters]
        )
        self._replays = [
            [(batch.shapes, batch.totals) for batch in booster.batches[n_checkpointed:]]
            for booster in boosters
        ]

    def read(
        self, block: dict, booster_indices: Iterable[int], only_training: bool = False
    ):
        """Return roles, codes and residuals, updating the residuals of the given boosters only."""
        if "residuals" in block:
            roles = np.frombuffer(block["roles"], "u1")
            codes = np.frombuffer(block["codes"], self._row_type["codes"].base)
            codes = codes.reshape(-1, len(roles))
            residuals = np.frombuffer(block["residuals"]).reshape(-1, len(roles)).copy()
        else:
            rows = np.frombuffer(block["rows"], self._row_type)
            roles = rows["role"].astype("u1")
            codes = np.ascontiguousarray(rows["codes"].T)
            residuals = rows["price_eur"] - self._starts[:, None]
        if only_training:
            n_train = np.count_nonzero(roles == FIT)
            roles = roles[:n_train]
            codes = codes[:, :n_train]
            residuals = residuals[:, :n_train]
        for index in booster_indices:
            for shapes, totals in self._replays[index]:
                for leaf_idx, values in zip(assign_leaves(shapes, codes), totals):
                    residuals[index] -= take_unchecked(values, leaf_idx)
        return roles, codes, residuals

    def training(self, block: dict, booster_indices: Iterable[int]) -> Iterator[tuple]:
        """Yield each given booster's index with the codes and residuals of the training rows."""
        roles, codes, residuals = self.read(block, booster_indices, only_training=True)
        if len(roles):
            yield from ((index, codes, residuals[index]) for index in booster_indices)


class _BoostingJobs:
    """Runs the Spark jobs for boosting, recomputing residuals between periodic checkpoints."""

    def __init__(self, blocks: Blocks, boosters: Sequence[Booster]):
        self._blocks = blocks
        self._boosters = boosters
        self._frame = blocks.frame
        self._losses = [booster.loss for booster in boosters]
        self._slots = blocks.encodings[0].first_slot
        self._n_batches = self._n_stored = 0

    def _residuals(self) -> _Residuals:
        return _Residuals(self._blocks, self._boosters, self._n_stored)

    def _gather(self, block_fn) -> dict[tuple[int, ...], np.ndarray]:
        return collect_vector_sums(self._frame, self._blocks.n_tasks, block_fn)

    def open_batch(self, active: Sequence[int]):
        """Return each active booster's root statistics and its last batch's evaluation errors."""
        reader, slots = self._residuals(), self._slots
        booster_states = [
            (booster.loss, booster.batches[-1:]) for booster in self._boosters
        ]

        def aggregate_block(block: dict) -> Iterator[tuple]:
            roles, all_codes, residuals = reader.read(block, active)
            for role in np.unique(roles).tolist():
                role_slice = slice(*roles.searchsorted([role, role + 1]))
                codes = all_codes[:, role_slice]
                for index in active:
                    (loss, last_batch), residual = (
                        booster_states[index],
                        residuals[index, role_slice],
                    )
                    if role == FIT:
                        root_histogram = build_histograms(
                            [ROOT], codes, loss.gradient(residual), slots
                        )
                        residual_stats = (
                            len(residual),
                            quantize(np.abs(residual), bits=10).sum(),
                        )
                        yield (index, role), np.append(residual_stats, root_histogram)
                    elif last_batch:
                        yield (index, role), _staged_errors(
                            *last_batch, loss, codes, residual
                        )

        root_stats, errors = {}, {}
        for (index, role), sums in self._gather(aggregate_block).items():
            if role == FIT:
                root_stats[index] = _RootStats(sums[1] / sums[0] + 1e-9, sums[2:])
            else:
                errors[index, role] = (sums[1:] / sums[0]).tolist()
        return root_stats, errors

    def count(self, node_paths: dict[int, list[Path]]) -> dict[int, np.ndarray]:
        """Aggregate each booster's histograms for the requested nodes over all training rows."""
        reader = self._residuals()
        losses = self._losses
        slots = self._slots

        def aggregate_block(block: dict) -> Iterator[tuple]:
            for index, codes, residual in reader.training(block, node_paths):
                gradient = losses[index].gradient(residual)
                yield (index,), build_histograms(
                    node_paths[index], codes, gradient, slots
                )

        return {index: sums for (index,), sums in self._gather(aggregate_block).items()}

    def tally(
        self, shapes: dict[int, np.ndarray], root_stats: dict[int, _RootStats]
    ) -> dict[int, LeafStats]:
        """Aggregate leaf statistics for each booster's candidates over all training rows."""
        reader, losses = self._residuals(), self._losses
        scales = {index: root_stats[index].mean_size for index in shapes}

        def aggregate_block(block: dict) -> Iterator[tuple]:
            for index, *arrays in reader.training(block, shapes):
                yield (index,), compute_block_stats(
                    losses[index], shapes[index], *arrays, scales[index]
                )

        merged = self._gather(aggregate_block).items()
        return {
            index: LeafStats(losses[index], shapes[index], sums, scales[index])
            for (index,), sums in merged
        }

    def end_batch(self) -> None:
        """Checkpoint residuals once replay gets expensive, keeping only what later passes read."""
        self._n_batches += 1
        pending_batches = (
            batch
            for booster in self._boosters
            for batch in booster.batches[self._n_stored :]
        )
        n_shapes = sum(len(batch.shapes) for batch in pending_batches)
        n_rows = self._blocks.encodings[0].n_rows
        is_replay_cheap = (
            n_shapes <= REPLAYED_SHAPES or n_shapes * n_rows <= REPLAYED_CELLS
        )
        if (
            is_replay_cheap
            and self._n_batches - self._n_stored < BATCHES_PER_CHECKPOINT
        ):
            return
        reader = self._residuals()
        booster_indices = range(len(self._boosters))
        columns = "roles", "codes", "residuals"

        def update_residuals(blocks: Iterator[dict]) -> Iterator[dict]:
            for block in blocks:
                arrays = reader.read(block, booster_indices)
                yield {name: [array.tobytes()] for name, array in zip(columns, arrays)}

        updated_df = map_records(
            self._frame,
            update_residuals,
            ", ".join(f"{name} binary" for name in columns),
        )
        self._frame, self._n_stored = settle(updated_df), self._n_batches


def _staged_errors(batch: Batch, loss: Loss, codes: np.ndarray, residual: np.ndarray):
    """Return the row count, then the total error after each round of an already applied batch."""
    leaf_idx = assign_leaves(batch.shapes, codes).astype(np.intp)
    residual, errors = residual.copy(), []
    for shape_idx, values in zip(batch.chosen[::-1], batch.values[::-1]):
        errors.append(loss.watched_error(residual))
        residual += take_unchecked(values, leaf_idx[shape_idx])
    return np.array([len(residual), *reversed(errors)])
