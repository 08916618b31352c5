"""Bin listings once and pack them into bounded-size blocks for iterative training to scan."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from nightrate.domain import FEATURES
from nightrate.models.encoding import Encoding, require_training_rows
from nightrate.operators.bootstrap import count_blocks
from nightrate.operators.lineage import settle
from nightrate.operators.sampling import Holdout
from nightrate.session import ship_package

# Row roles: models train on FIT rows and only score the others.
FIT, TEST, VALIDATION = 0, 1, 2
DONOR_PREFIX = "donor_"

MAX_BLOCKS_PER_TASK = 32
TARGET_TASKS = 16_384
MAX_TASKS = 200_000


@dataclass(frozen=True)
class Blocks:
    """Binned listings packed into binary blocks.

    ``frame`` has one record per ``cohort`` and ``part``, whose ``rows`` have dtype ``row_type``.
    Each cohort has up to ``n_scored`` held-out rows in addition to its training rows.
    """

    frame: DataFrame
    encodings: dict[int, Encoding]
    row_type: np.dtype
    n_tasks: int
    n_scored: int

    @property
    def spark(self) -> SparkSession:
        return self.frame.sparkSession


def with_roles(split: Holdout, holdout_role: int = TEST) -> DataFrame:
    """Prepare a holdout split for packing by assigning each row a role and cohort 0."""
    role = when(col("is_test"), holdout_role).otherwise(FIT)
    return split.numbered().withColumns({"cohort": lit(0), "role": role})


def pack_blocks(df: DataFrame, encodings: dict[int, Encoding], n_scored: int) -> Blocks:
    """Pack listings that have a ``cohort``, a ``role`` and, for FIT rows, a ``position``.

    Positions must be consecutive from 1 in each cohort, which has up to ``n_scored`` held-out rows.
    Columns named ``donor_<feature>`` are also packed, for permutation importance.
    """
    require_training_rows(encodings)
    cohorts = range(max(encodings) + 1)
    train_block_counts = [
        count_blocks(encodings[c].n_rows if c in encodings else 0) for c in cohorts
    ]
    block_counts = [max(count, count_blocks(n_scored)) for count in train_block_counts]
    row_type = _row_type(encodings, DONOR_PREFIX + FEATURES[0] in df.columns)

    def lookup_by_cohort(values: list[int]):
        return lit(values)[col("cohort")]

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [(name, "ascending") for name in ("role", "position", "listing_id")]
        )
        encoding = encodings[block["cohort"][0].as_py()]
        packed = np.zeros(len(block), row_type)
        for name in ("listing_id", "price_eur", "role"):
            packed[name] = block[name].to_numpy()
        packed["codes"] = encoding.codes(block)
        if "donor" in row_type.names:
            packed["donor"] = encoding.codes(block, DONOR_PREFIX)
        block_key = block.slice(0, 1).select(["cohort", "part"])
        return block_key.append_column("rows", pa.array([packed.tobytes()]))

    part = when(
        col("role") == FIT, (col("position") - 1) % lookup_by_cohort(train_block_counts)
    ).otherwise(pmod(xxhash64("listing_id"), lookup_by_cohort(block_counts)))
    n_tasks = _count_tasks(sum(block_counts))
    ship_package(df.sparkSession)
    blocks_df = (
        df.filter(col("cohort").isin(list(encodings)))
        .withColumn("part", part.cast("int"))
        .withColumn(
            "block", lookup_by_cohort([0, *accumulate(block_counts)]) + col("part")
        )
        .repartitionById(n_tasks, "block")
        .groupBy("block")
        .applyInArrow(pack_block, "cohort int, part int, rows binary")
    )
    return Blocks(settle(blocks_df), encodings, row_type, n_tasks, n_scored)


def _count_tasks(n_blocks: int) -> int:
    """Return the number of tasks to use for ``n_blocks`` blocks.

    Each task pre-aggregates its blocks, so for reproducible sums the count must not depend on
    cluster size. A task gets a few blocks, and more only once there are enough tasks to saturate
    any cluster.
    """
    min_per_task = min(math.ceil(math.sqrt(n_blocks / 8)), 4)
    per_task = min(max(min_per_task, n_blocks // TARGET_TASKS), MAX_BLOCKS_PER_TASK)
    return min(n_blocks, 8 * math.ceil(n_blocks / per_task / 8), MAX_TASKS)


def _row_type(encodings: dict[int, Encoding], has_donors: bool) -> np.dtype:
    """Build the structured dtype of a packed row.

    ``node``, ``draws`` and ``walks`` stay zero until the row is routed through a tree.
    """
    code_dtype = np.min_scalar_type(
        max(encoding.widths.max() for encoding in encodings.values()) - 1
    )
    fields = [
        ("listing_id", "i8"),
        ("price_eur", "f8"),
        ("codes", code_dtype, (len(FEATURES),)),
    ]
    fields += [("node", "i4"), ("draws", "u2"), ("role", "u2")]
    if has_donors:
        fields += [("donor", code_dtype, (len(FEATURES),)), ("walks", "i8")]
    return np.dtype(fields)
