"""Datasets shared by all stages of a study, each computed at most once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, when
from pyspark.sql.types import StructType

from nightrate import domain
from nightrate.functions.aggregates import mae
from nightrate.models.blocks import FIT, TEST, Blocks, pack_blocks, with_roles
from nightrate.models.encoding import Encoding, fit_encoding, fit_encodings
from nightrate.operators.lineage import settle
from nightrate.operators.sampling import (
    Holdout,
    train_test_split,
    with_unique_ids,
    part_sizes,
)
from nightrate.plans import splits
from nightrate.plans.archived_runs import RESULT_TABLES
from nightrate.plans.snapshot import provenance
from nightrate.session import computed_once, run_concurrently, scratch_path
from nightrate.sources.documents import write_result_table
from nightrate.sources.tables import conform_to_schema, load, ensure_parallelism


@dataclass(frozen=True)
class Settings:
    seed: int = domain.SEED
    test_size: float = domain.TEST_SIZE
    bagged_trees: int = domain.BAGGED_TREES
    forest_trees: int = domain.FOREST_TREES
    sweep_trees: int = domain.SWEEP_TREES
    slice_trees: int = domain.SLICE_TREES
    max_rounds: int = domain.MAX_BOOSTING_ROUNDS


class StudyData:
    """A snapshot with a fixed train/test split. Test rows are used only for evaluation."""

    def __init__(self, listings: DataFrame, settings: Settings = Settings()):
        self.spark = listings.sparkSession
        self.listings = listings
        self.settings = settings

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> StudyData:
        return cls(load(spark, data_dir, "listings"))

    @computed_once
    def provenance(self) -> dict:
        return provenance(
            ensure_parallelism(self.listings),
            self.settings.seed,
            self.settings.test_size,
        )

    @computed_once
    def keyed(self) -> DataFrame:
        """Listings with ids made unique before splitting, so rows with duplicate ids are all kept."""
        return with_unique_ids(self.listings)

    @computed_once
    def split(self) -> Holdout:
        return train_test_split(self.keyed, self.settings.test_size, self.settings.seed)

    @computed_once
    def rows(self) -> DataFrame:
        """All listings as cohort 0, with ``is_test``, ``role`` and ``position`` columns."""
        return settle(with_roles(self.split))

    @computed_once
    def encoding(self) -> Encoding:
        return fit_encoding(self.split.train, self.split.n_train)

    @computed_once
    def blocks(self) -> Blocks:
        rows, encoding = run_concurrently(
            self.spark, lambda: self.rows, lambda: self.encoding
        )
        return pack_blocks(rows, {0: encoding}, self.split.n_test)

    @computed_once
    def baseline_mae(self) -> float:
        """Test MAE of a baseline that always predicts the mean training price."""
        mae_expr = mae(col("price_eur"), lit(self.encoding.mean_price))
        return self.split.test.agg(mae_expr).first()[0]

    @property
    def baseline_column(self) -> Column:
        return lit(self.baseline_mae).alias("baseline_mae")

    @property
    def fold_rows(self) -> DataFrame:
        """Training rows replicated per fold: cohort k holds out fold k and fits on the others."""
        fold_sizes = lit([0, *part_sizes(self.split.n_train, domain.CV_FOLDS)])
        fold = col("fold")
        cohort = col("cohort")
        position = col("position")
        return (
            self.rows.filter("NOT is_test")
            .withColumn("fold", splits.assign_fold(self.split))
            .withColumn("cohort", explode(sequence(lit(1), lit(domain.CV_FOLDS))))
            .withColumn("role", when(fold == cohort, TEST).otherwise(FIT))
            .withColumn(
                "position",
                position - when(fold > cohort, fold_sizes[cohort]).otherwise(0),
            )
        )

    @computed_once
    def fold_encodings(self) -> dict[int, Encoding]:
        return fit_encodings(
            self.fold_rows.filter(col("role") == FIT), self.split.n_train
        )


def write_result(df: DataFrame, name: str, output_dir: str | None = None) -> str:
    """Write a result table, conformed to its declared schema if it has one, and return its digest.

    ``output_dir`` defaults to a new directory under the shared checkpoint directory.
    """
    folder = output_dir or scratch_path(df.sparkSession, "study")
    if name in RESULT_TABLES:
        df = conform_to_schema(df, StructType.fromDDL(RESULT_TABLES[name]))
    return write_result_table(df, f"{folder}/{name}")
