"""Validate study runs against their manifests and read only the tables that pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    col,
    expr,
    format_string,
    from_csv,
    from_json,
    lit,
    sha2,
    struct,
    transform,
    transform_values,
    try_divide,
    try_element_at,
    when,
)

from nightrate.domain import BAGGED_TREES, FOREST_TREES
from nightrate.functions.numbers import round_nearest, round_significant
from nightrate.functions.strict_json import is_json_object, variant_number, variant_text
from nightrate.operators.joins import lookup_join, union_by_name
from nightrate.operators.lineage import materialize_and_count, with_columns_no_pushdown
from nightrate.sources.tables import load

MANIFEST = "manifest.json"
LOSSES = ("squared", "absolute")
CURVE_POINTS = 80
# A model overfits if its final validation MAE exceeds its best by more than this many euros.
OVERFIT_THRESHOLD_EUR = 0.5

# Schemas of a study run's result tables, with columns in file order.
RESULT_TABLES = {
    "summary.csv": "stage int, name string, mae_train double, mae_test double, r2_test double,"
    " note string",
    "pruning.csv": "alpha double, leaves double, cv_mae double, train_mae double, test_mae double",
    "bagging.csv": "trees int, test_mae double",
    "mtry.csv": "m int, test_mae double",
    "correlation.csv": "recipe string, slice_rows long, n_test long, n_slicings int, rho double,"
    " rho_sd double, sigma2 double, variance_floor double, variance_of_average double",
    "out_of_bag.csv": "n_trees int, n_train long, n_test long, n_graded long, out_share double,"
    " oob_mae double, test_mae double, gap double, baseline_mae double",
    "importance.csv": "column string, mae_increase double, split_gain_share double",
    "boosting.csv": "rounds int, val_mae_squared double, test_mae_squared double,"
    " val_mae_absolute double, test_mae_absolute double",
}

# The (stage, name substring) that identifies each headline model in the summary.
HEADLINE_MODELS = {
    "bagging": (3, ""),
    "forest": (4, ""),
    "boosting_squared": (7, "squared"),
    "boosting_absolute": (7, "absolute"),
}


@dataclass(frozen=True)
class Archive:
    """Archived study runs, their expected settings and their output files."""

    runs: DataFrame
    files: DataFrame
    bagged_trees: int = BAGGED_TREES
    forest_trees: int = FOREST_TREES

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Archive:
        return cls(
            load(spark, data_dir, "study_runs"), load(spark, data_dir, "study_files")
        )

    def manifests(self) -> DataFrame:
        """Validate each run's manifest.

        Returns ``status``, the mismatched setting names in ``differences``, and the recorded
        ``outputs``.
        """
        decimal_type = "decimal(38,18)"
        # Setting name -> (comparison type, expected value).
        settings = {
            "snapshot_sha256": ("string", col("snapshot_sha256")),
            "random_state": (decimal_type, col("random_state")),
            "test_size": ("double", col("test_size")),
            "bagged_trees": (decimal_type, lit(self.bagged_trees)),
            "forest_trees": (decimal_type, lit(self.forest_trees)),
        }
        content = col("content")
        fields = from_json(content, ", ".join(f"{name} variant" for name in settings))
        outputs = from_json(content, "outputs map<string, variant>")["outputs"]

        def parse_setting(name: str, dtype: str) -> Column:
            value = col(f"fields.{name}")
            typed_value = (
                variant_text(value)
                if dtype == "string"
                else variant_number(value, dtype)
            )
            return typed_value.alias(name)

        parsed = with_columns_no_pushdown(self._named(MANIFEST), fields=fields).select(
            "run_id",
            is_json_object(content).alias("readable"),
            struct(
                *(parse_setting(name, dtype) for name, (dtype, _) in settings.items())
            ).alias("stated"),
            transform_values(outputs, lambda _, digest: variant_text(digest)).alias(
                "outputs"
            ),
        )
        mismatches = [
            when(col("readable") & ~col(f"stated.{name}").eqNullSafe(expected), name)
            for name, (_, expected) in settings.items()
        ]
        status = """CASE WHEN readable IS NULL THEN 'missing' WHEN NOT readable THEN 'unreadable'
            WHEN size(differences) > 0 THEN 'mismatch' ELSE 'ok' END"""
        return (
            self.runs.join(parsed, "run_id", "left")
            .withColumn("differences", array_compact(array(*mismatches)))
            .selectExpr("run_id", f"{status} AS status", "differences", "outputs")
        )

    def outputs(self) -> DataFrame:
        """Check that each valid run's result files exist, are in its manifest and are unchanged."""
        valid_runs, n_valid = materialize_and_count(
            self.manifests().filter("status = 'ok'")
        )
        recorded_files = valid_runs.selectExpr(
            "run_id",
            "explode(outputs) AS (file_name, recorded_sha256)",
            "true AS listed",
        )
        actual_files = self.files.selectExpr(
            "run_id",
            "file_name",
            "sha2(content, 256) AS actual_sha256",
            "endswith(file_name, '.csv') AS listed",
        )
        status = """CASE WHEN actual_sha256 IS NULL THEN 'missing'
            WHEN recorded_sha256 IS NULL THEN 'unrecorded'
            WHEN recorded_sha256 <> actual_sha256 THEN 'changed' ELSE 'ok' END"""
        return (
            union_by_name(
                [
                    recorded_files,
                    lookup_join(
                        actual_files, valid_runs.select("run_id"), ["run_id"], n_valid
                    ),
                ]
            )
            .groupBy("run_id", "file_name")
            .agg(
                *(
                    F.max(c).alias(c)
                    for c in ("recorded_sha256", "actual_sha256", "listed")
                )
            )
            .filter("listed")
            .drop("listed")
            .withColumn("status", expr(status))
        )

    def lines(self, file_name: str) -> DataFrame:
        """Return the file's ``lines``, without the header, for valid runs whose checksum matches."""
        expected_digests = (
            self.manifests()
            .filter("status = 'ok'")
            .select("run_id", try_element_at("outputs", lit(file_name)).alias("digest"))
        )
        files = self._named(file_name).withColumn("digest", sha2("content", 256))
        return (
            files.join(expected_digests, ["run_id", "digest"])
            .select(
                "run_id", array_remove(F.split("content", r"\r?\n"), "").alias("lines")
            )
            .selectExpr("run_id", "slice(lines, 2, size(lines)) AS lines")
        )

    def records(self, file_name: str) -> DataFrame:
        """Parse the result of ``lines`` into a ``records`` array, in file order."""
        parsed = transform("lines", lambda line: _parse_csv_line(line, file_name))
        return with_columns_no_pushdown(self.lines(file_name), records=parsed).drop(
            "lines"
        )

    def _named(self, file_name: str) -> DataFrame:
        return self.files.filter(col("file_name") == file_name)


def _parse_csv_line(line: Column, table: str) -> Column:
    return from_csv(line, RESULT_TABLES[table], {"escape": '"'})


def _argmin_sql(field: str) -> str:
    """Return SQL for the 1-based index of the first record with the smallest ``field``."""
    return f"int(array_position(records.{field}, array_min(records.{field})))"


def summary_report(archive: Archive) -> DataFrame:
    """Order summary records by stage, compare them with the baseline and format report lines."""

    def format_metric(metric: str, decimals: int) -> Column:
        formatted = format_string(
            f"%.{decimals}f", round_nearest(col(metric), decimals)
        )
        return when(col(metric).isNull(), "-").otherwise(formatted)

    metrics = (
        format_metric("mae_train", 2),
        format_metric("mae_test", 2),
        format_metric("r2_test", 3),
    )
    line = format_string(
        "%5d | %-36s | %9s | %9s | %7s | %s", "stage", "name", *metrics, "note"
    )
    by_stage = "sort_array(transform(records, (r, i) -> struct(r.stage, i, r AS record))).record"
    return (
        archive.records("summary.csv")
        .withColumn(
            "baseline_mae", expr("get(filter(records, r -> r.stage = 0), 0).mae_test")
        )
        .selectExpr(
            "run_id", "baseline_mae", f"posexplode({by_stage}) AS (index, record)"
        )
        .selectExpr("run_id", "index + 1 AS line_no", "record.*", "baseline_mae")
        .fillna("", ["name", "note"])
        .withColumn("error_removed", 1 - try_divide("mae_test", "baseline_mae"))
        .withColumn("report_line", line)
    )


def headline_errors(archive: Archive) -> DataFrame:
    """Return each headline model's test MAE, or null unless exactly one summary record matches."""
    stack_args = ", ".join(
        f"'{model}', {stage}, '{substring}'"
        for model, (stage, substring) in HEADLINE_MODELS.items()
    )
    matches = "filter(records, r -> r.stage = stage AND contains(coalesce(r.name, ''), piece))"
    return (
        archive.records("summary.csv")
        .selectExpr(
            "*", f"stack({len(HEADLINE_MODELS)}, {stack_args}) AS (model, stage, piece)"
        )
        .withColumn("matches", expr(matches))
        .selectExpr(
            "run_id",
            "model",
            "size(matches) AS n_matches",
            "CASE size(matches) WHEN 0 THEN 'none' WHEN 1 THEN 'ok' ELSE 'ambiguous' END AS status",
            "IF(size(matches) = 1, matches[0].mae_test, NULL) AS mae_test",
        )
    )


def pruning_choice(archive: Archive) -> DataFrame:
    """Return the pruning curve, rounded for display, and the point chosen by cross-validation."""

    def round_point(record: Column) -> Column:
        error_fields = ("cv_mae", "train_mae", "test_mae")
        return struct(
            round_significant(record["alpha"], 4).alias("alpha"),
            record["leaves"].cast("bigint").alias("leaves"),
            *(round_nearest(record[name], 2).alias(name) for name in error_fields),
        )

    return (
        archive.records("pruning.csv")
        .withColumn("chosen_step", expr(_argmin_sql("cv_mae")))
        .withColumn("curve", transform("records", round_point))
        .selectExpr(
            "run_id", "chosen_step", "get(curve, chosen_step - 1) AS chosen", "curve"
        )
    )


def boosting_milestones(archive: Archive) -> DataFrame:
    """Return errors per loss at rounds 1, 10, 100, best and last, with an overfitting flag."""
    stack_args = ", ".join(
        f"'{loss}', records.val_mae_{loss}, records.test_mae_{loss}, "
        + _argmin_sql(f"val_mae_{loss}")
        for loss in LOSSES
    )
    return (
        archive.records("boosting.csv")
        .selectExpr(
            "run_id", f"stack({len(LOSSES)}, {stack_args}) AS (loss, val, test, best)"
        )
        .selectExpr(
            "*", "explode(array_distinct(array(1, 10, 100, best, size(val)))) AS rounds"
        )
        .filter("rounds BETWEEN 1 AND size(val)")
        .selectExpr(
            "run_id",
            "loss",
            "rounds",
            "element_at(val, rounds) AS val_mae",
            "element_at(test, rounds) AS test_mae",
            "rounds = best AS is_best",
            f"round(element_at(val, -1) - element_at(val, best), 6) > {OVERFIT_THRESHOLD_EUR} AS overfits",
        )
    )


def downsample_curves(archive: Archive) -> DataFrame:
    """Downsample the boosting curves to log-spaced rounds, parsing only the selected lines."""
    last_index = CURVE_POINTS - 1
    round_sql = f"int(rint(pow(size(lines), i / {last_index})))"
    sampled_rounds = (
        f"array_distinct(transform(sequence(0, {last_index}), i -> {round_sql}))"
    )
    metrics = [
        f"record.{split}_mae_{loss}" for loss in LOSSES for split in ("val", "test")
    ]
    return (
        archive.lines("boosting.csv")
        .selectExpr(
            "run_id", "lines", f"posexplode({sampled_rounds}) AS (index, rounds)"
        )
        .withColumn(
            "record", _parse_csv_line(expr("get(lines, rounds - 1)"), "boosting.csv")
        )
        .selectExpr("run_id", "rounds", "index + 1 AS point_no", *metrics)
    )


def importance_ranking(archive: Archive) -> DataFrame:
    """Rank features by permutation importance and split gain, flagging if the top ones match."""

    def sort_desc_sql(field: str) -> str:
        return f"sort_array(transform(records, r -> struct(-r.{field}, r.column, r.{field})))"

    return (
        archive.records("importance.csv")
        .withColumns(
            {
                "damage": expr(sort_desc_sql("mae_increase")),
                "gain": expr(sort_desc_sql("split_gain_share")),
            }
        )
        .selectExpr(
            "run_id",
            "damage.column AS by_increase",
            "slice(gain.column, 1, 5) AS top_by_gain",
            "get(damage, 0).column AS top_feature",
            "get(damage, 0).mae_increase AS top_increase",
            "try_element_at(damage, -1).column AS bottom_feature",
            "try_element_at(damage, -1).mae_increase AS bottom_increase",
            "get(damage, 0).column = get(gain, 0).column AS same_winner",
        )
    )


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived run finished and recorded the expected settings."""
    return Archive.load(spark, data_dir).manifests().drop("outputs")


def run_output_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each valid run's result files exist, are in its manifest and are unchanged."""
    return Archive.load(spark, data_dir).outputs()


def run_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each verified run's summary table, comparing every model with the baseline."""
    return summary_report(Archive.load(spark, data_dir))


def run_metric_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each verified run's headline test errors."""
    return headline_errors(Archive.load(spark, data_dir))


def run_pruning_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each verified run's pruning curve and selected point as one nested record."""
    return pruning_choice(Archive.load(spark, data_dir))


def run_boosting_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the milestone rounds of each verified boosting curve."""
    return boosting_milestones(Archive.load(spark, data_dir))


def run_curve_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each verified boosting curve to at most 80 rounds, preserving its shape."""
    return downsample_curves(Archive.load(spark, data_dir))


def run_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each verified run's permutation importance and split gain rankings."""
    return importance_ranking(Archive.load(spark, data_dir))
