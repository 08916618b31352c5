import csv
import hashlib
import io
import json
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from nightrate.plans import archived_runs
from tests import factories
from tests.helpers import assert_rows_equal, records, table


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tampered_dir(tmp_path_factory):
    """Write synthetic runs with deliberately corrupted manifests and files."""
    curve_csv = "trees,test_mae\n1,50.5\n"
    settings = dict(snapshot_sha256="ab", random_state=2**60 + 1, test_size=0.2)
    valid_manifest = settings | dict(
        bagged_trees=200, forest_trees=300, outputs={"bagging.csv": sha256(curve_csv)}
    )
    overrides = [
        {"bagged_trees": 200.0, "extra": [{}]},
        {"random_state": 2**60, "snapshot_sha256": "AB"},
        {"test_size": "0.2", "forest_trees": None, "bagged_trees": [200]},
        {"snapshot_sha256": {"ab": 1}, "forest_trees": 300.5, "random_state": 1e300},
        {"outputs": [{"bagging.csv": sha256(curve_csv)}]},
        {"outputs": "none"},
        {
            "outputs": {
                "bagging.csv": 7,
                "gone.csv": "00",
                "notes.txt": sha256(""),
                "x": None,
            }
        },
        {"outputs": {"bagging.csv": sha256(curve_csv.replace("\n", "\r\n"))}},
    ]
    text = json.dumps(valid_manifest)
    manifests = [
        json.dumps(valid_manifest | override, sort_keys=True) for override in overrides
    ]
    manifests += [
        f" \n{text}\n",
        text[:-1],
        text + "}",
        f"[{text}]",
        text.replace('"', "'"),
        "",
        "{}",
    ]
    manifests += [
        text.replace("200", "2e2"),
        '{"test_size": 1, ' + text[1:],
        '{"x": NaN, ' + text[1:],
    ]
    files = [
        dict(run_id=run_id, file_name=name, content=content)
        for run_id, manifest in enumerate(manifests)
        for name, content in {
            "manifest.json": manifest,
            "bagging.csv": curve_csv,
            "notes.txt": "",
        }.items()
    ]
    runs = [settings | {"run_id": run_id} for run_id in range(len(manifests) + 1)]
    return factories.write_tables(
        tmp_path_factory.mktemp("runs"), study_runs=runs, study_files=files
    )


@cache
def checks(folder: str) -> tuple[list[dict], list[dict]]:
    files_by_run = defaultdict(dict)
    manifest_checks = []
    output_checks = []
    for file in table(folder, "study_files"):
        files_by_run[file["run_id"]][file["file_name"]] = file["content"]
    for run in table(folder, "study_runs"):
        run_files, expected = files_by_run[run["run_id"]], run | {
            "bagged_trees": 200,
            "forest_trees": 300,
        }
        fields = [
            "snapshot_sha256",
            "random_state",
            "test_size",
            "bagged_trees",
            "forest_trees",
        ]
        try:
            manifest = json.loads(run_files["manifest.json"], parse_constant=int)
            differences = [
                field for field in fields if manifest.get(field) != expected[field]
            ]
            status = "mismatch" if differences else "ok"
        except (KeyError, ValueError, AttributeError) as error:
            status, differences = (
                "missing" if isinstance(error, KeyError) else "unreadable"
            ), []
        manifest_checks.append(
            {"run_id": run["run_id"], "status": status, "differences": differences}
        )
        if status == "ok":
            output_checks += [
                row | {"run_id": run["run_id"]}
                for row in expected_file_checks(manifest, run_files)
            ]
    return manifest_checks, output_checks


def expected_file_checks(manifest: dict, files: dict[str, str]):
    checksums = manifest["outputs"] if isinstance(manifest.get("outputs"), dict) else {}
    for name in checksums.keys() | {name for name in files if name.endswith(".csv")}:
        recorded = checksums[name] if isinstance(checksums.get(name), str) else None
        actual = sha256(files[name]) if name in files else None
        failures = {
            "missing": actual is None,
            "unrecorded": recorded is None,
            "changed": actual != recorded,
        }
        status = next((reason for reason, failed in failures.items() if failed), "ok")
        yield dict(
            file_name=name,
            recorded_sha256=recorded,
            actual_sha256=actual,
            status=status,
        )


def read_verified_records(folder: str, file_name: str) -> dict[int, list[dict]]:
    def parse_cell(column: str, cell: str):
        return (
            cell
            if column in ("name", "note", "column")
            else float(cell) if cell else None
        )

    verified_run_ids = {
        r["run_id"]
        for r in checks(folder)[1]
        if (r["file_name"], r["status"]) == (file_name, "ok")
    }
    return {
        file["run_id"]: [
            {column: parse_cell(column, cell) for column, cell in record.items()}
            for record in csv.DictReader(io.StringIO(file["content"]))
        ]
        for file in table(folder, "study_files")
        if file["file_name"] == file_name and file["run_id"] in verified_run_ids
    }


@pytest.mark.parametrize("source", ["data_dir", "tampered_dir"])
def test_manifests_and_outputs(spark, request, source):
    folder = request.getfixturevalue(source)
    assert_rows_equal(archived_runs.manifest_check(spark, folder), checks(folder)[0])
    assert_rows_equal(archived_runs.run_output_check(spark, folder), checks(folder)[1])


def test_summary_report(spark, data_dir):
    expected = []
    for run_id, rows in read_verified_records(data_dir, "summary.csv").items():
        baseline = next((row["mae_test"] for row in rows if row["stage"] == 0), None)
        for line_no, row in enumerate(
            sorted(rows, key=lambda row: row["stage"]), start=1
        ):
            error_reduction = (
                1 - row["mae_test"] / baseline
                if baseline and row["mae_test"] is not None
                else None
            )
            formatted_metrics = [
                "-" if row[name] is None else f"{row[name]:.{digits}f}"
                for name, digits in {
                    "mae_train": 2,
                    "mae_test": 2,
                    "r2_test": 3,
                }.items()
            ]
            line = [f"{row['stage']:.0f}", row["name"], *formatted_metrics, row["note"]]
            derived_fields = dict(
                baseline_mae=baseline, error_removed=error_reduction, report_line=line
            )
            expected.append(row | derived_fields | dict(run_id=run_id, line_no=line_no))
    report = records(archived_runs.run_summary_report(spark, data_dir))
    for row in report:
        row["report_line"] = [cell.strip() for cell in row["report_line"].split("|")]
    assert_rows_equal(report, expected)


def test_metric_lookup(spark, data_dir):
    stages = {"bagging": 3, "forest": 4, "boosting_squared": 7, "boosting_absolute": 7}
    expected = []
    for run_id, rows in read_verified_records(data_dir, "summary.csv").items():
        for model, stage in stages.items():
            matches = [
                r
                for r in rows
                if r["stage"] == stage and model.partition("_")[2] in r["name"]
            ]
            status = {0: "none", 1: "ok"}.get(len(matches), "ambiguous")
            mae = matches[0]["mae_test"] if status == "ok" else None
            result = dict(n_matches=len(matches), status=status, mae_test=mae)
            expected.append(result | dict(run_id=run_id, model=model))
    assert_rows_equal(archived_runs.run_metric_lookup(spark, data_dir), expected)


def test_pruning_choice(spark, data_dir):
    expected = []
    for run_id, rows in read_verified_records(data_dir, "pruning.csv").items():
        curve = [
            {name: round(value, 2) for name, value in row.items()}
            | {"alpha": float(f"{row['alpha']:.3e}")}
            for row in rows
        ]
        best_idx = int(np.argmin([row["cv_mae"] for row in rows]))
        expected.append(
            dict(
                run_id=run_id,
                chosen_step=best_idx + 1,
                chosen=curve[best_idx],
                curve=curve,
            )
        )
    assert_rows_equal(archived_runs.run_pruning_choice(spark, data_dir), expected)


def test_boosting_milestones(spark, data_dir):
    expected = []
    for run_id, rows in read_verified_records(data_dir, "boosting.csv").items():
        for loss in ("squared", "absolute"):
            val_mae, test_mae = (
                [row[f"{split}_mae_{loss}"] for row in rows]
                for split in ("val", "test")
            )
            best_round = val_mae.index(min(val_mae)) + 1
            run = dict(run_id=run_id, loss=loss)
            run["overfits"] = round(val_mae[-1] - min(val_mae), 6) > 0.5
            for round_no in {1, 10, 100, best_round, len(val_mae)} & set(
                range(len(val_mae) + 1)
            ):
                errors = dict(
                    val_mae=val_mae[round_no - 1], test_mae=test_mae[round_no - 1]
                )
                expected.append(
                    run | errors | dict(rounds=round_no, is_best=round_no == best_round)
                )
    assert_rows_equal(archived_runs.run_boosting_milestones(spark, data_dir), expected)


def test_curve_downsampling(spark, data_dir):
    expected = [
        rows[round_no - 1] | {"run_id": run_id, "point_no": point_no}
        for run_id, rows in read_verified_records(data_dir, "boosting.csv").items()
        for point_no, round_no in enumerate(
            sorted({round(len(rows) ** (i / 79)) for i in range(80)}), 1
        )
    ]
    assert_rows_equal(archived_runs.run_curve_thinning(spark, data_dir), expected)


def test_importance_ranking(spark, data_dir):
    expected = []
    for run_id, rows in read_verified_records(data_dir, "importance.csv").items():
        by_mae_increase = sorted((-row["mae_increase"], row["column"]) for row in rows)
        by_gain = sorted((-row["split_gain_share"], row["column"]) for row in rows)
        expected.append(
            {
                "run_id": run_id,
                "by_increase": [name for _, name in by_mae_increase],
                "top_by_gain": [name for _, name in by_gain[:5]],
                "top_feature": by_mae_increase[0][1],
                "top_increase": -by_mae_increase[0][0],
                "bottom_feature": by_mae_increase[-1][1],
                "bottom_increase": -by_mae_increase[-1][0],
                "same_winner": by_mae_increase[0][1] == by_gain[0][1],
            }
        )
    assert_rows_equal(archived_runs.run_importance_ranking(spark, data_dir), expected)


def make_random_tree(tree_no: int, prices: list[float]) -> list[dict]:
    """Build a tree by splitting the prices near the middle. Few distinct prices produce tied gains."""
    rng, nodes = random.Random(tree_no), []

    def build_subtree(node_prices: list[float]) -> int:
        node = dict(
            run_id=1,
            recipe="tree",
            tree_no=tree_no,
            node_no=3 * len(nodes),
            cut_column="",
        )
        node |= dict(
            n_rows=len(node_prices),
            mean_price=np.mean(node_prices),
            impurity=np.var(node_prices),
            threshold=0.0,
        )
        nodes.append(node)
        split_idx = round(len(node_prices) * rng.uniform(0.4, 0.6))
        node["left_no"], node["right_no"] = (
            (
                build_subtree(node_prices[:split_idx]),
                build_subtree(node_prices[split_idx:]),
            )
            if node_prices[1:]
            else (-1, -1)
        )
        return node["node_no"]

    build_subtree(prices)
    return nodes
