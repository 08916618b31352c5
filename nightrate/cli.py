"""Command-line entry points of the batch jobs, for ``python -m nightrate`` and spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from nightrate.domain import N_COMPARABLES, SEED
from nightrate.operators.lineage import settle
from nightrate.plans import cleaning, quotes, refresh, renewal, requests, scenes
from nightrate.plans.study.data import Settings
from nightrate.plans.study.run import run_study
from nightrate.session import build_session
from nightrate.sources import versions
from nightrate.sources.documents import publish_documents


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """clean a Parquet or CSV dump into a snapshot"""
    cleaning.build_snapshot(spark, args.dump, args.snapshot, args.format)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge a newer dump into a snapshot"""
    refresh.merge_dump(spark, args.dump, args.snapshot).groupBy("origin").count().show()


def _study(spark: SparkSession, args: argparse.Namespace) -> None:
    """compare tree models on a snapshot and certify the results"""
    run_study(
        spark,
        args.snapshot,
        args.output,
        _build_settings(args),
        args.one_per_id,
        show=print,
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """export a study as JSON documents"""
    paths = args.snapshot, args.places, args.study, args.output
    report = scenes.export_scenes(spark, *paths, _build_settings(args), args.one_per_id)
    report.select("document", "written", "skip_reason").show(truncate=False)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """fit the price model and save it"""
    quotes.train_price_model(
        spark, args.snapshot, args.model, args.seed, args.one_per_id
    )


def _quote(spark: SparkSession, args: argparse.Namespace) -> None:
    """answer a table of typed requests"""
    paths = args.requests, args.snapshot, args.places, args.model
    answers = settle(
        quotes.quote_requests(spark, *paths, args.comparables, args.one_per_id)
    )
    publish_documents(
        quotes.as_documents(requests.accepted(answers)), f"{args.output}/quotes"
    )
    refused = requests.refused(answers).select("request_id", "status", "typed.*")
    versions.publish(refused, f"{args.output}/refused")


def _renew(spark: SparkSession, args: argparse.Namespace) -> None:
    """retrain on a new dump and compare the quotes with those of the service in use"""
    old = renewal.Service(args.snapshot, args.model)
    new = renewal.Service(f"{args.output}/snapshot", f"{args.output}/model")
    paths = args.dump, args.requests, args.places
    changes = renewal.refresh_service(spark, *paths, old, new, args.comparables)
    versions.publish(changes, f"{args.output}/changes")


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nightrate", description="Nightly-price analytics."
    )
    commands = parser.add_subparsers(required=True)

    def command(job, *paths: str) -> argparse.ArgumentParser:
        options = commands.add_parser(job.__name__.lstrip("_"), help=job.__doc__)
        options.set_defaults(job=job)
        for path in paths:
            options.add_argument(f"--{path}", required=True, metavar="PATH")
        return options

    command(_clean, "dump", "snapshot").add_argument(
        "--format", choices=["parquet", "csv"], default="parquet"
    )
    command(_merge, "dump", "snapshot")
    train = command(_train, "snapshot", "model")
    quote = command(_quote, "requests", "snapshot", "places", "output")
    renew = command(_renew, "dump", "requests", "places", "snapshot", "model", "output")
    study = command(_study, "snapshot", "output")
    export = command(_export, "snapshot", "places", "study", "output")

    train.add_argument("--seed", type=int, default=SEED)
    quote.add_argument(
        "--model",
        metavar="PATH",
        help="a saved model; without one, a model is trained first",
    )
    for options in (quote, renew):
        options.add_argument(
            "--comparables", type=int, default=N_COMPARABLES, metavar="N"
        )
    for options in (train, quote, study, export):
        options.add_argument(
            "--one-per-id",
            action="store_true",
            help="use one row of each repeated listing id",
        )
    for options in (study, export):
        for field in fields(Settings):
            flag = "--" + field.name.replace("_", "-")
            options.add_argument(flag, type=type(field.default), default=field.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("nightrate").setLevel(logging.INFO)
    args.job(build_session(), args)
