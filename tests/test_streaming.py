"""Streaming tests. Queries stop after each input file, so every batch also tests a restart."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from nightrate.sources import schemas, versions
from nightrate.streaming import requests, scrapes
from nightrate.streaming.feeds import run_available_now, read_parquet_stream
from tests import factories
from tests.factories import NOON, frame, make_request, make_scrape
from tests.helpers import assert_rows_equal, index_by

DAY = timedelta(days=1)


class FileStreamSource:
    def __init__(self, spark, root: Path, name: str):
        self._name, self._folder = name, root / "feed"
        self._folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self._folder), schemas.BY_TABLE[name]
        )
        self.table = str(root / "table")
        self.checkpoint = str(root / "checkpoint")

    def deliver(self, rows: list[dict]) -> None:
        path = self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(factories.arrow_table(self._name, rows), path)


def inject_crash_after_write(writer, monkeypatch) -> None:
    """Fail a batch between the table write and the checkpoint commit so that it is replayed."""
    original_publish = versions.publish

    def publish_and_fail(*args):
        original_publish(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(versions, "publish", publish_and_fail)
        run_available_now(writer)


def test_late_scrapes_do_not_restore_deleted_or_overwrite_newer_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scrapes, "BATCHES_PER_FOLD", 3)
    source = FileStreamSource(spark, tmp_path, "raw_listings")
    writer = scrapes.upsert_scrapes(source.stream, source.table, source.checkpoint)

    def upsert_and_get_prices(*rows: dict) -> dict:
        source.deliver(list(rows))
        run_available_now(writer)
        current = index_by("listing_id", scrapes.live_snapshot(spark, source.table))
        return {listing_id: row["price_eur"] for listing_id, row in current.items()}

    assert scrapes.live_snapshot(spark, source.table).count() == 0
    assert upsert_and_get_prices(
        make_scrape(1), make_scrape(2), make_scrape(3, price=None)
    ) == {1: 75, 2: 75}
    source.deliver([make_scrape(1, price="$90", last_scraped=NOON + DAY)])
    inject_crash_after_write(writer, monkeypatch)
    assert upsert_and_get_prices(
        make_scrape(2, price="$5", last_scraped=NOON + DAY), make_scrape(4)
    ) == {1: 90, 4: 75}
    late_rows = [
        make_scrape(i, price="$999", last_scraped=NOON - 400 * DAY)
        for i in (1, 2, 3, 5)
    ]
    assert upsert_and_get_prices(*late_rows, make_scrape(1, last_scraped=None)) == {
        1: 90,
        4: 75,
        5: 999,
    }


def test_daily_counts_include_late_rows_and_are_idempotent_on_replay(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, "raw_listings")
    writer = scrapes.count_cleaning_outcomes(
        source.stream, source.table, source.checkpoint
    )
    source.deliver(
        [make_scrape(1), make_scrape(2, last_scraped=NOON + 31 * DAY, price="")]
    )
    inject_crash_after_write(writer, monkeypatch)
    source.deliver(
        [make_scrape(1), make_scrape(3, price="$1"), make_scrape(4, last_scraped=None)]
    )
    run_available_now(writer)
    counts_df = spark.read.parquet(versions.current_version(spark, source.table))
    assert sorted(map(tuple, counts_df.collect())) == [
        ("2026-03-01", 3, 0, 0, 1, 2),
        ("2026-04-01", 1, 1, 0, 0, 0),
        ("unknown", 1, 0, 0, 0, 1),
    ]


INPUT_BATCHES = [
    [
        make_request(1),
        make_request(1),
        make_request(2, guests="99"),
        make_request(3, requested_at=NOON + 30 * DAY),
    ],
    [
        make_request(1),
        make_request(4, place="nowhere"),
        make_request(5, place="5", requested_at=NOON + DAY / 25),
    ],
]


def test_hourly_outcomes_count_distinct_requests(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "price_requests")
    places_df = frame(spark, "places", factories.PLACES)
    writer = requests.count_outcomes(
        source.stream, places_df, source.table, source.checkpoint
    )
    for rows in INPUT_BATCHES:
        source.deliver(rows)
        run_available_now(writer)
    counts_df = spark.read.parquet(versions.current_version(spark, source.table))
    expected = [
        (NOON, "accepted", 2, 2),
        (NOON, "bad_guests", 1, 1),
        (NOON, "unknown_place", 1, 0),
        (NOON + 30 * DAY, "accepted", 1, 1),
    ]
    assert_rows_equal(
        counts_df, [dict(zip(counts_df.columns, row)) for row in expected]
    )
