import csv
import gzip
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from nightrate.plans import refresh, snapshot
from nightrate.sources import schemas, versions
from nightrate.sources.tables import CSV_DIALECT, read_table
from tests import factories
from tests.factories import NOON, frame, make_listing, make_scrape
from tests.helpers import assert_rows_equal, index_by, records


def write_csv(path: Path, rows: list[dict], columns: list[str]) -> str:
    with gzip.open(path, "wt", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, columns, extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def test_csv_read_preserves_quotes_and_line_breaks(spark, tmp_path):
    # Synthetic strings that exercise CSV edge cases.
    texts = [
        'a "b", c',
        "two\nlines",
        "back\\",
        '\\"',
        "  padded\t",
        "NaN",
        "é😀",
        "a\r\nb",
        "#x",
        '""',
    ]
    rows = [
        make_scrape(2**62 + i, amenities=t, description=t * 9000)
        for i, t in enumerate(texts)
    ]
    path = write_csv(
        tmp_path / "dump.csv.gz", rows, ["description", *reversed(schemas.DUMP.names)]
    )
    expected = [{name: row.get(name) for name in schemas.DUMP.names} for row in rows]
    assert_rows_equal(read_table(spark, path, schemas.DUMP), expected)


def test_spark_written_csv_round_trips(spark, tmp_path):
    # Synthetic strings that exercise CSV edge cases.
    texts = [
        "lone\rreturn",
        "a\r\nb",
        "end\r",
        "\\",
        '\\"',
        ' "x" ',
        "#",
        "\u2028",
        ",",
        " ",
    ]
    df = frame(
        spark,
        "listings",
        [make_listing(i, neighbourhood=t) for i, t in enumerate(texts)],
    )
    versions.publish(df, str(tmp_path), "csv", compression="gzip", **CSV_DIALECT)
    assert_rows_equal(read_table(spark, str(tmp_path), schemas.SNAPSHOT), df)


def test_csv_integers_allow_decimal_point_but_reject_fractions(spark, tmp_path):
    def parse_accommodates(*texts: str) -> list:
        rows = [make_scrape(1, accommodates=text) for text in texts]
        path = write_csv(tmp_path / f"{len(texts)}.csv.gz", rows, schemas.DUMP.names)
        return [
            row["accommodates"]
            for row in records(read_table(spark, path, schemas.DUMP))
        ]

    assert parse_accommodates("4.0", "3", "", "NaN") == [4, 3, None, None]
    with pytest.raises(Exception, match="accommodates is not whole"):
        parse_accommodates("2.5")


def test_missing_column_is_named_in_error(spark, tmp_path):
    columns = [name for name in schemas.DUMP.names if name != "beds"]
    with pytest.raises(ValueError, match="lacks the column.* beds"):
        read_table(
            spark,
            write_csv(tmp_path / "dump.csv.gz", [make_scrape(1)], columns),
            schemas.DUMP,
        )
    with pytest.raises(ValueError, match="lacks the column.* price_eur"):
        snapshot.profile(frame(spark, "listings", []).drop("price_eur"))


def test_merge_upserts_and_deletes_after_failed_publish(spark, tmp_path):
    later = NOON + timedelta(days=1)
    target = str(tmp_path / "snapshot")
    dump = [
        *[make_scrape(2, price="$60"), make_scrape(2, price="$50", last_scraped=later)]
        * 2,
        *[make_scrape(3), make_scrape(3, price=None, last_scraped=later)],
        *[
            make_scrape(4, price="$9000"),
            make_scrape(4, price="$80"),
            make_scrape(4, price="$70", beds="1"),
        ],
        *[make_scrape(5, price="$99", last_scraped=None), make_scrape(5, price="$30")],
    ]
    path = factories.write_tables(tmp_path, raw_listings=dump) + "/raw_listings.parquet"
    existing_df = frame(
        spark, "listings", [make_listing(i, price_eur=100.0) for i in (1, 2, 3)]
    )
    versions.publish(existing_df, target)

    with pytest.raises(Exception, match="power cut"):
        versions.publish(
            existing_df.selectExpr("*", "string(raise_error('power cut')) AS origin"),
            target,
        )
    assert_rows_equal(read_table(spark, target, schemas.SNAPSHOT), existing_df)

    merged_df = refresh.merge_dump(spark, path, target)
    rows = index_by("listing_id", merged_df)
    assert {i: (row["origin"], row["price_eur"]) for i, row in rows.items()} == {
        1: ("carried", 100),
        2: ("updated", 50),
        4: ("inserted", 70),
        5: ("inserted", 30),
    }
    assert index_by("listing_id", merged_df)[2]["beds"] is None
    assert_rows_equal(
        refresh.merge_dump(spark, path, target).drop("origin"), merged_df.drop("origin")
    )


def test_read_snapshot_deduplicates_only_when_requested(spark, tmp_path):
    rows = [
        make_listing(1, price_eur=50.0),
        make_listing(1, price_eur=60.0),
        make_listing(2),
    ]
    path = factories.write_tables(tmp_path, listings=rows) + "/listings.parquet"
    assert_rows_equal(snapshot.read_snapshot(spark, path), rows)
    assert_rows_equal(snapshot.read_snapshot(spark, path, one_per_id=True), rows[1:])


def test_digest_detects_changes_and_ignores_row_order(spark):
    def compute_digest(rows):
        return snapshot.provenance(frame(spark, "listings", rows))["digest"]

    first = make_listing(1, beds=None, room_type=None)
    second = make_listing(2)
    edits = [{"beds": 0.0}, {"room_type": ""}, {"price_eur": first["price_eur"] + 0.01}]
    variants = [[first | edit, second] for edit in [{}, *edits]] + [
        [second],
        [first] * 3 + [second],
        [],
    ]
    digests = [compute_digest(rows) for rows in variants]
    assert len(set(digests)) == len(variants) and len(digests[0]) == 64
    assert compute_digest([second, first]) == digests[0]
