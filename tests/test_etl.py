"""Tests for the month-partitioned lake layers and the ETL jobs that build them."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbcast.errors import MissingColumnError, MissingMonthError, RowCountError
from curbcast.operators.cleaning import validate_trips, get_quarantined_trips
from curbcast.plans import etl
from curbcast.plans.cleaning import ingest_clean
from curbcast.runtime import create_local_dataframe
from curbcast.sources.files import Folder
from curbcast.sources.layers import Lake, Layer
from curbcast.sources.monthly import LabelledTables, open_raw
from tests.awkward_tables import EDGE_CASE_LABELS
from tests.helpers import (
    SimulatedJobFailure,
    get_file_mtimes,
    hour,
    make_trip_tables,
    rows_of,
    stopping_at,
    trips_frame,
)

JANUARY_TRIPS = [
    ("2016_01", hour(0.5), 1),
    ("2016_01", hour(0.5), 1),
    ("2016_01", hour(30), 2),
]
FEBRUARY_TRIPS = [("2016_02", None, None), ("2016_02", hour(0), 1)]


@pytest.fixture
def raw(spark):
    return make_trip_tables(spark, JANUARY_TRIPS + FEBRUARY_TRIPS)


@pytest.fixture
def zones(spark):
    return create_local_dataframe(spark, [(1,)], "location_id bigint")


def test_reingesting_month_overwrites_only_its_partition(spark, raw, lake):
    etl.ingest(raw, lake)
    february_mtimes = get_file_mtimes(f"{lake.root}/silver/month=2016_02")
    assert etl.ingest(
        make_trip_tables(spark, JANUARY_TRIPS[:1] + FEBRUARY_TRIPS * 2),
        lake,
        " 2016-01",
    ) == ["2016_01"]
    assert rows_of(lake.silver.read()) == JANUARY_TRIPS[:1] + FEBRUARY_TRIPS
    assert get_file_mtimes(f"{lake.root}/silver/month=2016_02") == february_mtimes


def test_layer_is_readable_as_plain_parquet(spark, raw, lake):
    etl.ingest(raw, lake)
    assert (
        spark.read.parquet(f"{lake.root}/silver").where("month = '2016_01'").count()
        == 3
    )


def test_ingest_prints_schema_and_untruncated_rows(spark, lake, capsys):
    trips_df = create_local_dataframe(
        spark, [("2016_01", "long" * 50)] * 9, "month string, remarks string"
    )
    etl.ingest(LabelledTables({"trips": trips_df}), lake)
    stdout = capsys.readouterr().out
    assert "remarks: string" in stdout
    assert stdout.count("long" * 50) == 5


def test_partitions_with_special_characters_round_trip_and_can_be_emptied(spark, lake):
    labels = sorted([*EDGE_CASE_LABELS, "{a,b}", "März"])
    rows = [(label, hour(0), 1) for label in labels]
    lake.silver.replace(trips_frame(spark, rows), labels)
    assert rows_of(lake.silver.read()) == rows
    lake.silver.replace(trips_frame(spark, rows[:1]), labels)
    assert lake.silver.months() == labels
    assert rows_of(lake.silver.read()) == rows[:1]


@pytest.mark.parametrize(
    "job",
    [
        lambda raw, lake, months: etl.ingest(raw, lake, months),
        lambda raw, lake, months: etl.build_fact(raw, lake, months),
        lambda raw, lake, months: etl.build_gold(lake, months),
        lambda raw, lake, months: etl.build_gold_lag(lake, months),
        lambda raw, lake, months: etl.run_etl(raw, lake, months),
    ],
)
def test_missing_month_fails_before_any_write(raw, lake, job):
    with pytest.raises(MissingMonthError, match="2016_09"):
        job(raw, lake, ["2016_01", "2016-09"])
    assert not get_file_mtimes(lake.root)


def test_missing_zone_column_fails_before_any_write(raw, lake):
    with pytest.raises(MissingColumnError):
        etl.run_etl(LabelledTables({"trips": raw.read().drop("pu_location_id")}), lake)
    assert not get_file_mtimes(lake.root)


def test_monthly_files_keep_their_own_schemas(spark, lake, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    old_schema_table = pa.table(
        {
            "pickup_datetime": ["2016-01-01 00:10:00", "junk"],
            "pickup_zone_id": pa.array([7, 7], "int32"),
        }
    )
    pq.write_table(old_schema_table, raw_dir / "trips_2016-01.parquet")
    new_schema_table = pa.table(
        {"PULocationID": [8], "tpep_pickup_datetime": [hour(2)]}
    )
    pq.write_table(new_schema_table, raw_dir / "trips_2016-02.parquet")

    etl.run_etl(open_raw(spark, [str(raw_dir)]), lake)

    assert lake.silver.read("2016-01").columns == [
        "month",
        "pickup_datetime",
        "pickup_zone_id",
    ]
    expected = [
        ("2016_01", 7, None, 1),
        ("2016_01", 7, hour(0), 1),
        ("2016_02", 8, hour(2), 1),
    ]
    assert rows_of(lake.fact.read()) == expected


def test_load_skips_existing_and_unrequested_months(raw, lake):
    requested_months = ["2016-01", "2016_01", "2016_09"]
    first_load_df = etl.load_months(raw, lake, requested_months)
    assert rows_of(first_load_df) == [
        (1, "2016_01", "loaded", 3),
        (2, "2016_01", "skipped", 3),
        (3, "2016_09", "missing", 0),
    ]
    mtimes = get_file_mtimes(lake.root)
    assert rows_of(etl.load_months(raw, lake, requested_months), "status") == [
        ("missing",),
        ("skipped",),
        ("skipped",),
    ]
    assert get_file_mtimes(lake.root) == mtimes
    assert lake.silver.months() == ["2016_01"]


def test_empty_and_partially_written_months_are_reloaded(spark, raw, lake, monkeypatch):
    lake.silver.replace(trips_frame(spark, []), ["2016_02"])
    with stopping_at(monkeypatch, Folder, "create_text"), pytest.raises(
        SimulatedJobFailure
    ):
        etl.ingest(make_trip_tables(spark, JANUARY_TRIPS[:1]), lake)
    assert any(Path(lake.root, "silver", "month=2016_01").glob("*.parquet"))

    assert rows_of(etl.load_months(raw, lake, ["2016_01", "2016_02"]), "status") == [
        ("loaded",),
        ("loaded",),
    ]
    assert rows_of(lake.silver.read()) == JANUARY_TRIPS + FEBRUARY_TRIPS


def test_reconcile_compares_source_and_stored_row_counts(spark, raw, lake):
    etl.ingest(raw, lake, "2016_01")
    assert rows_of(etl.reconcile(raw, lake)) == [
        ("2016_01", 3, 3, True),
        ("2016_02", 2, 0, False),
    ]
    etl.ingest(make_trip_tables(spark, JANUARY_TRIPS[:2]), lake)
    assert rows_of(etl.reconcile(raw, lake, "2016-01")) == [("2016_01", 3, 2, False)]


def test_restart_resumes_without_rewriting_completed_stages(
    spark, raw, tmp_path, monkeypatch
):
    lake = Lake(spark, tmp_path, run_id="nightly")
    gold_failure = stopping_at(
        monkeypatch,
        Folder,
        "create_text",
        lambda folder, *_: "/gold/month=2016_02" in folder.path,
    )
    with gold_failure, pytest.raises(SimulatedJobFailure):
        etl.run_etl(raw, lake)
    assert (lake.gold.months(), lake.gold_lag.months()) == (["2016_01"], [])
    completed_mtimes = get_file_mtimes(tmp_path / "silver") | get_file_mtimes(
        tmp_path / "fact"
    )

    etl.run_etl(raw, Lake(spark, tmp_path, run_id="nightly"))

    assert (
        get_file_mtimes(tmp_path / "silver") | get_file_mtimes(tmp_path / "fact")
        == completed_mtimes
    )
    assert rows_of(etl.summarise_layer_counts(lake)) == [
        ("2016_01", 3, 2, 2, 2, 3, 0, 1, 0),
        ("2016_02", 2, 2, 2, 2, 2, 1, 0, 0),
    ]


def test_incomplete_month_blocks_downstream_jobs_until_rebuilt(raw, lake, monkeypatch):
    etl.build_fact(raw, lake)
    with stopping_at(monkeypatch, Folder, "create_text"), pytest.raises(
        SimulatedJobFailure
    ):
        etl.build_fact(raw, lake, "2016_02")
    for job in (etl.build_gold, etl.build_gold_lag, lambda lake: lake.fact.read()):
        with pytest.raises(MissingMonthError, match="unfinished in 2016_02"):
            job(lake)
    etl.build_fact(raw, lake, "2016_02")
    assert etl.build_gold(lake) == ["2016_01", "2016_02"]


def test_reading_one_month_prunes_other_partitions(spark, tmp_path):
    trips_frame(spark, JANUARY_TRIPS + FEBRUARY_TRIPS).write.partitionBy(
        "month"
    ).parquet(str(tmp_path / "trips"))
    raw = LabelledTables({"trips": spark.read.parquet(str(tmp_path / "trips"))})
    for file in tmp_path.glob("trips/month=2016_02/*.parquet"):
        # Corrupt the file so that any read of this partition fails.
        file.write_bytes(b"?" * file.stat().st_size)
    assert rows_of(raw.read("2016-01"), "month") == [("2016_01",)] * 3


def test_new_run_id_rebuilds_all_layers(spark, raw, tmp_path):
    etl.run_etl(raw, Lake(spark, tmp_path, run_id="monday"))
    lake = Lake(spark, tmp_path, run_id="tuesday")
    etl.run_etl(make_trip_tables(spark, JANUARY_TRIPS * 2), lake)
    layer_counts_df = etl.summarise_layer_counts(lake)
    assert rows_of(layer_counts_df, "month", "silver_rows", "pickups") == [
        ("2016_01", 6, 6),
        ("2016_02", 2, 2),
    ]


def test_cleaning_classifies_every_row_and_is_idempotent(raw, zones, lake):
    ingest_clean(raw, zones, lake)
    assert rows_of(lake.silver.read()) == JANUARY_TRIPS[:1]
    reasons = ["repeat", "unknown_zone", "no_time", "outside_month"]
    quarantined = [
        (*row, reason)
        for row, reason in zip(JANUARY_TRIPS[1:] + FEBRUARY_TRIPS, reasons)
    ]
    assert rows_of(lake.quarantine.read()) == quarantined
    rerun_summary_df = ingest_clean(lake.silver, zones, lake)
    assert rows_of(rerun_summary_df) == [("2016_01", "clean", 1, 1)]
    assert rows_of(lake.quarantine.read()) == quarantined


def test_stricter_cleaning_quarantines_rows_exactly_once_on_retry(
    spark, raw, zones, lake, monkeypatch
):
    ingest_clean(raw, zones, lake)
    with stopping_at(
        monkeypatch, Layer, "replace", lambda layer, *_: layer is lake.silver
    ), pytest.raises(SimulatedJobFailure):
        ingest_clean(lake.silver, zones.limit(0), lake)
    ingest_clean(open_raw(spark, [f"file://{lake.root}/silver/"]), zones.limit(0), lake)
    assert rows_of(lake.silver.read()) == []
    assert (
        rows_of(lake.quarantine.read().drop("verdict"))
        == JANUARY_TRIPS + FEBRUARY_TRIPS
    )


def test_silver_layer_can_be_cleaned_in_place(raw, zones, lake):
    for _ in range(2):
        etl.ingest(raw, lake)
        ingest_clean(lake.silver, zones, lake)
        assert (rows_of(lake.silver.read()), lake.quarantine.read().count()) == (
            JANUARY_TRIPS[:1],
            4,
        )


@pytest.mark.parametrize("copies", [1, 5, 6, 23])
def test_quarantine_preserves_duplicate_counts_across_chunks(spark, zones, copies):
    validated_df = validate_trips(
        trips_frame(spark, [JANUARY_TRIPS[0], JANUARY_TRIPS[2]] * copies), zones
    )
    expected = [("repeat",)] * (copies - 1) + [("unknown_zone",)] * copies
    assert (
        rows_of(get_quarantined_trips(validated_df, chunk_size=5), "verdict")
        == expected
    )


def test_cleaning_raises_on_row_count_mismatch(raw, zones, lake, monkeypatch):
    original_replace = Layer.replace
    monkeypatch.setattr(
        Layer,
        "replace",
        lambda layer, df, *args: original_replace(layer, df.dropna(), *args),
    )
    with pytest.raises(RowCountError, match="2016_02"):
        ingest_clean(raw, zones, lake)
