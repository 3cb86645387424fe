"""Tests that late-arriving trip reports are counted exactly once across jobs and reruns."""

import pyarrow.parquet as pq
import pytest

from curbcast.operators.demand import FACT_COLUMNS, build_hourly_fact
from curbcast.operators.features import build_feature_table
from curbcast.plans import etl
from curbcast.plans.late_trips import merge_into_fact, rebuild_fact, refresh_features
from curbcast.runtime import create_local_dataframe
from curbcast.sources.files import Folder
from curbcast.sources.layers import Layer
from curbcast.streaming.job import read_trip_stream
from curbcast.streaming.trips import DemandStream, LateReportStream
from tests.helpers import (
    SimulatedJobFailure,
    fact_frame,
    get_file_mtimes,
    hour,
    simulate_uncommitted_append,
    make_trip_tables,
    rows_of,
    stopping_at,
    trips_frame,
)

TRIPS = [
    ("2016_01", hour(offset), zone) for offset in (0, 1, 3, 4) for zone in (1, 2, None)
]
TRIPS += [("2016_01", None, 1), ("2016_02", hour(0, 2), 1)]
LATE_TRIPS = [
    ("2016_01", hour(2.5), 1),
    ("2016_01", hour(3), None),
    ("2016_01", None, 1),
    ("2016_03", hour(0, 3), 1),
]


def trip_reports_frame(spark, *report_ids):
    rows = [
        (report_id, hour(report_id, 4), *LATE_TRIPS[report_id])
        for report_id in report_ids
    ]
    schema = "report_id long, received_at timestamp_ntz, month string, pickup_datetime_ts timestamp_ntz"
    return create_local_dataframe(spark, rows, f"{schema}, pickup_zone_id long")


@pytest.fixture
def loaded(spark, lake):
    etl.run_etl(make_trip_tables(spark, TRIPS), lake)
    return lake


@pytest.fixture
def complete_fact(spark):
    return build_hourly_fact(trips_frame(spark, TRIPS + LATE_TRIPS))


def test_overlapping_batches_across_jobs_match_full_rebuild(
    spark, loaded, complete_fact
):
    february_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(loaded.root).items()
        if "month=2016_02" in path.parts
    }
    merge_into_fact(loaded.silver, loaded, trip_reports_frame(spark, 0, 0, 1))
    rebuild_fact(loaded.silver, loaded, trip_reports_frame(spark, 1, 2))
    merge_into_fact(loaded.silver, loaded, trip_reports_frame(spark, 0, 3))
    refresh_features(loaded.silver, loaded, trip_reports_frame(spark, 0, 1, 2, 3))

    assert rows_of(loaded.fact.read(), *FACT_COLUMNS) == rows_of(complete_fact)
    assert rows_of(loaded.gold_lag.read()) == rows_of(
        build_feature_table(complete_fact)
    )
    assert february_mtimes.items() <= get_file_mtimes(loaded.root).items()


def test_refresh_inserts_hours_and_updates_lags_idempotently(spark, loaded):
    changes = refresh_features(loaded.silver, loaded, trip_reports_frame(spark, 0))
    expected = [(1, hour(2), "inserted")]
    assert rows_of(changes, "zone_id", "ts_hour", "change") == expected
    assert (
        rows_of(refresh_features(loaded.silver, loaded, trip_reports_frame(spark, 0)))
        == []
    )
    changes = refresh_features(loaded.silver, loaded, trip_reports_frame(spark, 1))
    assert rows_of(changes, "zone_id", "ts_hour", "pickups", "lag1") == [
        (None, hour(3), 2, 1),
        (None, hour(4), 1, 2),
    ]


@pytest.mark.parametrize(
    "owner, method, place",
    [
        (Layer, "replace", "/fact"),
        (Layer, "upsert", "/fact"),
        (Folder, "create_text", "/fact/"),
        (Folder, "create_text", "/fact/month=2016_01/_upserts/batch"),
        (Folder, "create_text", "/gold_lag/"),
    ],
    ids=[
        "new month unwritten",
        "upsert unwritten",
        "new month unmarked",
        "upsert unmarked",
        "features unmarked",
    ],
)
def test_failed_refresh_recovers_on_retry(
    spark, loaded, complete_fact, monkeypatch, owner, method, place
):
    def matches_failure_path(target, *_):
        return place in getattr(target, "folder", target).path

    reports = trip_reports_frame(spark, 0, 1, 2, 3)
    with stopping_at(monkeypatch, owner, method, matches_failure_path), pytest.raises(
        SimulatedJobFailure
    ):
        refresh_features(loaded.silver, loaded, reports)
    refresh_features(loaded.silver, loaded, reports)

    assert rows_of(loaded.fact.read(), *FACT_COLUMNS) == rows_of(complete_fact)
    assert rows_of(loaded.gold_lag.read()) == rows_of(
        build_feature_table(complete_fact)
    )


def test_uncommitted_ledger_write_does_not_double_count_reports(
    spark, loaded, complete_fact
):
    merge_into_fact(loaded.silver, loaded, trip_reports_frame(spark, 0, 1))
    simulate_uncommitted_append(f"{loaded.root}/late_reports")
    merge_into_fact(loaded.silver, loaded, trip_reports_frame(spark, 0, 1, 2, 3))
    assert rows_of(loaded.fact.read(), *FACT_COLUMNS) == rows_of(complete_fact)


def test_etl_rerun_preserves_late_reports(spark, loaded, complete_fact, caplog):
    merge_into_fact(loaded.silver, loaded, trip_reports_frame(spark, 0, 1, 2, 3))
    assert "2016_03 is not in" in caplog.text
    months = etl.run_etl(make_trip_tables(spark, TRIPS), loaded)
    assert rows_of(loaded.fact.read(), *FACT_COLUMNS) == rows_of(complete_fact)
    assert rows_of(loaded.gold_lag.read(months)) == rows_of(
        build_feature_table(complete_fact.where("month < '2016_03'"))
    )

    merge_into_fact(loaded.silver, loaded, trip_reports_frame(spark, 0))
    assert rows_of(loaded.fact.read(), *FACT_COLUMNS) == rows_of(complete_fact)


def test_publishing_streamed_fact_preserves_late_reports(
    spark, loaded, complete_fact, tmp_path
):
    merge_into_fact(loaded.silver, loaded, trip_reports_frame(spark, 0, 1, 2, 3))
    stream = DemandStream(read_trip_stream(spark, loaded.silver.name), tmp_path / "job")
    stream.catch_up()
    stream.publish(loaded)
    assert rows_of(loaded.fact.read(), *FACT_COLUMNS) == rows_of(complete_fact)


def test_single_report_upserts_one_row_without_rewriting_files(spark, loaded, tmp_path):
    def count_rows_written(job):
        before = get_file_mtimes(loaded.root)
        job()
        after = get_file_mtimes(loaded.root)
        assert before.items() <= after.items()
        new_files = [
            file for file in after.keys() - before.keys() if file.suffix == ".parquet"
        ]
        return [
            sum(
                pq.read_metadata(file).num_rows
                for file in new_files
                if name in file.parts
            )
            for name in layers
        ]

    layers = ("fact", "gold_lag")
    trip_reports_frame(spark, 1).write.parquet(str(tmp_path / "inbox"))
    stream = LateReportStream(
        read_trip_stream(spark, tmp_path / "inbox"),
        tmp_path / "job",
        loaded.silver,
        loaded,
    )
    assert count_rows_written(
        lambda: merge_into_fact(loaded.silver, loaded, trip_reports_frame(spark, 0))
    ) == [1, 0]
    assert count_rows_written(stream.catch_up) == [1, 0]
    assert count_rows_written(
        lambda: refresh_features(loaded.silver, loaded, trip_reports_frame(spark, 0, 1))
    ) == [0, 3]

    rebuilt = build_hourly_fact(trips_frame(spark, TRIPS + LATE_TRIPS[:2]))
    assert rows_of(loaded.gold_lag.read()) == rows_of(build_feature_table(rebuilt))
    assert loaded.fact.compact() == ["2016_01"]
    assert count_rows_written(
        lambda: merge_into_fact(loaded.silver, loaded, trip_reports_frame(spark, 0))
    ) == [0, 0]
    assert rows_of(spark.read.parquet(loaded.fact.name), *FACT_COLUMNS) == rows_of(
        rebuilt
    )


def test_rebuild_clears_requested_month_with_no_source_rows(spark, loaded):
    loaded.fact.replace(fact_frame(spark, [("2016_09", 1, hour(0, 9), 5)]), ["2016_09"])
    summary = rebuild_fact(
        loaded.silver, loaded, trip_reports_frame(spark), also="2016-09"
    )
    assert rows_of(summary.where("rebuilt")) == [("2016_09", True, 1, 5, 0, 0)]
    assert rows_of(loaded.fact.read("2016_09")) == []
