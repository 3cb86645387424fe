"""End-to-end tests for the CLI."""

import pytest

from curbcast.cli import build_parser, main
from curbcast.commands import COMMANDS
from curbcast.queries import layers_sql, results_sql, streams_sql, studies_sql
from curbcast.session import SQL_DEFAULTS, build_session
from curbcast.sources.layers import Lake
from tests.helpers import assert_matches_sql, rows_of, settings


@pytest.fixture(autouse=True)
def untouched_session(spark):
    yield
    for key in SQL_DEFAULTS.keys() - {"spark.sql.session.timeZone"}:
        spark.conf.unset(key)


@pytest.fixture
def cli(spark, awkward_dir, tmp_path_factory, tmp_path):
    """Provide a function that runs a CLI command and returns a reader for its output tables."""

    def run(line):
        output_dir = tmp_path_factory.mktemp("output")
        assert (
            main(
                [
                    *line.format(data=awkward_dir, work=tmp_path).split(),
                    "--output",
                    str(output_dir),
                ]
            )
            == 0
        )
        return lambda name: spark.read.parquet(str(output_dir / name))

    return run


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert "--output" in capsys.readouterr().out


def test_cluster_config_overrides_session_defaults(spark):
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "9"}):
        session = build_session()
        assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "9"
        assert "RocksDB" in session.conf.get(
            "spark.sql.streaming.stateStore.providerClass"
        )


def test_missing_month_exits_with_error_message(awkward_dir, tmp_path, capsys):
    path_args = ["--raw", f"{awkward_dir}/trips.parquet", "--lake", str(tmp_path)]
    assert main(["ingest", *path_args, "--months", "1999-01"]) == 1
    assert "has no month 1999_01" in capsys.readouterr().err


def test_rerun_writes_output_to_suffixed_path(spark, awkward_dir, tmp_path, capsys):
    for name in ("model_leaderboard", "model_leaderboard.2", "model_leaderboard.3"):
        assert (
            main(["query", "model_leaderboard", awkward_dir, "--output", str(tmp_path)])
            == 0
        )
        assert capsys.readouterr().out == f"model_leaderboard: {tmp_path / name}\n"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / name)),
        results_sql.MODEL_LEADERBOARD,
        awkward_dir,
    )


def test_model_lifecycle_commands_support_string_key(cli, spark, tmp_path):
    lake_args = "--lake {work}/lake"
    key_args = "--key borough --key-lookup {data}/taxi_zones.parquet"
    cli(f"etl --raw {{data}}/trips.parquet {lake_args} {key_args} --months 2016-03")
    assert rows_of(
        cli(f"retrain {lake_args} {key_args} --store {{work}}/store")("runs"), "month"
    ) == [("2016_03",)]
    assert set(
        rows_of(cli("slices --store {work}/store --zone North")("slices"), "zone_id")
    ) == {("North",)}
    assert rows_of(
        cli(f"promote {lake_args} --registry {{work}}/models")("decisions"),
        "serving_month",
    ) == [("2016_03",)]
    assert not cli(f"score {lake_args} --registry {{work}}/models")(
        "forecasts"
    ).isEmpty()
    cli(f"compact-lake {lake_args}")
    cli(f"training-set --feed {{data}}/trip_feed.parquet {lake_args} --months 2016_02")
    assert (
        Lake(spark, tmp_path / "lake").training_set.read().where("zone_id = 5").count()
        == 22 * 24
    )


def test_layers_can_be_built_and_updated_incrementally(cli, awkward_dir):
    raw_args = "--raw {data}/trips.parquet"
    lake_args = "--lake {work}/lake"
    assert cli(f"profile {raw_args} --months 2016-02")("profile").count() == 12
    cli(f"ingest {raw_args} {lake_args} --months 2016-02")
    requests_df = cli(f"load {raw_args} {lake_args} --months 2016-02 2016_03")(
        "requests"
    )
    assert rows_of(requests_df, "month", "status") == [
        ("2016_02", "skipped"),
        ("2016_03", "loaded"),
    ]
    assert cli(f"reconcile {raw_args} {lake_args}")("counts").where("same").count() == 2
    for step in ("fact", "gold", "gold-lag"):
        cli(f"{step} {lake_args}")
    changes_df = cli(f"refresh-late --reports {{data}}/late_trips.parquet {lake_args}")(
        "changes"
    )
    assert_matches_sql(
        changes_df.drop("hour", "dow", "is_weekend"),
        layers_sql.REFRESH_LAG_FEATURES,
        awkward_dir,
    )
    cli(f"merge-late --reports {{data}}/late_trips.parquet {lake_args}")
    rebuilt_df = cli(f"rebuild-late --reports {{data}}/late_trips.parquet {lake_args}")(
        "months"
    )
    assert rebuilt_df.where("pickups_before <> pickups_after").isEmpty()


def test_full_run_output_feeds_downstream_commands(cli):
    lake_args = "--lake {work}/lake"
    store_args = (
        "--store {work}/store --store-format orc --store-option compression=zlib"
    )
    common_args = f"{lake_args} {store_args}"
    read_table = cli(
        f"run --raw {{data}}/trips.parquet {common_args} --months 2016-03 --zone 237 --run-id first"
    )
    assert rows_of(read_table("value_ranges"), "month", "zone_id") == [("2016_03", 237)]
    assert read_table("baseline").count() == 1

    cli(f"baseline {common_args}")
    assert rows_of(
        cli(f"train {common_args} --models lr --split 0.9")("errors"), "split_q"
    ) == [(0.9,)]
    assert rows_of(cli(f"report {store_args}")("leaderboard"), "model", "split_q") == [
        ("LinearRegression", 0.9),
        ("RandomForestRegressor", 0.8),
        ("SeasonalNaive", 0.8),
    ]
    assert rows_of(cli(f"audit {store_args}")("runs"), "status") == [("ok",)] * 4
    assert not cli(f"slices {store_args} --zone 1")("slices").isEmpty()
    cli(f"compact {store_args} --target {{work}}/compacted")
    assert cli(f"export-models {lake_args}")("coefficients").count() == 9
    assert not cli(f"score {lake_args}")("forecasts").isEmpty()


@pytest.mark.parametrize(
    "line, table, sql",
    [
        (
            "query model_leaderboard {data}",
            "model_leaderboard",
            results_sql.MODEL_LEADERBOARD,
        ),
        (
            "etl --raw {data}/trips.parquet {data}/trips_text.parquet --lake {work}",
            "layers",
            layers_sql.MONTHLY_ETL,
        ),
        (
            "events --table {data}/events.parquet --time-column ts --key-column event_type",
            "errors",
            studies_sql.EVENT_SERIES_BACKTEST,
        ),
    ],
    ids=["query", "etl", "events"],
)
def test_batch_command_output_matches_reference_sql(cli, awkward_dir, line, table, sql):
    assert_matches_sql(cli(line)(table), sql, awkward_dir)


@pytest.mark.parametrize(
    "line, sql",
    [
        ("stream-ingest --source {data}/trips.parquet", "FROM trips"),
        (
            "stream-features --source {data}/trips.parquet",
            streams_sql.STREAM_NEXT_HOUR_FEATURES,
        ),
        (
            "stream-live --source {data}/trips.parquet",
            streams_sql.ON_TIME_LIVE_FORECASTS,
        ),
        ("stream-errors --source {data}", streams_sql.STREAM_FORECAST_ERRORS),
        ("stream-comparison --source {data}", streams_sql.STREAM_FORECAST_COMPARISON),
    ],
    ids=["ingest", "features", "live", "errors", "comparison"],
)
def test_stream_command_output_matches_reference_sql(cli, awkward_dir, line, sql):
    assert_matches_sql(cli(line + " --folder {work}")("result"), sql, awkward_dir)


def test_streamed_silver_layer_feeds_batch_jobs(cli, spark, awkward_dir, tmp_path):
    cli("stream-ingest --source {data}/trips.parquet --folder {work}/stream")
    cli("etl --raw {work}/stream/silver --lake {work}/lake")
    assert_matches_sql(
        Lake(spark, tmp_path / "lake").gold_lag.read(),
        layers_sql.BUILD_LAG_FEATURES,
        awkward_dir,
    )


def test_streamed_fact_table_accepts_late_upserts_after_publishing(cli, awkward_dir):
    cli(
        "stream-demand --source {data}/trips.parquet --folder {work}/demand --lake {work}/lake"
    )
    read_table = cli(
        "stream-late --source {data}/late_trips.parquet --folder {work}/late --lake {work}/lake"
    )
    assert_matches_sql(
        read_table("result"), streams_sql.STREAM_LATE_TRIP_UPSERTS, awkward_dir
    )


def test_stream_can_be_scored_by_model_trained_on_different_schema(cli):
    read_table = cli(
        "stream-scores --source {data}/trips.parquet --history {data}/trips_text.parquet --folder {work}"
    )
    assert read_table("result").corr("y", "y_hat") > 0.5
