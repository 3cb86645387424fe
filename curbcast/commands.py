"""CLI subcommands, their options and the jobs they dispatch to."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbcast.models.evaluation import backtest_events
from curbcast.models.linear import coefficients, score_with_saved_models
from curbcast.operators.keys import SeriesKey
from curbcast.operators.layouts import profile_columns
from curbcast.operators.point_in_time import DUE_MINUTES
from curbcast.operators.relational import union_all
from curbcast.operators.splits import DEFAULT_SPLIT
from curbcast.plans import backtests, etl, late_trips, maintenance
from curbcast.plans.cleaning import ingest_clean
from curbcast.plans.full_run import run_pipeline
from curbcast.plans.promotion import ModelRegistry, promote_models
from curbcast.plans.report import build_report, read_forecast_series
from curbcast.plans.retraining import retrain_after_reports, retrain_stale_months
from curbcast.queries.catalog import all_queries
from curbcast.runtime import create_local_dataframe
from curbcast.sources import schemas
from curbcast.sources.layers import Lake
from curbcast.sources.monthly import open_raw
from curbcast.sources.results import COMPARED_MODELS, ResultStore
from curbcast.streaming.job import StreamJob, read_trip_stream
from curbcast.streaming.live import LiveForecastStream
from curbcast.streaming.predictions import (
    ComparisonStream,
    ForecastErrorStream,
    read_prediction_stream,
)
from curbcast.streaming.scoring import ScoringStream
from curbcast.streaming.trips import (
    DemandStream,
    IngestStream,
    LateReportStream,
    NextHourFeatureStream,
)

Tables = dict[str, DataFrame]
Job = Callable[[SparkSession, Namespace], Tables | None]
Option = tuple[str, dict]

COMMANDS: dict[str, tuple[Job, tuple[Option, ...]]] = {}


def option(flag: str, description: str, **kwargs) -> Option:
    """Return the flag and keyword arguments to pass to ``add_argument``."""
    return flag, {"help": description, **kwargs}


def command(name: str, *options: Option) -> Callable[[Job], Job]:
    """Register the decorated function as a subcommand. Its docstring is used as the help text."""

    def register(job: Job) -> Job:
        COMMANDS[name] = job, options
        return job

    return register


def key_and_value(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` argument."""
    key, value = text.split("=", 1)
    return key, value


MONTHS_OPTION = option(
    "--months",
    "YYYY_MM or YYYY-MM; all that the input has if left out",
    nargs="+",
    metavar="MONTH",
)
RAW_OPTION = option(
    "--raw",
    "a folder of monthly files, or tables with a month column",
    nargs="+",
    required=True,
)
LAKE_OPTION = option("--lake", "the root folder of the layers", required=True)
REPORTS_OPTION = option(
    "--reports", "the Parquet table of late trip reports", required=True
)
SPLIT_OPTION = option(
    "--split",
    "the training share, at least 0 and below 1",
    type=float,
    default=DEFAULT_SPLIT,
)
ZONE_OPTION = option("--zone", "report on this zone, or value of the series key, only")
RUN_ID_OPTION = option(
    "--run-id", "a name for this run; give it again to complete the run after a stop"
)
KEY_OPTIONS = (
    option(
        "--key",
        "the column that tells series apart, if not the pickup zone",
        default="zone_id",
    ),
    option("--key-type", "the type under which the key is stored, if not its own"),
    option("--key-lookup", "the Parquet zone lookup, if the key is one of its columns"),
)
STORE_OPTIONS = (
    option("--store", "the folder of the result store"),
    option(
        "--store-format", "the Spark data source of the result store", default="parquet"
    ),
    option(
        "--store-option",
        "KEY=VALUE for that data source",
        type=key_and_value,
        action="append",
        default=[],
    ),
    option(
        "--store-table-option",
        "for a database instead of a folder: the option that names a table",
    ),
)
STREAM_OPTIONS = (
    option("--source", "the folder in which files arrive", required=True),
    option(
        "--folder", "the folder for this stream's checkpoint and tables", required=True
    ),
    option(
        "--every",
        "keep running at this interval, such as '5 minutes'; else stop when no files are left",
    ),
    option("--files-per-batch", "take at most this many files at a time", type=int),
)
TRIP_STREAM_OPTIONS = (
    *STREAM_OPTIONS,
    option(
        "--schema",
        "the files' columns, as in 'month string, ...'; else as the first file has",
    ),
)


def _create_store(spark: SparkSession, args: Namespace) -> ResultStore:
    return ResultStore(
        spark,
        args.store,
        args.store_format,
        dict(args.store_option),
        args.store_table_option,
    )


def _create_keyed_lake(
    spark: SparkSession, args: Namespace, run_id: str | None = None
) -> Lake:
    zones = spark.read.parquet(args.key_lookup) if args.key_lookup else None
    return Lake(spark, args.lake, run_id, SeriesKey(args.key, args.key_type, zones))


def _read_input_stream(
    spark: SparkSession, args: Namespace, default_schema: str = schemas.TRIPS
) -> DataFrame:
    return read_trip_stream(
        spark, args.source, args.schema, args.files_per_batch, default_schema
    )


def _run_stream(job: StreamJob, args: Namespace) -> Tables:
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()
    superseded = create_local_dataframe(
        job.spark, [(folder,) for folder in job.superseded_folders()], "folder string"
    )
    return {"result": job.result(), "superseded": superseded}


@command("profile", RAW_OPTION, MONTHS_OPTION)
def profile(spark: SparkSession, args: Namespace) -> Tables:
    """Profile raw months before loading them: schema, sample rows and column completeness."""
    raw = open_raw(spark, args.raw)
    layouts = raw.required_layouts(raw.resolve(args.months))
    for layout in layouts:
        etl.show_preview(layout.name, layout.rows)
    return {
        "profile": union_all(
            profile_columns(layout.rows, layout.name) for layout in layouts
        )
    }


@command(
    "load",
    RAW_OPTION,
    LAKE_OPTION,
    option("--months", "YYYY_MM or YYYY-MM", nargs="+", metavar="MONTH", required=True),
)
def load(spark: SparkSession, args: Namespace) -> Tables:
    """Load the requested months that are not yet in silver, and report those with no source data."""
    return {
        "requests": etl.load_months(
            open_raw(spark, args.raw), Lake(spark, args.lake), args.months
        )
    }


@command("ingest", RAW_OPTION, LAKE_OPTION, MONTHS_OPTION)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Copy raw months to silver unchanged, overwriting existing data for those months."""
    etl.ingest(open_raw(spark, args.raw), Lake(spark, args.lake), args.months)


@command(
    "clean",
    RAW_OPTION,
    LAKE_OPTION,
    MONTHS_OPTION,
    option("--zones", "the Parquet zone lookup", required=True),
)
def clean(spark: SparkSession, args: Namespace) -> Tables:
    """Write valid trips to silver and quarantine the rest."""
    raw = open_raw(spark, args.raw)
    zones = spark.read.parquet(args.zones)
    return {"verdicts": ingest_clean(raw, zones, Lake(spark, args.lake), args.months)}


@command("reconcile", RAW_OPTION, LAKE_OPTION, MONTHS_OPTION)
def reconcile(spark: SparkSession, args: Namespace) -> Tables:
    """Compare raw and silver row counts."""
    return {
        "counts": etl.reconcile(
            open_raw(spark, args.raw), Lake(spark, args.lake), args.months
        )
    }


@command("fact", LAKE_OPTION, MONTHS_OPTION, *KEY_OPTIONS)
def fact(spark: SparkSession, args: Namespace) -> None:
    """Aggregate silver trips into hourly counts per zone."""
    lake = _create_keyed_lake(spark, args)
    etl.build_fact(lake.silver, lake, args.months)


@command("gold", LAKE_OPTION, MONTHS_OPTION)
def gold(spark: SparkSession, args: Namespace) -> None:
    """Add calendar features to the fact table."""
    etl.build_gold(Lake(spark, args.lake), args.months)


@command("gold-lag", LAKE_OPTION, MONTHS_OPTION)
def gold_lag(spark: SparkSession, args: Namespace) -> None:
    """Add calendar, lag and trailing-mean features to the fact table."""
    etl.build_gold_lag(Lake(spark, args.lake), args.months)


@command("etl", RAW_OPTION, LAKE_OPTION, MONTHS_OPTION, RUN_ID_OPTION, *KEY_OPTIONS)
def all_layers(spark: SparkSession, args: Namespace) -> Tables:
    """Build the silver, fact, gold and gold_lag layers from raw months."""
    lake = _create_keyed_lake(spark, args, args.run_id)
    return {
        "layers": etl.summarise_layer_counts(
            lake, etl.run_etl(open_raw(spark, args.raw), lake, args.months)
        )
    }


@command("merge-late", REPORTS_OPTION, LAKE_OPTION, *KEY_OPTIONS)
def merge_late(spark: SparkSession, args: Namespace) -> None:
    """Upsert late trip reports into the fact table."""
    lake = _create_keyed_lake(spark, args)
    late_trips.merge_into_fact(lake.silver, lake, spark.read.parquet(args.reports))


@command(
    "rebuild-late",
    REPORTS_OPTION,
    LAKE_OPTION,
    *KEY_OPTIONS,
    option("--also", "further months to rebuild", nargs="+", default=()),
)
def rebuild_late(spark: SparkSession, args: Namespace) -> Tables:
    """Rebuild the fact table for months with late trip reports."""
    lake = _create_keyed_lake(spark, args)
    return {
        "months": late_trips.rebuild_fact(
            lake.silver, lake, spark.read.parquet(args.reports), args.also
        )
    }


@command("refresh-late", REPORTS_OPTION, LAKE_OPTION, *KEY_OPTIONS)
def refresh_late(spark: SparkSession, args: Namespace) -> Tables:
    """Upsert late trip reports into the fact table and refresh gold_lag."""
    lake = _create_keyed_lake(spark, args)
    return {
        "changes": late_trips.refresh_features(
            lake.silver, lake, spark.read.parquet(args.reports)
        )
    }


@command("compact-lake", LAKE_OPTION, MONTHS_OPTION)
def compact_lake(spark: SparkSession, args: Namespace) -> None:
    """Compact late-report upserts into the fact and gold_lag base files, making them visible to any Parquet reader."""
    lake = Lake(spark, args.lake)
    lake.fact.compact(args.months)
    lake.gold_lag.compact(args.months)


@command(
    "training-set",
    option(
        "--feed",
        "Parquet logs of trips with their trip_id and arrived_at",
        nargs="+",
        required=True,
    ),
    LAKE_OPTION,
    MONTHS_OPTION,
    option(
        "--due-minutes",
        "how far into its hour a forecast is due",
        type=int,
        default=DUE_MINUTES,
    ),
)
def training_set(spark: SparkSession, args: Namespace) -> None:
    """Build point-in-time features from only the trips that had arrived when each forecast was due."""
    etl.build_training_set(
        open_raw(spark, args.feed),
        Lake(spark, args.lake),
        args.months,
        args.due_minutes,
    )


@command("baseline", LAKE_OPTION, MONTHS_OPTION, SPLIT_OPTION, *STORE_OPTIONS)
def baseline(spark: SparkSession, args: Namespace) -> Tables:
    """Backtest the seasonal-naive forecast, and save the results if a store is given."""
    counts = Lake(spark, args.lake).fact
    if args.store or args.store_table_option:
        backtests.record_baselines(
            counts, _create_store(spark, args), args.months, [args.split]
        )
    return {"errors": backtests.run_baseline(counts, args.months, args.split).errors}


@command(
    "train",
    LAKE_OPTION,
    MONTHS_OPTION,
    SPLIT_OPTION,
    RUN_ID_OPTION,
    *STORE_OPTIONS,
    option(
        "--models",
        "lr is linear, rf the forest",
        nargs="+",
        choices=COMPARED_MODELS,
        default=COMPARED_MODELS,
    ),
)
def train(spark: SparkSession, args: Namespace) -> Tables:
    """Backtest the linear model, the random forest or both, and append predictions and error metrics to the store."""
    features = Lake(spark, args.lake).gold_lag
    backtest = backtests.run_backtest(
        features,
        _create_store(spark, args),
        args.models,
        args.months,
        args.split,
        args.run_id,
    )
    tables = {"errors": backtest.summary(), "importances": backtest.importances}
    return {name: table for name, table in tables.items() if table is not None}


@command(
    "retrain",
    LAKE_OPTION,
    *KEY_OPTIONS,
    SPLIT_OPTION,
    *STORE_OPTIONS,
    option("--reports", "late reports to take in; only their months count"),
)
def retrain(spark: SparkSession, args: Namespace) -> Tables:
    """Backtest the linear model on the months whose counts have changed since their last run."""
    lake = _create_keyed_lake(spark, args)
    store = _create_store(spark, args)
    if args.reports:
        runs = retrain_after_reports(
            lake.silver, lake, store, spark.read.parquet(args.reports), args.split
        )
    else:
        runs = retrain_stale_months(lake.gold_lag, store, split_q=args.split)
    return {
        "runs": create_local_dataframe(
            spark, runs.items(), "month string, run_id string"
        )
    }


@command(
    "promote",
    LAKE_OPTION,
    MONTHS_OPTION,
    SPLIT_OPTION,
    option("--registry", "the folder of the model registry", required=True),
)
def promote(spark: SparkSession, args: Namespace) -> Tables:
    """Train a candidate for each new month, and promote it if it outperforms the serving model."""
    registry = ModelRegistry(spark, args.registry)
    return {
        "decisions": promote_models(
            Lake(spark, args.lake).gold_lag, registry, args.months, args.split
        )
    }


@command("export-models", LAKE_OPTION, MONTHS_OPTION, SPLIT_OPTION)
def export_models(spark: SparkSession, args: Namespace) -> Tables:
    """Save each month's linear model in the lake."""
    lake = Lake(spark, args.lake)
    return {
        "coefficients": coefficients(
            backtests.export_linear_models(lake.gold_lag, lake, args.months, args.split)
        )
    }


@command(
    "score",
    LAKE_OPTION,
    MONTHS_OPTION,
    option(
        "--registry", "use this registry's serving model instead of each month's own"
    ),
)
def score(spark: SparkSession, args: Namespace) -> Tables:
    """Score gold_lag rows with the saved linear models."""
    lake = Lake(spark, args.lake)
    if args.registry:
        return {
            "forecasts": ModelRegistry(spark, args.registry).serve(
                lake.gold_lag.read(args.months)
            )
        }
    months = lake.linear_models.resolve(args.months)
    return {
        "forecasts": score_with_saved_models(
            lake.linear_models.read(months), lake.gold_lag.read(months)
        )
    }


@command(
    "events",
    option("--table", "any Parquet table of events", required=True),
    option("--time-column", "the column with each event's time", required=True),
    option("--key-column", "the column that tells the series apart", required=True),
    SPLIT_OPTION,
)
def events(spark: SparkSession, args: Namespace) -> Tables:
    """Backtest the naive and linear forecasts on the hourly counts of any event table."""
    return {
        "errors": backtest_events(
            spark.read.parquet(args.table),
            args.time_column,
            args.key_column,
            args.split,
        )
    }


@command("report", *STORE_OPTIONS, MONTHS_OPTION, ZONE_OPTION)
def report(spark: SparkSession, args: Namespace) -> Tables:
    """Compare actual demand with the stored random forest and linear forecasts."""
    return vars(build_report(_create_store(spark, args), args.months, args.zone))


@command("slices", *STORE_OPTIONS, MONTHS_OPTION, ZONE_OPTION)
def slices(spark: SparkSession, args: Namespace) -> Tables:
    """Read each model's current forecasts as time series."""
    return {
        "slices": read_forecast_series(
            _create_store(spark, args), args.months, args.zone
        )
    }


@command(
    "run",
    RAW_OPTION,
    LAKE_OPTION,
    *STORE_OPTIONS,
    MONTHS_OPTION,
    SPLIT_OPTION,
    ZONE_OPTION,
    RUN_ID_OPTION,
    *KEY_OPTIONS,
)
def run(spark: SparkSession, args: Namespace) -> Tables:
    """Run the full pipeline, from raw trips to the comparison report."""
    raw = open_raw(spark, args.raw)
    lake = _create_keyed_lake(spark, args, args.run_id)
    result = run_pipeline(
        raw, lake, _create_store(spark, args), args.months, args.split, args.zone
    )
    return {"baseline": result.baseline.errors, **vars(result.report)}


@command("audit", *STORE_OPTIONS)
def audit(spark: SparkSession, args: Namespace) -> Tables:
    """Find runs whose metrics are inconsistent with their predictions."""
    return {"runs": maintenance.audit_store(_create_store(spark, args))}


@command(
    "compact",
    *STORE_OPTIONS,
    option("--target", "the folder of the compacted table", required=True),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the stored predictions into one table, dropping duplicate writes and superseded runs."""
    maintenance.compact_store(_create_store(spark, args), args.target)


@command("stream-ingest", *TRIP_STREAM_OPTIONS)
def stream_ingest(spark: SparkSession, args: Namespace) -> Tables:
    """Append incoming trip files to a silver table."""
    return _run_stream(IngestStream(_read_input_stream(spark, args), args.folder), args)


@command(
    "stream-demand",
    *TRIP_STREAM_OPTIONS,
    option("--lake", "when the stream ends, copy its months to this lake's fact"),
)
def stream_demand(spark: SparkSession, args: Namespace) -> Tables:
    """Incrementally update an hourly fact table from incoming trips."""
    job = DemandStream(_read_input_stream(spark, args), args.folder)
    tables = _run_stream(job, args)
    if args.lake:
        job.publish(Lake(spark, args.lake))
    return tables


@command("stream-late", *TRIP_STREAM_OPTIONS, LAKE_OPTION, *KEY_OPTIONS)
def stream_late(spark: SparkSession, args: Namespace) -> Tables:
    """Upsert incoming late trip reports into the lake's fact table."""
    lake = _create_keyed_lake(spark, args)
    reports = _read_input_stream(spark, args, schemas.LATE_TRIPS)
    return _run_stream(LateReportStream(reports, args.folder, lake.silver, lake), args)


@command("stream-features", *TRIP_STREAM_OPTIONS)
def stream_features(spark: SparkSession, args: Namespace) -> Tables:
    """Incrementally update each zone's next-hour features from incoming trips."""
    return _run_stream(
        NextHourFeatureStream(_read_input_stream(spark, args), args.folder), args
    )


@command(
    "stream-scores",
    *TRIP_STREAM_OPTIONS,
    option("--history", "the Parquet table of trips to train on", required=True),
)
def stream_scores(spark: SparkSession, args: Namespace) -> Tables:
    """Score incoming trips with a linear model, revising forecasts when late trips arrive."""
    return _run_stream(
        ScoringStream(
            _read_input_stream(spark, args),
            args.folder,
            spark.read.parquet(args.history),
        ),
        args,
    )


@command(
    "stream-live",
    *TRIP_STREAM_OPTIONS,
    option("--grace-hours", "how long an hour stays open", type=int, default=1),
)
def stream_live(spark: SparkSession, args: Namespace) -> Tables:
    """Emit next-hour forecasts as hourly windows close, and quarantine trips that arrive after the grace period."""
    return _run_stream(
        LiveForecastStream(
            _read_input_stream(spark, args), args.folder, args.grace_hours
        ),
        args,
    )


@command("stream-errors", *STREAM_OPTIONS)
def stream_errors(spark: SparkSession, args: Namespace) -> Tables:
    """Incrementally update each run's daily error metrics. The source is a Parquet result store directory."""
    predictions = read_prediction_stream(spark, args.source, args.files_per_batch)
    return _run_stream(ForecastErrorStream(predictions, args.folder), args)


@command("stream-comparison", *STREAM_OPTIONS)
def stream_comparison(spark: SparkSession, args: Namespace) -> Tables:
    """Maintain a comparison of both models' latest forecasts. The source is a Parquet result store directory."""
    predictions = read_prediction_stream(spark, args.source, args.files_per_batch)
    return _run_stream(ComparisonStream(predictions, args.folder), args)


@command(
    "query",
    option("name", "one of: %(choices)s", choices=all_queries(), metavar="NAME"),
    option("data_dir", "the folder of tables", metavar="FOLDER"),
)
def query(spark: SparkSession, args: Namespace) -> Tables:
    """Run a predefined query over a directory of tables."""
    return {args.name: all_queries()[args.name](spark, args.data_dir)}
