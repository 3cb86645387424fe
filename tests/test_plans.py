"""Tests for the physical plan properties that determine whether a query scales to much larger data."""

import re

import pytest
from pyspark.sql.functions import count, spark_partition_id

from curbcast.operators.cleaning import validate_trips
from curbcast.operators.demand import build_hourly_fact
from curbcast.operators.features import build_feature_table
from curbcast.operators.splits import split_features
from curbcast.plans import etl
from curbcast.plans.report import build_report, read_forecast_series
from curbcast.queries import demand, features, results, studies
from curbcast.queries.inputs import build_trip_features
from curbcast.sources.dataset import open_raw_tables, read_table
from curbcast.sources.results import ResultStore
from tests.helpers import assert_same_rows, rows_of, settings


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield explain


def shuffle_keys(plan):
    """Return the partitioning keys of each hash shuffle, ordered from the scan upward."""
    matches = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", keys) for keys in reversed(matches)]


def test_features_prune_columns_and_aggregate_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(build_trip_features(spark, sample_dir))
    assert (
        "ReadSchema: struct<month:string,tpep_pickup_datetime:timestamp_ntz,pu_location_id:bigint>"
        in plan
    )
    assert shuffle_keys(plan) == ["month, zone_id, ts_hour", "month, zone_id"]
    assert plan.rindex("partial_count") > plan.rindex("Exchange")
    assert plan.count("Sort [") == 1


@pytest.mark.parametrize(
    "query",
    [
        features.clock_lag_features,
        demand.series_gap_report,
        demand.demand_spikes,
        demand.demand_outages,
        demand.zone_weekly_profile,
        studies.seasonal_smoothing_backtest,
        results.prediction_slices,
        results.forecast_value_range,
        results.best_model_per_zone,
    ],
)
def test_series_queries_shuffle_once_by_hour_and_once_by_series(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    hourly_keys, series_keys = shuffle_keys(plan)
    assert "ts_hour" in hourly_keys and "zone_id" in series_keys
    assert not re.search("Join|Python|Pandas|SinglePartition", plan)


def test_outage_detection_avoids_gap_filling_and_sorting(spark, awkward_dir, plan_of):
    plan = plan_of(demand.demand_outages(spark, awkward_dir))
    assert not re.search(r"sequence\(|Sort \[|Window \[", plan)


@pytest.mark.parametrize(
    "query", [demand.busiest_zones, results.largest_forecast_misses]
)
def test_rankings_apply_group_limit_before_shuffle(spark, sample_dir, plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query(spark, sample_dir)))


@pytest.mark.parametrize(
    "query",
    [
        demand.busiest_zones,
        demand.borough_demand_rollup,
        results.forecast_coverage,
        results.borough_forecast_totals,
    ],
)
def test_zone_lookup_join_does_not_force_broadcast(spark, sample_dir, plan_of, query):
    assert not re.search(
        "Broadcast|CartesianProduct", plan_of(query(spark, sample_dir))
    )


def test_calendar_month_filter_runs_after_hourly_aggregation(
    spark, sample_dir, plan_of
):
    plan = plan_of(features.clock_lag_features(spark, sample_dir))
    assert "year(" in plan
    assert "year(" not in plan[plan.index("partial_count") :]


def test_report_pushes_down_month_and_zone_filters(spark, sample_dir, plan_of):
    pushed_filters = re.findall(
        r"PushedFilters: (.*)",
        plan_of(read_forecast_series(ResultStore(spark, sample_dir), "2015-03", 237)),
    )
    assert len(pushed_filters) == 2
    assert all(
        "2015_03" in filters and "EqualTo(zone_id,237)" in filters
        for filters in pushed_filters
    )


def test_report_sorts_each_series_without_extra_shuffle(spark, awkward_dir, plan_of):
    comparison_df = build_report(ResultStore(spark, awkward_dir)).comparison
    assert (
        "rangepartitioning" not in plan_of(comparison_df)
        and len(shuffle_keys(plan_of(comparison_df))) == 2
    )
    assert (
        comparison_df.toPandas()
        .groupby(["month", "zone_id"])
        .ts_hour.is_monotonic_increasing.all()
    )


def test_validation_does_not_shuffle_trips_by_zone_alone(spark, awkward_dir, plan_of):
    trips_df, zones_df = (
        read_table(spark, awkward_dir, name) for name in ("trips", "taxi_zones")
    )
    shuffle_join_df = validate_trips(trips_df, zones_df, max_broadcast=1)
    plan = plan_of(shuffle_join_df)
    assert "SortMergeJoin" in plan and "pu_location_id" not in shuffle_keys(plan)
    assert len(shuffle_keys(plan_of(validate_trips(trips_df, zones_df)))) == 1
    assert_same_rows(
        rows_of(shuffle_join_df), rows_of(validate_trips(trips_df, zones_df))
    )


def test_split_reads_stored_features_in_place_and_prunes_materialized_copy(
    spark, awkward_dir, lake, plan_of
):
    etl.build_gold_lag(
        lake, etl.build_fact(open_raw_tables(spark, awkward_dir, "trips"), lake)
    )
    assert all(
        "/gold_lag/" in file
        for file in split_features(
            lake.gold_lag.read(), is_stored=True
        ).rows.inputFiles()
    )
    plan = plan_of(
        split_features(lake.gold_lag.read())
        .test.where("month = '2016_03'")
        .select("pickups")
    )
    assert re.search(r"PartitionFilters: \[[^]]*2016_03", plan)
    assert "ReadSchema: struct<ts_hour:timestamp_ntz,pickups:bigint>" in plan


def test_reading_one_month_prunes_other_partitions(spark, awkward_dir, lake):
    etl.build_fact(open_raw_tables(spark, awkward_dir, "trips"), lake)
    assert {file.split("/")[-2] for file in lake.fact.read("2016-03").inputFiles()} == {
        "month=2016_03"
    }


def test_hot_zone_does_not_skew_feature_partitions(spark):
    trips_df = spark.range(600_000).selectExpr(
        "'2016_01' AS month",
        "TIMESTAMP_NTZ '2016-01-01' + make_dt_interval(0, int(pmod(xxhash64(id), 200))) AS pickup_datetime",
        "if(id % 3 = 0, -1, id % 500) AS pu_location_id",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts_df = (
            build_feature_table(build_hourly_fact(trips_df))
            .groupBy(spark_partition_id())
            .agg(count("lag1"))
        )
        partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / 8
