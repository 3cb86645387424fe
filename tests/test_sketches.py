"""Tests that approximate results stay within their error bounds, including on inputs that exceed sketch capacity."""

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct, floor, lit, pmod, when, xxhash64

from curbcast.errors import InvalidSettingError
from curbcast.functions.clock import from_epoch_hours
from curbcast.operators import sketches
from curbcast.queries import demand, features
from curbcast.queries.inputs_sql import FEATURES_CTE, MODEL_ROWS_CTE
from tests.helpers import rows_of, run_sql, sql_rows


@pytest.fixture(scope="module")
def many_zones(spark):
    """Return 400,000 pickups: half skewed across 60 zones, the rest each with a unique zone."""
    row_id = col("id")
    skewed_zone_id = floor(60 * (pmod(xxhash64(row_id), 10**6) / 10**6) ** 2)
    return spark.range(400_000, numPartitions=8).select(
        lit("2016_01").alias("month"),
        from_epoch_hours(row_id % 700).alias("pickup_ts"),
        when(row_id % 2 == 0, skewed_zone_id).otherwise(row_id + 100).alias("zone_id"),
    )


def assert_near_quantile(values, estimate, quantile, rank_error):
    assert estimate in set(values)
    assert np.mean(values <= estimate) >= quantile - rank_error
    assert np.mean(values < estimate) <= quantile + rank_error


def test_approx_split_cutoff_is_within_tolerance_and_row_counts_are_exact(
    spark, data_dir
):
    model_rows = run_sql(f"WITH {MODEL_ROWS_CTE} FROM model_rows", data_dir).to_pandas()
    splits = features.approx_split_cut(spark, data_dir).collect()
    assert sorted(split.month for split in splits) == sorted(set(model_rows.month))
    for month, row_count, cutoff, train_rows, test_rows in splits:
        hours = model_rows[model_rows.month == month].ts_hour
        assert_near_quantile(hours, cutoff, 0.8, 0.01)
        assert (row_count, train_rows, test_rows) == (
            len(hours),
            sum(hours <= cutoff),
            sum(hours > cutoff),
        )


def test_demand_quantiles_are_within_tolerance_and_counts_are_exact(spark, data_dir):
    grouped_pickups = (
        run_sql(f"WITH {FEATURES_CTE} FROM features", data_dir)
        .to_pandas()
        .groupby(["is_weekend", "hour"])
        .pickups
    )
    estimates = demand.approx_demand_quantiles(spark, data_dir).collect()
    assert len(estimates) == grouped_pickups.ngroups
    for row in estimates:
        values = grouped_pickups.get_group((row.is_weekend, row.hour))
        assert (row.row_count, row.max_pickups) == (len(values), values.max())
        for name, quantile in sketches.DEMAND_QUANTILES.items():
            assert_near_quantile(values, row[name], quantile, 0.005)


def test_panel_size_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT month, count(*), count(DISTINCT pu_location_id),
               count(DISTINCT pu_location_id || '@' || date_trunc('hour', tpep_pickup_datetime))
        FROM trips GROUP BY ROLLUP (month)"""
    estimates = rows_of(demand.approx_panel_size(spark, data_dir))
    for estimated, expected in zip(
        estimates, sql_rows(exact_sql, data_dir), strict=True
    ):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_high_cardinality_panel_estimates_are_within_tolerance_and_ignore_duplicates(
    many_zones,
):
    estimates = rows_of(
        sketches.estimate_panel_size(many_zones), "zone_count", "zone_hours"
    )
    exact_counts = many_zones.select(
        count_distinct("zone_id"), count_distinct("zone_id", "pickup_ts")
    ).first()
    assert estimates[0] == pytest.approx(tuple(exact_counts), rel=0.05)
    duplicated_df = many_zones.union(many_zones).repartition(3)
    assert (
        rows_of(sketches.estimate_panel_size(duplicated_df), "zone_count", "zone_hours")
        == estimates
    )


def test_heavy_hitters_are_exact_within_sketch_capacity(spark, data_dir):
    exact_sql = """
        SELECT month, pu_location_id, count(*) AS pickups, (sum(pickups) OVER (PARTITION BY month))::BIGINT AS total
        FROM trips WHERE pu_location_id IS NOT NULL GROUP BY month, pu_location_id QUALIFY 100 * pickups >= total"""
    assert rows_of(demand.approx_heavy_zones(spark, data_dir)) == sql_rows(
        exact_sql, data_dir
    )


def test_heavy_hitters_are_found_in_high_cardinality_input(many_zones):
    exact_counts = dict(
        rows_of(many_zones.where("zone_id < 100").groupBy("zone_id").count())
    )
    estimates = dict(
        rows_of(sketches.find_heavy_hitter_zones(many_zones), "zone_id", "pickups")
    )
    assert {
        zone for zone, count in exact_counts.items() if count >= 4_000
    } <= estimates.keys()
    assert all(
        exact_counts[zone] <= estimate <= exact_counts[zone] + 400
        for zone, estimate in estimates.items()
    )


def test_heavy_hitters_reject_min_share_below_sketch_resolution(spark):
    with pytest.raises(InvalidSettingError, match="0.001"):
        sketches.find_heavy_hitter_zones(spark.range(1), min_share=0.0005)
