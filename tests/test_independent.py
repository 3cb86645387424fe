"""End-to-end query tests against independent pandas/NumPy implementations and hand-computed values."""

from datetime import date, datetime
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from curbcast.queries.layers import month_completeness
from curbcast.runtime import create_local_dataframe
from tests.helpers import TRIP_SCHEMA, assert_same_rows, hour, rows_of, trips_frame

CALENDAR = ["hour", "dow", "is_weekend"]
LAGS = ["lag1", "lag24", "lag168"]
MEANS = ["roll24_mean", "roll168_mean"]
ALL_FEATURES = CALENDAR + LAGS + MEANS
KEY_COLUMNS = ["month", "zone_id", "ts_hour"]


class ReferenceTables:
    """The edge-case tables loaded into pandas, with the derived data most queries share."""

    def __init__(self, folder):
        self.folder = folder
        self.trips = self.pickups(
            self.read("trips"), "pu_location_id", "tpep_pickup_datetime"
        )
        self.zones = self.read("taxi_zones").rename(columns={"location_id": "zone_id"})
        self.model_rows = with_features(self.trips).dropna(subset="lag168")

    def read(self, name):
        return pd.read_parquet(f"{self.folder}/{name}.parquet")

    @staticmethod
    def pickups(df, zone_col, time_col):
        return pd.DataFrame(
            {
                "month": df.month,
                "zone_id": df[zone_col],
                "ts_hour": df[time_col].dt.floor("h"),
            }
        )

    def splits(self):
        """Return (month, train, test) for each month with a non-empty test set."""
        monthly_splits = (
            (month, *split(group, 80))
            for month, group in self.model_rows.groupby("month")
        )
        return [
            (month, train, test) for month, train, test in monthly_splits if len(test)
        ]

    def chosen(self):
        predictions = pd.concat(
            self.read(f"readings_pred_{model}").assign(model=model)
            for model in ("lr", "rf")
        )
        series_keys = ["model", "month", "zone_id"]
        priority_cols = ["split_q", "run_ts", "run_id"]
        selected_runs = (
            predictions.dropna(subset="zone_id")
            .sort_values(priority_cols)
            .drop_duplicates(series_keys, keep="last")
        )
        return predictions.merge(
            selected_runs[series_keys + priority_cols]
        ).drop_duplicates([*series_keys, "ts_hour"]), set(predictions.month)

    def usable(self):
        predictions = self.chosen()[0]
        finite = predictions[
            np.isfinite(predictions.y) & np.isfinite(predictions.y_hat)
        ]
        return finite.merge(self.zones, how="left").eval("error = y_hat - y")


def with_features(pickups, series_keys=("month", "zone_id")):
    df = (
        pickups.groupby([*series_keys, "ts_hour"], dropna=False)
        .size()
        .rename("pickups")
        .reset_index()
    )
    df = df.sort_values("ts_hour", na_position="first")
    counts = df.groupby(list(series_keys), dropna=False).pickups
    for periods in (1, 24, 168):
        df[f"lag{periods}"] = counts.shift(periods)
    for periods in (24, 168):
        df[f"roll{periods}_mean"] = counts.transform(
            lambda group: group.shift().rolling(periods, min_periods=1).mean()
        )
    weekday = df.ts_hour.dt.dayofweek
    return df.assign(
        hour=df.ts_hour.dt.hour,
        dow=(weekday + 1) % 7 + 1,
        is_weekend=(weekday >= 5).astype(int),
    )


def nearest_rank_percentile(values, percent):
    return sorted(values)[-(-percent * len(values) // 100) - 1]


def split(df, percent):
    is_test = df.ts_hour > nearest_rank_percentile(df.ts_hour, percent)
    return df[~is_test], df[is_test]


def fit_predict(train, scoring_df, features=ALL_FEATURES, ridge=0):
    def build_design_matrix(df):
        return np.column_stack([np.ones(len(df)), df[features]])

    penalty = np.sqrt(ridge) * np.eye(len(features) + 1)[1:]
    targets = np.append(train.pickups, np.zeros(len(features)))
    return (
        build_design_matrix(scoring_df)
        @ np.linalg.lstsq(np.vstack([build_design_matrix(train), penalty]), targets)[0]
    )


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def linear_rmse(train, test, features=ALL_FEATURES):
    return rmse(fit_predict(train, test, features) - test.pickups)


def to_tuples(df, *columns):
    return df[list(columns)].itertuples(index=False)


def predict_with_intervals(tables):
    for _, train, test in tables.splits():
        residuals = train.pickups - fit_predict(train, train)
        y_hat = fit_predict(train, test)
        yield test.assign(
            y_hat=y_hat,
            low=y_hat + nearest_rank_percentile(residuals, 10),
            high=y_hat + nearest_rank_percentile(residuals, 90),
        )


def forecast_intervals(tables):
    return to_tuples(
        pd.concat(predict_with_intervals(tables)),
        *KEY_COLUMNS,
        "pickups",
        "y_hat",
        "low",
        "high",
    )


def forecast_interval_coverage(tables):
    forecasts = pd.concat(predict_with_intervals(tables))
    buckets = forecasts.y_hat.map(
        lambda y_hat: max(
            (2**power for power in range(40) if 2**power <= y_hat), default=0
        )
    )
    for key, group in forecasts.groupby(["month", buckets]):
        below = sum(group.pickups < group.low)
        above = sum(group.pickups > group.high)
        yield *key, below, len(group) - below - above, above, 1 - (below + above) / len(
            group
        )


def baseline_skill(tables):
    for month, train, test in tables.splits():
        for name, y_hat in {
            "lr": fit_predict(train, test),
            **test[[*LAGS, "roll24_mean"]],
        }.items():
            errors = y_hat - test.pickups
            naive_errors = test.lag24 - test.pickups
            yield month, name, len(test), rmse(errors), errors.abs().mean(), rmse(
                errors
            ) / rmse(naive_errors)


def linear_feature_sets(tables):
    feature_sets = {
        "lags": LAGS,
        "calendar_lags": CALENDAR + LAGS,
        "lags_rolling": LAGS + MEANS,
        "all": ALL_FEATURES,
    }
    for month, train, test in tables.splits():
        for name, features in feature_sets.items():
            yield month, name, "roll24_mean" in features, len(test), linear_rmse(
                train, test, features
            )


def rolling_origin_backtest(tables):
    for month, group in tables.model_rows.groupby("month"):
        for percent in range(50, 100, 10):
            train, holdout = split(group, percent)
            if len(
                test := holdout[
                    holdout.ts_hour
                    <= nearest_rank_percentile(group.ts_hour, percent + 10)
                ]
            ):
                yield month, percent / 100, train.ts_hour.max(), len(train), len(
                    test
                ), linear_rmse(train, test)


def cross_month_backtest(tables):
    def parse_timestamp(text):
        text = (text or "").strip(" ").replace("T", " ")
        base, dot, fraction = text.partition(".")
        for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M", "%Y-%m-%d %H:%M:%S"):
            time = pd.to_datetime(base, format=fmt, errors="coerce")
            if (
                pd.notna(time)
                and time.strftime(fmt) == base
                and (not dot or fraction.isdigit())
            ):
                return time
        return pd.NaT

    legacy_trips = tables.read("trips_text")
    legacy_trips = tables.pickups(
        legacy_trips.assign(time=legacy_trips.pickup_datetime.map(parse_timestamp)),
        "pu_location_id",
        "time",
    )
    months = (
        with_features(pd.concat([tables.trips, legacy_trips]))
        .dropna(subset="lag168")
        .groupby("month")
    )
    for (train_month, train), (test_month, test) in combinations(months, 2):
        yield train_month, test_month, len(train), len(test), linear_rmse(train, test)


def per_zone_linear_backtest(tables):
    for _, train, test in tables.splits():
        for zone, zone_test in test.groupby(test.zone_id.fillna(-1)):
            if len(zone_train := train[train.zone_id.fillna(-1) == zone]) >= 9:
                yield from to_tuples(
                    zone_test.assign(y_hat=fit_predict(zone_train, zone_test, ridge=1)),
                    *KEY_COLUMNS,
                    "pickups",
                    "y_hat",
                )


def event_series_backtest(tables):
    df = with_features(
        tables.pickups(tables.read("events").assign(month=""), "event_type", "ts")
    )
    train, test = split(df.dropna(subset="lag24"), 80)
    yield "naive", train.ts_hour.max(), len(train), len(test), rmse(
        test.lag24 - test.pickups
    )
    train, test = split(df.dropna(subset="lag168"), 80)
    yield "lr", train.ts_hour.max(), len(train), len(test), linear_rmse(train, test)


def cross_month_lag_features(tables):
    return to_tuples(
        with_features(tables.trips, ["zone_id"]),
        "zone_id",
        "ts_hour",
        "pickups",
        *LAGS,
        *MEANS,
    )


def monthly_model_promotion(tables):
    serving_month = serving_train = None
    for month, train, test in tables.splits():
        candidate_rmse = linear_rmse(train, test)
        serving_rmse = serving_month and linear_rmse(serving_train, test)
        yield month, len(
            test
        ), candidate_rmse, serving_month, serving_rmse, serving_rmse is None or candidate_rmse < serving_rmse
        if serving_rmse is None or candidate_rmse < serving_rmse:
            serving_month, serving_train = month, train


def forecast_coverage(tables):
    predictions, months = tables.chosen()
    hours = predictions.groupby(["month", "zone_id", "model"]).ts_hour.agg(set)
    known_zones = set(tables.zones.zone_id)
    for month, zone in {(month, zone) for month in months for zone in known_zones} | {
        key[:2] for key in hours.index
    }:
        rf_hours, lr_hours = (
            hours.get((month, zone, model), set()) for model in ("rf", "lr")
        )
        status = ["none", "no_rf", "no_lr", "ok"][2 * bool(rf_hours) + bool(lr_hours)]
        yield month, zone, zone in known_zones, len(rf_hours), len(lr_hours), len(
            rf_hours & lr_hours
        ), status


def zone_forecast_errors(tables):
    for key, group in tables.usable().groupby(["model", "month"]):
        total_sse = sum(group.error**2)
        for zone, errors in group.groupby(["zone_id", "zone_name"], dropna=False).error:
            sse_share = sum(errors**2) / total_sse if total_sse else None
            yield *key, *zone, len(errors), rmse(
                errors
            ), errors.abs().mean(), errors.mean(), sse_share


def hour_of_week_errors(tables):
    df = tables.usable()
    for key, group in df.groupby(
        ["model", (df.ts_hour.dt.dayofweek + 1) % 7 + 1, df.ts_hour.dt.hour]
    ):
        yield *key, len(group), group.y.mean(), group.y_hat.mean(), rmse(
            group.error
        ), sum(group.error < 0)


def borough_forecast_totals(tables):
    for key, group in tables.usable().groupby(
        ["model", "month", "borough", "ts_hour"], dropna=False
    ):
        yield *key, len(group), group.y.sum(), group.y_hat.sum()


def zone_weekly_profile(tables):
    def build_dense_hourly_counts(month_label, hours):
        start = datetime.strptime(month_label, "%Y_%m")
        hourly_index = pd.date_range(
            start, start + pd.DateOffset(months=1), freq="h", inclusive="left"
        )
        return hours.value_counts().reindex(hourly_index, fill_value=0)

    in_month_trips = tables.trips[
        tables.trips.ts_hour.dt.strftime("%Y_%m") == tables.trips.month
    ]
    for zone, group in in_month_trips.groupby("zone_id"):
        counts = pd.concat(
            build_dense_hourly_counts(*month_group)
            for month_group in group.groupby("month").ts_hour
        )
        for slot, slot_counts in counts.groupby(
            [(counts.index.dayofweek + 1) % 7 + 1, counts.index.hour]
        ):
            yield zone, *slot, len(slot_counts), sum(
                slot_counts > 0
            ), slot_counts.mean(), slot_counts.median(), slot_counts.max()


def busiest_zones(tables):
    counts = (
        tables.trips.groupby(["ts_hour", "zone_id"])
        .size()
        .rename("pickups")
        .reset_index()
    )
    for ts_hour, group in counts.merge(tables.zones, how="left").groupby("ts_hour"):
        top_zones = group.sort_values(
            ["pickups", "zone_id"], ascending=[False, True]
        ).head(5)
        for rank, row in enumerate(
            to_tuples(top_zones, "zone_id", "zone_name", "borough", "pickups"), start=1
        ):
            yield ts_hour, rank, *row, row.pickups / group.pickups.sum()


@pytest.fixture(scope="module")
def tables(awkward_dir):
    return ReferenceTables(awkward_dir)


@pytest.mark.parametrize(
    "expected",
    [
        forecast_interval_coverage,
        forecast_intervals,
        baseline_skill,
        linear_feature_sets,
        rolling_origin_backtest,
        cross_month_backtest,
        per_zone_linear_backtest,
        event_series_backtest,
        cross_month_lag_features,
        monthly_model_promotion,
        forecast_coverage,
        zone_forecast_errors,
        hour_of_week_errors,
        borough_forecast_totals,
        zone_weekly_profile,
        busiest_zones,
    ],
)
def test_query_matches_reference_implementation(
    query_results, awkward_dir, tables, expected
):
    result = query_results(awkward_dir)[expected.__name__].result()
    expected_rows = [
        tuple(None if pd.isna(value) else value for value in row)
        for row in expected(tables)
    ]
    assert expected_rows
    assert_same_rows([tuple(row.values()) for row in result.to_pylist()], expected_rows)


def test_completeness_counts_each_report_once_on_its_arrival_date(spark, tmp_path):
    published = [("2016_01", hour(0), 1)] * 5 + [
        ("2016_01", None, None),
        ("2016_02", None, 1),
    ]
    trips_frame(spark, published).write.parquet(f"{tmp_path}/trips.parquet")
    arrivals = [
        (1, "2016_01", 1),
        (1, "2016_01", 1),
        (2, "2016_01", 23.9),
        (3, "2016_01", 24),
        (4, "2016_01", 100),
    ]
    reports = [
        (report_id, hour(offset, 4), month, None, 1)
        for report_id, month, offset in [*arrivals, (5, "2016_03", 0)]
    ]
    schema = f"report_id long, received_at timestamp_ntz, {TRIP_SCHEMA}"
    create_local_dataframe(spark, reports, schema).write.parquet(
        f"{tmp_path}/late_trips.parquet"
    )
    assert rows_of(month_completeness(spark, tmp_path)) == [
        ("2016_01", date(2016, 4, 1), 2, 8, 0.8),
        ("2016_01", date(2016, 4, 2), 1, 9, 0.9),
        ("2016_01", date(2016, 4, 5), 1, 10, 1.0),
        ("2016_03", date(2016, 4, 1), 1, 1, 1.0),
    ]
