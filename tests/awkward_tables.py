"""Small edge-case tables that satisfy only the constraints the real tables guarantee.

All data is synthetic, including the corrupted timestamps and labels.
"""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TIME = pa.timestamp("us")
NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_LABELS = ["", " 2016_02", "2016-02", "007", "a/b=c %41*[x]", "2016_13"]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2001, 1, 1),
    datetime(2016, 3, 13, 2, 30),
    datetime(2016, 11, 6, 1, 30),
    datetime(2031, 8, 9, 6),
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    None,
    "",
    "n/a",
    "2016-02-30 10:00:00",
    "2016-02-03 24:00:00",
    "2016-02-03 10:00:60",
    "0000-01-01 00:00:00",
    "02/03/2016 10:40",
    "2016-2-3 10:00",
    "2016-02-03 10",
    "2016-02-03 10:00:00Z",
    "2016-02-03 10:00:00.",
    "2016-02-03 10:00:00\n",
    "\t2016-02-03",
    "2016-02-03",
    "  2016-02-03T10:15 ",
    "2016-03-13 02:59:59.9999999",
]

PREDICTION_COLUMNS = {
    "zone_id": LONG,
    "ts_hour": TIME,
    "y": DOUBLE,
    "y_hat": DOUBLE,
    "month": TEXT,
    "split_q": DOUBLE,
    "model": TEXT,
    "run_id": TEXT,
    "run_ts": TIME,
}
TRIP_COLUMNS = {
    "month": TEXT,
    "vendor_id": LONG,
    "tpep_pickup_datetime": TIME,
    "tpep_dropoff_datetime": TIME,
    "passenger_count": INT,
    "trip_distance": DOUBLE,
    "store_and_fwd_flag": TEXT,
    "pu_location_id": LONG,
    "do_location_id": LONG,
    "payment_type": INT,
    "fare_amount": DOUBLE,
    "tip_amount": DOUBLE,
    "total_amount": DOUBLE,
}


def _table(columns, rows):
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


def _make_pickups(rng, label, start, num_hours, rates):
    """Generate ``(label, time, zone)`` pickup rows with daily seasonality."""
    return [
        (label, start + timedelta(hours=offset, seconds=int(rng.integers(3600))), zone)
        for zone, rate in rates.items()
        for offset in range(num_hours)
        for _ in range(
            rng.poisson(rate * (1.2 + np.sin(offset * np.pi / 12 + (zone or 0))))
        )
    ]


def _make_trips(rng):
    rates = {237: 6, 1: 2, None: 2, 99: 1.5, 2: 1.2, 3: 0.1}
    pickups = _make_pickups(
        rng, "2016_02", datetime(2016, 2, 10), 480, rates | {4: 0.05}
    )
    pickups += _make_pickups(
        rng, "2016_03", datetime(2016, 3, 1), 480, rates | {5: 0.05}
    )
    # These months have just one row past the baseline or model warm-up period, so their test sets are empty.
    for label, start, num_hours in (
        ("2016_05", datetime(2016, 5, 1), 25),
        ("2016_06", datetime(2016, 6, 1), 169),
    ):
        pickups += [
            (label, start + timedelta(hours=offset), 1) for offset in range(num_hours)
        ]
    pickups += [
        (label, time, zone)
        for label in ("2016_02", "2016_03")
        for time in EDGE_CASE_TIMESTAMPS
        for zone in (237, None)
    ]
    pickups += [
        ("2016_03", datetime(2016, 2, 20, 8, 5), 237),
        ("2016_03", datetime(2016, 3, 31, 23, 59), 3),
    ]
    pickups += [("2016_07", None, 1), ("2016_08", datetime(2016, 8, 1), None)]
    rows = [
        (
            label,
            1,
            time,
            None,
            1,
            NAN if i % 7 == 0 else 1.5,
            "N",
            zone,
            4,
            None,
            -2.5,
            0.0,
            9.0,
        )
        for i, (label, time, zone) in enumerate(pickups)
    ]
    rows += rows[::41] + [rows[700]] * 25
    return _table(TRIP_COLUMNS, [rows[i] for i in rng.permutation(len(rows))])


def _make_trips_text(rng):
    pickups = _make_pickups(rng, "2015_01", datetime(2015, 1, 1), 400, {237: 3, 1: 2})
    # This month has rows in both layouts.
    pickups += _make_pickups(rng, "2016_02", datetime(2016, 2, 10), 30, {237: 1})
    rows = [
        (label, str(time), None, 7, zone, 1.0, NAN, 5.0, None)
        for label, time, zone in pickups
    ]
    rows += [
        (label, text, "", 7, zone, None, 1.0, 5.0, 'said "hi"\n駅前')
        for label in ("2015_01", "2016_02")
        for text in EDGE_CASE_TIMESTAMP_STRINGS
        for zone in (1, None)
    ]
    rows += [
        (label, "2016-02-03 10:00:00", None, None, 1, 1.0, 1.0, 5.0, "")
        for label in EDGE_CASE_LABELS
    ]
    columns = {
        "month": TEXT,
        "pickup_datetime": TEXT,
        "dropoff_datetime": TEXT,
        "pickup_zone_id": LONG,
    }
    columns |= {
        "pu_location_id": LONG,
        "passenger_count": DOUBLE,
        "trip_distance": DOUBLE,
    }
    return _table(columns | {"fare_amount": DOUBLE, "remarks": TEXT}, rows)


def _make_late_trips(rng):
    pickups = _make_pickups(
        rng, "2016_03", datetime(2016, 3, 12), 40, {237: 1, 3: 0.5, None: 0.3, 77: 0.2}
    )
    pickups += [
        (label, time, zone)
        for label in ("2016_03", "2016_04")
        for time in EDGE_CASE_TIMESTAMPS
        for zone in (1, None)
    ]
    pickups += [(label, datetime(2016, 2, 3, 10), 1) for label in EDGE_CASE_LABELS]
    rows = [
        (i, label, datetime(2016, 5, 1) + timedelta(minutes=i), time, zone, None, 5.0)
        for i, (label, time, zone) in enumerate(pickups)
    ]
    columns = {
        "report_id": LONG,
        "month": TEXT,
        "received_at": TIME,
        "pickup_datetime_ts": TIME,
    }
    columns |= {"pickup_zone_id": LONG, "trip_distance": DOUBLE, "fare_amount": DOUBLE}
    return _table(columns, rows + rows[::3] + rows[:1] * 10)


EARLY = datetime(2016, 3, 13, 2, 30)
LATE = datetime(2016, 3, 13, 3, 10)
# Per model: run id, month, split quantile, run timestamp, zones and number of hours.
RUNS = {
    "lr": [
        ("lr-old", "2016_03", 0.8, EARLY, [1, 2, 237, 99, None], 60),
        ("lr-stopped", "2016_03", 0.8, LATE, [1, None], 30),
        ("lr-low", "2016_03", 0.7, LATE, [1, 2, 4], 70),
        ("Run", "2016_02", 0.8, LATE, [1], 40),
        ("run", "2016_02", 0.8, LATE, [1], 20),
        ("both", "2016_01", 0.9, LATE, [None], 5),
    ],
    "rf": [
        ("rf-old", "2016_03", 0.8, EARLY, [1, 2, 3, 237, 99], 50),
        ("rf-high", "2016_03", 0.9, EARLY, [237], 66),
        ("rün", "2016_02", 0.8, LATE, [1], 30),
        ("ruz", "2016_02", 0.8, LATE, [1, 2], 35),
        ("both", "2016_01", 0.9, LATE, [None], 5),
    ],
}


def _predictions(rng, model):
    def maybe_corrupt(value):
        return (
            [None, NAN, INFINITY, -INFINITY][rng.integers(4)]
            if rng.random() < 0.03
            else value
        )

    rows = []
    for run_id, month, split_q, run_ts, zones, num_hours in RUNS[model]:
        for zone in zones:
            for offset in range(num_hours):
                y = float(rng.integers(1, 9))
                y_hat = y + float(rng.integers(-8, 9)) / 4
                time = datetime(2016, 3, 12) + timedelta(hours=offset)
                rows.append(
                    (
                        zone,
                        time,
                        maybe_corrupt(y),
                        maybe_corrupt(y_hat),
                        month,
                        split_q,
                        model,
                        run_id,
                        run_ts,
                    )
                )
    # A month in which both models predict a constant target exactly, and a zone with no valid values.
    run_metadata = ("2016_05", 0.8, model, f"{model}-flat", LATE)
    constant_rows = [
        (1, datetime(2016, 5, 1, hour), 2.0, 2.0, *run_metadata) for hour in range(4)
    ]
    return _table(
        PREDICTION_COLUMNS,
        [
            *rows,
            *rows[::9],
            *constant_rows,
            (2, datetime(2016, 5, 1), None, NAN, *run_metadata),
        ],
    )


def _make_run_metrics():
    linear = "LinearRegression"
    forest = "RandomForestRegressor"
    rows = [
        ("lr-old", EARLY, "2016_03", 0.8, 1.0, linear, True),
        ("lr-stopped", LATE, "2016_03", 0.8, 2.125, linear, None),
        ("lr-low", LATE, "2016_03", 0.7, 9.0, linear, True),
        ("rf-high", EARLY, "2016_03", 0.9, 2.675, forest, False),
        ("rf-high", EARLY, "2016_03", 0.9, 2.675, forest, False),
        ("run", LATE, "2016_02", 0.8, NAN, linear, True),
        ("Run", LATE, "2016_02", 0.8, 3.0, linear, True),
        ("lower-case", LATE, "2016_02", 0.9, 2.665, forest.lower(), True),
        ("lr-flat", LATE, "2016_05", 0.8, None, linear, True),
        ("endless", LATE, "2016_05", 0.8, INFINITY, forest, True),
        ("huge", LATE, "2016_09", 0.8, 1e300, forest, True),
    ]
    columns = {
        "run_id": TEXT,
        "run_ts": TIME,
        "month": TEXT,
        "split_q": DOUBLE,
        "rmse": DOUBLE,
        "model": TEXT,
    }
    return _table(columns | {"used_rolling": pa.bool_()}, rows)


def _make_taxi_zones():
    rows = [
        (1, "North", "Quay", "Core"),
        (2, "north ", None, "Outer"),
        (3, None, "Hill", None),
    ]
    rows += [(237, "North", "Märket", "Core"), (8, "South", "Unused", "Outer")]
    return _table(
        {"location_id": LONG, "borough": TEXT, "zone_name": TEXT, "service_zone": TEXT},
        rows,
    )


def _make_month_requests():
    month_args = [
        "\t2016-03\r\n",
        None,
        "2016_03",
        "2016–02",
        " 2015_01",
        "2016-02",
        "2016_02-01",
        " ",
        "007",
        "7",
    ]
    month_args += ["2016-04", *EDGE_CASE_LABELS]
    return _table(
        {"request_id": LONG, "month_arg": TEXT}, list(enumerate(month_args))[::-1]
    )


def _make_trip_feed(rng):
    pickups = _make_pickups(
        rng, "2016_03", datetime(2016, 3, 6), 624, {237: 1, 3: 0.05, None: 0.05}
    )
    pickups += [
        (label, datetime(2016, 2, 29, 23, 59), 1)
        for label in ("2016_02", *EDGE_CASE_LABELS)
    ]
    pickups += [("2016_03", time, 1) for time in EDGE_CASE_TIMESTAMPS]
    delay_minutes = [
        -5,
        0,
        3,
        60,
        69,
        70,
        71,
        200,
        60 * 24 + 10,
        60 * 168 + 9,
        60 * 168 + 10,
        60 * 500,
    ]
    rows = [
        (
            i,
            label,
            (time or EARLY).replace(minute=0, second=0)
            + timedelta(minutes=delay_minutes[i % 12]),
            time,
            zone,
        )
        for i, (label, time, zone) in enumerate(pickups)
    ]
    rows += [(-1, "2016_02", datetime(2016, 2, 1), datetime(2016, 2, 1), 5)]
    columns = {
        "trip_id": LONG,
        "month": TEXT,
        "arrived_at": TIME,
        "tpep_pickup_datetime": TIME,
    }
    return _table(columns | {"pu_location_id": LONG}, rows + rows[::7])


def _make_events(rng):
    event_types = {1: "view", 2: "View", 3: None}
    pickups = _make_pickups(rng, "", datetime(2016, 3, 1), 450, {1: 3, 2: 2, 3: 2}) + [
        ("", None, 1)
    ]
    rows = [
        (i // 2, time, event_types[zone]) for i, (_, time, zone) in enumerate(pickups)
    ]
    return _table({"event_id": LONG, "ts": TIME, "event_type": TEXT}, rows)


def write_edge_case_tables(folder, empty=False):
    """Write every table that the queries read, and return the folder's path."""
    rng = np.random.default_rng(7)
    tables = {
        "trips": _make_trips(rng),
        "trips_text": _make_trips_text(rng),
        "late_trips": _make_late_trips(rng),
        "readings_pred_lr": _predictions(rng, "lr"),
        "readings_pred_rf": _predictions(rng, "rf"),
        "run_metrics": _make_run_metrics(),
        "taxi_zones": _make_taxi_zones(),
        "month_requests": _make_month_requests(),
        "events": _make_events(rng),
        "trip_feed": _make_trip_feed(rng),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )
    return str(folder)
