"""Helpers for building small test inputs and comparing results."""

import math
import shutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from importlib import import_module
from pathlib import Path

import duckdb

from curbcast.queries.catalog import all_queries
from curbcast.runtime import create_local_dataframe
from curbcast.sources.monthly import LabelledTables

TRIP_SCHEMA = "month string, tpep_pickup_datetime timestamp_ntz, pu_location_id bigint"
FACT_SCHEMA = "month string, zone_id bigint, ts_hour timestamp_ntz, pickups bigint"

QUERIES = all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


def run_together(spark, names, data_dir):
    """Return a future per query. Planning dominates small queries, so running them concurrently saves time."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


def hour(number, month=1):
    """Return the naive datetime ``number`` hours after the start of the given month of 2016."""
    return datetime(2016, month, 1) + timedelta(hours=number)


def trips_frame(spark, rows):
    return create_local_dataframe(spark, rows, TRIP_SCHEMA)


def make_trip_tables(spark, rows):
    return LabelledTables({"trips": trips_frame(spark, rows)})


def fact_frame(spark, rows):
    return create_local_dataframe(spark, rows, FACT_SCHEMA)


def hourly_fact_rows(counts, zone=1, month=1):
    """Build fact rows for consecutive hours from the start of a month."""
    return [
        (f"2016_{month:02}", zone, hour(offset, month), int(count))
        for offset, count in enumerate(counts)
    ]


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 4))
    return 1, value


def _rows(table):
    return zip(*(column.to_pylist() for column in table.columns))


def _sorted_rows(table):
    return sorted(_rows(table), key=_sort_key)


def rows_of(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def _values_equal(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing doubles with a tolerance of 1e-7."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert left == right or _values_equal(
            left, right
        ), f"got {left}, expected {right}"
    assert len(actual) == len(expected)


def run_sql(sql, data_dir):
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views, and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql, data_dir):
    return _sorted_rows(run_sql(sql, data_dir))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert_same_rows(_rows(actual), _rows(expected))


def assert_matches_sql(df, sql, data_dir):
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def get_file_mtimes(path):
    """Map every file under a path to its modification time."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


def simulate_uncommitted_append(table_dir):
    """Copy a table's files into ``_temporary``, as if an append was killed between task commit and job commit."""
    for partition_dir in list(Path(table_dir).glob("month=*")):
        staging_dir = Path(
            table_dir,
            "_temporary",
            "0",
            "task_202401010000_0001_m_000000",
            partition_dir.name,
        )
        shutil.copytree(
            partition_dir,
            staging_dir,
            ignore=shutil.ignore_patterns(".*"),
            copy_function=_copy_under_new_name,
        )


def _copy_under_new_name(source, target):
    shutil.copy(source, Path(target).with_name(f"left-{Path(target).name}"))


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(monkeypatch, owner, method, when=lambda *args: True, after=False):
    """Patch a method to raise ``SimulatedJobFailure``, before or after it runs, whenever ``when(*args)`` is true."""
    original = getattr(owner, method)

    def inject_failure(*args):
        if not when(*args):
            return original(*args)
        if after:
            original(*args)
        raise SimulatedJobFailure

    with monkeypatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        yield
