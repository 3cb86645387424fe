"""Append-only result store with one predictions table per model and a shared metrics table."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, IntegralType, StructType

from curbcast.errors import InvalidSettingError, MissingForecastError, require_columns
from curbcast.functions.months import label_from_partition, partition_in_labels
from curbcast.operators.relational import join_null_safe, union_all
from curbcast.runtime import create_local_dataframe
from curbcast.sources import schemas
from curbcast.sources.files import Folder, append_by_month
from curbcast.sources.monthly import MonthSelection, resolve_month_labels, to_month_list

# Maps each model's tag in the predictions tables to its label in the metrics table.
MODEL_LABELS = {
    "lr": "LinearRegression",
    "rf": "RandomForestRegressor",
    "naive": "SeasonalNaive",
}
COMPARED_MODELS = ("lr", "rf")

METRICS_TABLE = "run_metrics"


def predictions_table(model: str) -> str:
    """Return the name of a model's predictions table."""
    return f"readings_pred_{model}"


@dataclass(frozen=True)
class Run:
    """A backtest run. ``resumed`` is true if a previous attempt already wrote some of its rows."""

    run_id: str
    run_ts: datetime
    split_q: float
    resumed: bool = False


class ResultStore:
    """Stores the predictions and metrics of all runs, in any format that Spark can append to.

    By default, tables are stored at ``<location>/<table>.<format>``, partitioned by month. For a database
    connector, omit ``location`` and set ``table_option`` to the option that selects a table, such as ``collection``.

    All series keys in a store share one ``key_type``. If omitted, it is inferred from the stored predictions,
    or from the first append. All integer types are stored as ``bigint``, which is also the default for CSV.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        data_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        table_option: str | None = None,
        key_type: str | None = None,
    ):
        if (location is None) == (table_option is None):
            raise InvalidSettingError(
                "a result store needs either a location or a table option"
            )
        self.spark = spark
        self._folder = None if location is None else Folder(spark, location)
        self._format = data_format
        self._options = dict(options or {})
        self._table_option = table_option
        self._key_type = key_type and _key_storage_type(DataType.fromDDL(key_type))
        self._stored_schemas: dict[str, StructType] = {}

    @property
    def key_type(self) -> str:
        """The data type of ``zone_id`` in this store."""
        return self._key_type or self._stored_key_type() or "bigint"

    def require_key_type(self, data_type: DataType) -> None:
        """Raise ``InvalidSettingError`` if ``data_type`` is incompatible with the store's series key type."""
        actual_type = _key_storage_type(data_type)
        for expected_type in (self._key_type, self._stored_key_type()):
            if expected_type not in (None, actual_type):
                raise InvalidSettingError(
                    f"the result store holds {expected_type} keys, not {data_type.simpleString()}"
                )
        self._key_type = actual_type

    def predictions(
        self,
        models: Sequence[str] = COMPARED_MODELS,
        months: MonthSelection = None,
        zone: int | str | None = None,
    ) -> DataFrame:
        """Return all stored predictions for the given models, including reruns and retried writes.

        Raises ``MissingForecastError`` if the store has no tables, which usually means a mistyped location.
        """
        if not any(
            map(self._may_exist, [*map(predictions_table, MODEL_LABELS), METRICS_TABLE])
        ):
            raise MissingForecastError(
                f"{self._folder.path} has no predictions and no metrics"
            )
        df = union_all(self.predictions_of(model, months) for model in models)
        return (
            df
            if zone is None
            else df.where(col("zone_id") == lit(zone).try_cast(self.key_type))
        )

    def predictions_of(self, model: str, months: MonthSelection = None) -> DataFrame:
        """Return all stored predictions for one model, or an empty DataFrame if there are none."""
        required_columns = ["ts_hour", "y", "y_hat"]
        df = self._read(
            predictions_table(model),
            schemas.predictions(self.key_type),
            required_columns,
            months,
        )
        return df.withColumn("model", lit(model))

    def metrics(self, months: MonthSelection = None) -> DataFrame:
        """Return all stored metrics, or an empty DataFrame if there are none."""
        return self._read(METRICS_TABLE, schemas.METRICS, ["month", "model"], months)

    def open_run(self, split_q: float, run_id: str | None = None) -> Run:
        """Start a run, or resume it with its original timestamp if rows with this ``run_id`` already exist."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        if run_id is None:
            return Run(f"run-{uuid.uuid4().hex[:16]}", now, split_q)
        existing_df = union_all(
            [*map(self.predictions_of, MODEL_LABELS), self.metrics()]
        )
        previous_attempt = (
            existing_df.where(col("run_id") == run_id)
            .select("run_ts", "split_q")
            .first()
        )
        if previous_attempt is None:
            return Run(run_id, now, split_q)
        if previous_attempt.split_q != split_q:
            raise InvalidSettingError(
                f"run {run_id} was started with split {previous_attempt.split_q}, not {split_q}"
            )
        return Run(run_id, previous_attempt.run_ts, split_q, resumed=True)

    def append_predictions(
        self, run: Run, model: str, predictions_df: DataFrame
    ) -> None:
        """Store rows of ``month, zone_id, ts_hour, y, y_hat``, except those the run has stored before."""
        self.require_key_type(predictions_df.schema["zone_id"].dataType)
        if run.resumed:
            existing_df = self.predictions_of(model).where(col("run_id") == run.run_id)
            predictions_df = join_null_safe(
                predictions_df, existing_df, ["month", "zone_id", "ts_hour"], "anti"
            )
        self._append(
            predictions_table(model),
            schemas.predictions(self.key_type),
            _add_run_metadata(predictions_df, run, model),
        )

    def append_metrics(self, run: Run, model: str, metrics_df: DataFrame) -> None:
        """Append rows of ``month, rmse, used_rolling``, skipping those this run has already written."""
        df = _add_run_metadata(metrics_df, run, MODEL_LABELS[model])
        if run.resumed:
            df = df.join(self.metrics(), ["run_id", "model", "month"], "anti")
        self._append(METRICS_TABLE, schemas.METRICS, df)

    def _may_exist(self, table: str) -> bool:
        return self._folder is None or self._folder.has(f"{table}.{self._format}")

    def _address(self, table: str) -> dict[str, str]:
        if self._folder is None:
            return {**self._options, self._table_option: table}
        return {**self._options, "path": f"{self._folder.path}/{table}.{self._format}"}

    def _reader(self, table: str) -> DataFrameReader:
        return self.spark.read.format(self._format).options(**self._address(table))

    def _stored_schema(self, table: str) -> StructType:
        """Infer the table's actual schema, because a declared schema would read missing columns as nulls."""
        if not self._stored_schemas.get(table) and self._may_exist(table):
            try:
                self._stored_schemas[table] = self._reader(table).load().schema
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
        return self._stored_schemas.get(table, StructType())

    def _stored_key_type(self) -> str | None:
        if self._format == "csv":
            return self._key_type or "bigint"
        stored_schemas = (
            self._stored_schema(predictions_table(model)) for model in MODEL_LABELS
        )
        return next(
            (
                _key_storage_type(schema["zone_id"].dataType)
                for schema in stored_schemas
                if "zone_id" in schema.names
            ),
            None,
        )

    def _read(
        self,
        table: str,
        schema: str,
        required_columns: Sequence[str],
        months: MonthSelection,
    ) -> DataFrame:
        declared_schema = StructType.fromDDL(schema)
        stored_columns = self._stored_schema(table).names
        if not stored_columns:
            return create_local_dataframe(self.spark, [], declared_schema)
        require_columns(stored_columns, required_columns, table)
        df = self._reader(table).schema(declared_schema).load().to(declared_schema)
        if months is not None:
            # Listing the stored labels could require a scan, so match both the raw and normalized month labels.
            df = df.where(
                partition_in_labels(
                    col("month"),
                    [*to_month_list(months), *resolve_month_labels(months)],
                )
            )
        return df.withColumn("month", label_from_partition(col("month")))

    def _append(self, table: str, schema: str, df: DataFrame) -> None:
        typed_df = df.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(schema)
            )
        )
        if self._folder is None:
            typed_df.write.format(self._format).options(**self._address(table)).mode(
                "append"
            ).save()
        else:
            append_by_month(typed_df, self._format, **self._address(table))


def _key_storage_type(key_type: DataType) -> str:
    return "bigint" if isinstance(key_type, IntegralType) else key_type.simpleString()


def _add_run_metadata(df: DataFrame, run: Run, model: str) -> DataFrame:
    metadata = {
        "run_id": run.run_id,
        "run_ts": run.run_ts.isoformat(),
        "split_q": run.split_q,
        "model": model,
    }
    return df.withColumns({name: lit(value) for name, value in metadata.items()})
