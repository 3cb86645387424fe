"""Streaming jobs that process predictions as they arrive in the result store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, current_timestamp, lit, sqrt, struct
from pyspark.sql.streaming import DataStreamWriter

from curbcast.errors import MissingForecastError
from curbcast.operators.accuracy import with_error
from curbcast.operators.demand import FACT_KEY
from curbcast.operators.forecasts import RUN_RECENCY, max_for_model
from curbcast.operators.relational import union_all
from curbcast.sources import schemas
from curbcast.sources.dataset import table_path
from curbcast.sources.files import WRITE_ID, Folder
from curbcast.sources.results import COMPARED_MODELS, ResultStore, predictions_table
from curbcast.sources.tables import UpsertTable
from curbcast.streaming.job import StreamJob, read_file_stream


def read_prediction_stream(
    spark: SparkSession, store_folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the random forest and linear predictions appended to a Parquet result store as a single stream."""
    tables = {
        model: Folder(spark, table_path(store_folder, predictions_table(model)))
        for model in COMPARED_MODELS
    }
    if not any(table.exists() for table in tables.values()):
        raise MissingForecastError(f"{store_folder} has no predictions")
    # One model may write predictions long before the other's table exists.
    for table in tables.values():
        table.create()
    schema = f"{schemas.predictions(ResultStore(spark, store_folder).key_type)}, {WRITE_ID} string"
    return union_all(
        read_file_stream(spark, table.path, schema, files_per_batch).withColumn(
            "model", lit(model)
        )
        for model, table in tables.items()
    )


class ForecastErrorStream(StreamJob):
    """Maintains daily error metrics per run. Retried writes are deduplicated, however late they arrive."""

    _KEY = ("model", "run_id", "forecast_day")
    _SCHEMA = """
        model string, run_id string, forecast_day date, row_count bigint, rmse double, worst_miss double,
        squared_error double
    """

    def __init__(self, predictions: DataFrame, folder: str):
        super().__init__(predictions, folder)
        self._errors = UpsertTable(self.folder / "errors", self._SCHEMA, self._KEY)

    def writer(self) -> DataStreamWriter:
        return (
            _deduplicate_prediction_errors(self.source)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )

    def apply(self, errors: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of new prediction errors into the stored daily totals."""
        abs_error = col("miss")
        incoming = errors.select(
            *self._KEY,
            lit(1).alias("row_count"),
            (abs_error * abs_error).alias("squared_error"),
            abs_error.alias("worst_miss"),
            lit(True).alias("changed"),
        )
        daily_metrics = (
            union_all([self._errors.read(before=batch_id), incoming])
            .groupBy(*self._KEY)
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("squared_error").alias("squared_error"),
                F.max("worst_miss").alias("worst_miss"),
                bool_or("changed").alias("changed"),
            )
            .withColumn("rmse", sqrt(col("squared_error") / col("row_count")))
        )
        self._errors.write(daily_metrics.where("changed"), batch_id)

    def result(self) -> DataFrame:
        return self._errors.read().drop("squared_error")


def _deduplicate_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Emit each valid prediction's absolute error (``miss``) only in the micro-batch where it first appears.

    A streaming ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines
    them before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp, even on replay.
    """
    return (
        with_error(predictions)
        .withColumn("batch_time", current_timestamp())
        .groupBy("model", "run_id", *FACT_KEY)
        .agg(
            F.max(F.abs("error")).alias("miss"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .where("is_new")
        .select(
            "model", "run_id", col("ts_hour").cast("date").alias("forecast_day"), "miss"
        )
    )


class ComparisonStream(StreamJob):
    """Maintains the latest random forest and linear forecasts for every hour side by side.

    A stream-stream join would have to stop waiting for the slower stream after some delay. Instead, both feed one
    stateful aggregation that keeps each model's latest row, so either may arrive first, with any delay.
    """

    _KEY = ("month", "split_q", "zone_id", "ts_hour")

    def __init__(self, predictions: DataFrame, folder: str):
        super().__init__(predictions, folder)
        version = struct(*RUN_RECENCY, "y", "y_hat")
        self._paired = (
            predictions.where(col("zone_id").isNotNull())
            .groupBy(*self._KEY)
            .agg(
                max_for_model("rf", version).alias("rf"),
                max_for_model("lr", version).alias("lr"),
            )
            .where(col("rf").isNotNull())
            .select(
                *self._KEY,
                col("rf.y").alias("y_true"),
                col("rf.y_hat").alias("y_pred_rf"),
                col("lr.y_hat").alias("y_pred_lr"),
                col("rf.run_id").alias("rf_run_id"),
                col("lr.run_id").alias("lr_run_id"),
            )
        )
        self._comparison = UpsertTable(
            self.folder / "comparison", self._paired.schema, self._KEY
        )

    def writer(self) -> DataStreamWriter:
        return self._paired.writeStream.outputMode("update").foreachBatch(
            self._comparison.write
        )

    def result(self) -> DataFrame:
        return self._comparison.read()
