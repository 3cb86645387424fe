"""Compaction and audit jobs for the result store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbcast.functions.months import label_from_partition
from curbcast.operators.forecasts import audit_runs, drop_superseded_runs
from curbcast.sources.results import MODEL_LABELS, ResultStore


def compact_store(
    store: ResultStore, target_path: str, models: Sequence[str] = tuple(MODEL_LABELS)
) -> DataFrame:
    """Write non-superseded predictions to one Parquet table partitioned by month and model, and read it back.

    The store is not modified, so an interrupted run loses no data, and rerunning repairs the target.
    """
    retained_df = drop_superseded_runs(store.predictions(models))
    writer = retained_df.write.partitionBy("month", "model").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(target_path)
    compacted_df = store.spark.read.schema(retained_df.schema).parquet(target_path)
    return compacted_df.withColumn("month", label_from_partition(col("month"))).select(
        retained_df.columns
    )


def audit_store(store: ResultStore) -> DataFrame:
    """Check that every run has one metrics row and one set of predictions for each of its models and months."""
    predictions = store.predictions(tuple(MODEL_LABELS)).replace(
        MODEL_LABELS, subset="model"
    )
    return audit_runs(predictions, store.metrics(), by=("run_id", "model", "month"))
