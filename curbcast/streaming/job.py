"""Shared streaming components: file sources and a base class for checkpointed jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    expr,
    raise_error,
    regexp_extract,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from curbcast.functions.months import month_label_column
from curbcast.operators.layouts import match_key_columns, resolve_pickup_columns
from curbcast.sources import schemas
from curbcast.sources.files import Folder
from curbcast.sources.monthly import MONTHLY_FILE_PATTERN
from curbcast.sources.tables import UpsertTable

# Split a large backlog into several micro-batches, so that a failure does not lose all progress.
_MAX_BATCH_BYTES = 256 * 2**30
# By default Spark skips files a week older than the newest one, but late data must never be dropped here.
_MAX_FILE_AGE = "36500d"
# Per-type sentinels that never occur in real data. Spark returns them instead of null when a file lacks the column.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "string": "'<no such column in this file>'",
    "timestamp": "TIMESTAMP '1601-02-03 04:05:06.789012Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1601-02-03 04:05:06.789012'",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a directory of Parquet files, or a single file. Each file is read once, even across restarts.

    The stream fails if a file lacks the declared pickup time or zone column, to avoid counting trips under a null key.
    """
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    sentinels = {
        name: _MISSING_COLUMN_SENTINELS.get(
            declared_schema[name].dataType.simpleString()
        )
        for name in match_key_columns(declared_schema.names)
    }
    defaults = {
        name: {"EXISTS_DEFAULT": value} for name, value in sentinels.items() if value
    }
    fields = [
        StructField(field.name, field.dataType, metadata=defaults.get(field.name))
        for field in declared_schema
    ]

    batch_options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _MAX_BATCH_BYTES}
    )
    reader = spark.readStream.schema(StructType(fields)).options(
        maxFileAge=_MAX_FILE_AGE, **batch_options
    )
    source = Folder(spark, path)
    # A file source requires a directory or a glob, so pass a single file as a glob with one alternative.
    parent, separator, file_name = source.path.rpartition("/")
    df = reader.parquet(
        f"{parent}{separator}{{{file_name}}}" if source.is_file() else source.path
    )

    for name, candidates in match_key_columns(declared_schema.names).items():
        if name in defaults:
            error_message = f"a file in {path} lacks {name}; declare the one of {', '.join(candidates)} that it has"
            df = df.where(
                assert_true(
                    ~col(name).eqNullSafe(expr(sentinels[name])), error_message
                ).isNull()
            )
            df = df.withMetadata(name, {})
    return df


def read_trip_stream(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    files_per_batch: int | None = None,
    default_schema: str = schemas.TRIPS,
) -> DataFrame:
    """Stream trips with ``read_file_stream``, in any layout that the batch jobs accept.

    If ``schema`` is omitted, it is inferred from existing files, falling back to ``default_schema`` if there are none.
    Files without a ``month`` column are labelled by the month suffix in their name, as in ``trips_2016-01.parquet``.
    """
    if schema is None:
        try:
            schema = spark.read.parquet(str(path)).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
    trips_df = read_file_stream(spark, path, schema or default_schema, files_per_batch)
    resolve_pickup_columns(trips_df)
    if "month" in trips_df.columns:
        return trips_df
    file_month = regexp_extract(
        "_metadata.file_name", f"^{MONTHLY_FILE_PATTERN.pattern}$", 1
    )
    missing_month_error = raise_error(
        f"a file in {path} has neither a month column nor a month at the end of its name"
    )
    return trips_df.select(
        when(file_month != "", month_label_column(file_month))
        .otherwise(missing_month_error)
        .alias("month"),
        "*",
    )


class StreamJob(ABC):
    """A streaming query and its output tables. A new job on the same ``folder`` resumes from the last checkpoint."""

    def __init__(self, source: DataFrame, folder: str):
        self.source = source
        self.spark = source.sparkSession
        self.folder = Folder(self.spark, folder)

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer, without a checkpoint location or trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` if omitted."""
        writer = self.writer().option(
            "checkpointLocation", f"{self.folder.path}/checkpoint"
        )
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def drain(self) -> DataFrame:
        """Process all available files and return the output table."""
        self.catch_up()
        return self.result()

    def superseded_folders(self) -> list[str]:
        """Return this job's batch directories that a later snapshot has superseded. The caller may delete them."""
        tables = (attr for attr in vars(self).values() if isinstance(attr, UpsertTable))
        return [folder for table in tables for folder in table.superseded_folders()]
