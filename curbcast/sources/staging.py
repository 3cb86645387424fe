"""Staging for intermediate results that are read repeatedly, one subset at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbcast.functions.months import label_from_partition
from curbcast.runtime import new_scratch_folder


def staged(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Stage ``df`` as Parquet in the shared scratch directory. ``partition_columns`` must be non-null string columns.

    Unlike ``materialize``, this allows column and partition pruning on later reads.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, "staged")
    df.write.partitionBy(*partition_columns).parquet(path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    return staged_df.withColumns(
        {name: label_from_partition(col(name)) for name in partition_columns}
    ).select(df.columns)
