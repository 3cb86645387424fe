import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from curbcast.llm.joins import look_up, with_group_minimum
from curbcast.llm.words import NOT_ALPHANUMERIC, WHITESPACE, split_words
from curbcast.llm.workers import slice_by_bytes
from curbcast.runtime import create_local_dataframe
from tests.helpers import settings as session_settings

PATTERNS = {
    WHITESPACE: rb"[^\x20\x09-\x0D]+",
    NOT_ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aZ9 \n\x00\x1f_É😀 ")),
    st.sampled_from(list(PATTERNS)),
)
def test_split_words_matches_regex_tokenization(texts, separators):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:], separators)
    actual = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [
        re.findall(PATTERNS[separators], (text or "").encode().lower())
        for text in texts
    ]


def test_slice_by_bytes_bounds_slice_size_and_preserves_rows():
    texts = pa.array(["x" * size for size in (4, 4, 4, 50, 0, 1, 9, 9)])
    slices = list(slice_by_bytes(texts, texts, 10))
    assert pa.concat_arrays(slices) == texts
    assert all(sum(map(len, chunk.to_pylist()[:-1])) < 10 for chunk in slices)
    assert not list(slice_by_bytes(texts[:0], texts[:0]))


def test_salted_joins_distribute_skewed_key_and_preserve_rows(spark):
    skewed_df = spark.range(3000).select(
        col("id").alias("salt"), greatest(col("id"), lit(2997)).alias("key")
    )
    lookup_df = create_local_dataframe(
        spark, [(2997, 0), (2998, 2998), (5, 5)], "key long, value long"
    )
    joins = {
        None: look_up(skewed_df, lookup_df, "key"),
        2999: with_group_minimum(skewed_df, "key", "salt", "value"),
    }
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        for expected_last, joined_df in joins.items():
            result = (
                joined_df.withColumn("task", spark_partition_id())
                .toArrow()
                .sort_by("salt")
            )
            assert result["salt"].to_pylist() == list(range(3000))
            assert result["value"].to_pylist() == [0] * 2998 + [2998, expected_last]
            assert np.bincount(result["task"]).max() < 3000 / 4
