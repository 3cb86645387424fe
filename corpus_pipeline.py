"""From raw documents to token ids: filter by quality, drop near duplicates and benchmark leaks, redact, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables, and
processes the full output of the previous stage. All but the last preserve the input columns. Every stage accepts an
empty DataFrame. To run as a job: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, count, when

from curbcast.errors import InvalidSettingError
from curbcast.llm.bpe import BpeCodec
from curbcast.llm.columns import unique_column_name
from curbcast.llm.decontamination import drop_contaminated
from curbcast.llm.pii import redact_pii
from curbcast.llm.quality import co_train
from curbcast.llm.queries import WORD_BPE_FILE, tokenizer_path
from curbcast.llm.simhash import drop_near_duplicates
from curbcast.runtime import new_scratch_folder
from curbcast.session import build_session
from curbcast.sources.dataset import read_table
from curbcast.sources.files import Folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train a quality classifier on the labelled documents and drop rejected, null and blank texts."""
    return co_train(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates and duplicate rows, keeping the lowest id in each SimHash cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. Rows without PII are unchanged."""
    original_col = unique_column_name(docs, "original")
    redacted = redact_pii(docs.withColumn(original_col, col("text")))
    n_chars = when(col("text") != col(original_col), char_length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and digests of the ids and the decoded text. Null texts yield no tokens."""
    return BpeCodec.compile(docs, tokenizer_path(WORD_BPE_FILE)).encode_with_digests(
        docs
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage to read.

    Results go to ``<output_dir>/<stage>``, or by default to a new directory under ``spark.checkpoint.dir``. Given the
    same ``output_dir``, an interrupted run resumes after its last completed stage and writes the incomplete stage to
    ``<stage>.2``. Raises ``InvalidSettingError`` if ``output_dir`` was used for a different input.
    """
    output = Folder(spark, output_dir or new_scratch_folder(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    source = str(sf_dir).rstrip("/")
    if not output.has("_input"):
        output.create_text("_input", source)
    if (previous_source := output.read_text("_input")) != source:
        raise InvalidSettingError(
            f"{output.path} holds the stages of {previous_source}, not of {source}"
        )
    for name, stage in STAGES:
        if not output.has(success_marker := f"_{name}.finished"):
            target = output.unused_child(name)
            stage(spark, docs, sf_dir).write.parquet(target.path)
            output.create_text(success_marker, target.path)
        docs = spark.read.parquet(output.read_text(success_marker))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print the final document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir",
        help="where the stages are written; name it again to continue a stopped run",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("curbcast-corpus")
    encoded = run(spark, args.data_dir, args.output_dir)
    n_docs, n_tokens = encoded.agg(count("*"), F.sum("n_tokens")).head()
    print(f"{n_docs} documents, {n_tokens or 0} tokens")


if __name__ == "__main__":
    main()
