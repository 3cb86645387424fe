"""Queries that apply the corpus operators to a directory of tables. Each query takes ``(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url), ``benchmark`` (item_id,
text) and ``labels`` (doc_id, quality). Long outputs are reported as SHA-256 digests so that runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from curbcast.errors import InvalidSettingError
from curbcast.llm import fingerprints, simhash
from curbcast.llm.bpe import BpeCodec
from curbcast.llm.decontamination import find_contamination
from curbcast.llm.language_model import score_texts
from curbcast.llm.pii import find_pii
from curbcast.llm.quality import MIN_QUALITY, co_train
from curbcast.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from curbcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKLIST_RULES,
    classify_urls,
    build_site_rules,
)
from curbcast.sources.dataset import read_table

CORE_PII_KINDS = ("email", "ip", "card", "phone")
SITE_VERDICTS = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
NUM_SHARDS = 16
WORD_BPE_FILE = "word_bpe_49k.json"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the URI of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR`` (a local path or URL)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InvalidSettingError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return (
        f"{folder}/{name}"
        if "://" in folder
        else f"file://{os.path.abspath(folder)}/{name}"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its email, IPv4, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CORE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*CORE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
        array_max("pii.score").alias("top_score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's matching site ``rule`` and verdict. URLs with no site rule fall back to the blocklist."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"),
        [*build_site_rules(SITE_VERDICTS), *BLOCKLIST_RULES],
    )
    rule = col("rule")
    site_rule = when(rule.isin(*SITE_VERDICTS), rule)
    reason = when(~rule.isin(*SITE_VERDICTS), rule)
    return classified.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        reason.alias("unwanted_as"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus; the rest is held out."""
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    return score_texts(
        read_table(spark, data_dir, "documents"), trains=~held_out
    ).select(
        "doc_id",
        (~col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in benchmark passages, plus a count and digest of the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    codec = BpeCodec.compile(docs, tokenizer_path(WORD_BPE_FILE, tokenizer_dir))
    return codec.encode_with_digests(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot (2 regions x 2 racks x 4 shards), and its shard after adding one more."""
    content = coalesce(col("text"), lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    rebalanced_shard = shard_for_key(col("doc_id"), build_uniform_tree(NUM_SHARDS + 1))
    return assign_shards(manifest, build_uniform_tree(NUM_SHARDS)).select(
        *manifest.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weighted-sampling signature, as an array for comparison and a hex string for storage."""
    signatures = fingerprints.fingerprint_documents(
        read_table(spark, data_dir, "documents")
    )
    return signatures.withColumn("fingerprint", fingerprints.as_hex(col("signature")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum doc_id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", simhash.as_hex(col("fingerprint")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's content, metadata and combined quality probabilities, and a ``keep`` flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = co_train(docs, read_table(spark, data_dir, "labels")).score(docs)
    keep = col("quality") >= MIN_QUALITY
    return scored.select(
        "doc_id", "content_quality", "metadata_quality", "quality", keep.alias("keep")
    )
