"""Corpus pipeline tests. The corpus is synthetic, including its low-quality documents and PII."""

import pytest

import corpus_pipeline
from curbcast.errors import InvalidSettingError
from curbcast.runtime import create_local_dataframe
from tests.llm.texts import prose

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string, original int"
BENCHMARK_TEXT = prose("benchmark", 14)
LONG_TEXT = prose("long", 3000)
CLEAN_DOCS = {key: prose(key, 40 + 30 * key) for key in range(30)} | {30: LONG_TEXT}
LOW_QUALITY_DOCS = {
    key: prose(key, 30 * (key - 39)).upper().replace(" ", "!! ")
    for key in range(40, 60)
} | {60: None, 61: ""}
DUPLICATE_DOCS = {70: CLEAN_DOCS[1], 71: f"{LONG_TEXT} ka"}
CONTAMINATED_DOCS = {80: f"{prose(80)} {BENCHMARK_TEXT}"}
PII_DOCS = {90: f"{prose(90, 200)} kim@mail.example.com lo"}


def write_tables(spark, data_dir, texts):
    rows = [
        (key, text, None, "crawl", text and len(text) or 0, "mine", 1)
        for key, text in texts.items()
    ]
    labels = [(key, int(key in CLEAN_DOCS)) for key in texts if key < 60 and key % 5]
    tables = {
        "documents": create_local_dataframe(spark, rows + rows[:1], DOCUMENT_SCHEMA),
        "labels": create_local_dataframe(spark, labels, "doc_id long, quality int"),
        "benchmark": create_local_dataframe(
            spark, [(1, BENCHMARK_TEXT)] if texts else [], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"].dtypes


def test_stages_drop_expected_rows_and_rerun_skips_completed_stages(
    spark, tmp_path, word_tokenizer, monkeypatch, capsys
):
    input_dtypes = write_tables(
        spark,
        tmp_path,
        CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS,
    )
    result = sorted(corpus_pipeline.run(spark, tmp_path, tmp_path / "out").collect())

    final_ids = [*CLEAN_DOCS, *PII_DOCS]
    ids_per_stage = [
        [0, *CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, *PII_DOCS],
        [*CLEAN_DOCS, *CONTAMINATED_DOCS, *PII_DOCS],
        final_ids,
        final_ids,
    ]
    for (name, _), expected in zip(corpus_pipeline.STAGES, ids_per_stage):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert (
            stage_df.dtypes == input_dtypes
            and sorted(row.doc_id for row in stage_df.collect()) == expected
        )
    assert {row.doc_id: row.text for row in result} == CLEAN_DOCS | {
        90: f"{prose(90, 200)} <EMAIL> lo"
    }
    assert all(
        row.n_chars == len(row.text)
        and row.token_ids == word_tokenizer.encode(row.text).ids
        for row in result
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        sorted(corpus_pipeline.run(spark, tmp_path, tmp_path / "out").collect())
        == result
    )
    corpus_pipeline.main([f"{tmp_path}/", f"{tmp_path}/out"])
    assert (
        capsys.readouterr().out
        == f"{len(result)} documents, {sum(row.n_tokens for row in result)} tokens\n"
    )


def test_rejects_stage_outputs_from_a_different_corpus(
    spark, tmp_path, sample_dir, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    write_tables(spark, tmp_path, {})
    corpus_pipeline.run(spark, tmp_path, tmp_path / "out")
    with pytest.raises(InvalidSettingError, match="holds the stages of"):
        corpus_pipeline.run(spark, sample_dir, tmp_path / "out")


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    write_tables(spark, tmp_path, {})
    result = corpus_pipeline.run(spark, tmp_path)
    assert result.collect() == [] and "token_ids" in result.columns


@pytest.mark.parametrize(
    ("name", "kept"),
    [("decontamination", 2), ("pii", 2), ("bpe", 2), ("near_duplicates", 1)],
)
def test_downstream_stages_accept_all_null_rows(spark, sample_dir, name, kept):
    null_df = create_local_dataframe(spark, [(None,) * 7] * 2, DOCUMENT_SCHEMA)
    result = dict(corpus_pipeline.STAGES)[name](spark, null_df, sample_dir).collect()
    assert [row[:7] for row in result] == [(None,) * 7] * kept
