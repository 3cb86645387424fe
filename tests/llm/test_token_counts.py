import pytest
import sentencepiece
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from curbcast.errors import InvalidSettingError, RowCountError
from curbcast.llm.token_counts import (
    TokenCounter,
    TokenRollup,
    count_tokens,
    deletes,
    build_insert_deltas,
    build_update_deltas,
)
from curbcast.runtime import create_local_dataframe
from curbcast.sources.files import Folder
from tests.llm.texts import documents, normalize_row_order, make_edge_case_rows, prose

CRAWL_ROWS = [
    ("a", "en", "v1", 10),
    ("a", "en", "v1", 10),
    ("a", "de", "v1", 7),
    (None, None, "v1", None),
]
EXPECTED_TOTALS = [
    ("a", "en", "v1", 2, 20),
    ("a", "de", "v1", 1, 7),
    (None, None, "v1", 1, 0),
]


@pytest.fixture
def counts(spark):
    return lambda *rows: create_local_dataframe(
        spark, rows, "source string, lang string, tokenizer string, n_tokens long"
    )


def test_token_counts_match_tokenizer_libraries(spark, tokenizer_dir):
    byte_bpe = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    byte_bpe.encode_special_tokens = True
    sp_model = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    tokenizers = {
        "byte_bpe_50k.json": byte_bpe,
        "byte_bpe_50k.tiktoken": byte_bpe,
        "piece_bpe_32k.model": sp_model,
    }
    counters = {
        TokenCounter.from_file(spark, tokenizer_dir / name): tokenizer.encode
        for name, tokenizer in tokenizers.items()
    }
    counters[TokenCounter.words()] = lambda text: text.encode().split()

    whitespace_texts = [
        f"a{' ' * n_spaces}b" for n_spaces in (255, 256, 257, 258, 1_100_000)
    ]
    rows = make_edge_case_rows([prose(1), "it's <|endoftext|>", *whitespace_texts])
    docs = (
        documents(spark, rows)
        .coalesce(1)
        .withColumns({"n_tokens": lit(-1), "count0": lit("mine")})
    )
    expected = [
        (key, "mine", counter.version, len(encode(text or "")))
        for key, text in rows
        for counter, encode in counters.items()
    ]
    assert len({counter.version for counter in counters}) == 4
    assert normalize_row_order(
        count_tokens(docs, list(counters)).collect()
    ) == normalize_row_order(expected)
    assert count_tokens(docs.limit(0), list(counters)).collect() == []
    with pytest.raises(InvalidSettingError):
        TokenCounter.from_file(spark, tokenizer_dir / "README.md")


def test_delta_batch_commits_are_idempotent(spark, tmp_path, counts):
    rollup = TokenRollup(spark, tmp_path)
    assert rollup.totals().collect() == []
    batches = {
        "crawl/1": build_insert_deltas(
            counts(*CRAWL_ROWS).withColumn("n_docs", lit(99))
        ),
        "": build_insert_deltas(counts()),
        "revise": build_update_deltas(
            counts(CRAWL_ROWS[0], CRAWL_ROWS[2]),
            counts(("a", "en", "v1", 4), ("a", "fr", "v2", 9)),
        ),
        "delete": deletes(counts(CRAWL_ROWS[3])),
    }
    assert all(rollup.commit(*batch) for batch in batches.items())
    assert not any(
        TokenRollup(spark, tmp_path).commit(*batch) for batch in batches.items()
    )
    assert rollup.version() == 4
    assert sorted(rollup.totals().collect()) == [
        ("a", "en", "v1", 2, 14),
        ("a", "fr", "v2", 1, 9),
    ]
    assert normalize_row_order(
        rollup.totals(version=1).collect()
    ) == normalize_row_order(EXPECTED_TOTALS)


def test_interrupted_or_invalid_commit_leaves_totals_unchanged(
    spark, tmp_path, counts, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    rollup = TokenRollup(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "create_text", raise_interrupt)
        rollup.commit("crawl", build_insert_deltas(counts(*CRAWL_ROWS)))
    assert rollup.version() == 0 and rollup.commit(
        "crawl", build_insert_deltas(counts(*CRAWL_ROWS))
    )
    with pytest.raises(RowCountError, match="never inserted"):
        rollup.commit("delete", deletes(counts(("a", "de", "v1", 6))))
    assert normalize_row_order(rollup.totals().collect()) == normalize_row_order(
        EXPECTED_TOTALS
    )


def test_finds_latest_version_for_any_version_count(spark, tmp_path):
    (tmp_path / "versions").mkdir()
    for version in range(1, 20):
        (tmp_path / "versions" / str(version)).touch()
        assert TokenRollup(spark, tmp_path).version() == version
