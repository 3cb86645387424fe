import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from pyspark.sql.functions import lit

from curbcast.errors import InvalidSettingError
from curbcast.llm.bpe import BpeCodec
from curbcast.llm.lexicon import Lexicon, compile_lexicon
from curbcast.llm.queries import WORD_BPE_FILE, bpe_round_trip
from curbcast.llm.vocabulary import Vocabulary
from curbcast.runtime import create_local_dataframe
from tests.llm.texts import (
    documents,
    normalize_row_order,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)

# Synthetic texts that stress normalisation and pre-tokenization.
EDGE_CASE_TEXTS = [
    "It's 'S we'LL x'd ''t 3.14²½ a1b __init__ </w> a</w>",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|≯ <|end",
    "a\u0085b c​d᠎e\x1cf ́x 각 Å ǅ ẞ ΑΣ Σ",
    " ".join(f"{chr(code)} a{chr(code)}1{chr(code)}!" for code in range(0x300)),
    "".join(
        chr(code) for code in range(0x300, 0x20000, 13) if not 0xD800 <= code < 0xE000
    ),
    "ab" * 400 + " " + "!" * 333 + " " + "中文" * 50,
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary((tokenizer_dir / WORD_BPE_FILE).read_bytes())


@pytest.fixture(scope="module")
def mapped(tmp_path_factory):
    def compile_and_load(entries):
        path = tmp_path_factory.mktemp("lexicon") / "words.lexicon"
        path.write_bytes(compile_lexicon(entries))
        return Lexicon(str(path))

    return compile_and_load


WORDS = st.text("abé", max_size=5).map(str.encode)


@settings(deadline=None)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 3), max_size=4)), st.lists(WORDS))
def test_lexicon_lookup_matches_source_entries(mapped, entries, extra_words):
    words = [*extra_words, *entries]
    found, ids = mapped(entries).look_up(pa.array(words, pa.binary()))
    assert found.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_lexicon_shares_common_suffixes(mapped):
    stems = {b"walk": 1, b"jump": 2, b"lift": 3}
    suffixes = {b"ed": 8, b"ing": 9}
    lexicon = mapped(
        {
            stem + suffix: [stem_id, suffix_id]
            for stem, stem_id in stems.items()
            for suffix, suffix_id in suffixes.items()
        }
    )
    assert lexicon.n_arcs == len(b"".join([*stems, *suffixes])) + 1


@settings(deadline=None)
@given(
    st.lists(
        st.text("aeinst", min_size=1, max_size=90)
        | st.text("!.-", min_size=1, max_size=90)
    )
)
def test_merge_matches_reference_for_short_and_long_words(
    vocabulary, word_tokenizer, words
):
    expected = [word_tokenizer.encode(word).ids for word in words]
    assert vocabulary.merge(pa.array(words, pa.string())).to_pylist() == expected


def test_rejects_unsupported_tokenizer(tokenizer_dir):
    with pytest.raises(InvalidSettingError, match="normalizer"):
        Vocabulary((tokenizer_dir / "byte_bpe_50k.json").read_bytes())


@pytest.mark.parametrize("lexicon_words", [0, 10_000])
def test_encode_and_decode_match_reference_for_any_lexicon_size(
    spark, tokenizer_dir, word_tokenizer, lexicon_words
):
    rows = make_edge_case_rows([prose(1), *EDGE_CASE_TEXTS])
    docs = documents(spark, rows).coalesce(2).withColumn("token_ids", lit("mine"))
    codec = BpeCodec.compile(
        docs, tokenizer_dir / WORD_BPE_FILE, lexicon_words=lexicon_words
    )
    result = codec.decode(codec.encode(docs))
    expected_ids = [
        word_tokenizer.encode(text or "", add_special_tokens=False).ids
        for _, text in rows
    ]
    expected = [
        (*row, ids, word_tokenizer.decode(ids, skip_special_tokens=False))
        for row, ids in zip(rows, expected_ids)
    ]
    assert normalize_row_order(result.collect()) == normalize_row_order(expected)
    assert "Exchange" not in get_physical_plan(result)


def test_lexicon_contains_most_frequent_words_across_partitions(spark, tokenizer_dir):
    docs = documents(
        spark,
        enumerate(["top Top tie", "top next tie", "next also", "TOP next also rare"]),
    )
    codec = BpeCodec.compile(docs, tokenizer_dir / WORD_BPE_FILE, lexicon_words=3)
    found, _ = Lexicon(SparkFiles.get(codec.lexicon_file)).look_up(
        pa.array(["top", "next", "tie", "also", "rare"])
    )
    assert found.tolist() == [True, True, False, False, False]


def test_handles_empty_corpus_and_invalid_token_ids(
    spark, tokenizer_dir, word_tokenizer
):
    codec = BpeCodec.compile(documents(spark, []), tokenizer_dir / WORD_BPE_FILE)
    assert codec.encode(documents(spark, [])).collect() == []
    rows = [(None,), ([None, 320, -1, 10**6, 321],), ([322],)]
    encoded = create_local_dataframe(spark, rows, "token_ids array<int>").coalesce(1)
    expected = ["", word_tokenizer.decode([320, 321]), word_tokenizer.decode([322])]
    assert [row.decoded for row in codec.decode(encoded).collect()] == expected


def test_round_trip_query_matches_reference_on_sample_corpus(
    spark, sample_dir, sample_texts, word_tokenizer
):
    def summarize_tokens(ids):
        texts = " ".join(map(str, ids)), word_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    encodings = word_tokenizer.encode_batch(
        list(sample_texts.values()), add_special_tokens=False
    )
    expected = [
        (doc_id, *summarize_tokens(encoding.ids))
        for doc_id, encoding in zip(sample_texts, encodings)
    ]
    assert sorted(bpe_round_trip(spark, sample_dir).collect()) == sorted(expected)
