"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

An insert adds a document's count, a delete subtracts it, and an update does both. Applying a batch therefore takes
one pass over the deltas and one over the totals, without rescanning the corpus.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path, PurePosixPath

import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct
from tokenizers import Tokenizer

from curbcast.errors import InvalidSettingError, RowCountError
from curbcast.llm.columns import named, unique_column_name, sanitize_text
from curbcast.llm.words import split_words
from curbcast.llm.workers import with_arrow_columns, read_file, distribute_file
from curbcast.runtime import create_local_dataframe
from curbcast.sources.files import Folder

GROUP_COLUMNS = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)

# Pre-tokenization pattern for byte-level BPE rank files. Consuming whitespace in blocks does not change the matches,
# but prevents a run of millions of whitespace characters from overflowing the regex engine's stack.
_RANK_FILE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{256})*\s+(?!\S)|\s+"


@dataclass(frozen=True)
class TokenCounter:
    """A function that counts the tokens in each text, and the tokenizer version its counts are aggregated under."""

    version: str
    count: Callable[[pa.Array], Sequence[int]]

    @classmethod
    def words(cls) -> TokenCounter:
        """Create a counter for words delimited by ASCII whitespace."""
        return cls("words", lambda texts: split_words(texts, lower=False).counts)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> TokenCounter:
        """Create a counter from a ``.json``, ``.tiktoken`` or ``.model`` vocabulary file.

        Special tokens are treated as ordinary text. The version includes a digest of the file, so counts from a
        modified vocabulary are never added to older ones.
        """
        vocab_path = PurePosixPath(str(path))
        if vocab_path.suffix not in _LOADERS:
            raise InvalidSettingError(
                f"{vocab_path.name} is none of {', '.join(_LOADERS)}"
            )
        content = read_file(spark, path)
        version = f"{vocab_path.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        return cls(
            version,
            partial(
                _count_with_tokenizer,
                distribute_file(spark, content, vocab_path.suffix),
            ),
        )


def count_tokens(
    docs: DataFrame, counters: Sequence[TokenCounter], text_col: str = "text"
) -> DataFrame:
    """Return one row per document and counter, dropping the text column and adding ``tokenizer`` and ``n_tokens``.

    Null or empty text has zero tokens. Duplicate rows are kept, and existing columns with either new name are replaced.
    """
    count_cols = [
        unique_column_name(docs, f"count{index}") for index in range(len(counters))
    ]
    schema = ", ".join(f"{name} long" for name in count_cols)
    counted = with_arrow_columns(
        docs,
        [sanitize_text(text_col)],
        schema,
        lambda texts: [counter.count(texts) for counter in counters],
    )
    count_structs = (
        struct(lit(counter.version).alias("tokenizer"), col(name).alias("n_tokens"))
        for counter, name in zip(counters, count_cols, strict=True)
    )
    passthrough_cols = docs.drop(text_col, "tokenizer", "n_tokens").columns
    return counted.select(*map(named, passthrough_cols), inline(array(*count_structs)))


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas for rows produced by ``count_tokens``.

    A null source or language is a valid group key, and a null count is treated as 0.
    """
    return _to_signed_deltas(counts, 1)


def deletes(counts: DataFrame) -> DataFrame:
    """Return negative deltas that retract rows, given their last recorded counts."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace rows whose count, source, language or tokenizer has changed."""
    return deletes(before).unionByName(build_insert_deltas(after))


class TokenRollup:
    """Versioned token totals stored in a directory. Supports only one writer at a time.

    A version becomes visible once its commit record exists in ``versions``. The record is written last and atomically,
    so an interrupted job has applied either all of its batch or none of it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._versions = self._folder / "versions"
        self._batches = self._folder / "batches"

    def version(self) -> int:
        """Return the current version, which is the number of committed batches."""
        return self._versions.first_missing("{}", 1) - 1

    def totals(self, version: int | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for each non-empty group as of ``version`` (default: latest)."""
        version = self.version() if version is None else version
        if version == 0:
            return create_local_dataframe(self._spark, [], TOTALS_SCHEMA)
        return self._table(self._record(version)["table"])

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply ``deltas`` idempotently. Return True if applied, or False if ``batch_id`` was already committed.

        Raises ``RowCountError`` without committing if the deltas subtract more than a group contains.
        """
        version = self.version()
        # Only the latest batch can lack a marker; earlier markers were written by subsequent commits.
        if version and not self._batches.has(
            latest_marker := _marker(self._record(version)["batch"])
        ):
            self._batches.create_text(latest_marker)
        if self._batches.has(_marker(batch_id)):
            return False

        table = f"totals/{uuid.uuid4().hex}"
        n_docs = col("n_docs")
        n_tokens = col("n_tokens")
        groups = self.totals(version).unionByName(deltas).groupBy(*GROUP_COLUMNS)
        updated = groups.agg(
            F.sum(n_docs).alias("n_docs"), F.sum(n_tokens).alias("n_tokens")
        )
        updated.where((n_docs != 0) | (n_tokens != 0)).write.parquet(
            f"{self._folder.path}/{table}"
        )
        if (
            invalid_row := self._table(table)
            .where((n_docs <= 0) | (n_tokens < 0))
            .head()
        ):
            raise RowCountError(
                f"batch {batch_id} deletes what was never inserted, leaving {invalid_row.asDict()}"
            )
        self._versions.create_text(
            str(version + 1), json.dumps({"batch": batch_id, "table": table})
        )
        return True

    def _record(self, version: int) -> dict[str, str]:
        return json.loads(self._versions.read_text(str(version)))

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.schema(TOTALS_SCHEMA).parquet(
            f"{self._folder.path}/{name}"
        )


def _marker(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode()).hexdigest()


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *(col(name).cast("string") for name in GROUP_COLUMNS),
        lit(sign).cast("long").alias("n_docs"),
        (sign * coalesce("n_tokens", lit(0)).cast("long")).alias("n_tokens"),
    )


def _count_with_tokenizer(shipped_name: str, texts: pa.Array) -> list[int]:
    encode = _load_encoder(shipped_name)
    return [len(encode(text)) for text in texts.to_pylist()]


@lru_cache(maxsize=8)
def _load_encoder(shipped_name: str) -> Callable[[str], Sequence[int]]:
    path = Path(SparkFiles.get(shipped_name))
    return _LOADERS[path.suffix](path)


def _load_json_tokenizer(path: Path) -> Callable[[str], Sequence[int]]:
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return partial(tokenizer.encode, add_special_tokens=False)


def _load_tiktoken(path: Path) -> Callable[[str], Sequence[int]]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        path.stem, pat_str=_RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def _load_sentencepiece(path: Path) -> Callable[[str], Sequence[int]]:
    return sentencepiece.SentencePieceProcessor(model_file=str(path)).encode


_LOADERS = {
    ".json": _load_json_tokenizer,
    ".tiktoken": _load_tiktoken,
    ".model": _load_sentencepiece,
}
