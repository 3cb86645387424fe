"""Weighted MinHash document fingerprints via consistent weighted sampling, using only Spark built-in functions.

Implements Ioffe's method ("Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010). For each sample, a
term's hash yields ``r`` and ``c`` from Gamma(2, 1) and a uniform ``b``. A term of weight ``w`` is quantised to step
``t = floor(ln(w) / r + b)`` and draws ``c / exp(r (t - b + 1))``; the sample is the term and step with the minimum
draw. The probability that two documents match on a sample equals their generalised Jaccard similarity: the sum of the
per-term minimum weights divided by the sum of the per-term maximum weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    expr,
    format_string,
    get,
    greatest,
    inline_outer,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from curbcast.errors import InvalidSettingError
from curbcast.functions.numbers import evaluate_once
from curbcast.llm.columns import named, unique_column_name, sanitize_text

NUM_SAMPLES = 32


def term_counts(text: Column) -> Column:
    """Return a (term, weight) array with the hash and count of each distinct lowercased, whitespace-delimited word."""

    def run_length_encode(hashes: Column) -> Column:
        def encode_run(start: Column, end: Column) -> Column:
            return struct(hashes[start].alias("term"), (end - start).alias("weight"))

        def build_runs(boundaries: Column) -> Column:
            n_runs = greatest(size(boundaries) - 1, lit(0))
            return zip_with(
                F.slice(boundaries, 1, n_runs),
                F.slice(boundaries, 2, n_runs),
                encode_run,
            )

        indices = sequence(lit(0), size(hashes))
        return evaluate_once(
            F.filter(indices, lambda i: ~get(hashes, i - 1).eqNullSafe(get(hashes, i))),
            build_runs,
        )

    words = array_remove(split(lower(text), r"\s"), "")
    return evaluate_once(
        sort_array(transform(words, lambda word: xxhash64(word))), run_length_encode
    )


def compute_weighted_minhash(
    terms: DataFrame,
    keys: Sequence[str],
    term_col: str = "term",
    weight_col: str = "weight",
    samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Return the ``keys`` and a ``signature`` of ``samples`` integers for each weighted set, given one row per term.

    Minima are aggregated map-side, so a set of any size shuffles one row per task. A duplicated term counts with its
    largest weight. Null, non-positive and non-finite weights are ignored, and all sets without a valid term get the
    same signature.
    """
    if samples < 1:
        raise InvalidSettingError("a signature needs at least one sample")
    raw_weight = named(weight_col).cast("double")
    term = unique_column_name(terms, "term_hash")
    weight = unique_column_name(terms, "usable_weight")
    hashed_terms = terms.select(
        *map(named, keys),
        xxhash64(named(term_col)).alias(term),
        when((raw_weight > 0) & (raw_weight < float("inf")), raw_weight).alias(weight),
    )
    # A draw depends only on the term and its step, so the minimum draw itself identifies the sample.
    minhash_sql = ", ".join(
        f"hash(min({_build_sample_sql(term, weight, sample)}))"
        for sample in range(samples)
    )
    return hashed_terms.groupBy(*map(named, keys)).agg(
        expr(f"array({minhash_sql})").alias("signature")
    )


def fingerprint_documents(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Return the ``keys`` and the ``signature`` of each document's full text, weighting words by term frequency.

    Words are counted within each row, so only signatures are shuffled, and there is no shuffle if ``docs`` is
    partitioned by a key. Rows are deduplicated on keys and text, including null keys; other columns are ignored. Null,
    empty and blank texts share one signature.
    """
    temp_cols = text_hash, term, weight = [
        unique_column_name(docs, name) for name in ("text_hash", "term", "weight")
    ]
    hashed_docs = docs.select(
        *map(named, keys),
        xxhash64(sanitize_text(text_col)).alias(text_hash),
        named(text_col),
    )
    terms = hashed_docs.select(
        *map(named, keys), text_hash, inline_outer(term_counts(sanitize_text(text_col)))
    )
    return compute_weighted_minhash(
        terms.toDF(*keys, *temp_cols), [*keys, text_hash], term, weight, samples
    ).drop(text_hash)


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signature samples, an unbiased estimate of generalised Jaccard similarity."""
    return size(array_remove(zip_with(left, right, lambda x, y: x == y), False)) / size(
        left
    )


def as_hex(signature: Column) -> Column:
    """Format a signature as a lowercase hex string with eight digits per sample."""
    return array_join(
        transform(signature, lambda sample: format_string("%08x", sample)), ""
    )


def _build_sample_sql(term: str, weight: str, sample: int) -> str:
    """Build the SQL expression for one draw from four uniform variates.

    ``r b`` and ``r (1 - b)`` are independent exponential variates, so ``u1 = exp(-r b)`` and
    ``u2 = exp(-r (1 - b))`` are uniform. Step 0 then covers weights from ``u1`` to ``1 / u2``. Every word that occurs
    once falls in this range and needs one logarithm instead of three.
    """
    hashes = (f"xxhash64({term} ^ {2 * sample + stream}L)" for stream in range(2))
    halves = (
        half
        for hashed in hashes
        for half in (f"shiftrightunsigned({hashed}, 32)", f"{hashed} & {2**32 - 1}L")
    )
    u1, u2, u3, u4 = (f"((double({half}) + 0.5D) * {2.0**-32}D)" for half in halves)
    step = f"floor(ln({weight} / {u1}) / -ln({u1} * {u2}))"
    is_step_zero = f"{weight} >= {u1} AND {weight} * {u2} < 1D"
    return f"-ln({u3} * {u4}) * {u2} * if({is_step_zero}, 1D, pow({u1} * {u2}, {step}))"
