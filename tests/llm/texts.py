"""Small synthetic text corpora for tests."""

import random

from curbcast.runtime import create_local_dataframe

DOC_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "Él ÉL él ΟΔΟΣ İstanbul 中文 😀 é",
    "nul\x00byte and\x1fseparator",
    "echo " * 3000,
    "x" * 20_000,
]


def prose(seed, words=60, vocabulary=400):
    """Generate text from a synthetic vocabulary with Zipf-distributed word frequencies."""
    rng = random.Random(seed)
    ranks = rng.choices(
        range(vocabulary), [1 / (rank + 1) for rank in range(vocabulary)], k=words
    )
    syllables = "ka lo mi tu re sa no vi".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in f"{rank:o}") for rank in ranks
    )


def make_edge_case_rows(texts):
    """Assign IDs to the texts and edge cases, then append a duplicate row, a duplicate ID and two null-ID rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, prose("same id")), (None, prose("no id")), (None, None)]


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows."""
    return create_local_dataframe(spark, rows, DOC_SCHEMA)


def normalize_row_order(rows):
    """Return the rows as a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
