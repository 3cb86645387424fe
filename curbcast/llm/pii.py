"""Detect and redact personally identifiable information (PII).

A regular expression finds candidate spans, a validator confirms them, and context words adjust their scores.
Each text is processed within its input partition, in time linear in its length, with no shuffle.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from curbcast.llm.columns import named, unique_column_name, sanitize_text
from curbcast.llm.workers import with_arrow_columns

MIN_SCORE = 0.5
CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2

# Words suggesting that a number identifies a product or document rather than a person.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy invoice isbn order placeholder release sample serial sku version".split()
)
_WORD_PATTERN = regex.compile(r"\p{L}+")
_NON_DIGIT_PATTERN = regex.compile(r"[^0-9]")


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``hint`` is an RE2 prefilter that lets most texts skip the full search; it must match every text with a valid span.
    Matches of ``pattern`` are leftmost and non-overlapping. A match that fails ``is_valid`` is dropped without retrying
    its substrings. ``score`` is the base score of a valid span, and ``context`` lists space-separated words that boost it.
    """

    kind: str
    hint: str
    pattern: regex.Pattern
    is_valid: Callable[[str], bool]
    score: float
    context: str

    def spans(self, text: str) -> Iterator[Span]:
        """Yield validated spans in text order, with scores adjusted for the surrounding context."""
        for match in self.pattern.finditer(text):
            if self.is_valid(match[0]):
                start, end = match.span()
                context_text = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
                words = set(_WORD_PATTERN.findall(context_text.lower()))
                bonus = 0 if words.isdisjoint(self.context.split()) else CONTEXT_BONUS
                penalty = (
                    0 if words.isdisjoint(_NEGATIVE_CONTEXT_WORDS) else CONTEXT_PENALTY
                )
                yield Span(
                    self.kind,
                    start,
                    end,
                    round(min(1.0, self.score + bonus - penalty), 6),
                )


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends with a valid Luhn check digit."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Return whether an IBAN has valid ISO 7064 check digits."""
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _make_digit_validator(
    min_digits: int, max_digits: int, checksum: Callable[[str], bool] = bool
) -> Callable[[str], bool]:
    def is_valid(span: str) -> bool:
        digits = _NON_DIGIT_PATTERN.sub("", span)
        return min_digits <= len(digits) <= max_digits and checksum(digits)

    return is_valid


def _is_ipv4(span: str) -> bool:
    octets = (octet.lstrip("0") for octet in span.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return sum(map(bool, span.split(":"))) >= 3


def _is_ssn(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard payment tarjeta visa"
)
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone"
)

# The first four never score below MIN_SCORE, regardless of context; the last three need a context word to reach it.
# The email and ip lookbehinds do not affect the matches: they avoid rescanning a long run from every character.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        hint=r"@[A-Za-z0-9-]+\.",
        pattern=regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
        is_valid=bool,
        score=0.9,
        context="contact correo courriel email kontakt mail write",
    ),
    Recognizer(
        kind="ip",
        hint=r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        pattern=regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        is_valid=_is_ipv4,
        score=0.7,
        context="address client host ip login server",
    ),
    Recognizer(
        kind="card",
        hint=r"(?:[0-9][ -]?){16}",
        pattern=regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        is_valid=_make_digit_validator(16, 19, passes_luhn),
        score=0.8,
        context=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="phone",
        hint=r"\+[0-9]",
        pattern=regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        is_valid=_make_digit_validator(8, 15),
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="iban",
        hint=r"[A-Z]{2}[0-9]{2}",
        pattern=regex.compile(rf"\b(?:{_IBAN_PATTERN})\b"),
        is_valid=passes_mod97,
        score=0.8,
        context="account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        kind="ipv6",
        hint=r":[0-9A-Fa-f]{0,4}:",
        pattern=regex.compile(
            r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
        is_valid=_is_ipv6,
        score=0.6,
        context="address client host ip ipv login server",
    ),
    Recognizer(
        kind="short_card",
        hint=r"(?:[0-9][ -]?){13}",
        pattern=regex.compile(r"(?<![0-9+][ -]?)[34](?:[ -]?[0-9])++"),
        is_valid=_make_digit_validator(13, 15, passes_luhn),
        score=0.35,
        context=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="local_phone",
        hint=r"[0-9]{3}[.-][0-9]{4}",
        pattern=regex.compile(
            r"(?<![\w+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b"
        ),
        is_valid=bool,
        score=0.35,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="ssn",
        hint=r"-[0-9]{2}-[0-9]{4}",
        pattern=regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        is_valid=_is_ssn,
        score=0.35,
        context="security social ssn taxpayer",
    ),
)


def find_pii(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``pii``: spans (kind, start, end, score) scoring at least ``min_score``, ordered by recognizer, then start.

    All rows are preserved, including duplicates. Null or empty texts have no spans, spans of different kinds may
    overlap, and an existing ``pii`` column is replaced.
    """
    schema = "pii array<struct<kind: string, start: int, end: int, score: double>>"
    return with_arrow_columns(
        docs,
        [sanitize_text(text_col)],
        schema,
        lambda texts: [find_pii_spans(texts, recognizers, min_score)],
    )


def redact_pii(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each ``find_pii`` span with a placeholder such as ``<EMAIL>``, preserving all rows and other columns.

    Overlapping spans are merged into one placeholder, named after the earliest span, with ties going to the
    longest. Null texts stay null.
    """

    def redact(texts: pa.Array) -> list[list[str | None]]:
        spans_by_row = find_pii_spans(texts, recognizers, min_score)
        return [
            [
                _redact_text(texts[row].as_py(), spans) if spans else None
                for row, spans in enumerate(spans_by_row)
            ]
        ]

    redacted_col = unique_column_name(docs, "redacted")
    redacted = with_arrow_columns(
        docs, [sanitize_text(text_col)], f"{redacted_col} string", redact
    )
    return redacted.withColumn(text_col, coalesce(redacted_col, named(text_col))).drop(
        redacted_col
    )


def find_pii_spans(
    texts: pa.Array,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[list[Span]]:
    """Return each text's spans scoring at least ``min_score``. Recognizers only scan texts that match their hint."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    any_hint = "|".join(f"(?:{recognizer.hint})" for recognizer in recognizers)
    candidate_rows = pc.indices_nonzero(pc.match_substring_regex(texts, any_hint))
    candidate_texts = texts.take(candidate_rows)
    for recognizer in recognizers:
        for row in candidate_rows.filter(
            pc.match_substring_regex(candidate_texts, recognizer.hint)
        ).to_pylist():
            spans_by_row[row] += (
                span
                for span in recognizer.spans(texts[row].as_py())
                if span.score >= min_score
            )
    return spans_by_row


def _redact_text(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
