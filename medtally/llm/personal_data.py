"""Detect and redact personally identifiable information (PII).

A regex finds candidate spans, a validator applies checksum or range checks, and context words raise or lower
each span's confidence score. Well-formed addresses and checksummed numbers are reported regardless of context.
Formats prone to false positives, such as a phone number without a country code, require a context word nearby.

Adjacent numbers, such as a card and its expiry date, match as a single digit sequence that fails validation.
Narrower patterns therefore search for card and phone numbers embedded in such sequences.
"""

from __future__ import annotations

import ipaddress
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from medtally.llm.frames import map_text_batches, sanitized_text

CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, 0.2

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """A regex-based detector for one ``kind`` of PII.

    ``pattern`` finds leftmost, non-overlapping matches; any that fail ``is_valid`` are dropped without trying a
    shorter match. ``hint`` is an RE2 prefilter that every match must contain, used to skip most texts cheaply.
    A ``supporting`` word near a span adds ``SUPPORT`` to its ``score``, and a ``doubting`` word subtracts ``DOUBT``.
    A span is suppressed if it is contained in a span of kind ``yields_to``, whose recognizer must run earlier.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    supporting: str
    doubting: str = ""
    is_valid: Callable[[str], bool] = bool
    yields_to: str = ""

    def spans(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if self.is_valid(match[0]):
                start, end = match.span()
                context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
                words = set(regex.findall(r"\p{L}+", context.lower()))
                boosted, penalized = (
                    not words.isdisjoint(terms.split())
                    for terms in (self.supporting, self.doubting)
                )
                score = min(1.0, self.score + SUPPORT * boosted - DOUBT * penalized)
                yield Span(self.kind, start, end, round(score, 6))


def passes_luhn(digits: str) -> bool:
    """Return whether a number passes the Luhn checksum used by payment cards."""
    rev_digits = [int(digit) for digit in reversed(digits)]
    return (
        sum(rev_digits[0::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in rev_digits[1::2])
    ) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN passes the mod-97 checksum."""
    account = account.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
        == 1
    )


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_card(text: str) -> bool:
    return 14 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return bool(_extract_digits(text))


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _mixes_letters_and_digits(text: str) -> bool:
    return any(map(str.isdigit, text)) and any(map(str.isalpha, text))


# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# Card numbers without and with separators. Grouped numbers must also start with a major issuer's prefix.
_UNGROUPED_CARD = r"[0-9]{14,19}"
_GROUPED_CARD = r"(?=[3-6]|2[2-7])[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})"

# The lookbehinds and possessive quantifiers in the first two patterns do not affect what matches. They avoid
# rescanning a long sequence of letters or digits from every position.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        hint="@",
        score=0.8,
        supporting="email mail contact write reach",
        doubting="git ssh noreply",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        score=0.7,
        supporting="ip address host client server login",
        doubting="version release build section chapter",
        is_valid=_is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]++)++",
        hint=r"[0-9](?:[ -]?[0-9]){13}",
        score=0.7,
        supporting="card credit debit visa mastercard amex payment expires cvv",
        doubting="order tracking serial invoice imei isbn",
        is_valid=_is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        score=0.7,
        supporting="phone telephone tel mobile cell call fax",
        doubting="sum total offset",
        is_valid=_is_phone,
    ),
    Recognizer(
        "iban",
        rf"\b(?:{_IBAN})\b",
        hint=r"[A-Z]{2}[0-9]{2}",
        score=0.8,
        supporting="iban account bank transfer konto compte cuenta",
        is_valid=passes_mod_97,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        hint=r"[0-9A-Fa-f]::?[0-9A-Fa-f]{1,4}::?[0-9A-Fa-f]",
        score=0.6,
        supporting="ip ipv address host client server login",
        is_valid=_is_ipv6,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint=r"-[0-9]{2}-[0-9]{4}",
        score=0.3,
        supporting="ssn social security taxpayer",
        doubting="order part item serial",
        is_valid=_is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+().-]|[0-9)] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        hint=r"[0-9]{3}[ .-][0-9]{4}",
        score=0.3,
        supporting="phone telephone tel mobile cell call fax",
        doubting="order part item serial",
    ),
    Recognizer(
        "credential",
        r"""[=:] ?["']?\K[A-Za-z0-9_+/-]{8,}+(?![@.]\w)""",
        hint=r"""[=:] ?["']?[A-Za-z0-9_+/-]{8}""",
        score=0.2,
        supporting="password passwd passphrase pwd secret token apikey",
        doubting="commit checksum digest",
        is_valid=_mixes_letters_and_digits,
    ),
    Recognizer(
        "embedded_card",
        rf"(?<![0-9]\.?)(?:{_UNGROUPED_CARD}|{_GROUPED_CARD})(?![0-9])",
        hint=r"[0-9](?:[ -]?[0-9]){14}",
        score=0.5,
        supporting="card credit debit visa mastercard amex payment expires cvv",
        doubting="order tracking serial invoice imei isbn table",
        is_valid=_is_card,
        yields_to="card",
    ),
    Recognizer(
        "embedded_phone",
        r"(?<![0-9])\+[1-9](?:[ ().-]{0,2}[0-9]){9,14}(?![0-9])",
        hint=r"\+[1-9](?:[ ().-]*[0-9]){15}",
        score=0.5,
        supporting="phone telephone tel mobile cell call fax",
        doubting="sum total offset table",
        yields_to="phone",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Scan each full text and add a ``personal_data`` column of spans (see ``Span``) scoring at least ``min_score``.

    Spans are sorted by start offset, then by recognizer order. Spans of different kinds may overlap. Null or
    empty text has no spans.
    """
    fields = [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("score", pa.float64()),
    ]

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_spans(texts, recognizers, min_score), pa.list_(pa.struct(fields))
        )

    return docs.withColumn(
        "personal_data", map_text_batches(detect_batch, _SPANS_SCHEMA, sanitized_text())
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each span ``find_personal_data`` detects in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and take the first span's kind. Null texts and texts without PII are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        spans = _detect_spans(texts, recognizers, min_score)
        return pa.array(
            [
                _redact_spans(texts[i].as_py(), s) if s else None
                for i, s in enumerate(spans)
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text",
        coalesce(map_text_batches(redact_batch, "string", sanitized_text()), "text"),
    )


def _detect_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    results: list[list[Span]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.hint)
        ).to_pylist():
            preferred = [
                span for span in results[i] if span.kind == recognizer.yields_to
            ]
            candidates = recognizer.spans(texts[i].as_py())
            results[i] += (
                span
                for span in candidates
                if span.score >= min_score and not _is_covered(span, preferred)
            )
    return [sorted(spans, key=lambda span: span.start) for spans in results]


def _is_covered(span: Span, sorted_spans: list[Span]) -> bool:
    """Return whether ``span`` is contained in one of ``sorted_spans``, which must not overlap."""
    index = bisect_right(sorted_spans, span.start, key=lambda other: other.start)
    return index > 0 and sorted_spans[index - 1].end >= span.end


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
