"""Generate candidate PII spans.

*Strict* generators match well-formed values, which are always redacted. *Loose* generators also
match obfuscated, mistyped and locale-specific forms, along with many false positives, so their
matches are scored by the model. The patterns are possessive and anchored to the start of a run to
avoid quadratic run time and stack overflows on very long texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from tillwatch.functions.arrays import let, scan

KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 32


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string has a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: (acc + term) % 10) == 0


def is_address(value: Column) -> Column:
    """Check that every number in a string is a valid IPv4 octet (at most 255)."""
    return ~value.rlike("(?<![0-9])0*+(?:[0-9]{4}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")


def _is_card(value: Column) -> Column:
    return let(
        extract_digits(value),
        lambda digits: length(digits).between(13, 19) & passes_luhn(digits),
    )


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """Finds the leftmost non-overlapping matches of a pattern and drops any that fail ``check``."""

    kind: str
    pattern: str
    strict: bool = False
    check: Callable[[Column], Column] | None = None

    def propose(self, text: Column) -> Column:
        """Return the candidate spans in a non-null text."""

        def locate_matches(matches: Column) -> Column:
            spans = let(
                split(text, self.pattern), lambda gaps: self._spans(matches, gaps)
            )
            if self.check:
                spans = F.filter(spans, lambda span: self.check(span.value))
            return when(size(matches) > 0, spans).otherwise(array())

        return let(regexp_extract_all(text, lit(self.pattern), 0), locate_matches)

    def _spans(self, matches: Column, gaps: Column) -> Column:
        """Build spans, with offsets from the cumulative lengths of alternating gaps and matches."""

        def build_span(end: Column, index: Column) -> Column:
            return struct(
                lit(self.kind).alias("kind"),
                (end - length(matches[index])).alias("start"),
                end.alias("end"),
                lit(self.strict).alias("strict"),
                matches[index].alias("value"),
                F.right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = transform(
            matches, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            scan(segment_lengths, lambda left, right: left + right), build_span
        )


_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({](?:dot|\.)[\])}] ?| dot |\.)"

_STRICT_EMAIL = CandidateGenerator(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    strict=True,
)
_OBFUSCATED_EMAIL = CandidateGenerator(
    "email",
    rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,8}}+",
)
_IPV6 = CandidateGenerator(
    "ip", r"(?<![\w:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])"
)
_NUMBERS = (
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", strict=True, check=is_address
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", strict=True, check=_is_card),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", strict=True, check=_is_phone
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]{1,3}+(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}+){3}(?![0-9])"
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}(?:[ .-][0-9]{4,6}+){2,3})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,5})"
        r"(?:[ ./-]?[0-9]{2,4}){2}(?:[ .-][0-9]{2}){0,2}(?!\.?[0-9])",
    ),
)

# Generators keyed by a much cheaper prefilter pattern that occurs in every one of their matches.
GENERATORS = {
    "@": (_STRICT_EMAIL,),
    r"[\[({]|\.[\w-]| [Dd][Oo][Tt] ": (_OBFUSCATED_EMAIL,),
    ":": (_IPV6,),
    "[0-9]": _NUMBERS,
}


def find_candidates(text: Column) -> Column:
    """Return the candidate spans from all generators.

    Each span has ``kind``, ``start``, ``end``, ``strict``, ``value`` and the surrounding context.
    Offsets are zero-based, in code points and end-exclusive. Null text yields no candidates.
    """

    def run_generators(prefilter: str) -> Column:
        spans = concat(
            *(generator.propose(text) for generator in GENERATORS[prefilter])
        )
        return when(text.rlike(prefilter), spans).otherwise(array())

    return concat(*map(run_generators, GENERATORS))
