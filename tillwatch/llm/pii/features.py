"""Extract format and context features from candidate PII spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    create_map,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_like,
    size,
    split,
)

from tillwatch.llm.pii.candidates import KINDS, extract_digits, is_address, passes_luhn

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
_PII_KEYWORDS = {
    "email": "mail|contact|write to|reach|kontakt|courriel|correo",
    "ip": r"\bip|host|server|client|address|adresse|login",
    "card": "card|visa|amex|credit|debit|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobil|fax|cell|handy|móvil|reach",
}
# Keywords that precede a non-PII number, and units that follow one.
_NON_PII_KEYWORDS = (
    r"order|invoice|isbn|\bean|serial|tracking|version|build|timestamp|\bref|\bid\b|sku|total"
    r"|page|visit|hosted|available|rechnung|facture|pedido|[$€£] ?$"
)
_UNITS = r"^ ?(?:ms|ns|km|kg|mb|bytes|rows|units|people|usd|eur)\b"
_DATE = (
    r"^(?:(?:19|20)\d\d[ ./-]?[01]\d[ ./-]?[0-3]\d|[0-3]\d[./-][0-3]\d[./-](?:19|20)?\d\d$"
    r"|(?:(?:19|20)\d\d[ -]?){2,4}$)"
)


def features(candidate: Column) -> dict[str, Column]:
    """Return the numeric feature columns for a loose candidate, keyed by name."""
    value, before, after = (
        lower(candidate[field]) for field in ("value", "before", "after")
    )
    digits = extract_digits(value)
    keywords_by_kind = create_map(
        *(lit(item) for pair in _PII_KEYWORDS.items() for item in pair)
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    feature_cols = {
        **{f"is_{kind}": candidate.kind == kind for kind in KINDS},
        "digits": length(digits),
        "digit_groups": count_matches("[0-9]+"),
        "first_group_digits": length(regexp_extract(value, "[0-9]+", 0)),
        "last_group_digits": length(regexp_extract(value, "[0-9]+$", 0)),
        "few_different_digits": size(array_distinct(split(digits, ""))) <= 2,
        "dots": count_matches(r"\."),
        "colons": count_matches(":"),
        "double_colon": value.rlike(r"\w::\w"),
        "brackets": value.rlike(r"[\[({]"),
        "at_sign": value.contains("@"),
        "spelled_dot": value.rlike(r"\bdot\b"),
        "dial_prefix": value.rlike(r"^[+(0]"),
        "passes_luhn": passes_luhn(digits),
        "is_address": is_address(value),
        "like_a_date": value.rlike(_DATE),
        "personal_cue": regexp_like(before, keywords_by_kind[candidate.kind]),
        "impersonal_cue": before.rlike(_NON_PII_KEYWORDS) | after.rlike(_UNITS),
        "inside_a_token": before.rlike(r"(?:\w|\d[.,])\z")
        | after.rlike(r"^(?:\w|[.,]\d)"),
    }
    return {name: feature.cast("double") for name, feature in feature_cols.items()}
