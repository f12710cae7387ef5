"""Generate synthetic training sentences for users who have no labelled text of their own.

Each sentence contains one random value generated from a template. The template determines whether
the value is PII; for ambiguous templates, the surrounding context does. All values are synthetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    pmod,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

# Template placeholders. Each is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": "0123456789",
    "%": "23456789",
    "^": "0123456789abcdef",
    "?": "aeioulnrstdkm",
}

# Value templates, keyed by kind and by the rule for labelling them as PII.
_ALWAYS, _UNLESS_IMPERSONAL, _IF_ANNOUNCED, _NEVER = range(4)
_VALUE_TEMPLATES = {
    ("email", _ALWAYS): (
        "????? [at] ?????? [dot] com",
        "????.?????(at)?????.org",
        "??????## at ????? dot net",
        "????_??? AT ?????? DOT de",
        "????? @ ???????.fr",
        "????.##@????#.??????.com",
    ),
    ("email", _IF_ANNOUNCED): ("?????? at ??????.com", "???? at ?????.?????"),
    ("ip", _ALWAYS): (
        "1##[.]%#[.]#[.]1##",
        "%#.1##.%#(.)%#",
        "%#.1##.#.1##",
        "2001:db8:^^^^:^^^:^^^^:^^^^:^^:^^^^",
        "fe80::^^^^:^^^^:^^^^:^^^^",
        "2a0#:^^^^::^^",
    ),
    ("ip", _NEVER): (
        "1#:3#:0#",
        "#:2#:4#",
        "0#:1#:2#:1#",
        "::",
        "%#.7##.9##.#",
        "3##.#.1#.4##",
    ),
    ("card", _UNLESS_IMPERSONAL): (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ),
    ("card", _IF_ANNOUNCED): (
        "%############",
        "%##############",
        "%##################",
    ),
    ("card", _NEVER): ("0000000000000000", "19## 19## 200# 201#", "20##0%1#1#3#2#"),
    ("phone", _ALWAYS): (
        "+1 (###) ###-####",
        "+%# ## #### ####",
        "(%##) ###-####",
        "(0##) ### ####",
    ),
    ("phone", _UNLESS_IMPERSONAL): (
        "%##-###-####",
        "%##.###.####",
        "%## ### ####",
        "0%## #######",
        "0%#/#######",
        "0% ## ## ## ##",
    ),
    ("phone", _IF_ANNOUNCED): ("%#########", "%##-####", "%## ### ###", "%#######"),
    ("phone", _NEVER): (
        "20##-0%-1#",
        "1#.0%.20##",
        "1#/0%/19##",
        "19##-20##",
        "%#####",
        "%#.####",
    ),
}

# Context templates. The asterisk marks where the value is inserted.
_PII_CONTEXTS = {
    "email": ("Write to * today.", "E-Mail: *", "Contact: *,", "Mi correo es *."),
    "ip": ("Login from * failed.", "client *", "IP: * ", "Le serveur a l'adresse *."),
    "card": (
        "My card number is *.",
        "Visa * exp",
        "Kreditkarte: *",
        "Pago con tarjeta *, ",
    ),
    "phone": (
        "Call me on * later.",
        "Tel. *",
        "Phone: *\n",
        "Téléphone : *.",
        "mobile * or",
    ),
}
_NEUTRAL_CONTEXTS = (
    "*",
    "and then * was the",
    "Das ist *.",
    "voici *, et",
    "it said:\n*\nThe",
    "so *!",
)
_NON_PII_CONTEXTS = (
    "Your order * has shipped.",
    "Invoice no. *",
    "ISBN *",
    "tracking code *.",
    "serial: *",
    "It is available * now",
    "a total of *",
    "took * ms",
    "about * people",
)
_EMBEDDED_CONTEXTS = ('key = "a3f*c9e"', "file_*_v2", "pi is 3.* and", "AB*", "*ff0")
_ANNOUNCED, _PLAIN, _OF_A_THING, _EMBEDDED = range(4)


def generate_examples(
    spark: SparkSession, count: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` with labelled PII ``spans`` (``kind``, ``start``, ``end``)."""
    template_structs = [
        struct(
            lit(kind).alias("kind"),
            lit(rule).alias("rule"),
            lit(template).alias("shape"),
        )
        for (kind, rule), templates in _VALUE_TEMPLATES.items()
        for template in templates
    ]
    context_types = [_ANNOUNCED, _ANNOUNCED, _PLAIN, _PLAIN, _OF_A_THING, _EMBEDDED]
    samples = spark.range(seed << 32, (seed << 32) + count).select(
        "id",
        _random_choice(template_structs, "shape").alias("of"),
        _random_choice(context_types, "setting").alias("setting"),
    )
    kind = col("of.kind")
    rule = col("of.rule")
    context_type = col("setting")
    pii_context = coalesce(
        *(
            when(kind == name, _random_choice(contexts, "frame"))
            for name, contexts in _PII_CONTEXTS.items()
        )
    )
    other_contexts = (
        _random_choice(contexts, "frame")
        for contexts in (_NEUTRAL_CONTEXTS, _NON_PII_CONTEXTS, _EMBEDDED_CONTEXTS)
    )
    is_pii = (
        (rule == _ALWAYS)
        | ((rule == _UNLESS_IMPERSONAL) & context_type.isin(_ANNOUNCED, _PLAIN))
        | ((rule == _IF_ANNOUNCED) & (context_type == _ANNOUNCED))
    )
    parts = samples.filter((rule != _ALWAYS) | (context_type != _EMBEDDED)).select(
        kind,
        is_pii.alias("personal"),
        split(array(pii_context, *other_contexts)[context_type], r"\*").alias("around"),
        array_join(transform(split("of.shape", ""), _random_character), "").alias(
            "value"
        ),
    )
    start = length(col("around")[0])
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return parts.select(
        concat(col("around")[0], "value", col("around")[1]).alias("text"),
        when(col("personal"), array(span)).otherwise(array()).alias("spans"),
    )


def _random_choice(options: Sequence[Column | str | int], salt: Column | str) -> Column:
    option_array = array(*map(lit, options))
    return option_array[pmod(xxhash64("id", lit(salt)), lit(len(options)))]


def _random_character(character: Column, place: Column) -> Column:
    replacements = (
        when(character == placeholder, _random_choice(alphabet, place))
        for placeholder, alphabet in _ALPHABETS.items()
    )
    return coalesce(*replacements, character)
