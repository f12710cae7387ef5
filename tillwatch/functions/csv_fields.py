"""SQL expression builders for strict parsing of a single CSV record.

Spark's CSV reader tolerates unescaped quotes and parses ``NaN`` or ``1d`` as numbers. Ingestion
needs to detect malformed lines, so quoting and numbers are validated with regular expressions.
Possessive quantifiers keep matching time linear in the line length.
"""

from __future__ import annotations

from dataclasses import dataclass

_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_WHOLE_DECIMAL = r"\A *+([+-]?+[0-9]++)(?:\.0*+)?+ *+\z"
NUMBER_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
_DECIMAL = rf"\A{NUMBER_PATTERN}\z"
# A number with no exponent and at most 300 integer digits cannot overflow a double.
_PLAIN_DECIMAL = r"\A-?+[0-9]{1,300}+(?:\.[0-9]++)?+\z"

# Ordered from narrowest to widest; each type accepts all values of the preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")


@dataclass(frozen=True)
class Dialect:
    """CSV parsing options.

    ``whole_decimals`` accepts ``4242.0`` as an integer. ``empty_text`` parses ``""`` as an empty
    string instead of null.
    """

    whole_decimals: bool = False
    empty_text: bool = False


def split_fields(line: str, dialect: Dialect = Dialect()) -> str:
    """Build SQL that splits a line into unquoted fields.

    The result is null if a quote neither encloses a field nor is escaped by doubling. With
    ``dialect.empty_text``, unquoted empty fields are null.
    """
    plain_field = "nullif(f, '')" if dialect.empty_text else "f"
    plain_split = f"split({line}, ',', -1)"
    if dialect.empty_text:
        plain_split = f"transform({plain_split}, f -> {plain_field})"
    quoted_split = f"regexp_extract_all(concat({line}, ','), r'({_FIELD}),', 1)"
    unescaped_field = """replace(substr(f, 2, length(f) - 2), '""', '"')"""
    unquoted_field = f"""if(startswith(f, '"'), {unescaped_field}, {plain_field})"""
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN {plain_split}"""
        f" WHEN {line} RLIKE r'{_RECORD}' THEN transform({quoted_split}, f -> {unquoted_field}) END"
    )


def parse_field(field: str, dtype: str, dialect: Dialect = Dialect()) -> str:
    """Build SQL that casts a field to ``dtype``, or null if empty, malformed or out of range."""
    match dtype:
        case "string":
            return field if dialect.empty_text else f"if({field} = '', NULL, {field})"
        case "int" | "bigint" if dialect.whole_decimals:
            return (
                f"try_cast(regexp_extract({field}, r'{_WHOLE_DECIMAL}', 1) AS {dtype})"
            )
        case "int" | "bigint":
            return (
                f"if({field} RLIKE r'{_INTEGER}', try_cast({field} AS {dtype}), NULL)"
            )
        case "double":
            value = f"try_cast({field} AS double)"
            is_valid = f"{field} RLIKE r'{_DECIMAL}' AND abs({value}) < double('inf')"
            return (
                f"CASE WHEN {field} = '' THEN NULL"
                f" WHEN {field} RLIKE r'{_PLAIN_DECIMAL}' OR {is_valid} THEN {value} END"
            )
    raise ValueError(f"a CSV field cannot be read as {dtype}")


def infer_type_index(field: str) -> str:
    """Build SQL for the ``INFERRED_TYPES`` index of a field's narrowest type, or null if empty."""
    integer_type_index = (
        f"CASE WHEN try_cast({field} AS int) IS NOT NULL THEN 0"
        f" WHEN try_cast({field} AS bigint) IS NOT NULL THEN 1 ELSE 2 END"
    )
    return (
        f"CASE WHEN {field} = '' THEN NULL WHEN {field} RLIKE r'{_INTEGER}' THEN {integer_type_index}"
        f" WHEN {field} RLIKE r'{_DECIMAL}' OR trim({field}) = 'NaN' THEN 2 ELSE 3 END"
    )
