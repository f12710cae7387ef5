"""Parse raw lines of untrusted CSV files into typed rows, tracking the status of every line.

Each input row holds one record as ``file_name``, ``line_no`` and ``line_text``. Lines are parsed
in their existing partitions; no file is ever collected into a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    posexplode,
    rtrim,
    sequence,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from tillwatch.functions.csv_fields import (
    INFERRED_TYPES,
    Dialect,
    infer_type_index,
    split_fields,
    parse_field,
)
from tillwatch.functions.sql_text import quote
from tillwatch.operators.lookups import (
    Lookup,
    join_lookups,
    inner_join_lookup,
    anti_join_lookup,
)
from tillwatch.operators.running import Max, Sum, with_running_aggregates
from tillwatch.sources.csv_numbers import parse_doubles
from tillwatch.sources.workspace import checkpoint, checkpoint_with_metrics

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

# A quoted record spanning more lines is treated as malformed, and its lines are parsed separately.
_MAX_RECORD_LINES = 1_000


@dataclass(frozen=True)
class ParsedLines:
    """Lines with ``status`` and ``fields``, plus a SQL expression for each column's field index."""

    lines: DataFrame
    types: Mapping[str, str]
    places: Mapping[str, str]
    all_places: str
    dialect: Dialect

    def accepted(self, extra_columns: Sequence[str] = ("file_name",)) -> DataFrame:
        """Return ``extra_columns`` and the typed fields of each accepted line."""
        accepted_df = self.lines.filter(col("status") == ACCEPTED)
        return self._with_typed(accepted_df).selectExpr(
            *extra_columns, *self.columns_of("typed")
        )

    def computed(self) -> ParsedLines:
        """Checkpoint the result so that ``accepted``, ``rejected`` and ``tally`` do not reparse."""
        parsed_df = self._with_typed(self.lines).selectExpr(
            *("file_name", "line_no", "status", "key", "reason", "typed"),
            f"if(status = '{REJECTED}', line_text, NULL) AS line_text",
        )
        return replace(self, lines=checkpoint(parsed_df))

    def outcomes(self, *extra_columns: str) -> DataFrame:
        """Return the full parse result of every non-skipped line, for single-pass callers.

        Every row has ``extra_columns``, ``status`` and ``key``. Rejected lines also have
        ``line_text`` and ``reason``. Accepted lines have ``values``, which ``columns_of`` unpacks,
        and ``nulled``, which lists the columns whose non-empty field could not be parsed.
        """
        is_accepted = f"status = '{ACCEPTED}'"
        by_type = self._by_type()
        non_doubles = {
            dtype: names for dtype, names in by_type.items() if dtype != "double"
        }
        data_lines = self.lines.filter(col("status") != SKIPPED)
        # Replacing commas is safe: a field that contains one is not numeric either way.
        rejoined = "array_join(transform(fields, f -> replace(f, ',', ';')), ',', '')"
        text = f"""if(contains(line_text, '"'), {rejoined}, line_text)"""
        partly_typed_df = data_lines.selectExpr(
            "*", f"explode(array({self._values(non_doubles)})) AS typed"
        )
        parser_input_df = partly_typed_df.selectExpr(
            *extra_columns,
            *("status", "key", "reason", "typed.*"),
            f"if({is_accepted}, NULL, line_text) AS line_text",
            *(
                f"{self._nulled(dtype, names)} AS nulled_{dtype}s"
                for dtype, names in non_doubles.items()
            ),
            f"binary(if({is_accepted}, {text}, '')) AS _text",
            f"if({is_accepted}, {self.all_places}, array_repeat(-1, {len(self.types)})) AS _places",
        )
        double_indices = {
            name: i for i, name in enumerate(self.types) if self.types[name] == "double"
        }
        return parse_doubles(parser_input_df, double_indices).selectExpr(
            *extra_columns,
            *("status", "key", "reason", "line_text"),
            f"if({is_accepted}, struct({', '.join(f'{dtype}s' for dtype in by_type)}), NULL) AS values",
            f"if({is_accepted}, concat({', '.join(f'nulled_{t}s' for t in by_type)}), NULL) AS nulled",
        )

    def columns_of(self, struct_column: str) -> list[str]:
        """Return SQL expressions that unpack typed columns from a struct of one array per type."""
        by_type = self._by_type()
        return [
            f"get({quote(struct_column)}.{dtype}s, {by_type[dtype].index(name)}) AS {quote(name)}"
            for name, dtype in self.types.items()
        ]

    def rejected(self) -> DataFrame:
        """Return each rejected line with its raw text and rejection ``reason``."""
        rejected_df = self.lines.filter(col("status") == REJECTED)
        return rejected_df.select("file_name", "line_no", "line_text", "reason")

    def tally(self) -> DataFrame:
        """Return each file's line counts by status and its minimum and maximum accepted key."""
        accepted_key = when(col("status") == ACCEPTED, col("key"))
        return self.lines.groupBy("file_name").agg(
            *(
                count_if(col("status") == status).alias(f"{status}_lines")
                for status in (ACCEPTED, REJECTED, SKIPPED)
            ),
            F.min(accepted_key).alias("min_id"),
            F.max(accepted_key).alias("max_id"),
        )

    def _with_typed(self, lines: DataFrame) -> DataFrame:
        if "typed" in lines.columns:
            return lines
        return lines.selectExpr(
            "*", f"explode(array({self._values(self._by_type())})) AS typed"
        )

    def _nulled(self, dtype: str, names: Sequence[str]) -> str:
        if dtype == "string":
            return "CAST(array() AS array<string>)"
        name_literals = ", ".join(f"'{name}'" for name in names)
        name_if_nulled = f"if(typed.{dtype}s[i] IS NULL AND field <> '', array({name_literals})[i], NULL)"
        return f"array_compact(transform({self._fields(names)}, (field, i) -> {name_if_nulled}))"

    def _by_type(self) -> dict[str, list[str]]:
        by_type: dict[str, list[str]] = {}
        for name, dtype in self.types.items():
            by_type.setdefault(dtype, []).append(name)
        return by_type

    def _fields(self, names: Sequence[str]) -> str:
        positions_sql = ", ".join(self.places[name] for name in names)
        return f"transform(array({positions_sql}), place -> get(fields, place))"

    def _values(self, by_type: Mapping[str, Sequence[str]]) -> str:
        """Build one SQL ``transform`` per type, as per-column checks are too large to compile."""
        transforms = (
            f"transform({self._fields(names)}, f -> {parse_field('f', dtype, self.dialect)}) {dtype}s"
            for dtype, names in by_type.items()
        )
        return f"struct({', '.join(transforms)})"


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Aggregate partial line counts and key ranges into one row per file."""
    count_columns = [f"{status}_lines" for status in (ACCEPTED, REJECTED, SKIPPED)]
    return tallies.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.min("min_id").alias("min_id"),
        F.max("max_id").alias("max_id"),
    )


def read_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read text files and number each file's lines from 1, even across input splits."""
    split_keys = ["file_name", "split_start"]
    lines = spark.read.text(path, lineSep=separator).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    splits = lines.groupBy(*split_keys).agg(
        F.min("place").alias("first"), count("*").alias("size")
    )
    running_total = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = splits.select(
        *split_keys, (running_total - col("size") - col("first") + 1).alias("offset")
    )
    joined_df = join_lookups(lines, Lookup.of(offsets, split_keys))
    return joined_df.selectExpr("file_name", "place + offset AS line_no", "line_text")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read like ``read_lines``, but reassemble records with line breaks in quoted fields.

    Spark's multiline reader uses a single task per file. Here, record boundaries are found from
    just the lines with an odd number of quotes, which alternately open and close a record.
    """
    has_odd_quotes = """(length(line_text) - length(replace(line_text, '"'))) % 2 = 1"""
    lines, metrics = checkpoint_with_metrics(
        read_lines(spark, path, "\n"), odd=f"count_if({has_odd_quotes})"
    )
    if metrics["odd"]:
        starts = _find_record_starts(lines.filter(has_odd_quotes))
        lines = anti_join_lookup(lines, starts).unionByName(
            _merge_multiline_records(inner_join_lookup(lines, starts))
        )
    return lines.withColumn("line_text", _strip_line_ending(col("line_text")))


def _strip_line_ending(text: Column) -> Column:
    return rtrim(text, lit("\r"))


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines with the same ``start``, keeping them separate if the quoting is invalid."""
    parts = sort_array(collect_list(struct("line_no", "line_text"))).alias("parts")
    records = lines.groupBy("file_name", "start").agg(parts)
    merged_df = records.withColumn(
        "line_text", _strip_line_ending(array_join("parts.line_text", "\n"))
    )
    merged_sql = "array(struct(start AS line_no, line_text))"
    output_sql = f"if({split_fields('line_text')} IS NULL, parts, {merged_sql})"
    return merged_df.selectExpr("file_name", f"inline({output_sql})")


def _find_record_starts(odd_quote_lines: DataFrame) -> Lookup:
    """Return a lookup from each line of a multiline record to that record's ``start`` line."""
    paired_lines = with_running_aggregates(
        odd_quote_lines.select("file_name", "line_no"),
        ["line_no"],
        by=["file_name"],
        before={"start": Max("line_no"), "earlier": Sum(lit(1))},
    )
    closing_lines = paired_lines.filter(
        f"earlier % 2 = 1 AND line_no - start < {_MAX_RECORD_LINES}"
    )
    record_lines = closing_lines.withColumn(
        "line_no", explode(sequence("start", "line_no"))
    )
    return Lookup.of(record_lines.drop("earlier"), ["file_name", "line_no"])


def parse_by_position(
    lines: DataFrame, types: Mapping[str, str], key: str, header_start: str
) -> ParsedLines:
    """Parse lines whose fields are in the order of ``types``.

    Empty lines and headers are skipped anywhere in a file. Headers are identified by a first field
    equal to ``header_start``.
    """
    first_field = substring_index("line_text", ",", 1)
    is_header = first_field.isin(header_start, f'"{header_start}"')
    positions_sql = f"sequence(0, {len(types) - 1})"
    return _parse_lines(
        lines, types, key, positions_sql, lit(len(types)), is_header, Dialect(), {}
    )


def extract_file_headers(lines: DataFrame) -> Lookup:
    """Return each file's first line as ``header`` and its column ``names`` (null if malformed)."""
    first_line = F.min(struct("line_no", "line_text"))["line_text"].alias("header")
    names_sql = f"if(header = '', NULL, {split_fields('header')}) AS names"
    return Lookup.of(
        lines.groupBy("file_name").agg(first_line).selectExpr("*", names_sql),
        ["file_name"],
    )


def parse_by_header(
    lines: DataFrame,
    headers: Lookup,
    types: Mapping[str, str],
    key: str,
    dialect: Dialect = Dialect(),
    constraints: Mapping[str, str] | None = None,
) -> ParsedLines:
    """Parse each file, mapping fields to columns by its own header.

    Name matching ignores case and treats ``-`` as ``_``. Missing columns are null, unknown columns
    are ignored, and duplicate names resolve to the first occurrence. ``constraints`` maps columns
    to SQL conditions, such as ``IN (0, 1)``; a line is rejected unless it satisfies all of them.
    """
    positions = transform(
        lit(list(types)), lambda name: array_position("canonical", name).cast("int") - 1
    )
    layouts = _with_canonical_names(headers).select(
        "file_name",
        "header",
        array_size("names").alias("width"),
        positions.alias("positions"),
    )
    joined_df = join_lookups(lines, Lookup.of(layouts, ["file_name"]))
    positions_sql = "positions"
    is_header = col("line_text") == col("header")
    return _parse_lines(
        joined_df,
        types,
        key,
        positions_sql,
        col("width"),
        is_header,
        dialect,
        constraints or {},
    )


def parse_as_strings(lines: DataFrame) -> DataFrame:
    """Parse data lines as strings using the first file's header; malformed lines yield nulls."""
    header = extract_file_headers(lines).table.orderBy("file_name").first()
    names = (header and header.names) or []
    data_lines = _with_fields(
        lines.filter("line_no > 1 AND line_text <> ''"), Dialect(empty_text=True)
    )
    return data_lines.selectExpr(
        *(f"get(fields, {i}) AS {quote(name)}" for i, name in enumerate(names))
    )


def header_faults(headers: Lookup, columns: Sequence[str]) -> DataFrame:
    """Return a row per file and mismatched ``column_name``; ``fault`` is 'absent' or 'unknown'."""
    expected_columns = lit(list(columns))
    mismatches = create_map(
        lit("absent"),
        array_except(expected_columns, "canonical"),
        lit("unknown"),
        array_except("canonical", expected_columns),
    )
    mismatches_df = _with_canonical_names(headers).select(
        "file_name", explode(mismatches).alias("fault", "names")
    )
    return mismatches_df.select(
        "file_name", "fault", explode("names").alias("column_name")
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Return the position, name, narrowest ``data_type`` and ``empty_count`` per file and column.

    Inference uses every non-header line with valid quoting and the same field count as the header.
    """
    headers = extract_file_headers(lines)
    data_lines = _with_fields(join_lookups(lines, headers)).filter(
        "line_text NOT IN ('', header) AND array_size(fields) = array_size(names)"
    )
    field_types = data_lines.select(
        "file_name", posexplode("fields").alias("place", "field")
    ).selectExpr(
        "file_name",
        "place",
        f"{infer_type_index('field')} AS width",
        "field = '' AS empty",
    )
    column_stats = field_types.groupBy("file_name", "place").agg(
        F.max("width").alias("width"), count_if("empty").alias("empty_count")
    )
    columns = headers.table.select(
        "file_name", posexplode("names").alias("place", "column_name")
    )
    type_index = coalesce("width", lit(len(INFERRED_TYPES) - 1))
    return columns.join(column_stats, ["file_name", "place"], "left").select(
        "file_name",
        (col("place") + 1).alias("column_no"),
        "column_name",
        lit(list(INFERRED_TYPES))[type_index].alias("data_type"),
        coalesce("empty_count", lit(0)).alias("empty_count"),
    )


def _with_canonical_names(headers: Lookup) -> DataFrame:
    canonical_sql = (
        "transform(coalesce(names, array()), name -> replace(lower(name), '-', '_'))"
    )
    return headers.table.selectExpr("*", f"{canonical_sql} AS canonical")


def _with_fields(lines: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    # explode() stops the optimizer from inlining the split into every downstream filter.
    return lines.selectExpr(
        "*", f"explode(array({split_fields('line_text', dialect)})) AS fields"
    )


def _parse_lines(
    lines: DataFrame,
    types: Mapping[str, str],
    key: str,
    positions_sql: str,
    expected_field_count: Column,
    is_header: Column,
    dialect: Dialect,
    constraints: Mapping[str, str],
) -> ParsedLines:
    position_exprs = {name: f"{positions_sql}[{i}]" for i, name in enumerate(types)}

    def build_value_sql(name: str) -> str:
        return parse_field(f"get(fields, {position_exprs[name]})", types[name], dialect)

    reason = (
        when(col("fields").isNull(), "broken quoting")
        .when(
            ~array_size("fields").eqNullSafe(expected_field_count), "wrong field count"
        )
        .when(col("key").isNull(), f"no valid {key}")
    )
    for name, constraint in constraints.items():
        reason = reason.when(
            expr(f"({build_value_sql(name)} {constraint}) IS NOT TRUE"),
            f"no valid {name}",
        )
    status = (
        when((col("line_text") == "") | is_header, SKIPPED)
        .when(col("reason").isNotNull(), REJECTED)
        .otherwise(ACCEPTED)
    )
    keyed_df = _with_fields(lines, dialect).withColumn(
        "key", expr(build_value_sql(key))
    )
    validated_df = keyed_df.withColumn("reason", reason).withColumn("status", status)
    return ParsedLines(validated_df, types, position_exprs, positions_sql, dialect)
