"""Vectorized parsing of the double fields in wide CSV lines.

Spark interprets array transforms one element at a time. Here each task splits a batch of lines and
parses each distinct string only once, using the same rule as ``csv_fields.parse_field``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillwatch.functions.csv_fields import NUMBER_PATTERN

_LINES_PER_CHUNK = 1_000
_INPUT_COLUMNS = ["_text", "_places"]
_OUTPUT_DDL = "doubles array<double>, nulled_doubles array<string>"


def parse_doubles(lines: DataFrame, columns: Mapping[str, int]) -> DataFrame:
    """Replace ``_text`` and ``_places`` with the arrays ``doubles`` and ``nulled_doubles``.

    ``_text`` is binary, and every comma in it is a delimiter. ``columns`` maps each name to an
    index into ``_places``, which holds the field's position, or -1 if missing. ``nulled_doubles``
    lists the columns whose field is neither empty nor a finite number.
    """
    names = list(columns)
    column_indices = list(columns.values())
    is_number = re.compile(NUMBER_PATTERN.encode()).fullmatch

    def parse_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        split_lines = pc.split_pattern(batch["_text"], ",")
        line_offsets = split_lines.offsets.to_numpy()[:, None]
        positions = (
            batch["_places"]
            .flatten()
            .to_numpy()
            .reshape(len(batch), -1)[:, column_indices]
        )
        flat_indices = line_offsets[:-1] + positions
        is_present = (positions >= 0) & (flat_indices < line_offsets[1:])

        fields = split_lines.values.dictionary_encode()
        codes = fields.indices.to_numpy()[np.where(is_present, flat_indices, 0)]
        distinct_strings = fields.dictionary.to_pylist()
        values = np.array(
            [float(s) if is_number(s) else math.nan for s in distinct_strings]
        )[codes]
        is_valid = is_present & np.isfinite(values)
        is_nulled = (
            is_present
            & ~is_valid
            & (pc.binary_length(fields.dictionary).to_numpy() > 0)[codes]
        )

        output_offsets = np.arange(len(batch) + 1) * len(names)
        doubles = pa.ListArray.from_arrays(
            output_offsets, pa.array(values.ravel(), mask=~is_valid.ravel())
        )
        nulled_names = pa.array(names, pa.string()).take(is_nulled.nonzero()[1])
        nulled = pa.ListArray.from_arrays(
            np.append(0, is_nulled.sum(axis=1).cumsum()), nulled_names
        )
        passthrough = batch.drop_columns(_INPUT_COLUMNS)
        return passthrough.append_column("doubles", doubles).append_column(
            "nulled_doubles", nulled
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _LINES_PER_CHUNK):
                yield parse_batch(batch.slice(start, _LINES_PER_CHUNK))

    schema = StructType(
        [*lines.drop(*_INPUT_COLUMNS).schema, *StructType.fromDDL(_OUTPUT_DDL)]
    )
    return lines.mapInArrow(parse_batches, schema)
