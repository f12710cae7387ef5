"""Common representation of a fitted encoder."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.functions.sql_text import quote, select_expressions
from tillwatch.operators.lookups import Lookup, join_lookups, null_safe_join
from tillwatch.session import map_concurrently, run_concurrently
from tillwatch.sources import storage

_MANIFEST_FILE = "encoder.json"


@dataclass(frozen=True)
class Encoder:
    """A fitted encoder whose outputs are SQL expressions over input and lookup columns.

    Fixed-size state, such as a minimum, is inlined as a SQL literal. State that grows with the
    data stays on the cluster in lookup tables.
    """

    outputs: Mapping[str, str]
    lookups: tuple[Lookup, ...] = ()

    def transform(self, df: DataFrame, row_id: str | None = None) -> DataFrame:
        """Add the output columns, replacing any input columns with the same name.

        ``row_id`` names a column that uniquely identifies each row; see ``join_lookups``.
        """
        return self._project(join_lookups(df, *self.lookups, row_id=row_id), df.columns)

    def output_schema(self, df: DataFrame) -> StructType:
        """Return the schema of ``transform(df)`` without reading any data."""
        joined_df = df
        for lookup in self.lookups:
            joined_df = null_safe_join(joined_df, lookup.table, lookup.keys)
        return self._project(joined_df, df.columns).schema

    def _project(self, joined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return select_expressions(
            joined_df, {**{c: quote(c) for c in columns}, **self.outputs}
        )

    def only(self, names: Collection[str]) -> Encoder:
        """Return an encoder with only the named outputs and the lookups they reference."""
        outputs = {name: sql for name, sql in self.outputs.items() if name in names}
        output_sql = " ".join(outputs.values())
        required = (
            lookup
            for lookup in self.lookups
            if any(quote(c) in output_sql for c in lookup.values)
        )
        return Encoder(outputs, tuple(required))

    def without(self, names: Collection[str]) -> Encoder:
        """Return an encoder without the named outputs, pruning unused lookup columns."""
        remaining = self.only(self.outputs.keys() - {*names})
        output_sql = " ".join(remaining.outputs.values())
        pruned = (
            lookup.only([c for c in lookup.values if quote(c) in output_sql])
            for lookup in remaining.lookups
        )
        return Encoder(remaining.outputs, tuple(pruned))

    def __add__(self, other: Encoder) -> Encoder:
        """Combine two encoders. Each reads the original input, not the other's outputs."""
        conflicts = self.outputs.keys() & other.outputs.keys()
        if conflicts:
            raise ValueError(
                f"two encoders write the same columns: {', '.join(sorted(conflicts))}"
            )
        return Encoder({**self.outputs, **other.outputs}, self.lookups + other.lookups)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the lookups as Parquet, marking the manifest complete only after all are written."""

        def save_lookup(index: int) -> dict[str, Any]:
            lookup = self.lookups[index]
            name = f"lookup-{index}"
            lookup.table.write.mode("overwrite").parquet(storage.join_path(path, name))
            return {
                "name": name,
                "keys": lookup.keys,
                "row_count": lookup.row_count,
                "size_bytes": lookup.size_bytes,
                "schema": lookup.table.schema.jsonValue(),
            }

        manifest_path = storage.join_path(path, _MANIFEST_FILE)
        storage.write_json(spark, manifest_path, {"complete": False})
        metadata = map_concurrently(spark, save_lookup, range(len(self.lookups)))
        storage.write_json(
            spark,
            manifest_path,
            {"complete": True, "outputs": dict(self.outputs), "lookups": metadata},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoder:
        """Load a saved encoder. The manifest contains SQL, so only load from trusted paths."""
        manifest = storage.read_json(spark, storage.join_path(path, _MANIFEST_FILE))
        if not manifest["complete"]:
            raise ValueError(f"the encoder in {path} was not saved completely")

        def load_lookup(metadata: Mapping[str, Any]) -> Lookup:
            reader = spark.read.schema(StructType.fromJson(metadata["schema"]))
            lookup_df = reader.parquet(storage.join_path(path, metadata["name"]))
            return Lookup(
                lookup_df,
                tuple(metadata["keys"]),
                metadata["row_count"],
                metadata["size_bytes"],
            )

        return cls(manifest["outputs"], tuple(map(load_lookup, manifest["lookups"])))


def fit_together(spark: SparkSession, *fit_funcs: Callable[[], Encoder]) -> Encoder:
    """Run independent fit functions concurrently and combine their encoders."""
    return sum(run_concurrently(spark, *fit_funcs), Encoder({}))
