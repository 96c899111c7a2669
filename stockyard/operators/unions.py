"""Unions across differing schemas and over sharded tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Default name of the leading column that tells which input a row came from.
SOURCE_COLUMN = "source_relation"


def union_relations(
    relations: Sequence[tuple[str, DataFrame]],
    *,
    column_override: Mapping[str, DataType | str] | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    source_column_name: str | None = SOURCE_COLUMN,
    where: str | None = None,
) -> DataFrame:
    """UNION ALL by column name over the superset of the inputs' columns.

    ``relations`` are (name, DataFrame) pairs in order. Names match without
    regard to case; each output column takes the spelling and type of the
    first input holding it unless ``column_override`` names a type. Inputs
    lacking a column give NULL there. ``include`` or ``exclude`` (not both)
    filter the columns; ``where`` filters every input before projection; the
    optional leading column holds the input's name. Every input is cast
    explicitly, so no implicit widening can fail on values.
    """
    if include and exclude:
        raise ValueError("union_relations takes include or exclude, not both")
    if not relations:
        raise ValueError("union_relations needs at least one relation")
    overrides = {k.lower(): v for k, v in (column_override or {}).items()}
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}

    columns: dict[str, tuple[str, DataType | str]] = {}
    for _, df in relations:
        for f in df.schema.fields:
            key = f.name.lower()
            if key in columns:
                continue
            if (inc and key not in inc) or key in exc:
                continue
            columns[key] = (f.name, overrides.get(key, f.dataType))
    if not columns:
        raise ValueError("union_relations found no columns to keep")

    parts = []
    for name, df in relations:
        src = df.where(where) if where else df
        present = {f.name.lower(): f.name for f in src.schema.fields}
        cols = [F.lit(name).alias(source_column_name)] if source_column_name else []
        for key, (out_name, kind) in columns.items():
            value = F.col(present[key]) if key in present else F.lit(None)
            cols.append(value.cast(kind).alias(out_name))
        parts.append(src.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def like_to_regex(pattern: str) -> str:
    """SQL LIKE pattern ('%' any run, '_' one character) as an anchored regex."""
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def _matching(spark: SparkSession, schema_re, table_re, exclude_re) -> list[tuple[str, str]]:
    found = []
    for db in spark.catalog.listDatabases():
        if not schema_re.match(db.name):
            continue
        for t in spark.catalog.listTables(db.name):
            if t.isTemporary or not table_re.match(t.name):
                continue
            if exclude_re is not None and exclude_re.match(t.name):
                continue
            found.append((db.name, t.name))
    return sorted(found)


def relations_by_pattern(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = ""
) -> list[tuple[str, str]]:
    """(namespace, table) pairs whose names match the LIKE patterns without
    regard to case, minus those matching ``exclude``. Reads only the catalog."""
    return _matching(
        spark,
        re.compile(like_to_regex(schema_pattern), re.IGNORECASE),
        re.compile(like_to_regex(table_pattern), re.IGNORECASE),
        re.compile(like_to_regex(exclude), re.IGNORECASE) if exclude else None,
    )


def relations_by_prefix(spark: SparkSession, schema: str, prefix: str, exclude: str = "") -> list[tuple[str, str]]:
    """Tables of ``schema`` whose names start with ``prefix`` (any case), minus ``exclude``."""
    return _matching(
        spark,
        re.compile(like_to_regex(schema), re.IGNORECASE),
        re.compile("^" + re.escape(prefix) + ".*$", re.IGNORECASE),
        re.compile(like_to_regex(exclude), re.IGNORECASE) if exclude else None,
    )


def union_by_pattern(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str,
    exclude: str = "",
    *,
    source_column_name: str = SOURCE_COLUMN,
) -> DataFrame:
    """Union of the sharded tables matching the patterns, each row tagged with
    its table's name in lower case."""
    found = relations_by_pattern(spark, schema_pattern, table_pattern, exclude)
    if not found:
        raise ValueError(f"no table matches {schema_pattern}.{table_pattern}")
    rels = [(t.lower(), spark.table(f"`{db}`.`{t}`")) for db, t in found]
    return union_relations(rels, source_column_name=source_column_name)
