"""Nested data: struct flattening and array unnesting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.columns import col


def _leaves(dtype: T.DataType, path: tuple[str, ...]) -> list[tuple[str, ...]]:
    if isinstance(dtype, T.StructType):
        out: list[tuple[str, ...]] = []
        for f in dtype.fields:
            out += _leaves(f.dataType, path + (f.name,))
        return out
    return [path]


def _field(base: Column, path: tuple[str, ...]) -> Column:
    c = base
    for p in path:
        c = c.getField(p)
    return c


def flatten_columns(
    schema: T.StructType,
    sep: str = "_",
    leaf_names: bool = False,
    rename: Mapping[str, str] | None = None,
    base: Column | None = None,
) -> list[Column]:
    """Columns replacing every struct of ``schema`` by its leaves, depth first.

    A leaf is named by its full path joined with ``sep`` (``meta.id`` becomes
    ``meta_id``), or by its own name with ``leaf_names``. ``rename`` maps a
    top-level name to the prefix used for it. Arrays are kept whole. Two leaves
    that would get the same name raise ``ValueError``. With ``base`` the fields
    are read from that struct column instead of the top level.
    """
    rename = dict(rename or {})
    columns: list[Column] = []
    names: list[str] = []
    for f in schema.fields:
        root = col(f.name) if base is None else base.getField(f.name)
        for path in _leaves(f.dataType, (f.name,)):
            head = rename.get(path[0], path[0])
            parts = (head,) + path[1:]
            name = parts[-1] if leaf_names else sep.join(p for p in parts if p)
            names.append(name)
            columns.append(_field(root, path[1:]).alias(name))
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"flattened column names collide: {dupes}")
    return columns


def flatten_structs(df: DataFrame, sep: str = "_", leaf_names: bool = False) -> DataFrame:
    """``df`` with all structs expanded into top-level leaf columns; row count unchanged."""
    return df.select(*flatten_columns(df.schema, sep=sep, leaf_names=leaf_names))


def explode_records(
    df: DataFrame,
    array_column: str,
    keep: Mapping[str, str],
    element_prefix: Mapping[str, str] | None = None,
    outer: bool = False,
    sep: str = "_",
) -> DataFrame:
    """One row per element of an array of structs, flattened, beside parent columns.

    ``keep`` maps output names to parent column paths (``{"doc_id": "id"}``).
    The element's leaves are named by path; ``element_prefix`` renames its
    top-level fields (``{"id": "feature_id"}``). Null and empty arrays give
    no rows unless ``outer``. Output names that collide raise ``ValueError``.
    """
    explode = F.explode_outer if outer else F.explode
    parents = [F.col(path).alias(out) for out, path in keep.items()]
    exploded = df.select(*parents, explode(col(array_column)).alias("_element"))
    element_type = exploded.schema["_element"].dataType
    if not isinstance(element_type, T.StructType):
        return exploded.withColumnRenamed("_element", array_column)
    leaves = flatten_columns(element_type, sep=sep, rename=element_prefix, base=F.col("_element"))
    out = exploded.select(*[col(k) for k in keep.keys()], *leaves)
    if len(set(out.columns)) != len(out.columns):
        raise ValueError(f"exploded column names collide: {out.columns}")
    return out
