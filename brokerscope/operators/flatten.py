"""Flatten nested columns into scalar columns named by their path.

Objects flatten to ``parent_child`` (``city.id`` gives ``city_id``) at any
depth.  Arrays flatten into columns, not rows: one column per position,
numbered from 0 (``images[1].url`` gives ``images_1_url``), as wide as the
longest array of the data.  Leaves keep their type.

The whole flattening is one ``select`` of ``getField`` / ``get`` chains, so
Catalyst prunes unused leaves and the projection runs in generated code.
Array widths come from one aggregate over the data (or from the caller),
never from a fixed cap: a wider array simply makes more columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class FlattenCollision(ValueError):
    """Two different paths flatten to the same column name."""


class FlattenTooWide(ValueError):
    """Flattening would produce more columns than allowed."""


def _field_of(name: str):
    """A one-argument lambda for ``transform`` that picks a struct field."""
    return lambda v: v.getField(name)


def _walk_arrays(dtype: T.DataType, path: str, values: Column, out: dict[str, Column]) -> None:
    """Record, for each array path, an array of all its sizes across rows' outer arrays.

    ``values`` is an array of every value found at ``path`` in one row (outer
    arrays already flattened), so nested arrays get one width for all their
    positions.
    """
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            _walk_arrays(f.dataType, f"{path}_{f.name}", F.transform(values, _field_of(f.name)), out)
    elif isinstance(dtype, T.ArrayType):
        out[path] = F.transform(values, lambda v: F.coalesce(F.array_size(v), F.lit(0)))
        inner = F.flatten(F.transform(values, lambda v: F.coalesce(v, F.array().cast(dtype))))
        _walk_arrays(dtype.elementType, f"{path}[]", inner, out)


def array_width_exprs(schema: T.StructType, columns: list[str] | None = None) -> dict[str, Column]:
    """One aggregate expression per array path giving its widest array."""
    sizes: dict[str, Column] = {}
    for f in schema.fields:
        if columns is not None and f.name not in columns:
            continue
        _walk_arrays(f.dataType, f.name, F.array(F.col(f"`{f.name}`")), sizes)
    return {p: F.max(F.coalesce(F.array_max(s), F.lit(0))).alias(p) for p, s in sizes.items()}


def array_widths(df: DataFrame, columns: list[str] | None = None) -> dict[str, int]:
    """Widest array per array path, from a single aggregation job."""
    exprs = array_width_exprs(df.schema, columns)
    if not exprs:
        return {}
    row = df.agg(*exprs.values()).first()
    return {p: int(row[p] or 0) for p in exprs}


def _leaves(dtype, name, key, shown, col, widths, arrays, out):
    """Collect (column name, shown path, expression) for every leaf."""
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            _leaves(
                f.dataType, f"{name}_{f.name}", f"{key}_{f.name}", f"{shown}.{f.name}",
                col.getField(f.name), widths, arrays, out,
            )
    elif isinstance(dtype, T.ArrayType) and arrays:
        for i in range(widths.get(key, 0)):
            _leaves(dtype.elementType, f"{name}_{i}", f"{key}[]", f"{shown}[{i}]", F.get(col, i), widths, arrays, out)
    else:
        out.append((name, shown, col))


def flatten_columns(
    df: DataFrame,
    widths: Mapping[str, int] | None = None,
    keep: list[str] | None = None,
    arrays: bool = True,
    max_columns: int | None = None,
) -> DataFrame:
    """Flatten every struct (and, unless ``arrays`` is false, array) column.

    ``widths`` maps array paths (``images``, ``m[]`` for arrays inside arrays)
    to their width; missing ones are measured over ``df``.  Empty objects and
    arrays give no column.  Columns listed in ``keep`` pass through unchanged,
    first.  Raises FlattenCollision, naming both paths, when two paths give the
    same name (compared case-insensitively, as Spark resolves names), and
    FlattenTooWide when the result would exceed ``max_columns`` columns, if a
    limit is given; no array is ever cut short.
    """
    keep = list(keep or [])
    nested = [f for f in df.schema.fields if f.name not in keep]
    if widths is None:
        widths = array_widths(df, [f.name for f in nested]) if arrays else {}
    leaves: list[tuple[str, str, Column]] = []
    for f in nested:
        _leaves(f.dataType, f.name, f.name, f.name, F.col(f"`{f.name}`"), widths, arrays, leaves)
    if max_columns is not None and len(keep) + len(leaves) > max_columns:
        raise FlattenTooWide(
            f"flattening gives {len(keep) + len(leaves)} columns, more than {max_columns}; "
            f"array widths: {dict(widths)}"
        )
    seen: dict[str, str] = {k.lower(): k for k in keep}
    for name, shown, _ in leaves:
        other = seen.get(name.lower())
        if other is not None:
            raise FlattenCollision(f"flattened name {name!r} comes from both {other!r} and {shown!r}")
        seen[name.lower()] = shown
    return df.select(*[F.col(f"`{k}`") for k in keep], *[c.alias(n) for n, _, c in leaves])


def flatten_structs(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flatten objects only; arrays are left as they are."""
    return flatten_columns(df, widths={}, keep=keep, arrays=False)


def flatten_arrays(df: DataFrame, widths: Mapping[str, int] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Flatten arrays (and the objects inside them) into positional columns."""
    return flatten_columns(df, widths=widths, keep=keep)
