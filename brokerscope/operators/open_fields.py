"""Every value of a document, whatever its name, depth or type.

A document is taken apart without a schema: each value becomes an entry of its
``field`` (the keys and array positions that lead to it, joined by ``_``), its
``kind`` and its ``text``, the literal as written for a number.  Objects and
arrays have entries of their own, without text.  Of entries that agree in field
the last one stays, but an object never replaces a plain value or the reverse.
Documents may be JSON or a printed Python dict.
"""

from __future__ import annotations

import ast
import json
import warnings
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRING, NUMBER, BOOLEAN, NULL, OBJECT, ARRAY = "string", "number", "boolean", "null", "object", "array"
VALUE_KINDS = (STRING, NUMBER, BOOLEAN, NULL)
FIELDS = "array<struct<field string, kind string, text string>>"
LINES_AT_ONCE = 256


class _Number(str):
    """A number as written."""


class _Members(list):
    """The (key, value) pairs of an object, repeated keys included."""


_JSON = json.JSONDecoder(object_pairs_hook=_Members, parse_int=_Number, parse_float=_Number, parse_constant=_Number)


def read_json(text: str) -> _Members:
    """The one JSON object that ``text`` is; bare NaN and Infinity are numbers."""
    found = _JSON.decode(text)
    if not isinstance(found, _Members):
        raise ValueError("not an object")
    return found


class _NamedNumbers(ast.NodeTransformer):
    """Python prints these numbers by names, which its literals do not have."""

    def visit_Name(self, node: ast.Name) -> ast.expr:
        return ast.Constant(float(node.id)) if node.id in ("nan", "inf") else node


def _members(value: object) -> object:
    if isinstance(value, dict):
        return _Members((str(k), _members(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return [_members(v) for v in value]
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return _Number(value)
    if value is None or isinstance(value, (bool, str)):
        return value
    raise ValueError(f"{type(value).__name__} has no JSON form")


def read_printed(text: str) -> _Members:
    """The dict that ``text`` is a printed form of."""
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")  # unknown escapes stay as they are
        tree = ast.parse(text.strip(), mode="eval")
    found = _members(ast.literal_eval(_NamedNumbers().visit(tree)))
    if not isinstance(found, _Members):
        raise ValueError("not a dict")
    return found


def entries(document: _Members) -> list[tuple[str, str, str | None]]:
    """(field, kind, text) of all values, objects and arrays below ``document``."""
    found: dict[tuple[str, bool], tuple[str, str | None]] = {}
    waiting: list[tuple[str, object]] = [(k, v) for k, v in reversed(document)]
    while waiting:
        field, value = waiting.pop()
        if isinstance(value, list):
            kind = OBJECT if isinstance(value, _Members) else ARRAY
            below = value if kind == OBJECT else [(str(i), v) for i, v in enumerate(value)]
            waiting.extend((f"{field}_{k}", v) for k, v in reversed(below))
            found[field, True] = kind, None
        elif value is None:
            found[field, False] = NULL, None
        elif isinstance(value, bool):
            found[field, False] = BOOLEAN, str(value).lower()
        else:
            found[field, False] = NUMBER if isinstance(value, _Number) else STRING, value
    return [(field, kind, text) for (field, _), (kind, text) in found.items()]


def read_either(text: str) -> _Members:
    """The object that ``text`` is, in JSON or as a printed dict."""
    try:
        return read_json(text)
    except ValueError:
        return read_printed(text)


def _taken_apart(text: str | None, read: Callable[[str], _Members]) -> list[tuple[str, str, str | None]] | None:
    """Entries of a document; None when it cannot be read, also because it nests too deeply."""
    if text is None:
        return None
    try:
        return entries(read(text))
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None


def _text_array(values: list[str | None]) -> pa.Array:
    """Half a surrogate pair, which UTF-8 cannot hold, becomes a question mark."""
    return pa.array([None if v is None else v.encode("utf-8", "replace") for v in values], pa.binary()).cast(pa.string())


def with_fields(rows: DataFrame, text: str, read: Callable[[str], _Members] = read_json) -> DataFrame:
    """Adds ``fields``, the entries of the document in column ``text``; null when it cannot be read."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, LINES_AT_ONCE):
                part = batch.slice(at, LINES_AT_ONCE)
                ends, flat = [0], []
                lists = [_taken_apart(t, read) for t in part.column(text).to_pylist()]
                for found in lists:
                    flat.extend(found or ())
                    ends.append(len(flat))
                columns = [_text_array([e[i] for e in flat]) for i in range(3)]
                unread = pa.array([found is None for found in lists])
                values = pa.StructArray.from_arrays(columns, ["field", "kind", "text"])
                fields = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=unread)
                yield part.append_column("fields", fields)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(add, f"{columns}, fields {FIELDS}")


def field_rows(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per value: ``keep``, ``field``, ``kind`` and the value as ``text``, ``number`` or ``flag``."""
    kind, text = F.col("kind"), F.col("text")
    return rows.select(*keep, F.inline("fields")).where(kind.isin(*VALUE_KINDS)).select(
        *keep,
        "field",
        "kind",
        F.when(kind == STRING, text).alias("text"),
        F.when(kind == NUMBER, text.try_cast("double")).alias("number"),
        F.when(kind == BOOLEAN, text == "true").alias("flag"),
    )


def fields_as_columns(fields: DataFrame, names: dict[str, str], key: str = "line_id") -> DataFrame:
    """Chosen fields of stored field rows as columns again, one row per ``key``.

    ``names`` maps a field to the column it is read from: ``text``, ``number`` or
    ``flag``.  A value of another kind gives null.
    """
    value = {name: F.max(F.when(F.col("field") == name, F.col(column))).alias(name) for name, column in names.items()}
    return fields.groupBy(key).agg(*value.values())


def fields_by_name(fields: Column) -> Column:
    """Plain values of an array of entries as a map from field to (kind, text)."""
    plain = F.filter(fields, lambda e: e["kind"].isin(*VALUE_KINDS))
    return F.map_from_entries(F.transform(plain, lambda e: F.struct(e["field"], F.struct(e["kind"], e["text"]))))
