"""Listings recovered from rejected feed lines.

A rejected line may still hold a listing: as JSON with its keys in another
order, with a number written as text, or as a printed Python dict whose nested
objects are partly flat already.  Every line is taken apart into its fields,
which are then fitted to the listing's columns one by one.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerscope.operators import open_fields as of
from brokerscope.schemas import LISTING, RAW_LISTING

# A number as advertisers write it: with a decimal point or comma, and perhaps its unit.
WRITTEN_NUMBER = r"(?U)^(-?(?:[0-9]+[.,]?[0-9]*|[.,][0-9]+))(?:\s+m2)?\z"
WHOLE_NUMBER = r"^-?[0-9]+\z"
# Marks the position in the name of an array's field.
POSITION = "[]"


def _expected(dtype: T.DataType, name: str, out: dict[str, str]) -> dict[str, str]:
    """What each field of a nested schema should hold, array positions written as ``POSITION``."""
    if isinstance(dtype, T.StructType):
        if name:
            out[name] = of.OBJECT
        for f in dtype.fields:
            _expected(f.dataType, f"{name}_{f.name}" if name else f.name, out)
    elif isinstance(dtype, T.ArrayType):
        out[name] = of.ARRAY
        _expected(dtype.elementType, f"{name}_{POSITION}", out)
    else:
        out[name] = dtype.simpleString()
    return out


EXPECTED = _expected(RAW_LISTING, "", {})
ARRAYS = [f.name for f in RAW_LISTING.fields if isinstance(f.dataType, T.ArrayType)]


def _fits(entry: Column, expected: Column) -> Column:
    """Whether a field can stand in a listing; fields that listings do not have may hold anything."""
    name = F.regexp_replace(entry["field"], rf"^({'|'.join(ARRAYS)})_[0-9]+(?=_|\z)", rf"$1_{POSITION}")
    kind, want = entry["kind"], expected[name]
    whole = entry["text"].rlike(WHOLE_NUMBER) & entry["text"].try_cast("bigint").isNotNull()
    fits = (
        F.when(want == "bigint", (kind == of.NUMBER) & whole)
        .when(want == "double", kind.isin(of.NUMBER, of.STRING))
        .otherwise(kind == want)
    )
    return want.isNull() | (kind == of.NULL) | fits


def _typed(value: Column, dtype: T.DataType) -> Column:
    """A fitting (kind, text) in its column's type; text that is no number gives null."""
    if isinstance(dtype, T.StringType):
        return value["text"]
    if isinstance(dtype, T.LongType):
        return value["text"].try_cast("bigint")
    written = F.regexp_extract(value["text"], WRITTEN_NUMBER, 1)
    written = F.replace(written, F.lit(","), F.lit(".")).try_cast("double")
    return F.when(value["kind"] == of.NUMBER, value["text"].try_cast("double")).when(value["kind"] == of.STRING, written)


def _number_in(pattern: str) -> Callable[[Column], Column]:
    """A function for ``transform`` that takes the first group of ``pattern`` as a number, null if it is not there."""
    return lambda text: F.regexp_extract(text, pattern, 1).try_cast("int")


def _array_columns(lines: DataFrame, listed: list[str]) -> list[str]:
    """Names of the columns for array positions, as many as the longest array or the columns ``listed`` need."""
    names = []
    for array in ARRAYS:
        position = rf"^{array}_([0-9]+)"
        found = [m[1] for c in listed if (m := re.match(position, c))]
        longest = lines.agg(F.max(F.array_max(F.transform("fields.field", _number_in(position))))).first()[0]
        parts = [k.removeprefix(f"{array}_{POSITION}") for k, v in EXPECTED.items() if k.startswith(f"{array}_{POSITION}") and v != of.OBJECT]
        last = max([-1 if longest is None else longest, *map(int, found)])
        names += [f"{array}_{i}{part}" for i in range(last + 1) for part in parts]
    return names


def salvage_listings(rejects: DataFrame, listed: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(recovered listings, lines still rejected) of rejected feed lines.

    A line is recovered when it is one object, its ``id_mongo`` is not null and every
    field that listings have holds the right type.  Text in a number's place is
    read as a number, or becomes null.  Recovered rows have the columns of ``rejects``
    but for ``reason`` and ``value``, then the listing's fields and its array positions,
    as many as the longest array or the columns ``listed`` of other listings need.
    """
    keep = [c for c in rejects.columns if c not in ("reason", "value")]
    lines = of.with_fields(rejects, "value", of.read_either)
    expected = F.create_map(*[F.lit(x) for pair in EXPECTED.items() for x in pair])
    values = of.fields_by_name(F.col("fields"))
    good = F.forall("fields", lambda e: _fits(e, expected)) & (values["id_mongo"]["kind"] == of.STRING)
    lines = lines.withColumn("_good", F.coalesce(good, F.lit(False))).checkpoint()
    found = lines.where("_good").select(*keep, "fields")
    arrays = _array_columns(found, listed or [])
    found = found.select(*keep, F.inline(F.array(F.struct(of.fields_by_name(F.col("fields")).alias("_values")))))
    columns = [_typed(F.col("_values")[f.name], f.dataType).alias(f.name) for f in LISTING.fields]
    columns += [F.col("_values")[name]["text"].alias(name) for name in arrays]
    return found.select(*keep, *columns), lines.where("NOT _good").select(*rejects.columns)
