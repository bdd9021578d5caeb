"""Text fields of parsed JSON that hold text and nothing else.

Where a schema asks for text, Spark's JSON reader also takes a number or an
object and returns its JSON form.  Here text fields are parsed as variants,
which remember the kind of value they hold: ``variant_text`` gives the schema
to parse with, ``text_fits`` tells whether every text field holds text or null,
and ``plain_text`` turns the parsed value back into the schema asked for.

The reader also stops at the end of the first value and ignores what follows.
``parse_whole`` and ``whole_value`` tell whether the text was one value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def variant_text(dtype: T.DataType) -> T.DataType:
    """``dtype`` with a variant in place of every text field."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, variant_text(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(variant_text(dtype.elementType))
    return T.VariantType() if isinstance(dtype, T.StringType) else dtype


def _holds_text(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.StructType):
        return any(_holds_text(f.dataType) for f in dtype.fields)
    return isinstance(dtype, T.StringType) or (isinstance(dtype, T.ArrayType) and _holds_text(dtype.elementType))


def text_fits(value: Column, dtype: T.DataType) -> Column:
    """True when every text field below ``value`` holds text, null or nothing."""
    if isinstance(dtype, T.StructType):
        tests = [text_fits(value[f.name], f.dataType) for f in dtype.fields if _holds_text(f.dataType)]
        return reduce(Column.__and__, tests, F.lit(True))
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.forall(value, lambda v: text_fits(v, dtype.elementType)), F.lit(True))
    return F.coalesce(F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(True))


def plain_text(value: Column, dtype: T.DataType) -> Column:
    """The parsed value with text in place of variants."""
    if not _holds_text(dtype):
        return value
    if isinstance(dtype, T.StructType):
        fields = [plain_text(value[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda v: plain_text(v, dtype.elementType))
    return value.cast("string")


def any_not_finite(value: Column, dtype: T.DataType) -> Column:
    """True when a number field below ``value`` is NaN or infinite."""
    if isinstance(dtype, T.StructType):
        return reduce(Column.__or__, [any_not_finite(value[f.name], f.dataType) for f in dtype.fields], F.lit(False))
    if isinstance(dtype, T.ArrayType):
        if isinstance(dtype.elementType, T.StringType):
            return F.lit(False)
        return F.coalesce(F.exists(value, lambda v: any_not_finite(v, dtype.elementType)), F.lit(False))
    if isinstance(dtype, T.DoubleType):
        return F.coalesce(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(False))
    return F.lit(False)


def parse_whole(text: Column, schema: T.StructType, options: dict[str, str]) -> Column:
    """``text`` parsed as an object of ``schema`` with variants for text, to be read by ``whole_value``.

    The text stands in a frame, between two keys made from its own hash.  It may
    close the frame and open it again, but it cannot hold its own hash, so the
    keys found then differ from those written.
    """
    corrupt = options["columnNameOfCorruptRecord"]
    mark = F.hex(F.xxhash64(text))
    frame = T.StructType(
        [T.StructField("frame", T.MapType(T.StringType(), variant_text(schema))), T.StructField(corrupt, T.StringType())]
    )
    framed = F.concat(F.lit('{"frame":{"<'), mark, F.lit('":null,"text":'), text, F.lit(',"'), mark, F.lit('>":null}}'))
    keys = F.array(F.concat(F.lit("<"), mark), F.lit("text"), F.concat(mark, F.lit(">")))
    parsed = F.from_json(framed, frame, options)
    return F.struct(parsed.alias("parsed"), keys.alias("keys"))


def whole_value(framed: Column, options: dict[str, str]) -> tuple[Column, Column]:
    """The value that ``parse_whole`` read, and whether the text was that value and nothing else."""
    parsed = framed["parsed"]
    value = parsed["frame"]["text"]
    whole = (F.map_keys(parsed["frame"]) == framed["keys"]) & value.isNotNull()
    return value, F.coalesce(whole, F.lit(False)) & parsed[options["columnNameOfCorruptRecord"]].isNull()
