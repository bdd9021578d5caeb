"""Feed ingestion: select listing lines, parse them, route the rest to rejects.

A feed line is a listing when its characters 2-7 are exactly ``"city"``
(quotes included), it is one JSON object, and every field present fits the
nested listing schema.  The prefix test runs on the raw text before any
parsing, so the many non-listing lines cost one substring each.  Parsing is
Spark's ``from_json`` in PERMISSIVE mode with an explicit schema and strict
JSON (no single quotes), so a truncated line, a text price such as "2,5" or
a fractional id marks the line malformed instead of aborting the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerscope.operators.flatten import array_widths, flatten_columns
from brokerscope.operators.typed_json import any_not_finite, parse_whole, plain_text, text_fits, whole_value
from brokerscope.schemas import RAW_LISTING

# Text that characters 2-7 of a listing line must equal.
LISTING_KEY = '"city"'

NOT_LISTING = "not_listing"
MALFORMED = "malformed"

_CORRUPT = "_corrupt_record"

# Strict JSON: the parser's lenient single quotes are turned off; NaN and
# Infinity stay accepted as numbers.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}

# Columns of a feed line that travel with its listing or reject.
LINE_COLUMNS = ["line_id", "source_file", "line_no", "received_at"]


def select_listing_lines(value: Column | str = "value", key: str = LISTING_KEY) -> Column:
    """True when characters 2.. of the raw line are exactly ``key``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.substring(v, 2, len(key)) == F.lit(key), F.lit(False))


def parse_json_permissive(
    value: Column | str, schema: T.StructType, options: dict[str, str] | None = None
) -> Column:
    """Parse JSON text into ``schema`` plus a ``_corrupt_record`` field.

    Text that is not JSON, or whose fields do not fit the schema, keeps its
    raw form in ``_corrupt_record`` instead of failing the job.  PERMISSIVE
    is passed explicitly: it keeps the corrupt-record split right even when
    the optimizer prunes the parsed fields.
    """
    v = F.col(value) if isinstance(value, str) else value
    full = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType())])
    return F.from_json(v, full, dict(options or JSON_OPTIONS))


def _leaf_names(dtype: T.DataType, wanted: type) -> set[str]:
    """Names of the fields of type ``wanted`` at any depth of a schema."""
    names: set[str] = set()
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            if isinstance(f.dataType, wanted):
                names.add(f.name)
            names |= _leaf_names(f.dataType, wanted)
    elif isinstance(dtype, T.ArrayType):
        names |= _leaf_names(dtype.elementType, wanted)
    return names


def quoted_number(value: Column, listing: Column, schema: T.StructType) -> Column:
    """True when a number of the parsed ``listing`` was a quoted word in the raw line.

    Spark's JSON reader takes the quoted words "NaN" and "Infinity" for numbers.
    """
    keys = "|".join(sorted(_leaf_names(schema, T.DoubleType)))
    if not keys:
        return F.lit(False)
    return any_not_finite(listing, schema) & value.rlike(r'[{,]\s*+"(?:' + keys + r')"\s*+:\s*+"')


def classify_lines(feed: DataFrame, schema: T.StructType = RAW_LISTING, key: str = LISTING_KEY) -> DataFrame:
    """Tag every feed line with ``reason`` and its parsed ``listing``.

    ``reason`` is null for a listing, ``not_listing`` when the prefix test
    fails (blank lines included) and ``malformed`` when the line is not one
    JSON object or a field of the schema holds a value of another type.
    Fields that the schema does not have may hold anything.  ``listing`` is set
    only on listings; the raw ``value`` is kept only on rejects.
    """
    is_key = select_listing_lines("value", key)
    parsed = feed.withColumn("_p", F.when(is_key, parse_whole(F.col("value"), schema, JSON_OPTIONS)))
    listing, whole = whole_value(F.col("_p"), JSON_OPTIONS)
    bad = (F.substring("value", 1, 1) != "{") | ~whole | ~text_fits(listing, schema)
    bad = bad | quoted_number(F.col("value"), listing, schema)
    reason = F.when(~is_key, F.lit(NOT_LISTING)).when(bad, F.lit(MALFORMED))
    # Spark copies the expressions of a projection into every later filter that
    # mentions them, but not those inside a generator: each line is parsed once.
    once = F.inline(F.array(F.struct(reason.alias("reason"), listing.alias("_listing"))))
    judged = parsed.select(*feed.columns, once)
    reason = F.col("reason")
    return judged.select(
        *[c for c in feed.columns if c != "value"],
        "reason",
        F.when(reason.isNull(), plain_text(F.col("_listing"), schema)).alias("listing"),
        F.when(reason.isNotNull(), F.col("value")).alias("value"),
    )


def route_rejects(classified: DataFrame) -> DataFrame:
    """Rejected lines with their reason and raw text."""
    cols = [c for c in classified.columns if c not in ("listing",)]
    return classified.where(F.col("reason").isNotNull()).select(*cols)


def listing_rows(classified: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The nested listings of the classified lines, one row per listing line."""
    extra = list(extra or [])
    return classified.where(F.col("reason").isNull()).select(*extra, "listing.*")


def flatten_listings(nested: DataFrame, extra: list[str] | None = None, widths: dict | None = None) -> DataFrame:
    """Flat listing rows: ``extra`` columns, the 56 listing fields, then the
    positional columns of every array, as wide as the longest array."""
    extra = list(extra or [])
    if widths is None:
        widths = array_widths(nested, [c for c in nested.columns if c not in extra])
    return flatten_columns(nested, widths=widths, keep=extra)


def reject_counts(classified: DataFrame) -> DataFrame:
    """Lines per file: total, listings, and rejects by reason."""
    reason = F.col("reason")
    return classified.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(reason.isNull(), 1)).alias("listings"),
        F.count(F.when(reason == F.lit(NOT_LISTING), 1)).alias("not_listing"),
        F.count(F.when(reason == F.lit(MALFORMED), 1)).alias("malformed"),
    )
