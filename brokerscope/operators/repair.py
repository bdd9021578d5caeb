"""Recovery of corrupt stored documents.

A corrupt document keeps only ``_id`` and its raw text in
``_corrupt_record``: a printed Python dict of the flat listing, with single
quotes, ``None`` and escapes such as ``\\xa0`` that JSON does not allow.  The
bad escapes mostly sit in the three free-text fields, so recovery empties
those three values in the text, parses what is left as a JSON-like object
(single quotes allowed, nothing else relaxed) and keeps the rows that now
fit the listing schema.  Everything runs as column expressions: one regular
expression replace and one ``from_json``, no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerscope.operators.curate import TARGET_CITY_ID, filter_city_brokers
from brokerscope.operators.typed_json import any_not_finite, parse_whole, plain_text, text_fits, whole_value
from brokerscope.schemas import LISTING, LISTING_COLUMNS

CORRUPT = "_corrupt_record"

# Free-text fields that recovery blanks.
TEXT_FIELDS = ("content", "title", "contact_address")

# A printed string in either kind of quotes, with backslash escapes.
_STRING = r"(?:'(?:[^'\\]++|\\.)*+'|\"(?:[^\"\\]++|\\.)*+\")"
# One of TEXT_FIELDS as a key; keys follow "{" or "," and any white space.
_TEXT_KEY = r"'(?:" + "|".join(TEXT_FIELDS) + r")'\s*+:\s*+"
# From the end of the last match over whole strings, never into one, to the next
# such key (group 1, which is kept) and its value: a string, a Python constant or
# a number.
TEXT_VALUE_PATTERN = (
    rf"(\G(?:[^'\"{{,]++|{_STRING}|[{{,]\s*+(?!{_TEXT_KEY}))*+[{{,]\s*+{_TEXT_KEY})"
    rf"(?:{_STRING}|None|True|False|-?nan|-?inf|-?[0-9][0-9.eE+-]*+)"
)

# JSON-like parse of the blanked text: single quotes are the only leniency.
RECOVERY_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}


def has_corrupt_column(df: DataFrame) -> bool:
    return CORRUPT in df.columns


def select_corrupt(df: DataFrame) -> DataFrame:
    """Rows whose document could not be parsed; empty when there is no such column."""
    if not has_corrupt_column(df):
        return df.limit(0)
    return df.where(F.col(CORRUPT).isNotNull())


def blank_text_fields(text: str | F.Column = CORRUPT) -> F.Column:
    """The printed document with the values of the three text fields emptied."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, TEXT_VALUE_PATTERN, "$1''")


def recover_corrupt(corrupt: DataFrame, schema: T.StructType = LISTING) -> DataFrame:
    """Parse blanked corrupt rows; tag each as recovered or rejected.

    Returns ``_id``, the listing columns, ``_recovered`` (boolean) and the raw
    text.  A recovered row has the three text fields set to the empty string,
    even when its text did not have them; its other fields come from the text
    and are null when absent.
    """
    framed = parse_whole(blank_text_fields(CORRUPT), schema, RECOVERY_OPTIONS)
    # In a generator, so that later filters do not parse the text again.
    parsed = corrupt.select("_id", F.col(CORRUPT).alias("_raw"), F.inline(F.array(F.struct(framed.alias("_p")))))
    document, whole = whole_value(F.col("_p"), RECOVERY_OPTIONS)
    ok = whole & F.ltrim("_raw").startswith("{") & text_fits(document, schema) & ~any_not_finite(document, schema)
    cols = [
        F.lit("").alias(f.name) if f.name in TEXT_FIELDS else plain_text(document[f.name], f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return parsed.select("_id", *cols, F.coalesce(ok, F.lit(False)).alias("_recovered"), "_raw")


def union_recovered(clean: DataFrame, recovered: DataFrame) -> DataFrame:
    """Clean and recovered rows together, duplicates kept."""
    return clean.unionByName(recovered, allowMissingColumns=True)


def repair_listings(
    store_rows: DataFrame, city_id: int | None = TARGET_CITY_ID
) -> tuple[DataFrame, DataFrame]:
    """Split the store into (scoped clean + recovered rows, rejected corrupt rows).

    The first frame has all columns of the store but the corrupt text, limited to
    the target city's brokered listings; a recovered document has the listing
    columns and nulls elsewhere.  The second keeps ``_id`` and the raw
    text of documents that stay unreadable, for quarantine.  When the store
    has no corrupt column only the scope filter applies.
    """
    out_cols = [c for c in store_rows.columns if c != CORRUPT]
    if not has_corrupt_column(store_rows):
        empty = store_rows.sparkSession.createDataFrame([], f"_id string, {CORRUPT} string")
        return filter_city_brokers(store_rows.select(*out_cols), city_id), empty
    clean = store_rows.where(F.col(CORRUPT).isNull()).select(*out_cols)
    tried = recover_corrupt(select_corrupt(store_rows))
    recovered = tried.where(F.col("_recovered")).select("_id", *LISTING_COLUMNS)
    rejected = tried.where(~F.col("_recovered")).select("_id", F.col("_raw").alias(CORRUPT))
    return filter_city_brokers(union_recovered(clean, recovered), city_id), rejected
