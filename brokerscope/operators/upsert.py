"""Keep the latest version of each listing, keyed by its source document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A zone-less timestamp of the form yyyy-MM-dd HH:mm:ss; such text sorts in
# time order, so the latest version is the greatest string.
FULL_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def version_rank(timestamp: str = "timestamp", tiebreak: str | None = "_id") -> Column:
    """Order of versions: well-formed timestamps above all others, latest first.

    ``tiebreak`` makes the choice among equal timestamps deterministic, so
    merging the same candidates twice keeps the same row.
    """
    ts = F.col(timestamp)
    valid = F.coalesce(ts.rlike(FULL_TIMESTAMP), F.lit(False))
    parts = [valid.alias("valid"), F.when(valid, ts).alias("ts")]
    if tiebreak is not None:
        parts.append(F.col(tiebreak).alias("tiebreak"))
    return F.struct(*parts)


def latest_by_key(
    candidates: DataFrame, key: str = "id_mongo", timestamp: str = "timestamp", tiebreak: str | None = "_id"
) -> DataFrame:
    """One row per non-null ``key``: the candidate with the greatest version rank.

    ``max_by`` is an ordinary aggregate, so each task first keeps its own
    best row per key before the shuffle: a key with very many versions
    sends one row per task, not all of its versions, to one reducer.
    """
    cols = candidates.columns
    best = F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), version_rank(timestamp, tiebreak))
    return candidates.where(F.col(key).isNotNull()).groupBy(key).agg(best.alias("_row")).select("_row.*")
