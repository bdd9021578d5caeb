"""Distinct-broker reports.

A broker is a distinct ``contact_mobile_phone`` string.  Every report counts
brokers exactly (``count(DISTINCT phone)``) per combination of one to three
of six dimensions of the curated query table.  The 22 reports are all six
single dimensions, all fifteen pairs and one triple.

Spark plans an exact distinct count as two aggregations: a map-side dedup of
(keys, phone) followed by a shuffle on (keys, phone), then a count per key.
Because the phone is part of the first shuffle key, one hot group or one hot
phone is spread over many tasks instead of landing in one.

Distinct counts do not add up, so no report is derived from another one;
the cube computes all 22 from the same rows in one scan, and brings the rows
of a broker together first.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerscope.functions.bands import day_key, normalised_phone
from brokerscope.operators.joins import bounded_broadcast

PHONE = "contact_mobile_phone"

# The report dimensions in the order the cube table lists them.
DIMENSIONS = ("use_for", "district_ten", "type_re_name", "price_level", "surface_level", "day")

# Sort styles of the published reports.
BY_COUNT = "count"  # sl descending
BY_FIRST_KEY = "first_key"  # first key descending (nulls last), then sl descending
BY_KEYS = "keys"  # all keys ascending, nulls first
UNSORTED = "unsorted"


@dataclass(frozen=True)
class Report:
    """A report: its name, grouping keys in output order, sort and table."""

    name: str
    keys: tuple[str, ...]
    order: str
    table: str


# All 22 reports: name, keys in output order, sort style, output table.
REPORTS: tuple[Report, ...] = (
    Report("brokers_district", ("district_ten",), BY_COUNT, "district_sl_result"),
    Report("brokers_district_usefor", ("use_for", "district_ten"), BY_FIRST_KEY, "district_usefor_sl_result"),
    Report("brokers_district_type", ("type_re_name", "district_ten"), BY_FIRST_KEY, "district_type_sl_result"),
    Report("brokers_district_price", ("price_level", "district_ten"), BY_FIRST_KEY, "district_price_sl_result"),
    Report("brokers_district_surface", ("surface_level", "district_ten"), BY_FIRST_KEY, "district_surface_sl_result"),
    Report("brokers_district_day", ("district_ten", "day"), UNSORTED, "district_day_sl_result"),
    Report("brokers_usefor", ("use_for",), BY_COUNT, "usefor_sl_result"),
    Report("brokers_usefor_type", ("use_for", "type_re_name"), BY_FIRST_KEY, "usefor_type_sl_result"),
    Report("brokers_usefor_price", ("use_for", "price_level"), BY_FIRST_KEY, "usefor_price_sl_result"),
    Report("brokers_usefor_surface", ("use_for", "surface_level"), BY_FIRST_KEY, "usefor_surface_sl_result"),
    Report("brokers_usefor_day", ("use_for", "day"), BY_KEYS, "usefor_day_sl_result"),
    Report("brokers_type", ("type_re_name",), BY_COUNT, "type_sl_result"),
    Report("brokers_type_price", ("type_re_name", "price_level"), BY_FIRST_KEY, "type_price_sl_result"),
    Report("brokers_type_surface", ("type_re_name", "surface_level"), BY_FIRST_KEY, "type_surface_sl_result"),
    Report("brokers_type_day", ("type_re_name", "day"), BY_KEYS, "type_day_sl_result"),
    Report("brokers_price", ("price_level",), BY_COUNT, "price_sl_result"),
    Report("brokers_price_surface", ("price_level", "surface_level"), BY_FIRST_KEY, "price_surface_sl_result"),
    Report("brokers_price_day", ("price_level", "day"), UNSORTED, "price_day_sl_result"),
    Report("brokers_surface", ("surface_level",), BY_COUNT, "surface_sl_result"),
    Report("brokers_surface_day", ("surface_level", "day"), UNSORTED, "surface_day_sl_result"),
    Report("brokers_day", ("day",), UNSORTED, "day_sl_result"),
    Report("brokers_usefor_type_price", ("use_for", "type_re_name", "price_level"), BY_KEYS, "usefor_type_price_result"),
)
REPORTS_BY_NAME = {r.name: r for r in REPORTS}


def report_spec(name: str) -> Report:
    return REPORTS_BY_NAME[name]


def with_day(query_table: DataFrame) -> DataFrame:
    """Add the string ``day`` key derived from ``timestamp``.

    Any ``day`` column already present (the integer day of month of a
    listing) is replaced, so a report never groups by the wrong meaning.
    """
    return query_table.withColumn("day", day_key("timestamp"))


def count_brokers(df: DataFrame, keys: list[str] | tuple[str, ...], phone: str = PHONE) -> DataFrame:
    """Exact distinct phones per group; a null key value forms its own group."""
    return df.groupBy(*keys).agg(F.count_distinct(phone).alias("sl"))


def sort_report(df: DataFrame, keys: tuple[str, ...] | list[str], order: str) -> DataFrame:
    """Apply a report's sort, breaking remaining ties by the keys ascending."""
    keys = list(keys)
    tiebreak = [F.col(k).asc_nulls_first() for k in keys]
    if order == BY_COUNT:
        return df.orderBy(F.col("sl").desc(), *tiebreak)
    if order == BY_FIRST_KEY:
        return df.orderBy(F.col(keys[0]).desc_nulls_last(), F.col("sl").desc(), *tiebreak[1:])
    if order == BY_KEYS:
        return df.orderBy(*tiebreak)
    return df


def broker_report(query_table: DataFrame, name: str, sort: bool = True) -> DataFrame:
    """One named report from the curated query table: its keys, then ``sl``."""
    spec = report_spec(name)
    src = with_day(query_table) if "day" in spec.keys else query_table
    out = count_brokers(src.select(*spec.keys, PHONE), spec.keys)
    return sort_report(out, spec.keys, spec.order) if sort else out


def top_districts(query_table: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` districts with the most brokers, most first.

    Spark plans sort-then-limit as a top-k (TakeOrderedAndProject): each task
    keeps its own best ``n`` rows, so only ``n`` rows per task reach the final
    merge.  Ties at the cut are broken by district name, nulls first.
    """
    return broker_report(query_table, "brokers_district").limit(n)


def _report_label(gid: Column, sets: list[tuple[str, ...]]) -> Column:
    """Map Spark's grouping id back to the report names."""
    label = None
    for report, bits in zip(REPORTS, (_grouping_bits(s) for s in sets)):
        cond = gid == F.lit(bits)
        label = F.when(cond, F.lit(report.name)) if label is None else label.when(cond, F.lit(report.name))
    return label


def _grouping_bits(keys: tuple[str, ...]) -> int:
    """grouping_id() of a grouping set over DIMENSIONS: bit set = not grouped."""
    bits = 0
    for i, dim in enumerate(DIMENSIONS):
        if dim not in keys:
            bits |= 1 << (len(DIMENSIONS) - 1 - i)
    return bits


CUBE_COLUMNS = ["report", *DIMENSIONS, "sl"]


def _report_keys(specs: list[Report]) -> Column:
    """The keys of a listing in each report, all but ``day``, with the report's grouping id."""
    keys = [[F.when(F.lit(d in s.keys), F.col(d)).alias(d) for d in DIMENSIONS if d != "day"] for s in specs]
    return F.array(*[F.struct(F.lit(_grouping_bits(s.keys)).alias("_gid"), *k) for s, k in zip(specs, keys)])


def broker_report_cube(query_table: DataFrame) -> DataFrame:
    """All 22 reports from one scan, as one table tagged by report name.

    The different listings of a broker are dealt to tasks by phone and day for
    the reports by day, and by phone alone, with their days left out, for the
    others.  A task thus sees all that a broker adds to a key, and only counts
    are shuffled per report.  Without its days a broker has few different
    listings, however many it posts.  As every row becomes one per report in
    these tasks, their number follows the scan's and not the bytes shuffled.

    The report is told apart by its grouping id, never by nulls, because a
    null dimension value is a real group.
    """
    src = with_day(query_table).select(*DIMENSIONS, PHONE)
    undated = [c for c in src.columns if c != "day"]
    rows = src.groupingSets([src.columns, undated], *src.columns).agg(F.grouping("day").alias("_undated"))
    rows = rows.repartition(max(1, 2 * src.rdd.getNumPartitions()), PHONE, "day")
    by_day = _report_keys([r for r in REPORTS if "day" in r.keys])
    over_all = _report_keys([r for r in REPORTS if "day" not in r.keys])
    keys = rows.select(F.inline(F.when(F.col("_undated") == 0, by_day).otherwise(over_all)), "day", PHONE)
    counts = count_brokers(keys, ["_gid", *DIMENSIONS])
    return counts.select(_report_label(F.col("_gid"), [r.keys for r in REPORTS]).alias("report"), *DIMENSIONS, "sl")


def report_rows(query_table: DataFrame, names: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """One row per (report, its keys, phone) for each curated row and report, with its columns ``keep``.

    Dimensions a report does not group by are null; the report name tells a
    real null key from an unused dimension.
    """
    specs = [report_spec(n) for n in names]
    src = with_day(query_table)
    entries = F.array(
        *[
            F.struct(
                F.lit(s.name).alias("report"),
                *[(F.col(d) if d in s.keys else F.lit(None).cast("string")).alias(d) for d in DIMENSIONS],
            )
            for s in specs
        ]
    )
    return src.select(F.inline(entries), PHONE, *keep)


def report_from_cube(cube: DataFrame, name: str, sort: bool = True) -> DataFrame:
    """One report's rows out of the cube table, in the report's own columns."""
    spec = report_spec(name)
    out = cube.where(F.col("report") == F.lit(name)).select(*spec.keys, "sl")
    return sort_report(out, spec.keys, spec.order) if sort else out


# Sketch size of the approximate reports: 2^14 registers give a relative
# standard error near 0.8%, so a 5% bound holds at more than six sigma, while
# small groups stay in the sketch's exact coupon mode.
SKETCH_LG_K = 14


def _sketch_input(phone: str = PHONE) -> Column:
    """Phone text for the sketch, prefixed so the empty phone is counted.

    The sketch ignores empty strings; a fixed one-character prefix keeps the
    mapping one-to-one and never empty.
    """
    return F.concat(F.lit("#"), F.col(phone))


def approx_count_brokers(df: DataFrame, keys: list[str] | tuple[str, ...], lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct phones per group from a mergeable HLL sketch.

    Only one sketch per group and task crosses the shuffle, whatever the
    number of distinct phones, so the cost does not grow with them.
    """
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(), lg_k)).alias("sl")
    )


def approx_broker_report(query_table: DataFrame, name: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    spec = report_spec(name)
    src = with_day(query_table) if "day" in spec.keys else query_table
    return approx_count_brokers(src, spec.keys, lg_k)


def approx_broker_report_cube(query_table: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated 22 reports: sketch the finest groups once, then merge sketches.

    The first aggregation builds one sketch per combination of all six
    dimensions; each report then unions those sketches instead of rescanning
    phones, so the 22-way expansion runs over sketches, not listing rows.
    """
    fine = (
        with_day(query_table)
        .groupBy(*DIMENSIONS)
        .agg(F.hll_sketch_agg(_sketch_input(), lg_k).alias("_sketch"))
    )
    sets = [r.keys for r in REPORTS]
    agg = fine.groupingSets([list(s) for s in sets], *DIMENSIONS).agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("sl"), F.grouping_id().alias("_gid")
    )
    return agg.select(_report_label(F.col("_gid"), sets).alias("report"), *DIMENSIONS, "sl")


def brokers_city_district(listings: DataFrame) -> DataFrame:
    """Distinct brokers per (city_id, district_ten) across every city."""
    src = listings.where(F.col(PHONE).isNotNull()).select("city_id", "district_ten", PHONE)
    return count_brokers(src, ["city_id", "district_ten"])


def brokers_by_gazetteer_district(query_rows: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct brokers per district id, named by the gazetteer.

    Free-text district names vary (case, trailing spaces, Unicode form), so
    counting by the district id merges the variants of one district.  The
    gazetteer is broadcast after a size check; the listing side only
    aggregates.  Listings without a district id form the null group; an id
    missing from the gazetteer keeps a null name.
    """
    counts = count_brokers(query_rows.select("district_id", PHONE), ["district_id"])
    names = bounded_broadcast(units.select(F.col("id").alias("district_id"), F.col("ten").alias("district_name")))
    return counts.join(names, "district_id", "left").select("district_id", "district_name", "sl")


def broker_activity(query_rows: DataFrame) -> DataFrame:
    """Per broker phone: listings, distinct districts, and first and last day seen.

    One aggregation keyed by phone; partial aggregation keeps a phone that
    posts a large share of all listings from loading one task.
    """
    src = with_day(query_rows)
    return src.groupBy(PHONE).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("district_ten").alias("districts"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def brokers_district_normalised(query_rows: DataFrame) -> DataFrame:
    """Distinct brokers per district with phones brought to one spelling.

    The exact reports compare phone strings byte for byte, so one broker
    written as ``+84...``, with dots or with spaces counts several times;
    this report counts each normalised number once.
    """
    src = query_rows.select("district_ten", normalised_phone(PHONE).alias(PHONE))
    return count_brokers(src, ["district_ten"])


def weekly_broker_activity(query_rows: DataFrame) -> DataFrame:
    """Per week (Monday, yyyy-MM-dd) and purpose: active brokers and brokers new that week.

    A broker is new in the first week, over all purposes, in which any of
    its listings is dated; listings without a day are left out.  The first
    week per phone is one aggregation, joined back to the distinct
    (week, purpose, phone) rows, so a broker with very many listings adds
    one row per week and purpose, not one per listing.
    """
    day = F.try_to_timestamp(F.col("day"), F.lit("yyyy-MM-dd"))
    weekly = (
        with_day(query_rows)
        .select(F.date_format(F.date_trunc("week", day), "yyyy-MM-dd").alias("week"), "use_for", PHONE)
        .where(F.col("week").isNotNull())
        .distinct()
    )
    first = weekly.groupBy(PHONE).agg(F.min("week").alias("first_week"))
    joined = weekly.join(first, PHONE)
    return joined.groupBy("week", "use_for").agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("week") == F.col("first_week"), 1)).alias("new"),
    )
