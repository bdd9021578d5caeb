"""The market over time, who leads it, and listings that curation misses for want of a city or phone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerscope.operators.curate import TARGET_CITY_ID, curate
from brokerscope.operators.joins import bounded_broadcast
from brokerscope.operators.prices import real_time
from brokerscope.operators.reports import PHONE
from brokerscope.operators.running import same_keys
from brokerscope.schemas import QUERY_COLUMNS

MARKET = ["use_for", "district_id"]


def district_names(units: DataFrame) -> DataFrame:
    """``district_ten`` of each ``district_id`` by the gazetteer."""
    return bounded_broadcast(units.groupBy(F.col("id").alias("district_id")).agg(F.min("ten").alias("district_ten")))


def listings_on_market(sightings: DataFrame) -> DataFrame:
    """Listings that appear, disappear and are on offer, per purpose, district and day with a change.

    A listing is one ``id_mongo``, on the market from the day it was first seen to
    the day it was last seen.  It belongs to the market named by its latest sighting;
    of several at that time, by the smallest purpose, then district, null first.
    Sightings without an id or a real time are left out.
    """
    seen = sightings.where(F.col("id_mongo").isNotNull() & real_time().isNotNull())
    backwards = -F.translate("timestamp", "- :", "").cast("long")  # the latest time is the smallest number
    listings = seen.groupBy("id_mongo").agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.min(F.struct(backwards.alias("time"), *MARKET)).alias("latest"),
    )
    changes = F.array(
        F.struct(F.substring("first", 1, 10).alias("day"), F.lit(1).alias("came"), F.lit(0).alias("went")),
        F.struct(F.substring("last", 1, 10).alias("day"), F.lit(0).alias("came"), F.lit(1).alias("went")),
    )
    days = listings.select(*[f"latest.{c}" for c in MARKET], F.inline(changes)).groupBy(*MARKET, "day")
    days = days.agg(F.sum("came").alias("appeared"), F.sum("went").alias("disappeared"))
    # One row a day and market, so even the largest market is a short window.
    balance = F.sum(F.col("appeared") - F.col("disappeared")).over(Window.partitionBy(*MARKET).orderBy("day"))
    return days.withColumn("on_market", balance + F.col("disappeared"))


def rank_brokers(curated: DataFrame, units: DataFrame) -> DataFrame:
    """Each broker's listings in every market, the place that they give it and its share of the market.

    Brokers with equally many listings share a place.  A listing offered under
    several phones counts for each of them, so shares may add up to more than 1.
    """
    offers = curated.where("id_mongo IS NOT NULL").select(*MARKET, PHONE, "id_mongo")
    brokers = offers.groupBy(*MARKET, PHONE).agg(F.count_distinct("id_mongo").alias("listings")).checkpoint()
    sizes = offers.groupBy(*MARKET).agg(F.count_distinct("id_mongo").alias("size"))
    # Brokers are counted by number of listings first: a market has few such numbers, however many brokers.
    ahead = F.sum("brokers").over(Window.partitionBy(*MARKET).orderBy(F.desc("listings"))) - F.col("brokers")
    places = brokers.groupBy(*MARKET, "listings").agg(F.count(F.lit(1)).alias("brokers"))
    places = places.select(*MARKET, "listings", (ahead + 1).alias("position")).alias("l")
    places = places.join(sizes.alias("r"), same_keys(MARKET)).select("l.*", "size").checkpoint()
    ranked = brokers.alias("l").join(bounded_broadcast(places).alias("r"), same_keys([*MARKET, "listings"]))
    ranked = ranked.select("l.*", "position", (F.col("l.listings") / F.col("size")).alias("share"))
    columns = [*MARKET, "district_ten", PHONE, "listings", "position", "share"]
    return ranked.join(district_names(units), "district_id", "left").select(*columns)


def usual_phones(listings: DataFrame) -> DataFrame:
    """The phone on most listings of each ``contact``, the smallest of several; empty texts count as missing."""
    counts = listings.where((F.col("contact") != "") & (F.col(PHONE) != "")).groupBy("contact", PHONE).count()
    best = F.min(F.struct((-F.col("count")).alias("order"), F.col(PHONE).alias("phone")))
    return counts.groupBy("contact").agg(best.alias("best")).select("contact", F.col("best.phone").alias("usual_phone"))


def recover_incomplete(listings: DataFrame, units: DataFrame, city_id: int = TARGET_CITY_ID) -> DataFrame:
    """Listings of ``city_id`` that lack their city or phone, with both filled in and curated.

    The city is the parent of the listing's district in the gazetteer, the phone the
    one on most of the contact's listings.  Only nulls are filled; what still lacks
    either is left out.  ``city_filled`` and ``phone_filled`` tell what was missing.
    """
    city, phone = F.col("city_id"), F.col(PHONE)
    rows = listings.where(F.col("_corrupt_record").isNull() & (city.isNull() | phone.isNull()))
    rows = rows.withColumns({"city_filled": city.isNull(), "phone_filled": phone.isNull()})
    parents = bounded_broadcast(units.groupBy(F.col("id").alias("district_id")).agg(F.min("id_cha").alias("parent")))
    rows = rows.join(parents, "district_id", "left").withColumn("city_id", F.coalesce(city, "parent"))
    rows = rows.where(city == city_id)
    # Stored first, so that a contact with very many listings can be split over several tasks.
    phones = bounded_broadcast(usual_phones(listings).checkpoint())
    filled = rows.where("phone_filled").join(phones, "contact").withColumn(PHONE, F.col("usual_phone"))
    whole = rows.where("NOT phone_filled").unionByName(filled.drop("usual_phone"))
    return curate(whole, city_id).select("_id", *QUERY_COLUMNS, "city_filled", "phone_filled")
