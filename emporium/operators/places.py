"""Where buyers and sellers are: postal prefixes, distances, and what distance does to freight."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.exprs import integral_mean, share

EARTH_RADIUS_KM = 6371.0
BAND_KM = 250
# Tasks that share the buyers' places of one category, and pairs of places that one step compares.
WAYS = 16
COMPARED = 1 << 21


def prefix_places(geolocation: DataFrame) -> DataFrame:
    """``zip_code_prefix``, ``latitude`` and ``longitude`` of every postal prefix with a valid point.

    A prefix lies at the medians of its distinct points, so repeated rows and single points far off
    (swapped coordinates, 0 and 0) don't move it.
    """
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    points = geolocation.where(lat.between(-90, 90) & lng.between(-180, 180)).select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), lat.alias("latitude"), lng.alias("longitude")
    )
    return points.distinct().groupBy("zip_code_prefix").agg(
        F.median("latitude").alias("latitude"), F.median("longitude").alias("longitude")
    )


def great_circle_km(a: str, b: str) -> Column:
    """Distance on a sphere between two structs of ``latitude`` and ``longitude`` in degrees; null if one is missing."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    d_lng = F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude"))
    half_chord = F.sin((lat_b - lat_a) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin(d_lng / 2) ** 2
    # Rounding may take it past 1. ``least`` would turn a missing place into one on the far side of the earth.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half_chord > 1, 1.0).otherwise(half_chord)))


def located(rows: DataFrame, places: DataFrame, name: str) -> DataFrame:
    """``rows`` with the place of their ``zip_code_prefix`` in its stead, null if it is unknown."""
    place = places.select("zip_code_prefix", F.struct("latitude", "longitude").alias(name))
    return rows.join(place, "zip_code_prefix", "left").drop("zip_code_prefix")


def freight_by_distance_band(
    stg_items: DataFrame, fct: DataFrame, stg_customers: DataFrame, stg_sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Per 250 km between seller and customer: orders, money, freight share and delivery days.

    Lines count in the band of their own seller, whatever the order's status; null is the band of
    lines with an unknown place. An order counts once in each of its bands. Freight is a share of
    price and freight together, as customers pay both.
    """
    places = prefix_places(geolocation)
    customers = located(stg_customers.select("customer_id", "zip_code_prefix"), places, "customer_place")
    sellers = located(stg_sellers.select("seller_id", "zip_code_prefix"), places, "seller_place")
    orders = fct.select("order_id", "customer_id", "delivery_days").join(customers, "customer_id", "left")
    band = (F.floor(great_circle_km("seller_place", "customer_place") / BAND_KM) * BAND_KM).cast("int")
    lines = (
        stg_items.select("order_id", "seller_id", "price", "freight_value")
        .join(sellers, "seller_id", "left")
        .join(orders, "order_id")
    )
    per_order = lines.groupBy("order_id", band.alias("band_from_km")).agg(
        F.sum("price").alias("price"), F.sum("freight_value").alias("freight"), F.first("delivery_days").alias("delivery_days")
    )
    revenue, freight = F.sum("price").cast("decimal(28,2)"), F.sum("freight").cast("decimal(28,2)")
    return per_order.groupBy("band_from_km").agg(
        F.count(F.lit(1)).alias("orders"),
        revenue.alias("item_revenue"),
        freight.alias("freight"),
        share(freight, revenue + freight).alias("freight_share"),
        integral_mean("delivery_days").alias("avg_delivery_days"),
    )


def _on_sphere(places: pd.DataFrame) -> np.ndarray:
    """Points in space, one row per axis; the nearest of them are also the nearest over ground."""
    lat, lng = np.radians(places["latitude"].to_numpy()), np.radians(places["longitude"].to_numpy())
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])


def _nearest(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
    """``asked`` with the latitude and longitude of the nearest place in ``offered``."""
    found = asked[["category", "latitude", "longitude"]].assign(near_latitude=0.0, near_longitude=0.0)
    if found.empty or offered.empty:
        return found.iloc[:0]
    a, b = _on_sphere(asked), _on_sphere(offered)
    step = max(1, COMPARED // b.shape[1])
    blocks = (a[:, k : k + step, None] - b[:, None, :] for k in range(0, a.shape[1], step))
    best = np.concatenate([(block**2).sum(axis=0).argmin(axis=1) for block in blocks])
    return found.assign(near_latitude=offered["latitude"].to_numpy()[best], near_longitude=offered["longitude"].to_numpy()[best])


def nearest_places(asked: DataFrame, offered: DataFrame) -> DataFrame:
    """For each ``category`` and ``place`` in ``asked``, the ``nearest`` place that ``offered`` has in the category.

    Both hold distinct places of postal prefixes, so that a category has no more of them than a country
    has prefixes, however many lines there are. Those asked for are dealt out to several tasks.
    """
    way = F.pmod(F.xxhash64("place"), F.lit(WAYS)).cast("int")
    ways = F.explode(F.sequence(F.lit(0), F.lit(WAYS - 1)))
    left = asked.select("category", "place.*", way.alias("way")).groupBy("category", "way")
    right = offered.select("category", "place.*", ways.alias("way")).groupBy("category", "way")
    schema = "category string, latitude double, longitude double, near_latitude double, near_longitude double"
    nearest = F.struct(F.col("near_latitude").alias("latitude"), F.col("near_longitude").alias("longitude"))
    found = left.cogroup(right).applyInPandas(_nearest, schema)
    return found.select("category", F.struct("latitude", "longitude").alias("place"), nearest.alias("nearest"))


def nearest_seller_by_category(
    stg_items: DataFrame,
    orders: DataFrame,
    stg_customers: DataFrame,
    stg_sellers: DataFrame,
    categories: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Per customer state and category: how far goods came, and how near the category's closest seller is.

    ``categories`` maps ``product_id`` to ``category_name_en``; ``orders`` has no repeated order. A seller
    belongs to every category that they have a line in. Only lines whose seller and customer have a known
    place count in the two averages. A missing state or category is a value of its own.
    """
    places = prefix_places(geolocation)
    customers = located(stg_customers.select("customer_id", "state", "zip_code_prefix"), places, "customer_place")
    sellers = located(stg_sellers.select("seller_id", "zip_code_prefix"), places, "seller_place")
    buyers = orders.select("order_id", "customer_id").join(customers, "customer_id", "left").drop("customer_id")
    # From here on, lines between the same two places are one row.
    routes = (
        stg_items.select("order_id", "product_id", "seller_id")
        .join(buyers, "order_id")
        .join(categories, "product_id", "left")
        .join(sellers, "seller_id", "left")
        .groupBy("state", "category_name_en", "customer_place", "seller_place")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    known = F.col("customer_place").isNotNull() & F.col("seller_place").isNotNull()
    category = F.col("category_name_en").alias("category")
    asked = routes.where(known).select(category, F.col("customer_place").alias("place")).distinct()
    offered = routes.where("seller_place IS NOT NULL").select(category, F.col("seller_place").alias("place")).distinct()
    same = F.col("category_name_en").eqNullSafe(F.col("category")) & (F.col("customer_place") == F.col("place"))
    km = great_circle_km("seller_place", "customer_place")
    # Rounding must not put the nearest seller behind the actual one.
    nearest_km = F.when(known, F.least(km, great_circle_km("nearest", "customer_place")))
    located_lines = F.coalesce(F.sum(F.when(known, F.col("lines"))), F.lit(0))
    return (
        routes.join(nearest_places(asked, offered), same, "left")
        .groupBy("state", "category_name_en")
        .agg(
            F.sum("lines").alias("lines"),
            located_lines.alias("located_lines"),
            share(F.sum(km * F.col("lines")), located_lines).alias("avg_distance_km"),
            share(F.sum(nearest_km * F.col("lines")), located_lines).alias("avg_nearest_km"),
        )
    )
