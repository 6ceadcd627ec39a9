"""Places: one clean location per zip prefix, and shipping lanes between seller and buyer states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.functions.dates import elapsed_days
from shopmetrics.operators.frames import mode_per_group
from shopmetrics.operators.ranking import grouped_percentiles
from shopmetrics.session import data_tag, new_run_dir, saved
from shopmetrics.sources.tables import Tables

EARTH_RADIUS_KM = 6371.0
ZIP, LAT, LNG = "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"


def place_table(points: DataFrame) -> DataFrame:
    """One row per zip prefix of ``points`` (distinct recorded locations with their number of ``copies``).

    Medians come from one distributed sort over all prefixes, so a prefix with very many points never meets in
    one task. There are at most 100,000 five-digit prefixes."""
    clean = points.withColumn("city", F.lower(F.trim("geolocation_city"))).withColumn("state", F.col("geolocation_state"))
    located = F.col(LAT).isNotNull() & F.col(LNG).isNotNull()
    counts = clean.groupBy(ZIP).agg(
        F.sum("copies").alias("rows"), (F.sum("copies") - F.count(F.lit(1))).alias("repeats"),
        F.coalesce(F.sum(F.when(~located, F.col("copies"))), F.lit(0)).alias("no_point"),
        F.count_distinct("city").alias("cities"), F.count_distinct("state").alias("states"))
    sides = clean.where(located).select(F.explode(F.array(*[
        F.struct(F.concat(F.lit(side), ZIP).alias("side"), F.col(c).alias("degrees"))
        for side, c in (("a", LAT), ("o", LNG))])).alias("s")).select("s.*")
    medians = saved(grouped_percentiles(sides, "side", "degrees", [0.5]))
    middle = lambda side, out: medians.where(F.col("side").startswith(side)).select(
        F.substring("side", 2, 1000).alias(ZIP), F.col("p0").alias(out))
    return (counts.join(middle("a", "latitude"), ZIP, "left").join(middle("o", "longitude"), ZIP, "left")
            .join(mode_per_group(clean.select(ZIP, "city"), ZIP, "city", "city"), ZIP, "left")
            .join(mode_per_group(clean.select(ZIP, "state"), ZIP, "state", "state"), ZIP, "left")
            .select(ZIP, "rows", "repeats", "no_point", "cities", "states", "latitude", "longitude", "city", "state"))


def zip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place table, written to a new run folder of the work folder together with a report of rows, exact
    repeats and nulls per column of the recorded locations."""
    raw = Tables(spark, data_dir).raw("shop_geolocation")
    points = saved(raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")))
    path = new_run_dir(spark, "tables", f"zip_locations-{data_tag(spark, data_dir)}")
    points.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows"),
               F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeats"),
               *[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("copies"))), F.lit(0)).alias(f"null_{c}") for c in raw.columns]
               ).write.mode("errorifexists").parquet(f"{path}/report")
    place_table(points).write.mode("errorifexists").parquet(f"{path}/places")
    return spark.read.parquet(f"{path}/places")


ZIP_LOCATIONS_SQL = """
WITH g AS (SELECT geolocation_zip_code_prefix AS z, geolocation_lat AS lat, geolocation_lng AS lng,
                  lower(trim(geolocation_city, ' ')) AS city, geolocation_state AS state, geolocation_city AS raw_city
           FROM shop_geolocation),
d AS (SELECT DISTINCT * FROM g),
c AS (SELECT z, city, count(*) AS n FROM d WHERE city IS NOT NULL GROUP BY 1, 2),
s AS (SELECT z, state, count(*) AS n FROM d WHERE state IS NOT NULL GROUP BY 1, 2),
cm AS (SELECT z, arg_min(city, (-n, city)) AS city FROM c GROUP BY 1),
sm AS (SELECT z, arg_min(state, (-n, state)) AS state FROM s GROUP BY 1),
a AS (SELECT z, count(*) AS n, count(*) FILTER (WHERE lat IS NULL OR lng IS NULL) AS no_point,
             count(DISTINCT city) AS cities, count(DISTINCT state) AS states FROM g GROUP BY 1),
m AS (SELECT z, count(*) AS n, median(lat) FILTER (WHERE lng IS NOT NULL) AS latitude,
             median(lng) FILTER (WHERE lat IS NOT NULL) AS longitude FROM d GROUP BY 1)
SELECT a.z AS geolocation_zip_code_prefix, a.n AS rows, a.n - m.n AS repeats, a.no_point, a.cities, a.states,
       m.latitude, m.longitude, cm.city, sm.state
FROM a JOIN m ON m.z = a.z LEFT JOIN cm ON cm.z = a.z LEFT JOIN sm ON sm.z = a.z
"""


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance on the sphere between two points in degrees; null if a coordinate is missing."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2.0))
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    # least() skips nulls, so a missing coordinate is tested first.
    return F.when(chord.isNotNull(), F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance, freight, delivery time and lateness of order lines per seller state and buyer state."""
    t = Tables(spark, data_dir)
    places = zip_locations(spark, data_dir)
    at = lambda who: places.select(F.col(ZIP).alias(f"{who}_zip_code_prefix"), F.col("latitude").alias(f"{who}_lat"),
                                   F.col("longitude").alias(f"{who}_lng"))
    sellers = t.sellers.join(at("seller"), "seller_zip_code_prefix", "left").select(
        "seller_id", "seller_state", "seller_lat", "seller_lng")
    buyers = t.buyers.join(at("customer"), "customer_zip_code_prefix", "left").select(
        "customer_id", "customer_state", "customer_lat", "customer_lng")
    delivered = F.col("order_delivered_customer_date").isNotNull() & (F.col("order_status") == "delivered")
    orders = t.orders.join(buyers, "customer_id").select(
        "order_id", "customer_state", "customer_lat", "customer_lng", delivered.alias("arrived"),
        F.when(delivered, elapsed_days("order_purchase_timestamp", "order_delivered_customer_date")).alias("days"),
        F.when(delivered, F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"))
    km = great_circle_km(*[F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")])
    lines = (t.lines.select("order_id", "seller_id", "freight_value").join(orders, "order_id").join(sellers, "seller_id")
             .withColumn("km", km))
    return lines.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"), F.count("km").alias("located"), F.avg("km").alias("avg_distance_km"),
        F.avg("freight_value").alias("avg_freight"), F.count_if("arrived").alias("delivered"),
        F.avg("days").alias("avg_delivery_days"), (F.avg(F.col("late").cast("int")) * 100.0).alias("late_pct"))


SHIPPING_LANES_SQL = f"WITH p AS ({ZIP_LOCATIONS_SQL})" + """,
r AS (SELECT s.seller_state, b.customer_state, l.freight_value,
        CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL THEN 1 END AS arrived,
        floor(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0) AS days,
        (o.order_delivered_customer_date > o.order_estimated_delivery_date)::INTEGER AS late,
        12742 * asin(sqrt(CASE WHEN x.latitude IS NOT NULL AND y.latitude IS NOT NULL THEN least(1.0,
          sin(radians(y.latitude - x.latitude) / 2) ^ 2 + cos(radians(x.latitude)) * cos(radians(y.latitude))
          * sin(radians(y.longitude - x.longitude) / 2) ^ 2) END)) AS km
      FROM shop_order_lines l JOIN shop_orders o ON o.order_id = l.order_id
      JOIN shop_buyers b ON b.customer_id = o.customer_id JOIN shop_sellers s ON s.seller_id = l.seller_id
      LEFT JOIN p x ON x.geolocation_zip_code_prefix = s.seller_zip_code_prefix
      LEFT JOIN p y ON y.geolocation_zip_code_prefix = b.customer_zip_code_prefix)
SELECT seller_state, customer_state, count(*) AS lines, count(km) AS located, avg(km) AS avg_distance_km,
       avg(freight_value) AS avg_freight, count(arrived) AS delivered, avg(days) FILTER (WHERE arrived = 1) AS avg_delivery_days,
       100.0 * avg(late) FILTER (WHERE arrived = 1) AS late_pct
FROM r GROUP BY 1, 2
"""
