"""Fleet and demand planning: trips under way, demand against the usual, fare estimates, and changes between issues of a file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.feeds import SOURCE_FILE, YELLOW
from meterflow.functions.timeparts import calendar_day, month_of_file
from meterflow.sources.catalog import TripTables

# --- trips under way --------------------------------------------------------


def peak_underway(trips: DataFrame, start: str, end: str) -> DataFrame:
    """Per ``day``, the most trips under way at one moment (``peak_trips``) and when that was first reached.

    A sweep over the moments at which trips start and end, day by day: only one
    number for each day, how many trips it takes over at midnight, depends on the days before. A trip
    counts from ``start`` (included) to ``end`` (excluded).
    """
    real = trips.where(F.col(end) > F.col(start))
    change = lambda column, by: real.select(F.col(column).alias("at"), F.lit(by).alias("change"))
    moments = change(start, 1).unionAll(change(end, -1)).groupBy("at").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("day", calendar_day(F.col("at")))
    # One row for each calendar day, however many trips there are.
    in_order = Window.orderBy("day")
    days = moments.groupBy("day").agg(F.sum("change").alias("net"))
    days = days.select("day", F.lead("day").over(in_order).alias("next_day"), (F.sum("net").over(in_order) - F.col("net")).alias("before"), F.sum("net").over(in_order).alias("after"))
    midnight = F.col("day").cast("timestamp_ntz")
    joined = moments.join(days.select("day", "before"), "day")
    sweep = Window.partitionBy("day").orderBy("at")
    levels = joined.select("day", "at", (F.col("before") + F.sum("change").over(sweep)).alias("trips"))
    at_midnight = days.join(moments.where(F.col("at") == midnight).select("day"), "day", "left_anti").select("day", midnight.alias("at"), F.col("before").alias("trips"))
    # Days on which no trip starts or ends, but some last.
    quiet = days.where("after > 0 AND next_day > date_add(day, 1)")
    quiet = quiet.select(F.explode(F.expr("sequence(date_add(day, 1), date_sub(next_day, 1))")).alias("day"), F.col("after").alias("trips")).select("day", midnight.alias("at"), "trips")
    best = F.min(F.struct((-F.col("trips")).alias("less"), "at")).alias("best")
    found = levels.unionAll(at_midnight).unionAll(quiet).where("trips > 0").groupBy("day").agg(best)
    return found.select("day", (-F.col("best.less")).alias("peak_trips"), F.col("best.at").alias("reached_at"))


def trips_underway_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_underway(TripTables(spark, tables_dir).yellow(), YELLOW.pickup, YELLOW.dropoff)


TRIPS_UNDERWAY_PEAK_SQL = """
WITH t AS (SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
starts AS (SELECT a AS moment FROM t UNION SELECT unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM t),
level AS (SELECT moment, (SELECT count(*) FROM t WHERE a <= moment AND moment < b) AS n FROM starts)
SELECT CAST(moment AS DATE) AS day, max(n) AS peak_trips, arg_max(moment, (n, -epoch_us(moment))) AS reached_at FROM level GROUP BY 1"""


# --- demand against the usual ----------------------------------------------


def demand_vs_usual(trips: DataFrame, zone: str, pickup: str, weeks: int = 4) -> DataFrame:
    """Pickups per zone and covered day, and how they differ from the mean of the same weekday in the ``weeks`` before.

    Covered are all days of the months that have a file. Zones and months come
    to the plan as a grid, so days without pickups count as 0.
    """
    months = [r[0] for r in trips.select(month_of_file(F.col(SOURCE_FILE))).distinct().collect() if r[0]]
    days = [F.sequence(F.lit(f"{m}-01").cast("date"), F.last_day(F.lit(f"{m}-01").cast("date"))) for m in sorted(months)]
    covered = F.flatten(F.array(*days)) if days else F.array().cast("array<date>")
    grid = trips.select(zone).distinct().select(zone, F.explode(covered).alias("day"))
    counts = trips.groupBy(F.col(zone).alias("_zone"), calendar_day(F.col(pickup)).alias("_day")).agg(F.count(F.lit(1)).alias("n"))
    filled = grid.join(counts, F.col(zone).eqNullSafe(F.col("_zone")) & (F.col("day") == F.col("_day")), "left").select(zone, "day", F.coalesce("n", F.lit(0)).cast("bigint").alias("trips"))
    number = F.unix_date("day")
    earlier = [F.first("trips").over(Window.partitionBy(zone).orderBy(number).rangeBetween(-7 * w, -7 * w)) for w in range(1, weeks + 1)]
    compared = filled.withColumn("earlier", F.array_compact(F.array(*earlier)))
    total = F.aggregate("earlier", F.lit(0).cast("bigint"), lambda a, b: a + b)
    usual = F.when(F.size("earlier") > 0, total / F.size("earlier"))
    return compared.select(zone, "day", "trips", usual.alias("usual"), (F.col("trips") - usual).alias("difference"))


def zone_demand_vs_usual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_vs_usual(TripTables(spark, tables_dir).yellow(), YELLOW.pickup_zone, YELLOW.pickup)


ZONE_DEMAND_VS_USUAL_SQL = """
WITH months AS (SELECT DISTINCT CAST(regexp_extract(source_file, '\\d{4}-\\d{2}') || '-01' AS DATE) AS m FROM yellow_trips),
days AS (SELECT CAST(unnest(generate_series(m, m + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM months),
zones AS (SELECT DISTINCT PULocationID FROM yellow_trips),
n AS (SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS n FROM yellow_trips GROUP BY 1, 2),
grid AS (SELECT z.PULocationID, d.day, coalesce(n.n, 0) AS trips FROM zones z CROSS JOIN days d LEFT JOIN n ON n.PULocationID = z.PULocationID AND n.day = d.day)
SELECT g.PULocationID, g.day, g.trips, avg(e.trips) AS usual, g.trips - avg(e.trips) AS difference
FROM grid g LEFT JOIN grid e ON e.PULocationID = g.PULocationID AND g.day - e.day IN (7, 14, 21, 28) GROUP BY 1, 2, 3"""


# --- fare estimates ---------------------------------------------------------

#: Trips that a group needs for its median to count.
ENOUGH_TRIPS = 20
#: The flag fall costs about as much as so many miles; with these added, fares grow in proportion to the distance.
FLAG_MILES = 1.3


def _paid_miles(distance: Column) -> Column:
    return F.greatest(F.coalesce(distance, F.lit(0.0)), F.lit(0.0)) + FLAG_MILES


def estimate_fares(learned: DataFrame, trips: DataFrame) -> DataFrame:
    """``trips`` with ``estimated_fare``: their miles at the median price per mile of ``learned`` trips alike.

    Alike are trips of one rate code, distance band (each a twelfth longer than the one before) and pickup zone;
    where these are fewer than ``ENOUGH_TRIPS``, of one rate code and band, then of one band, else all.
    So a rate code or zone that is missing or was never seen still gets an estimate.
    """
    miles = _paid_miles(F.col("trip_distance"))
    rate, band, price = F.coalesce("RatecodeID", F.lit(-1)), F.floor(F.log(1.08, miles)), F.median(F.col("fare_amount") / miles)
    keyed = lambda df: df.withColumns({"_rate": rate, "_band": band, "_zone": F.coalesce("PULocationID", F.lit(-1))})
    found, known = keyed(trips), keyed(learned)
    levels = [["_rate", "_band", "_zone"], ["_rate", "_band"], ["_band"]]
    for i, keys in enumerate(levels):
        medians = known.groupBy(*keys).agg(price.alias(f"_price{i}"), F.count(F.lit(1)).alias("_n"))
        found = found.join(medians.where(F.col("_n") >= ENOUGH_TRIPS).drop("_n"), keys, "left")
    overall = known.agg(price).first()[0]
    estimate = F.coalesce(*[f"_price{i}" for i in range(len(levels))], F.lit(overall or 0.0))
    return found.select(*trips.columns, (estimate * miles).alias("estimated_fare"))


def fare_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fares of the latest month's trips, as stored and as estimated from all earlier months."""
    trips = TripTables(spark, tables_dir).yellow().where("fare_amount > 0").withColumn("month", month_of_file(F.col(SOURCE_FILE)))
    latest = trips.agg(F.max("month")).first()[0]
    columns = ["VendorID", YELLOW.pickup, "passenger_count", "trip_distance", "RatecodeID", "PULocationID", "DOLocationID", "fare_amount"]
    return estimate_fares(trips.where(F.col("month") < latest), trips.where(F.col("month") == latest).select(*columns))


# --- issues of a file -------------------------------------------------------


def changes_between(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that ``new`` holds more often than ``old`` (``added``) or less often (``removed``), once each, with the difference as ``copies``.

    Both have the same columns; nulls equal each other, as do -0.0 and 0.0. Equal rows are counted before the
    shuffle, so frequent ones stay cheap.
    """
    signed = old.withColumn("_sign", F.lit(-1)).unionByName(new.withColumn("_sign", F.lit(1)))
    counted = signed.groupBy(*old.columns).agg(F.sum("_sign").alias("_more")).where("_more != 0")
    change = F.when(F.col("_more") > 0, "added").otherwise("removed")
    return counted.select(change.alias("change"), F.abs("_more").alias("copies"), *old.columns)
