"""Jobs over yellow-cab trip records.

Times are wall-clock TIMESTAMP_NTZ as written; nothing is converted between
zones, so `2019-03-10 02:30` is hour 2 whatever the session zone. A *valid*
trip has a pickup inside the month studied and a dropoff not before it.

The `run_*` functions take a folder holding `taxi_trips.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.columns import ntz, ntz_seconds_between, time_slot, with_columns_once
from quarry.functions.fields import NUMBER, hour_of, parse_as, parse_decimal
from quarry.operators.aggregate import sum_by
from quarry.operators.rank import sort_by_measure, top_k
from quarry.sources.readers import read_table, read_titled_fields

# First instant of the month studied and of the month after it.
MONTH_START = "2019-03-01 00:00:00"
MONTH_END = "2019-04-01 00:00:00"
#: A wall-clock time in a trip file.
WALL_CLOCK = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?\z"
TRIP_COLUMNS = [
    "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "ratecode_id", "store_and_fwd_flag", "pu_location_id", "do_location_id", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge",
]
TRIP_SCHEMA = (
    "vendor_id int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance double, ratecode_id int, store_and_fwd_flag string, "
    "pu_location_id int, do_location_id int, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double"
)
PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def trip_rejection(start: str = MONTH_START, end: str = MONTH_END) -> Column:
    """Why a trip is not valid (`no_pickup`, `outside_month`, `dropoff_before_pickup`); NULL if valid."""
    p, d = F.col(PICKUP), F.col(DROPOFF)
    return (
        F.when(p.isNull(), "no_pickup")
        .when((p < ntz(start)) | (p >= ntz(end)), "outside_month")
        .when(d < p, "dropoff_before_pickup")
    )


def split_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): valid rows unchanged, rejected rows with a reason."""
    t = trips.withColumn("reason", trip_rejection())
    return t.filter(F.col("reason").isNull()).drop("reason"), t.filter(F.col("reason").isNotNull())


def is_valid_trip(start: str = MONTH_START, end: str = MONTH_END) -> Column:
    """The validity test as a plain conjunction, so Parquet can skip row groups by pickup time."""
    p, d = F.col(PICKUP), F.col(DROPOFF)
    return p.isNotNull() & (p >= ntz(start)) & (p < ntz(end)) & (d >= p)


def valid_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(is_valid_trip())


def validate_taxi_trips(trips: DataFrame) -> DataFrame:
    return valid_trips(trips).select(*TRIP_COLUMNS)


def load_trip_files(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """(trips, rejected) of comma-separated trip files whose columns differ in number and order.

    Fields are found by their titles in the header of their own file. Only the pickup time
    and the total must be there; other missing columns, and empty fields, are NULL. A line
    without a total, or with a field that is no value of its column's type, is rejected
    with file_name, value and the first such column as reason.
    """
    required = [PICKUP, "total_amount"]
    types = {f.name: f.dataType.simpleString() for f in StructType.fromDDL(TRIP_SCHEMA)}
    fields = read_titled_fields(spark, path, required, optional=[c for c in types if c not in required])
    written = {name: F.nullif(F.trim(name), F.lit("")) for name in types}

    def parsed(name: str) -> Column:
        text = written[name]
        if types[name] == "double":
            return parse_decimal(text, NUMBER)
        return F.when(text.rlike(WALL_CLOCK), text.try_cast("timestamp_ntz")) if types[name] == "timestamp_ntz" else parse_as(text, types[name])

    given = {f"{name}_given": written[name].isNotNull() for name in types}
    rows = with_columns_once(fields.select("file_name", "value", *(c.alias(n) for n, c in given.items()), *(parsed(n).alias(f"{n}_value") for n in types)), {"checked": F.lit(True)})
    wrong = [F.when(F.col(f"{n}_given") & F.col(f"{n}_value").isNull(), f"bad_{n}") for n in types]
    rows = rows.withColumn("reason", F.coalesce(F.when(~F.col("total_amount_given"), "no_total_amount"), *wrong))
    trips = rows.filter("reason is null").select(*(F.col(f"{n}_value").alias(n) for n in types))
    return trips, rows.filter("reason is not null").select("file_name", "value", "reason")


def hourly_taxi_totals(trips: DataFrame) -> DataFrame:
    """(hour, total): amount per pickup hour over all rows with a pickup, by ascending total.

    Every row counts, whatever its date; a record without an amount (a short
    CSV line) is dropped.
    """
    t = trips.filter(F.col(PICKUP).isNotNull() & F.col("total_amount").isNotNull())
    t = t.select(hour_of(PICKUP).alias("hour"), "total_amount")
    return sort_by_measure(sum_by(t, "hour", "total_amount"), "total", "hour")


def daily_taxi_revenue(trips: DataFrame) -> DataFrame:
    """(day, trips, revenue, refunds) per pickup date of valid trips."""
    t = valid_trips(trips).withColumn("day", F.to_date(PICKUP))
    return t.groupBy("day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.count(F.when(F.col("total_amount") < 0, 1)).alias("refunds"),
    )


def zone_hourly_stats(trips: DataFrame) -> DataFrame:
    """(pu_location_id, hour, trips, mean_distance, mean_total) over valid trips."""
    t = valid_trips(trips).withColumn("hour", hour_of(PICKUP))
    return t.groupBy("pu_location_id", "hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("mean_distance"), F.avg("total_amount").alias("mean_total")
    )


def tip_rate_by_payment(trips: DataFrame) -> DataFrame:
    """(payment_type, trips, tip_rate) over valid trips with a positive fare."""
    t = valid_trips(trips).filter(F.col("fare_amount") > 0)
    agg = t.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("tip_amount").alias("tips"), F.sum("fare_amount").alias("fares")
    )
    return agg.select("payment_type", "trips", (F.col("tips") / F.col("fares")).alias("tip_rate"))


def trip_seconds() -> Column:
    """Whole seconds from pickup to dropoff."""
    return ntz_seconds_between(PICKUP, DROPOFF)


def trip_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile trip duration per pickup zone."""
    t = valid_trips(trips).select("pu_location_id", trip_seconds().alias("s"))
    q = F.percentile_approx("s", [0.5, 0.95], accuracy)
    agg = t.groupBy("pu_location_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("pu_location_id", "n", F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p95_seconds"))


def peak_trips_under_way(trips: DataFrame, start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    """(hour_start, peak, peak_at): the most trips under way at one moment of each hour, and when that was first so.

    Refunds don't count and equal rows are one trip. Every pickup adds one and every
    dropoff takes one away; the changes are summed per moment, then over the moments of
    each hour, on top of the balance of all earlier hours.
    """
    ridden = trips.filter(is_valid_trip(start, end) & (F.col(DROPOFF) > F.col(PICKUP)) & ~F.coalesce(F.col("total_amount") < 0, F.lit(False))).distinct()
    steps = [F.struct(F.col(c).alias("at"), F.lit(n).alias("change")) for c, n in ((PICKUP, 1), (DROPOFF, -1))]
    changes = ridden.select(F.inline(F.array(*steps)))
    # The first moment of every hour, so that hours without a change have a row too.
    hours = trips.sparkSession.range(1).select(F.explode(F.sequence(ntz(start), ntz(end), F.expr("interval 1 hour"))).alias("at"), F.lit(0))
    moments = changes.union(hours).filter(F.col("at") < ntz(end)).groupBy("at").agg(F.sum("change").alias("change"))
    moments = moments.withColumn("hour", time_slot("at", 3600))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    balance = moments.groupBy("hour").agg(F.sum("change").alias("net")).select("hour", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    levels = moments.withColumn("so_far", so_far).join(balance, "hour").withColumn("level", F.col("so_far") + F.col("before"))
    return levels.groupBy("hour").agg(
        F.min("at").alias("hour_start"), F.max("level").alias("peak"), F.min_by("at", F.struct(-F.col("level"), "at")).alias("peak_at")
    ).drop("hour")


def run_peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_trips_under_way(_trips(spark, data_dir))


def busiest_routes(trips: DataFrame, k: int = 20) -> DataFrame:
    """The k pickup-dropoff zone pairs with the most valid trips, with the mean total."""
    agg = valid_trips(trips).groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("mean_total")
    )
    order = [F.col("trips").desc(), F.col("pu_location_id").asc(), F.col("do_location_id").asc()]
    return top_k(agg, order, k)


def taxi_refund_pairs(trips: DataFrame) -> DataFrame:
    """Every refund row (negative total) with whether a trip it reverses exists.

    The reversed trip has the same vendor (NULLs equal), times, zones and
    distance and the opposite total. Trips are first narrowed to those whose
    keys some refund asks for (a semi-join against the much smaller refund
    side), then made distinct, so the final join adds no rows.
    """
    keys = ["vendor_id", PICKUP, DROPOFF, "pu_location_id", "do_location_id", "trip_distance"]
    refunds = trips.filter(F.col("total_amount") < 0).select(*keys, "total_amount")
    wanted = refunds.select(*[F.col(k).alias(f"w_{k}") for k in keys], (-F.col("total_amount")).alias("w_total")).distinct()
    positive = trips.filter(F.col("total_amount") > 0).select(*keys, "total_amount")

    def same(left, right, lp, rp, total_l, total_r):
        cond = [left[f"{lp}vendor_id"].eqNullSafe(right[f"{rp}vendor_id"])]
        cond += [left[f"{lp}{k}"] == right[f"{rp}{k}"] for k in keys[1:]]
        return cond + [left[total_l] == right[total_r]]

    # Only trips that some refund could reverse are kept before deduplicating.
    found = positive.join(wanted, same(positive, wanted, "", "w_", "total_amount", "w_total"), "left_semi")
    originals = found.select(*[F.col(k).alias(f"o_{k}") for k in keys], F.col("total_amount").alias("o_total")).distinct()
    cond = same(refunds, originals, "", "o_", "total_amount", "o_total")
    cond[-1] = refunds["total_amount"] == -originals["o_total"]
    joined = refunds.join(originals, cond, "left")
    return joined.select(PICKUP, DROPOFF, "pu_location_id", "do_location_id", "total_amount", F.col("o_total").isNotNull().alias("matched"))


def usable_for_fares(trips: DataFrame) -> DataFrame:
    """Valid trips with a positive total and a distance in (0, 100] miles."""
    t = valid_trips(trips)
    return t.filter((F.col("total_amount") > 0) & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100))


def taxi_fare_model(
    trips: DataFrame, model_path: str | None = None, train_last_day: int = 21, trees: int = 20, depth: int = 5
) -> DataFrame:
    """Fit a gradient-boosted tree model of the total from trip features.

    Features: distance, duration, pickup hour, weekday, rate code, passenger
    count and both zones. Trips picked up on days 1..train_last_day train the
    model, the rest test it. Returns one row: n_train, n_test, the test RMSE of
    predicting the mean training total, and the test RMSE of the model. The
    fitted pipeline is saved at `model_path` when one is given.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    t = usable_for_fares(trips).select(
        "total_amount", "trip_distance",
        (trip_seconds() / 60.0).alias("minutes"),
        hour_of(PICKUP).alias("hour"),
        F.dayofweek(PICKUP).alias("weekday"),
        F.coalesce(F.col("ratecode_id"), F.lit(-1)).alias("ratecode"),
        F.coalesce(F.col("passenger_count"), F.lit(-1)).alias("passengers"),
        F.col("pu_location_id").alias("pu"), F.col("do_location_id").alias("do"),
        (F.dayofmonth(PICKUP) <= train_last_day).alias("train"),
    )
    features = ["trip_distance", "minutes", "hour", "weekday", "ratecode", "passengers", "pu", "do"]
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(labelCol="total_amount", featuresCol="features", maxDepth=depth, maxIter=trees, seed=11)
    train, test = t.filter("train"), t.filter(~F.col("train"))
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    mean_train = train.agg(F.avg("total_amount")).scalar()
    scored = model.transform(test)
    return scored.agg(
        F.lit(train.count()).cast("bigint").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg((F.col("total_amount") - mean_train) ** 2)).alias("rmse_baseline"),
        F.sqrt(F.avg((F.col("total_amount") - F.col("prediction")) ** 2)).alias("rmse_model"),
    )


def run_validate_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_taxi_trips(_trips(spark, data_dir))


def run_hourly_taxi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_taxi_totals(_trips(spark, data_dir))


def run_daily_taxi_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_taxi_revenue(_trips(spark, data_dir))


def run_zone_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_hourly_stats(_trips(spark, data_dir))


def run_tip_rate_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_rate_by_payment(_trips(spark, data_dir))


def run_trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_duration_quantiles(_trips(spark, data_dir))


def run_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_routes(_trips(spark, data_dir))


def run_taxi_refund_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxi_refund_pairs(_trips(spark, data_dir))


def run_taxi_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.workspace import scratch_path

    return taxi_fare_model(_trips(spark, data_dir), model_path=scratch_path(spark, "taxi-fare-model"))


# --- SQL of the same results, for DuckDB over the same tables ------------------------------

_SQL_VALID = """
  tpep_pickup_datetime IS NOT NULL
  AND tpep_pickup_datetime >= TIMESTAMP '2019-03-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2019-04-01 00:00:00'
  AND tpep_dropoff_datetime >= tpep_pickup_datetime
"""

HOURLY_TAXI_TOTALS_SQL = """
SELECT hour(tpep_pickup_datetime)::INTEGER AS hour, sum(total_amount) AS total
FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1 ORDER BY total, hour
"""

VALIDATE_TAXI_TRIPS_SQL = f"SELECT * FROM taxi_trips WHERE {_SQL_VALID}"

DAILY_TAXI_REVENUE_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, count(*)::BIGINT AS trips, sum(total_amount) AS revenue,
       count(*) FILTER (WHERE total_amount < 0)::BIGINT AS refunds
FROM taxi_trips WHERE {_SQL_VALID} GROUP BY 1
"""

ZONE_HOURLY_STATS_SQL = f"""
SELECT pu_location_id, hour(tpep_pickup_datetime)::INTEGER AS hour, count(*)::BIGINT AS trips,
       avg(trip_distance) AS mean_distance, avg(total_amount) AS mean_total
FROM taxi_trips WHERE {_SQL_VALID} GROUP BY 1, 2
"""

TIP_RATE_BY_PAYMENT_SQL = f"""
SELECT payment_type, count(*)::BIGINT AS trips, sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM taxi_trips WHERE {_SQL_VALID} AND fare_amount > 0 GROUP BY 1
"""

BUSIEST_ROUTES_SQL = f"""
SELECT row_number() OVER (ORDER BY trips DESC, pu_location_id, do_location_id)::INTEGER AS rank, *
FROM (SELECT pu_location_id, do_location_id, count(*)::BIGINT AS trips, avg(total_amount) AS mean_total
      FROM taxi_trips WHERE {_SQL_VALID} GROUP BY 1, 2)
ORDER BY rank LIMIT 20
"""

TAXI_REFUND_PAIRS_SQL = """
SELECT r.tpep_pickup_datetime, r.tpep_dropoff_datetime, r.pu_location_id, r.do_location_id, r.total_amount,
       EXISTS (SELECT 1 FROM taxi_trips o
               WHERE o.vendor_id IS NOT DISTINCT FROM r.vendor_id
                 AND o.tpep_pickup_datetime = r.tpep_pickup_datetime
                 AND o.tpep_dropoff_datetime = r.tpep_dropoff_datetime
                 AND o.pu_location_id = r.pu_location_id AND o.do_location_id = r.do_location_id
                 AND o.trip_distance = r.trip_distance AND o.total_amount = -r.total_amount) AS matched
FROM taxi_trips r WHERE r.total_amount < 0
"""

PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH t AS (
  SELECT DISTINCT * FROM taxi_trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '{MONTH_START}' AND tpep_pickup_datetime < TIMESTAMP '{MONTH_END}'
    AND tpep_dropoff_datetime > tpep_pickup_datetime AND NOT coalesce(total_amount < 0, false)),
m AS (SELECT tpep_pickup_datetime AS moment FROM t UNION
      SELECT unnest(generate_series(TIMESTAMP '{MONTH_START}', TIMESTAMP '{MONTH_END}' - INTERVAL 1 HOUR, INTERVAL 1 HOUR))),
n AS (SELECT moment, count(tpep_pickup_datetime)::BIGINT AS level
      FROM m LEFT JOIN t ON tpep_pickup_datetime <= moment AND moment < tpep_dropoff_datetime GROUP BY moment)
SELECT date_trunc('hour', moment) AS hour_start, max(level) AS peak, arg_min(moment, (-level, moment)) AS peak_at FROM n GROUP BY 1
"""
