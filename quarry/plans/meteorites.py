"""Jobs over semicolon-separated specimen-landing files.

Input is a table of raw lines (`line_id`, `file_name`, `line_no`, `value`) of
files with the header
`name;id;nametype;recclass;mass (g);fall;year;reclat;reclong;GeoLocation`.
A double-quoted field may hold the separator.

`load_meteorite_file` makes the typed table; `class_mean_mass` reads the raw
lines itself and checks only the class and mass fields.

The `run_*` functions take a folder holding `meteorite_lines.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import with_columns_once
from quarry.functions.fields import parse_decimal, parse_long, split_quoted
from quarry.functions.text import drop_trailing_cr, is_blank, strip_white_space
from quarry.operators.rank import top_k_per_group
from quarry.sources.readers import read_table
from quarry.workspace import cut_lineage

HEADER_PREFIX = "name;id;"
FIELDS = ["name", "id", "nametype", "recclass", "mass", "fall", "year", "reclat", "reclong", "geolocation"]
# A year written YYYY, or as MM/DD/YYYY hh:mm:ss AM|PM.
YEAR_PATTERN = r"^(\d{4})$|^\d{2}/\d{2}/(\d{4}) \d{2}:\d{2}:\d{2} (AM|PM)$"
LAST_YEAR = 2025
EARTH_KM = 6371.0
#: Sides of the cubes in which neighbours are searched, in radii of the globe; the last holds all of it.
CUBE_SIDES = [2.0**-n for n in (12, 10, 8, 6, 4, 2, 0)] + [2.0]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meteorite_lines")


def _data_lines(lines: DataFrame) -> DataFrame:
    """Lines without header and blank lines, trailing CR removed, fields split."""
    v = drop_trailing_cr("value")
    t = lines.select("file_name", "line_no", "value", v.alias("_v"))
    t = t.filter(~F.col("_v").startswith(HEADER_PREFIX) & ~is_blank("_v"))
    return t.withColumn("_f", split_quoted("_v", ";"))


def _year(col):
    y = F.coalesce(
        F.nullif(F.regexp_extract(col, YEAR_PATTERN, 1), F.lit("")),
        F.nullif(F.regexp_extract(col, YEAR_PATTERN, 2), F.lit("")),
    )
    return y.cast("int")


def split_meteorite_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected): typed specimens and quarantined lines with a reason."""
    t = _data_lines(lines)
    f = {name: F.get(F.col("_f"), i) for i, name in enumerate(FIELDS)}

    def optional(name, parsed):
        raw = f[name]
        return F.when(is_blank(raw), F.lit(None)).otherwise(parsed(raw))

    typed = {
        "id": parse_long(f["id"]),
        "mass_g": optional("mass", parse_decimal),
        "year": optional("year", _year),
        "reclat": optional("reclat", parse_decimal),
        "reclong": optional("reclong", parse_decimal),
    }
    bad = {
        "mass_g": ~is_blank(f["mass"]),
        "year": ~is_blank(f["year"]),
        "reclat": ~is_blank(f["reclat"]),
        "reclong": ~is_blank(f["reclong"]),
    }
    t = t.select(
        "file_name", "line_no", "value", "_f", F.size("_f").alias("_n"),
        f["name"].alias("name"), f["nametype"].alias("nametype"), f["recclass"].alias("recclass"), f["fall"].alias("fall"),
    )
    t = with_columns_once(t, {**typed, **{f"_given_{n}": c for n, c in bad.items()}})
    reason = F.when(F.col("_n") != len(FIELDS), "field_count").when(F.col("id").isNull(), "bad_id")
    for n in bad:
        reason = reason.when(F.col(f"_given_{n}") & F.col(n).isNull(), f"bad_{n.removesuffix('_g')}")
    t = t.withColumn("reason", reason)
    rows = t.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", "name", "id", "nametype", "recclass", "mass_g", "fall", "year", "reclat", "reclong"
    )
    rejected = t.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")
    return rows, rejected


def load_meteorite_file(lines: DataFrame) -> DataFrame:
    """Typed specimen table, one row per parsing line."""
    return split_meteorite_lines(lines)[0]


def _class(col="recclass"):
    """Class with surrounding white space removed; NULL when nothing is left."""
    c = strip_white_space(col)
    return F.when(c != "", c)


def class_mean_mass(lines: DataFrame) -> DataFrame:
    """(class, mean, n) from the raw lines, ascending by class.

    Lines need at least 5 fields; a blank mass is skipped, zero counts, and a
    mass that is not a plain dot decimal is malformed and dropped.
    """
    t = _data_lines(lines).filter(F.size("_f") >= 5)
    mass_text = strip_white_space(F.get(F.col("_f"), 4))
    t = t.select(_class(F.get(F.col("_f"), 3)).alias("class"), parse_decimal(mass_text).alias("mass"))
    agg = t.filter(F.col("mass").isNotNull()).groupBy("class").agg(
        F.avg("mass").alias("mean"), F.count(F.lit(1)).alias("n")
    )
    return agg.orderBy(F.col("class").asc_nulls_first())


def meteorite_counts_by_decade(rows: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """(decade, fall, n) for specimens with a year up to `last_year`."""
    r = rows.filter(F.col("year").isNotNull() & (F.col("year") <= last_year))
    decade = (F.col("year") - F.pmod(F.col("year"), F.lit(10))).cast("int")
    return r.groupBy(decade.alias("decade"), "fall").agg(F.count(F.lit(1)).alias("n"))


def heaviest_per_class(rows: DataFrame, k: int = 3) -> DataFrame:
    """The k heaviest specimens of each trimmed class; ties by id, file, line."""
    r = rows.filter(F.col("mass_g").isNotNull()).withColumn("class", _class())
    order = [F.col("mass_g").desc(), F.col("id").asc(), F.col("file_name").asc(), F.col("line_no").asc()]
    best = top_k_per_group(r, ["class"], order, k)
    return best.select("class", "rank", "id", "name", "mass_g")


def class_mass_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of mass per trimmed class."""
    r = rows.filter(F.col("mass_g").isNotNull()).withColumn("class", _class())
    q = F.percentile_approx("mass_g", [0.5, 0.9], accuracy)
    agg = r.groupBy("class").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("class", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def _located(rows: DataFrame) -> DataFrame:
    """Rows with a usable position: both coordinates, in range, not both 0."""
    lat, lon = F.col("reclat"), F.col("reclong")
    ok = lat.isNotNull() & lon.isNotNull() & ~((lat == 0.0) & (lon == 0.0)) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    return rows.filter(ok)


def meteorite_grid_counts(rows: DataFrame, cell_degrees: int = 10) -> DataFrame:
    """(lat_cell, lon_cell, n, fell, total_mass) per cell of `cell_degrees` degrees."""
    r = _located(rows)
    cell = lambda c: (F.floor(F.col(c) / cell_degrees) * cell_degrees).cast("int")
    return r.groupBy(cell("reclat").alias("lat_cell"), cell("reclong").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("fall") == "Fell", 1)).alias("fell"),
        F.coalesce(F.sum("mass_g"), F.lit(0.0)).alias("total_mass"),
    )


def _places_nearby(places: DataFrame) -> DataFrame:
    """(class, lat, lon, other, km): for each of the distinct `places` (class, lat, lon, first) the nearest other one of its class.

    Places are laid into cubes around the globe. Those without a neighbour within a
    cube's side are searched again in larger cubes. They lie so far apart that only a few
    of them can meet any other place, so the work grows with the number of places.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    places = cut_lineage(places.select("*", *(value.alias(name) for name, value in point.items())))
    left, found = places, None
    for side in CUBE_SIDES:
        cubes = [F.floor(F.col(axis) / side).cast("int") for axis in point]
        around = [cube + (F.col("nth") / 3**i).cast("int") % 3 - 1 for i, cube in enumerate(cubes)]
        asked = left.select("class", F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon"), *point, F.explode(F.sequence(F.lit(0), F.lit(26))).alias("nth"))
        asked = asked.select("class", "from_lat", "from_lon", F.array(*around).alias("cube"))
        near = asked.join(places.select("class", "lat", "lon", "first", F.array(*cubes).alias("cube")), ["class", "cube"]).filter("lat <> from_lat or lon <> from_lon")
        a, b = F.radians("from_lat"), F.radians("lat")
        half = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(F.col("lon") - F.col("from_lon")) / 2) ** 2
        chord = 2 * F.sqrt(F.least(half, F.lit(1.0)))
        best = near.groupBy("class", F.col("from_lat").alias("lat"), F.col("from_lon").alias("lon")).agg(F.min(F.struct(chord.alias("chord"), "first")).alias("best"))
        best = cut_lineage(best.filter(F.col("best.chord") <= side))
        found = best if found is None else found.union(best)
        left = cut_lineage(left.join(best, ["class", "lat", "lon"], "left_anti"))
        if left.isEmpty():
            break
    return found.select("class", "lat", "lon", F.col("best.first").alias("other"), (2 * EARTH_KM * F.asin(F.least(F.col("best.chord") / 2, F.lit(1.0)))).alias("km"))


def nearest_same_class(rows: DataFrame) -> DataFrame:
    """(file_name, line_no, class, near_file, near_line, distance_km): for each specimen the nearest other one of its class.

    Distances are those on a globe, so neighbours may lie across the date line or a
    pole. Rows without a usable place or class are left out, and so is a class's only specimen.
    """
    line = F.struct("file_name", "line_no")
    located = _located(rows).select(_class().alias("class"), F.col("reclat").alias("lat"), F.col("reclong").alias("lon"), line.alias("line")).filter("class is not null")
    # Adding zero makes -0.0 and 0.0 one place.
    located = located.withColumns({"lat": F.col("lat") + 0.0, "lon": F.col("lon") + 0.0})
    places = cut_lineage(located.groupBy("class", "lat", "lon").agg(F.min("line").alias("first"), F.max("line").alias("last")))
    alone = places.filter("first = last").select("class", "lat", "lon", "first")
    nearby = _places_nearby(places.select("class", "lat", "lon", "first"))
    known = located.join(places, ["class", "lat", "lon"]).join(nearby.join(alone.drop("first"), ["class", "lat", "lon"], "left_semi"), ["class", "lat", "lon"], "left")
    same_place = F.when(F.col("first") != F.col("last"), F.when(F.col("line") == F.col("first"), F.col("last")).otherwise(F.col("first")))
    out = known.select("line", "class", F.coalesce(same_place, "other").alias("near"), F.when(same_place.isNotNull(), F.lit(0.0)).otherwise(F.col("km")).alias("distance_km"))
    return out.filter("near is not null").select(
        "line.file_name", "line.line_no", "class", F.col("near.file_name").alias("near_file"), F.col("near.line_no").alias("near_line"), "distance_km"
    )


def meteorite_location_clusters(rows: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Group find locations into k clusters with k-means on points of the unit sphere.

    Latitude and longitude become 3-D unit vectors, so distances follow the
    globe and longitude wraps around. One row per cluster: its number, its
    size, and the latitude and longitude of its centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    r = _located(rows)
    lat, lon = F.radians("reclat"), F.radians("reclong")
    pts = r.select(
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vec)
    assigned = model.transform(vec)
    agg = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y"), F.avg("z").alias("z")
    )
    return agg.select(
        F.col("cluster").cast("int"), "n",
        F.degrees(F.atan2("z", F.sqrt(F.col("x") ** 2 + F.col("y") ** 2))).alias("center_lat"),
        F.degrees(F.atan2("y", "x")).alias("center_lon"),
    )


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_meteorite_file(_lines(spark, data_dir))


def run_load_meteorite_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir)


def run_class_mean_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_mean_mass(_lines(spark, data_dir))


def run_meteorite_counts_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return meteorite_counts_by_decade(_rows(spark, data_dir))


def run_heaviest_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return heaviest_per_class(_rows(spark, data_dir))


def run_class_mass_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_mass_quantiles(_rows(spark, data_dir))


def run_meteorite_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return meteorite_grid_counts(_rows(spark, data_dir))


def run_nearest_same_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_same_class(_rows(spark, data_dir))


def run_meteorite_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return meteorite_location_clusters(_rows(spark, data_dir))
