"""Weather of each municipality from the nearest station that reported that month.

Places are points on the unit sphere in space, sorted into cubes. Every station within one
cube side of a place lies in the 27 cubes around it, so the nearest one found there is the
nearest of all if it is no further than that. Only places without such a station look
again, in cubes four times as large; the last cubes hold the whole sphere. So the join
is on equal keys throughout and no place meets all stations unless none is near.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lavoura.functions.columns import sum0
from lavoura.lineage import stored
from lavoura.operators.harvest import HARVEST_CLEANUP_SQL
from lavoura.operators.weather import DAILY_BACKFILL_SQL, TRAILING_MEANS

EARTH_KM = 6371.0
# Cube sides as a part of the Earth's radius: about 100, 400, 1600 and 6400 km, then everything.
SIDES = [2.0**-6, 2.0**-4, 2.0**-2, 1.0, 4.0]
LOCAL_COLUMNS = ["id", "produto", "codigo_ibge", "nrAno", "nrMes", "producao", "nrProdutividade",
                 "codigo", "distancia_km", "dias", "precipitacao", *TRAILING_MEANS]


def station_months(daily: DataFrame) -> DataFrame:
    """Each placed station's weather by month: days, total rain and the means of other measures."""
    month = daily.where("codigo is not null").groupBy(
        "codigo", F.year("data").alias("nrAno"), F.month("data").alias("nrMes")).agg(
        F.count(F.lit(1)).alias("dias"), sum0("precipitacao").alias("precipitacao"),
        *[F.avg(c).alias(c) for c in TRAILING_MEANS],
        F.min(F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                     F.struct("data", "estacao", "latitude", "longitude"))).alias("_place"))
    month = stored(month, "station-months")
    places = month.groupBy("codigo").agg(F.min("_place").alias("_place")).where(
        "_place is not null").select("codigo", "_place.latitude", "_place.longitude")
    return month.drop("_place").join(places, "codigo")


def _cube(side: float) -> list[Column]:
    """The cube of a row's latitude and longitude along each axis."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(p / side).alias(f"_{axis}") for axis, p in zip("xyz", point)]


def nearest_reporting(places: DataFrame, stations: DataFrame) -> DataFrame:
    """The nearest station of the same month for every row of ``places``.

    Both have ``nrAno``, ``nrMes``, ``latitude`` and ``longitude``. ``places`` is told apart by
    ``codigo_ibge`` and month, ``stations`` by ``codigo`` and month. Equal distances go to the
    first ``codigo``; places in months without a station have no row.
    """
    key = ["codigo_ibge", "nrAno", "nrMes"]
    other = stations.select("codigo", "nrAno", "nrMes", F.col("latitude").alias("_lat"),
                            F.col("longitude").alias("_lon"), "latitude", "longitude")
    open_ = places.select(*key, "latitude", "longitude").join(
        stations.select("nrAno", "nrMes").distinct(), ["nrAno", "nrMes"], "left_semi")
    half = F.pow(F.sin(F.radians(F.col("_lat") - F.col("latitude")) / 2), 2) + F.cos(
        F.radians("latitude")) * F.cos(F.radians("_lat")) * F.pow(
        F.sin(F.radians(F.col("_lon") - F.col("longitude")) / 2), 2)
    found = None
    for side in SIDES:
        around = open_.select("*", *_cube(side))
        for axis in ("_x", "_y", "_z"):
            around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + i for i in (-1, 0, 1)])))
        near = around.join(other.select("codigo", "nrAno", "nrMes", "_lat", "_lon", *_cube(side)),
                           ["nrAno", "nrMes", "_x", "_y", "_z"]).withColumn(
            "_half", F.sqrt(F.least(half, F.lit(1.0))))
        best = near.groupBy(*key).agg(F.min(F.struct("_half", "codigo")).alias("_best"))
        # Twice the half is the straight distance to the station.
        sure = stored(best.where(F.col("_best._half") * 2 <= side * (1 - 1e-9)).select(
            *key, "_best.codigo", (2 * EARTH_KM * F.asin("_best._half")).alias("distancia_km")),
            "nearest")
        found = sure if found is None else found.union(sure)
        open_ = stored(open_.join(sure, key, "left_anti"), "unplaced")
        if open_.isEmpty():
            break
    return found


def local_weather_base(clean: DataFrame, gazetteer: DataFrame, daily: DataFrame) -> DataFrame:
    """Harvest reports with their municipality's weather in the report's month.

    ``clean`` holds the rows of ``harvest_cleanup``, ``daily`` station-days. A station is a
    ``codigo``, placed where its earliest day with coordinates says. Reports without a placed
    municipality, and those of months in which no station reported, have no row.
    """
    stations = stored(station_months(daily), "placed-months")
    placed = gazetteer.dropna(subset=["latitude", "longitude"]).select(
        "codigo_ibge", "latitude", "longitude")
    wanted = clean.select("codigo_ibge", "nrAno", "nrMes").distinct().join(placed, "codigo_ibge")
    nearest = nearest_reporting(stored(wanted, "reported-months"), stations)
    weather = nearest.join(stations.drop("latitude", "longitude"), ["codigo", "nrAno", "nrMes"])
    return clean.join(weather, ["codigo_ibge", "nrAno", "nrMes"]).select(*LOCAL_COLUMNS)


LOCAL_WEATHER_BASE_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_BACKFILL_SQL}) WHERE codigo IS NOT NULL),
place AS (SELECT codigo, latitude AS slat, longitude AS slon FROM d
          WHERE latitude IS NOT NULL AND longitude IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY data, estacao) = 1),
month AS (SELECT codigo, year(data) AS nrAno, month(data) AS nrMes, count(*) AS dias,
                 sum(precipitacao) AS precipitacao,
                 {", ".join(f"avg({c}) AS {c}" for c in TRAILING_MEANS)}
          FROM d GROUP BY ALL),
pairs AS (
  SELECT h.id, h.produto, h.codigo_ibge, h.nrAno, h.nrMes, h.producao, h.nrProdutividade, m.codigo,
         2 * {EARTH_KM} * asin(sqrt(least(1, pow(sin(radians(slat - g.latitude) / 2), 2)
           + cos(radians(g.latitude)) * cos(radians(slat))
           * pow(sin(radians(slon - g.longitude) / 2), 2)))) AS distancia_km,
         m.* EXCLUDE (codigo, nrAno, nrMes)
  FROM ({HARVEST_CLEANUP_SQL}) h JOIN gazetteer g USING (codigo_ibge)
  JOIN month m ON m.nrAno = h.nrAno AND m.nrMes = h.nrMes JOIN place p ON p.codigo = m.codigo
  WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL)
SELECT {", ".join(LOCAL_COLUMNS)} FROM pairs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distancia_km, codigo) = 1
"""
