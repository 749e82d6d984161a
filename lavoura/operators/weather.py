"""Weather rollups: hour to station-day, station-day to month, trailing windows.

The daily rollup shuffles the hourly rows once, hashed on the station-day
key. Removing repeated loads and the rollup itself both group by supersets
of that key, so Spark plans them inside the same stage with no further
exchange. Station-days hold about 24 rows, so no key is hot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lavoura.functions.columns import (
    direction_from_sums,
    first_by,
    month_index,
    sum0,
    without_sentinel,
)
from lavoura.schemas import (
    DAILY_COLUMNS,
    DAILY_FIRST,
    DAILY_MAXIMA,
    DAILY_MEANS,
    DAILY_MINIMA,
    DAILY_SUMS,
    HOURLY_COLUMNS,
    MEASURES,
    SENTINEL,
)

DAY_KEY = ["data", "estacao", "codigo"]
# Hourly rows that one task compares. It keeps them all, with every column, at about a kilobyte each.
TASK_ROWS = 250_000


def within_years(df: DataFrame, first_year: int | None, last_year: int | None,
                 date_col: str = "data") -> DataFrame:
    """Rows whose date falls in an inclusive range of years.

    Written as date bounds so the Parquet reader can skip row groups.
    """
    if first_year is not None:
        df = df.where(F.col(date_col) >= F.lit(dt.date(first_year, 1, 1)))
    if last_year is not None:
        df = df.where(F.col(date_col) <= F.lit(dt.date(last_year, 12, 31)))
    return df


def clustered(hours: DataFrame, keys: list[str]) -> DataFrame:
    """``hours`` hash-partitioned on ``keys``, into parts of a bounded size if there are many rows.

    With the session's number of parts, the memory of a task would grow with the table.
    """
    parts = hours.count() // TASK_ROWS
    if parts > hours.sparkSession.sparkContext.defaultParallelism:
        return hours.repartition(parts, *keys)
    return hours.repartition(*keys)


def distinct_loads(hours: DataFrame, cluster_on: list[str] | None = None) -> DataFrame:
    """Hourly rows equal in every column but ``id`` kept once.

    When ``cluster_on`` is given, rows are first hash-partitioned on those
    columns, so a later aggregation on them reuses the same partitioning.
    """
    value_cols = [c for c in HOURLY_COLUMNS if c != "id" and c in hours.columns]
    df = hours.select(*value_cols)
    if cluster_on:
        df = clustered(df, cluster_on)
    return df.dropDuplicates(value_cols)


def daily_weather(hours: DataFrame, first_year: int | None = None,
                  last_year: int | None = None) -> DataFrame:
    """One row per station and day.

    Repeated loads count once and the failed-sensor value -9999.0 is null
    in every double column. Rain and radiation are summed (0.0 when all
    are null); pressure, temperatures, humidity and wind speed averaged;
    the ``_max`` and ``_min`` measures and gusts take the extreme. Wind
    direction is the direction of the summed unit vectors, in [0, 360).
    Founding date and coordinates are the non-null value at the earliest
    hour having one.
    """
    rows = distinct_loads(within_years(hours, first_year, last_year), DAY_KEY)
    doubles = set(MEASURES) | {"latitude", "longitude", "altitude"}
    clean = rows.select(*[
        without_sentinel(c).alias(c) if c in doubles else F.col(c) for c in rows.columns])
    rad = F.radians("vento_dir")
    aggs = (
        [sum0(c).alias(c) for c in DAILY_SUMS]
        + [F.avg(c).alias(c) for c in DAILY_MEANS]
        + [F.max(c).alias(c) for c in DAILY_MAXIMA]
        + [F.min(c).alias(c) for c in DAILY_MINIMA]
        + [first_by(c, "hora").alias(c) for c in DAILY_FIRST]
        + [F.sum(F.sin(rad)).alias("_sin"), F.sum(F.cos(rad)).alias("_cos")]
    )
    daily = clean.groupBy(*DAY_KEY).agg(*aggs)
    daily = daily.withColumn("vento_dir", direction_from_sums(F.col("_sin"), F.col("_cos")))
    return daily.select(*DAILY_COLUMNS)


def daily_backfill(hours: DataFrame, location: str, first_year: int = 2000,
                   last_year: int = 2024) -> None:
    """Store the daily rollup of a range of years, partitioned by year.

    Only the year partitions that have rows are replaced (dynamic partition
    overwrite), so rerunning the same years leaves the table unchanged and
    other years are untouched.
    """
    daily = daily_weather(hours, first_year, last_year).withColumn(
        "ano", F.year("data").cast("int"))
    (daily.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("ano").parquet(location))


def monthly_weather(daily: DataFrame) -> DataFrame:
    """State-wide monthly indicators over all station-days of each month."""
    return daily.groupBy(F.year("data").cast("int").alias("ano"),
                         F.month("data").cast("int").alias("mes")).agg(
        sum0("precipitacao").alias("precipitacao_total_dias"),
        F.avg("precipitacao").alias("precipitacao_media_uf"),
        F.avg("pressao").alias("pressao_media"),
        F.avg("radiacao").alias("radiacao_media"),
        F.avg("temp_bulbo_seco").alias("temperatura_media"),
        F.avg("umidade").alias("umidade_media"),
        F.avg("vento_vel").alias("vento_vel_media"))


TRAILING_MEANS = ["pressao", "radiacao", "temp_bulbo_seco", "umidade", "vento_vel"]


def _monthly_partials(daily: DataFrame) -> DataFrame:
    """Per month: rain sum, station-day count, and sums and counts for means."""
    m = month_index(F.year("data"), F.month("data")).alias("_m")
    aggs = [sum0("precipitacao").alias("_rain"), F.count(F.lit(1)).alias("_days")]
    for c in TRAILING_MEANS:
        aggs += [F.sum(c).alias(f"_s_{c}"), F.count(c).alias(f"_n_{c}")]
    return daily.groupBy(m).agg(*aggs)


def trailing_weather(harvest: DataFrame, daily: DataFrame, months: int = 4) -> DataFrame:
    """Weather over the ``months`` calendar months before each harvest month of a crop.

    Each distinct crop-month expands to the month indices of its window and
    joins the monthly partial sums on the month index; the partials hold
    one row per month, a table bounded by the time span rather than by the
    data, so it is broadcast. No row when the window has no station-day or
    starts in a year before the first year of weather.
    """
    partials = _monthly_partials(daily).withColumn(
        "_first", F.min("_m").over(Window.partitionBy()))
    hm = (harvest.where(F.col("produto").isNotNull() & F.col("nrAno").isNotNull()
                        & F.col("nrMes").isNotNull())
          .select("produto", "nrAno", "nrMes").distinct()
          .withColumn("_hm", month_index("nrAno", "nrMes")))
    windows = hm.withColumn("_m", F.explode(F.sequence(F.col("_hm") - months,
                                                       F.col("_hm") - 1)))
    joined = windows.join(F.broadcast(partials), "_m").where(
        F.floor((F.col("_hm") - months) / 12) >= F.floor(F.col("_first") / 12))
    aggs = [F.sum("_rain").alias("precipitacao")]
    for c in TRAILING_MEANS:
        aggs.append(F.try_divide(F.sum(f"_s_{c}"), F.sum(f"_n_{c}")).alias(c))
    out = joined.groupBy("produto", "nrAno", "nrMes").agg(*aggs)
    return out.select("produto", "nrAno", "nrMes", "precipitacao", *TRAILING_MEANS)


def station_data_quality(hours: DataFrame) -> DataFrame:
    """Per station and year: rows, repeated rows, covered days and hours,
    failed-sensor cells and null cells among the 17 measures.

    Rows are hash-partitioned once on (station, day); collapsing repeated
    rows, counting hours and counting days all group by supersets of that
    key and stay in the same stage. Only the final per-year step, one row
    per station-day, shuffles again.
    """
    value_cols = [c for c in HOURLY_COLUMNS if c != "id"]
    sentinels = sum(F.when(F.col(c) == SENTINEL, 1).otherwise(0) for c in MEASURES)
    nulls = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c in MEASURES)
    per_row = (clustered(hours.select(*value_cols), ["estacao", "data"])
               .groupBy(*value_cols)
               .agg(F.count(F.lit(1)).alias("_mult"))
               .withColumn("_sent", sentinels * F.col("_mult"))
               .withColumn("_null", nulls * F.col("_mult")))
    per_hour = per_row.groupBy("estacao", "data", "hora").agg(
        F.sum("_mult").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.sum("_sent").alias("_sent"), F.sum("_null").alias("_null"))
    per_day = per_hour.groupBy("estacao", "data").agg(
        F.sum("_rows").alias("_rows"), F.sum("_distinct").alias("_distinct"),
        F.count(F.lit(1)).alias("_hours"),
        F.sum("_sent").alias("_sent"), F.sum("_null").alias("_null"))
    return per_day.groupBy("estacao", F.year("data").cast("int").alias("ano")).agg(
        F.sum("_rows").cast("bigint").alias("linhas"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("repetidas"),
        F.count(F.lit(1)).cast("bigint").alias("dias"),
        F.sum("_hours").cast("bigint").alias("horas"),
        F.sum("_sent").cast("bigint").alias("sentinelas"),
        F.sum("_null").cast("bigint").alias("nulos"))


def hourly_dedupe(hours: DataFrame) -> DataFrame:
    """One row per group of rows equal in every column but ``id``: the first load.

    Grouping treats nulls as equal, so a null code and a filled one stay
    apart. Partial aggregation collapses repeats before the shuffle.
    """
    value_cols = [c for c in HOURLY_COLUMNS if c != "id"]
    kept = hours.groupBy(*value_cols).agg(F.min("id").alias("id"))
    return kept.select(*HOURLY_COLUMNS)


_MEASURE_LIST = ", ".join(MEASURES)


def _nullify(c: str) -> str:
    return f"CASE WHEN {c} = -9999.0 THEN NULL ELSE {c} END AS {c}"


# DuckDB SQL for the station-day rollup over all years.
DAILY_BACKFILL_SQL = f"""
WITH d AS (
  SELECT DISTINCT data, hora, data_fundacao, {_MEASURE_LIST}, estacao, codigo,
         latitude, longitude, altitude, uf, regiao
  FROM station_hours),
c AS (
  SELECT data, hora, data_fundacao, estacao, codigo,
         {", ".join(_nullify(c) for c in MEASURES + ["latitude", "longitude", "altitude"])}
  FROM d),
a AS (
  SELECT data, estacao, codigo,
         min(CASE WHEN data_fundacao IS NOT NULL THEN {{'o': hora, 'v': data_fundacao}} END).v
           AS data_fundacao,
         coalesce(sum(precipitacao), 0.0) AS precipitacao,
         avg(pressao) AS pressao, max(pressao_max) AS pressao_max,
         min(pressao_min) AS pressao_min,
         coalesce(sum(radiacao), 0.0) AS radiacao,
         avg(temp_bulbo_seco) AS temp_bulbo_seco, avg(temp_orvalho) AS temp_orvalho,
         max(temp_max_ant) AS temp_max_ant, min(temp_min_ant) AS temp_min_ant,
         max(orvalho_max_ant) AS orvalho_max_ant, min(orvalho_min_ant) AS orvalho_min_ant,
         max(umidade_max_ant) AS umidade_max_ant, min(umidade_min_ant) AS umidade_min_ant,
         avg(umidade) AS umidade,
         sum(sin(radians(vento_dir))) AS s, sum(cos(radians(vento_dir))) AS c,
         max(vento_rajada) AS vento_rajada, avg(vento_vel) AS vento_vel,
         min(CASE WHEN latitude IS NOT NULL THEN {{'o': hora, 'v': latitude}} END).v AS latitude,
         min(CASE WHEN longitude IS NOT NULL THEN {{'o': hora, 'v': longitude}} END).v
           AS longitude,
         min(CASE WHEN altitude IS NOT NULL THEN {{'o': hora, 'v': altitude}} END).v AS altitude
  FROM c GROUP BY data, estacao, codigo)
SELECT data, estacao, codigo, data_fundacao, precipitacao, pressao, pressao_max, pressao_min,
       radiacao, temp_bulbo_seco, temp_orvalho, temp_max_ant, temp_min_ant, orvalho_max_ant,
       orvalho_min_ant, umidade_max_ant, umidade_min_ant, umidade,
       CASE WHEN s IS NULL THEN NULL
            WHEN degrees(atan2(s, c)) >= 0.0 THEN degrees(atan2(s, c))
            WHEN degrees(atan2(s, c)) + 360.0 < 360.0 THEN degrees(atan2(s, c)) + 360.0
            ELSE 0.0 END AS vento_dir,
       vento_rajada, vento_vel, latitude, longitude, altitude
FROM a
"""

MONTHLY_WEATHER_SQL = f"""
WITH daily AS ({DAILY_BACKFILL_SQL})
SELECT year(data)::INTEGER AS ano, month(data)::INTEGER AS mes,
       coalesce(sum(precipitacao), 0.0) AS precipitacao_total_dias,
       avg(precipitacao) AS precipitacao_media_uf, avg(pressao) AS pressao_media,
       avg(radiacao) AS radiacao_media, avg(temp_bulbo_seco) AS temperatura_media,
       avg(umidade) AS umidade_media, avg(vento_vel) AS vento_vel_media
FROM daily GROUP BY 1, 2
"""

TRAILING_WEATHER_SQL = f"""
WITH daily AS ({DAILY_BACKFILL_SQL}),
w AS (SELECT year(data) * 12 + month(data) - 1 AS m, * FROM daily),
y0 AS (SELECT min(year(data)) AS y0 FROM daily),
h AS (SELECT DISTINCT produto, "nrAno", "nrMes", "nrAno" * 12 + "nrMes" - 1 AS hm
      FROM harvest_reports
      WHERE produto IS NOT NULL AND "nrAno" IS NOT NULL AND "nrMes" IS NOT NULL)
SELECT produto, "nrAno", "nrMes",
       coalesce(sum(precipitacao), 0.0) AS precipitacao, avg(pressao) AS pressao,
       avg(radiacao) AS radiacao, avg(temp_bulbo_seco) AS temp_bulbo_seco,
       avg(umidade) AS umidade, avg(vento_vel) AS vento_vel
FROM h, y0
JOIN w ON w.m BETWEEN h.hm - 4 AND h.hm - 1
WHERE floor((h.hm - 4) / 12) >= y0.y0
GROUP BY produto, "nrAno", "nrMes"
"""

HOURLY_DEDUPE_SQL = f"""
SELECT min(id) AS id, data, hora, data_fundacao, {_MEASURE_LIST}, estacao, codigo,
       latitude, longitude, altitude, uf, regiao
FROM station_hours
GROUP BY ALL
"""

STATION_DATA_QUALITY_SQL = f"""
WITH r AS (
  SELECT estacao, year(data)::INTEGER AS ano, data, hora, count(*) AS mult,
         sum({" + ".join(f"(CASE WHEN {c} = -9999.0 THEN 1 ELSE 0 END)" for c in MEASURES)})
           AS sent,
         sum({" + ".join(f"(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)" for c in MEASURES)})
           AS nul
  FROM station_hours
  GROUP BY data, hora, data_fundacao, {_MEASURE_LIST}, estacao, codigo, latitude, longitude,
           altitude, uf, regiao)
SELECT estacao, ano, sum(mult)::BIGINT AS linhas, (sum(mult) - count(*))::BIGINT AS repetidas,
       count(DISTINCT data) AS dias, count(DISTINCT (data, hora)) AS horas,
       sum(sent)::BIGINT AS sentinelas, sum(nul)::BIGINT AS nulos
FROM r GROUP BY estacao, ano
"""
