"""Rural-credit and policy-rate sources: provider rows to typed tables.

The provider files arrive as text; every field is read as a string and
cast explicitly, so a file never changes the table's types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura.functions.columns import decimal_comma, or_fail
from lavoura.schemas import CREDIT_AMOUNTS, CREDIT_COLUMNS
from lavoura.sources.csv_files import named_columns, yearly_files
from lavoura.sources.tables import check_not_null, yearly_csv_export

CREDIT_REQUIRED = ["data", "municipio", "cod_munic_ibge"]


def credit_normalize(credit_raw: DataFrame, uf: str = "MG") -> DataFrame:
    """One state's credit records as the typed credit table.

    Keeps rows whose ``nomeUF`` equals ``uf`` exactly; exact repeats stay.
    ``data`` is the first day of the issue month; amounts and areas read a
    decimal comma as a point.
    """
    kept = credit_raw.where(F.col("nomeUF") == F.lit(uf))
    year = F.col("AnoEmissao").try_cast("int")
    month = F.col("MesEmissao").try_cast("int")
    return kept.select(
        F.when(month.between(1, 12), F.make_date(year, month, F.lit(1))).alias("data"),
        F.col("Municipio").alias("municipio"),
        F.col("codMunicIbge").try_cast("bigint").alias("cod_munic_ibge"),
        *[decimal_comma(src).alias(dst) for src, dst in CREDIT_AMOUNTS.items()],
    ).select(*CREDIT_COLUMNS)


def credit_ingest(spark: SparkSession, credit_raw: DataFrame, table_location: str,
                  csv_location: str, uf: str = "MG") -> DataFrame:
    """Append one state's credit to the credit table and export yearly CSVs.

    A null ``data``, ``municipio`` or ``cod_munic_ibge`` fails the job
    before anything is written. The append is one job, partitioned by
    year; the CSV export writes one file with a header per year that has
    rows.
    """
    typed = credit_normalize(credit_raw, uf)
    check_not_null(typed, CREDIT_REQUIRED)
    (typed.withColumn("ano", F.year("data")).write.mode("append")
     .partitionBy("ano").parquet(table_location))
    yearly_csv_export(typed, csv_location, F.year("data"))
    return spark.read.parquet(table_location)


def rate_normalize(rate_raw: DataFrame) -> DataFrame:
    """The published daily rate as ``(data DATE, valor DOUBLE)``.

    Dates are day first (``dd/MM/yyyy``); values use a decimal comma.
    """
    return rate_raw.select(
        F.to_date(F.col("data"), "d/M/yyyy").alias("data"),
        decimal_comma("valor").alias("valor"),
    )


def rate_ingest(spark: SparkSession, rate_raw: DataFrame, table_location: str,
                csv_location: str) -> DataFrame:
    """Write the typed rate table and one date-sorted CSV per year."""
    typed = rate_normalize(rate_raw)
    (typed.withColumn("ano", F.year("data")).repartition("ano")
     .sortWithinPartitions("data").write.mode("overwrite")
     .partitionBy("ano").parquet(table_location))
    yearly_csv_export(typed, csv_location, F.year("data"), sort_by=["data"])
    return spark.read.parquet(table_location).select("data", "valor")


def rate_series(rate_raw: DataFrame) -> DataFrame:
    """The typed rate rows in ascending date order, repeated rows included."""
    return rate_normalize(rate_raw).orderBy("data")


# DuckDB SQL stating the typed rate series.
RATE_INGEST_SQL = """
SELECT strptime(data, '%d/%m/%Y')::DATE AS data,
       TRY_CAST(replace(valor, ',', '.') AS DOUBLE) AS valor
FROM rate_raw
"""

# DuckDB SQL stating the typed credit table of MG.
CREDIT_INGEST_SQL = """
SELECT make_date(TRY_CAST("AnoEmissao" AS INTEGER), TRY_CAST("MesEmissao" AS INTEGER), 1)
         AS data,
       "Municipio" AS municipio,
       TRY_CAST("codMunicIbge" AS BIGINT) AS cod_munic_ibge,
       TRY_CAST(replace("VlCusteio", ',', '.') AS DOUBLE) AS vl_custeio,
       TRY_CAST(replace("VlInvestimento", ',', '.') AS DOUBLE) AS vl_investimento,
       TRY_CAST(replace("VlComercializacao", ',', '.') AS DOUBLE) AS vl_comercializacao,
       TRY_CAST(replace("VlIndustrializacao", ',', '.') AS DOUBLE) AS vl_industrializacao,
       TRY_CAST(replace("AreaCusteio", ',', '.') AS DOUBLE) AS area_custeio,
       TRY_CAST(replace("AreaInvestimento", ',', '.') AS DOUBLE) AS area_investimento
FROM credit_raw
WHERE "nomeUF" = 'MG'
"""


CREDIT_RAW_COLUMNS = ["nomeUF", "Municipio", "codMunicIbge", "AnoEmissao", "MesEmissao",
                      "VlCusteio", "VlInvestimento", "VlComercializacao", "VlIndustrializacao",
                      "AreaCusteio", "AreaInvestimento", "cdPrograma", "Atividade"]


def read_credit_csv(spark: SparkSession, path: str) -> DataFrame:
    """Provider credit files with the same header, every field text."""
    return named_columns(spark, path, CREDIT_RAW_COLUMNS)


def read_credit_years(spark: SparkSession, path: str, first_year: int = 2013,
                      last_year: int = 2024) -> DataFrame:
    """The provider's yearly credit files, whatever the order of their columns.

    ``path`` has ``{year}`` in place of the year; years without a file are logged and skipped.
    """
    return yearly_files(spark, path, CREDIT_RAW_COLUMNS, first_year, last_year)


def read_rate_provider_csv(spark: SparkSession, path: str) -> DataFrame:
    """The provider's ';'-separated rate series, with day-first dates, as text."""
    return (spark.read.option("header", True).option("sep", ";")
            .schema("data string, valor string").csv(path))


def _typed_rate(staged: DataFrame) -> DataFrame:
    day = F.try_to_timestamp("data", F.lit("yyyy-MM-dd")).cast("date")
    return staged.select(or_fail(day, "data").alias("data"),
                         or_fail(decimal_comma("valor"), "valor").alias("valor"))


def read_rate_staged_csv(spark: SparkSession, path: str) -> DataFrame:
    """Staged rate files with the columns ``data`` and ``valor`` as ``(data DATE, valor DOUBLE)``.

    Dates are ISO; a decimal comma in the value is accepted too. A date or number that can't be
    read is an error.
    """
    return _typed_rate(named_columns(spark, path, ["data", "valor"]))


def read_rate_years(spark: SparkSession, path: str, first_year: int = 2000,
                    last_year: int = 2024) -> DataFrame:
    """Yearly files as :func:`read_rate_staged_csv` reads them, with ``{year}`` in ``path``."""
    return _typed_rate(yearly_files(spark, path, ["data", "valor"], first_year, last_year))
