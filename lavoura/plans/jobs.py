"""Jobs over a folder of stored tables.

Each function takes a session and the folder holding the tables and
returns the job's result as a lazy DataFrame. Parameters default to the
values the analyses use; pass others by keyword.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura.lineage import cut_lineage, stored
from lavoura.operators import (
    backtest,
    cleaning,
    correlation,
    features,
    filters,
    harvest,
    indicators,
    local_weather,
    peers,
    places,
    station_series,
    weather,
)
from lavoura.schemas import CREDIT_COLUMNS, DEFAULT_SWEEP_CROPS
from lavoura.session import fresh_folder
from lavoura.sources import archive_load, documents, economic, feeds, stations, tables
from lavoura.sources.tables import read_table

# Time at which the feed jobs decide what is due, unless given.
DEFAULT_AS_OF = "2025-01-01 00:00:00"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def daily_table(spark: SparkSession, root: str, first_year: int | None = None,
                last_year: int | None = None) -> DataFrame:
    """Station-days rolled up from the stored hourly table."""
    return weather.daily_weather(_t(spark, root, "station_hours"), first_year, last_year)


# Indicators and yield.

def monthly_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean of the daily policy rate, repeated rows counting each time."""
    return indicators.monthly_rate(_t(spark, root, "rate_raw"))


def monthly_fx(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean dollar buy and sell quotes."""
    return indicators.monthly_fx(_t(spark, root, "fx_quotes"))


def monthly_credit(spark: SparkSession, root: str, uf: str = "MG") -> DataFrame:
    """Monthly state-wide operating, investment and marketing credit totals."""
    return indicators.monthly_credit(_t(spark, root, "credit_raw"), uf)


def monthly_yield(spark: SparkSession, root: str) -> DataFrame:
    """Mean reported yield per crop and month."""
    return indicators.monthly_yield(_t(spark, root, "harvest_reports"))


def crop_list(spark: SparkSession, root: str) -> DataFrame:
    """Distinct crops with their report counts and year span."""
    return indicators.crop_list(_t(spark, root, "harvest_reports"))


def monthly_weather(spark: SparkSession, root: str) -> DataFrame:
    """State-wide monthly weather indicators over all station-days."""
    return weather.monthly_weather(daily_table(spark, root))


def monthly_features(spark: SparkSession, root: str, uf: str = "MG") -> DataFrame:
    """The twelve monthly model features, for months present in all four sources."""
    return indicators.monthly_features(
        _t(spark, root, "credit_raw"), daily_table(spark, root), _t(spark, root, "rate_raw"),
        _t(spark, root, "fx_quotes"), uf)


def annual_indicators(spark: SparkSession, root: str, uf: str = "MG") -> DataFrame:
    """The six economic features by year."""
    return indicators.annual_indicators(
        _t(spark, root, "credit_raw"), _t(spark, root, "rate_raw"),
        _t(spark, root, "fx_quotes"), uf)


def credit_ingest(spark: SparkSession, root: str, uf: str = "MG",
                  location: str | None = None) -> DataFrame:
    """Store one state's typed credit rows and yearly CSV files under ``location``."""
    location = location or fresh_folder(spark, "credit")
    stored = economic.credit_ingest(spark, _t(spark, root, "credit_raw"), f"{location}/credito",
                                    f"{location}/csv", uf)
    return stored.select(*CREDIT_COLUMNS)


def rate_ingest(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Store the typed daily rate and yearly CSV files under ``location``; rows by date."""
    location = location or fresh_folder(spark, "rate")
    return economic.rate_ingest(spark, _t(spark, root, "rate_raw"), f"{location}/selic",
                                f"{location}/csv").orderBy("data")


# Correlations.

def correlation_table(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Correlation of each crop's monthly yield with the twelve indicators, stored at ``location``."""
    location = location or fresh_folder(spark, "correlations")
    correlation.write_correlations(cut_lineage(correlation.correlation_table(
        _t(spark, root, "harvest_reports"), _t(spark, root, "rate_raw"),
        _t(spark, root, "fx_quotes"), _t(spark, root, "credit_raw"),
        daily_table(spark, root))), location)
    return spark.read.parquet(location)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The correlations as one row per crop and one column per indicator."""
    return correlation.correlation_matrix(correlation_table(spark, root))


def rank_crops_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Crops ranked by their strongest absolute weather correlation."""
    return correlation.rank_crops_by_weather(correlation_table(spark, root))


# Weather tables.

def daily_backfill(spark: SparkSession, root: str, first_year: int = 2000,
                   last_year: int = 2024, location: str | None = None) -> DataFrame:
    """Roll the hourly table up to station-days for a range of years, stored at ``location``."""
    location = location or fresh_folder(spark, "daily")
    weather.daily_backfill(_t(spark, root, "station_hours"), location, first_year, last_year)
    years = F.col("ano").between(first_year, last_year)
    return spark.read.parquet(location).where(years).select(*weather.DAILY_COLUMNS)


def trailing_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weather over the four calendar months before each harvest month of a crop."""
    return weather.trailing_weather(_t(spark, root, "harvest_reports"),
                                    daily_table(spark, root))


def station_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per station and year: rows, repeats, days, hours, failed-sensor and null cells."""
    return weather.station_data_quality(_t(spark, root, "station_hours"))


def hourly_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The hourly table with repeated loads removed, keeping the first load."""
    return weather.hourly_dedupe(_t(spark, root, "station_hours"))


# Features and cleaning.

def monthly_feature_base(spark: SparkSession, root: str, crops=None) -> DataFrame:
    """Harvest rows with their month's features.

    The feature table (twelve rows a year) is materialised once, so jobs
    that pass over the base several times rescan only the harvest rows.
    """
    return features.monthly_feature_base(_t(spark, root, "harvest_reports"),
                                         cut_lineage(monthly_features(spark, root)), crops)


def annual_feature_base(spark: SparkSession, root: str, align: str = "year",
                        crops=None) -> DataFrame:
    """Harvest rows with trailing weather and annual indicators.

    Both feature tables (one row per crop and month, one per year) are
    materialised once.
    """
    return features.annual_feature_base(_t(spark, root, "harvest_reports"),
                                        cut_lineage(trailing_weather(spark, root)),
                                        cut_lineage(annual_indicators(spark, root)),
                                        align, crops)


def annual_feature_base_monthly(spark: SparkSession, root: str, crops=None) -> DataFrame:
    """Harvest rows with the trailing weather of their own month and the year's indicators."""
    return annual_feature_base(spark, root, "month", crops)


def target_summary(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of production and yield per crop."""
    return cleaning.target_summary(_t(spark, root, "harvest_reports"))


def unit_repair(spark: SparkSession, root: str) -> DataFrame:
    """Production entered in kilograms divided back to tonnes."""
    return cleaning.unit_repair(_t(spark, root, "harvest_reports")).select(
        "id", "produto", "producao", "producao_corrigida")


def clean_targets(spark: SparkSession, root: str, crops=None) -> DataFrame:
    """Complete monthly feature rows with each crop's yield outliers removed."""
    return cleaning.clean_targets(monthly_feature_base(spark, root, crops))


def feature_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Per-crop standardisation statistics for the features and the yield."""
    return cleaning.feature_scaling(cut_lineage(clean_targets(spark, root)))


def train_test_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Repeatable 80/20 train and test assignment of the cleaned rows."""
    split = cleaning.train_test_split(cut_lineage(clean_targets(spark, root)), seed=seed)
    return split.select("id", "produto", "conjunto")


def model_eligibility(spark: SparkSession, root: str,
                      crops=tuple(DEFAULT_SWEEP_CROPS)) -> DataFrame:
    """Which crop and target pairs have enough rows before and after cleaning."""
    return cleaning.model_eligibility(spark, annual_feature_base(spark, root, crops=crops),
                                      list(crops))


def approx_yield_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate yield quartiles per crop, within a 0.1% rank error."""
    return cleaning.approx_quartiles(_t(spark, root, "harvest_reports"))


def approx_distinct_municipalities(spark: SparkSession, root: str) -> DataFrame:
    """Reports and estimated distinct municipalities per crop and year."""
    return cleaning.approx_distinct_municipalities(_t(spark, root, "harvest_reports"))


# Places.

def municipality_geocode(spark: SparkSession, root: str, aliases=None) -> DataFrame:
    """Gazetteer codes and coordinates for every harvest municipality name."""
    return places.municipality_geocode(_t(spark, root, "harvest_reports"),
                                       _t(spark, root, "gazetteer"),
                                       places.alias_table(spark, aliases))


def unmatched_municipalities(spark: SparkSession, root: str) -> DataFrame:
    """Harvest municipalities without coordinates, with the count of placed ones."""
    return places.unmatched_municipalities(municipality_geocode(spark, root))


# Clean harvest reports.

def harvest_cleanup(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Harvest reports once each, with one spelling per crop and municipality codes.

    The clean table goes to ``location``/colheita; reports without a crop, year
    or month go to ``location``/quarentena with the reason.
    """
    location = location or fresh_folder(spark, "harvest")
    reports = _t(spark, root, "harvest_reports")
    harvest.incomplete_reports(reports).write.mode("overwrite").parquet(f"{location}/quarentena")
    harvest.harvest_cleanup(reports, _t(spark, root, "gazetteer")).write.mode(
        "overwrite").parquet(f"{location}/colheita")
    return spark.read.parquet(f"{location}/colheita")


def credit_harvest_panel(spark: SparkSession, root: str, uf: str = "MG") -> DataFrame:
    """Each municipality's rural credit beside its production, year by year."""
    return harvest.credit_harvest_panel(
        harvest_cleanup(spark, root), economic.credit_normalize(_t(spark, root, "credit_raw"), uf),
        _t(spark, root, "gazetteer"))


def production_report(spark: SparkSession, root: str) -> DataFrame:
    """Each municipality's yearly production per crop, with its share, rank and change."""
    return harvest.production_report(harvest_cleanup(spark, root), _t(spark, root, "gazetteer"))


def peer_municipalities(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The municipalities that grow the most similar mix of crops, as peers of each."""
    return peers.similar_municipalities(peers.crop_profiles(harvest_cleanup(spark, root)), k)


def local_weather_base(spark: SparkSession, root: str) -> DataFrame:
    """Harvest reports with the weather of the nearest station that reported in their month."""
    return local_weather.local_weather_base(
        harvest_cleanup(spark, root), _t(spark, root, "gazetteer"), daily_table(spark, root))


def yield_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Each crop's yields forecast year by year from earlier years, with the error beside a naive one."""
    return backtest.yield_backtest(_t(spark, root, "harvest_reports"),
                                   stored(trailing_weather(spark, root), "trailing"))


def municipality_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Likely gazetteer names for the harvest municipalities that the gazetteer lacks."""
    return places.municipality_aliases(_t(spark, root, "harvest_reports"), _t(spark, root, "gazetteer"))


def station_gaps(spark: SparkSession, root: str, measure: str = "precipitacao") -> DataFrame:
    """Stretches of hours in which a station has no usable reading."""
    return station_series.station_gaps(_t(spark, root, "station_hours"), measure)


def chart_series(spark: SparkSession, root: str, measure: str = "temp_bulbo_seco",
                 width: int = 800) -> DataFrame:
    """Each station's hourly series as a chart of ``width`` pixels can show it."""
    return station_series.chart_series(_t(spark, root, "station_hours"), measure, width=width)


# Table operations.

def table_scan(spark: SparkSession, root: str, first_date=None, last_date=None, **codigo) -> DataFrame:
    """Hourly rows for an optional station code and an inclusive date range."""
    return tables.station_scan(spark, root, first_date=first_date, last_date=last_date,
                               **codigo)


def equality_filter(spark: SparkSession, root: str, values=None) -> DataFrame:
    """Harvest rows whose columns equal given values."""
    values = {"produto": "Soja", "nrMes": 6, "coluna_inexistente": 1} if values is None \
        else values
    return tables.equality_filter(_t(spark, root, "harvest_reports"), values)


def comparison_filter(spark: SparkSession, root: str, specs=None) -> DataFrame:
    """Harvest rows passing every column-to-value comparison."""
    specs = [("nrAno", ">=", 2020), ("produto", "==", "Soja")] if specs is None else specs
    return filters.comparison_filter(_t(spark, root, "harvest_reports"), specs)


def saved_filter_set(spark: SparkSession, root: str, specs=None) -> DataFrame:
    """Harvest rows passing an edited list of saved filters."""
    specs = ([("nrAno", ">=", 2010), ("nrAno", ">=", 2015), ("nrMes", "!=", 1),
              ("nrMes", "!=", 2)] if specs is None else specs)
    return filters.saved_filter_set(_t(spark, root, "harvest_reports"), specs)


def delete_rows(spark: SparkSession, root: str, values=None, location: str | None = None,
                table: str | None = None) -> DataFrame:
    """Delete the harvest rows matching every given value from a table of the catalog.

    Without ``table``, the stored reports are first registered as a new one.
    """
    values = {"produto": "Milho", "nrMes": 1} if values is None else values
    if table is None:
        table = f"harvest_reports_{uuid.uuid4().hex}"
        spark.catalog.createTable(table, tables.table_path(root, "harvest_reports"), "parquet")
    return tables.delete_rows(spark, table, values, location or fresh_folder(spark, "harvest"))


def series_slice(spark: SparkSession, root: str, first_date="2015-01-01",
                 last_date="2019-12-31", value: str = "cotacao_venda") -> DataFrame:
    """Date and value pairs of the dollar series between two dates."""
    return filters.series_slice(_t(spark, root, "fx_quotes"), first_date, last_date, value)


def series_bounds(spark: SparkSession, root: str, value: str = "cotacao_compra",
                  as_of="2024-12-31") -> DataFrame:
    """Date and value ranges of the dollar series, for chart axes."""
    return filters.series_bounds(_t(spark, root, "fx_quotes"), value, as_of)


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first harvest rows by id."""
    return tables.preview_rows(_t(spark, root, "harvest_reports"), "id", n)


# Station files.

def station_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every archive member with the station metadata of its preamble."""
    return stations.station_catalog(_t(spark, root, "station_lines"))


def station_coverage_audit(spark: SparkSession, root: str, first_year: int = 2000,
                           last_year: int = 2024) -> DataFrame:
    """Per roster station and year: one file, several, or none and whether expected."""
    return stations.coverage_audit(_t(spark, root, "station_lines"),
                                   _t(spark, root, "station_roster"), first_year, last_year)


def hourly_ingest(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Audit the roster's station files, then store their typed hourly rows at ``location``."""
    return stations.hourly_ingest(
        _t(spark, root, "station_lines"), _t(spark, root, "station_roster"),
        location or fresh_folder(spark, "hourly")).select(*stations.HOURLY_INGEST_COLUMNS)


def archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all station files, read from the stored yearly ZIP archives."""
    return stations.archive_lines(_t(spark, root, "station_archives"))


def archive_validation(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Every archived station file checked before a load; unreadable cells go to ``location``."""
    location = location or fresh_folder(spark, "unreadable")
    files = stored(stations.station_files(_t(spark, root, "station_archives")), "station-files")
    stations.unreadable_cells(files).write.mode("overwrite").parquet(location)
    return stations.archive_validation(files, spark.read.parquet(location))


def archive_ingest(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load the roster stations' archived files into the hourly table, all of them or none."""
    return archive_load.archive_ingest(_t(spark, root, "station_archives"), _t(spark, root, "station_roster"),
                                       location or fresh_folder(spark, "hourly"))


# Statistics documents and feeds.

def document_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every statistics document checked against its required fields."""
    return documents.document_validation(_t(spark, root, "api_responses"))


def document_ingest(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Store the statistics documents as linked tables under ``location``.

    Returns one row per valid document, with the sizes of its result lists.
    """
    return documents.document_ingest(_t(spark, root, "api_responses"),
                                     location or fresh_folder(spark, "documents"))


def json_response_rows(spark: SparkSession, root: str) -> DataFrame:
    """The elements of successful JSON responses as plain rows, before any check."""
    return documents.response_rows(_t(spark, root, "api_responses"))


def document_series(spark: SparkSession, root: str) -> DataFrame:
    """One value per place and period of the valid statistics documents."""
    return documents.document_series(_t(spark, root, "api_responses"))


def statistics_current(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The newest value of every official statistic, stored at ``location``."""
    location = location or fresh_folder(spark, "statistics")
    documents.current_statistics(_t(spark, root, "api_responses")).write.mode(
        "overwrite").parquet(location)
    return spark.read.parquet(location)


def statistics_history(spark: SparkSession, root: str) -> DataFrame:
    """Every revision of the official statistics with the time it was valid."""
    return documents.statistics_history(_t(spark, root, "api_responses"))


def document_classifications(spark: SparkSession, root: str) -> DataFrame:
    """Classifications and categories of the valid statistics documents."""
    return documents.document_classifications(_t(spark, root, "api_responses"))


def failed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Failed statistics responses as error records."""
    return documents.failed_responses(_t(spark, root, "api_responses"))


def last_request(spark: SparkSession, root: str) -> DataFrame:
    """The latest request time of every configured endpoint."""
    return feeds.last_request(_t(spark, root, "api_endpoints"),
                              _t(spark, root, "request_history"))


def due_endpoints(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which endpoints are due for a refresh at a given time."""
    return feeds.due_endpoints(_t(spark, root, "api_endpoints"),
                               _t(spark, root, "request_history"), as_of)


def request_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One full URL per endpoint and parameter set."""
    return feeds.request_manifest(_t(spark, root, "api_endpoints"))


def feed_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                 location: str | None = None) -> DataFrame:
    """The requests of every endpoint due at a given time, recorded at ``location``."""
    due = cut_lineage(feeds.feed_refresh(_t(spark, root, "api_endpoints"),
                                         _t(spark, root, "request_history"), as_of))
    feeds.record_requests(due, location or fresh_folder(spark, "requests"), as_of)
    return due


def ingest_station_archives(spark: SparkSession, archives: str, roster: DataFrame,
                            location: str, first_year: int = 2000,
                            last_year: int = 2024) -> DataFrame:
    """Yearly station ZIP archives to the stored hourly table, in one job chain.

    Archives are unzipped once on the executors and the lines materialised,
    since the audit, the preamble, the header and the data rows each read
    them; then the roster audit runs, and the typed rows are appended.
    """
    lines = cut_lineage(stations.archive_lines(stations.archives_in(spark, archives))
                        .drop("archive_id"))
    return stations.hourly_ingest(lines, roster, location, first_year, last_year)
