"""Loading station archives strictly: every cell is read, or nothing is stored.

A station file is one row with an array of lines, so its preamble and header lie beside its
observations and no line is shuffled. Rows are staged together with the faults found in
them while they are typed; a counter observed during that write tells whether there are any.
Only then are the staged faults read back, to name the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lavoura.functions.columns import decimal_comma
from lavoura.schemas import MEASURES
from lavoura.session import fresh_folder
from lavoura.sources import stations

CELLS = ["data", "hora", *MEASURES]
ARCHIVE_INGEST_COLUMNS = ["archive_id", *stations.HOURLY_INGEST_COLUMNS]


class UnreadableFiles(ValueError):
    """Station files that can't be loaded; ``files`` has (archive_id, archive, member, fault)."""

    def __init__(self, files: list[tuple]):
        self.files = files
        super().__init__("nothing was loaded; unreadable station files: " + "; ".join(
            f"{archive} ({archive_id}) {member}: {fault}" for archive_id, archive, member, fault in files))


def _first_fault(faults: dict[str, Column]) -> Column:
    return F.coalesce(*[F.when(test, F.lit(text)) for text, test in faults.items()])


def checked_rows(files: DataFrame) -> DataFrame:
    """Typed hourly rows of station files, and a row with a ``fault`` for whatever can't be read."""
    value = {name: stations.preamble_value(F.get("lines", F.lit(i)))
             for i, name in enumerate(stations.PREAMBLE)}
    typed = {name: decimal_comma(value[name]) for name in ("latitude", "longitude", "altitude")}
    typed["data_fundacao"] = stations.founding_date(value["data_fundacao"])
    placed = stations.file_layouts(files).select(
        "archive_id", "archive", "member", "lines", "_at", *[f"_p_{c}" for c in CELLS],
        *[typed.get(name, v).alias(name) for name, v in value.items()])
    of_file = _first_fault(
        {"no header line": F.col("_at") == 0}
        | {f"no column for {c}": F.col(f"_p_{c}") == 0 for c in CELLS}
        | {f"no readable {name}": F.col(name).isNull() for name in typed})
    meta = ["archive_id", "archive", "member", *stations.PREAMBLE]
    lines = placed.withColumn("_of_file", of_file).select(
        *meta, "_of_file", "_at", *[f"_p_{c}" for c in CELLS],
        F.posexplode_outer("lines").alias("line_no", "line"))
    # A file that is faulty as a whole keeps one row to say so.
    body = lines.where(F.when(F.col("_of_file").isNotNull(), F.coalesce("line_no", F.lit(0)) == 0)
                       .otherwise((F.col("line_no") >= F.col("_at")) & (F.col("line") != "")))
    cells = body.withColumn("_f", F.split("line", ";", -1)).select(
        *meta, "line_no", "_of_file",
        *[F.when(F.col(f"_p_{c}") > 0, F.get("_f", F.col(f"_p_{c}") - 1)).alias(c) for c in CELLS])
    empty = {c: F.coalesce(F.col(c), F.lit("")) == "" for c in ("data", "hora")}
    of_line = _first_fault(
        {f"unreadable {c}": ~stations.readable_cell(c, F.col(c)) for c in CELLS}
        | {"date without an hour": ~empty["data"] & empty["hora"],
           "hour without a date": empty["data"] & ~empty["hora"]})
    checked = cells.withColumn("fault", F.coalesce(
        "_of_file", F.concat(F.lit("line "), F.col("line_no") + 1, F.lit(": "), of_line)))
    rows = checked.where((F.col("fault").isNotNull()) | ~empty["data"]).select(
        "archive_id", "archive", "member", F.col("line_no").cast("int"), "fault",
        stations.observation_date(F.col("data")).alias("data"),
        stations.observation_hour(F.col("hora")).alias("hora"),
        *stations.PREAMBLE, *[decimal_comma(m).alias(m) for m in MEASURES])
    return rows.select(*ARCHIVE_INGEST_COLUMNS, "fault")


def archive_ingest(archives: DataFrame, roster: DataFrame, location: str) -> DataFrame:
    """Append the hourly rows of all roster stations' files in ``archives`` to a table, or none.

    A file is loaded, once, when its base name contains a pattern of ``roster``. One without a
    header, a column or a readable place and founding date, or with any cell that can't be read,
    stops the load: :class:`UnreadableFiles` names every such file with its first fault, and the
    table stays as it was. -9999 is a readable value. The table is partitioned by year. Returns
    the loaded rows.
    """
    spark = archives.sparkSession
    patterns = F.broadcast(roster.select("pattern"))  # the stations of one network
    files = stations.station_files(archives).withColumn("_name", stations.base_name())
    files = files.join(patterns, F.contains("_name", "pattern"), "left_semi").drop("_name")
    staged, seen = fresh_folder(spark, "staged"), Observation()
    checked_rows(files).observe(seen, F.count("fault").alias("faults")).write.parquet(staged)
    rows = spark.read.parquet(staged)
    if seen.get["faults"]:
        place = F.struct("line_no", "fault")
        faults = rows.where("fault is not null").groupBy("archive_id", "archive", "member").agg(
            F.min(place).alias("_f")).select("archive_id", "archive", "member", "_f.fault")
        raise UnreadableFiles(sorted(tuple(r) for r in faults.collect()))
    rows = rows.drop("fault")
    rows.withColumn("ano", F.year("data")).write.mode("append").partitionBy("ano").parquet(location)
    return rows
