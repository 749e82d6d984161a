"""Gaps, chart series, aliases, revisions and strict loads against plain versions.

All names, readings and station files written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from lavoura.operators import places, station_series
from lavoura.operators.harvest import name_key
from lavoura.plans import jobs
from lavoura.sources import archive_load, stations
from lavoura.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gaps_and_chart_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(jobs.station_gaps(spark, folder).select(
        "estacao", *[F.to_timestamp_ntz(F.col(c).cast("string")).alias(c) for c in ("inicio", "fim")],
        "horas", "horas_sem_linha"), station_series.STATION_GAPS_SQL, folder)
    chart = jobs.chart_series(spark, folder)
    assert_same_rows(chart.select(*[F.to_timestamp_ntz(F.col(c).cast("string")).alias(c)
                                    if c in ("inicio", "fim") else c for c in chart.columns]),
                     station_series.CHART_SERIES_SQL, folder)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_aliases_equal_brute_force(spark):
    rng = random.Random(9)
    known = ["Ouro Preto", "Ouro Prêto", "Pará de Minas", "Ubá", "Ibiá", "Itá", "São João-del-Rei"] + [
        "".join(rng.choices("abcdio", k=rng.randint(1, 7))) for _ in range(60)]
    used = ["OURO PRETO", "ouro pretto", " Uba", "Ubaa", "", "x", "SAO JOAO DEL REI", "Pra de Mnas", None]
    for _ in range(80):  # spoilt names
        name = list(rng.choice(known))
        for _ in range(rng.randint(0, 3)):
            name[rng.randrange(len(name)):][:rng.randint(0, 1)] = []
            name.insert(rng.randint(0, len(name)), rng.choice("abcdio "))
        used.append("".join(name))
    gazetteer = spark.createDataFrame([(i, n) for i, n in enumerate(known)], "codigo_ibge long, nome string")
    harvest = spark.createDataFrame([(n,) for n in used], "municipio string")
    key = {r["n"]: r["k"] for r in spark.createDataFrame(
        [(n.upper(),) for n in [*known, *used] if n is not None], "n string").select(
        "n", name_key("n").alias("k")).collect()}
    upper = {n.upper() for n in known}
    want = set()
    for name in {n.upper() for n in used if n is not None} - upper:
        near = sorted((edits(key[name], key[s]), s) for s in upper)
        best = [(d, s) for d, s in near if d == near[0][0] and d <= 2]
        want |= {(name, s, d, len(best) == 1, sum(n is not None and n.upper() == name for n in used))
                 for d, s in best}
    found = places.municipality_aliases(harvest, gazetteer).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 20


def test_aliases_place_their_names(spark, sf001):
    aliases = jobs.municipality_aliases(spark, sf001).where("unica").select(
        F.col("municipio").alias("alias"), F.col("sugestao").alias("name"))
    names = {r["name"] for r in aliases.collect()}
    placed = places.municipality_geocode(read_table(spark, sf001, "harvest_reports"),
                                         read_table(spark, sf001, "gazetteer"), aliases)
    assert names and names <= {r["municipio"] for r in placed.where("codigo_ibge is not null").collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_strict_load_equals_the_lenient_one_on_readable_files(spark, scale):
    folder = data_dir(scale)
    lines = stations.archive_lines(read_table(spark, folder, "station_archives"))
    by_archive = lines.withColumn("archive", F.concat_ws("/", "archive_id", "archive")).drop("archive_id")
    plain = stations.hourly_rows(by_archive, read_table(spark, folder, "station_roster")).select(
        F.split("archive", "/")[0].cast("long").alias("archive_id"), "*").withColumn(
        "archive", F.split("archive", "/")[1])
    found = jobs.archive_ingest(spark, folder)
    assert found.columns == archive_load.ARCHIVE_INGEST_COLUMNS
    assert found.count() == plain.count() > 0
    assert found.exceptAll(plain.select(*found.columns)).isEmpty()


def station_file(**changed) -> str:
    """A made-up station file; ``changed`` replaces its header, a cell or the latitude."""
    header = ["Data", "Hora UTC", *[names[0] for names in stations.MEASURE_HEADERS.values()]]
    cells = ["2010/01/02", "03:00", "-9999", ",8", *["1,5"] * (len(header) - 4)]
    if "cell" in changed:
        cells[changed["cell"][0]] = changed["cell"][1]
    names = ["REGIAO", "UF", "ESTACAO", "CODIGO", "LATITUDE", "LONGITUDE", "ALTITUDE", "FUNDACAO"]
    values = ["SE", "MG", "VALE", "A700", changed.get("latitude", "-19,5"), "-43", "800", "01/02/03"]
    top = [f"{n}:;{v}" for n, v in zip(names, values)]
    return "\n".join([*top, changed.get("header", ";".join(header) + ";"), ";".join(cells) + ";",
                      ";" * len(header)])


def archives(spark, files: dict[str, str]):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as zf:
        for name, text in files.items():
            zf.writestr(f"2010/{name}", text.encode("latin-1"))
    return spark.createDataFrame([(4, "2010.zip", data.getvalue())],
                                 "archive_id long, archive string, content binary")


def test_one_unreadable_file_stops_the_load_and_is_named(spark, tmp_path):
    roster = spark.createDataFrame([("A700", 2003), ("A7", 2003), ("B800", 2003)], "pattern string, foundation_year int")
    table = f"{tmp_path}/hours"
    good = {"X_A700_1.CSV": station_file(), "X_Z900.CSV": "another state's file without a header"}
    first = archive_load.archive_ingest(archives(spark, good), roster, table).collect()
    assert [(r["member"], r["line_no"], r["hora"], r["latitude"]) for r in first] == [
        ("2010/X_A700_1.CSV", 9, "03:00", -19.5)]
    bad = {"A700_a.CSV": station_file(header="no header"), "A700_b.CSV": station_file(header="Data;Hora UTC;"),
           "A700_c.CSV": station_file(cell=(1, "2500 UTC")), "A700_d.CSV": station_file(cell=(4, "1.2.3")),
           "A700_e.CSV": station_file(latitude="north"), "A700_f.CSV": station_file(cell=(1, "")),
           "B800_g.CSV": station_file(cell=(0, "2010/02/30")), "B800_h.CSV": "", "A700_good.CSV": station_file()}
    with pytest.raises(archive_load.UnreadableFiles) as stop:
        archive_load.archive_ingest(archives(spark, bad), roster, table)
    assert {f[2][5:-4]: f[3] for f in stop.value.files if f[2][5] == "A" or f[2][5] == "B"} == {
        "A700_a": "no header line", "A700_b": f"no column for {stations.MEASURES[0]}",
        "A700_c": "line 10: unreadable hora", "A700_d": f"line 10: unreadable {stations.MEASURES[2]}",
        "A700_e": "no readable latitude", "A700_f": "line 10: date without an hour",
        "B800_g": "line 10: unreadable data", "B800_h": "no header line"}
    assert spark.read.parquet(table).count() == 1


def test_gaps_of_a_station_with_repeated_and_missing_rows(spark):
    day = dt.date(2020, 1, 1)
    rows = [(1, day, "00:00", "A", None), (2, day, "01:00", "A", 0.0), (3, day, "01:00", "A", -9999.0),
            (4, day, "05:00", "A", 2.0), (5, day, "06:00", "A", -9999.0), (6, day, "06:00", "A", -9999.0),
            (7, day, "03:00", "B", None)]
    hours = spark.createDataFrame(rows, "id long, data date, hora string, estacao string, precipitacao double")
    got = {(r["estacao"], r["inicio"].hour, r["fim"].hour, r["horas"], r["horas_sem_linha"])
           for r in station_series.station_gaps(hours).withColumns(
               {c: F.to_timestamp_ntz(F.col(c).cast("string")) for c in ("inicio", "fim")}).collect()}
    assert got == {("A", 0, 0, 1, 0), ("A", 2, 4, 3, 3), ("A", 6, 6, 1, 0), ("B", 3, 3, 1, 0)}
