"""Weather-station files: archives, preambles, roster coverage and hourly rows.

A station file is eight ``LABEL:;value`` preamble lines (region, state,
station, code, latitude, longitude, altitude, founding date, by
position), a header line, then ``;``-separated hourly rows. Lines arrive
as ``(archive, member, line_no, line)`` rows, either from the stored
line table or from yearly ZIP archives (:func:`archive_lines`).

Per-file facts (preamble values and header positions) are reduced to one
row per member and joined back to that member's data lines, so the data
lines are never grouped; a member holds at most a year of hours, so no
join key is hot.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura.functions.columns import decimal_comma
from lavoura.schemas import MEASURES
from lavoura.shipping import ship_package

PREAMBLE = ["regiao", "uf", "estacao", "codigo", "latitude", "longitude", "altitude",
            "data_fundacao"]

# Provider header of each measure, in file column order; radiation is spelled
# 'Kj' in the older layout and 'KJ' in the newer one.
MEASURE_HEADERS = {
    "precipitacao": ["PRECIPITAÇÃO TOTAL, HORÁRIO (mm)"],
    "pressao": ["PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB)"],
    "pressao_max": ["PRESSÃO ATMOSFERICA MAX.NA HORA ANT. (AUT) (mB)"],
    "pressao_min": ["PRESSÃO ATMOSFERICA MIN. NA HORA ANT. (AUT) (mB)"],
    "radiacao": ["RADIACAO GLOBAL (Kj/m²)", "RADIACAO GLOBAL (KJ/m²)"],
    "temp_bulbo_seco": ["TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)"],
    "temp_orvalho": ["TEMPERATURA DO PONTO DE ORVALHO (°C)"],
    "temp_max_ant": ["TEMPERATURA MÁXIMA NA HORA ANT. (AUT) (°C)"],
    "temp_min_ant": ["TEMPERATURA MÍNIMA NA HORA ANT. (AUT) (°C)"],
    "orvalho_max_ant": ["TEMPERATURA ORVALHO MAX. NA HORA ANT. (AUT) (°C)"],
    "orvalho_min_ant": ["TEMPERATURA ORVALHO MIN. NA HORA ANT. (AUT) (°C)"],
    "umidade_max_ant": ["UMIDADE REL. MAX. NA HORA ANT. (AUT) (%)"],
    "umidade_min_ant": ["UMIDADE REL. MIN. NA HORA ANT. (AUT) (%)"],
    "umidade": ["UMIDADE RELATIVA DO AR, HORARIA (%)"],
    "vento_dir": ["VENTO, DIREÇÃO HORARIA (gr) (° (gr))"],
    "vento_rajada": ["VENTO, RAJADA MAXIMA (m/s)"],
    "vento_vel": ["VENTO, VELOCIDADE HORARIA (m/s)"],
}
# Date and hour headers of the two layouts.
DATE_HEADERS = ["Data", "DATA (YYYY-MM-DD)"]
HOUR_HEADERS = ["Hora UTC", "HORA (UTC)"]

HOURLY_INGEST_COLUMNS = (["archive", "member", "line_no", "data", "hora", "data_fundacao"]
                         + MEASURES + ["estacao", "codigo", "latitude", "longitude",
                                       "altitude", "uf", "regiao"])


def base_name(member: Column | str = "member") -> Column:
    """The member name after its last '/'."""
    m = F.col(member) if isinstance(member, str) else member
    return F.regexp_extract(m, r"([^/]*)$", 1)


def archive_year(archive: Column | str = "archive") -> Column:
    """The year Y of an archive named 'Y.zip'; null for other names."""
    a = F.col(archive) if isinstance(archive, str) else archive
    return F.regexp_extract(a, r"^(\d+)\.zip$", 1).try_cast("int")


def preamble_value(line: Column) -> Column:
    """Text after the first ':', one leading ';' removed, trimmed."""
    after = F.regexp_extract(line, r"^[^:]*:(.*)$", 1)
    return F.trim(F.regexp_replace(after, r"^;", ""))


def founding_date(v: Column) -> Column:
    """'dd/mm/yy' (yy 70-99 is 19yy, else 20yy) or ISO 'YYYY-MM-DD'."""
    short = F.regexp_extract(v, r"^(\d{2})/(\d{2})/(\d{2})$", 0) != ""
    yy = F.regexp_extract(v, r"^(\d{2})/(\d{2})/(\d{2})$", 3).try_cast("int")
    year = F.when(yy >= 70, yy + 1900).otherwise(yy + 2000)
    iso = F.format_string("%04d-%s-%s", year,
                          F.regexp_extract(v, r"^(\d{2})/(\d{2})/(\d{2})$", 2),
                          F.regexp_extract(v, r"^(\d{2})/(\d{2})/(\d{2})$", 1))
    return F.when(short, F.try_to_date(iso, "yyyy-MM-dd")).otherwise(
        F.try_to_date(v, "yyyy-MM-dd"))


def observation_date(v: Column) -> Column:
    """'YYYY/M/D' or 'YYYY-MM-DD'.

    The format is chosen by the separator, so no row pays for a failed parse.
    """
    return F.when(F.contains(v, F.lit("/")), F.try_to_date(v, "yyyy/M/d")).otherwise(
        F.try_to_date(v, "yyyy-MM-dd"))


def observation_hour(v: Column) -> Column:
    """'HH:mm' from 'HH:mm' or 'HHMM UTC'."""
    t = F.trim(F.regexp_replace(v, " UTC", ""))
    hhmm = F.regexp_extract(t, r"^(\d{2}):?(\d{2})$", 0) != ""
    return F.when(hhmm, F.concat(F.regexp_extract(t, r"^(\d{2}):?(\d{2})$", 1), F.lit(":"),
                                 F.regexp_extract(t, r"^(\d{2}):?(\d{2})$", 2)))


def station_catalog(lines: DataFrame) -> DataFrame:
    """One row per archive member with its preamble metadata.

    Only lines 0-7 are read (the filter reaches the Parquet scan), and the
    aggregation holds eight lines per member.
    """
    pre = lines.where(F.col("line_no") < 8).select(
        "archive", "member", "line_no", preamble_value(F.col("line")).alias("v"))
    aggs = [F.max(F.when(F.col("line_no") == i, F.col("v"))).alias(name)
            for i, name in enumerate(PREAMBLE)]
    members = lines.select("archive", "member").distinct()
    meta = members.join(pre.groupBy("archive", "member").agg(*aggs), ["archive", "member"],
                        "left")
    return meta.select(
        "archive", "member", base_name().alias("base_name"), "regiao", "uf", "estacao",
        "codigo", decimal_comma("latitude").alias("latitude"),
        decimal_comma("longitude").alias("longitude"),
        decimal_comma("altitude").alias("altitude"),
        founding_date(F.col("data_fundacao")).alias("data_fundacao"))


def _members(lines: DataFrame) -> DataFrame:
    return lines.select("archive", "member").distinct().withColumn("base_name", base_name())


def coverage_audit(lines: DataFrame, roster: DataFrame, first_year: int = 2000,
                   last_year: int = 2024) -> DataFrame:
    """Per roster pattern and year: matching files and a status.

    'ok' for one file, 'ambiguous' for several; with none, 'not_expected'
    when the year is not after the station's founding year, else 'missing'.
    """
    m = _members(lines).withColumn("ano", archive_year()).where(
        F.col("ano").between(first_year, last_year))
    r = F.broadcast(roster.select("pattern", "foundation_year"))
    matches = (m.join(r, m["base_name"].contains(r["pattern"]))
               .groupBy("pattern", "ano").agg(F.countDistinct("member").alias("files")))
    grid = roster.select("pattern", "foundation_year",
                         F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("ano"))
    out = grid.join(matches, ["pattern", "ano"], "left").withColumn(
        "files", F.coalesce("files", F.lit(0)).cast("bigint"))
    status = (F.when(F.col("files") == 1, "ok").when(F.col("files") > 1, "ambiguous")
              .when(F.col("ano") > F.col("foundation_year"), "missing")
              .otherwise("not_expected"))
    return out.select("pattern", F.col("ano").cast("int"), "foundation_year", "files",
                      status.alias("status"))


def _is_header(line: Column) -> Column:
    return F.startswith(line, F.lit("Data")) | F.startswith(line, F.lit("DATA (YYYY-MM-DD)"))


def _header_positions(header: Column) -> list[Column]:
    """Position (1-based, 0 when absent) of each field in a member's header line."""
    fields = F.split(header, ";", -1)

    def position(names: list[str]) -> Column:
        found = [F.array_position(fields, n) for n in names]
        return F.greatest(*found) if len(found) > 1 else found[0]

    cols = [position(DATE_HEADERS).alias("_p_data"), position(HOUR_HEADERS).alias("_p_hora")]
    return cols + [position(MEASURE_HEADERS[m]).alias(f"_p_{m}") for m in MEASURES]


def member_facts(lines: DataFrame) -> DataFrame:
    """Per member with a header: its typed preamble metadata and header layout.

    One aggregation over the few lines that matter (the eight preamble lines
    and header candidates; the filter reaches the Parquet scan), one row
    per member.
    """
    few = lines.where((F.col("line_no") < 8) | _is_header(F.col("line")))
    value = preamble_value(F.col("line"))
    aggs = [F.max(F.when(F.col("line_no") == i, value)).alias(name)
            for i, name in enumerate(PREAMBLE)]
    aggs.append(F.min(F.when(_is_header(F.col("line")), F.struct("line_no", "line")))
                .alias("_h"))
    facts = few.groupBy("archive", "member").agg(*aggs).where(F.col("_h").isNotNull())
    return facts.select(
        "archive", "member", base_name().alias("base_name"), "regiao", "uf", "estacao",
        "codigo", decimal_comma("latitude").alias("latitude"),
        decimal_comma("longitude").alias("longitude"),
        decimal_comma("altitude").alias("altitude"),
        founding_date(F.col("data_fundacao")).alias("data_fundacao"),
        F.col("_h.line_no").alias("header_line"), *_header_positions(F.col("_h.line")))


def parse_observations(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Typed hourly rows of the given members.

    ``members`` holds the per-member layout and metadata (one row per
    member). Lines after each member's header are split on ';' and fields
    are taken by header position. Lines with both date and hour empty are
    dropped.
    """
    body = lines.join(members, ["archive", "member"]).where(
        F.col("line_no") > F.col("header_line"))
    meta = ["data_fundacao", "estacao", "codigo", "latitude", "longitude", "altitude", "uf",
            "regiao"]
    # Split each line once; the fields are then picked by position. Kept as
    # separate projections so the split is not repeated for every field.
    split = body.select("archive", "member", "line_no", *meta,
                        *[F.col(f"_p_{n}") for n in ["data", "hora", *MEASURES]],
                        F.split(F.col("line"), ";", -1).alias("_f"))
    names = ["data", "hora", *MEASURES]
    picked = split.select(
        "archive", "member", "line_no", *meta,
        *[F.when(F.col(f"_p_{n}") > 0, F.get(F.col("_f"), F.col(f"_p_{n}") - 1)).alias(n)
          for n in names])
    cleaned = picked.select(
        "archive", "member", "line_no", *meta,
        *[F.when(F.trim(F.col(n)) != "", F.col(n)).alias(n) for n in names])
    out = cleaned.where(F.col("data").isNotNull() | F.col("hora").isNotNull()).select(
        "archive", "member", F.col("line_no").cast("int"),
        observation_date(F.col("data")).alias("data"),
        observation_hour(F.col("hora")).alias("hora"),
        "data_fundacao", *[decimal_comma(m).alias(m) for m in MEASURES],
        "estacao", "codigo", "latitude", "longitude", "altitude", "uf", "regiao")
    return out.select(*HOURLY_INGEST_COLUMNS)


def hourly_rows(lines: DataFrame, roster: DataFrame) -> DataFrame:
    """Station lines of roster members as typed hourly weather rows.

    Two passes over the lines: one aggregation for every member's preamble
    and header (matched against the broadcast roster on that one-row-per-
    member table), and the parse of the data lines of matching members.
    """
    facts = member_facts(lines)
    r = F.broadcast(roster.select("pattern"))
    wanted = facts.join(r, facts["base_name"].contains(r["pattern"]), "left_semi")
    wanted = wanted.drop("base_name")
    return parse_observations(lines, wanted)


def hourly_ingest(lines: DataFrame, roster: DataFrame, location: str, first_year: int = 2000,
                  last_year: int = 2024) -> DataFrame:
    """Audit roster coverage, then append roster members' hourly rows.

    The audit runs before any write: a pattern matching several members of
    one year stops the job with nothing written. Members already present in
    the table are skipped, so a restart after a stop loads no member twice.
    The table is partitioned by year.
    """
    audit = coverage_audit(lines, roster, first_year, last_year)
    bad = audit.where(F.col("status") == "ambiguous").collect()
    if bad:
        raise ValueError("several station files match one pattern: "
                         + ", ".join(f"{r['pattern']} {r['ano']}" for r in bad))
    spark = lines.sparkSession
    rows = hourly_rows(lines, roster)
    try:
        loaded = spark.read.parquet(location).select("archive", "member").distinct()
    except AnalysisException:
        loaded = None
    if loaded is not None:
        rows = rows.join(loaded, ["archive", "member"], "left_anti")
    (rows.withColumn("ano", F.year("data").cast("int")).write.mode("append")
     .partitionBy("ano").parquet(location))
    return spark.read.parquet(location)


def _station_entries(archive: str, names: list[str]) -> list[str]:
    """The entries under the archive's year when there are any, else every ``.csv``."""
    year = archive.removesuffix(".zip") + "/"
    under_year = [n for n in names if n.startswith(year)]
    return [n for n in under_year or names
            if not n.endswith("/") and (under_year or n.lower().endswith(".csv"))]


def _packed(zf: zipfile.ZipFile, content: bytes, entry: zipfile.ZipInfo) -> tuple[bytes, bool]:
    """An entry's bytes as they lie in the archive, and whether they are deflated.

    Entries packed in a rarer way, or encrypted ones, which can't be read, go through ``zipfile``.
    """
    if entry.flag_bits & 1 or entry.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
        return zf.read(entry), False
    name, extra = struct.unpack_from("<HH", content, entry.header_offset + 26)
    start = entry.header_offset + 30 + name + extra
    return content[start:start + entry.compress_size], entry.compress_type == zipfile.ZIP_DEFLATED


def _list_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The station files of each archive, still packed."""
    for batch in batches:
        for archive_id, archive, content in zip(batch["archive_id"], batch["archive"],
                                                batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for name in _station_entries(archive, zf.namelist()):
                    entry = zf.getinfo(name)
                    packed, deflated = _packed(zf, content, entry)
                    yield pd.DataFrame({"archive_id": [archive_id], "archive": [archive],
                                        "member": [name], "packed": [packed],
                                        "deflated": [deflated], "crc": [entry.CRC]})


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Packed station files as Latin-1 text, one at a time."""
    for batch in batches:
        for i, row in enumerate(batch.itertuples(index=False)):
            raw = zlib.decompress(row.packed, -zlib.MAX_WBITS) if row.deflated else row.packed
            if zlib.crc32(raw) != row.crc:
                raise zipfile.BadZipFile(f"{row.archive}: {row.member} is damaged")
            text = batch.iloc[i:i + 1][["archive_id", "archive", "member"]]
            yield text.assign(text=raw.decode("latin-1"))


def station_files(archives: DataFrame) -> DataFrame:
    """One row per station file of yearly ZIP archives, with its whole text.

    ``archives`` has ``archive_id``, ``archive`` (``2010.zip``) and ``content``.
    One task lists an archive's files; they are dealt out still packed, so that
    many tasks unpack and parse a large archive. A file holds at most a year of
    hours. Content that is not a readable ZIP file fails the job, and so does a
    damaged file.
    """
    spark = archives.sparkSession
    ship_package(spark)
    packed = archives.select("archive_id", "archive", "content").mapInPandas(
        _list_entries, "archive_id bigint, archive string, member string, packed binary, "
                       "deflated boolean, crc bigint")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return packed.repartition(tasks, "archive_id", "archive", "member").mapInPandas(
        _unpack, "archive_id bigint, archive string, member string, text string")


def text_lines(text: Column) -> Column:
    """The lines of a text, ended by LF, CR or CRLF; an empty text has none."""
    lines = F.split(F.regexp_replace(text, r"(\r\n|\r|\n)\z", ""), r"\r\n|\r|\n", -1)
    return F.when(text != "", lines).otherwise(F.array().cast("array<string>"))


def file_lines(spark: SparkSession, path: str, glob: str = "*.[cC][sS][vV]") -> DataFrame:
    """Lines of loose (unzipped) station files under ``path``, decoded as Latin-1.

    Each file is read whole as bytes and split on the JVM, so line numbers
    are assigned within the file; ``archive`` is the file's folder name.
    """
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
           .option("recursiveFileLookup", True).load(path))
    parts = F.split(F.col("path"), "/")
    return raw.select(
        F.element_at(parts, -2).alias("archive"), F.element_at(parts, -1).alias("member"),
        F.posexplode(text_lines(F.decode("content", "ISO-8859-1"))).alias("line_no", "line"))


def archive_lines(archives: DataFrame) -> DataFrame:
    """The lines of all station files in yearly ZIP archives, numbered from 0."""
    return station_files(archives).select(
        "archive_id", "archive", "member", F.posexplode(text_lines(F.col("text")))
        .alias("line_no", "line"))


def archives_in(spark: SparkSession, path: str) -> DataFrame:
    """The ZIP files under ``path`` as a table of archives."""
    raw = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    return raw.select(F.xxhash64("path").alias("archive_id"),
                      F.element_at(F.split("path", "/"), -1).alias("archive"), "content")


def readable_cell(name: str, cell: Column) -> Column:
    """Whether a cell of the column ``name`` is empty or can be typed without loss."""
    if name == "data":
        slashed = cell.rlike(r"^\d{4}/\d{1,2}/\d{1,2}\z") & F.try_to_date(
            cell, "yyyy/M/d").isNotNull()
        iso = cell.rlike(r"^\d{4}-\d{2}-\d{2}\z") & F.try_to_date(cell, "yyyy-MM-dd").isNotNull()
        good = slashed | iso
    elif name == "hora":
        good = cell.rlike(r"^([01]\d|2[0-3])(:[0-5]\d|[0-5]\d UTC)\z")
    else:
        good = cell.rlike(r"^-?(\d+[.,]?\d*|[.,]\d+)\z")
    return (cell == "") | good


def file_layouts(files: DataFrame) -> DataFrame:
    """Station files with their lines, header position (from 1, 0 without one) and columns."""
    lines = files.select("archive_id", "archive", "member", text_lines(F.col("text")).alias("lines"))
    header = F.get(F.filter("lines", _is_header), F.lit(0))
    found = lines.withColumn("_header", header)
    return found.withColumn(
        "_at", F.coalesce(F.array_position("lines", F.col("_header")), F.lit(0))).select(
        "*", *_header_positions(F.col("_header")))


def unreadable_cells(files: DataFrame) -> DataFrame:
    """Every cell below a station file's header that cannot be read, with its place."""
    names = ["data", "hora", *MEASURES]
    at = [f"_p_{n}" for n in names]
    body = file_layouts(files).where("_at > 0").select(
        "archive_id", "archive", "member", "_at", *at,
        F.posexplode("lines").alias("line_no", "line")).where("line_no >= _at and line != ''")
    body = body.withColumn("_f", F.split("line", ";", -1))
    cells = F.array(*[F.struct(F.lit(n).alias("coluna"), F.when(
        F.col(p) > 0, F.get("_f", F.col(p) - 1)).alias("texto")) for n, p in zip(names, at)])
    bad = [F.when((F.col("coluna") == n) & ~readable_cell(n, F.col("texto")), True)
           for n in ("data", "hora")]
    measure = ~F.col("coluna").isin("data", "hora") & ~readable_cell("", F.col("texto"))
    return (body.select("archive_id", "archive", "member", "line_no", F.inline(cells))
            .where(F.coalesce(*bad, measure, F.lit(False))))


def archive_validation(files: DataFrame, unreadable: DataFrame) -> DataFrame:
    """One row per station file: its header, missing columns, lines and unreadable cells.

    ``unreadable`` holds the rows of :func:`unreadable_cells` for the same files.
    """
    key = ["archive_id", "archive", "member"]
    missing = sum((F.col(f"_p_{n}") == 0).cast("int") for n in ["data", "hora", *MEASURES])
    body = F.filter(F.slice("lines", F.col("_at") + 1, F.greatest(F.size("lines"), F.lit(1))),
                    lambda line: line != "")
    facts = file_layouts(files).select(
        *key, (F.col("_at") > 0).alias("cabecalho"), missing.alias("colunas_faltantes"),
        F.when(F.col("_at") > 0, F.size(body)).otherwise(0).cast("bigint").alias("linhas"))
    bad = unreadable.groupBy(*key).agg(F.count(F.lit(1)).alias("ilegiveis"))
    out = facts.join(bad, key, "left").withColumn("ilegiveis", F.coalesce("ilegiveis", F.lit(0)))
    good = F.col("cabecalho") & (F.col("colunas_faltantes") == 0) & (F.col("ilegiveis") == 0)
    return out.withColumn("valido", F.coalesce(good, F.lit(False)))


def _preamble_sql(i: int) -> str:
    return (f"max(CASE WHEN line_no = {i} THEN trim(regexp_replace("
            f"regexp_extract(line, '^[^:]*:(.*)$', 1), '^;', '')) END)")


# DuckDB SQL for the station catalog and the roster coverage audit.
STATION_CATALOG_SQL = f"""
WITH p AS (
  SELECT archive, member,
         {_preamble_sql(0)} AS regiao, {_preamble_sql(1)} AS uf, {_preamble_sql(2)} AS estacao,
         {_preamble_sql(3)} AS codigo, {_preamble_sql(4)} AS lat, {_preamble_sql(5)} AS lon,
         {_preamble_sql(6)} AS alt, {_preamble_sql(7)} AS fund
  FROM station_lines GROUP BY archive, member)
SELECT archive, member, regexp_extract(member, '([^/]*)$', 1) AS base_name, regiao, uf,
       estacao, codigo,
       TRY_CAST(replace(lat, ',', '.') AS DOUBLE) AS latitude,
       TRY_CAST(replace(lon, ',', '.') AS DOUBLE) AS longitude,
       TRY_CAST(replace(alt, ',', '.') AS DOUBLE) AS altitude,
       CASE WHEN regexp_full_match(fund, '\\d{{2}}/\\d{{2}}/\\d{{2}}')
            THEN TRY_CAST(make_date(
                   CASE WHEN TRY_CAST(substr(fund, 7, 2) AS INTEGER) >= 70
                        THEN 1900 ELSE 2000 END + TRY_CAST(substr(fund, 7, 2) AS INTEGER),
                   TRY_CAST(substr(fund, 4, 2) AS INTEGER),
                   TRY_CAST(substr(fund, 1, 2) AS INTEGER)) AS DATE)
            ELSE TRY_CAST(try_strptime(fund, '%Y-%m-%d') AS DATE) END AS data_fundacao
FROM p
"""

STATION_COVERAGE_AUDIT_SQL = """
WITH m AS (SELECT DISTINCT archive, member, regexp_extract(member, '([^/]*)$', 1) AS base,
                  TRY_CAST(regexp_extract(archive, '^(\\d+)\\.zip$', 1) AS INTEGER) AS ano
           FROM station_lines),
g AS (SELECT pattern, foundation_year, y::INTEGER AS ano
      FROM station_roster, range(2000, 2025) t(y)),
f AS (SELECT g.pattern, g.ano, g.foundation_year, count(DISTINCT m.member) AS files
      FROM g LEFT JOIN m ON m.ano = g.ano AND contains(m.base, g.pattern)
      GROUP BY ALL)
SELECT pattern, ano, foundation_year, files,
       CASE WHEN files = 1 THEN 'ok' WHEN files > 1 THEN 'ambiguous'
            WHEN ano > foundation_year THEN 'missing' ELSE 'not_expected' END AS status
FROM f
"""


def _field_sql(names: list[str]) -> str:
    pos = ", ".join(f"list_position(hf, '{n}')" for n in names)
    raw = f"f[coalesce({pos})]" if len(names) > 1 else f"f[list_position(hf, '{names[0]}')]"
    return f"CASE WHEN trim({raw}) = '' THEN NULL ELSE {raw} END"


HOURLY_INGEST_SQL = f"""
WITH m AS (SELECT DISTINCT archive, member, regexp_extract(member, '([^/]*)$', 1) AS base
           FROM station_lines),
w AS (SELECT archive, member FROM m
      WHERE EXISTS (SELECT 1 FROM station_roster r WHERE contains(m.base, r.pattern))),
cat AS ({STATION_CATALOG_SQL}),
hdr AS (SELECT archive, member, min(line_no) AS hl, arg_min(line, line_no) AS h
        FROM station_lines
        WHERE starts_with(line, 'Data') OR starts_with(line, 'DATA (YYYY-MM-DD)')
        GROUP BY archive, member),
body AS (
  SELECT l.archive, l.member, l.line_no, string_split(l.line, ';') AS f,
         string_split(hdr.h, ';') AS hf
  FROM station_lines l JOIN hdr USING (archive, member) JOIN w USING (archive, member)
  WHERE l.line_no > hdr.hl),
raw AS (
  SELECT archive, member, line_no,
         {_field_sql(DATE_HEADERS)} AS d, {_field_sql(HOUR_HEADERS)} AS hr,
         {", ".join(f"{_field_sql(MEASURE_HEADERS[m])} AS {m}" for m in MEASURES)}
  FROM body),
typed AS (
  SELECT archive, member, line_no,
         coalesce(try_strptime(d, '%Y/%m/%d'), try_strptime(d, '%Y-%m-%d'))::DATE AS data,
         CASE WHEN regexp_full_match(trim(replace(hr, ' UTC', '')), '\\d{{2}}:?\\d{{2}}')
              THEN substr(trim(replace(hr, ' UTC', '')), 1, 2) || ':'
                   || right(trim(replace(hr, ' UTC', '')), 2) END AS hora,
         {", ".join(f"TRY_CAST(replace({m}, ',', '.') AS DOUBLE) AS {m}" for m in MEASURES)}
  FROM raw WHERE d IS NOT NULL OR hr IS NOT NULL)
SELECT t.archive, t.member, t.line_no, t.data, t.hora, c.data_fundacao,
       {", ".join(f"t.{m}" for m in MEASURES)},
       c.estacao, c.codigo, c.latitude, c.longitude, c.altitude, c.uf, c.regiao
FROM typed t JOIN cat c USING (archive, member)
"""
