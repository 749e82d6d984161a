"""Edge cases on small tables built in the test, with values worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lavoura.functions.columns import safe_corr
from lavoura.functions.order_stats import median_interpolated, nearest_rank, quantiles
from lavoura.operators import cleaning, correlation, filters, weather
from lavoura.schemas import HOURLY_COLUMNS, MEASURES
from lavoura.sources import feeds, stations, tables

# Made-up people, only for the filter tests.
PEOPLE = [(1, "Ana", 25, "F"), (2, "Bruno", 30, "M"), (3, "Caio", 22, "M"),
          (4, "Duda", 28, "F"), (5, "Eva", 35, "F")]


def people(spark):
    return spark.createDataFrame(PEOPLE, "ID long, Name string, Age long, Sex string")


def ids(df, col="ID"):
    return sorted(r[0] for r in df.select(col).collect())


def test_comparison_filter_ands_every_test(spark):
    out = filters.comparison_filter(people(spark), [("Age", ">=", 30), ("Sex", "==", "F")])
    assert ids(out) == [5]


def test_comparison_filter_without_specs_keeps_all(spark):
    assert ids(filters.comparison_filter(people(spark), [])) == [1, 2, 3, 4, 5]


def test_comparison_filter_null_fails_every_test(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "ID long, s string")
    assert ids(filters.comparison_filter(df, [("s", "!=", "y")])) == [2]


def test_comparison_filter_unknown_column_fails(spark):
    with pytest.raises(ValueError):
        filters.comparison_filter(people(spark), [("Nope", "==", 1)])


def test_saved_filters_replace_by_column_and_operator(spark):
    specs = [("Age", ">=", 30), ("Age", ">=", 25), ("ID", "!=", 1), ("ID", "!=", 2)]
    assert ids(filters.saved_filter_set(people(spark), specs)) == [4, 5]


def test_saved_filter_set_editing(spark):
    fs = filters.FilterSet([("Age", ">=", 30)])
    fs.set_filter(("Age", ">=", 25))
    fs.set_filter(("ID", "!=", 1))
    assert fs.filters() == [("Age", ">=", 25), ("ID", "!=", 1)]
    fs.remove_filter(("ID", "!=", repr("1")))
    assert fs.filters() == [("Age", ">=", 25), ("ID", "!=", 1)]
    fs.remove_filter(("ID", "!=", repr(1)))
    assert ids(fs.apply(people(spark))) == [1, 2, 4, 5]
    with pytest.raises(ValueError):
        filters.saved_filter_set(people(spark), [("Age", "~", 1)])


def test_equality_filter_null_value_and_unknown_names(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "k long, s string")
    assert ids(tables.equality_filter(df, {"s": None}), "k") == [2]
    assert ids(tables.equality_filter(df, {"s": "a", "nope": 5}), "k") == [1]
    assert ids(tables.equality_filter(df, {}), "k") == [1, 2, 3]


def test_delete_keeps_nulls_and_rejects_bad_requests(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    kept = tables.delete_matching(df, {"k": 1})
    assert sorted((r[0] for r in kept.collect()), key=lambda v: (v is None, v)) == [2, None]
    with pytest.raises(ValueError):
        tables.delete_matching(df, {})
    with pytest.raises(ValueError):
        tables.delete_matching(df, {"typo": 1})


def test_deleted_rows_are_gone_from_the_table(spark, tmp_path):
    src = str(tmp_path / "t")
    spark.createDataFrame([(1,), (2,), (None,)], "k long").write.parquet(src)
    spark.catalog.createTable("numeros", src, "parquet")
    with pytest.raises(ValueError):
        tables.delete_rows(spark, "numeros", {"typo": 2}, str(tmp_path / "t1"))
    assert spark.table("numeros").count() == 3
    tables.delete_rows(spark, "numeros", {"k": 2}, str(tmp_path / "it's t2"))
    assert {r.k for r in spark.table("numeros").collect()} == {1, None}
    tables.delete_rows(spark, "numeros", {"k": None}, str(tmp_path / "t3"))
    assert [r.k for r in spark.table("numeros").collect()] == [1]
    assert spark.read.parquet(src).count() == 3


def hour_rows(spark, rows):
    """Hourly rows with only some measures set; the rest are null."""
    full = []
    for i, r in enumerate(rows):
        base = {c: None for c in HOURLY_COLUMNS}
        base.update(id=i, data=dt.date(2020, 1, 1), hora=f"{i:02d}:00",
                    data_fundacao=dt.date(2007, 5, 26), estacao="VALE ALTO", codigo="X001")
        base.update(r)
        full.append(tuple(base[c] for c in HOURLY_COLUMNS))
    schema = ", ".join(
        f"{c} {'long' if c == 'id' else 'date' if c in ('data', 'data_fundacao') else 'string' if c in ('hora', 'estacao', 'codigo', 'uf', 'regiao') else 'double'}"
        for c in HOURLY_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_daily_rollup_skips_sentinels(spark):
    h = hour_rows(spark, [{"precipitacao": 1.5, "temp_bulbo_seco": 20.0},
                          {"precipitacao": -9999.0, "temp_bulbo_seco": -9999.0},
                          {"precipitacao": 2.5, "temp_bulbo_seco": 22.0}])
    row = weather.daily_weather(h).first()
    assert row["precipitacao"] == 4.0
    assert row["temp_bulbo_seco"] == 21.0


def test_daily_rollup_all_sentinels(spark):
    h = hour_rows(spark, [{"precipitacao": -9999.0, "temp_bulbo_seco": -9999.0}] * 3)
    row = weather.daily_weather(h).first()
    assert row["precipitacao"] == 0.0
    assert row["temp_bulbo_seco"] is None


@pytest.mark.parametrize("dirs,expected", [
    ([350.0, 10.0], 0.0), ([350.0, 20.0], 5.0), ([270.0, None], 270.0), ([None], None)])
def test_wind_direction(spark, dirs, expected):
    h = hour_rows(spark, [{"vento_dir": d} for d in dirs])
    got = weather.daily_weather(h).first()["vento_dir"]
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, abs=1e-9)
        assert 0.0 <= got < 360.0


def test_first_coordinate_of_the_day(spark):
    h = hour_rows(spark, [{"altitude": None}, {"altitude": 850.0}, {"altitude": 800.0}])
    assert weather.daily_weather(h).first()["altitude"] == 850.0


def test_repeated_loads_count_once(spark):
    h = hour_rows(spark, [{"precipitacao": 1.0}, {"precipitacao": 2.0}])
    again = h.withColumn("id", F.col("id") + 100)
    row = weather.daily_weather(h.unionByName(again)).first()
    assert row["precipitacao"] == 3.0
    assert weather.hourly_dedupe(h.unionByName(again)).count() == 2


def test_many_hours_are_compared_in_more_tasks(spark, monkeypatch):
    h = hour_rows(spark, [{"data": dt.date(2020, 1, 1) + dt.timedelta(d), "hora": f"{i:02d}:00", "precipitacao": 1.0 * i}
                          for d in range(50) for i in range(4)])
    expected = sorted(weather.daily_weather(h).select("data", "precipitacao").collect())
    monkeypatch.setattr(weather, "TASK_ROWS", 2)
    assert weather.distinct_loads(h, weather.DAY_KEY).rdd.getNumPartitions() == 100
    assert sorted(weather.daily_weather(h).select("data", "precipitacao").collect()) == expected
    assert len(expected) == 50


def corr_of(spark, pairs, partitions=1):
    df = spark.createDataFrame(pairs, "x double, y double").repartition(partitions)
    return df.agg(safe_corr("x", "y").alias("r")).first()["r"]


def test_correlation_small(spark):
    assert corr_of(spark, [(1.0, 1.0), (2.0, 3.0), (3.0, 2.0)]) == pytest.approx(0.5)


def test_correlation_constant_side_is_null(spark):
    assert corr_of(spark, [(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)]) is None


def test_correlation_constant_over_partitions_is_null(spark):
    import random
    rng = random.Random(7)
    pairs = [(0.1, rng.random()) for _ in range(77)]
    assert corr_of(spark, pairs, partitions=7) is None


def test_correlation_needs_three_joined_months(spark):
    yields = spark.createDataFrame(
        [("A", 2020, m, y) for m, y in [(1, 1.0), (2, 3.0), (3, 2.0)]],
        "produto string, ano int, mes int, produtividade_media double")
    ind = spark.createDataFrame(
        [("selic", "valor", 2020, m, x) for m, x in [(1, 1.0), (2, 2.0), (3, None)]],
        "fonte string, variavel string, ano int, mes int, x double")
    out = correlation.correlate(yields, ind).first()
    assert out["correlacao"] == pytest.approx(1.0)
    two = correlation.correlate(yields.where("mes < 3"), ind)
    assert two.count() == 0


def test_correlation_matrix_keeps_rate_and_dollar(spark):
    df = spark.createDataFrame([("A", "selic", "valor", 0.1), ("A", "dollar", "valor", 0.2)],
                               "produto string, fonte string, variavel string, correlacao double")
    row = correlation.correlation_matrix(df).first()
    assert row["dollar: valor"] == 0.2 and row["selic: valor"] == 0.1


def test_rank_crops_ignores_nan_and_breaks_ties_by_name(spark):
    df = spark.createDataFrame(
        [("B", "clima", "a", -0.5), ("A", "clima", "a", 0.5), ("C", "clima", "a", float("nan")),
         ("C", "selic", "valor", 0.9)],
        "produto string, fonte string, variavel string, correlacao double")
    rows = correlation.rank_crops_by_weather(df).orderBy("posicao").collect()
    assert [(r["produto"], r["score"], r["posicao"]) for r in rows] == [
        ("A", 0.5, 1), ("B", 0.5, 2), ("C", 0.0, 3)]


def values_df(spark, values, key="g"):
    return spark.createDataFrame([(key, float(v)) for v in values], "g string, v double")


def test_nearest_rank_quartiles(spark):
    q = quantiles(values_df(spark, [1, 2, 3, 4]), ["g"], "v",
                  {"q1": nearest_rank(0.25), "q3": nearest_rank(0.75)}).first()
    assert (q["q1"], q["q3"]) == (2.0, 3.0)


def test_iqr_bounds_are_inclusive(spark):
    kept = cleaning.iqr_filter(values_df(spark, [1, 2, 3, 4, 7]), ["g"], "v")
    assert sorted(r["v"] for r in kept.collect()) == [1, 2, 3, 4, 7]
    kept = cleaning.iqr_filter(values_df(spark, [1, 2, 3, 4, 8]), ["g"], "v")
    assert sorted(r["v"] for r in kept.collect()) == [1, 2, 3, 4]


def test_unit_repair_one_pass(spark):
    df = spark.createDataFrame([("A", float(v)) for v in [8, 9, 10, 500, 12000]],
                               "produto string, producao double")
    out = cleaning.unit_repair(df)
    assert sorted(r["producao_corrigida"] for r in out.collect()) == [8, 9, 10, 12, 500]


def test_median_is_interpolated(spark):
    m = median_interpolated(values_df(spark, [4, 1, 3, 2]), ["g"], "v").first()["mediana"]
    assert m == 2.5


def test_order_statistics_match_brute_force_for_uneven_groups(spark):
    import random
    rng = random.Random(3)
    vals = [round(rng.gauss(0, 10), 2) for _ in range(3000)] + [5.0] * 500
    df = values_df(spark, vals).unionByName(values_df(spark, [1, 2, 3], key="h"))
    ranks = {"q1": nearest_rank(0.25), "mediana": nearest_rank(0.5), "q3": nearest_rank(0.75)}
    got = {r["g"]: r for r in quantiles(df, ["g"], "v", ranks).collect()}
    for key, data in (("g", vals), ("h", [1.0, 2.0, 3.0])):
        s = sorted(data)
        n = len(s)
        for label, q in (("q1", 0.25), ("mediana", 0.5), ("q3", 0.75)):
            assert got[key][label] == s[int((n - 1) * q + 0.5)]


def test_scaling_statistics_population_and_constant(spark):
    df = spark.createDataFrame([("A", 1.0, 5.0), ("A", 2.0, 5.0), ("A", 3.0, 5.0)],
                               "produto string, a double, b double")
    stats = {r["variavel"]: r for r in cleaning.scaling_statistics(df, ["a", "b"]).collect()}
    a, b = stats["a"], stats["b"]
    assert (1.0 - a["media"]) / a["escala"] == pytest.approx(-1.224745, abs=1e-6)
    assert b["escala"] == 1.0 and (5.0 - b["media"]) / b["escala"] == 0.0


def test_split_sizes_and_repeatability(spark):
    df = spark.createDataFrame([(i, "A" if i % 3 else "B", float(i)) for i in range(1, 101)],
                               "id long, produto string, v double")
    a = cleaning.train_test_split(df)
    counts = {r["produto"]: r["count"] for r in
              a.where("conjunto = 'teste'").groupBy("produto").count().collect()}
    assert counts == {"A": 14, "B": 7}
    b = cleaning.train_test_split(df.repartition(5).orderBy(F.rand(1)))
    ka = sorted((r["id"], r["conjunto"]) for r in a.collect())
    kb = sorted((r["id"], r["conjunto"]) for r in b.collect())
    assert ka == kb


def test_split_of_many_rows_keeps_exact_size(spark):
    df = spark.createDataFrame([(i, "A", float(i % 17)) for i in range(1, 2001)],
                               "id long, produto string, v double")
    out = cleaning.train_test_split(df)
    assert out.where("conjunto = 'teste'").count() == 400


def test_coverage_statuses(spark):
    roster = spark.createDataFrame([("A700_VALE", 2007)], "pattern string, foundation_year int")
    lines = spark.createDataFrame(
        [("2009.zip", "X_A700_VALE_2009.CSV", 0, "x"),
         ("2010.zip", "2010/X_A700_VALE_a.CSV", 0, "x"),
         ("2010.zip", "2010/X_A700_VALE_b.CSV", 0, "x")],
        "archive string, member string, line_no int, line string")
    out = {r["ano"]: (r["files"], r["status"]) for r in
           stations.coverage_audit(lines, roster, 2007, 2010).collect()}
    assert out == {2007: (0, "not_expected"), 2008: (0, "missing"), 2009: (1, "ok"),
                   2010: (2, "ambiguous")}


def test_due_uses_whole_days(spark):
    endpoints = spark.createDataFrame([("API", "e", 7)],
                                      "apiName string, endpointName string, "
                                      "update_interval_in_days int")
    history = spark.createDataFrame([("API", "e", dt.datetime(2024, 1, 1, 23, 0))],
                                    "apiName string, endpointName string, "
                                    "requestDate timestamp_ntz")
    early = feeds.due_endpoints(endpoints, history, "2024-01-08 01:00:00").first()
    late = feeds.due_endpoints(endpoints, history, "2024-01-08 23:00:00").first()
    assert (early["dias"], early["devido"]) == (6, False)
    assert (late["dias"], late["devido"]) == (7, True)


def test_never_requested_is_due(spark):
    endpoints = spark.createDataFrame([("API", "e", 7)],
                                      "apiName string, endpointName string, "
                                      "update_interval_in_days int")
    history = spark.createDataFrame([], "apiName string, endpointName string, "
                                        "requestDate timestamp_ntz")
    row = feeds.due_endpoints(endpoints, history, "2024-01-08 01:00:00").first()
    assert row["devido"] and row["dias"] is None


@pytest.mark.parametrize("text,expected", [
    ("26/05/07", dt.date(2007, 5, 26)), ("01/02/99", dt.date(1999, 2, 1)),
    ("2007-05-26", dt.date(2007, 5, 26)), ("sem data", None)])
def test_founding_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(stations.founding_date(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("0100 UTC", "01:00"), ("01:00", "01:00"), ("", None)])
def test_hours(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(stations.observation_hour(F.col("v"))).first()[0] == expected


def test_preamble_strips_one_separator(spark):
    df = spark.createDataFrame([("UF:;;A",), ("LATITUDE:; -19,5 ",)], "line string")
    got = [r[0] for r in df.select(stations.preamble_value(F.col("line"))).collect()]
    assert got == [";A", "-19,5"]


def test_measure_values(spark):
    assert MEASURES[0] == "precipitacao"
    from lavoura.functions.columns import decimal_comma
    df = spark.createDataFrame([(",8",), ("-9999",), ("1.5",), (None,), ("x",)], "v string")
    got = [r[0] for r in df.select(decimal_comma("v")).collect()]
    assert got == [0.8, -9999.0, 1.5, None, None]


def test_strip_separator_every_string_column(spark):
    from lavoura.functions.columns import strip_separator
    df = spark.createDataFrame([(";;A", ";b", 1, None)], "a string, b string, n int, c string")
    assert tuple(strip_separator(df).first()) == (";A", "b", 1, None)


def test_date_range_adds_year_bounds_on_partitioned_tables(spark, tmp_path):
    loc = str(tmp_path / "t")
    df = spark.createDataFrame([(dt.date(2019, 12, 31), 2019), (dt.date(2020, 1, 2), 2020)],
                               "data date, ano int")
    df.write.partitionBy("ano").parquet(loc)
    out = tables.date_range_filter(spark.read.parquet(loc), "data", "2020-01-01", None)
    assert [r["data"] for r in out.collect()] == [dt.date(2020, 1, 2)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ano" in plan.split("PartitionFilters")[1][:200]
    with pytest.raises(ValueError):
        tables.date_range_filter(df, "nope", "2020-01-01")


def test_chart_bounds_pick_columns_and_parse_text(spark):
    df = spark.createDataFrame([("2020-01-02", 3.0), ("2020-02-01", 1.0), ("ruim", 2.0)],
                               "report_date string, v double")
    row = filters.chart_bounds(df, "2024-01-01").first()
    assert (row["data_min"], row["data_max"], row["valor_min"], row["valor_max"]) == (
        dt.date(2020, 1, 2), dt.date(2020, 2, 1), 1.0, 3.0)
    empty = spark.createDataFrame([("x", 1.0)], "Date string, v double")
    assert filters.chart_bounds(empty, "2024-01-01").first()["data_min"] == dt.date(2024, 1, 1)


def test_unknown_table_or_date_column_fails(spark, sf001):
    with pytest.raises(ValueError):
        tables.read_table(spark, sf001, "nao_existe")
    with pytest.raises(ValueError):
        tables.table_scan(spark, sf001, "station_hours", date_column="dia",
                          first_date="2005-01-01")


def test_station_scan_null_code_and_bounds(spark, sf001):
    every = tables.station_scan(spark, sf001)
    nulls = tables.station_scan(spark, sf001, codigo=None)
    assert nulls.count() == every.where(F.col("codigo").isNull()).count()
    bounded = tables.station_scan(spark, sf001, first_date="2005-01-01", last_date="2005-12-31")
    assert bounded.count() == every.where(F.year("data") == 2005).count()


def correlation_of(spark, pairs):
    from lavoura.functions.columns import safe_corr
    return spark.createDataFrame(pairs, "x double, y double").agg(safe_corr("x", "y")).first()[0]


def test_correlation_of_a_constant_up_to_rounding_is_null(spark):
    means = [0.1, (0.1 + 0.1 + 0.1) / 3, 0.1, (0.1 + 0.1 + 0.1) / 3]
    assert len(set(means)) == 2
    assert correlation_of(spark, list(zip([1.0, 2.0, 3.0, 5.0], means))) is None


def test_correlation_with_nan_is_null_and_tiny_values_count(spark):
    assert correlation_of(spark, [(1.0, 1.0), (2.0, float("nan")), (3.0, 2.0)]) is None
    assert correlation_of(spark, [(1e-100, 1.0), (2e-100, 2.0), (3e-100, 4.0)]) == pytest.approx(
        0.981980506)
