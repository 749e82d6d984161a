"""Properties: results independent of file layout, Python only where needed,
exact order statistics against brute force."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from lavoura.functions.order_stats import nearest_rank, quantiles
from lavoura.plans import jobs
from tests.conftest import TABLES, _close, rows_of


@pytest.fixture(scope="module")
def shuffled(sf001, tmp_path_factory):
    """The sf0.01 tables with rows shuffled and each table split into seven files."""
    out = tmp_path_factory.mktemp("shuffled")
    rng = random.Random(17)
    for name in TABLES:
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        order = list(range(table.num_rows))
        rng.shuffle(order)
        table = table.take(order)
        folder = out / f"{name}.parquet"
        folder.mkdir()
        step = -(-table.num_rows // 7) or 1
        for i in range(7):
            pq.write_table(table.slice(i * step, step), folder / f"part-{i}.parquet")
    return str(out)


LAYOUT_JOBS = ["correlation_table", "daily_backfill", "target_summary", "unit_repair",
               "trailing_weather", "station_catalog", "hourly_ingest", "document_series",
               "station_data_quality", "hourly_dedupe", "municipality_geocode"]


@pytest.mark.parametrize("name", LAYOUT_JOBS)
def test_results_do_not_depend_on_file_layout(spark, sf001, shuffled, name):
    job = getattr(jobs, name)
    a = rows_of(job(spark, sf001).collect())
    b = rows_of(job(spark, shuffled).collect())
    assert len(a) == len(b)
    assert all(_close(tuple(x), tuple(y)) for x, y in zip(a, b))


def test_split_does_not_depend_on_file_layout(spark, sf01, tmp_path):
    """The whole job, on source tables stored in other files and another order."""
    for name in ("harvest_reports", "station_hours", "credit_raw", "rate_raw", "fx_quotes"):
        (spark.read.parquet(f"{sf01}/{name}.parquet").orderBy(F.rand(4)).repartition(5)
         .write.parquet(f"{tmp_path}/{name}.parquet"))
    a = jobs.train_test_split(spark, sf01).select("id", "conjunto")
    b = jobs.train_test_split(spark, str(tmp_path)).select("id", "conjunto")
    assert a.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")
ALLOWED_PYTHON = {"crop_model_sweep", "single_feature_sweep", "r2_comparison",
                  "holdout_forecast", "batch_score", "production_model_training"}
PLAN_JOBS = ["correlation_table", "rank_crops_by_weather", "correlation_matrix",
             "municipality_geocode", "monthly_feature_base", "trailing_weather",
             "annual_feature_base", "target_summary", "clean_targets", "feature_scaling",
             "document_series", "document_classifications", "failed_responses",
             "request_manifest", "feed_refresh", "hourly_ingest", "station_catalog",
             "daily_backfill", "station_data_quality", "monthly_weather", "monthly_features",
             "annual_indicators", "approx_yield_quartiles"]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_in_relational_plans(spark, sf001, name):
    assert name not in ALLOWED_PYTHON
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = jobs.monthly_yield(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(produto), IsNotNull(nrAno), IsNotNull(nrMes)]" in plan
    assert "municipio" not in plan.split("ReadSchema:")[1].split("\n")[0]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=300))
def test_quantiles_match_brute_force(spark, values):
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, v double")
    ranks = {"q1": nearest_rank(0.25), "q3": nearest_rank(0.75)}
    row = quantiles(df, ["g"], "v", ranks).first()
    s = sorted(float(v) for v in values)
    n = len(s)
    assert row["q1"] == s[int((n - 1) * 0.25 + 0.5)]
    assert row["q3"] == s[int((n - 1) * 0.75 + 0.5)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_quartiles_within_rank_error(spark, scale):
    from tests.conftest import data_dir, duck
    folder = data_dir(scale)
    got = {r["produto"]: r for r in jobs.approx_yield_quartiles(spark, folder).collect()}
    values: dict[str, list[float]] = {}
    for produto, v in duck(folder).sql(
            'SELECT produto, "nrProdutividade" FROM harvest_reports '
            "WHERE produto IS NOT NULL").fetchall():
        values.setdefault(produto, [])
        if v is not None:
            values[produto].append(v)
    assert set(got) == set(values)
    for produto, vals in values.items():
        row = got[produto]
        assert row["n"] == len(vals)
        if not vals:
            assert row["q1"] is None and row["mediana"] is None and row["q3"] is None
            continue
        n = len(vals)
        for label, q in (("q1", 0.25), ("mediana", 0.5), ("q3", 0.75)):
            x = row[label]
            assert x in vals
            below = sum(v < x for v in vals)
            upto = sum(v <= x for v in vals)
            assert below <= (q + 0.01) * n and upto >= (q - 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_distinct_within_ten_percent(spark, scale):
    from tests.conftest import data_dir, duck
    folder = data_dir(scale)
    exact = {(p, a): (n, d) for p, a, n, d in duck(folder).sql(
        'SELECT produto, "nrAno", count(*), count(DISTINCT municipio) FROM harvest_reports '
        'WHERE produto IS NOT NULL AND "nrAno" IS NOT NULL GROUP BY ALL').fetchall()}
    got = {(r["produto"], r["nrAno"]): (r["relatorios"], r["municipios"])
           for r in jobs.approx_distinct_municipalities(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, (n, d) in exact.items():
        assert got[key][0] == n
        assert abs(got[key][1] - d) <= 0.1 * d
