"""Statistics feed scheduling: last requests, due endpoints and request lists.

The endpoint configuration is a small table; the request history grows
with every run and is reduced to one row per endpoint by an aggregation
with partial aggregation before it meets the configuration.
"""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENDPOINT_KEY = ["apiName", "endpointName"]

# Stands for "never requested" in the last-request table.
NEVER = "0001-01-01 00:00:00"


def _ntz(value: Any):
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(str(value)))


def latest_requests(history: DataFrame) -> DataFrame:
    """Greatest request time per API and endpoint."""
    return history.groupBy(*ENDPOINT_KEY).agg(F.max("requestDate").alias("_last"))


def last_request(endpoints: DataFrame, history: DataFrame) -> DataFrame:
    """Latest request of every configured endpoint; year 1 when there is none."""
    joined = endpoints.join(latest_requests(history), ENDPOINT_KEY, "left")
    return joined.select(*ENDPOINT_KEY,
                         F.coalesce("_last", _ntz(NEVER)).alias("ultima_requisicao"))


def due_endpoints(endpoints: DataFrame, history: DataFrame, as_of: Any) -> DataFrame:
    """Whether each endpoint is due for a refresh at ``as_of``.

    ``dias`` counts whole 24-hour periods since the last request (rounded
    toward zero); an endpoint never requested is due.
    """
    joined = endpoints.join(latest_requests(history), ENDPOINT_KEY, "left")
    dias = F.timestamp_diff("DAY", F.col("_last"), _ntz(as_of))
    return joined.select(
        *ENDPOINT_KEY, F.col("_last").alias("ultima_requisicao"), dias.alias("dias"),
        (F.col("_last").isNull() | (dias >= F.col("update_interval_in_days"))).alias("devido"))


def request_manifest(endpoints: DataFrame) -> DataFrame:
    """One full URL per endpoint and parameter set.

    Parameters are appended as ``?k=v&...`` in ascending key order, without
    escaping; an empty map adds nothing.
    """
    rows = endpoints.select(*ENDPOINT_KEY, "apiUrl", "endpointURL",
                            F.posexplode("params").alias("param_pos", "_p"))
    pairs = F.transform(F.array_sort(F.map_entries("_p")),
                        lambda e: F.concat(e["key"], F.lit("="),
                                           F.coalesce(e["value"], F.lit(""))))
    query = F.when(F.size(F.map_keys("_p")) > 0,
                   F.concat(F.lit("?"), F.array_join(pairs, "&"))).otherwise(F.lit(""))
    return rows.select(*ENDPOINT_KEY, F.col("param_pos").cast("int"),
                       F.concat("apiUrl", "endpointURL", query).alias("url"))


def feed_refresh(endpoints: DataFrame, history: DataFrame, as_of: Any) -> DataFrame:
    """The manifest rows of the endpoints due at ``as_of``."""
    due = due_endpoints(endpoints, history, as_of).where(F.col("devido")).select(*ENDPOINT_KEY)
    return request_manifest(endpoints).join(due, ENDPOINT_KEY, "left_semi")


def record_requests(requests: DataFrame, history_location: str, requested_at: Any = None,
                    info: str | None = None) -> None:
    """Append one history row per request made, stamped with its request time."""
    stamp = _ntz(requested_at) if requested_at is not None else F.localtimestamp()
    rows = requests.select(*ENDPOINT_KEY, stamp.alias("requestDate"),
                           F.lit(info).cast("string").alias("info"))
    rows.write.mode("append").parquet(history_location)


LAST_REQUEST_SQL = """
SELECT e."apiName", e."endpointName",
       coalesce(max(h."requestDate"), TIMESTAMP '0001-01-01 00:00:00') AS ultima_requisicao
FROM api_endpoints e
LEFT JOIN request_history h USING ("apiName", "endpointName")
GROUP BY ALL
"""


def due_endpoints_sql(as_of: str) -> str:
    """DuckDB SQL stating ``due_endpoints`` at ``as_of``."""
    return f"""
WITH l AS (SELECT "apiName", "endpointName", max("requestDate") AS last
           FROM request_history GROUP BY ALL)
SELECT e."apiName", e."endpointName", l.last AS ultima_requisicao,
       CAST(trunc(epoch(TIMESTAMP '{as_of}' - l.last) / 86400) AS BIGINT) AS dias,
       l.last IS NULL OR trunc(epoch(TIMESTAMP '{as_of}' - l.last) / 86400)
                         >= e.update_interval_in_days AS devido
FROM api_endpoints e LEFT JOIN l USING ("apiName", "endpointName")
"""


REQUEST_MANIFEST_SQL = """
WITH p AS (
  SELECT "apiName", "endpointName", "apiUrl", "endpointURL",
         (unnest(generate_series(0, len(params) - 1)))::INTEGER AS param_pos, params
  FROM api_endpoints WHERE len(params) > 0),
q AS (SELECT *, params[param_pos + 1] AS m FROM p)
SELECT "apiName", "endpointName", param_pos,
       "apiUrl" || "endpointURL" ||
       CASE WHEN cardinality(m) = 0 THEN ''
            ELSE '?' || array_to_string(list_transform(list_sort(map_entries(m)),
                                          lambda x: x.key || '=' || coalesce(x.value, '')), '&')
       END AS url
FROM q
"""


def feed_refresh_sql(as_of: str) -> str:
    """DuckDB SQL stating ``feed_refresh`` at ``as_of``."""
    return f"""
WITH due AS ({due_endpoints_sql(as_of)}), m AS ({REQUEST_MANIFEST_SQL})
SELECT m.* FROM m
WHERE ("apiName", "endpointName") IN (SELECT ("apiName", "endpointName") FROM due WHERE devido)
"""
