"""CSV files read by column name."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from pyspark.errors import PySparkException

from lavoura.operators.places import read_gazetteer_csv
from lavoura.sources import economic
from lavoura.sources.csv_files import yearly_files


def write(path, *rows) -> None:
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator="\n").writerows(rows)


def test_order_of_columns_changes_nothing(spark, tmp_path, caplog):
    odd = ['03', ' "x", y ', "a\r\nb\n", "1,5"]
    write(tmp_path / "f_2001.csv", ["a", "b", "c", "d"], odd, ["", "é", "", ""])
    write(tmp_path / "f_2003.csv", ["d", "mais", "c", "b", "a"], [odd[3], "z", *odd[2::-1]])
    got = yearly_files(spark, str(tmp_path / "f_{year}.csv"), ["a", "b", "c", "d"], 2000, 2003)
    assert [tuple(r) for r in got.collect()] == [tuple(odd), (None, "é", None, None), tuple(odd)]
    assert "2000, 2002" in caplog.text
    none = yearly_files(spark, str(tmp_path / "f_{year}.csv"), ["a"], 1990, 1991)
    assert none.columns == ["a"] and none.count() == 0


def test_missing_column_stops_the_read(spark, tmp_path):
    write(tmp_path / "f_2001.csv", ["data", "Valor"], ["2001-01-02", "1"])
    with pytest.raises(ValueError, match="valor"):
        economic.read_rate_years(spark, str(tmp_path / "f_{year}.csv"), 2001, 2001)


@pytest.mark.parametrize("row", [["2001-02-30", "1"], ["02/01/2001", "1"], ["2001-01-02", "1.234,5"]])
def test_unreadable_rates_stop_the_read(spark, tmp_path, row):
    write(tmp_path / "f_2001.csv", ["valor", "data"], ["0,05", "2001-01-02"], ["0.06", "2001-01-03"])
    good = economic.read_rate_years(spark, str(tmp_path / "f_{year}.csv"), 2001, 2001).collect()
    assert [tuple(r) for r in good] == [(dt.date(2001, 1, 2), 0.05), (dt.date(2001, 1, 3), 0.06)]
    write(tmp_path / "f_2002.csv", ["data", "valor"], row)
    with pytest.raises(PySparkException, match="unreadable"):
        economic.read_rate_years(spark, str(tmp_path / "f_{year}.csv"), 2001, 2002).collect()


def test_gazetteer_without_coordinates(spark, tmp_path):
    write(tmp_path / "g.csv", ["nome", "uf", "longitude", "latitude", "codigo_ibge"],
          ["Pão-Doce", "MG", "", "-19.5", "31"], ["Pão-Doce", "MG", "-44", "", "32"])
    got = read_gazetteer_csv(spark, str(tmp_path / "g.csv")).collect()
    assert [tuple(r) for r in got] == [(31, "Pão-Doce", "PÃO-DOCE", -19.5, None), (32, "Pão-Doce", "PÃO-DOCE", None, -44.0)]
