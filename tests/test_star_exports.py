"""Loads of exported stars: made-up files, good and bad."""

from __future__ import annotations

import pytest
from strata.sources import catalog

CUSTOMER = "1,10,C10,Ada,Ash,Germany,Single,Female,2000-01-02,2020-01-01"
PRODUCT = '7,70,P70,"Saddle, ""soft""",AA_BB,Parts,Saddles,No,5,Road,2020-01-01'
SALES = ["S1,7,1,2024-01-01,2024-01-02,2024-01-03,10,1,10", "S2,8,1,,,,10,1,10", "S3,,2,,,,10,1,10", "S4,8,2,,,,10,1,10", "S5,,,,,,10,1,10"]


@pytest.fixture
def folder(spark, tmp_path):
    def write(*exports):
        rows = [row for rows in exports for row in rows]
        path = tmp_path / str(len(list(tmp_path.iterdir())))
        spark.createDataFrame(rows, "export_id long, file_name string, line_no int, line string").write.parquet(f"{path}/gold_snapshot_lines.parquet")
        return str(path)

    return write


def test_tables_change_together_or_not_at_all(spark, monkeypatch):
    def numbers(n):
        return {name: spark.range(n) for name in ("a", "b", "c")}

    def held():
        return [spark.table(f"together.{name}").count() for name in "abc"]

    catalog.refresh_together(numbers(2), "together")
    append = catalog.append_rows

    def stop(df, table):
        if table.endswith(".c"):
            raise RuntimeError("made-up stop for the test")
        return append(df, table)

    monkeypatch.setattr(catalog, "append_rows", stop)
    with pytest.raises(RuntimeError):
        catalog.refresh_together(numbers(5), "together")
    assert held() == [2, 2, 2]
    monkeypatch.undo()
    catalog.refresh_together(numbers(3), "together")
    assert held() == [3, 3, 3]
