"""Edge cases of the column rules, on small rows built here (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import cleanse as C

REPAIRS = [
    # sales, quantity, price -> load sales, load price, check sales, check price
    (20, 2, 10, 20, 10, 20, 10),
    (None, 2, 10, 20, 10, 20, 10),
    (0, 2, 10, 20, 10, 20, 10),
    (-30, 2, 10, 20, 10, 30, 10),
    (25, 2, 10, 20, 10, 20, 10),
    (20, 2, -10, 20, 10, 20, 10),
    (25, 2, None, 25, 12, 25, 12),
    (20, 2, 0, 0, 10, 0, None),
    (None, 2, -10, 20, None, 20, 10),
    (-7, 2, None, None, -3, 7, -3),
    (20, 0, None, 20, None, 20, None),
    (None, 2, None, None, None, 0, None),
    (20, -2, 10, -20, 10, 20, 10),
    (20, None, 10, 20, 10, 20, 10),
]


def test_sales_repairs(spark):
    df = spark.createDataFrame([r[:3] for r in REPAIRS], "s int, q int, p int")
    got = df.select(
        C.repair_sales("s", "q", "p"), C.repair_price("s", "q", "p"),
        C.repair_sales_abs("s", "q", "p"), C.repair_price_abs("s", "q", "p"),
    ).collect()
    assert [tuple(r) for r in got] == [r[3:] for r in REPAIRS]


def test_int_to_date(spark):
    df = _decimals(spark, [20200229, 0, -1, 1234, 9999999, None])
    got = [r[0] for r in df.select(C.int_to_date("d")).collect()]
    assert got == [dt.date(2020, 2, 29), None, None, None, None, None]
    bad = _decimals(spark, [20210230])
    assert bad.select(C.int_to_date("d", strict=False)).first()[0] is None
    with pytest.raises(Exception):
        bad.select(C.int_to_date("d")).collect()


def _decimals(spark, values, name="d"):
    df = spark.createDataFrame([(v,) for v in values], f"{name} bigint")
    return df.select(F.col(name).cast("decimal(8,0)").alias(name))


def _one(spark, values, expr, dtype="string"):
    if dtype.startswith("decimal"):
        df = _decimals(spark, values, "c")
    else:
        df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(expr).collect()]


def test_decodes(spark):
    assert _one(spark, [" f ", "Female", "", None], C.decode("c", C.GENDER_LABELS)) == ["Female", "N/A", "N/A", "N/A"]
    assert _one(spark, [" male ", "F", "?", None], C.decode_synonyms("c", C.GENDER_SYNONYMS)) == [
        "Male", "Female", "N/A", "N/A"]
    assert _one(spark, ["USA ", "us", " France", " ", None, "DE"], C.normalize_country("c")) == [
        "United States", "us", "France", "N/A", "N/A", "Germany"]
    assert _one(spark, ["us", "United Status", "de", " France", None], C.audit_country_label("c")) == [
        "United States", "United States", "de", " France", "Unknown"]


def test_key_parts(spark):
    assert _one(spark, ["AA-BB-CC-1", "AB"], C.category_id("c")) == ["AA_BB", "AB"]
    assert _one(spark, ["AA-BB-CC-1", "AB"], C.product_number("c")) == ["CC-1", ""]
    assert _one(spark, ["NASX1", "NASNAS1", "nasX1", "NAS", None], C.strip_prefix("c", "NAS")) == [
        "X1", "NAS1", "nasX1", "", None]
    assert _one(spark, ["A-B-1"], C.remove_separator("c", "-")) == ["AB1"]
    assert _one(spark, ["\tname ", " a b "], C.trim_text("c")) == ["\tname", "a b"]


def test_future_dates_and_preference(spark):
    as_of = dt.date(2024, 6, 1)
    values = [as_of, dt.date(1900, 1, 1), as_of + dt.timedelta(days=1), None]
    assert _one(spark, values, C.null_future_dates("c", as_of), "date") == [as_of, dt.date(1900, 1, 1), None, None]
    df = spark.createDataFrame(
        [("Male", "Female"), ("N/A", "Female"), (None, "Female"), ("N/A", None)], "a string, b string"
    )
    assert [r[0] for r in df.select(C.prefer_source("a", "b")).collect()] == ["Male", "Female", "Female", "N/A"]


def test_number_text_length(spark):
    got = _one(spark, [-1234567, 0, 12345678, None], C.number_text_length("c"), "decimal(8,0)")
    assert got == [8, 1, 8, None]


def test_preview_levels(spark):
    df = spark.createDataFrame([("f",), (" M",), ("F",)], "c string")
    got = df.select(*[C.preview_label("c", C.GENDER_LABELS, lvl) for lvl in ("exact", "upper", "trimmed")]).collect()
    assert [tuple(r) for r in got] == [
        ("Unknown", "Female", "Female"), ("Unknown", "Unknown", "Male"), ("Female", "Female", "Female")]


def test_zero_as_null(spark):
    assert _one(spark, [0, -5, None], C.zero_as_null("c"), "decimal(8,0)") == [None, -5, None]
