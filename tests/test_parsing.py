"""Raw export parsing: the CSV reader keeps awkward rows whole and numbers parse leniently."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from driftless.functions import parse_decimal, parse_whole_number
from driftless.operators import ingest
from driftless.sources.exports import read_raw_csv


def test_whole_numbers(spark):
    values = [" 12 ", "12.7", "+5", "-3", "", "n/a", "1e3", " 0", None, "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_whole_number(F.col("s"))).collect()]
    assert got == [12, None, 5, -3, None, None, None, 0, None, None]


def test_decimal_numbers(spark):
    values = [" 91 ", "88.5", "$25", "12,50", "NaN", "nan", "-Infinity", "infinity", "1e3", ".5", "5.", "ninety", "", "-1", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_decimal(F.col("s"))).collect()]
    assert got[0] == 91.0 and got[1] == 88.5 and got[2] is None and got[3] is None
    assert math.isnan(got[4]) and math.isnan(got[5])
    assert got[6] == float("-inf") and got[7] == float("inf")
    assert got[8] == 1000.0 and got[9] == 0.5 and got[10] == 5.0
    assert got[11] is None and got[12] is None and got[13] == -1.0 and got[14] is None


def test_csv_with_awkward_rows(spark):
    # Made-up export rows for the test: a blank first header, a quoted comma, doubled quotes,
    # a quoted newline, a non-numeric id, a NaN price and an extra column.
    text = (
        ",country,description,points,price,variety,extra\n"
        '1,France,"Dry, crisp",90,12.5,Chablis,x\n'
        '2,Italy,"Says ""wow"" loudly",88,NaN,Barolo,y\n'
        '3,Spain,"Line one\nline two",85,$9,Rioja,z\n'
        'abc,US,"No id",80,10,Zin,w\n'
    )
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "raw.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    raw = read_raw_csv(spark, folder)
    assert "_c0" in raw.columns
    rows = {r["wine_id"]: r for r in ingest.parse_raw(raw).collect()}
    assert rows[1]["description"] == "Dry, crisp"
    assert rows[2]["description"] == 'Says "wow" loudly' and math.isnan(rows[2]["price"])
    assert rows[3]["description"] == "Line one\nline two" and rows[3]["price"] is None
    assert None in rows and rows[None]["country"] == "US"
    q = ingest.quarantine(raw).collect()
    assert [(r["raw_id"], r["reason"]) for r in q] == [("abc", "bad_id")]


def test_ingest_keeps_greatest_duplicate(spark):
    raw = spark.createDataFrame(
        [("7", "US", "b", "90", "10", "Zin"), ("7", "US", "a", "95", "NaN", "Zin"), ("7", "US", "b", "90", "10", "Zin"),
         ("8", None, "x", "90", "1", "Red"), ("9", "FR", "", "80", None, None)],
        "_c0 string, country string, description string, points string, price string, variety string",
    )
    rows = {r["wine_id"]: r for r in ingest.clean_rows(raw, 5).collect()}
    assert set(rows) == {7, 9}
    assert rows[7]["description"] == "a" and rows[7]["points"] == 95.0 and rows[7]["ts"] == 5
    assert rows[9]["description"] == ""
