"""Text files that keep every character, the manifest check, and the profile of JSON fields."""

import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daymart.plans import handover
from daymart.plans.json_profile import field_profile, json_fields
from daymart.sources.delimited import TextFormat, read_delimited, to_lines

TYPES = {"id": T.IntegerType(), "name": T.StringType(), "price": T.DecimalType(18, 2), "at": T.TimestampType(), "dt": T.StringType()}
SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in TYPES.items()])


def test_every_text_survives_a_round_trip(spark, tmp_path):
    pieces = ["", "\\", "\\N", "\\t", "\t", "\n", "\r\n", "\\\\n", "\\\t\\", "a\\\\\\tb", "\x0b\x0c \x00", "N", "😀 ｆ", None, " x "]
    texts = [None if a is None or b is None else a + b for a in pieces for b in pieces]
    rows = spark.createDataFrame([(i, x, None, None, "20231101") for i, x in enumerate(texts)], SCHEMA)
    to_lines(rows, TextFormat(escaped=True)).write.text(f"{tmp_path}/t")
    good, bad = read_delimited(spark, f"{tmp_path}/t", SCHEMA, TextFormat(escaped=True))
    assert bad.count() == 0
    assert [row["name"] for row in good.orderBy("id").collect()] == texts


def test_prices_that_do_not_fit_are_quarantined(spark, tmp_path):
    """Made-up lines with prices of too many digits."""
    lines = [f"{i}\tx\t{price}\t\\N\t20231101" for i, price in enumerate(["10.00", "10.005", "7", "1e1", "10.000", "99999999999999999.00"])]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{tmp_path}/p")
    good, bad = read_delimited(spark, f"{tmp_path}/p", SCHEMA)
    assert {row["id"]: str(row["price"]) for row in good.collect()} == {0: "10.00", 2: "7.00", 3: "10.00", 4: "10.00"}
    assert {row["reason"] for row in bad.collect()} == {"bad price"}


def test_a_lost_file_is_noticed(spark, tmp_path):
    rows = spark.range(50).select(
        F.col("id").cast("int"), F.lit("a\tb").alias("name"), F.lit(None).cast("decimal(18,2)").alias("price"),
        F.lit(None).cast("timestamp").alias("at"), F.lit("20231101").alias("dt"),
    )
    schemas = {"things": SCHEMA}
    handover.export_warehouse({"things": rows.repartition(3)}, f"{tmp_path}/files")
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(handover.TABLES, "things", SCHEMA)
        handover.import_warehouse(spark, f"{tmp_path}/files", f"{tmp_path}/new", schemas)
        assert spark.read.parquet(f"{tmp_path}/new/things.parquet").exceptAll(rows).count() == 0
        # Made up: one of the files is missing after the transfer.
        lost = next(x for x in (tmp_path / "files" / "things").glob("part-*") if x.stat().st_size)
        shutil.copytree(tmp_path / "files", tmp_path / "damaged", ignore=shutil.ignore_patterns(lost.name, f".{lost.name}.crc"))
        with pytest.raises(ValueError, match="manifest"):
            handover.import_warehouse(spark, f"{tmp_path}/damaged", f"{tmp_path}/new2", schemas)


@pytest.mark.parametrize("text, fields", [
    (None, {(None, "missing")}),
    *((x, {(None, "malformed")}) for x in ["", " ", '{"a":1', '{"a":1} 2', "{'a':1}", "NaN", "01", "[1,]", '"\n"', "﻿1", "1\x0b"]),
    (' {"a":{"b":[1,"x",{"c":null}]},"a":true} ', {
        ("$", "object"), ("$.a", "object"), ("$.a", "boolean"), ("$.a.b", "array"), ("$.a.b[*]", "number"),
        ("$.a.b[*]", "string"), ("$.a.b[*]", "object"), ("$.a.b[*].c", "null"),
    }),
    ('"{\\"a\\":1}"', {("$", "string")}),
    ("1" * 5000, {("$", "number")}),
    ('{"\\u0061 b":[]}', {("$", "object"), ("$.a b", "array")}),
])
def test_fields_of_a_text(text, fields):
    assert json_fields(text) == fields


def test_profile_counts_each_text_once(spark):
    rows = [(1, '{"a":[1,2]}'), (1, '{"a":[1,2]}'), (2, '{"a":[]}'), (3, "{"), (4, None), (5, '{"\\ud800":1}')]
    found = {tuple(row) for row in field_profile(spark.createDataFrame(rows, "id long, text string"), "x").collect()}
    assert found == {
        ("x", "$", "object", 3), ("x", "$.a", "array", 2), ("x", "$.a[*]", "number", 1), ("x", "$.?", "number", 1),
        ("x", None, "malformed", 1), ("x", None, "missing", 1),
    }
