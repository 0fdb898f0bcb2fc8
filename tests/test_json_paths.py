"""JSON path extraction: the documented goldens, malformed text and nested attributes."""

from __future__ import annotations

from pyspark.sql import functions as F

from daymart.functions.json_paths import json_scalar, json_text, nested_json_text
from daymart.plans.attributes import poi_ext_false_name_filter
from daymart.plans.entries import entry_nested_json, is_organic, organic_entry_counts

DOC = '{"status": {"person": {"name": false}}}'


def test_path_goldens(spark):
    df = spark.createDataFrame([(1, DOC)], "id int, content string")
    row = df.select(
        json_text(F.col("content"), "$.status").alias("a"),
        json_text(F.col("content"), "$.status.person").alias("b"),
        json_text(F.col("content"), "$.status.person.name").alias("c"),
    ).first()
    assert (row.a, row.b, row.c) == ('{"person":{"name":false}}', '{"name":false}', "false")


def test_false_name_filter_keeps_boolean_and_string_false(spark):
    rows = [
        (7, DOC),
        (31, DOC),
        (40, '{"status": {"person": {"name": true}}}'),
        (41, '{"status": {"person": {"name": "false"}}}'),
        (42, '{"status": {"person": {"name": "False"}}}'),
        (43, '{"status": "plain"}'),
        (44, '{"status": {"person": {"name": false}'),
        (45, None),
        (46, '{"status": {"person": {"name": null}}}'),
    ]
    df = spark.createDataFrame(rows, "ext_id bigint, content string")
    kept = sorted(r.ext_id for r in poi_ext_false_name_filter(df).collect())
    assert kept == [7, 31, 41]


def test_malformed_and_missing_give_null(spark):
    df = spark.createDataFrame(
        [('{"a": 1, "b": ',), ("",), (None,), ('{"a": null}',), ("[1, 2]",)], "j string"
    )
    got = [r[0] for r in df.select(json_text(F.col("j"), "$.a")).collect()]
    assert got == [None, None, None, None, None]


def test_scalar_is_null_for_objects_and_arrays(spark):
    df = spark.createDataFrame(
        [('{"x": {"k": 1}}',), ('{"x": [1]}',), ('{"x": "{\\"k\\": 1}"}',), ('{"x": 1.5}',),
         ('{"x": true}',), ('{"x": null}',)],
        "j string",
    )
    got = [r[0] for r in df.select(json_scalar(F.col("j"), "$.x")).collect()]
    assert got == [None, None, '{"k": 1}', "1.5", "true", None]


def test_nested_call_reads_object_and_encoded_object(spark):
    df = spark.createDataFrame(
        [('{"attribute": {"ad": "cpm_1"}}',), ('{"attribute": "{\\"ad\\": \\"cpm_1\\"}"}',)],
        "j string",
    )
    got = [r[0] for r in df.select(nested_json_text(F.col("j"), "$.attribute", "$.ad")).collect()]
    merged = [r[0] for r in df.select(json_text(F.col("j"), "$.attribute.ad")).collect()]
    assert got == ["cpm_1", "cpm_1"]
    assert merged == ["cpm_1", None]


def _entry_rows():
    # Made-up entry log rows: each ad form with the attribute as an object and as encoded text.
    forms = ['"poi_id": 5', '"poi_id": "5", "ad": null', '"poi_id": 5, "ad": ""',
             '"poi_id": "5", "ad": "x"']
    rows = []
    log = 1
    for body in forms:
        obj = "{" + body + "}"
        enc = obj.replace('"', '\\"')
        rows.append((log, "20231101", 5, "b_Tq7Lwx", '{"attribute": ' + obj + ', "page": "home"}'))
        rows.append((log + 1, "20231101", 5, "b_Zr2Pna", '{"attribute": "' + enc + '"}'))
        log += 2
    rows += [
        (20, "20231101", 5, "b_Tq7Lwx", '{"attribute": {"poi_id": 5, "ad": ""'),
        (21, "20231101", 5, "b_Tq7Lwx", '{"attribute": {"poi_id": 6}}'),
        (22, "20231101", 5, "b_Tq7Lwx", '{"attribute": {"poi_id": 5, "ad": " "}}'),
        (23, "20231101", 5, "b_other", '{"attribute": {"poi_id": 5}}'),
        (24, "20231101", None, "b_Tq7Lwx", '{"attribute": {"poi_id": 5}}'),
        (25, "20231101", 5, "b_Tq7Lwx", ""),
        (26, "20231101", 5, "b_Tq7Lwx", None),
        (1, "20231101", 5, "b_Tq7Lwx", '{"attribute": {"poi_id": 5}, "page": "home"}'),
    ]
    return rows


def test_organic_entries_keep_six_of_eight_forms(spark):
    df = spark.createDataFrame(
        _entry_rows(),
        "log_id bigint, dt string, poi_id bigint, entry_event_id string, entry_detail string",
    )
    kept = sorted(r.log_id for r in df.where(is_organic()).select("log_id").distinct().collect())
    assert kept == [1, 2, 3, 4, 5, 6]
    counts = organic_entry_counts(df, "20231101", "20231101").collect()
    assert [(r.dt, r.poi_id, r.entries) for r in counts] == [("20231101", 5, 6)]


def test_entry_nested_json_flags_ad(spark):
    df = spark.createDataFrame(
        [(1, '{"attribute": {"poi_id": 5, "ad": " "}}'), (2, '{"attribute": "{\\"poi_id\\": 5}"}')],
        "log_id bigint, entry_detail string",
    )
    rows = {r.log_id: r for r in entry_nested_json(df).collect()}
    assert rows[1].ad == " " and rows[1].ad_missing_or_empty is False
    assert rows[2].attribute == '{"poi_id": 5}' and rows[2].json_poi_id == "5"
    assert rows[2].ad_missing_or_empty is True
