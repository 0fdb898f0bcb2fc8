"""Merchant attribute JSON over ``poi_ext_info``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.functions.json_paths import json_text
from daymart.sources.warehouse import read_table


def poi_ext_json_paths(ext: DataFrame) -> DataFrame:
    """Three nested paths of the attribute JSON as text (objects as compact JSON)."""
    c = F.col("content")
    return ext.select(
        "ext_id",
        json_text(c, "$.status").alias("status"),
        json_text(c, "$.status.person").alias("person"),
        json_text(c, "$.status.person.name").alias("name"),
    )


def _path_text_sql(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('OBJECT', 'ARRAY') "
        f"THEN CAST(json({doc} -> '{path}') AS VARCHAR) "
        f"ELSE {doc} ->> '{path}' END"
    )


POI_EXT_JSON_PATHS_SQL = f"""
WITH v AS (SELECT ext_id, CASE WHEN json_valid(content) THEN content END AS doc FROM poi_ext_info)
SELECT ext_id,
       {_path_text_sql("doc", "$.status")} AS status,
       {_path_text_sql("doc", "$.status.person")} AS person,
       {_path_text_sql("doc", "$.status.person.name")} AS name
FROM v
"""


def run_poi_ext_json_paths(spark: SparkSession, root: str) -> DataFrame:
    return poi_ext_json_paths(read_table(spark, root, "poi_ext_info"))


def poi_ext_false_name_filter(ext: DataFrame) -> DataFrame:
    """Records whose ``status.person.name`` reads as the text 'false' (boolean or string)."""
    name = json_text(F.col("content"), "$.status.person.name")
    return ext.where(name == "false").select("ext_id", "content")


POI_EXT_FALSE_NAME_FILTER_SQL = """
SELECT ext_id, content FROM poi_ext_info
WHERE json_valid(content) AND (content ->> '$.status.person.name') = 'false'
"""


def run_poi_ext_false_name_filter(spark: SparkSession, root: str) -> DataFrame:
    return poi_ext_false_name_filter(read_table(spark, root, "poi_ext_info"))
