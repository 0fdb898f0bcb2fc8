"""Handing the warehouse over as delimited text files, and loading it elsewhere.

``export_warehouse`` writes every row of the tables as one line of text, and a manifest with the rows of
each table and day. ``import_warehouse`` builds new tables from these files alone and compares them with
the manifest, so that a lost or broken file is noticed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daymart.session import fresh_dir
from daymart.sources.delimited import TextFormat, read_delimited, to_lines
from daymart.sources.schemas import TABLES
from daymart.sources.warehouse import read_table, table_path

ESCAPED = TextFormat(escaped=True)
MANIFEST = "table_name string, dt string, row_count bigint"


def _day(schema: T.StructType):
    return (F.col("dt") if "dt" in schema.names else F.lit(None).cast("string")).alias("dt")


def rows_by_day(name: str, table: DataFrame) -> DataFrame:
    """``table_name``, ``dt`` (null for a table without days) and ``row_count``."""
    counts = table.groupBy(_day(table.schema)).agg(F.count("*").alias("row_count"))
    return counts.select(F.lit(name).alias("table_name"), "dt", "row_count")


def export_warehouse(tables: dict[str, DataFrame], path: str) -> None:
    """Write each table to ``path/<name>`` as text lines, and the manifest to ``path/_manifest``."""
    for name, table in tables.items():
        to_lines(table, ESCAPED).write.text(f"{path}/{name}")
    manifest = reduce(DataFrame.unionByName, (rows_by_day(name, table) for name, table in tables.items()))
    manifest.coalesce(1).write.json(f"{path}/_manifest")


def import_warehouse(
    spark: SparkSession, path: str, root: str, schemas: dict[str, T.StructType] = TABLES
) -> None:
    """Load the exported tables from ``path`` into the new warehouse folder ``root``.

    Raises ``ValueError`` if a line cannot be read, or if a table's days don't hold the rows that the
    manifest tells.
    """
    loaded = []
    for name, schema in schemas.items():
        good, bad = read_delimited(spark, f"{path}/{name}", schema, ESCAPED)
        if not bad.isEmpty():
            raise ValueError(f"{name}: {bad.first()['reason']}")
        good.write.parquet(table_path(root, name))
        loaded.append(rows_by_day(name, read_table(spark, root, name)))
    found, told = reduce(DataFrame.unionByName, loaded), spark.read.schema(MANIFEST).json(f"{path}/_manifest")
    wrong = found.exceptAll(told).unionByName(told.exceptAll(found)).first()
    if wrong:
        raise ValueError(f"{wrong['table_name']}, day {wrong['dt']}: rows differ from the manifest")


def contents_by_day(name: str, table: DataFrame) -> DataFrame:
    """Per day: ``row_count``, ``null_count`` (null fields) and ``char_count`` (code points of all texts)."""
    add = lambda columns: reduce(lambda a, b: a + b, columns, F.lit(0))
    texts = [f.name for f in table.schema.fields if isinstance(f.dataType, T.StringType)]
    return table.groupBy(_day(table.schema)).agg(
        F.count("*").alias("row_count"),
        F.sum(add(F.col(x).isNull().cast("long") for x in table.columns)).alias("null_count"),
        F.sum(add(F.coalesce(F.char_length(x), F.lit(0)) for x in texts).cast("long")).alias("char_count"),
    ).select(F.lit(name).alias("table_name"), "dt", "row_count", "null_count", "char_count")


def _contents_sql(name: str, schema: T.StructType) -> str:
    nulls = " + ".join(f"({x} IS NULL)::BIGINT" for x in schema.names)
    chars = " + ".join(f"coalesce(length({f.name}), 0)" for f in schema.fields if isinstance(f.dataType, T.StringType))
    day = "dt" if "dt" in schema.names else "NULL::VARCHAR"
    return (
        f"SELECT '{name}' AS table_name, {day} AS dt, count(*) AS row_count, "
        f"sum({nulls})::BIGINT AS null_count, sum({chars})::BIGINT AS char_count FROM {name} GROUP BY ALL"
    )


WAREHOUSE_TEXT_HANDOVER_SQL = "\nUNION ALL ".join(_contents_sql(name, schema) for name, schema in TABLES.items())


def run_warehouse_text_handover(spark: SparkSession, root: str) -> DataFrame:
    """Export the warehouse, load it into a new one, and report what the new tables hold."""
    path = fresh_dir(spark, "handover")
    export_warehouse({name: read_table(spark, root, name) for name in TABLES}, f"{path}/files")
    import_warehouse(spark, f"{path}/files", f"{path}/warehouse")
    parts = (contents_by_day(name, read_table(spark, f"{path}/warehouse", name)) for name in TABLES)
    return reduce(DataFrame.unionByName, parts)
