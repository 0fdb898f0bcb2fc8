"""Fixed schemas of the warehouse tables. Tables are always read with these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

ORDER_FACTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("poi_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("city_id", T.IntegerType()),
    T.StructField("original_price", MONEY),
    T.StructField("actual_pay", MONEY),
    T.StructField("order_status", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("dt", T.StringType()),
])

POI_DAILY = T.StructType([
    T.StructField("poi_id", T.LongType()),
    T.StructField("dt", T.StringType()),
    T.StructField("poi_name", T.StringType()),
    T.StructField("city_id", T.IntegerType()),
    T.StructField("geohash", T.StringType()),
    T.StructField("first_signed_at", T.LongType()),
    T.StructField("online_status", T.IntegerType()),
])

USER_DAILY_ORDERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ord_time", T.DateType()),
    T.StructField("ord_num", T.LongType()),
    T.StructField("dt", T.StringType()),
])

PAY_RISK_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("paytype", T.IntegerType()),
    T.StructField("result", T.IntegerType()),
    T.StructField("amount", MONEY),
    T.StructField("dt", T.StringType()),
])

ENTRY_EVENTS = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("dt", T.StringType()),
    T.StructField("poi_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("entry_event_id", T.StringType()),
    T.StructField("entry_detail", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])

POI_EXT_INFO = T.StructType([
    T.StructField("ext_id", T.LongType()),
    T.StructField("poi_id", T.LongType()),
    T.StructField("content", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("dt", T.StringType()),
])

POI_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("poi_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("doctext", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("dt", T.StringType()),
])

CITY_DIM = T.StructType([
    T.StructField("city_id", T.IntegerType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("city_tier", T.IntegerType()),
])

TABLES: dict[str, T.StructType] = {
    "order_facts": ORDER_FACTS,
    "poi_daily": POI_DAILY,
    "user_daily_orders": USER_DAILY_ORDERS,
    "pay_risk_events": PAY_RISK_EVENTS,
    "entry_events": ENTRY_EVENTS,
    "poi_ext_info": POI_EXT_INFO,
    "poi_reviews": POI_REVIEWS,
    "city_dim": CITY_DIM,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
