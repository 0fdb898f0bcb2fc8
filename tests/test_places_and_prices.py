"""Nearest merchants, orders of similar price, stored price summaries, and days read by a join."""

import bisect
import datetime as dt
import decimal
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from daymart.functions.geohash import centre
from daymart.operators.frames import near_value_totals
from daymart.plans import entries, places, prices
from daymart.session import fresh_name
from daymart.sources.schemas import POI_DAILY
from daymart.sources.warehouse import read_table

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def plain_centre(text):
    sides, axis = [[-180.0, 180.0], [-90.0, 90.0]], 0
    for letter in text.lower():
        for bit in format(ALPHABET.index(letter), "05b"):
            middle = sum(sides[axis]) / 2
            sides[axis][bit == "0"] = middle
            axis = 1 - axis
    return sum(sides[1]) / 2, sum(sides[0]) / 2


def plain_distance(a, b):
    (lat, lon), (to_lat, to_lon) = (tuple(map(math.radians, x)) for x in (a, b))
    share = math.sin((to_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin((to_lon - lon) / 2) ** 2
    return round(2 * 6371008.8 * math.asin(min(1, math.sqrt(share))))


def plain_nearest(merchants, k):
    at = {poi: plain_centre(cell) for poi, cell in merchants.items()}
    return {
        (poi, n + 1, other, far)
        for poi in at
        for n, (far, other) in enumerate(sorted((plain_distance(at[poi], at[x]), x) for x in at if x != poi)[:k])
    }


def test_centres_of_geohashes(spark):
    texts = ["s", "ezs42", "WX4G0E", "zzzzzz", "0", "wx4g0ec1rj0k", "c23nb62w20sth"]
    rows = spark.createDataFrame([(x,) for x in texts], "x string").select(centre(F.col("x")).alias("at")).collect()
    for text, row in zip(texts, rows):
        assert row["at"]["lat"], row["at"]["lon"] == pytest.approx(plain_centre(text))


def test_nearest_merchants_match_all_distances(spark):
    """Crowded cells, lone merchants far away, both poles, and both sides of the 180th meridian."""
    rng = random.Random(4)
    cells = ["wx4g0e"] * 15 + ["wx4g0" + rng.choice(ALPHABET) for _ in range(40)]
    cells += ["wx4" + "".join(rng.choices(ALPHABET, k=3)) for _ in range(30)]
    cells += ["".join(rng.choices(ALPHABET, k=rng.randint(1, 8))).upper() for _ in range(30)]
    cells += ["xbpbpb", "80000j", "xbpbp0", "800008", "zzzzzz", "bpbpbp", "upbpbp", "000000", "pbpbpb", "h0000h"]
    merchants = dict(enumerate(cells, 100))
    odd = [None, "", "wx4ga!", "wx4 g", "wx4gl\n"]
    rows = [(i, "20231115", "", 1, cell, None, 1) for i, cell in [*merchants.items(), *enumerate(odd, 900)]]
    rows += rows[:9] + [(999, "20231114", "", 1, "wx4g0e", None, 1)]
    found = places.nearest_merchants(spark.createDataFrame(rows, POI_DAILY), k=4).collect()
    assert len(found) == 4 * len(merchants)
    assert {tuple(row) for row in found} == plain_nearest(merchants, 4)


def test_few_merchants(spark):
    rows = [(i, "20231115", "", 1, cell, None, 1) for i, cell in enumerate(["wx4g0e", "wx4g0e", "9q8yyk"])]
    found = places.nearest_merchants(spark.createDataFrame(rows, POI_DAILY)).collect()
    assert {tuple(row) for row in found} == plain_nearest({row[0]: row[4] for row in rows}, 10)
    assert places.nearest_merchants(spark.createDataFrame([], POI_DAILY)).count() == 0


@pytest.mark.parametrize("below, above", [(5, 5), (0, 2.5), (3, 0), (0, 0), (100000, 1)])
def test_value_ranges_equal_a_range_frame(spark, below, above):
    """One key holds half of all rows; many values are equal, some null or negative."""
    rng = random.Random(6)
    rows = [
        (rng.choice(["hot", rng.choice("abc")]), rng.choice([None, 0, 5, *range(-2000, 4000, 7)]), rng.choice([None, 1, 2]))
        for _ in range(3000)
    ]
    rows = [(key, None if x is None else decimal.Decimal(x) / 100, paid) for key, x, paid in rows]
    table = spark.createDataFrame(rows, "key string, price decimal(18,2), paid long")
    frame = Window.partitionBy("key").orderBy("cents").rangeBetween(-int(below * 100), int(above * 100))
    cents = table.withColumn("cents", (F.col("price") * 100).cast("long"))
    sums = [F.count(F.lit(1)).over(frame), F.sum("paid").over(frame), F.count("paid").over(frame)]
    expected = {tuple(row) for row in cents.select("key", "price", *sums).distinct().collect()}
    found = near_value_totals(table, ["key"], "price", below, above, ["paid"])
    assert {tuple(row) for row in found.collect()} == expected and found.count() == len(expected)


def test_percentiles_of_periods_are_near_the_exact_ranks(spark, small_root):
    facts = read_table(spark, small_root, "order_facts")
    table, accuracy = fresh_name("summary"), 20
    prices.store_price_summary(table, facts.where("dt <> '20231105' or order_id % 2 = 0"), accuracy=accuracy)
    kept = {path for path in spark.table(table).inputFiles() if "dt=20231105" not in path}
    prices.store_price_summary(table, facts, ["20231105"], accuracy)
    assert kept < set(spark.table(table).inputFiles())
    periods = [("20231001", "20231130"), ("20231105", "20231105"), ("20231103", "20231120")]
    found = prices.period_price_percentiles(spark.table(table), periods).collect()
    rows = facts.where("original_price is not null").select("dt", "city_id", "original_price").collect()
    for first, last in periods:
        cities = {}
        for day, city, price in rows:
            if first <= day <= last:
                cities.setdefault(city, []).append(price)
        mine = [row for row in found if row["dt_time"] == f"{first}~{last}"]
        assert {row["city_id"]: row["priced"] for row in mine} == {city: len(x) for city, x in cities.items()}
        for row in mine:
            values = sorted(cities[row["city_id"]])
            for percent in (50, 90, 99):
                low, high = bisect.bisect_left(values, row[f"p{percent}"]) + 1, bisect.bisect(values, row[f"p{percent}"])
                wanted, slack = percent * len(values) / 100, len(values) / accuracy + 1
                assert low <= high and low - slack <= wanted <= high + slack


def test_only_the_days_of_the_join_are_read(spark, small_root):
    facts = read_table(spark, small_root, "order_facts")
    log = spark.read.parquet(_entry_log(spark, small_root))
    plan = entries.entries_of_days(log, entries.peak_days(facts))._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan


def _entry_log(spark, root):
    from daymart.plans.tables import write_by_day
    from daymart.session import fresh_dir

    path = f"{fresh_dir(spark, 'log')}/entries"
    write_by_day(read_table(spark, root, "entry_events"), path)
    return path
