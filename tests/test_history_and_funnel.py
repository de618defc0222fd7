"""Returns, prices, cohorts and funnels against plain Python, on rows made up here."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidepool.operators.funnel import funnel
from tidepool.operators.running import running, taken_back
from tidepool.plans import people, retail_history

LINES = "invoice_no string, stock_code string, description string, quantity int, invoice_date string, unit_price double, customer_id bigint, country string"


@pytest.fixture()
def shop(spark, scratch):
    def save(rows):
        full = [(invoice, stock, None, n, date, price, customer, "X") for invoice, stock, n, date, price, customer in rows]
        spark.createDataFrame(full, LINES).write.parquet(f"{scratch}/retail_lines.parquet")
        return scratch

    return save


def made_up_lines(seed):
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        back = rng.random() < 0.35
        n = rng.choice([0, 1, 1, 2, 5, 40, 700])
        date = f"{rng.randrange(1, 4)}/{rng.randrange(1, 5)}/2024 {rng.randrange(3)}:{rng.randrange(3):02}"
        price = rng.choice([0.0, -1.0, 1.0, 2.5, 3.0, float("nan")])
        rows.append((f"{'C' * back}{i % 40}", rng.choice("ab"), -n if back else n, rng.choice([date] * 9 + ["soon"]), price, rng.choice([1, 2, None])))
    return rows + rows[:20]


def parsed(date):
    return None if date == "soon" else dt.datetime.strptime(date, "%m/%d/%Y %H:%M")


@pytest.mark.parametrize("seed", [1, 2])
def test_returns_take_back_the_oldest_units(spark, shop, seed):
    rows = made_up_lines(seed)
    expected, stock = defaultdict(int), defaultdict(list)
    moves = [(parsed(d), i.startswith("C"), i, s, n, c) for i, s, n, d, _, c in rows if d != "soon" and n and i.startswith("C") == (n < 0)]
    moves.sort(key=lambda move: move[:3])
    for time, back, invoice, code, n, customer in moves:
        if not back:
            stock[customer, code].append([invoice, time, n])
            continue
        left = -n
        while left and customer and stock[customer, code]:
            oldest = stock[customer, code][0]
            taken = min(left, oldest[2])
            expected[customer, code, invoice, time, oldest[0], oldest[1]] += taken
            oldest[2] -= taken
            left -= taken
            if not oldest[2]:
                stock[customer, code].pop(0)
        if left:
            expected[customer, code, invoice, time, None, None] += left
    found = {tuple(r)[:6]: r["quantity"] for r in retail_history.retail_returns_matched(spark, shop(rows)).collect()}
    assert found == dict(expected)


def test_units_come_back_across_parts_and_blocks(spark):
    moves = [(1, 0, 1000), (1, 1, -10), (1, 2, -2000), (1, 3, 5), (1, 4, -3), (2, 0, -1)]
    table = spark.createDataFrame(moves, "key int, at int, units int").withColumn("block", F.col("at") % 100)
    found = sorted((r["back"]["at"], r["came"] and r["came"]["at"], r["units"]) for r in taken_back(table, ["key"], "block", ["at"], units_per_part=64).where("back.key = 1").groupBy("back", "came").agg(F.sum("units").alias("units")).collect() if r["came"])
    assert found == [(1, 0, 10), (2, 0, 990), (4, 3, 3)]
    lost = {(r["back"]["key"], r["back"]["at"]): r["units"] for r in taken_back(table, ["key"], "block", ["at"]).where("came is null").collect()}
    assert lost == {(1, 2): 1010, (2, 0): 1}


def test_running_totals_equal_those_of_one_pass(spark):
    rng = random.Random(3)
    values = [(k, at, rng.randrange(-9, 9)) for k in "ab" for at in range(50)]
    table = spark.createDataFrame(values, "k string, at int, v int").withColumn("tens", F.floor(F.col("at") / 10))
    totals = {"total": (F.sum, "v"), "low": (F.min, "v"), "high": (F.max, "v")}
    own = running(table, ["k"], "tens", ["at"], totals).collect()
    before = running(table, ["k"], "tens", ["at"], totals, itself=False).collect()
    for rows, reach in ((own, 1), (before, 0)):
        assert len(rows) == len(values)
        for r in rows:
            seen = [v for k, at, v in values if k == r["k"] and at < r["at"] + reach]
            assert (r["total"], r["low"], r["high"]) == (sum(seen), min(seen, default=None), max(seen, default=None))


def test_prices_are_set_against_the_last_earlier_one(spark, shop):
    rows = made_up_lines(5)
    found = sorted((tuple(r)[:7] for r in retail_history.retail_price_changes(spark, shop(rows)).collect()), key=repr)
    expected = []
    for invoice, stock, _, date, price, _ in rows:
        time = parsed(date)
        earlier = [(parsed(d), p) for _, s, n, d, p, _ in rows if time and s == stock and n > 0 and p > 0 and parsed(d) and parsed(d) < time]
        last = max(earlier, default=(None, None))
        expected.append((invoice, stock, time, price, *last, None if last[1] is None else price - last[1]))
    assert [repr(r) for r in found] == sorted(map(repr, expected))


def test_cohorts_count_customers_who_come_back(spark, shop):
    rows = [("1", "a", 1, "1/5/2024 1:00", 1.0, 7), ("2", "a", 1, "3/1/2024 0:00", 1.0, 7), ("3", "a", 1, "1/31/2024 23:59", 1.0, 8), ("4", "a", 2, "3/9/2024 9:00", 1.0, 9)]
    rows += [rows[0], ("C5", "a", -1, "2/5/2024 1:00", 1.0, 8), ("6", "a", 1, "12/5/2024 1:00", 1.0, None), ("7", "a", 1, "later", 1.0, 9)]
    found = sorted(tuple(r) for r in retail_history.retail_cohort_retention(spark, shop(rows)).collect())
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert found == [(january, 0, 2, 2, 1.0), (january, 1, 2, 0, 0.0), (january, 2, 2, 1, 0.5), (march, 0, 1, 1, 1.0)]


def reached(times, steps, within):
    """Steps taken by one user, trying every first event and the earliest next ones."""
    best = 0
    for start in times[steps[0]]:
        at, n = start, 1
        while n < len(steps) and (later := [t for t in times[steps[n]] if at < t <= start + within]):
            at, n = min(later), n + 1
        best = max(best, n)
    return best


@pytest.mark.parametrize("steps", [["a", "b", "c"], ["a", "a", "b"], ["c"], ["b", "missing", "a"]])
def test_funnel_matches_trying_every_start(spark, steps):
    rng = random.Random(len(steps))
    rows = [(rng.randrange(25), dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(0, 900, 10)), rng.choice("abcd")) for _ in range(170)]
    given = rows + rows[:30] + [(None, rows[0][1], "a"), (99, None, "a"), (99, rows[0][1], None)]
    events = spark.createDataFrame(given, "user_id bigint, ts timestamp, event_type string")
    users = defaultdict(lambda: defaultdict(set))
    for user, time, kind in rows:
        users[user][kind].add(time)
    depth = [reached(times, steps, dt.timedelta(hours=2)) for times in users.values()]
    expected = [(n + 1, kind, sum(d > n for d in depth)) for n, kind in enumerate(steps)]
    assert sorted(tuple(r) for r in funnel(events, steps, dt.timedelta(hours=2)).collect()) == expected
    assert [r["users"] for r in funnel(events.where("false"), steps, dt.timedelta(hours=2)).collect()] == [0] * len(steps)


def test_run_stamp_of_people(spark, scratch):
    spark.createDataFrame([("p1",), ("p2",)], "person_id string").write.parquet(f"{scratch}/people.parquet")
    start = dt.datetime(2024, 3, 1, 23, 59, 58, 900_000, dt.UTC)
    rows = people.people_run_stamp(spark, scratch, start, dt.datetime(2024, 3, 2, 0, 0, 3, 100_000, dt.UTC)).collect()
    assert {tuple(r)[2:] for r in rows} == {(dt.date(2024, 3, 1), 1709337598, 5)} and len(rows) == 2
    later = people.people_run_stamp(spark, scratch, dt.datetime.now(dt.UTC) - dt.timedelta(hours=1)).first()
    assert 3600 <= later["elapsed_seconds"] < 3700
