"""Overlapping periods, against comparing every pair."""

import datetime as dt
import random

from starmart.operators.joins import join_overlapping


def periods(draw, count):
    """Made-up periods: short and long ones, some open, some that end before they begin."""
    day = dt.date(1969, 11, 1)
    for i in range(count):
        first = draw.randrange(400)
        last = draw.choice([None, first, first + draw.randrange(9), first + draw.randrange(300), first - 1])
        yield i, day + dt.timedelta(first), None if last is None else day + dt.timedelta(last)
    yield count, None, day
    yield count + 1, None, None


def test_pairs_equal_comparing_all(spark):
    draw = random.Random(4)
    left, right = list(periods(draw, 120)), list(periods(draw, 90))
    left.append(left[0])
    joined = join_overlapping(spark.createDataFrame(left, "a long, since date, until date"),
                              spark.createDataFrame(right, "b long, first date, last date"),
                              ("since", "until"), ("first", "last"), days=30)
    assert joined.columns == ["a", "since", "until", "b", "first", "last"]

    def sound(rows):
        return [(i, x, y or dt.date.max) for i, x, y in rows if x and (y is None or y >= x)]
    expected = sorted((a, b) for a, x, y in sound(left) for b, v, w in sound(right) if x <= w and v <= y)
    assert sorted((row.a, row.b) for row in joined.collect()) == expected
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_no_periods(spark):
    none = spark.createDataFrame([], "a long, since date, until date")
    some = spark.createDataFrame([(1, dt.date(2024, 1, 1), None)], "b long, first date, last date")
    assert join_overlapping(none, some, ("since", "until"), ("first", "last")).count() == 0
