"""Customer profiles during list prices, against looking at every pair."""

import datetime as dt
import random

from starmart.operators.joins import join_overlapping
from starmart.plans import pricing

START = dt.date(2021, 3, 1)


def test_profiles_are_counted_without_pairing_them_with_prices(spark, monkeypatch):
    # Made-up profiles and prices; nearly all of them have a period of their own.
    draw, later = random.Random(8), lambda days: START + dt.timedelta(days)
    profiles = [(draw.choice(["Norway", "Chile", None]), later(first), draw.choice([None, later(first + draw.randrange(200))]))
                for first in (draw.randrange(700) for _ in range(400))]
    prices = [(n, n % 40, later(draw.randrange(-90, 800)), float(n + 1)) for n in range(600)]
    joined = []

    def kept(*args):
        joined.append(join_overlapping(*args))
        return joined[-1]
    monkeypatch.setattr(pricing, "join_overlapping", kept)
    rows = pricing.profiles_during_prices(
        spark.createDataFrame(profiles, "CountryRegion string, valid_from date, valid_to date"),
        spark.createDataFrame(prices, "price_no long, product_key long, valid_from date, list_price double")).collect()

    expected, forever = set(), dt.date.max
    for product in range(40):
        days = {day: price for _, key, day, price in prices if key == product}
        for day, following in zip(sorted(days), [*sorted(days)[1:], None]):
            end = following and following - dt.timedelta(1)
            for country in ("Norway", "Chile", None):
                valid = [(a, b or forever) for c, a, b in profiles if c == country and a <= (end or forever) and day <= (b or forever)]
                if valid:
                    expected.add((product, day, end, days[day], country, len(valid),
                                  sum(a <= day and b >= (end or forever) for a, b in valid)))
    assert len(rows) == len(expected) and {tuple(row) for row in rows} == expected
    assert joined[0].count() <= len(profiles) * (900 // pricing.SPAN_DAYS + 2)
