import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_columns, parse_mdy
from starmart.functions.money import cents_round, null_as_zero_diff, safe_ratio, to_money
from starmart.functions.text import WHITESPACE, has_padding, strip_ws


def test_whitespace_set_is_unicode_white_space_plus_separators():
    assert len(WHITESPACE) == 29
    assert set(WHITESPACE) == {chr(i) for i in range(0x110000) if chr(i).isspace()}


def test_strip_removes_unicode_space_and_keeps_null_and_case(spark):
    rows = [("　 Lamp\t",), (" x ",), (None,), ("  ",), ("\x1fAb\x1c",), ("a b",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert got == ["Lamp", "x", None, "", "Ab", "a b"]
    pads = [r[0] for r in df.select(has_padding("s")).collect()]
    assert pads == [True, True, None, True, True, False]


def test_money_rounds_half_even_on_the_double_product(spark):
    df = spark.createDataFrame([(1, 1.015), (1, 2.5), (3, 0.125), (2, 0.0025), (None, 1.0), (1, float("nan"))],
                               "q long, p double")
    got = [r[0] for r in df.select(to_money("q", "p")).collect()]
    assert got == [Decimal("1.01"), Decimal("2.50"), Decimal("0.38"), Decimal("0.00"), None, None]
    plan = spark.createDataFrame([(73520.005,), (73520.125,), (-0.004,)], "x double")
    assert [r[0] for r in plan.select(cents_round("x")).collect()] == [
        Decimal("73520.00"), Decimal("73520.12"), Decimal("0.00")]


def test_strict_month_day_year_parsing(spark):
    texts = ["3/7/2023", "03/07/2023", "2/29/2024", "2/30/2023", "2/29/2023", "1/1/23", "2023-01-05",
             "13/1/2023", "", None, "1/1/02023", "001/1/2023"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_mdy("s")).collect()]
    assert got == [dt.date(2023, 3, 7), dt.date(2023, 3, 7), dt.date(2024, 2, 29)] + [None] * 9


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2023, 3, 5),), (dt.date(2024, 1, 1),)], "Date date")
    rows = df.select(*calendar_columns("Date")).collect()
    sunday, monday = rows
    assert sunday.DateKey == 20230305 and sunday.QuarterName == "Q1 2023"
    assert (sunday.MonthName, sunday.MonthShort, sunday.YearMonth) == ("March", "Mar", "2023-03")
    assert (sunday.DayName, sunday.WeekdayNum, sunday.IsWeekend) == ("Sunday", 7, True)
    assert (monday.DayName, monday.WeekdayNum, monday.IsWeekend) == ("Monday", 1, False)


def test_safe_ratio_and_null_as_zero_difference(spark):
    df = spark.createDataFrame(
        [(Decimal("10.00"), Decimal("4.00")), (None, Decimal("4.00")), (Decimal("1.00"), None),
         (None, None), (Decimal("5.00"), Decimal("0.00"))], "a decimal(18,2), b decimal(18,2)")
    out = df.select(null_as_zero_diff("a", "b").alias("d"), safe_ratio("a", "b").alias("r")).collect()
    assert [r.d for r in out] == [Decimal("6.00"), Decimal("-4.00"), Decimal("1.00"), None, Decimal("5.00")]
    assert [r.r for r in out] == [2.5, 0.0, 0.0, 0.0, 0.0]
    assert df.select(F.lit(1)).count() == 5
