from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from marginbook.functions import dates, numbers

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
AMOUNT_STRATEGY = st.decimals(-(10**9), 10**9, places=6)


def evaluate(spark, column_fn, cases):
    input_df = spark.createDataFrame(pa.table({"text": list(cases)}))
    return dict(input_df.select("text", column_fn(col("text"))).collect())


def round_to_six_places(value):
    millionths = int(abs(value) * 10**6 + Fraction(1, 2))
    return Fraction(millionths if value > 0 else -millionths, 10**6)


def test_integer_parsing(spark):
    cases = {
        "123": 123,
        "123.0": 123,
        " 007\t\n": 7,
        "1e3": 1000,
        "+1200E-2": 12,
        "-5.": -5,
        "-0.0": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.000": -(2**63),
        "9223372036854775808": None,
        "12.5": None,
        "0.4": None,
        "1." + "0" * 60 + "1": None,
        "1e-9999": None,
        "1e999999999": None,
        "1,0": None,
        "١٢٣": None,
        "NaN": None,
        "n/a": None,
        ".": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, numbers.whole_number, cases) == cases


def test_decimal_parsing(spark):
    cases = {
        "0.0000005": Decimal("0.000001"),
        "-0.0000005": Decimal("-0.000001"),
        "1.4210854715202004e-14": 0,
        "999999999999.999999": Decimal("999999999999.999999"),
        "1e12": None,
        "12,5": None,
        "Infinity": None,
    }
    assert evaluate(spark, numbers.decimal_number, cases) == cases


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(AMOUNT_STRATEGY, AMOUNT_STRATEGY, AMOUNT_STRATEGY.filter(bool)),
        min_size=20,
        max_size=40,
    )
)
def test_pro_rata_rounds_exactly_once(spark, cases):
    halfway_cases = [
        (Decimal("0.000001"), Decimal(sign), Decimal(2)) for sign in (1, -1)
    ]
    schema = "amount decimal(38,6), part decimal(38,6), whole decimal(38,6)"
    df = spark.createDataFrame([*cases, *halfway_cases], schema)
    share = numbers.pro_rata(df.amount, df.part, df.whole)
    for amount, part, whole, actual in df.withColumn("share", share).collect():
        assert Fraction(actual) == round_to_six_places(
            Fraction(amount) * Fraction(part) / Fraction(whole)
        )


def test_iso_date_parsing_is_strict(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-3-1",
        "2025-03-01 ",
        "2025-03-01\n",
        "01.03.2025",
        "0000-01-01",
    ]
    cases = {"2024-02-29": date(2024, 2, 29), "": None, **dict.fromkeys(invalid_dates)}
    assert evaluate(spark, dates.iso_date, cases) == cases


def test_timestamp_parsing_requires_offset_and_converts_to_utc(spark):
    cases = {
        "2025-03-09T05:30:00+03:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-01T00:00:00.1234567Z": datetime(2025, 3, 1, 0, 0, 0, 123456),
        "2025-03-01T23:00:00-01:30": datetime(2025, 3, 2, 0, 30),
        "2025-03-01T10:00:00": None,
        "2025-03-01 10:00:00Z": None,
        "2025-03-01T25:00:00Z": None,
    }
    assert evaluate(spark, dates.utc_time, cases) == cases


def test_business_day_starts_at_9pm_utc(spark):
    cases = {
        "2025-03-01T20:59:59.999999Z": date(2025, 3, 1),
        "2025-03-01T21:00:00Z": date(2025, 3, 2),
    }
    assert (
        evaluate(spark, lambda text: dates.business_date(dates.utc_time(text)), cases)
        == cases
    )
