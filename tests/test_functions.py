import hashlib
import math
from datetime import date, datetime
from fractions import Fraction
from itertools import product

import pytest
import xxhash
from pyspark.sql import functions as F

from metricloom.functions import dates, hashing, ratios, text
from metricloom.functions.distributions import NORMAL_DF, with_p_value

IDS = [*range(-5, 200), 2**63 - 1, -(2**63)]


def evaluate_expression(spark, rows, schema, expression):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def compute_p_values(spark, rows):
    input_df = spark.createDataFrame(rows, "t double, df double")
    return [
        row.p_value for row in with_p_value(input_df, F.col("t"), F.col("df")).collect()
    ]


def compute_even_dof_tail(t, dof):
    """Compute the two-sided Student's t p-value as a finite sum, for even degrees of freedom."""
    cosine_squared = dof / (dof + t * t)
    terms = (math.comb(2 * k, k) / 4**k * cosine_squared**k for k in range(dof // 2))
    return 1 - math.sqrt(1 - cosine_squared) * math.fsum(terms)


@pytest.mark.parametrize(
    ("df", "tail"),
    [
        (1, lambda t: 1 - 2 * math.atan(abs(t)) / math.pi),
        (2, lambda t: compute_even_dof_tail(t, 2)),
        (12, lambda t: compute_even_dof_tail(t, 12)),
        (400, lambda t: compute_even_dof_tail(t, 400)),
        (NORMAL_DF, lambda t: math.erfc(abs(t) / math.sqrt(2))),
    ],
)
def test_p_values_match_closed_forms(spark, df, tail):
    t_statistics = [0.0, 0.01, -0.7, 0.71, 1.0, 1.96, 2.449, 2.45, -3.5, 6.5]
    expected = [tail(t) for t in t_statistics]
    actual = compute_p_values(spark, [(t, float(df)) for t in t_statistics])
    assert actual == pytest.approx(expected, rel=1e-9, abs=1e-14)


def test_p_value_is_zero_when_tiny_and_null_when_undefined(spark):
    assert compute_p_values(spark, [(9.0, 1e6), (1e200, 5.0), (None, 5.0)]) == [
        0.0,
        0.0,
        None,
    ]


@pytest.mark.parametrize(
    "groups", [1, 4, 7, 50, 1_000_003, 2**31 - 1, 2**31, 2**63 - 25]
)
def test_md5_group_uses_full_digest(spark, groups):
    expected = [
        int(hashlib.md5(f"{id_}-pepper".encode()).hexdigest(), 16) % groups
        for id_ in IDS
    ]
    group = hashing.md5_group("id", F.lit("pepper"), groups)
    assert evaluate_expression(spark, list(zip(IDS)), "id long", group) == expected


@pytest.mark.parametrize("buckets", [1, 50, 64, 2**31 - 1])
def test_xxhash_bucket_is_unsigned_with_seed_zero(spark, buckets):
    digests = [
        xxhash.xxh64_intdigest(id_.to_bytes(8, "little", signed=True)) for id_ in IDS
    ]
    bucket = hashing.xxhash_bucket("id", buckets)
    assert evaluate_expression(spark, list(zip(IDS)), "id long", bucket) == [
        d % buckets for d in digests
    ]


def test_md5_group_rejects_zero_groups(spark):
    with pytest.raises(ValueError, match="positive"):
        hashing.md5_group("id", F.lit("pepper"), 0)


@pytest.mark.parametrize("as_number", [F.col, ratios.wide])
def test_ratios_round_exactly(spark, as_number):
    pairs = [*product(range(40), range(1, 13)), (2 * 10**17 + 1, 4 * 10**17)]
    numerator = as_number("top")
    denominator = as_number("bottom")
    quotients = F.array(
        ratios.divide_half_even(numerator, denominator),
        ratios.divide_half_up(numerator, denominator),
    )
    expected = [
        [round(Fraction(*p)), math.floor(Fraction(*p) + Fraction(1, 2))] for p in pairs
    ]
    actual = evaluate_expression(
        spark, [*pairs, (1, 0)], "top long, bottom long", quotients
    )
    assert actual == [*expected, [None, None]]


def test_format_percent_change_includes_sign_and_rounds_half_even(spark):
    cases = {
        (4, 100): "+4.0%",
        (0, 5): "+0.0%",
        (-1, 10_000): "-0.0%",
        (1, 400): "+0.2%",
        (-7, 2000): "-0.4%",
        (12345, 10): "+123450.0%",
        (3, 0): "no data",
    }
    change = text.format_percent_change(F.col("change"), F.col("base"))
    assert evaluate_expression(
        spark, list(cases), "change long, base long", change
    ) == list(cases.values())


def test_elapsed_days_round_down(spark):
    cases = {
        "2018-01-01 19:00:00": -1,
        "2018-01-02 01:00:00": 0,
        "2018-01-02 22:59:59": 0,
        "2018-01-02 23:00:00": 1,
        "2017-12-31 23:00:00": -1,
        "not a time": None,
    }
    input_df = spark.createDataFrame(list(zip(cases)), "text string").select(
        dates.parse_time("text").alias("end"),
        dates.timestamp_ntz_literal(datetime(2018, 1, 1, 23)).alias("start"),
    )
    days = [
        value
        for (value,) in input_df.select(dates.elapsed_days("end", "start")).collect()
    ]
    assert days == list(cases.values())


def test_preserves_timestamp_in_session_timezone_dst_gap(spark):
    input_df = spark.range(1).select(F.lit("2025-03-09 02:44:59").alias("text"))
    parsed_df = input_df.withColumn("time", dates.parse_time("text"))
    slots_df = parsed_df.withColumn("ts", dates.slot_start("time")).select(
        "ts", dates.format_hour_minute("ts")
    )
    assert slots_df.first() == (datetime(2025, 3, 9, 2, 30), "02:30")


def test_date_range_before_excludes_run_date():
    week = dates.DateRange.before(date(2025, 5, 22), days=7)
    assert (week.first, week.last, week.length) == (
        date(2025, 5, 15),
        date(2025, 5, 21),
        7,
    )
    assert dates.DateRange.before(date(2025, 5, 22)).first is None
