"""Marketplace tests on small inputs with hand-computed expected results."""

from datetime import date

from metricloom.operators.hypotheses import rank_by_ice_score
from metricloom.plans import hypotheses, marketplace
from tests.support import make_order, collect_sorted_rows, make_shop_tables


def test_cohort_period_is_thirty_calendar_days(spark, source_of):
    days = ("2018-01-31 23", "2018-02-01", "2018-03-02")
    result = marketplace.order_cohorts(
        spark, source_of(**make_shop_tables(*(make_order("a", day) for day in days)))
    )
    assert collect_sorted_rows(result.select("cohort", "period")) == [
        (date(2018, 1, 1), p) for p in (0, 0, 1)
    ]


def test_item_join_fanout_does_not_inflate_order_count(spark, source_of):
    tables = make_shop_tables(
        make_order("a", "2018-01-01"),
        make_order(None, "2018-01-02"),
        make_order("a", "2018-02-10 12"),
    )
    items = [
        {"order_id": "0", "price": price, "freight_value": 5}
        for price in (10, 10, None)
    ]
    monthly_df = marketplace.monthly_unit_economics(
        spark, source_of(**tables, shop_items=items)
    )

    assert collect_sorted_rows(monthly_df) == [
        (date(2018, 1, 1), 2, 4, 20, 1, 1, 20, 40, 800),
        (date(2018, 2, 1), 1, 1, 0, 1, 0, 0, 40, 0),
    ]


def test_delivery_less_than_one_day_late_counts_as_on_time(spark, source_of):
    purchase_date = "2018-01-01"
    due_date = "2018-01-10"
    tables = make_shop_tables(
        make_order("a", purchase_date, due=due_date, came="2018-01-10 23"),
        make_order(
            "a", purchase_date, due=due_date, came="2018-01-12", sent="2018-01-04"
        ),
        make_order(
            "b", purchase_date, due=due_date, came="2018-01-12", sent="2018-01-03 23"
        ),
        make_order(
            None, purchase_date, due=due_date, came="2018-01-12", sent="2018-01-02"
        ),
        make_order("c", purchase_date, due=due_date, came="2018-01-11"),
        make_order("d", purchase_date, due=due_date),
    )
    assert collect_sorted_rows(
        hypotheses.delivery_segments(spark, source_of(**tables))
    ) == [
        ("late_handover", 1, 1, 0.25),
        ("late_other", 2, 1, 0.5),
        ("late_unknown", 1, 1, 0.25),
        ("on_time", 1, 1, None),
    ]


def test_uplift_rounds_half_to_even(spark, source_of):
    cohort_orders = [
        make_order(str(customer), "2017-01-01") for customer in range(6)
    ] + [make_order("0", "2017-02-05")]
    canceled_orders = [
        make_order(customer, "2018-01-01", "canceled") for customer in "abcd"
    ]
    tables = make_shop_tables(
        *cohort_orders, *canceled_orders, make_order("a", "2018-02-01", None)
    )

    assert collect_sorted_rows(
        hypotheses.cancellation_uplift(spark, source_of(**tables))
    ) == [(4, 1, 1 / 6, 4)]


def test_impact_bands_include_their_upper_bound(spark):
    uplifts = {"a": 50, "b": 51, "c": 491, "d": 51_151, "e": None}
    schema = ", ".join(f"{name} struct<uplift: long>" for name in uplifts)
    uplifts_df = spark.createDataFrame([tuple(zip(uplifts.values()))], schema)

    ranked_df = rank_by_ice_score(
        uplifts_df, dict.fromkeys(uplifts, (1, 1)) | {"a": (2, 2)}
    )

    assert collect_sorted_rows(
        ranked_df.select("place", "hypothesis", "impact", "ice")
    ) == [
        (1, "a", 1, 4),
        (2, "c", 4, 4),
        (3, "b", 2, 2),
        (4, "d", None, None),
        (5, "e", None, None),
    ]


def test_rfm_scores_ties_equally_and_excludes_run_date(spark, source_of):
    order_dates = {
        "a": "10-31 23",
        "b": "10-31",
        "c": "10-01",
        "d": "09-01",
        "e": "08-01",
        "f": "11-01",
    }
    orders = [
        make_order(customer, f"2018-{day}") for customer, day in order_dates.items()
    ]
    tables = make_shop_tables(*orders, *[make_order("e", "2018-01-01")] * 6)
    items = [
        {"order_id": str(n), "price": price} for n, price in enumerate([9, 5, 5, None])
    ]
    result = marketplace.customer_rfm_segments(
        spark, source_of(**tables, shop_items=items)
    )
    assert [(row[1], row[-1]) for row in collect_sorted_rows(result)] == [
        (1, "415"),
        (1, "413"),
        (31, "313"),
        (61, "211"),
        (92, "151"),
    ]
