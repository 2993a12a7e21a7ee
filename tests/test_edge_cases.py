"""The models keep the business rules on hand-made edge cases (fan-out, weighting, ties, defaults)."""

import datetime as dt
from decimal import Decimal

from basecamp.plans.models import ModelSet
from tests.fixtures import edge_inputs

AS_OF = dt.date(2025, 1, 1)


def _by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_tenure_is_signed_days_to_run_date(spark):
    dims = _by_key(ModelSet(edge_inputs(spark), AS_OF).dim_customers, "customer_id")
    assert [dims[i]["customer_tenure_days"] for i in (1, 2, 3)] == [366, 1, -10]


def test_fact_has_no_fan_out_and_asymmetric_defaults(spark):
    fact = _by_key(ModelSet(edge_inputs(spark), AS_OF).fct_bookings, "booking_id")
    assert len(fact) == 5
    expected = {
        100: (Decimal("100.00"), 2, False, 4.5, 2),
        101: (Decimal("50.00"), 1, False, 1.0, 1),
        102: (Decimal("150.00"), 1, True, None, None),
        103: (Decimal("10.50"), 1, False, 4.0, 1),
        104: (Decimal("0.00"), 0, False, None, 1),
    }
    for booking_id, (paid, n, refund, rating, reviews) in expected.items():
        row = fact[booking_id]
        assert (row["total_paid_usd"], row["payment_count"], row["has_refund"], row["avg_rating"], row["review_count"]) == (
            paid,
            n,
            refund,
            rating,
            reviews,
        )


def test_customer_metrics(spark):
    m = _by_key(ModelSet(edge_inputs(spark), AS_OF).customer_metrics, "customer_id")
    assert (m[1]["total_bookings"], m[1]["completed_bookings"], m[1]["cancelled_bookings"]) == (2, 2, 0)
    assert m[1]["total_spent_usd"] == Decimal("150.00") and round(m[1]["avg_rating_given"], 6) == 3.333333
    assert m[1]["is_repeat_customer"] is True
    assert (m[2]["total_bookings"], m[2]["completed_bookings"], m[2]["cancelled_bookings"]) == (3, 1, 1)
    assert m[2]["total_spent_usd"] == Decimal("160.50") and m[2]["avg_rating_given"] == 2.0
    assert (m[3]["total_bookings"], m[3]["total_spent_usd"], m[3]["avg_rating_given"], m[3]["is_repeat_customer"]) == (
        0,
        Decimal("0.00"),
        None,
        False,
    )
    assert m[3]["first_booking_date"] is None and m[3]["last_booking_date"] is None


def test_adventure_reporting_weights_and_dense_ranks(spark):
    r = _by_key(ModelSet(edge_inputs(spark), AS_OF).adventure_reporting, "adventure_id")
    got = {
        k: (v["total_bookings"], v["cancelled_bookings"], v["cancellation_rate"], v["total_revenue_usd"],
            None if v["avg_rating"] is None else round(v["avg_rating"], 6), v["revenue_rank"])
        for k, v in r.items()
    }
    assert got == {
        10: (2, 0, 0.0, Decimal("150.00"), 3.333333, 1),
        20: (1, 1, 1.0, Decimal("150.00"), None, 1),
        30: (2, 0, 0.0, Decimal("10.50"), 2.0, 2),
        40: (0, 0, None, Decimal("0.00"), None, 3),
    }


def test_repeated_customer_row_counts_bookings_twice(spark):
    raw = edge_inputs(spark)
    doubled = raw.customers.unionByName(raw.customers.where("customer_id = 1"))
    models = ModelSet(type(raw)(doubled, raw.adventures, raw.bookings, raw.payments, raw.reviews), AS_OF)
    m = _by_key(models.customer_metrics, "customer_id")
    assert m[1]["total_bookings"] == 4 and m[1]["total_spent_usd"] == Decimal("300.00")
    assert round(m[1]["avg_rating_given"], 6) == 3.333333
    pairs = models.customer_bookings.where("customer_id = 1").count()
    assert pairs == 4
