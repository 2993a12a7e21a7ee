"""Reports over a few hand-made bookings, with results worked out by hand from the business rules."""

from decimal import Decimal

import pytest

from basecamp import jobs
from basecamp.operators import analytics
from basecamp.plans.models import ModelSet
from tests.fixtures import edge_inputs, land

M = Decimal

EXPECTED = {
    # Ana paid 30 + 70 and 50; Ben's refunded 150 counts. A review without a rating weighs in as zero stars.
    "customer_metrics": (
        ["customer_id", "total_bookings", "completed_bookings", "cancelled_bookings", "total_spent_usd", "avg_rating_given", "is_repeat_customer"],
        {(1, 2, 2, 0, M("150.00"), 3.3333, True), (2, 3, 1, 1, M("160.50"), 2.0, True), (3, 0, 0, 0, M("0.00"), None, False)},
    ),
    # Two adventures tie at 150; the next distinct revenue ranks second.
    "adventure_reporting": (
        ["adventure_id", "total_bookings", "cancellation_rate", "total_revenue_usd", "avg_rating", "revenue_rank"],
        {(10, 2, 0.0, M("150.00"), 3.3333, 1), (20, 1, 1.0, M("150.00"), None, 1), (30, 2, 0.0, M("10.50"), 2.0, 2), (40, 0, None, M("0.00"), None, 3)},
    ),
    "top_customers_by_spend": (["customer_id", "total_spent_usd", "spend_rank"], {(2, M("160.50"), 1), (1, M("150.00"), 2), (3, M("0.00"), 3)}),
    "category_revenue_ranking": (
        ["adventure_id", "category_rank", "category_revenue_usd"],
        {(10, 1, M("160.50")), (30, 2, M("160.50")), (20, 1, M("150.00")), (40, 1, M("0.00"))},
    ),
    "repeat_customer_rate_by_country": (
        ["country", "customers", "repeat_customers", "repeat_rate", "spend_usd"],
        {("Spain", 1, 1, 1.0, M("150.00")), ("Nigeria", 1, 1, 1.0, M("160.50")), ("Korea", 1, 0, 0.0, M("0.00"))},
    ),
    "revenue_reconciliation": (
        ["measure", "total_usd", "delta_usd"],
        {(m, M("310.50"), M("0.00")) for m in ("staged_payments", "matched_payments", "fct_bookings", "customer_metrics", "adventure_reporting")},
    ),
    # Booking 100 was paid twice and reviewed twice but stays one row; 104 is unpaid.
    "int_bookings_with_payments": (
        ["booking_id", "total_paid_usd", "payment_count", "has_refund"],
        {(100, M("100.00"), 2, False), (101, M("50.00"), 1, False), (102, M("150.00"), 1, True), (103, M("10.50"), 1, False), (104, M("0.00"), 0, False)},
    ),
}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return land(edge_inputs(spark).as_dict(), str(tmp_path_factory.mktemp("examples")))


@pytest.mark.parametrize("name", EXPECTED)
def test_report_gives_the_expected_rows(spark, landing, name):
    columns, expected = EXPECTED[name]
    rows = getattr(jobs, name)(spark, landing).select(columns).collect()
    assert len(rows) == len(expected)
    assert {tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in rows} == expected


@pytest.mark.parametrize(("as_of", "open_bookings", "travelers"), [("2025-01-01", 1, 3), ("2025-09-01", 1, 3), ("2025-09-02", 0, 0)])
def test_open_bookings_of_inactive_adventures(spark, as_of, open_bookings, travelers):
    models = ModelSet(edge_inputs(spark), as_of)
    rows = analytics.inactive_adventure_bookings(models.dim_adventures, models.fct_bookings, as_of).collect()
    assert [tuple(r) for r in rows] == [(30, "Old Trail", open_bookings, travelers, M("0.00"), 2)]
