"""Suggested adventures agree with counting by hand, a customer who booked everything included."""

from collections import defaultdict

from basecamp.operators.suggestions import adventures_booked_together


def test_one_customer_booked_every_adventure(spark):
    """Made-up bookings: customer 1 booked all 60 adventures, others a few."""
    booked = {(1, a) for a in range(60)} | {(c, (c * c + 7 * i) % 60) for c in range(2, 90) for i in range(c % 4)}
    rows = list(booked) + list(booked)[:50] + [(None, 3), (5, None), (6, 999)]
    adventures = spark.createDataFrame([(a, a % 9 != 0) for a in range(61)], "adventure_id long, is_active boolean")
    got = adventures_booked_together(adventures, spark.createDataFrame(rows, "customer_id long, adventure_id long"), k=4, block=7)
    who = defaultdict(set)
    for customer, adventure in booked:
        who[adventure].add(customer)
    expected = set()
    for a in range(60):
        scored = sorted((-len(who[a] & who[b]) / len(who[a] | who[b]), b) for b in range(60) if b != a and b % 9 and who[a] & who[b])
        expected |= {(a, i, b, len(who[a] & who[b]), -s) for i, (s, b) in enumerate(scored[:4], 1)}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
