"""basecamp: booking analytics for an adventure-travel business, on Spark.

Raw landing tables (customers, adventures, bookings, payments, reviews) are
typed into staging projections, collapsed into a fan-out free booking fact
and two dimensions, and reported per customer and per adventure.  Data checks,
publishing helpers, batch and streaming refresh jobs and a synthetic data
generator sit around those models.  Every model is a plain
``DataFrame -> DataFrame`` function, so Catalyst sees the whole plan.
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming", "jobs"]
