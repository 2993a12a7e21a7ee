"""The twelve models of one run, composed lazily.

``ModelSet`` wires staging, intermediates, marts and reports together.  Each
attribute is an unexecuted DataFrame built on first access, so a caller that
asks for one report gets one optimized plan containing exactly the models it
depends on, and intermediates are never stored.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from basecamp.operators import marts, reporting, staging
from basecamp.sources.raw import RawInputs

STAGING_MODELS = ("stg_customers", "stg_adventures", "stg_bookings", "stg_payments", "stg_reviews")
CORE_MODELS = ("dim_customers", "dim_adventures", "fct_bookings")
REPORT_MODELS = ("customer_metrics", "adventure_reporting")


class ModelSet:
    """All models over one set of raw inputs and one run date."""

    def __init__(self, raw: RawInputs, as_of: dt.date | str | None = None):
        self.raw = raw
        self.as_of = as_of

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.customers)

    @cached_property
    def stg_adventures(self) -> DataFrame:
        return staging.stg_adventures(self.raw.adventures)

    @cached_property
    def stg_bookings(self) -> DataFrame:
        return staging.stg_bookings(self.raw.bookings)

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw.payments)

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw.reviews)

    @cached_property
    def payment_agg(self) -> DataFrame:
        return marts.payment_agg(self.stg_payments)

    @cached_property
    def int_reviews_agg(self) -> DataFrame:
        return marts.int_reviews_agg(self.stg_reviews)

    @cached_property
    def int_bookings_with_payments(self) -> DataFrame:
        return marts.int_bookings_with_payments(self.stg_bookings, self.payment_agg)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.as_of)

    @cached_property
    def dim_adventures(self) -> DataFrame:
        return marts.dim_adventures(self.stg_adventures)

    @cached_property
    def fct_bookings(self) -> DataFrame:
        return marts.fct_bookings(self.int_bookings_with_payments, self.int_reviews_agg)

    @cached_property
    def customer_bookings(self) -> DataFrame:
        return reporting.customer_bookings(self.dim_customers, self.fct_bookings)

    @cached_property
    def adventure_bookings(self) -> DataFrame:
        return reporting.adventure_bookings(self.dim_adventures, self.fct_bookings)

    @cached_property
    def customer_metrics(self) -> DataFrame:
        return reporting.customer_metrics(self.dim_customers, self.fct_bookings)

    @cached_property
    def adventure_metrics(self) -> DataFrame:
        return reporting.adventure_metrics(self.dim_adventures, self.fct_bookings)

    @cached_property
    def adventure_reporting(self) -> DataFrame:
        return reporting.adventure_reporting(self.adventure_metrics)

    def model(self, name: str) -> DataFrame:
        """A model by its published name."""
        if name not in STAGING_MODELS + CORE_MODELS + REPORT_MODELS + (
            "payment_agg",
            "int_reviews_agg",
            "int_bookings_with_payments",
            "customer_bookings",
            "adventure_bookings",
            "adventure_metrics",
        ):
            raise KeyError(name)
        return getattr(self, name)

    def with_marts(self, **tables: DataFrame) -> "ModelSet":
        """A copy whose named models are replaced by given DataFrames (for example, stored marts read back)."""
        clone = ModelSet(self.raw, self.as_of)
        for name in STAGING_MODELS + CORE_MODELS + REPORT_MODELS:
            if name in self.__dict__:
                clone.__dict__[name] = self.__dict__[name]
        clone.__dict__.update(tables)
        return clone
