"""Column expressions shared by the models: measures, dates and deterministic draws."""

from basecamp.functions.measures import (
    count_where,
    days_between,
    money,
    money_sum,
    ratio,
    utc_date,
    weighted_mean,
)

__all__ = ["count_where", "days_between", "money", "money_sum", "ratio", "utc_date", "weighted_mean"]
