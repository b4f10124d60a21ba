"""Row-level measure flags: the building blocks of every delivery report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adtrail.functions import measures as M


def request_measures(log: DataFrame, rules: str = "funnel") -> DataFrame:
    """Flag each row as a raw, valid and ad request (1 or 0)."""
    return log.select("sessionid", "requestmode", "processnode", *M.request_flags(rules))


def auction_measures(log: DataFrame, rules: str = "funnel") -> DataFrame:
    """Flag bids and wins and compute each row's cost and spend."""
    return log.select("sessionid", "requestmode", *M.auction_flags(rules))


def delivery_measures(log: DataFrame, rules: str = "funnel") -> DataFrame:
    """Flag each row as an impression and a click (1 or 0)."""
    return log.select("sessionid", "requestmode", *M.delivery_flags(rules))


def with_measures(log: DataFrame, rules: str = "funnel") -> DataFrame:
    """The log with all nine per-row measures added, in one projection."""
    return log.select(
        "*", *M.request_flags(rules), *M.auction_flags(rules), *M.delivery_flags(rules))
