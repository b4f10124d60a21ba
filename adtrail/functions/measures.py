"""Per-row delivery measures under the two KPI rule sets.

Every report sums nine measures: raw, valid and ad requests; bids and wins; impressions and
clicks; ad cost and ad spend.  Two rule sets define them:

``funnel``
    Each measure is an independent condition.  A request that reached stage 3 counts as a raw,
    a valid and an ad request.
``exclusive``
    The measures follow first-match-wins chains, so valid and ad requests can never count,
    impressions are taken from request rows, and a row is either a bid or a win, never both.

A status flag counts only when it is exactly 1, and a NULL flag or price counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RULE_SETS = ("funnel", "exclusive")


def _flag(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)) == 1


def _num(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def _check(rules: str) -> None:
    if rules not in RULE_SETS:
        raise ValueError(f"rules must be one of {RULE_SETS}, not {rules!r}")


def _as_int(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def paid() -> Column:
    """An effective, billed event."""
    return _flag("iseffective") & _flag("isbilling")


def request_conditions(rules: str = "funnel") -> dict[str, Column]:
    """Boolean conditions for raw, valid and ad requests."""
    _check(rules)
    mode, node = _num("requestmode"), _num("processnode")
    raw = (mode == 1) & (node >= 1)
    if rules == "funnel":
        return {
            "raw_request": raw,
            "valid_request": (mode == 1) & (node >= 2),
            "ad_request": (mode == 1) & (node >= 3),
        }
    return {"raw_request": raw, "valid_request": F.lit(False), "ad_request": F.lit(False)}


def auction_conditions(rules: str = "funnel") -> dict[str, Column]:
    """Boolean conditions for bids and wins, and the condition under which cost and spend count."""
    _check(rules)
    has_order = _num("adorderid") != 0
    won = paid() & _flag("iswin")
    if rules == "funnel":
        return {"bid": paid() & _flag("isbid"), "win": won & has_order, "priced": won}
    bid = paid() & _flag("isbid") & has_order
    win = won & ~bid
    return {"bid": bid, "win": win, "priced": win}


def delivery_conditions(rules: str = "funnel") -> dict[str, Column]:
    """Boolean conditions for impressions and clicks."""
    _check(rules)
    mode = _num("requestmode")
    shown_mode = 2 if rules == "funnel" else 1
    return {
        "impression": (mode == shown_mode) & _flag("iseffective"),
        "click": (mode == 3) & _flag("iseffective"),
    }


def request_flags(rules: str = "funnel") -> list[Column]:
    return [_as_int(c).alias(n) for n, c in request_conditions(rules).items()]


def auction_flags(rules: str = "funnel") -> list[Column]:
    cond = auction_conditions(rules)
    return [
        _as_int(cond["bid"]).alias("bid"),
        _as_int(cond["win"]).alias("win"),
        F.when(cond["priced"], _num("adpayment") / 1000.0).otherwise(F.lit(0.0)).alias("ad_cost"),
        F.when(cond["priced"], _num("winprice") / 1000.0).otherwise(F.lit(0.0)).alias("ad_spend"),
    ]


def delivery_flags(rules: str = "funnel") -> list[Column]:
    return [_as_int(c).alias(n) for n, c in delivery_conditions(rules).items()]


def measure_aggregates(rules: str = "funnel") -> list[Column]:
    """The nine report aggregates.  Money is summed first and divided by 1000 once."""
    req = request_conditions(rules)
    auc = auction_conditions(rules)
    dlv = delivery_conditions(rules)

    def count(cond: Column) -> Column:
        return F.count_if(cond).cast("bigint")

    def money(name: str) -> Column:
        total = F.sum(F.when(auc["priced"], _num(name)).otherwise(F.lit(0.0)))
        return (F.coalesce(total, F.lit(0.0)) / 1000.0).cast("double")

    return [
        count(req["raw_request"]).alias("raw_requests"),
        count(req["valid_request"]).alias("valid_requests"),
        count(req["ad_request"]).alias("ad_requests"),
        count(auc["bid"]).alias("bids"),
        count(auc["win"]).alias("wins"),
        count(dlv["impression"]).alias("impressions"),
        count(dlv["click"]).alias("clicks"),
        money("adpayment").alias("ad_cost"),
        money("winprice").alias("ad_spend"),
    ]


MEASURE_INPUT_COLUMNS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid",
    "adpayment", "winprice",
]
