"""Device ids of a log row, as Column expressions.

Two keys exist.  The primary key is ``IM:`` plus the first non-empty of imei, mac, idfa,
openudid and androidid, case kept, whatever the kind of id - so equal values of different kinds
share a key.  The typed id list prefixes each id with its kind and upper-cases it, and is what
links devices into persons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail.schema import PRIMARY_ID_ORDER, TYPED_ID_ORDER

UNKNOWN = "未知"  # the user key, "unknown", of a row without any device id


def _present(name: str) -> Column:
    return F.col(name).isNotNull() & (F.col(name) != "")


def has_device_id() -> Column:
    """True when any of the five device id columns is non-empty (hash columns do not count)."""
    cond = _present(PRIMARY_ID_ORDER[0])
    for name in PRIMARY_ID_ORDER[1:]:
        cond = cond | _present(name)
    return cond


def primary_id() -> Column:
    """``IM:`` + the first non-empty device id, or ``未知``."""
    first = F.coalesce(*[F.when(_present(n), F.col(n)) for n in PRIMARY_ID_ORDER])
    return F.coalesce(F.concat(F.lit("IM:"), first), F.lit(UNKNOWN))


def _each_typed_id(ignore: list[str] | None) -> list[Column]:
    """The typed id of each kind, NULL where the row has none or it is in ``ignore``."""
    ids = [F.when(_present(n), F.concat(F.lit(prefix), F.upper(F.col(n)))) for prefix, n in TYPED_ID_ORDER]
    return [F.when(~i.isin(ignore), i) for i in ids] if ignore else ids


def typed_ids(ignore: list[str] | None = None) -> Column:
    """Every non-empty device id, upper-cased with its kind prefix, in IM, DF, MC, AD, OU order.

    ``ignore`` lists typed ids to leave out, such as placeholder values that many unrelated
    devices report (``MC:02:00:00:00:00:00``); by default every id counts.  It is a short
    list given by the user, compared in the row's own expression."""
    return F.array_compact(F.array(*_each_typed_id(ignore)))


def typed_id_places(ignore: list[str] | None = None) -> Column:
    """``typed_ids`` with NULL for each kind of id that the row lacks.  Spark generates code for
    exploding it, where it would interpret ``typed_ids``."""
    return F.array(*_each_typed_id(ignore))


def first_typed_id(ignore: list[str] | None = None) -> Column:
    """The first of ``typed_ids``, or NULL."""
    return F.coalesce(*_each_typed_id(ignore))
