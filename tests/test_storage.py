"""Tables that jobs renew, and text logs loaded file by file."""

from __future__ import annotations

import os

import pytest

from adtrail import storage
from adtrail.plans import geo, reports
from adtrail.sources.tables import AD_LOG
from tests.helpers import tables_dir


@pytest.fixture()
def store(spark, scratch_dir):
    spark.conf.set(storage.STORE_KEY, scratch_dir)
    yield scratch_dir
    spark.conf.unset(storage.STORE_KEY)


def test_later_runs_see_renewed_tables(spark, store):
    tables = tables_dir("sf0.001")
    before = geo.unresolved_cells(spark, tables).count()
    first = sorted(geo.refresh_geo_cells(spark, tables).collect())
    assert geo.unresolved_cells(spark, tables).count() < before
    assert sorted(geo.refresh_geo_cells(spark, tables).collect()) == first, "nothing is left to fill"
    assert len(storage.versions(spark, f"{store}/geo_cells")) == 2

    names = {r.lookup_key: r.lookup_value for r in reports.upsert_app_lookup(spark, tables).collect()}
    found = reports.fill_app_name_from_lookup(spark, tables).filter("appid <> ''").collect()
    assert {r.appname for r in found} & set(names.values())


def test_an_unfinished_version_is_not_current(spark, store):
    rows = spark.createDataFrame([("k", "old")], "lookup_key string, lookup_value string")
    storage.write_version(rows, "app_lookup")
    os.makedirs(f"{store}/app_lookup/0000000002-stopped")
    assert [r.lookup_value for r in spark.read.parquet(storage.current_version(spark, "app_lookup")).collect()] == ["old"]


def line(*first: str, n: int = 85) -> str:
    return ",".join([*first, *["1"] * (n - len(first))])


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
