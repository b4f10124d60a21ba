"""Laws the jobs obey over the stored tables, and the shape of their plans."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from adtrail.operators import reports as R
from adtrail.operators.quality import repeated_rows
from adtrail.plans import identity, profiles, reports, tagging
from adtrail.plans.inputs import Inputs
from adtrail.schema import MEASURE_COLUMNS
from tests.helpers import tables_dir

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def small():
    return tables_dir(SMALL)


def _totals(df):
    return tuple(df.agg(*[F.sum(c).alias(c) for c in MEASURE_COLUMNS]).first())


def test_city_counts_sum_to_rows(spark, small):
    log = Inputs(spark, small).log
    n = log.count()
    assert R.city_counts(log).agg(F.sum("counts")).first()[0] == n
    assert R.city_row_counts(log).agg(F.sum("count")).first()[0] == n


def test_totals_do_not_depend_on_keys(spark, small):
    log = Inputs(spark, small).log
    for rules in ("funnel", "exclusive"):
        by_city = _totals(R.kpi_report(log, R.REGION_KEYS, rules))
        by_channel = _totals(R.kpi_report(log, ["adplatformproviderid"], rules))
        by_day = _totals(R.kpi_report(log, [F.substring("requestdate", 1, 10)], rules))
        assert by_city[:7] == by_channel[:7] == by_day[:7]
        for a, b in zip(by_city[7:], by_channel[7:]):
            assert a == pytest.approx(b)


def test_funnel_requests_narrow(spark, small):
    rows = reports.region_report(spark, small, show=False).collect()
    assert all(r.raw_requests >= r.valid_requests >= r.ad_requests for r in rows)


def test_exclusive_bids_and_wins_are_disjoint(spark, small):
    log = Inputs(spark, small).log
    total = _totals(R.region_report_exclusive(log))
    paid = log.filter((F.col("iseffective") == 1) & (F.col("isbilling") == 1))
    assert total[3] + total[4] <= paid.count()
    assert total[1] == total[2] == 0


def test_profile_weights_agree(spark, small):
    device = profiles.device_profiles(spark, small)
    unified = profiles.unified_profiles(spark, small)
    device_weight = device.agg(F.sum("weight")).first()[0]
    unified_weight = unified.select(F.explode("tags")).agg(F.sum("value")).first()[0]
    assert device_weight == unified_weight
    assert device.filter(F.col("weight") <= 0).isEmpty()


def test_every_id_in_exactly_one_person(spark, small):
    ids = [i for r in profiles.unified_profiles(spark, small).collect() for i in r.ids]
    vertices = [r.id for r in identity.identity_vertices(spark, small).collect()]
    assert sorted(ids) == sorted(vertices)


def test_component_sizes_laws(spark, small):
    sizes = identity.identity_component_sizes(spark, small).collect()
    assert sum(r.n_ids * r.components for r in sizes) == identity.identity_vertices(spark, small).count()
    assert sum(r.log_rows for r in sizes) == identity.attach_component(spark, small).count()


def test_audience_laws(spark, small):
    audience = profiles.audience_by_tag(spark, small)
    people = profiles.unified_profiles(spark, small)
    assert audience.agg(F.max("people")).first()[0] <= people.count()
    total = people.select(F.explode("tags")).agg(F.sum("value")).first()[0]
    assert audience.agg(F.sum("weight")).first()[0] == total


def test_approximate_counts_are_close(spark, small):
    from adtrail.functions.ids import has_device_id, primary_id

    log = Inputs(spark, small).log
    exact = {(r.provincename, r.cityname): r.n for r in
             log.filter(has_device_id()).groupBy("provincename", "cityname")
             .agg(F.count_distinct(primary_id()).alias("n")).collect()}
    est = {(r.provincename, r.cityname): r.users_est
           for r in profiles.approx_devices_by_city(spark, small).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= max(2, 0.05 * n)
    device = profiles.device_profiles(spark, small)
    exact_tags = {r.tag: r.n for r in device.groupBy("tag").agg(F.count("*").alias("n")).collect()}
    for r in profiles.approx_audience_by_tag(spark, small).collect():
        assert abs(r.users_est - exact_tags[r.tag]) <= max(2, 0.05 * exact_tags[r.tag])


def test_tag_events_is_the_union_of_the_taggers(spark, small):
    parts = [tagging.tag_ad_slot, tagging.tag_app, tagging.tag_channel, tagging.tag_os,
             tagging.tag_network, tagging.tag_carrier, tagging.tag_keywords, tagging.tag_region,
             tagging.tag_business_area]
    union = parts[0](spark, small)
    for job in parts[1:]:
        union = union.unionByName(job(spark, small))
    assert union.exceptAll(tagging.tag_events(spark, small)).isEmpty()
    assert tagging.tag_events(spark, small).exceptAll(union).isEmpty()


def test_custom_taggers_carry_weights(spark, small):
    rows = tagging.tag_events_custom(spark, small)
    weights = {r.weight for r in rows.filter(F.col("tag").startswith("UAPP")).collect()}
    assert weights <= {1, 2, 5} and 1 in weights


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_needed_columns(spark, small):
    plan = _plan(reports.region_report(spark, small, show=False))
    assert "ReadSchema: struct<" in plan
    assert "title" not in plan and "storeurl" not in plan


def test_no_python_in_row_paths(spark, small):
    for job in (reports.region_report, tagging.tag_events, profiles.device_profiles):
        kwargs = {"show": False} if job is reports.region_report else {}
        plan = _plan(job(spark, small, **kwargs))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_dictionary_join_is_broadcast(spark, small):
    plan = _plan(reports.fill_app_name(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def _java_double(v: float) -> str:
    """Java's Double.toString for the values reports hold: decimal between 1e-3 and 1e7,
    computerized scientific notation outside, always with a fractional digit."""
    if v == 0:
        return "0.0"
    if 1e-3 <= abs(v) < 1e7:
        text = repr(float(v))
        return text if "." in text else text + ".0"
    mantissa, exponent = f"{v:.16e}".split("e")
    digits = repr(float(mantissa)).rstrip("0")
    digits = digits + "0" if digits.endswith(".") else digits
    shortest = repr(float(v))
    if "e" in shortest:
        m = shortest.split("e")[0]
        digits = m if "." in m else m + ".0"
    return f"{digits}E{int(exponent)}"


def test_java_double_rule():
    assert [_java_double(x) for x in (2.0, 1.0e7, 1.0e-4, 0.001, 18418.444, 1.5e8)] == \
        ["2.0", "1.0E7", "1.0E-4", "0.001", "18418.444", "1.5E8"]


def test_report_lines_print_every_group(spark, small):
    from adtrail.schema import PRINT_ORDER

    report = reports.region_report_exclusive(spark, small, show=False).collect()
    expected = sorted(",".join([r.provincename, r.cityname]
                               + [_java_double(float(r[c])) for c in PRINT_ORDER])
                      for r in report)
    got = sorted(r.line for r in reports.report_lines(spark, small).collect())
    assert got == expected
    app = reports.app_report(spark, small, show=False).collect()
    expected = sorted(f"{r.appname} ： " + ",".join(_java_double(float(r[c])) for c in PRINT_ORDER)
                      for r in app)
    assert sorted(r.line for r in reports.app_report_lines(spark, small).collect()) == expected


def test_large_values_print_in_scientific_form(spark):
    from adtrail.operators.reports import report_lines as render
    from adtrail.schema import MEASURE_COLUMNS as COLS

    row = [("p", "c", 12345678, 0, 0, 0, 0, 0, 0, 0.0001, 2.5e7)]
    df = spark.createDataFrame(row, "provincename string, cityname string, " + ", ".join(
        f"{c} {'double' if c in ('ad_cost', 'ad_spend') else 'bigint'}" for c in COLS))
    assert render(df, ["provincename", "cityname"]).first().line == \
        "p,c,1.2345678E7,0.0,0.0,0.0,0.0,2.5E7,1.0E-4,0.0,0.0"


def test_cells_just_below_an_edge(spark):
    """A point belongs to the cell whose edge it has reached, however close the next one is."""
    from adtrail.functions.geohash import add_geohash

    edges = [0.0, 45.0, -90.0, 11.25, 0.010986328125]
    points = [(x,) for edge in edges for x in (edge, math.nextafter(edge, -999), edge - 1e-13)]
    got = add_geohash(spark.createDataFrame(points, "lon double"), F.lit(10.0), F.col("lon"))
    for row in got.collect():
        low, high, bits = -180.0, 180.0, 0
        for _ in range(15):
            middle = (low + high) / 2
            bit = row.lon >= middle
            low, high = (middle, high) if bit else (low, middle)
            bits = 2 * bits + bit
        alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
        code = 0
        for character in row.geohash:
            code = 32 * code + alphabet.index(character)
        assert sum((code >> (2 * i + 1) & 1) << i for i in range(15)) == bits


def test_control_characters_are_no_part_of_an_int(spark):
    from adtrail.functions.parse import lenient_int

    fields = spark.createDataFrame([("12",), ("12\x7f",), ("\x7f12",), (" 12",)], "f string")
    assert [r[0] for r in fields.select(lenient_int(F.col("f"))).collect()] == [12, 0, 0, 0]


def test_lines_are_printed_on_standard_output(spark, capsys):
    from adtrail.plans.reports import print_lines

    print_lines(spark.createDataFrame([("one",), ("two",)], "line string").repartition(2))
    assert sorted(capsys.readouterr().out.split()) == ["one", "two"]


def test_a_day_without_profiles_is_replaced(spark, scratch_dir):
    from adtrail.sinks import stores

    path = f"{scratch_dir}/store"
    history = spark.createDataFrame([("AD:1", "2026-12-01", "(x,1)"), ("AD:1", "2026-12-02", "(x,2)")],
                                    "rowkey string, dt string, tags string")
    stores.init_profile_store(history, path)
    nobody = spark.createDataFrame([], "user_id string, tags map<string,bigint>, ids array<string>")
    stores.write_profile_day(nobody, path, "2026-12-02")
    assert [r.dt for r in stores.read_profile_store(spark, path).collect()] == ["2026-12-01"]


def test_repeated_rows_moves_no_whole_rows(spark):
    rows = [("a", 1, "d", "x", "yz", 0.0), ("a", 1, "d", "x", "yz", -0.0), ("a", 1, "d", "xy", "z", 0.0),
            ("a", 1, "d", None, "xyz", 0.0), ("a", 1, "d", "", "xyz", 0.0), (None, 2, "d", None, None, None),
            (None, 2, "d", None, None, None), (None, 2, "d", None, None, None)]
    log = spark.createDataFrame(rows, "sessionid string, requestmode int, requestdate string, "
                                      "title string, keywords string, price double")
    found = repeated_rows(log)
    assert sorted((r.requestmode, r.copies) for r in found.collect()) == [(1, 2), (2, 3)]
    assert "Join" not in _plan(found)  # whole rows would be shuffled to it


def test_profiles_move_rows_not_tags_and_parse_the_store_once(spark, small):
    plan = _plan(profiles.profile_changes(spark, small))
    assert not re.search(r"hashpartitioning\(first_id#\d+, tag", plan)  # every tag of a row was shuffled
    assert "profile_history" not in plan  # the stored texts were parsed for each use
