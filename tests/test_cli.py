"""The command-line runner."""

from __future__ import annotations

import os

from adtrail.__main__ import _typed_params, jobs, main
from adtrail.plans import reports
from tests.helpers import tables_dir


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"region_report", "tag_events", "connected_components", "unified_profiles"} <= names
    assert set(jobs()) == names


def test_parameters_take_the_type_of_their_default():
    got = _typed_params(reports.kpi_report_by_keys, {"keys": "client,cityname", "rules": "exclusive"})
    assert got == {"keys": ("client", "cityname"), "rules": "exclusive"}
    assert _typed_params(reports.region_report_preview, {"n": "5"}) == {"n": 5}


def test_writes_a_job_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "channels")
    assert main(["channel_report_lines", tables_dir("sf0.001"), "--out", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == reports.channel_report_lines(spark, tables_dir("sf0.001")).count()
