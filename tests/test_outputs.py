"""Outputs of the daily job and the report job after stops, reruns and further days.

All file names and lines built here are made up for the tests.
"""

import os
from datetime import datetime, timedelta, timezone

import pytest

from test_edge_cases import BASE, FILE_SCHEMA, HEADER, SLOT_SCHEMA, usage_lines
from netusage.plans import running_report
from netusage.plans.running_report import read_running_report, update_running_report
from netusage.session import new_work_dir

UL, DL = (f"ACCT_IPV4_{d}_2022_01_21_000000000000.csv" for d in ("UL", "DL"))
DUE = datetime(2022, 1, 22, 11, 15, tzinfo=timezone.utc)


def lines_in_folders(spark, out):
    """Rows in each output folder for someone who reads the files themselves."""
    read = lambda name: spark.read.option("recursiveFileLookup", "true").format("text" if name == "report_text" else "parquet")
    schema = {"report_text": "value string"}
    return {name: read(name).schema(schema.get(name, "delivery_id string")).load(f"{out}/{name}").count() for name in ("status", "reports", "report_text", "lines", "files")}


def landing(spark):
    slots = spark.createDataFrame([("f1/a", "f1", DUE), ("f1/b", "f1", DUE + timedelta(days=1))], SLOT_SCHEMA)
    paths = [f"landing/f1/{d}/{name}" for d in "ab" for name in (UL, DL)]
    files = spark.createDataFrame([(p, p[8:12], p[13:], 1, DUE, None) for p in paths], FILE_SCHEMA)
    return slots, files, usage_lines(spark, {p: [HEADER, BASE] for p in paths})


def test_the_running_report_parses_new_files_only(spark, tmp_path, monkeypatch):
    out, parsed = new_work_dir(spark, "running"), []
    add = running_report.add_files
    noted = lambda files, *more: (parsed.append(sorted(r.path for r in files.collect())), add(files, *more))
    monkeypatch.setattr(running_report, "add_files", noted)

    def land(name, day, *data):
        (tmp_path / name).write_text("".join(f"{line}\n" for line in data))
        at = (DUE + timedelta(days=day, hours=-1)).timestamp()
        os.utime(tmp_path / name, (at, at))

    def run():
        return {r.direction: r.TOTAL_CUSTOMERS for r in update_running_report(spark, str(tmp_path), out).collect()}

    assert run() == {}
    land(UL, 0, HEADER, BASE)
    land(DL, 0, HEADER, BASE, BASE)
    assert run() == {"UL": 1, "DL": 2}
    later = UL.replace("_21_", "_22_")
    land(later, 1, HEADER, BASE, BASE, BASE)
    assert run() == {"UL": 4, "DL": 2}
    # A file written again, here without any line, replaces what was stored of it.
    land(DL, 2)
    assert run() == {"UL": 4}
    assert parsed == [sorted([UL, DL]), [later], [DL]]
    assert run() == {"UL": 4} and len(parsed) == 3
    assert read_running_report(spark, out).count() == 1
