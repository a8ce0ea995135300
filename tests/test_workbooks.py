"""Decoding of the uploaded workbook files."""

from __future__ import annotations

import io
import zipfile

from demandlab.plans.ingesting import decode_workbooks
from demandlab.sources import workbooks
from demandlab.sources.tables import read_table


def test_every_upload_is_decoded_or_has_a_problem(spark, sf001):
    files = {r.workbook_id: r.content for r in read_table(spark, sf001, "report_workbooks").collect()}
    damaged = {i for i, content in files.items() if not zipfile.is_zipfile(io.BytesIO(content))}
    rows = decode_workbooks(spark, sf001).collect()
    assert damaged and {r.workbook_id for r in rows} == set(files)
    assert [r.workbook_id for r in rows if r.problem] == sorted(damaged)
    assert all((r.cells is None) == (r.row_idx is None) == (r.problem is not None) for r in rows)
    assert {r.workbook_id for r in rows if r.cells and "TOTAL" in r.cells} == set(files) - damaged


def test_missing_and_broken_content(spark):
    # Corrupted content made up for this test: no bytes, and an archive without a workbook.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zf:
        zf.writestr("notes.txt", "x")
    files = spark.createDataFrame([("a", None), ("b", b""), ("c", archive.getvalue())], "path string, content binary")
    rows = workbooks.decode_workbooks(files).collect()
    assert sorted(r.file for r in rows) == ["a", "b", "c"] and all(r.problem and r.cells is None for r in rows)
