import datetime as dt
import io
import os
import zipfile

import pytest

from callmetrics import jobs
from callmetrics.plans import publish
from callmetrics.sources.sinks import new_folder
from callmetrics.sources.tables import SHEET_CELLS_SCHEMA, read_table
from plain_xlsx import plain_cells
from xlsx_writer import write_xlsx


def uploads_df(spark, contents):
    return spark.createDataFrame([(str(i), f"book{i}.xlsx", c) for i, c in enumerate(contents)], "upload string, file string, content binary")


def write_books(cells, folder):
    os.makedirs(folder)
    by_file: dict[str, dict[str, list]] = {}
    for r in cells.collect():
        by_file.setdefault(r["file"], {}).setdefault(r["sheet"], []).append((r["row"], r["col"], r["kind"], r["text"], r["number"], r["date"]))
    for file, sheets in by_file.items():
        write_xlsx(os.path.join(folder, file), sheets)


def test_uploads_report_what_they_delivered(spark, data_root):
    found = {r.workbook_id: r for r in jobs.load_uploaded_workbooks(spark, f"{data_root}/odd").collect()}
    uploads = read_table(spark, f"{data_root}/odd", "workbook_files").collect()
    assert {i: r.file for i, r in found.items()} == {r.workbook_id: r.file for r in uploads}
    for r in uploads:
        cells = plain_cells(r.file, bytes(r.content))
        assert found[r.workbook_id].readable == bool(cells)
        sheet = {c[2:4]: c for c in cells if c[1] == "Calls Received"}
        codes = {row for (row, col), c in sheet.items() if col == 2 and row >= 16 and (c[5] or str(c[6])).strip()}
        days = {col for (row, col), c in sheet.items() if row == 13 and col >= 5 and c[4] == "date"}
        values = [c for (row, col), c in sheet.items() if row in codes and col in days and c[4] in ("number", "bool") and c[6] >= 0]
        assert found[r.workbook_id].received_rows == len(values)
    assert sum(r.providers for r in found.values() if not r.readable) == 0


def test_refresh_fails_without_workbooks(spark, scratch):
    empty = spark.createDataFrame([], SHEET_CELLS_SCHEMA)
    with pytest.raises(FileNotFoundError):
        publish.refresh_from_workbooks(spark, empty, empty.select("sheet", "file"), scratch)
    with pytest.raises(FileNotFoundError):
        publish.load_uploaded_workbooks(spark, spark.createDataFrame([], "workbook_id long, file string, content binary"), empty, new_folder(scratch, "x"))
