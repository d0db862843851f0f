"""The CSV reader on a small export written by the test (all content is made up for the test)."""

from __future__ import annotations

import os

from reportlens.sources.csv_reports import read_csv_text, read_reports_csv, source_names

CSV_TEXT = (
    "Id,Observed,Year,Observed\n"
    '1,"Saw it, then ran","N/A",first\n'
    '2,"Line one\nline two",1995,"He said ""hi"""\n'
    "3,None, 1990 ,NaN\n"
    "4,,#N/A N/A,  padded  \n"
)


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_tokens_quotes_multiline_and_repeated_headers(spark, scratch):
    path = write(scratch, "export.csv", CSV_TEXT)
    df = read_csv_text(spark, path)
    assert df.columns == ["Id", "Observed", "Year", "Observed.1"]
    rows = {r["Id"]: r for r in df.collect()}
    assert len(rows) == 4
    assert rows["1"]["Observed"] == "Saw it, then ran" and rows["1"]["Year"] is None
    assert rows["2"]["Observed"] == "Line one\nline two"
    assert rows["2"]["Observed.1"] == 'He said "hi"'
    assert rows["3"]["Observed"] is None and rows["3"]["Year"] == " 1990 " and rows["3"]["Observed.1"] is None
    assert rows["4"]["Observed"] is None and rows["4"]["Year"] is None and rows["4"]["Observed.1"] == "  padded  "


def test_source_names_undo_spark_suffixes():
    assert source_names(["Id", "Observed1", "Year", "Observed3"]) == ["Id", "Observed", "Year", "Observed.1"]
    assert source_names(["a", "b", "c"]) == ["a", "b", "c"]
    assert source_names(["x0", "x1", "y"]) == ["x", "x.1", "y"]


def test_report_columns_are_typed(spark, scratch):
    text = "report_id,ingested_at,Nearest Town,A & G References\n7,2001-02-03 04:05:06.123456,Springfield,NULL\n"
    path = write(scratch, "reports.csv", text)
    row = read_reports_csv(spark, path).first()
    assert row.report_id == 7 and row.ingested_at.microsecond == 123456
    assert row.nearest_town == "Springfield" and row.a_g_references is None
