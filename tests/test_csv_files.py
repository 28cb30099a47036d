"""CSV extracts whose files name their columns in different orders. All texts are made up."""

from __future__ import annotations

import uuid

import pytest
from table_checks import norm_rows

from stageflow.plans import tables
from stageflow.sources.csv_files import MissingColumn, read_csv_by_header
from stageflow.sources.sinks import read_table, shared_dir

COLUMNS = ("User_ID", "Session_ID", "Event_Time", "Event", "Device", "Region", "Channel", "Product_Category", "Revenue", "Bonus_Flag")


@pytest.fixture
def folder(tmp_path):
    def write(**files):
        for name, text in files.items():
            (tmp_path / f"{name} [1] %20.csv").write_bytes(text.encode())
        return str(tmp_path)

    return write


def test_columns_are_found_by_name_in_each_file(spark, folder):
    source = folder(a='b,A\n"1, ""x""",2\n,""\n', b='\ufeffA,more,B\r\n" é ",9,"line\nbreak\r\n"\r\n\\,8,\\N\r\n', c="a,B\n")
    got = {tuple(r) for r in read_csv_by_header(spark, source, ["a", "b"]).collect()}
    assert got == {("2", '1, "x"'), ("", None), (" é ", "line\nbreak\n"), ("\\", "\\N")}


@pytest.mark.parametrize("bad", ["a,c\n1,2\n", "", "a,B,b\n1,2,3\n"])
def test_a_file_without_a_needed_column_stops_the_load(spark, folder, bad):
    with pytest.raises(MissingColumn, match="named [ab]"):
        read_csv_by_header(spark, folder(good="a,b\n1,2\n", bad=bad), ["a", "b"])


def test_a_failed_load_leaves_the_stored_table(spark, folder):
    target = f"{shared_dir(spark)}/{uuid.uuid4().hex}"
    row = "U-1,s1,2026-02-02 09:00:00,Browse,Mobile,North,Email,Toys,0,Yes"
    loaded = norm_rows(tables.load_csv_extract(spark, folder(one=",".join(COLUMNS) + "\n" + row), target).collect())
    assert len(loaded) == 1
    with pytest.raises(MissingColumn, match="revenue"):
        tables.load_csv_extract(spark, folder(two=",".join(c for c in COLUMNS if c != "Revenue") + "\n"), target)
    assert norm_rows(read_table(spark, target).collect()) == loaded
