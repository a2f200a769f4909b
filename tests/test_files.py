"""Reading raw files from a folder; every file here is written by the test
with made-up content."""

import os
import tempfile

import pytest

from wattlake.plans.meters import build_district_power, build_meter_file_audit
from wattlake.plans.delivered import load_csv_tables, load_municipality_list
from wattlake.sources.files import read_delimited_text, read_file_lines


def _folder(files):
    root = tempfile.mkdtemp(prefix="files-", dir="/tmp")
    for name, data in files.items():
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(data)
    return root


def test_meter_files_read_as_lines_and_parsed(spark):
    root = _folder({
        "district_2021.csv": "﻿Time;Warmtenet;Warmtepomp;Waterzuivering;Vacuum;Laadpalen;Overig;Total\r\n"
                             "2021-06-05 23:45:00;1;1;1;1;1;1;6\r\n".encode("utf-8"),
        "district_2022.csv": "Time|Warmtenet|Warmtepomp|Waterzuivering|Vacuum|Laadpalen|Total\n".encode("cp1252"),
    })
    lines = read_file_lines(spark, root, "*.csv")
    assert lines.count() == 3
    meters = lines.selectExpr("file_id", "1 AS site_id", "file_name", "'district' AS layout",
                              "CAST(regexp_extract(file_name, '([0-9]{4})', 1) AS INT) AS year", "line_no", "line")
    rows = build_district_power(meters).collect()
    assert len(rows) == 1 and rows[0].total_calc == 6.0
    audit = {r.year: (r.status, r.has_bom, r.delimiter) for r in build_meter_file_audit(meters).collect()}
    assert audit == {2021: ("ok", True, ";"), 2022: ("rejected", False, "|")}


def test_unit_list_in_cp1252(spark):
    root = _folder({"refnis.csv": "Code NIS|Administratieve eenheden\n11002|Liège €\n".encode("cp1252")})
    lines = read_file_lines(spark, root).orderBy("line_no").collect()
    assert [r.line for r in lines] == ["Code NIS|Administratieve eenheden", "11002|Liège €"]


def test_delimited_text_keeps_text(spark):
    root = _folder({"u.csv": b"Code NIS|Name\n011003|A\n"})
    row = read_delimited_text(spark, root).first()
    assert row["Code NIS"] == "011003"


def _load(spark, store, files, **options):
    return {r.table_name: tuple(r)[1:] for r in load_csv_tables(spark, store, files, **options).collect()}


@pytest.mark.parametrize("encoding", ["utf-8", "cp1252", "latin-1"])
def test_municipality_list_in_any_encoding(spark, encoding):
    # the fields hold a pipe, a doubled quote, a line break, and a byte that only Latin-1 has
    odd = "\x81" if encoding == "latin-1" else "€"
    text = (
        'Niveau|Code NIS |Administratieve eenheden|Ouder\r\nmunicipality|011002|"Li\u00e8ge|\u00e9"|1\r\n'
        f'municipality|11002|second|1\r\nmunicipality|11003.0|"a ""b"" {odd}\nc"|1\r\nregion| x1|no code|\r\nregion||null|\r\n'
    )
    root = _folder({"units.csv": text.encode(encoding)})
    found = {tuple(r) for r in load_municipality_list(spark, f"{root}/units.csv").collect()}
    assert found == {(11002, "Li\u00e8ge|\u00e9"), (11003, f'a "b" {odd}\nc')}
