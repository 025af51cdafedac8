"""CSV records assembled on Spark agree with a plain record-by-record reading."""

from __future__ import annotations

import os

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute_csv import parse_file
from landing_fixtures import file_row, text_lines, write_zone
from lakeload.functions.conform import TARGET_COLUMNS
from lakeload.sources.csv_text import bind_by_header, csv_records
from lakeload.sources.landing import LandingZone

HEADER = ",".join(TARGET_COLUMNS)


def _spark_records(spark, root, block_rows=None):
    recs = csv_records(LandingZone(spark, root).lines("csv"), block_rows=block_rows)
    return sorted((r.file_id, r.line_no, tuple(r.fields), tuple(r.header)) for r in recs.collect())


def _brute_records(files):
    out = []
    for fid, lines in files.items():
        header, recs = parse_file(list(enumerate(lines, start=1)))
        out += [(fid, no, tuple(f), tuple(header)) for no, f in recs]
    return sorted(out)


def test_odd_records(spark, scratch):
    # Records made up for the test: quoted commas, escaped quotes, a line break inside quotes,
    # blank lines, short and long rows, an unterminated quote at the end, a notes column.
    lines = [
        HEADER + ",notes",
        '1,"Doe, Jane",j@x, 555,"1 Main St',
        'Apt 2",Town,CA,00501,US,2024-01-01,yes,1.5,n',
        "",
        '2,"Al \\"Big\\" Smith",,555,,,,,,,,',
        "3,short",
        "4,a,b,c,d,e,f,g,h,i,j,k,l,m",
        '5,"",x,"",,,,,,,,,',
        '6,"never closed, still going',
        "more,text",
    ]
    root = write_zone(os.path.join(scratch, "z"), files=[file_row(1, "CSV", "2024-01-01")], csv=text_lines(1, lines))
    expected = _brute_records({1: lines})
    for block in (None, 2, 3):
        assert _spark_records(spark, root, block) == expected
    got = {r[1]: r[2] for r in expected}
    assert got[2][1] == "Doe, Jane" and got[2][4] == "1 Main St\nApt 2"
    assert got[5][1] == 'Al "Big" Smith' and got[5][2] is None
    assert got[8] == ("5", None, "x", None, None, None, None, None, None, None, None, None, None)
    assert got[9][1] == "never closed, still going\nmore,text"


def test_bind_by_header_handles_reordered_and_short_headers(spark, scratch):
    # Rows made up for the test: a reordered header and a record two fields short.
    header = "email,customer_id,customer_name,amount,is_active,phone,address,zip_code,city,state,country,registration_date"
    lines = [header, "e@x,7,Ann,1.00,true,555,1 Rd,02101,Town,MA,US,2024-01-02", "f@x,8,Bo,2.00,no,555,2 Rd,02102,Town,MA"]
    root = write_zone(os.path.join(scratch, "z"), files=[file_row(2, "csv", "2024-01-02")], csv=text_lines(2, lines))
    out = bind_by_header(csv_records(LandingZone(spark, root).lines("csv")), TARGET_COLUMNS)
    rows = {r.line_no: r for r in out.collect()}
    assert rows[2].customer_id == "7" and rows[2].zip_code == "02101" and rows[2].registration_date == "2024-01-02"
    assert rows[3].country is None and rows[3].registration_date is None


field = st.one_of(
    st.text(alphabet='ab ,"\\\n', max_size=5).map(lambda s: '"' + s.replace("\\", "\\\\").replace('"', '\\"') + '"'),
    st.text(alphabet="ab x", max_size=4),
)
record = st.lists(field, min_size=1, max_size=4).map(",".join)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(record, st.just("")), min_size=0, max_size=12), st.sampled_from([2, 3, 5]))
def test_generated_files_match_brute_force(spark, scratch, records, block):
    text = "\n".join(["a,b,c"] + records)
    lines = text.split("\n")
    root = write_zone(os.path.join(scratch, f"g{abs(hash(text))}"), files=[file_row(3, "csv", "2024-01-03")], csv=text_lines(3, lines))
    assert _spark_records(spark, root, block) == _brute_records({3: lines})


def test_landed_csv_matches_brute_force(spark, sf001):
    con = duckdb.connect()
    rows = con.sql(
        f"SELECT l.file_id, line_no, line FROM '{sf001}/csv_lines.parquet' l JOIN '{sf001}/landing_files.parquet' f "
        "USING (file_id) WHERE lower(source_system) = 'csv' ORDER BY 1, 2"
    ).fetchall()
    files: dict[int, list[str]] = {}
    for fid, _, line in rows:
        files.setdefault(fid, []).append(line)
    assert _spark_records(spark, sf001) == _brute_records(files)
