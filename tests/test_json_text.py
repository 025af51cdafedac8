"""JSON records from line tables, checked against Python's json module."""

from __future__ import annotations

import json
import os

from landing_fixtures import file_row, text_lines, write_zone
from lakeload.functions.conform import TARGET_COLUMNS
from lakeload.plans.quality import infer_json_schema
from lakeload.sources.json_text import json_records, parse_records
from lakeload.sources.landing import LandingZone


def _expected(files):
    out = []
    for fid, (multiline, lines) in files.items():
        def rec(no, obj, text):
            if isinstance(obj, dict):
                return (fid, no, tuple(None if obj.get(k) is None else (obj[k] if isinstance(obj[k], str) else json.dumps(obj[k])) for k in TARGET_COLUMNS), None)
            return (fid, no, (None,) * 12, text)

        if multiline:
            doc = "\n".join(lines)
            try:
                o = json.loads(doc)
            except ValueError:
                out.append((fid, 1, (None,) * 12, doc))
                continue
            out += [rec(1, e, json.dumps(e)) for e in o] if isinstance(o, list) else [rec(1, o, doc)]
        else:
            for no, t in enumerate(lines, start=1):
                if not t.strip():
                    continue
                try:
                    o = json.loads(t)
                except ValueError:
                    out.append((fid, no, (None,) * 12, t))
                    continue
                out += [rec(no, e, t) for e in o] if isinstance(o, list) else [rec(no, o, t)]
    return sorted(out, key=repr)


def _got(spark, root, multiline_ids):
    rows = json_records(LandingZone(spark, root)).collect()
    out = [(r.file_id, 1 if r.file_id in multiline_ids else r.line_no, tuple(r[c] for c in TARGET_COLUMNS), r._corrupt_record) for r in rows]
    return sorted(out, key=repr)


def test_lines_documents_and_corrupt_rows(spark, scratch):
    # Lines made up for the test: numbers and booleans as text, a truncated line, a scalar,
    # a blank line, nested values, explicit nulls and a key in another letter case.
    single = [
        '{"customer_id": 5, "zip_code": 501, "is_active": true, "amount": 1.2e+03, "email": " a@x "}',
        '{"customer_id": "6", "amount": "n/a", "tags": ["x"], "source_ref": {"system": "s", "row": 1}}',
        '{"customer_id": 7, "name": "trunc',
        "123",
        "",
        '{"customer_id": null, "Email": "ignored"}',
    ]
    regular = ["[", '  {"customer_id": 1, "amount": 10.280},', '  {"customer_id": 2},', '  {"customer_id": 3}', "]"]
    pretty = ["[", "  {", '    "customer_id": 4,', '    "email": "p@x"', "  }", "]"]
    broken = ["[", '  {"customer_id": 8},', '  {"customer_id": 9']
    files = [
        file_row(1, "json", "2024-01-01"),
        file_row(2, "JSON", "2024-01-02", multiline=True),
        file_row(3, "Json", "2024-01-03", multiline=True),
        file_row(4, "json", "2024-01-04", multiline=True),
    ]
    lines = text_lines(1, single) + text_lines(2, regular) + text_lines(3, pretty) + text_lines(4, broken)
    root = write_zone(os.path.join(scratch, "z"), files=files, json=lines)
    got = _got(spark, root, {2, 3, 4})
    expected = _expected({1: (False, single), 2: (True, regular), 3: (True, pretty), 4: (True, broken)})
    assert len(got) == len(expected)
    by_key = {(g[0], g[2][0]): g for g in got if g[3] is None}
    assert by_key[(1, "5")][2][7] == "501" and by_key[(1, "5")][2][10] == "true"
    assert by_key[(1, "5")][2][11] == "1.2e+03" and by_key[(1, "5")][2][2] == " a@x "
    assert by_key[(2, "1")][2][11] == "10.280"
    corrupt = sorted((g[0], g[1], g[3]) for g in got if g[3] is not None)
    assert corrupt == sorted((e[0], e[1], e[3]) for e in expected if e[3] is not None)
    elements = json_records(LandingZone(spark, root)).where("file_id = 2").orderBy("element").collect()
    assert [(r.element, r.customer_id) for r in elements] == [(1, "1"), (2, "2"), (3, "3")]


def test_landed_json_matches_python(spark, sf001):
    import duckdb

    con = duckdb.connect()
    rows = con.sql(
        f"SELECT l.file_id, multiline, line FROM '{sf001}/json_lines.parquet' l JOIN '{sf001}/landing_files.parquet' f "
        "USING (file_id) WHERE lower(source_system) = 'json' ORDER BY l.file_id, line_no"
    ).fetchall()
    files: dict[int, tuple[bool, list[str]]] = {}
    for fid, ml, line in rows:
        files.setdefault(fid, (ml, []))[1].append(line)
    got = _got(spark, sf001, {f for f, (ml, _) in files.items() if ml})
    expected = _expected(files)
    assert len(got) == len(expected)
    assert sorted(g[3] for g in got if g[3]) == sorted(e[3] for e in expected if e[3])
    assert sorted(g[2][0] or "" for g in got) == sorted(e[2][0] or "" for e in expected)


def _doc_records(spark, root, fid):
    rows = json_records(LandingZone(spark, root)).where(f"file_id = {fid}").orderBy("element").collect()
    return [(r.element, tuple(r[c] for c in TARGET_COLUMNS), r._corrupt_record) for r in rows]


def test_documents_of_any_layout_split_into_elements(spark, scratch):
    import random

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Documents made up for the test: arrays of customer-like objects in several layouts,
    # some cut short so that they no longer parse.
    value = st.one_of(st.none(), st.integers(-5, 10**12), st.text(alphabet='ab ,[]{}"\\\n', max_size=4), st.booleans())
    obj = st.dictionaries(st.sampled_from(["customer_id", "email", "zip_code", "tags", "x"]), value, max_size=4)

    @settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(obj, max_size=5), st.sampled_from([None, 0, 2, 4]), st.integers(0, 3), st.booleans())
    def check(objs, indent, seed, cut):
        text = json.dumps(objs, indent=indent)
        if cut and len(text) > 3:
            text = text[: random.Random(seed).randrange(1, len(text) - 1)]
        lines = text.split("\n")
        root = write_zone(
            os.path.join(scratch, f"d{abs(hash((text, seed)))}"),
            files=[file_row(9, "json", "2024-01-09", multiline=True)],
            json=text_lines(9, lines),
        )
        got = _doc_records(spark, root, 9)
        try:
            parsed = json.loads(text)
        except ValueError:
            assert got == [(1, (None,) * 12, text)]
            return
        assert [g[0] for g in got] == list(range(1, len(parsed) + 1))
        for (_, vals, corrupt), o in zip(got, parsed):
            assert corrupt is None
            for i, key in ((0, "customer_id"), (2, "email"), (7, "zip_code")):
                v = o.get(key)
                assert vals[i] == (None if v is None else (v if isinstance(v, str) else json.dumps(v)))

    check()


def test_numbers_bind_to_the_top_level_key_only(spark):
    text = ['{"source_ref":{"amount":9.5},"amount":1.25}', '{"amount":1.2e+03,"source_ref":{"amount":[7.5]}}', "{'amount': 1}"]
    rows = parse_records(spark.createDataFrame([(t,) for t in text], "text string")).collect()
    assert [r.amount for r in rows] == ["1.25", "1.2e+03", None] and rows[2]._corrupt_record == text[2]


def test_a_line_is_one_record_or_corrupt(spark, scratch):
    # Lines made up for the test: what lenient parsers accept must be reported as corrupt.
    corrupt = [
        '{"customer_id":2} trailing', '{"customer_id":2} {"customer_id":3}', '{"customer_id":2},{"customer_id":3}',
        '{"customer_id":2}],[{}', '{"customer_id":2}]', "{'customer_id':2}", '{"customer_id":NaN}', '{"customer_id":02}', "5", "null",
    ]
    valid = {
        '{"source_ref":{"amount":9.5},"amount":1.25}': "1.25", "[1,2]": None, "[]": None,
        '[{"amount":1},{"amount":2}]': None, '{"amount":1,"amount":1}': "1", ' {"amount":"]}"}\t': "]}",
    }
    root = write_zone(scratch, files=[file_row(1, "json", "2024-03-01")], json=text_lines(1, [*corrupt, *valid, "\t", " "]))
    rows = {r.line_no: r for r in json_records(LandingZone(spark, root)).collect()}
    assert [rows[k]._corrupt_record for k in range(1, len(corrupt) + 1)] == corrupt
    rest = [rows[k] for k in sorted(rows) if k > len(corrupt)]
    assert [(r._corrupt_record, r.amount) for r in rest] == [(None, amount) for amount in valid.values()]
    infer_json_schema(spark, root)


def test_numbers_are_not_taken_from_nested_values(spark):
    deep = '{"source_ref":{"amount":9.5,"more":{"deep":{"x":{"y":1}}}},"amount":1.25}'
    brace = '{"source_ref":{"amount":9.5,"system":"a{b"},"amount":1.2e+03}'
    spelled = '{"source_ref":{"amount":1.50},"amount":1.5}'
    rows = parse_records(spark.createDataFrame([(deep,), (brace,), (spelled,)], "text string")).collect()
    assert [r.amount for r in rows] == ["1.25", "1.2e+03", "1.5"]


def test_schema_counts_records_that_repeat_a_key(spark, scratch):
    lines = ['{"customer_id": 1, "amount": 2}', '{"customer_id": 2, "customer_id": 3, "amount": 2.5, "extra": true}']
    root = write_zone(scratch, files=[file_row(1, "json", "2024-03-01")], json=text_lines(1, lines))
    got = {r.column_name: r.data_type for r in infer_json_schema(spark, root).collect()}
    assert got == {"customer_id": "bigint", "amount": "double", "extra": "boolean"}


def test_a_filter_on_parsed_records_does_not_parse_them_again(spark):
    texts = spark.createDataFrame([('{"customer_id": 1}',), ('{"customer_id": ',)], "text string")
    kept = parse_records(texts).where("_corrupt_record IS NULL AND customer_id IS NOT NULL")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert [r.customer_id for r in kept.collect()] == ["1"]
