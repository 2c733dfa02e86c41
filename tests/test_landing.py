"""Landing jobs against a plain-Python reading of the same landing listing, plus edge cases."""

from __future__ import annotations

import collections
import datetime as dt
import io
import zipfile

import pyarrow.parquet as pq
import pytest

from surveylake.operators import landing as reports
from surveylake.plans import snapshot
from surveylake.sources import landing, split_csv
from tests import plain_landing as ref


@pytest.fixture(scope="module")
def listing_rows(sf001):
    return pq.read_table(f"{sf001}/landing_files.parquet").to_pylist()


@pytest.fixture(scope="module")
def listing(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{sf001}/landing_files.parquet")


def _listing_of(spark, files: dict[str, bytes]):
    rows = [(p, dt.datetime(2025, 5, 1), len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, landing.LISTING_SCHEMA)


def test_snapshot_rows_match_python_reading(spark, listing, listing_rows, scratch):
    got = snapshot.lake_snapshot(listing, scratch).collect()
    expected = ref.snapshot_rows(listing_rows)
    assert collections.Counter(tuple(r) for r in got) == collections.Counter(expected)


def test_verification_counts_rows_and_header_width(listing, listing_rows):
    got = {r.file_name: (r.n_rows, r.n_columns)
           for r in reports.landing_verification(landing.parse_files(landing.csv_inputs(listing))).collect()}
    expected = {}
    for name, text in ref.selected_texts(listing_rows):
        recs = ref.records(text)
        expected[name] = (max(len(recs) - 1, 0), len(recs[0]) if recs else 0)
    assert got == expected


def test_header_drift(listing, listing_rows):
    got = {r.file_name: (r.n_columns, r.missing_columns, r.extra_columns, r.same_order)
           for r in reports.header_drift_report(landing.parse_files(landing.csv_inputs(listing))).collect()}
    for name, text in ref.selected_texts(listing_rows):
        header = ref.records(text)[0]
        missing = [c for c in ref.RAW if c not in header]
        extra = [h for h in header if h not in ref.RAW]
        assert got[name] == (len(header), missing, extra, header == ref.RAW), name


def test_timestamp_audit_and_repair(listing, listing_rows):
    records = landing.csv_records(listing)
    audit = {r.file_name: tuple(r)[1:] for r in reports.timestamp_format_audit(records).collect()}
    repair = {r.ts_text: (r.reference_value, r.repaired_value, r.n_records)
              for r in reports.timestamp_repair(records).collect()}
    texts = collections.Counter()
    for name, text in ref.selected_texts(listing_rows):
        counts = [0, 0, 0, 0, 0]
        for rec in ref.records(text)[1:]:
            first = rec[0] if rec and rec[0] != "" else None
            counts[0] += 1
            if first is None:
                counts[1] += 1
                continue
            texts[first] += 1
            if ref.load_timestamp(first) is not None:
                counts[2] += 1
            elif ref.us_timestamp(first) is not None:
                counts[3] += 1
            else:
                counts[4] += 1
        assert audit[name] == tuple(counts), name
    assert set(repair) == set(texts)
    for text, n in texts.items():
        loaded = ref.load_timestamp(text)
        assert repair[text] == (loaded, loaded or ref.us_timestamp(text), n), text


def test_strict_load_reasons(spark, listing, listing_rows, scratch):
    result = snapshot.strict_csv_load(listing, scratch)
    got = {(r.file_name, r.record_number): r.reason for r in result.quarantine.collect()}
    expected = {}
    clean = 0
    for name, text in ref.selected_texts(listing_rows):
        recs = ref.records(text)
        for i, rec in enumerate(recs[1:], start=1):
            first = rec[0] if rec and rec[0] != "" else None
            if recs[0] != ref.RAW:
                expected[(name, i)] = "header"
            elif len(rec) != 17:
                expected[(name, i)] = "field_count"
            elif first is not None and ref.load_timestamp(first) is None:
                expected[(name, i)] = "timestamp"
            else:
                clean += 1
    assert got == expected
    assert result.snapshot.count() == clean


def test_inferred_types(listing, listing_rows):
    got = {(r.file_name, r.ordinal): (r.column_name, r.inferred_type)
           for r in reports.csv_scan_inferred(landing.csv_records(listing)).collect()}
    expected = {(name, i + 1): v for name, text in ref.selected_texts(listing_rows)
                for i, v in enumerate(ref.inferred_types(text))}
    assert got == expected


def test_inferred_types_of_made_up_columns(spark):
    # Made-up columns: integers, decimals, booleans, mixed text, all missing, and a header-only file.
    text = "i,d,b,s,m\n1,1.5,true,x,NA\n-2,2,FALSE,3,\n+3,.5,True,,null\n"
    listing = _listing_of(spark, {"landing/incoming/t.csv": text.encode(),
                                  "landing/incoming/h.csv": b"only,header\n"})
    got = {(r.file_name, r.column_name): r.inferred_type
           for r in reports.csv_scan_inferred(landing.csv_records(listing)).collect()}
    assert got == {("t.csv", "i"): "bigint", ("t.csv", "d"): "double", ("t.csv", "b"): "boolean",
                   ("t.csv", "s"): "string", ("t.csv", "m"): "double",
                   ("h.csv", "only"): "string", ("h.csv", "header"): "string"}


def test_archive_members_and_selection(listing, listing_rows):
    members = {(r.archive_path, r.member_name): (r.uncompressed_bytes, r.is_csv)
               for r in landing.archive_members(listing).drop("content").collect()}
    expected = {}
    for r in listing_rows:
        if r["path"].endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(r["content"])) as z:
                for i in z.infolist():
                    if not i.is_dir():
                        expected[(r["path"], i.filename)] = (i.file_size, i.filename.endswith(".csv"))
    assert members == expected
    selection = {r.path: (r.kind, r.selected) for r in landing.classify(listing).collect()}
    assert selection["landing/incoming/archive/old export 000-0007.csv"] == ("csv", False)
    assert selection["landing/incoming/EXPORT_000-0008.CSV"] == ("other", False)
    assert selection["landing/incoming/_partial upload 000.csv"] == ("csv", True)


def test_csv_edge_cases(spark, scratch):
    # Made-up CSV text exercising quoting, short and long records, blank lines and CRLF.
    header = ",".join(ref.RAW)
    lines = [
        header,
        "2014-08-27 11:29:31,Male,France,Teacher" + ",x" * 13,
        "8/27/2014 11:29,Female,Peru",
        "junk,Male,Chile" + ",y" * 14 + ",extra1,extra2",
        "",
        '2014-08-27T11:29:31+02:00,,"",NA, Yes ' + ",z" * 12,
        '2014-08-27T11:29:31Z,"say ""hi"", ok","multi\r\nline",o' + ",w" * 13,
    ]
    text = "\r\n".join(lines) + "\r\n"
    listing = _listing_of(spark, {"landing/incoming/edge one.csv": text.encode(),
                                  "landing/incoming/sub/skip.csv": text.encode(),
                                  "landing/incoming/skip.CSV": text.encode()})
    rows = split_csv.read_survey_csv(listing).collect()
    assert len(rows) == 5
    by_country = {r.Country: r for r in rows}
    assert by_country["France"].Timestamp == dt.datetime(2014, 8, 27, 11, 29, 31)
    assert by_country["Peru"].Timestamp is None and by_country["Peru"].Occupation is None
    long_row = [r for r in rows if r.Country == "Chile"][0]
    assert long_row.Timestamp is None and long_row.care_options == "y"
    offset_row = [r for r in rows if r.Occupation == "NA"][0]
    assert offset_row.Timestamp == dt.datetime(2014, 8, 27, 9, 29, 31)
    assert offset_row.Gender is None and offset_row.Country is None and offset_row.self_employed == " Yes "
    quoted = [r for r in rows if r.Gender == 'say "hi", ok'][0]
    assert quoted.Country == "multi\r\nline" and quoted.Occupation == "o"


def test_no_csv_input_fails(spark, scratch):
    listing = _listing_of(spark, {"landing/incoming/notes.txt": b"hello", "landing/other/a.csv": b"a\n1\n"})
    with pytest.raises(FileNotFoundError):
        snapshot.lake_snapshot(listing, scratch)


def test_zip_members_are_read(spark, scratch):
    buf = io.BytesIO()
    header = ",".join(ref.RAW)
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("part a.csv", header + "\n2025-03-01 10:00:00,Male,Kenya\n")
        z.writestr("inner/part_b.csv", header + "\n,Female,Chile\n")
        z.writestr("NOTES.txt", "not data")
    listing = _listing_of(spark, {"landing/incoming/survey-archive-1.zip": buf.getvalue()})
    rows = sorted((r.Gender, r.Country) for r in split_csv.read_survey_csv(listing).collect())
    assert rows == [("Female", "Chile"), ("Male", "Kenya")]
    names = sorted(r.file_name for r in reports.landing_verification(
        landing.parse_files(landing.csv_inputs(listing))).collect())
    assert names == ["inner/part_b.csv", "part a.csv"]
