"""Property test of the RFC 4180 splitter: any table written by Python's csv module reads back
field for field (empty fields as NULL), whatever commas, quotes and line breaks it holds."""

from __future__ import annotations

import csv
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from surveylake.sources import landing

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n\réxY1')), max_size=8)
RECORD = st.lists(FIELD, min_size=1, max_size=6).filter(lambda r: r != [""])
TABLE = st.lists(RECORD, min_size=1, max_size=6)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables=st.lists(TABLE, min_size=1, max_size=3), crlf=st.booleans())
def test_records_round_trip(spark, tables, crlf):
    files = {}
    expected = {}
    for i, rows in enumerate(tables):
        buf = io.StringIO()
        csv.writer(buf, lineterminator="\r\n" if crlf else "\n", quoting=csv.QUOTE_MINIMAL).writerows(rows)
        name = f"landing/incoming/gen {i}.csv"
        files[name] = buf.getvalue().encode("utf-8")
        expected[f"gen {i}.csv"] = [[v if v != "" else None for v in r] for r in rows]
    listing = spark.createDataFrame(
        [(p, dt.datetime(2025, 1, 1), len(c), bytearray(c)) for p, c in files.items()], landing.LISTING_SCHEMA)
    got: dict[str, list] = {}
    for r in landing.csv_records(listing).orderBy("file_name", "record_number").collect():
        got.setdefault(r.file_name, []).append(list(r.fields))
    assert got == expected
