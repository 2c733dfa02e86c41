"""CSV files read in pieces against a reading of the whole text, wherever the cuts fall."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import re
import zipfile

import pytest

from surveylake.sources import landing, split_csv

_QUOTED = r'"(?:[^"]|"")*+"'
_RECORD = re.compile(rf"((?:{_QUOTED})?+[^,\n]*(?:,(?:{_QUOTED})?+[^,\n]*)*)(?:\n|\Z)")


def _plain(text):
    """(record number, first line, text) of the non-blank records of a whole text."""
    found, at = [], 0
    while at < len(text):
        record = _RECORD.match(text, at)
        if record[1].removesuffix("\r"):
            found.append((len(found), text.count("\n", 0, at) + 1, record[1].removesuffix("\r")))
        at = record.end()
    return found


def _listing(spark, files):
    rows = [(f"landing/incoming/{n}", dt.datetime(2025, 1, 1), len(c), bytearray(c)) for n, c in files.items()]
    return spark.createDataFrame(rows, landing.LISTING_SCHEMA)


def test_random_texts_with_stray_and_open_quotes(spark):
    pick = random.Random(5)
    texts = {f"{i}.csv": "".join(pick.choices(['"', ",", "\n", "\r\n", "é", "a", '""'], [3, 4, 4, 1, 1, 4, 1], k=pick.randrange(60)))
             for i in range(400)}
    listing = _listing(spark, {n: t.encode() for n, t in texts.items()})
    whole = {(r.file_name, r.record_number): r.fields for r in landing.csv_records(listing).collect() if r.record_number is not None}
    for size in (1, 7):
        found = {(r.file_name, r.record_number): r for r in split_csv.read_records(split_csv.listing_pieces(listing, piece_bytes=size)).collect()}
        lines = {(n, number): line for n, t in texts.items() for number, line, _ in _plain(t)}
        assert {k: r.first_line for k, r in found.items()} == lines
        differing = {k for k, r in found.items() if r.fields != whole[k]}
        assert not differing and found.keys() == whole.keys()


@pytest.mark.parametrize("source", ["listing", "archive", "folder"])
def test_one_large_file_is_shared(spark, tmp_path, source):
    # Made-up answers; every third has a quoted line break.
    rows = [["id", "answer"]] + [[str(i), f'said "no",\r\n\n{i}é' if i % 3 == 0 else "yes"] for i in range(20_000)]
    text = io.StringIO(newline="")
    csv.writer(text).writerows(rows)
    content = b"\xef\xbb\xbf" + text.getvalue().encode()
    if source == "folder":
        (tmp_path / "large.csv").write_bytes(content)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
        try:
            pieces = split_csv.folder_pieces(spark, str(tmp_path), 10_000)
            assert pieces.rdd.getNumPartitions() > 4
            found = split_csv.read_records(pieces).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    else:
        files = {"large.csv": content}
        if source == "archive":
            packed = io.BytesIO()
            with zipfile.ZipFile(packed, "w") as archive:
                archive.writestr("large.csv", content)
                archive.writestr("notes.txt", "no table")
            files = {"all.zip": packed.getvalue()}
        pieces = split_csv.listing_pieces(_listing(spark, files), piece_bytes=10_000)
        assert pieces.count() > 20
        found = split_csv.read_records(pieces).collect()
    assert {r.file_name for r in found} == {"large.csv"}
    line, expected = 1, {}
    for i, row in enumerate(rows):
        expected[i] = (line, row)
        line += 1 + sum(f.count("\n") for f in row)
    assert {r.record_number: (r.first_line, r.fields) for r in found} == expected and len(found) == len(rows)


def test_listing_without_records(spark):
    assert split_csv.read_records(split_csv.listing_pieces(_listing(spark, {"empty.csv": b"", "blank.csv": b"\n\r\n"}))).isEmpty()
