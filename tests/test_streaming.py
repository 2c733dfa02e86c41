"""Feed streams: arrival-ordered micro-batches, restart without loss or double counting,
and equality with the same aggregation run as one batch."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from surveylake.operators.feed import feed_without_resent
from surveylake.schema import FEED_SCHEMA
from surveylake.streaming import feed as streams

# Made-up feed files: (file name, arrival time, rows as (event time, country, stress, treatment)).
FILES = [
    ("inbox/2025-03-01/upload-a-1.csv", dt.datetime(2025, 3, 1, 9), [
        (dt.datetime(2025, 3, 1, 8), "Chile", "Yes", "No"),
        (dt.datetime(2025, 3, 1, 7), "Chile", "Yes", "Yes"),
        (None, "Peru", "Yes", "No")]),
    ("inbox/2025-03-02/upload-b-2.csv", dt.datetime(2025, 3, 2, 10), [
        (dt.datetime(2025, 2, 1, 8), "Chile", "Yes", "No"),
        (dt.datetime(2025, 3, 2, 9), None, "No", "No"),
        (dt.datetime(2025, 3, 2, 9), None, "No", "No")]),
    ("inbox/2025-03-03/upload-a-3.csv", dt.datetime(2025, 3, 3, 11), [
        (dt.datetime(2025, 3, 1, 23, 59), "Chile", "yes", "No")]),
    ("inbox/2025-03-03/upload-a-1-resent.csv", dt.datetime(2025, 3, 3, 12), [
        (dt.datetime(2025, 3, 1, 8), "Chile", "Yes", "No"),
        (dt.datetime(2025, 3, 1, 7), "Chile", "Yes", "Yes"),
        (None, "Peru", "Yes", "No")]),
]


def _feed_frame(spark, files):
    rows = []
    for name, arrived, recs in files:
        for ts, country, stress, treated in recs:
            row = [name, arrived, ts, "Male", country] + [None] * 14
            row[2 + 8] = stress
            row[2 + 6] = treated
            rows.append(tuple(row))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def _drop_files(spark, inbox, files):
    """Write each feed file as its own Parquet file, stamped with its arrival time."""
    for i, (name, arrived, recs) in enumerate(files):
        folder = os.path.join(inbox, f"part-{arrived:%Y%m%d%H%M%S}-{i}")
        _feed_frame(spark, [(name, arrived, recs)]).coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            stamp = arrived.replace(tzinfo=dt.timezone.utc).timestamp()
            os.utime(os.path.join(folder, f), (stamp, stamp))


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_live_indicators_resume_and_equal_batch(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    root = os.path.join(scratch, "job")
    _drop_files(spark, inbox, FILES[:2])
    first = streams.live_indicators(spark, inbox + "/*", root, max_files_per_trigger=1)
    assert first.count() > 0
    # The job stops; more files land; the job restarts on the same checkpoint.
    _drop_files(spark, inbox, FILES[2:])
    final = streams.live_indicators(spark, inbox + "/*", root, max_files_per_trigger=1)
    batch = streams.indicators_by_day(_feed_frame(spark, FILES))
    assert _sorted(final) == _sorted(batch)
    by_key = {(r.event_date, r.country): r for r in final.collect()}
    assert by_key[(dt.date(2025, 3, 1), "Chile")].respondents == 5
    assert by_key[(dt.date(2025, 3, 1), "Chile")].untreated == 2
    assert by_key[(dt.date(2025, 2, 1), "Chile")].respondents == 1, "a late row must still count"


def test_ingest_exactly_once_across_restart(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    root = os.path.join(scratch, "job")
    _drop_files(spark, inbox, FILES[:1])
    streams.feed_stream_ingest(spark, inbox + "/*", root)
    streams.feed_stream_ingest(spark, inbox + "/*", root)
    _drop_files(spark, inbox, FILES[1:])
    table = streams.feed_stream_ingest(spark, inbox + "/*", root)
    assert table.count() == sum(len(r) for _, _, r in FILES)
    nulls = table.where(F.col("Timestamp").isNull())
    assert nulls.count() == 2 and nulls.where(F.col("event_date").isNull()).count() == 2


def test_other_streams_equal_batch(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    _drop_files(spark, inbox, FILES)
    batch = _feed_frame(spark, FILES)
    late = streams.live_late_arrivals(spark, inbox + "/*", os.path.join(scratch, "late"), 2)
    assert _sorted(late) == _sorted(streams.late_arrivals(batch))
    volume = streams.live_arrival_volume(spark, inbox + "/*", os.path.join(scratch, "vol"), 2)
    assert _sorted(volume) == _sorted(streams.arrival_volume(streams.arrivals_by_hour_and_file(batch)))
    stats = streams.live_file_stats(spark, inbox + "/*", os.path.join(scratch, "files"), 2)
    assert _sorted(stats) == _sorted(streams.file_stats(batch))
    late_rows = {r.arrival_date: r.late_rows for r in late.collect()}
    assert late_rows[dt.date(2025, 3, 2)] == 1


def test_csv_uploads_follow_the_load_rules(spark, tmp_path):
    # Made-up upload: a quoted line break, a date that the load does not read, an empty field.
    lines = ["Timestamp,Gender,Country,Occupation" + "," * 13, '2025-03-01T10:00:00Z,Male,"Pe\nru",' + "," * 13,
             "2025-03-01,Female,Chile," + "," * 13]
    (tmp_path / "in box").mkdir()
    (tmp_path / "in box" / "upload a+1.csv").write_text("\n".join(lines) + "\n")
    rows = streams.read_feed_stream(spark, str(tmp_path / "in box"), file_format="csv")
    query = rows.writeStream.format("memory").queryName("csv_uploads").trigger(availableNow=True).start()
    query.awaitTermination()
    found = {r.Country: r for r in spark.table("csv_uploads").collect()}
    assert set(found) == {"Pe\nru", "Chile"}
    assert found["Chile"].Timestamp is None and found["Pe\nru"].Timestamp == dt.datetime(2025, 3, 1, 10)
    assert found["Chile"].file_name.endswith("/in box/upload a+1.csv") and found["Chile"].Occupation is None


def test_guard_recognises_repeats_across_restarts(spark, scratch):
    inbox, root = os.path.join(scratch, "inbox"), os.path.join(scratch, "job")
    os.makedirs(inbox)
    first, second, third, repeat = FILES
    changed = ("inbox/2025-03-04/upload-b-2-resent.csv", dt.datetime(2025, 3, 4), second[2][:2] + [(None, None, "No", "No")])
    again = (repeat[0].replace("-resent", "-resent-resent"), dt.datetime(2025, 3, 5), repeat[2])
    orphan = ("inbox/2025-03-05/upload-z-resent.csv", dt.datetime(2025, 3, 5, 1), first[2])
    same_folder = (first[0].replace(".csv", "-resent.csv"), dt.datetime(2025, 3, 6), first[2])
    # The last repeat comes in two batches, with another arrival time and order of rows.
    halves = [same_folder[:2] + (first[2][2:],), (same_folder[0], dt.datetime(2025, 3, 7), first[2][1::-1])]
    arrived = []
    for files in ([first, second, third, repeat], [changed, again, orphan, halves[0]], halves[1:]):
        _drop_files(spark, inbox, files)
        arrived += files
        for _ in range(2):
            found = streams.live_resent_guard(spark, inbox + "/*", root, 1)
            expected = feed_without_resent(_feed_frame(spark, arrived))
            assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
    assert found.where(F.col("file_name").isin(same_folder[0], again[0])).isEmpty()
    assert found.count() == sum(len(f[2]) for f in arrived) - 6
