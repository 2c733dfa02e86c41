"""A plain-Python reading of a landing listing, used to check the Spark landing jobs.

It applies the same rules with the standard library (zipfile, csv, datetime) one file at a
time, so it is only suitable for small test inputs.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import zipfile

RAW = ["Timestamp", "Gender", "Country", "Occupation", "self_employed", "family_history", "treatment",
       "Days_Indoors", "Growing_Stress", "Changes_Habits", "Mental_Health_History", "Mood_Swings",
       "Coping_Struggles", "Work_Interest", "Social_Weakness", "mental_health_interview", "care_options"]

_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})?\Z")
_US = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$")


def load_timestamp(text):
    """The load's timestamp rule, as a naive UTC datetime or None."""
    if text is None:
        return None
    m = _ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    zone = m.group(7)
    try:
        value = dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def us_timestamp(text):
    if text is None:
        return None
    m = _US.match(text)
    if not m:
        return None
    try:
        return dt.datetime(int(m.group(3)), int(m.group(1)), int(m.group(2)), int(m.group(4)), int(m.group(5)))
    except ValueError:
        return None


def selected_texts(rows, incoming="landing/incoming"):
    """(file_name, text) of every CSV input of a listing given as dicts with path and content."""
    out = []
    for r in rows:
        parent, _, name = r["path"].rpartition("/")
        if parent != incoming:
            continue
        if name.endswith(".csv"):
            out.append((name, bytes(r["content"]).decode("utf-8")))
        elif name.endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(bytes(r["content"]))) as z:
                for info in z.infolist():
                    if not info.is_dir() and info.filename.endswith(".csv"):
                        out.append((info.filename, z.read(info).decode("utf-8")))
    return out


def records(text):
    """Non-blank RFC 4180 records of a text, fields as written (empty strings kept)."""
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def snapshot_rows(rows):
    out = []
    for _, text in selected_texts(rows):
        for rec in records(text)[1:]:
            vals = [(v if v != "" else None) for v in rec[:17]] + [None] * max(0, 17 - len(rec))
            out.append(tuple([load_timestamp(vals[0])] + vals[1:]))
    return out


_MISSING = {"", "NA", "N/A", "NaN", "null", "NULL"}
_BOOLS = {"True", "False", "true", "false", "TRUE", "FALSE"}
_INT = re.compile(r"^[+-]?[0-9]+$")
_DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def inferred_types(text):
    """(column name, type) per header field under the inference rules."""
    recs = records(text)
    header, data = recs[0], recs[1:]
    out = []
    for i, name in enumerate(header):
        if not data:
            out.append((name, "string"))
            continue
        values = [r[i] for r in data if i < len(r) and r[i] not in _MISSING]
        if not values:
            kind = "double"
        elif all(_INT.match(v) and -2**63 <= int(v) < 2**63 for v in values):
            kind = "bigint"
        elif all(_DEC.match(v) for v in values):
            kind = "double"
        elif all(v in _BOOLS for v in values):
            kind = "boolean"
        else:
            kind = "string"
        out.append((name, kind))
    return out
