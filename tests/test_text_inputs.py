"""CSV and JSON line queries against brute-force Python versions over the same lines."""

from __future__ import annotations

import csv
import json
import struct

import duckdb

from songstar.plans import queries as q
from songstar.schemas import CSV_EVENT_HEADER
from tests.compare import diff


def _lines(folder: str, table: str):
    con = duckdb.connect()
    return con.sql(f"SELECT source_file, line_no, line FROM '{folder}/{table}.parquet'").fetchall()


def _csv_fields(line: str) -> list[str]:
    return next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True))


def _data_rows(folder: str):
    out = []
    for f, n, line in _lines(folder, "csv_lines"):
        if n == 0:
            continue
        fields = _csv_fields(line)
        fields = (fields + [""] * 17)[:17]
        out.append((f, n, dict(zip(CSV_EVENT_HEADER, fields))))
    return out


def _extract(folder: str):
    return [(f, n, r) for f, n, r in _data_rows(folder) if r["artist"] != ""]


def _int(text: str):
    try:
        return int(text.strip())
    except ValueError:
        return None


def _float(text: str):
    try:
        return float(text.strip()) if text.strip() else None
    except ValueError:
        return None


def _f32(x):
    return None if x is None else struct.unpack("f", struct.pack("f", x))[0]


def _last_per_key(rows, key, value):
    table = {}
    for f, n, r in sorted(rows, key=lambda t: (t[0], t[1])):
        k = key(r)
        if any(v is None or v == "" for v in k):
            continue
        table[k] = value(r)
    return table


class _Raw(str):
    pass


def _records(folder: str, prefix: str):
    """(file, line, pairs) for lines that are exactly one JSON object."""
    out = []
    for f, n, line in _lines(folder, "json_lines"):
        if not (f.startswith(prefix) and f.endswith(".json")):
            continue
        try:
            value = json.loads(line, object_pairs_hook=list, parse_int=_Raw, parse_float=_Raw)
        except ValueError:
            out.append((f, n, None))
            continue
        out.append((f, n, value if isinstance(value, list) and (not value or isinstance(value[0], tuple)) else None))
    return out


def _convert(value, kind):
    if value is None:
        return None
    if kind == "string":
        return str(value)
    try:
        if kind in ("int", "bigint"):
            number = float(value) if isinstance(value, _Raw) else float(value.strip())
            return int(number) if number == int(number) else None
        return float(value)
    except ValueError:
        return None


def test_ingest_audit(spark, dataset):
    folder, con = dataset
    rows = _data_rows(folder)
    files = {f for f, _, _ in _lines(folder, "csv_lines")}
    expected = [
        ("event_data", len(files), len(rows), sum(1 for *_, r in rows if r["artist"] != "")),
        ("song_data", *con.sql(
            "SELECT count(DISTINCT source_file), count(*), count(*) FILTER (WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) FROM song_catalog"
        ).fetchall()[0]),
        ("log_data", *con.sql(
            "SELECT count(DISTINCT source_file), count(*), count(*) FILTER (WHERE page = 'NextSong') FROM play_log"
        ).fetchall()[0]),
    ]
    assert not diff(q.ingest_audit(spark, folder).collect(), expected)
