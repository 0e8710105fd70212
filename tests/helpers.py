"""Shared test helpers: DuckDB views over a tables folder and row comparison."""

import datetime
import json
import os

import duckdb

TABLES = [
    "wat_records",
    "domain_suffixes",
    "count_lines",
    "url_lines",
    "path_listings",
    "manifest_lines",
    "segment_ledger",
]


def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def same_rows(spark_rows, duck_rows):
    return rows(spark_rows) == rows(duck_rows)


def wat_payload(warc_type, target, links, envelope=True):
    """A WAT JSON document with the fields the jobs read."""
    header = {"WARC-Type": warc_type}
    if target is not None:
        header["WARC-Target-URI"] = target
    doc = {"Envelope": {"WARC-Header-Metadata": header}}
    if links is not None:
        doc["Envelope"]["Payload-Metadata"] = {
            "HTTP-Response-Metadata": {"HTML-Metadata": {"Links": links}}
        }
    return json.dumps(doc, ensure_ascii=False) if envelope else json.dumps(header)


def record(record_id, segment, payload, record_type="metadata", offset=0, content_length=None):
    size = len(payload.encode("utf-8")) if content_length is None else content_length
    return (record_id, segment, f"crawl-data/R/segments/{segment}/wat/f.warc.wat.gz", offset,
            record_type, size, payload)


RECORD_SCHEMA = (
    "record_id string, segment_id string, file_name string, record_offset bigint, "
    "record_type string, content_length bigint, payload string"
)
