"""Record-level operators: from raw WAT records to response pages.

Input records carry at least ``record_id, segment_id, file_name,
record_offset, record_type, content_length, payload`` (a scan of WAT files,
see :mod:`linkscope.sources.wat`, or a stored table of the same shape).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions import wat_json as wj
from linkscope.functions.urls import (
    domain_from_key,
    domain_key,
    split_host,
    split_path_query,
    split_url,
    split_valid,
)
from linkscope.operators.stages import fence

RECORD_KEYS = ["record_id", "segment_id", "file_name", "record_offset"]

PARSED_COLUMNS = ["record_id", "segment_id", "warc_type", "source_url", "links"]


def capture_date(df: DataFrame) -> list[str]:
    """The column of capture times, where the records have one; every stage hands it on."""
    return [c for c in df.columns if c == "warc_date"]


def metadata_records(records: DataFrame) -> DataFrame:
    """Keep records whose outer WARC type is exactly ``metadata`` (case-sensitive)."""
    return records.filter(F.col("record_type") == F.lit("metadata"))


def classify_records(records: DataFrame) -> DataFrame:
    """Parse every metadata record and attach the first reject reason, if any.

    Returns one row per metadata record with ``reason`` (null for readable
    records), ``warc_type``, ``source_url``, ``links``, and the source URL's
    ``host``, ``path_query`` and ``source_blank`` flag.
    """
    return check_records(metadata_records(records), [*RECORD_KEYS, *capture_date(records)])


def check_records(records: DataFrame, keys: list[str]) -> DataFrame:
    """What :func:`classify_records` finds, for records of any outer type, after the columns ``keys``.

    The payload is parsed once; the columns are materialised behind a fence so
    later filters do not re-run the parse.
    """
    # Headers such as Set-Cookie repeat, and with them the names in an object.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    payload = F.col("payload")
    len_ok = wj.length_ok(payload, F.col("content_length"))
    stage1 = records.select(
        *keys,
        len_ok.alias("_len_ok"),
        payload.rlike(wj.OBJECT_START).alias("_obj_start"),
        F.when(len_ok, wj.parse_payload(payload)).alias("_v"),
    )
    v = F.col("_v")
    stage2 = stage1.select(
        *keys,
        "_len_ok",
        (wj.is_one_document(v) & F.col("_obj_start")).alias("_json_ok"),
        wj.warc_type_is_string(v).alias("_type_ok"),
        wj.warc_type(v).alias("warc_type"),
        wj.target_uri(v).alias("source_url"),
        wj.target_uri_is_string(v).alias("_url_is_text"),
        wj.links(v).alias("links"),
        wj.links_present(v).alias("_links_present"),
    )
    stage3 = stage2.select(
        "*",
        split_url(F.col("source_url")).alias("_split"),
        wj.is_blank(F.col("source_url")).alias("source_blank"),
    )
    split = F.col("_split")
    links = F.col("links")
    reason = (
        F.when(~F.col("_len_ok"), F.lit("length"))
        .when(~F.col("_json_ok"), F.lit("json"))
        .when(~F.col("_type_ok"), F.lit("envelope"))
        .when(
            F.col("_url_is_text") & ~F.col("source_blank") & ~split_valid(split),
            F.lit("source_url"),
        )
        .when(
            F.col("_links_present") & (links.isNull() | F.exists(links, lambda e: e.isNull())),
            F.lit("links"),
        )
    )
    stage4 = stage3.select(
        *keys,
        reason.alias("reason"),
        "warc_type",
        "source_url",
        "links",
        split_host(split).alias("host"),
        split_path_query(split).alias("path_query"),
        "source_blank",
    )
    return fence(stage4)


def parse_wat(records: DataFrame) -> DataFrame:
    """Readable metadata records as the page table.

    Columns: ``record_id, segment_id, warc_type, source_url, links``. Records
    that cannot be read are left out; :func:`wat_rejects` lists them.
    """
    return classify_records(records).filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def wat_rejects(records: DataFrame) -> DataFrame:
    """Metadata records that cannot be read, each with the first reason that applies.

    Reasons, in order: ``length`` (declared length differs from the payload's
    UTF-8 bytes), ``json`` (not one JSON object), ``envelope`` (no header object
    with a string WARC-Type), ``source_url`` (a non-blank target URI that is not
    a valid http(s) URL), ``links`` (Links present but not an array of objects).
    """
    return rejected(classify_records(records))


def rejected(classified: DataFrame) -> DataFrame:
    """The rows of :func:`wat_rejects`, from records already classified."""
    return classified.filter(F.col("reason").isNotNull()).select(*RECORD_KEYS, "reason")


def response_pages(
    classified: DataFrame, suffixes: Mapping[int, Iterable[str]]
) -> DataFrame:
    """Readable HTTP-response records with a usable source URL.

    ``classified`` is the output of :func:`classify_records`. Keeps records whose
    inner type lower-cases to ``response`` and whose source URL is present and
    not blank; adds the page's registrable ``source_domain``.
    """
    kept = classified.filter(
        F.col("reason").isNull()
        & (F.lower(F.col("warc_type")) == F.lit("response"))
        & F.col("source_url").isNotNull()
        & ~F.col("source_blank")
    )
    keyed = kept.select(
        "record_id",
        "segment_id",
        *capture_date(classified),
        "source_url",
        "host",
        "path_query",
        domain_key(F.col("host")).alias("_dkey"),
        "links",
    )
    pages = keyed.select(
        "record_id",
        "segment_id",
        *capture_date(classified),
        "source_url",
        "host",
        "path_query",
        domain_from_key(F.col("_dkey"), suffixes).alias("source_domain"),
        "links",
    )
    return fence(pages)


def resource_candidates(
    pages: DataFrame, keywords: Iterable[str] = ("resources", "links")
) -> DataFrame:
    """Response pages whose lower-cased path plus query contains a keyword.

    Host and fragment do not count: ``links.example.net/`` and ``/p#links`` do
    not match, ``/hyperlinks`` and ``?tab=links`` do.
    """
    pq = F.lower(F.col("path_query"))
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | pq.contains(kw.lower())
    return pages.filter(cond)
