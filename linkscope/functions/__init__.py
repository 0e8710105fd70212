"""Column-level building blocks: URL splitting, domains, anchor text, WAT JSON."""

from linkscope.functions.anchors import normalize_anchor
from linkscope.functions.urls import (
    URL_PATTERN,
    domain_from_key,
    domain_key,
    registrable_domain,
    split_host,
    split_path_query,
    split_url,
    split_valid,
    strip_edge_controls,
    suffixes_by_labels,
    url_parts,
    with_url_parts,
)

__all__ = [
    "URL_PATTERN",
    "domain_from_key",
    "domain_key",
    "normalize_anchor",
    "registrable_domain",
    "split_host",
    "split_path_query",
    "split_url",
    "split_valid",
    "strip_edge_controls",
    "suffixes_by_labels",
    "url_parts",
    "with_url_parts",
]
