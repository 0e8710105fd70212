"""Every query with a SQL restatement returns the same rows as that SQL (DuckDB) at sf0.01."""

import os

import pytest

from linkscope.plans import crawl, crawl_sql, extract, graph, outputs, segments, segments_sql, stored, stored_sql
from linkscope.streaming import jobs as streaming
from tests.helpers import duck, same_rows

CASES = [
    (crawl.anchor_counts, crawl_sql.ANCHOR_COUNTS_SQL),
    (crawl.host_anchor_counts, crawl_sql.HOST_ANCHOR_COUNTS_SQL),
    (crawl.apply_threshold, crawl_sql.ANCHORS_ABOVE_FIVE_SQL),
    (crawl.host_presence, crawl_sql.HOST_PRESENCE_SQL),
    (crawl.anchor_host_counts, crawl_sql.ANCHOR_HOST_COUNTS_SQL),
    (crawl.link_rich_pages, crawl_sql.LINK_RICH_PAGES_SQL),
    (crawl.distinct_urls, crawl_sql.DISTINCT_RICH_URLS_SQL),
    (crawl.resource_pages_by_domain, crawl_sql.RESOURCE_PAGES_BY_DOMAIN_SQL),
    (crawl.top_external_anchors, crawl_sql.TOP_EXTERNAL_ANCHORS_SQL),
    (crawl.target_domain_anchor_counts, crawl_sql.TARGET_DOMAIN_ANCHOR_COUNTS_SQL),
    (crawl.anchor_counts_by_target_host, crawl_sql.TARGET_HOST_ANCHOR_COUNTS_SQL),
    (crawl.site_keywords, crawl_sql.SITE_KEYWORDS_SQL),
    (stored.anchor_changes, stored_sql.ANCHOR_CHANGES_SQL),
    (crawl.url_parts_table, crawl_sql.URL_PARTS_SQL),
    (crawl.paid_level_domains, crawl_sql.PAID_LEVEL_DOMAINS_SQL),
    (crawl.normalize_anchors, crawl_sql.NORMALIZE_ANCHORS_SQL),
    (crawl.metadata_records, crawl_sql.METADATA_RECORDS_SQL),
    (crawl.wat_rejects, crawl_sql.WAT_REJECTS_SQL),
    (crawl.page_links, crawl_sql.PAGE_LINKS_SQL),
    (crawl.hyperlinks, crawl_sql.HYPERLINKS_SQL),
    (crawl.absolute_links, crawl_sql.ABSOLUTE_LINKS_SQL),
    (crawl.external_links, crawl_sql.EXTERNAL_LINKS_SQL),
    (crawl.resource_candidates, crawl_sql.RESOURCE_CANDIDATES_SQL),
    (crawl.reject_summary, crawl_sql.REJECT_SUMMARY_SQL),
    (graph.domain_link_edges, crawl_sql.DOMAIN_LINK_EDGES_SQL),
    (crawl.backlink_history, crawl_sql.BACKLINK_HISTORY_SQL),
    (crawl.anchor_search, crawl_sql.ANCHOR_SEARCH_SQL),
    (streaming.streaming_anchor_bursts, crawl_sql.ANCHOR_BURSTS_SQL),
    (graph.related_domains, crawl_sql.RELATED_DOMAINS_SQL),
    (graph.link_prospects, crawl_sql.LINK_PROSPECTS_SQL),
    (segments.ledger_compaction, segments_sql.COMPACTED_LEDGER_SQL),
    (extract.extract_anchors, crawl_sql.SEGMENT_ANCHOR_COUNTS_SQL),
    (extract.extract_anchors_above_threshold, crawl_sql.SEGMENT_ANCHORS_ABOVE_FIVE_SQL),
    (extract.extract_host_anchors, crawl_sql.SEGMENT_HOST_ANCHOR_COUNTS_SQL),
    (extract.extract_resource_pages, crawl_sql.LINK_RICH_PAGES_SQL),
    (outputs.write_counts, crawl_sql.WRITTEN_COUNT_LINES_SQL),
    (outputs.write_urls, crawl_sql.WRITTEN_URL_LINES_SQL),
    (outputs.write_by_segment, crawl_sql.SEGMENT_ANCHOR_COUNTS_SQL),
    (stored.read_counts, stored_sql.READ_COUNTS_SQL),
    (stored.count_line_rejects, stored_sql.COUNT_LINE_REJECTS_SQL),
    (stored.merge_counts, stored_sql.MERGE_COUNTS_SQL),
    (stored.merge_host_counts, stored_sql.MERGE_HOST_COUNTS_SQL),
    (stored.aggregate_anchors, stored_sql.STORED_ANCHORS_ABOVE_FIVE_SQL),
    (stored.aggregate_host_anchors, stored_sql.STORED_HOSTS_PER_ANCHOR_ABOVE_FIVE_SQL),
    (stored.read_urls, stored_sql.READ_URLS_SQL),
    (stored.aggregate_urls, stored_sql.DISTINCT_STORED_URLS_SQL),
    (stored.union_segments, stored_sql.UNION_SEGMENTS_SQL),
    (stored.anchor_counts_by_release, stored_sql.ANCHOR_COUNTS_BY_RELEASE_SQL),
    (stored.release_anchor_counts, stored_sql.RELEASE_ANCHORS_ABOVE_FIVE_SQL),
    (stored.release_anchor_host_counts, stored_sql.RELEASE_HOSTS_PER_ANCHOR_ABOVE_FIVE_SQL),
    (stored.release_resource_urls, stored_sql.RELEASE_RESOURCE_URLS_SQL),
    (segments.segment_manifest, segments_sql.SEGMENT_MANIFEST_SQL),
    (segments.resolve_segments, segments_sql.RESOLVE_SEGMENTS_SQL),
    (segments.pending_segments, segments_sql.PENDING_ANCHOR_SEGMENTS_SQL),
    (segments.pending_segments_retry, segments_sql.PENDING_ANCHOR_SEGMENTS_RETRY_SQL),
    (segments.pending_link_segments, segments_sql.PENDING_LINK_SEGMENTS_SQL),
    (segments.ledger_status, segments_sql.LEDGER_STATUS_SQL),
    (segments.segment_progress, segments_sql.SEGMENT_PROGRESS_SQL),
    (segments.incremental_anchor_extraction, segments_sql.APPENDED_ANCHOR_LEDGER_SQL),
    (segments.incremental_link_extraction, segments_sql.APPENDED_LINK_LEDGER_SQL),
    (segments.stop_and_resume_extraction, segments_sql.APPENDED_ANCHOR_LEDGER_SQL),
    (streaming.streaming_anchor_counts, crawl_sql.ANCHOR_COUNTS_SQL),
    (streaming.streaming_host_anchor_counts, crawl_sql.HOST_ANCHOR_COUNTS_SQL),
    (streaming.streaming_resource_pages, crawl_sql.LINK_RICH_PAGES_SQL),
    (streaming.streaming_url_dedup, stored_sql.DISTINCT_STORED_URLS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q, _ in CASES])
def test_query_matches_sql(spark, sf001, query, sql):
    got = query(spark, sf001).collect()
    want = duck(sf001).execute(sql).fetchall()
    assert len(want) > 0
    assert same_rows(got, want)


@pytest.mark.parametrize("query, sql", [
    (crawl.anchor_counts, crawl_sql.ANCHOR_COUNTS_SQL),
    (crawl.wat_rejects, crawl_sql.WAT_REJECTS_SQL),
    (stored.count_line_rejects, stored_sql.COUNT_LINE_REJECTS_SQL),
    (crawl.link_rich_pages, crawl_sql.LINK_RICH_PAGES_SQL),
])
def test_odd_tables_match_sql(spark, data_root, query, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert same_rows(query(spark, odd).collect(), duck(odd).execute(sql).fetchall())
