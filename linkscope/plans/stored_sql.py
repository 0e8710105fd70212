"""Reference SQL (DuckDB dialect) for the stored-count and release queries.

Views: ``count_lines``, ``url_lines``, ``path_listings`` and, for release
totals that include new segments, the crawl views of
:mod:`linkscope.plans.crawl_sql`.
"""

from linkscope.plans.crawl_sql import CRAWL_CTES

COUNT_CTES = CRAWL_CTES.rstrip() + r""",
count_parts AS (
  SELECT file_name, line_no, line,
    regexp_matches(file_name, '(^|/)anchors-hosts/') AS host_file,
    regexp_matches(file_name, '(^|/)[_.]') AS hidden,
    length(line) - length(replace(line, chr(9), '')) AS tabs,
    regexp_extract(file_name, '(?:^|/)anchors(?:-hosts)?/([^/]+)', 1) AS segment_id,
    CASE WHEN regexp_matches(regexp_extract(line, '[^\t]*$'), '^-?[0-9]+$')
         THEN TRY_CAST(regexp_extract(line, '[^\t]*$') AS BIGINT) END AS count
  FROM count_lines
),
count_rows AS (
  SELECT *,
    CASE WHEN tabs = 0 THEN 'no_tab'
         WHEN host_file AND tabs = 1 THEN 'no_host'
         WHEN count IS NULL THEN 'bad_count' END AS reason,
    CASE WHEN host_file THEN split_part(line, chr(9), 1) END AS host,
    CASE WHEN host_file THEN regexp_extract(line, '(?s)^[^\t]*\t(.*)\t', 1)
         ELSE regexp_extract(line, '(?s)^(.*)\t', 1) END AS anchor
  FROM count_parts
),
stored AS (
  SELECT file_name, line_no, segment_id, host, anchor, count, host_file
  FROM count_rows WHERE NOT hidden AND reason IS NULL
),
new_counts AS (
  SELECT segment_id, anchor, count(*) AS count FROM anchors GROUP BY segment_id, anchor
)
"""


def _q(body: str) -> str:
    return COUNT_CTES + body


READ_COUNTS_SQL = _q("SELECT file_name, line_no, segment_id, host, anchor, count FROM stored")
COUNT_LINE_REJECTS_SQL = _q(
    "SELECT file_name, line_no, line, reason, hidden FROM count_rows WHERE reason IS NOT NULL"
)
MERGE_COUNTS_SQL = _q(
    "SELECT anchor, CAST(sum(count) AS BIGINT) AS count FROM stored WHERE NOT host_file GROUP BY anchor"
)
MERGE_HOST_COUNTS_SQL = _q(
    "SELECT host, anchor, CAST(sum(count) AS BIGINT) AS count FROM stored WHERE host_file "
    "GROUP BY host, anchor"
)
STORED_ANCHORS_ABOVE_FIVE_SQL = _q(
    "SELECT anchor, CAST(sum(count) AS BIGINT) AS count FROM stored WHERE NOT host_file "
    "GROUP BY anchor HAVING sum(count) > 5"
)
STORED_HOSTS_PER_ANCHOR_ABOVE_FIVE_SQL = _q(
    "SELECT anchor, count(DISTINCT host) AS count FROM stored WHERE host_file "
    "GROUP BY anchor HAVING count(DISTINCT host) > 5"
)
READ_URLS_SQL = (
    "SELECT regexp_extract(file_name, '(?:^|/)links/([^/]+)', 1) AS segment_id, line AS source_url "
    "FROM url_lines"
)
DISTINCT_STORED_URLS_SQL = "SELECT DISTINCT line AS source_url FROM url_lines"
UNION_SEGMENTS_SQL = _q(
    """SELECT segment_id, anchor, count, 'new' AS origin FROM new_counts
    UNION ALL
    SELECT segment_id, anchor, count, 'stored' AS origin FROM stored WHERE NOT host_file"""
)
ANCHOR_COUNTS_BY_RELEASE_SQL = _q(
    r"""SELECT m.release, u.anchor, CAST(sum(u.count) AS BIGINT) AS count
    FROM (SELECT segment_id, anchor, count FROM new_counts
          UNION ALL SELECT segment_id, anchor, count FROM stored WHERE NOT host_file) u
    LEFT JOIN (SELECT DISTINCT
                 regexp_extract(value, '^crawl-data/([^/]+)/segments/([^/]+)/', 2) AS segment_id,
                 regexp_extract(value, '^crawl-data/([^/]+)/segments/([^/]+)/', 1) AS release
               FROM path_listings
               WHERE regexp_extract(value, '^crawl-data/([^/]+)/segments/([^/]+)/', 2) <> '') m
      ON u.segment_id = m.segment_id
    GROUP BY m.release, u.anchor"""
)
RELEASE_ANCHORS_ABOVE_FIVE_SQL = _q(
    """SELECT anchor, CAST(sum(count) AS BIGINT) AS count FROM (
      SELECT anchor, count FROM new_counts
      UNION ALL SELECT anchor, count FROM stored WHERE NOT host_file)
    GROUP BY anchor HAVING sum(count) > 5"""
)
RELEASE_HOSTS_PER_ANCHOR_ABOVE_FIVE_SQL = _q(
    """SELECT anchor, count(DISTINCT host) AS count FROM (
      SELECT host, anchor FROM anchors
      UNION ALL SELECT host, anchor FROM stored WHERE host_file)
    GROUP BY anchor HAVING count(DISTINCT host) > 5"""
)
RELEASE_RESOURCE_URLS_SQL = _q(
    "SELECT source_url FROM link_rich UNION SELECT line AS source_url FROM url_lines"
)
ANCHOR_CHANGES_SQL = _q(
    """SELECT anchor, coalesce(o, 0) AS old_count, coalesce(n, 0) AS new_count,
      coalesce(o / sum(o) OVER (), 0) AS old_share, coalesce(n / sum(n) OVER (), 0) AS new_share,
      CASE WHEN o IS NULL THEN 'new' WHEN n IS NULL THEN 'gone'
           WHEN n / sum(n) OVER () > o / sum(o) OVER () THEN 'up'
           WHEN n / sum(n) OVER () < o / sum(o) OVER () THEN 'down' ELSE 'same' END AS change
    FROM (SELECT anchor, CAST(sum(count) AS BIGINT) AS o FROM stored WHERE NOT host_file GROUP BY anchor)
    FULL JOIN (SELECT anchor, count(*) AS n FROM anchors GROUP BY anchor) USING (anchor)"""
)
