"""Reference SQL (DuckDB dialect) for the crawl queries, used by the test-suite.

Each constant restates one query's result independently of the Spark plan, as
plain SQL over views named after the input tables (``wat_records``,
``domain_suffixes``). ``CRAWL_CTES`` walks the same rules step by step: record
checks, JSON field lookups, URL splitting, registrable domains and anchor
normalisation.
"""

# Leading/trailing U+0000..U+0020 and the absolute-URL grammar, as in
# linkscope.functions.urls.
_EDGE = r"^[\x00-\x20]+|[\x00-\x20]+$"
_URL = (
    r"(?is)\Ahttps?://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:@\[]+)"
    r"(?::[0-9]*)?((?:[/?][^#]*)?)(?:#.*)?\z"
)

# DuckDB lower-cases 'İ' and a word-final capital sigma differently from the
# Unicode default mapping; these two rewrites bring it in line.
_LOWER = (
    "lower(regexp_replace(replace({x}, 'İ', 'i̇'), '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))"
)


def _lower(x: str) -> str:
    return _LOWER.format(x=x)


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '{_EDGE}', '', 'g')"


def _valid(x: str) -> str:
    return f"coalesce(regexp_matches({_trim(x)}, '{_URL}'), false)"


def _host(x: str) -> str:
    return f"CASE WHEN {_valid(x)} THEN regexp_extract({_trim(x)}, '{_URL}', 1) END"


def _path_query(x: str) -> str:
    return f"CASE WHEN {_valid(x)} THEN regexp_extract({_trim(x)}, '{_URL}', 2) END"


def _domain(h: str) -> str:
    """Registrable domain of host expression ``h`` via the suffix view."""
    k = f"regexp_replace({_lower(h)}, '\\.$', '')"
    return f"""(SELECT CASE
        WHEN d.k IS NULL THEN NULL
        WHEN d.k LIKE '[%' OR regexp_matches(d.k, '^[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+$')
             OR NOT contains(d.k, '.') THEN d.k
        WHEN (SELECT max(labels) FROM domain_suffixes s WHERE ends_with(d.k, '.' || lower(s.suffix))) IS NOT NULL
             THEN array_to_string(string_split(d.k, '.')[-1 - (SELECT max(labels) FROM domain_suffixes s
                  WHERE ends_with(d.k, '.' || lower(s.suffix))):], '.')
        ELSE array_to_string(string_split(d.k, '.')[-2:], '.') END
      FROM (SELECT {k} AS k) d)"""


def _anchor(t: str) -> str:
    return (
        f"regexp_replace(regexp_replace({_lower(t)}, '{_EDGE}', '', 'g'), "
        f"'[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')"
    )


_LINKS_PATH = "'$.Envelope.\"Payload-Metadata\".\"HTTP-Response-Metadata\".\"HTML-Metadata\".Links'"

CRAWL_CTES = f"""
WITH meta AS (
  SELECT row_number() OVER () AS rid, record_id, segment_id, file_name, record_offset,
         content_length, payload
  FROM wat_records WHERE record_type = 'metadata'
),
doc AS (
  SELECT *, content_length = strlen(payload) AS len_ok,
         CASE WHEN content_length = strlen(payload) AND json_valid(payload)
                   AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS j
  FROM meta
),
fields AS (
  SELECT *,
    json_type(j, '$.Envelope."WARC-Header-Metadata"."WARC-Type"') AS wt_type,
    json_extract_string(j, '$.Envelope."WARC-Header-Metadata"."WARC-Type"') AS warc_type,
    json_extract_string(j, '$.Envelope."WARC-Header-Metadata"."WARC-Target-URI"') AS source_url,
    json_extract(j, {_LINKS_PATH}) AS links_json
  FROM doc
),
classified AS (
  SELECT *,
    CASE
      WHEN NOT len_ok THEN 'length'
      WHEN j IS NULL THEN 'json'
      WHEN wt_type IS DISTINCT FROM 'VARCHAR' THEN 'envelope'
      WHEN source_url IS NOT NULL AND NOT regexp_matches(source_url, '^[ \\t\\n\\x0B\\f\\r\\x1C-\\x1F]*$')
           AND NOT {_valid('source_url')} THEN 'source_url'
      WHEN links_json IS NOT NULL AND json_type(links_json) <> 'NULL' AND NOT (
           json_type(links_json) = 'ARRAY' AND coalesce(NOT list_bool_or(
             list_transform(json_extract(links_json, '$[*]'), lambda e: json_type(e) <> 'OBJECT')), true))
           THEN 'links'
    END AS reason
  FROM fields
),
pages AS (
  SELECT rid, record_id, segment_id, file_name, record_offset, warc_type, source_url, links_json,
         {_host('source_url')} AS host, {_path_query('source_url')} AS path_query
  FROM classified
  WHERE reason IS NULL AND lower(warc_type) = 'response' AND source_url IS NOT NULL
    AND NOT regexp_matches(source_url, '^[ \\t\\n\\x0B\\f\\r\\x1C-\\x1F]*$')
),
response AS (
  SELECT *, {_domain('host')} AS source_domain FROM pages
),
raw_links AS (
  SELECT rid, record_id, segment_id, source_url, host, source_domain, path_query,
         unnest(ls) AS e, generate_subscripts(ls, 1) - 1 AS position
  FROM (SELECT *, CASE WHEN json_type(links_json) = 'ARRAY'
                       THEN json_extract(links_json, '$[*]') END AS ls FROM response)
),
page_links AS (
  SELECT rid, record_id, segment_id, source_url, host, source_domain, position,
         json_extract_string(e, '$.path') AS path,
         json_extract_string(e, '$.url') AS url,
         json_extract_string(e, '$.text') AS text
  FROM raw_links
),
hyperlinks AS (
  SELECT * FROM page_links WHERE path = 'A@/href' AND url IS NOT NULL
),
absolute_links AS (
  SELECT *, {_host('url')} AS target_host FROM hyperlinks
  WHERE starts_with(url, 'http') AND {_valid('url')}
),
external_links AS (
  SELECT * FROM (SELECT *, {_domain('target_host')} AS target_domain FROM absolute_links)
  WHERE target_domain <> source_domain
),
anchors AS (
  SELECT segment_id, host, target_host, target_domain, {_anchor('text')} AS anchor
  FROM external_links WHERE text IS NOT NULL
),
parsed AS (
  SELECT * FROM classified WHERE reason IS NULL
),
parsed_links AS (
  SELECT json_extract_string(e, '$.url') AS url, json_extract_string(e, '$.text') AS text
  FROM (SELECT unnest(json_extract(links_json, '$[*]')) AS e
        FROM parsed WHERE json_type(links_json) = 'ARRAY')
),
link_rich AS (
  SELECT r.rid, r.record_id, r.segment_id, r.source_url, r.source_domain
  FROM response r
  WHERE (lower(r.path_query) LIKE '%resources%' OR lower(r.path_query) LIKE '%links%')
    AND (SELECT count(*) FROM external_links x WHERE x.rid = r.rid) >= 5
)
"""



def _q(body: str) -> str:
    return CRAWL_CTES + body


ANCHOR_COUNTS_SQL = _q("SELECT anchor, count(*) AS count FROM anchors GROUP BY anchor")
HOST_ANCHOR_COUNTS_SQL = _q("SELECT host, anchor, count(*) AS count FROM anchors GROUP BY host, anchor")
ANCHORS_ABOVE_FIVE_SQL = _q(
    "SELECT anchor, count(*) AS count FROM anchors GROUP BY anchor HAVING count(*) > 5"
)
HOST_PRESENCE_SQL = _q(
    "SELECT anchor, CAST(1 AS BIGINT) AS count FROM (SELECT DISTINCT host, anchor FROM anchors)"
)
ANCHOR_HOST_COUNTS_SQL = _q(
    "SELECT anchor, count(DISTINCT host) AS count FROM anchors GROUP BY anchor"
)
LINK_RICH_PAGES_SQL = _q("SELECT segment_id, source_url FROM link_rich")
DISTINCT_RICH_URLS_SQL = _q("SELECT DISTINCT source_url FROM link_rich")
RESOURCE_PAGES_BY_DOMAIN_SQL = _q(
    "SELECT source_domain, count(*) AS pages, count(DISTINCT source_url) AS urls "
    "FROM link_rich GROUP BY source_domain"
)
DOMAIN_LINK_EDGES_SQL = _q(
    "SELECT source_domain, target_domain, count(*) AS links, count(DISTINCT record_id) AS pages "
    "FROM external_links GROUP BY source_domain, target_domain"
)
TOP_EXTERNAL_ANCHORS_SQL = _q(
    "SELECT CAST(rank AS INTEGER) AS rank, anchor, count FROM ("
    " SELECT row_number() OVER (ORDER BY count DESC, anchor) AS rank, anchor, count"
    " FROM (SELECT anchor, count(*) AS count FROM anchors GROUP BY anchor)) WHERE rank <= 100"
)
TARGET_DOMAIN_ANCHOR_COUNTS_SQL = _q(
    "SELECT target_domain, anchor, count(*) AS links, count(DISTINCT host) AS hosts "
    "FROM anchors GROUP BY target_domain, anchor"
)
TARGET_HOST_ANCHOR_COUNTS_SQL = _q(
    "SELECT target_host, anchor, count(*) AS links, count(DISTINCT host) AS hosts "
    "FROM anchors GROUP BY target_host, anchor"
)
SITE_KEYWORDS_SQL = _q(
    """SELECT target_domain, rank, word, hosts, score FROM (
      SELECT *, row_number() OVER (PARTITION BY target_domain ORDER BY score DESC, word) AS rank FROM (
        SELECT target_domain, word, hosts, round(hosts * ln(
          (SELECT count(DISTINCT target_domain) FROM word_hosts) / count(*) OVER (PARTITION BY word)), 9) AS score
        FROM word_hosts)) WHERE rank <= 10""".replace("word_hosts", """(
          SELECT target_domain, word, count(DISTINCT host) AS hosts
          FROM (SELECT target_domain, host, unnest(string_split(anchor, ' ')) AS word FROM anchors)
          WHERE word <> '' GROUP BY target_domain, word)""")
)
SEGMENT_ANCHOR_COUNTS_SQL = _q(
    "SELECT segment_id, anchor, count(*) AS count FROM anchors GROUP BY segment_id, anchor"
)
SEGMENT_ANCHORS_ABOVE_FIVE_SQL = _q(
    "SELECT segment_id, anchor, count(*) AS count FROM anchors GROUP BY segment_id, anchor "
    "HAVING count(*) > 5"
)
SEGMENT_HOST_ANCHOR_COUNTS_SQL = _q(
    "SELECT segment_id, host, anchor, count(*) AS count FROM anchors "
    "GROUP BY segment_id, host, anchor"
)
URL_PARTS_SQL = _q(
    f"""SELECT url, {_host('url')} AS host, {_path_query('url')} AS path_query,
           {_valid('url')} AS is_valid
    FROM (SELECT source_url AS url FROM parsed UNION SELECT url FROM parsed_links)
    WHERE url IS NOT NULL"""
)
PAID_LEVEL_DOMAINS_SQL = _q(
    f"""SELECT host, {_domain('host')} AS domain FROM (
      SELECT DISTINCT {_host('url')} AS host
      FROM (SELECT source_url AS url FROM parsed UNION SELECT url FROM parsed_links)
      WHERE url IS NOT NULL) WHERE host IS NOT NULL"""
)
NORMALIZE_ANCHORS_SQL = _q(
    f"SELECT text, {_anchor('text')} AS anchor FROM (SELECT DISTINCT text FROM parsed_links "
    "WHERE text IS NOT NULL)"
)
METADATA_RECORDS_SQL = (
    "SELECT record_id, segment_id, content_length, payload FROM wat_records "
    "WHERE record_type = 'metadata'"
)
WAT_REJECTS_SQL = _q(
    "SELECT record_id, segment_id, file_name, record_offset, reason FROM classified "
    "WHERE reason IS NOT NULL"
)
REJECT_SUMMARY_SQL = _q(
    """SELECT r.segment_id, r.reason, r.rejects, m.metadata,
           CAST(r.rejects AS DOUBLE) / m.metadata AS share
    FROM (SELECT segment_id, reason, count(*) AS rejects FROM classified
          WHERE reason IS NOT NULL GROUP BY segment_id, reason) r
    JOIN (SELECT segment_id, count(*) AS metadata FROM meta GROUP BY segment_id) m
      USING (segment_id)"""
)
PAGE_LINKS_SQL = _q(
    "SELECT record_id, segment_id, source_url, host, CAST(position AS INTEGER) AS position, "
    "path, url, text FROM page_links"
)
HYPERLINKS_SQL = _q(
    "SELECT record_id, segment_id, source_url, host, CAST(position AS INTEGER) AS position, "
    "path, url, text FROM hyperlinks"
)
ABSOLUTE_LINKS_SQL = _q(
    "SELECT record_id, segment_id, source_url, host, CAST(position AS INTEGER) AS position, "
    "path, url, text, target_host FROM absolute_links"
)
EXTERNAL_LINKS_SQL = _q(
    "SELECT record_id, segment_id, source_url, host, CAST(position AS INTEGER) AS position, "
    "url, text, target_host, source_domain, target_domain FROM external_links"
)
RESOURCE_CANDIDATES_SQL = _q(
    "SELECT record_id, segment_id, source_url FROM response "
    "WHERE lower(path_query) LIKE '%resources%' OR lower(path_query) LIKE '%links%'"
)
WRITTEN_COUNT_LINES_SQL = _q(
    """SELECT 'plain' AS kind, anchor || chr(9) || CAST(count AS VARCHAR) AS line
    FROM (SELECT anchor, count(*) AS count FROM anchors GROUP BY anchor)
    UNION ALL
    SELECT 'host' AS kind, host || chr(9) || anchor || chr(9) || CAST(count AS VARCHAR) AS line
    FROM (SELECT host, anchor, count(*) AS count FROM anchors GROUP BY host, anchor)"""
)
WRITTEN_URL_LINES_SQL = _q(
    """SELECT segment_id, source_url AS line FROM link_rich
    UNION ALL
    SELECT NULL AS segment_id, source_url AS line FROM (SELECT DISTINCT source_url FROM link_rich)"""
)

_RELATED_CTES = _q("").rstrip() + """,
listed AS (
  SELECT DISTINCT r.source_url, r.source_domain, x.target_domain AS domain
  FROM link_rich r JOIN external_links x ON x.rid = r.rid
),
sizes AS (SELECT domain, count(*) AS n FROM listed GROUP BY domain),
pairs AS (
  SELECT a.domain, b.domain AS related_domain, count(*) AS pages
  FROM listed a JOIN listed b ON a.source_url = b.source_url AND a.domain <> b.domain
  GROUP BY ALL HAVING count(*) >= 2
),
scored AS (
  SELECT p.*, p.pages / (a.n + b.n - p.pages) AS similarity
  FROM pairs p JOIN sizes a ON a.domain = p.domain JOIN sizes b ON b.domain = p.related_domain
),
related AS (
  SELECT domain, CAST(row_number() OVER (PARTITION BY domain ORDER BY similarity DESC, pages DESC, related_domain) AS INTEGER) AS rank,
         related_domain, pages, similarity
  FROM scored QUALIFY rank <= 10
)
"""
RELATED_DOMAINS_SQL = _RELATED_CTES + "SELECT domain, rank, related_domain, pages, similarity FROM related"
LINK_PROSPECTS_SQL = _RELATED_CTES + """
SELECT domain, CAST(row_number() OVER (PARTITION BY domain ORDER BY matches DESC, source_url) AS INTEGER) AS rank, source_url, matches
FROM (
  SELECT r.domain, l.source_url, count(*) AS matches
  FROM related r JOIN listed l ON l.domain = r.related_domain
  WHERE l.source_domain <> r.domain
    AND NOT EXISTS (SELECT 1 FROM listed own WHERE own.source_url = l.source_url AND own.domain = r.domain)
  GROUP BY ALL
) QUALIFY rank <= 20
"""

_DATES = """,
dates AS (SELECT DISTINCT record_id, warc_date FROM wat_records)"""
BACKLINK_HISTORY_SQL = _q(_DATES + """,
captures AS (SELECT DISTINCT source_url, warc_date FROM response JOIN dates USING (record_id)),
held AS (SELECT DISTINCT source_url, url, warc_date FROM external_links JOIN dates USING (record_id)),
history AS (
  SELECT source_url, url, min(warc_date) AS first_seen, max(warc_date) AS last_seen, count(*) AS captures FROM held GROUP BY source_url, url
)
SELECT source_url, url, first_seen, last_seen,
  (SELECT min(c.warc_date) FROM captures c WHERE c.source_url = h.source_url AND c.warc_date > h.last_seen) AS lost_at, captures
FROM history h
""")
ANCHOR_BURSTS_SQL = _q(_DATES + f""",
daily AS (
  SELECT CAST(warc_date AT TIME ZONE 'UTC' AS DATE) AS day, {_anchor('text')} AS anchor, count(*) AS links
  FROM external_links JOIN dates USING (record_id) WHERE text IS NOT NULL GROUP BY ALL
),
totals AS (SELECT day, sum(links) AS total FROM daily GROUP BY day),
usual_totals AS (
  SELECT t.day, sum(p.total) AS total FROM totals t JOIN totals p ON p.day BETWEEN t.day - 7 AND t.day - 1 GROUP BY t.day
),
usual AS (
  SELECT d.day, d.anchor, sum(p.links) AS links
  FROM daily d JOIN daily p ON p.anchor = d.anchor AND p.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY d.day, d.anchor
)
SELECT d.day, d.anchor, d.links, d.links / t.total AS share, coalesce(u.links, 0) / ut.total AS usual_share
FROM daily d JOIN totals t ON t.day = d.day JOIN usual_totals ut ON ut.day = d.day
LEFT JOIN usual u ON u.day = d.day AND u.anchor = d.anchor
WHERE d.links > 5 AND d.links * ut.total >= 3 * coalesce(u.links, 0) * t.total
""")
ANCHOR_SEARCH_SQL = _q(""",
words AS (SELECT target_domain, unnest(string_split(anchor, ' ')) AS word FROM (SELECT DISTINCT target_domain, host, anchor FROM anchors)),
found AS (SELECT target_domain, word, count(*) AS tf FROM words WHERE word <> '' GROUP BY target_domain, word),
lengths AS (SELECT target_domain, sum(tf) AS len FROM found GROUP BY target_domain),
spread AS (SELECT word, count(*) AS n FROM found GROUP BY word),
phrases AS (SELECT anchor AS phrase FROM anchors GROUP BY anchor ORDER BY count(*) DESC, anchor LIMIT 100),
wanted AS (SELECT DISTINCT phrase, unnest(string_split(phrase, ' ')) AS word FROM phrases),
scores AS (
  SELECT phrase, target_domain, round(sum(
    ln(1 + ((SELECT count(*) FROM lengths) - n + 0.5) / (n + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * len / (SELECT avg(len) FROM lengths))), 9) AS score
  FROM wanted JOIN found USING (word) JOIN spread USING (word) JOIN lengths USING (target_domain) GROUP BY phrase, target_domain
)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, target_domain) AS INTEGER) AS rank, target_domain, score
FROM scores QUALIFY rank <= 10
""")
