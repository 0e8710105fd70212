"""Reference SQL (DuckDB dialect) for the manifest and ledger queries.

Views: ``path_listings``, ``manifest_lines``, ``segment_ledger``, ``wat_records``.
"""

SEGMENT_MANIFEST_SQL = (
    "SELECT DISTINCT 's3://xc-archive-7f3a/' || split_part(value, 'warc', 1) AS segment_uri "
    "FROM path_listings"
)

RESOLVED_CTE = """
WITH resolved AS (
  SELECT segment_uri, regexp_extract(segment_uri, 'segments/(.+)/', 1) AS segment_id,
         segment_uri || 'wat/*.wat.gz' AS wat_glob
  FROM (SELECT DISTINCT CASE WHEN ends_with(segment_uri, '/') THEN segment_uri
                             ELSE segment_uri || '/' END AS segment_uri FROM manifest_lines)
)
"""

RESOLVE_SEGMENTS_SQL = RESOLVED_CTE + "SELECT segment_uri, segment_id, wat_glob FROM resolved"


def _pending(mode: str, retry_failed: bool) -> str:
    status = " AND l.status = 'done'" if retry_failed else ""
    return (
        RESOLVED_CTE
        + f"""SELECT segment_id, min(segment_uri) AS segment_uri FROM resolved r
    WHERE NOT EXISTS (SELECT 1 FROM segment_ledger l
                      WHERE l.segment_id = r.segment_id AND l.mode = '{mode}'{status})
    GROUP BY segment_id"""
    )


PENDING_ANCHOR_SEGMENTS_SQL = _pending("anchor", False)
PENDING_ANCHOR_SEGMENTS_RETRY_SQL = _pending("anchor", True)
PENDING_LINK_SEGMENTS_SQL = _pending("link", False)

LEDGER_STATUS_SQL = """
SELECT segment_id, mode,
       CASE WHEN bool_or(status = 'done') THEN 'done' ELSE 'failed' END AS status,
       count(*) AS attempts, max(recorded_at) AS last_recorded_at
FROM segment_ledger GROUP BY segment_id, mode
"""

COMPACTED_LEDGER_SQL = """
SELECT segment_id, mode, status, recorded_at, host_name, attempts FROM (
  SELECT *, count(*) OVER (PARTITION BY segment_id, mode) AS attempts,
    row_number() OVER (PARTITION BY segment_id, mode ORDER BY status = 'done' DESC, recorded_at DESC, host_name) AS place
  FROM segment_ledger
) WHERE place = 1
"""

SEGMENT_PROGRESS_SQL = (
    RESOLVED_CTE
    + """SELECT mode, state, count(*) AS segments FROM (
  SELECT m.mode, CASE
      WHEN EXISTS (SELECT 1 FROM segment_ledger l WHERE l.segment_id = s.segment_id
                   AND l.mode = m.mode AND l.status = 'done') THEN 'done'
      WHEN EXISTS (SELECT 1 FROM segment_ledger l WHERE l.segment_id = s.segment_id
                   AND l.mode = m.mode AND l.status = 'failed') THEN 'failed'
      ELSE 'pending' END AS state
  FROM (SELECT DISTINCT segment_id FROM resolved) s
  CROSS JOIN (VALUES ('anchor'), ('link')) m(mode))
GROUP BY mode, state"""
)


def _appended(mode: str) -> str:
    return (
        "SELECT p.segment_id, '"
        + mode
        + "' AS mode, CASE WHEN EXISTS (SELECT 1 FROM wat_records w WHERE w.segment_id = p.segment_id)"
        " THEN 'done' ELSE 'failed' END AS status FROM ("
        + _pending(mode, False)
        + ") p"
    )


APPENDED_ANCHOR_LEDGER_SQL = _appended("anchor")
APPENDED_LINK_LEDGER_SQL = _appended("link")
