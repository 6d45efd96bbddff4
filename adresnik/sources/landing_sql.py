"""Reference SQL for the landing-folder and publish-log queries."""

from __future__ import annotations

_BASE = "regexp_extract(archive, '([^/]*)$', 1)"
_ADDRESS = r"'^([0-9]{8})_OB_ADR_csv\.zip$'"
_FLATS = r"'^([0-9]{8})_OB_([0-9]+)_UKSH(?:_[0-9]+)?\.xml\.zip$'"

SELECT_DELIVERIES = f"""
SELECT archive,
       CASE WHEN regexp_matches({_BASE}, {_ADDRESS}) THEN 'address' ELSE 'flats' END AS kind,
       CASE WHEN regexp_matches({_BASE}, {_ADDRESS}) THEN regexp_extract({_BASE}, {_ADDRESS}, 1)
            ELSE regexp_extract({_BASE}, {_FLATS}, 1) END AS version,
       CASE WHEN regexp_matches({_BASE}, {_ADDRESS}) THEN NULL
            ELSE TRY_CAST(regexp_extract({_BASE}, {_FLATS}, 2) AS INTEGER) END AS obec_kod,
       max(archive_modified) AS arrived
FROM archive_members
WHERE regexp_matches({_BASE}, {_ADDRESS}) OR regexp_matches({_BASE}, {_FLATS})
GROUP BY archive
"""

PENDING_DELIVERIES = f"""
SELECT archive, version, arrived
FROM ({SELECT_DELIVERIES})
WHERE kind = 'address'
  AND version IS DISTINCT FROM (SELECT version FROM publish_log ORDER BY seq DESC LIMIT 1)
"""

COUNT_DELIVERY_FILES = f"""
WITH address AS (SELECT archive, version FROM ({SELECT_DELIVERIES}) WHERE kind = 'address'),
files AS (
  SELECT archive, count(DISTINCT member) AS n
  FROM archive_members
  WHERE member LIKE 'CSV/%' AND member NOT LIKE '%/'
  GROUP BY archive
)
SELECT a.archive, a.version, CAST(coalesce(f.n, 0) AS BIGINT) AS n_files, coalesce(f.n, 0) = 0 AS is_empty
FROM address a LEFT JOIN files f ON a.archive = f.archive
"""

CURRENT_VERSION = """
SELECT CASE WHEN r = 1 THEN 'live' ELSE 'previous' END AS role, seq, version, imported_at
FROM (SELECT *, row_number() OVER (ORDER BY seq DESC) AS r FROM publish_log)
WHERE r <= 2
"""

TARGET_VERSION = """
SELECT day, strftime(date_trunc('month', day) - INTERVAL 1 DAY, '%Y%m%d') AS version
FROM (SELECT DISTINCT CAST(timezone('UTC', archive_modified) AS DATE) AS day FROM archive_members)
"""

QUERIES = {
    "select_deliveries": SELECT_DELIVERIES,
    "pending_deliveries": PENDING_DELIVERIES,
    "count_delivery_files": COUNT_DELIVERY_FILES,
    "current_version": CURRENT_VERSION,
    "target_version": TARGET_VERSION,
}
