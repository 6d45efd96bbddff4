"""Reference SQL for the reports over each delivery's published tables and the change queries."""

from __future__ import annotations

from adresnik.operators.normalize_sql import (
    COERCE_ADDRESS_LINES,
    DEDUP_ADDRESSES,
    DERIVE_MUNICIPALITIES,
    DERIVE_NEIGHBOURHOODS,
    DERIVE_STREETS,
    NORMALIZE_ADDRESSES,
)
from adresnik.schemas import ADDRESS_VALUE_COLUMNS

MUNICIPALITY_SUMMARY = f"""
WITH m AS ({DERIVE_MUNICIPALITIES}), p AS ({NORMALIZE_ADDRESSES}), n AS ({DERIVE_NEIGHBOURHOODS}), s AS ({DERIVE_STREETS})
SELECT m.delivery, m.obec_kod, m.nazev,
       CAST((SELECT count(*) FROM p WHERE p.delivery = m.delivery AND p.obec_kod = m.obec_kod) AS BIGINT) AS n_addresses,
       CAST((SELECT count(*) FROM n WHERE n.delivery = m.delivery AND n.obec_kod = m.obec_kod) AS BIGINT) AS n_neighbourhoods,
       CAST((SELECT count(*) FROM s WHERE s.delivery = m.delivery AND s.obec_kod = m.obec_kod) AS BIGINT) AS n_street_rows,
       CAST((SELECT count(*) FROM p WHERE p.delivery = m.delivery AND p.obec_kod = m.obec_kod AND p.ulice_kod = 0)
            AS BIGINT) AS n_without_street
FROM m
"""

STREET_CODE_CONFLICTS = f"""
WITH p AS (SELECT * FROM ({NORMALIZE_ADDRESSES}) WHERE ulice_kod > 0)
SELECT delivery, 'code_many_rows' AS kind, ulice_kod, CAST(NULL AS INTEGER) AS obec_kod, CAST(NULL AS INTEGER) AS cobce_kod,
       CAST(NULL AS VARCHAR) AS nazev, CAST(count(DISTINCT (obec_kod, cobce_kod, nazev_ulice)) AS BIGINT) AS n
FROM p GROUP BY delivery, ulice_kod HAVING count(DISTINCT (obec_kod, cobce_kod, nazev_ulice)) > 1
UNION ALL
SELECT delivery, 'name_many_codes', CAST(NULL AS INTEGER), obec_kod, cobce_kod, nazev_ulice,
       CAST(count(DISTINCT ulice_kod) AS BIGINT)
FROM p GROUP BY delivery, obec_kod, cobce_kod, nazev_ulice HAVING count(DISTINCT ulice_kod) > 1
"""

NEIGHBOURHOOD_DISTRICT_CONFLICTS = f"""
WITH a AS ({DEDUP_ADDRESSES}),
g AS (
  SELECT delivery, cobce_kod, count(DISTINCT momc_kod) AS n_districts, count(DISTINCT obec_kod) AS n_municipalities
  FROM a GROUP BY delivery, cobce_kod
),
k AS (
  SELECT delivery, cobce_kod, momc_kod AS kept_momc_kod, obec_kod AS kept_obec_kod FROM a
  QUALIFY row_number() OVER (PARTITION BY delivery, cobce_kod ORDER BY adresa_kod) = 1
)
SELECT g.delivery, g.cobce_kod, CAST(g.n_districts AS BIGINT) AS n_districts,
       CAST(g.n_municipalities AS BIGINT) AS n_municipalities, k.kept_momc_kod, k.kept_obec_kod
FROM g JOIN k ON g.delivery = k.delivery AND g.cobce_kod = k.cobce_kod
WHERE g.n_districts > 1 OR g.n_municipalities > 1
"""

POSTCODE_OUTLIERS = f"""
WITH p AS ({NORMALIZE_ADDRESSES}),
per_psc AS (SELECT delivery, cobce_kod, psc, count(*) AS n FROM p GROUP BY ALL),
usual AS (
  SELECT delivery, cobce_kod, psc AS usual_psc,
         CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY delivery, cobce_kod) AS share
  FROM per_psc
  QUALIFY row_number() OVER (PARTITION BY delivery, cobce_kod ORDER BY n DESC, psc) = 1
)
SELECT p.delivery, p.adresa_kod, p.cobce_kod, p.psc, u.usual_psc, u.share
FROM p JOIN usual u ON p.delivery = u.delivery AND p.cobce_kod = u.cobce_kod
WHERE p.psc <> u.usual_psc
"""

POSTCODE_SUMMARY = f"""
SELECT delivery, psc, CAST(count(*) AS BIGINT) AS n_addresses, CAST(count(DISTINCT obec_kod) AS BIGINT) AS n_municipalities,
       CAST(count(DISTINCT cobce_kod) AS BIGINT) AS n_neighbourhoods
FROM ({NORMALIZE_ADDRESSES}) GROUP BY delivery, psc
"""

MUNICIPALITY_EXTENT = f"""
SELECT delivery, obec_kod,
       CAST(count(*) FILTER (WHERE souradnice_y <> 0 AND souradnice_x <> 0) AS BIGINT) AS n_located,
       min(souradnice_y) FILTER (WHERE souradnice_y <> 0 AND souradnice_x <> 0) AS min_y,
       max(souradnice_y) FILTER (WHERE souradnice_y <> 0 AND souradnice_x <> 0) AS max_y,
       min(souradnice_x) FILTER (WHERE souradnice_y <> 0 AND souradnice_x <> 0) AS min_x,
       max(souradnice_x) FILTER (WHERE souradnice_y <> 0 AND souradnice_x <> 0) AS max_x,
       CAST(sum(souradnice_y) FILTER (WHERE souradnice_y <> 0 AND souradnice_x <> 0) AS DOUBLE)
         / count(*) FILTER (WHERE souradnice_y <> 0 AND souradnice_x <> 0) AS mean_y,
       CAST(sum(souradnice_x) FILTER (WHERE souradnice_y <> 0 AND souradnice_x <> 0) AS DOUBLE)
         / count(*) FILTER (WHERE souradnice_y <> 0 AND souradnice_x <> 0) AS mean_x
FROM ({NORMALIZE_ADDRESSES}) GROUP BY delivery, obec_kod
"""

FUTURE_DATED_ADDRESSES = f"""
SELECT delivery, adresa_kod, plati_od,
       CAST(date_diff('day', strptime(delivery, '%Y%m%d')::DATE, CAST(plati_od AS DATE)) AS INTEGER) AS days_ahead
FROM ({NORMALIZE_ADDRESSES})
WHERE CAST(plati_od AS DATE) > strptime(delivery, '%Y%m%d')::DATE
"""

STREET_CHANGES = f"""
WITH s AS ({DERIVE_STREETS}),
d AS (SELECT delivery, lag(delivery) OVER (ORDER BY delivery) AS previous FROM (SELECT DISTINCT delivery FROM address_lines)),
now AS (SELECT d.delivery, s.obec_kod, s.cobce_kod, s.nazev, s.ulice_kod FROM d JOIN s ON s.delivery = d.delivery
        WHERE d.previous IS NOT NULL),
before AS (SELECT d.delivery, s.obec_kod, s.cobce_kod, s.nazev, s.ulice_kod FROM d JOIN s ON s.delivery = d.previous)
SELECT n.delivery, n.obec_kod, n.cobce_kod, n.nazev, n.ulice_kod, 'added' AS change
FROM now n WHERE NOT EXISTS (
  SELECT 1 FROM before b WHERE b.delivery = n.delivery AND b.obec_kod = n.obec_kod AND b.cobce_kod = n.cobce_kod
  AND b.nazev = n.nazev)
UNION ALL
SELECT b.delivery, b.obec_kod, b.cobce_kod, b.nazev, b.ulice_kod, 'removed'
FROM before b WHERE NOT EXISTS (
  SELECT 1 FROM now n WHERE b.delivery = n.delivery AND b.obec_kod = n.obec_kod AND b.cobce_kod = n.cobce_kod
  AND b.nazev = n.nazev)
"""

_CHANGED = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in ADDRESS_VALUE_COLUMNS)

ADDRESS_CHANGES = f"""
WITH p AS ({NORMALIZE_ADDRESSES}),
old AS (SELECT * FROM p WHERE delivery = (SELECT version FROM publish_log ORDER BY seq DESC LIMIT 1)),
new AS (SELECT * FROM p WHERE delivery = (SELECT max(delivery) FROM address_lines)),
both_sides AS (
  SELECT coalesce(o.adresa_kod, n.adresa_kod) AS adresa_kod,
         CASE WHEN o.adresa_kod IS NULL THEN 'added' WHEN n.adresa_kod IS NULL THEN 'removed' ELSE 'changed' END AS change,
         CASE WHEN o.adresa_kod IS NULL OR n.adresa_kod IS NULL THEN CAST([] AS VARCHAR[])
              ELSE list_sort(list_filter([{_CHANGED}], lambda c: c IS NOT NULL)) END AS changed_columns
  FROM old o FULL JOIN new n ON o.adresa_kod = n.adresa_kod
)
SELECT * FROM both_sides WHERE change <> 'changed' OR len(changed_columns) > 0
"""

MISSING_MUNICIPALITY_FILES = f"""
WITH c AS ({COERCE_ADDRESS_LINES}),
live AS (SELECT version FROM publish_log ORDER BY seq DESC LIMIT 1),
live_stats AS (
  SELECT obec_kod, count(*) AS n_live_lines, count(DISTINCT file_name) AS n_live_files
  FROM c WHERE delivery = (SELECT version FROM live) GROUP BY obec_kod
),
newer AS (SELECT DISTINCT delivery FROM address_lines WHERE delivery > (SELECT version FROM live))
SELECT nw.delivery, s.obec_kod, CAST(s.n_live_lines AS BIGINT) AS n_live_lines, CAST(s.n_live_files AS BIGINT) AS n_live_files
FROM newer nw, live_stats s
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.delivery = nw.delivery AND c.obec_kod = s.obec_kod)
"""

QUERIES = {
    "municipality_summary": MUNICIPALITY_SUMMARY,
    "street_code_conflicts": STREET_CODE_CONFLICTS,
    "neighbourhood_district_conflicts": NEIGHBOURHOOD_DISTRICT_CONFLICTS,
    "postcode_outliers": POSTCODE_OUTLIERS,
    "postcode_summary": POSTCODE_SUMMARY,
    "municipality_extent": MUNICIPALITY_EXTENT,
    "future_dated_addresses": FUTURE_DATED_ADDRESSES,
    "street_changes": STREET_CHANGES,
    "address_changes": ADDRESS_CHANGES,
    "missing_municipality_files": MISSING_MUNICIPALITY_FILES,
}

