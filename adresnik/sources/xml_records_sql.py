"""Reference SQL for the XML record scans and the flat-count queries, over ``xml_records``."""

from __future__ import annotations

_ELEMENT = r"regexp_extract(xml, '^\s*<([^\s/>]+)', 1)"
_ATTR = r"""'^\s*<[^\s/>]+\s+[^\s=/>]+\s*=\s*(?:"([^"]*)"|''([^'']*)'')'"""


def _unescape(expr: str) -> str:
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''")):
        expr = f"replace({expr}, '{entity}', '{char}')"
    return f"replace({expr}, '&amp;', '&')"


_RAW_ID = (
    f"CASE WHEN regexp_matches(xml, {_ATTR}) THEN "
    f"{_unescape(f'regexp_extract(xml, {_ATTR}, 1) || regexp_extract(xml, {_ATTR}, 2)')} END"
)


def _code(expr: str, cap: int = 2147483647) -> str:
    digits = rf"regexp_extract(regexp_replace(coalesce({expr}, ''), '^\s+', ''), '^([0-9]+)', 1)"
    significant = f"ltrim({digits}, '0')"
    return (
        f"CAST(CASE WHEN {digits} = '' THEN 0 WHEN length({significant}) > 10 THEN {cap} "
        f"ELSE least(CAST({digits} AS BIGINT), {cap}) END AS INTEGER)"
    )


def _last_text(name: str, blank_is_empty: bool) -> str:
    texts = rf"regexp_extract_all(xml, '<{name}(?:\s[^>]*)?>([^<]*)</{name}>', 1)"
    if blank_is_empty:
        keep = r"lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g') <> ''"
    else:
        keep = "lambda t: t <> ''"
    return _unescape(f"list_filter({texts}, {keep})[-1]")


XML_RECORD_IDS = f"""
SELECT file_name, record_no,
       nullif({_ELEMENT}, '') AS element,
       {_RAW_ID} AS raw_id,
       {_code(f"regexp_replace({_RAW_ID}, '^(AD|SO)[.]', '')")} AS code
FROM xml_records
"""

SCAN_ADDRESS_XML = f"""
SELECT file_name, record_no,
       {_code(f"regexp_replace({_RAW_ID}, '^AD[.]', '')")} AS adresa_kod,
       {_code(_last_text('soi:Kod', False))} AS objekt_kod
FROM xml_records
WHERE {_ELEMENT} = 'vf:AdresniMisto'
"""

SCAN_BUILDING_XML = f"""
SELECT file_name, record_no,
       {_code(f"regexp_replace({_RAW_ID}, '^SO[.]', '')")} AS objekt_kod,
       CAST({_code(_last_text('soi:PocetBytu', True), 32767)} AS SMALLINT) AS pocet_bytu
FROM xml_records
WHERE {_ELEMENT} = 'vf:StavebniObjekt' AND {_last_text('soi:PocetBytu', True)} IS NOT NULL
"""

COUNT_PARSED_RECORDS = f"""
WITH links AS ({SCAN_ADDRESS_XML}), buildings AS ({SCAN_BUILDING_XML}),
files AS (SELECT DISTINCT file_name FROM xml_records)
SELECT f.file_name, 'links' AS kind, CAST((SELECT count(*) FROM links l WHERE l.file_name = f.file_name) AS BIGINT) AS n_records
FROM files f
UNION ALL
SELECT f.file_name, 'buildings', CAST((SELECT count(*) FROM buildings b WHERE b.file_name = f.file_name) AS BIGINT)
FROM files f
"""

JOIN_ADDRESS_BUILDING = f"""
WITH links AS ({SCAN_ADDRESS_XML}), buildings AS ({SCAN_BUILDING_XML})
SELECT l.file_name AS link_file, l.record_no AS link_record, l.adresa_kod, l.objekt_kod, b.pocet_bytu,
       b.file_name AS building_file, b.record_no AS building_record
FROM links l LEFT JOIN buildings b ON l.objekt_kod = b.objekt_kod AND l.objekt_kod <> 0
"""

_INCOMING = f"""
SELECT CAST(adresa_kod AS BIGINT) AS adresa_kod, pocet_bytu
FROM ({JOIN_ADDRESS_BUILDING})
QUALIFY row_number() OVER (
  PARTITION BY adresa_kod
  ORDER BY link_file DESC, link_record DESC, building_file DESC NULLS LAST, building_record DESC NULLS LAST) = 1
"""

UPSERT_FLAT_COUNTS = f"""
WITH incoming AS ({_INCOMING})
SELECT coalesce(i.adresa_kod, f.adresa_kod) AS adresa_kod,
       CASE WHEN i.adresa_kod IS NOT NULL THEN i.pocet_bytu ELSE f.pocet_bytu END AS pocet_bytu,
       CASE WHEN i.adresa_kod IS NULL THEN 'kept'
            WHEN f.adresa_kod IS NULL THEN 'inserted'
            WHEN i.pocet_bytu IS NOT DISTINCT FROM f.pocet_bytu THEN 'same'
            ELSE 'updated' END AS change
FROM flat_counts f FULL JOIN incoming i ON f.adresa_kod = i.adresa_kod
"""

SYNC_FLAT_COUNTS = f"""
SELECT adresa_kod, pocet_bytu FROM ({UPSERT_FLAT_COUNTS})
"""

_LAST_BUILDING = f"""
SELECT objekt_kod, pocet_bytu, file_name,
       CAST(nullif(regexp_extract(file_name, '_OB_([0-9]+)', 1), '') AS INTEGER) AS obec_kod
FROM ({SCAN_BUILDING_XML})
QUALIFY row_number() OVER (PARTITION BY objekt_kod ORDER BY file_name DESC, record_no DESC) = 1
"""

_LAST_LINK = f"""
SELECT adresa_kod, objekt_kod, file_name
FROM ({SCAN_ADDRESS_XML})
QUALIFY row_number() OVER (PARTITION BY adresa_kod ORDER BY file_name DESC, record_no DESC) = 1
"""

FLATS_PER_MUNICIPALITY = f"""
WITH ids AS ({XML_RECORD_IDS}),
all_buildings AS (
  SELECT CAST(nullif(regexp_extract(file_name, '_OB_([0-9]+)', 1), '') AS INTEGER) AS obec_kod,
         count(DISTINCT code) AS n_buildings
  FROM ids WHERE element = 'vf:StavebniObjekt' GROUP BY 1
),
counted AS (
  SELECT obec_kod, count(*) AS n_counted, count(*) FILTER (WHERE pocet_bytu = 0) AS n_zero, sum(pocet_bytu) AS n_flats
  FROM ({_LAST_BUILDING}) GROUP BY obec_kod
)
SELECT a.obec_kod, CAST(a.n_buildings AS BIGINT) AS n_buildings, CAST(coalesce(c.n_counted, 0) AS BIGINT) AS n_counted,
       CAST(coalesce(c.n_zero, 0) AS BIGINT) AS n_zero, CAST(coalesce(c.n_flats, 0) AS BIGINT) AS n_flats
FROM all_buildings a LEFT JOIN counted c ON a.obec_kod IS NOT DISTINCT FROM c.obec_kod
"""

BUILDING_ADDRESS_COUNTS = f"""
WITH links AS (SELECT * FROM ({_LAST_LINK}) WHERE objekt_kod <> 0),
per_building AS (SELECT objekt_kod, count(DISTINCT adresa_kod) AS n_addresses FROM links GROUP BY objekt_kod)
SELECT p.objekt_kod, CAST(p.n_addresses AS BIGINT) AS n_addresses, b.pocet_bytu,
       CAST(b.pocet_bytu AS DOUBLE) / p.n_addresses AS flats_per_address
FROM per_building p LEFT JOIN ({_LAST_BUILDING}) b ON p.objekt_kod = b.objekt_kod
"""

ADDRESSES_WITHOUT_BUILDING = f"""
WITH links AS ({_LAST_LINK}),
known AS (SELECT DISTINCT code FROM ({XML_RECORD_IDS}) WHERE element = 'vf:StavebniObjekt')
SELECT adresa_kod, objekt_kod, file_name,
       CASE WHEN objekt_kod = 0 THEN 'no_building' ELSE 'unknown_building' END AS reason
FROM links
WHERE objekt_kod = 0 OR objekt_kod NOT IN (SELECT code FROM known WHERE code IS NOT NULL)
"""

DUPLICATE_ADDRESS_POINTS = f"""
WITH links AS ({SCAN_ADDRESS_XML})
SELECT adresa_kod, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT objekt_kod) AS BIGINT) AS n_buildings,
       arg_max(objekt_kod, file_name || chr(0) || lpad(CAST(record_no AS VARCHAR), 20, '0')) AS winner_objekt_kod
FROM links
GROUP BY adresa_kod
HAVING count(*) > 1
"""

QUERIES = {
    "xml_record_ids": XML_RECORD_IDS,
    "scan_address_xml": SCAN_ADDRESS_XML,
    "scan_building_xml": SCAN_BUILDING_XML,
    "count_parsed_records": COUNT_PARSED_RECORDS,
    "join_address_building": JOIN_ADDRESS_BUILDING,
    "upsert_flat_counts": UPSERT_FLAT_COUNTS,
    "sync_flat_counts": SYNC_FLAT_COUNTS,
    "flats_per_municipality": FLATS_PER_MUNICIPALITY,
    "building_address_counts": BUILDING_ADDRESS_COUNTS,
    "addresses_without_building": ADDRESSES_WITHOUT_BUILDING,
    "duplicate_address_points": DUPLICATE_ADDRESS_POINTS,
}


_DRIFT = "CASE WHEN {0}_before = 0 THEN 0 ELSE trunc(CAST({0}_after - {0}_before AS DOUBLE) * 10000 / {0}_before) END"
_BUILDINGS_BP, _FLATS_BP = _DRIFT.format("n_buildings"), _DRIFT.format("n_flats")

FLAT_COUNT_DRIFT = rf"""
WITH counted AS (
  SELECT * FROM ({SCAN_BUILDING_XML}) QUALIFY row_number() OVER (PARTITION BY objekt_kod ORDER BY file_name DESC, record_no DESC) = 1
), sides AS (
  SELECT file_name, pocet_bytu, 0 AS later FROM previous_building_counts WHERE pocet_bytu IS NOT NULL
  UNION ALL SELECT file_name, pocet_bytu, 1 FROM counted
), totals AS (
  SELECT CAST(regexp_extract(file_name, '_OB_([0-9]+)', 1) AS INTEGER) AS obec_kod,
         count(*) FILTER (later = 0) AS n_buildings_before, count(*) FILTER (later = 1) AS n_buildings_after,
         CAST(coalesce(sum(pocet_bytu) FILTER (later = 0), 0) AS BIGINT) AS n_flats_before,
         CAST(coalesce(sum(pocet_bytu) FILTER (later = 1), 0) AS BIGINT) AS n_flats_after
  FROM sides GROUP BY 1
)
SELECT *, CAST({_BUILDINGS_BP} / 100 AS DECIMAL(18,2)) AS buildings_pct, CAST({_FLATS_BP} / 100 AS DECIMAL(18,2)) AS flats_pct,
       abs({_BUILDINGS_BP}) > 500 OR abs({_FLATS_BP}) > 500 AS off_limit
FROM totals
"""

_FROM_CHOSEN = r"""
SELECT * FROM xml_records
WHERE CAST(regexp_extract(file_name, '_OB_([0-9]+)', 1) AS BIGINT) IN (SELECT obec_kod FROM lookup_requests)
"""

SYNC_MUNICIPALITY_FLAT_COUNTS = f"""
WITH own AS ({_FROM_CHOSEN}),
links AS (
  SELECT * FROM ({SCAN_ADDRESS_XML.replace("xml_records", "own")})
  QUALIFY row_number() OVER (PARTITION BY adresa_kod ORDER BY file_name DESC, record_no DESC) = 1
), buildings AS (
  SELECT * FROM ({SCAN_BUILDING_XML.replace("xml_records", "own")})
  QUALIFY row_number() OVER (PARTITION BY objekt_kod ORDER BY file_name DESC, record_no DESC) = 1
)
SELECT CAST(l.adresa_kod AS BIGINT) AS adresa_kod, b.pocet_bytu, CAST(regexp_extract(l.file_name, '_OB_([0-9]+)', 1) AS INTEGER) AS obec_kod
FROM links l LEFT JOIN buildings b ON l.objekt_kod = b.objekt_kod AND l.objekt_kod <> 0
UNION ALL
SELECT adresa_kod, pocet_bytu, NULL FROM flat_counts WHERE adresa_kod NOT IN (SELECT adresa_kod FROM links)
"""

QUERIES["flat_count_drift"] = FLAT_COUNT_DRIFT
QUERIES["sync_municipality_flat_counts"] = SYNC_MUNICIPALITY_FLAT_COUNTS
