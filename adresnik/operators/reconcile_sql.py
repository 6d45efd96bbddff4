"""Reference SQL for the comparison of CSV deliveries with XML exports."""

from __future__ import annotations

from adresnik.operators.normalize_sql import NORMALIZE_ADDRESSES
from adresnik.operators.reconcile import SHARED_FIELDS
from adresnik.sources.xml_records_sql import SCAN_ADDRESS_XML, _code, _last_text

_STATED = ", ".join(f"{_last_text(element, True)} AS {column}" for column, element in SHARED_FIELDS.items())
_LAST = ", ".join(
    f"{_code(f'arg_max({c}, (s.file_name, s.record_no)) FILTER ({c} IS NOT NULL)')} AS {c}" for c in SHARED_FIELDS
)
_DIFFERING = ", ".join(f"CASE WHEN c.{c} IS DISTINCT FROM x.{c} THEN '{c}' END" for c in SHARED_FIELDS)

RECONCILE_ADDRESS_SOURCES = f"""
WITH stated AS (SELECT delivery, file_name, record_no, {_STATED} FROM xml_records),
exported AS (
  SELECT s.delivery, a.adresa_kod, {_LAST}
  FROM stated s JOIN ({SCAN_ADDRESS_XML}) a USING (file_name, record_no) GROUP BY ALL
),
listed AS (SELECT * FROM ({NORMALIZE_ADDRESSES}) WHERE delivery IN (SELECT delivery FROM xml_records)),
both_sides AS (
  SELECT coalesce(c.delivery, x.delivery) AS delivery, coalesce(c.adresa_kod, x.adresa_kod) AS adresa_kod,
         CASE WHEN x.adresa_kod IS NULL THEN 'csv_only' WHEN c.adresa_kod IS NULL THEN 'xml_only' ELSE 'differs' END AS status,
         list_filter([{_DIFFERING}], lambda d: d IS NOT NULL) AS differing
  FROM listed c FULL JOIN (SELECT * FROM exported WHERE delivery IN (SELECT delivery FROM address_lines)) x
    ON c.delivery = x.delivery AND c.adresa_kod = x.adresa_kod
)
SELECT delivery, adresa_kod, status, CASE WHEN status = 'differs' THEN differing ELSE [] END AS differing_columns
FROM both_sides WHERE status <> 'differs' OR len(differing) > 0
"""

QUERIES = {"reconcile_address_sources": RECONCILE_ADDRESS_SOURCES}
