"""Reference SQL for the normalisation and drift queries, over the raw ``address_lines`` view.

Numbers are stated through DECIMAL arithmetic and ROUND (half away from zero), not through the
digit-by-digit parsing the Spark jobs use, so the two formulations check each other.
"""

from __future__ import annotations

from adresnik.schemas import ADDRESS_FIELDS, INT_RANGE, MEDIUMINT_RANGE, TEXT_LIMITS

_NUMBER = r"'^ *([+-]?[0-9]+(\.[0-9]*)?)'"
_TIME = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$'"
_COORD_MAX = "9999999999.99"


def _number(field: str) -> str:
    return f"regexp_extract(coalesce({field}, ''), {_NUMBER}, 1)"


def _integer(field: str, lo: int, hi: int) -> str:
    x = _number(field)
    clamp = f"CASE WHEN {x} LIKE '-%' THEN {lo} ELSE {hi} END"
    value = f"greatest({lo}, least({hi}, coalesce(round(TRY_CAST({x} AS DECIMAL(38,10))), {clamp})))"
    return f"CASE WHEN {x} = '' THEN 0 ELSE CAST({value} AS INTEGER) END"


def _coordinate(field: str) -> str:
    x = _number(field)
    clamp = f"CASE WHEN {x} LIKE '-%' THEN -{_COORD_MAX} ELSE {_COORD_MAX} END"
    value = f"greatest(-{_COORD_MAX}, least({_COORD_MAX}, coalesce(round(TRY_CAST({x} AS DECIMAL(38,10)), 2), {clamp})))"
    return f"CAST(CASE WHEN {x} = '' THEN 0 ELSE {value} END AS DECIMAL(12,2))"


def _time(field: str) -> str:
    valid = (
        f"regexp_matches(coalesce({field}, ''), {_TIME}) AND substr({field}, 12, 2) < '24' "
        f"AND substr({field}, 15, 2) < '60' AND substr({field}, 18, 2) < '60'"
    )
    return f"CASE WHEN {valid} THEN TRY_CAST(replace({field}, 'T', ' ') AS TIMESTAMP) END"


def _typed(field: str, kind: str) -> str:
    if kind == "int":
        return _integer(field, *INT_RANGE)
    if kind == "mediumint":
        return _integer(field, *MEDIUMINT_RANGE)
    if kind == "coord":
        return _coordinate(field)
    if kind == "time":
        return _time(field)
    return f"substr(coalesce({field}, ''), 1, {TEXT_LIMITS[kind]})"


_TYPED = ",\n       ".join(f"{_typed(name, kind)} AS {name}" for name, kind in ADDRESS_FIELDS)
_COLUMNS = ", ".join(name for name, _ in ADDRESS_FIELDS)
_PUBLISHED = ", ".join(
    "CASE WHEN nazev_ulice = '' THEN nazev_cobce ELSE nazev_ulice END AS nazev_ulice" if name == "nazev_ulice" else name
    for name, _ in ADDRESS_FIELDS
    if name not in ("nazev_obce", "nazev_momc", "nazev_mop", "nazev_cobce")
)

COERCE_ADDRESS_LINES = f"""
SELECT delivery, file_name, line_no,
       {_TYPED}
FROM address_lines
"""

DEDUP_ADDRESSES = f"""
WITH coerced AS ({COERCE_ADDRESS_LINES})
SELECT delivery, {_COLUMNS}
FROM coerced
QUALIFY row_number() OVER (PARTITION BY delivery, adresa_kod ORDER BY file_name, line_no) = 1
"""

FILL_STREET_NAME = f"""
WITH addresses AS ({DEDUP_ADDRESSES})
SELECT delivery, adresa_kod, ulice_kod,
       CASE WHEN nazev_ulice = '' THEN nazev_cobce ELSE nazev_ulice END AS nazev_ulice,
       nazev_ulice = '' AS filled
FROM addresses
"""

NORMALIZE_ADDRESSES = f"""
WITH addresses AS ({DEDUP_ADDRESSES})
SELECT delivery, {_PUBLISHED}
FROM addresses
"""

DERIVE_MUNICIPALITIES = f"""
WITH addresses AS ({DEDUP_ADDRESSES})
SELECT delivery, obec_kod, nazev_obce AS nazev
FROM addresses
QUALIFY row_number() OVER (PARTITION BY delivery, obec_kod ORDER BY adresa_kod) = 1
"""

DERIVE_NEIGHBOURHOODS = f"""
WITH addresses AS ({DEDUP_ADDRESSES})
SELECT delivery, cobce_kod, obec_kod, nazev_cobce AS nazev, nazev_momc, nazev_mop
FROM addresses
QUALIFY row_number() OVER (PARTITION BY delivery, cobce_kod ORDER BY adresa_kod) = 1
"""

DERIVE_STREETS = f"""
WITH published AS ({NORMALIZE_ADDRESSES})
SELECT delivery, ulice_kod, cobce_kod, obec_kod, nazev_ulice AS nazev
FROM published
WHERE ulice_kod > 0
QUALIFY row_number() OVER (PARTITION BY delivery, obec_kod, cobce_kod, nazev_ulice ORDER BY adresa_kod) = 1
"""

COUNT_TABLES = f"""
WITH tables AS (
  SELECT delivery, 'adresa' AS table_name FROM ({NORMALIZE_ADDRESSES})
  UNION ALL SELECT delivery, 'ulice' FROM ({DERIVE_STREETS})
  UNION ALL SELECT delivery, 'cobce' FROM ({DERIVE_NEIGHBOURHOODS})
  UNION ALL SELECT delivery, 'obec' FROM ({DERIVE_MUNICIPALITIES})
),
grid AS (
  SELECT d.delivery, t.table_name
  FROM (SELECT DISTINCT delivery FROM address_lines) d,
       (VALUES ('adresa'), ('ulice'), ('cobce'), ('obec')) t(table_name)
)
SELECT g.delivery, g.table_name, CAST(count(t.delivery) AS BIGINT) AS n_rows
FROM grid g LEFT JOIN tables t ON t.delivery = g.delivery AND t.table_name = g.table_name
GROUP BY g.delivery, g.table_name
"""

PERCENT_CHANGE = f"""
WITH counts AS ({COUNT_TABLES}),
ordered AS (
  SELECT delivery,
         lag(delivery) OVER (PARTITION BY table_name ORDER BY delivery) AS previous,
         table_name,
         lag(n_rows) OVER (PARTITION BY table_name ORDER BY delivery) AS n_before,
         n_rows AS n_after
  FROM counts
)
SELECT delivery, previous, table_name, n_before, n_after,
       CAST(CAST(CASE WHEN n_before = 0 THEN 0 ELSE (10000 * (n_after - n_before)) // n_before END
                 AS DECIMAL(20,0)) / 100 AS DECIMAL(7,2)) AS pct
FROM ordered
WHERE previous IS NOT NULL
"""

DUPLICATE_ADDRESS_KEYS = f"""
WITH coerced AS ({COERCE_ADDRESS_LINES}),
grouped AS (
  SELECT delivery, adresa_kod, count(*) AS n_lines, count(DISTINCT row({_COLUMNS})) AS n_variants
  FROM coerced GROUP BY delivery, adresa_kod HAVING count(*) > 1
),
winners AS (
  SELECT delivery, adresa_kod, file_name AS winner_file, line_no AS winner_line
  FROM coerced
  QUALIFY row_number() OVER (PARTITION BY delivery, adresa_kod ORDER BY file_name, line_no) = 1
)
SELECT g.delivery, g.adresa_kod, CAST(g.n_lines AS BIGINT) AS n_lines, CAST(g.n_variants AS BIGINT) AS n_variants,
       w.winner_file, w.winner_line
FROM grouped g JOIN winners w ON g.delivery = w.delivery AND g.adresa_kod = w.adresa_kod
"""

DELIVERY_NAME = f"""
WITH coerced AS ({COERCE_ADDRESS_LINES})
SELECT DISTINCT delivery, obec_kod,
       delivery || '_OB_ADR_csv.zip' AS address_name,
       delivery || '_OB_' || CAST(obec_kod AS VARCHAR) || '_UKSH.xml.zip' AS flats_name
FROM coerced
"""

QUERIES = {
    "coerce_address_lines": COERCE_ADDRESS_LINES,
    "dedup_addresses": DEDUP_ADDRESSES,
    "fill_street_name": FILL_STREET_NAME,
    "normalize_addresses": NORMALIZE_ADDRESSES,
    "derive_municipalities": DERIVE_MUNICIPALITIES,
    "derive_neighbourhoods": DERIVE_NEIGHBOURHOODS,
    "derive_streets": DERIVE_STREETS,
    "count_tables": COUNT_TABLES,
    "percent_change": PERCENT_CHANGE,
    "duplicate_address_keys": DUPLICATE_ADDRESS_KEYS,
    "delivery_name": DELIVERY_NAME,
}


# --- line validation ------------------------------------------------------------------------------

_INT_MAX = {"int": INT_RANGE[1], "mediumint": MEDIUMINT_RANGE[1]}


def _problem_cases(name: str, kind: str) -> list[tuple[str, str]]:
    """(problem code, SQL condition) for one raw field; empty fields have no problem."""
    present = f"({name} IS NOT NULL AND {name} <> '')"
    if kind in _INT_MAX:
        digits = f"regexp_matches({name}, '^[0-9]+$')"
        significant = f"ltrim({name}, '0')"
        hi = str(_INT_MAX[kind])
        above = f"(length({significant}) > {len(hi)} OR (length({significant}) = {len(hi)} AND {significant} > '{hi}'))"
        return [
            (f"bad_number:{name}", f"{present} AND NOT {digits}"),
            (f"out_of_range:{name}", f"{present} AND {digits} AND {above}"),
        ]
    if kind == "coord":
        return [(f"bad_number:{name}", rf"{present} AND NOT regexp_matches({name}, '^[0-9]+(\.[0-9]{{1,2}})?$')")]
    if kind == "time":
        return [("bad_time", f"{present} AND ({_time(name)}) IS NULL")]
    return [(f"too_long:{name}", f"{name} IS NOT NULL AND length({name}) > {TEXT_LIMITS[kind]}")]


_SHORT = " OR ".join(f"{name} IS NULL" for name, _ in ADDRESS_FIELDS)
_CASES = [("short_line", _SHORT)] + [case for name, kind in ADDRESS_FIELDS for case in _problem_cases(name, kind)]
_PROBLEM_LIST = ", ".join(f"CASE WHEN {cond} THEN '{code}' END" for code, cond in _CASES)

QUARANTINE_BAD_LINES = f"""
SELECT delivery, file_name, line_no, adresa_kod, problems
FROM (
  SELECT delivery, file_name, line_no, adresa_kod,
         list_sort(list_distinct(list_filter([{_PROBLEM_LIST}], lambda p: p IS NOT NULL))) AS problems
  FROM address_lines
)
WHERE len(problems) > 0
"""


def _repaired(name: str, kind: str) -> str:
    return " OR ".join(f"({cond})" for _, cond in _problem_cases(name, kind))


COLUMN_QUALITY_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT delivery, '{name}' AS column_name, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE {name} = '') AS BIGINT) AS n_empty,
       CAST(count(*) FILTER (WHERE coalesce({_repaired(name, kind)}, false)) AS BIGINT) AS n_repaired,
       CAST(count(DISTINCT {name}) AS BIGINT) AS n_distinct
FROM address_lines GROUP BY delivery"""
    for name, kind in ADDRESS_FIELDS
)

QUERIES.update({"quarantine_bad_lines": QUARANTINE_BAD_LINES, "column_quality_profile": COLUMN_QUALITY_PROFILE})

QUARANTINE_BY_MUNICIPALITY = f"""
WITH checked AS (
  SELECT delivery,
         coalesce(try_cast(nullif(regexp_extract(file_name, '_OB_([0-9]+)', 1), '') AS INTEGER), 0) AS obec_kod,
         list_filter([{_PROBLEM_LIST}], lambda p: p IS NOT NULL) AS problems
  FROM address_lines
), single AS (
  SELECT delivery, obec_kod, unnest(list_distinct(problems)) AS problem FROM checked
), ranked AS (
  SELECT delivery, obec_kod, problem, count(*) AS n,
         row_number() OVER (PARTITION BY delivery, obec_kod ORDER BY count(*) DESC, problem) AS place
  FROM single GROUP BY delivery, obec_kod, problem
), totals AS (
  SELECT delivery, obec_kod, count(*) AS n_lines, count(*) FILTER (len(problems) > 0) AS n_quarantined
  FROM checked GROUP BY ALL
)
SELECT t.*, n_quarantined / n_lines AS share, problem AS top_problem, coalesce(n, 0) AS n_top
FROM totals t LEFT JOIN ranked r ON t.delivery = r.delivery AND t.obec_kod = r.obec_kod AND r.place = 1
"""

QUERIES["quarantine_by_municipality"] = QUARANTINE_BY_MUNICIPALITY
