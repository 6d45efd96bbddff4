"""Codes and values inside the publisher's XML records, extracted with JVM regular expressions.

A record is the whole text of one top-level element, such as
``<vf:AdresniMisto gml:id="AD.12">...<soi:Kod>7</soi:Kod>...</vf:AdresniMisto>``. Values match by
their literal prefixed element name at any depth, and the last one with text wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647
SMALLINT_MAX = 32767

# The element name of a record, prefix included.
_ELEMENT = r"^\s*<([^\s/>]+)"
# The first attribute of a record's start tag and its quoted value.
_FIRST_ATTRIBUTE = r"""^\s*<[^\s/>]+\s+[^\s=/>]+\s*=\s*("[^"]*"|'[^']*')"""


def xml_unescape(text: Column) -> Column:
    """Decode the five predefined XML entities."""
    out = text
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def element_name(xml: Column) -> Column:
    name = F.regexp_extract(xml, _ELEMENT, 1)
    return F.when(name != F.lit(""), name)


def first_attribute(xml: Column) -> Column:
    """Value of the record's first attribute, whatever its name; NULL when it has none."""
    quoted = F.regexp_extract(xml, _FIRST_ATTRIBUTE, 1)
    # Without a match there is nothing, not even quotes.
    return F.when(quoted != F.lit(""), xml_unescape(F.substring(quoted, F.lit(2), F.length(quoted) - 2)))


def strip_id_prefix(raw_id: Column, *prefixes: str) -> Column:
    """Remove one leading prefix such as 'AD.' or 'SO.'."""
    alternatives = "|".join(p.replace(".", r"\.") for p in prefixes)
    return F.regexp_replace(raw_id, f"^(?:{alternatives})", "")


def to_code(text: Column, cap: int = INT_MAX) -> Column:
    """Leading decimal digits after trimming white space; none gives 0; large values cap."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"^\s+", "")
    digits = F.regexp_extract(trimmed, r"^0*([0-9]+)", 1)
    value = F.when(F.length(digits) > 10, F.lit(cap)).otherwise(F.least(digits.cast("long"), F.lit(cap)))
    return F.when(digits == F.lit(""), F.lit(0)).otherwise(value)


def element_texts(xml: Column, name: str) -> Column:
    """Texts of all elements literally named ``name`` at any depth, in document order."""
    escaped = name.replace(".", r"\.")
    pattern = rf"<{escaped}(?:\s[^>]*)?>([^<]*)</{escaped}>"
    return F.regexp_extract_all(xml, F.lit(pattern), 1)


def last_text(xml: Column, name: str, ignore_blank: bool) -> Column:
    """Decoded text of the last ``name`` element whose text is not empty (or not blank)."""
    texts = element_texts(xml, name)
    if ignore_blank:
        kept = F.filter(texts, lambda t: F.regexp_replace(t, r"^\s+|\s+$", "") != F.lit(""))
    else:
        kept = F.filter(texts, lambda t: t != F.lit(""))
    return xml_unescape(F.try_element_at(kept, F.lit(-1)))
