"""Street-name comparison keys for tolerant lookups.

``street_key`` is the normal form two names are compared in: canonical decomposition, combining
marks removed, full lower-casing, trailing white space removed. The JVM has no Unicode
normalisation function, so this one small helper runs as an Arrow-batched pandas UDF; callers
apply it to distinct names only.

``deletion_variants`` is the exact blocking key for edit distance 1: two strings are within one
insertion, deletion or substitution only if their sets "the string itself plus every string with
one character deleted" intersect. Joining on a shared variant finds every candidate pair without
comparing all pairs; ``levenshtein(a, b, 1)`` then confirms it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normal_form(name: str | None) -> str | None:
    """Decompose, drop combining marks, lower-case fully, strip trailing white space."""
    import unicodedata

    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", name)
    unmarked = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return unmarked.lower().rstrip()


def _key_udf():
    # Defined inside a function so the UDF ships by value: workers need not import this package.
    def keys(names: pd.Series) -> pd.Series:
        import unicodedata

        def one(name):
            decomposed = unicodedata.normalize("NFD", name)
            return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M")).lower().rstrip()

        return names.map(one, na_action="ignore")

    return pandas_udf(keys, StringType())


def street_key(name: Column) -> Column:
    """Case-, accent-, Unicode-form- and trailing-space-insensitive key of a street name."""
    return _key_udf()(name)


def text_key(text: Column) -> Column:
    """``street_key`` that also takes each run of white space as one space and none at either end."""
    return F.trim(F.regexp_replace(street_key(text), r"(?U)\s+", " "))


def deletion_variants(text: Column) -> Column:
    """Array of ``text`` and every string obtained by deleting one of its characters."""
    positions = F.sequence(F.lit(0), F.length(text))
    return F.array_distinct(
        F.transform(
            positions,
            lambda i: F.when(i == 0, text).otherwise(
                F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
            ),
        )
    )
