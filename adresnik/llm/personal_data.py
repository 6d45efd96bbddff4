"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

E-mail and IP addresses, payment cards (Luhn) and international phone numbers are always reported
once their checks pass. Bank accounts (mod 97) and phone numbers in national form are reported when
their score, raised by a context word shortly before them, reaches the limit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from adresnik.llm.words import chunks

#: Kinds of spans in the order in which equal starts are listed.
KINDS = ["email", "ip", "card", "phone", "iban", "local_phone"]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")
#: Countries by the number of characters of their bank accounts.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE BI", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CM CZ DZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "IR IS TR", 27: "BF BJ CF CG CI DJ FR GA GR IT KM MC MG MR SM TD",
    28: "AL AZ BY CY DO GT HN HU LB MA ML NE NI PL SN SV TG YE", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN_REST = {
    country: re.compile(r"(?: ?[A-Z0-9]){%d}(?![A-Za-z0-9])" % (length - 4))
    for length, countries in IBAN_COUNTRIES.items() for country in countries.split()
}
#: A phone number in national form: a prefix of 2 to 5 digits that starts with 0, then groups of digits.
LOCAL_PREFIX = re.compile(r"(?<![\w+.-])\(?0([0-9]++)(\)?)")
LOCAL_GROUP = re.compile(r"[ /-]?([0-9]++)")
AFTER_NUMBER = re.compile(r"[\w-]")

#: Score of a span whose checks pass, before its context counts.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
CONTEXT_BONUS = 0.2
CONTEXT_CHARS = 40
#: Words that announce personal data of a kind in English, German, French and Spanish.
CONTEXT = {
    "email": re.compile(r"e-?mail|contact|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|adresse|host|server", re.I),
    "card": re.compile(r"card|karte|carte|tarjeta|visa|mastercard|amex", re.I),
    "phone": re.compile(r"phone|\btel|call|fax|mobil|handy|móvil|telefon|téléphone", re.I),
    "iban": re.compile(r"iban|account|konto|compte|cuenta", re.I),
}
CONTEXT["local_phone"] = CONTEXT["phone"]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses, found from each @ outwards so that long runs of letters cost no more."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts that pass their check, each as long as its country's are, whatever follows."""
    free = 0
    for m in IBAN_START.finditer(text):
        rest = IBAN_REST.get(m[1])
        account = rest.match(text, m.end()) if rest and m.start() >= free else None
        if account and passes_mod_97(text[m.start() : account.end()]):
            free = account.end()
            yield m.start(), free


def local_phones(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost phone numbers in national form with at most five parts of 2 to 8 digits after the prefix.

    Each run of digits is read whole and then counted, so long runs cost no more than their length.
    """
    free = 0
    for m in LOCAL_PREFIX.finditer(text):
        if m.start() < free:
            continue
        rest = len(m[1]) - 4
        # A bracket closes a prefix, not a longer run of digits.
        parts, at, end = max(0, -(-rest // 8)), m.end() if rest <= 0 else m.end(1), None
        if rest > -2 and parts <= 5 and not AFTER_NUMBER.match(text, at):
            end = at
        while parts < 5 and (group := LOCAL_GROUP.match(text, at)) and len(group[1]) > 1:
            parts += -(-len(group[1]) // 8)
            at = group.end()
            if parts <= 5 and not AFTER_NUMBER.match(text, at):
                end = at
        if end:
            free = end
            yield m.start(), end


def digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (doubled + sum(map(int, number[-1::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def confirmed(kind: str, span: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in span.split("."))
    number = digits(span)
    if kind == "card":
        return 14 <= len(number) <= 19 and passes_luhn(number)
    return (10 if kind == "phone" else 9) <= len(number) <= 15


def find_spans(text: str, has_digits: bool = True, min_score: float = 0.5) -> list[tuple[int, int, int, float]]:
    """Spans as (start, index in KINDS, end, score), sorted; positions are code points, the end is exclusive."""
    proposed = [("email", *span) for span in emails(text)]
    if has_digits:
        for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
            proposed += [(kind, *m.span()) for m in pattern.finditer(text) if confirmed(kind, m.group())]
        proposed += [("iban", *span) for span in ibans(text)]
        proposed += [("local_phone", a, b) for a, b in local_phones(text) if confirmed("local_phone", text[a:b])]
    found: list[tuple[int, int, int, float]] = []
    taken: list[tuple[int, int]] = []
    for kind, start, end in proposed:
        context = CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
        score = min(1.0, SCORES[kind] + CONTEXT_BONUS * bool(context))
        if kind in ("iban", "local_phone") and score < min_score:
            continue
        if kind == "local_phone" and any(a < end and start < b for a, b in taken):
            continue
        taken.append((start, end))
        found.append((start, KINDS.index(kind), end, score))
    return sorted(found)


SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


def spans_column(text: pa.Array) -> pa.Array:
    counts, kinds, starts, ends, scores, row = [0], [], [], [], [], 0
    texts = text.fill_null("")
    for chunk in chunks(text):
        numbers = chunk.count(np.flatnonzero((chunk.data >= 48) & (chunk.data <= 57)))
        ats = chunk.count(np.flatnonzero(chunk.data == 64))
        for i in range(len(chunk)):
            if numbers[i] or ats[i]:
                for start, kind, end, score in find_spans(texts[row + i].as_py(), bool(numbers[i])):
                    kinds.append(KINDS[kind])
                    starts.append(start)
                    ends.append(end)
                    scores.append(score)
            counts.append(len(starts))
        row += len(chunk)
    spans = pa.StructArray.from_arrays(
        [pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(scores, pa.float64())],
        ["kind", "start", "end", "score"],
    )
    return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id and the ``spans`` of personal data in its whole text, by start and then kind.

    One row per input row; a null or empty text has no spans. Other columns are left out.
    """
    spans = arrow_udf(spans_column, SPANS_TYPE)(F.col(text_column))
    return documents.select(F.col(id_column).alias("doc_id"), spans.alias("spans"))
