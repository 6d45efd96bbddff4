"""Quality rules judged per host: how often a host's documents fail decides about the host.

Each document is measured on its whole text. Failures are counted per host and rule, the failure
rates are shrunk with a beta prior fitted to all hosts, and a host whose shrunk rate is over the
limit loses all its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from adresnik.llm.storage import stored
from adresnik.llm.words import LINE_FEED, WHITESPACE, Texts, chunks, covered, numbered, runs, window_codes

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
WINDOW_WORDS = 5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

#: What a document fails, by rule. The first two also reject the document itself.
RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}
#: Least and greatest number of documents that a prior counts for. A host needs several failures to lose all
#: its documents, even where hosts differ much.
PRIOR_WEIGHTS = (10.0, 1000.0)
OWN_RULES = ["too_short", "repetitive"]


def measured(texts: Texts) -> list[np.ndarray]:
    """The MEASURES of each text of a chunk."""
    words, lines = runs(texts, WHITESPACE), runs(texts, LINE_FEED)
    letters = np.flatnonzero(words.inside & ((texts.data & 0xC0) != 0x80))
    filled = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    line_text = lines.text_of[filled]
    different = np.unique(line_text * (len(lines) + 1) + lines.codes[filled]) // (len(lines) + 1)
    n_lines = np.bincount(line_text, minlength=len(texts))
    repeated = np.zeros(len(words), bool)
    if len(words) >= WINDOW_WORDS:
        text = words.text_of
        whole = np.flatnonzero(text[: 1 - WINDOW_WORDS] == text[WINDOW_WORDS - 1 :])
        windows = window_codes(words.codes, WINDOW_WORDS)[whole]
        codes, n = numbered(text[whole] * (windows.max(initial=0) + 1) + windows)
        repeated = covered(whole[np.bincount(codes, minlength=n)[codes] > 1], WINDOW_WORDS, len(words))
    return [
        words.per_text,
        texts.count(letters),
        texts.count(np.flatnonzero(SYMBOLS[texts.data])),
        n_lines - np.bincount(different, minlength=len(texts)),
        np.bincount(words.text_of[repeated], minlength=len(texts)),
        n_lines,
    ]


def measure(text: pa.Array) -> pa.Array:
    parts = [measured(t) for t in chunks(text)] or [[np.zeros(0, np.int64)] * len(MEASURES)]
    return pa.StructArray.from_arrays([pa.array(np.concatenate(p).astype(np.int64)) for p in zip(*parts)], MEASURES)


MEASURES_TYPE = "struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">"


def prior_weight(mean: float, spread: float, hosts: int, documents: int, squares: float) -> float:
    """How many documents the prior counts for, within PRIOR_WEIGHTS: moments of a beta-binomial distribution.

    ``spread`` is the sum over hosts of their documents times the squared distance of their rate from the
    mean; ``squares`` is the sum of their squared numbers of documents. Without a spread beyond
    chance, or without a host of several documents to tell it by, the weight is the greatest.
    """
    chance = mean * (1 - mean)
    room = documents - squares / documents - (hosts - 1) if documents else 0.0
    if chance * room <= 1e-9:
        return PRIOR_WEIGHTS[1]
    alike = (spread - chance * (hosts - 1)) / (chance * room)
    least, most = PRIOR_WEIGHTS
    return min(max(1 / alike - 1, least), most) if alike > 0 else most


def host_verdicts(documents: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """One row per host: its documents, failures and shrunk failure rate by rule, and ``host_rejected``.

    ``documents`` has a ``host`` column and a boolean column per rule. The beta prior of each rule
    has the mean of all documents, and a weight that explains how much more the hosts' rates differ than
    chance alone makes them: where hosts are alike, a few failures say little about one of them.
    Documents without a host belong to none and are not counted.
    """
    hosts = documents.filter("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n_documents"), *[F.count_if(F.col(r)).alias(r) for r in RULES]
    )
    n = F.col("n_documents")
    totals = hosts.agg(
        F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(n.cast("double") * n).alias("squares"),
        *[F.sum(r).alias(f"{r}_sum") for r in RULES],
        *[F.sum(F.col(r) * F.col(r).cast("double") / n).alias(f"{r}_squares") for r in RULES],
    ).first()
    for rule in RULES:
        failed = totals[f"{rule}_sum"] or 0
        mean = failed / (totals["n"] or 1)
        weight = prior_weight(
            mean, (totals[f"{rule}_squares"] or 0.0) - mean * failed, totals["hosts"], totals["n"] or 0, totals["squares"] or 0.0
        )
        hosts = hosts.withColumn(
            f"{rule}_rate", (F.col(rule) + F.lit(mean * weight)) / (F.col("n_documents") + F.lit(weight))
        )
    return hosts.withColumn("host_rejected", F.greatest(*[F.col(f"{r}_rate") for r in RULES]) > max_rate)


def judge_documents(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
    max_rate: float = 0.5,
) -> DataFrame:
    """Each document's measures, failed rules, its host's verdict and whether it is kept.

    One row per input row, so repeated rows stay repeated; other columns of the input are left out.
    A null or empty text has no words and fails as too short. A document without a host is judged on
    its own rules alone.
    """
    measures = arrow_udf(measure, MEASURES_TYPE)(F.col(text_column))
    facts = documents.select(
        F.col(id_column).alias("doc_id"), F.col(host_column).alias("host"), measures.alias("m")
    ).select("doc_id", "host", "m.*")
    facts = stored(facts.withColumns({name: F.expr(rule) for name, rule in RULES.items()}), "host-rules")
    rejected = host_verdicts(facts, max_rate).filter("host_rejected").select("host", "host_rejected")
    own = F.greatest(*[F.col(r) for r in OWN_RULES])
    return (
        facts.join(rejected, "host", "left")
        .withColumn("host_rejected", F.coalesce("host_rejected", F.lit(False)))
        .withColumn("base_failed", own)
        .withColumn("kept", ~own & ~F.col("host_rejected"))
    )
