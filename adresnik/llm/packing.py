"""Token sequences of fixed length in which every source has its share.

Documents are spread evenly over lanes, each with its part of every source. A lane keeps one queue of
tokens per source and fills window after window by deficit round-robin: before each window a source
is credited its share of the whole corpus, and it pays with the tokens it puts in. What it could not place, or placed
too much of, carries over to the next window. The tokens that no longer fill a window, and the credits
left, go on to a second round that packs the ends of many lanes in the same way.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adresnik.llm.storage import spread, stored
from adresnik.llm.words import NOT_ALPHANUMERIC, WHITESPACE, Texts, chunks, runs

WINDOW = 4096
#: Characters of text in one lane, and lanes whose ends are packed together.
LANE_CHARS = 8_000_000
LANES_PER_END = 1024
LANES_PER_TASK = 8
SPECIAL = b"<|"
SEPARATOR = "<|endoftext|>"
WORD_END = "</w>"
REMEMBERED_PARTS = 500_000

ALPHANUMERIC = ~NOT_ALPHANUMERIC & (np.arange(256) < 128)
PUNCTUATION = NOT_ALPHANUMERIC & ~WHITESPACE & (np.arange(256) > 0x20) & (np.arange(256) != ord("'")) & (np.arange(256) != 0x7F)


def part_breaks(data: np.ndarray) -> np.ndarray:
    """Bytes between a letter or digit and ASCII punctuation, in either order.

    The tokenizer never joins the two, except for an apostrophe, which is therefore no punctuation
    here. Letters are those of ASCII and the accented ones from U+00C0 to U+00FF.
    """
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    ends_letter = ALPHANUMERIC[data] | accented
    starts_letter = ALPHANUMERIC[data]
    starts_letter[:-1] |= accented[1:]
    mark, out = PUNCTUATION[data], np.zeros(len(data), bool)
    out[1:] = (ends_letter[:-1] & mark[1:]) | (mark[:-1] & starts_letter[1:])
    return out


class WordTokenizer:
    """Token ids of texts whose tokenizer ignores case and never joins characters across white space.

    Each different part of a word is tokenized once and remembered. Parts live in two generations:
    when the younger one is full it becomes the older one, whose parts not used since are forgotten.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_PARTS):
        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self.tokenizer.token_to_id(SEPARATOR)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.remembered = remembered
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def learn(self, parts: list[bytes]) -> None:
        """Tokenize parts and remember their ids as little-endian 32-bit numbers."""
        spelled = [(w, w.decode()) for w in parts]
        letters = [x for x in spelled if x[1].isalpha()]
        others = [x for x in spelled if not x[1].isalpha()]
        for at in range(0, len(letters), 2000):
            some = letters[at : at + 2000]
            ids = self.ids(" ".join([w for _, w in some]))
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):  # so each part has exactly one last token
                self.remember(some, ids, np.append(0, ends[:-1]), ends)
            else:
                others += some
        for word, text in (x for x in others if SPECIAL in x[0]):
            self.young[word] = self.ids(text).tobytes()
        plain = [x for x in others if SPECIAL not in x[0]]
        for at in range(0, len(plain), 2000):
            some = plain[at : at + 2000]
            ids = np.append(self.ids(SEPARATOR.join([w for _, w in some])), np.uint32(self.separator))
            ends = np.flatnonzero(ids == self.separator)
            self.remember(some, ids, np.append(0, ends[:-1] + 1), ends)

    def ids(self, text: str) -> np.ndarray:
        [encoded] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, "<u4")

    def remember(self, parts: list[tuple[bytes, str]], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data = ids.tobytes()
        self.young.update([(w, data[a:b]) for (w, _), a, b in zip(parts, (4 * starts).tolist(), (4 * ends).tolist())])

    def encode(self, texts: Texts, end: int) -> list[np.ndarray]:
        """The ids of each text, followed by the id ``end``."""
        if SPECIAL in texts.data.tobytes():  # special tokens count with their case and as a whole
            parts = runs(texts, WHITESPACE)
        else:
            parts = runs(texts.lowered(), WHITESPACE, part_breaks(texts.data))
        different = parts.distinct.to_pylist()
        if len(self.young) + len(different) > self.remembered:
            self.young, self.old = {}, self.young
        young, old = self.young, self.old
        missing = [w for w in different if w not in young]
        young.update([(w, old[w]) for w in missing if w in old])
        self.learn([w for w in missing if w not in old])
        found = [young[w] for w in different] + [np.array([end], "<u4").tobytes()]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        codes = np.insert(parts.codes, parts.first[1:], len(different))
        flat, begins = np.frombuffer(b"".join(found), "<u4"), np.cumsum(lengths) - lengths
        sizes = lengths[codes]
        ends = np.cumsum(sizes)
        tokens = flat[np.repeat(begins[codes] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = ends[parts.first[1:] + np.arange(len(texts))]
        return np.split(tokens, bounds[:-1])


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer for a file, kept between tasks together with what it remembers."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


@dataclass
class Piece:
    """Consecutive tokens of one document, ``start`` tokens after its beginning."""

    document: int
    start: int
    tokens: np.ndarray


class Queue:
    """Pieces of one source, taken from the front and cut where a window ends."""

    def __init__(self, pieces: list[Piece]):
        self.pieces, self.at, self.used = pieces, 0, 0
        self.left = sum(len(p.tokens) for p in pieces)

    def take(self, count: int) -> Iterator[Piece]:
        self.left -= count
        while count:
            piece = self.pieces[self.at]
            part = piece.tokens[self.used : self.used + count]
            yield Piece(piece.document, piece.start + self.used, part)
            count -= len(part)
            self.used += len(part)
            if self.used == len(piece.tokens):
                self.at, self.used = self.at + 1, 0


def fill_window(size: int, left: np.ndarray, weights: np.ndarray, credit: np.ndarray) -> np.ndarray:
    """How many tokens each queue puts into a window of ``size``; updates the credits.

    Queues that have tokens are credited in proportion to their weights and pay their whole credited
    tokens. What rounding or an empty queue leaves open is evened out in the order of the credits.
    """
    live = left > 0
    share = weights * live
    credit += size * (share / share.sum() if share.sum() > 0 else live / live.sum())
    taken = np.clip(np.floor(credit), 0, left).astype(np.int64)
    while missing := int(size - taken.sum()):
        sign, room = (1, left - taken) if missing > 0 else (-1, taken)
        able = np.flatnonzero(room > 0)
        able = able[np.argsort(-sign * (credit - taken)[able], kind="stable")][: abs(missing)]
        taken[able] += sign * np.minimum(max(1, abs(missing) // len(able)), room[able])
    credit -= taken
    return taken


def pack(
    queues: dict[str | None, list[Piece]], shares: dict[str | None, float], credits: dict[str | None, float],
    window: int, last: bool,
) -> Iterator[tuple[int, int, str | None, Piece, float]]:
    """(sequence, offset, source, piece, credit left) of every piece, in order.

    Only whole windows are filled; the rest follows as sequence -1, or, in the last round, in sequences
    of a power of two.
    """
    names = sorted(queues, key=lambda s: (s is None, s or ""))
    waiting = [Queue(queues[n]) for n in names]
    left = np.array([q.left for q in waiting], np.int64)
    weights = np.array([shares.get(n, 0.0) for n in names])
    credit = np.array([credits.get(n, 0.0) for n in names])
    sequence = 0
    while left.sum() > 0:
        whole = left.sum() >= window
        if not whole and not last:
            for name, queue, rest in zip(names, waiting, credit):
                for piece in queue.take(queue.left):
                    yield -1, 0, name, piece, float(rest)
            return
        size = window if whole else 1 << int(left.sum()).bit_length() - 1
        taken, offset = fill_window(size, left, weights, credit), 0
        for name, queue, count in zip(names, waiting, taken):
            for piece in queue.take(int(count)):
                yield sequence, offset, name, piece, 0.0
                offset += len(piece.tokens)
        left -= taken
        sequence += 1


COLUMNS = """source string, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, credit double, tokens binary, lane bigint, weight double"""


def packed_table(
    group: int, packed: Iterator[tuple[int, int, str | None, Piece, float]], ids: pa.Array, doc_tokens: np.ndarray,
    shares: dict[str | None, float],
) -> pa.Table:
    """Packed pieces as rows. Pieces that fill no window yet have no sequence, and keep their tokens."""
    rows = [
        (source, p.start, len(p.tokens), zlib.crc32(data), int(doc_tokens[p.document]),
         (group << 32) + sequence if sequence >= 0 else None, offset, credit, data if sequence < 0 else None, group,
         float(shares.get(source, 0.0)), p.document)
        for sequence, offset, source, p, credit in packed
        for data in [p.tokens.astype("<u4").tobytes()]
    ]
    columns = list(zip(*rows)) or [[]] * 12
    kinds = [pa.string(), *[pa.int64()] * 6, pa.float64(), pa.binary(), pa.int64(), pa.float64()]
    names = ["source", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "credit", "tokens", "lane", "weight"]
    documents = ids.take(pa.array(columns[-1], pa.int64()))
    return pa.table([documents, *[pa.array(c, k) for c, k in zip(columns, kinds)]], ["doc_id", *names])


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, shares: dict[str, float] | None = None, window: int = WINDOW,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """Every document's tokens, cut into pieces, and each piece's place in a sequence.

    Sequences hold ``window`` tokens; only the last ones of the corpus are shorter, and their lengths
    are powers of two, so nothing is padded. Each source gets its part of every window: the one in
    ``shares``, or else its part of the whole corpus: its bytes there, times the tokens that a byte of it
    makes in the lane. Sources that run out in a lane leave their part to the others.
    A null or empty text is the ``end_id`` alone. Documents without a source form a source of their
    own. Repeated rows are packed as often as they occur.
    """
    text_bytes = F.coalesce(F.octet_length(text_column), F.lit(0)) + 1  # the last one stands for the text's end
    sources = stored(
        documents.groupBy(F.col(source_column).cast("string").alias("known_source")).agg(F.sum(text_bytes).alias("corpus_bytes")),
        "source-sizes",
    )
    lanes = -(-(sources.agg(F.sum("corpus_bytes")).first()[0] or 0) // LANE_CHARS) or 1
    id_type = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(source_column).cast("string").alias("source")
    ).withColumn("lane", F.pmod(F.xxhash64("doc_id", "text"), F.lit(lanes)))
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("known_source"))).drop("known_source")

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.combine_chunks()
        tokenizer, tokens = word_tokenizer(tokenizer_path), []
        for chunk in chunks(lane["text"].combine_chunks()):
            tokens += tokenizer.encode(chunk, end_id)
        queues, own_bytes, corpus_bytes = defaultdict(list), defaultdict(int), {}
        text_bytes = pc.fill_null(pc.binary_length(lane["text"]), 0).to_pylist()
        for i, (source, ids, own, whole) in enumerate(zip(lane["source"].to_pylist(), tokens, text_bytes, lane["corpus_bytes"].to_pylist())):
            queues[source].append(Piece(i, 0, ids))
            own_bytes[source] += own + 1
            corpus_bytes[source] = whole
        weights = shares or {s: corpus_bytes[s] * sum(len(p.tokens) for p in q) / own_bytes[s] for s, q in queues.items()}
        packed = pack(queues, weights, {}, window, last=False)
        return packed_table(
            lane["lane"][0].as_py(), packed, lane["doc_id"].combine_chunks(), np.array([len(t) for t in tokens]), weights
        )

    def pack_ends(ends: pa.Table) -> pa.Table:
        ends = ends.combine_chunks().sort_by([("lane", "ascending"), ("source", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])
        queues, credits, weights, seen = defaultdict(list), defaultdict(float), {}, set()
        columns = [ends[c].to_pylist() for c in ("lane", "source", "start", "tokens", "credit", "weight")]
        for i, (lane, source, start, tokens, credit, weight) in enumerate(zip(*columns)):
            weights[source] = weight
            queues[source].append(Piece(i, start, np.frombuffer(tokens, "<u4")))
            credits[source] += credit if (lane, source) not in seen else 0.0
            seen.add((lane, source))
        packed = pack(queues, weights, credits, window, last=True)
        return packed_table(
            lanes + ends["end"][0].as_py(), packed, ends["doc_id"].combine_chunks(), ends["doc_tokens"].to_numpy(), weights
        )

    schema = f"doc_id {id_type}, {COLUMNS}"
    pieces = stored(spread(rows, "lane", lanes, LANES_PER_TASK).groupBy("lane").applyInArrow(pack_lane, schema), "packed-lanes")
    ends = pieces.filter("sequence_id IS NULL").withColumn("end", F.floor(F.col("lane") / LANES_PER_END))
    packed = pieces.filter("sequence_id IS NOT NULL").unionByName(ends.groupBy("end").applyInArrow(pack_ends, schema))
    return packed.drop("credit", "tokens", "lane", "weight")
