"""Byte-level BPE: texts to token ids with byte offsets, and back.

Pre-tokens are found for a whole batch of texts at once.  Every code point
gets a class from a lookup table; nearly all boundaries follow from the
classes of a character and its neighbours.  What follows a contraction
("it's" + "land") depends on state, which a small automaton keeps: each
character is a function on four states, and an associative scan composes the
functions by doubling until every prefix has a fixed outcome.  The distinct
slices between boundaries are merged once each and cached.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.shared import list_array, map_batches, read_table, slice_hashes, small_batches

#: How the published vocabularies split text before merging; used to merge single slices.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space by the Unicode property of that name (ranges of code points).
WHITE = ((0x9, 0xD), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
         (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000))
END, LETTER, NUMBER, OTHER, SPACE = range(5)

#: States before a character: in a plain run, one or two letters of a contraction left, contraction just closed.
RUN, ONE_LEFT, TWO_LEFT, CLOSED = range(4)


def _function(*outcomes: int) -> int:
    """A function on the four states as one byte: two bits for each state's outcome."""
    return sum(to << 2 * state for state, to in enumerate(outcomes))


PLAIN, OPENS_ONE, OPENS_TWO = (_function(*[to] * 4) for to in (RUN, ONE_LEFT, TWO_LEFT))
LETTER_STEP = _function(RUN, CLOSED, ONE_LEFT, RUN)


@lru_cache(1)
def _then() -> np.ndarray:
    """``table[f * 256 + g]``: first ``f``, then ``g``."""
    f, g = np.divmod(np.arange(1 << 16), 256)
    return sum(((g >> 2 * ((f >> 2 * s) & 3)) & 3) << 2 * s for s in range(4)).astype(np.uint8)


@lru_cache(1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)),
                        dtype=np.uint8, count=0x110000)
    for first, last in WHITE:
        table[first:last + 1] = SPACE
    return table


def _shifted(values: np.ndarray, by: int, fill: int) -> np.ndarray:
    """The value ``by`` places further on (back, if negative) for every place."""
    out = np.full_like(values, fill)
    if by > 0:
        out[:-by] = values[by:]
    else:
        out[-by:] = values[:by]
    return out


def boundaries(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where pre-tokens start in concatenated texts; ``firsts`` are the starts of non-empty texts."""
    if not len(codes):
        return np.zeros(0, dtype=np.int64)
    kind = _classes()[codes]
    before, after = _shifted(kind, -1, END), _shifted(kind, 1, END)
    before[firsts], after[firsts[1:] - 1] = END, END
    joins = _shifted(codes, -1, 0) == 0x20  # a single space belongs to what follows it
    joins[firsts] = False

    # contractions: 's 't 'm 'd and 're 've 'll, where the apostrophe starts a pre-token
    quotes = np.flatnonzero((codes == ord("'")) & (before != OTHER) & ~joins & (after == LETTER))
    step = np.where(kind == LETTER, LETTER_STEP, PLAIN).astype(np.uint8)
    if len(quotes):
        end = len(codes)
        one = codes[quotes + 1]
        two = np.where(after[quotes + 1] == LETTER, codes[np.minimum(quotes + 2, end - 1)], 0)
        step[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = OPENS_ONE
        pair = np.zeros(len(quotes), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            pair |= (one == ord(a)) & (two == ord(b))
        step[quotes[pair]] = OPENS_TWO

    # prefix composition by doubling; letters settle any state after four steps
    then, reach = _then(), 1
    fixed = np.zeros(256, dtype=bool)
    fixed[[_function(*[s] * 4) for s in range(4)]] = True
    while reach < len(step) and not fixed[step[reach:]].all():
        step[reach:] = then[step[:-reach].astype(np.uint16) * 256 + step[reach:]]
        reach *= 2
    state = _shifted(step & 3, -1, RUN)

    start = np.where(kind == SPACE, (before != SPACE) | ((after != SPACE) & (after != END)),
                     (before != kind) & ~joins)
    letters = kind == LETTER
    start[letters & (state == CLOSED)] = True
    start[letters & ((state == ONE_LEFT) | (state == TWO_LEFT))] = False
    start[firsts] = True
    return np.flatnonzero(start)


class Merged(dict):
    """Pre-token to the bytes of its ids (unsigned 32-bit), merged on first use.

    ``merge`` gives the ids of one slice.  The cache starts anew when full,
    so a long run over many languages keeps its memory bounded.
    """

    def __init__(self, merge: Callable[[str], list[int]], limit: int = 1_000_000):
        self.merge, self.limit = merge, limit

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = array("I", self.merge(piece)).tobytes()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


def _distinct_slices(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of every distinct slice, and for every slice which of them it equals (by 64-bit hashes)."""
    keys = slice_hashes(codes, starts)
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    which = np.empty(len(keys), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def encode_texts(texts: list[str], merged: Merged) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in one array, and each text's number of ids."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    ends = np.cumsum(sizes)
    whole = "".join(texts)
    if not whole:
        return np.zeros(0, dtype="<u4"), np.zeros(len(texts), dtype=np.int64)
    codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    starts = boundaries(codes, (ends - sizes)[sizes > 0])
    places, which = _distinct_slices(codes, starts)
    stops = np.append(starts[1:], len(codes))
    parts = [merged[whole[a:b]] for a, b in zip(starts[places].tolist(), stops[places].tolist())]
    counts = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
    firsts = np.cumsum(counts) - counts
    # every slice takes the ids of the distinct slice it equals
    totals = np.append(0, np.cumsum(counts[which]))
    source = np.repeat(firsts[which] - totals[:-1], counts[which]) + np.arange(totals[-1])
    at = totals[np.searchsorted(starts, np.append(0, ends))]
    return np.frombuffer(b"".join(parts), dtype="<u4")[source], np.diff(at)


@lru_cache(2)
def vocabulary(rank_file: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens' bytes one after another, and each token's start and length there."""
    with open(rank_file, "rb") as lines:
        tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    lengths = np.fromiter(map(len, ordered), dtype=np.int64)
    return np.frombuffer(b"".join(ordered), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


@lru_cache(2)
def merged_by_ranks(rank_file: str) -> Merged:
    import tiktoken
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return Merged(tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                    special_tokens={}).encode_ordinary)


def _encoded(batches: Iterator[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    merged, lengths = merged_by_ranks(rank_file), vocabulary(rank_file)[2]
    for batch in small_batches(batches, "text", 2 << 20):
        ids, counts = encode_texts([t or "" for t in batch.column(1).to_pylist()], merged)
        sizes = lengths[ids]
        offsets = np.cumsum(sizes) - sizes
        firsts = np.cumsum(counts) - counts
        offsets -= np.repeat(np.append(offsets, 0)[firsts], counts)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), list_array(ids.astype(np.int32), counts),
             list_array(offsets.astype(np.int32), counts)], ["doc_id", "ids", "offsets"])


def _decoded(batches: Iterator[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    tokens, starts, lengths = vocabulary(rank_file)
    for whole in batches:
        for at in range(0, whole.num_rows, 512):
            batch, texts = whole.slice(at, 512), []
            for ids, offsets in zip(batch["ids"], batch["offsets"]):
                ids = ids.values.to_numpy()
                sizes = lengths[ids]
                source = np.repeat(starts[ids] - offsets.values.to_numpy(), sizes)
                texts.append(tokens[source + np.arange(len(source))].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])


def _encoded_schema(documents: DataFrame) -> str:
    return f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids array<int>, offsets array<int>"


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids, offsets`` of every document: token ids and the byte each token starts at.

    ``rank_file`` (readable on every executor) lists base64 tokens with their
    ranks.  Null and empty texts have no tokens.  Rows stay as they are:
    repeated or null ids are encoded one by one, other columns are ignored.
    """
    return map_batches(documents.select("doc_id", "text"), lambda batches: _encoded(batches, rank_file),
                       _encoded_schema(documents))


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded``: each document's bytes, every token put at its offset."""
    return map_batches(encoded.select("doc_id", "ids", "offsets"), lambda batches: _decoded(batches, rank_file),
                       _encoded_schema(encoded) + ", decoded binary")


def round_trip(documents: DataFrame, rank_file: str) -> DataFrame:
    """:func:`encode_documents` and :func:`decode_documents` in one pass over the texts."""
    return map_batches(documents.select("doc_id", "text"),
                       lambda batches: _decoded(_encoded(batches, rank_file), rank_file),
                       _encoded_schema(documents) + ", decoded binary")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document, with digests of its ids and of the text decoded from them."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip(read_table(spark, folder, "documents"), rank_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
