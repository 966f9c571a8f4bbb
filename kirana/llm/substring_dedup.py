"""Repeated passages: bytes covered by a long string that also starts somewhere else are cut.

Texts are cut into overlapping fragments at content-defined anchors, so that
equal strings always fall under the same anchor.  Fragments whose anchor
repeats meet in one partition, where a suffix order with common prefix
lengths is built column by column over all of them.  Under an anchor with very
many places, fragments are dealt out in parts and strings are compared by their
digests instead, so that no task needs all of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.shared import key_groups, list_array, map_batches, read_table, small_batches, stored

#: Bytes of an anchor; the wanted length must be larger.
GRAM = 100
#: Bits of the filter of repeated anchors that every task gets (16 MB).
FILTER_BITS = 1 << 27
FACTOR = 0x9E3779B97F4A7C15
#: Never part of UTF-8, so it can mark where a string begins.
BEGIN = 0xFF
#: Kinds of fragments: of an anchor with few places, of a crowded one, and further places of the latter.
FEW, CROWDED, FURTHER = range(3)


def anchored_runs(data: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(first, last, place, anchor)`` of the runs of string starts that share the anchor at a place.

    ``data`` is the texts' bytes one after another.  The anchor of a string of
    ``length`` bytes is its gram with the smallest hash, the first of equals;
    it depends on the string alone.
    """
    n = len(data)
    if n < length:
        return (np.zeros(0, dtype=np.int64),) * 4
    rng = np.random.default_rng(7)
    values = rng.integers(0, 1 << 63, 256, dtype=np.uint64)[data]
    powers = np.cumprod(np.full(n, FACTOR, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    inverse = np.cumprod(np.full(n - GRAM + 1, pow(FACTOR, -1, 1 << 64), dtype=np.uint64))
    gram = (sums[GRAM:] - sums[:-GRAM]) * inverse
    gram ^= gram >> np.uint64(32)
    gram *= np.uint64(0xD6E8FEB86659FD93)
    gram ^= gram >> np.uint64(32)
    place_bits = np.uint64(max(1, int(n).bit_length()))
    lowest = gram >> place_bits << place_bits | np.arange(len(gram), dtype=np.uint64)
    width, reach = length - GRAM + 1, 1
    while reach * 2 <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    rest = width - reach
    lowest = np.minimum(lowest[:len(lowest) - rest], lowest[rest:])
    place = (lowest & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)
    whole = text[:len(place)] == text[length - 1:]
    begins = whole.copy()
    begins[1:] &= ~whole[:-1] | (place[1:] != place[:-1]) | (text[1:len(place)] != text[:len(place) - 1])
    first = np.flatnonzero(begins)
    last = np.minimum(np.append(first[1:], n) - 1, ends[text[first]] - length)
    return first, last, place[first], gram[place[first]].view(np.int64)


def _common_prefixes(strings: list[bytes], most: int) -> np.ndarray:
    """How many bytes every string but the first shares with the one before it, up to ``most``."""
    sizes = np.minimum([len(s) for s in strings], most)
    table = np.frombuffer(b"".join(s[:most].ljust(most + 1, b"\0") for s in strings), dtype=np.uint8).reshape(-1, most + 1)
    differ = table[1:] != table[:-1]
    differ[:, most] = True
    return np.minimum(np.argmax(differ, axis=1), np.minimum(sizes[1:], sizes[:-1]))


def repeated_starts(strings: list[bytes], length: int, anchors: list[int] | None = None) -> np.ndarray:
    """Places in the joined strings where ``length`` bytes start that also start at another place.

    Suffixes of all strings are put in order together, the shortest first:
    each round puts one more symbol before every string's last suffix.  Where
    the longer suffix belongs follows from counting its first symbol in the
    Burrows-Wheeler transform, and its common prefix with its neighbours is
    one more than the smallest between their tails.  Each round reads and
    writes the order once from front to back.

    ``anchors`` are places in the strings, if wanted strings only start up to
    there and equal ones always at the same distance.  The suffixes from there
    on are sorted at once, and only what is before them needs rounds.
    """
    data = np.frombuffer(b"".join(strings), dtype=np.uint8)
    starts = np.cumsum([0, *map(len, strings)])[:-1]
    count = len(strings)
    sizes = np.array([len(s) for s in strings] if anchors is None else anchors, dtype=np.int64)
    tails = [s[size:] for s, size in zip(strings, sizes.tolist())]
    live, at = np.array(sorted(range(count), key=tails.__getitem__), dtype=np.int64), np.arange(count)
    common = np.zeros(count + 1, dtype=np.min_scalar_type(length))
    common[1:-1] = _common_prefixes([tails[i] for i in live.tolist()], length)
    source = (starts + sizes)[live].astype(np.int32)
    before = np.where(sizes > 0, data[np.maximum(starts + sizes - 1, 0)], BEGIN).astype(np.uint8)[live]
    for size in range(1, int(sizes.max(initial=0)) + 1):
        going = sizes[live] >= size
        live, at = live[going], at[going]
        order = np.argsort(before, kind="stable")
        rank = np.empty(len(order), dtype=np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        place, symbol = rank[at], before[at]

        def shared(low: np.ndarray, high: np.ndarray, same: np.ndarray) -> np.ndarray:
            """Common prefix of the new suffixes whose tails are at ``low`` and ``high``."""
            bounds = np.stack([np.where(same, low, 0) + 1, np.where(same, high, 1) + 1], axis=1).ravel()
            least = np.minimum.reduceat(common, np.minimum(bounds, len(common) - 1))[::2]
            return np.where(same, np.minimum(least.astype(np.int32) + 1, length), 0)

        previous, following = order[np.maximum(place - 1, 0)], order[np.minimum(place + 1, len(order) - 1)]
        with_previous = shared(previous, at, (place > 0) & (before[previous] == symbol))
        with_following = shared(at, following, (place + 1 < len(order)) & (before[following] == symbol))

        new = count + place
        old = np.ones(len(before) + len(new), dtype=bool)
        old[new] = False
        grown = []
        start = starts[live] + sizes[live] - size
        lead = np.where(sizes[live] > size, data[np.maximum(start - 1, 0)], BEGIN)
        for kept, added in ((before, lead), (source, start)):
            out = np.empty(len(old), dtype=kept.dtype)
            out[old], out[new] = kept, added
            grown.append(out)
        before, source = grown
        out = np.empty(len(old) + 1, dtype=common.dtype)
        out[:-1][old], out[-1] = common[:-1], 0
        out[new + 1] = with_following
        out[new] = with_previous
        common = out
        by_place = np.argsort(new)
        live, at = live[by_place], new[by_place]
    again = (common[:-1] >= length) | (common[1:] >= length)
    return np.sort(source[again])


def may_repeat(fragments: list[bytes], anchors: list[int], length: int) -> list[bool]:
    """Which fragments around one anchor can share a string of ``length`` bytes with another.

    Equal strings hold the anchor at the same offset.  For every offset there
    is a stretch around the anchor, a little shorter than the string, that
    lies inside it; fragments that share no such stretch share no string.
    """
    step = max(1, (length - GRAM) // 4)
    pieces = [[(o, fragment[at - o:at - o + length - step]) for o in range(0, length - GRAM + 1, step)
               if at >= o and at - o + length - step <= len(fragment)] for fragment, at in zip(fragments, anchors)]
    times = Counter(piece for own in pieces for piece in own)
    return [any(times[piece] > 1 for piece in own) for own in pieces]


def _runs_of(batch: pa.RecordBatch, length: int) -> tuple[bytes, np.ndarray, tuple]:
    texts = [(t or "").encode() for t in batch["text"].to_pylist()]
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    whole = b"".join(texts)
    return whole, sizes, anchored_runs(np.frombuffer(whole, dtype=np.uint8), sizes, length)


def _repeated_anchors(rows: DataFrame, length: int, crowd: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A bit for every hash value under which some anchor repeats, and the anchors with over ``crowd`` places.

    These come in order, with the number of parts of about ``crowd`` places that each is dealt out in.
    """
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 20):
            found, times = np.unique(_runs_of(batch, length)[2][3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times.astype(np.int32))], ["anchor", "times"])

    bit = F.col("anchor").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    filled = (map_batches(rows.select("text"), anchors, "anchor long, times int")
              .groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1")
              .groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"),
                   F.collect_list(F.when(F.col("times") > crowd, F.struct("anchor", "times"))).alias("crowded")))
    bits, crowded = np.zeros(FILTER_BITS // 8, dtype=np.uint8), []
    for row in filled.toLocalIterator():
        part = np.frombuffer(row.bits, dtype=np.uint8)
        bits[(row.bucket - 1) * len(part):row.bucket * len(part)] = part
        crowded += row.crowded
    anchors, times = np.array(sorted(crowded), dtype=np.int64).reshape(-1, 2).T
    return bits, anchors, times // crowd + 1


def _fragments(rows: DataFrame, repeated: np.ndarray, crowded: np.ndarray, parts: np.ndarray, length: int) -> DataFrame:
    """``kind, part, anchor, anchor_at, fragment, texts, starts``: fragments with repeated anchors and where they occur.

    A fragment of a crowded anchor names two places at most; if a batch has
    more, all of them are in a row of their own, which can go to any task.
    """
    shared = rows.sparkSession.sparkContext.broadcast((repeated, crowded, parts))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, crowded, parts = shared.value
        for batch in small_batches(batches, "text", 1 << 20):
            keys = batch["text_key"].to_numpy()
            whole, sizes, (first, last, at, anchor) = _runs_of(batch, length)
            bit = anchor & (FILTER_BITS - 1)
            hit = bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
            first, last, at, anchor = first[hit], last[hit], at[hit], anchor[hit]
            text = np.searchsorted(np.cumsum(sizes), first, side="right")
            place = first - (np.cumsum(sizes) - sizes)[text]
            number: dict[tuple[int, int, bytes], int] = {}
            group = np.fromiter((number.setdefault((k, p - a, whole[a:b + length]), len(number))
                                 for k, p, a, b in zip(anchor.tolist(), at.tolist(), first.tolist(), last.tolist())),
                                dtype=np.int64, count=len(first))
            order, times = np.argsort(group, kind="stable"), np.bincount(group, minlength=len(number))
            found = pa.RecordBatch.from_arrays(
                [pa.array([k for k, _, _ in number], pa.int64()), pa.array([p for _, p, _ in number], pa.int32()),
                 pa.array([f for _, _, f in number], pa.binary())], ["anchor", "anchor_at", "fragment"])
            own = found["anchor"].to_numpy()
            nearest = np.searchsorted(crowded, own)
            crowd = np.searchsorted(crowded, own, side="right") > nearest
            part = np.zeros(len(own), dtype=np.int32)
            for i in np.flatnonzero(crowd).tolist():
                part[i] = crc32(found["fragment"][i].as_py()) % parts[nearest[i]]
            more = crowd & (times > 2)
            nth = np.arange(len(order)) - np.repeat(np.cumsum(times) - times, times)
            for kind, chosen, places in ((np.where(crowd, CROWDED, FEW), np.ones(len(own), dtype=bool), ~np.repeat(more, times) | (nth < 2)),
                                         (np.full(len(own), FURTHER), more, np.repeat(more, times))):
                counts = np.bincount(group[order[places]], minlength=len(own))[chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kind[chosen].astype(np.int32)), pa.array(part[chosen]), *found.filter(pa.array(chosen)).columns,
                     list_array(keys[text][order[places]], counts), list_array(place[order[places]].astype(np.int32), counts)],
                    ["kind", "part", *found.schema.names, "texts", "starts"])

    return map_batches(rows.select("text_key", "text"), cut, "kind int, part int, anchor long, anchor_at int, "
                                                             "fragment binary, texts array<long>, starts array<int>")


class Piece(NamedTuple):
    """A fragment with its anchor's place in it and the places that have it, as arrays of texts and of starts in them."""
    fragment: bytes
    anchor_at: int
    texts: list[np.ndarray]
    starts: list[np.ndarray]

    @property
    def repeats(self) -> bool:
        return len(self.texts) > 1 or len(self.texts[0]) > 1


def _pieces(group: pa.Table) -> list[Piece]:
    """The different fragments of a group."""
    pieces: dict[bytes, Piece] = {}
    for batch in group.to_batches():
        texts, starts = batch["texts"], batch["starts"]
        keys, places = texts.values.to_numpy(), starts.values.to_numpy()
        for fragment, at, a, b, c, d in zip(batch["fragment"].to_pylist(), batch["anchor_at"].to_pylist(),
                                            *(ends for o in (texts.offsets.to_pylist(), starts.offsets.to_pylist()) for ends in (o, o[1:]))):
            piece = pieces.setdefault(fragment, Piece(fragment, at, [], []))
            piece.texts.append(keys[a:b])
            piece.starts.append(places[c:d])
    return list(pieces.values())


def _covered(fragments: DataFrame, length: int, collection_bytes: int = 1 << 18) -> DataFrame:
    """``text_key, start, stop`` of the bytes that repeated strings cover.

    Fragments of a crowded anchor are dealt out in parts.  Strings that repeat
    within a part are found there, as whole stretches; the others are counted
    by digest over all parts.
    """
    schema = pa.schema([("text_key", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()),
                        ("high", pa.int64()), ("low", pa.int64())])

    def spans(pieces: list[Piece], starts: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        """Places of repeated strings, as spans in every text that has the fragment."""
        texts, places, ranges, offset = [], [], [], 0
        for piece in pieces:
            size = len(piece.fragment)
            if piece.repeats:
                own = [(0, size)]
            else:
                found = starts[np.searchsorted(starts, offset):np.searchsorted(starts, offset + size)] - offset
                cuts = np.flatnonzero(np.diff(found) > 1)
                own = [(int(found[a]), int(found[b]) + length) for a, b in
                       zip([0, *(cuts + 1)], [*cuts, len(found) - 1])] if len(found) else []
            offset += size
            for span in own:
                texts += piece.texts
                places += piece.starts
                ranges += [span] * len(piece.texts)
        if texts:
            first, stop = np.repeat(np.array(ranges, dtype=np.int32), [len(t) for t in texts], axis=0).T
            place = np.concatenate(places)
            none = pa.nulls(len(place), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(texts)), pa.array(place + first), pa.array(place + stop),
                                              none, none], schema=schema)

    def strings(pieces: list[Piece]) -> Iterator[pa.RecordBatch]:
        """Spans of the strings that repeat here, and the digest of every different string, with its place if it has only one."""
        counts = np.array([len(p.fragment) - length + 1 for p in pieces])
        halves = np.frombuffer(b"".join(blake2b(p.fragment[i:i + length], digest_size=16).digest()
                                        for p, count in zip(pieces, counts.tolist()) for i in range(count)), dtype="<i8").reshape(-1, 2)
        nth = np.arange(len(halves)) - np.repeat(np.cumsum(counts) - counts, counts)
        order = np.lexsort(halves.T)
        new = np.append(True, (halves[order[1:]] != halves[order[:-1]]).any(axis=1))
        again = np.add.reduceat(np.repeat([1 + p.repeats for p in pieces], counts)[order], np.flatnonzero(new)) > 1
        repeated = np.empty(len(order), dtype=bool)
        repeated[order] = again[np.cumsum(new) - 1]
        sizes = counts + length - 1
        yield from spans(pieces, (np.repeat(np.cumsum(sizes) - sizes, counts) + nth)[repeated])
        one = order[new]
        text, first = (np.repeat([getattr(p, name)[0][0] for p in pieces], counts)[one] for name in ("texts", "starts"))
        first = (first + nth[one]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(text, mask=again), *(pa.array(c) for c in (
            first, first + np.int32(length), halves[one, 0], halves[one, 1]))], schema=schema)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, crowd = [], 0, []

        def ordered() -> Iterator[pa.RecordBatch]:
            return spans(held, repeated_starts([p.fragment for p in held], length, [p.anchor_at for p in held]))

        for group in key_groups(batches, ["kind", "key"]):
            found = _pieces(group)
            if group["kind"][0].as_py() == CROWDED:
                crowd += found
                if len(crowd) >= 1000:
                    yield from strings(crowd)
                    crowd = []
            elif all(p.repeats for p in found):
                yield from spans(found, None)  # every string here repeats with its whole fragment
            elif len(found) > 1:
                possible = may_repeat([p.fragment for p in found], [p.anchor_at for p in found], length)
                # whole repeats need no order of their own, but others may share part of them
                yield from spans([p for p, may in zip(found, possible) if not may and p.repeats], None)
                rest = [p for p, may in zip(found, possible) if may]
                if all(p.repeats for p in rest):
                    yield from spans(rest, None)
                    continue
                held += rest
                size += sum(len(p.fragment) for p in rest)
            if size >= collection_bytes:
                yield from ordered()
                held, size = [], 0
        if held:
            yield from ordered()
        if crowd:
            yield from strings(crowd)

    key = (F.when(F.col("kind") == FEW, F.col("anchor")).when(F.col("kind") == CROWDED, F.xxhash64("anchor", "part"))
           .otherwise(F.xxhash64("fragment", F.get("texts", F.lit(0)))))
    dealt = fragments.withColumn("key", key).repartition("kind", "key").sortWithinPartitions("kind", "key")
    found = stored(map_batches(dealt, find, "text_key long, start int, stop int, high long, low long"), "repeated-places")
    counted = found.where("high IS NOT NULL")
    repeated = stored(counted.groupBy("high", "low").agg(F.sum(F.when(F.col("text_key").isNull(), 2).otherwise(1)).alias("times"))
                      .where("times > 1").select("high", "low"), "repeated-strings")
    return (found.where("high IS NULL").select("text_key", "start", "stop")
            .unionByName(counted.where("text_key IS NOT NULL").join(repeated, ["high", "low"], "left_semi")
                         .select("text_key", "start", "stop")))


def without_repeats(documents: DataFrame, length: int = 200, crowd: int = 1000) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every document without its repeated bytes.

    A byte goes if any string of ``length`` bytes over it also starts anywhere
    else, in the same text too, at an overlapping place too; all strings are
    judged on the input, and none reaches over the end of a text.

    Strings whose anchor has over ``crowd`` places are compared by 128-bit
    digests, so a passage may be in any share of the documents.
    The filter of repeated anchors has a fixed size; when a corpus fills it,
    more fragments travel, with the same result.  Null texts count as empty;
    rows that repeat an id and text repeat each other's strings, so long ones
    lose everything; rows with null ids take part; other columns are ignored.
    """
    if length <= GRAM:
        raise ValueError(f"length must be over {GRAM} bytes")
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))
    fragments = _fragments(rows, *_repeated_anchors(rows, length, crowd), length)
    spans = (_covered(fragments, length).groupBy("text_key")
             .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))
             .select("text_key", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            out = []
            for doc, text, starts, stops in zip(*(c.to_pylist() for c in batch.columns)):
                data, kept, done, count = (text or "").encode(), [], 0, 0
                open_from = None
                for a, b in zip(starts or [], stops or []):
                    if open_from is None or a > done:
                        kept.append(data[done:a])
                        count, open_from, done = count + 1, a, b
                    done = max(done, b)
                kept.append(data[done:])
                rest = b"".join(kept)
                out.append((doc, len(data), len(data) - len(rest), count, rest))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.binary()])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(rows.join(stored(spans, "repeated-spans"), "text_key", "left").select("doc_id", "text", "starts", "stops"),
                       remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings of 200 bytes that occur elsewhere are cut, and a digest of the rest."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
