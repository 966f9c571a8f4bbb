"""Packing documents into training sequences with the same source mixture in every window."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.bpe import encode_texts, merged_by_ranks, vocabulary
from kirana.llm.shared import map_batches, read_table, small_batches, stored

#: Target shares count in billionths.
SHARE_UNITS = 10**9


def source_queues(documents: DataFrame, rank_file: str, end_id: int) -> DataFrame:
    """Tokenise every document and line it up in its source's queue.

    A row says how many tokens of its source the same partition (``part``)
    holds before it; partitions follow each other in a queue, so the place in
    the whole queue needs only the partitions' totals.
    """
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged, size = merged_by_ranks(rank_file), len(vocabulary(rank_file)[1])
        width = np.dtype("<u2" if size <= 1 << 16 and end_id < 1 << 16 else "<u4")
        part, queued = TaskContext.get().partitionId(), {}
        for batch in small_batches(batches, "text"):
            ids, counts = encode_texts([t or "" for t in batch.column(2).to_pylist()], merged)
            ids, packed, before, at = ids.astype(width), [], [], 0
            end = np.array([end_id], dtype=width).tobytes()
            for source, n in zip(batch.column(1).to_pylist(), counts.tolist()):
                packed.append(ids[at:at + n].tobytes() + end)
                before.append(queued.get(source, 0))
                queued[source] = before[-1] + n + 1
                at += n
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([part] * len(packed), pa.int32()),
                 pa.array(before, pa.int64()), pa.array(counts + 1, pa.int64()),
                 pa.array(packed, pa.binary())],
                ["doc_id", "source", "part", "before", "doc_tokens", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents, tokenise, f"doc_id {kind}, source string, part int, before long, "
                                            "doc_tokens long, ids binary")


class Turns:
    """How far queues have got that send tokens by fixed weights until each runs dry.

    At time ``t`` a queue has sent ``weight * t`` tokens, or all it had.  When
    a queue runs dry the others share its place by their own weights.
    """

    def __init__(self, totals: list[int], weights: list[int]):
        self.totals, self.weights, self.tokens = totals, weights, sum(totals)
        self.order = sorted(range(len(totals)), key=lambda i: Fraction(totals[i], weights[i]))
        self.dry, self.active = [0], [sum(weights)]  # tokens of dry queues, and weights of the others, by their number
        for i in self.order:
            self.dry.append(self.dry[-1] + totals[i])
            self.active.append(self.active[-1] - weights[i])
        self.dry_times = [totals[i] / weights[i] for i in self.order]

    def sent(self, tokens: int) -> list[int]:
        """Whole tokens that each queue has sent when so many have been sent in all."""
        def ran_dry(n: int) -> bool:
            i = self.order[n]
            return (tokens - self.dry[n]) * self.weights[i] >= self.active[n] * self.totals[i]

        n = bisect_left(range(len(self.order)), True, key=lambda n: not ran_dry(n))
        out = self.totals.copy()
        for i in self.order[n:]:
            out[i] = self.weights[i] * (tokens - self.dry[n]) // self.active[n]
        return out

    def sent_in_all(self, queue: int, tokens: int) -> float:
        """About how many tokens have been sent in all when a queue has sent so many."""
        time = tokens / self.weights[queue]
        n = bisect_left(self.dry_times, time)
        return self.dry[n] + self.active[n] * time


class Mixture:
    """Deficit round-robin over the source queues, in closed form.

    In every window each queue may send its share of the window's tokens: its
    target share, or the corpus's own.  The share is rarely whole, so what a
    queue could not send is its deficit and adds to the next window's turn:
    after ``w`` windows it has sent the whole part of ``w`` shares.  That makes
    the position of any token in the output a sum over the sources, with no
    pass over earlier documents.  Queues without a target follow when all
    others have run dry.
    """

    def __init__(self, totals: list[int], window_tokens: int, sequence_tokens: int, targets: list[float] | None = None):
        self.size, self.window, self.tokens, self.known = sequence_tokens, window_tokens, sum(totals), {}
        self.windows = max(1, -(-self.tokens // window_tokens))
        weights = totals if targets is None else [round(share * SHARE_UNITS) for share in targets]
        first = [i for i, weight in enumerate(weights) if weight > 0]
        last = [i for i, weight in enumerate(weights) if weight <= 0]
        self.groups = [(queues, Turns([totals[i] for i in queues], [by[i] for i in queues]))
                       for queues, by in ((first, weights), (last, totals)) if queues]
        tail = self.tokens % sequence_tokens
        # the last tokens fill sequences whose lengths are powers of two, which need no padding
        sizes = [1 << b for b in range(tail.bit_length() - 1, -1, -1) if tail >> b & 1]
        self.tail_starts = self.tokens - tail + np.cumsum([0, *sizes[:-1]]) if tail else np.zeros(0, np.int64)

    def sent(self, windows: int) -> np.ndarray:
        """Tokens each queue has sent after so many windows."""
        if windows not in self.known:
            if len(self.known) >= 4096:
                self.known.clear()
            out = np.zeros(sum(len(queues) for queues, _ in self.groups), dtype=np.int64)
            tokens = min(windows * self.window, self.tokens)
            for queues, turns in self.groups:
                out[queues] = turns.sent(min(tokens, turns.tokens))
                tokens = max(0, tokens - turns.tokens)
            self.known[windows] = out
        return self.known[windows]

    def _window(self, queue: int, start: int) -> int:
        """About the window in which a token of a queue is sent."""
        before = 0
        for queues, turns in self.groups:
            if queue in queues:
                place = before + turns.sent_in_all(queues.index(queue), start)
                return min(self.windows - 1, int(place / self.window))
            before += turns.tokens
        raise KeyError(queue)

    def pieces(self, queue: int, start: int, length: int) -> list[tuple[int, int, int, int]]:
        """``(start in the document, length, sequence, offset)`` of a document at ``start`` of its queue."""
        out, done = [], 0
        window = self._window(queue, start)
        while done < length:
            sent, after = self.sent(window), self.sent(window + 1)
            if after[queue] <= start + done:
                window += 1
                continue
            if sent[queue] > start + done:
                window -= 1
                continue
            place = int(sent.sum() + (after - sent)[:queue].sum() + start + done - sent[queue])
            turn = min(length - done, int(after[queue]) - start - done)
            while turn:
                sequence, offset, room = self._sequence(place)
                n = min(turn, room)
                out.append((done, n, sequence, offset))
                done, place, turn = done + n, place + n, turn - n
        return out

    def _sequence(self, place: int) -> tuple[int, int, int]:
        """Sequence, offset and tokens left there at a place of the output."""
        full = self.tokens // self.size
        if place < full * self.size:
            return place // self.size, place % self.size, self.size - place % self.size
        k = int(np.searchsorted(self.tail_starts, place, side="right")) - 1
        end = int(self.tail_starts[k + 1]) if k + 1 < len(self.tail_starts) else self.tokens
        return full + k, place - int(self.tail_starts[k]), end - place


def pack_documents(documents: DataFrame, rank_file: str, sequence_tokens: int = 2048,
                   window_sequences: int = 64, end_id: int = 1,
                   targets: Mapping[str | None, float] | None = None) -> DataFrame:
    """Every document's tokens, each followed by ``end_id``, laid out in full sequences.

    ``targets`` gives sources their proportions of the tokens in every window
    of ``window_sequences``; by default each has its own share of the corpus.
    All tokens are packed exactly once: when a source runs dry the others keep
    their proportions to each other, and sources without a target come last.
    Documents are cut only where a sequence, or their source's turn in a
    window, ends.  Returns one row per piece with the CRC-32 of its ids.

    Null and empty texts are the end id alone; a null source is a queue of its
    own; rows with null or repeated ids are packed one by one; other columns
    are ignored.  An empty table gives no pieces.  The driver holds one number
    per source.
    """
    rows = documents.select("doc_id", F.col("source").cast("string"), F.col("text"))
    queued = stored(source_queues(rows, rank_file, end_id), "queued-tokens")
    parts = queued.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(parts.select(F.col("source").alias("queue"), F.col("part").alias("queue_part"), "tokens",
                                 F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start")),
                    "queue-starts")
    totals = starts.groupBy("queue").agg(F.sum("tokens").alias("tokens")).orderBy("queue").collect()
    number = {row.queue: i for i, row in enumerate(totals)}
    mixture = Mixture([row.tokens for row in totals], sequence_tokens * window_sequences, sequence_tokens,
                      None if targets is None else [targets.get(row.queue, 0.0) for row in totals])

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch, rows = whole.slice(at, 1000), []
                for doc, source, start, tokens, ids in zip(*(c.to_pylist() for c in batch.columns)):
                    ids = np.frombuffer(ids, dtype="<u2" if len(ids) == 2 * tokens else "<u4").astype("<u4")
                    rows += [(doc, a, n, zlib.crc32(ids[a:a + n]), tokens, sequence, offset)
                             for a, n, sequence, offset in mixture.pieces(number[source], start, tokens)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [batch.schema.field(0).type] + [pa.int64()] * 6)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    placed = (queued.join(starts, F.col("source").eqNullSafe(F.col("queue")) & (F.col("part") == F.col("queue_part")))
              .select("doc_id", "source", (F.col("part_start") + F.col("before")).alias("start"), "doc_tokens", "ids"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(placed, lay_out, f"doc_id {kind}, start long, length long, ids_crc32 long, "
                                        "doc_tokens long, sequence_id long, offset long")


def pack_stage(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents packed into sequences of 2048 tokens with the vocabulary that TOKENIZER_DIR holds."""
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences."""
    return pack_stage(spark, read_table(spark, folder, "documents"), folder)
