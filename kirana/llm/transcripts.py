"""Chat transcripts: recover who speaks with a hidden Markov model, then render canonical turns."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.shared import key_groups, map_batches, read_table, stored

ROLES = ("system", "user", "assistant")
#: Names by which transcripts call the three speakers.
SPEAKERS = {"system": 0, "instructions": 0, "user": 1, "human": 1, "prompter": 1, "question": 1, "q": 1,
            "assistant": 2, "ai": 2, "bot": 2, "gpt": 2, "model": 2, "answer": 2, "a": 2}
MARKER = re.compile(r"(?im)^[ \t]*(?:#+[ ]*|<\|)?(" + "|".join(SPEAKERS) + r")(?:\|>|[ \t]*[:>])[ \t]*")
UNMARKED = 3
#: Line features beside the marker: length class (8), question or not, and whether the line opens the conversation.
FEATURES = 8 * 2 * 2


def parts_of(text: str, role: str | None) -> list[tuple[int, str]]:
    """A turn's text split at speaker markers: ``(marked role or UNMARKED, text)``."""
    marks = list(MARKER.finditer(text))
    first = SPEAKERS.get((role or "").strip().lower(), UNMARKED)
    head = text[:marks[0].start()] if marks else text
    out = [(first, head)] if head.strip() or not marks else []
    for mark, after in zip(marks, [*marks[1:], None]):
        out.append((SPEAKERS[mark[1].lower()], text[mark.end():after.start() if after else len(text)]))
    return out


def feature(text: str, opens: bool) -> int:
    return (min(7, len(text).bit_length() // 2) * 2 + text.rstrip().endswith("?")) * 2 + opens


class SpeakerModel:
    """Transition and emission log probabilities from counts, smoothed by one."""

    def __init__(self, moves: np.ndarray, seen: np.ndarray):
        self.moves = np.log((moves + 1) / (moves + 1).sum(axis=1, keepdims=True))  # row 3: the first speaker
        self.seen = np.log((seen + 1) / (seen + 1).sum(axis=1, keepdims=True))
        self.marked = np.log(np.where(np.eye(3, dtype=bool), 0.98, 0.01))  # a marker is nearly always right

    def roles(self, marks: list[int], features: list[int], opens: list[bool]) -> list[int]:
        """Viterbi: the most likely speaker of every part, in order."""
        score, back = np.zeros(3), []
        for mark, f, first in zip(marks, features, opens):
            step = score[:, None] + self.moves[:3]
            if first:
                step = np.broadcast_to(self.moves[3], (3, 3)) + score.max()
            back.append(step.argmax(axis=0))
            score = step.max(axis=0) + self.seen[:, f] + (self.marked[:, mark] if mark != UNMARKED else 0)
        path = [int(score.argmax())]
        for choice in reversed(back[1:]):
            path.append(int(choice[path[-1]]))
        return path[::-1]


def in_order(rows: DataFrame) -> DataFrame:
    """``rows`` with ``place``, their number within their conversation by turn, role and text.

    Ranges of rows are numbered side by side, so a conversation can span
    tasks; what it has in earlier ranges is added from one row per range.
    """
    order = ["no_conv", "conv", "at", "role", "text"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("no_conv", "conv")], axis=1)
            new = np.append(tuple(keys[0]) != last, (keys[1:] != keys[:-1]).any(axis=1))
            at = np.arange(len(keys))
            nth = at - np.maximum.accumulate(np.where(new, at, 0)) + np.where(np.cumsum(new) == 0, seen, 0)
            last, seen = tuple(keys[-1]), int(nth[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([part] * len(keys), pa.int32()), pa.array(nth, pa.int64())],
                                             [*batch.schema.names, "part", "nth"])

    # equal rows are interchangeable, so any number may part them
    dealt = (rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order, "tie")
             .sortWithinPartitions(*order).drop("tie"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    numbered = stored(map_batches(dealt, number, f"{kinds}, part int, nth long"), "ordered-turns")
    ends = numbered.groupBy("part").agg(F.min(F.struct("no_conv", "conv")).alias("first"),
                                        F.max(F.struct("no_conv", "conv", "nth")).alias("last")).orderBy("part").collect()
    earlier, open_key, count = [], None, 0
    for row in ends:
        first, last = tuple(row.first), tuple(row.last)[:2]
        before = count if first == open_key else 0
        if before:
            earlier.append((row.part, *first, before))
        open_key, count = last, row.last.nth + 1 + (before if first == last else 0)
    before = rows.sparkSession.createDataFrame(earlier, "part int, no_conv boolean, conv long, before long")
    return (numbered.join(F.broadcast(before), ["part", "no_conv", "conv"], "left")
            .withColumn("place", F.col("nth") + F.coalesce("before", F.lit(0))).drop("part", "nth", "before"))


def parse_transcripts(turns: DataFrame, chunk: int = 512, context: int = 64) -> DataFrame:
    """``conv_id, turn, part, role, rendered``: every turn with its speaker, in canonical form.

    ``turns`` has ``conv_id, turn, role, text``.  The role column and markers
    in the text ("User:", "### Assistant:") are evidence, not truth; turns
    without either get their speaker from the order of speakers and the look
    of the lines, both learnt from the marked turns.  A text with several
    markers gives several parts.

    Long conversations are decoded in chunks of rows, each with ``context``
    rows of its neighbours around it, beyond which a speaker no longer
    depends on the rest; so no conversation has to fit one task.  Null texts
    are empty turns; a null turn number comes first; turns with equal numbers are ordered by
    role and text; a null conversation is one conversation.  Other columns are ignored.
    """
    place, home = F.col("place"), F.floor(F.col("place") / chunk)
    near = F.array_compact(F.array(home, F.when((home > 0) & (place % chunk < context), home - 1), F.when(place % chunk >= chunk - context, home + 1)))
    rows = (in_order(turns.select("conv_id", "turn", F.col("role").cast("string"), F.coalesce("text", F.lit("")).alias("text"),
                         F.coalesce(F.col("conv_id").cast("long"), F.lit(-1)).alias("conv"),
                         F.col("conv_id").isNull().alias("no_conv"), F.col("turn").cast("long").alias("at")))
            .withColumn("home", home).withColumn("chunk", F.explode(near)))
    keys = ["conv", "no_conv", "chunk"]
    placed = rows.repartition(*keys).sortWithinPartitions(*keys, "place")

    def parts(group: pa.Table) -> list[tuple]:
        """``(row, part, mark, text, feature, opens)`` of the rows of a chunk."""
        out, opens = [], True
        for i, (role, text, place) in enumerate(zip(*(group[c].to_pylist() for c in ("role", "text", "place")))):
            for n, (mark, piece) in enumerate(parts_of(text, role)):
                first = opens and place == 0
                out.append((i, n, mark, piece, feature(piece, first), first))
                opens = False
        return out

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves, seen = np.zeros((4, 3), dtype=np.int64), np.zeros((3, FEATURES), dtype=np.int64)
        for group in key_groups(batches, keys):
            own = (group["home"].to_numpy() == group["chunk"].to_numpy()).tolist()
            before = UNMARKED
            for i, _, mark, _, f, first in parts(group):
                if own[i] and mark != UNMARKED:
                    seen[mark, f] += 1
                    if first or before != UNMARKED:
                        moves[3 if first else before, mark] += 1
                before = mark
        yield pa.RecordBatch.from_arrays([pa.array([moves.ravel().tolist()]), pa.array([seen.ravel().tolist()])], ["moves", "seen"])

    moves, seen = np.zeros((4, 3)), np.zeros((3, FEATURES))
    for row in map_batches(placed, count, "moves array<long>, seen array<long>").collect():
        moves += np.reshape(row.moves, moves.shape)
        seen += np.reshape(row.seen, seen.shape)
    model = SpeakerModel(moves, seen)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("row", pa.int64()), ("part", pa.int32()), ("role", pa.string()), ("rendered", pa.string())])
        for group in key_groups(batches, keys):
            found = parts(group)
            roles = model.roles([p[2] for p in found], [p[4] for p in found], [p[5] for p in found])
            own = (group["home"].to_numpy() == group["chunk"].to_numpy()).tolist()
            kept = [(i, n, ROLES[r], f"<|{ROLES[r]}|>\n{text.strip()}\n<|end|>")
                    for (i, n, _, text, _, _), r in zip(found, roles) if own[i]]
            if kept:
                out = pa.table([pa.array(c, t) for c, t in zip(zip(*kept), schema.types)], schema=schema)
                source = group.select(["conv_id", "turn"]).take(out["row"])
                yield from pa.table([*source.columns, *out.columns[1:]],
                                    names=["conv_id", "turn", "part", "role", "rendered"]).combine_chunks().to_batches()

    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}
    return map_batches(placed, decode, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, part int, role string, rendered string")


def canonical_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of every conversation with its recovered speaker, rendered for training."""
    return parse_transcripts(read_table(spark, folder, "conversations"))
