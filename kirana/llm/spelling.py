"""Spelling variants: words one edit apart, found by range searches in k-d trees over letter counts.

One edit changes few letter counts: a replaced letter takes one away and adds
another, an inserted one adds one.  So the words near a given one lie in a
small box of the space of letter counts, and a tree over that space leads to
them; only there are the letters themselves compared.  Words are runs of the
letters A to Z and À to ÿ, which have one byte each in Latin-1.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.shared import key_groups, map_batches, read_table, small_batches, stored

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: One run in so many loses a letter, as a slip of the pen would.
SLIPS = 97
#: Letters that a word may lose and gain on the way to a near one of the same length, or of one letter more.
SAME_LENGTH, ONE_LONGER = (1, 1), (0, 1)

#: A leaf (a number or the rows in it), or (letter, most of it on the left side, left, right).
Tree = int | np.ndarray | tuple


def _matrix(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(-1, length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each word (a row of bytes) has each letter: 26 plain ones, then those with accents."""
    place = np.where(letters < 0xC0, letters - ord("a"), letters - 0xC0 + len(UPPER)).astype(np.int64)
    width = len(UPPER) + 64
    flat = np.bincount((place + width * np.arange(len(letters))[:, None]).ravel(), minlength=width * len(letters))
    return flat.reshape(-1, width).astype(np.int32)


def split_space(counts: np.ndarray, most: int, rows: np.ndarray | None = None) -> Tree:
    """A tree whose leaves hold at most ``most`` rows each, or rows with equal letter counts."""
    rows = np.arange(len(counts)) if rows is None else rows
    own = counts[rows]
    letter = int(np.argmax(own.var(axis=0))) if len(rows) > most else 0
    value = own[:, letter]
    if len(rows) <= most or value.min() == value.max():
        return rows
    cut = min(int(np.median(value)), int(value.max()) - 1)
    return letter, cut, split_space(counts, most, rows[value <= cut]), split_space(counts, most, rows[value > cut])


def reached(tree: Tree, counts: np.ndarray, edit: tuple[int, int]) -> Iterator[tuple[int | np.ndarray, np.ndarray]]:
    """``(leaf, rows of counts)``: the leaves whose box each word can reach by the letters of one edit."""
    loss, gain = (np.full(len(counts), most) for most in edit)
    held = [(tree, np.arange(len(counts)), loss, gain, {})]
    while held:
        node, who, loss, gain, box = held.pop()
        if not len(who):
            continue
        if not isinstance(node, tuple):
            yield node, who
            continue
        letter, cut, left, right = node
        value = counts[who, letter]
        low, high = box.get(letter, (0, 1 << 30))
        # what the narrower box costs beyond what the wider one already did
        fewer = loss - np.maximum(value - cut, 0) + np.maximum(value - high, 0)
        more = gain - np.maximum(cut + 1 - value, 0) + np.maximum(low - value, 0)
        for child, losses, gains, side in ((left, fewer, gain, (low, cut)), (right, loss, more, (cut + 1, high))):
            going = (losses >= 0) & (gains >= 0)
            held.append((child, who[going], losses[going], gains[going], box | {letter: side}))


def one_edit_apart(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For every word and every other one (of the same length, or one letter longer), whether one edit joins them."""
    length = words.shape[1]
    if others.shape[1] == length:
        return (words[:, None] != others[None]).sum(axis=2) == 1
    # some letters from the front agree, and the rest do one place further on
    front = np.logical_and.accumulate(words[:, None] == others[None, :, :-1], axis=2).sum(axis=2)
    back = np.logical_and.accumulate((words[:, None] == others[None, :, 1:])[:, :, ::-1], axis=2).sum(axis=2)
    return front + back >= length


def near_in_cell(words: np.ndarray, others: np.ndarray, leaf: int = 64, block_bytes: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows ``(word, other)`` that one edit joins; ``others`` are as long or one letter longer."""
    edit = SAME_LENGTH if words.shape[1] == others.shape[1] else ONE_LONGER
    pairs = []
    for own, who in reached(split_space(letter_counts(others), leaf), letter_counts(words), edit):
        step = max(1, block_bytes // others.shape[1] // len(own))
        for at in range(0, len(who), step):
            a, b = np.nonzero(one_edit_apart(words[who[at:at + step]], others[own]))
            pairs.append((who[at + a], own[b]))
    return tuple(np.concatenate(side) for side in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2


def _runs(texts: list[bytes], docs: list, min_letters: int) -> tuple[pa.Array, list[str]]:
    """All runs of letters with ``min_letters`` or more, lower-cased: whole ones, and those that lose a letter."""
    whole = (b"\n".join(texts) + b"\n").translate(bytes.maketrans(UPPER, UPPER.lower()))
    data = np.frombuffer(whole, dtype=np.uint8)
    accent = data == 0xC3  # the first byte of each letter from À to ÿ
    letter = (data >= ord("a")) & (data <= ord("z")) | accent
    letter[1:] |= accent[:-1]
    edges = np.flatnonzero(np.diff(letter, prepend=False))
    if not len(edges):
        return pa.array([], pa.string()), []
    sizes = edges[1::2] - edges[::2] - np.add.reduceat(accent, edges, dtype=np.int64)[::2]
    starts, stops = (side[sizes >= min_letters] for side in (edges[::2], edges[1::2]))
    sizes = sizes[sizes >= min_letters]
    ends = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1)
    checksums, at = [], np.append(0, np.searchsorted(starts, ends))
    for doc, first, last in zip(docs, at.tolist(), at[1:].tolist()):
        before = zlib.crc32(f"{'' if doc is None else doc}:".encode())
        checksums += [zlib.crc32(whole[a:b], before) for a, b in zip(starts[first:last].tolist(), stops[first:last].tolist())]
    checksum = np.array(checksums, dtype=np.int64)
    slip = checksum % SLIPS == 0
    shorter = []
    for a, b, place in zip(starts[slip].tolist(), stops[slip].tolist(), (checksum % np.maximum(sizes, 1))[slip].tolist()):
        run = whole[a:b].decode()
        shorter.append(run[:place] + run[place + 1:])
    starts, stops = starts[~slip], stops[~slip]
    inside = np.zeros(len(data), dtype=np.int8)
    inside[starts], inside[stops] = 1, -1
    offsets = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
    packed = data[np.cumsum(inside, dtype=np.int8).astype(bool)]
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]), shorter


def written_words(documents: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: the words of all texts with their number of occurrences; A-Z are lower-cased.

    Every 97th run of letters, chosen by a checksum of the document's id and
    the run, loses the letter that the checksum names: a known set of slips
    that the grouping has to find its way back from.

    Null texts have no words, a null id counts as empty, repeated rows count
    as often as they occur, and other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
            runs, shorter = _runs(texts, batch["doc_id"].to_pylist(), min_letters)
            for words in (runs, pa.array([w for w in shorter if len(w) >= min_letters], pa.string())):
                yield pa.RecordBatch.from_arrays(list(words.value_counts().flatten()), ["word", "n"])

    return (map_batches(documents.select("doc_id", "text"), count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def near_words(words: DataFrame, cell_words: int = 2048, sample_words: int = 50_000) -> DataFrame:
    """``word, near, near_n`` for every two words that one edit joins, in both directions.

    A tree for each length of words splits the space of letter counts into
    cells.  Its cuts come from ``sample_words`` words at most, whose number
    does not change the result; all words are then dealt out to their own cell
    and to those that one edit can reach, and each cell is searched by a tree
    of its own.  ``words`` has distinct words in ``word`` and numbers in ``n``.
    """
    total = words.count()
    sample: dict[int, list[str]] = {}
    for row in words.select("word").orderBy(F.xxhash64("word")).limit(sample_words).toLocalIterator():
        sample.setdefault(len(row.word), []).append(row.word)
    most = max(16, cell_words * min(total, sample_words) // max(1, total))
    cells = 0

    def numbered(tree: Tree) -> Tree:
        nonlocal cells
        if isinstance(tree, tuple):
            return *tree[:2], numbered(tree[2]), numbered(tree[3])
        cells += 1
        return cells

    trees = {length: numbered(split_space(letter_counts(_matrix(own, length)), most)) for length, own in sample.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["word"].to_pylist()
            sizes = np.fromiter(map(len, names), dtype=np.int64, count=len(names))
            for length in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == length)
                counts = letter_counts(_matrix([names[i] for i in rows.tolist()], length))
                # lengths that the sample lacks have one cell each, with a negative number
                for wanted, edit, role in ((length, (0, 0), 0), (length, SAME_LENGTH, 1), (length + 1, ONE_LONGER, 1)):
                    for cell, who in reached(trees.get(wanted, -wanted), counts, edit):
                        found = batch.take(pa.array(rows[who]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(who), cell, np.int32)), pa.array(np.full(len(who), role, np.int32)),
                             found["word"], found["n"]], ["cell", "role", "word", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, ["cell"]):
            role, names, n = group["role"].to_numpy(), group["word"].combine_chunks(), group["n"].to_numpy()
            sizes = np.fromiter(map(len, names.to_pylist()), dtype=np.int64, count=len(names))
            others = np.flatnonzero(role == 0)
            if not len(others):
                continue
            length = int(sizes[others[0]])
            letters = _matrix(names.take(pa.array(others)).to_pylist(), length)
            for own in (length, length - 1):
                who = np.flatnonzero((role == 1) & (sizes == own))
                if not len(who):
                    continue
                a, b = near_in_cell(_matrix(names.take(pa.array(who)).to_pylist(), own), letters)
                a, b = who[a], others[b]
                if own < length:  # longer words do not search for shorter ones
                    a, b = np.concatenate([a, b]), np.concatenate([b, a])
                for at in range(0, len(a), 100_000):
                    part = slice(at, at + 100_000)
                    yield pa.RecordBatch.from_arrays([names.take(pa.array(a[part])), names.take(pa.array(b[part])), pa.array(n[b[part]])],
                                                     ["word", "near", "near_n"])

    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # fixed: searching is worth a task each
    dealt = map_batches(words.select("word", "n"), deal, "cell int, role int, word string, n long")
    return map_batches(dealt.repartition(tasks, "cell").sortWithinPartitions("cell"), search, "word string, near string, near_n long")


def _last_forms(links: DataFrame) -> DataFrame:
    """``word, root``: where the forms of ``word, form`` lead in the end; each round doubles the steps taken."""
    roots = stored(links.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if further.where("moved").isEmpty():
            return roots
        roots = further.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: every word with the usual spelling it is a variant of.

    ``words`` has distinct words (``word``, in small Latin-1 letters) with
    their occurrences ``n``.  A word's form is the most frequent word one edit
    away, the first in code-point order of equals, if it occurs at least
    ``ratio`` times as often; ``root`` follows forms to the last one.  Words
    without a near one have an ``n_near`` of 0, those without a form no
    ``form`` and themselves as root.  No words give no rows.
    """
    def most_frequent(n: str, word: str) -> Column:
        return F.min(F.struct((-F.col(n)).alias("n"), F.col(word).alias("word")))

    words = stored(words.select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), most_frequent("near_n", "near").alias("best"))
    usual = -F.col("best.n") >= F.col("n") * ratio
    forms = stored(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "word-forms")
    roots = _last_forms(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling variants among all words of ``documents``."""
    return spelling_variants(written_words(read_table(spark, folder, "documents")))
