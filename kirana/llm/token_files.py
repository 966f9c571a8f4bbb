"""Token files: a corpus as compressed wavelet matrices that can be searched without being decoded.

Each row of a token file is one shard: the ids of neighbouring documents as
bit-planes, the highest bit first.  Every plane sorts the ids stably by its
bit, so the number of ones before a place (kept per block, counted within it)
leads from one plane to the next.  That is enough to read any token, count a
token in a stretch, and find its n-th occurrence from the planes alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.bpe import Merged, encode_texts
from kirana.llm.shared import free_name, list_array, map_batches, read_table, small_batches
from kirana.session import run_dir

#: Places that share one stored count of ones.
BLOCK = 512


def _id_type(bits: int) -> type[np.unsignedinteger]:
    return np.uint16 if bits <= 16 else np.uint32


class WaveletMatrix:
    """Rank and select over ``size`` ids below ``2 ** bits``, from packed bit-planes."""

    def __init__(self, size: int, bits: int, planes: bytes, ones: bytes):
        self.size, self.bits = size, bits
        self.planes = np.frombuffer(planes, dtype=np.uint8).reshape(bits, -1)
        # ones before each block, and in the whole plane at the end
        self.ones = np.frombuffer(ones, dtype="<u4").reshape(bits, -1)
        self.zeros = [size - int(row[-1]) for row in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        ids, blocks = ids.astype(_id_type(bits)), -(-len(ids) // BLOCK)
        planes = np.zeros((bits, blocks * BLOCK // 8), dtype=np.uint8)
        for row, bit in enumerate(range(bits - 1, -1, -1)):
            one = ids & ids.dtype.type(1 << bit) != 0
            packed = np.packbits(one)
            planes[row, :len(packed)] = packed
            ids = np.concatenate([ids.compress(~one), ids.compress(one)])  # much faster than ids[one]
        per_block = np.bitwise_count(planes).reshape(bits, blocks, BLOCK // 8).sum(axis=2, dtype=np.uint32)
        ones = np.zeros((bits, blocks + 1), dtype="<u4")
        np.cumsum(per_block, axis=1, out=ones[:, 1:])
        return cls(len(ids), bits, planes.tobytes(), ones.tobytes())

    def _ones_before(self, row: int, places: np.ndarray) -> np.ndarray:
        """Ones of a plane before each place: the block's count, and the bits within the block."""
        places = np.asarray(places, dtype=np.int64)
        block, byte = places // BLOCK, places // 8
        inside = np.arange(BLOCK // 8)
        at = (block * (BLOCK // 8))[:, None] + inside
        data = self.planes[row][np.minimum(at, self.planes.shape[1] - 1)]
        data = np.where(at < byte[:, None], data, 0)
        last = self.planes[row][np.minimum(byte, self.planes.shape[1] - 1)] >> (8 - places % 8).astype(np.uint8)
        last = np.where(places % 8 > 0, last, 0)
        return self.ones[row][block] + np.bitwise_count(data).sum(axis=1, dtype=np.int64) + np.bitwise_count(last)

    def access(self, places: Sequence[int]) -> np.ndarray:
        """The ids at the given places."""
        at = np.asarray(places, dtype=np.int64)
        ids = np.zeros(len(at), dtype=np.uint32)
        for row in range(self.bits):
            before = self._ones_before(row, at)
            one = self.planes[row][at // 8] >> (7 - at % 8).astype(np.uint8) & 1 == 1
            ids = ids << np.uint32(1) | one
            at = np.where(one, self.zeros[row] + before, at - before)
        return ids

    def rank(self, token: int, places: Sequence[int]) -> np.ndarray:
        """How often the token occurs before each place."""
        first, last = self._range(token, np.asarray(places, dtype=np.int64))
        return last - first

    def _range(self, token: int, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if token < 0 or token >> self.bits or not self.size:
            return np.zeros_like(last), np.zeros_like(last)
        ends = np.concatenate([np.zeros(1, dtype=np.int64), last])
        for row in range(self.bits):
            before = self._ones_before(row, ends)
            ends = self.zeros[row] + before if token >> (self.bits - 1 - row) & 1 else ends - before
        return np.broadcast_to(ends[0], last.shape), ends[1:]

    def select(self, token: int) -> np.ndarray:
        """Places of all occurrences of the token, in order."""
        first, last = self._range(token, np.array([self.size]))
        at = np.arange(int(first[0]), int(last[0]))
        for row in range(self.bits - 1, -1, -1):
            if not len(at):
                break
            one = token >> (self.bits - 1 - row) & 1
            at = self._places_of(row, one, at - self.zeros[row] if one else at)
        return at

    def _places_of(self, row: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Where a plane has its n-th ones (or zeros), counted from 0: the block by its count, then its bits."""
        counts = self.ones[row].astype(np.int64)
        if not bit:
            counts = np.minimum(np.arange(len(counts)) * BLOCK, self.size) - counts
        blocks = np.searchsorted(counts, nth, side="right") - 1
        own, which = np.unique(blocks, return_inverse=True)
        data = self.planes[row].reshape(-1, BLOCK // 8)[own]
        flags = np.unpackbits(data, axis=1) == bit
        inside = np.flatnonzero(flags)  # of padding at the end no n-th zero is asked for
        starts = np.cumsum(flags.sum(axis=1)) - flags.sum(axis=1)
        return own[which] * BLOCK + inside[starts[which] + nth - counts[blocks]] % BLOCK

    def decode(self) -> np.ndarray:
        """All ids in their order, undoing the planes' sorting from the last to the first."""
        ids = np.zeros(self.size, dtype=_id_type(self.bits))
        for row in range(self.bits - 1, -1, -1):
            one = np.unpackbits(self.planes[row], count=self.size).view(bool)
            before = np.empty_like(ids)
            before[np.flatnonzero(~one)] = ids[:self.zeros[row]]
            before[np.flatnonzero(one)] = ids[self.zeros[row]:] | ids.dtype.type(1 << (self.bits - 1 - row))
            ids = before
        return ids.astype(np.uint32)


def _byte_letters() -> dict[int, int]:
    """The character that a byte-level BPE writes for each byte: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(zip([b for b in range(256) if b not in printable], range(256, 512)))


@lru_cache(2)
def merged_by_tokenizer(tokenizer_file: str) -> tuple[Merged, int]:
    """The tokenizer's ids of single pre-tokens, cached, and the bits that its ids need."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    merge, letters = tokenizer.model.tokenize, _byte_letters()
    # texts are split already, so only the merges are left; special tokens' strings in a text are ordinary text
    return (Merged(lambda piece: [t.id for t in merge(piece.encode().decode("latin-1").translate(letters))]),
            max(1, (tokenizer.get_vocab_size() - 1).bit_length()))


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 0,
                      shard_tokens: int = 1 << 18) -> None:
    """Encode all documents and write them in ascending order of ``doc_id`` to the new folder ``path``.

    ``tokenizer_file`` (readable on every executor) is a byte-level BPE in the
    form of the tokenizers library that splits texts as
    :data:`kirana.llm.bpe.SPLIT` does.  Every document ends with ``end_id``.
    Documents are dealt out by ranges of ids, an id with very many rows over
    several of them.  No document is cut: a shard has less than twice
    ``shard_tokens``, unless a single document has more.

    Null and empty texts are the end id alone; rows without an id come first;
    rows that repeat an id follow each other; other columns are ignored.  An
    empty table gives files without shards.
    """
    kind = documents.schema["doc_id"].dataType
    rows = documents.select("doc_id", "text")
    tie = free_name(rows, "tie")
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # fixed: encoding is worth a task each
    ordered = (rows.withColumn(tie, F.monotonically_increasing_id())
               .repartitionByRange(ranges, "doc_id", tie).sortWithinPartitions("doc_id", tie).drop(tie))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged, bits = merged_by_tokenizer(tokenizer_file)
        bits = max(bits, end_id.bit_length())
        part, shard, start = TaskContext.get().partitionId(), 0, 0
        names, held, counts, size = [], [], [], 0

        def row() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(held), bits)
            sizes = np.concatenate(counts)
            docs = pa.concat_arrays(names)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([start], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
                 list_array(sizes, np.array([len(sizes)])), pa.array([bits], pa.int32()),
                 pa.array([matrix.planes.tobytes()], pa.binary()), pa.array([matrix.ones.tobytes()], pa.binary())],
                ["part", "shard", "start", "doc_ids", "doc_tokens", "bits", "planes", "ones"])

        for batch in small_batches(batches, "text", shard_tokens, shard_tokens):  # a token has a byte at least
            ids, tokens = encode_texts([t or "" for t in batch.column(1).to_pylist()], merged)
            ids = np.insert(ids, np.cumsum(tokens), end_id)
            names.append(batch.column(0))
            held.append(ids)
            counts.append(tokens + 1)
            size += len(ids)
            if size >= shard_tokens:
                yield row()
                shard, start = shard + 1, start + size
                names, held, counts, size = [], [], [], 0
        if size:
            yield row()

    files = map_batches(ordered, encode, f"part int, shard int, start long, doc_ids array<{kind.simpleString()}>, "
                                         "doc_tokens array<long>, bits int, planes binary, ones binary")
    files.write.option("compression", "zstd").parquet(path)


def _shards(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The chosen columns of every shard, with ``first``: the tokens of the whole corpus before it."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per range of ids, whose number the session sets
    parts = (files.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before")))
    return files.join(F.broadcast(parts), "part").select(*columns, (F.col("before") + F.col("start")).alias("first"))


def _matrix(batch: pa.RecordBatch, row: int) -> WaveletMatrix:
    size = int(batch["doc_tokens"][row].values.to_numpy().sum())
    return WaveletMatrix(size, batch["bits"][row].as_py(), batch["planes"][row].as_py(), batch["ones"][row].as_py())


def read_documents(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in token files.

    ``start`` counts the tokens of all documents before it; ``ids`` are
    unsigned 32-bit numbers, the lowest byte first, with the end id.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = _matrix(batch, i).decode().astype("<u4").tobytes()
                docs, sizes = batch["doc_ids"][i].values, batch["doc_tokens"][i].values.to_numpy()
                ends = np.cumsum(sizes)
                for at in range(0, len(docs), 1000):  # bounded batches, also of very short documents
                    part = slice(at, at + 1000)
                    ids = [data[4 * (b - n):4 * b] for b, n in zip(ends[part].tolist(), sizes[part].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [docs[part], pa.array(ends[part] - sizes[part] + batch["first"][i].as_py()), pa.array(sizes[part]),
                         pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    shards = _shards(files, ["doc_ids", "doc_tokens", "bits", "planes", "ones"])
    return map_batches(shards, decode, f"doc_id {kind}, start long, n_tokens long, ids binary")


def token_occurrences(files: DataFrame, token: int) -> DataFrame:
    """``doc_id, place`` of every occurrence of a token id, found through the bit-planes without decoding them.

    ``place`` counts the document's tokens from 0.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                at = _matrix(batch, i).select(token)
                ends = np.cumsum(batch["doc_tokens"][i].values.to_numpy())
                doc = np.searchsorted(ends, at, side="right")
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][i].values.take(pa.array(doc)), pa.array(at - np.append(0, ends)[doc])], ["doc_id", "place"])

    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    return map_batches(files.select("doc_ids", "doc_tokens", "bits", "planes", "ones"), find, f"doc_id {kind}, place long")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token files and read back: where each one starts, its tokens and their CRC-32."""
    path = run_dir(spark, "token-files") + "/tokens"
    write_token_files(read_table(spark, folder, "documents"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_documents(spark.read.parquet(path)).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
