"""Token ids in compressed files that can be searched without decoding them.

A file holds a shard of documents as a wavelet matrix: one plane per bit of the ids, from the
highest down, each in the order that the planes above have sorted the ids into.  Ranks in the
planes give any token, the number of occurrences of an id and the place of its k-th occurrence.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from manchete.llm.storage import prepare, shuffle_partitions, store
from manchete.llm.token_ids import token_ids
from manchete.session import new_work_dir

#: A shard ends with the document that fills it.
SHARD_TOKENS = 1 << 20
_MAGIC = b"WVMX0001"
_HEAD = struct.Struct("<8sQQB")


class WaveletMatrix:
    """A sequence of token ids as bit planes."""

    def __init__(self, planes: list[np.ndarray], size: int):
        self.planes, self.size = planes, size
        self._ones: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes = []
        for level in range(bits - 1, -1, -1):
            ones = (ids & ids.dtype.type(1 << level)).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(planes, len(ids))

    def decode(self) -> np.ndarray:
        """All ids in order, from the lowest plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for level, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            above, zeros = np.empty_like(ids), self.size - np.count_nonzero(ones)
            above[~ones] = ids[:zeros]
            above[ones] = ids[zeros:] | kind(1 << level)
            ids = above
        return ids

    def _rank(self, level: int, place: int) -> int:
        """Ones before ``place`` in a plane."""
        if self._ones is None:
            self._ones = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in self.planes]
        byte, bit = divmod(place, 8)
        rest = int(self.planes[level][byte]) & ((1 << bit) - 1) if bit else 0
        return int(self._ones[level][byte]) + rest.bit_count()

    def _zeros(self, level: int) -> int:
        return self.size - self._rank(level, self.size)

    def token(self, place: int) -> int:
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[place >> 3]) >> (place & 7) & 1
            ones = self._rank(level, place)
            value, place = value << 1 | bit, self._zeros(level) + ones if bit else place - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` among the first ``end`` ids lie below the last plane."""
        if value < 0 or value >> len(self.planes):
            return 0, 0
        start = 0
        for level in range(len(self.planes)):
            before, until = self._rank(level, start), self._rank(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self._zeros(level) + before, self._zeros(level) + until
            else:
                start, end = start - before, end - until
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` among the first ``end`` ids."""
        start, stop = self._range(value, self.size if end is None else end)
        return stop - start

    def find(self, value: int, k: int) -> int:
        """The place of the k-th occurrence (from 0) of ``value``."""
        start, stop = self._range(value, self.size)
        if not 0 <= k < stop - start:
            raise IndexError(f"{value} occurs {stop - start} times")
        place = start + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = value >> (len(self.planes) - 1 - level) & 1
            wanted = place - self._zeros(level) if one else place
            low, high = 0, self.size - 1
            while low < high:
                middle = (low + high) // 2
                ones = self._rank(level, middle + 1)
                low, high = (low, middle) if (ones if one else middle + 1 - ones) > wanted else (middle + 1, high)
            place = low
        return place


def write_shard(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """The content of one file: the documents' ids and lengths, then the planes of their tokens."""
    matrix, pack = WaveletMatrix.build(ids), zstandard.ZstdCompressor(level=1).compress
    known = np.array([x is not None for x in doc_ids], np.uint8)
    parts = [known, np.array([x or 0 for x in doc_ids], "<i8"), np.array(lengths, "<u8"), *matrix.planes]
    parts = [pack(x.tobytes()) for x in parts]
    sizes = np.array([len(x) for x in parts], "<u8").tobytes()
    return b"".join([_HEAD.pack(_MAGIC, len(doc_ids), matrix.size, len(matrix.planes)), sizes, *parts])


def read_shard(content: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """The documents' ids and lengths, and their tokens."""
    magic, _, size, planes = _HEAD.unpack_from(content)
    if magic != _MAGIC:
        raise ValueError("not a token file")
    sizes = np.frombuffer(content, "<u8", 3 + planes, _HEAD.size)
    ends = _HEAD.size + sizes.nbytes + np.cumsum(sizes).astype(int)
    unpack = zstandard.ZstdDecompressor().decompress
    known, doc_ids, lengths, *bits = (unpack(content[e - int(n) : e]) for e, n in zip(ends, sizes))
    doc_ids = [x if k else None for k, x in zip(known, np.frombuffer(doc_ids, "<i8").tolist())]
    return doc_ids, np.frombuffer(lengths, "<u8").astype(np.int64), WaveletMatrix([np.frombuffer(x, np.uint8) for x in bits], size)


def _write(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, (store_, root) = TaskContext.get().partitionId(), fs.FileSystem.from_uri(folder)
        encoder, doc_ids, lengths, parts, shard = token_ids(tokenizer), [], [], [], 0

        def flush() -> pa.RecordBatch:
            # A repeated attempt writes files of its own; only those it reports are read.
            name, ids = f"{uuid.uuid4().hex}.wvm", np.concatenate(parts)
            with store_.open_output_stream(f"{root}/{name}") as file:
                file.write(write_shard(doc_ids, lengths, ids))
            return pa.RecordBatch.from_pydict({"task": [task], "shard": [shard], "name": [name], "tokens": [len(ids)]})

        for batch in batches:
            ids, bounds = encoder.of(batch.column("text"))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            parts.append(ids)
            doc_ids += batch.column("doc_id").to_pylist()
            lengths += np.diff(bounds).tolist()
            if sum(map(len, parts)) >= SHARD_TOKENS:
                yield flush()
                doc_ids, lengths, parts, shard = [], [], [], shard + 1
        if doc_ids:
            yield flush()

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the token ids of all documents, in ascending doc_id order, to files below ``folder``.

    ``docs`` has ``doc_id`` (integer; null comes first) and ``text`` (null: empty); every document
    ends with ``end_id``.  The folder must be one that all executors reach.  Returns one row per
    file: ``name``, ``tokens`` and ``start``, the ids in all files before it.
    """
    prepare(docs.sparkSession)
    target, root = fs.FileSystem.from_uri(folder)
    target.create_dir(root)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = ordered.mapInArrow(_write(folder, tokenizer, end_id), "task long, shard long, name string, tokens long")
    # One row per file, so one task can number them.
    before = Window.orderBy("task", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return store(files, "token-files").select("name", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document in the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of its 32-bit ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist()):
                with source.open_input_stream(f"{root}/{name}") as file:
                    doc_ids, lengths, matrix = read_shard(file.read())
                ids, ends = matrix.decode().astype("<u4"), np.cumsum(lengths)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                columns = [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # With a number given, Spark does not merge these few small rows into one task.
    parts = shuffle_partitions(files.sparkSession)
    return files.repartition(parts, "name").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write the documents' token files to the shared folder and return what they hold per document."""
    folder = new_work_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, folder, tokenizer, end_id), folder)
