"""Token ids in compact files: patched frame-of-reference blocks with an index.

Ids are stored in document order in blocks of ``BLOCK`` ids. A block keeps its
smallest id once and every id's distance from it in as few bits as hold most of
them; the few larger distances go to a list of exceptions. The files are Parquet
tables of binary blocks, so Spark's writers publish them whole or not at all, on
any store, and readers skip to the documents or positions they need.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from feedline.llm.text import WordResults, kept_for_a_stage, read_documents, small_batches, tokenizer_file
from feedline.plans.sizing import scratch_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
BLOCK = 1024
# The share of a block's ids that the packed width must hold; the rest are exceptions.
PACKED_SHARE = 0.95
# A row of the files holds whole documents until they pass this many ids together.
ROW_IDS = 65_536

_HEADER = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
_EXCEPTION = np.dtype([("place", "<u2"), ("distance", "<u4")])


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Blocks of ``ids`` (unsigned 32-bit), and the byte offset at which each starts."""
    parts, starts, at = [], [], 0
    for begin in range(0, len(ids), BLOCK):
        block = ids[begin : begin + BLOCK].astype("u4")
        least = block.min()
        distances = block - least
        width = int(np.partition(distances, k := int(PACKED_SHARE * (len(block) - 1)))[k]).bit_length()
        large = np.flatnonzero(distances >> np.uint32(width)) if width < 32 else np.empty(0, int)
        exceptions = np.empty(len(large), _EXCEPTION)
        exceptions["place"], exceptions["distance"] = large, distances[large]
        distances[large] = 0
        bits = np.unpackbits(distances.astype(">u4").view("u1").reshape(-1, 4), axis=1)[:, 32 - width :]
        header = np.array((least, width, len(large)), _HEADER)
        block_bytes = header.tobytes() + exceptions.tobytes() + np.packbits(bits).tobytes()
        parts.append(block_bytes)
        starts.append(at)
        at += len(block_bytes)
    return b"".join(parts), starts


def unpack(blocks: bytes, starts: list[int], n_ids: int, first: int = 0) -> np.ndarray:
    """The ids of a row of blocks from block ``first`` on."""
    ids = np.empty(max(0, n_ids - first * BLOCK), "<u4")
    for number, at in enumerate(starts[first:]):
        begin = number * BLOCK
        length = min(BLOCK, len(ids) - begin)
        header = np.frombuffer(blocks, _HEADER, 1, at)[0]
        at += _HEADER.itemsize
        exceptions = np.frombuffer(blocks, _EXCEPTION, int(header["exceptions"]), at)
        at += exceptions.nbytes
        width = int(header["width"])
        packed = np.frombuffer(blocks, "u1", (length * width + 7) // 8, at)
        bits = np.zeros((length, 32), "u1")
        bits[:, 32 - width :] = np.unpackbits(packed, count=length * width).reshape(length, width)
        distances = np.packbits(bits, axis=1).view(">u4").ravel().astype("u4")
        distances[exceptions["place"]] = exceptions["distance"]
        ids[begin : begin + length] = distances + header["least"]
    return ids


@kept_for_a_stage
def _encoder(vocabulary: bytes) -> WordResults:
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text

    def encoded(words: str) -> bytes:
        ids = tokenizer.encode(words, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    return WordResults(encoded, joined=True)


_FILE_SCHEMA = """shard int, first_id long, n_ids long, doc_ids array<{key}>, doc_lengths array<int>,
                  blocks binary, block_starts array<int>"""


def write_token_files(
    docs: DataFrame, path: str, vocabulary: bytes, end_id: int = END_OF_DOCUMENT
) -> None:
    """Encode every whole text, end each document with ``end_id``, and write all ids in ``doc_id`` order.

    A null text holds only the end id. Null ids come first; rows that share an id
    stay next to each other. An empty table writes files without rows.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, shard = _encoder(vocabulary), np.uint32(end_id).tobytes(), TaskContext.get().partitionId()
        keys, documents, held, first = [], [], 0, 0

        def row() -> pa.RecordBatch:
            nonlocal keys, documents, held, first
            ids = np.frombuffer(b"".join(documents), "<u4")
            blocks, starts = pack(ids)
            values = [shard, first, len(ids), keys, [len(x) // 4 for x in documents], blocks, starts]
            first += len(ids)
            keys, documents, held = [], [], 0
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, arrow_types)], names)

        for batch in small_batches(batches):
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys.append(key)
                documents.append(b"".join((*(encoder(text) if text else ()), end)))
                held += len(documents[-1]) // 4
                if held >= ROW_IDS:
                    yield row()
        if keys:
            yield row()

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = T.StructType.fromDDL(_FILE_SCHEMA.format(key=key))
    names = schema.fieldNames()
    arrow_types = to_arrow_schema(schema).types
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encoded, schema).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit) per document."""
    files = spark.read.parquet(path)
    # One row per file, never per document: what came before each file is a running sum.
    sizes = files.groupBy("shard").agg(F.sum("n_ids").alias("ids")).orderBy("shard").collect()
    before, total = {}, 0
    for size in sizes:
        before[size.shard] = total
        total += size.ids

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 16):
            for row in batch.to_pylist():
                lengths = np.array(row["doc_lengths"], "i8")
                starts = np.cumsum(lengths) - lengths
                ids = unpack(row["blocks"], row["block_starts"], row["n_ids"]).tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                    pa.array(starts + row["first_id"] + before[row["shard"]]),
                    pa.array([ids[4 * a : 4 * (a + n)] for a, n in zip(starts, lengths)], pa.binary()),
                ], ["doc_id", "start", "ids"])

    key = files.schema["doc_ids"].dataType.elementType.simpleString()
    return files.mapInArrow(decoded, f"doc_id {key}, start long, ids binary")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back, and give each document's place, length and checksum."""
    path = scratch_folder(spark, "token-files")
    write_token_files(read_documents(spark, folder), path, tokenizer_file(VOCABULARY_FILE))
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
