"""Write a corpus as compact binary files of token ids, and read them back.

Token ids are replaced by their frequency rank in the corpus, so the most frequent take one byte.
A token store is a directory containing:

* ``ranks.bin``: the token id for each rank, as little-endian unsigned 32-bit integers
* ``part-*.bin``: blocks of whole documents, sorted by ``doc_id`` within and across files
* ``manifest``: a Parquet index of all blocks, written last. Only the blocks it lists are read, so
  orphan files from failed or retried tasks are harmless.

A block consists of a header, the document ids and token counts as 64-bit integers, and the
``varint`` control and data bytes. ``unpack_block`` reads a block without Spark.
"""

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.llm import varint
from tickbars.llm.arrays import to_binary_array, lengths_to_offsets, split_batches
from tickbars.llm.corpus import select_document_texts
from tickbars.llm.text_encoder import DEFAULT_TOKENIZER, TextEncoder
from tickbars.llm.word_memo import (
    EncodedWords,
    broadcast_cached_loader,
    get_tokenizer_path,
)
from tickbars.session import get_shuffle_partitions
from tickbars.sources.files import FileSystemPath
from tickbars.workspace import materialize

# Block header: magic bytes, CRC-32 of the block body, and document count.
_HEADER_FORMAT = "<4sIQ"
_MAGIC_BYTES = b"TKB1"

_BLOCK_INDEX_SCHEMA = (
    "part int, file string, offset long, n_bytes long,"
    "first_doc_id long, last_doc_id long, n_tokens long"
)


def write_token_files(
    documents: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 2
) -> None:
    """Tokenize each document in full, append ``end_id``, and write a store to a new directory.

    Null or empty text yields only ``end_id``, and an empty input produces a store with no blocks.
    Frequency ties are broken by token id. Other columns are ignored, and document ids are handled
    as in ``corpus.deduplicate_by_key``. Executors write to ``path`` through PyArrow filesystems.

    The corpus is encoded twice, once to count and once to write. Persisting the raw ids between
    passes would use more disk than the text, and the second pass reuses cached word encodings.
    """
    spark = documents.sparkSession
    output_dir = FileSystemPath(spark, path)
    if output_dir.names():
        raise ValueError(f"{path} is not empty")
    vocabulary_path = tokenizer_path or get_tokenizer_path(DEFAULT_TOKENIZER)
    load_encoder = broadcast_cached_loader(spark, vocabulary_path, TextEncoder)

    def encode(shard: pa.RecordBatch) -> EncodedWords:
        ids, offsets = load_encoder().encode(shard["text"])
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    texts = select_document_texts(documents)
    uri = str(output_dir)
    ids_by_rank = _ids_by_frequency(texts, encode)
    output_dir.make_folder()
    with _open_output_stream(uri, "ranks.bin") as ranks_file:
        ranks_file.write(ids_by_rank.tobytes())
    blocks = materialize(_write_parts(texts, encode, ids_by_rank, uri))
    _with_start_offsets(blocks).write.parquet(f"{uri}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds its token ids, including the end
    id, as little-endian unsigned 32-bit integers. A corrupt block raises an error.
    """
    uri = str(FileSystemPath(spark, path))

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _open(uri, "ranks.bin") as ranks_file:
            ids_by_rank = np.frombuffer(ranks_file.read(), "<u4")
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with _open(uri, entry["file"]) as part_file:
                block = part_file.read_at(entry["n_bytes"], entry["offset"])
            doc_ids, ids, offsets = unpack_block(block, ids_by_rank)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets * ids.itemsize).cast(
                        pa.binary()
                    ),
                }
            )

    manifest = spark.read.schema(f"{_BLOCK_INDEX_SCHEMA}, start long").parquet(
        f"{uri}/manifest"
    )
    repartitioned_df = manifest.repartition(get_shuffle_partitions(spark))
    return repartitioned_df.mapInArrow(
        read_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def pack_block(doc_ids: np.ndarray, ranks: np.ndarray, offsets: np.ndarray) -> bytes:
    """Serialize documents into one block. ``offsets`` delimits each document's token ``ranks``."""
    sections = (
        doc_ids.astype("<i8"),
        np.diff(offsets).astype("<i8"),
        *varint.pack(ranks),
    )
    body = b"".join(sections)
    return (
        struct.pack(_HEADER_FORMAT, _MAGIC_BYTES, zlib.crc32(body), len(doc_ids)) + body
    )


def unpack_block(block: bytes, ids_by_rank: np.ndarray) -> tuple[np.ndarray, ...]:
    """Deserialize a block into document ids, token ids and per-document token offsets."""
    magic, checksum, n_documents = struct.unpack_from(_HEADER_FORMAT, block)
    body = np.frombuffer(block, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    if magic != _MAGIC_BYTES or checksum != zlib.crc32(body):
        raise ValueError("a block of token ids is damaged")
    metadata, payload = np.split(body, [16 * n_documents])
    doc_ids, lengths = metadata.view("<i8").reshape(2, -1)
    offsets = lengths_to_offsets(lengths)
    control, data = np.split(payload, [varint.control_size(offsets[-1])])
    return doc_ids, ids_by_rank.take(varint.unpack(control, data, offsets[-1])), offsets


def _ids_by_frequency(
    texts: DataFrame, encode: Callable[[pa.RecordBatch], EncodedWords]
) -> np.ndarray:
    """Collect the token ids in use, most frequent first. The vocabulary size bounds the result."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in split_batches(batches):
            counts = np.bincount(encode(shard)[0])
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    totals = (
        texts.mapInArrow(count_tokens, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    ranked = totals.toArrow().sort_by([("n", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype("<u4")


def _write_parts(
    texts: DataFrame,
    encode: Callable[[pa.RecordBatch], EncodedWords],
    ids_by_rank: np.ndarray,
    uri: str,
) -> DataFrame:
    """Write one file per ``doc_id`` range partition, and return one index row per block."""
    ranks_by_id = np.zeros(int(ids_by_rank.max(initial=0)) + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        filename = f"part-{partition_id:06d}-{uuid.uuid4().hex}.bin"
        entries = []
        with _open_output_stream(uri, filename) as part_file:
            for shard in split_batches(batches):
                doc_ids, (ids, offsets) = shard["doc_id"].to_numpy(), encode(shard)
                block = pack_block(doc_ids, ranks_by_id.take(ids), offsets)
                entries.append(
                    {
                        "part": np.int32(partition_id),
                        "file": filename,
                        "offset": part_file.tell(),
                        "n_bytes": len(block),
                        "first_doc_id": doc_ids[0],
                        "last_doc_id": doc_ids[-1],
                        "n_tokens": len(ids),
                    }
                )
                part_file.write(block)
        if entries:
            yield pa.RecordBatch.from_pylist(entries)

    sorted_df = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return sorted_df.mapInArrow(write_partition, _BLOCK_INDEX_SCHEMA)


def _with_start_offsets(blocks: DataFrame) -> DataFrame:
    """Add each block's global token offset, collecting only one total per partition to the driver."""
    totals = sorted(blocks.groupBy("part").agg(F.sum("n_tokens")).collect())
    partition_ids = pa.array([partition_id for partition_id, _ in totals], pa.int32())
    partition_offsets = pa.table(
        {
            "part": partition_ids,
            "base": lengths_to_offsets([total for _, total in totals])[:-1],
        }
    )
    running_total = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("offset"))
    return (
        blocks.join(blocks.sparkSession.createDataFrame(partition_offsets), "part")
        .withColumn("start", F.col("base") + running_total - F.col("n_tokens"))
        .drop("base")
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _open_output_stream(uri: str, filename: str) -> pa.NativeFile:
    fs, directory = _resolve_filesystem(uri)
    return fs.open_output_stream(f"{directory}/{filename}")


def _open(uri: str, filename: str) -> pa.NativeFile:
    fs, directory = _resolve_filesystem(uri)
    return fs.open_input_file(f"{directory}/{filename}")
