"""SentencePiece encoding and decoding, with large documents distributed across tasks.

A large document is split into chunks at fixed offsets, regardless of content. Each chunk yields a
transfer matrix holding the best score for every pair of entry and exit states. The max-plus matrix
product is associative, so a tree reduction finds the best state at every boundary. Each chunk then
backtracks independently between its two states, giving the same ids as a single sequential pass.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tickbars.llm.arrays import (
    to_list_array,
    to_python_strings,
    lengths_to_offsets,
    flatten_list_array,
    split_batches,
)
from tickbars.llm.corpus import select_document_texts
from tickbars.llm.piece_model import ChunkLattice, PieceModel
from tickbars.llm.word_memo import broadcast_cached_loader, get_tokenizer_path
from tickbars.session import get_shuffle_partitions

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 32_768

_CHUNK_KEYS = ["doc_id", "chunk"]

# Must match the seed of Spark's ``xxhash64``.
_HASH_SEED = 42

ModelLoader = Callable[[], PieceModel]
Batches = Iterator[pa.RecordBatch]


class SentencePieceTokenizer:
    """Encodes and decodes text using a model file that is read on the driver."""

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        path = model_path or get_tokenizer_path(DEFAULT_MODEL)
        self._model = broadcast_cached_loader(spark, path, PieceModel)

    def encode(self, documents: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
        """Return each document's ``doc_id``, token ``ids`` and ``text_hash`` (``xxhash64``).

        Results do not depend on ``chunk_chars``. Documents up to that length are encoded in their
        current partition, without chunking. Null or empty text produces no ids. Other columns are
        ignored, and document ids are handled as in ``corpus.deduplicate_by_key``.
        """
        small_df, large_encoded_df = self._encode_giants(documents, chunk_chars)
        schema = "doc_id long, ids array<int>, text_hash long"
        return small_df.mapInArrow(
            partial(_encode_unchunked, self._model), schema
        ).unionByName(large_encoded_df)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

        Null lists, null ids and control ids decode to empty text. Invalid UTF-8 bytes become
        U+FFFD, and an out-of-vocabulary id raises an error. The model's whitespace marker, U+2581,
        decodes to a space.
        """
        model = self._model
        input_df = encoded_df.drop("text")

        def decode_batches(batches: Batches) -> Batches:
            for shard, texts in _decode_shards(model, batches):
                yield shard.append_column("text", pa.array(texts, pa.string()))

        return input_df.mapInArrow(
            decode_batches, StructType(list(input_df.schema)).add("text", StringType())
        )

    def encode_and_verify(
        self, documents: DataFrame, chunk_chars: int = CHUNK_CHARS
    ) -> DataFrame:
        """Encode documents and check that their ids decode back to the original text.

        Returns ``doc_id``, ``ids``, ``n_tokens`` and a ``round_trip`` flag. Input is handled as in
        ``encode``. Both steps run in one Python worker, whereas chaining ``encode`` and ``decode``
        would need two per task and pass every id through the JVM in between.
        """
        small_df, large_encoded_df = self._encode_giants(documents, chunk_chars)
        encode = partial(_encode_unchunked, self._model)
        verify = partial(_verify_round_trip, self._model)
        schema = "doc_id long, ids array<int>, round_trip boolean"
        return (
            small_df.mapInArrow(lambda batches: verify(encode(batches)), schema)
            .unionByName(large_encoded_df.mapInArrow(verify, schema))
            .select(
                "doc_id",
                "ids",
                F.size("ids").cast("long").alias("n_tokens"),
                "round_trip",
            )
        )

    def _encode_giants(
        self, documents: DataFrame, chunk_chars: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the single-chunk documents unencoded, and the larger documents encoded."""
        texts = select_document_texts(documents).withColumn(
            "text_hash", F.xxhash64("text")
        )
        is_large = F.length("text") > chunk_chars
        chunks = _split_into_chunks(texts.filter(is_large), self._model, chunk_chars)
        states = _compute_boundary_states(chunks, self._model)
        large_encoded_df = _backtrack_chunks(
            chunks.join(states.hint("shuffle_hash"), _CHUNK_KEYS), self._model
        )
        return texts.filter(~is_large), large_encoded_df


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of two adjacent spans using the max-plus product."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_viterbi_states(matrices: list[np.ndarray]) -> list[int]:
    """Find each boundary's state on the Viterbi path from state 0, using a tree reduction."""
    levels = [matrices]
    while len(level := levels[-1]) > 1:
        levels.append(
            [reduce(max_plus, level[k : k + 2]) for k in range(0, len(level), 2)]
        )
    states = [0, int(levels.pop()[0][0].argmax())]
    for level in reversed(levels):
        refined_states = []
        for k, (entry_state, exit_state) in enumerate(pairwise(states)):
            refined_states.append(entry_state)
            if 2 * k + 1 < len(level):
                midpoint_scores = (
                    level[2 * k][entry_state] + level[2 * k + 1][:, exit_state]
                )
                refined_states.append(int(midpoint_scores.argmax()))
        states = [*refined_states, states[-1]]
    return states


def _encode_unchunked(model: ModelLoader, batches: Batches) -> Batches:
    for shard in split_batches(batches):
        normalized = [
            model().normalize(text) for text in to_python_strings(shard["text"])
        ]
        yield shard.set_column(
            1, "ids", to_list_array(*model().encode_normalized(normalized))
        )
    model().release()


def _decode_shards(
    model: ModelLoader, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield each shard with the texts decoded from its ``ids``."""
    for shard in split_batches(batches, "ids", limit=1 << 19):
        yield shard, model().decode(
            shard["ids"].flatten(), flatten_list_array(shard["ids"])[1]
        )
    model().release()


def _verify_round_trip(model: ModelLoader, batches: Batches) -> Batches:
    for shard, texts in _decode_shards(model, batches):
        hashes = np.uint64(
            [xxhash.xxh64_intdigest(text.encode(), _HASH_SEED) for text in texts]
        )
        hash_matches = pa.array(hashes.view(np.int64) == shard["text_hash"].to_numpy())
        yield shard.select(["doc_id", "ids"]).append_column("round_trip", hash_matches)


def _split_into_chunks(
    texts: DataFrame, model: ModelLoader, chunk_chars: int
) -> DataFrame:
    """Split normalized documents into chunks with overlapping context on both sides.

    ``text`` includes the overlap, and ``begin`` and ``end`` are the chunk's offsets within it.
    """

    def chunk_documents(batches: Batches) -> Batches:
        overlap = model().longest
        for shard in split_batches(batches):
            chunks = []
            for row, text in zip(
                shard.drop_columns("text").to_pylist(), to_python_strings(shard["text"])
            ):
                text = model().normalize(text)
                for chunk_idx, start in enumerate(range(0, len(text), chunk_chars)):
                    context_start = max(start - overlap, 0)
                    stop = min(start + chunk_chars, len(text))
                    position = {
                        "chunk": chunk_idx,
                        "begin": start - context_start,
                        "end": stop - context_start,
                    }
                    chunks.append(
                        {
                            **row,
                            **position,
                            "text": text[context_start : stop + overlap],
                        }
                    )
            if chunks:
                yield pa.RecordBatch.from_pylist(chunks)

    schema = (
        "doc_id long NOT NULL, text_hash long, chunk long NOT NULL,"
        "begin long, end long, text string"
    )
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    return texts.mapInArrow(chunk_documents, schema).repartition(
        n_partitions, *_CHUNK_KEYS
    )


def _build_lattices(
    shard: pa.RecordBatch, model: ModelLoader
) -> Iterator[ChunkLattice]:
    rows = shard.select(["text", "begin", "end"]).to_pylist()
    return (ChunkLattice(model(), **row) for row in rows)


def _compute_boundary_states(chunks: DataFrame, model: ModelLoader) -> DataFrame:
    """Compute the ``entry`` and ``exit`` state of each chunk.

    Only a document's transfer matrices, not its text, are collected into a single task.
    """

    def compute_matrices(batches: Batches) -> Batches:
        for shard in split_batches(batches):
            matrices = [
                lattice.transfer_matrix().tolist()
                for lattice in _build_lattices(shard, model)
            ]
            yield shard.select(_CHUNK_KEYS).append_column("matrix", pa.array(matrices))

    def resolve_states(batches: Batches) -> Batches:
        for shard in split_batches(batches, "matrices", limit=1 << 12):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "doc_id": row["doc_id"],
                        "chunk": chunk_idx,
                        "entry": entry_state,
                        "exit": exit_state,
                    }
                    for row in shard.to_pylist()
                    for chunk_idx, (entry_state, exit_state) in enumerate(
                        pairwise(
                            find_viterbi_states(
                                [np.array(matrix) for matrix in row["matrices"]]
                            )
                        )
                    )
                ]
            )

    return (
        chunks.mapInArrow(
            compute_matrices, "doc_id long, chunk long, matrix array<array<double>>"
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("chunk", "matrix"))).matrix.alias(
                "matrices"
            )
        )
        .mapInArrow(resolve_states, "doc_id long, chunk long, entry long, exit long")
    )


def _backtrack_chunks(chunks: DataFrame, model: ModelLoader) -> DataFrame:
    """Backtrack each chunk between its boundary states, then concatenate the ids per document."""

    def backtrack(batches: Batches) -> Batches:
        for shard in split_batches(batches):
            states = zip(shard["entry"].to_pylist(), shard["exit"].to_pylist())
            paths = [
                (lattice.interior, *lattice.backtrace(*state_pair))
                for lattice, state_pair in zip(_build_lattices(shard, model), states)
            ]
            interior_ids, offsets = model().encode_normalized(
                [interior for interior, *_ in paths]
            )
            ids = [
                np.concatenate([np.int32(prefix_ids), middle_ids, np.int32(suffix_ids)])
                for (_, prefix_ids, suffix_ids), middle_ids in zip(
                    paths, np.split(interior_ids, offsets[1:-1])
                )
            ]
            id_lists = to_list_array(
                np.concatenate(ids),
                lengths_to_offsets([len(chunk_ids) for chunk_ids in ids]),
            )
            yield shard.select(["doc_id", "text_hash", "chunk"]).append_column(
                "ids", id_lists
            )
        model().release()

    return (
        chunks.mapInArrow(
            backtrack, "doc_id long, text_hash long, chunk long, ids array<int>"
        )
        .groupBy("doc_id", "text_hash")
        .agg(
            F.flatten(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).ids).alias(
                "ids"
            )
        )
    )
