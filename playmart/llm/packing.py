"""Pack documents into fixed-length token sequences, preserving document order."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, rpad

from playmart.llm.columns import row_key, text_bytes
from playmart.llm.sentence_ids import SentenceEncoder
from playmart.llm.workers import iter_rows, ship_library
from playmart.operators.ranking import with_exclusive_prefix_sum

ID_BYTES = 4
_SEQUENCES_PER_BLOCK = 2**32
_ROW_BYTES = 64
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id, and cut penalties measured in padding tokens.

    A cut between documents has no penalty, and a cut between sentences costs ``sentence_penalty``.
    A sentence longer than 1/32 of the sequence length may also be cut at intervals of that size,
    at a cost of ``truncation_penalty``.
    """

    length: int = 2048
    end_id: int = 1
    sentence_penalty: int = 32
    truncation_penalty: int = 128

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("length must be at least 1")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    packing: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per *piece*.

    A piece is the part of a document that falls in one sequence. It covers ``length`` tokens from
    position ``start`` of document ``doc_id``, which has ``doc_tokens`` tokens in total, and is
    placed at ``offset`` in ``sequence_id``. ``ids`` stores the token ids as little-endian 32-bit
    integers.

    Documents are sorted by integer id and split into blocks of about ``block_bytes``. Within each
    block, cuts are chosen to minimize padding plus penalties. Sequence ids increase in document
    order, have gaps between blocks, and do not depend on the input's partitioning.

    A null or empty text produces only the end-of-document token, and a long text spans as many
    sequences as needed. Null ids sort last, rows that share an id are ordered by a hash of their
    text, and duplicate rows are each packed. Ties in cost are broken in favor of later cuts. Other
    columns are ignored, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    ship_library(spark)
    tokenizer = spark.sparkContext.broadcast(Path(tokenizer_path).read_bytes())
    texts = docs.select(
        row_key(id_column, text).alias("key"), text_bytes(text).alias("text")
    )
    sizes = texts.groupBy("key").agg(F.sum(F.length("text") + _ROW_BYTES).alias("size"))
    blocks = with_exclusive_prefix_sum(sizes, "before", "size", ["key"])
    blocks = blocks.selectExpr("key", f"before div {block_bytes} AS block")

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in groupby(iter_rows(batches), itemgetter(0)):
            sequence_id = block_id * _SEQUENCES_PER_BLOCK
            for chunk in _split_block(rows, 2 * block_bytes):
                pieces = _pack_block(
                    chunk, _get_encoder(tokenizer.value), packing, sequence_id
                )
                sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    return (
        texts.join(blocks, "key")
        .repartition("block")
        .sortWithinPartitions("block", "key")
        .selectExpr("block", "bigint(key.id) AS id", "text")
        .mapInArrow(pack_blocks, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens`` and its ``ids`` padded to ``length``."""
    token_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        rpad(token_ids, length * ID_BYTES, padding).alias("ids"),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Select the ``positions`` that minimize padding plus penalties, including the first and last.

    A sequence from boundary ``i`` to ``j`` costs ``length - positions[j] + positions[i]`` plus the
    penalty of ``j``. The best ``i`` is therefore the one within ``length`` tokens that minimizes
    cost plus position. A monotonic queue tracks that minimum, so the search is linear in the number
    of boundaries.
    """
    backpointers = [0] * len(positions)
    queue = deque([(positions[0], 0)])
    for j in range(1, len(positions)):
        min_position = positions[j] - length
        while positions[queue[0][1]] < min_position:
            queue.popleft()
        cost, backpointers[j] = queue[0]
        cost += length + penalties[j]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, j))

    cuts = [len(positions) - 1]
    while cuts[-1]:
        cuts.append(backpointers[cuts[-1]])
    return [positions[cut] for cut in reversed(cuts)]


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> SentenceEncoder:
    return SentenceEncoder(definition)


def _split_block(rows: Iterable[tuple], target_bytes: int) -> Iterator[list[tuple]]:
    """Split a block into chunks; only blocks with many duplicate rows need more than one."""
    chunk, chunk_bytes = [], 0
    for row in rows:
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(row)
        chunk_bytes += len(row[2]) + _ROW_BYTES
    yield chunk


def _pack_block(
    rows: list[tuple],
    encoder: SentenceEncoder,
    packing: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    end_token = np.array([packing.end_id], np.uint32)
    token_arrays = []
    sentence_ends = []
    doc_offsets = [0]
    for _, _, text in rows:
        ids, ends = encoder.encode(text)
        token_arrays += (ids, end_token)
        sentence_ends.append(ends[ends < len(ids)] + doc_offsets[-1])
        doc_offsets.append(doc_offsets[-1] + len(ids) + 1)
    doc_offsets = np.array(doc_offsets)
    cuts = _compute_cuts(doc_offsets, np.concatenate(sentence_ends), packing)

    boundaries = np.union1d(doc_offsets, cuts)
    starts = boundaries[:-1]
    doc_indices = doc_offsets.searchsorted(starts, "right") - 1
    sequence_indices = cuts.searchsorted(starts, "right") - 1
    buffers = (
        (boundaries * ID_BYTES).astype(np.int32),
        np.concatenate(token_arrays, dtype="<u4"),
    )
    ids = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
    return pa.record_batch(
        {
            "doc_id": pa.array([row[1] for row in rows], pa.int64()).take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(boundaries),
            "ids": ids,
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
        }
    )


def _compute_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, packing: PackingConfig
) -> np.ndarray:
    boundaries = np.sort(np.concatenate([doc_offsets, sentence_ends]))
    step = max(packing.length // 32, 1)
    grid = np.arange(step, boundaries[-1], step)
    next_idx = boundaries.searchsorted(grid)
    forced_cuts = grid[
        (boundaries[next_idx] != grid)
        & (boundaries[next_idx] - boundaries[next_idx - 1] > step)
    ]

    groups = (doc_offsets, sentence_ends, forced_cuts)
    costs = (0, packing.sentence_penalty, packing.truncation_penalty)
    positions = np.concatenate(groups)
    penalties = np.repeat(costs, [len(group) for group in groups])
    order = positions.argsort()
    cuts = find_optimal_cuts(
        positions[order].tolist(), penalties[order].tolist(), packing.length
    )
    return np.array(cuts)
