import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from playmart.llm import queries
from playmart.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from playmart.llm.sentence_ids import SentenceEncoder
from tests.llm.corpus import (
    make_documents,
    random_text,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def token_ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def sort_and_validate_pieces(pieces, max_length):
    """Return pieces in sequence order, asserting they are contiguous and fit within max_length."""
    rows = pieces.orderBy("sequence_id", "offset").collect()
    sequence_lengths = defaultdict(int)
    for row in rows:
        assert row.offset == sequence_lengths[row.sequence_id] and row.length > 0
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_length
    return rows


def test_query_packs_each_token_once_in_order_with_little_padding(
    spark, small_folder, ids_of
):
    expected = {
        doc_id: ids_of(text)
        for doc_id, text in read_document_texts(small_folder).items()
    }
    rows = sort_and_validate_pieces(queries.packed_pieces(spark, small_folder), 2048)
    doc_offsets = defaultdict(int)
    for row in rows:
        ids = expected[row.doc_id]
        assert (row.start, row.doc_tokens) == (doc_offsets[row.doc_id], len(ids))
        doc_offsets[row.doc_id] += row.length
        assert row.ids_crc32 == zlib.crc32(
            token_ids_to_bytes(ids[row.start : doc_offsets[row.doc_id]])
        )
    assert list(doc_offsets.items()) == sorted(
        (doc_id, len(ids)) for doc_id, ids in expected.items()
    )
    assert sum(doc_offsets.values()) > 0.98 * 2048 * len(
        {row.sequence_id for row in rows}
    )


def test_find_optimal_cuts_minimizes_cost():
    rng, max_length = random.Random(1), 20
    for _ in range(300):
        positions = [
            0,
            *accumulate(rng.randint(1, 12) for _ in range(rng.randint(1, 40))),
        ]
        penalty = {position: rng.choice([0, 3, 30]) for position in positions}
        min_cost = {0: 0}
        for end in positions[1:]:
            candidate_costs = [
                cost + max_length - end + start
                for start, cost in min_cost.items()
                if end - start <= max_length
            ]
            min_cost[end] = min(candidate_costs) + penalty[end]
        cuts = find_optimal_cuts(positions, list(penalty.values()), max_length)
        assert (cuts[0], cuts[-1]) == (0, positions[-1])
        assert all(0 < b - a <= max_length for a, b in pairwise(cuts))
        assert (
            sum(max_length - (b - a) + penalty[b] for a, b in pairwise(cuts))
            == min_cost[positions[-1]]
        )


def test_cuts_prefer_document_then_sentence_boundaries(spark, path):
    docs = make_documents(
        spark, ["a b c d e f.", "a b. c d e.", "a b c d e f. a b c d e f."]
    )
    rows = sort_and_validate_pieces(
        pack_documents(docs, path, PackingConfig(length=10)), 10
    )
    assert [(row.sequence_id, row.doc_id, row.length) for row in rows] == [
        (0, 0, 8),
        (1, 1, 8),
        (2, 2, 7),
        (3, 2, 8),
    ]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(queries.get_tokenizer_path(name)).read_bytes()
    encoder = SentenceEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    assert encoder.by_word == (name == queries.PACKING_TOKENIZER)
    rng = random.Random(2)
    fragments = [
        *"abSTÉéßÿİΣ'.!?#$,1 \n\t\x0b\x1c\x85\xa0\u0301😀日",
        "'s",
        "<|endoftext|>",
        "the ",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode())[0].tolist() == expected
    assert encoder.encode(b"a 3.1 b. c!")[1].tolist() == [6, 8]


def test_packs_edge_cases_across_blocks_regardless_of_partitioning(spark, path, ids_of):
    ordered_rows = [
        (-5, None),
        (0, ""),
        (1, "no end " * 50_000),
        *[(2, "again.")] * 200,
    ]
    ordered_rows += [(n, random_text(30, n)) for n in range(3, 60)] + [
        (2**62, " "),
        (None, "last"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, random.Random(3).sample(ordered_rows, len(ordered_rows)))
    )
    pieces = pack_documents(docs, path, PackingConfig(length=64), block_bytes=2000)
    expected = token_ids_to_bytes(
        [token_id for _, text in ordered_rows for token_id in ids_of(text)]
    )
    assert b"".join(row.ids for row in sort_and_validate_pieces(pieces, 64)) == expected
    repartitioned_pieces = pack_documents(
        docs.repartition(5), path, PackingConfig(length=64), block_bytes=2000
    )
    assert to_sorted_rows(repartitioned_pieces) == to_sorted_rows(pieces)

    sequences = to_sorted_rows(assemble_sequences(pieces, 64, pad_id=7))
    assert b"".join(ids[: 4 * count] for _, count, ids in sequences) == expected
    assert all(
        ids[4 * count :] == token_ids_to_bytes([7] * (64 - count))
        for _, count, ids in sequences
    )
    assert pack_documents(docs.limit(0), path).isEmpty()
