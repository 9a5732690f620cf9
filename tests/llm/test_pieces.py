"""Test encoding, decoding and token counting against the SentencePiece and tokenizers libraries."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from playmart.llm import queries
from playmart.llm.piece_encoding import PieceCodec, ViterbiStream, decode, encode
from playmart.llm.pieces import Vocabulary
from playmart.llm.token_counts import TokenCounter, count_tokens
from playmart.llm.workers import BoundedCache
from tests.llm.corpus import (
    make_documents,
    random_text,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows

# Appending this protobuf field sets a model's type to unigram, keeping its pieces and scores.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  blanks ",
    "a\n\tb\r\n",
    "日本語と😀🦩\x00",
    "<s> 1234",
    "a" * 500,
    " " * 99,
]


@pytest.fixture(scope="module")
def model_path():
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_path):
    return Path(model_path).read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def generate_test_texts():
    rng = random.Random(5)
    alphabets = ["ab ", "etaoinshr", "-=*. ", "etao é你好🦩\n.,1 ", "опрстаеи "]
    random_texts = [
        "".join(rng.choices(a, k=rng.randint(1, 60)))
        for a in alphabets
        for _ in range(150)
    ]
    return EDGE_CASE_TEXTS + random_texts


def test_bpe_ids_and_counts_match_sentencepiece(model, library):
    codec = PieceCodec(model)
    counter = TokenCounter(model)
    for text in generate_test_texts():
        ids = library.encode(text)
        assert codec.encode(text).tolist() == ids
        assert codec.decode(ids) == text
        assert counter.count(text) == len(ids)


def test_unigram_segmentation_and_tie_breaking_match_reference(model):
    unigram_model = model + UNIGRAM_MODEL_OVERRIDE
    codec = PieceCodec(unigram_model)
    counter = TokenCounter(unigram_model)
    vocabulary = Vocabulary(unigram_model)
    assert vocabulary.is_unigram and not Vocabulary(model).is_unigram
    processor = vocabulary.model
    piece_scores = [
        (
            f"\uffff{n}" if processor.is_control(n) else processor.id_to_piece(n),
            processor.get_score(n),
        )
        for n in range(processor.get_piece_size())
    ]
    float64_reference = Unigram(piece_scores, processor.unk_id(), byte_fallback=True)
    for text in generate_test_texts():
        ids = [
            token.id for token in float64_reference.tokenize(processor.normalize(text))
        ]
        assert codec.encode(text).tolist() == ids
        assert counter.count(text) == len(ids)
    # Runs of a single character have many segmentations with the same score.
    for text in (char * length for char in "a-=.x" for length in range(1, 40)):
        assert codec.encode(text).tolist() == processor.encode(text)


def test_viterbi_breaks_ties_by_longest_final_piece(model):
    vocabulary = Vocabulary(model + UNIGRAM_MODEL_OVERRIDE)
    vocabulary.scores = {"a": -1.0, "b": -1.0, "c": -1.0, "ab": -2.0, "bc": -2.0}
    assert ViterbiStream(vocabulary, {"a", "b"}).finish("abc") == ["a", "bc"]


@pytest.mark.parametrize("kind", [b"", UNIGRAM_MODEL_OVERRIDE], ids=["bpe", "unigram"])
def test_stream_emits_pieces_early_and_matches_batch_encoding(model, kind):
    codec = PieceCodec(model + kind)
    text = random_text(2000, 1).replace(" ", "")
    stream = codec.stream()
    pieces = []
    chars_emitted = 0
    lags = []
    for chars_read, char in enumerate(text, start=1):
        emitted_pieces = stream.feed(char)
        pieces += emitted_pieces
        chars_emitted += sum(map(len, emitted_pieces))
        lags.append(chars_read - chars_emitted)
    assert (
        sum(lags) / len(lags) < Vocabulary(model).longest
        and max(lags) < len(text) / 100
    )
    assert pieces + stream.finish() == codec.stream().finish(text)


def test_queries_match_sentencepiece(spark, small_folder, library):
    expected = {
        doc_id: library.encode(text)
        for doc_id, text in read_document_texts(small_folder).items()
    }
    assert to_sorted_rows(queries.piece_ids(spark, small_folder)) == sorted(
        (doc_id, ids, True) for doc_id, ids in expected.items()
    )
    counts = dict(queries.token_counts(spark, small_folder).collect())
    assert counts == {doc_id: len(ids) for doc_id, ids in expected.items()}


def test_round_trip_handles_edge_cases(spark, model_path, library):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "▁mark",
        "long text. " * 100_000,
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts)).withColumn(
        "original", col("text")
    )
    rows = decode(
        count_tokens(encode(docs, model_path), model_path), model_path
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["a.b"] == "given"
        if row.original is None:
            assert (row.ids, row.lossless, row.n_tokens, row.text) == (
                None,
                None,
                0,
                None,
            )
        else:
            assert row.ids == library.encode(row.original) and row.n_tokens == len(
                row.ids
            )
            assert row.text == library.decode(row.ids)
            assert (
                row.lossless == (row.text == row.original) == ("▁" not in row.original)
            )
    assert decode(
        count_tokens(encode(docs.limit(0), model_path), model_path), model_path
    ).isEmpty()


def test_invalid_ids_and_bytes_become_replacement_characters(
    spark, model_path, library
):
    ids = [
        library.bos_id(),
        *library.encode("ok"),
        None,
        10**6,
        library.piece_to_id("<0xFF>"),
    ]
    assert decode(
        spark.createDataFrame([(ids,)], "ids array<int>"), model_path
    ).first().text == ("ok" + 3 * "\ufffd")
    invalid_utf8_docs = spark.sql("SELECT string(X'61FF') AS text")
    assert encode(invalid_utf8_docs, model_path).first().ids == library.encode(
        "a\ufffd"
    )


def test_cache_stays_bounded_and_keeps_early_entries():
    cache = BoundedCache(len, capacity=100)
    assert all(cache[str(n)] == len(str(n)) for n in range(1000))
    assert cache["x" * 1000] == 1000
    assert len(cache) <= 100 and "0" in cache and "x" * 1000 not in cache
