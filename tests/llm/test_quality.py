import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from playmart.llm import queries
from playmart.llm.quality import (
    COUNT_COLUMNS,
    RESULT_COLUMNS,
    drop_low_quality,
    fit_references,
    jensen_shannon,
    evaluate_quality,
    quality_report,
)
from tests.llm.corpus import (
    assert_no_python_or_nested_loop,
    random_text,
    table,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string"


def plain_counts(text):
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def references(spark, small_folder):
    return fit_references(queries.read_table(spark, small_folder, "documents"))


@pytest.fixture(scope="module")
def clean_text(small_folder):
    high_quality_ids = {
        row["doc_id"] for row in table(small_folder, "labels") if row["quality"]
    }
    rows = table(small_folder, "documents")
    candidates = (
        r
        for r in rows
        if r["doc_id"] in high_quality_ids and r["lang"] == "en" and r["n_chars"] > 2000
    )
    return next(candidates)["text"]


def test_counts_are_exact_and_predictions_agree_with_held_out_labels(
    spark, small_folder, references
):
    result = queries.quality_verdicts(spark, small_folder)
    evaluated = evaluate_quality(
        queries.read_table(spark, small_folder, "documents"), references
    )
    assert_no_python_or_nested_loop(evaluated)
    assert to_sorted_rows(result) == to_sorted_rows(
        evaluated.select("doc_id", *RESULT_COLUMNS)
    )
    rows = {row.doc_id: row for row in result.collect()}
    texts = read_document_texts(small_folder)
    assert {doc_id: row[1:6] for doc_id, row in rows.items()} == {
        doc_id: plain_counts(texts[doc_id]) for doc_id in texts
    }
    for row in rows.values():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)

    labels = [
        row
        for row in table(small_folder, "labels")
        if not rows[row["doc_id"]].base_failed
    ]
    confusion_matrix = Counter(
        (row["quality"], rows[row["doc_id"]].kept) for row in labels
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_counts_are_exact_for_edge_case_texts(spark, references):
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "a b c",
        "a a a a",
        "a b c d a b c",
        "a b c\x01 a b c 1 a b c",
        "x\nx\n\n\nx\r\n \n \nx",
        "no\u00a0break 😀😀 <#> \u2028",
        "one two three " * 40 + random_text(120, 1),
        "one two three " * 40 + random_text(119, 1),
        "again " * 100_000 + random_text(100_000, 2),
    ]
    docs = create_df(
        spark, SCHEMA, [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    )
    result = to_sorted_rows(
        evaluate_quality(docs, references).select(
            "doc_id", *COUNT_COLUMNS, "base_failed"
        )
    )
    assert [row[1:6] for row in result] == list(map(plain_counts, texts))
    assert [row[6] for row in result] == [True] * 9 + [False, True, False]


def test_char_and_word_histograms_detect_different_corruptions(
    spark, references, clean_text
):
    # A clean text followed by synthetic, deliberately corrupted examples.
    rows = [
        (0, clean_text, "en"),
        (1, clean_text.upper(), "en"),
        (2, random_text(400, 3), "en"),
        (3, clean_text, "de"),
        (4, clean_text.upper(), "tlh"),
    ]
    evaluated = (
        evaluate_quality(create_df(spark, SCHEMA, rows), references)
        .orderBy("doc_id")
        .collect()
    )
    clean, uppercased, gibberish, _, unknown_lang = evaluated
    assert [row.kept for row in evaluated] == [True, False, False, False, True]
    assert (
        uppercased.word_distance == clean.word_distance
        and uppercased.char_distance > 0.7
    )
    assert gibberish.char_distance < 0.2 < gibberish.word_distance
    assert unknown_lang.char_distance is None and unknown_lang.word_distance is None


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([1, 0], [0, 3]), ([2, 6], [1, 3]), ([1, 1], [1, 0]), ([0, 0], [1, 1])]
    histograms = spark.createDataFrame(pairs, "p array<int>, q array<int>")
    distances = [
        row[0] for row in histograms.select(jensen_shannon("p", "q")).collect()
    ]
    assert distances == [
        1,
        0,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    ]


def test_low_quality_duplicates_do_not_skew_reference_distribution(spark, tiny_folder):
    docs = queries.read_table(spark, tiny_folder, "documents").select(
        "doc_id", "text", "lang"
    )
    low_quality_docs = spark.range(1000, 1400).select(
        "id", lit(random_text(90, 4).upper()), lit("en")
    )
    assert to_sorted_rows(
        drop_low_quality(docs.union(low_quality_docs))
    ) == to_sorted_rows(drop_low_quality(docs))


def test_handles_nulls_duplicates_and_conflicting_columns(
    spark, references, clean_text
):
    rows = [
        (None, clean_text, None),
        (1, clean_text, "en"),
        (1, clean_text, "en"),
        (2, None, None),
    ]
    docs = with_conflicting_columns(create_df(spark, SCHEMA, rows))
    filtered = drop_low_quality(docs, references)
    assert filtered.columns == docs.columns
    assert to_sorted_rows(filtered) == to_sorted_rows(docs.filter("text IS NOT NULL"))
    evaluated = evaluate_quality(docs)
    assert (
        to_sorted_rows(evaluated.select("kept", "words"))
        == [(False, "given")] + [(True, "given")] * 3
    )
    assert to_sorted_rows(quality_report(docs)) == to_sorted_rows(
        evaluated.select("doc_id", *RESULT_COLUMNS)
    )
    assert (
        evaluate_quality(docs.limit(0)).isEmpty()
        and quality_report(docs.limit(0)).isEmpty()
    )
