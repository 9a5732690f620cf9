import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from playmart.llm import queries, suffix_dedup
from playmart.llm.suffix_dedup import (
    cut_runs,
    remove_repeated_windows,
    find_tied_suffixes,
)
from tests.llm.corpus import (
    make_documents,
    random_text,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows


def brute_force_span_removal(texts, window):
    """Yield the removed spans and remaining bytes of each text by counting every byte window."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        c[start : start + window]
        for c in contents
        for start in range(len(c) - window + 1)
    )
    for content in contents:
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if window_counts[content[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield spans, bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )


def assert_matches_brute_force(spark, texts, window, **options):
    result = remove_repeated_windows(
        make_documents(spark, texts), window, **options
    ).orderBy("doc_id")
    actual = [
        (list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in result.collect()
    ]
    assert actual == list(brute_force_span_removal(texts, window))


def test_query_matches_brute_force(spark, tiny_folder):
    texts = read_document_texts(tiny_folder)
    expected = []
    for (doc_id, text), (spans, kept_bytes) in zip(
        texts.items(), brute_force_span_removal(texts.values(), 400)
    ):
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert to_sorted_rows(queries.repeated_windows(spark, tiny_folder)) == sorted(
        expected
    )


@pytest.mark.parametrize("window", [1, 13, 16])
def test_handles_frequent_repeats_in_random_binary_alphabet_texts(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 200))) for _ in range(40)]
    assert_matches_brute_force(spark, [*texts, "z"], window)


def test_window_boundary_edge_cases(spark):
    full_window = random_text(99, 1)[:400]
    short_window = random_text(99, 2)[:399]
    split_window = random_text(99, 3)[:400]
    texts = [
        None,
        "",
        f"<{full_window}>",
        f"[{full_window}",
        f"<{short_window}>",
        f"[{short_window}]",
    ]
    texts += [
        split_window,
        split_window[:200],
        split_window[200:],
        "x" * 400,
        "y" * 401,
        "ha " * 5000,
    ]
    assert_matches_brute_force(spark, texts, 400)


def test_repartitions_oversized_buckets_without_losing_matches(spark, monkeypatch):
    passage = random_text(40, 1)
    line = random_text(11, 2)
    texts = [
        f"{random_text(20, n)} {passage if n % 2 else line} {random_text(20, n + 80)}"
        for n in range(80)
    ]
    search_widths = []
    original = suffix_dedup._shared_runs
    monkeypatch.setattr(
        suffix_dedup,
        "_shared_runs",
        lambda *args: search_widths.append(args[2]) or original(*args),
    )
    assert_matches_brute_force(spark, texts + texts[:3], 100, bucket_runs=2)
    assert search_widths == [75, 4, 1]


def test_searches_long_texts_without_truncation(spark):
    passage = random_text(100, 1)
    texts = [f"{random_text(150_000, 2)}({passage})", f"{passage}!" + "-" * 1_000_000]
    first, second = (
        remove_repeated_windows(make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert first.kept_text == texts[0].replace(passage, "")
    assert second.kept_text == "!"
    assert len(cut_runs(b"-" * 1_000_000, 400, 300)) < 1000


def test_kept_text_drops_partial_utf8_characters(spark):
    # In UTF-8, "é" and "©" share their last byte; "é" and "è" share their first byte.
    docs = make_documents(spark, ["aé0123456789éb", "c©0123456789èd"])
    rows = remove_repeated_windows(docs, 10).orderBy("doc_id").collect()
    assert [row.kept_bytes for row in rows] == [b"a\xc3\xa9b", b"c\xc2\xa8d"]
    assert [row.kept_text for row in rows] == ["ab", "cd"]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    duplicate_text, unique_text, other_text = (
        random_text(30, seed) for seed in range(3)
    )
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
        (None, other_text),
        (None, None),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    result = remove_repeated_windows(docs, 50).select("doc_id", "kept_text", "key")
    expected = [(None, None), (None, other_text), (1, ""), (1, ""), (1, unique_text)]
    assert to_sorted_rows(result) == [(*row, "given") for row in expected]
    assert remove_repeated_windows(docs.limit(0)).isEmpty()


def test_radix_sort_orders_tied_suffixes():
    data = bytes(random.Random(1).choices(b"\x00\xff", k=3000))
    depth = 11
    starts = np.arange(len(data) - depth + 1)
    windows = [data[start : start + depth] for start in starts]
    window_counts = Counter(windows)
    order = find_tied_suffixes(data, starts, np.zeros(len(starts), int), depth)
    assert [windows[n] for n in order] == sorted(
        w for w in windows if window_counts[w] > 1
    )
