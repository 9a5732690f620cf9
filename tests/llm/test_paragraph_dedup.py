from collections import defaultdict

from playmart.llm import queries
from playmart.llm.paragraph_dedup import excerpts, remove_repeated_paragraphs
from tests.llm.corpus import (
    make_documents,
    replace_words,
    brute_force_cluster_ids,
    random_text,
    shingle_set,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows


def get_deduplicated_texts(docs, **options):
    return dict(
        remove_repeated_paragraphs(docs, **options)
        .select("doc_id", "kept_text")
        .collect()
    )


def test_paragraph_dedup_matches_brute_force(spark, tiny_folder):
    lines = {
        doc_id: text.splitlines(keepends=True)
        for doc_id, text in read_document_texts(tiny_folder).items()
    }
    paragraphs = {
        (doc_id, i): line for doc_id in lines for i, line in enumerate(lines[doc_id])
    }
    shingles = {key: shingle_set(line, 5) for key, line in paragraphs.items()}
    cluster_ids = brute_force_cluster_ids(shingles)
    expected = dict.fromkeys(lines, "")
    for key, line in paragraphs.items():
        expected[key[0]] += line if cluster_ids.get(key, key) == key else ""
    assert any(
        shingles[key] != shingles[cluster_id] for key, cluster_id in cluster_ids.items()
    )
    docs = queries.read_table(spark, tiny_folder, "documents")
    assert get_deduplicated_texts(docs, passage_words=None) == expected


def test_query_removes_long_duplicates_and_preserves_unique_text(spark, small_folder):
    texts = read_document_texts(small_folder)
    rows = {
        row.doc_id: row
        for row in queries.repeated_paragraphs(spark, small_folder).collect()
    }
    assert rows.keys() == texts.keys()

    def find_doc_pairs_sharing_ngrams(corpus, ngram_size):
        doc_ids_by_ngram = defaultdict(list)
        for doc_id in sorted(corpus):
            words = corpus[doc_id].lower().split()
            for start in range(len(words) - ngram_size + 1):
                doc_ids_by_ngram[hash(tuple(words[start : start + ngram_size]))].append(
                    doc_id
                )
        return [
            (ids[0], doc_id) for ids in doc_ids_by_ngram.values() for doc_id in ids[1:]
        ]

    modified_ids = {doc_id for doc_id, row in rows.items() if row.n_removed}
    assert {
        doc_id
        for first_id, doc_id in find_doc_pairs_sharing_ngrams(texts, 50)
        if doc_id != first_id
    } <= modified_ids

    lines = {
        doc_id: list(enumerate(text.splitlines(keepends=True)))
        for doc_id, text in texts.items()
    }
    short_lines = {
        (doc_id, i): line
        for doc_id in lines
        for i, line in lines[doc_id]
        if len(line.split()) < 30
    }
    cluster_ids = brute_force_cluster_ids(
        {key: shingle_set(line, 5) for key, line in short_lines.items()}
    )
    duplicate_keys = {key for key in short_lines if cluster_ids[key] != key}
    assert {doc_id for doc_id, _ in duplicate_keys} <= modified_ids
    for doc_id in texts.keys() - {
        doc_id for _, doc_id in find_doc_pairs_sharing_ngrams(texts, 20)
    }:
        assert rows[doc_id].text == "".join(
            line for i, line in lines[doc_id] if (doc_id, i) not in duplicate_keys
        )
    assert all(
        rows[doc_id].text == texts[doc_id] for doc_id in texts.keys() - modified_ids
    )


def test_keeps_first_of_transitive_near_duplicates(spark):
    first = random_text(100, 1)
    second = replace_words(first, {10, 30}, "a")
    third = replace_words(second, {50, 70}, "b")
    dissimilar = replace_words(first, {15, 40, 60, 85}, "c")
    texts = [f"{first}\nshort line", f"short line\n{third}\nend", second, dissimilar]
    assert get_deduplicated_texts(make_documents(spark, texts)) == {
        0: texts[0],
        1: "end",
        2: "",
        3: dissimilar,
    }


def test_removes_exact_and_near_duplicate_short_paragraphs(spark):
    repeated_lines = [random_text(length, length) for length in (1, 4, 12, 27)]
    first_line = random_text(27, 50)
    second_line = random_text(27, 51)
    texts = [
        "\n\n".join(repeated_lines),
        f"{first_line}\n{second_line}",
        f"{replace_words(first_line, {26}, 'a')}\n{second_line}",
    ]
    expected = [*texts[:2], ""]
    for n, line in enumerate(repeated_lines):
        prefix = random_text(8, 100 + n)
        suffix = random_text(40, 200 + n)
        texts.append(f"{prefix}\n\n{line}\n{suffix}")
        expected.append(f"{prefix}\n\n{suffix}")
    assert get_deduplicated_texts(make_documents(spark, texts)) == dict(
        enumerate(expected)
    )


def test_deduplicates_passage_embedded_in_distinct_paragraphs(spark):
    passage = random_text(50, 1)
    texts = [
        f"{random_text(200, n + 10)} {passage} {random_text(200, n + 100)}"
        for n in range(30)
    ]
    texts.append(f"{random_text(150_000, 2)} {passage.replace(' ', chr(10), 20)}")
    deduplicated = get_deduplicated_texts(make_documents(spark, texts))
    assert deduplicated.pop(0) == texts[0]
    for doc_id, text in deduplicated.items():
        removed_words = set(texts[doc_id].split()) - set(text.split())
        assert len(removed_words) >= 20 and removed_words <= set(passage.split())


def test_every_passage_of_guaranteed_length_yields_an_excerpt():
    assert all(excerpts(28, 5, random_text(50, seed).encode()) for seed in range(2000))


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    text = random_text(60, 1)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, f"{text}\n{text}"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    result = remove_repeated_paragraphs(docs).select("doc_id", "kept_text", "place")
    expected = [(None, ""), (1, text), (1, text), (2, ""), (3, None), (4, "")]
    assert to_sorted_rows(result) == [(*row, "given") for row in expected]
    assert remove_repeated_paragraphs(docs.limit(0)).isEmpty()
