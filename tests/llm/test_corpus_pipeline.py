from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from playmart.llm.queries import read_table
from playmart.scratch import materialize
from tests.llm.corpus import replace_words, random_text, table, with_conflicting_columns
from tests.support import create_df, to_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_handles_injected_documents(spark, tiny_folder, tmp_path):
    source_rows = table(tiny_folder, "documents")
    high_quality_ids = {
        row["doc_id"] for row in table(tiny_folder, "labels") if row["quality"]
    }
    english_text = " ".join(
        r["text"]
        for r in source_rows
        if r["doc_id"] in high_quality_ids and r["lang"] == "en"
    )
    # Build new clean texts by sampling every 41st word of the source texts.
    clean_text, prefix, suffix, passage = (
        " ".join(english_text.split()[n::41][:300]) for n in range(4)
    )
    passage = " ".join(passage.split()[:51])
    injected_texts = {
        1001: clean_text,
        1002: clean_text,
        1003: replace_words(clean_text, {100}, "new"),
        1004: clean_text.upper(),
        1005: f"{prefix} <{passage}>",
        1006: f"({passage}) {suffix}",
    }
    rows = source_rows + [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_texts.items()
    ]
    create_df(spark, SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))

    docs = read_table(spark, str(tmp_path), "documents")
    texts_by_stage = []
    for name, stage in STAGES[:-1]:
        result = materialize(stage(spark, docs, str(tmp_path)), name)
        assert result.dtypes == docs.dtypes
        docs = result
        texts_by_stage.append(
            dict(docs.filter("source = 'planted'").select("doc_id", "text").collect())
        )
    assert texts_by_stage[0].keys() == {1001, 1002, 1003, 1005, 1006}
    assert texts_by_stage[1].keys() == {1001, 1005, 1006}
    assert texts_by_stage[2] == {
        1001: clean_text,
        1005: f"{prefix} <>",
        1006: f"() {suffix}",
    }
    assert docs.filter("n_chars != length(text)").isEmpty()

    pieces = run(spark, str(tmp_path))
    assert to_sorted_rows(pieces) == to_sorted_rows(
        STAGES[-1][1](spark, docs, str(tmp_path))
    )
    assert to_sorted_rows(pieces.select("doc_id").distinct()) == to_sorted_rows(
        docs.select("doc_id")
    )


def test_each_stage_handles_edge_cases_and_empty_input(spark):
    text = random_text(80, 1)
    long_text = random_text(100_000, 2)
    rows = [(1, text, "en", "a", 1)] * 2 + [
        (None, long_text, None, None, None),
        (2, ""),
        (3, None),
    ]
    docs = with_conflicting_columns(create_df(spark, SCHEMA, rows)).withColumn(
        "kept_text", lit(1)
    )
    expected_by_stage = [
        [(None, long_text), (1, text), (1, text)],
        [(None, long_text), (1, text), (2, ""), (3, None)],
        [(None, long_text), (1, ""), (1, ""), (2, ""), (3, None)],
    ]
    for (_, stage), expected in zip(STAGES, expected_by_stage):
        result = stage(spark, docs, "")
        assert result.dtypes == docs.dtypes
        assert [row[:2] for row in to_sorted_rows(result)] == expected
    packed = STAGES[-1][1](spark, docs, "").filter("start = 0")
    assert to_sorted_rows(packed.select("doc_id")) == [(None,), (1,), (1,), (2,), (3,)]
    assert all(stage(spark, docs.limit(0), "").isEmpty() for _, stage in STAGES)
