"""Pipeline from raw documents to training sequences: quality filter, two dedup stages, packing.

Each stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``. All stages but the last preserve
the input columns, regardless of their names. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from playmart.llm.columns import get_passthrough_names, set_aside
from playmart.llm.near_dedup import drop_near_duplicates
from playmart.llm.packing import pack_documents
from playmart.llm.quality import drop_low_quality
from playmart.llm.queries import PACKING_TOKENIZER, read_table, get_tokenizer_path
from playmart.llm.suffix_dedup import remove_repeated_windows
from playmart.scratch import materialize, replace_materialized

MIN_DUPLICATE_BYTES = 200
"""Minimum duplicate span to remove: under 50 words of prose, but longer than a boilerplate line."""


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or atypical of their language.

    Null and empty texts are dropped. Duplicate rows and rows with nulls in other columns are kept.
    """
    return drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity 0.8).

    Duplicate rows are reduced to one, null ids sort last, and texts without words never match.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all occurrences of duplicate spans, at character boundaries, and update ``n_chars``.

    Every row is kept, even if its text becomes empty. Null text stays null.
    """
    working_df = set_aside(docs, doc_id="doc_id", text="text", n_chars="n_chars")
    deduped = remove_repeated_windows(working_df, MIN_DUPLICATE_BYTES)
    n_chars = when(size("removed_spans") > 0, length("kept_text")).otherwise(
        col("n_chars")
    )
    overrides = {"text": "kept_text", "n_chars": n_chars}
    columns = [
        overrides.get(name, alias)
        for name, alias in zip(docs.columns, get_passthrough_names(docs))
    ]
    return deduped.select(*columns).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the pieces with their ids.

    Null or empty text yields only the end token, null ids sort last, and duplicate rows are each
    packed.
    """
    return pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (name, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        docs = (
            replace_materialized(docs, result, name)
            if index
            else materialize(result, name)
        )
    return docs
