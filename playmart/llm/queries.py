"""Jobs that run the operators with production settings on a folder of corpus tables.

The folder contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``embeddings.parquet`` (``vec_id``, ``embedding``) and ``pages.parquet`` (``page_id``, ``url``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, log1p, sha2, size

from playmart.llm.columns import text_bytes
from playmart.llm.kd_search import quantize_vector, top_k
from playmart.llm.minhash import SimilarityConfig
from playmart.llm.near_dedup import cluster_near_duplicates
from playmart.llm.packing import pack_documents
from playmart.llm.paragraph_dedup import remove_repeated_paragraphs
from playmart.llm.piece_encoding import encode
from playmart.llm.quality import quality_report
from playmart.llm.sharding import assign_shards
from playmart.llm.suffix_dedup import remove_repeated_windows
from playmart.llm.token_counts import count_tokens
from playmart.llm.url_filter import Rule, classify_urls, train_url_model

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances from its language reference, and quality flags."""
    return quality_report(read_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    encoded = encode(
        read_table(spark, folder, "documents"), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded.select("doc_id", "ids", "lossless")


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return each document's removal stats and checksum."""
    deduped = remove_repeated_windows(
        read_table(spark, folder, "documents"), window=400
    )
    return deduped.select(
        "doc_id",
        *_removal_stats_columns(),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen paragraphs and passages, returning the text and removal stats."""
    deduped = remove_repeated_paragraphs(read_table(spark, folder, "documents"))
    return deduped.select(
        "doc_id", *_removal_stats_columns(), col("kept_text").alias("text")
    )


def _removal_stats_columns() -> list[Column]:
    num_bytes = length(text_bytes("text")).cast("bigint")
    return [
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
    ]


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize vectors to steps of 1/64 and find the top 20 by inner product for every 20th id."""
    vectors = read_table(spark, folder, "embeddings")
    vectors = vectors.select(
        "vec_id", quantize_vector("embedding", 64).alias("embedding")
    )
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"), get_tokenizer_path(PACKING_TOKENIZER)
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and a 0.8 similarity threshold."""
    documents = read_table(spark, folder, "documents")
    return cluster_near_duplicates(
        documents, SimilarityConfig(shingle_words=2, threshold=0.8)
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 byte-balanced shards, clustered by language, source and length.

    ``law`` names the balancing criterion. ``grown_shard`` applies only to sharding based solely on
    ids, so it is null here.
    """
    documents = read_table(spark, folder, "documents")
    manifest = assign_shards(documents, ["lang", "source", log1p("n_chars")], shards=24)
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def url_verdicts(pages: DataFrame, examples: DataFrame) -> DataFrame:
    """Classify pages by ``URL_RULES``, falling back to a model trained on ``examples``.

    ``examples`` must have ``url`` and ``blocked`` columns.
    """
    classified = classify_urls(pages, train_url_model(examples), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), get_tokenizer_path(PIECE_MODEL)
    )
    return counts.select("doc_id", "n_tokens")
