"""Synthetic text generators and reference implementations for the corpus operators."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import create_df

# Names that the operators use for intermediate and output columns, and some that need quoting.
CONFLICTING_COLUMNS = (
    "key kept place count words chars language common block size shard slot digest item class ids "
    "host rule removed_spans n_tokens start _route _range _given_0 a.b"
).split()


def make_documents(spark, texts):
    """Create a DataFrame of ``texts``, with IDs from 0 unless they are (id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("given") for name in CONFLICTING_COLUMNS})


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_document_texts(folder):
    return {row["doc_id"]: row["text"] for row in table(folder, "documents")}


def random_words(count, seed):
    """Generate random words whose n-grams are unlikely to occur anywhere else."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstu"
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(count, seed):
    return " ".join(random_words(count, seed))


def replace_words(text, positions, prefix):
    """Return ``text`` with the words at ``positions`` replaced by new tokens."""
    return " ".join(
        f"{prefix}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def shingle_set(text, size):
    tokens = (text or "").encode().lower().split()
    shingles = {tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)}
    return shingles or ({tuple(tokens)} if tokens else set())


def brute_force_cluster_ids(sets_by_key):
    """Map each key to the smallest key in its connected component, linking pairs at Jaccard >= 0.8."""
    neighbours = defaultdict(list)
    for (key_a, set_a), (key_b, set_b) in combinations(sets_by_key.items(), 2):
        if 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b)) > 0:
            intersection_size = len(set_a & set_b)
            if 100 * intersection_size >= 80 * (
                len(set_a) + len(set_b) - intersection_size
            ):
                neighbours[key_a].append(key_b)
                neighbours[key_b].append(key_a)
    cluster_ids = {}
    for root in sorted(sets_by_key):
        stack = [root]
        while stack:
            if (key := stack.pop()) not in cluster_ids:
                cluster_ids[key] = root
                stack += neighbours[key]
    return cluster_ids


def assert_no_python_or_nested_loop(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan for name in ("Python", "InArrow", "InPandas", "NestedLoop")
    )
