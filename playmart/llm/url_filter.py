"""Classify URLs as allowed or blocked using rules and logistic regression on character n-grams.

Scoring is a single Spark SQL projection with no shuffle. MLlib fits the weights on hashed n-grams.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    greatest,
    lit,
    pmod,
    regexp_extract,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from playmart.llm.columns import bind_once, restore_columns, set_aside
from playmart.scratch import discard, materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_CERTAIN_MARGIN = 30.0


class Rule(NamedTuple):
    """An allow/block rule for a ``path`` prefix on a lowercase ``host`` and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression with one weight per n-gram hash bucket. Fields are JSON-serializable."""

    weights: Sequence[float]
    intercept: float
    gram_sizes: Sequence[int]

    def block_probability(self, host: str, path: str) -> Column:
        """Return the probability that a URL should be blocked, given its host and path columns."""

        def compute_margin(weights: Column) -> Column:
            # For integer terms, this matches the bucket HashingTF assigned during training.
            return aggregate(
                _hash_ngrams(host, path, self.gram_sizes),
                lit(float(self.intercept)),
                lambda acc, term: acc + weights[pmod(F.hash(term), F.size(weights))],
            )

        weights_array = from_json(lit(json.dumps(list(self.weights))), "array<double>")
        return 1 / (1 + exp(-bind_once(weights_array, compute_margin)))


def host_and_path(url_col: str) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty without ``://``."""
    text = coalesce(col(url_col).cast("string"), lit(""))
    host, path = (regexp_extract(text, _HOST_AND_PATH, group) for group in (1, 2))
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def train_url_model(
    examples: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    max_examples_per_label: int = 10_000,
    gram_sizes: Sequence[int] = (3, 4, 5),
    buckets: int = 2**15,
    reg_param: float = 1e-3,
) -> UrlModel:
    """Train a model on URLs with a boolean label, using balanced class weights.

    Samples at most ``max_examples_per_label`` distinct examples per class by hash. Examples with no
    host or label are dropped. If no example is blocked, the model allows every URL; if all examples
    are blocked, it blocks every URL.
    """
    parts = host_and_path(url_col)
    labelled = examples.select(
        *parts.values(), col(label_col).cast("boolean").cast("double")
    )
    labelled = labelled.toDF(*parts, "label").filter("host != ''").distinct()
    allowed, blocked = (
        labelled.filter(col("label") == label)
        .orderBy(xxhash64(*parts), *parts)
        .limit(max_examples_per_label)
        for label in (0, 1)
    )
    sample = materialize(allowed.union(blocked), "url-examples")
    try:
        counts = dict(sample.groupBy("label").count().collect())
        if len(counts) < 2:
            return UrlModel(
                [0.0], _CERTAIN_MARGIN * (1 if 1 in counts else -1), gram_sizes
            )
        weight = when(col("label") == 1, counts[0] / counts[1]).otherwise(1.0)
        terms = sample.withColumns(
            {"terms": _hash_ngrams(*parts, gram_sizes), "weight": weight}
        )
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=buckets
        )
        lr = LogisticRegression(
            regParam=reg_param, weightCol="weight", standardization=False
        )
        lr_model = lr.fit(hashing_tf.transform(terms))
        return UrlModel(
            lr_model.coefficients.toArray().tolist(), lr_model.intercept, gram_sizes
        )
    finally:
        discard(sample)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[Rule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to ``pages``.

    The longest matching rule takes precedence; ties go to the longer host, then to ``block``. If no
    rule matches, ``rule`` is null and the verdict is ``block`` when the model's probability exceeds
    ``threshold``, otherwise ``allow``. ``rules`` are inlined into the query plan, so limit them to
    hundreds of overrides and use longer lists as training examples instead.

    Null or malformed URLs are scored with an empty host and path. URLs are never truncated. Rows
    are classified independently, and output columns overwrite input columns of the same name.
    """
    host, path = col("host"), col("path")
    ranked_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r), reverse=True
    )
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in ranked_rules
    ]
    scored = set_aside(pages, **host_and_path(url_col)).withColumns(
        {
            "fitting": coalesce(*rule_matches, lit(None).cast("array<string>")),
            "block_probability": model.block_probability("host", "path"),
        }
    )
    predicted = when(col("block_probability") > threshold, "block").otherwise("allow")
    scored = scored.withColumns(
        {"rule": col("fitting")[0], "verdict": coalesce(col("fitting")[1], predicted)}
    )
    return restore_columns(
        scored, pages, "host", "path", "rule", "verdict", "block_probability"
    )


def _hash_ngrams(host: str, path: str, gram_sizes: Sequence[int]) -> Column:
    """Return the distinct character n-gram hashes, with host and path in separate namespaces."""

    def hash_grams(field_id: int, chars: Column, size: int) -> Column:
        count = greatest(F.size(chars) - size + 1, lit(0))
        return transform(
            F.slice(chars, 1, count),
            lambda _, i: F.hash(
                lit(field_id), *(chars[i + offset] for offset in range(size))
            ),
        )

    def hash_field(field_id: int, column: str) -> Column:
        chars = split(concat(lit("^"), column, lit("$")), "")
        return bind_once(
            chars, lambda c: concat(*(hash_grams(field_id, c, n) for n in gram_sizes))
        )

    return array_distinct(concat(hash_field(0, host), hash_field(1, path)))
