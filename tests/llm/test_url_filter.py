import math
import random

import pytest
from pyspark.ml.feature import HashingTF

from playmart.llm import url_filter
from playmart.llm.queries import URL_RULES, url_verdicts
from playmart.llm.url_filter import Rule, UrlModel, classify_urls, train_url_model
from tests.llm.corpus import (
    assert_no_python_or_nested_loop,
    with_conflicting_columns,
    random_words,
)
from tests.support import get_final_plan, create_df, to_sorted_rows

BLOCK_ALL_MODEL = UrlModel([0.0], 5.0, [3])


def generate_labeled_urls(spark, seed):
    """Generate synthetic labeled URLs; blocked URLs have a spam keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for page_id, name in enumerate(random_words(600, seed)):
        topic = rng.choice(
            ["casino", "pills"] if page_id % 5 == 0 else ["news", "garden", "docs"]
        )
        host_and_path = (
            f"{name}-{topic}.test/{page_id}"
            if page_id % 2
            else f"{name}.test/{topic}/{page_id}"
        )
        rows.append((page_id, f"https://{host_and_path}", int(page_id % 5 == 0)))
    return create_df(spark, "page_id bigint, url string, blocked int", rows)


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(generate_labeled_urls(spark, 1), buckets=2**12)


def test_model_generalizes_to_unseen_urls(spark, model):
    classified = classify_urls(generate_labeled_urls(spark, 2), model)
    assert_no_python_or_nested_loop(classified)
    assert "Exchange" not in get_final_plan(classified)
    assert classified.filter("(verdict = 'block') != (blocked = 1)").count() <= 6


def test_sql_scores_match_hashing_tf_scores(spark, model):
    classified = classify_urls(generate_labeled_urls(spark, 3).limit(20), model)
    terms = classified.withColumn(
        "terms", url_filter._hash_ngrams("host", "path", model.gram_sizes)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=len(model.weights)
    )
    for row in hashing_tf.transform(terms).collect():
        margin = row.features.dot(model.weights) + model.intercept
        assert row.block_probability == pytest.approx(1 / (1 + math.exp(-margin)))


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, "block"),
        "": ("", "", None, "block"),
        "a.com/en/": ("", "", None, "block"),
        "http://A.COM/En/?x=/y": ("a.com", "/En/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "block"),
        "http://a.com?next=http://b.com/": ("a.com", "", None, "block"),
        "http://a.com:80/#/x": ("a.com:80", "/", None, "block"),
        "://É.telecom/": ("É.telecom", "/", None, "block"),
        "x://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "x://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://a.net/fr/\nb": ("a.net", "/fr/\nb", "net/fr/", "block"),
    }
    classified = classify_urls(
        create_df(spark, "url string", [(url,) for url in cases]),
        BLOCK_ALL_MODEL,
        URL_RULES,
    )
    assert {row.url: row[1:5] for row in classified.collect()} == cases


def test_handles_rule_ties_long_urls_duplicates_and_conflicting_columns(spark, model):
    rules = [
        Rule("block", "a.test"),
        Rule("allow", "a.test"),
        Rule("allow", "test", "/ab"),
    ]
    urls = ["x://a.test/ab"] * 2 + ["x://b.test/" + "é/" * 50_000 + "casino/pills/"]
    pages = with_conflicting_columns(
        create_df(spark, "url string", [(url,) for url in urls])
    )
    classified = classify_urls(pages, model, rules).select("rule", "verdict", "key")
    assert (
        to_sorted_rows(classified)
        == [(None, "block", "given")] + [("a.test/", "block", "given")] * 2
    )


def test_handles_single_class_and_empty_training_data(spark):
    rows = [(1, "x://a.test/", 1), (None, "x://b.test/", None), (3, None, 0)]
    pages = create_df(spark, "page_id bigint, url string, blocked int", rows)
    assert {row.verdict for row in url_verdicts(pages, pages).collect()} == {"block"}
    assert {row.verdict for row in url_verdicts(pages, pages.limit(0)).collect()} == {
        "allow"
    }
    assert url_verdicts(pages.limit(0), pages).isEmpty()
