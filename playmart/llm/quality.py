"""Filter out documents whose character or word distribution is an outlier for their language.

All logic uses row-level Spark SQL expressions or aggregations over narrow rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    log2,
    lower,
    median,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    rint,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from playmart.llm.columns import bind_once, digest, restore_columns, set_aside
from playmart.operators.joins import spread_join
from playmart.operators.ranking import top_per_group
from playmart.scratch import materialize, replace_materialized

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
_NON_SPACE_WHITESPACE = r"[\x09-\x0D]"
_SPACES_AND_LOWERCASE = r"[a-z ]+|[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Character histogram bins, in order: whitespace, lowercase letters, these classes (symbols,
# uppercase letters, digits and prose punctuation), and all other characters.
_RARER_CLASSES = (
    SYMBOL,
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}]""",
)
_SYMBOL_BIN = 2
_WINDOW_WORDS = 3

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = (
    *COUNT_COLUMNS,
    "base_failed",
    "kept",
    "char_distance",
    "word_distance",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Sampling noise makes a histogram of ``n`` observations diverge from its source distribution in
    proportion to ``1 / n``. The squared distance may therefore exceed the squared threshold by
    ``noise / n``, which keeps short documents from being rejected by chance.

    A language's reference uses its ``common_words`` most frequent words and requires at least
    ``min_documents`` distinct texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.15
    char_noise: float = 12.0
    max_word_distance: float = 0.3
    word_noise: float = 5.0
    common_words: int = 20
    min_documents: int = 10


DEFAULT_RULES = QualityRules()


def fit_references(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Return one row per language with ``common`` words and reference histograms fit on ``docs``.

    ``usual_chars`` and ``usual_words`` hold each bin's median frequency over the distinct texts
    that meet the minimum length, so they are robust to outliers and duplicates. A language with too
    few such texts gets no reference. A null language is mapped to ``''``.
    """
    texts = docs.select(
        _null_to_empty(language).alias("language"), _null_to_empty(text).alias("text")
    )
    vocabularies = _build_vocabularies(texts, rules)
    histograms = _compute_reference_histograms(
        _with_histograms(texts, vocabularies), rules
    )
    return replace_materialized(
        vocabularies, vocabularies.join(histograms, "language"), "references"
    )


def quality_report(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    id_column: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Return ``doc_id`` and the ``RESULT_COLUMNS`` for each document.

    Results match :func:`evaluate_quality` with its default references. Because no text is returned,
    one narrow metrics table is reused for both fitting and evaluation.
    """
    texts = docs.select(id_column, _null_to_empty(language), _null_to_empty(text))
    texts = texts.toDF("doc_id", "language", "text")
    vocabularies = _build_vocabularies(texts, rules)
    metrics = _with_struct_fields(
        _with_histograms(texts, vocabularies), _compute_text_counts("text")
    )
    metrics = replace_materialized(
        vocabularies, metrics.drop("text", "common"), "measurements"
    )
    joined = spread_join(
        metrics, _compute_reference_histograms(metrics, rules), ["language"], "left"
    )
    return _with_quality_flags(joined, rules).select("doc_id", *RESULT_COLUMNS)


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = DEFAULT_RULES,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Add the ``RESULT_COLUMNS`` to ``docs``, overwriting existing columns with the same names.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters matching
    ``SYMBOL``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by repeated trigrams. ``base_failed`` flags texts that are
    too short or too repetitive. ``char_distance`` and ``word_distance`` are Jensen-Shannon
    distances (0 to 1) from the language's reference histograms. ``kept`` is true if a document
    passes all ``rules``.

    ``references`` come from :func:`fit_references` and are fit on ``docs`` by default. If a text is
    too short or its language has no reference, the distances are null and their checks are skipped.
    For a null or empty language, only characters are compared. A null text is treated as empty and
    fails. Texts are never truncated. Rows are evaluated independently, so duplicate rows and null
    ids need no special handling. Empty input produces an empty result.
    """
    if references is None:
        references = fit_references(docs, rules, text, language)
    df = set_aside(docs, text=_null_to_empty(text), language=_null_to_empty(language))
    df = spread_join(df, references, ["language"], "left")
    df = _with_struct_fields(
        _with_struct_fields(df, _compute_text_counts("text")),
        _build_histograms("text", "common"),
    )
    return restore_columns(_with_quality_flags(df, rules), docs, *RESULT_COLUMNS)


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = DEFAULT_RULES,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    evaluated = evaluate_quality(
        set_aside(docs, text=text, lang=language), references, rules
    )
    return restore_columns(evaluated.filter("kept"), docs)


def jensen_shannon(first: str, second: str) -> Column:
    """Return the base-2 Jensen-Shannon distance of two histograms, or null if either sums to 0."""

    def bin_divergence(p: Column, q: Column) -> Column:
        p_term, q_term = (
            when(x == 0, 0.0).otherwise(x * log2(2 * x / (p + q))) for x in (p, q)
        )
        return (p_term + q_term) / 2

    return sqrt(
        F.abs(
            _array_sum(
                zip_with(
                    _normalize_histogram(first),
                    _normalize_histogram(second),
                    bin_divergence,
                )
            )
        )
    )


def _build_vocabularies(texts: DataFrame, rules: QualityRules) -> DataFrame:
    terms = texts.select("language", explode(_extract_terms("text")).alias("term"))
    counts = terms.groupBy("language", "term").count()
    return materialize(
        top_per_group(counts, ["language"], [desc("count"), "term"], rules.common_words)
        .groupBy("language")
        .agg(sort_array(collect_list("term")).alias("common")),
        "common-words",
    )


def _with_histograms(texts: DataFrame, vocabularies: DataFrame) -> DataFrame:
    df = spread_join(texts, vocabularies, ["language"], "left")
    return _with_struct_fields(df, _build_histograms("text", "common")).withColumn(
        "digest", digest("text")
    )


def _compute_reference_histograms(
    histograms: DataFrame, rules: QualityRules
) -> DataFrame:
    return (
        histograms.filter(_array_sum("words") >= rules.min_words)
        .select("language", "digest", "chars", "words")
        .distinct()
        .select(
            "language", *(_per_mille(name).alias(name) for name in ("chars", "words"))
        )
        .groupBy("language")
        .agg(
            F.count("*").alias("documents"),
            _bin_medians("chars", len(_RARER_CLASSES) + 3).alias("usual_chars"),
            _bin_medians("words", rules.common_words + 1).alias("usual_words"),
        )
        .filter(col("documents") >= rules.min_documents)
    )


def _with_quality_flags(df: DataFrame, rules: QualityRules) -> DataFrame:
    has_min_words = col("n_words") >= rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    has_language = col("language") != ""
    df = df.withColumns(
        {
            "n_symbols": col("chars")[_SYMBOL_BIN].cast("bigint"),
            "base_failed": ~has_min_words | is_repetitive,
            "char_distance": when(
                has_min_words, jensen_shannon("chars", "usual_chars")
            ),
            "word_distance": when(
                has_min_words & has_language, jensen_shannon("words", "usual_words")
            ),
        }
    )
    passes_rules = (
        ~col("base_failed")
        & _is_within_limit(
            "char_distance", rules.max_char_distance, rules.char_noise, "chars"
        )
        & _is_within_limit(
            "word_distance", rules.max_word_distance, rules.word_noise, "words"
        )
    )
    return df.withColumn("kept", passes_rules)


def _is_within_limit(
    distance: str, limit: float, noise: float, histogram: str
) -> Column:
    max_squared_distance = limit**2 + try_divide(lit(noise), _array_sum(histogram))
    return coalesce(F.pow(distance, 2) <= max_squared_distance, lit(True))


def _null_to_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalize_histogram(histogram: str) -> Column:
    return bind_once(
        _array_sum(histogram),
        lambda total: transform(histogram, lambda n: try_divide(n, total)),
    )


def _per_mille(histogram: str) -> Column:
    """Round frequencies to per mille, so an exact median needs at most 1,001 counters."""
    return transform(_normalize_histogram(histogram), lambda freq: rint(1000 * freq))


def _bin_medians(histogram: str, num_bins: int) -> Column:
    return array_compact(array(*(median(get(histogram, i)) for i in range(num_bins))))


def _extract_terms(text: str) -> Column:
    return array_remove(split(lower(text), r"\P{L}+"), "")


def _with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns, using a generator so they are evaluated only once."""
    return df.select("*", inline(array(struct_column)))


def _build_histograms(text: str, common_words: str) -> Column:
    """Bin ``chars`` by character class and ``words`` by common word, with a final catch-all bin."""

    def build_word_histogram(terms: Column) -> Column:
        counts = transform(
            common_words, lambda w: size(terms) - size(array_remove(terms, w))
        )
        return _append_remainder_bin(counts, size(terms))

    char_histogram = _append_remainder_bin(_char_class_counts(text), length(text))
    return struct(
        char_histogram.alias("chars"),
        bind_once(_extract_terms(text), build_word_histogram).alias("words"),
    )


def _append_remainder_bin(counts: Column, total: Column) -> Column:
    return bind_once(
        counts, lambda bins: array_append(bins, total - _array_sum(bins).cast("int"))
    )


def _char_class_counts(text: str) -> Column:
    def count_by_class(rare_chars: Column, num_spaces: Column) -> Column:
        return array(
            num_spaces + regexp_count(rare_chars, lit(_NON_SPACE_WHITESPACE)),
            length(text) - num_spaces - length(rare_chars),
            *(regexp_count(rare_chars, lit(pattern)) for pattern in _RARER_CLASSES),
        )

    num_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
    rare_chars = regexp_replace(text, _SPACES_AND_LOWERCASE, "")
    return bind_once(
        rare_chars,
        lambda chars: bind_once(num_spaces, lambda count: count_by_class(chars, count)),
    )


def _compute_text_counts(text: str) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_dup_lines": bind_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": when(
                size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ),
        }
        zero = lit(0).cast("bigint")
        return struct(
            *(coalesce(value, zero).alias(name) for name, value in counts.items())
        )

    normalized_text = regexp_replace(text, _NON_SPACE_WHITESPACE, " ")
    return bind_once(array_remove(split(normalized_text, " "), ""), build_counts)


def _window(words: Column, pos: Column) -> list[Column]:
    return [words[pos], *(words[pos + offset] for offset in range(1, _WINDOW_WORDS))]


def _find_candidate_windows(words: Column) -> Column:
    """Find the positions of windows that share a hash by sorting packed (hash, position) keys."""
    keys = transform(
        sequence(lit(0), size(words) - _WINDOW_WORDS),
        lambda pos: shiftleft(xxhash64(*_window(words, pos)), 32) + pos,
    )

    def find_hash_matches(sorted_keys: Column) -> Column:
        match_indices = F.filter(
            sequence(lit(1), size(sorted_keys) - 1),
            lambda i: shiftright(sorted_keys[i].bitwiseXOR(sorted_keys[i - 1]), 32)
            == 0,
        )
        matched_keys = flatten(
            transform(
                match_indices, lambda i: array(sorted_keys[i - 1], sorted_keys[i])
            )
        )
        return transform(
            array_distinct(matched_keys), lambda key: key.bitwiseAND(2**31 - 1)
        )

    return bind_once(sort_array(keys), find_hash_matches).cast("array<int>")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Candidate windows are suffixed with their position and sorted so that duplicates are adjacent.
    """
    offsets = range(_WINDOW_WORDS)
    candidates = transform(
        _find_candidate_windows(words),
        lambda pos: concat_ws(" ", *_window(words, pos), pos.cast("string")),
    )

    def find_duplicates(entries: Column) -> Column:
        return bind_once(
            transform(
                entries, lambda entry: substring_index(entry, " ", _WINDOW_WORDS)
            ),
            lambda windows: F.filter(
                entries,
                lambda _, i: (windows[i] == get(windows, i - 1))
                | (windows[i] == get(windows, i + 1)),
            ),
        )

    def get_word_positions(entry: Column) -> Column:
        return array(
            *(
                substring_index(entry, " ", -1).cast("int") + offset
                for offset in offsets
            )
        )

    positions = flatten(
        transform(
            bind_once(sort_array(candidates), find_duplicates), get_word_positions
        )
    )
    return size(array_distinct(positions))
