"""Filter documents by quality, applying two fixed rules and then a learned decision list to whole-text statistics.

Statistics and quality flags are row-level column expressions, so evaluation needs no shuffle or Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.common.documents import (
    WORD_PATTERN,
    has_words,
    let,
    unused_column_name,
    text_of,
)
from tillworks.llm.decision_lists import (
    CoveringConfig,
    DecisionList,
    learn_decision_list,
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
NGRAM_SIZE = 5
MAX_EXAMPLES = 20_000

# Character classes to count, keyed by statistic name.
CHARACTER_CLASS_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_stops": r"[.!?]",
}


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``statistics`` struct, ``base_failed``, ``rejected_by`` (the matching learned rule) and ``kept``.

    A text fails the base rules if it has fewer than 10 words, or if over 20 percent of its words are in repeated
    5-grams. Null texts have no words. Rows are evaluated independently, and existing columns with these four names are
    overwritten.
    """
    docs_with_stats = docs.withColumn(
        "statistics", compute_text_statistics(text_of(docs))
    )
    return docs_with_stats.withColumns(_build_quality_flags(F.col("statistics"), rules))


def keep_good_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    stats_col = unused_column_name(docs)
    return (
        docs.withColumn(stats_col, compute_text_statistics(text_of(docs)))
        .where(_build_quality_flags(F.col(stats_col), rules)["kept"])
        .drop(stats_col)
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    covering: CoveringConfig = CoveringConfig(),
) -> DecisionList:
    """Learn rules for documents that pass the base rules, from ``labels`` with ``doc_id`` and ``quality`` (0 or 1).

    At most ``max_examples`` labels are sampled by id hash, and only their features are collected to the driver. Labels
    with nulls or no matching document are ignored, as are ids with conflicting labels. If no usable labels remain, the
    decision list is empty and rejects nothing.
    """
    label = F.col("quality").cast("int")
    label_bounds = F.min(label).alias("low"), F.max(label).alias("high")
    valid_labels = (
        labels.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(*label_bounds)
        .where("low = high")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_stats = (
        docs.select("doc_id", text_of(docs).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            (F.col("low") == 0).alias("is_bad"),
            compute_text_statistics(F.col("text")).alias("statistics"),
        )
        .where(~_fails_base_rules(F.col("statistics")))
    )
    features = build_quality_features(F.col("statistics"))
    train_df = labelled_stats.select(
        F.xxhash64("doc_id"), "is_bad", *features.values()
    ).toDF("lot", "is_bad", *features)
    examples = train_df.orderBy(*train_df.columns).limit(max_examples).collect()
    feature_values = {
        name: [example[name] for example in examples] for name in features
    }
    return learn_decision_list(
        feature_values, [example.is_bad for example in examples], covering
    )


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are split on ASCII whitespace and lines on ``\\n``.

    The struct is emitted by a generator so that Spark does not recompute it for every filter or column that uses it.
    """

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.array_size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_distinct_words": F.array_size(F.array_distinct(words)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_lines": F.array_size(lines),
            "n_dup_lines": F.array_size(lines) - F.array_size(F.array_distinct(lines)),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in CHARACTER_CLASS_PATTERNS.items()
            },
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), has_words)
    return F.explode(
        F.transform(
            F.array(F.struct(words.alias("words"), lines.alias("lines"))), build_counts
        )
    )


def build_quality_features(statistics: Column) -> dict[str, Column]:
    """Return the feature columns that rules can test. A ratio with a zero denominator is 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))

    return {
        "words": statistics["n_words"].cast("double"),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
    }


def _build_quality_flags(statistics: Column, rules: DecisionList) -> dict[str, Column]:
    base_failed = _fails_base_rules(statistics)
    rejected_by = F.when(
        ~base_failed, rules.first_match(build_quality_features(statistics))
    )
    return {
        "base_failed": base_failed,
        "rejected_by": rejected_by,
        "kept": ~base_failed & rejected_by.isNull(),
    }


def _fails_base_rules(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting their 64-bit hashes finds duplicates in O(n log n)."""

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(NGRAM_SIZE)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(ngrams, i - 1)["hash"], F.get(ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = F.sort_array(
            F.transform(
                hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
            )
        )
        has_repeats = F.array_size(F.array_distinct(hashes)) < F.array_size(hashes)
        return F.when(
            has_repeats, let(let(ngrams, find_repeated_starts), count_covered_words)
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.array_size(words) - NGRAM_SIZE)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(NGRAM_SIZE))
        ),
    )
    return F.when(
        F.array_size(words) > NGRAM_SIZE, let(hashes, count_repeated_words)
    ).otherwise(0)
