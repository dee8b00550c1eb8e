"""Test text statistics against a plain Python reference, and learned rules against held-out labels."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_clashing_columns
from tillworks.llm import queries
from tillworks.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from tillworks.llm.quality import (
    evaluate_quality,
    keep_good_documents,
    learn_quality_rules,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOL_RATIO_RULE = Rule((Condition("symbols_per_word", ">", 0.5),))
SHORT_UPPERCASE_RULE = Rule(
    (Condition("capital_share", ">", 0.3), Condition("words", "<=", 12.0))
)


def reference_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_sample_statistics_match_reference(spark, sample, sample_texts):
    actual = queries.quality_verdicts(spark, sample("sf0.001")).collect()
    assert {row.doc_id: row[1:7] for row in actual} == {
        doc_id: reference_statistics(text) for doc_id, text in sample_texts.items()
    }
    assert all(
        row.kept == (not row.base_failed and row.rejected_by is None) for row in actual
    )


def test_edge_case_and_boundary_statistics_match_reference(documents):
    rng = random.Random(11)
    repeat_template = "a b c d e {} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            repeat_template.format(" ".join(map(str, range(count))))
            for count in (39, 40)
        ),
        "a " * 5,
        "a " * 6,
    ]
    texts += [
        "x\n\nx\n \n \nx \nX\nx",
        "ab c d e f a bc d e f",
        prose(rng, 200_000, 30),
        "spam " * 200_000,
    ]
    rows = [
        *enumerate(texts + [prose(rng, count, 4) for count in range(60)]),
        (None, "no id"),
        (4, "one"),
    ]
    evaluated_df = evaluate_quality(
        with_clashing_columns(documents(rows)), DecisionList()
    )
    actual = evaluated_df.select(
        "doc_id", *(f"statistics.{name}" for name in COUNT_COLUMNS), "base_failed"
    ).collect()
    assert actual == [(doc_id, *reference_statistics(text)) for doc_id, text in rows]


def test_first_matching_rule_applies_without_python_udf_or_shuffle(documents):
    texts = [
        "A# B# C# D# E# F# G# H# I# J#",
        "A B C D E F G H I J",
        "A B C D E F G H I J K L M",
        "too short #",
    ]
    docs = with_clashing_columns(documents(enumerate(texts)))
    rules = DecisionList.from_json(
        DecisionList((SYMBOL_RATIO_RULE, SHORT_UPPERCASE_RULE)).to_json()
    )
    rejection_reasons = [
        row.rejected_by for row in evaluate_quality(docs, rules).collect()
    ]
    assert rejection_reasons == [
        "symbols_per_word > 0.5",
        "capital_share > 0.3 and words <= 12.0",
        None,
        None,
    ]
    filtered_df = keep_good_documents(docs, rules)
    assert filtered_df.collect() == docs.where("doc_id = 2").collect()
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not re.search("EvalPython|InArrow|InPandas|Exchange", plan)
        and plan.count("Generate") == 1
    )


def test_sequential_covering_recovers_true_conjunctions_despite_label_noise():
    rng = np.random.default_rng(12)
    train, held_out = ({name: rng.random(4000) for name in "abcde"} for _ in range(2))

    def get_true_labels(features):
        return (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)

    rules = learn_decision_list(
        train, get_true_labels(train) ^ (rng.random(4000) < 0.03)
    ).rules
    assert (
        np.any([rule.holds(held_out) for rule in rules], axis=0)
        == get_true_labels(held_out)
    ).mean() > 0.99
    assert sum(len(rule.conditions) for rule in rules) <= 6


def test_random_labels_produce_no_rules():
    rng = np.random.default_rng(13)
    assert (
        learn_decision_list(
            {name: rng.random(2000) for name in "abc"}, rng.random(2000) < 0.1
        ).rules
        == ()
    )


def test_learned_rules_beat_baseline_on_held_out_documents(spark, sample):
    docs, labels = (
        queries.read_table(spark, sample("sf0.01"), name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    held_out_df = evaluate_quality(
        docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), rules
    )
    is_good = F.col("quality") == 1
    predictions = F.col("kept"), ~F.col("base_failed")
    accuracy, baseline_accuracy = held_out_df.select(
        *(F.avg((prediction == is_good).cast("int")) for prediction in predictions)
    ).first()
    assert accuracy > 0.96 and accuracy > baseline_accuracy + 0.03


def test_saved_rules_can_be_edited_and_applied_to_unlabeled_corpus(
    spark, sample, documents, tmp_path
):
    rules_path = tmp_path / "rules.json"
    decision_list = queries.load_or_learn_rules(
        spark, sample("sf0.01"), str(rules_path)
    )
    assert (
        decision_list.rules
        and DecisionList.from_json(rules_path.read_text()) == decision_list
    )

    rules_path.write_text(DecisionList((SHORT_UPPERCASE_RULE,)).to_json())
    documents(enumerate(["A B C D E F G H I J", "a b c d e f g h i j"])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.quality_verdicts(spark, str(tmp_path), str(rules_path)).select(
        "doc_id", "rejected_by"
    )
    assert sorted(result_df.collect()) == [(0, str(SHORT_UPPERCASE_RULE)), (1, None)]


def test_null_conflicting_and_missing_labels_produce_no_rules(documents, frame):
    docs = with_clashing_columns(
        documents((doc_id, prose(random.Random(doc_id), 30)) for doc_id in range(4))
    )
    labels = frame(
        "doc_id long, quality int",
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (None, 0),
        (99, 0),
    )
    assert (
        learn_quality_rules(docs, labels)
        == learn_quality_rules(docs.limit(0), labels.limit(0))
        == DecisionList()
    )
    assert evaluate_quality(docs.limit(0), DecisionList()).collect() == []
