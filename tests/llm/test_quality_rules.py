"""Test the quality rule cascade against a pure Python reference."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from closebell.llm import queries
from closebell.llm.quality_rules import (
    RULES,
    Rule,
    RuleProfile,
    first_rejection,
    order_rules,
    profile_rules,
    with_rule_verdicts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    split_words,
)
from tests.rows import values

pytestmark = pytest.mark.usefixtures("no_python_workers")

# Synthetic low-quality texts, each keyed by the only rule it violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 19),
    "repeated_passages": f"{generate_text(1, 30)} {generate_text(1, 30)}",
    "odd_word_length": " ".join(word * 6 for word in generate_text(2, 30).split()),
    "many_symbols": generate_text(3, 30).replace(" ", "# "),
    "repeated_lines": generate_text(4, 30) + "\nsee more" * 4,
    "mostly_capitals": generate_text(5, 30).upper(),
    "mostly_digits": " ".join(map(str, range(1000, 1030))),
    "echoing_words": " ".join(
        f"{word} {word} {word}" for word in generate_text(6, 10).split()
    ),
}


def reference_quality_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for k in range(8)
            }
        ),
    }


def test_metrics_match_reference(spark):
    choices = random.Random(0).choices
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\r\nx\n \n \nx\n",
        *LOW_QUALITY_TEXTS.values(),
    ]
    texts += [
        "".join(choices(["a ", "b ", "#\n"], [6, 3, 1], k=length))
        for length in range(100)
    ]
    for row in collect_sorted_rows(
        with_rule_verdicts(documents(spark, texts), report=queries.REPORTED_MEASURES)
    ):
        assert row | reference_quality_metrics(row["text"]) == row


def test_sample_metrics_match_reference_and_extra_rules_reject_only_low_quality_documents(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    high_quality_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample_dir, "labels")
        if row["quality"] == 1
    }
    verdicts_df = queries.quality_rule_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Arrow", verdicts_df._jdf.queryExecution().executedPlan().toString()
    )
    rows = collect_sorted_rows(verdicts_df)
    assert len(rows) == len(texts)
    for row in rows:
        assert row | reference_quality_metrics(texts[row["doc_id"]]) == row
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        if row["base_failed"] or row["doc_id"] in high_quality_ids:
            assert row["kept"] != row["base_failed"]


def test_each_rule_rejects_its_low_quality_text_regardless_of_order(spark):
    docs = documents(spark, [*LOW_QUALITY_TEXTS.values(), generate_text(9, 20)])
    for rules in (RULES, RULES[::-1]):
        result_df = docs.withColumn(
            "rule", first_rejection(rules, {"text": F.col("text")})
        )
        assert [row["rule"] for row in collect_sorted_rows(result_df)] == [
            *LOW_QUALITY_TEXTS,
            None,
        ]


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule(
        "explosive",
        ("n_lines",),
        lambda n_lines: F.raise_error(n_lines.cast("string")).isNull(),
    )
    rejected_by = first_rejection([RULES[0], raising_rule], {"text": F.col("text")})
    assert values(
        documents(spark, ["short"]).withColumn("rule", rejected_by), "rule"
    ) == ["too_short"]


def test_rules_are_profiled_and_ordered_by_rejection_rate_per_cost(spark):
    profiles = profile_rules(
        documents(
            spark,
            [
                *LOW_QUALITY_TEXTS.values(),
                generate_text(7, 5),
                generate_text(8, 20_000),
            ],
        )
    )
    assert [profile.rejection for profile in profiles] == [0.2] + [0.1] * 7
    assert all(profile.cost > 1 for profile in profiles)
    rule_stats = [(0.5, 100.0), (0.0, 9.0), (0.1, 10.0), (0.0, 1.0)]
    ordered_rules = order_rules(
        [RuleProfile(rule, *stats) for rule, stats in zip(RULES, rule_stats)]
    )
    assert ordered_rules == [RULES[2], RULES[0], RULES[3], RULES[1]]


def test_rule_cost_excludes_already_computed_metrics():
    length_rule = RULES[0]
    repetition_rule = RULES[1]
    uppercase_rule = RULES[5]
    metric_costs = {
        "words": 100.0,
        "n_words": 1.0,
        "n_repeat_words": 900.0,
        "word_chars": 10.0,
        "n_capitals": 50.0,
    }
    profiles = [
        RuleProfile(*case, 1.0, metric_costs)
        for case in [
            (length_rule, 0.01),
            (repetition_rule, 0.02),
            (uppercase_rule, 0.1),
        ]
    ]
    assert [profile.added_cost([]) for profile in profiles] == [102, 1002, 161]
    assert order_rules(profiles) == [uppercase_rule, length_rule, repetition_rule]
    assert order_rules(profiles, ["n_words", "n_repeat_words"]) == [
        repetition_rule,
        length_rule,
        uppercase_rule,
    ]


def test_preserves_edge_case_rows_and_overwrites_conflicting_columns(spark):
    verdicts_df = with_rule_verdicts(
        make_edge_case_documents(spark, "kept", "n_words", "words"), report=["n_words"]
    )
    assert verdicts_df.columns == [
        "doc_id",
        "text",
        "a.b",
        "words",
        "n_words",
        "kept",
        "rejected_by",
    ]
    assert values(verdicts_df, "kept") == [False] * 12
    assert with_rule_verdicts(documents(spark, [])).count() == 0
