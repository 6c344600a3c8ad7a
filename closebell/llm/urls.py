"""URL filtering with explicit rules, falling back to a naive Bayes classifier over host and path words."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.batches import STRIP_PUNCTUATION_TABLE, Words
from closebell.llm.frames import (
    ascii_lower,
    array_literal,
    columns_except,
    salted_left_join,
    with_struct_fields,
)
from closebell.llm.unigrams import count_words
from closebell.session import materialize

ALLOW, BLOCK = "allow", "block"
# Words that mark a host as adult content, gambling, drug spam, advertising or abuse.
BLOCKED_WORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "jackpot", "poker"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
    *("malware", "phishing", "warez"),
)
FIELDS = ("host", "path")
# A name is a sequence of consecutive Unicode letters.
NAME = r"\p{L}+"
LISTED_WORD_FREQUENCY = 1e-5
HASH_BUCKETS = 1 << 20


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, restricted to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Naive Bayes parameters: the prior log odds of blocking and a log-likelihood ratio per hash bucket."""

    prior: float
    weights: np.ndarray


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` columns parsed from ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z lowercased. The path follows it,
    up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return pages.select(
        *columns_except(pages, *FIELDS),
        ascii_lower(host).alias("host"),
        path.alias("path"),
    )


def build_lexicon(
    docs: DataFrame, extra_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Return each lowercased ``word`` in the corpus with its ``count``. Null texts contribute no words.

    ``extra_words`` are appended with a moderately low pseudocount, even if the input is empty.
    """
    counts = materialize(
        count_words(
            docs, lambda texts: Words.of(pc.utf8_lower(texts), STRIP_PUNCTUATION_TABLE)
        )
    )
    pseudocount = counts.agg(
        (
            F.floor(F.coalesce(F.sum("count"), F.lit(0)) * LISTED_WORD_FREQUENCY) + 1
        ).alias("count")
    )
    extra_words_array = F.lit(list(extra_words)).cast("array<string>")
    return counts.unionByName(
        pseudocount.withColumn("word", F.explode(extra_words_array))
    )


def segment_names(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` into its most likely ``words`` using the unigram counts in ``lexicon``.

    The lexicon can be any size, since it is joined to the names' substrings rather than broadcast. Only its distinct
    word lengths are collected to the driver; n distinct lengths require a lexicon of about n ** 2 / 2 letters.
    """
    total, lengths = lexicon.agg(
        F.sum("count"), F.collect_set(F.length("word"))
    ).first()
    log_total = math.log((total or 0) + 2)
    # Use a hash as the join key to avoid repeating a potentially long name in every substring row.
    distinct = (
        names.select("name")
        .distinct()
        .filter(F.length("name") > 0)
        .withColumn("digest", F.unhex(F.md5("name")))
    )
    spans = distinct.withColumn("letters", F.length("name"))
    spans = spans.withColumn(
        "size", F.explode(array_literal([1, *set(lengths) - {0, 1}], "int"))
    ).filter("size <= letters")
    spans = spans.withColumn("start", F.explode(F.expr("sequence(0, letters - size)")))
    spans = spans.selectExpr(
        "digest",
        "start",
        "start + size as end",
        "substring(name, start + 1, size) as word",
    )
    edge = F.when(
        F.col("count") > 0,
        F.struct("end", "start", (log_total - F.log("count")).alias("cost")),
    )
    lattices = salted_left_join(
        spans, lexicon.select("word", "count"), ["word"], ["digest", "start"]
    ).groupBy("digest")

    @F.arrow_udf("array<string>")
    def segment(names: pa.Array, lattices: pa.Array) -> pa.Array:
        words = [
            _viterbi(name, edges, log_total)
            for name, edges in zip(names.to_pylist(), lattices.to_pylist())
        ]
        return pa.array(words, pa.list_(pa.string()))

    edges = distinct.join(lattices.agg(F.collect_list(edge).alias("edges")), "digest")
    return edges.select("name", segment("name", "edges").alias("words"))


def with_url_words(pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``, and segment them into ``host_words`` and ``path_words``.

    Digits and punctuation act only as separators. All rows are preserved, empty input returns no rows, and existing
    output columns are overwritten.
    """
    parsed = with_url_parts(pages)
    names = F.struct(
        *(
            F.regexp_extract_all(F.lower(field), F.lit(NAME), 0).alias(field)
            for field in FIELDS
        )
    )
    page = F.struct(*columns_except(parsed, "host_words", "path_words"))
    rows = parsed.select(
        page.alias("page"),
        names.alias("names"),
        F.xxhash64("page_id", "url").alias("draw"),
    )
    rows = rows.withColumn("shape", F.md5(F.to_json("names")))
    # URLs that differ only in digits and punctuation share a shape key, so they are segmented only once.
    shapes = rows.select("shape", "names").distinct()
    fields = shapes.select(
        "shape", F.posexplode(F.array("names.host", "names.path")).alias("field", "all")
    )
    occurrences = materialize(
        fields.select("shape", "field", F.posexplode("all").alias("place", "name"))
    )
    occurrences = salted_left_join(
        occurrences,
        materialize(segment_names(occurrences, lexicon)),
        ["name"],
        ["shape"],
    )

    def collect_words(field_index: int) -> Column:
        field_words = F.collect_list(
            F.when(F.col("field") == field_index, F.struct("place", "words"))
        )
        return F.flatten(F.sort_array(field_words)["words"]).alias(FIELDS[field_index])

    segmented = salted_left_join(
        rows,
        occurrences.groupBy("shape").agg(collect_words(0), collect_words(1)),
        ["shape"],
        ["draw"],
    )
    return segmented.select(
        "page.*",
        *(F.coalesce(field, F.array()).alias(f"{field}_words") for field in FIELDS),
    )


def has_blocked_word(words: Sequence[str] = BLOCKED_WORDS) -> Column:
    """Return whether ``host_words`` contains any of ``words``, for use as a weak label on unlabelled URLs."""
    return F.arrays_overlap("host_words", F.lit(list(words)).cast("array<string>"))


def with_host_labels(segmented: DataFrame, host_labels: DataFrame) -> DataFrame:
    """Left join ``blocked`` labels, such as moderator decisions, on ``host``. Unlabelled hosts get null.

    Hosts in ``host_labels`` have A to Z lowercased, and blocked takes precedence when a host's labels conflict. All
    rows are preserved, and an existing ``blocked`` column is overwritten.
    """
    labels = host_labels.groupBy(ascii_lower(F.col("host")).alias("host")).agg(
        F.bool_or("blocked").alias("blocked")
    )
    rows = segmented.select(
        F.struct(*columns_except(segmented, "blocked")).alias("page"), "host", "page_id"
    )
    return salted_left_join(rows, labels, ["host"], ["page_id"]).select(
        "page.*", "blocked"
    )


def evaluate_on_holdout(labelled: DataFrame, folds: int = 4) -> DataFrame:
    """Hold out one in ``folds`` hosts, train on the rest, and return holdout ``pages``, ``precision`` and ``recall``.

    Splitting by host prevents leakage between pages of the same host. Blocked is the positive class. Rows where
    ``blocked`` is null are ignored, and a metric with a zero denominator is null.
    """
    is_held_out = F.crc32("host") % folds == 0
    model = fit_url_model(labelled.filter(~is_held_out), F.col("blocked"))
    return with_url_verdicts(
        labelled.filter(is_held_out).dropna(subset="blocked"), [], model
    ).selectExpr(
        "count(*) as pages",
        f"avg(int(blocked)) filter (where verdict = '{BLOCK}') as precision",
        f"avg(int(verdict = '{BLOCK}')) filter (where blocked) as recall",
    )


def fit_url_model(
    segmented: DataFrame, is_blocked: Column, smoothing: float = 0.5
) -> UrlModel:
    """Fit a naive Bayes model on host and path words, with ``is_blocked`` as the label. Null labels are ignored.

    Unless both classes are present, all weights are zero and only the prior applies. With no labelled rows the prior
    log odds are zero, so the model allows every URL.
    """
    labelled = segmented.select(
        is_blocked.cast("int").alias("label"), _token_buckets().alias("buckets")
    ).dropna(subset="label")
    class_counts = dict(labelled.groupBy("label").count().collect())
    bucket_counts = (
        labelled.select("label", F.explode("buckets").alias("bucket"))
        .groupBy("label", "bucket")
        .count()
        .toArrow()
    )
    counts = np.zeros((2, HASH_BUCKETS))
    weights = np.zeros(HASH_BUCKETS)
    counts[bucket_counts["label"].to_numpy(), bucket_counts["bucket"].to_numpy()] = (
        bucket_counts["count"].to_numpy()
    )
    if len(class_counts) == 2:
        seen = counts.any(axis=0)
        smoothed = counts[:, seen] + smoothing
        log_prob_allowed, log_prob_blocked = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        weights[seen] = log_prob_blocked - log_prob_allowed
    return UrlModel(
        math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)), weights
    )


def with_url_verdicts(
    segmented: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Add ``rule``, ``block_score`` and ``verdict`` to the result of ``with_url_words``.

    The longest matching rule applies, with ties broken by list order. If no rule matches, a URL is blocked when the
    model's probability ``block_score`` exceeds 0.5; a URL without words gets the prior probability. All rows are
    preserved, empty input returns no rows, and existing output columns are overwritten.
    """
    weights = segmented.sparkSession.sparkContext.broadcast(model.weights)
    prior = model.prior

    @F.arrow_udf("double")
    def predict_proba(buckets: pa.Array) -> pa.Array:
        row_indices = buckets.value_parent_indices().to_numpy()
        bucket_ids = buckets.flatten().to_numpy()
        log_odds = prior + np.bincount(
            row_indices, weights.value[bucket_ids], len(buckets)
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    scored = with_struct_fields(
        segmented, F.struct(predict_proba(_token_buckets()).alias("block_score"))
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    rule_name = F.coalesce(
        *(F.when(_matches_rule(rule), str(rule)) for rule in sorted_rules),
        F.lit(None).cast("string"),
    )
    model_verdict = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce(
        *(F.when(_matches_rule(rule), rule.verdict) for rule in sorted_rules),
        model_verdict,
    )
    return scored.select(
        *columns_except(scored, "rule", "verdict"),
        rule_name.alias("rule"),
        verdict.alias("verdict"),
    )


def _matches_rule(rule: UrlRule) -> Column:
    return F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
        "path"
    ).startswith(rule.path)


def _token_buckets() -> Column:
    """Hash each word to a feature bucket. The same word is a different feature in the host than in the path."""

    def hash_field(field: str) -> Column:
        return F.transform(
            f"{field}_words",
            lambda word: F.pmod(F.xxhash64(F.lit(field), word), F.lit(HASH_BUCKETS)),
        )

    return F.concat(*map(hash_field, FIELDS))


def _viterbi(name: str, edges: list[dict], log_total: float) -> list[str]:
    """Return the minimum-cost segmentation. An unknown word costs as much as a word seen once, plus log(10) per letter."""
    edges_by_end = defaultdict(list)
    for edge in edges:
        edges_by_end[edge["end"]].append(edge)
    best, best_unknown = [(0.0, 0)], (math.inf, 0)
    for end in range(1, len(name) + 1):
        # The best path ending here in an unknown word either extends the previous unknown word or starts a new one.
        cost, start = min(best_unknown, (best[-1][0] + log_total, end - 1))
        best_unknown = (cost + math.log(10), start)
        known_candidates = (
            (best[edge["start"]][0] + edge["cost"], edge["start"])
            for edge in edges_by_end[end]
        )
        best.append(min([best_unknown, *known_candidates]))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
