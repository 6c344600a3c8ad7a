"""Collocations: phrases whose parts usually co-occur, such as names, terms and fixed expressions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.frames import salted_left_join
from closebell.session import materialize, get_partition_count

SCORE_SCALE = 1_000_000
# Each round of the top-k merge reduces the number of hash buckets by this factor.
TOP_K_MERGE_FAN_IN = 16


def score_collocations(counts: DataFrame, nested_percent: int = 50) -> DataFrame:
    """Score the phrases of two or more words in the output of ``phrase_counts``.

    ``a`` is the phrase count, ``n`` is the total word count for its ``lang``, and ``l`` and ``r`` are the prefix and
    suffix counts at a split point. ``score`` is the minimum over all split points, with ties going to the earliest;
    ``cut`` is the number of words before that split. A phrase is excluded if a longer phrase containing it has at least
    ``nested_percent`` percent of its count, even if the longer phrase is also excluded. Empty input gives empty output.
    """
    phrases = counts.filter("n_words >= 2").withColumnRenamed("count", "a")
    # A phrase is never more frequent than its subphrases, so only phrases one word longer need to be checked.
    subphrase = F.explode(F.array(_words("n_words - 1"), _words("1 - n_words"))).alias(
        "phrase"
    )
    longer_counts = (
        phrases.select("lang", subphrase, "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    is_standalone = F.isnull("longer") | (
        100 * F.col("longer") < nested_percent * F.col("a")
    )
    candidates = phrases.join(longer_counts, ["lang", "phrase"], "left").filter(
        is_standalone
    )

    # Parts are keyed by signed word count: positive for prefixes, negative for suffixes, and 0 for the empty phrase.
    parts = candidates.select(
        "lang",
        "phrase",
        "n_words",
        "a",
        F.expr("explode(sequence(1 - n_words, n_words - 1)) as size"),
    )
    parts = materialize(parts.withColumn("part", _words("size")))
    part_counts = counts.select("lang", F.col("phrase").alias("part"), "count")
    grouped = salted_left_join(
        parts, part_counts, ["lang", "part"], ["phrase"]
    ).groupBy("lang", "phrase", "n_words", "a")
    with_part_counts = grouped.agg(
        F.map_from_entries(F.collect_list(F.struct("size", "count"))).alias("parts")
    )

    def score_split(prefix_length: Column) -> Column:
        left = F.col("parts")[prefix_length]
        right = F.col("parts")[prefix_length - F.col("n_words")]
        score = cohesion(F.col("a"), left, right)
        return F.struct(
            score.alias("score"),
            prefix_length.alias("cut"),
            left.alias("l"),
            right.alias("r"),
        )

    scored = with_part_counts.withColumn(
        "weakest",
        F.array_min(F.transform(F.expr("sequence(1, n_words - 1)"), score_split)),
    )
    return scored.selectExpr(
        "lang",
        "phrase",
        "a",
        "weakest.l",
        "weakest.r",
        "parts[0] as n",
        "weakest.score",
        "weakest.cut",
    )


def cohesion(joint: Column, left: Column, right: Column) -> Column:
    """Compute ``floor(SCORE_SCALE * joint**2 / (left * right))``. Exact for counts below 1e16; fails beyond that."""
    joint, left, right = (
        count.cast("decimal(19, 0)") for count in (joint, left, right)
    )
    return F.call_function("div", joint * joint * SCORE_SCALE, left * right)


def top_collocations(scored: DataFrame, top: int = 2_000) -> DataFrame:
    """Return the ``top`` phrases per language with a 1-based ``rank``.

    Rows are ranked by descending score, then descending count, then phrase. The top rows are selected within hash
    buckets that are merged over several rounds, so no single task sorts an entire language.
    """
    candidates = materialize(scored)
    n_buckets = max(
        get_partition_count(candidates.sparkSession),
        candidates.count() // (TOP_K_MERGE_FAN_IN * top),
    )
    sort_keys = F.desc("score"), F.desc("a"), "phrase"
    while n_buckets > 1:
        bucket_window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        ).orderBy(*sort_keys)
        candidates = candidates.withColumn(
            "rank", F.row_number().over(bucket_window)
        ).filter(F.col("rank") <= top)
        n_buckets = -(-n_buckets // TOP_K_MERGE_FAN_IN)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*sort_keys))
    return candidates.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top)


def _words(count_expr: str) -> Column:
    """Return the first ``count_expr`` words of ``phrase``, or the last words if the count is negative."""
    return F.expr(f"substring_index(phrase, ' ', {count_expr})")
