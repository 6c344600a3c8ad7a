"""Tests for URL parsing, rules, word segmentation and classification. All hosts are synthetic."""

import math
import re
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from closebell.llm import queries, urls
from closebell.session import materialize
from tests.llm.corpus import documents, collect_sorted_rows, read_sample_rows, table
from tests.rows import values

WORD_COUNTS = {
    "free": 30,
    "win": 20,
    "casino": 5,
    "garden": 9,
    "news": 40,
    "paper": 30,
    "newspaper": 10,
    "new": 50,
    "s": 1,
}


def lexicon(spark):
    return table(spark, word=list(WORD_COUNTS), count=list(WORD_COUNTS.values()))


def pages(spark, page_urls: list):
    return documents(spark, page_urls).toDF("page_id", "url")


def reference_url_parts(url: str | None) -> dict:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        r
        for r in queries.URL_RULES
        if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(str(rule)), default=None)
    return {"host": host, "path": path, "rule": rule and str(rule)} | (
        {"verdict": rule.verdict} if rule else {}
    )


def test_sample_verdicts_follow_rules_and_model_blocks_only_suspect_hosts(
    spark, sample_dir
):
    url_by_page_id = {
        row["page_id"]: row["url"] for row in read_sample_rows(sample_dir, "pages")
    }
    rows = collect_sorted_rows(queries.url_verdicts(spark, sample_dir), "page_id")
    assert len(rows) == len(url_by_page_id)
    for row in rows:
        assert row | reference_url_parts(url_by_page_id[row["page_id"]]) == row
        if row["rule"] is None:
            assert (row["verdict"] == "block") == any(
                word in row["host"] for word in urls.BLOCKED_WORDS
            )


def test_viterbi_finds_most_likely_segmentation(spark):
    def likelihood(words: list[str]) -> float:
        return math.prod(
            WORD_COUNTS.get(word, 10.0 ** -len(word)) / (sum(WORD_COUNTS.values()) + 2)
            for word in words
        )

    names = ["freecasinowin", "newspaper", "newspapers", "qqgardenzz", "xyz", "s"]
    words_by_name = dict(
        values(
            urls.segment_names(
                table(spark, name=[*names, "s", "", None]), lexicon(spark)
            ),
            "name",
            "words",
        )
    )
    assert words_by_name.keys() == set(names) and words_by_name["freecasinowin"] == [
        "free",
        "casino",
        "win",
    ]
    for name, words in words_by_name.items():
        splits = (
            split
            for count in range(len(name))
            for split in combinations(range(1, len(name)), count)
        )
        max_likelihood = max(
            likelihood([name[a:b] for a, b in pairwise([0, *split, len(name)])])
            for split in splits
        )
        assert "".join(words) == name and likelihood(words) == pytest.approx(
            max_likelihood, abs=0, rel=1e-9
        )


def test_segments_long_names_and_words_without_truncation(spark):
    words = ["news"] * 15 + ["casino", "donaudampfschifffahrtsgesellschaft", "news"]
    lexicon_df = table(spark, word=["news", "casino", words[-2]], count=[5, 5, 1])
    (row,) = collect_sorted_rows(
        urls.with_url_words(pages(spark, [f"x://a/{''.join(words)}"]), lexicon_df),
        "page_id",
    )
    assert row["path_words"] == words


def test_naive_bayes_blocks_host_whose_words_cooccur_with_blocked_words(spark):
    train_df = pages(
        spark,
        [
            "x://wincasino",
            "x://casinowin/win",
            "x://gardennews",
            "x://news/win",
            "x://news",
        ],
    )
    model = urls.fit_url_model(
        materialize(urls.with_url_words(train_df, lexicon(spark))),
        urls.has_blocked_word(),
    )
    test_df = urls.with_url_words(
        pages(spark, ["x://winwin24", "x://garden"]), lexicon(spark)
    )
    win_row, garden_row = collect_sorted_rows(
        urls.with_url_verdicts(test_df, [], model), "page_id"
    )
    odds = 3 / 4 * ((2.5 / 7.5) / (0.5 / 7.5)) ** 2
    assert (win_row["host_words"], win_row["block_score"]) == (
        ["win", "win"],
        pytest.approx(odds / (1 + odds)),
    )
    assert (win_row["verdict"], garden_row["verdict"]) == ("block", "allow")


def test_model_learns_words_outside_blocklist_from_labelled_hosts(spark):
    gambling = ["slots", "roulette", "wager", "spins", "bonus", "lucky"]
    benign = ["alphabets", "garden", "recipes", "museum", "library", "weather"]
    assert not set(gambling) & set(urls.BLOCKED_WORDS)
    hosts = {
        f"{a}{b}.test": words is gambling
        for words in (gambling, benign)
        for a, b in permutations([*words, "hub"], 2)
    }
    lexicon_df = urls.build_lexicon(
        documents(spark, [" ".join([*gambling, *benign, "hub", "test", "alpha"])])
    )
    page_urls = [
        f"x://{host}/" for host in ["slots-roulette.test", "alphabets.test", *hosts]
    ]
    labels_df = table(
        spark,
        host=[*map(str.upper, hosts), "slotshub.test", None],
        blocked=[*hosts.values(), False, True],
    )
    labelled_df = materialize(
        urls.with_host_labels(
            urls.with_url_words(pages(spark, page_urls), lexicon_df), labels_df
        )
    )
    assert (
        dict(values(labelled_df.dropna(subset="blocked"), "host", "blocked")) == hosts
    )
    holdout_count, precision, recall = urls.evaluate_on_holdout(labelled_df).first()
    assert holdout_count > 10 and precision == recall == 1
    verdicts_df = urls.with_url_verdicts(
        labelled_df, [], urls.fit_url_model(labelled_df, F.col("blocked"))
    )
    assert [
        row["verdict"]
        for row in collect_sorted_rows(verdicts_df.filter("blocked is null"), "page_id")
    ] == ["block", "allow"]


def test_rule_length_ties_resolve_to_first_listed_rule(spark):
    rules = [urls.UrlRule("block", "a.test", "/"), urls.UrlRule("allow", "test", "/en")]
    page_df = table(
        spark, host=["a.test"], path=["/en"], host_words=[["a"]], path_words=[["en"]]
    )
    model = urls.fit_url_model(page_df, F.lit(False))
    for ordered_rules in (rules, rules[::-1]):
        assert values(
            urls.with_url_verdicts(page_df, ordered_rules, model), "verdict"
        ) == [ordered_rules[0].verdict]


def test_handles_edge_case_urls_duplicate_rows_and_column_name_collisions(spark):
    page_urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://a.com",
        "http://a.com?x=/",
        "HTTP://WWW.Example.COM/en/X#y",
    ]
    page_urls += [
        "http://notexample.com/en/",
        "http://m.example.com/en/",
        "http://example.com/EN/",
        "http://İÄ.net/es/",
    ]
    page_urls += [
        "http://u@a.net:80/fr/",
        "a\nb://c\n.net/fr/\n://d",
        "http://net/es/" + "long" * 500,
    ]
    pages_df = pages(spark, page_urls).withColumns(
        {name: F.lit(0) for name in ("host", "rule", "names", "shape", "page")}
    )
    segmented_df = materialize(
        urls.with_url_words(
            pages_df.unionAll(pages_df),
            urls.build_lexicon(documents(spark, [None, "Long"])),
        )
    )
    model = urls.fit_url_model(segmented_df, urls.has_blocked_word())
    rows = collect_sorted_rows(
        urls.with_url_verdicts(segmented_df, queries.URL_RULES, model), "page_id"
    )
    assert len(rows) == 2 * len(page_urls)
    assert all(
        row | {"verdict": "allow", "shape": 0} | reference_url_parts(row["url"]) == row
        for row in rows
    )


def test_handles_empty_tables(spark):
    segmented_df = urls.with_url_words(
        pages(spark, []), urls.build_lexicon(documents(spark, []))
    )
    model = urls.fit_url_model(segmented_df, urls.has_blocked_word())
    assert urls.with_url_verdicts(segmented_df, queries.URL_RULES, model).count() == 0
