"""Heuristic quality rules evaluated as a short-circuit cascade, using only built-in SQL functions.

Each rule depends on a few text measures. The cascade computes each measure on first use and stops at the first rule
that rejects, so rule order affects the cost but never the verdict.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.frames import WORD_PATTERN, let, with_struct_fields

WINDOW_WORDS = 8


def _regex_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _matched_length(text: Column, pattern: str) -> Column:
    return F.length(F.concat_ws("", _regex_matches(text, pattern)))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by any sliding window of ``WINDOW_WORDS`` words that occurs more than once."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
    windows = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
    )
    covered = let(
        windows,
        lambda arr: F.when(
            _count_duplicates(arr) > 0,
            let(_repeated_window_starts(arr), _count_covered_words),
        ),
    )
    return F.coalesce(F.when(F.size(words) > WINDOW_WORDS, covered), F.lit(0))


def _repeated_window_starts(windows: Column) -> Column:
    """Return the start indices of duplicated windows in ascending order. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(ordered: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(ordered, i - 1)["window"], F.get(ordered, i + 1)["window"]
            )

        return F.sort_array(F.filter(ordered, has_duplicate)["start"])

    indexed = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    return let(F.sort_array(indexed), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, words: acc + words)


def _count_consecutive_repeats(words: Column) -> Column:
    """Count the words that repeat the immediately preceding word."""
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1)))


# Maps each measure name to the name of its input and the function that computes it.
MEASURES: Mapping[str, tuple[str, Callable[[Column], Column]]] = {
    "words": ("text", lambda text: _regex_matches(text, WORD_PATTERN)),
    "lines": ("text", _non_blank_lines),
    "n_words": ("words", F.size),
    "word_chars": ("words", lambda words: F.length(F.concat_ws("", words))),
    "n_echo_words": ("words", _count_consecutive_repeats),
    "n_repeat_words": ("words", _count_repeated_window_words),
    "n_lines": ("lines", F.size),
    "n_dup_lines": ("lines", _count_duplicates),
    "n_symbols": ("text", lambda text: _matched_length(text, r"[#*$%&|<>]+")),
    "n_capitals": ("text", lambda text: _matched_length(text, r"\p{Lu}+")),
    "n_digits": ("text", lambda text: _matched_length(text, "[0-9]+")),
}


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` takes the counts named in ``measures``, in order; a null result does not reject."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


BASE_RULES = (
    Rule("too_short", ("n_words",), lambda words: words < 20),
    Rule(
        "repeated_passages",
        ("n_repeat_words", "n_words"),
        lambda repeated, words: 100 * repeated > 30 * words,
    ),
)
RULES = (
    *BASE_RULES,
    Rule(
        "odd_word_length",
        ("word_chars", "n_words"),
        lambda chars, words: ~chars.between(2 * words, 15 * words),
    ),
    Rule(
        "many_symbols",
        ("n_symbols", "n_words"),
        lambda symbols, words: 4 * symbols > words,
    ),
    Rule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda duplicates, lines: 2 * duplicates > lines,
    ),
    Rule(
        "mostly_capitals",
        ("n_capitals", "word_chars"),
        lambda uppercase, chars: 2 * uppercase > chars,
    ),
    Rule(
        "mostly_digits",
        ("n_digits", "word_chars"),
        lambda digits, chars: 2 * digits > chars,
    ),
    Rule(
        "echoing_words",
        ("n_echo_words", "n_words"),
        lambda repeated, words: 2 * repeated > words,
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and mean evaluation time in nanoseconds, measured on a sample.

    ``measure_costs`` tracks the cost of each required measure separately, because measures are shared between rules.
    """

    rule: Rule
    rejection: float
    cost: float
    measure_costs: Mapping[str, float] = field(default_factory=dict)

    def added_cost(self, computed: Collection[str]) -> float:
        """Return the marginal cost of the rule, given the measures that are already ``computed``."""
        return self.cost + sum(
            self.measure_costs.get(name, 0.0)
            for name in _resolve_required_measures(self.rule.measures, computed)
        )


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 1_000
) -> list[RuleProfile]:
    """Profile every rule on about ``sample_size`` random texts. An empty sample gives no rejections and equal costs.

    Each step is timed individually on the executor, so scheduling and scan time are excluded.
    """
    sample = docs.select(_text().alias("text")).sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    names = sorted(
        _resolve_required_measures([name for rule in rules for name in rule.measures])
    )

    def nano_time() -> Column:
        return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def time_step(step: Column) -> Column:
        outcome = step.isNotNull().cast("int").alias("outcome")
        return let(
            nano_time(),
            lambda start_ns: F.struct(outcome, (nano_time() - start_ns).alias("cost")),
        )

    def time_all_steps(computed: Mapping[str, Column]) -> Column:
        measures = (
            measure_fn(computed[source])
            for source, measure_fn in map(MEASURES.get, names)
        )
        return F.array(
            *map(
                time_step,
                [*(first_rejection([rule], computed) for rule in rules), *measures],
            )
        )

    trials = sample.select(
        F.posexplode(
            _with_measures(names, {"text": F.col("text")}, time_all_steps)
        ).alias("number", "trial")
    )
    step_stats = [(0.0, 1.0)] * (len(rules) + len(names))
    for index, outcome, cost in (
        trials.groupBy("number")
        .agg(F.avg("trial.outcome"), F.avg("trial.cost"))
        .collect()
    ):
        step_stats[index] = (outcome, max(cost, 1.0))
    measure_costs = {
        name: cost for name, (_, cost) in zip(names, step_stats[len(rules) :])
    }
    return [
        RuleProfile(
            rule,
            *stats,
            {
                name: measure_costs[name]
                for name in _resolve_required_measures(rule.measures)
            },
        )
        for rule, stats in zip(rules, step_stats)
    ]


def order_rules(
    profiles: Sequence[RuleProfile], precomputed: Collection[str] = ()
) -> list[Rule]:
    """Order rules greedily by descending rejection rate per unit cost, breaking ties by lower cost.

    A rule's cost excludes measures that are ``precomputed`` or already required by an earlier rule.
    """
    remaining, computed, ordered = list(profiles), set(precomputed), []
    while remaining:
        best = max(
            remaining,
            key=lambda p: (
                p.rejection / p.added_cost(computed),
                -p.added_cost(computed),
            ),
        )
        remaining.remove(best)
        computed |= _resolve_required_measures(best.rule.measures, computed)
        ordered.append(best.rule)
    return ordered


def first_rejection(rules: Sequence[Rule], computed: Mapping[str, Column]) -> Column:
    """Return the name of the first rejecting rule, or null. ``computed`` holds ``text`` and any existing measures."""
    if not rules:
        return F.lit(None).cast("string")
    rule, *remaining = rules

    def evaluate_rule(computed: Mapping[str, Column]) -> Column:
        is_rejected = rule.rejects(
            *(computed[name].cast("long") for name in rule.measures)
        )
        return F.when(is_rejected, rule.name).otherwise(
            first_rejection(remaining, computed)
        )

    return _with_measures(rule.measures, computed, evaluate_rule)


def with_rule_verdicts(
    docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept``, true if no rule rejects the full ``text``, and ``rejected_by``, the name of the rejecting rule.

    Rule order depends on measured timings, so ``rejected_by`` may vary between runs when a text fails several rules.
    The measures in ``report`` are added for all rows and reused by the cascade. Null text is treated as empty.
    All rows are preserved, empty input gives empty output, and existing columns with the output names are replaced.
    Each task holds the words of one full text in memory.
    """
    cascade = order_rules(profile_rules(docs, rules), report) if rules else []

    def build_report_struct(computed: Mapping[str, Column]) -> Column:
        return F.struct(*(computed[name].cast("long").alias(name) for name in report))

    if report:
        docs = with_struct_fields(
            docs, _with_measures(report, {"text": _text()}, build_report_struct)
        )
    rejected_by = first_rejection(
        cascade, {"text": _text()} | {name: F.col(name) for name in report}
    )
    return with_struct_fields(
        docs,
        let(
            rejected_by,
            lambda rule: F.struct(
                rule.isNull().alias("kept"), rule.alias("rejected_by")
            ),
        ),
    )


def _resolve_required_measures(
    names: Sequence[str], computed: Collection[str] = ()
) -> set[str]:
    """Return the named measures and their transitive dependencies, stopping at those already ``computed``."""
    missing = {name for name in names if name in MEASURES and name not in computed}
    return missing and missing | _resolve_required_measures(
        [MEASURES[name][0] for name in missing], computed
    )


def _with_measures(
    names: Sequence[str],
    computed: Mapping[str, Column],
    fn: Callable[[Mapping[str, Column]], Column],
) -> Column:
    """Compute each missing measure in ``names`` once, then call ``fn`` with all computed measures."""
    missing = next((name for name in names if name not in computed), None)
    if missing is None:
        return fn(computed)
    source, measure_fn = MEASURES[missing]
    if source not in computed:
        return _with_measures([source, *names], computed, fn)
    return let(
        measure_fn(computed[source]),
        lambda value: _with_measures(names, {**computed, missing: value}, fn),
    )


def _text() -> Column:
    return F.coalesce("text", F.lit(""))
