"""Exact order statistics for small samples stored in a single array.

Intended for samples of bounded size, such as one value per calendar day of a log or the points of a quantile
sketch. All statistics of a sample are computed from one sort, with no further shuffle. The functions take and return
SQL strings, so they also work on lambda variables.
"""

# Unbounded samples use a quantile sketch instead, with a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def sorted_sample(value: str) -> str:
    """Aggregate function: collect the non-null values in ascending order."""
    return f"sort_array(collect_list({value}))"


def quantile(sample: str, probability: float) -> str:
    """Return the quantile of a sorted sample, interpolated at position ``probability * (n - 1)``; null if empty."""
    position = f"({probability}D * (size({sample}) - 1))"
    lower = f"get({sample}, int(floor({position})))"
    upper = f"get({sample}, int(ceil({position})))"
    return f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))"


def mean(sample: str) -> str:
    """Return the mean of a sample; null if empty."""
    return (
        f"try_divide(aggregate({sample}, 0D, (total, x) -> total + x), size({sample}))"
    )


def sample_mode(sample: str) -> str:
    """Return the mode of a sorted sample as ``struct<value, rows>``, breaking ties by the smallest value."""
    # The current run is longer than the longest so far exactly when the value best.rows positions back is the same.
    return f"""
        aggregate(
            sequence(0, size({sample})),
            named_struct('value', get({sample}, -1), 'rows', 0),
            (best, i) -> if(get({sample}, i) = get({sample}, i - best.rows),
                            named_struct('value', get({sample}, i), 'rows', best.rows + 1),
                            best))"""


def ks_distance(first: str, second: str) -> str:
    """Return the two-sample Kolmogorov-Smirnov distance between sorted samples; null if either is empty.

    The samples are merged in sorted order. The difference between their empirical CDFs is tracked as an integer,
    scaled by both sample sizes, and is evaluated only between distinct values, so ties count as a single step.
    """
    n1, n2 = f"size({first})", f"size({second})"
    step_type = "array<struct<value: double, step: bigint>>"
    return f"""
        try_divide(
            aggregate(
                sort_array(concat(cast(arrays_zip({first}, array_repeat({n2}, {n1})) as {step_type}),
                                  cast(arrays_zip({second}, array_repeat(-{n1}, {n2})) as {step_type}))),
                named_struct('value', double(null), 'gap', 0L, 'widest', 0L),
                (last, next) -> named_struct(
                    'value', next.value,
                    'gap', last.gap + next.step,
                    'widest', if(abs(last.gap) > last.widest and next.value != last.value, abs(last.gap), last.widest)),
                last -> last.widest),
            bigint({n1}) * {n2})"""
