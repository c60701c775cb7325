"""Quality rules and robust outlier detection using the minimum covariance determinant (MCD) per language and source."""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.frames import (
    utf8_bytes,
    materialize,
    with_struct_fields,
    working_tables,
)
from wardhouse.llm.hashing import hash_ngrams, hash_words
from wardhouse.llm.tasks import make_row_udf
from wardhouse.operators.joins import lookup

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)

_SYMBOLS, _CAPITALS, _MARKS, _SPACES = (
    list(chars.encode())
    for chars in (
        "#*$%&|<>",
        string.ascii_uppercase,
        string.punctuation,
        string.whitespace,
    )
)
# Numerator and denominator of each ratio feature. The only other feature is word length.
_RATIO_DENOMINATORS = {
    "n_symbols": "word_chars",
    "n_dup_lines": "n_lines",
    "n_repeat_words": "n_words",
    "n_capitals": "word_chars",
    "n_marks": "word_chars",
}
_NUM_FEATURES = 1 + len(_RATIO_DENOMINATORS)
_FEATURE_PAIRS = list(combinations_with_replacement(range(_NUM_FEATURES), 2))
_INLIER_FRACTION = 0.975
_BINS_PER_LOG_UNIT = 32
# Fraction of each feature's robust corpus variance added to the diagonal to keep scatter matrices invertible.
_RIDGE_FRACTION = 0.02
# Converts a median absolute deviation to a standard deviation, assuming a normal distribution.
_MAD_SCALE = 1.4826
# Depth of the cohort hierarchy: corpus, language, and source within language.
_LEVELS = 3


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and parameters for fitting each cohort's estimate.

    Each (language, source) cohort is fitted on its most concentrated `support` fraction, plus `prior_rows`
    pseudo-observations typical of the language. Languages are shrunk toward the corpus in the same way. Large
    cohorts therefore rely on their own data and single documents on their language, with a smooth transition.
    Text statistics are heavy-tailed, so the outlier threshold is the distance that a t distribution with
    `tail_degrees` degrees of freedom exceeds with probability `false_alarms`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    prior_rows: float = 50.0
    tail_degrees: float = 10.0
    false_alarms: float = 1e-4
    max_steps: int = 20
    tolerance: float = 0.02

    @property
    def squared_limit(self) -> float:
        """The squared Mahalanobis distance above which a document is an outlier."""
        return _quantile(
            partial(_t_cdf, degrees=self.tail_degrees), 1 - self.false_alarms
        )


def text_counts(text: bytes) -> tuple[int, ...]:
    """Compute the `COUNT_COLUMNS` values for an entire UTF-8 text."""
    words = hash_words(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    continuation_bytes = byte_counts[0x80:0xC0].sum()
    trigrams = hash_ngrams(words, (0, 1, 2))
    order = trigrams.argsort()
    duplicate_indices = np.flatnonzero(np.diff(trigrams[order]) == 0)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        order[np.append(duplicate_indices, duplicate_indices + 1)][:, None]
        + np.arange(3)
    ] = True
    return (
        len(words),
        len(text) - continuation_bytes - byte_counts[_SPACES].sum(),
        byte_counts[_SYMBOLS].sum(),
        len(lines) - len(set(lines)),
        np.count_nonzero(is_repeated),
        len(lines),
        byte_counts[_CAPITALS].sum(),
        byte_counts[_MARKS].sum(),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Check documents (`doc_id`, `text`, `lang`, `source`) against the base rules and flag outliers per cohort.

    Returns one row per input row: `doc_id`, the `COUNT_COLUMNS`, `base_failed` (too few words, or too many
    in repeated trigrams), the Mahalanobis `distance` from the cohort's robust centre, and `kept`.
    Estimates are fitted on all documents that pass the base rules and stay in a table with one row per cohort.

    Null text is treated as empty and fails the base rules. Long texts are neither truncated nor rejected for length.
    A null language or source is treated as its own value, and duplicate rows and ids are all counted. The distance
    is null only when the base rules fail. Other columns are ignored. Empty input gives empty output.
    """
    counts_udf = make_row_udf(
        text_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    metrics = materialize(
        with_struct_fields(
            docs.select("doc_id", "text", "lang", "source"),
            counts_udf(utf8_bytes("text")),
        )
        .withColumns(
            {
                "base_failed": base_failed,
                "features": _features(),
                "cohort": _cohort_key("lang", "source"),
            }
        )
        .drop("text")
    )
    valid_docs = metrics.filter(~F.col("base_failed"))
    hierarchy = [
        F.lit(None).cast("long"),
        _cohort_key(),
        _cohort_key("lang"),
        F.col("cohort"),
    ]
    levels = [
        F.struct(cohort.alias("cohort"), parent.alias("parent"))
        for parent, cohort in pairwise(hierarchy)
    ]
    # After the arcsine transform, a proportion of n items has a sampling variance of 1 / (4n).
    sampling_variances = [
        F.lit(0.0),
        *(
            F.coalesce(F.avg(0.25 / _at_least_one(n)), F.lit(0.0))
            for n in _RATIO_DENOMINATORS.values()
        ),
    ]
    members = valid_docs.select(F.inline(F.array(*levels)), "features")
    estimates = fit_robust_estimates(
        members,
        rules,
        np.array(valid_docs.agg(F.array(*sampling_variances)).first()[0]),
    )
    squared_distance = F.when(~F.col("base_failed"), _squared_distance())
    is_kept = (squared_distance <= rules.squared_limit).eqNullSafe(True).alias("kept")
    joined = lookup(
        metrics, estimates.select("cohort", "centre", "precision"), ["cohort"]
    )
    return joined.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        F.sqrt(squared_distance).alias("distance"),
        is_kept,
    )


def fit_robust_estimates(
    members: DataFrame, rules: QualityRules, min_variances: np.ndarray | float = 0.0
) -> DataFrame:
    """Fit the reweighted MCD `centre` and `precision` matrix to the `features` of each `cohort`.

    Starting from the medians, each concentration step (C-step) refits on the members nearest to the current
    estimate, which lowers the determinant (Rousseeuw and Van Driessen, 1999). A step is one
    aggregation over all cohorts: moments are summed per distance bin, so no cohort is ever collected.

    Each cohort is shrunk toward its `parent`, which is null for the corpus. A feature that is constant for most
    of the corpus (e.g. no symbols) has zero MCD scatter, which would put any other value at infinite distance.
    Such a feature uses its ordinary corpus variance instead, or its entry in `min_variances` if that is larger.
    """
    variances, ridge = _corpus_variances(
        members.filter(F.isnull("parent")), min_variances
    )
    estimates = materialize(
        members.groupBy("cohort")
        .agg(_medians(F.col("features")).alias("centre"))
        .withColumns(
            {
                "precision": F.lit(np.diag(1 / variances).ravel().tolist()),
                "log_determinant": F.lit(math.inf),
            }
        )
    )
    for _ in range(rules.max_steps):
        support_moments = _nearest_moments(
            lookup(members, estimates, ["cohort"]), rules.support
        )
        estimates = _estimate_from_moments(
            support_moments, rules.support, rules.prior_rows, ridge
        )
        improvement = estimates.agg(
            F.max(F.col("previous") - F.col("log_determinant"))
        ).first()[0]
        estimates = estimates.drop("previous")
        if (improvement or 0) <= rules.tolerance:
            break
    is_inlier = _squared_distance() <= _quantile(_chi_square_cdf, _INLIER_FRACTION)
    weighted = lookup(members, estimates, ["cohort"]).withColumn(
        "weight", is_inlier.cast("double")
    )
    sums = F.array(
        *(F.sum(F.col("weight") * moment) for moment in _moment_terms())
    ).alias("moments")
    return _estimate_from_moments(
        weighted.groupBy("cohort", "parent").agg(sums),
        _INLIER_FRACTION,
        rules.prior_rows,
        ridge,
    )


def _cohort_key(*columns: str) -> Column:
    return F.xxhash64(F.lit(0), *columns, *map(F.isnull, columns))


def _at_least_one(count_col: str) -> Column:
    return F.greatest(count_col, F.lit(1))


def _features() -> Column:
    """Build the feature vector: log mean word length and the ratios, arcsine-transformed to stabilize variance."""
    return F.array(
        F.log1p(F.col("word_chars") / _at_least_one("n_words")),
        *(
            F.asin(F.sqrt(F.col(num) / _at_least_one(denom)))
            for num, denom in _RATIO_DENOMINATORS.items()
        ),
    )


def _medians(values: Column) -> Column:
    # Rounding limits the number of distinct values that an exact median has to count.
    return F.array(
        *(F.median(F.round(values[index], 3)) for index in range(_NUM_FEATURES))
    )


def _corpus_variances(
    corpus: DataFrame, min_variances: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's corpus variance (robust where possible) and the ridge term added to every estimate."""
    variances = F.array(
        *(F.var_pop(F.col("features")[index]) for index in range(_NUM_FEATURES))
    )
    centre, empirical = np.nan_to_num(
        np.array(corpus.agg(_medians(F.col("features")), variances).first(), float)
    )
    deviations = F.array(
        *(
            F.abs(F.col("features")[index] - value)
            for index, value in enumerate(centre.tolist())
        )
    )
    robust = (
        _MAD_SCALE
        * np.nan_to_num(np.array(corpus.agg(_medians(deviations)).first()[0], float))
    ) ** 2
    fallback = np.maximum(empirical, min_variances).clip(min=1e-6)
    return np.where(robust > 0, robust, fallback), np.where(
        robust > 0, _RIDGE_FRACTION * robust, fallback
    )


def _moment_terms() -> list[Column]:
    values = [F.col("features")[index] for index in range(_NUM_FEATURES)]
    return [
        F.lit(1.0),
        *values,
        *(values[row] * values[column] for row, column in _FEATURE_PAIRS),
    ]


def _squared_distance() -> Column:
    offsets = [
        F.col("features")[index] - F.col("centre")[index]
        for index in range(_NUM_FEATURES)
    ]
    terms = (
        offsets[row]
        * offsets[column]
        * F.col("precision")[row * _NUM_FEATURES + column]
        * (1 if row == column else 2)
        for row, column in _FEATURE_PAIRS
    )
    return F.abs(sum(terms))


def _nearest_moments(members: DataFrame, support: float) -> DataFrame:
    """Sum moments over the nearest `support` fraction of each cohort, prorating the distance bin at the cutoff."""
    moments = _moment_terms()
    bins = members.groupBy(
        "cohort",
        "parent",
        F.col("log_determinant").alias("previous"),
        F.floor(F.log1p(_squared_distance()) * _BINS_PER_LOG_UNIT).alias("ring"),
    ).agg(F.array(*map(F.sum, moments)).alias("moments"))
    bin_size = F.col("moments")[0]
    window = Window.partitionBy("cohort")
    remaining = support * F.sum(bin_size).over(window) - (
        F.sum(bin_size).over(window.orderBy("ring")) - bin_size
    )
    sums = [
        F.sum(F.col("moments")[index] * F.col("part")) for index in range(len(moments))
    ]
    return (
        bins.withColumn("part", F.least(remaining / bin_size, F.lit(1.0)))
        .filter(F.col("part") > 0)
        .groupBy("cohort", "parent", "previous")
        .agg(F.array(*sums).alias("moments"))
    )


def _estimate_from_moments(
    moments: DataFrame, fraction: float, prior_rows: float, ridge: np.ndarray
) -> DataFrame:
    """Fit each cohort from the `moments` of its central `fraction`, with a consistency correction for truncation."""
    consistency_factor = fraction / _chi_square_cdf(
        _quantile(_chi_square_cdf, fraction), _NUM_FEATURES + 2
    )
    schema = "centre array<double>, precision array<double>, log_determinant double"
    fit_udf = make_row_udf(partial(_fit_gaussian, consistency_factor, ridge), schema)
    prior = F.transform(
        "moments", lambda total: prior_rows * F.try_divide(total, F.col("moments")[0])
    )
    with_prior = F.coalesce(
        F.zip_with("moments", "prior", lambda x, y: x + y), "moments"
    )
    with working_tables() as write_temp:
        observed = pooled = write_temp(moments)
        for _ in range(1, _LEVELS):
            priors = pooled.select(
                F.col("cohort").alias("parent"), prior.alias("prior")
            )
            pooled = lookup(observed, priors, ["parent"]).withColumn(
                "moments", with_prior
            )
        return materialize(
            with_struct_fields(pooled, fit_udf("moments")).drop(
                "moments", "prior", "parent"
            )
        )


def _fit_gaussian(
    widening: float, ridge: np.ndarray, moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    centre, products = np.split(moments[1:] / moments[0], [_NUM_FEATURES])
    rows, columns = np.transpose(_FEATURE_PAIRS)
    covariance = np.empty((_NUM_FEATURES, _NUM_FEATURES))
    covariance[rows, columns] = covariance[columns, rows] = (
        products - centre[rows] * centre[columns]
    )
    scatter = widening * covariance + np.diag(ridge)
    return centre, np.linalg.inv(scatter).ravel(), np.linalg.slogdet(scatter)[1]


def _chi_square_cdf(value: float, even_degrees: int = _NUM_FEATURES) -> float:
    half = value / 2
    return 1 - math.exp(-half) * sum(
        half**power / math.factorial(power) for power in range(even_degrees // 2)
    )


def _t_cdf(value: float, degrees: float) -> float:
    """Evaluate the CDF of a multivariate t vector's squared norm. Requires an even number of dimensions."""
    half = degrees / 2
    ratio = value / (degrees + value)
    terms = (
        math.prod(ratio * (half + step) / (step + 1) for step in range(power))
        for power in range(_NUM_FEATURES // 2)
    )
    return 1 - (1 - ratio) ** half * sum(terms)


def _quantile(cdf: Callable[[float], float], probability: float) -> float:
    low, high = 0.0, 1e9
    while high - low > 1e-12 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high
