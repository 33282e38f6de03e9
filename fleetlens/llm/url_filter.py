"""URL filtering with curated allow/block rules and a classifier as the fallback.

The classifier is a logistic regression on hashed character n-grams of host and path. Features, gradients and
scores are all built-in Spark expressions, so no Python runs on the executors. Classification is a single pass
without a shuffle: the rules and the fixed-size weight vector are literals in the query plan.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from fleetlens.llm.corpus import text_or_empty, expand_struct
from fleetlens.sources.storage import materialize, scratch_folder

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An allow/block rule for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def parse_urls(pages: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` (ASCII-lowercased) and ``path`` columns.

    The host follows the first ``://``, and the path ends before any query or fragment. Both are empty
    for a null URL and for one without ``://``.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns(
        {"host": translate(host, _UPPER_CASE, _UPPER_CASE.lower()), "path": path}
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict``; the last two are null if none matches.

    Ties are broken by the longer host, then in favour of blocking.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    ranked_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked_rules
    ]
    return expand_struct(
        parse_urls(pages),
        coalesce(*matches, lit(None).cast("struct<rule:string,verdict:string>")),
    )


@dataclass(frozen=True)
class UrlFeatures:
    """Feature hashing settings for URLs: the character n-gram lengths and the number of hash buckets."""

    lengths: tuple[int, ...] = (3, 4, 5)
    buckets: int = 2**14

    def of_url(self) -> Column:
        """Return the distinct hash buckets of ``host`` and ``path``, each hashed separately with boundary markers."""
        bucket_arrays = [
            self._hashed(column, length)
            for column in ("host", "path")
            for length in self.lengths
        ]
        return array_distinct(concat(*bucket_arrays))

    def _hashed(self, column: str, length: int) -> Column:
        # A lookahead finds the overlapping n-grams in one pass; substring() would rescan the URL for each.
        ngrams = regexp_extract_all(
            concat(lit("^"), column, lit("$")), lit(f"(?s)(?=(.{{{length}}}))."), 1
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(column), ngram), lit(self.buckets))
        )


@dataclass(frozen=True)
class UrlClassifier:
    """A logistic regression on a URL's L2-normalized hashed features."""

    features: UrlFeatures
    weights: np.ndarray
    bias: float = 0.0

    def block_probability(self, buckets: Column) -> Column:
        """Return the probability that a URL with these hash buckets should be blocked."""
        weights = from_json(
            lit(json.dumps(self.weights.round(6).tolist())), "array<double>"
        )

        def dot(weight_vector: Column, url_buckets: Column) -> Column:
            total = aggregate(
                url_buckets,
                lit(0.0),
                lambda acc, bucket: acc + get(weight_vector, bucket),
            )
            return total / sqrt(greatest(size(url_buckets), lit(1)))

        # Bind the weights and buckets as lambda arguments so each is evaluated once, however often it is referenced.
        margin = zip_with(array(weights), array(buckets), dot)[0]
        return 1 / (1 + exp(-self.bias - margin))


def train_url_classifier(
    labelled: DataFrame,
    features: UrlFeatures = UrlFeatures(),
    *,
    max_examples: int = 10_000,
    steps: int = 25,
    l2: float = 1e-4,
) -> UrlClassifier:
    """Train a classifier on ``url`` and boolean ``blocked`` columns using accelerated gradient descent.

    At most ``max_examples`` distinct labelled URLs are used, sampled by hash. Unlabelled rows are
    ignored, and class weights are balanced. Each step is one Spark aggregation that returns at most
    one row per bucket. If either class is missing, every URL gets a probability of 0.5.
    """
    model = UrlClassifier(features, np.zeros(features.buckets))
    distinct_urls = (
        parse_urls(labelled.select("url", "blocked").dropna(subset="blocked"))
        .drop("url")
        .distinct()
    )
    sampled = distinct_urls.orderBy(
        xxhash64("host", "path"), "host", "path", "blocked"
    ).limit(max_examples)
    with scratch_folder(labelled.sparkSession, "url-examples"):
        examples = materialize(
            sampled.select("blocked", features.of_url().alias("buckets"))
        )
        class_counts = dict(examples.groupBy("blocked").count().collect())
        if len(class_counts) < 2:
            return model
        sample_weight = when(col("blocked"), 0.5 / class_counts[True]).otherwise(
            0.5 / class_counts[False]
        )
        # With unit vectors and a bias, the curvature of the mean logistic loss is at most 0.5.
        step_size = 1 / (0.5 + l2)
        current = lookahead = np.zeros(features.buckets + 1)
        for step in range(steps):
            gradient = (
                _gradient(
                    examples,
                    sample_weight,
                    replace(model, weights=lookahead[:-1], bias=float(lookahead[-1])),
                )
                + l2 * lookahead
            )
            previous, current = current, lookahead - step_size * gradient
            lookahead = current + step / (step + 3) * (current - previous)
    return replace(model, weights=current[:-1], bias=round(float(current[-1]), 6))


def _gradient(
    examples: DataFrame, sample_weight: Column, model: UrlClassifier
) -> np.ndarray:
    """Compute the gradient of the loss with respect to each weight, with the bias as the last element."""
    bias_index = model.features.buckets
    error = sample_weight * (
        model.block_probability(col("buckets")) - col("blocked").cast("double")
    )
    feature_value = when(col("slot") == bias_index, 1.0).otherwise(1 / sqrt("width"))
    derivatives = (
        examples.select(error.alias("error"), size("buckets").alias("width"), "buckets")
        .select(
            "error", "width", explode(array_append("buckets", bias_index)).alias("slot")
        )
        .groupBy("slot")
        .agg(F.sum(col("error") * feature_value))
    )
    gradient = np.zeros(bias_index + 1)
    for index, derivative in derivatives.collect():
        gradient[index] = derivative
    return gradient


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` based on each row's ``url``.

    A matching rule takes precedence. Otherwise, a URL is blocked if its probability is above ``threshold``.
    Null and malformed URLs are classified with an empty host and path.
    """
    probability = classifier.block_probability(classifier.features.of_url())
    predicted_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    scored = apply_rules(pages, rules).withColumn("block_probability", probability)
    return scored.withColumn("verdict", coalesce("verdict", predicted_verdict))
