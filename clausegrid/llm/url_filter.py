"""URL filtering by rules and by the likelihood ratio of two character-level models, in pure Spark SQL.

One variable-order Markov model is trained on allowed URLs and one on blocked URLs. A context is used only if it
meets a minimum count, and Witten-Bell smoothing interpolates it with lower-order contexts. A URL's score is the
per-character difference between its two log-likelihoods. The score threshold is calibrated on held-out URLs.
"""

import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausegrid.llm.common.columns import text_of, unique_column_name
from clausegrid.llm.common.frames import lookup, save
from clausegrid.operators.common.keyed import prepare_for_skew_join
from clausegrid.operators.common.parallelism import repartition_by_key
from clausegrid.session import apply_runtime_defaults

ALLOW, BLOCK = "allow", "block"

# Rule lists up to this size are inlined as one expression. Longer lists are joined as a table.
_MAX_INLINE_RULES = 32
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_START, _END, _OTHER = "\x02", "\x03", "\x1a"
# Printable ASCII without uppercase letters and with digits collapsed to one, plus the _END and _OTHER markers.
_ALPHABET_SIZE = 95 - 26 - 9 + 2
_CALIBRATION_FOLDS = 5
_STEPS_PER_BIT, _MAX_BITS = 256, 32


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}.")

    def precedence(self) -> tuple[int, int, bool]:
        return len(self.host + self.path), len(self.host), self.verdict == BLOCK


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    examples: DataFrame | None = None,
    order: int = 4,
    min_context_count: int = 2,
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `score` and `verdict` (allow or block).

    The longest matching rule applies; ties go to the longer host, then to block. Unmatched URLs are allowed if
    `score` (bits per character, higher for allowed URLs) is at or above the calibrated threshold.
    The models are trained on all rule-matched URLs and on `examples` (url, verdict), with contexts of up to
    `order` characters. A fifth of this data is held out to choose the threshold that minimizes balanced error.
    `rules` may be a DataFrame (verdict, host, path) of any size. A null path means empty; other nulls drop the rule.

    A null URL, or one without "://", gets an empty host and path and falls back to the models. Duplicate rows are
    preserved but count once in training. URLs are never truncated. If either model has no training data, scores
    are null and only rules can block. Empty input produces empty output.
    """
    url = text_of("url")
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    with_rules = _apply_rules(parsed, rules)

    all_urls = with_rules.select(
        _normalize_url(url).alias("form"), "verdict", F.lit(1).alias("uses")
    )
    if examples is not None:
        all_urls = all_urls.union(
            examples.select(_normalize_url(url), "verdict", F.lit(0))
        )
    label_flags = (
        F.bool_or(F.col("verdict").eqNullSafe(label)).alias(label)
        for label in (ALLOW, BLOCK)
    )
    urls = all_urls.groupBy("form").agg(*label_flags, F.sum("uses").alias("uses"))
    held_out = F.pmod(F.xxhash64("form"), F.lit(_CALIBRATION_FOLDS)) == 0
    urls = save(
        repartition_by_key(
            urls.withColumns({"digest": _digest(F.col("form")), "held_out": held_out}),
            "digest",
        )
    )

    scores = save(
        urls.drop("form").join(_score_urls(urls, order, min_context_count), "digest")
    )
    threshold = _calibrate_threshold(scores)
    key = unique_column_name(with_rules, "_digest")
    scores = scores.select(F.col("digest").alias(key), "score", "uses")
    scored = lookup(
        with_rules.drop("score").withColumn(key, _digest(_normalize_url(url))),
        scores,
        key,
    ).drop(key)
    return scored.withColumn(
        "verdict",
        F.coalesce("verdict", F.when(F.col("score") < threshold, BLOCK), F.lit(ALLOW)),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_url(url: Column) -> Column:
    """Map a URL to the models' reduced alphabet."""
    return F.regexp_replace(
        F.lower(F.regexp_replace(url, "[^ -~]", _OTHER)), "[1-9]", "0"
    )


def _digest(normalized_url: Column) -> Column:
    return F.unhex(F.md5(normalized_url))


def _apply_rules(pages: DataFrame, rules: Sequence[UrlRule] | DataFrame) -> DataFrame:
    """Add the matching `rule` name and its `verdict` to each row, or nulls if no rule matches."""
    if not isinstance(rules, DataFrame):
        if len(rules) <= _MAX_INLINE_RULES:
            rule = _longest_matching_rule(rules)
            return pages.withColumns({"rule": rule["name"], "verdict": rule["verdict"]})
        rules = pages.sparkSession.createDataFrame(
            pa.Table.from_pylist(list(map(asdict, rules)))
        )
    apply_runtime_defaults(pages.sparkSession)
    key = unique_column_name(pages, "_place")
    keyed = pages.drop("rule", "verdict").withColumn(key, F.struct("host", "path"))
    host_paths = save(
        keyed.groupBy(F.col(key).alias("place")).agg(F.count("*").alias("uses"))
    )
    verdicts = save(
        host_paths.join(
            _match_rules_by_join(host_paths, rules), "place", "left"
        ).withColumnRenamed("place", key)
    )
    return lookup(keyed, verdicts, key).drop(key)


def _match_rules_by_join(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (place, rule, verdict) via two equi-joins, so per-host cost scales with path lengths, not rule count.

    The first join finds the distinct rule path lengths for each host suffix, and the second finds the matching rules.
    """
    normalized = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        text_of("path"),
        "verdict",
        F.col("host").alias("name"),
    )
    valid_rules = save(
        normalized.filter(
            F.isnotnull("host") & F.col("verdict").isin(ALLOW, BLOCK)
        ).distinct()
    )
    path_lengths = prepare_for_skew_join(
        valid_rules.select("host", F.length("path").alias("length")).distinct()
    )

    max_host_length = valid_rules.agg(F.max(F.length("host"))).first()[0] or 0
    suffix_pattern = F.lit(rf"(?s)\.(?=(.{{0,{max_host_length}}}+)\z)")
    suffixes = F.regexp_extract_all(F.concat(F.lit("."), "place.host"), suffix_pattern)
    candidates = host_paths.select("place", F.explode(suffixes).alias("host")).join(
        path_lengths, "host"
    )
    matches = candidates.withColumn("path", F.left("place.path", "length")).join(
        valid_rules, ["host", "path"]
    )
    precedence = (
        "struct(length(host || path), length(host), verdict, name || path AS rule)"
    )
    longest = matches.groupBy("place").agg(F.expr(f"max({precedence}) AS longest"))
    return longest.select("place", "longest.rule", "longest.verdict")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    cases = []
    for rule in sorted(rules, key=UrlRule.precedence, reverse=True):
        host_matches = F.concat(F.lit("."), "host").endswith(
            _ascii_lower(F.lit(f".{rule.host}"))
        )
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("name"),
            F.lit(rule.verdict).alias("verdict"),
        )
        cases.append(
            F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)
        )
    return F.coalesce(*cases, F.lit(None).cast("struct<name: string, verdict: string>"))


def _score_urls(urls: DataFrame, order: int, min_context_count: int) -> DataFrame:
    """Return (digest, score) for each normalized URL."""
    if not all(
        urls.filter("NOT held_out").agg(F.bool_or(ALLOW), F.bool_or(BLOCK)).first()
    ):
        return urls.select("digest", F.lit(None).cast("double").alias("score"))
    # Cast to binary so that extracting an n-gram takes constant time at any offset.
    padded = urls.withColumn(
        "padded", F.concat(F.lit(_START * order), "form", F.lit(_END)).cast("binary")
    )
    ngram_array = F.expr(
        f"transform(sequence(1, length(padded) - {order}), at -> substring(padded, at, {order + 1}))"
    )
    ngrams = padded.select(
        "digest", ALLOW, BLOCK, "held_out", F.explode(ngram_array).alias("gram")
    )
    training_counts = (
        F.count_if(F.col(label) & ~F.col("held_out")).alias(label)
        for label in (ALLOW, BLOCK)
    )
    counts = save(
        ngrams.groupBy("gram").agg(*training_counts, F.count("*").alias("uses"))
    )
    ratios = save(_compute_log_ratios(counts, order, min_context_count))
    return (
        lookup(ngrams.select("digest", "gram"), ratios, "gram")
        .groupBy("digest")
        .agg(F.avg("bits").alias("score"))
    )


def _compute_log_ratios(
    counts: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Return (gram, uses, bits): the allow/block log-likelihood ratio of each n-gram's last character in context.

    The alphabet size bounds every group here: the characters after a context, and the n-grams that share a suffix.
    """
    suffixes = F.array(
        *(F.substring("gram", -length, length) for length in range(1, order + 2))
    )
    sums = (F.sum(name).alias(name) for name in (ALLOW, BLOCK, "uses"))
    ngrams = counts.withColumn("gram", F.explode(suffixes)).groupBy("gram").agg(*sums)
    context_window = Window.partitionBy(F.expr("substring(gram, 1, length(gram) - 1)"))
    for label in (ALLOW, BLOCK):
        total = F.sum(label).over(context_window)
        distinct_chars = F.count_if(F.col(label) > 0).over(context_window)
        is_frequent = total >= max(min_context_count, 1)
        ngrams = ngrams.withColumns(
            {
                label: F.when(
                    is_frequent, F.col(label) / (total + distinct_chars)
                ).otherwise(0.0),
                f"{label}_escape": F.when(
                    is_frequent, distinct_chars / (total + distinct_chars)
                ).otherwise(1.0),
            }
        )
    ngrams = save(ngrams)

    interpolated = [
        f"{label} + {label}_escape * {label}_shorter AS {label}_shorter"
        for label in (ALLOW, BLOCK)
    ]
    uniform = {
        f"{label}_shorter": F.lit(1 / _ALPHABET_SIZE) for label in (ALLOW, BLOCK)
    }
    level = ngrams.filter("length(gram) = 1").withColumns(uniform)
    for length in range(2, order + 2):
        next_level = ngrams.filter(f"length(gram) = {length}").withColumn(
            "suffix", F.substring("gram", 2, length - 1)
        )
        level = next_level.join(
            level.selectExpr("gram AS suffix", *interpolated), "suffix"
        )
    # Round to binary fractions so that scores do not depend on summation order.
    bits = f"rint(log2({ALLOW}_shorter / {BLOCK}_shorter) * {2**20}) / {2**20} AS bits"
    return level.selectExpr("gram", "uses", *interpolated).selectExpr(
        "gram", "uses", bits
    )


def _calibrate_threshold(scores: DataFrame) -> float:
    """Return the midpoint between adjacent held-out scores that minimizes the balanced error rate.

    Scores are bucketed at a fixed width to keep the histogram small. Returns 0 unless both classes have held-out URLs.
    """
    bucket = F.floor(
        F.greatest(F.least("score", F.lit(_MAX_BITS)), F.lit(-_MAX_BITS))
        * _STEPS_PER_BIT
    ).alias("step")
    labelled = scores.filter(f"held_out AND ({ALLOW} OR {BLOCK}) AND score IS NOT NULL")
    histogram = sorted(
        labelled.groupBy(bucket).agg(F.count_if(ALLOW), F.count_if(BLOCK)).collect()
    )
    total_allowed, total_blocked = (sum(row[i] for row in histogram) for i in (1, 2))
    if not total_allowed or not total_blocked:
        return 0.0
    error, candidates = 1.0, [(1.0, 0.0, 0.0)]
    for (lower_bucket, allowed, blocked), (upper_bucket, _, _) in pairwise(histogram):
        error += allowed / total_allowed - blocked / total_blocked
        threshold = (lower_bucket + 1 + upper_bucket) / 2 / _STEPS_PER_BIT
        candidates.append((round(error, 12), abs(threshold), threshold))
    return min(candidates)[2]
