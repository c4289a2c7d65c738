"""Document-level and host-level quality rules, using built-in Spark functions.

If most of a host's pages fail the rules, its remaining pages are unlikely to be good. Raw failure
rates would reject small hosts by chance, so each rate is shrunk towards a beta prior fitted to all
hosts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    avg,
    char_length,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    least,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    var_samp,
    when,
    xxhash64,
)

from roadcast.llm.columns import evaluate_once, text_or_empty, with_struct_fields
from roadcast.operators.joins import lookup_join
from roadcast.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8
# Lower and upper bounds on the prior's weight, as an equivalent number of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for a document and its host. The first two are the base rules."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 50
    max_doubled_word_percent: int = 40
    min_mean_word_chars: int = 2
    max_mean_word_chars: int = 15
    max_host_failure_rate: float = 0.5


def _window_at(values: Column, start: Column) -> list[Column]:
    return [get(values, start + offset) for offset in range(WINDOW_WORDS)]


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_words, next_words = (
            get(windows, index + offset)["words"] for offset in (-1, 1)
        )
        return (window["words"] == prev_words) | (window["words"] == next_words)

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return least(lit(WINDOW_WORDS), start - get(starts, index - 1))

    return aggregate(
        transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows. A hash check lets most texts skip the sort."""
    n_windows = size(words) - WINDOW_WORDS + 1
    starts = sequence(lit(0), n_windows - 1)
    window_hashes = evaluate_once(
        transform(words, lambda word: xxhash64(word)),
        lambda hashes: transform(
            starts, lambda start: xxhash64(*_window_at(hashes, start))
        ),
    )
    windows = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *_window_at(words, start)).alias("words"),
            start.alias("start"),
        ),
    )
    n_covered = evaluate_once(
        evaluate_once(sort_array(windows), _duplicate_window_starts),
        _count_covered_words,
    )
    all_distinct = size(array_distinct(window_hashes)) == n_windows
    return when(n_windows < 2, 0).when(all_distinct, 0).otherwise(n_covered)


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        doubled_words = F.filter(
            words, lambda word, index: word == get(words, index - 1)
        )
        fields = {
            "n_words": size(words),
            "word_chars": char_length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_doubled_words": size(doubled_words),
            "n_lines": size(lines),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        all_words,
        lambda words: evaluate_once(
            nonblank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def host_name(source: Column) -> Column:
    """Return a URL's lowercase domain without `www.`, or else the source name; null if blank."""
    name = lower(trim(source.cast("string")))
    domain = regexp_extract(
        name, r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)", 1
    )
    host = when(domain != "", domain).otherwise(name)
    return nullif(regexp_replace(host, r"^www\.", ""), lit(""))


def check_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Add each document's `host`, `text` metrics, and `base_failed` and `rules_failed` flags.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_lines` (non-blank lines), `n_dup_lines`
    (duplicates of an earlier line), `n_doubled_words` (words equal to the previous word) and
    `n_repeat_words` (words in 8-word windows that occur more than once). Null and empty texts have
    all-zero metrics and fail. Texts are never truncated, every row is kept, and existing columns
    with the output names are overwritten.
    """
    n_words = col("n_words")
    n_chars = col("word_chars")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    rules_failed = (
        base_failed
        | (100 * col("n_symbols") > rules.max_symbol_percent * n_words)
        | (100 * col("n_dup_lines") > rules.max_duplicate_line_percent * col("n_lines"))
        | (100 * col("n_doubled_words") > rules.max_doubled_word_percent * n_words)
        | ~n_chars.between(
            rules.min_mean_word_chars * n_words, rules.max_mean_word_chars * n_words
        )
    )
    with_host = docs.withColumn("host", host_name(col(source_col)))
    with_metrics = with_struct_fields(
        with_host, _compute_text_metrics(text_or_empty("text"))
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "rules_failed": rules_failed}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the host failure rates and return its mean and weight in documents.

    Uses the method of moments: variance in the rates beyond binomial noise is attributed to the
    prior. Hosts are weighted equally, so one very large host cannot dominate the prior.
    """
    rate = col("failures") / col("documents")
    mean, variance, noise = hosts.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    if not variance or noise == 1:
        return mean or 0.0, STRONGEST_PRIOR
    dispersion = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    if dispersion <= 0:
        return mean, STRONGEST_PRIOR
    return mean, min(max(1 / dispersion - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)


def evaluate_hosts(
    checked_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `documents`, `failures`, smoothed `host_failure_rate` and `host_rejected` per `host`.

    A host is rejected if its posterior mean exceeds the threshold and is more than two posterior
    standard deviations above the prior mean. As a result, no host is rejected in a single-host or
    uniformly low-quality corpus.
    """
    hosts = materialize(
        checked_docs.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"), count_if("rules_failed").alias("failures")
        )
    )
    prior_mean, prior_weight = fit_beta_prior(hosts)
    posterior_weight = col("documents") + prior_weight
    rate = (col("failures") + prior_mean * prior_weight) / posterior_weight
    stddev = sqrt(rate * (1 - rate) / (posterior_weight + 1))
    is_rejected = (rate > rules.max_host_failure_rate) & (
        rate - 2 * stddev > prior_mean
    )
    return hosts.withColumns({"host_failure_rate": rate, "host_rejected": is_rejected})


def with_host_quality_flags(
    checked_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `host_failure_rate`, `host_rejected` and `kept` to the result of `check_documents`.

    `kept` is true if a document passes the rules and its host is not rejected. A document without a
    host gets a null rate and only the document rules apply. Duplicate rows are counted and
    retained, empty input produces empty output, and existing columns with the output names are
    overwritten. The input is materialized, so drop the text first if it is not needed downstream.
    """
    checked_docs = materialize(
        checked_docs.drop("host_failure_rate", "host_rejected", "kept")
    )
    host_quality = evaluate_hosts(checked_docs, rules).drop("documents", "failures")
    is_rejected = coalesce("host_rejected", lit(False))
    return lookup_join(checked_docs, host_quality, ["host"]).withColumns(
        {"host_rejected": is_rejected, "kept": ~col("rules_failed") & ~is_rejected}
    )
