"""Quality rules based on repetition counts and similarity to trusted texts.

Similarity is the log-likelihood ratio of a text's hashed unigrams and bigrams under two multinomials,
one fitted on the trusted texts and one on the raw corpus (Xie et al. 2023). Only built-in Spark
functions are used. Fitting shuffles hashes and bucket counts; texts are shuffled only when there are
too many duplicates to broadcast their digests. Applying the rules requires no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.columns import (
    nest_row,
    has_word,
    sanitized_text_col,
    unnest_row,
    extract_words,
)
from gridloom.operators.joins import join_lookup
from gridloom.workspace import checkpoint

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Near duplicates are detected with a bottom-k MinHash sketch: the smallest hashes of a text's word shingles.
COPY_WINDOW = 6
SKETCH_HASHES = 32

# Log ratios are stored as integer millionths so that sums are exact regardless of order.
_UNITS_PER_NAT = 1_000_000


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a text must meet to pass the quality filter.

    ``min_log_ratio`` is negative because high-quality texts score around 0 when the raw corpus is clean.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.15


def fit_log_ratios(
    docs: DataFrame,
    is_trusted: Column,
    is_raw: Column | bool = True,
    text_col: str = "text",
    buckets: int = 1 << 16,
    smoothing: float = 10.0,
) -> list[int]:
    """Compute log(trusted probability / raw probability) per hash bucket, in millionths, in two passes over the texts.

    By default the raw corpus includes the trusted texts. Both multinomials are smoothed with the same
    uniform component, equal to ``smoothing`` n-grams per bucket of the smaller corpus, so sparse buckets
    get a log ratio near 0. Null texts are ignored and null conditions are treated as false. If either
    corpus has no words, all log ratios are 0.

    Duplicate frequency is not a quality signal, so identical texts count once in each corpus that
    contains them. A near duplicate, which shares most of its sketch with earlier texts in a corpus, is
    excluded from that corpus. Trusted texts rank first, so a group with a trusted member counts as trusted.
    """
    word = F.col("word")
    next_word = F.get("words", F.col("place") + 1)
    ngrams = F.array(
        F.xxhash64(word), F.when(next_word.isNotNull(), F.xxhash64(word, next_word))
    )
    texts = docs.select(
        sanitized_text_col(text_col).alias("text"),
        is_trusted.alias("trusted"),
        F.lit(is_raw).alias("raw"),
    )
    bucket_counts = (
        _deduplicate_texts(texts)
        .select(extract_words(F.col("text")).alias("words"), "trusted", "raw", "copies")
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .filter(word.isNotNull())
        .select("trusted", "raw", "copies", F.explode_outer(ngrams).alias("ngram"))
        .filter("ngram IS NOT NULL")
        .groupBy(F.pmod("ngram", F.lit(buckets)).alias("bucket"), "copies")
        .agg(F.count_if("trusted").alias("trusted"), F.count_if("raw").alias("raw"))
        .groupBy("bucket")
        .agg(
            F.expr("sum(trusted DIV copies) AS trusted"),
            F.expr("sum(raw DIV copies) AS raw"),
        )
        .collect()
    )
    n_trusted = sum(row.trusted for row in bucket_counts)
    n_raw = sum(row.raw for row in bucket_counts)
    ratios = [0] * buckets
    if n_trusted and n_raw:
        prior = smoothing / min(n_trusted, n_raw)
        for bucket, trusted_count, raw_count in bucket_counts:
            ratios[bucket] = round(
                _UNITS_PER_NAT
                * log((trusted_count / n_trusted + prior) / (raw_count / n_raw + prior))
            )
    return ratios


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: list[int],
    thresholds: Thresholds = Thresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics and pass/fail flags computed over each full text.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (matches of ``SYMBOL_PATTERN``).
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words in any shingle of ``REPEAT_WINDOW`` words that occurs more than once.
      Shingles are compared by 64-bit hashes.
    - ``log_ratio``: the mean log ratio of the text's unigrams and bigrams.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at or above its threshold.

    A null text or one with no words gets 0 for every metric and fails the length check. Rows are
    evaluated independently, so duplicates get the same result and empty input stays empty. Other columns
    are preserved, except that those named like an output column are overwritten.
    """
    evaluated = nest_row(
        docs,
        verdict=_let(
            sanitized_text_col(text_col),
            lambda text: _evaluate_rules(text, log_ratios, thresholds),
        ),
    )
    return unnest_row(
        evaluated.select("row", "verdict.*"),
        *evaluated.schema["verdict"].dataType.names,
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Drop near duplicates and return ``text``, its corpus flags and its exact-duplicate count, ``copies``."""
    texts = texts.withColumn("digest", F.xxhash64("text"))
    defaults = F.struct("trusted", "raw", F.lit(1).cast("long").alias("copies"))
    flagged = join_lookup(texts, _find_duplicate_texts(texts), ["digest"]).withColumn(
        "counted", F.coalesce("counted", defaults)
    )
    return flagged.select("text", "counted.*").filter("trusted OR raw")


def _find_duplicate_texts(texts: DataFrame) -> DataFrame:
    """Return the ``digest`` of each exact or near duplicate, with its corpus flags and copy count in ``counted``.

    Each sketch hash is attributed to the first text containing it, ordered by trusted first, then digest.
    There is no pairwise comparison, so a duplicate group costs no more than the same number of unrelated texts.
    """
    sketches = checkpoint(
        texts.select(
            "digest", "trusted", "raw", _minhash_sketch(F.col("text")).alias("sketch")
        )
    )
    first_occurrences = (
        sketches.select("digest", "trusted", "raw", F.explode("sketch").alias("window"))
        .groupBy("window")
        .agg(
            F.expr("min(digest) FILTER (WHERE trusted)").alias("of_trusted"),
            F.expr(
                "nvl(min(digest) FILTER (WHERE raw AND trusted), min(digest) FILTER (WHERE raw))"
            ).alias("of_raw"),
        )
    )
    new_hash_counts = (
        first_occurrences.selectExpr(
            "stack(2, of_trusted, true, of_raw, false) AS (digest, as_trusted)"
        )
        .filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.count_if("as_trusted").alias("new_trusted"),
            F.count_if(~F.col("as_trusted")).alias("new_raw"),
        )
    )
    distinct_texts = sketches.groupBy("digest", F.size("sketch").alias("n_hashes")).agg(
        *((F.count_if(corpus) > 0).alias(corpus) for corpus in ("trusted", "raw")),
        F.count("*").alias("copies"),
    )
    corpus_flags = (
        F.expr(f"{corpus} AND 2 * nvl(new_{corpus}, 0) >= n_hashes").alias(corpus)
        for corpus in ("trusted", "raw")
    )
    return (
        distinct_texts.join(new_hash_counts.hint("merge"), "digest", "left")
        .withColumn("counted", F.struct(*corpus_flags, "copies"))
        .filter("copies > 1 OR counted.trusted != trusted OR counted.raw != raw")
        .select("digest", "counted")
    )


def _minhash_sketch(text: Column) -> Column:
    shingles = _let(
        _let(extract_words(text), _bigram_hashes),
        lambda bigrams: _shingle_hashes(bigrams, COPY_WINDOW),
    )
    return F.slice(F.sort_array(F.array_distinct(shingles)), 1, SKETCH_HASHES)


def _evaluate_rules(
    text: Column, log_ratios: list[int], thresholds: Thresholds
) -> Column:
    def compute_metrics(words: Column, bigrams: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": _let(
                F.filter(F.split(text, "\n"), has_word), _count_duplicates
            ),
            "n_repeat_words": _let(
                _shingle_hashes(bigrams, REPEAT_WINDOW),
                _count_words_in_repeated_shingles,
            ),
        }
        ratio = _mean_log_ratio(words, bigrams, log_ratios)
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            ratio.alias("log_ratio"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        is_short = metrics.n_words < thresholds.min_words
        base_failed = is_short | (
            100 * metrics.n_repeat_words
            > thresholds.max_repeat_percent * metrics.n_words
        )
        passed = ~base_failed & (metrics.log_ratio >= thresholds.min_log_ratio)
        return metrics.withField("base_failed", base_failed).withField("kept", passed)

    return _let(
        _let(
            extract_words(text),
            lambda words: _let(_bigram_hashes(words), partial(compute_metrics, words)),
        ),
        apply_thresholds,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    With a named column, predicate pushdown would inline the expression at every reference.
    """
    return F.transform(F.array(value), body)[0]


def _bigram_hashes(words: Column) -> Column:
    return F.transform(
        _drop_last(words, 1), lambda word, index: F.xxhash64(word, words[index + 1])
    )


def _shingle_hashes(bigrams: Column, n_words: int) -> Column:
    offsets = range(2, n_words, 2)
    starts = _drop_last(bigrams, n_words - 2)
    return F.transform(
        starts,
        lambda first, index: F.xxhash64(
            first, *(bigrams[index + offset] for offset in offsets)
        ),
    )


def _drop_last(items: Column, n: int) -> Column:
    return F.slice(items, 1, F.greatest(F.size(items) - n, F.lit(0)))


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_words_in_repeated_shingles(shingles: Column) -> Column:
    """Count the words covered by shingles that occur more than once.

    Sorting makes duplicate shingles adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_repeat_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (entry.window == F.get(ordered, index - 1).window) | (
                entry.window == F.get(ordered, index + 1).window
            )

        return F.sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    entries = F.transform(
        shingles,
        lambda shingle, start: F.struct(shingle.alias("window"), start.alias("start")),
    )
    return F.when(_count_duplicates(shingles) == 0, 0).otherwise(
        _let(_let(F.sort_array(entries), find_repeat_starts), count_covered_words)
    )


def _mean_log_ratio(words: Column, bigrams: Column, log_ratios: list[int]) -> Column:
    # Pass a single string, which Spark constant-folds into an array, to avoid one literal per bucket.
    ratio_lookup = F.split(F.lit(",".join(map(str, log_ratios))), ",").cast(
        "array<long>"
    )

    def sum_ratios(ratios: Column) -> Column:
        zero = F.lit(0).cast("long")
        buckets = F.lit(len(log_ratios))
        unigram_sum = F.aggregate(
            words,
            zero,
            lambda acc, word: acc + ratios[F.pmod(F.xxhash64(word), buckets)],
        )
        return F.aggregate(
            bigrams,
            unigram_sum,
            lambda acc, bigram: acc + ratios[F.pmod(bigram, buckets)],
        )

    return (
        _let(ratio_lookup, sum_ratios)
        / F.greatest(F.size(words) + F.size(bigrams), F.lit(1))
        / _UNITS_PER_NAT
    )
