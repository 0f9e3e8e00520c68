"""URL allowlist and blocklist filtering by host and path, using only built-in Spark functions.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These are
equi-joined to the rules on a four-byte SHA-256 prefix, and matches are verified on the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.columns import ascii_lower, nest_row, sanitized_text_col, unnest_row
from gridloom.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (its host and path concatenated) and the ``verdict``.

    ``rules`` can be any size and has the columns ``host``, ``path`` and ``verdict``. A rule matches its
    host and all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence;
    ties go to the longer host, then to ``BLOCK``. If no rule matches, ``rule`` is null and the verdict is
    ``default``. A rule with a null or empty path matches every path. Rules with no host, a slash in the
    host, a path without a leading slash or an unknown verdict are ignored.

    The host is parsed after the first ``://``, with ASCII letters lowercased. A URL that is null or has
    no ``://`` gets an empty host and path. Each input row, including duplicates, yields one output row.
    Other columns pass through unless an output column overwrites them. Either input may be empty.
    """
    rules = _filter_valid_rules(rules)
    label_counts, path_lengths = rules.select(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule).alias("size"),
        F.length("host").alias("reach"),
        "verdict",
        rule.alias("rule"),
    )
    rule_index_df = (
        rules.select(
            F.struct(
                _digest(rule).alias("digest"), precedence.alias("precedence")
            ).alias("entry")
        )
        .groupBy(F.substring("entry.digest", 1, prefix_bytes).alias("prefix"))
        .agg(F.collect_set("entry").alias("entries"))
    )

    host, path = (
        F.regexp_extract(sanitized_text_col(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = nest_row(pages, host=ascii_lower(host), path=path)
    # Truncate to the longest rule path, so URLs with the same host and truncated path are evaluated once.
    parsed_df = parsed_df.withColumn(
        "stem", F.substring("path", 1, max(path_lengths, default=0))
    )
    lookup_keys_df = (
        parsed_df.select("host", "stem")
        .distinct()
        .withColumn(
            "expression", F.explode(_build_lookup_keys(label_counts, path_lengths))
        )
        .select("host", "stem", _digest(F.col("expression")).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, prefix_bytes))
    )
    best_matches_df = (
        join_lookup(lookup_keys_df, rule_index_df, ["prefix"], "inner")
        .withColumn("entry", F.explode("entries"))
        .filter("entry.digest = digest")
        .groupBy("host", "stem")
        .agg(F.max("entry.precedence").alias("winner"))
    )
    result_cols = {
        "rule": F.col("winner.rule"),
        "verdict": F.coalesce("winner.verdict", F.lit(default)),
    }
    return unnest_row(
        join_lookup(parsed_df, best_matches_df, ["host", "stem"]).withColumns(
            result_cols
        ),
        "host",
        "path",
        *result_cols
    )


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        ascii_lower(sanitized_text_col("host")).alias("host"),
        sanitized_text_col("path").alias("path"),
        "verdict",
    )
    is_well_formed = F.col("host").rlike(r"\A[^/]+\z") & F.col("path").rlike(
        r"\A(/|\z)"
    )
    return rules.filter(is_well_formed & F.col("verdict").isin(ALLOW, BLOCK))


def _build_lookup_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build every host suffix + path prefix combination for the label counts and path lengths used by the rules."""
    counts, lengths = (
        F.lit(sizes).cast("array<int>") for sizes in (label_counts, path_lengths)
    )
    hosts = F.transform(
        counts,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    paths = F.array_distinct(F.transform(lengths, lambda n: F.left("stem", n)))
    return F.flatten(
        F.transform(
            F.array_distinct(hosts),
            lambda host: F.transform(paths, lambda p: F.concat(host, p)),
        )
    )


def _digest(column: Column) -> Column:
    return F.unhex(F.sha2(column, 256))
