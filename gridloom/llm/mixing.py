"""Sample documents from multiple sources to match target mixture weights.

Each source gets a word budget and is repeated for as many full epochs as the budget allows. The
remainder is filled exactly by sampling its documents in pseudorandom hash order, so one document
per source may be truncated. The order depends only on ids, texts and the seed, so results are
deterministic regardless of input partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.names import quoted
from gridloom.llm.columns import (
    WORD_PATTERN,
    nest_row,
    quoted_col,
    sanitized_text_col,
    unnest_row,
)
from gridloom.operators.joins import join_lookup, null_safe_join
from gridloom.operators.prefix_sums import add_prefix_sums
from gridloom.workspace import checkpoint


@dataclass(frozen=True, eq=False)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` has the columns ``source`` and ``weight``, for any number of sources. Null is a valid
    source. Weights of duplicate sources are summed, and a missing, null or negative weight counts as 0.

    The total budget, ``volume`` times the corpus word count, is allocated by weight. Each source is capped
    at ``max_epochs`` times its own word count, and the excess is redistributed to the others by weight.
    """

    weights: DataFrame
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"


def cycled_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources of ``docs`` in code point order, nulls last."""
    sources = (
        docs.select(quoted_col(source_col).alias("source"))
        .distinct()
        .withColumn("is_null", F.isnull("source"))
    )
    ranked = add_prefix_sums(
        checkpoint(sources), [], ["is_null", "source"], {"n": F.lit(1)}
    )
    return ranked.select(
        "source", F.lit(list(cycle))[F.col("n") % len(cycle)].alias("weight")
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's id and source with the word counts ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` includes repeats, and sums per source to ``target`` rounded to a whole word. Null and
    blank texts have size 0 and contribute nothing. Duplicate rows and null ids are treated like
    any others, other columns are ignored, and empty input produces an empty result.
    """
    last_epoch_words = F.greatest(F.least("left", "size"), F.lit(0))
    return _allocate_epochs(docs, config).select(
        F.col("id").alias(config.id_col),
        F.col("source").alias(config.source_col),
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + last_epoch_words).alias("taken"),
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per document copy sampled by ``plan_mix``, with all input columns and a zero-based ``epoch``.

    A partially sampled document is truncated after its last sampled word. An existing ``epoch`` column is replaced.
    Rows are selected by comparing their key with the source's cutoff, so texts are shuffled only when
    there are very many sources.
    """
    cutoffs = checkpoint(
        _allocate_epochs(docs, config)
        .filter("size > 0")
        .groupBy("source", "epochs")
        .agg(
            F.max(F.when(F.col("left") > 0, F.struct("key", "left", "size"))).alias(
                "cut"
            )
        )
    )
    text = sanitized_text_col(config.text_col)
    nested = nest_row(
        docs.filter(text.rlike(WORD_PATTERN)),
        source=quoted_col(config.source_col),
        key=_random_key(config),
        text=text,
    )
    nested = join_lookup(nested, cutoffs, ["source"], "inner")

    n_copies = F.col("epochs") + F.when(F.col("key") < F.col("cut.key"), 1).otherwise(0)
    full_copies = nested.select(
        "row", F.explode(_index_sequence(n_copies)).alias("epoch")
    )
    # Rows with the cutoff key are duplicates of one document, so one of them can supply all remaining words.
    n_words = F.col("cut.left") - F.col("copy") * F.col("cut.size")
    truncated = F.when(
        n_words < F.col("cut.size"), _first_words(F.col("text"), n_words)
    ).otherwise(F.col("text"))
    cutoff_copies = (
        nested.filter("key = cut.key")
        .dropDuplicates(["source"])
        .withColumn(
            "copy",
            F.explode(_index_sequence(F.ceil(F.col("cut.left") / F.col("cut.size")))),
        )
        .select(
            F.col("row").withField(quoted(config.text_col), truncated).alias("row"),
            F.col("epochs").alias("epoch"),
        )
    )
    return unnest_row(full_copies.union(cutoff_copies), "epoch")


def _allocate_epochs(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row with its source's full ``epochs`` and ``left``, the last epoch's word budget remaining before it."""
    doc_sizes = checkpoint(
        docs.select(
            quoted_col(config.id_col).alias("id"),
            quoted_col(config.source_col).alias("source"),
            F.regexp_count(sanitized_text_col(config.text_col), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            _random_key(config).alias("key"),
            F.monotonically_increasing_id().alias("tie"),
        )
    )
    budget = F.least(F.round("target"), F.col("source_size") * config.max_epochs).cast(
        "long"
    )
    targets = _compute_source_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )
    ordered = add_prefix_sums(
        doc_sizes, ["source"], ["key", "tie"], {"before": F.col("size")}
    )
    return join_lookup(
        ordered, targets.withColumn("budget", budget), ["source"]
    ).selectExpr(
        "*",
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) - before AS `left`",
    )


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` by water-filling: the lower of its cap and its weight times a common scale.

    Sources reach their caps in order of cap-to-weight ratio. Each source gives a candidate scale by assuming
    that exactly the preceding sources are capped. No candidate exceeds the true scale, so the maximum is used.
    """
    weights = (
        config.weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    cap = F.col("source_size") * float(config.max_epochs)
    sources = checkpoint(
        null_safe_join(sources, weights.hint("merge"), ["source"]).withColumn(
            "cap", cap
        )
    )
    n_words, total_weight = sources.selectExpr(
        "zeroifnull(sum(source_size))", "zeroifnull(sum(weight))"
    ).first()

    weighted = sources.filter("weight > 0").withColumn(
        "reach", F.col("cap") / F.col("weight")
    )
    prefix_sums = add_prefix_sums(
        weighted,
        [],
        ["reach", "source"],
        {"spent": F.col("cap"), "gone": F.col("weight")},
    )
    candidate_scale = F.try_divide(
        n_words * float(config.volume) - F.col("spent"), total_weight - F.col("gone")
    )
    scale = prefix_sums.select(F.zeroifnull(F.max(candidate_scale))).first()[0]
    return sources.select(
        "source",
        "source_size",
        F.least("cap", F.zeroifnull("weight") * scale).alias("target"),
    )


def _random_key(config: MixConfig) -> Column:
    return F.xxhash64(
        F.lit(config.seed),
        quoted_col(config.id_col),
        sanitized_text_col(config.text_col),
    )


def _index_sequence(n: Column) -> Column:
    return F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1))


def _first_words(text: Column, n: Column) -> Column:
    suffix = F.element_at(F.split(text, F.lit(WORD_PATTERN), (n + 1).cast("int")), -1)
    return F.left(text, F.length(text) - F.length(suffix))
