"""Predefined queries over a directory of corpus tables. Each query takes ``(spark, data_dir)``.

Queries that can be expressed in DuckDB SQL have a ``.sql`` file of the same name next to this module.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm import recipe
from gridloom.llm.mixing import plan_mix
from gridloom.llm.neighbours import nearest_neighbours
from gridloom.llm.packing import chunk_documents, pack_chunks
from gridloom.llm.quality_classifier import fit_quality_classifier, score_quality
from gridloom.llm.quality_rules import apply_quality_rules
from gridloom.llm.simhash import near_duplicate_groups
from gridloom.llm.tables import load_corpus_table
from gridloom.llm.toxicity import fit_toxicity, score_toxicity
from gridloom.llm.url_filter import apply_url_rules


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity. One third are flagged ``held_out`` and their labels excluded from training."""
    docs, labels = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(docs, labels.filter(~held_out))
    return _select_predictions(score_toxicity(docs, model, score_col="score"), held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. One quarter are flagged ``held_out`` and their labels excluded from training."""
    docs, labels = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(2, of=4)
    model = fit_quality_classifier(docs, labels.filter(~held_out))
    return _select_predictions(score_quality(docs, model, score_col="score"), held_out)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, similarity to documents labelled high quality, and pass/fail flags."""
    docs, labels = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    log_ratios = recipe.fit_log_ratios_from_labels(docs, labels)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(docs, log_ratios).select(
        "doc_id", *count_cols, "base_failed", "kept", "log_ratio"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied rule and verdict. Pages that match no rule are allowed."""
    pages = load_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, recipe.url_rules(spark)).drop("url")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate connected component."""
    docs = load_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        docs, shingle_words=recipe.SHINGLE_WORDS, max_distance=recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document chunk with a checksum of its token ids and its assigned sequence and offset."""
    docs = load_corpus_table(spark, data_dir, "documents")
    chunks = chunk_documents(docs, recipe.SEQUENCE_TOKENS, recipe.END_OF_DOCUMENT_ID)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        recipe.SEQUENCE_TOKENS,
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours, by inner product, of every twentieth embedding."""
    vectors = load_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % recipe.QUERY_STRIDE == 0),
        vectors,
        recipe.NEIGHBOURS,
    )


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, recipe.source_mix(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def load_corpus_sql(name: str) -> str:
    """Read ``<name>.sql`` from this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= recipe.DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
