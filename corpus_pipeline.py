"""Build packed training sequences from raw documents: classify, filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the corpus tables. Stages ignore
columns outside the ``documents`` schema and return an empty DataFrame for empty input. Every stage
except the last returns the ``documents`` columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm import recipe, tables
from gridloom.llm.mixing import mix_documents
from gridloom.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from gridloom.llm.quality_classifier import fit_quality_classifier, score_quality
from gridloom.llm.quality_rules import apply_quality_rules
from gridloom.llm.simhash import drop_near_duplicates
from gridloom.llm.tables import load_corpus_table
from gridloom.session import build_session
from gridloom.workspace import stored

COLUMNS = tables.COLUMNS["documents"]


def keep_classified_good(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled set. Null text is scored as empty text."""
    model = fit_quality_classifier(
        *(load_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return (
        score_quality(docs, model)
        .filter(F.col("quality_score") >= recipe.DECISION_THRESHOLD)
        .select(COLUMNS)
    )


def keep_passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or dissimilar to text labelled as good.

    The log ratios are fitted on the full corpus, because the output of earlier stages has too few
    low-quality examples to distinguish them from good text.
    """
    log_ratios = recipe.fit_log_ratios_from_labels(
        *(load_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return apply_quality_rules(docs, log_ratios).filter("kept").select(COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, exact duplicates and repeated rows, keeping the row with the smallest id per group."""
    return drop_near_duplicates(
        docs.select(COLUMNS),
        shingle_words=recipe.SHINGLE_WORDS,
        max_distance=recipe.MAX_BIT_DISTANCE,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target word count. Repeated documents keep their id."""
    mixed_df = mix_documents(docs.select(COLUMNS), recipe.source_mix(docs))
    return mixed_df.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk every row, including repeats, and return each chunk's token ids, checksum and position in a sequence."""
    chunks_df = chunk_documents(docs, recipe.SEQUENCE_TOKENS, recipe.END_OF_DOCUMENT_ID)
    return pack_chunks(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")), recipe.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", keep_classified_good),
    ("quality_rules", keep_passing_rules),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, writing each stage's output to the shared folder and reading it back."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline and write one Parquet row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="folder with the documents and labels tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(
        run(spark or build_session("corpus-pipeline"), args.input)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
