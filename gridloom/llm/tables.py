"""Column definitions and loader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "quality", "toxic"],
    "pages": ["page_id", "url", "html"],
    "conversations": ["conv_id", "turn", "role", "text"],
    "embeddings": ["vec_id", "embedding"],
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (file or directory) without casting, so vectors keep their precision."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(COLUMNS[name])
