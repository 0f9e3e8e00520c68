"""Production settings for the corpus operators, shared by the predefined queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.mixing import MixConfig, cycled_weights
from gridloom.llm.quality_rules import fit_log_ratios
from gridloom.llm.url_filter import ALLOW, BLOCK
from gridloom.operators.joins import join_lookup

# Scores at or above this threshold are classified as positive.
DECISION_THRESHOLD = 0.7

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

NEIGHBOURS = 20
# Vectors whose id is a multiple of this are used as query vectors.
QUERY_STRIDE = 20

# Each rule is (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def url_rules(spark: SparkSession) -> DataFrame:
    """Return ``URL_RULES`` as a DataFrame."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules))
        .toDF("verdict", "host", "path")
    )


def fit_log_ratios_from_labels(docs: DataFrame, labels: DataFrame) -> list[int]:
    """Fit log ratios of documents labelled high quality against the full corpus, counting duplicates once.

    Trusted ids are packed into one 64-bit bitmap per row, so the lookup join avoids shuffling the texts
    for up to tens of millions of trusted ids.
    """
    bitmap_cols = {
        "id_range": F.expr("shiftright(doc_id, 6)"),
        "bit": F.expr("shiftleft(1L, int(doc_id & 63))"),
    }
    trusted_bitmaps = (
        labels.filter("quality = 1")
        .withColumns(bitmap_cols)
        .groupBy("id_range")
        .agg(F.bit_or("bit").alias("good"))
    )
    joined = join_lookup(
        docs.select("doc_id", "text").withColumns(bitmap_cols),
        trusted_bitmaps,
        ["id_range"],
    )
    return fit_log_ratios(joined, is_trusted=F.expr("good & bit != 0"))


def source_mix(docs: DataFrame) -> MixConfig:
    """Build the mix config: source weights cycling through 3, 1, 2, a 1.5x corpus volume, and at most two epochs."""
    return MixConfig(cycled_weights(docs, (3, 1, 2)), volume=1.5, max_epochs=2)
