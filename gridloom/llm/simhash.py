"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar 2002; Manku et al. 2007)."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.batches import apply_text_udf
from gridloom.llm.columns import nest_row, quoted_col, sanitized_text_col, unnest_row
from gridloom.llm.components import connected_components
from gridloom.llm.hamming import FINGERPRINT_BITS, find_hamming_edges
from gridloom.operators.joins import join_lookup
from gridloom.workspace import checkpoint

SEED = 42


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of the full text as a long. ``text`` must not be null.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, including duplicates.
    Shingles are space-joined words with ASCII letters lowercased. A text shorter than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "long", text)


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return ``id_col``, ``fingerprint`` and ``component_id`` (the smallest id in the group) for each input row.

    Groups are the connected components formed by linking fingerprints within a Hamming distance of
    ``max_distance``. Fingerprints are deduplicated first, so exact duplicates add no search cost.

    Null texts and texts with no words have fingerprint 0 and are matched normally. Grouping depends only
    on the text, so duplicate rows share a group. ``component_id`` is null only if all ids in the group are.
    Other columns are ignored, and empty input produces an empty result.
    """
    assignments = _assign_duplicate_groups(
        docs, id_col, text_col, shingle_words, max_distance
    )
    component_id = F.when(F.col("keeper").isNull(), F.col("id")).otherwise(
        F.col("keeper.id")
    )
    return assignments.select(
        F.col("id").alias(id_col), "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by text hash, then
    arbitrarily among rows with the same id and text.
    """
    members = checkpoint(
        _assign_duplicate_groups(docs, id_col, text_col, shingle_words, max_distance)
        .filter("keeper IS NOT NULL")
        .groupBy("id", "digest")
        .agg(
            F.expr("count_if(keeper.id <=> id AND keeper.digest = digest)").alias(
                "n_keepers"
            )
        )
    )
    rows = nest_row(
        docs, id=quoted_col(id_col), digest=F.xxhash64(sanitized_text_col(text_col))
    )
    deduplicated = join_lookup(
        rows, members.filter("n_keepers != 1"), ["id", "digest"], "left_anti"
    )
    if (tied_keys := members.filter("n_keepers > 1")).count():
        deduplicated = deduplicated.union(
            join_lookup(rows, tied_keys, ["id", "digest"], "left_semi").dropDuplicates(
                ["id", "digest"]
            )
        )
    return unnest_row(deduplicated)


def _assign_duplicate_groups(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``id``, text ``digest``, ``fingerprint`` and ``keeper``.

    ``keeper`` identifies the group's canonical row and is null for rows with no duplicates.
    """
    text = sanitized_text_col(text_col)
    key_cols = (quoted_col(id_col).alias("id"), F.xxhash64(text).alias("digest"))
    fingerprints = checkpoint(
        docs.select(*key_cols, simhash(text, shingle_words).alias("fingerprint"))
    )
    distinct_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(F.isnull("id").alias("is_unnamed"), "id", "digest")).alias(
                "first"
            ),
            F.count("*").alias("n"),
        )
    )
    roots = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = checkpoint(
        distinct_fingerprints.join(
            roots.hint("merge"), "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = (
        components.groupBy("root")
        .agg(F.min("first").alias("keeper"), F.sum("n").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    # Checkpoint both join sides so adaptive query execution can split a skewed group across many tasks.
    canonical_lookup = components.join(checkpoint(groups).hint("merge"), "root").select(
        "fingerprint", "keeper"
    )
    return fingerprints.join(
        checkpoint(canonical_lookup).hint("merge"), "fingerprint", "left"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    return pa.array(
        np.array(
            [_compute_fingerprint(text.split(), shingle_words) for text in lowercased],
            np.uint64,
        ).view(np.int64)
    )


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles], np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.uint64)[0])
