"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document is split into leaves at pre-token boundaries, and a segment tree over the leaves holds
the character and token counts of every subtree. The tree is stored in a column alongside the text.
An edit locates the affected leaves by character offset, re-encodes them, and updates their ancestors.
Rows are processed independently, so no shuffle is needed.
"""

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gridloom.functions.names import quoted
from gridloom.llm.batches import text_slices
from gridloom.llm.columns import nest_row, quoted_col, sanitized_text_col, unnest_row
from gridloom.llm.tokenizing import Encode, TokenizerFile

_TREE_TYPE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_REVISION_TYPE = pa.struct(
    {"text": pa.string(), "tree": _TREE_TYPE, "n_reencoded": pa.int64()}
)

# (character count, token count)
Leaf = tuple[int, int]


def add_token_trees(
    docs: DataFrame,
    text_col: str = "text",
    tokenizer_path: str | None = None,
    leaf_chars: int = 128,
) -> DataFrame:
    """Add ``token_tree``, with leaves of about ``leaf_chars`` characters, and the total count ``n_tokens``.

    Null and empty texts have zero tokens, and long texts are never truncated. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Other columns pass
    through, but existing columns with an output column's name are overwritten.
    """
    tokenizer = TokenizerFile(tokenizer_path)
    pattern = _leaf_pattern(leaf_chars)

    @F.arrow_udf(from_arrow_type(_TREE_TYPE))
    def build_trees_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokenizer.load()
        for texts in (
            batch[row_slice] for batch in batches for row_slice in text_slices(batch)
        ):
            trees = (
                SegmentTree.over(_build_leaves(text.as_py(), pattern, encode))
                for text in texts
            )
            yield pa.array([(tree.chars, tree.tokens) for tree in trees], _TREE_TYPE)

    return _with_token_count(
        docs.withColumn("token_tree", build_trees_udf(sanitized_text_col(text_col)))
    )


def apply_edits(
    docs: DataFrame,
    edits_col: str = "edits",
    text_col: str = "text",
    tokenizer_path: str | None = None,
    leaf_chars: int = 128,
) -> DataFrame:
    """Apply edits to texts that have a ``token_tree``, and update the tree and ``n_tokens``.

    ``edits_col`` is an array of ``struct<start, deleted, inserted>``: at the zero-based code point offset
    ``start``, delete ``deleted`` code points and insert ``inserted``. Edits are applied in order, each to
    the result of the previous one. ``n_reencoded`` is the number of re-encoded characters.

    ``start`` and ``deleted`` are clamped to the text bounds. A null array, null edit or null ``start``
    is a no-op; a null ``deleted`` is treated as 0, and a null ``inserted`` or null text as an empty
    string. A tree that is null, or whose character count does not match the text length, is rebuilt
    first, which counts toward ``n_reencoded``. Rows and other columns are handled as in
    ``add_token_trees``.
    """
    tokenizer = TokenizerFile(tokenizer_path)
    pattern = _leaf_pattern(leaf_chars)

    @F.arrow_udf(from_arrow_type(_REVISION_TYPE))
    def apply_edits_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encode = tokenizer.load()
        for batch, row_slice in (
            (batch, row_slice)
            for batch in batches
            for row_slice in text_slices(batch[0])
        ):
            texts, trees, edit_lists = (column[row_slice] for column in batch)
            tree_arrays = (
                field.to_numpy(zero_copy_only=False) for field in trees.flatten()
            )
            revisions = [
                _apply_text_edits(
                    text.as_py(),
                    SegmentTree.stored(chars, tokens),
                    edits or [],
                    pattern,
                    encode,
                )
                for text, edits, chars, tokens in zip(
                    texts, edit_lists.to_pylist(), *tree_arrays
                )
            ]
            yield pa.array(revisions, _REVISION_TYPE)

    nested_df = nest_row(
        docs,
        revision=apply_edits_udf(
            sanitized_text_col(text_col), "token_tree", quoted_col(edits_col)
        ),
    )
    edited_df = nested_df.select(
        F.col("row").withField(quoted(text_col), F.col("revision.text")).alias("row"),
        F.col("revision.tree").alias("token_tree"),
        "revision.n_reencoded",
    )
    return _with_token_count(unnest_row(edited_df, "token_tree", "n_reencoded"))


class SegmentTree:
    """Subtree sums in binary heap layout: node 1 is the root, and node ``k`` has children ``2k`` and ``2k + 1``."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars = chars
        self.tokens = tokens
        self.width = len(chars) // 2

    @classmethod
    def over(cls, leaves: list[Leaf]) -> Self:
        """Build a tree from ``leaves``, padding with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        return cls([0] * 2 * width, [0] * 2 * width)._put(width, leaves)

    @classmethod
    def stored(cls, chars: np.ndarray | None, tokens: np.ndarray | None) -> Self:
        """Deserialize a tree from its stored arrays, or return an empty tree if either is null."""
        return (
            cls.over([])
            if chars is None or tokens is None
            else cls(chars.tolist(), tokens.tolist())
        )

    def locate(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing the character at ``position``."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, first_node: int, last_node: int, leaves: list[Leaf]) -> Self:
        """Replace the leaf nodes from ``first_node`` to ``last_node`` (inclusive) with ``leaves``.

        Up to two leaves are merged into each node. If they do not fit, a new tree is built from the known counts.
        """
        n_slots = last_node - first_node + 1
        if len(leaves) > 2 * n_slots:
            nodes = list(zip(self.chars, self.tokens))
            return self.over(
                [
                    leaf
                    for leaf in (
                        *nodes[self.width : first_node],
                        *leaves,
                        *nodes[last_node + 1 :],
                    )
                    if leaf[0]
                ]
            )
        groups = (
            leaves[low:high]
            for low, high in pairwise(
                len(leaves) * i // n_slots for i in range(n_slots + 1)
            )
        )
        return self._put(
            first_node,
            [(sum(n for n, _ in group), sum(n for _, n in group)) for group in groups],
        )

    def _put(self, first_node: int, leaves: list[Leaf]) -> Self:
        for sums, values in zip((self.chars, self.tokens), zip(*leaves)):
            low = first_node
            high = first_node + len(leaves) - 1
            sums[low : high + 1] = values
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]
        return self


def _apply_text_edits(
    text: str,
    tree: SegmentTree,
    edits: list[dict | None],
    pattern: re.Pattern,
    encode: Encode,
) -> tuple:
    n_reencoded = 0
    if tree.chars[1] != len(text):
        tree = SegmentTree.over(_build_leaves(text, pattern, encode))
        n_reencoded = len(text)
    for edit in edits:
        if edit is None or edit["start"] is None:
            continue
        start = min(max(edit["start"], 0), len(text))
        end = min(start + max(edit["deleted"] or 0, 0), len(text))
        # Include one unedited character on each side so the region starts and ends on pre-token boundaries.
        first_node, region_start = tree.locate(max(start - 1, 0))
        last_node, region_end = tree.locate(max(min(end, len(text) - 1), 0))
        region_end += tree.chars[last_node]
        region = (
            text[region_start:start] + (edit["inserted"] or "") + text[end:region_end]
        )
        tree = tree.replace(
            first_node, last_node, _build_leaves(region, pattern, encode)
        )
        text = text[:region_start] + region + text[region_end:]
        n_reencoded += len(region)
    return text, (tree.chars, tree.tokens), n_reencoded


def _leaf_pattern(leaf_chars: int) -> re.Pattern:
    """Compile a regex that ends leaves where whitespace follows non-whitespace, which is always a pre-token boundary."""
    return re.compile(rf".{{{leaf_chars - 1},}}?\S(?=[ \t-\r])|.+", re.DOTALL)


def _build_leaves(text: str, pattern: re.Pattern, encode: Encode) -> list[Leaf]:
    return [(len(leaf), len(encode(leaf))) for leaf in pattern.findall(text)]


def _with_token_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_tokens", F.col("token_tree.tokens")[1].cast("long"))
