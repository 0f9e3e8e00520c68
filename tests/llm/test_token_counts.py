"""Check that incrementally updated token counts match a full re-encode of the edited text."""

import os
import random

import pytest
from pyspark.sql import functions as F

from gridloom.llm.token_counts import add_token_trees, apply_edits
from gridloom.llm.tokenizing import TokenizerFile
from gridloom.workspace import stored
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, token_ids

EDITS_TYPE = "array<struct<start: long, deleted: long, inserted: string>>"
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "the",
    "ing",
    "'s",
    "'",
    "ll",
    "42",
    "!",
    "é",
    "😀",
    "<|endof",
    "text|>",
]


def edited(text, edits):
    text = text or ""
    for start, deleted, inserted in edits:
        text = text[:start] + inserted + text[start + deleted :]
    return text


def test_fast_encoder_matches_reference_token_ids():
    encode = TokenizerFile().load()
    for text in [
        *EDGE_CASE_TEXTS[1:],
        generate_text(0, 500),
        "x" * 50_000,
        " " * 1_100_000 + "end",
    ]:
        assert encode(text).tolist() == token_ids(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerFile(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("leaf_chars", [1, 6, 128])
def test_two_rounds_of_random_edits_on_materialized_trees(spark, leaf_chars):
    rng = random.Random(leaf_chars)

    def random_text(n_fragments):
        return "".join(rng.choices(FRAGMENTS, k=n_fragments))

    def random_edits():
        return [
            (
                rng.randrange(150),
                rng.choice([0, 1, 3, 200]),
                random_text(rng.choice([0, 1, 2, 90])),
            )
            for _ in range(5)
        ]

    rows = [
        (text, text, random_edits(), random_edits())
        for text in [*EDGE_CASE_TEXTS, *(random_text(n) for n in range(300))]
    ]
    docs = spark.createDataFrame(
        rows, f"original string, text string, first {EDITS_TYPE}, second {EDITS_TYPE}"
    )
    docs = add_token_trees(docs, leaf_chars=leaf_chars).withColumn(
        "before", F.col("n_tokens")
    )
    docs = stored(apply_edits(docs, "first", leaf_chars=leaf_chars))
    result = apply_edits(docs, "second", leaf_chars=leaf_chars).collect()

    assert len(result) == len(rows)
    for row in result:
        assert row.text == edited(row.original, row.first + row.second)
        assert (row.before, row.n_tokens) == (
            len(token_ids(row.original)),
            len(token_ids(row.text)),
        )
        assert row.token_tree.chars[1] == len(row.text)
        for sums in row.token_tree:
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )


def test_edit_in_long_text_reencodes_only_nearby_text(spark):
    text = generate_text(0, 100_000)
    edits = [(250_000, 4, "new words")]
    row = apply_edits(
        add_token_trees(
            spark.createDataFrame([(text, edits)], f"text string, edits {EDITS_TYPE}")
        )
    ).first()
    assert row.n_tokens == len(token_ids(edited(text, edits)))
    assert row.n_reencoded < 300


def test_handles_null_and_out_of_range_edits_and_column_collisions(spark):
    cases = [
        (None, "a b"),
        ([None, (None, 1, "x")], "a b"),
        ([(1, None, None)], "a b"),
        ([(-5, -1, "x"), (99, 99, "y")], "xa by"),
    ]
    rows = [("a b", edits, expected, "old", "mine") for edits, expected in cases * 2]
    docs = spark.createDataFrame(
        rows,
        f"text string, edits {EDITS_TYPE}, row string, n_tokens string, revision string",
    )
    result = apply_edits(add_token_trees(docs)).collect()
    assert [(row.text, row.n_tokens, row.revision) for row in result] == [
        (expected, len(token_ids(expected)), "mine") for _, expected in cases * 2
    ]
    assert apply_edits(add_token_trees(docs.limit(0))).collect() == []


@pytest.mark.parametrize(
    ("text", "tree"),
    [
        ("text", "if(id = 0, NULL, token_tree)"),
        (
            "text",
            "struct(token_tree.chars, if(id = 0, NULL, token_tree.tokens) AS tokens)",
        ),
        ("if(id = 0, text || ' changed elsewhere', text)", "token_tree"),
    ],
    ids=["null tree", "null sums", "tree of another text"],
)
def test_missing_or_stale_tree_is_rebuilt(spark, text, tree):
    docs = add_token_trees(
        spark.createDataFrame(
            [(n, generate_text(n, 300)) for n in range(2)], "id int, text string"
        )
    )
    edits = "array(struct(3 AS start, 2 AS deleted, ' new ' AS inserted)) AS edits"
    docs = docs.coalesce(1).selectExpr(
        "id", f"{text} AS text", f"{tree} AS token_tree", edits
    )
    original_text, (rebuilt, incremental) = (
        docs.orderBy("id").first().text,
        apply_edits(docs).orderBy("id").collect(),
    )
    assert rebuilt.text == f"{original_text[:3]} new {original_text[5:]}"
    assert all(
        row.n_tokens == len(token_ids(row.text)) for row in (rebuilt, incremental)
    )
    assert incremental.n_reencoded < len(original_text) < rebuilt.n_reencoded
