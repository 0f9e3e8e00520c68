"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns on each
side form a completion, with a loss mask marking the tokens to train on. Texts are shuffled once to
collect both sides into one row for comparison. Pairs too large for one row are first compared by
64-bit hashes, to flag the rows whose prompt ended in an earlier part.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gridloom.llm.batches import lengths_to_offsets
from gridloom.llm.columns import quoted_col, sanitized_text_col
from gridloom.llm.tokenizing import Encode, TokenizerFile
from gridloom.operators.joins import join_lookup
from gridloom.workspace import checkpoint

_SIDES = ("chosen", "rejected")
_SECTIONS = ("prompt", *_SIDES)
_SECTION_TYPE = pa.struct(
    {
        "n_turns": pa.int32(),
        "text": pa.string(),
        "ids": pa.list_(pa.int32()),
        "mask": pa.list_(pa.bool_()),
    }
)
_RENDERED_TYPE = pa.struct(dict.fromkeys(_SECTIONS, _SECTION_TYPE))
_TURN_KEY = ["id", "part", "turn", "is_chosen"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``header``, text and ``footer``.

    The loss mask covers the text and footer of completion turns whose role is ``trained_role``.
    """

    header: str = "<|im_start|>{role}\n"
    footer: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", **options: Any
) -> DataFrame:
    """Union the two inputs and call ``format_paired_turns`` with ``options``. Either input may be empty."""
    fields = (
        quoted_col(id_col),
        F.col("turn").cast("long"),
        sanitized_text_col("role").alias("role"),
        sanitized_text_col("text").alias("text"),
    )
    turns = chosen.select(*fields, F.lit(True).alias("is_chosen")).union(
        rejected.select(*fields, F.lit(False))
    )
    return format_paired_turns(turns, id_col, **options)


def format_paired_turns(
    turns: DataFrame,
    id_col: str = "conv_id",
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Return one row per pair with ``id_col``, ``part`` and the structs ``prompt``, ``chosen`` and ``rejected``.

    ``turns`` must have ``id_col``, ``turn``, ``role``, ``text`` and ``is_chosen``. The prompt ends before
    the first turn number that differs in role or text or is missing from one side. Each struct has
    ``n_turns``, ``text``, token ``ids`` and a loss ``mask``, which is all false for the prompt. Headers
    are tokenized separately from message bodies, so no token spans a mask boundary.

    To bound row size, pairs are split into one row per ``turns_per_part`` turn numbers. Concatenate
    the rows in ``part`` order to reconstruct each section.

    Identical conversations have empty completions, and an unpaired conversation has an empty prompt.
    A null role or text is treated as empty, a null turn number sorts first, and a null id is a valid key.
    A turn with a null ``is_chosen`` belongs to both sides. Turns are deduplicated, with conflicting
    versions resolved by hash. Other columns are ignored, and empty input produces an empty result.
    """
    tokenizer = TokenizerFile(tokenizer_path)

    @F.arrow_udf(from_arrow_type(_RENDERED_TYPE))
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Renderer(template, tokenizer.load()).pairs, batches)

    sections = _extract_shared_prompt(
        _pair_sides(_explode_sides(turns, id_col, turns_per_part), turns_per_part)
    )
    rendered = sections.select(
        "id", "part", render(F.struct(*_SECTIONS)).alias("rendered")
    )
    return rendered.select(F.col("id").alias(id_col), "part", "rendered.*")


def _explode_sides(turns: DataFrame, id_col: str, turns_per_part: int) -> DataFrame:
    return turns.select(
        quoted_col(id_col).alias("id"),
        F.col("turn").cast("long"),
        F.expr(
            "explode(if(is_chosen IS NULL, array(true, false), array(is_chosen))) AS is_chosen"
        ),
        sanitized_text_col("role").alias("role"),
        sanitized_text_col("text").alias("text"),
    ).selectExpr(
        "*",
        f"greatest(turn, 0) DIV {turns_per_part} AS part",
        "xxhash64(role, text) AS digest",
    )


def _pair_sides(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect each side's ordered turns per ``id`` and ``part``. ``has_forked`` flags divergence in an earlier part.

    Conflicting turn versions in large pairs are resolved before aggregation, so no row collects more
    than two parts' worth of turns.
    """
    pair_sizes = turns.groupBy("id").agg(
        F.max("part").alias("last_part"), F.count("*").alias("n")
    )
    large_pair_ids = pair_sizes.where(
        f"last_part > 0 OR n > {2 * turns_per_part}"
    ).select("id")
    digests = checkpoint(
        join_lookup(turns, large_pair_ids, ["id"], "inner")
        .groupBy(*_TURN_KEY)
        .agg(F.max("digest").alias("kept"), F.min("digest").alias("rival"))
    )
    return (
        join_lookup(turns, digests.where("kept != rival"), _TURN_KEY)
        .where("kept IS NULL OR digest = kept")
        .select(
            "id", "part", "is_chosen", F.struct("turn", "role", "text").alias("message")
        )
        .unionByName(
            _find_parts_after_divergence(digests).withColumn("has_forked", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("id", "part")
        .agg(
            _sort_messages(
                F.expr("collect_set(message) FILTER (WHERE is_chosen)")
            ).alias("chosen"),
            _sort_messages(
                F.expr("collect_set(message) FILTER (WHERE NOT is_chosen)")
            ).alias("rejected"),
            F.bool_or("has_forked").alias("has_forked"),
        )
        .withColumns({side: _deduplicate_turns(F.col(side)) for side in _SIDES})
    )


def _find_parts_after_divergence(digests: DataFrame) -> DataFrame:
    """Return each pair's parts after the one containing its first divergent turn."""
    divergences = (
        digests.groupBy("id", "part", "turn")
        .agg(F.expr("count(*) = 2 AND min(kept) = max(kept) AS is_shared"))
        .where("NOT is_shared")
        .groupBy("id")
        .agg(F.min("part").alias("fork"))
    )
    return (
        join_lookup(digests.select("id", "part").distinct(), divergences, ["id"])
        .where("part > fork")
        .drop("fork")
    )


def _sort_messages(messages: Column) -> Column:
    def add_digest(message: Column) -> Column:
        turn, role, text = (
            message[name].alias(name) for name in ("turn", "role", "text")
        )
        return F.struct(turn, F.xxhash64(role, text).alias("digest"), role, text)

    return F.sort_array(F.transform(messages, add_digest))


def _deduplicate_turns(messages: Column) -> Column:
    def is_last_version(message: Column, index: Column) -> Column:
        next_message = F.get(messages, index + 1)
        return next_message.isNull() | ~next_message.turn.eqNullSafe(message.turn)

    return F.filter(messages, is_last_version)


def _extract_shared_prompt(parts: DataFrame) -> DataFrame:
    """Move the longest common prefix of both sides to ``prompt``."""
    turn_matches = F.array_append(
        F.zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    n_shared = (
        F.when(F.col("has_forked"), 0)
        .otherwise(F.array_position(turn_matches, False) - 1)
        .cast("int")
    )
    completions = (
        F.slice(side, F.col("n_shared") + 1, F.size(side)).alias(side)
        for side in _SIDES
    )
    prompt = F.slice("chosen", 1, F.col("n_shared")).alias("prompt")
    return parts.withColumn("n_shared", n_shared).select(
        "id", "part", prompt, *completions
    )


class _Renderer:
    """Renders batches of message lists into text, token ids and loss masks."""

    def __init__(self, template: ChatTemplate, encode: Encode) -> None:
        self.template = template
        self.encode = encode
        self.encode_header = lru_cache(encode)

    def pairs(self, pairs: pa.StructArray) -> pa.StructArray:
        sections = [
            self._sections(pairs.field(name), is_completion=name != "prompt")
            for name in _SECTIONS
        ]
        return pa.StructArray.from_arrays(sections, _SECTIONS)

    def _sections(self, sections: pa.ListArray, is_completion: bool) -> pa.StructArray:
        messages = sections.flatten()
        n_turns = pc.list_value_length(sections).cast(pa.int32())
        spans, encoded, span_mask = [], [], []
        for role, text in zip(
            messages.field("role").to_pylist(), messages.field("text").to_pylist()
        ):
            header = self.template.header.format(role=role)
            body = text + self.template.footer
            spans += [header, body]
            encoded += [self.encode_header(header), self.encode(body)]
            span_mask += [False, is_completion and role == self.template.trained_role]
        lengths = np.array([len(ids) for ids in encoded], np.int64)
        span_offsets = 2 * lengths_to_offsets(n_turns.to_numpy())
        token_offsets = lengths_to_offsets(lengths)[span_offsets]
        fields = [
            n_turns,
            pc.binary_join(
                pa.ListArray.from_arrays(span_offsets, pa.array(spans, pa.string())), ""
            ),
            pa.ListArray.from_arrays(
                token_offsets,
                np.concatenate([np.zeros(0, np.uint32), *encoded]).view(np.int32),
            ),
            pa.ListArray.from_arrays(
                token_offsets, np.repeat(np.array(span_mask, bool), lengths)
            ),
        ]
        return pa.StructArray.from_arrays(fields, _SECTION_TYPE.names)
