"""Byte-level BPE encoding inside tasks."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers

DEFAULT_FILE = "byte_bpe_50k.json"
# How every byte-level pre-tokenizer splits a text. No token crosses the edge of a match.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Encode = Callable[[str], np.ndarray]


class TokenizerFile:
    """A byte-level BPE in the JSON format of ``tokenizers``. It travels with the task, so executors need no file.

    ``path`` defaults to ``DEFAULT_FILE`` in the folder that ``TOKENIZER_DIR`` names. Any other kind
    of tokenizer raises ``ValueError``.
    """

    def __init__(self, path: str | None = None) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self.definition = Path(path).read_text(encoding="utf-8")
        if not _is_plain_byte_level(json.loads(self.definition)):
            raise ValueError(f"Not a plain byte-level BPE tokenizer: {path}")

    def load(self) -> Encode:
        """A function from a text to the unsigned 32-bit ids that ``tokenizers`` gives it, with none added.

        The merges run in ``tiktoken``, which gives the same ids about six times as fast.
        """
        parts = json.loads(self.definition)
        special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        to_bytes = _build_byte_decoder()
        ranks = {
            token.translate(to_bytes).encode("latin-1"): rank
            for token, rank in parts["model"]["vocab"].items()
            if token not in special
        }
        fast = tiktoken.Encoding(
            "corpus",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        allowed = set(special)

        def encode(text: str) -> np.ndarray:
            try:
                return fast.encode_to_numpy(
                    text, allowed_special=allowed, disallowed_special=()
                )
            except ValueError:
                # Its pattern matcher runs out of stack on about a million white-space characters in a row.
                slow = tokenizers.Tokenizer.from_str(self.definition)
                return np.array(
                    slow.encode(text, add_special_tokens=False).ids, np.uint32
                )

        return encode


def _is_plain_byte_level(parts: dict) -> bool:
    """Whether texts are split by ``PRE_TOKEN`` as they stand, and ids rise in the order of the merges."""
    splitter = parts["pre_tokenizer"] or {}
    model = parts["model"]
    if (
        parts["normalizer"]
        or splitter.get("type") != "ByteLevel"
        or "merges" not in model
    ):
        return False
    if splitter["add_prefix_space"] or not splitter.get("use_regex", True):
        return False
    merged = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged == sorted(merged)


def _build_byte_decoder() -> dict[int, int]:
    """Vocabulary files spell the unprintable bytes, in order, as the code points from 256 on."""
    unprintable = [*range(33), *range(127, 161), 173]
    return dict(enumerate(unprintable, 256))
