"""Vectorized, language-agnostic text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridloom.llm.batches import flatten_non_empty, raw_bytes, split_words

# ASCII character classes. All remaining bytes are classified as "other".
CHARACTER_KINDS = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "stop": ".,;:",
    "emphasis": "!?",
    "enclosing": "\"'()[]{}",
    "symbol": "#$%&*+-/<=>@\\^_`|~",
}

STATISTICS = (
    "n_bytes",
    *(f"{kind}_share" for kind in (*CHARACTER_KINDS, "other")),
    "n_words",
    "word_bytes",
    "short_word_share",
    "long_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "n_lines",
    "line_words",
    "repeated_line_share",
    "finished_line_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Ratios and means with a zero denominator are 0."""
    stats = (
        _character_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
    )
    stats["line_words"] = stats["n_words"] / np.maximum(stats["n_lines"], 1)
    return np.stack([stats[name] for name in STATISTICS], axis=1, dtype=np.float64)


def _character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    kinds = [*CHARACTER_KINDS, "other"]
    byte_to_kind = np.full(256, len(CHARACTER_KINDS), np.uint8)
    for kind_index, characters in enumerate(CHARACTER_KINDS.values()):
        byte_to_kind[list(characters.encode())] = kind_index
    data, offsets = raw_bytes(texts)
    sizes = np.diff(offsets)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * len(kinds), sizes) + byte_to_kind[data]
    )
    ratios = np.bincount(bin_indices, minlength=len(texts) * len(kinds)).reshape(
        -1, len(kinds)
    ).T / np.maximum(sizes, 1)
    return {"n_bytes": sizes} | {
        f"{kind}_share": ratio for kind, ratio in zip(kinds, ratios)
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, text_indices = split_words(texts)
    n_texts = len(texts)
    sizes = pc.binary_length(words).to_numpy()
    codes = _dictionary_encode(words)
    is_trigram = text_indices[:-2] == text_indices[2:]
    trigrams = _dictionary_encode_pairs(
        _dictionary_encode_pairs(codes[:-2], codes[1:-1]), codes[2:]
    )[is_trigram]
    repeated_word_ratio, top_word_ratio = _repetition_ratios(
        codes, text_indices, n_texts
    )
    return {
        "n_words": np.bincount(text_indices, minlength=n_texts),
        "word_bytes": _mean_per_text(sizes, text_indices, n_texts),
        "short_word_share": _mean_per_text(
            (sizes == 2) | (sizes == 3), text_indices, n_texts
        ),
        "long_word_share": _mean_per_text(sizes > 20, text_indices, n_texts),
        "repeated_word_share": repeated_word_ratio,
        "top_word_share": top_word_ratio,
        "repeated_trigram_share": _repetition_ratios(
            trigrams, text_indices[2:][is_trigram], n_texts
        )[0],
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, text_indices = flatten_non_empty(pc.split_pattern(texts, "\n"))
    data, offsets = raw_bytes(lines)
    return {
        "n_lines": np.bincount(text_indices, minlength=len(texts)),
        "repeated_line_share": _repetition_ratios(
            _dictionary_encode(lines), text_indices, len(texts)
        )[0],
        "finished_line_share": _mean_per_text(
            np.isin(data[offsets[1:] - 1], list(b".!?")), text_indices, len(texts)
        ),
    }


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, with equal values sharing a code."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _dictionary_encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _dictionary_encode(pa.array(left << 32 | right))


def _mean_per_text(
    values: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.bincount(text_indices, values, n_texts) / np.maximum(
        np.bincount(text_indices, minlength=n_texts), 1
    )


def _repetition_ratios(
    codes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate ratio, overall and for its most frequent item. First occurrences are not duplicates."""
    keys, counts = np.unique(text_indices << 32 | codes, return_counts=True)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, keys >> 32, counts - 1)
    totals = np.maximum(np.bincount(text_indices, minlength=n_texts), 1)
    return np.bincount(keys >> 32, counts - 1, n_texts) / totals, max_repeats / totals
