"""Plain Python reference helpers and edge-case data for testing the corpus operators."""

import os
import random
import re
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gridloom.llm.columns import WORD_PATTERN
from gridloom.llm.tokenizing import DEFAULT_FILE

# Synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "  ÉCOLE École école\u00a0nbsp \u2003 İstanbul 😀 日本語のテキスト  ",
    "it's we'll 1,234.5 <|endoftext|> a\x00b \x1c\x85 #*$%&|<>",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
]


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with a long-tailed word distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(5000 ** rng.random())}" for _ in range(n_words))


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def token_ids(text: str | None) -> list[int]:
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def write_edge_case_corpus(sample_dir: str, output_dir: Path) -> str:
    """Write the sample corpus plus nulls in every column, edge-case and very long texts, and duplicate rows and ids."""
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000)]
    documents = [
        {"doc_id": 1000 + n, "text": text, "source": "é" if n % 2 else None}
        for n, text in enumerate(texts)
    ]
    documents += [{"doc_id": 2000, "text": generate_text(2, 60), "source": "src1"}] * 30
    documents += [
        {"doc_id": 2000, "text": generate_text(3, 60)},
        {"text": generate_text(4, 60)},
        {"text": generate_text(5, 60)},
        {},
    ]
    extra_rows = {
        "documents": documents,
        "labels": [
            {},
            {"doc_id": 1000},
            {"doc_id": 9999, "quality": 1},
            *[{"doc_id": 2000, "quality": 1}] * 2,
        ],
        "pages": [
            {},
            {"page_id": 1, "url": ""},
            *[{"page_id": 1, "url": "HTTP://WWW.Example.com/en/x"}] * 2,
        ],
        "embeddings": [{}, {"vec_id": 1000}, {"vec_id": 1020, "embedding": [0.0] * 64}],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(Path(sample_dir, f"{name}.parquet"))
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_corpus(sample_dir: str, output_dir: Path) -> str:
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_table(Path(sample_dir, f"{name}.parquet"))[:0],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
