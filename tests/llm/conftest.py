import os
from pathlib import Path

import pytest

from tests.llm.support import write_empty_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_corpus(sample_dir, tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty_corpus(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_corpus(sample_dir, tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def labelled_corpus() -> str:
    """Return the path to a corpus large enough for a train/holdout split."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
