"""Fixtures for the provided, edge-case and empty corpus directories."""

import os
from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_TABLES, write_corpus


@pytest.fixture(scope="session")
def corpora(tmp_path_factory):
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "usual": str(data_dir / "sf0.01"),
        "large": str(data_dir / "sf0.1"),
        "odd": write_corpus(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES),
        "empty": write_corpus(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["usual", "odd", "empty"])
def corpus(request, corpora):
    return corpora[request.param]
