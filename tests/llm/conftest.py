import os
from pathlib import Path

import numpy as np
import pytest

from tests.llm.support import edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def large_corpus() -> str:
    """Return the path of a sample corpus with enough labels to measure accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id > 9), "toxic": int(doc_id == 12)}
        for doc_id in range(45)
    ]
    labels += [
        labels[20],
        {"doc_id": 21, "quality": 0},
        {"doc_id": 22},
        {"quality": 1, "toxic": 1},
    ]
    vectors = np.random.default_rng(0).integers(-2, 3, (70, 4)) / 64
    invalid_vectors = [
        None,
        [None, 1, 1, 1],
        [float("nan"), 1, 1, 1],
        [float("-inf"), 1, 1, 1],
    ]
    embeddings = [
        {"vec_id": i - 20, "embedding": vector}
        for i, vector in enumerate([*vectors, *invalid_vectors * 5])
    ]
    embeddings += [embeddings[1], {"embedding": [1, 1, 1, 1]}]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=edge_case_documents(),
        labels=labels,
        embeddings=embeddings,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("nothing"))


@pytest.fixture(params=["sample_data", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic, edge-case (nulls, duplicates, extreme texts) and empty corpora."""
    return request.getfixturevalue(request.param)
