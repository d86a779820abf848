import os

import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), documents=EDGE_CASE_DOCUMENTS
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def sample_corpus(sample_shop):
    return sample_shop.folder


@pytest.fixture(params=["odd_corpus", "empty_corpus", "sample_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name a folder of vocabularies")
    return os.environ["TOKENIZER_DIR"]
