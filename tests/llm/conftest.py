import pytest

from tests.helpers import input_rows
from tests.llm import corpora


@pytest.fixture(scope="session")
def corpus(tiny_dir):
    """Return the smallest generated tables with the handwritten edge-case rows appended."""
    return {
        table: input_rows(tiny_dir, table) + corpora.EDGE_CASE_ROWS[table]
        for table in corpora.SCHEMAS
    }


@pytest.fixture(scope="session")
def corpus_dir(corpus, tmp_path_factory):
    return corpora.write_corpus(tmp_path_factory.mktemp("corpus"), **corpus)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return corpora.write_corpus(tmp_path_factory.mktemp("no-corpus"))
