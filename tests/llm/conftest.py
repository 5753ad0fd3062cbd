import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return corpus.make_edge_case_docs(spark)


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus.make_docs(spark, [])
