import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Makes a table of documents from texts, with ids in their order."""
    def make(texts):
        return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    return make
