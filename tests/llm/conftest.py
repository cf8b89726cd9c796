import pytest

DOCS = "doc_id bigint, text string, source string"


@pytest.fixture()
def documents(spark):
    """A frame of documents from a list of texts; ids count from 1."""

    def make(texts):
        return spark.createDataFrame([(k, text, "s") for k, text in enumerate(texts, 1)], DOCS)

    return make
