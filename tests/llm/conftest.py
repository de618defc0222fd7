import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def docs(spark):
    """Build documents from texts, or from (doc_id, text) pairs; all made up for the tests."""

    def build(*texts, **extra):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, None, None, None) for i, t in pairs]
        return spark.createDataFrame(rows, DOCS)

    return build
