import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) rows, with clashing extra columns."""
    def build(rows, lang="en"):
        return spark.createDataFrame([(i, t, lang, "s", len(t or ""), 1, "x") for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, "
                                     "part int, id string")
    return build
