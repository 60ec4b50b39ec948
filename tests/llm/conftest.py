import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_copy string, key string"


@pytest.fixture
def documents(spark):
    """Makes a documents table with further columns, some of them named like those that operators use inside."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, "s", None if t is None else len(t), t, "k") for i, t in rows], SCHEMA)
    return make
