import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def texts(spark):
    """Documents from (doc_id, text) pairs, with columns whose names the operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "x") for i, t in rows],
                                     "doc_id long, text string, lang string, component string").repartition(3)
    return make
