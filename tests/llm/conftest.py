import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def docs(spark):
    """Small invented texts with the odd cases: null, empty, blank, repeated, long, no id, a clashing column."""
    base = " ".join(f"word{k}" for k in range(60))
    near = base.replace("word30", "other")
    rows = [(1, base), (2, near), (3, base), (4, None), (5, ""), (6, " \n\t\n"), (7, "one two"), (8, "One  two"), (9, "ab " * 900),
            (10, "x" * 250 + "\n" + base), (11, "Ein Satz mit ä, ß und 🎉.\nMENU\nmore text"), (None, "no id\nmenu"), (13, "menu \nlast"), (14, "menu")]
    return spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, length int")
