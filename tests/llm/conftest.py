import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, component_id string, row string"


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with nulls, empty and very long texts, copies, a repeated row
    and columns whose names operators use themselves."""
    prose = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix a potion of sage and thyme"
    texts = [
        None, "", " \n\t ", "one", prose, prose, prose.upper(), prose + " tonight", "a b c", "a b c d", "!!! ???",
        " ".join(f"word{i}" for i in range(60_000)), "x" * 700_000, "ein kleiner satz\nein kleiner satz\n" * 9,
    ]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None, "s", "c", "r") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
