import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls, empty, repeated rows and ids, one long text, clashing columns."""
    long_text = "A river runs <|endoftext|> past the old mill, doesn't it? 123\n\n " * 900
    rows = [
        (1, "The quick brown fox jumps over the lazy dog near the river bank."),
        (1, "The quick brown fox jumps over the lazy dog near the river bank."),
        (2, None),
        (3, ""),
        (None, "no id here, only five words"),
        (4, " \t\n "),
        (5, long_text),
        (6, "x" * 70_000),
        (7, "naïve café — 東京都  😀\x1c\x00 end  two   spaces \n next"),
        (7, "same id, other text"),
    ]
    table = [(i, t, "en", "src", len(t or ""), 9, "b", "x") for i, t in rows]
    columns = "doc_id long, text string, lang string, source string, n_chars long, shard int, ids string, quality string"
    return spark.createDataFrame(table, columns).repartition(3)
