"""Rows that every corpus operator has to cope with."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts: missing, empty, white space of all kinds, marks, one endless word, special tokens, copies."""
    return [
        None,
        "",
        " ",
        "\n\n \t x   y\x1cz 　 \x85end \r\n",
        "It's the dogs' 3rd Étude, isn't it?! café İstanbul ΣΑΣ ßẞ",
        "a" * 30_000,
        "word " * 5_000,
        "<|endoftext|>one <|startoftext|> two<|endoftext|>\n<|endoftext|",
        "\U0001f600‍\U0001f525 中文字 नमस्ते 12345 1,000.50 ½ ²",
        "one two three four",
        "one two three four",
        "A line.\nA line.\n\n  \nA line. \nAnother | line # here $$$",
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    rows = [(i * 3 - 4, text, None, None, None) for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA)
