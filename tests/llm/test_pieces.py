"""The piece encoder gives the same ids and texts as the library that the model file is made for."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm.pieces import PieceCodec, encode_and_decode
from tidemark.llm.subwords import tokenizer_path


@pytest.fixture(scope="module")
def model(tokenizers_dir) -> str:
    return tokenizer_path("piece_bpe_32k.model", tokenizers_dir)


@pytest.fixture(scope="module")
def library(model):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model)


def expected(library, texts):
    ids = library.encode([text or "" for text in texts], add_bos=True, add_eos=True)
    return ids, [library.decode(found) for found in ids]


def test_texts_of_all_kinds(spark, model, library, odd_documents, odd_texts):
    clashing = odd_documents.selectExpr("*", "1 as ids", "2 as decoded")
    found = encode_and_decode(clashing, model).orderBy("doc_id").collect()
    ids, texts = expected(library, odd_texts)
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in found] == ids
    assert [row.decoded for row in found] == texts


def test_empty_table(spark, model, odd_documents):
    assert encode_and_decode(odd_documents.limit(0), model).collect() == []


def test_random_texts(model, library):
    dice, codec = random.Random(7), PieceCodec(model)
    parts = ["a", "b", "e", "r", "t", "h", "in", "the", "ing", "0", "12", ".", "<s>", " ", " ", "  ", "▁", "\n", "é", "日本", "①", "😀", "\x00"]
    texts = ["".join(dice.choices(parts, k=dice.randrange(60))) for _ in range(3000)] + [" " * n for n in range(40)]
    ids, decoded = expected(library, texts)
    found = codec.encode(texts)
    assert found.to_pylist() == ids
    assert codec.decode(found).to_pylist() == decoded


def test_any_ids_decode_as_in_the_library(model, library):
    dice, codec = random.Random(8), PieceCodec(model)
    lists = [[dice.randrange(*dice.choice([(0, 3), (3, 259), (259, 32000)])) for _ in range(dice.randrange(9))] for _ in range(3000)]
    assert codec.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == [library.decode(ids) for ids in lists]
