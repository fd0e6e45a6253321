"""Encoding, token files and packing against the tokenizers library itself."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import bpe, packing, subwords, token_files
from tidemark.llm.subwords import SubwordEncoder, tokenizer_path

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"


def library_ids(path: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_ids_and_decoded_text_equal_the_library(odd_documents, odd_texts, tokenizers_dir):
    path = tokenizer_path(WORDS, tokenizers_dir)
    library = Tokenizer.from_file(path)
    found = {row.doc_id: row for row in bpe.encode_and_decode(odd_documents, path).collect()}
    assert len(found) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i * 3 - 4].ids == ids
        assert found[i * 3 - 4].decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize(("name", "keeps_space"), [(WORDS, False), (BYTES, True)])
def test_cached_units_give_the_ids_of_the_whole_text(name, keeps_space, odd_texts, tokenizers_dir):
    path = tokenizer_path(name, tokenizers_dir)
    encoder, library, codec = SubwordEncoder(path, keeps_space), Tokenizer.from_file(path), bpe.merge_codec(tokenizer_path(WORDS, tokenizers_dir))
    alphabet = st.sampled_from("ab Zé\n\t.,'s<|>$1½́ \x1cΣİİß中") | st.characters(exclude_categories=["Cs"])

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet, max_size=30))
    def check(text):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == ids
        if not keeps_space:
            assert codec.encode([text]).to_pylist() == [ids]

    check()
    for text, ids in zip(odd_texts, encoder.encode(odd_texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library_ids(path, text)


@pytest.mark.parametrize(("name", "keeps_space"), [(WORDS, False), (BYTES, True)])
def test_texts_encoded_together_keep_their_own_ids(name, keeps_space, tokenizers_dir, monkeypatch):
    """Made-up texts whose white space and marks meet special tokens, rare spaces and the next text."""
    monkeypatch.setattr(subwords, "PART_BYTES", 64)
    path = tokenizer_path(name, tokenizers_dir)
    encoder = SubwordEncoder(path, keeps_space)
    texts = ["a\n\n<|endoftext|>b.", "ends  ", "b", None, "", "<|endof", "text|>", "\u3000  x", "x  \u3000y \u201cz\u201d", "it's.'s", "long " * 40]
    for column in (texts, pa.array(["cut off", *texts]).slice(1)):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(column)]
        assert found == [library_ids(path, text) for text in texts]


def test_a_word_is_learnt_once_whatever_symbols_follow(tokenizers_dir):
    encoder = SubwordEncoder(tokenizer_path(BYTES, tokenizers_dir), True)
    encoder.encode([f"one word{symbol} word{symbol}" for symbol in ".,;:!?"])
    assert sorted(unit for unit in encoder.known if "word" in unit) == [" word"]


@pytest.mark.parametrize("kind", ["byte", "bit"])
def test_planes_round_trip(kind):
    random = np.random.default_rng(1)
    for size in (0, 1, 7, token_files.BLOCK_IDS, token_files.BLOCK_IDS + 3):
        ids = random.integers(0, 2**32, size, dtype=np.uint64).astype("<u4")
        joined, ends = token_files.compress_ids(ids, kind)
        assert np.array_equal(token_files.expand_ids(joined, ends, size, kind), ids)


@pytest.mark.parametrize("kind", ["byte", "bit"])
def test_token_files_hold_documents_in_order(spark, odd_documents, odd_texts, tokenizers_dir, scratch, kind):
    path = tokenizer_path(BYTES, tokenizers_dir)
    token_files.write_token_files(odd_documents, f"{scratch}/ids", path, 2, kind=kind)
    found = token_files.read_token_files(spark, f"{scratch}/ids", kind).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(found, odd_texts, strict=True):
        ids = [*library_ids(path, text), 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_empty_table_has_no_token_files_rows(spark, odd_documents, tokenizers_dir, scratch):
    none = odd_documents.filter("false")
    token_files.write_token_files(none, f"{scratch}/ids", tokenizer_path(BYTES, tokenizers_dir), 2)
    assert token_files.read_token_files(spark, f"{scratch}/ids").count() == 0


def tightest_fit(lengths: list[int], capacity: int) -> int:
    """Sequences that best fit decreasing needs, found by looking at every open one."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 40).flatmap(lambda c: st.tuples(st.just(c), st.lists(st.integers(0, c), max_size=60))))
def test_best_fit_equals_a_full_search(case):
    capacity, lengths = case
    sequence, offset, used = packing.best_fit(np.array(lengths, np.int64), capacity)
    assert used == tightest_fit(lengths, capacity)
    for number in range(used):
        own = sorted((offset[i], lengths[i]) for i in np.flatnonzero(sequence == number))
        assert own[0][0] == 0 and sum(length for _, length in own) <= capacity
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))


def test_pieces_hold_all_ids_and_fill_sequences_without_gaps(odd_documents, odd_texts, tokenizers_dir):
    path = tokenizer_path(WORDS, tokenizers_dir)
    rows = packing.pack(packing.cut_pieces(odd_documents, path, 0, 64), len(odd_texts), 64).collect()
    for i, text in enumerate(odd_texts):
        own = sorted((row for row in rows if row.doc_id == i * 3 - 4), key=lambda row: row.piece)
        assert b"".join(row.ids for row in own) == np.array([*library_ids(path, text), 0], "<u4").tobytes()
        assert [row.start for row in own] == [64 * k for k in range(len(own))]
    places = sorted((row.sequence_id, row.offset, row.length) for row in rows)
    for (a, at, length), (b, following, _) in zip(places, places[1:]):
        assert following == (at + length if a == b else 0)
        assert at + length <= 64
