"""The corpus jobs as a user runs them: a folder of tables in, one row for each document out, compared with plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import zlib

import pytest

from tidemark.llm import queries

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def corpus(spark, odd_texts, tmp_path_factory, tokenizers_dir):
    """Made-up documents with odd ones, copies and near copies among them, and quality labels for some."""
    dice = random.Random(11)
    words = ["".join(dice.choices("aeiourstlnmd", k=dice.randrange(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(dice.choices(words, k=n)).capitalize() + "."
    texts = [*odd_texts, *(prose(dice.randrange(60, 400)) for _ in range(40)), *("# $ | " * 30 + prose(5) for _ in range(20))]
    texts += [texts[15], texts[16].replace("a", "A"), texts[17] + " one more", texts[18] + " " + prose(100)]
    # Invented addresses and numbers, right and wrong ones.
    texts += [
        "Ask jo.b+x@mail.example.org, a@b or x@y.z at +44 (0)20 7946 0958 or +12 34. " + prose(20),
        "From 10.0.0.255 and 10.0.0.256 to 1.2.3.4.5; card 4111 1111 1111 1111, 4111-1111-1111-1112 and 49927398716. é +1.555.010.9999",
    ]
    documents = {number * 5 - 7: text for number, text in enumerate(texts)}
    rows = [(key, text, dice.choice(["xx", "yy", None]), "made-up", None) for key, text in documents.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    labels = [(key, int("#" not in (text or "#")), 0) for key, text in documents.items()]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {key: text or "" for key, text in documents.items()}


def by_document(spark, corpus, query, columns):
    rows = query(spark, corpus[0]).select("doc_id", *columns).collect()
    assert len(rows) == len(corpus[1])
    return {row[0]: tuple(row[1:]) for row in rows}


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenizer(folder: str, name: str):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(os.path.join(folder, name))
    found.no_truncation()
    found.no_padding()
    return found


def test_subword_round_trip(spark, corpus, tokenizers_dir):
    library = tokenizer(tokenizers_dir, queries.WORD_TOKENIZER)
    ids = {key: library.encode(text, add_special_tokens=False).ids for key, text in corpus[1].items()}
    want = {key: (len(i), sha(" ".join(map(str, i))), sha(library.decode(i, skip_special_tokens=False))) for key, i in ids.items()}
    assert by_document(spark, corpus, queries.encode_and_decode, ["n_tokens", "ids_sha256", "decoded_sha256"]) == want


def test_piece_round_trip(spark, corpus, tokenizers_dir):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizers_dir, queries.PIECE_TOKENIZER))
    ids = {key: library.encode(text, add_bos=True, add_eos=True) for key, text in corpus[1].items()}
    want = {key: (len(i), sha(packed(i)), sha(library.decode(i))) for key, i in ids.items()}
    assert by_document(spark, corpus, queries.encode_pieces, ["n_tokens", "ids_sha256", "decoded_sha256"]) == want


def test_token_store(spark, corpus, tokenizers_dir):
    library, start, want = tokenizer(tokenizers_dir, queries.BYTE_TOKENIZER), 0, {}
    for key, text in sorted(corpus[1].items()):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        want[key] = start, len(ids), zlib.crc32(packed(ids))
        start += len(ids)
    assert by_document(spark, corpus, queries.store_token_ids, ["start", "n_tokens", "ids_crc32"]) == want


def test_packing(spark, corpus, tokenizers_dir):
    library, size = tokenizer(tokenizers_dir, queries.WORD_TOKENIZER), queries.SEQUENCE_TOKENS
    want = set()
    for key, text in corpus[1].items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        want |= {(key, n, at, len(ids[at : at + size]), zlib.crc32(packed(ids[at : at + size]))) for n, at in enumerate(range(0, len(ids), size))}
    found = queries.pack_documents(spark, corpus[0]).collect()
    assert {tuple(row[:5]) for row in found} == want and len(found) == len(want)
    sequences = {}
    for row in found:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(pieces)]
        assert ends[:-1] == [offset for offset, _ in sorted(pieces)] and ends[-1] <= size
    assert len(sequences) <= sum(row.length for row in found) // size + 2


def test_near_duplicate_groups(spark, corpus):
    def shingles(text):
        words = WORDS.findall(re.sub("[A-Z]", lambda letter: letter.group().lower(), text))
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {key: shingles(text) for key, text in corpus[1].items()}
    group = {key: key for key in sets}
    for one in sorted(sets):
        for other in sorted(sets):
            if other > one and sets[one] and 100 * len(sets[one] & sets[other]) >= 85 * len(sets[one] | sets[other]):
                low, high = sorted((group[one], group[other]))
                group = {key: low if found == high else found for key, found in group.items()}
    want = {key: (len(found), group[key], group[key] == key) for key, found in sets.items()}
    assert sum(not kept for *_, kept in want.values()) >= 4
    assert by_document(spark, corpus, queries.group_near_duplicates, ["n_shingles", "component_id", "kept"]) == want


def test_fingerprinted_edits(spark, corpus):
    texts = [text for _, text in sorted(corpus[1].items())]
    want = {}
    for (key, text), following in zip(sorted(corpus[1].items()), texts[1:] + texts[:1]):
        cut = len(text) // 4
        want[key] = len(text), sha(text[: len(text) - cut] + following[:cut])
    found = by_document(spark, corpus, queries.fingerprint_edits, ["n_chars", "edited_sha256", "fingerprint", "near_edited", "near_next"])
    assert {key: row[:2] for key, row in found.items()} == want
    assert all(0 <= row[3] <= 1 and 0 <= row[4] <= 1 for row in found.values())
    for one in found:
        assert all(found[one][2] == found[other][2] for other in found if corpus[1][one] == corpus[1][other])


def test_quality_measures(spark, corpus):
    want = {}
    for key, text in corpus[1].items():
        words = WORDS.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts, repeated, seen, repeated_lines = {}, set(), set(), 0
        for window in windows:
            counts[window] = counts.get(window, 0) + 1
        for place, window in enumerate(windows):
            if counts[window] > 1:
                repeated |= {place, place + 1, place + 2}
        for line in text.split("\n"):
            repeated_lines += bool(WORDS.search(line)) and line in seen
            seen.add(line)
        symbols = sum(text.count(sign) for sign in "#*$%&|<>")
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want[key] = len(words), sum(map(len, words)), symbols, repeated_lines, len(repeated), failed
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    found = by_document(spark, corpus, queries.apply_quality_rules, columns)
    assert {key: row[:6] for key, row in found.items()} == want
    assert not any(row[5] and row[6] for row in found.values())


def test_predictions(spark, corpus):
    held_out = lambda key, folds: zlib.crc32(str(key).encode()) % folds
    languages = by_document(spark, corpus, queries.predict_languages, ["held_out", "lang_pred", "score"])
    for key, (held, language, score) in languages.items():
        assert held == (held_out(key, 5) == 0) and 0 <= score <= 1
        assert (language == "und") == (not any(map(str.isalpha, corpus[1][key]))) and language in ("und", "xx", "yy")
    for key, (held, score, predicted) in by_document(spark, corpus, queries.score_quality, ["held_out", "score", "predicted"]).items():
        assert held == (held_out(key, 3) == 1) and 0 <= score <= 1 and predicted == (score >= 0.5)


def test_personal_data(spark, corpus):
    digits = lambda text: [int(sign) for sign in text if sign.isdigit()]

    def luhn(numbers):
        return sum(n if place % 2 == 0 else sum(divmod(2 * n, 10)) for place, n in enumerate(reversed(numbers))) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda text: all(int(part) <= 255 for part in text.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda text: 14 <= len(digits(text)) <= 19 and luhn(digits(text))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
    }
    want = {}
    for key, text in corpus[1].items():
        spans = [
            (found.start(), place, f"{kind}:{found.start()}:{found.end()}")
            for place, (kind, (pattern, holds)) in enumerate(kinds.items()) for found in re.finditer(pattern, text) if holds(found.group())
        ]
        counts = [sum(place == kind for _, place, _ in spans) for kind in range(4)]
        want[key] = *counts, sha(",".join(span for *_, span in sorted(spans)))
    assert sum(sum(row[:4]) for row in want.values()) >= 6
    found = by_document(spark, corpus, queries.find_personal_data, ["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])
    assert {key: row[:5] for key, row in found.items()} == want
    assert all(sum(row[:4]) <= len(row[5].split(",")) for row in found.values())
