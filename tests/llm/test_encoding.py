import functools
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from patmine.llm import chunk_encoding, packing, words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


def odd_texts():
    """Made-up texts with odd white space, letters and tokenizer marks."""
    rng = random.Random(3)
    pieces = ["the", "The,", "don't", "isn't.", "été", "été", "İstanbul", "ΟΔΟΣ", "३४", "a1b2,", "...", "!,",
              "<|endoftext|>", "<|ENDOFTEXT|>", "x<|startoftext|>y", "日本語.", "क़", "🙂🙂", "'s", "A\x1cB", "&&&", "&&\x1c&&", "straße", "GROẞ", "ß.", "\x1f", "́"]
    spaces = [" ", "  ", "\n", "\t", "\xa0", " ", "", "\x0b"]
    odd = ["".join(rng.choice(pieces) + rng.choice(spaces) for _ in range(n)) for n in (1, 2, 5, 40, 900, 3000) for _ in range(4)]
    return ["", " ", "\n\n", "x" * 5000, *odd]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_word_ids_equal_the_library(tokenizer, monkeypatch):
    monkeypatch.setattr(words, "WORDS_KEPT", 10)
    own = words.WordEncoder(PATH)
    for _ in range(2):
        for text in odd_texts():
            assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def random_texts(n):
    """Made-up strings of Latin letters, signs, control characters and white space."""
    rng = random.Random(6)
    letters = [chr(x) for x in range(1, 256)] + [" "] * 40 + list("\x1c\x1d\x1e\x1fß") * 4
    return ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(n)]


def test_latin_texts_and_documents_equal_the_library(tokenizer, data_root, monkeypatch):
    docs = pq.read_table(os.path.join(data_root, "sf0.001", "documents.parquet"))["text"].to_pylist()
    texts = [x or "" for x in docs] + random_texts(4000)
    want = [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    own = words.WordEncoder(PATH)
    chunked = chunk_encoding.ChunkEncoder(own)
    monkeypatch.setattr(chunk_encoding, "chunks", functools.partial(chunk_encoding.chunks, mean=16))
    for coder in (own, chunked):
        assert [np.frombuffer(x, "<u4").tolist() for x in coder.encode(texts)] == want


def test_chunks_are_cut_by_content():
    text = "".join(random.Random(1).choices("abcdé ", k=30_000))
    parts = chunk_encoding.chunks(text)
    assert "".join(parts) == text and len(parts) > 10
    assert len(set(parts) & set(chunk_encoding.chunks("moved " + text))) >= len(parts) - 2


def test_chunked_encoding_equals_the_library(spark, tokenizer):
    texts = [*odd_texts(), None]
    df = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in chunk_encoding.encode_and_decode(df, PATH).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == want
        assert rows[i].decoded == tokenizer.decode(want, skip_special_tokens=False)


def test_pieces_hold_every_token_once_without_gaps(spark, tokenizer):
    texts = [*odd_texts(), None, "same", "same"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, part int").repartition(3)
    pieces = packing.pack(df, PATH, window=64).collect()
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == want
        assert all(p.doc_tokens == len(want) and len(p.ids) == 4 * p.length for p in own)
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    at = 0
    for sequence, offset, length in places:
        assert sequence * 64 + offset == at and offset + length <= 64
        at += length


def test_checksums_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    rows = packing.packed_pieces(df).collect()
    ids = packing.pack(df, PATH).first().ids
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(ids)] * 2 and [r.doc_id for r in rows] == [None, None]
    assert packing.packed_pieces(df.limit(0)).count() == 0
    assert chunk_encoding.encode_and_decode(df.limit(0), PATH).count() == 0
