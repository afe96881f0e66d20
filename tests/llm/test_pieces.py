"""Encoding and decoding against the SentencePiece library."""

import os
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from usage_analytics.llm.pieces import ENCODED_ROWS, Pieces, _encoder, encode_and_decode

TEXTS = [
    "", " ", "   ", "Hello world", "  two  spaces   here ", "line\nbreak\t\ttab\r\n", "Größe çà ñandú 你好 😀 \x00", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "<s> </s> <0x41> <unk>", "thththeerering" * 40, "a b   c", "0" * 300, "the(the){the}" * 30, "é",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_ids_as_the_library(path):
    ours, library, draw = Pieces.load(path), sentencepiece.SentencePieceProcessor(model_file=path), random.Random(8)
    mixed = ["".join(draw.choices(["th", "er", "a", "on", " ", "ß", "É", ".", "\n", "ing", "  ", "1"], k=draw.randint(1, 80))) for _ in range(3000)]
    for text in TEXTS + mixed:
        ids = np.frombuffer(ours.encode(text), np.int32).tolist()
        assert ids == library.encode(text), text
        assert ours.decode(ids) == text


def test_pieces_are_final_before_the_end(path):
    groups = list(Pieces.load(path).search("thing." * 100))
    assert len(groups) > 5
    assert "".join(p for g in groups for p in g) == "thing." * 100


def test_rows(spark, path):
    rows = [(i, t, i) for i, t in enumerate([*TEXTS, None, "word " * 60_000])] + [(None, "x", 0), (1, "x", 0)]
    found = encode_and_decode(spark.createDataFrame(rows, "doc_id bigint, text string, ids int"), path).collect()
    assert [(r.doc_id, r.decoded) for r in found] == [(i, t or "") for i, t, _ in rows]
    assert all(r.n_tokens == len(r.ids) for r in found)
    assert encode_and_decode(spark.createDataFrame([], "doc_id bigint, text string"), path).count() == 0


def test_a_large_batch_is_encoded_in_steps(path):
    rows = pa.record_batch({"doc_id": list(range(1201)), "text": [f"text {i}" for i in range(1201)]})
    steps = list(_encoder(SimpleNamespace(value=Pieces.load(path)))(iter([rows])))
    assert max(step.num_rows for step in steps) <= ENCODED_ROWS
    assert pa.Table.from_batches(steps)["decoded"].to_pylist() == rows["text"].to_pylist()
