"""SentencePiece encoding and decoding by a streaming Viterbi search.

The models served here merge pieces bottom-up: of all neighbouring pieces whose
concatenation is a piece, the best-scored pair is joined first. A sequence of pieces is
what those merges produce exactly if every two neighbours on their own would be left
apart. The search therefore walks over the text and keeps, for every boundary that a
later piece can still reach back to, the one path that ends there. As soon as all these paths run
through a common boundary, the ids up to it are final and leave the window.

No piece holds a space after another character, so a word always starts at such a
boundary; ids of recent words are remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_analytics.llm.shared import text_of

SPACE = "▁"
#: Words, and pairs of neighbouring pieces, that a worker remembers at most.
REMEMBERED = 500_000
#: Texts encoded at a time; their ids and decoded texts are held together.
ENCODED_ROWS = 500
#: Characters between two looks for a common boundary.
STRIDE = 32


class Pieces:
    """The vocabulary of a model, with the encoder and decoder over it."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int], leading_space: bool = True) -> None:
        """``pieces`` in id order, '' for control, byte and unused ids; ``byte_ids`` are those of the bytes 0 to 255."""
        self.ids = {p: i for i, p in enumerate(pieces) if p}
        self.scores = {p: s for p, s in zip(pieces, scores, strict=True) if p}
        self.byte_ids = byte_ids
        self.leading_space = leading_space
        self.longest = max(map(len, self.ids), default=1)
        self.finder = None
        self.bytes = [p.encode() for p in pieces]
        for value, number in enumerate(byte_ids):
            self.bytes[number] = bytes([value])
        words_end = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids)
        self.words = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n" if words_end else r"(?s).+")
        self.known: dict[str, bytes] = {}
        self.apart: dict[str, dict[str, bool]] = {}
        self.pairs = 0

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a model file of the merging kind that leaves texts as they are."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        plain = [not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i)) for i in numbers]
        pieces = [model.id_to_piece(i) if plain[i] else "" for i in numbers]
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        return cls(pieces, [model.get_score(i) for i in numbers], byte_ids)

    def merged(self, text: str) -> list[str]:
        """The pieces that merging yields for a short text."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def follows(self, before: str, piece: str) -> bool:
        """Whether merging leaves exactly these two pieces side by side; before '' stands for the start."""
        return self.merged(before + piece) == ([before, piece] if before else [piece])

    def search(self, text: str) -> Iterator[list[str]]:
        """Yield the pieces of ``text`` in groups, each as soon as it is certain."""
        if self.finder is None:
            self.finder = ahocorasick.Automaton()
            for piece in self.ids:
                self.finder.add_word(piece, piece)
            self.finder.make_automaton()
        known, last, done, reached = self.apart, {0: ""}, 0, 0  # last: the last piece of the path to each boundary
        for at, piece in self.finder.iter(text):
            if at < reached:
                continue
            while reached < at:  # characters without a piece stand alone
                last[reached + 1] = text[reached]
                reached += 1
            before = last.get(at + 1 - len(piece))
            if before is None:
                continue
            after = known.get(before)
            if after is None:
                after = known[before] = {}
            fits = after.get(piece)
            if fits is None:
                fits = after[piece] = self.follows(before, piece)
                self.pairs += 1
            if fits:
                reached += 1
                last[reached] = piece
                if reached - done >= STRIDE:
                    common = self._common(last, reached)
                    if common > done:
                        yield self._path(last, done, common)
                        last, done = {i: p for i, p in last.items() if i >= common}, common
        last.update((i + 1, text[i]) for i in range(reached, len(text)))
        yield self._path(last, done, len(text))
        if self.pairs > REMEMBERED:
            known.clear()
            self.pairs = 0

    def _common(self, last: dict[int, str], reached: int) -> int:
        """The last boundary on the paths of all boundaries from which a later piece can begin."""
        paths = {at for at in last if at > reached - self.longest}
        while len(paths) > 1:
            top = max(paths)
            paths.remove(top)
            paths.add(top - len(last[top]))
        return paths.pop()

    def _path(self, last: dict[int, str], start: int, end: int) -> list[str]:
        """The pieces on the path between two boundaries."""
        pieces = []
        while end > start:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def encode_word(self, word: str) -> bytes:
        """Ids of a stretch of text as 32-bit numbers; characters without a piece become their bytes."""
        ids = []
        for group in self.search(word):
            for piece in group:
                number = self.ids.get(piece)
                ids += [number] if number is not None else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit numbers."""
        if not text:
            return b""
        found, known = [], self.known
        for word in self.words.findall((SPACE if self.leading_space else "") + text.replace(" ", SPACE)):
            ids = known.get(word)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = self.encode_word(word)
                if len(word) <= 64:
                    known[word] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        """The text that a list of ids stands for."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if self.leading_space else text


def _encoder(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model.value
        for batch in (whole.slice(at, ENCODED_ROWS) for whole in batches for at in range(0, whole.num_rows, ENCODED_ROWS)):
            encoded = [pieces.encode(text) for text in batch["text"].to_pylist()]
            ids = np.frombuffer(b"".join(encoded), np.int32)
            ends = np.cumsum([0] + [len(e) // 4 for e in encoded]).astype(np.int32)
            texts = [pieces.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:], strict=False)]
            columns = [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array(np.diff(ends).astype(np.int64)), pa.array(texts, pa.string())]
            yield pa.record_batch(columns + batch.columns[2:], names=["doc_id", "ids", "n_tokens", "decoded"] + batch.schema.names[2:])

    return run


def encode_and_decode(docs: DataFrame, model_path: str | None = None, carried: Sequence[Column] = ()) -> DataFrame:
    """doc_id, ids, n_tokens and decoded (the text read back from the ids) for every row of ``docs``.

    ``model_path`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names; it is
    read where the job is started. Null and empty texts have no ids. ``decoded`` equals the text,
    except that the model's own space sign (U+2581) comes back as a space. Rows are treated one
    by one, so repeated rows repeat their result. ``carried`` columns follow unchanged; others are ignored.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = docs.sparkSession.sparkContext.broadcast(Pieces.load(path))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_of().alias("text"), *carried)
    kinds = [f"{field.name} {field.dataType.simpleString()}" for field in rows.schema[2:]]
    return rows.mapInArrow(_encoder(model), ", ".join(["doc_id bigint, ids array<int>, n_tokens bigint, decoded string", *kinds]))
