"""SentencePiece encoding and decoding of whole texts, one shared-prefix pass over distinct words.

A text is normalized and its spaces become marks; a marked word runs from its
marks to the next. Words repeat, so each task encodes the distinct words it
meets: sorted, they form a trie, and going through them in order is a
depth-first walk of it. A forward table holds, for every prefix of the
current word, that prefix's best encoding. The next word keeps the entries of
the prefix it shares and computes only the rest.

The models differ in which last piece is best. A unigram model takes the one
with the highest total score. For a BPE model the pieces are those that
merging gives, and exactly one last piece fits: the one that merging would
not join differently with the piece before it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.jobs.tables import load
from sluice.llm.tables import pick
from sluice.llm.words import slices

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
BPE, UNIGRAM = "bpe", "unigram"
MODEL_FILE = "piece_bpe_32k.model"
#: Encoded words that a worker remembers before it forgets those that it has not met again for as long.
KEPT_WORDS = 100_000
#: Text encoded at once. Its words are Python strings, which take about fifteen times the text's size.
SLICE_BYTES = 1 << 20
#: Remembered answers on whether two pieces can stand side by side.
KEPT_PAIRS = 250_000
#: Added to the lowest score for a character that the vocabulary lacks, as SentencePiece does.
UNKNOWN_PENALTY = 10.0
#: Pieces and characters are numbered below this; in front of a word's first piece stands START.
NUMBERS = 1 << 32
START = -1


class WordEncoder:
    """Encodes marked words with a vocabulary of `piece: (id, score)`.

    A character outside the vocabulary becomes its UTF-8 bytes' pieces where
    `byte_ids` has them, else `unknown`. Ids come as packed 32-bit integers.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], kind: str = BPE, byte_ids: Sequence[int] = (), unknown: int = 0):
        self.names = list(pieces)
        # Each piece with its number here, its packed id and its score.
        self.pieces = {piece: (n, np.int32(i).tobytes(), score) for n, (piece, (i, score)) in enumerate(pieces.items())}
        self.kind, self.byte_ids, self.unknown = kind, byte_ids, unknown
        # Lengths of the pieces of four characters and more by their last four, longest first.
        longer: dict[str, set[int]] = {}
        for piece in pieces:
            if len(piece) > 3:
                longer.setdefault(piece[-4:], set()).add(len(piece))
        self.longer = {tail: tuple(sorted(found, reverse=True)) for tail, found in longer.items()}
        self.lengths: dict[str, tuple[int, ...]] = {}
        self.lowest = min((s for _, s in pieces.values()), default=0.0) - UNKNOWN_PENALTY
        self.fits: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scored neighbours again and again."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(-self.pieces[a + b][2], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces]
            if not scored:
                break
            at = min(scored)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _name(self, number: int) -> str:
        """The piece or, beyond them, the character of a number."""
        return self.names[number] if number < len(self.names) else chr(number - len(self.names))

    def _fit(self, left: int, right: int, pair: int) -> bool:
        """Whether merging leaves these two pieces side by side."""
        if len(self.fits) > KEPT_PAIRS:
            self.fits.clear()
        a, b = self._name(left), self._name(right)
        found = self.fits[pair] = a + b not in self.pieces and self.merged(a + b) == [a, b]
        return found

    def _other(self, char: str) -> tuple[int, bytes, float]:
        """Number, ids and score of a character that the vocabulary lacks."""
        ids = [self.byte_ids[b] for b in char.encode()] if self.byte_ids else [self.unknown]
        return len(self.names) + ord(char), np.array(ids, np.int32).tobytes(), self.lowest

    def _ends(self, tail: str) -> tuple[int, ...]:
        """Lengths that a piece may have which ends in `tail`, the last four characters or all there are; longest first."""
        if len(self.lengths) > KEPT_PAIRS:
            self.lengths.clear()
        found = self.lengths[tail] = (*self.longer.get(tail, ()), *(n for n in (3, 2) if tail[-n:] in self.pieces and len(tail) >= n), 1)
        return found

    def _best(self, word: str, end: int, table: list[tuple[int, float, bytes]]) -> tuple[int, float, bytes]:
        """Of the best encoding of `word[:end]`: its last piece's number, its score and all its ids."""
        best = (START, -float("inf"), b"")
        tail = word[end - 4 if end > 4 else 0 : end]
        for length in self.lengths.get(tail) or self._ends(tail):
            if length > end:
                continue
            piece = word[end - length : end]
            found = self.pieces.get(piece)
            if found is None:
                if length > 1:
                    continue
                found = self._other(piece)
            number, own, value = found
            left, score, ids = table[end - length]
            if self.kind == BPE:
                pair = left * NUMBERS + number
                fits = left == START or self.fits.get(pair)
                if fits or fits is None and self._fit(left, number, pair):
                    return number, 0.0, ids + own
            elif score + value > best[1]:
                best = (number, score + value, ids + own)
        return best

    def encode(self, words: Sequence[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its piece ids, in sorted order."""
        before, table = "", [(START, 0.0, b"")]
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del table[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                table.append(self._best(word, end, table))
            before = word
            yield word, table[-1][2]


class Tokenizer:
    """A SentencePiece model's vocabulary and normalizer, with the encoder above."""

    def __init__(self, model: bytes, kind: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        size, name = range(self.model.get_piece_size()), self.model.id_to_piece
        special = lambda i: self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i)
        at_byte = {int(name(i)[1:-1], 16): i for i in size if self.model.is_byte(i)}
        pieces = {name(i): (i, self.model.get_score(i)) for i in size if not special(i)}
        self.encoder = WordEncoder(pieces, kind, [at_byte[b] for b in range(256)] if at_byte else (), self.model.unk_id())
        self.raw = [bytes([int(name(i)[1:-1], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i) else name(i).replace(MARK, " ").encode() for i in size]
        # Words met since the last change of generations, and those of the generation before.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        split = [WORD.findall(self.model.normalize(t)) for t in texts]
        words = {w for words in split for w in words}
        coded = {w: ids for w in words if (ids := self.known.get(w) or self.older.get(w))}
        coded.update(self.encoder.encode(words - coded.keys()))
        if len(self.known) > KEPT_WORDS:
            self.known, self.older = {}, self.known
        self.known.update(coded)
        return [np.frombuffer(b"".join(map(coded.__getitem__, words)), np.int32) for words in split]

    def forget(self) -> None:
        """Free what was remembered, since other jobs in this worker need the memory."""
        for kept in (self.known, self.older, self.encoder.fits, self.encoder.lengths):
            kept.clear()
        pa.default_memory_pool().release_unused()

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the mark that encoding puts in front."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


@cache
def _tokenizer(model: bytes, kind: str) -> Tokenizer:
    return Tokenizer(model, kind)


def _encoder(model: bytes, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizer(model, kind)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                texts = part.column("text").to_pylist()
                ids = own.encode(texts)
                same = [own.decode(i) == t.replace(MARK, " ") for i, t in zip(ids, texts)]
                ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.record_batch([part.column("id"), lists, pa.array(np.diff(ends), pa.int32()), pa.array(same)], ["id", "pieces", "n_pieces", "round_trip"])
        own.forget()

    return encoded


def encode_texts(docs: DataFrame, model_file: str | None = None, kind: str = BPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`<id_col>, pieces, n_pieces, round_trip` of each document's whole text.

    `round_trip` tells whether decoding the pieces gives the text back. An
    empty or null text has no pieces. The model file (by default the BPE model
    in the folder TOKENIZER_DIR) is read here and sent along with the tasks.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        model = f.read()
    rows = pick(docs, id_col, text_col).toDF("id", "text").select("id", F.coalesce("text", F.lit("")).alias("text"))
    coded = rows.mapInArrow(_encoder(model, kind), "id long, pieces array<int>, n_pieces int, round_trip boolean")
    return coded.withColumnRenamed("id", id_col)


def decode_pieces(rows: DataFrame, model_file: str | None = None, kind: str = BPE, id_col: str = "doc_id") -> DataFrame:
    """`<id_col>, text` from rows of `<id_col>, pieces`; null pieces give an empty text."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        model = f.read()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizer(model, kind)
        for batch in batches:
            texts = [own.decode(np.array(p or [], np.int32)) for p in batch.column("pieces").to_pylist()]
            yield pa.record_batch([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    return pick(rows, id_col, "pieces").toDF("id", "pieces").mapInArrow(decoded, "id long, text string").withColumnRenamed("id", id_col)


def document_pieces(spark, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again as a check."""
    return encode_texts(load(spark, tables_dir, "documents"))
