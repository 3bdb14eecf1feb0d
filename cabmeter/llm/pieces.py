"""Encoding to and decoding from the pieces of a SentencePiece BPE model.

Texts are cut where no piece of the vocabulary reaches across, which mostly
means at words. The distinct words of a batch are merged together: one flat
array of symbols; in each round the smallest rank among a word's neighbouring
pairs is found, its leftmost occurrence is merged in all words at once and the
array is compacted, until no word has a pair left.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache, partial
from heapq import heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.batches import int_lists, text_slices

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
LONG = 256
CACHED = 1 << 18
NONE = np.iinfo(np.int64).max
PLACE = 32


class PieceModel:
    """Vocabulary, merge ranks and merged words of a BPE model with byte fallback.

    Expects the model to keep white space, to put one space before a text and to
    apply no other normalisation.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        self.end_id = source.eos_id()
        self.ids: dict[str, int] = {}
        byte_ids, texts = {}, []
        for i in range(size):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                texts.append(bytes([int(piece[3:5], 16)]))
            elif source.is_control(i):
                texts.append(b"")
            elif source.is_unknown(i):
                texts.append(" ⁇ ".encode())
            else:
                self.ids[piece] = i
                texts.append(piece.replace(SPACE, " ").encode())
        self.byte_ids = [byte_ids.get(b, source.unk_id()) for b in range(256)]
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.text_sizes = np.array([len(t) for t in texts], np.int64)
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes

        # A symbol is a piece id; characters that are no piece get numbers from `size` up.
        self.symbols = dict(self.ids)
        long = [p for p in self.ids if len(p) > 1]
        for character in sorted({c for p in long for c in p} - self.ids.keys()):
            self.symbols[character] = size + len(self.symbols) - len(self.ids)
        self.other = size + len(self.symbols) - len(self.ids)
        self.width = self.other + 1
        self.lengths = {i: len(p) for p, i in self.symbols.items()} | {self.other: 1}
        # Equal scores are equal ranks: then the leftmost pair goes first.
        scores = {p: -source.get_score(self.ids[p]) for p in long}
        ranks = {s: r for r, s in enumerate(sorted(set(scores.values())))}
        joined = sorted(
            (self.symbols[p[:k]] * self.width + self.symbols[p[k:]], ranks[scores[p]], self.ids[p])
            for p in long
            for k in range(1, len(p))
            if p[:k] in self.symbols and p[k:] in self.symbols
        )
        self.pairs, self.ranks, self.results = np.array([*joined, (NONE, NONE, 0)], np.int64).T.copy()
        self.merges = {pair: (rank, result) for pair, rank, result in joined}

        self.spaced = not any(SPACE in p.lstrip(SPACE) for p in long)
        self.lined = not any("\n" in p for p in long)
        self.known: dict[str, bytes] = {}

    def cut(self, text: str) -> list[str]:
        """Cuts a text where no piece reaches across: before spaces, and around line ends.

        A part is a word whose space is left out, or starts with NUL and is meant as it stands.
        """
        if not text:
            return []
        if self.spaced and self.lined and text[0] != " " and "  " not in text and "\0" not in text and SPACE not in text:
            return text.replace("\n", " \0\n").split(" ")
        whole = SPACE + text.replace(" ", SPACE)
        return ["\0" + p for p in (re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", whole) if self.spaced else [whole])]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, end ids included, and the number of ids of each text."""
        parts = [self.cut(t) for t in texts]
        if len(self.known) > CACHED:
            self.known.clear()
        new = list(set().union(*parts) - self.known.keys())
        short = [p for p in new if len(p) <= LONG]
        for start in range(0, len(short), 1 << 16):
            self._merge(short[start : start + (1 << 16)])
        for p in new:
            if len(p) > LONG:
                self._keep(p, self._merge_long(_word(p)))
        end, get = np.int32(self.end_id).tobytes(), self.known.__getitem__
        coded = [b"".join(map(get, p)) + end for p in parts]
        return np.frombuffer(b"".join(coded), np.int32), np.fromiter(map(len, coded), np.int64, len(coded)) // 4

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rows of the merge table; the last row where the pair does not merge."""
        pair = left * self.width + right
        row = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[row] == pair, row, len(self.pairs) - 1)

    def _merge(self, words: list[str]) -> None:
        """Merges all words together, in rounds of one merge for each word."""
        if not words:
            return
        get, other = self.symbols.get, self.other
        spelled = [_word(w) for w in words]
        symbol = np.fromiter(map(get, "".join(spelled), repeat(other)), np.int64)
        size = np.fromiter(map(len, spelled), np.int64, len(words))
        name = np.arange(len(words))
        row = self._look_up(symbol, np.append(symbol[1:], 0))
        row[np.cumsum(size) - 1] = len(self.pairs) - 1  # the last symbol of a word has no partner
        while len(name):
            start = np.cumsum(size) - size
            rank = self.ranks[row]
            order = np.where(rank == NONE, NONE, (rank << PLACE) + np.arange(len(rank)))
            least = np.minimum.reduceat(order, start)
            ready = least == NONE
            if ready.any():
                stay = np.repeat(~ready, size)
                self._finish([words[i] for i in name[ready].tolist()], symbol[~stay], size[ready])
                symbol, row = symbol[stay], row[stay]
                name, size, least = name[~ready], size[~ready], least[~ready]
                # Places move up by what the finished words have left.
                gone = np.cumsum(~stay)
                at = least & ((1 << PLACE) - 1)
                at -= gone[at]
            else:
                at = least & ((1 << PLACE) - 1)
            if not len(name):
                break
            symbol[at] = self.results[row[at]]
            row[at] = row[at + 1]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            symbol, row = symbol[keep], row[keep]
            size = size - 1
            at = at - np.arange(len(at))  # one symbol went in each earlier word
            start = np.cumsum(size) - size
            inner = at < start + size - 1
            row[at[inner]] = self._look_up(symbol[at[inner]], symbol[at[inner] + 1])
            inner = at > start
            row[at[inner] - 1] = self._look_up(symbol[at[inner] - 1], symbol[at[inner]])

    def _merge_long(self, word: str) -> list[int]:
        """The same merges for one long word, with a heap of pairs, so that time stays in proportion to its length."""
        symbol = [self.symbols.get(c, self.other) for c in word]
        left, right = list(range(-1, len(symbol) - 1)), [*range(1, len(symbol)), -1]
        heap = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b >= 0 and (found := self.merges.get(symbol[a] * self.width + symbol[b])):
                heappush(heap, (found[0], a, b, symbol[a], symbol[b], found[1]))

        for i in range(len(symbol) - 1):
            offer(i, i + 1)
        while heap:
            _, a, b, was_a, was_b, result = heappop(heap)
            if symbol[a] != was_a or symbol[b] != was_b or right[a] != b:
                continue
            symbol[a], symbol[b] = result, -1
            right[a] = right[b]
            if right[b] >= 0:
                left[right[b]] = a
            offer(left[a], a)
            offer(a, right[a])
        return [s for s in symbol if s >= 0]

    def _finish(self, words: list[str], symbols: np.ndarray, sizes: np.ndarray) -> None:
        """Keeps the ids of merged words, given as one flat array."""
        ends = np.cumsum(sizes)
        spelled = np.logical_or.reduceat(symbols >= len(self.text_sizes), ends - sizes).tolist()
        flat = symbols.astype(np.int32).tobytes()
        start = 0
        for word, end, other in zip(words, (4 * ends).tolist(), spelled):
            if other:
                self._keep(word, np.frombuffer(flat[start:end], np.int32).tolist())
            else:
                self.known[word] = flat[start:end]
            start = end

    def _keep(self, part: str, symbols: list[int]) -> None:
        """Keeps the ids of one part; characters that are no piece become their UTF-8 bytes."""
        ids, place, word = [], 0, _word(part)
        for s in symbols:
            if s < len(self.text_sizes):
                ids.append(s)
            else:
                ids.extend(self.byte_ids[b] for b in word[place].encode())
            place += self.lengths[s]
        self.known[part] = np.array(ids, np.int32).tobytes()

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of consecutive id sequences; bytes that are no UTF-8 become U+FFFD."""
        sizes = self.text_sizes[ids]
        ends = np.cumsum(sizes)
        flat = self.text_bytes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.text_starts[ids] - ends + sizes, sizes)].tobytes()
        bounds = np.append(0, ends)[np.append(0, np.cumsum(counts))].tolist()
        return [flat[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(bounds, bounds[1:])]


def _word(part: str) -> str:
    """The characters of a part, its space included."""
    return part[1:] if part.startswith("\0") else SPACE + part


@cache
def _loaded(model: bytes) -> PieceModel:
    return PieceModel(model)


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file, by default the 32k BPE model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def _encode(batches: Iterator[pa.RecordBatch], model, text_col: str) -> Iterator[pa.RecordBatch]:
    pieces = _loaded(model.value)
    for part in text_slices(batches, "row", field=text_col):
        ids, counts = pieces.encode([t or "" for t in part.column("row").field(text_col).to_pylist()])
        yield pa.RecordBatch.from_arrays([part.column("row"), int_lists(ids, counts)], ["row", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    pieces = _loaded(model.value)
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            ids = part.column("ids").fill_null([])
            counts = np.diff(ids.offsets.to_numpy())
            texts = pieces.decode(ids.flatten().to_numpy(zero_copy_only=False), counts)
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("ids"), pa.array(texts, pa.string())], ["row", "ids", "decoded"])


def encode(docs: DataFrame, text_col: str = "text", model: bytes | None = None) -> DataFrame:
    """Returns each row as the struct ``row`` and its text's ids, closed by the end id.

    Equals what the sentencepiece library gives for the model. NULL and empty
    texts have the end id only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or read_model())
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    schema = rows.withColumn("ids", F.array().cast("array<int>")).schema
    return rows.mapInArrow(partial(_encode, model=shared, text_col=text_col), schema)


def decode(coded: DataFrame, model: bytes | None = None) -> DataFrame:
    """Adds the text ``decoded`` to rows of ``encode``; NULL ids give the empty text."""
    shared = coded.sparkSession.sparkContext.broadcast(model or read_model())
    schema = coded.select("row", "ids", F.lit("").alias("decoded")).schema
    return coded.select("row", "ids").mapInArrow(partial(_decode, model=shared), schema)
