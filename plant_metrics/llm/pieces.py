"""Unigram piece encoding and decoding of whole texts, by the vocabulary of a SentencePiece model."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a space inside pieces
_UNITS = re.compile(r" *[^ ]+| +")  # pieces hold spaces only at their start
_REMEMBERED = 500_000  # words whose pieces a task keeps


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces as UTF-8 with their log scores, and the ids of the 256 byte pieces."""

    pieces: tuple[bytes, ...]  # by id; empty for control, unknown and byte pieces
    scores: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model_file: str, ranked: bool = False) -> PieceVocabulary:
        """The vocabulary of a model file.

        ``ranked`` is for files whose scores are minus the pieces' ranks by frequency,
        not log scores; the log frequency is then taken to fall with the rank (Zipf).
        """
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
        pieces = tuple(model.id_to_piece(i).replace(SPACE, " ").encode() if plain[i] else b"" for i in ids)
        if any(b" " in p.lstrip(b" ") for p in pieces):
            raise ValueError("pieces with a space after other characters are not supported")
        named = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
        if len(named) < 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        scores = np.array([model.get_score(i) for i in ids])
        return cls(pieces, (-np.log1p(np.abs(scores)) if ranked else scores).astype(np.float32),
                   np.array([named[f"<0x{b:02X}>"] for b in range(256)], np.int32))


@dataclass(frozen=True)
class DoubleArray:
    """A trie in two arrays: the child of state s by byte b is base[s] + b if check[there] is s."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # id of the piece that ends in a state, or -1
    depth: int

    @classmethod
    def build(cls, pieces: tuple[bytes, ...]) -> DoubleArray:
        words = sorted((p, i) for i, p in enumerate(pieces) if p)
        size = (1 << 20) + 4 * sum(map(len, pieces))
        base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        check[0] = 0
        open_, lowest, tail = [(0, 0, len(words), 0)], 1, 1
        while open_:
            state, low, high, depth = open_.pop()
            while low < high and len(words[low][0]) == depth:
                piece[state] = words[low][1]
                low += 1
            if low == high:
                continue
            starts = [i for i in range(low, high) if i == low or words[i][0][depth] != words[i - 1][0][depth]]
            labels = np.array([words[i][0][depth] for i in starts])
            while check[lowest] >= 0:
                lowest += 1
            # Single children fill the gaps; others take the first place near the end where all are free.
            places = np.arange(max(lowest, labels[0] + 1, 0 if len(labels) == 1 else tail - 1024), tail + 258)
            at = places[(check[places[:, None] - labels[0] + labels] < 0).all(1).argmax()] if len(labels) > 1 else \
                places[(check[places] < 0).argmax()]
            tail = max(tail, int(at - labels[0] + labels[-1]) + 1)
            base[state] = at - labels[0]
            check[base[state] + labels] = state
            open_ += [(int(base[state] + b), s, e, depth + 1) for b, s, e in zip(labels, starts, [*starts[1:], high])]
        used = int(np.flatnonzero(check >= 0)[-1]) + 257
        return cls(base[:used], check[:used], piece[:used], max(map(len, pieces)))


class UnigramEncoder:
    """The best-scoring pieces of a text: Viterbi over all pieces that the trie finds."""

    def __init__(self, vocabulary: PieceVocabulary, trie: DoubleArray) -> None:
        self.vocabulary, self.trie = vocabulary, trie
        plain = np.array([bool(p) for p in vocabulary.pieces])
        self._unknown = np.float32(vocabulary.scores[plain].min() - 10)  # a character without a piece
        self._known: dict[str, bytes] = {}

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece id) of every piece in ``data``, walking from all places at once."""
        trie, place = self.trie, np.arange(len(data) - self.trie.depth)
        state, found = np.zeros(len(place), np.int32), []
        for depth in range(trie.depth):
            onward = trie.base[state] + data[place + depth]
            there = trie.check[onward] == state
            place, state = place[there], onward[there]
            ends = trie.piece[state] >= 0
            found.append((place[ends], place[ends] + depth + 1, trie.piece[state[ends]]))
        return tuple(np.concatenate(c) for c in zip(*found))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Piece ids of each word as native 32-bit integers; no piece crosses two words."""
        if not words:
            return []
        coded = [w.encode("utf-8", "replace") for w in words]
        size = np.array([len(c) for c in coded])
        first = np.concatenate([[0], np.cumsum(size + 1)])  # a zero byte, which no piece has, ends each word
        data = np.frombuffer(b"\0".join(coded) + b"\0" * (self.trie.depth + 1), np.uint8)
        total = int(first[-1])
        start, end, piece = self._edges(data)
        score = self.vocabulary.scores[piece]

        # Characters without a piece of their own may be passed at the unknown score.
        lead = np.flatnonzero((data[:total] & 0xC0) != 0x80)
        after = np.append(lead[1:], total)
        single = np.zeros(total + 1, bool)
        width = np.zeros(total + 1, np.int64)
        width[lead] = after - lead
        single[start[end - start == width[start]]] = True
        single[first[1:] - 1] = True  # nothing passes from a word to the next
        alone = ~single[lead]
        start, end = np.concatenate([start, lead[alone]]), np.concatenate([end, after[alone]])
        piece = np.concatenate([piece, np.full(alone.sum(), -1, piece.dtype)])
        score = np.concatenate([score, np.full(alone.sum(), self._unknown, np.float32)])

        # All words advance together, one byte a step; edges are sorted by their end within the word.
        word = np.searchsorted(first, start, side="right") - 1
        step = end - first[word]
        order = np.lexsort((start, step))
        start, end, piece, score, step = (a[order] for a in (start, end, piece, score, step))
        best = np.full(total + 1, -np.inf, np.float32)
        best[first] = 0
        taken = np.full(total + 1, -1, np.int64)
        bounds = np.flatnonzero(np.concatenate([[True], step[1:] != step[:-1], [True]]))
        for low, high in zip(bounds[:-1], bounds[1:]):
            by_end = np.lexsort((start[low:high], end[low:high])) + low
            value = best[start[by_end]] + score[by_end]
            fresh = np.flatnonzero(np.concatenate([[True], end[by_end][1:] != end[by_end][:-1]]))
            top = np.maximum.reduceat(value, fresh)
            group = np.repeat(np.arange(len(fresh)), np.diff(np.append(fresh, len(by_end))))
            winners = np.flatnonzero(value == top[group])
            chosen = winners[np.concatenate([[True], group[winners][1:] != group[winners][:-1]])]  # first of equals
            best[end[by_end[chosen]]] = top
            taken[end[by_end[chosen]]] = by_end[chosen]

        # Back from every word's end, all words at once.
        at, live, path = first[:-1] + size, np.arange(len(words)), []
        while len(live):
            more = at > first[live]
            at, live = at[more], live[more]
            edge = taken[at]
            path.append((live, edge))
            at = start[edge]
        owner = np.concatenate([p[0] for p in reversed(path)])
        edge = np.concatenate([p[1] for p in reversed(path)])
        order = np.argsort(owner, kind="stable")
        owner, edge = owner[order], edge[order]
        ids, repeat = piece[edge], np.where(piece[edge] < 0, end[edge] - start[edge], 1)
        out = np.repeat(ids, repeat)
        place = np.repeat(start[edge] - np.cumsum(repeat) + repeat, repeat) + np.arange(len(out))
        out = np.where(out < 0, self.vocabulary.byte_ids[data[np.minimum(place, total)]], out).astype(np.int32)
        ends = np.cumsum(np.bincount(owner, repeat, len(words)).astype(np.int64)) * 4
        whole = out.tobytes()
        return [whole[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Piece ids of each text; a leading space is added, as the vocabulary expects."""
        units = [_UNITS.findall(" " + t) if t else [] for t in texts]
        new = list(set().union(*units) - self._known.keys())
        if len(self._known) + len(new) > _REMEMBERED:
            self._known.clear()
            new = list(set().union(*units))
        self._known.update(zip(new, self.encode_words(new)))
        return [b"".join(map(self._known.__getitem__, u)) for u in units]


def decode(ids: np.ndarray, written: list[bytes]) -> str:
    """The text of piece ids, given what each id writes; byte pieces join to characters."""
    whole = b"".join(map(written.__getitem__, ids.tolist())).decode("utf-8", "replace")
    return whole[1:] if whole.startswith(" ") else whole


def written_bytes(vocabulary: PieceVocabulary) -> list[bytes]:
    """What each piece id adds to the text: its characters, or its one byte."""
    written = list(vocabulary.pieces)
    for byte, i in enumerate(vocabulary.byte_ids):
        written[i] = bytes([byte])
    return written


def _of_lists(values: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(v) // 4 for v in values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(values), np.int32)))


def _mapped(docs: DataFrame, column: str, added: str, kind: str, make) -> DataFrame:
    """``docs`` with column ``added``, computed from ``column`` batch by batch by ``make()``."""
    kept = docs.drop(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                values = part.column(part.schema.get_field_index(column))
                yield pa.RecordBatch.from_arrays([*part.columns, convert(values)], [*part.schema.names, added])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, `{added}` {kind}")


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", ranked: bool = False) -> DataFrame:
    """``docs`` with ``piece_ids``: the best-scoring pieces of every whole text.

    Characters without a piece become their UTF-8 bytes' pieces. Null and empty texts
    have no pieces. An input column named ``piece_ids`` is replaced. ``ranked``: see
    ``PieceVocabulary.load``.
    """
    vocabulary = PieceVocabulary.load(model_file, ranked)
    trie = DoubleArray.build(vocabulary.pieces)

    def make():
        encoder = UnigramEncoder(vocabulary, trie)
        return lambda values: _of_lists(encoder.encode(values.to_pylist()))

    return _mapped(docs, text, "piece_ids", "array<int>", make)


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "piece_ids") -> DataFrame:
    """``encoded`` with ``decoded``: the text of the piece ids in column ``ids``; null and empty lists give "".

    An input column named ``decoded`` is replaced.
    """
    vocabulary = PieceVocabulary.load(model_file)

    def make():
        written = written_bytes(vocabulary)
        return lambda values: pa.array([decode(v.values.to_numpy(), written) if v.is_valid else "" for v in values], pa.string())

    return _mapped(encoded, ids, "decoded", "string", make)
