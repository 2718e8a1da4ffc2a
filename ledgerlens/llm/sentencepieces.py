"""Encode texts as SentencePiece merge-type tokens with seeded merge-dropout, and decode them.

Encoding starts from single characters and keeps an agenda of neighbouring
pieces that form a piece of the vocabulary. The best candidate merges first. With
dropout, a keyed hash skips some candidates, anew each time a word occurs, so that a
model sees it cut in many ways; all of them decode to the same text. The same seed
gives the same tokens on every run and under any partitioning.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.text_arrays import text_runs

SPACE = "▁"
#: Words whose merges a worker remembers, and the longest that it remembers.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 400_000, 48

_UNITS = re.compile(" *[^ \n]+| +|\n")
_NEVER = np.int64(1) << 60


@dataclass
class Vocabulary:
    """A merge-type SentencePiece vocabulary.

    ``letters`` maps code points to one-character pieces and -1; ``pairs`` are the
    sorted keys of neighbouring pieces that form a piece, ``merged`` what they form;
    ``order`` says which piece is formed first. ``bytes_at`` are the pieces of single
    bytes and ``texts`` what every piece stands for. ``slots`` says for each hash of a key
    where in ``pairs`` it is, or -1 if several keys share the hash.
    """

    name: str
    letters: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    order: np.ndarray
    bytes_at: list[int]
    texts: list[bytes]
    slots: np.ndarray
    merges: dict[int, int] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"merges": {}}

    def merge_table(self) -> dict[int, int]:
        """``pairs`` and ``merged`` as a dictionary."""
        if not self.merges:
            self.merges.update(zip(self.pairs.tolist(), self.merged.tolist(), strict=True))
        return self.merges

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Where in ``pairs`` each key is, if it is there at all."""
        at = self.slots[_slot(keys)].astype(np.int64)
        unsure = np.flatnonzero(at < 0)
        at[unsure] = np.minimum(np.searchsorted(self.pairs, keys[unsure]), len(self.pairs) - 1)
        return at


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read the pieces of a merge-type SentencePiece model that has byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    bytes_at = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(model.is_byte(k) for k in bytes_at):
        raise ValueError(f"{model_file} has no byte pieces, so some texts could not be decoded")
    ids = {piece: k for k, piece in enumerate(pieces)
           if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))}
    letters = np.full(0x110000, -1, np.int32)
    for piece, k in ids.items():
        if len(piece) == 1:
            letters[ord(piece)] = k
    letters[ord(" ")], letters[ord(SPACE)] = letters[ord(SPACE)], -1
    pairs = {_pair(ids[piece[:cut]], ids[piece[cut:]]): k for piece, k in ids.items() for cut in range(1, len(piece))
             if piece[:cut] in ids and piece[cut:] in ids}
    keys = np.array(sorted(pairs), np.int64)
    _, order = np.unique([-model.get_score(k) for k in range(len(pieces))], return_inverse=True)
    texts = [piece.replace(SPACE, " ").encode() if piece in ids else b"" for piece in pieces]
    for value, k in enumerate(bytes_at):
        texts[k] = bytes([value])
    slots, used = np.zeros(1 << 20, np.int32), np.bincount(_slot(keys), minlength=1 << 20)
    slots[_slot(keys)] = np.arange(len(keys))
    slots[used > 1] = -1
    return Vocabulary(f"{model_file}:{crc32(repr(pieces).encode())}", letters, keys,
                      np.array([pairs[k] for k in keys.tolist()], np.int64), order.astype(np.int64), bytes_at, texts,
                      slots)


def _pair(left, right):
    return left << 20 | right


def _slot(keys: np.ndarray) -> np.ndarray:
    """A 20-bit hash of each key."""
    return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).view(np.int64)


def _draw(key, place, piece):
    """A number below 2**32 from a word's key, a place in the word and the piece that a merge would form."""
    value = (key ^ (place * 0x9E3779B1) ^ (piece * 0x85EBCA6B)) & 0xFFFFFFFF
    value = ((value ^ (value >> 16)) * 0x45D9F3B) & 0xFFFFFFFF
    value = ((value ^ (value >> 16)) * 0x45D9F3B) & 0xFFFFFFFF
    return value ^ (value >> 16)


def _as_tokens(pieces: list[int], word: str, places: list[int], vocabulary: Vocabulary) -> list[int]:
    """Replace characters without a piece by their bytes."""
    if min(pieces) >= 0:
        return pieces
    tokens: list[int] = []
    for piece, place in zip(pieces, places, strict=True):
        tokens += [piece] if piece >= 0 else [vocabulary.bytes_at[value] for value in word[place].encode()]
    return tokens


def encode_word(word: str, vocabulary: Vocabulary, dropout: float = 0.0, key: int = 0) -> list[int]:
    """Tokens of one word with the spaces before it, by an agenda of candidate merges.

    ``dropout`` is the share of candidates that the hash of ``key``, the place and the
    piece skips. A skipped candidate comes up again only if a
    neighbour's merge makes a new one.
    """
    merges, order = vocabulary.merge_table(), vocabulary.order
    pieces = vocabulary.letters[np.frombuffer(word.encode("utf-32-le"), np.uint32)].tolist()
    limit = int(dropout * 2**32)
    after, before = [*range(1, len(pieces)), -1], [-1, *range(len(pieces) - 1)]
    agenda: list[tuple[int, int, int, int, int]] = []

    def consider(left: int, right: int) -> None:
        if left >= 0 <= right and pieces[left] >= 0 <= pieces[right]:
            merged = merges.get(_pair(pieces[left], pieces[right]))
            if merged is not None:
                heapq.heappush(agenda, (int(order[merged]), left, merged, pieces[left], pieces[right]))

    for place in range(len(pieces) - 1):
        consider(place, place + 1)
    gone = [False] * len(pieces)
    while agenda:
        _, left, merged, was_left, was_right = heapq.heappop(agenda)
        right = after[left]
        if gone[left] or right < 0 or (pieces[left], pieces[right]) != (was_left, was_right):
            continue
        if _draw(key, left, merged) < limit:
            continue
        pieces[left], gone[right], after[left] = merged, True, after[right]
        if after[left] >= 0:
            before[after[left]] = left
        consider(before[left], left)
        consider(left, after[left])
    places = [k for k, is_gone in enumerate(gone) if not is_gone]
    return _as_tokens([pieces[k] for k in places], word, places, vocabulary) if places else []


def encode_words(words: list[str], vocabulary: Vocabulary, dropout: float = 0.0, keys: int | np.ndarray = 0,
                 merges: list[tuple[np.ndarray, ...]] | None = None) -> list[bytes]:
    """Tokens of many words at once, as bytes of 32-bit numbers; the same tokens as :func:`encode_word`.

    ``keys`` is one key for all words or one for each. All agendas advance together: each
    round takes the best candidate of every word. ``merges`` receives what each round
    merged, as word numbers, places and the pieces formed.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    keys = np.broadcast_to(keys, len(words))
    limit = int(dropout * 2**32)
    pieces = vocabulary.letters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)].astype(np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(pieces)) - np.repeat(np.cumsum(lengths) - lengths, lengths)

    def candidates(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the pieces at ``left`` form with their right neighbours, and in which order."""
        right = np.minimum(left + 1, len(pieces) - 1)
        able = np.flatnonzero((owner[left] == owner[right]) & (left != right) & (pieces[left] >= 0) & (pieces[right] >= 0))
        key = _pair(pieces[left[able]], pieces[right[able]])
        at = vocabulary.find(key)
        fits = vocabulary.pairs[at] == key
        forms, ranks = np.zeros(len(left), np.int64), np.full(len(left), _NEVER >> 32)
        forms[able[fits]] = vocabulary.merged[at[fits]]
        ranks[able[fits]] = vocabulary.order[forms[able[fits]]]
        return forms, ranks

    forms, ranks = candidates(np.arange(len(pieces)))
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(pieces):
        begins = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        best = np.minimum.reduceat((ranks << 32) + np.arange(len(pieces)), begins)
        going = best < _NEVER
        if going.sum() * 2 <= len(going):
            keep = np.repeat(going, np.diff(np.append(begins, len(pieces))))
            done.append((owner[~keep], place[~keep], pieces[~keep]))
            pieces, owner, place, forms, ranks = (x[keep] for x in (pieces, owner, place, forms, ranks))
            continue
        at = best[going] & 0xFFFFFFFF
        if limit:
            skipped = _draw(keys[owner[at]], place[at], forms[at]) < limit
            ranks[at[skipped]] = _NEVER >> 32
            at = at[~skipped]
        if merges is not None:
            merges.append((owner[at], place[at], forms[at]))
        pieces[at] = forms[at]
        stays = np.ones(len(pieces), bool)
        stays[at + 1] = False
        at = at - np.arange(len(at))
        pieces, owner, place, forms, ranks = (x[stays] for x in (pieces, owner, place, forms, ranks))
        changed = np.concatenate([at, at[at > 0] - 1])
        forms[changed], ranks[changed] = candidates(changed)
    if not done:
        return [b""] * len(words)
    owner, place, pieces = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(owner, kind="stable")
    owner, place, pieces = owner[order], place[order], pieces[order]
    ends = np.searchsorted(owner, np.arange(len(words) + 1))
    tokens = pieces.astype(np.int32)
    data, cuts = tokens.tobytes(), (ends * 4).tolist()
    out = [data[a:b] for a, b in zip(cuts, cuts[1:])]
    for k in np.unique(owner[pieces < 0]).tolist():
        own = slice(ends[k], ends[k + 1])
        out[k] = np.array(_as_tokens(pieces[own].tolist(), words[k], place[own].tolist(), vocabulary), np.int32).tobytes()
    return out


class Encoder:
    """Encodes texts, and remembers how the words it has seen merge when no candidate is skipped."""

    def __init__(self, vocabulary: Vocabulary, dropout: float = 0.0):
        self.vocabulary, self.dropout = vocabulary, dropout
        self._forget()

    def _forget(self) -> None:
        """Start anew; number 0 stands for all words too long to remember."""
        self.known: dict[str, int] = {}
        self.tokens: list[bytes] = [b""]
        self.ends, self.places, self.forms = np.zeros(2, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, wanted: set[str]) -> None:
        new = wanted - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self._forget()
            new = wanted
        words, merges = list(new), []
        self.known.update(zip(words, range(len(self.tokens), len(self.tokens) + len(words)), strict=True))
        self.tokens += encode_words(words, self.vocabulary, merges=merges)
        if merges:
            owner, place, form = (np.concatenate(x) for x in zip(*merges, strict=True))
            order = np.argsort(owner, kind="stable")
            self.places, self.forms = np.append(self.places, place[order]), np.append(self.forms, form[order])
        else:
            owner = np.zeros(0, np.int64)
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.bincount(owner, minlength=len(words))))

    def _skipping(self, numbers: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Which of the known words ``numbers`` skip one of their merges under their keys."""
        counts = self.ends[numbers + 1] - self.ends[numbers]
        at = np.repeat(self.ends[numbers] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        skipped = _draw(np.repeat(keys, counts), self.places[at], self.forms[at]) < int(self.dropout * 2**32)
        return np.unique(np.repeat(np.arange(len(numbers)), counts)[skipped])

    def encode(self, texts: list[str], variants: np.ndarray | None = None) -> list[np.ndarray]:
        """Tokens of whole texts. The format puts a space before a text, which decoding takes away.

        Each word of a text has its own key, from the text's number in ``variants`` and the
        word's place. A word that skips none of its usual merges has its usual tokens; the
        others are encoded one by one.
        """
        cut = [_UNITS.findall(" " + text) if text else [] for text in texts]
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        words, ends = list(chain.from_iterable(cut)), np.cumsum(sizes)
        variants = np.zeros(len(texts), np.int64) if variants is None else variants.astype(np.int64)
        keys = _draw(np.repeat(variants, sizes), np.arange(len(words)) - np.repeat(ends - sizes, sizes), 0)
        distinct = set(words)
        long = {word for word in distinct if len(word) > REMEMBERED_LENGTH}
        self._learn(distinct - long)
        self.known.update(dict.fromkeys(long, 0))
        listed = list(map(self.known.__getitem__, words))
        for word in long:
            del self.known[word]
        found, numbers = list(map(self.tokens.__getitem__, listed)), np.array(listed, np.int64)
        for k in np.flatnonzero(numbers == 0).tolist():
            found[k] = np.array(encode_word(words[k], self.vocabulary, self.dropout, int(keys[k])), np.int32).tobytes()
        if self.dropout:
            short = np.flatnonzero(numbers)
            again = short[self._skipping(numbers[short], keys[short])]
            redone = encode_words([words[k] for k in again.tolist()], self.vocabulary, self.dropout, keys[again])
            for k, tokens in zip(again.tolist(), redone, strict=True):
                found[k] = tokens
        return [np.frombuffer(b"".join(found[end - size:end]), np.int32)
                for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]


_encoders: dict[tuple, Encoder] = {}


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text",
           dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Tokens of every whole text: ``(id, variant, tokens)``, one row per input row.

    ``variant`` is a hash of the id and the seed. Which merges a document skips follows
    from it, so take another seed for each pass over the data. An empty text has no tokens, a null
    text null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.xxhash64(F.col(id_col), F.lit(seed)).bitwiseAND((1 << 31) - 1).cast("int").alias("variant"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(_encode_rows(shared, dropout), "id long, variant int, tokens array<int>")


def _encode_rows(shared, dropout: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = (shared.value.name, dropout)
        if name not in _encoders:
            _encoders.clear()
            _encoders[name] = Encoder(shared.value, dropout)
        for batch in batches:
            for part in text_runs(batch.column(2), 1 << 20):
                rows = batch.slice(part.first_row, part.rows)
                tokens = _encoders[name].encode(rows.column(2).to_pylist(), rows.column(1).to_numpy())
                lengths = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(tokens)),
                                                 mask=rows.column(2).is_null())
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), lists],
                                                 names=["id", "variant", "tokens"])

    return run


def decode_tokens(tokens: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that tokens stand for."""
    return b"".join(map(vocabulary.texts.__getitem__, tokens.tolist()))[1:].decode()


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts of encoded rows: ``(id, text)``; null tokens give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode_tokens(x.values.to_numpy(), shared.value) if x.is_valid else None for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    return encoded.select("id", "tokens").mapInArrow(run, "id long, text string")
