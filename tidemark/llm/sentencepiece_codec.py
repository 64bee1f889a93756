"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search reads a text once.  An automaton names the pieces that end at each
character, and one survivor is kept there: the last piece of the best segmentation
that ends at it, with a pointer to where that piece starts.  Only places within the
length of the longest piece matter from then on.  Once the pointers from all of
them lead to one common boundary, everything before it is final and given out.

For a BPE model, the best segmentation of a prefix is the one that merging gives.
It is found among the pieces that may follow the survivor at their start (see
``merging``), so the ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import regex
from ahocorasick import Automaton
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm.merging import NeighbourRule

SPACE = "▁"
MARKS = ".,;:!?"
MAX_WORDS = 500_000
MAX_NEIGHBOURS = 1000


class Follows(dict):
    """Whether one piece may follow each of the others met so far."""

    def __init__(self, rule: NeighbourRule, piece: str):
        super().__init__()
        self.rule, self.piece = rule, piece

    def __missing__(self, before: str | None) -> bool:
        if len(self) > MAX_NEIGHBOURS:
            self.clear()
        allowed = self[before] = self.rule.decide(before, self.piece)
        return allowed


class PieceCodec(dict):
    """Ids (little-endian 32-bit) of the words met so far, each with the spaces before it.
    If no piece of the model has letters and other characters, words are made of stretches
    of one or the other, remembered too.  No piece crosses the end of a stretch.  When
    full, the middle half is forgotten: the first words met are mostly the frequent ones,
    and the last ones suit the texts at hand."""

    def __init__(self, path: str):
        super().__init__()
        model = SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        special = {i for i in size if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in size if model.is_byte(i)}
        self.ids = {model.id_to_piece(i): i for i in size if i not in special and not model.is_byte(i)}
        self.packed = {piece: np.array([i], dtype="<i4").tobytes() for piece, i in self.ids.items()}
        self.unknown = model.unk_id()
        self.longest = max(map(len, self.ids))
        self.window = 4 * self.longest
        scores = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        rule = NeighbourRule(lambda a, b: scores.get(a + b))
        self.automaton = Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (piece, len(piece) - 1, Follows(rule, piece)))
        self.automaton.make_automaton()
        letter, other = r"[\p{L}\p{M}]", rf"[^\p{{L}}\p{{M}}{SPACE}\n]"
        if any(regex.search(f"[^{SPACE}]{SPACE}|\n.|.\n", piece, regex.S) for piece in self.ids):
            raise ValueError("pieces that cross the end of a word are not supported")
        self.mixed = mixed = any(regex.search(f"{letter}{other}|{other}{letter}", piece) for piece in self.ids)
        word = f"[^{SPACE}\n]+" if mixed else f"(?:{letter}+|{other}+)"
        self.words = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.stretches = regex.compile(f"{SPACE}*{word}|{SPACE}+|\n")
        self.surface = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.surface |= {i: bytes([b]) for b, i in self.bytes.items()}
        self.surface |= {i: b"" for i in special} | {self.unknown: " ⁇ ".encode()}

    def pack_bytes(self, character: str) -> bytes:
        """A character outside the vocabulary is given by its bytes."""
        ids = [self.bytes.get(b, self.unknown) for b in character.encode("utf-8", "replace")]
        return np.array(ids, dtype="<i4").tobytes()

    def cut(self, word: str) -> list[str]:
        """Pieces of a text that fits into one window: the same search without final boundaries."""
        last = [None, *word]
        settled = -1
        for end, (piece, back, follows) in self.automaton.iter(word):
            if end > settled and follows[last[end - back]]:
                last[end + 1], settled = piece, end
        return self.path(last, len(word))

    def stream(self, text: str) -> Iterator[str]:
        """Pieces of a text, given out as soon as they are final."""
        last: list[str | None] = [None]  # the survivor's last piece at each place since the final boundary
        final = 0
        for at in range(0, len(text), self.window):
            part = text[at:at + self.window]
            last += part  # a character outside the vocabulary stands for itself
            begun = max(0, at - self.longest + 1)  # pieces of the new places may start here
            settled, shift = at - begun - 1, final - begun
            for end, (piece, back, follows) in self.automaton.iter(text[begun:at] + part):
                # at each place, longer pieces come first
                if end > settled and follows[last[end - back - shift]]:
                    last[end + 1 - shift], settled = piece, end
            if at + self.window < len(text):
                live = set(range(max(0, len(last) - self.longest), len(last)))
                while len(live) > 1:  # follow the pointers until they meet
                    place = max(live)
                    live.remove(place)
                    live.add(place - len(last[place]))
                if boundary := live.pop():
                    yield from self.path(last, boundary)
                    last, final = last[boundary:], final + boundary
        yield from self.path(last, len(last) - 1)

    @staticmethod
    def path(last: list[str | None], end: int) -> list[str]:
        pieces = []
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def __missing__(self, word: str) -> bytes:
        if len(self) > MAX_WORDS:
            for old in list(islice(self, MAX_WORDS // 4, MAX_WORDS * 3 // 4)):
                del self[old]
        letters = word if self.mixed else word.rstrip(MARKS)
        if letters.lstrip(SPACE).isalpha():  # the usual word needs no pattern
            stretches = [letters, word[len(letters):]] if len(letters) < len(word) else [word]
        else:
            stretches = self.stretches.findall(word)
        if len(stretches) > 1:
            ids = b"".join(map(self.__getitem__, stretches))
        else:
            pieces = self.cut(word) if len(word) <= self.window else self.stream(word)
            ids = b"".join([self.packed.get(piece) or self.pack_bytes(piece) for piece in pieces])
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        return np.frombuffer(b"".join(map(self.__getitem__, self.words.findall(marked))), dtype="<i4")

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.surface.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def load_codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_pieces(text: Column, model: str) -> Column:
    """Ids of each whole text by the SentencePiece BPE model in the file ``model``,
    without begin or end ids. An empty text has none; null stays null."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        codec = load_codec(model)
        return pd.Series([None if t is None else codec.encode(t) for t in texts], dtype=object)

    return encode(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """The text of each list of ids; null stays null. The space sign U+2581 in the
    encoded text comes back as a space, as the format doesn't tell them apart."""

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        codec = load_codec(model)
        return pd.Series([None if x is None else codec.decode(x.tolist()) for x in lists], dtype=object)

    return decode(ids)
