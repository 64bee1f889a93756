"""Token counts of whole texts by a finite-state transducer.

A byte-level BPE tokenizer first cuts a text into words and then merges the
bytes of each word.  Here the second step is a deterministic transducer: each
transition reads one byte and carries the number of tokens by which the count
of the word read so far changes.  States are compiled when first reached.  A
state holds the last pieces at those positions that a longer piece could still
start from; their number is bounded by the longest piece, so the machine is
finite.

A word boundary puts the transducer back into its start state, so the counts
of words add up.  A run without boundary that is longer than a chunk is cut
into chunks; each gets a state map (entry state -> exit state and count), and
the maps are composed pairwise, as in a parallel prefix scan.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.merging import NeighbourRule, prefixes_of

#: The word pattern of byte-level BPE tokenizers.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK_BYTES = 4096
MAX_STATES = 150_000
MAX_STRETCHES = 500_000
#: Unicode white space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
STRETCH = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

#: What a chunk does to each state it may be entered in: (exit state, tokens).
StateMap = dict[int, tuple[int, int]]


def byte_alphabet() -> str:
    """The printable character that stands for each byte in the vocabulary: itself
    where it is printable in Latin-1, else the next one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in own else next(spare)) for b in range(256))


class CountingTransducer:
    START = 0

    def __init__(self, merges: list[tuple[str, str]], alphabet: str):
        ranks = {pair: i for i, pair in enumerate(merges)}
        self.pieces = {*alphabet, *(a + b for a, b in merges)}
        self.prefixes = prefixes_of(self.pieces)
        self.rule = NeighbourRule(lambda a, b: ranks.get((a, b)))
        self.forget()

    def forget(self) -> None:
        """Drop the compiled states; they are compiled again when needed."""
        # a state: for each place where a piece that is still open could have started,
        # longest first: the bytes since then, the piece before it, tokens against now
        self.states = [(("", None, 0),)]
        self.numbers = {self.states[0]: self.START}
        self.arcs: list[dict[str, tuple[int, int]]] = [{}]

    def compile(self, state: int, byte: str) -> tuple[int, int]:
        last, still_open = None, []
        for begun, before, tokens in self.states[state]:
            begun += byte
            if last is None and begun in self.pieces and self.rule.allows(before, begun):
                last, change = begun, tokens + 1
            if begun in self.prefixes:
                still_open.append((begun, before, tokens))
        reached = (*((begun, before, n - change) for begun, before, n in still_open), ("", last, 0))
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
            self.arcs.append({})
        arc = self.arcs[state][byte] = (number, change)
        return arc

    def run(self, state: int, chunk: str) -> tuple[int, int]:
        tokens = 0
        for byte in chunk:
            state, change = self.arcs[state].get(byte) or self.compile(state, byte)
            tokens += change
        return state, tokens

    def compose(self, first: StateMap, then: StateMap, chunk: str) -> StateMap:
        """The map of two neighbouring pieces of text. ``chunk`` is the text of the
        second: an entry state that its map lacks is run and added."""
        for middle, _ in first.values():
            if middle not in then:
                then[middle] = self.run(middle, chunk)
        return {entry: (then[middle][0], n + then[middle][1]) for entry, (middle, n) in first.items()}

    def count(self, word: str) -> int:
        """Tokens of one word, given in the byte alphabet."""
        if len(self.states) > MAX_STATES:
            self.forget()
        chunks = [word[i:i + CHUNK_BYTES] for i in range(0, len(word), CHUNK_BYTES)]
        maps: list[StateMap] = [{self.START: self.run(self.START, chunk)} for chunk in chunks]
        while len(maps) > 1:  # each step halves the number of maps
            pairs = range(0, len(maps) - 1, 2)
            joined = [self.compose(maps[i], maps[i + 1], chunks[i + 1]) for i in pairs]
            texts = [chunks[i] + chunks[i + 1] for i in pairs]
            rest = len(maps) % 2
            maps, chunks = joined + maps[-1:] * rest, texts + chunks[-1:] * rest
        return maps[0][self.START][1] if maps else 0


class TokenCounter(dict):
    """Counts the tokens of texts as the tokenizer file defines them.

    As a dictionary it remembers the counts of short stretches of text: white space
    and what follows up to the next white space.  The word pattern always cuts
    between two stretches.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in config["model"]["merges"]]
        self.alphabet = byte_alphabet()
        self.transducer = CountingTransducer(merges, self.alphabet)
        self.words = regex.compile(WORD_PATTERN)
        special = [re.escape(t["content"]) for t in config["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None

    def __missing__(self, stretch: str) -> int:
        if len(self) > MAX_STRETCHES:
            self.clear()
        n = sum(self.transducer.count(word.encode("utf-8").decode("latin-1").translate(self.alphabet))
                for word in self.words.findall(stretch))
        if len(stretch) < 64:
            self[stretch] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        # each special string between the parts is one token
        return len(parts) - 1 + sum(sum(map(self.__getitem__, STRETCH.findall(p))) for p in parts)


@lru_cache(maxsize=4)
def load_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of each text by the byte-level BPE tokenizer in the file ``tokenizer``."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = load_counter(tokenizer)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Size of every text: doc_id, n_bytes (UTF-8), n_tokens, over_limit.

    Whole texts are counted, without begin or end tokens.  A null or empty text
    has 0 bytes and 0 tokens.  Repeated rows are counted each; further columns of
    ``docs`` are left out.
    """
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        token_count(text, tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
