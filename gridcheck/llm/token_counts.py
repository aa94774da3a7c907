"""Token counts of whole texts by merging the symbols of many words at once.

The distinct words of a batch of texts lie in one ragged array of symbols. In each
round every word finds the lowest-ranked pair among its symbols, and all words
apply theirs together. Words without a pair left drop out; the symbols that they
still have are their tokens. A text's count is the sum over its words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcheck.llm.workers import ship_library

NO_PAIR = np.iinfo(np.int64).max
_DARK = re.compile(r"(?:\S|[\x1c-\x1f])+")  # a run without Unicode white space
KNOWN_WORDS = 200_000  # words whose counts a worker keeps from batch to batch
TEXTS = 500  # texts whose words are merged together


class Merges:
    """The ranked pairs of a byte-pair vocabulary as sorted arrays."""

    def __init__(self, ids: dict[str, int], pairs: list[list[str]]):
        left, right, made = (np.array(x, np.int64) for x in zip(*[(ids[a], ids[b], ids[a + b]) for a, b in pairs]))
        rank = np.arange(len(pairs))
        first = np.full(max(ids.values()) + 1, -1)
        first[made] = rank
        if (np.maximum(first[left], first[right]) >= rank).any() or len(np.unique(made)) < len(made):
            raise ValueError("a pair is ranked before its own parts are made")
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.order, self.made = keys[order], order, made

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours, or ``NO_PAIR``."""
        keys = left << 32 | right
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.order[place], NO_PAIR)


def surviving_symbols(symbols: np.ndarray, sizes: np.ndarray, merges: Merges) -> np.ndarray:
    """How many symbols each sequence has left once no pair in it can be merged.

    ``symbols`` holds the sequences one after the other; each has at least one
    symbol. Of overlapping equal pairs, as in ``aaa``, the first is merged.
    """
    counts, alive = sizes.copy(), np.arange(len(sizes))
    symbols = symbols.astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    rank = np.full(len(symbols), NO_PAIR)
    rank[:-1] = merges.ranks(symbols[:-1], symbols[1:])
    rank[starts[1:] - 1] = NO_PAIR
    while len(alive):
        lowest = np.minimum.reduceat(rank, starts)
        sizes = np.diff(starts, append=len(symbols))
        counts[alive] = sizes
        going = lowest != NO_PAIR
        if not going.all():
            inside = np.repeat(going, sizes)
            symbols, rank = symbols[inside], rank[inside]
            alive, lowest, sizes = alive[going], lowest[going], sizes[going]
            starts = np.cumsum(sizes) - sizes
            if not len(alive):
                break
        hit = np.flatnonzero(rank == np.repeat(lowest, sizes))
        run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
        hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))) % 2 == 0]
        symbols[hit] = merges.made[rank[hit]]
        last = np.zeros(len(symbols), bool)
        last[starts[1:] - 1] = last[-1] = True
        last[hit] |= last[hit + 1]
        stays = np.ones(len(symbols), bool)
        stays[hit + 1] = False
        place = np.cumsum(stays) - 1
        symbols, rank, last = symbols[stays], rank[stays], last[stays]
        starts = place[starts]
        changed = np.concatenate([place[hit], np.maximum(place[hit] - 1, 0)])
        rank[changed] = NO_PAIR
        changed = changed[~last[changed]]
        rank[changed] = merges.ranks(symbols[changed], symbols[changed + 1])
    return counts


class WordCounter:
    """Counts the tokens of texts under a byte-level tokenizer that drops white space."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as content:
            rules = json.load(content)
        self.tokenizer, ids = Tokenizer.from_file(file), rules["model"]["vocab"]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in rules["model"]["merges"]]
        self.merges, suffix = Merges(ids, pairs), rules["model"].get("end_of_word_suffix") or ""
        special = "|".join(re.escape(x["content"]) for x in rules["added_tokens"]) or r"(?!)"
        self.special, self.odd = re.compile(special), re.compile(rf"\s|{special}")
        if self.cut(self.tokenizer.normalizer.normalize_str("Ab cd")) != ["ab", "cd"]:
            raise ValueError("the tokenizer must lower-case, drop white space and keep letters together")
        # The symbols of all bytes: inside a word, and at its end. Printable bytes stand for
        # themselves, the others for the characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [x for x in range(256) if x not in shown]
        symbol = {x: chr(x) for x in shown} | {x: chr(256 + k) for k, x in enumerate(hidden)}
        self.inside = np.array([ids[symbol[x]] for x in range(256)])
        self.final = np.array([ids[symbol[x] + suffix] for x in range(256)])
        self.known: dict[str, int] = {"": 0}

    def cut(self, text: str) -> list[str]:
        """The pieces of a normal text that no token crosses, one character per byte."""
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def count_words(self, text: str, sizes: np.ndarray) -> np.ndarray:
        """Tokens of each word of a normal text with single spaces; ``sizes`` are the bytes of its pieces."""
        data = np.frombuffer(text.encode(), np.uint8)
        space = data == 32
        word = np.cumsum(space)[~space]
        data, ends = data[~space], np.cumsum(sizes)
        symbols = self.inside[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        return np.bincount(word[ends - 1], surviving_symbols(symbols, sizes, self.merges), int(space.sum()) + 1)

    def count_normal(self, words: list[str]) -> list[int]:
        """Tokens of words that hold neither white space nor the string of a special token."""
        text = self.tokenizer.normalizer.normalize_str(" ".join(words))
        sizes = np.fromiter(map(len, self.cut(text)), np.int64)
        return self.count_words(text, sizes).astype(int).tolist() if words else []

    def learn(self, words: set[str]) -> None:
        """Counts new words, those of plain letters without cutting them first."""
        plain = [word for word in words if word.isascii() and word.isalpha()]
        if plain:
            counts = self.count_words(" ".join(plain).lower(), np.fromiter(map(len, plain), np.int64))
            self.known.update(zip(plain, counts.astype(int).tolist(), strict=True))
        rest = list(words.difference(plain))
        odd = [word for word in rest if self.odd.search(word)] if self.odd.search("".join(rest)) else []
        rest = list(set(rest).difference(odd)) if odd else rest
        self.known.update(zip(rest, self.count_normal(rest), strict=True))
        for word in odd:  # strings of special tokens are one token each, white space parts a word
            parts = [x for own in self.special.split(word) for x in _DARK.findall(own)]
            self.known[word] = len(self.special.findall(word)) + sum(self.count_normal(parts))

    def count(self, texts: Iterable[str]) -> list[int]:
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {"": 0}
        self.learn(set().union(*cut).difference(self.known))
        return [sum(map(self.known.__getitem__, words)) for words in cut]


_COUNTERS: dict[str, WordCounter] = {}


def _counter(file: str) -> WordCounter:
    """One counter per Python worker, kept from task to task."""
    if file not in _COUNTERS:
        _COUNTERS[file] = WordCounter(file)
    return _COUNTERS[file]


def _token_count(tokenizer_file: str, text: str) -> Column:
    """The number of tokens of a text column.

    No begin, end or padding is counted; strings of special tokens inside a text
    count as one token each. A null or empty text has none.
    """

    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(tokenizer_file)
        for column in columns:
            column = column.fill_null("")
            parts = [counter.count(column.slice(at, TEXTS).to_pylist()) for at in range(0, len(column), TEXTS)]
            yield pa.array([x for part in parts for x in part], pa.int64())

    count.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(count, "long")(F.col(text))


def with_token_counts(documents: DataFrame, tokenizer_file: str, limit: int = 2048, text: str = "text") -> DataFrame:
    """Adds ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    Columns of these names are replaced; all others stay. A null text counts as empty.
    Repeated rows each give one row. ``tokenizer_file`` is a byte-level tokenizer that
    lower-cases and drops white space, readable on every worker.
    """
    ship_library(documents.sparkSession)
    return documents.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
            "n_tokens": _token_count(tokenizer_file, text),
        }
    ).withColumn("over_limit", F.col("n_tokens") > limit)
