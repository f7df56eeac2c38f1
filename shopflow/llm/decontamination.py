"""Find and cut passages of test items in training texts.

The words of a block of items go into one suffix automaton, which recognises every word sequence
that occurs in an item. Streaming a document through it gives, at each word, the longest match that
ends there. Where the match covers a whole window of an item, the window's words are hit.

Each Python worker builds the automata once and keeps them for all its texts, up to `KEPT_BLOCKS`.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import boxed, text_length, unboxed

WINDOW_WORDS = 10
MAX_COVERAGE = 0.5
#: Items are matched in blocks of so many words, which bounds the size of one automaton.
BLOCK_WORDS = 50_000
#: A worker holds the automata of so many blocks at a time, about 40 MB each. With more blocks it matches
#: each batch of texts in turns, and builds the automata again for each.
KEPT_BLOCKS = 10

_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
#: Lower-cases ASCII letters and blanks all other ASCII characters but digits.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)


def item_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for null."""
    return text.encode("utf-8", "replace").translate(_TO_WORDS).split() if text else []


class PassageIndex:
    """Suffix automaton over the word sequences of items, with the windows that end in each state.

    An item's windows are its runs of `window` words; a shorter item is one window.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        items = [(name, words) for name, words in items if words]
        self.words = {w: i for i, w in enumerate(sorted({w for _, ws in items for w in ws}))}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shortest = min((min(window, len(ws)) for _, ws in items), default=window)
        coded = [(name, [self.words[w] for w in ws]) for name, ws in items]
        for _, word_ids in coded:
            last = 0
            for w in word_ids:
                last = self._extend(last, w)
        windows: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for name, word_ids in coded:
            size = min(window, len(word_ids))
            for end, state, matched in self.follow(word_ids):
                if matched >= size and end + 1 >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    windows[state][size].add(name)
        # A state also ends the windows of all shorter contexts along its links.
        self.ends: list[list[tuple[int, frozenset[str]]]] = [[] for _ in self.step]
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            own = [(size, frozenset(names)) for size, names in windows.get(state, {}).items()]
            self.ends[state] = own + self.ends[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        seen = self.step[last].get(word)
        if seen is not None and self.length[seen] == self.length[last] + 1:
            return seen
        if seen is not None:
            return self._split(last, word, seen)
        new = self._state(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last != -1:
            at = self.step[last][word]
            fits = self.length[at] == self.length[last] + 1
            self.link[new] = at if fits else self._split(last, word, at)
        return new

    def _split(self, last: int, word: int, at: int) -> int:
        """Give the shorter contexts of state `at` a state of their own."""
        part = self._state(self.length[last] + 1, dict(self.step[at]), self.link[at])
        self.link[at] = part
        while last != -1 and self.step[last].get(word) == at:
            self.step[last][word] = part
            last = self.link[last]
        return part

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.step) - 1

    def follow(self, word_ids: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Position, state and length of the longest match that ends at each word."""
        state = matched = 0
        for i, w in enumerate(word_ids):
            while state and w not in self.step[state]:
                state = self.link[state]
                matched = self.length[state]
            if w in self.step[state]:
                state = self.step[state][w]
                matched += 1
            yield i, state, matched

    def search(self, words: list[bytes]) -> tuple[list[int], set[str]]:
        """Hit spans as a flat list start, end, start, end..., and the items that hit."""
        get = self.words.get
        ids = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        # Words outside the items end every match, so only the runs between them are walked.
        breaks = np.concatenate([[-1], np.flatnonzero(ids < 0), [len(ids)]])
        runs = np.flatnonzero(np.diff(breaks) > self.shortest)
        spans: list[int] = []
        names: set[str] = set()
        for run in runs:
            first = int(breaks[run]) + 1
            for i, state, matched in self.follow(ids[first:breaks[run + 1]].tolist()):
                fits = [(size, items) for size, items in self.ends[state] if size <= matched]
                if fits:
                    start, end = first + i + 1 - max(fits)[0], first + i + 1
                    while spans and spans[-1] >= start:
                        end, start = max(end, spans.pop()), min(start, spans.pop())
                    spans += [start, end]
                    names.update(*(items for _, items in fits))
        return spans, names


def _cut(text: str, spans: list[int]) -> str:
    """The text without the words of the spans and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in zip(spans[::2], spans[1::2]):
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


@lru_cache(maxsize=1)
def _indexes(blocks: tuple[tuple[tuple[str, str], ...], ...], window: int) -> list[PassageIndex]:
    """One index a block. The last ones are kept between the batches and tasks of a worker."""
    return [PassageIndex(((name, item_words(text)) for name, text in block), window) for block in blocks]


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Spans of several blocks as one flat list, in which none touch."""
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def _matcher(items: DataFrame, window: int, with_text: bool):
    """Finds the passages of all items in a text as it came."""
    blocks = tuple(_blocks(items)) or ((),)
    turns = [blocks[i:i + KEPT_BLOCKS] for i in range(0, len(blocks), KEPT_BLOCKS)]
    schema = "n_words long, n_hit long, " + (
        "kept string" if with_text else "starts array<int>, ends array<int>, items array<string>")

    @F.pandas_udf(schema)
    def match(texts: pd.Series) -> pd.DataFrame:
        sizes = [0] * len(texts)
        found: list[list[tuple[int, int]]] = [[] for _ in sizes]
        names: list[set[str]] = [set() for _ in sizes]
        for turn in turns:
            indexes = _indexes(turn, window)
            for i, text in enumerate(texts):
                words = item_words(text)
                sizes[i] = len(words)
                for index in indexes:
                    spans, hit = index.search(words)
                    found[i] += zip(spans[::2], spans[1::2])
                    names[i] |= hit
        rows = []
        for text, size, own, hit in zip(texts, sizes, found, names):
            spans = _merged(own)
            row = (size, sum(spans[1::2]) - sum(spans[::2]))
            rows.append(row + ((_cut(text, spans) if spans else text,) if with_text else
                               (spans[::2], spans[1::2], sorted(hit))))
        columns = ["kept"] if with_text else ["starts", "ends", "items"]
        return pd.DataFrame(rows, columns=["n_words", "n_hit", *columns])

    return match


def _blocks(items: DataFrame) -> Iterator[tuple[tuple[str, str], ...]]:
    """Ids and texts of the items in blocks of about `BLOCK_WORDS` words."""
    block, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((str(item_id), text or ""))
        size += len(item_words(text))
        if size >= BLOCK_WORDS:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                  text: str = "text") -> DataFrame:
    """`docs` plus a struct `leak`: n_words, n_hit, spans of hit words, and the ids of the items.

    `items` has item_id and text. A null or empty text has no words and no hits. Every row of
    `docs` stays, and needs no key.
    """
    out = docs.select(*(docs[c] for c in docs.columns),
                      _matcher(items, window, False)(F.col(text)).alias("_leak"))
    found = out["_leak"]
    return out.select(*(out[c] for c in docs.columns), F.struct(
        found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.arrays_zip(found["starts"], found["ends"]).alias("spans"),
        found["items"].alias("items")).alias("leak"))


def cut_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                 max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Documents without the passages they share with `items`, with their columns as they came.

    A document of which more than `max_coverage` is test material goes altogether. Texts without a
    hit stay as they are, null included. `n_chars`, where there is one, follows the text.
    """
    found = boxed(docs, "text").withColumn(
        "_leak", _matcher(items, window, True)(F.col("text")))
    out = found.where(F.col("_leak.n_hit") <= max_coverage * F.col("_leak.n_words")).select(
        F.col("_leak.kept").alias("text"), "_rest", F.col("_leak.n_hit").alias("_hit"))
    return unboxed(out, docs.columns, ("text",),
                   **text_length(F.col("text"), F.col("_hit") > 0, docs))
