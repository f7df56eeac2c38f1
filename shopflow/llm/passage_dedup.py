"""Remove every byte that lies in a long string which already occurred earlier in the corpus.

A suffix array finds such strings as neighbours with a long common prefix. Sorting every suffix
moves many times the corpus, so only a sample of positions is sorted and named first, and the other
suffixes are merged in where the names leave the answer open:

1. Every window of `SPAN` bytes picks the position in it whose next `SEED` bytes hash lowest. Equal
   windows pick the same place, so the sample covers every pair of equal strings, as a difference
   cover does, with one position in about 35.
2. Sampled positions are sorted by their string and by the text around it. Where the surroundings
   are the same too, all but the earliest are repeats. A string with one occurrence ends here.
3. Where a sampled string has several surroundings, all suffixes near it are sorted by their first
   `SPAN` bytes, and those that equal an earlier neighbour are repeats.

Strings are compared by 64-bit hashes. A passage that very many documents share is spread over tasks:
each task settles repeats among its own places first, and where it finds a string in many
surroundings it sends one note under the string's name instead of all the places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.common import saved, shuffle_partitions
from shopflow.llm.packed import gather, scatter

SPAN = 100
SEED = 32
_PICKS = SPAN - SEED + 1
#: Bytes hashed at once, at most 2**20; a longer text goes through in overlapping pieces.
_CHUNK = 1 << 19
#: Sampled positions a task collects before it sends them on.
_HELD = 400_000
#: Strings with more surroundings than this are spread by the hash of each suffix.
_SPREAD = 2000
#: So many surroundings of one string in one task's places make it one to spread at once.
_BUSY = 64
_NO_ID = (1 << 63) - 1

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256).astype(np.uint64)

PLACES = np.dtype([("name", "u8"), ("around", "u8"), ("doc", "i8"), ("hash", "i8"), ("start", "i4"), ("n", "u1")])
SUFFIXES = np.dtype([("name", "u8"), ("doc", "i8"), ("hash", "i8"), ("start", "i4")])
_SPANS = "doc long, hash long, start int, n int, route int"


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _A
    return h ^ (h >> np.uint64(29))


def _seeds(data: np.ndarray) -> np.ndarray:
    """Hash of the `SEED` bytes at each position, by joining halves."""
    h, size = _BYTES[data], 1
    while size < SEED:
        h = h[:-size] * _A + (h[size:] ^ (h[size:] >> np.uint64(31))) * _B
        size *= 2
    return _mix(h)


def _windows(seeds: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of the `SPAN` bytes at the given positions, from the seeds that cover them."""
    h = seeds[at]
    for step in (SEED, 2 * SEED, SPAN - SEED):
        h = _mix(h * _B + seeds[at + step])
    return h


def _places(data: np.ndarray, docs: np.ndarray, starts: np.ndarray, ends: np.ndarray,
            offsets: np.ndarray) -> np.ndarray:
    """Sampled places of texts that lie in `data` at starts..ends; offsets: of `data` in each text."""
    if len(data) < SPAN:
        return np.empty(0, PLACES)
    seeds = _seeds(data)
    # The position in the low bits makes the leftmost of equal hashes the lowest.
    low = (seeds & ~np.uint64(0xFFFFF)) | np.arange(len(seeds), dtype=np.uint64)
    size = 1
    while size * 2 <= _PICKS:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = _PICKS - size
    low = np.minimum(low[:len(low) - rest], low[rest:])
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.maximum(starts, ends - SPAN + 1), -1)
    at = np.flatnonzero(np.cumsum(edges)[:len(low)] > 0)
    if not len(at):
        return np.empty(0, PLACES)
    picked = (low[at] & np.uint64(0xFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(picked) != 0) | (np.diff(at) != 1)]))
    first, last = at[new], at[np.append(new[1:], len(at)) - 1]
    text = np.searchsorted(starts, first, side="right") - 1
    out = np.empty(len(new), PLACES)
    out["name"], out["n"] = seeds[picked[new]], last - first + 1
    around = _mix(_windows(seeds, first) * _A + _windows(seeds, last) + out["n"])
    out["around"] = np.maximum(around, np.uint64(1))  # zero marks settled repeats
    out["doc"], out["hash"] = docs[text].T
    out["start"] = first - starts[text] + offsets[text]
    return out


def _text_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Bytes of several texts in a row, with the id, place and offset of each."""
    held, size = [], 0
    docs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
    for doc, text in zip(docs, batch.column(2).cast(pa.large_binary())):
        view = text.as_buffer()
        view = np.frombuffer(view, np.uint8) if view is not None and view.size else ()
        for offset in range(0, max(1, len(view) - SPAN + 1), _CHUNK):
            piece = view[offset:offset + _CHUNK + SPAN - 1]
            if len(piece) < SPAN:
                continue
            if held and size + len(piece) > _CHUNK:
                yield _joined(held)
                held, size = [], 0
            held.append((doc, offset, piece))
            size += len(piece)
    if held:
        yield _joined(held)


def _joined(held: list[tuple]) -> tuple:
    ends = np.cumsum([len(p) for _, _, p in held])
    starts = np.concatenate([[0], ends[:-1]])
    docs, offsets = (np.array([h[i] for h in held], np.int64) for i in (0, 1))
    return np.concatenate([p for _, _, p in held]), docs, starts, ends, offsets


def _by_place(records: np.ndarray) -> np.ndarray:
    return np.lexsort([records["start"], records["hash"], records["doc"]])


def _later(records: np.ndarray, fields: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The order by `fields` and place, and which records in it follow an equal one elsewhere."""
    order = np.lexsort([*(records[f] for f in ("start", "hash", "doc")),
                        *(records[f] for f in reversed(fields))])
    records = records[order]
    new = np.ones(len(records), bool)
    if len(records):
        new[1:] = np.any([records[f][1:] != records[f][:-1] for f in fields], axis=0)
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = np.any([records[f] != records[f][first] for f in ("doc", "hash", "start")], axis=0)
    return order, later


def _names(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of places sorted by name: which ones begin a name, and the number of each one's name."""
    new = np.ones(len(places), bool)
    new[1:] = places["name"][1:] != places["name"][:-1]
    return new, np.cumsum(new) - 1


def _sample(buckets: int):
    """Sampled places of the texts, less those that a task can settle among its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held, size = [], 0

        def send() -> tuple:
            places = np.concatenate(held)
            order, later = _later(places, ["name", "around"])
            places = places[order]
            new, group = _names(places)
            busy = (np.bincount(group, weights=~later) > _BUSY)[group]
            notes = places[new & busy]
            notes["n"] = 0
            # What is settled here travels by its document: repeats as name 0, places to spread as 1.
            places["name"][busy], places["around"][busy] = 1, 0
            places["name"][later], places["around"][later] = 0, 0
            places = np.concatenate([places[_by_place(places)], notes])
            by = np.where(places["around"] == 0, _mix((places["doc"] ^ places["hash"]).astype("u8")), places["name"])
            return places, (by % np.uint64(buckets)).astype(np.int64)

        for batch in batches:
            for piece in _text_pieces(batch):
                held.append(_places(*piece))
                size += len(held[-1])
                if size >= _HELD:
                    yield send()
                    held, size = [], 0
        if size:
            yield send()

    return run


def _settle_places(buckets: int):
    """Repeats (route -1) and places with open suffixes (route: bucket, or -2 to spread them)."""

    def run(places: np.ndarray) -> dict:
        settled, named = places[places["around"] == 0], places[places["around"] != 0]
        order, later = _later(named, ["name", "around"])
        named = named[order]
        _, group = _names(named)
        own = np.bincount(group, weights=~later)[group]
        spread = (own > _SPREAD) | (np.bincount(group, weights=named["n"] == 0) > 0)[group]
        route = np.where(spread, -2, (named["name"] % np.uint64(buckets)).astype(np.int64))
        keep = (later | spread | (own > 1)) & (named["n"] > 0)
        return {
            "doc": np.concatenate([settled["doc"], named["doc"][keep]]),
            "hash": np.concatenate([settled["hash"], named["hash"][keep]]),
            "start": np.concatenate([settled["start"], named["start"][keep]]),
            "n": np.concatenate([settled["n"], named["n"][keep]]).astype(np.int32),
            "route": np.concatenate([np.where(settled["name"] == 0, -1, -2),
                                     np.where(later, -1, route)[keep]]).astype(np.int32),
        }

    return run


def _suffixes(buckets: int):
    """The open suffixes of each text, named by their first `SPAN` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            held, size = [], 0
            docs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            rows = zip(docs, batch.column(2).cast(pa.large_binary()), batch.column(3))
            for doc, text, spans in rows:
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.empty(0)
                spans = spans.values
                for start, n, route in zip(*(spans.field(i).to_numpy() for i in range(3))):
                    piece = data[start:start + n + SPAN - 1]
                    if len(piece) < SPAN:
                        continue
                    held.append((doc, start, route, piece))
                    size += len(piece)
                    if size > _CHUNK:
                        yield _named(held, buckets)
                        held, size = [], 0
            if held:
                yield _named(held, buckets)

    return run


def _named(held: list[tuple], buckets: int) -> tuple:
    lengths = np.array([len(p) for *_, p in held]) - SPAN + 1
    begin = np.cumsum([0] + [len(p) for *_, p in held[:-1]])
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    docs, starts, routes = (np.repeat(np.array([h[i] for h in held], np.int64), lengths, axis=0)
                            for i in range(3))
    out = np.empty(len(within), SUFFIXES)
    out["name"] = _windows(_seeds(np.concatenate([p for *_, p in held])),
                           np.repeat(begin, lengths) + within)
    out["doc"], out["hash"] = docs.T
    out["start"] = starts + within
    order, found = _later(out, ["name"])
    later = np.empty(len(out), bool)
    later[order] = found
    # A repeat found here travels by its document, as name 0. Text order compresses best.
    out["name"][later] = 0
    by = np.where(later, _mix((out["doc"] ^ out["hash"]).astype("u8")), out["name"])
    return out, np.where(later | (routes == -2), (by % np.uint64(buckets)).astype(np.int64), routes)


def _settle_suffixes(suffixes: np.ndarray) -> dict:
    """Runs of suffixes that start like an earlier one."""
    order, later = _later(suffixes, ["name"])
    suffixes = suffixes[order]
    found = suffixes[later | (suffixes["name"] == 0)]
    found = found[_by_place(found)]
    new = np.ones(len(found), bool)
    new[1:] = ((np.diff(found["doc"]) != 0) | (np.diff(found["hash"]) != 0)
               | (np.diff(found["start"]) > 1))
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(found))[:len(at)] - 1
    return {"doc": found["doc"][at], "hash": found["hash"][at], "start": found["start"][at],
            "n": (found["start"][last] - found["start"][at] + 1).astype(np.int32),
            "route": np.full(len(at), -1, np.int32)}


def _texts(docs: DataFrame) -> DataFrame:
    """Texts under their doc_id and a hash that tells those apart which share one or have none."""
    return docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"),
                       F.xxhash64("text").alias("hash"), "text")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc, hash, start, n): from each of the n bytes at `start`, `SPAN` bytes repeat an earlier string.

    `docs` has doc_id and text. Rows without a doc_id come last, and rows that share both
    count as one. A string is earlier if its doc_id is smaller, or in the same document if it starts earlier.
    """
    buckets = 4 * shuffle_partitions(docs.sparkSession)
    texts = _texts(docs)
    places = gather(scatter(texts, _sample(buckets)), PLACES, _settle_places(buckets), _SPANS)
    found = saved(places)
    open_spans = found.where("route <> -1").groupBy("doc", "hash").agg(
        F.collect_list(F.struct("start", "n", "route")).alias("spans"))
    suffixes = scatter(texts.join(open_spans, ["doc", "hash"]).select("doc", "hash", "text", "spans"),
                       _suffixes(buckets))
    merged = gather(suffixes, SUFFIXES, _settle_suffixes, _SPANS)
    return found.where("route = -1").unionByName(merged).drop("route")


def _cut(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
    rows = []
    for text, start, n in zip(texts, starts, lengths):
        data = (text or "").encode("utf-8", "replace")
        if start is None or not len(start):
            rows.append((len(data), 0, 0, data))
            continue
        edges = np.zeros(len(data) + 1, np.int32)
        np.add.at(edges, np.minimum(start, len(data)), 1)
        np.add.at(edges, np.minimum(start + n + SPAN - 1, len(data)), -1)
        gone = np.cumsum(edges[:-1]) > 0
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        rows.append((len(data), int(gone.sum()), runs,
                     np.frombuffer(data, np.uint8)[~gone].tobytes()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """`doc_id` and a struct `cut` for every row: n_bytes, n_removed, n_spans and the `kept` bytes.

    A null text is an empty one. Where a span begins or ends inside a character, so do the bytes.
    """
    spans = repeated_spans(docs).groupBy("doc", "hash").agg(
        F.collect_list(F.struct("start", "n")).alias("spans"))
    # The same texts by the same key as in `repeated_spans`, so one shuffle of them serves both.
    out = _texts(docs).join(spans, ["doc", "hash"], "left")
    cut = F.pandas_udf(_cut, "n_bytes long, n_removed long, n_spans long, kept binary")
    return out.select(F.nullif("doc", F.lit(_NO_ID)).alias("doc_id"), cut("text", "spans.start", "spans.n").alias("cut"))
