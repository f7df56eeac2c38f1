"""Drop lines that an earlier document has in the same or almost the same words.

Lines of `WORDS` words or more are compared word by word, so that a replaced word is one edit however
long it is, and shorter ones by character. Longer lines may differ in more words.

Two lines within k edits share at least one of k + 1 segments unchanged, at nearly the same place.
Each distinct line is therefore filed under its segments, and looks up its own substrings there,
for every length from its own down to k less. Lines that meet are verified by edit distance.
The segments to look up grow with the cube of k, so k grows with the cube root of the length, and the
index with the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.common import boxed, saved, shuffle_partitions, text_length, text_words, unboxed
from shopflow.llm.packed import gather, scatter

#: Edits between similar lines; more in a line of over 27 * GROWTH words.
MAX_EDITS = 2
GROWTH = 8
#: Shorter lines are compared by character.
WORDS = 12
#: Shorter lines, such as headings and list items, go only if an earlier one is equal.
MIN_CHARS = 40
#: Lines under one segment are compared in pieces of about so many.
PIECE = 500

#: Half a hash is enough within a bucket: lines that meet by chance do not pass the comparison.
_KEYS = np.dtype([("key", "u4"), ("line", "i8"), ("probe", "u1")])
_HELD = 400_000
_NO_ID = (1 << 63) - 1


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether at most `most` edits turn one line into the other.

    Holds a diagonal band of the distance table in the bits of one 64-bit word per character.
    """
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > most:
        return False
    if a == b:
        return True
    if len(a) <= most:
        return len(b) <= most or _plain_distance(a, b) <= most
    word = (1 << 64) - 1
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    up, down, distance = word ^ ((1 << (63 - most)) - 1), 0, most
    last_row = 1 << 62
    for j, c in enumerate(b):
        shift = j + most - 63
        here = places.get(c, 0)
        match = (here >> shift if shift > 0 else here << -shift) & word
        equal = ((((match & up) + up) ^ up) | match | down) & word
        right, left = (down | ~(equal | up)) & word, equal & up
        if j < len(a) - most:
            distance += not equal >> 63
        else:
            distance += bool(right & last_row) - bool(left & last_row)
            last_row >>= 1
        if distance > 3 * most:
            return False
        up, down = (left | ~((equal >> 1) | right)) & word, (equal >> 1) & right
    return distance <= most


def _plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def allowed_edits(words: int, edits: int) -> int:
    """Edits between lines of which the shorter has so many words; at most what a 64-bit band holds."""
    return min(30, max(edits, int((words / GROWTH) ** (1 / 3) + 1e-9)))


def _as_text(words: list[str], names: dict[str, str]) -> str:
    """One character for each word."""
    return "".join([names.get(w) or names.setdefault(w, chr(
        0x10000 + xxhash.xxh32_intdigest(w.encode("utf-8", "replace")) % 0xF0000)) for w in words])


def segment_keys(line: str, names: dict[str, str], edits: int) -> Iterator[tuple[int, int]]:
    """Hashes under which a line is filed (0), and others that it looks up (1).

    `names` remembers the characters that stand for words.
    """
    words = line.split()
    if len(words) >= WORDS:
        yield from _segments(_as_text(words, names), lambda n: allowed_edits(n, edits), WORDS, 1)
    if len(words) < WORDS + edits:
        yield from _segments(line, lambda _: edits, edits + 1, 0)


def _segments(line: str, allowed: Callable[[int], int], shortest: int, kind: int) -> Iterator[tuple[int, int]]:
    for size in range(max(len(line) - allowed(len(line)), shortest), len(line) + 1):
        edits, more = allowed(size), len(line) - size
        parts = edits + 1
        if more > edits:
            continue
        for i in range(parts):
            start, end = size * i // parts, size * (i + 1) // parts
            if not more:
                yield _key(size, kind, i, line[start:end]), 0
            # Edits before the segment shift it by as many places at most, and so do those after.
            low = max(0, start - i, start + more - (edits - i))
            high = min(len(line) - (end - start), start + i, start + more + (edits - i))
            for at in range(low, high + 1):
                if more or at != start:
                    yield _key(size, kind, i, line[at:at + end - start]), 1


def _key(size: int, kind: int, i: int, part: str) -> int:
    return xxhash.xxh64_intdigest(part.encode("utf-8", "replace"), (2 * size + kind) * 64 + i)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _file(buckets: int, edits: int, min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        keys, lines, probes, seen, names = [], [], [], set(), {}

        def send() -> tuple:
            out, whole = np.empty(len(keys), _KEYS), np.array(keys, np.uint64)
            out["key"], out["line"], out["probe"] = whole >> np.uint64(32), lines, probes
            return out, ((whole & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int64)

        for batch in batches:
            for text in batch.column(0):
                for line in (text.as_py() or "").split("\n"):
                    if len(line) < min_chars:
                        continue
                    name = xxhash.xxh64_intdigest(line.encode("utf-8", "replace"), 42)
                    if name in seen:
                        continue
                    seen.add(name)
                    for key, probe in segment_keys(line, names, edits):
                        keys.append(key)
                        lines.append(_signed(name))
                        probes.append(probe)
                if len(keys) >= _HELD:
                    yield send()
                    keys, lines, probes, seen, names = [], [], [], set(), {}
        if keys:
            yield send()

    return run


def _meet(records: np.ndarray) -> dict:
    """Keys under which different lines meet, at least one of them filed there, with those lines."""
    records = records[np.lexsort([records["probe"], records["line"], records["key"]])]
    new_key = np.ones(len(records), bool)
    new_key[1:] = records["key"][1:] != records["key"][:-1]
    new_line = new_key.copy()
    new_line[1:] |= records["line"][1:] != records["line"][:-1]
    group = np.cumsum(new_key) - 1
    lines = np.bincount(group, weights=new_line)
    filed = np.bincount(group, weights=records["probe"] == 0)
    keep = new_line & (lines > 1)[group] & (filed > 0)[group] if len(records) else new_line
    # A key of its own for each group: its first line and the hash.
    first = records["line"][new_key][group] if len(records) else records["line"]
    return {"key": (first ^ records["key"].astype(np.int64) << 31)[keep],
            "line": records["line"][keep]}


def _counts(parts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.bincount(p % 32, minlength=32) for p in parts])


def followers(group: list[str], edits: int) -> Iterator[int]:
    """Places of the lines that are similar to one before them.

    An edit changes the counts of a line's characters or words by two at most, which rules out most
    pairs of a large group before their distance is taken.
    """
    numbers: dict[str, int] = {}
    words = [np.array([numbers.setdefault(w, len(numbers)) for w in line.split()], np.int64) for line in group]
    texts = ["".join(map(chr, 0x10000 + w % 0xF0000)) for w in words]
    sizes = np.array([len(w) for w in words])
    allowed = np.array([allowed_edits(n, edits) if n >= WORDS else edits for n in sizes])
    by_word = _counts(words)
    by_character = _counts([np.frombuffer(line.encode("utf-32-le", "replace"), np.uint32) for line in group])
    for k in range(1, len(group)):
        most = np.minimum(allowed[:k], allowed[k])
        long = np.minimum(sizes[:k], sizes[k]) >= WORDS
        counts = np.where(long, np.abs(by_word[:k] - by_word[k]).sum(axis=1),
                          np.abs(by_character[:k] - by_character[k]).sum(axis=1))
        if any(within_edits(texts[i], texts[k], int(most[i])) if long[i] else within_edits(group[i], group[k], edits)
               for i in np.flatnonzero(counts <= 2 * most)):
            yield k


def _texts(docs: DataFrame) -> DataFrame:
    """`docs` with the key `_id` for doc_id and text; rows without a doc_id come last.

    Texts that share a doc_id, or have none, stay apart by their hash.
    """
    key = F.struct(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), F.xxhash64("text").alias("text"))
    return docs.select(key.alias("_id"),
                       *(docs[c] for c in docs.columns if c != "doc_id"))


def _similar(texts: DataFrame, firsts: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Distinct lines that have a similar one with an earlier first place."""
    buckets = 4 * shuffle_partitions(texts.sparkSession)
    met = saved(gather(scatter(texts.select("text"), _file(buckets, edits, min_chars)),
                       _KEYS, _meet, "key long, line long"))
    wanted = (
        firsts.join(met.select("line").distinct(), "line").select("first._id", "first.at", "line")
        .groupBy("_id").agg(F.collect_list(F.struct("at", "line")).alias("wanted"))
    )
    found = F.transform(F.array(F.split("text", "\n")), lambda lines: F.transform(
        "wanted", lambda w: F.struct(w["at"].alias("at"), w["line"].alias("line"),
                                     F.get(lines, w["at"]).alias("text"))))[0]
    texts = texts.select("_id", "text").join(wanted, "_id").select(
        "_id", F.explode(found).alias("l")).select(
        "l.line", F.struct("_id", "l.at").alias("first"), F.coalesce("l.text", F.lit("")).alias("text"))
    pieces = F.ceil(F.count("*").over(Window.partitionBy("key")) / PIECE).cast("int")
    mine = F.pmod(F.xxhash64("line"), F.col("_n")).cast("int")
    groups = (
        met.withColumn("_n", pieces).withColumn("_i", mine)
        .withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
        .join(texts, "line")
        .groupBy("key", F.least("_i", "_j").alias("_i"), F.greatest("_i", "_j").alias("_j"))
        .agg(F.sort_array(F.collect_list(F.struct("first", "line", "text"))).alias("group"))
    )

    @F.pandas_udf("array<long>")
    def later(lines: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([[int(names[k]) for k in followers(list(group), edits)]
                          for names, group in zip(lines, texts)], dtype=object)

    return groups.select(F.explode(later("group.line", "group.text")).alias("line")).distinct()


def _repeated(texts: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """(_id, at): the lines, by place from 0, that repeat an earlier line or nearly do."""
    split = texts.select("_id", F.posexplode(F.split("text", "\n")).alias("at", "text"))
    lines = saved(split.where((F.length("text") >= min_chars) | F.col("text").rlike(r"\p{L}")).select(
        "_id", "at", F.xxhash64("text").alias("line")))
    firsts = lines.groupBy("line").agg(
        F.min(F.struct("_id", "at")).alias("first"), F.count("*").alias("n"))
    similar = _similar(texts, firsts, edits, min_chars).withColumn("similar", F.lit(True))
    known = firsts.join(similar, "line", "left").where("n > 1 or similar")
    return lines.join(known, "line").where(
        F.col("similar") | (F.struct("_id", "at") != F.col("first"))).select("_id", "at")


def mark_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """`docs` plus `_dropped`, the places of lines to drop; null where a text loses none.

    A line goes if an earlier one is equal or similar: within `edits` words, or more for very long lines
    (see `allowed_edits`), or within `edits` characters if one has under `WORDS` words. Of lines under `min_chars`
    characters, only those with letters go, and only if an earlier one is equal. Earlier is by doc_id, null last,
    then by place in the text. Rows that share both doc_id and text count as one.
    """
    texts = _texts(docs)
    gone = _repeated(texts, edits, min_chars).groupBy("_id").agg(
        F.collect_set("at").alias("_dropped"))
    out = texts.join(gone, "_id", "left").withColumn("doc_id", F.nullif("_id.doc", F.lit(_NO_ID)))
    return out.select(*docs.columns, "_dropped")


def without_dropped(text: Column) -> Column:
    """The text without its dropped lines."""
    kept = F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("_dropped", i))
    return F.when(F.col("_dropped").isNull(), text).otherwise(F.array_join(kept, "\n"))


def drop_similar_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS,
                       min_words: int = 1) -> DataFrame:
    """Documents without repeated lines, with their columns as they came.

    A document that loses lines and has fewer than `min_words` words left goes. Null texts and texts
    without repeated lines stay as they are. `n_chars`, where there is one, follows the text.
    """
    apart = ("doc_id", "text")
    marked = mark_lines(boxed(docs, *apart), edits, min_chars).withColumn(
        "text", without_dropped(F.col("text")))
    same = F.col("_dropped").isNull()
    return unboxed(marked.where(same | (F.size(text_words(F.col("text"))) >= min_words)), docs.columns, apart,
                   **text_length(F.col("text"), ~same, docs))
