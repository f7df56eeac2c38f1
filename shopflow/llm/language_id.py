"""Predict the language of a text in two steps: its family, then the language within it.

Closely related languages share most letter sequences, so classifiers that only have to tell them
apart do better than one over all languages. Each step is a vote of linear support vector machines,
one for every pair of classes, over hashed counts of one to three letters in a row.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Families of languages that are easily taken for one another. Others are families of their own.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic",
    "sv": "germanic", "ca": "romance", "es": "romance", "fr": "romance", "it": "romance",
    "pt": "romance", "ro": "romance", "cs": "slavic", "pl": "slavic", "ru": "slavic",
    "sk": "slavic", "uk": "slavic",
}
FEATURES = 2048
#: Labelled documents to learn from, about so many for each language.
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_features(text: str | None) -> np.ndarray | None:
    """Hashed counts of letter sequences of a whole text, scaled to length one.

    None for a null text or one without a letter.
    """
    if not text:
        return None
    counts = np.zeros(FEATURES)
    for at in range(0, len(text), 1 << 18):
        part = text[max(0, at - 2):at + (1 << 18)].lower().encode("utf-32-le", "replace")
        points = np.frombuffer(part, np.uint32)
        known = _letters()[points]
        if not known.any():
            continue
        x = np.where(known, points, 0)
        x = np.concatenate([[0], x[(x > 0) | (np.roll(x, 1) > 0)], [0]]).astype(np.uint32)
        two = x[:-1] * np.uint32(0x9E3779B1) + x[1:]
        three = two[:-1] * np.uint32(0x85EBCA6B) + x[2:]
        for grams in (x[x > 0], two, three):
            grams = grams * np.uint32(0xC2B2AE35)
            counts += np.bincount((grams ^ (grams >> 15)) % FEATURES, minlength=FEATURES)
    norm = np.sqrt(counts @ counts)
    return counts / norm if norm else None


def _machine(x: np.ndarray, positive: np.ndarray, most: float = 10.0,
             rounds: int = 25) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine, by dual coordinate descent."""
    x = np.hstack([x, np.ones((len(x), 1))])
    sign = np.where(positive, 1.0, -1.0)
    size = (x * x).sum(axis=1)
    weights, share = np.zeros(x.shape[1]), np.zeros(len(x))
    order = np.random.default_rng(1)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            gain = (1 - sign[i] * (weights @ x[i])) / size[i]
            new = min(max(share[i] + gain, 0.0), most)
            weights += (new - share[i]) * sign[i] * x[i]
            share[i] = new
    return weights[:-1], float(weights[-1])


def _pairwise(x: np.ndarray, labels: np.ndarray) -> dict:
    """Classes and, for each pair of them, the weights of a machine that is positive for the first."""
    classes = sorted(set(labels))
    machines = []
    for one, other in combinations(range(len(classes)), 2):
        pair = np.isin(labels, (classes[one], classes[other]))
        machines.append((one, other, *_machine(x[pair], labels[pair] == classes[one])))
    return {"classes": classes, "machines": machines}


def learn(labelled: DataFrame, families: dict[str, str] | None = None,
          per_language: int = SAMPLE_PER_LANGUAGE) -> dict:
    """Fit the classifiers on `text` and `lang`; rows that lack either teach nothing.

    Learns from a bounded sample, chosen by a hash of the text, of about `per_language` documents
    for each language.
    """
    families = FAMILIES if families is None else families
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    shares = {r["lang"]: min(1.0, per_language / r["count"])
              for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return {"families": {"classes": [], "machines": []}, "languages": {}}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        found = (letter_features(t) for t in texts)
        return pd.Series([None if x is None else x.astype(np.float32).tobytes() for x in found],
                         dtype=object)

    # The sample is bounded, so the driver can hold it: some kilobytes a document.
    spot = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000.0
    rows = [r for r in labelled.where(spot < share).select("lang", features("text")).collect() if r[1]]
    rows.sort(key=lambda r: (r[0], r[1]))
    x = np.array([np.frombuffer(r[1], np.float32) for r in rows], np.float64)
    langs = np.array([r[0] for r in rows], object)
    groups = np.array([families.get(lang, lang) for lang in langs], object)
    return {"families": _pairwise(x, groups),
            "languages": {g: _pairwise(x[groups == g], langs[groups == g]) for g in set(groups)}}


def _choose(step: dict, x: np.ndarray) -> tuple[str, float]:
    """The class with the most support over all pairs, and its mean support, from 0 to 1."""
    classes = step["classes"]
    if len(classes) == 1:
        return classes[0], 1.0
    support = np.zeros(len(classes))
    for one, other, weights, bias in step["machines"]:
        sure = 1 / (1 + np.exp(-2 * np.clip(weights @ x + bias, -20, 20)))
        support[one] += sure
        support[other] += 1 - sure
    best = int(support.argmax())
    return classes[best], float(support[best] / (len(classes) - 1))


def predict(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """`docs` plus a struct `language` with lang and score, from the whole text alone.

    A text that is null or has no letter gets `und` and score 0, as does any if nothing was learnt.
    """

    @F.pandas_udf("lang string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            x = letter_features(t) if model["families"]["classes"] else None
            if x is None:
                rows.append((UNKNOWN, 0.0))
                continue
            family, sure = _choose(model["families"], x)
            lang, within = _choose(model["languages"][family], x)
            rows.append((lang, sure * within))
        return pd.DataFrame(rows, columns=["lang", "score"])

    return docs.withColumn("language", language(F.col(text)))
