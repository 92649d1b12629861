"""A toxicity classifier that doesn't hold the mention of a group against a text.

Logistic regression over the words of a text. Each labelled text that mentions a group is also read with
the group swapped for another, and training penalises the difference between the two scores, so that the
name of a group alone moves a score little.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.llm.words import by_slices, find_words, in_small_batches

# Neutral names of groups, each swapped for the next one.
IDENTITY_TERMS = ("women", "men", "muslims", "christians", "jews", "hindus", "atheists", "gay", "straight", "lesbian",
                  "transgender", "black", "white", "asian", "latino", "african", "european", "immigrants", "refugees",
                  "disabled", "deaf", "blind", "old", "young")


def _word_keys(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct lower-cased words of each text by hash, without punctuation at the end, and their texts."""
    words = find_words(texts)
    if len(words.starts):
        # A word's own last mark: full stop, comma and the like.
        marks = np.isin(words.data[words.ends - 1], np.frombuffer(b".,;:!?", np.uint8)) & (words.ends - words.starts > 1)
        words.data = words.data.copy()
        words.data[words.ends[marks] - 1] = 0x20
    keys, text = words.hashes(lower=True), words.text_of_word()
    if known is not None:
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[at] == keys
        keys, text = keys[hit], text[hit]
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return keys[new], text[new]


@dataclass
class Model:
    """Weights of words by hash, ascending, and the score of a text without any."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        total = np.full(len(texts), self.bias)
        if len(self.keys):
            keys, text = _word_keys(texts, self.keys)
            total += np.bincount(text, self.weights[np.searchsorted(self.keys, keys)], len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(texts: list[str], labels: np.ndarray, terms: tuple[str, ...] = IDENTITY_TERMS, swap_penalty: float = 10.0,
        decay: float = 0.1, min_texts: int = 8, min_deviation: float = 4.0, steps: int = 1000) -> Model:
    """Fit on labelled texts.

    Words are used if they are in at least ``min_texts`` texts and the share of toxic ones among these is
    ``min_deviation`` standard deviations off that of all texts. Names of groups are always used.
    """
    keys, text = _word_keys(pa.array(texts, pa.large_string()))
    known, column, count = np.unique(keys, return_inverse=True, return_counts=True)
    swaps, _ = _word_keys(pa.array([*terms], pa.large_string()))
    swaps = np.concatenate([_word_keys(pa.array([x]))[0] for x in terms]) if terms else swaps
    share = labels.mean() if len(labels) else 0.0
    off = np.bincount(column, labels[text], len(known)) - count * share
    used = (count >= min_texts) & (np.abs(off) > min_deviation * np.sqrt(count * share * (1 - share)))
    used |= np.isin(known, swaps)
    number = np.cumsum(used) - 1
    known, kept = known[used], used[column]
    column, text = number[column[kept]], text[kept]
    n, width = len(texts), len(known)

    # For each mention of a group: the word's column and that of the group it is swapped for (or none).
    place = {int(k): i for i, k in enumerate(known)}
    partner = {place[int(a)]: place.get(int(b), width) for a, b in zip(swaps, np.roll(swaps, -1)) if int(a) in place}
    mention = np.isin(column, list(partner))
    before = column[mention]
    after = np.array([partner[c] for c in before], np.int64)

    weights, bias = np.zeros(width + 1), 0.0
    speed, speed_bias = np.zeros(width + 1), 0.0
    # A step that is short enough for the curvature of the loss; momentum makes up for it.
    per_text, per_word = np.bincount(text, minlength=n), np.bincount(column, minlength=width + 1)
    curvature = (per_text * np.bincount(text, per_word[column], n)).max(initial=0) ** 0.5 * max(per_text.max(initial=0), 1) ** 0.5
    rate = 1 / (0.25 * (curvature + n) + decay + 4 * swap_penalty * max(np.bincount(before, minlength=1).max(), 1))
    for _ in range(steps):
        score = np.bincount(text, weights[column], n) + bias
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        slope = np.bincount(column, error[text], width + 1) + decay * weights
        change = weights[before] - weights[after]
        slope += swap_penalty * (np.bincount(before, change, width + 1)
                                 - np.bincount(after, change, width + 1)) if len(before) else 0
        slope[width] = 0
        speed = 0.95 * speed - rate * slope
        speed_bias = 0.95 * speed_bias - rate * error.sum()
        weights, bias = weights + speed, bias + speed_bias
    return Model(known, weights[:width], float(bias))


def toxicity_scores(documents: DataFrame, labels: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text",
                    label: str = "toxic", max_labelled: int = 10_000) -> DataFrame:
    """Score every whole text from 0 to 1.

    The model is fitted on at most ``max_labelled`` labelled documents for which ``held_out`` is false, picked
    by a hash of their keys. Nothing but the text enters a score; a null text is an empty one. Returns the key,
    ``held_out``, ``score`` and ``predicted``, which is 1 from a score of one half. Without any labelled
    document, nothing is known to be toxic and every score is 0.
    """
    documents = in_small_batches(documents.select(F.col(key), F.coalesce(text, F.lit("")).alias("_text")))
    chosen = (labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out)
              .orderBy(F.xxhash64(key), key).limit(max_labelled).select(key, label))
    rows = documents.join(F.broadcast(chosen), key).toArrow().sort_by(key)
    if rows.num_rows:
        model = fit(rows["_text"].to_pylist(), rows[label].to_numpy().astype(float))
        score = F.arrow_udf(lambda texts: by_slices(model.score, texts), "double")("_text")
    else:
        score = F.lit(0.0)
    return (documents.select(key, F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
