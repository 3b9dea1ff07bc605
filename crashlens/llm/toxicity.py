"""Toxicity scores learned by weak supervision.

Many noisy voters look at a bounded sample of labelled texts: a seed lexicon, and words and
word beginnings that are typical of toxic texts in any language.  A generative label model
(expectation maximisation, calibrated by the annotators' labels) estimates how often each
voter fires on toxic and on clean texts and how far voters repeat each other, and gives
every text a posterior label, whatever its annotator said.  A logistic classifier over word
patterns learns from the mean of posterior and annotator's label, and scores the whole corpus;
it sees nothing but the text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.labelled import labelled_sample
from crashlens.llm.numbering import kept
from crashlens.llm.words import SLICE_BYTES, Texts, sliced, span_hashes, texts_of

# English words of abuse that start the vote before any label is seen.
SEED_LEXICON = (
    "bastard", "clown", "coward", "creep", "disgusting", "dumb", "fool", "garbage", "hate", "idiot", "imbecile",
    "jerk", "liar", "loser", "moron", "parasite", "pathetic", "pig", "rubbish", "scum", "stupid", "trash", "ugly",
    "vermin", "worthless",
)
SAMPLE = 12_000  # labelled texts that the model is fitted on, at most
VOTERS = 200
SAME_VOTE = 0.7  # voters with a higher correlation share a vote
FEATURES = 4_096
WHOLE = 0
LENGTHS = (WHOLE, 4, 5, 6, 7, 8)  # letters of a word's beginning that make a pattern
SCORE_SCHEMA = "doc_id long, score double, predicted int"

# What a character is to words: it parts them, it belongs to one, or a word may begin at it
# whatever stands before.
_BREAK, _LETTER, _ANYWHERE = range(3)
# Scripts without spaces between words: Thai and Lao, Burmese, Khmer, Tai, Balinese, Javanese,
# Chinese, Japanese and Yi.  Variation selectors go with the symbols before them.
_UNSPACED = (
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
    (0x2E80, 0x2FDF), (0x3005, 0x3007), (0x3021, 0x312F), (0x31A0, 0x31FF), (0x3400, 0xA4CF), (0xA980, 0xA9FF),
    (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFE00, 0xFE0F), (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF),
)


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point; symbols such as emoji are words of their own."""
    kinds = np.full(0x110000, _LETTER, dtype=np.uint8)
    for first, last in _UNSPACED:
        kinds[first:last + 1] = _ANYWHERE
    for code in range(0x80, 0x20000):
        category = unicodedata.category(chr(code))
        if category[0] in "PZ" or category in ("Cc", "Sk"):
            kinds[code] = _BREAK
        elif category[0] == "S":
            kinds[code] = _ANYWHERE
    kinds[[0x200B, 0xFEFF]] = _BREAK  # spaces without width
    kinds[:0x80] = [_LETTER if chr(code).isalnum() else _BREAK for code in range(0x80)]
    return kinds


def _kind_of_bytes(buf: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte of UTF-8 text belongs to."""
    kinds = _kinds()
    out = kinds[:0x80][buf & 0x7F]
    lead = np.flatnonzero(buf >= 0xC0)
    size = 2 + (buf[lead] >= 0xE0) + (buf[lead] >= 0xF0)
    for length in (2, 3, 4):
        at = lead[size == length]
        code = buf[at].astype(np.int64) & (0x7F >> length)
        for k in range(1, length):
            code = code << 6 | buf[at + k] & 0x3F
        for k in range(length):
            out[at + k] = kinds[code]
    return out


def word_patterns(texts: Texts) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """The row of each word, and for each of LENGTHS the hashes and rows of the patterns found.

    A word is a run of letters, and its patterns are its first letters and the whole word.  In
    scripts without word spaces one begins at every character: the character itself stands for
    the whole word, and other patterns have half as many characters.
    """
    n = len(texts.buf)
    kind = _kind_of_bytes(texts.buf)
    edge = np.ones(n + 1, dtype=bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[texts.offsets] = True
    heads = np.flatnonzero(np.append(texts.buf & 0xC0 != 0x80, True))  # where characters begin, and the end
    starts = heads[:-1][(kind[heads[:-1]] == _LETTER) & edge[heads[:-1]] | (kind[heads[:-1]] == _ANYWHERE)]
    letters = kind[starts] == _LETTER
    edges = np.flatnonzero(edge)
    ends = edges[np.searchsorted(edges, starts, side="right")]
    first, last = np.searchsorted(heads, starts), np.searchsorted(heads, ends)
    row = np.searchsorted(texts.offsets, starts, side="right") - 1
    found = {WHOLE: (span_hashes(texts.buf, starts, np.where(letters, ends, heads[np.minimum(first + 1, len(heads) - 1)])), row)}
    for length in LENGTHS[1:]:
        stop = first + np.where(letters, length, length // 2)
        fits = np.flatnonzero((stop <= last) & (letters | (length % 2 == 0)))
        found[length] = span_hashes(texts.buf, starts[fits], heads[stop[fits]]), row[fits]
    return row, found


@dataclass
class Model:
    """Weights of word patterns, sorted within each length, and of the text's length."""

    patterns: dict[int, np.ndarray]
    slots: dict[int, np.ndarray]  # of each pattern in weights
    weights: np.ndarray
    per_log_word: float
    bias: float

    def counts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(row, slot, occurrences) of the patterns found, and the words per row."""
        words, patterns = word_patterns(texts)
        found = []
        for length, known in self.patterns.items():
            values, row = patterns[length]
            at = np.minimum(np.searchsorted(known, values), len(known) - 1)
            hit = np.flatnonzero(known[at] == values)
            found.append(row[hit] * len(self.weights) + self.slots[length][at[hit]])
        pairs, n = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
        width = max(1, len(self.weights))
        return pairs // width, pairs % width, n, np.bincount(words, minlength=texts.rows)

    def score(self, texts: Texts) -> np.ndarray:
        row, slot, n, words = self.counts(texts)
        votes = np.bincount(row, weights=np.log1p(n) * self.weights[slot], minlength=texts.rows)
        return 1 / (1 + np.exp(-np.clip(votes + self.per_log_word * np.log1p(words) + self.bias, -30, 30)))


def _model_of(chosen: list[tuple[int, int]]) -> Model:
    patterns, slots = {}, {}
    for length in sorted({k for k, _ in chosen}):
        own = sorted((value, slot) for slot, (k, value) in enumerate(chosen) if k == length)
        patterns[length] = np.array([v for v, _ in own], dtype=np.uint64)
        slots[length] = np.array([s for _, s in own], dtype=np.int64)
    return Model(patterns, slots, np.zeros(len(chosen)), 0.0, 0.0)


def _seed_patterns() -> list[tuple[int, int]]:
    values, _ = word_patterns(texts_of(pa.array(SEED_LEXICON)))[1][WHOLE]
    return [(WHOLE, int(value)) for value in values]


def _pattern_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word pattern of a slice: the texts that have it, and how many of them are toxic."""
    for batch in sliced(batches):
        toxic = batch.column("label").to_numpy() == 1
        for length, (values, row) in word_patterns(texts_of(batch.column("text")))[1].items():
            order = np.lexsort((row, values))
            v, r = values[order], row[order]
            new = np.ones(len(v), dtype=bool)
            new[1:] = (v[1:] != v[:-1]) | (r[1:] != r[:-1])
            known, at = np.unique(v[new], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(known), length, np.int32)), pa.array(known.view(np.int64)),
                 pa.array(np.bincount(at, minlength=len(known))),
                 pa.array(np.bincount(at, weights=toxic[r[new]], minlength=len(known)).astype(np.int64))],
                ["length", "pattern", "texts", "toxic"])


def _typical_patterns(sample: DataFrame, toxic: int, clean: int) -> list[tuple[int, int]]:
    """Up to FEATURES word patterns whose share of toxic texts exceeds that of clean texts most surely."""
    share = (F.col("texts") + 1) / (toxic + clean + 2)
    gap = F.col("toxic") / toxic - (F.col("texts") - F.col("toxic")) / clean
    sure = gap / F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    found = (
        sample.mapInArrow(_pattern_counts, "length int, pattern long, texts long, toxic long")
        .groupBy("length", "pattern").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .where(F.col("texts") >= 4).withColumn("sure", sure).where(F.col("sure") > 4)
        .orderBy(F.desc("sure"), F.desc("length"), F.desc("pattern")).limit(FEATURES)
    )
    return [(r["length"], r["pattern"] % (1 << 64)) for r in found.collect()]


def posterior_labels(votes: np.ndarray, start: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The generative label model: each text's chance to be toxic, from 0/1 votes (texts x voters).

    Expectation maximisation estimates how often each voter fires on toxic and on clean texts.
    Both rates are taken half from ``start``, such as the annotators' labels, and half from the
    posteriors, which keeps them on the class that is meant; a text's own label has no vote on it.
    Voters that nearly always fire together, such as the beginnings of one word, share one vote:
    each one's evidence is divided by the sum of its correlations above SAME_VOTE, taken within
    the classes.
    """
    chance = start = np.clip(start.astype(float), 0.02, 0.98)
    for _ in range(rounds):
        toxic = (start + chance) / 2
        rate1 = (toxic @ votes + 0.5) / (toxic.sum() + 1)
        rate0 = ((1 - toxic) @ votes + 0.05) / ((1 - toxic).sum() + 1)
        rest = votes - np.outer(toxic, rate1) - np.outer(1 - toxic, rate0)
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        together = (rest.T @ rest) / np.outer(spread, spread)
        np.fill_diagonal(together, 1)
        share = 1 / np.where(together > SAME_VOTE, together, 0).sum(axis=0)
        yes, no = np.log(rate1 / rate0) * share, np.log((1 - rate1) / (1 - rate0)) * share
        logit = np.log(toxic.mean() / (1 - toxic.mean())) + votes @ yes + (1 - votes) @ no
        chance = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return chance


def fit(model: Model, texts: pa.Table) -> None:
    """Set the model's weights from ``texts``: label, words, and the slots and occurrences of patterns."""
    toxic, words = (texts[c].to_numpy() for c in ("label", "words"))
    row = np.repeat(np.arange(len(toxic)), pc.list_value_length(texts["slots"]).to_numpy())
    slot, n = (np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in texts[name].chunks)])
               for name in ("slots", "occurrences"))
    votes = np.zeros((len(toxic), VOTERS))
    voter = slot < VOTERS
    votes[row[voter], slot[voter]] = 1
    # a text whose annotator and posterior disagree teaches little
    target = (posterior_labels(votes, toxic) + toxic) / 2

    # logistic regression on the posteriors: Adam over the sparse pattern counts
    x, size, width = np.log1p(n), np.log1p(words) / 10, len(model.weights)
    both = np.append(np.zeros(width), [0.0, np.log(target.mean() / (1 - target.mean()))])
    step1, step2 = np.zeros_like(both), np.zeros_like(both)
    for i in range(1, 401):
        logit = np.bincount(row, weights=x * both[slot], minlength=len(toxic)) + both[-2] * size + both[-1]
        gap = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target) / len(toxic)
        slope = np.append(np.bincount(slot, weights=x * gap[row], minlength=width), [gap @ size, gap.sum()])
        slope[:-2] += 1e-5 * both[:-2]
        step1, step2 = 0.9 * step1 + 0.1 * slope, 0.99 * step2 + 0.01 * slope**2
        both -= 0.1 * (step1 / (1 - 0.9**i)) / (np.sqrt(step2 / (1 - 0.99**i)) + 1e-8)
    model.weights, model.per_log_word, model.bias = both[:-2], both[-2] / 10, both[-1]


def toxicity_model(documents: DataFrame, labels: DataFrame, where=None) -> Model:
    """Fit on up to SAMPLE labelled documents; ``where`` says which label rows may be learned from.

    The texts stay on the executors: the driver gets the chosen patterns, and which of them
    each text has.  Without labels of both kinds, any word of the seed lexicon makes a text toxic.
    """
    sample = kept(labelled_sample(documents, labels, "toxic", SAMPLE, where).select(
        "doc_id", F.when(F.col("label") != 0, 1).otherwise(0).alias("label"), F.lower("text").alias("text")))
    per_label = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(per_label) < 2:
        model = _model_of(_seed_patterns())
        model.weights[:], model.bias = 6.0, -3.0
        return model
    model = _model_of(list(dict.fromkeys([*_seed_patterns(), *_typical_patterns(sample, per_label[1], per_label[0])])))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            row, slot, n, words = model.counts(texts_of(batch.column("text")))
            ends = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(words),
                 *(pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (slot, n))],
                ["doc_id", "label", "words", "slots", "occurrences"])

    counted = sample.mapInArrow(count, "doc_id long, label int, words long, slots array<int>, occurrences array<int>")
    fit(model, counted.orderBy("doc_id", "words").toArrow())
    return model


def toxicity_scores(documents: DataFrame, model: Model) -> DataFrame:
    """Score the whole text of every document.

    Returns one row per document (SCORE_SCHEMA): a score from 0 to 1, and 1 where it is at
    least 0.5.  A NULL or empty text has no pattern and gets the model's base score; repeated
    rows get equal scores; columns other than doc_id and text are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, most=SLICE_BYTES):
            scores = model.score(texts_of(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")).mapInArrow(score, SCORE_SCHEMA)


def without_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """The documents that the model doesn't call toxic, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            clean = pa.array(model.score(texts_of(batch.column("text"))) < 0.5)
            yield pa.RecordBatch.from_struct_array(batch.column("row").filter(clean))

    whole = documents.select(F.struct("*").alias("row"), F.lower("text").alias("text"))
    return whole.mapInArrow(keep, documents.schema)
