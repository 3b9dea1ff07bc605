"""Quality rules: keep the documents whose text resembles trusted text.

Two multinomials over hashed byte n-grams, one of trusted text and one of the whole
corpus, give each n-gram a log-likelihood ratio.  A document's score is the mean ratio of
its n-grams, so it doesn't depend on length, and a fixed threshold decides: no sampling,
the same verdict in every run.  Texts that are too short or repeat themselves fail first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import IS_SPACE, Texts, Words, in_row, repeats, sliced, span_hashes, texts_of, windows

BUCKETS = 1 << 16
NGRAM = 4
# Nats per n-gram: below it, a text's n-grams are on average e^0.4 = 1.5 times rarer in
# trusted text than in the corpus.
THRESHOLD = -0.4
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
# first bytes of the characters that words are made of
_BEGINS_WORD_CHARACTER = ~IS_SPACE & (np.arange(256) & 0xC0 != 0x80)
VERDICT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "score double, base_failed boolean, kept boolean"
)


def _ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each byte n-gram that lies inside one text, and how many each text has."""
    n = len(texts.buf) - NGRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint32), np.zeros(texts.rows, np.int64)
    packed = np.zeros(n, dtype=np.uint32)
    for k in range(NGRAM):
        packed = packed << np.uint32(8) | texts.buf[k:k + n]
    packed *= np.uint32(0x9E3779B1)
    packed >>= np.uint32(16)
    inside = np.ones(len(texts.buf), dtype=bool)
    for k in range(1, NGRAM):
        last = texts.offsets[1:] - k
        inside[last[last >= texts.offsets[:-1]]] = False
    return packed[inside[:n]], np.maximum(np.diff(texts.offsets) - NGRAM + 1, 0)


def ngram_counts(documents: DataFrame) -> np.ndarray:
    """How often each n-gram bucket occurs in all texts.

    Every task sums its own texts, so what is shuffled is bounded by buckets times tasks,
    and BUCKETS numbers reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in sliced(batches):
            total += np.bincount(_ngrams(texts_of(batch.column("text")))[0], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])

    sums = (
        documents.select("text").mapInArrow(count, "bucket int, n long")
        .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[sums["bucket"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return counts


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio per bucket, smoothed by one; all zero when no text is trusted."""
    if not trusted.sum():
        return np.zeros(BUCKETS)
    share = lambda counts: np.log((counts + 1) / (counts.sum() + BUCKETS))
    return share(trusted) - share(corpus)


def _duplicate_lines(texts: Texts, words: Words) -> np.ndarray:
    """Per text, its lines that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(texts.buf == 0x0A)
    # a word's line begins after the last line break before it, or with the text
    before = np.searchsorted(breaks, words.starts)
    begin = np.maximum(np.append(breaks, 0)[before - 1] + 1 if len(breaks) else 0, texts.offsets[words.row])
    begin = np.where(before > 0, begin, texts.offsets[words.row])
    end = np.minimum(np.append(breaks, len(texts.buf))[before], texts.offsets[words.row + 1])
    begin, at = np.unique(begin, return_index=True)
    row = words.row[at]
    ordinal, _ = repeats(in_row(span_hashes(texts.buf, begin, end[at]), row))
    return np.bincount(row[ordinal > 0], minlength=texts.rows)


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, its words inside three-word runs that occur twice or more in it."""
    keys, starts = windows(words.hashes(), words.first, 3)
    row = words.row
    _, several = repeats(in_row(keys, row[starts]))
    covered = np.zeros(len(words) + 2, dtype=bool)
    for k in range(3):
        covered[starts[several] + k] = True
    return np.bincount(row[covered[:len(words)]], minlength=words.texts.rows)


def quality_verdicts(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Measure every document and say whether to keep it.

    ``documents`` has (doc_id, text), ``trusted`` has text; other columns are ignored.
    Returns one row per document (VERDICT_SCHEMA): words and their characters, symbols,
    repeated lines, words in repeated three-word runs, the score, whether the length and
    repetition rules fail it, and the verdict.

    A NULL or empty text has no words and is rejected as too short.  Repeated rows each get
    their own, equal verdict.  Without trusted text every score is 0 and only the length
    and repetition rules decide.
    """
    ratios = log_ratios(ngram_counts(trusted), ngram_counts(documents))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = texts_of(batch.column("text"))
            words = texts.words()
            buckets, n = _ngrams(texts)
            sums = np.concatenate([[0.0], np.cumsum(ratios[buckets])])
            at = np.concatenate([[0], np.cumsum(n)])
            score = (sums[at[1:]] - sums[at[:-1]]) / np.maximum(n, 1)
            repeated = _repeated_words(words)
            failed = (words.counts < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words.counts)
            columns = [
                batch.column("doc_id"), words.counts, texts.per_row(_BEGINS_WORD_CHARACTER[texts.buf]),
                texts.per_row(_SYMBOLS[texts.buf]), _duplicate_lines(texts, words), repeated,
                score, failed, ~failed & (score >= THRESHOLD),
            ]
            names = [field.split()[0] for field in VERDICT_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, VERDICT_SCHEMA)
