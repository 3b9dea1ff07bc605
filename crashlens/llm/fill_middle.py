"""Fill-in-the-middle training texts: a model learns to write what stands between two parts.

A text is cut into units (runs of ASCII letters, and single other characters), two cuts part
them into prefix, middle and suffix, and the pieces are written with the middle last.  The
cuts follow from a digest of the document's id, so reruns and lost executors change nothing.
Units are handled as Arrow list arrays, a bounded slice of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.words import sliced

# A run of letters, or one other character: a byte and the UTF-8 continuation bytes after it.
UNIT = rb"[A-Za-z]+|[^A-Za-z][\x80-\xBF]*"
MARKER = r"<[PSM]>"
PLAIN_PERCENT = 10  # texts left as they are
SUFFIX_FIRST_PERCENT = 20  # of the others, texts whose suffix comes first
_END = b"\xff"  # ends a unit; no UTF-8 text holds this byte
_PREFIX, _MIDDLE, _SUFFIX, _NONE = range(4)


def _binary(value: bytes) -> pa.Scalar:
    return pa.scalar(value, pa.large_binary())


def _units(texts: pa.Array) -> pa.Array:
    """Each text's units as a list, with an empty one at its end."""
    ended = pc.replace_substring_regex(texts, pattern=UNIT, replacement=b"\\0" + _END)
    return pc.split_pattern(ended, pattern=_END)


def _joined(units: pa.Array, role: np.ndarray, wanted: int, sizes: np.ndarray) -> pa.Array:
    """Per text, the units of one role put together again; ``sizes`` has their number."""
    offsets = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    lists = pa.LargeListArray.from_arrays(offsets, units.filter(pa.array(role == wanted)))
    return pc.binary_join(lists, _binary(b""))


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
        marked = pc.match_substring_regex(texts, pattern=MARKER.encode())
        lists = _units(texts)
        n = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64) - 1
        cuts = np.sort([batch.column(c).to_numpy() % (n + 1) for c in ("cut_1", "cut_2")], axis=0)
        parent = pc.list_parent_indices(lists).to_numpy()
        ordinal = np.arange(len(parent)) - (np.cumsum(n + 1) - n - 1)[parent]
        role = np.select([ordinal < cuts[0][parent], ordinal < cuts[1][parent], ordinal < n[parent]],
                         [_PREFIX, _MIDDLE, _SUFFIX], _NONE)
        units = pc.list_flatten(lists)
        prefix = _joined(units, role, _PREFIX, cuts[0])
        middle = _joined(units, role, _MIDDLE, cuts[1] - cuts[0])
        suffix = _joined(units, role, _SUFFIX, n - cuts[1])
        plain = pc.or_(pc.or_(marked, pa.array(n == 0)), batch.column("stays"))
        form = pc.if_else(plain, "plain", pc.if_else(batch.column("suffix_first"), "spm", "psm"))
        p, s, m = (_binary(mark) for mark in (b"<P>", b"<S>", b"<M>"))
        output = pc.case_when(
            pc.make_struct(plain, batch.column("suffix_first")), texts,
            pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, _binary(b"")),
            pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, _binary(b"")))
        characters = [pc.if_else(plain, None, pc.utf8_length(piece.cast(pa.large_string())).cast(pa.int64()))
                      for piece in (prefix, middle)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n), form, *characters, output.cast(pa.string())],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _draw(number: int, seed: int) -> Column:
    """The ``number``-th random draw of a document, from 0 to 2**32 - 1."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, *, seed: int = 1, plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Rearrange every text for fill-in-the-middle training.

    Returns doc_id, n (units), form, prefix_chars and middle_chars (NULL for plain texts) and
    output: ``<P>``prefix``<S>``suffix``<M>``middle in form psm, ``<S>``suffix``<P>``prefix
    ``<M>``middle in form spm, the text itself in form plain.  Plain are ``plain_percent`` of
    all texts, empty ones, and those that hold a marker already.  A NULL text counts as empty;
    rows with equal or NULL ids are cut alike; other columns are ignored.  An empty table
    gives no rows.  Memory grows with the longest text, not with their number.
    """
    draws = documents.select(
        "doc_id", "text", _draw(0, seed).alias("cut_1"), _draw(1, seed).alias("cut_2"),
        (_draw(2, seed) % 100 >= 100 - plain_percent).alias("stays"),
        (_draw(3, seed) % 100 < suffix_first_percent).alias("suffix_first"))
    kind = documents.select("doc_id").schema[0].dataType.simpleString()
    return draws.mapInArrow(
        _rearranged, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged, rebuilt from its output and form."""
    pieces = F.split(output, MARKER, -1)
    first, second, middle = (F.get(pieces, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(
        form == "spm", F.concat(second, middle, first)).otherwise(output)
