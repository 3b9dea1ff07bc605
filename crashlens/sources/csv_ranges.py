"""Cut large CSV files whose quoted values hold line breaks, so that many tasks can read them.

Spark splits files at line ends only, so it reads such a file whole in one task, however
large it is.  Here tasks take ranges of lines, find out where a row ends near each range's
borders, and write every range as a file of its own, with the header and whole rows.  The text
of the rows is copied as it is; reading it stays the work of Spark's CSV reader.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from crashlens.session import scratch_path

# Files of up to so many bytes are read as they are, each by one task.
LARGE_FILE = 128 * 1024 * 1024

# A line that ends inside a quoted value: whole fields, then a quote that is not closed.
# A quote counts only at the start of a field; two quotes inside a quoted value stand for one.
_OPEN = re.compile(r'(?:(?:"[^"]*(?:""[^"]*)*"(?!")[^,]*|[^",][^,]*)?,)*"[^"]*(?:""[^"]*)*')

Lines = Iterable[tuple[int, str]]


def _ends_inside(line: str, inside: bool) -> bool:
    """Whether a line ends inside a quoted value, given whether it starts inside one."""
    if '"' not in line:
        return inside
    return _OPEN.fullmatch(f'"{line}' if inside else line) is not None


def _range_ends(lines: Lines) -> Iterator[tuple[bool, bool, bool]]:
    """Whether a range starts its file, and whether it ends inside a value if it starts outside
    or inside one."""
    starts_file, outside, inside = False, False, True
    for offset, line in lines:
        starts_file = starts_file or offset == 0
        same = outside == inside
        outside = _ends_inside(line, outside)
        inside = outside if same else _ends_inside(line, inside)
    yield starts_file, outside, inside


def _first_row(lines: Lines, inside: bool) -> Iterator[tuple[list[str], bool]]:
    """The lines up to the first end of a row, and whether the row goes on after the range."""
    row = []
    for _, line in lines:
        row.append(line)
        inside = _ends_inside(line, inside)
        if not inside:
            break
    yield row, inside


def cut_large_files(spark: SparkSession, path: str, largest: int = LARGE_FILE) -> str:
    """The path of the same headered CSV in files that one task each can read.

    This is ``path`` itself unless it holds a file of more than ``largest`` bytes; then all
    its files are written anew, in ranges of half that size, to a scratch folder.  Lines must
    end with a line feed, with or without a carriage return before it.
    """
    if spark.read.format("binaryFile").load(path).where(F.col("length") > largest).select("path").isEmpty():
        return path
    size = str(max(1, largest // 2))
    lines = spark.sparkContext.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text",
        conf={"textinputformat.record.delimiter": "\n",
              "mapreduce.input.fileinputformat.split.minsize": size,
              "mapreduce.input.fileinputformat.split.maxsize": size})

    starts_file, inside, state = [], [], False
    for first, if_outside, if_inside in lines.mapPartitions(_range_ends).collect():
        state = state and not first
        starts_file.append(first)
        inside.append(state)
        state = if_inside if state else if_outside
    firsts = lines.mapPartitionsWithIndex(
        lambda k, rows: _first_row(rows, inside[k]) if inside[k] or starts_file[k] else [([], False)]).collect()

    def row_from(k: int) -> list[str]:
        """The row, or the rest of one, that range k starts with, to its end in a later range."""
        row, goes_on = list(firsts[k][0]), firsts[k][1]
        while goes_on and (k := k + 1) < len(firsts) and inside[k]:
            row += firsts[k][0]
            goes_on = firsts[k][1]
        return row

    # Per range: the header to put before it, its lines that belong to an earlier range's row,
    # and the rest of its last row.
    borders, header = [], []
    for k, (first, _) in enumerate(firsts):
        if starts_file[k]:
            header = row_from(k)
        rest = row_from(k + 1) if k + 1 < len(firsts) and inside[k + 1] else []
        borders.append(([] if starts_file[k] else header, len(first) if inside[k] else 0, rest))

    def whole_rows(k: int, rows: Lines) -> Iterator[tuple[str]]:
        before, skipped, rest = borders[k]
        own = islice(rows, skipped, None)
        if (first := next(own, None)) is None:
            return
        yield from ((line,) for line in before)
        yield (first[1],)
        yield from ((line,) for _, line in own)
        yield from ((line,) for line in rest)

    target = scratch_path(spark, "csv-ranges")
    spark.createDataFrame(lines.mapPartitionsWithIndex(whole_rows), "value string", verifySchema=False).write.text(target)
    return target
