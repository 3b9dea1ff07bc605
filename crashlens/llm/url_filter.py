"""URL filter: rules for hosts and paths, and words that unwanted hosts carry in their names.

The list is kept as an Arrow file with its entries sorted by 64-bit digest.  Spark copies the
file to every executor once, and all tasks there map the same copy into memory.  Each URL has a
few candidate entries; their digests are looked up by binary search for a whole batch at once,
and a hit counts only if the stored text is the candidate itself.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import scratch_path

ALLOW, BLOCK = "allow", "block"
MOST_ENTRIES = 20_000_000  # the list passes through the driver; a longer one is refused
_PIECE = 8 << 20

# Words in host names of sites that hold advertising, gambling, fraud or adult content.
UNWANTED_HOST_WORDS = (
    "adserver", "adult", "ads", "bet", "bets", "betting", "casino", "clickbait", "escort", "escorts", "gambling",
    "hentai", "jackpot", "keygen", "malware", "nude", "payday", "pharmacy", "phishing", "pills", "poker", "popunder",
    "porn", "replica", "roulette", "sex", "slots", "spam", "torrent", "torrents", "viagra", "warez", "webcam", "xxx",
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, ASCII letters in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def digest_file(spark: SparkSession, entries: list[str], verdicts: list[str]) -> str:
    """Write the entries, sorted by digest, as an Arrow file in the shared scratch folder and
    have Spark copy it to every executor; returns the name it has there."""
    if len(entries) > MOST_ENTRIES:
        raise ValueError(f"the URL list has {len(entries)} entries, more than {MOST_ENTRIES}")
    listed = spark.createDataFrame(list(zip(entries, verdicts, strict=True)), "entry string, verdict string")
    table = listed.select(F.xxhash64("entry").alias("digest"), "entry", "verdict").toArrow().sort_by("digest")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_batch(pa.RecordBatch.from_arrays([c.combine_chunks() for c in table.columns], schema=table.schema))
    data = sink.getvalue()
    target = scratch_path(spark, "url-list")
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    for at in range(0, data.size, _PIECE):
        stream.write(bytearray(data.slice(at, min(_PIECE, data.size - at))))
    stream.close()
    spark.sparkContext.addFile(target)
    return target.rsplit("/", 1)[1]


def found_entries(digests: np.ndarray, entries: pa.Array, keys: pa.Array, key_digests: np.ndarray) -> np.ndarray:
    """The place of each key in ``entries``, or -1.  ``digests`` are sorted; entries that share
    a digest stand side by side and are all compared."""
    place = np.full(len(keys), -1, dtype=np.int64)
    at = np.searchsorted(digests, key_digests)
    open_keys = np.arange(len(keys))
    while len(open_keys):
        inside = at[open_keys] < len(digests)
        open_keys = open_keys[inside]
        open_keys = open_keys[digests[at[open_keys]] == key_digests[open_keys]]
        if not len(open_keys):
            break
        same = pc.equal(entries.take(pa.array(at[open_keys])), keys.take(pa.array(open_keys))).to_numpy(zero_copy_only=False)
        place[open_keys[same]] = at[open_keys[same]]
        open_keys = open_keys[~same]
        at[open_keys] += 1
    return place


def _lookup(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, entries, verdicts = pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0).columns
        sorted_digests = digests.to_numpy()
        for batch in batches:
            keys = batch.column("keys")
            row = pc.list_parent_indices(keys).to_numpy()
            flat = pc.list_flatten(keys)
            place = found_entries(sorted_digests, entries, flat, pc.list_flatten(batch.column("digests")).to_numpy())
            hit = np.flatnonzero(place >= 0)
            is_rule = pc.match_substring(flat.take(pa.array(hit)), "/").to_numpy(zero_copy_only=False)
            length = pc.utf8_length(flat.take(pa.array(hit))).to_numpy(zero_copy_only=False)
            # Later assignments win: words first, then rules by rising length, longer hosts last.
            order = np.lexsort((-hit, length, is_rule))
            best = np.full(batch.num_rows, -1, dtype=np.int64)
            best[row[hit[order]]] = place[hit[order]]
            chosen = pa.array(best, mask=best < 0)
            entry = entries.take(chosen)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("host"), batch.column("path"),
                 pc.if_else(pc.match_substring(entry, "/"), entry, None), pc.fill_null(verdicts.take(chosen), ALLOW)],
                ["page_id", "host", "path", "rule", "verdict"])

    return judge


def url_verdicts(pages: DataFrame, rules: Mapping[str, str], host_words: tuple[str, ...] = UNWANTED_HOST_WORDS) -> DataFrame:
    """Allow or block every page by its URL.

    ``rules`` maps a host and path, such as ``example.net/en/``, to a verdict.  A rule fits its
    host and all subdomains, if the URL's path starts with the rule's; the longest one wins, the
    longer host among equally long ones.  A page that no rule fits is blocked if its host holds
    one of ``host_words`` (between characters other than a-z and 0-9), else allowed.

    Returns page_id, host, path, rule (NULL if none fits) and verdict.  A NULL URL or one
    without ``://`` has an empty host and path and is allowed.  Repeated rows are judged alike,
    and other columns are ignored.  An empty table gives no rows.

    Only the numbers of host labels and path characters that rules have are tried, so a URL has
    few candidates, however many rules there are.
    """
    spark = pages.sparkSession
    shapes = sorted({(rule.split("/", 1)[0].count(".") + 1, len(rule) - rule.index("/")) for rule in rules}, reverse=True)
    name = digest_file(spark, [*rules, *host_words], [*rules.values(), *[BLOCK] * len(host_words)])
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    candidates = F.array(*(
        F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, characters)) for labels, characters in shapes
    ), F.lit("")).cast("array<string>")
    keys = F.concat(F.filter(candidates, lambda key: F.contains(key, F.lit("/"))), F.split("host", "[^a-z0-9]+"))
    kind = pages.select("page_id").schema[0].dataType.simpleString()
    return parts.withColumn("keys", keys).withColumn("digests", F.transform("keys", lambda key: F.xxhash64(key))).mapInArrow(
        _lookup(name), f"page_id {kind}, host string, path string, rule string, verdict string")
