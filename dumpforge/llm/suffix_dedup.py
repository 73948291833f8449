"""Remove passages that occur twice or more anywhere in a collection, byte for byte.

A passage counts from ``LENGTH`` bytes on.  Of all suffixes of a text only some are
indexed: those that start at an anchor.  The anchor of a window of ``LENGTH`` bytes
is the place in it whose next ``LEAD`` bytes have the smallest hash, so that equal
windows have equal anchors, wherever they stand.  Neighbouring windows mostly share
theirs; such a run of windows is one entry of the index, some 175 bytes apart from
the next.

The entries of a batch, ordered by the hash of their leading bytes, are its sparse
suffix array.  (Any order brings equal beginnings together; that of a hash has no
crowded ranges.)  A new batch is scanned against the arrays of earlier ones, which
finds the beginnings that occur again.  Then arrays of equal size are merged, so the
index is a family of levels that double in size.  Runs that occur again as a whole are
told by a digest of all their bytes; runs that only begin alike at their anchor are
compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpforge.llm.common import ids_and_texts
from dumpforge.session import scratch_path, stored

LENGTH = 400
LEAD = 48
#: Batches that a whole table is indexed in.
BATCHES = 4
#: Different runs with one anchor that a task compares at once; more are compared through shuffled window hashes.
CROWD = 2000
#: Windows that are hashed at a time.
_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


def _powers(size: int) -> list[np.ndarray]:
    """The powers of an odd number and of its inverse modulo 2**64, kept per Python worker."""
    if not _POWERS or len(_POWERS[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(size + 1, base, dtype=np.uint64)
            factors[0] = 1
            _POWERS[i:i + 1] = [np.cumprod(factors, dtype=np.uint64)]
    return _POWERS


class RollingHash:
    """Hashes of all stretches of one length of some bytes, each in a few operations."""

    def __init__(self, data: np.ndarray):
        self.up, down = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * down[: len(data)], out=self.sums[1:])

    def all_of(self, length: int) -> np.ndarray:
        return (self.sums[length:] - self.sums[:-length]) * self.up[: len(self.sums) - length]


def _digests(data: bytes, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A cryptographic digest of each stretch, as a number."""
    view = memoryview(data)
    return np.frombuffer(b"".join([hashlib.blake2b(view[a:b], digest_size=8).digest() for a, b in zip(start.tolist(), stop.tolist())]), dtype=np.int64)


def _scrambled(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def anchored_runs(data: np.ndarray, length: int = LENGTH, lead: int = LEAD) -> tuple[np.ndarray, ...]:
    """The runs of windows of one text: key (hash at the anchor), segment (digest of all bytes), start, windows."""
    found = []
    for at in range(0, max(0, len(data) - length + 1), _CHUNK):
        part = data[at:at + _CHUNK + length - 1]
        rolling = RollingHash(part)
        leads = rolling.all_of(lead)
        low = np.uint64(2 * _CHUNK - 1)
        # The place in the low bits makes the first of equal hashes the smallest.
        order = (_scrambled(leads) & ~low) | np.arange(len(leads), dtype=np.uint64)
        width, windows = length - lead + 1, len(part) - length + 1
        rows = np.concatenate([order, np.full(-len(order) % width, ~np.uint64(0))]).reshape(-1, width)
        from_left = np.minimum.accumulate(rows, axis=1).ravel()
        from_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        anchor = (np.minimum(from_right[:windows], from_left[width - 1:width - 1 + windows]) & low).astype(np.int64)
        start = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        stop = np.append(start[1:], windows)
        segment = _digests(part.tobytes(), start, stop - 1 + length)
        found.append((leads[anchor[start]].view(np.int64), segment, start + at, stop - start))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, dtype=np.int64),) * 4


def suffix_entries(rows: DataFrame, length: int = LENGTH, lead: int = LEAD) -> DataFrame:
    """(doc_id, key, segment, start, windows) of every run in ``rows`` (doc_id, data)."""
    id_type = dict(rows.dtypes)["doc_id"]

    def entries(batches):
        for batch in batches:
            for ids, texts in ((batch["doc_id"].slice(i, 256), batch["data"].slice(i, 256)) for i in range(0, batch.num_rows, 256)):
                runs = [anchored_runs(np.frombuffer(t.as_py(), dtype=np.uint8), length, lead) for t in texts]
                owner = pa.array(np.repeat(np.arange(len(runs)), [len(r[0]) for r in runs]))
                yield pa.RecordBatch.from_arrays([ids.take(owner), *(pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*runs))],
                                                 ["doc_id", "key", "segment", "start", "windows"])

    return rows.mapInArrow(entries, f"doc_id {id_type}, key bigint, segment bigint, start bigint, windows bigint")


class SuffixIndex:
    """Suffix arrays of all batches so far, in levels whose sizes double.

    ``levels`` (batches and folder of each) and ``matches`` (folders) are all that it knows.
    With them a stored index is opened again, for later batches.
    """

    def __init__(self, spark: SparkSession, levels: Sequence[tuple[int, str]] = (), matches: Sequence[str] = ()):
        self.spark, self.levels, self.matches = spark, list(levels), list(matches)

    def add(self, entries: DataFrame) -> DataFrame:
        """Index a batch, and return the keys in it that occur again, in the batch itself or in a level."""
        path = self._written(entries.groupBy("key", "segment").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("first")))
        keys = self._read(path).groupBy("key").agg(F.sum("n").alias("n"))
        again = keys.filter("n > 1").select("key")
        for _, level in self.levels:
            again = again.union(keys.select("key").join(self._read(level).select("key"), "key", "left_semi"))
        self.matches.append(scratch_path(self.spark, "suffix-matches"))
        again.distinct().write.parquet(self.matches[-1])
        size, equal = 1, [path]
        while self.levels and self.levels[-1][0] == size:
            equal.append(self.levels.pop()[1])
            size *= 2
        self.levels.append((size, self._written(self._merged(equal)) if size > 1 else path))
        return self._read(self.matches[-1])

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.parquet(*paths)

    def _written(self, array: DataFrame) -> str:
        path = scratch_path(self.spark, "suffix-array")
        array.sortWithinPartitions("key", "segment").write.parquet(path)
        return path

    def _merged(self, paths: list[str]) -> DataFrame:
        return self._read(*paths).groupBy("key", "segment").agg(F.sum("n").alias("n"), F.min("first").alias("first"))

    def repeated(self) -> DataFrame:
        """The runs of all levels whose keys scans have found again; adds kinds, the number of different runs with the key."""
        found = self._merged([path for _, path in self.levels]).join(self._read(*self.matches).distinct(), "key", "left_semi")
        runs = stored(self.spark, found, "matched-runs")
        return runs.join(runs.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")), "key")


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2] - edges[::2]


def _windows(parts: pa.Array, length: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all parts, and per window in a part where it starts in them, the number of its part and its place in that."""
    data, sizes = b"".join(parts.to_pylist()), np.array([len(p.as_py()) for p in parts])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)[: len(data) - length + 1]
    whole = np.flatnonzero(np.arange(len(owner)) + length <= ends[owner])
    return data, whole, owner[whole], whole - (ends - sizes)[owner[whole]]


def occur_again(data: bytes, at: np.ndarray, hashes: np.ndarray, length: int) -> np.ndarray:
    """Whether each string of ``length`` bytes that starts at one of ``at`` equals another of them.

    Equal hashes are checked by the bytes: each string against the first with its hash,
    neighbours together.  If one differs, all are told apart by their bytes alone.
    """
    _, first, which, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    later = np.flatnonzero(first[which] != np.arange(len(at)))
    if not len(later):
        return np.zeros(len(at), dtype=bool)
    here, there = at[later], at[first[which[later]]]
    starts = np.append(0, np.flatnonzero((np.diff(here) != 1) | (np.diff(there) != 1)) + 1)
    sizes = np.diff(np.append(starts, len(here))) - 1 + length
    view = memoryview(data)
    for a, b, size in zip(here[starts].tolist(), there[starts].tolist(), sizes.tolist()):
        if view[a:a + size] != view[b:b + size]:
            seen = Counter(data[i:i + length] for i in at.tolist())
            return np.array([seen[data[i:i + length]] > 1 for i in at.tolist()])
    return times[which] > 1


def _compare(length: int, crowd: int):
    """Find the windows that several of the runs with one anchor share, unless it is crowded; rows come ordered by key."""

    def compared(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        data, at, owner, place = _windows(table["part"].chunk(0), length)
        flags = occur_again(data, at, RollingHash(np.frombuffer(data, dtype=np.uint8)).all_of(length)[at], length)
        # A break between parts keeps their ranges apart.
        position = np.arange(len(flags)) + owner
        spread = np.zeros(len(flags) + int(owner[-1]) + 1, dtype=bool)
        spread[position] = flags
        at, count = _ranges(spread)
        window = np.searchsorted(position, at)
        rows = pa.array(owner[window])
        start = table["start"].to_numpy()[owner[window]] + place[window]
        return pa.RecordBatch.from_arrays([table["doc_id"].chunk(0).take(rows), pa.array(start), pa.array(count.astype(np.int64))],
                                          ["doc_id", "start", "windows"])

    def run(batches):
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            batch = batch.filter(pc.less_equal(batch["kinds"], crowd))
            for piece in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                waiting.append(piece)
                if sum(b.num_rows for b in waiting) >= CROWD:
                    table = pa.Table.from_batches(waiting)
                    keys = table["key"].to_numpy()
                    complete = int(np.searchsorted(keys, keys[-1]))
                    if complete:
                        yield compared(table.slice(0, complete))
                        waiting = table.slice(complete).to_batches()
        if waiting:
            yield compared(pa.Table.from_batches(waiting))

    return run


def _window_digests(length: int, crowd: int):
    """A digest of each window in the runs of crowded anchors."""

    def run(batches):
        for batch in batches:
            batch = batch.filter(pc.greater(batch["kinds"], crowd))
            for piece in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                data, at, owner, place = _windows(piece["part"], length)
                rows = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"].take(rows), piece["key"].take(rows), pa.array(piece["start"].to_numpy()[owner] + place),
                     pa.array(_digests(data, at, at + length))], ["doc_id", "key", "start", "digest"])

    return run


def repeated_windows(spark: SparkSession, rows: DataFrame, length: int = LENGTH, lead: int = LEAD, batches: int = BATCHES,
                     crowd: int = CROWD, index: SuffixIndex | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """(doc_id, start, windows): all places in ``rows`` (doc_id, data) where a string of ``length`` bytes starts that also starts elsewhere.

    To go on with an ``index``, give the ``earlier`` rows that it holds; only places in the new ones are returned.
    """
    id_type = dict(rows.dtypes)["doc_id"]
    entries = stored(spark, suffix_entries(rows, length, lead), "suffix-entries")
    index = index or SuffixIndex(spark)
    for number in range(batches):
        index.add(entries.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == number))
    runs = stored(spark, index.repeated(), "repeated-runs")
    whole = entries.join(runs.filter("n > 1").select("key", "segment"), ["key", "segment"]).select("doc_id", "start", "windows")

    wanted = (runs.filter("kinds > 1").select("first.*", "key", "kinds").groupBy("doc_id")
              .agg(F.collect_list(F.struct("key", "kinds", "start", "windows")).alias("runs")))
    parts = (rows if earlier is None else rows.unionByName(earlier)).join(wanted, "doc_id").select("doc_id", F.explode(F.transform("runs", lambda r: F.struct(
        r["key"].alias("key"), r["kinds"].alias("kinds"), r["start"].alias("start"),
        F.substring("data", (r["start"] + 1).cast("int"), (r["windows"] + length - 1).cast("int")).alias("part")))).alias("r")).select("doc_id", "r.*")
    # Parts are not stored: in one plan with them, a later join of the places to ``rows`` shares their shuffle of the texts.
    # All that follows shares the shuffle of the parts, so each function picks its own; those of a crowded anchor go to many tasks.
    dealt = parts.repartition("key", F.when(F.col("kinds") > crowd, F.xxhash64("doc_id", "start")))
    shared = dealt.sortWithinPartitions("key").mapInArrow(_compare(length, crowd), f"doc_id {id_type}, start bigint, windows bigint")
    digests = dealt.mapInArrow(_window_digests(length, crowd), f"doc_id {id_type}, key bigint, start bigint, digest bigint")
    again = digests.groupBy("key", "digest").count().filter("count > 1").select("key", "digest")
    found = whole.union(shared).union(digests.join(again, ["key", "digest"]).select("doc_id", "start", F.lit(1).cast("long")))
    return found if earlier is None else found.join(rows.select("doc_id"), "doc_id", "left_semi")


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, data): whole texts as UTF-8, null texts empty, under their id and a hash of the text.

    So rows without an id, and different texts with one id, are told apart.
    """
    rows = ids_and_texts(docs, id_col, text_col)
    return rows.select(F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash")).alias("doc_id"), F.col("text").cast("binary").alias("data"))


def repeated_spans(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   **how) -> DataFrame:
    """Per row: doc_id, data (the whole text as UTF-8) and windows, the places (start, windows) of repeated strings, null if none.

    Null texts are empty.  Rows may lack an id or repeat one; a repeated row is a copy like any other.
    """
    rows = keyed_texts(docs, id_col, text_col)
    places = repeated_windows(spark, rows, length, **how).groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows")).alias("windows"))
    return rows.join(places, "doc_id", "left").select("doc_id.id", "data", "windows").withColumnRenamed("id", "doc_id")


def cut(data: bytes, windows: list[dict] | None, length: int = LENGTH) -> tuple[bytes, list[tuple[int, int]]]:
    """The bytes that no repeated string covers, and the removed spans between them."""
    spans: list[tuple[int, int]] = []
    for start, stop in sorted((w["start"], w["start"] + w["windows"] - 1 + length) for w in windows or ()):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(stop, spans[-1][1]))
        else:
            spans.append((start, stop))
    edges = [0, *(e for span in spans for e in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), spans


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its bytes, how many lie in repeated passages, in how many spans, and the rest, as a digest and as text."""
    found = repeated_spans(spark, spark.read.parquet(f"{folder}/documents.parquet"))

    def measure(data: pa.Array, windows: pa.Array) -> pa.Array:
        rows = []
        for text, places in zip(data, windows):
            text = text.as_py()
            kept, spans = cut(text, places.as_py())
            # A passage may begin or end within a character.
            rows.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
        columns = list(zip(*rows)) if rows else [()] * 5
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()] * 2)],
                                          ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    once = F.arrow_udf(measure, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text string").asNondeterministic()
    return found.select("doc_id", once("data", "windows").alias("m")).select("doc_id", "m.*")
