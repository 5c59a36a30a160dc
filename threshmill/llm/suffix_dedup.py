"""Exact substring deduplication using a suffix array partitioned into buckets.

Each suffix is bucketed by its *seed*, or minimizer: the short substring with the lowest hash in its
first `min_length` bytes. Suffixes that share those bytes have the same seed, so every relevant LCP
interval falls within one bucket, and buckets can be sorted and scanned independently.

Adjacent suffixes usually share a seed and are shuffled together as one *run* of bytes. A seed that
occurs once in the corpus cannot be part of a repeat, so its run is never shuffled. Identical runs
are deduplicated before sorting. A bucket with too many distinct runs is split using longer seeds.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from threshmill.functions.batches import slice_batches
from threshmill.functions.common import bind
from threshmill.functions.hashing import fingerprint
from threshmill.llm.corpus import DistinctTexts, stash_compressed
from threshmill.llm.rows import content, select_id_and_text, join_findings
from threshmill.llm.suffix_array import PREFIX_BYTES, SuffixArray
from threshmill.llm.words import (
    to_bytes_and_offsets,
    splitmix64,
    concat_ranges,
    mark_run_starts,
)
from threshmill.operators.joins import lookup, salted_join
from threshmill.scratch import measure, materialize

_HASH_BASE = 0x9E3779B97F4A7C15
_BYTES_PER_CHUNK = 1 << 15
_RUNS_SCHEMA = (
    "text_no bigint, n_copies bigint, start bigint, seed bigint, bytes binary"
)


class RepeatedSubstrings:
    """Find substrings of at least `min_length` UTF-8 bytes that occur more than once in the corpus.

    Occurrences may overlap and may be in the same document, but never cross a document boundary.
    Null text is treated as empty. Every row is a document regardless of its id: a duplicate row
    counts as a repeat, and null ids pass through. Only ``doc_id`` and ``text`` are used, and empty
    input produces empty output. Each task sorts about `runs_per_sort` runs at a time.
    """

    def __init__(
        self, docs: DataFrame, min_length: int = 200, runs_per_sort: int = 4096
    ):
        if min_length < PREFIX_BYTES:
            raise ValueError(f"min_length must be at least {PREFIX_BYTES}.")
        self._whole_rows = docs
        self._docs = select_id_and_text(docs)
        self._min_length = min_length
        self._runs_per_sort = runs_per_sort
        self._texts = DistinctTexts(self._docs)
        self._runs = self._runs_in_small_buckets()

    def removed(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_bytes``, repeated ``spans`` and ``kept`` bytes.

        Every occurrence is removed, including the first. Spans are maximal and sorted, with
        ``start`` and exclusive ``end`` as byte offsets. A span may split a multibyte character.
        """
        docs_with_spans = join_findings(self._docs, self._spans).select(
            "doc_id",
            coalesce("text", lit("")).cast("binary").alias("bytes"),
            coalesce("spans", F.array()).alias("spans"),
        )
        kept_bytes = bind(col("bytes"), lambda data: _remove_spans(data, col("spans")))
        n_bytes = octet_length("bytes").cast("long")
        return docs_with_spans.select(
            "doc_id", n_bytes.alias("n_bytes"), "spans", kept_bytes.alias("kept")
        )

    def cleaned(self) -> DataFrame:
        """Return all input rows and columns, with the spans from `removed` stripped from ``text``.

        Spans are expanded to character boundaries, so valid UTF-8 stays valid. Null text stays
        null, and text that is entirely repeated becomes empty.
        """
        text = col("doc.text").cast("string")
        spans = col("spans")
        kept_bytes = bind(
            text.cast("binary"),
            lambda data: _remove_spans(data, _expand_to_char_boundaries(data, spans)),
        )
        cleaned_text = when(spans.isNull(), text).otherwise(kept_bytes.cast("string"))
        keyed_docs = self._whole_rows.select(struct("*").alias("doc"), content())
        return (
            lookup(keyed_docs, self._spans, ["content"], "left")
            .select(col("doc").withField("text", cleaned_text).alias("doc"))
            .select("doc.*")
        )

    def groups(self) -> DataFrame:
        """Return one row per occurrence of each maximal repeat.

        The columns are ``repeat_id``, ``length``, ``doc_id`` and ``start``. No repeat can be
        extended in either direction, and together they cover exactly the spans from `removed`.
        A long repeat is omitted if each of its parts has additional occurrences, and therefore its
        own group. For periodic text with a period of up to about half of `min_length`, only some
        of the quadratically many overlapping occurrences are listed.
        """
        parts = materialize(
            self._scan(
                _find_repeat_occurrences,
                "run binary, offset bigint, length bigint, part binary",
            )
        )
        first_occurrences = parts.groupBy("part").agg(
            F.min(struct("text_no", "start")).alias("first")
        )
        parts = lookup(parts, first_occurrences, ["part"]).withColumns(
            {"shift": col("start") - col("first.start"), "first": col("first.text_no")}
        )
        # Parts of the same repeat occur in the same texts at the same relative offsets.
        layout_hash = bit_xor(xxhash64("text_no", "shift")).alias("layout")
        parts = lookup(parts, parts.groupBy("part").agg(layout_hash), ["part"])
        chains = _merge_spans(parts, ["layout", "first", "text_no", "shift"])
        repeats = self._extended(
            materialize(chains.withColumn("chain", col("start") - col("shift")))
        )
        repeats = repeats.join(self._texts.rows.select("text_no", "content"), "text_no")
        keyed_docs = self._docs.select("doc_id", content())
        return lookup(keyed_docs, repeats, ["content"]).select(
            "repeat_id", "length", "doc_id", "start"
        )

    @cached_property
    def _spans(self) -> DataFrame:
        """The sorted ``spans`` for each ``content`` that contains a repeat."""
        covered_spans = self._scan(
            _find_covered_spans, "run binary, offset bigint, length bigint"
        )
        return (
            _merge_spans(covered_spans, ["text_no"])
            .groupBy("text_no")
            .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
            .join(self._texts.rows.select("text_no", "content"), "text_no")
            .drop("text_no")
        )

    def _runs_in_small_buckets(self) -> DataFrame:
        """Return runs with a repeated seed, fingerprinted as ``run``. Splits oversized buckets."""
        min_length, window_size = self._min_length, self._min_length // 2

        def extract_seeds(shard: pa.Table) -> np.ndarray:
            runs = _split_into_runs(shard["text"], min_length, window_size)
            is_known_repeat = (
                runs.is_cyclic | (shard["n_copies"].to_numpy() > 1)[runs.row]
            )
            return np.concatenate([runs.seed, runs.seed[is_known_repeat]])

        def select_candidate_runs(
            shard: pa.Table, get_counts: Callable[[np.ndarray], np.ndarray]
        ) -> pa.Table:
            runs = _split_into_runs(shard["text"], min_length, window_size)
            is_repeated = get_counts(runs.seed) > 1
            return _build_run_table(
                shard, "text", _SuffixRuns(*(field[is_repeated] for field in runs))
            )

        run_key = fingerprint(col("bytes"))
        runs_by_level = []
        runs = self._texts.map_with_counts(
            extract_seeds,
            window_size // 2,
            select_candidate_runs,
            _RUNS_SCHEMA,
            run=run_key,
        )
        while True:
            bucket_sizes = runs.groupBy("seed").agg(
                count_distinct("run").alias("n_runs")
            )
            skewed_seeds = measure(
                bucket_sizes.where(col("n_runs") > self._runs_per_sort).select("seed")
            )
            # At window size 1 the seed is the entire run, so only identical runs share a bucket.
            if skewed_seeds.n_rows == 0 or window_size == 1:
                return reduce(DataFrame.union, runs_by_level, runs)
            runs_by_level.append(lookup(runs, skewed_seeds, ["seed"], "left_anti"))
            window_size = max(1, window_size // 4)
            split_runs = _resplit_runs(
                lookup(runs, skewed_seeds, ["seed"], "left_semi"),
                min_length,
                window_size,
            )
            runs = stash_compressed(split_runs.withColumn("run", run_key))

    def _scan(
        self, find_matches: Callable[[SuffixArray, pa.Array], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `find_matches` to each bucket's suffix array and join back to all matching runs."""
        min_length = self._min_length

        def scan_buckets(runs: pa.Table) -> pa.Table:
            buckets = runs["seed"].to_numpy()
            has_duplicates = runs["n_copies"].to_numpy() > 1
            return find_matches(
                SuffixArray(runs["bytes"], buckets, has_duplicates, min_length),
                runs["run"],
            )

        n_sort_groups = max(1, math.ceil(self._runs.count() / self._runs_per_sort))
        matches = materialize(
            self._runs.groupBy("seed", "run", "bytes")
            .agg(F.sum("n_copies").alias("n_copies"))
            .withColumn("sort_no", pmod("seed", lit(n_sort_groups)))
            .groupBy("sort_no")
            .applyInArrow(scan_buckets, schema)
        )
        return (
            salted_join(self._runs.select("run", "text_no", "start"), matches, ["run"])
            .withColumn("start", col("start") + col("offset"))
            .withColumn("end", col("start") + col("length"))
            .drop("run", "offset", "length")
        )

    def _extended(self, chains: DataFrame) -> DataFrame:
        """Extend each chain of merged parts in both directions while all its occurrences match."""
        texts = self._texts.rows.select("text_no", col("text").cast("binary"))
        text_pairs = salted_join(chains, texts, ["text_no"])
        text_pairs = salted_join(
            text_pairs, texts.toDF("first", "other"), ["first"], key_source=chains
        )
        extension_udf = arrow_udf(
            _common_extension_lengths, "before bigint, after bigint"
        )
        extensions = materialize(
            text_pairs.select(
                *chains.columns,
                extension_udf("text", "start", "other", "chain").alias("agree"),
            )
        )
        min_extensions = extensions.groupBy("layout", "chain").agg(
            F.min("agree.before").alias("before"), F.min("agree.after").alias("after")
        )
        return (
            lookup(extensions, min_extensions, ["layout", "chain"])
            .select(
                xxhash64("layout", col("chain") - col("before")).alias("repeat_id"),
                (col("before") + col("after")).alias("length"),
                "text_no",
                (col("start") - col("before")).alias("start"),
            )
            .distinct()
        )


class _SuffixRuns(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    seed: np.ndarray
    # Whether the seed occurs twice in the run, which can then repeat within itself.
    is_cyclic: np.ndarray


def _split_into_runs(texts: pa.Array, min_length: int, window_size: int) -> _SuffixRuns:
    """Split texts into runs of up to `window_size` consecutive suffixes that share a seed.

    Each suffix's seed starts within its first `window_size` bytes.
    """
    data, boundaries = to_bytes_and_offsets(texts)
    seed_changes, seeds, cycles = _find_minimizers(data, min_length, window_size)
    start_limits = np.maximum(boundaries[1:] - min_length + 1, boundaries[:-1])
    splits = np.sort(np.concatenate([seed_changes, boundaries, start_limits]))
    row = boundaries[:-1].searchsorted(splits[:-1], "right") - 1
    n_runs = np.where(
        splits[:-1] < start_limits[row], -(-np.diff(splits) // window_size), 0
    )
    start = np.repeat(splits[:-1], n_runs) + window_size * concat_ranges(0, n_runs)
    end = np.minimum(start + window_size, np.repeat(splits[1:], n_runs))
    row = np.repeat(row, n_runs)
    seed = splitmix64(seeds[seed_changes.searchsorted(start, "right") - 1])
    is_cyclic = cycles.searchsorted(start) < cycles.searchsorted(end)
    return _SuffixRuns(
        row, start - boundaries[row], end - start + min_length - 1, seed, is_cyclic
    )


def _find_minimizers(
    data: np.ndarray, min_length: int, window_size: int
) -> list[np.ndarray]:
    """Compute sliding-window minimizers (seeds) with a rolling hash.

    Return the offsets where the seed changes, the new hash at each of them, and the offsets where
    a seed leaves the window and is replaced by an equal one.
    """
    seed_length = min_length - window_size + 1
    chunk_size = _BYTES_PER_CHUNK + min_length
    powers = np.cumprod(np.full(chunk_size, _HASH_BASE, np.uint64))
    inverses = (
        np.cumprod(np.full(chunk_size, pow(_HASH_BASE, -1, 1 << 64), np.uint64))
        * _HASH_BASE
    )
    results = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for offset in range(0, len(data) - min_length + 1, _BYTES_PER_CHUNK):
        chunk = data[offset : offset + chunk_size]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = (prefix_sums[seed_length:] - prefix_sums[:-seed_length]) * inverses[
            : len(prefix_sums) - seed_length
        ]
        min_hashes, width = hashes, 1
        while step := min(width, window_size - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        is_new_seed = mark_run_starts(min_hashes)
        cycles = np.flatnonzero(
            (hashes[: len(min_hashes) - 1] == min_hashes[:-1]) & ~is_new_seed[1:]
        )
        # Chunks overlap by one suffix, which the previous chunk has already processed.
        is_new_seed[0] = offset == 0
        results.append(
            (
                offset + np.flatnonzero(is_new_seed),
                min_hashes[is_new_seed],
                offset + cycles,
            )
        )
    return [np.concatenate(column) for column in zip(*results)]


def _build_run_table(
    source: pa.Table, column: str, runs: _SuffixRuns, base_offset: np.ndarray | int = 0
):
    texts = source[column].cast(pa.large_binary()).to_pylist()
    slices = zip(runs.row.tolist(), runs.start.tolist(), runs.length.tolist())
    return pa.table(
        {
            "text_no": source["text_no"].take(runs.row),
            "n_copies": source["n_copies"].take(runs.row),
            "start": base_offset + runs.start,
            "seed": runs.seed.view(np.int64),
            "bytes": pa.array(
                [texts[row][start : start + length] for row, start, length in slices],
                pa.binary(),
            ),
        }
    )


def _resplit_runs(runs: DataFrame, min_length: int, window_size: int) -> DataFrame:
    def resplit_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            split_runs = _split_into_runs(batch["bytes"], min_length, window_size)
            base_offset = batch["start"].to_numpy()[split_runs.row]
            yield from _build_run_table(
                batch, "bytes", split_runs, base_offset
            ).to_batches()

    return runs.mapInArrow(resplit_partition, _RUNS_SCHEMA)


def _find_covered_spans(array: SuffixArray, runs: pa.Array) -> pa.Table:
    """Return the span of each run covered by maximal repeats. A run is too short for two spans."""
    lengths = np.zeros(len(array.lcp), np.int64)
    # Parents are yielded after their children. Reverse so the longer child lengths overwrite them.
    for length, first, end in reversed(list(array.maximal_repeats())):
        lengths[first:end] = length
    entries = np.flatnonzero(lengths)
    starts = np.full(len(runs), np.iinfo(np.int64).max)
    ends = np.zeros(len(runs), np.int64)
    np.minimum.at(starts, array.string[entries], array.offset[entries])
    np.maximum.at(ends, array.string[entries], array.offset[entries] + lengths[entries])
    return pa.table({"run": runs, "offset": starts, "length": ends - starts}).filter(
        ends > 0
    )


def _find_repeat_occurrences(array: SuffixArray, runs: pa.Array) -> pa.Table:
    """Return all occurrences of each repeat that is maximal within runs, keyed by one of them."""
    lengths, firsts, ends = (
        np.array(list(array.maximal_repeats()), np.int64).reshape(-1, 3).T
    )
    key_fields = zip(
        runs.take(array.string[firsts]).to_pylist(), array.offset[firsts], lengths
    )
    part_keys = pa.array([b"%s %d %d" % fields for fields in key_fields], pa.binary())
    entries = concat_ranges(firsts, ends - firsts)
    part_indices = np.repeat(np.arange(len(ends)), ends - firsts)
    return pa.table(
        {
            "run": runs.take(array.string[entries]),
            "offset": array.offset[entries],
            "length": lengths[part_indices],
            "part": part_keys.take(part_indices),
        }
    ).filter(~array.is_copy[entries])


def _common_extension_lengths(
    texts: pa.Array, starts: pa.Array, others: pa.Array, places: pa.Array
) -> pa.Array:
    """Count the matching bytes before and after the given offsets in each pair of texts."""

    def common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
        return int(np.append(a[: len(b)] != b[: len(a)], True).argmax())

    lengths = []
    for text, i, other, j in zip(texts, starts.to_pylist(), others, places.to_pylist()):
        a, b = (np.frombuffer(value.as_buffer(), np.uint8) for value in (text, other))
        lengths.append(
            (
                common_prefix_length(a[:i][::-1], b[:j][::-1]),
                common_prefix_length(a[i:], b[j:]),
            )
        )
    return pa.array(lengths, pa.struct([("before", pa.int64()), ("after", pa.int64())]))


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans. `keys` includes the text, which bounds group size."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("follows_gap", col("start") > prev_max_end)
        .withColumn("island", count_if("follows_gap").over(window))
        .groupBy(*keys, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("island")
    )


def _expand_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Expand each span outward to the nearest UTF-8 character boundaries."""

    def is_char_boundary(offset: Column) -> Column:
        return ~substring(data, offset + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))

    def find_boundary(offset: Column, step: int) -> Column:
        candidates = (offset + step * distance for distance in range(4))
        return coalesce(
            *(when(is_char_boundary(candidate), candidate) for candidate in candidates),
            offset,
        )

    def expand_span(span: Column) -> Column:
        return struct(
            find_boundary(span.start, -1).alias("start"),
            find_boundary(span.end, 1).alias("end"),
        )

    return transform(spans, expand_span)


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], octet_length(data).cast("long"))
    # array_join only accepts strings. Casting to string and back preserves the bytes.
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
