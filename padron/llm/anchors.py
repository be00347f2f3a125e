"""Find candidate duplicate spans in a corpus and assign partition keys that co-locate their occurrences.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the minimum hash of its
half-length substrings, so equal windows have equal anchors, and consecutive windows usually share one. All anchor
occurrences are shuffled. An anchor found in two different texts gets a *home*: a partition key derived from its
position in the text with the lowest hash. A copied passage has the same home throughout, so it is shuffled as one
span (a *stretch*). No other window can be a duplicate.

Hashes are only used for routing. :mod:`padron.llm.substrings` compares the actual bytes to decide what to remove.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import collect_list, expr

from padron.llm.batches import (
    CACHE_BYTES,
    SpanHasher,
    concat_ranges,
    run_start_mask,
    mix64,
    to_utf8_buffer,
)
from padron.llm.corpus import get_shuffle_partitions
from padron.operators.joins import join_lookup
from padron.session import stash, task_rows

# Converts a task's row budget to bytes, which sets both the scan size and the corpus bytes covered by one bucket.
_BYTES_PER_ROW = 80

# Occurrences are shuffled in compressed packs. Capping the packs per scan or bucket keeps them large at any scale.
_MAX_FAN_OUT = 512

# Size of the text chunk that maps to one home.
_HOME_BYTES = 8 * 1024

# An anchor with more occurrences than this is a hot key, and only one representative (_SPEAKER) goes to its bucket.
# The rest are deferred (_WAITING) and get their home from a later lookup join.
_HOT_ANCHOR_THRESHOLD = 8
_SPEAKER, _WAITING = 1, 2

# An anchor's low 32 bits are its tag, and its high 32 bits are the routing key that selects its bucket.
_OCCURRENCE_DTYPE = np.dtype(
    [("anchor", "<u8"), ("text", "<i8"), ("part", "<u2"), ("role", "u1")]
)
_PACKED_SCHEMA = "bucket int, sightings binary"


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning their zero-based codes and the count of each code."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return codes, np.bincount(codes)


def _in_order(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort and deduplicate occurrences by anchor and text, also returning each anchor group's start index and size."""
    occurrences = occurrences.take(
        np.lexsort((~occurrences["role"], occurrences["text"], occurrences["anchor"]))
    )
    occurrences = occurrences.compress(
        run_start_mask(occurrences["anchor"], occurrences["text"])
    )
    group_starts = np.flatnonzero(run_start_mask(occurrences["anchor"]))
    return occurrences, group_starts, np.diff(group_starts, append=len(occurrences))


def _mitigate_anchor_skew(occurrences: np.ndarray) -> np.ndarray:
    """Prevent bucket skew from hot anchors by salting the routing keys of deferred occurrences with their text hash."""
    codes, counts = _factorize(occurrences["anchor"])
    is_hot = (counts[codes] > _HOT_ANCHOR_THRESHOLD) & (occurrences["role"] != _WAITING)
    hot, group_starts, group_sizes = _in_order(occurrences.compress(is_hot))
    is_deferred = ~run_start_mask(hot["anchor"])
    hot["role"][group_starts[group_sizes > 1]], hot["role"][is_deferred] = (
        _SPEAKER,
        _WAITING,
    )
    hot["anchor"][is_deferred] ^= hot["text"][is_deferred].view(np.uint64) << 32
    return np.concatenate([occurrences.compress(~is_hot), hot])


def _unpack_occurrences(packs: pa.Table) -> np.ndarray:
    contents = map(
        zstandard.ZstdDecompressor().decompress, packs["sightings"].to_pylist()
    )
    return np.frombuffer(b"".join(contents), _OCCURRENCE_DTYPE)


def _route_shared_anchors(packs: pa.Table) -> pa.Table:
    """Return the occurrences of shared anchors with their ``home``, which is null for deferred occurrences."""
    occurrences = _unpack_occurrences(packs)
    codes, counts = _factorize(occurrences["anchor"])
    is_deferred = occurrences["role"] == _WAITING
    is_representative = occurrences["role"] == _SPEAKER
    candidates, group_starts, group_sizes = _in_order(
        occurrences.compress(~is_deferred & ((counts[codes] > 1) | is_representative))
    )
    is_shared = np.repeat(group_sizes > 1, group_sizes) | (
        candidates["role"] == _SPEAKER
    )
    homes = np.repeat(
        candidates["text"][group_starts] + candidates["part"][group_starts], group_sizes
    )[is_shared].astype(np.int32)
    candidates = np.concatenate(
        [candidates.compress(is_shared), occurrences.compress(is_deferred)]
    )
    return pa.table(
        {
            "hash": candidates["text"].copy(),
            "tag": candidates["anchor"].astype(np.int32),
            "home": pa.concat_arrays(
                [pa.array(homes), pa.nulls(is_deferred.sum(), pa.int32())]
            ),
            "speaker": candidates["role"] == _SPEAKER,
        }
    )


@dataclass(frozen=True)
class AnchorSearch:
    """Candidate search for duplicate windows of ``length`` bytes. Bucket IDs have ``digits`` digits in base ``fan_out``."""

    length: int
    scan_bytes: int
    fan_out: int
    digits: int

    @classmethod
    def for_corpus(
        cls, spark: SparkSession, corpus_bytes: int, length: int
    ) -> AnchorSearch:
        scan_bytes = max(task_rows(spark) * _BYTES_PER_ROW, _HOME_BYTES)
        max_fan_out = min(_MAX_FAN_OUT, task_rows(spark))
        num_buckets = max(
            corpus_bytes / scan_bytes, 2 * spark.sparkContext.defaultParallelism
        )
        digits = math.ceil(math.log(num_buckets, max_fan_out))
        return cls(length, scan_bytes, math.ceil(num_buckets ** (1 / digits)), digits)

    def _runs(
        self, data: np.ndarray, offsets: np.ndarray, start: int, stop: int
    ) -> list[np.ndarray]:
        """Return the text index, offset, window count and anchor of each run of same-anchor windows in ``[start, stop)``."""
        min_hashes, covered = (
            SpanHasher(data[start : stop + self.length - 1]).grams(self.length // 2),
            1,
        )
        while step := min(covered, self.length - self.length // 2 + 1 - covered):
            min_hashes, covered = (
                np.minimum(min_hashes[:-step], min_hashes[step:]),
                covered + step,
            )
        is_run_start = run_start_mask(min_hashes)
        is_run_start[
            offsets[slice(*np.searchsorted(offsets, [start, start + len(min_hashes)]))]
            - start
        ] = True
        starts = np.flatnonzero(is_run_start) + start
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts, start + len(min_hashes))[1:],
            offsets[text_indices + 1] - self.length + 1,
        )
        return [
            column[stops > starts]
            for column in (
                text_indices,
                starts,
                stops - starts,
                mix64(min_hashes[starts - start]),
            )
        ]

    def _scans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield anchor runs for at most ``scan_bytes`` bytes at a time. A scan may end in the middle of a text."""
        for start in range(0, len(data), self.scan_bytes):
            stop = min(start + self.scan_bytes, len(data))
            chunk_runs = (
                self._runs(data, offsets, *bounds)
                for bounds in pairwise([*range(start, stop, CACHE_BYTES), stop])
            )
            yield tuple(map(np.concatenate, zip(*chunk_runs)))

    def _forward(
        self, occurrences: np.ndarray, bucket: int, digit: int
    ) -> pa.RecordBatch:
        """Pack occurrences by target bucket: ``bucket`` with one digit replaced by that digit of their routing key."""
        occurrences, place_value = (
            _mitigate_anchor_skew(occurrences),
            self.fan_out**digit,
        )
        target_digits = (
            (occurrences["anchor"] >> 32) // place_value % self.fan_out
        ).astype(np.uint16)
        if digit == self.digits - 1:
            occurrences["anchor"] &= 0xFFFFFFFF
        order = np.argsort(target_digits, kind="stable")
        compressor = zstandard.ZstdCompressor(level=1)
        starts = np.flatnonzero(run_start_mask(target_digits[order]))
        packs = [
            compressor.compress(occurrences.take(indices).tobytes())
            for indices in np.split(order, starts)[1:]
        ]
        target_buckets = (
            bucket
            + (
                target_digits[order[starts]].astype(np.int32)
                - bucket // place_value % self.fan_out
            )
            * place_value
        )
        return pa.record_batch(
            {"bucket": target_buckets, "sightings": pa.array(packs, pa.binary())}
        )

    def _sight(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (data, offsets), hashes = (
                to_utf8_buffer(batch["text"]),
                batch["hash"].to_numpy(),
            )
            for text_indices, starts, _, anchors in self._scans(data, offsets):
                occurrences = np.zeros(len(anchors), _OCCURRENCE_DTYPE)
                occurrences["anchor"], occurrences["text"] = (
                    anchors,
                    hashes[text_indices],
                )
                occurrences["part"] = (starts - offsets[text_indices]) // _HOME_BYTES
                yield self._forward(
                    occurrences, int(anchors.sum()) % self.fan_out**self.digits, 0
                )

    def homes(self, texts: DataFrame) -> DataFrame:
        """Return the ``hash`` of each ``text`` with shared anchors, and their ``homes`` packed as ``tag << 32 | home``."""

        def group_by_bucket(packs: DataFrame) -> GroupedData:
            num_partitions = min(
                get_shuffle_partitions(texts.sparkSession), self.fan_out**self.digits
            )
            return packs.repartitionById(num_partitions, "bucket").groupBy("bucket")

        def route_by_digit(packs: DataFrame, digit: int) -> DataFrame:
            return group_by_bucket(packs).applyInArrow(
                lambda group: pa.table(
                    self._forward(
                        _unpack_occurrences(group), group["bucket"][0].as_py(), digit
                    )
                ),
                _PACKED_SCHEMA,
            )

        # Sort the input so a retried task picks the same representatives as the first attempt.
        packs = reduce(
            route_by_digit,
            range(1, self.digits),
            texts.sortWithinPartitions("hash").mapInArrow(self._sight, _PACKED_SCHEMA),
        )
        shared = stash(
            group_by_bucket(packs).applyInArrow(
                _route_shared_anchors, "hash long, tag int, home int, speaker boolean"
            )
        )
        hot_anchor_homes = shared.filter("speaker").select("tag", "home").distinct()
        resolved = join_lookup(
            shared.filter("home IS NULL").select("hash", "tag"),
            hot_anchor_homes,
            ["tag"],
            spread_by=["hash"],
        )
        assignments = (
            shared.filter("home IS NOT NULL").drop("speaker").unionByName(resolved)
        )
        entry = expr("shiftleft(bigint(tag), 32) | (home & 4294967295)")
        return assignments.groupBy("hash").agg(collect_list(entry).alias("homes"))

    def stretches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Given documents with their ``homes``, yield the ``start`` and ``data`` of each span of windows sharing a ``home``."""
        for batch in batches:
            entries = batch["homes"].flatten().to_numpy().view(np.uint64)
            lookup_keys = (
                batch["homes"].value_parent_indices().to_numpy().view(np.uint64) << 32
                | entries >> 32
            )
            order, (data, offsets) = np.argsort(lookup_keys), to_utf8_buffer(
                batch["text"]
            )
            lookup_keys, lookup_homes = lookup_keys[order], entries[order].astype(
                np.uint32
            )
            for text_indices, starts, window_counts, anchors in self._scans(
                data, offsets
            ):
                probe_keys = text_indices.view(np.uint64) << 32 | anchors & 0xFFFFFFFF
                match_starts, match_stops = (
                    np.searchsorted(lookup_keys, probe_keys, side)
                    for side in ("left", "right")
                )
                runs = np.repeat(np.arange(len(probe_keys)), match_stops - match_starts)
                runs = np.sort(
                    lookup_homes[
                        concat_ranges(match_starts, match_stops - match_starts)
                    ].astype(np.int64)
                    << 32
                    | runs
                )
                homes, runs = np.divmod(runs[run_start_mask(runs)], 1 << 32)
                text_indices, starts, ends = (
                    text_indices[runs],
                    starts[runs],
                    starts[runs] + window_counts[runs],
                )
                is_span_start = run_start_mask(homes, starts // CACHE_BYTES) | (
                    starts != np.roll(ends, 1)
                )
                text_indices, starts, ends = (
                    text_indices[is_span_start],
                    starts[is_span_start],
                    ends[np.roll(is_span_start, -1)] + self.length - 1,
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(text_indices),
                        "doc_id": batch["doc_id"].take(text_indices),
                        "start": starts - offsets[text_indices],
                        "home": homes[is_span_start],
                        "data": pa.array(
                            [
                                data[start:end].tobytes()
                                for start, end in zip(starts, ends)
                            ],
                            pa.binary(),
                        ),
                    }
                )
