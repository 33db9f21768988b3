"""Executor-side word shingling, signature generation and candidate pair verification."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aquagrade.llm.texts import (
    iter_blocks,
    extend_hashes,
    hash_strings,
    list_array,
    run_offsets,
    concat_ranges,
    run_starts,
    mix_hashes,
    pad_runs,
    split_words,
    struct_array,
)

SIGNATURES_SCHEMA = "array<struct<key: long, deleted: boolean, empty: boolean, segment: int, spare: int>>"


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their shingle sets have a Jaccard similarity of at least `min_percent`.

    A text's shingles are its distinct n-grams of `shingle_words` words, with ASCII letters
    lowercased. A shorter text is a single shingle. A text without words has no shingles and never
    matches.
    """

    shingle_words: int = 5
    min_percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("need shingle_words >= 1 and min_percent from 1 to 100")

    def links(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self.min_percent * (total_size - overlap)

    def max_difference(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of `size` and a match no larger."""
        return 2 * size * (100 - self.min_percent) // (100 + self.min_percent)

    def bands(self, size: int) -> range:
        """Return the size bands of a set and any larger set it may match; band b ends at 2^b."""
        max_match_size = 100 * size // self.min_percent
        return range((size - 1).bit_length(), (max_match_size - 1).bit_length() + 1)

    def n_segments(self, band: int) -> int:
        """Return a segment count that lets even the band's largest sets skip a third of probes."""
        return -(-3 * (self.max_difference(2**band) + 1) // 4)


def shingle_sets(texts: pa.Array, similarity: Similarity) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    padding = similarity.shingle_words - 1
    words = split_words(pc.ascii_lower(texts))
    word_hashes, _ = pad_runs(
        hash_strings(words.distinct)[words.codes], words.counts, padding, 0
    )
    window_hashes = np.zeros(len(word_hashes) - padding, np.uint64)
    for offset in range(padding + 1):
        window_hashes = extend_hashes(
            window_hashes, word_hashes[offset : offset + len(window_hashes)]
        )
    window_hashes = mix_hashes(window_hashes)

    hash_sets = []
    for start, end in pairwise(
        (run_offsets(words.counts + padding) + padding).tolist()
    ):
        n_words = end - start - padding
        sorted_hashes = np.sort(
            window_hashes[start : start + max(n_words - padding, min(n_words, 1))]
        )
        hash_sets.append(sorted_hashes[run_starts(sorted_hashes)])
    return hash_sets


def compute_signatures(texts: pa.Array, similarity: Similarity) -> pa.ListArray:
    """Return each text's signatures (SIGNATURES_SCHEMA) in all its size bands.

    Every text must contain a word. A `key` is the hash of the set's shingles in one segment, either
    all of them or with one `deleted`. `segment` is populated only in the set's own band, which is
    the one it probes, and is -1 elsewhere. In that band, each segment provides two probes, which
    find subsets at distance 0 and 1, and any `max_difference` + 1 probes find every match. `spare`
    is the number of probes that can be skipped.
    """
    chunks, lengths = [], np.zeros(len(texts), int)
    for text_index, shingles in enumerate(shingle_sets(texts, similarity)):
        bands = similarity.bands(len(shingles))
        n_spare_probes = (
            2 * similarity.n_segments(bands[0])
            - similarity.max_difference(len(shingles))
            - 1
        )
        for band in bands:
            n_segments = similarity.n_segments(band)
            shingle_segments = (shingles % n_segments).astype(np.int32)
            segment_sizes = np.bincount(shingle_segments, minlength=n_segments)
            # Keys are sums of hashes, so deleting a shingle is a single subtraction.
            segment_keys = mix_hashes(
                np.arange(n_segments, dtype=np.uint64) + (band << 48)
            )
            np.add.at(segment_keys, shingle_segments, shingles)

            segment_ids = np.concatenate(
                [np.arange(n_segments, dtype=np.int32), shingle_segments]
            )
            signatures = struct_array(
                key=np.concatenate(
                    [segment_keys, segment_keys[shingle_segments] - shingles]
                ).view(np.int64),
                deleted=np.arange(len(segment_ids)) >= n_segments,
                empty=np.concatenate(
                    [segment_sizes == 0, segment_sizes[shingle_segments] == 1]
                ),
                segment=(
                    segment_ids if band == bands[0] else np.full_like(segment_ids, -1)
                ),
                spare=np.full_like(segment_ids, n_spare_probes),
            )
            chunks.append(signatures)
            lengths[text_index] += len(signatures)
    return list_array(lengths, pa.concat_arrays(chunks))


@dataclass
class _ShingleSet:
    cell: int
    visiting: bool
    set_id: int
    component: int
    text: pa.Scalar
    hashes: np.ndarray
    width: int

    @cached_property
    def shingles(self) -> set[tuple[bytes, ...]]:
        words = self.text.as_buffer().to_pybytes().lower().split()
        return set(zip(*(words[offset:] for offset in range(self.width)))) or {
            tuple(words)
        }


def verify_candidates(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, skip_connected: bool
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the matches between each cell's probe-side (`visiting`) and build-side sets.

    Rows must be sorted by `cell` and `visiting`, so only one cell's build side is in memory at a
    time. Each match is (probe set id, build set id, intersection size, union size), verified on the
    actual words rather than their hashes. If `skip_connected` is set, pairs already known to be in
    the same connected component are omitted.
    """

    def iter_shingle_sets() -> Iterator[_ShingleSet]:
        for batch in batches:
            for row_slice in iter_blocks(batch["text"]):
                block = batch[row_slice]
                metadata = block.select(
                    ["cell", "visiting", "set_id", "component"]
                ).to_pydict()
                hash_sets = shingle_sets(block["text"], similarity)
                for fields in zip(
                    *metadata.values(), block["text"], hash_sets, strict=True
                ):
                    yield _ShingleSet(*fields, similarity.shingle_words)

    for _, cell_sets in groupby(iter_shingle_sets(), attrgetter("cell")):
        build_sets: list[_ShingleSet] = []
        for is_probe, group in groupby(cell_sets, attrgetter("visiting")):
            if not is_probe:
                build_sets = list(group)
            elif build_sets:
                yield from _verify_cell(build_sets, group, similarity, skip_connected)


def _verify_cell(
    build_sets: list[_ShingleSet],
    probe_sets: Iterable[_ShingleSet],
    similarity: Similarity,
    skip_connected: bool,
) -> Iterator[tuple[int, int, int, int]]:
    sizes = np.array([len(build_set.hashes) for build_set in build_sets])
    component_ids = np.array([build_set.component for build_set in build_sets])
    build_hashes = np.concatenate([build_set.hashes for build_set in build_sets])
    order = np.argsort(build_hashes)
    build_hashes = build_hashes[order]
    set_indices = np.repeat(np.arange(len(build_sets)), sizes)[order]

    for probe_set in probe_sets:
        starts = np.searchsorted(build_hashes, probe_set.hashes)
        hits = concat_ranges(
            starts, np.searchsorted(build_hashes, probe_set.hashes, "right") - starts
        )
        overlaps = np.bincount(set_indices[hits], minlength=len(build_sets))
        candidates = np.flatnonzero(
            similarity.links(overlaps, sizes + len(probe_set.hashes))
        )
        while len(
            candidates := candidates[component_ids[candidates] != probe_set.component]
        ):
            build_index = candidates[0]
            candidates = candidates[1:]
            probe_shingles = probe_set.shingles
            build_shingles = build_sets[build_index].shingles
            overlap = len(probe_shingles & build_shingles)
            total_size = len(probe_shingles) + len(build_shingles)
            if similarity.links(overlap, total_size):
                yield probe_set.set_id, build_sets[
                    build_index
                ].set_id, overlap, total_size - overlap
                if skip_connected:
                    component_ids[component_ids == component_ids[build_index]] = (
                        probe_set.component
                    )
