"""Detect benchmark contamination in documents with approximate string matching.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
m + 1 - q(k + 1) of its q-grams with the text, all within k + 1 adjacent diagonals. Each
item's q-grams are therefore indexed once, and shared q-grams are counted in a sliding window
over overlapping bands of diagonals. Only passages that reach the threshold are aligned (Rasmussen,
Stoye and Myers, 2006). The filter has no false negatives, wherever in the item a match starts.

The corpus is scanned without a shuffle, once for each block of the benchmark.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from gaugeline.llm.batches import (
    to_code_points,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
    concat_ranges,
    slice_batches,
    to_string_list,
)
from gaugeline.llm.expressions import text_or_empty
from gaugeline.plans.sizing import materialize

_SPACE, _OUTSIDE = ord(" "), 0
_STRETCH_CHARS = 1 << 17
_MAX_HITS = 1 << 21
_ALIGNED_AT_ONCE = 4096


@dataclass(frozen=True)
class MatchRules:
    """Matching criteria for benchmark leaks.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space. Every
    window of ``passage_words`` words or ``passage_chars`` characters in an item is a passage, and a shorter
    item is a passage in full, so partial matches are found at any offset. A passage matches with up to
    ``error_rate`` edits per character, capped so that at least one q-gram stays intact. Passages shorter
    than ``min_chars`` are ignored, since they occur in clean texts by chance.
    """

    q: int = 10
    error_rate: float = 0.08
    passage_chars: int = 100
    min_chars: int = 20
    passage_words: int = 13

    def __post_init__(self):
        if not (
            0 < self.q <= self.min_chars <= self.passage_chars
            and 0 <= self.error_rate < 1
        ):
            raise ValueError(
                "need 0 < q <= min_chars <= passage_chars and 0 <= error_rate < 1"
            )
        if self.passage_words < 1:
            raise ValueError("need 0 < passage_words")

    def edit_budget(self, length: int) -> int:
        return min(int(length * self.error_rate), length // self.q - 1)

    def passages(self, item: str) -> np.ndarray:
        """Return a (start, length) row for each passage of a normalised item, sorted by start."""
        max_length = min(len(item), self.passage_chars)
        word_offsets = lengths_to_offsets([len(word) + 1 for word in item.split(" ")])
        word_starts = word_offsets[: -self.passage_words]
        char_starts = np.arange(len(item) - max_length + 1)
        word_spans = np.column_stack(
            [word_starts, word_offsets[self.passage_words :] - word_starts - 1]
        )
        char_spans = np.column_stack(
            [char_starts, np.full(len(char_starts), max_length)]
        )
        spans = np.concatenate(
            [word_spans[word_spans[:, 1] < max_length], char_spans], dtype=np.int32
        )
        spans = spans[spans[:, 1] >= self.min_chars]
        return spans[np.argsort(spans[:, 0], kind="stable")]


def fold_character(character: str) -> str:
    return character.lower()[0] if character.isalnum() else " "


def fold_text(text: str) -> str:
    return " ".join("".join(map(fold_character, text)).split())


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    block_passages: int = 40_000,
) -> DataFrame:
    """Return one row per matching document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``).

    Columns: ``doc_id``, ``text_hash``, ``item_id``, ``n_passages`` (matched passages; those that overlap in
    the item count as one), ``edits`` (edit distance of the best match) and ``end`` (its exclusive end in code
    points; ties go to the first occurrence of the item's last tied passage). Null and empty texts never match,
    and items and documents are deduplicated. To bound the broadcast size, the benchmark is indexed in blocks
    of whole items, each about as long as ``block_passages`` concatenated passages.
    """

    def normalize_items(items: pa.Array) -> list[pa.Array]:
        return [pa.array(map(fold_text, to_string_list(items)), items.type)]

    items = map_texts(benchmark, "text", "item_id", normalize_items, "item STRING")
    items = materialize(items.filter(F.length("item") >= rules.min_chars).distinct())
    total_passages = (
        items.agg(F.sum(ceil(F.length("item") / rules.passage_chars))).first()[0] or 0
    )
    n_blocks = max(-(-total_passages // block_passages), 1)
    block_id = pmod(xxhash64("item_id", "item"), lit(n_blocks))
    texts = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        text_or_empty("text").alias("text"),
    )
    matches = [
        materialize(
            _search_benchmark_block(
                texts, items.filter(block_id == n), rules
            ).distinct()
        )
        for n in range(n_blocks)
    ]
    leaks = reduce(DataFrame.unionByName, matches).groupBy(
        "doc_id", "text_hash", "item_id"
    )
    merged = leaks.agg(
        F.sum("n_passages").alias("n_passages"),
        F.min(struct("edits", "end")).alias("closest"),
    )
    return merged.select("*", "closest.*").drop("closest")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the match counts ``n_items`` and ``n_passages`` for each row of ``docs``.

    Rows with a null or duplicate id are each evaluated on their own text. Other columns are ignored.
    """
    leaks = find_leaks(docs, benchmark, rules).groupBy("doc_id", "text_hash")
    counts = leaks.agg(
        count("*").alias("n_items"), F.sum("n_passages").alias("n_passages")
    )
    doc_keys = docs.select("doc_id", xxhash64("text").alias("text_hash"))
    join_condition = doc_keys["doc_id"].eqNullSafe(counts["doc_id"]) & (
        doc_keys["text_hash"] == counts["text_hash"]
    )
    return doc_keys.join(counts, join_condition, "left").select(
        doc_keys["doc_id"],
        col("n_items").isNotNull().alias("contaminated"),
        *(coalesce(name, lit(0)).alias(name) for name in ("n_items", "n_passages")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, preserving all columns."""
    leaks = materialize(
        find_leaks(docs, benchmark, rules).select("doc_id", "text_hash").distinct()
    )
    join_condition = docs["doc_id"].eqNullSafe(leaks["doc_id"]) & (
        xxhash64(docs["text"]) == leaks["text_hash"]
    )
    return docs.join(leaks, join_condition, "left_anti")


def _search_benchmark_block(
    texts: DataFrame, block: DataFrame, rules: MatchRules
) -> DataFrame:
    items = block.toArrow()
    item_ids = items["item_id"].combine_chunks()
    get_index = cache_per_worker(
        texts.sparkSession, PassageIndex, items["item"].to_pylist(), rules
    )
    id_codes = item_ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    metric_fields = StructType.fromDDL("n_passages BIGINT, edits BIGINT, end BIGINT")
    schema = StructType(
        [*texts.drop("text").schema, block.schema["item_id"], *metric_fields]
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            row, item, edits, end, n_passages = (
                get_index().search(to_string_list(batch["text"])).T
            )
            _, best, group_ids = np.unique(
                row * len(id_codes) + id_codes[item],
                return_index=True,
                return_inverse=True,
            )
            counts = np.bincount(group_ids, n_passages).astype(np.int64)
            matched_docs = batch.drop_columns("text").take(row[best])
            match_columns = [item_ids.take(item[best]), counts, edits[best], end[best]]
            yield pa.record_batch(
                [*matched_docs.columns, *match_columns], names=schema.names
            )

    return (texts if len(items) else texts.limit(0)).mapInArrow(
        search_partition, schema
    )


class PassageIndex:
    """A hash index of the q-grams of normalised items. Collisions only add hits, so the q-gram bound still holds.

    The items are concatenated in ``characters``, and a passage is a range of offsets into that array.
    """

    def __init__(self, items: Sequence[str], rules: MatchRules):
        self.q, self.n_items = rules.q, len(items)
        self.fold = to_code_points(
            "".join(fold_character(chr(code_point)) for code_point in range(0x110000))
        )
        self.characters = to_code_points("".join(items))
        bounds = lengths_to_offsets([len(item) for item in items])
        spans = [rules.passages(item) for item in items]
        self.items = np.repeat(
            np.arange(len(items), dtype=np.int32),
            [len(item_spans) for item_spans in spans],
        )
        self.starts, self.lengths = np.concatenate(spans).T.copy()
        self.starts += bounds[self.items]
        self.longest = int(self.lengths.max())
        self.budgets = np.array(
            [rules.edit_budget(n) for n in range(self.longest + 1)], np.int32
        )[self.lengths]
        self.needed = self.lengths + 1 - self.q * (self.budgets + 1)
        self.slack = int(self.budgets.max())
        self.stride = self.slack + 1
        self.width = self.stride + 2 * self.slack

        # Per offset: how many passages start before it, and the minimum hit threshold of those containing its q-gram.
        self.started = lengths_to_offsets(
            np.bincount(self.starts, minlength=len(self.characters))
        ).astype(np.int32)
        self.least_needed = np.full(len(self.characters), self.needed.max())
        low_threshold = np.flatnonzero(self.needed < self.needed.max())
        for offset in range(self.longest - self.q + 1):
            low_threshold = low_threshold[
                self.lengths[low_threshold] >= offset + self.q
            ]
            np.minimum.at(
                self.least_needed,
                self.starts[low_threshold] + offset,
                self.needed[low_threshold],
            )

        offsets = concat_ranges(
            bounds[:-1], np.maximum(np.diff(bounds) - self.q + 1, 0)
        )
        self.slot_bits = min(len(offsets).bit_length() + 5, 23)
        hashes = self._hashes(self.characters)[offsets]
        order = np.argsort(hashes, kind="stable")
        self.places = offsets[order].astype(np.int32)
        self.hashes = hashes[order]
        self.slot_starts = lengths_to_offsets(
            np.bincount(self._slots(hashes), minlength=1 << self.slot_bits)
        ).astype(np.int32)
        self.occupied = np.diff(self.slot_starts) > 0

    def search(self, texts: Sequence[str]) -> np.ndarray:
        """Return a (text, item, edits, end, passages) row per matching text and item, sorted by edit distance."""
        padding = self.width + self.stride
        starts = lengths_to_offsets([len(text) + padding for text in texts]) + padding
        normalized = self.fold.take(
            to_code_points((" " * padding).join(["", *texts, ""]))
        )
        normalized[concat_ranges(starts - padding, np.full(len(starts), padding))] = (
            _OUTSIDE
        )
        is_space = normalized == _SPACE
        source_positions = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
        stream = normalized.take(source_positions)

        results = []
        matches = [np.empty((0, 4), np.int64)]
        for chunk_start in range(0, len(stream), _STRETCH_CHARS):
            for stop, hits in self._hits(
                stream, chunk_start, chunk_start + _STRETCH_CHARS
            ):
                for passage, band in self._candidates(hits):
                    min_diagonal = (
                        band * self.stride
                        - len(self.characters)
                        + self.starts[passage]
                        - self.slack
                    )
                    edits, last_pos = self._align(stream, passage, min_diagonal)
                    last_pos = source_positions.take(last_pos, mode="clip")
                    text = np.searchsorted(starts, last_pos, side="right") - 1
                    aligned = np.column_stack(
                        [text, passage, edits, last_pos + 1 - starts[text]]
                    )
                    matches.append(aligned[edits <= self.budgets[passage]])
                # Only the text that continues into the next chunk still needs per-passage rows.
                best = self._best_occurrences(np.concatenate(matches))
                is_pending = starts[best[:, 0] + 1] > source_positions.take(
                    stop, mode="clip"
                )
                results.append(self._by_item(best[~is_pending]))
                matches = [best[is_pending]]
        leaks = np.concatenate([*results, self._by_item(matches[0])])
        return leaks[np.lexsort((leaks[:, 3], leaks[:, 2]))]

    def _hashes(self, characters: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(characters) - self.q + 1, 0), np.uint32)
        for shift in range(self.q):
            hashes += characters[shift : shift + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint32(32 - self.slot_bits)).astype(np.intp)

    def _hits(
        self, stream: np.ndarray, start: int, stop: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each subrange of a chunk, yield its end and the q-gram hits for matches that start in it.

        A hit is packed as ``stride << 32 | offset``, where ``stride`` identifies its group of adjacent diagonals.
        """
        hashes = self._hashes(stream[start : stop + self.longest + self.slack])
        slots = self._slots(hashes)
        positions = np.flatnonzero(self.occupied.take(slots))
        slots = slots[positions]
        entry_starts = self.slot_starts[slots]
        counts = self.slot_starts[slots + 1] - entry_starts
        if counts.sum() > _MAX_HITS and stop - start > self.longest:
            middle = (start + stop) // 2
            yield from self._hits(stream, start, middle)
            yield from self._hits(stream, middle, stop)
            return
        entries = concat_ranges(entry_starts, counts)
        positions = np.repeat(positions, counts)
        is_hit = self.hashes[entries] == hashes[positions]
        offsets = self.places[entries[is_hit]]
        yield stop, (
            positions[is_hit] + start + len(self.characters) - offsets
        ) // self.stride << 32 | offsets

    def _candidates(self, hits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (passages, bands) batches for the passages that reach their hit threshold within a band.

        Band ``b`` spans strides ``b`` and ``b + 1``, so it fully contains any match whose lowest hit is in ``b``.
        """
        hits = np.sort(hits)
        banded = np.sort(np.concatenate([hits - (1 << 32), hits]), kind="stable")
        # Append a sentinel hit that sorts after all bands.
        banded = np.append(banded, np.iinfo(np.int64).max)
        offsets = banded[:-1] & 0xFFFFFFFF
        max_span = self.longest - self.q
        last_required_hits = banded.take(
            np.arange(len(offsets)) + self.least_needed[offsets] - 1, mode="clip"
        )
        window_starts = np.flatnonzero(last_required_hits <= banded[:-1] + max_span)
        for first in _alignment_batches(window_starts):
            # This is a passage's first hit only if the passage starts after the previous hit.
            lookback = np.where(
                first > 0,
                np.minimum(banded[first] - banded[first - 1] - 1, max_span),
                max_span,
            )
            first_passage = self.started[np.maximum(offsets[first] - lookback, 0)]
            counts = self.started[offsets[first] + 1] - first_passage
            passage = concat_ranges(first_passage, counts)
            first = np.repeat(first, counts)
            low = banded[first] - offsets[first] + self.starts[passage]
            high = low + self.lengths[passage] - self.q
            eligible = np.flatnonzero(
                banded.take(first + self.needed[passage] - 1, mode="clip") <= high
            )
            in_lower_stride = np.searchsorted(hits, low[eligible]) < np.searchsorted(
                hits, high[eligible], side="right"
            )
            for batch in _alignment_batches(eligible[in_lower_stride]):
                yield passage[batch], low[batch] >> 32

    def _align(
        self, stream: np.ndarray, passage: np.ndarray, min_diagonal: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's edit distance and last aligned position in the band starting at ``min_diagonal``.

        Distances above the largest edit budget may be overestimated.
        """
        offsets = np.arange(self.longest + self.width)[:, None]
        window = stream.take(min_diagonal + offsets, mode="clip")
        pattern = self.characters.take(
            self.starts[passage] + offsets[: self.longest], mode="clip"
        )
        lengths = self.lengths[passage]
        cost, final_cost = np.zeros(
            (2, self.width, len(passage)), np.min_scalar_type(self.longest + self.width)
        )
        for i in range(lengths.max()):
            prev_cost = cost
            cost = cost + (window[i : i + self.width] != pattern[i])
            np.minimum(cost[:-1], prev_cost[1:] + 1, out=cost[:-1])
            for insertions in (1 << bit for bit in range(self.slack.bit_length())):
                np.minimum(
                    cost[insertions:],
                    cost[:-insertions] + insertions,
                    out=cost[insertions:],
                )
            finished = np.flatnonzero(lengths == i + 1)
            final_cost[:, finished] = cost[:, finished]
        return final_cost.min(axis=0), min_diagonal + lengths - 1 + final_cost.argmin(
            axis=0
        )

    def _best_occurrences(self, matches: np.ndarray) -> np.ndarray:
        """Deduplicate and sort (text, passage, edits, end) rows by text and passage.

        The row with the fewest edits is kept, with ties broken by earliest end.
        """
        matches = matches[np.lexsort((matches[:, 3], matches[:, 2]))]
        return matches[
            np.unique(
                matches[:, 0] * len(self.lengths) + matches[:, 1], return_index=True
            )[1]
        ]

    def _by_item(self, occurrences: np.ndarray) -> np.ndarray:
        """Aggregate the best passage occurrences into (text, item, edits, end, passages) rows."""
        text, passage, edits, end = occurrences.T
        item = self.items[passage]
        starts = text * len(self.characters) + self.starts[passage]
        group_key = text * self.n_items + item
        stops = starts + self.lengths[passage]
        is_new_span = starts >= np.append(0, np.maximum.accumulate(stops))[:-1]
        group_starts = np.flatnonzero(np.diff(group_key, prepend=-1))
        best = np.lexsort((end, -stops, edits, group_key))[group_starts]
        return np.column_stack(
            [
                text[best],
                item[best],
                edits[best],
                end[best],
                np.add.reduceat(is_new_span, group_starts),
            ]
        )


def _alignment_batches(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + _ALIGNED_AT_ONCE]
        for start in range(0, len(values), _ALIGNED_AT_ONCE)
    )
