"""Score texts with a hierarchical Pitman-Yor language model (Teh, 2006) trained on the corpus.

Each context word has a Chinese restaurant process over the words that follow it. These restaurants
share one parent, which gets a customer for each of their tables. The parent has an open vocabulary:
it has one table per known word, and its remaining mass is spread uniformly over the unknown words,
whose number is assumed to be the known vocabulary size plus one.

The seating arrangement is sampled with blocked Gibbs sweeps. Given one gamma variable per restaurant
and a sample of the parent's word weights, the table counts of all (context, word) pairs are
independent, so a sweep never relies on stale counts, regardless of parallelism. Predictions are
averaged over the final sweeps.

The model is never broadcast or collected. Work is partitioned into three kinds of bounded blocks:

- a *chunk* holds a few megabytes of tokenised documents and emits each distinct pair once;
- a *cell* of a square grid holds the pairs for one band (key range) of contexts and one band of
  words, so the restaurant of a frequent word is distributed across a whole grid row;
- a *shard* aggregates the counts for a subset of words and returns the totals to the senders.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gaugeline.llm import exchange
from gaugeline.llm.batches import (
    Words,
    to_list_array,
    lengths_to_offsets,
    slice_batches,
)
from gaugeline.llm.exchange import (
    ADDRESS_SCHEMA,
    LARGE_ROW_OPTIONS,
    compress_integers,
    decompress_integers,
)
from gaugeline.llm.expressions import text_or_empty
from gaugeline.llm.seating import TableSampler
from gaugeline.plans.sizing import materialize
from gaugeline.sources.storage import scratch_folder

_UNIGRAM_SMOOTHING = 0.1
_MIN_WEIGHT = 1e-18

# A word's key is 62 bits of its hash. The lowest bit is 1 for its context restaurant and 0 for its dish in the parent.
_END_KEY, _AS_CONTEXT = 0, 1


@dataclass(frozen=True)
class PitmanYor:
    """Model priors and sampler settings. If ``discount`` is None, it is estimated from the pair counts.

    ``chunk_bytes`` and ``cell_tokens`` bound per-task memory. Random samples depend on
    ``cell_tokens`` and ``seed``, but not on how the input is partitioned.
    """

    discount: float | None = None
    strength: float = 1.0
    parent_discount: float = 0.7
    parent_strength: float = 1.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 1
    chunk_bytes: int = 8 << 20
    cell_tokens: int = 1_500_000

    def __post_init__(self):
        discounts = [
            self.parent_discount,
            *([] if self.discount is None else [self.discount]),
        ]
        if (
            not all(0 < value < 1 for value in discounts)
            or min(self.strength, self.parent_strength, self.samples) <= 0
        ):
            raise ValueError(
                "discounts must lie between 0 and 1, and strengths and samples must be positive"
            )


def score_texts(
    docs: DataFrame, held_out: Column, model: PitmanYor = PitmanYor()
) -> DataFrame:
    """Train on the rows of ``docs`` (``doc_id``, ``text``) that are not ``held_out``, and score all rows.

    Text is split on ASCII whitespace, with A to Z lowercased and one end token appended.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under add-0.1 unigrams), ``score`` (under the model) and ``perplexity``.

    Null or empty text yields only the end token, and a null ``held_out`` is treated as false. Duplicate
    rows are kept for both training and scoring. With no training rows, every token is unknown and has
    probability 1. Other columns are ignored.
    """
    chunks = materialize(
        _tokenize_documents(docs, held_out, model.chunk_bytes),
        options=LARGE_ROW_OPTIONS,
    )
    side = (
        math.isqrt((chunks.agg(F.sum("n_tokens")).first()[0] or 0) // model.cell_tokens)
        + 1
    )
    word_totals = _aggregate_counts(
        exchange.map_blocks(
            chunks, lambda row: _Chunk(row, side).word_counts(), _COUNTS_SCHEMA
        )
    )

    with scratch_folder(docs.sparkSession, "seating") as scratch_dir:
        pair_counts = exchange.map_blocks(
            chunks, lambda row: _Chunk(row, side).pair_counts(), _PAIR_COUNTS_SCHEMA
        )
        cells = materialize(
            pair_counts.groupBy("receiver").applyInArrow(
                _merge_cell_requests, _CELL_SCHEMA
            ),
            scratch_dir,
            LARGE_ROW_OPTIONS,
        )
        sampler = _Sampler(
            model, TableSampler(model.discount or _estimate_discount(cells)), side
        )
        sweeps: list[_Totals] = []
        for _ in range(1 + model.burn_in + model.samples):
            sweeps.append(_run_gibbs_sweep(sampler, cells, sweeps, scratch_dir))
        predictions = materialize(
            _predict(sampler, cells, sweeps), options=LARGE_ROW_OPTIONS
        )

    vocab_summary = word_totals.summary

    def score_chunk(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        scores = _Chunk(chunk, side).scores(replies, vocab_summary, model.strength)
        return pa.table({"doc_id": pc.list_flatten(chunk["doc_id"]), **scores})

    replies_df = word_totals.replies.unionByName(predictions, allowMissingColumns=True)
    schema = f"doc_id {docs.select('doc_id').dtypes[0][1]}, {_SCORES_SCHEMA}"
    scored_df = (
        chunks.groupBy("chunk")
        .cogroup(replies_df.groupBy("receiver"))
        .applyInArrow(score_chunk, schema)
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


_CHUNK_SCHEMA = "chunk BIGINT, n_tokens BIGINT, held_out BINARY, lengths BINARY, keys BINARY, tokens BINARY"
_COUNTS_SCHEMA = "keys ARRAY<BIGINT>, counts ARRAY<BIGINT>"
_TABLE_COUNTS_SCHEMA = f"{_COUNTS_SCHEMA}, needs_weight ARRAY<BOOLEAN>"
_PAIR_COUNTS_SCHEMA = "contexts ARRAY<BIGINT>, words ARRAY<BIGINT>, counts ARRAY<INT>"
_CELL_SCHEMA = (
    "cell BIGINT, once BIGINT, twice BIGINT, keys BINARY, run_lengths BINARY, dishes BINARY, customers BINARY, "
    "askers BINARY, asked BINARY, steps BINARY"
)
_SCORES_SCHEMA = "held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, base_score DOUBLE, score DOUBLE"


class _Summary(NamedTuple):
    """Vocabulary-wide statistics: total count, number of words with a non-zero count, and sum of sampled weights."""

    total: int
    distinct: int
    weight: float


class _Totals(NamedTuple):
    replies: DataFrame
    summary: _Summary


def _tokenize_documents(
    docs: DataFrame, held_out: Column, chunk_bytes: int
) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, batch in enumerate(
            slice_batches(batches, "text", chunk_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            words = Words.of(pc.ascii_lower(batch["text"]))
            tokens = np.insert(words.codes + 1, words.offsets[1:], 0)
            arrays = {
                "held_out": batch["held_out"].cast(pa.uint8()).to_numpy(),
                "lengths": np.diff(words.offsets) + 1,
                "keys": np.append(
                    _END_KEY, (words.hashes() >> 2 << 1).astype(np.int64)
                ),
                "tokens": tokens,
            }
            metadata = {
                "doc_id": to_list_array(
                    lengths_to_offsets([len(batch)]), batch["doc_id"]
                ),
                "chunk": [chunk_id],
            }
            yield pa.record_batch(
                metadata
                | {"n_tokens": [len(tokens)]}
                | {name: [compress_integers(a)] for name, a in arrays.items()}
            )

    input_df = docs.select(
        "doc_id",
        text_or_empty("text").alias("text"),
        held_out.eqNullSafe(True).alias("held_out"),
    )
    return input_df.mapInArrow(
        tokenize, f"doc_id ARRAY<{input_df.dtypes[0][1]}>, {_CHUNK_SCHEMA}"
    )


def _assign_bands(keys: np.ndarray, n_bands: int) -> np.ndarray:
    """Range-partition keys into equal-width bands.

    Each grid band maps to consecutive shards, so a cell exchanges messages with only a few shards.
    """
    return (keys >> 32) * n_bands >> 31


class _Chunk:
    """A batch of documents whose concatenated ``tokens`` are indices into the ``keys`` of its distinct words."""

    def __init__(self, stored: pa.Table, side: int):
        row = stored.drop_columns("doc_id").to_pylist()[0]
        self.number, self.side = row["chunk"], side
        self.lengths, self.keys, self.tokens = (
            decompress_integers(row[name]) for name in ("lengths", "keys", "tokens")
        )
        self.held_out = decompress_integers(row["held_out"]).astype(bool)
        self.is_training = np.repeat(~self.held_out, self.lengths)

    def word_counts(self) -> pa.Table:
        counts = np.bincount(self.tokens[self.is_training], minlength=len(self.keys))
        return exchange.build_requests(
            self.number,
            _assign_bands(self.keys, self.side**2),
            keys=self.keys,
            counts=counts,
        )

    def pair_counts(self) -> pa.Table:
        contexts, words, pair_indices = self._pairs()
        counts = np.bincount(
            pair_indices[self.is_training], minlength=len(words)
        ).astype(np.int32)
        cell_ids = self._cells(contexts, words)
        return exchange.build_requests(
            self.number, cell_ids, contexts=contexts, words=words, counts=counts
        )

    def scores(
        self, replies: pa.Table, vocab_summary: _Summary, strength: float
    ) -> dict[str, np.ndarray]:
        contexts, words, pair_indices = self._pairs()
        masses = exchange.gather_replies(
            replies, "masses", self._cells(contexts, words)
        )
        counts = exchange.gather_replies(
            replies, "totals", _assign_bands(self.keys, self.side**2)
        )
        unigram_probs = (counts + _UNIGRAM_SMOOTHING) / (
            vocab_summary.total + _UNIGRAM_SMOOTHING * (vocab_summary.distinct + 1)
        )

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, lengths_to_offsets(self.lengths)[:-1])

        # Each token in a document is also a context once, and a restaurant's customer count equals its word's count.
        log_normalizers = sum_by_document(np.log10(counts + strength)[self.tokens])
        return {
            "held_out": self.held_out,
            "n_tokens": self.lengths,
            "n_known": sum_by_document(np.sign(counts)[self.tokens]),
            "train_tokens": np.full(len(self.lengths), vocab_summary.total),
            "base_score": sum_by_document(np.log10(unigram_probs)[self.tokens]),
            "score": sum_by_document(np.log10(masses, dtype=float)[pair_indices])
            - log_normalizers,
        }

    def _pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (context, word) pairs sorted by key, and each token's pair index.

        The end token serves as the context of a document's first word.
        """
        keys, ranks = np.unique(self.keys, return_inverse=True)
        token_ranks = ranks[self.tokens]
        pairs, pair_indices = np.unique(
            np.roll(token_ranks, 1) << 32 | token_ranks, return_inverse=True
        )
        return keys[pairs >> 32], keys[pairs & 0xFFFFFFFF], pair_indices

    def _cells(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return _assign_bands(contexts, self.side) * self.side + _assign_bands(
            words, self.side
        )


def _merge_cell_requests(asked: pa.Table) -> pa.Table:
    """Merge the pair counts sent to a cell, and record which pairs each chunk requested."""
    (contexts, context_indices), (words, word_indices) = (
        _dictionary_encode(asked[name]) for name in ("contexts", "words")
    )
    pairs, pair_indices = np.unique(
        context_indices << 32 | word_indices, return_inverse=True
    )
    pair_counts = np.bincount(
        pair_indices, exchange.flatten_list_column(asked, "counts")
    ).astype(np.int64)
    arrays = {
        "keys": np.concatenate([contexts | _AS_CONTEXT, words]),
        "run_lengths": np.bincount(pairs >> 32),
        "dishes": pairs & 0xFFFFFFFF,
        "customers": pair_counts,
        "askers": asked["sender"].to_numpy(),
        "asked": exchange.list_lengths(asked, "counts"),
        "steps": np.diff(pair_indices, prepend=0) % len(pairs),
    }
    metadata = {
        "cell": asked["receiver"][:1],
        "once": [(pair_counts == 1).sum()],
        "twice": [(pair_counts == 2).sum()],
    }
    return pa.table(
        metadata
        | {name: [compress_integers(values)] for name, values in arrays.items()}
    )


def _dictionary_encode(keys: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of a list column, and each entry's index into them."""
    encoded = pc.list_flatten(keys).combine_chunks().dictionary_encode()
    unique_keys, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return unique_keys, ranks[encoded.indices.to_numpy()]


def _estimate_discount(cells: DataFrame) -> float:
    """Compute the leave-one-out discount estimate of Ney, Essen and Kneser (1994), smoothed to avoid 0 and 1."""
    n_singletons, n_doubletons = (
        count or 0 for count in cells.agg(F.sum("once"), F.sum("twice")).first()
    )
    return (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)


def _aggregate_counts(
    counts: DataFrame,
    sample_weights: Callable[[int, np.ndarray, np.ndarray], np.ndarray] | None = None,
    scratch_dir: str | None = None,
) -> _Totals:
    """Sum counts by key and reply to each sender with its keys' ``totals`` and, where requested, sampled ``weights``."""

    def aggregate_shard(asked: pa.Table) -> pa.Table:
        shard_id = asked["receiver"][0].as_py()
        keys, key_indices = _dictionary_encode(asked["keys"])
        totals = np.bincount(
            key_indices, exchange.flatten_list_column(asked, "counts")
        ).astype(np.int64)
        weights = (
            sample_weights(shard_id, keys, totals)
            if sample_weights
            else np.zeros(len(keys))
        ).astype(np.float32)
        senders = asked["sender"].to_numpy()
        sizes = exchange.list_lengths(asked, "keys")
        needs_weight = (
            exchange.flatten_list_column(asked, "needs_weight")
            if sample_weights
            else False
        )
        replies = exchange.replies(
            shard_id,
            senders,
            sizes,
            totals=totals[key_indices],
            weights=weights[key_indices] * needs_weight,
        )
        is_known_word = (keys & _AS_CONTEXT == 0) & (totals > 0)
        summary = _Summary(
            totals[is_known_word].sum(),
            is_known_word.sum(),
            weights[is_known_word].sum(dtype=float),
        )
        for name, value in summary._asdict().items():
            replies = replies.append_column(
                name, [value * (np.arange(len(senders)) == 0)]
            )
        return replies

    schema = f"{ADDRESS_SCHEMA}, totals ARRAY<BIGINT>, weights ARRAY<FLOAT>, total BIGINT, distinct BIGINT, weight DOUBLE"
    replies_df = materialize(
        counts.groupBy("receiver").applyInArrow(aggregate_shard, schema),
        scratch_dir,
        LARGE_ROW_OPTIONS,
    )
    # Sum as decimal so the result is order-independent, which keeps subsequent samples deterministic.
    summary_df = replies_df.agg(
        F.sum("total"),
        F.sum("distinct"),
        F.sum(col("weight").cast("decimal(38,18)")).cast("double"),
    )
    return _Totals(
        replies_df.drop(*_Summary._fields),
        _Summary(*(value or 0 for value in summary_df.first())),
    )


class _Cell:
    """The (context, word) pairs in one grid cell.

    For each pair, ``customers`` is its count, and ``restaurant`` and ``dish`` index its context and word in ``keys``.
    """

    def __init__(self, stored: pa.Table, side: int):
        self.row = stored.to_pylist()[0]
        self.number = self.row["cell"]
        self.keys, self.customers = decompress_integers(
            self.row["keys"]
        ), decompress_integers(self.row["customers"])
        run_lengths = decompress_integers(self.row["run_lengths"])
        self.restaurant = np.repeat(np.arange(len(run_lengths)), run_lengths)
        self.dish = decompress_integers(self.row["dishes"]) + len(run_lengths)
        self.shards = _assign_bands(self.keys, side**2)

    def by_key(self, counts: np.ndarray) -> np.ndarray:
        """Sum the per-pair ``counts`` by context key and by word key."""
        sums = sum(
            np.bincount(indices, counts, len(self.keys))
            for indices in (self.restaurant, self.dish)
        )
        return sums.astype(np.int64)


@dataclass(frozen=True)
class _Sampler:
    """Gibbs sampler. Each draw is seeded by sweep and block, so task retries are deterministic."""

    model: PitmanYor
    tables: TableSampler
    side: int

    def seat(
        self,
        cell: _Cell,
        sweep: int,
        prev_replies: pa.Table | None,
        summaries: Sequence[_Summary],
    ) -> np.ndarray:
        """Sample a cell's table counts given the previous sweep's replies. Sweep 0 returns a rough initial estimate."""
        if sweep == 0:
            return np.rint(cell.customers**self.tables.discount)
        weights = exchange.gather_replies(prev_replies, "weights", cell.shards).astype(
            float
        )
        parent = summaries[sweep - 1]
        pair_weights = (
            weights[cell.restaurant] * weights[cell.dish] * self.tables.discount
        )
        total_word_weight = parent.weight + self._random(sweep, 0, stream=1).gamma(
            self.unknown_mass(parent)
        )
        table_counts = self.tables.draw(
            cell.customers,
            pair_weights / total_word_weight,
            self._random(sweep, cell.number, stream=2),
        )
        return np.minimum(table_counts, cell.customers)

    def weigh(
        self, sweep: int, shard_id: int, keys: np.ndarray, table_counts: np.ndarray
    ) -> np.ndarray:
        """Sample a gamma weight for each context and each word in the parent, given their ``table_counts``."""
        context_shapes = self.model.strength / self.tables.discount + table_counts
        word_shapes = np.maximum(table_counts - self.model.parent_discount, 0)
        shapes = np.where(keys & _AS_CONTEXT, context_shapes, word_shapes)
        return np.maximum(
            self._random(sweep, shard_id, stream=0).gamma(shapes), _MIN_WEIGHT
        )

    def unknown_mass(self, parent: _Summary) -> float:
        return self.model.parent_strength + self.model.parent_discount * parent.distinct

    def _random(self, sweep: int, block_id: int, stream: int) -> np.random.Generator:
        return np.random.default_rng([self.model.seed, sweep, block_id, stream])


def _run_gibbs_sweep(
    sampler: _Sampler,
    cells: DataFrame,
    prev_sweeps: Sequence[_Totals],
    scratch_dir: str,
) -> _Totals:
    """Resample all table counts, sum them by context and by word, and sample new weights for both."""
    sweep = len(prev_sweeps)
    summaries = [totals.summary for totals in prev_sweeps]

    def count_tables(stored: pa.Table, replies: pa.Table | None = None) -> pa.Table:
        cell = _Cell(stored, sampler.side)
        table_counts = sampler.seat(cell, sweep, replies, summaries)
        # A pair seen once always has one table, so it needs no weights; the zeros sent instead compress away.
        counts = {
            "counts": cell.by_key(table_counts),
            "needs_weight": cell.by_key(cell.customers > 1) > 0,
        }
        return exchange.build_requests(
            cell.number, cell.shards, keys=cell.keys, **counts
        )

    cells = cells.drop("askers", "asked", "steps")
    if prev_sweeps:
        cells_with_weights = cells.groupBy("cell").cogroup(
            prev_sweeps[-1].replies.drop("totals").groupBy("receiver")
        )
        counts = cells_with_weights.applyInArrow(
            count_tables, f"{ADDRESS_SCHEMA}, {_TABLE_COUNTS_SCHEMA}"
        )
    else:
        counts = exchange.map_blocks(cells, count_tables, _TABLE_COUNTS_SCHEMA)
    return _aggregate_counts(counts, partial(sampler.weigh, sweep), scratch_dir)


def _predict(
    sampler: _Sampler, cells: DataFrame, sweeps: Sequence[_Totals]
) -> DataFrame:
    """Reply to the chunks with each pair's mean predictive probability, scaled by its context's normalising constant.

    Table counts are reproducible from the seed, so they are resampled here rather than stored.
    """
    summaries = [totals.summary for totals in sweeps]
    model = sampler.model
    discount = sampler.tables.discount
    sample_sweeps = range(len(sweeps) - model.samples, len(sweeps))

    def average_predictions(stored: pa.Table, replies: pa.Table) -> pa.Table:
        cell, masses = _Cell(stored, sampler.side), 0.0
        for sweep in sample_sweeps:
            prev_replies, current_replies = (
                replies.filter(pc.equal(replies["sweep"], n))
                for n in (sweep - 1, sweep)
            )
            totals = exchange.gather_replies(current_replies, "totals", cell.shards)
            parent = summaries[sweep]
            unknown_word_mass = sampler.unknown_mass(parent) / (parent.distinct + 1)
            parent_masses = np.where(
                totals > 0, totals - model.parent_discount, unknown_word_mass
            )
            backoff_weights = (model.strength + discount * totals) / (
                model.parent_strength + parent.total
            )
            discounted_counts = cell.customers - discount * sampler.seat(
                cell, sweep, prev_replies, summaries
            )
            masses += (
                discounted_counts
                + backoff_weights[cell.restaurant] * parent_masses[cell.dish]
            ) / len(sample_sweeps)
        requesters, request_sizes, index_deltas = (
            decompress_integers(cell.row[name]) for name in ("askers", "asked", "steps")
        )
        requested_masses = masses.astype(np.float32)[
            np.cumsum(index_deltas) % len(masses)
        ]
        return exchange.replies(
            cell.number, requesters, request_sizes, masses=requested_masses
        )

    reply_dfs = [
        sweeps[sweep].replies.withColumn("sweep", lit(sweep))
        for sweep in (sample_sweeps[0] - 1, *sample_sweeps)
    ]
    reply_dfs = [
        reply_dfs[0].drop("totals"),
        *reply_dfs[1:-1],
        reply_dfs[-1].drop("weights"),
    ]
    grouped_replies = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), reply_dfs
    ).groupBy("receiver")
    return (
        cells.groupBy("cell")
        .cogroup(grouped_replies)
        .applyInArrow(average_predictions, f"{ADDRESS_SCHEMA}, masses ARRAY<FLOAT>")
    )
