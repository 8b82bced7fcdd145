"""SentencePiece BPE token counting with a deterministic transducer, without materializing the tokens.

A state is the pending text since the last token boundary that no later character can change. A transition
consumes one character and outputs the number of tokens it finalizes. The full transducer is too large
to precompute, so each worker lazily compiles the transitions that its texts reach.

Texts are split into fixed-width chunks. Each chunk is a map from entry state to exit state, and a
prefix scan composes these maps to find every chunk's entry state. All chunks then run in one vectorized pass.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from gaugeline.functions.columns import ColumnNames
from gaugeline.llm.batches import (
    to_code_points,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
    to_string_list,
)
from gaugeline.llm.vocabularies import read_vocabulary

WORD_BOUNDARY_MARKER = "▁"

# Symbol 0 marks the end of a text. Symbols 1 to 4 represent out-of-vocabulary characters of that UTF-8 byte length.
_END, _FIRST_LETTER = 0, 5
_START, _DEPENDS_ON_ENTRY, _FREE = 0, -1, -1
_NO_MERGE = float("-inf")
_SLOT_BITS = 22
_HASH_MULTIPLIER = 0x61C8864680B583EB


def count_tokens(
    docs: DataFrame, model_path: str, text: str = "text", keep: ColumnNames = "doc_id"
) -> DataFrame:
    """Return the ``keep`` columns, ``n_bytes`` and ``n_tokens`` for each row. Counts match the SentencePiece library.

    No BOS or EOS token is added, and special tokens are treated as ordinary text. Null or empty text has
    zero tokens, long text is never truncated, and duplicate rows are each counted.
    """
    get_transducer = cache_per_worker(
        docs.sparkSession, CountingTransducer, load_piece_scores(model_path)
    )

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pc.binary_length(texts).cast(pa.int64()),
            pa.array(get_transducer().count(to_string_list(texts))),
        ]

    return map_texts(docs, text, keep, count_batch, "n_bytes BIGINT, n_tokens BIGINT")


def load_piece_scores(model_path: str) -> dict[str, float]:
    """Load each piece's merge priority. Raise ``ValueError`` for models that the transducer would miscount."""
    model = sentencepiece_model_pb2.ModelProto.FromString(read_vocabulary(model_path))
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = model.SentencePiece
    is_byte_fallback_bpe = trainer.model_type == trainer.BPE and trainer.byte_fallback
    has_word_prefix = (
        normalizer.add_dummy_prefix and not trainer.treat_whitespace_as_suffix
    )
    normalizes_text = (
        normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
    )
    has_unsupported_pieces = any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in model.pieces
    )
    if (
        not (is_byte_fallback_bpe and has_word_prefix)
        or normalizes_text
        or has_unsupported_pieces
    ):
        raise ValueError(
            "need a BPE model with byte fallback, leading word marks, no normalisation and no own pieces"
        )
    return {
        piece.piece: piece.score
        for piece in model.pieces
        if piece.type == piece_types.NORMAL
    }


class CountingTransducer:
    """A lazily compiled transducer that counts tokens.

    The transition cache is cleared once it exceeds ``max_transitions``, which affects speed but not results.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        chunk_chars: int = 128,
        max_transitions: int = 1 << 20,
    ):
        self.scores = scores
        self.chunk_chars = chunk_chars
        self.max_transitions = min(max_transitions, 1 << _SLOT_BITS - 2)
        self.unfinished = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        self.letters = [""] * _FIRST_LETTER + sorted(set("".join(scores)))

        self.symbol_of = np.repeat(
            np.arange(1, 5, dtype=np.int32),
            np.diff([0, 0x80, 0x800, 0x10000, 0x110000]),
        )
        self.symbol_of[to_code_points("".join(self.letters))] = np.arange(
            _FIRST_LETTER, len(self.letters)
        )
        self.symbol_of[ord(" ")] = self.symbol_of[ord(WORD_BOUNDARY_MARKER)]
        bigrams = {piece[i : i + 2] for piece in scores for i in range(len(piece) - 1)}
        left, right = self.symbol_of[to_code_points("".join(bigrams))].reshape(-1, 2).T
        self.joinable = self._pair(left, right)
        self._forget()

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the token count of each text."""
        padded = [f" {text} " if text else " " for text in texts]
        offsets = lengths_to_offsets([len(text) for text in padded])
        symbols = self.symbol_of.take(
            to_code_points("".join(padded) + " " * (-offsets[-1] % self.chunk_chars))
        )
        symbols[offsets[1:] - 1] = symbols[offsets[-1] :] = _END
        chunks = symbols.reshape(-1, self.chunk_chars)

        emitted, pending = [], ""
        batch_size = max(self.max_transitions // self.chunk_chars, 1)
        for start in range(0, len(chunks), batch_size):
            if self.n_transitions > self.max_transitions:
                self._forget()
            counts, state = self._run(
                chunks[start : start + batch_size], self._state(pending)
            )
            emitted.append(counts)
            pending = self.pending[state]
        return np.add.reduceat(
            np.concatenate(emitted).ravel(), offsets[:-1], dtype=np.int64
        )

    def _run(self, chunks: np.ndarray, entry_state: int) -> tuple[np.ndarray, int]:
        """Process consecutive chunks, returning the token count emitted at each position and the final state."""
        indices = np.arange(len(chunks))
        maps = np.column_stack([self._fixed_exits(chunks), indices, indices + 1])
        states = self._prefix_scan(np.vstack([[entry_state, 0, 0], maps[:-1]]), chunks)[
            :, 0
        ]
        emitted = np.empty(chunks.shape[::-1], np.int32)
        for column, symbols in enumerate(np.ascontiguousarray(chunks.T)):
            states, emitted[column] = self._step(states, symbols)
        return emitted.T, int(states[-1])

    def _fixed_exits(self, chunks: np.ndarray) -> np.ndarray:
        """Return each chunk's constant exit state, or ``_DEPENDS_ON_ENTRY``.

        The exit state is constant if the chunk contains a character bigram that occurs in no piece.
        """
        restart_positions = np.full(len(chunks), self.chunk_chars)
        unresolved = np.arange(len(chunks))
        for column in range(self.chunk_chars - 1, 0, -1):
            is_joinable = np.isin(
                self._pair(chunks[unresolved, column - 1], chunks[unresolved, column]),
                self.joinable,
            )
            restart_positions[unresolved[~is_joinable]] = column
            unresolved = unresolved[is_joinable]
            if not len(unresolved):
                break
        states = np.where(
            restart_positions < self.chunk_chars, _START, _DEPENDS_ON_ENTRY
        )
        for column in range(restart_positions.min(), self.chunk_chars):
            active = np.flatnonzero(restart_positions <= column)
            states[active] = self._step(states[active], chunks[active, column])[0]
        return states

    def _prefix_scan(self, maps: np.ndarray, chunks: np.ndarray) -> np.ndarray:
        """Compose each map with all preceding maps, using a pairwise up-sweep and down-sweep."""
        if len(maps) < 2:
            return maps
        scanned = maps.copy()
        scanned[1::2] = self._prefix_scan(
            self._compose(maps[:-1:2], maps[1::2], chunks), chunks
        )
        scanned[2::2] = self._compose(scanned[1:-1:2], maps[2::2], chunks)
        return scanned

    def _compose(
        self, first: np.ndarray, second: np.ndarray, chunks: np.ndarray
    ) -> np.ndarray:
        """Compose pairs of maps, each stored as (exit state, start chunk, end chunk).

        A map that depends on its entry state is evaluated once that state is known.
        """
        composed = np.column_stack([second[:, 0], first[:, 1], second[:, 2]])
        for i in np.flatnonzero(
            (first[:, 0] != _DEPENDS_ON_ENTRY) & (second[:, 0] == _DEPENDS_ON_ENTRY)
        ):
            state = int(first[i, 0])
            for symbol in chunks[second[i, 1] : second[i, 2]].ravel().tolist():
                state = self.targets.item(
                    self._slot(state * len(self.letters) + symbol)
                )
            composed[i, 0] = state
        return composed

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one transition, using a hash table with linear probing."""
        keys = self._pair(states, symbols)
        slots = _hash_slot(keys)
        misses = np.flatnonzero(self.keys.take(slots) != keys)
        while len(misses):
            for key in set(keys[misses[self.keys[slots[misses]] == _FREE]].tolist()):
                self._slot(key)
            misses = misses[self.keys[slots[misses]] != keys[misses]]
            slots[misses] = (slots[misses] + 1) % len(self.keys)
        return self.targets.take(slots), self.outputs.take(slots)

    def _slot(self, key: int) -> int:
        """Return a transition's hash table slot, compiling the transition on a cache miss."""
        slot = _hash_slot(key)
        while (stored_key := self.keys.item(slot)) not in (key, _FREE):
            slot = (slot + 1) % len(self.keys)
        if stored_key == _FREE:
            self.keys[slot] = key
            self.targets[slot], self.outputs[slot] = self._compile(
                *divmod(key, len(self.letters))
            )
            self.n_transitions += 1
        return slot

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Compute a transition's target state and the number of tokens it emits.

        For any continuation, a boundary falls at the end of the current text or at the start of an incomplete
        piece. A boundary is final if it is common to the tokenizations up to each of those positions.
        """
        text = self.pending[state] + self.letters[symbol]
        final_mask = self._boundaries(text)
        if symbol < _FIRST_LETTER:
            return _START, final_mask.bit_count() - 1 + symbol
        for start in range(len(text)):
            if final_mask > 1 and text[start:] in self.unfinished:
                is_boundary = final_mask >> start & 1
                final_mask &= (
                    (2 << start) - 1 if is_boundary else self._boundaries(text[:start])
                )
        return (
            self._state(text[final_mask.bit_length() - 1 :]),
            final_mask.bit_count() - 1,
        )

    def _boundaries(self, text: str) -> int:
        """Return a bitmask of the token boundaries in ``text``, including both ends.

        The highest-scoring pair merges first, with ties going to the leftmost pair.
        """
        pieces, get_score = list(text), self.scores.get
        pair_scores = [
            get_score(left + right, _NO_MERGE) for left, right in zip(text, text[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE:
            i = pair_scores.index(best_score)
            pieces[i] += pieces.pop(i + 1)
            del pair_scores[i]
            if i:
                pair_scores[i - 1] = get_score(pieces[i - 1] + pieces[i], _NO_MERGE)
            if i < len(pair_scores):
                pair_scores[i] = get_score(pieces[i] + pieces[i + 1], _NO_MERGE)
        mask = 1
        for piece in reversed(pieces):
            mask = mask << len(piece) | 1
        return mask

    def _state(self, pending: str) -> int:
        state = self.states.setdefault(pending, len(self.pending))
        if state == len(self.pending):
            self.pending.append(pending)
        return state

    def _pair(self, first: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self.letters) + symbols

    def _forget(self) -> None:
        self.states, self.pending, self.n_transitions = {"": _START}, [""], 0
        self.keys = np.full(1 << _SLOT_BITS, _FREE, np.int64)
        self.targets, self.outputs = np.zeros(len(self.keys), np.int32), np.zeros(
            len(self.keys), np.int16
        )


def _hash_slot(key: int | np.ndarray) -> int | np.ndarray:
    return (key * _HASH_MULTIPLIER >> 64 - _SLOT_BITS) & ((1 << _SLOT_BITS) - 1)
