"""Byte-pair encoding with an index of pair occurrences, and decoding.

The uncached words in each batch are stored as one linked list of symbols, and every ranked pair is
indexed by its positions. Merges are applied in ascending rank order, each to all its occurrences at
once, and only the position lists of adjacent pairs are updated. No shuffle is needed. Normalisation
and pre-tokenization follow the tokenizer file; merging is implemented here.
"""

import heapq
import json
import re
from array import array
from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    get,
    make_valid_utf8,
    rtrim,
    transform,
    unhex,
)
from tokenizers import Tokenizer

from gaugeline.functions.columns import ColumnOrName, ColumnNames, as_column
from gaugeline.llm.batches import (
    Words,
    to_list_array,
    map_texts,
    cache_per_worker,
    to_string_list,
)
from gaugeline.llm.expressions import nested_literal
from gaugeline.llm.vocabularies import read_vocabulary

Merges = Mapping[tuple[int, int], tuple[int, int]]

_BORDER, _MERGED = -1, -2
_MAX_CACHED_WORDS = 400_000
_ENCODE_BATCH_SIZE = 30_000


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    keep: ColumnNames = "doc_id",
) -> DataFrame:
    """The ``keep`` columns and the token ``ids`` of every row, for a BPE tokenizer file with word-end marks.

    No special token is added, but one that is spelled out in a text gets its id. A null, empty or
    blank text has no ids, a text of any length is encoded whole, and repeated rows are each encoded.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession,
        WordEncoder,
        json.dumps(_load_tokenizer_config(tokenizer_path)),
    )
    return map_texts(
        docs, text, keep, lambda texts: [get_encoder().encode(texts)], "ids ARRAY<INT>"
    )


def decode(ids: ColumnOrName, tokenizer_path: str, readable: bool = False) -> Column:
    """Decode an id array to space-separated tokens, including special tokens.

    Unknown ids are skipped, and null input returns null. With ``readable``, the token bytes are
    decoded as UTF-8 and each end-of-word suffix becomes a space.
    """
    config = _load_tokenizer_config(tokenizer_path)
    tokens = {token_id: token for token, token_id in config["model"]["vocab"].items()}
    suffix = config["model"]["end_of_word_suffix"]
    tokens |= {
        added["id"]: added["content"] + suffix * readable
        for added in config["added_tokens"]
    }
    if readable:
        char_to_byte = _char_to_byte_map() | {" ": ord(" ")}
        tokens = {
            i: bytes(map(char_to_byte.get, token.replace(suffix, " "))).hex()
            for i, token in tokens.items()
        }
    lookup = nested_literal(
        [tokens.get(token_id) for token_id in range(max(tokens) + 1)], "ARRAY<STRING>"
    )
    decoded = transform(as_column(ids), lambda token_id: get(lookup, token_id))
    if readable:
        return rtrim(make_valid_utf8(unhex(array_join(decoded, "")).cast("string")))
    return array_join(decoded, " ")


def merge_pairs(words: Iterable[Sequence[int]], merges: Merges) -> pa.ListArray:
    """Apply BPE merges and return each word's token ids. ``merges`` maps a pair to its rank and merged symbol."""
    symbols = [_BORDER]
    for word in words:
        symbols += word
        symbols.append(_BORDER)
    prev_pos = array("i", range(-1, len(symbols)))
    next_pos = array("i", range(1, len(symbols) + 1))
    occurrences: dict[tuple[int, int], array] = {}
    merge_heap: list[tuple[int, tuple[int, int]]] = []

    def index_pair(position: int, pair: tuple[int, int]) -> None:
        if pair in occurrences:
            occurrences[pair].append(position)
        elif pair in merges:
            occurrences[pair] = array("i", [position])
            heapq.heappush(merge_heap, (merges[pair][0], pair))

    for position, pair in enumerate(zip(symbols, symbols[1:])):
        index_pair(position, pair)
    while merge_heap:
        _, pair = heapq.heappop(merge_heap)
        merged = merges[pair][1]
        for position in sorted(occurrences.pop(pair)):
            right = next_pos[position]
            if (symbols[position], symbols[right]) != pair:
                continue
            symbols[position], symbols[right] = merged, _MERGED
            next_pos[position] = successor = next_pos[right]
            prev_pos[successor] = position
            index_pair(prev_pos[position], (symbols[prev_pos[position]], merged))
            index_pair(position, (merged, symbols[successor]))

    remaining = np.array(symbols, np.int32)
    remaining = remaining[remaining != _MERGED]
    boundaries = np.flatnonzero(remaining == _BORDER)
    return to_list_array(
        boundaries - np.arange(len(boundaries)), remaining[remaining != _BORDER]
    )


class _EncodingCache:
    """Caches the token ids of the first strings encoded, which tend to be the most frequent.

    Entries are stored in Arrow arrays, which use a fraction of the memory of a dictionary.
    """

    def __init__(self):
        self.keys = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def joined(
        self, words: Words, encode_fn: Callable[[list[str]], pa.ListArray]
    ) -> pa.ListArray:
        """Concatenate the token ids of each text's words, calling ``encode_fn`` on cache misses."""
        distinct = words.distinct.cast(pa.string())
        indices = pc.index_in(distinct, self.keys).fill_null(-1).to_numpy().copy()
        misses = distinct.filter(indices < 0)
        indices[indices < 0] = len(self.keys) + np.arange(len(misses))
        new_ids = (
            encode_fn(to_string_list(misses.slice(i, _ENCODE_BATCH_SIZE)))
            for i in range(0, len(misses), _ENCODE_BATCH_SIZE)
        )
        ids = pa.concat_arrays([self.ids, *new_ids])
        if len(self.keys) < _MAX_CACHED_WORDS:
            self.keys, self.ids = pa.concat_arrays([self.keys, misses]), ids
        ids_per_word = ids.take(indices[words.codes])
        return to_list_array(
            ids_per_word.offsets.to_numpy()[words.offsets], ids_per_word.values
        )


class WordEncoder:
    """Encodes batches of texts, using a bounded cache of token ids per word."""

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        model = config["model"]
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.ids = model["vocab"]
        self.word_end = model["end_of_word_suffix"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = {
            (self.ids[left], self.ids[right]): (rank, self.ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self.special = {
            added["content"]: added["id"] for added in config["added_tokens"]
        }
        special_pattern = (
            "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
            or "(?!)"
        )
        self.around_special = re.compile(f"({special_pattern})").split
        self.words = _EncodingCache()
        self.parts = _EncodingCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self.words.joined(Words.of(texts), self._encode_words)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words by pre-token, so parts shared by case or punctuation variants are merged only once."""
        parts = pa.array(map(self._parts_of, words), pa.list_(pa.string()))
        encoded = parts.values.dictionary_encode()
        parts_per_word = Words(
            encoded.dictionary, encoded.indices.to_numpy(), parts.offsets.to_numpy()
        )
        return self.parts.joined(parts_per_word, self._encode_parts)

    def _encode_parts(self, parts: list[str]) -> pa.ListArray:
        return merge_pairs(map(self._symbols, parts), self.merges)

    def _parts_of(self, word: str) -> list[str]:
        """Split ``word`` into pre-tokens that are merged independently. A leading space marks a special token."""
        parts = []
        for segment in self.around_special(word):
            if segment in self.special:
                parts.append(f" {segment}")
            else:
                parts += [part for part, _ in self.split(self.normalize(segment))]
        return parts

    def _symbols(self, part: str) -> list[int]:
        if part[0] == " ":
            return [self.special[part[1:]]]
        return [
            *map(self.ids.__getitem__, part[:-1]),
            self.ids[part[-1] + self.word_end],
        ]


def _load_tokenizer_config(tokenizer_path: str) -> dict:
    """Parse the tokenizer file, rejecting configurations that this module would encode or decode incorrectly."""
    config = json.loads(read_vocabulary(tokenizer_path))
    model = config["model"]
    is_word_bpe = model["type"] == "BPE" and model.get("end_of_word_suffix")
    unsupported = any(
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    if (
        not (is_word_bpe and config["normalizer"] and config["pre_tokenizer"])
        or unsupported
        or config["decoder"]
    ):
        raise ValueError(
            "need a plain byte-level BPE tokenizer with word-end marks, which drops white space"
        )
    return config


def _char_to_byte_map() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Visible Latin-1 maps to itself; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
