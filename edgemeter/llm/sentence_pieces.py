"""SentencePiece encoding with a streaming Viterbi search, and the matching decoder.

The search keeps one best path for each possible start position of an incomplete piece, so its
window is never longer than the longest piece. Whenever all paths converge on a boundary, the ids
up to that boundary are final and are emitted.

For a unigram model, the best path has the highest total score. BPE scores are merge priorities and
are not additive. However, a sequence is a valid BPE tokenization if and only if every adjacent
pair is (Berglund and van der Merwe, 2023), so the same search, restricted to valid pairs, produces
the same ids as BPE merging.
"""

from array import array
from collections.abc import Iterable, Iterator, MutableSequence
from functools import partial
from math import fsum, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.llm.batches import (
    LONG_SLICE_BYTES,
    SHORT_SLICE_BYTES,
    apply_to_slices_iter,
    apply_to_slices,
    map_distinct_words,
    iter_slices,
)
from edgemeter.llm.corpus import text, with_struct_fields
from edgemeter.llm.piece_model import PieceModel

# The last committed id, followed by the pending ids.
Path = tuple[int, ...]
# For each incomplete piece, oldest first: its trie node and the best path to its start.
Window = list[tuple[dict, Path]]

_TEXT_START = -1
_PIECE_ID = ""
_RESUMABLE_CHARACTERS = 32
# Cache size for adjacent-pair validity checks. A prime distributes the pairs evenly.
_PAIR_SLOTS = 1_048_573
# Marks the start of a run of spaces, a boundary no piece crosses. UTF-8 never uses this byte.
_SPLIT_MARKER = b"\xff"


class StreamingEncoder:
    """Incrementally encodes text as SentencePiece ids."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._pieces = {piece_id: piece for piece, piece_id in model.ids.items()}
        self._trie: dict = {}
        for piece, piece_id in model.ids.items():
            node = self._trie
            for character in piece:
                node = node.setdefault(character, {})
            node[_PIECE_ID] = piece_id
        self._histories: dict[int, list[tuple[float, str, str]]] = {}
        self._id_count = max(self._pieces, default=0) + 1
        # Each cache slot holds its latest pair key, negated if the pair is not valid under BPE.
        self._may_follow = array("q", [0]) * _PAIR_SLOTS

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield each id as soon as no later character can change it."""
        window, ids = [(self._trie, (_TEXT_START,))], []
        for character in characters:
            window = self._advance(window, character, ids)
            yield from ids
            ids.clear()
        yield from window[-1][1][1:]

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode each word, reusing the search state for the prefix shared with the previous one."""
        output = array("i")
        offsets = array("i", [0])
        ids = []
        prefix = ""
        states = [([(self._trie, (_TEXT_START,))], 0)]
        for word in words:
            while not word.startswith(prefix):
                prefix = prefix[:-1]
                states.pop()
            window, num_committed = states[-1]
            del ids[num_committed:]
            for character in word[len(prefix) :]:
                window = self._advance(window, character, ids)
                if len(states) <= _RESUMABLE_CHARACTERS:
                    states.append((window, len(ids)))
            output.fromlist(ids)
            output.extend(window[-1][1][1:])
            offsets.append(len(output))
            prefix = word[:_RESUMABLE_CHARACTERS]
        return pa.ListArray.from_arrays(np.array(offsets), np.array(output))

    def _advance(
        self, window: Window, character: str, ids: MutableSequence[int]
    ) -> Window:
        """Advance the window by one character, committing the paths' common prefix to `ids`."""
        active = [(node[character], path) for node, path in window if character in node]
        best_path = (
            self._merged_path(active)
            if self.model.merges
            else self._likeliest_path(active)
        )
        if best_path is None:
            best_path = window[-1][1] + tuple(
                self.model.byte_ids[byte] for byte in character.encode()
            )
        active.append((self._trie, best_path))
        while len(oldest_path := active[0][1]) > 1:
            for _, path in active:
                if path[1] != oldest_path[1]:
                    return active
            ids.append(oldest_path[1])
            active = [(node, path[1:]) for node, path in active]
        return active

    def _likeliest_path(self, window: Window) -> Path | None:
        def score_path(path: Path) -> float:
            return fsum(
                self.model.scores.get(self._pieces.get(piece_id), 0.0)
                for piece_id in path[1:]
            )

        paths = [(*path, node[_PIECE_ID]) for node, path in window if _PIECE_ID in node]
        return max(reversed(paths), key=score_path, default=None)

    def _merged_path(self, window: Window) -> Path | None:
        for node, path in window:
            if _PIECE_ID in node:
                left_id, right_id = path[-1], node[_PIECE_ID]
                pair_key = (left_id - _TEXT_START) * self._id_count + right_id + 1
                cached = self._may_follow[pair_key % _PAIR_SLOTS]
                if abs(cached) != pair_key:
                    cached = (
                        pair_key
                        if self._survive_merging(left_id, right_id)
                        else -pair_key
                    )
                    self._may_follow[pair_key % _PAIR_SLOTS] = cached
                if cached > 0:
                    return (*path, right_id)
        return None

    def _survive_merging(self, left_id: int, right_id: int) -> bool:
        """Return whether all merges within two adjacent pieces precede any cross-boundary merge."""
        left_steps = iter(self._history(left_id))
        right_steps = iter(self._history(right_id))
        (left_score, _, left_symbol), (right_score, right_symbol, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            cross_score = (
                self.model.scores.get(left_symbol + right_symbol, -inf)
                if left_symbol
                else -inf
            )
            if cross_score > left_score and cross_score >= right_score:
                return False
            if right_score > left_score:
                right_score, right_symbol, _ = next(right_steps)
            elif left_score > -inf:
                left_score, _, left_symbol = next(left_steps)
            else:
                return right_symbol == self._pieces[right_id]

    def _history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return a piece's BPE merge steps as (next merge score, first symbol, last symbol)."""
        if piece_id not in self._histories:
            steps = []
            symbols = list(self._pieces.get(piece_id, [""]))
            while True:
                pairs = map(str.__add__, symbols, symbols[1:])
                scores = [self.model.scores.get(pair, -inf) for pair in pairs]
                steps.append(
                    (best_score := max(scores, default=-inf), symbols[0], symbols[-1])
                )
                if best_score == -inf:
                    break
                symbols[scores.index(best_score)] += symbols.pop(
                    scores.index(best_score) + 1
                )
            self._histories[piece_id] = steps
        return self._histories[piece_id]


class Decoder:
    """Decodes lists of SentencePiece ids to text."""

    def __init__(self, model: PieceModel) -> None:
        bytes_by_id = {
            piece_id: piece.encode() for piece, piece_id in model.ids.items()
        }
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(model.byte_ids)
        }
        self._nothing = max(bytes_by_id) + 1
        self._spellings = pa.array(
            [bytes_by_id.get(n, b"") for n in range(self._nothing + 1)]
        )
        self._prefix = model.prefix.encode()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(self._nothing).to_numpy()
        pieces = self._spellings.take(
            np.minimum(flat_ids.astype(np.uint32), self._nothing)
        )
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, end_offsets), pieces), b""
        )
        texts = (raw.removeprefix(self._prefix) for raw in joined.to_pylist())
        return pa.array((raw.decode(errors="replace") for raw in texts), pa.string())


def with_piece_ids(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Add the SentencePiece `ids` of each full text and their count `n_ids`, without a shuffle.

    No BOS or EOS id is added, and special piece names are treated as plain text. So is the space
    marker U+2581, which is encoded as bytes so that decoding can distinguish it from a space. Null
    and empty texts have no ids. Score ties go to the path with the shortest last piece. Duplicate
    rows get the same ids. Other columns are preserved, including nulls, unless an output column
    has the same name. Empty input gives empty output.

    With `verify`, the ids are also decoded, and `round_trip` indicates whether the text matches.
    """
    encode = partial(encode_texts, model=model, verify=verify)
    valid_text = F.make_valid_utf8(text())
    return with_struct_fields(
        docs,
        apply_to_slices_iter(
            encode, valid_text, _result_type(verify), LONG_SLICE_BYTES
        ),
    )


def encode_texts(
    texts: pa.Array, model: PieceModel, verify: bool = False
) -> Iterator[pa.Array]:
    """Yield the output fields of `with_piece_ids` in input order, one small slice at a time.

    Each distinct word across all texts is encoded once. Words and ids take several times the
    memory of their text, so they are materialized for only one slice at a time.
    """
    slices = list(iter_slices(texts, SHORT_SLICE_BYTES))
    dictionary_encoded = list(_dictionary_encode_words(slices, model))
    dictionaries = [words.values.dictionary for words in dictionary_encoded]
    offsets = np.cumsum([0, *map(len, dictionaries)])
    vocabularies = map_distinct_words(
        pa.ListArray.from_arrays(offsets, pa.concat_arrays(dictionaries)),
        StreamingEncoder(model).encode_words,
    )
    decoder = Decoder(model) if verify else None
    for text_slice, words, vocabulary in zip(slices, dictionary_encoded, vocabularies):
        ids_by_word = vocabulary.values.take(words.values.indices)
        ids = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )
        columns = [ids, ids.value_lengths().cast(pa.int64())]
        if decoder:
            columns.append(pc.equal(decoder.decode(ids), text_slice.cast(pa.string())))
        yield pa.StructArray.from_arrays(columns, fields=list(_result_type(verify)))


def _result_type(verify: bool) -> pa.StructType:
    fields = {"ids": pa.list_(pa.int32()), "n_ids": pa.int64()}
    return pa.struct(fields | {"round_trip": pa.bool_()} if verify else fields)


def _dictionary_encode_words(
    slices: list[pa.Array], model: PieceModel
) -> Iterator[pa.ListArray]:
    """Split each slice's texts at boundaries no piece crosses and dictionary-encode the words."""
    has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in model.ids)
    prefix = model.prefix.encode()

    def mark_word_boundaries(raw: bytes) -> bytes:
        raw = raw and prefix + raw
        return (
            raw
            if has_multiword_pieces
            else raw.replace(b" ", _SPLIT_MARKER + b" ").replace(
                b" " + _SPLIT_MARKER, b" "
            )
        )

    for texts in slices:
        marked = pa.array(
            map(mark_word_boundaries, texts.cast(pa.binary()).to_pylist()), pa.binary()
        )
        words = pc.split_pattern(marked, _SPLIT_MARKER)
        yield pa.ListArray.from_arrays(words.offsets, words.values.dictionary_encode())


def decode_piece_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of ids to text. This is the exact inverse of `with_piece_ids`.

    Special, null and unassigned ids decode to an empty string, as does a null list. Invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    return apply_to_slices(Decoder(model).decode, ids, pa.string())
