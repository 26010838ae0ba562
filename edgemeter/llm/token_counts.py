"""Count WordPiece tokens in linear time without materializing them.

Greedy longest-match tokenization backtracks after each piece. The automaton of Song et al., "Fast
WordPiece Tokenization" (2021), avoids this: where the trie has no edge, a failure link leads to the
node for the unmatched suffix. Counting only needs the number of pieces popped along each link.
"""

from array import array
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgemeter.llm.batches import LONG_SLICE_BYTES, apply_to_slices, map_distinct_words
from edgemeter.llm.corpus import text, with_struct_fields
from edgemeter.llm.piece_model import PieceModel

# Matches a run with no whitespace, Unicode punctuation or ASCII symbols, or a single punctuation
# mark or symbol.
_WORD_RE = regex.compile(r"[^\s\p{P}$+<=>^`|~]+|\S")
_WORD_START, _INSIDE_WORD, _DEAD_END = 0, 1, -1
_COUNTS_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_tokens": pa.int64(), "n_unknown": pa.int64()}
)


class WordPieceAutomaton:
    """A trie of word-initial and continuation pieces, with failure links."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> None:
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in initial_pieces if piece
        }
        terminal_nodes |= {
            self._insert(_INSIDE_WORD, piece) for piece in continuation_pieces if piece
        }
        self.failure = [_DEAD_END] * len(self.edges)
        self.pops = [0] * len(self.edges)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.pops[node] = _INSIDE_WORD, 1
                elif self.failure[parent] != _DEAD_END:
                    self.failure[node], pops = self._walk(
                        self.failure[parent], character
                    )
                    self.pops[node] = self.pops[parent] + pops

    @classmethod
    def from_vocabulary_file(
        cls, path: str, continuation_prefix: str = "##"
    ) -> "WordPieceAutomaton":
        """Load a file with one piece per line. `continuation_prefix` marks continuation pieces."""
        pieces = Path(path).read_text("utf-8").split("\n")
        return cls(
            (piece for piece in pieces if not piece.startswith(continuation_prefix)),
            (
                piece.removeprefix(continuation_prefix)
                for piece in pieces
                if piece.startswith(continuation_prefix)
            ),
        )

    @classmethod
    def from_piece_model(cls, model: PieceModel) -> "WordPieceAutomaton":
        """Build the automaton from a SentencePiece vocabulary.

        Pieces with a leading space start a word, others continue one, and single characters do both.
        """
        return cls(
            (
                piece.lstrip(" ")
                for piece in model.ids
                if piece[0] == " " or len(piece) == 1
            ),
            (piece for piece in model.ids if piece[0] != " "),
        )

    def count(self, word: str) -> int:
        """Return the number of pieces in a word's greedy tokenization, or 0 if it fails."""
        node, num_pieces = self._walk(_WORD_START, word)
        while node not in (_INSIDE_WORD, _DEAD_END):
            num_pieces += self.pops[node]
            node = self.failure[node]
        return num_pieces if node == _INSIDE_WORD else 0

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _walk(self, node: int, characters: str) -> tuple[int, int]:
        """Consume `characters` and return the final node and the number of pieces popped."""
        edges, num_pieces = self.edges, 0
        for character in characters:
            while (child := edges[node].get(character)) is None:
                num_pieces += self.pops[node]
                node = self.failure[node]
                if node == _DEAD_END:
                    return node, 0
            node = child
        return node, num_pieces


def with_token_counts(docs: DataFrame, automaton: WordPieceAutomaton) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` for each full text, without a shuffle.

    Words are split on whitespace, and each punctuation mark is a separate word. Matching is
    case-sensitive. A word that cannot be tokenized counts as one unknown token; there is no word
    length limit. Null and empty texts have zero counts. Duplicate rows get the same counts. Other
    columns are preserved, including nulls, unless an output column has the same name. Empty input
    gives empty output.
    """

    def count_span_tokens(spans: list[str]) -> pa.Array:
        counts = array("i")
        for span in spans:
            piece_counts = list(
                map(
                    automaton.count,
                    [span] if span.isalnum() else _WORD_RE.findall(span),
                )
            )
            num_unknown = piece_counts.count(0)
            counts.extend(
                (len(piece_counts), sum(piece_counts) + num_unknown, num_unknown)
            )
        return pa.FixedSizeListArray.from_arrays(np.array(counts), len(_COUNTS_TYPE))

    def count_text_tokens(texts: pa.Array) -> pa.Array:
        span_counts = map_distinct_words(
            pc.ascii_split_whitespace(texts), count_span_tokens
        )
        counts = span_counts.values.flatten().to_numpy().reshape(-1, len(_COUNTS_TYPE))
        offsets = span_counts.offsets.to_numpy()
        totals = [
            np.diff(np.append(0, column.cumsum())[offsets]) for column in counts.T
        ]
        return pa.StructArray.from_arrays(totals, fields=list(_COUNTS_TYPE))

    valid_text = F.make_valid_utf8(text())
    return with_struct_fields(
        docs,
        apply_to_slices(count_text_tokens, valid_text, _COUNTS_TYPE, LONG_SLICE_BYTES),
    )
