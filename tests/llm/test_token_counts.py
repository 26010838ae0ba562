"""Test WordPiece token counts against naive greedy matching and the Hugging Face tokenizer."""

from random import Random

from tokenizers import Tokenizer, models, pre_tokenizers

from edgemeter.llm import queries
from edgemeter.llm.corpus import read_table
from edgemeter.llm.piece_model import load_piece_model
from edgemeter.llm.token_counts import WordPieceAutomaton, with_token_counts
from tests.llm.support import collect_by_id, make_documents
from tests.support.results import assert_rows


def count_tokens_greedily(
    word: str, initial_pieces: set, continuation_pieces: set
) -> int:
    count, pieces = 0, initial_pieces
    while word:
        match_length = max(
            (len(piece) for piece in pieces if word.startswith(piece)), default=0
        )
        if not match_length:
            return 0
        count, word, pieces = count + 1, word[match_length:], continuation_pieces
    return count


def test_automaton_matches_greedy_reference():
    rng = Random(0)

    def generate_strings(count: int, max_length: int) -> set[str]:
        return {
            "".join(rng.choices("abc", k=rng.randint(1, max_length)))
            for _ in range(count)
        }

    for _ in range(200):
        initial_pieces = generate_strings(10, 5)
        continuation_pieces = generate_strings(14, 4)
        automaton = WordPieceAutomaton(initial_pieces, continuation_pieces)
        for word in generate_strings(40, 12):
            assert automaton.count(word) == count_tokens_greedily(
                word, initial_pieces, continuation_pieces
            )


def test_query_matches_wordpiece_tokenizer(spark, sample_dir):
    pieces = load_piece_model().ids
    tokens = {
        "[UNK]",
        *(piece.lstrip(" ") if piece[0] == " " else f"##{piece}" for piece in pieces),
    }
    tokens |= {piece for piece in pieces if len(piece) == 1}
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    counts = collect_by_id(queries.token_counts(spark, sample_dir))
    for doc_id, doc in collect_by_id(
        read_table(spark, sample_dir, "documents")
    ).items():
        assert counts[doc_id]["n_tokens"] == len(tokenizer.encode(doc["text"] or ""))


def test_edge_case_rows_and_empty_input(spark, tmp_path):
    (tmp_path / "pieces.txt").write_text("a\nun\n##a\n##aa\n##do\n,\n")
    automaton = WordPieceAutomaton.from_vocabulary_file(str(tmp_path / "pieces.txt"))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\xa0"),
        (None, "undo, redo!"),
        (4, "a" * 300_001),
    ] * 2
    counts_df = with_token_counts(
        make_documents(spark, rows, "n_tokens", "record"), automaton
    )
    expected = [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (None, 4, 5, 2),
        (4, 1, 150_001, 0),
    ]
    assert_rows(
        counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown", "record"),
        *[(*row, "record") for row in expected * 2],
    )
    assert with_token_counts(make_documents(spark, []), automaton).collect() == []
