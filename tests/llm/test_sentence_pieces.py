"""Test the streaming encoder against the SentencePiece library and exhaustive search."""

import weakref
from itertools import cycle, islice
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from edgemeter.llm import queries
from edgemeter.llm.corpus import read_table
from edgemeter.llm.piece_model import PieceModel, default_model_path, load_piece_model
from edgemeter.llm.sentence_pieces import (
    StreamingEncoder,
    decode_piece_ids,
    encode_texts,
    with_piece_ids,
)
from tests.llm.support import collect_by_id, make_documents, generate_text


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_path())


def test_query_matches_sentencepiece_and_round_trips(spark, sample_dir, library):
    encoded = collect_by_id(queries.piece_ids(spark, sample_dir))
    for doc_id, doc in collect_by_id(
        read_table(spark, sample_dir, "documents")
    ).items():
        assert encoded[doc_id]["ids"] == library.encode(doc["text"] or "")
        assert encoded[doc_id]["round_trip"]


def test_stream_matches_sentencepiece_on_random_pieces(model, library):
    rng, encoder = Random(0), StreamingEncoder(model)
    fragments = [*model.ids, *[" ", "  ", "\n", "𝔘", "aa", "==", "\x00"] * 2000]
    for _ in range(1500):
        text = "".join(rng.choices(fragments, k=8))
        assert list(encoder.stream(" " + text)) == library.encode(text)


def test_stream_yields_ids_from_unbounded_input(model, library):
    id_stream = StreamingEncoder(model).stream(cycle(" streaming"))
    assert list(islice(id_stream, 50)) == library.encode("streaming " * 100)[:50]


def test_unigram_model_finds_highest_scoring_segmentation():
    rng = Random(0)
    for _ in range(100):
        multi_char_pieces = {
            "".join(rng.choices("ab ", k=rng.randint(2, 4))) for _ in range(20)
        }
        scores = {
            piece: -rng.uniform(1, 9) for piece in [*"ab ", *sorted(multi_char_pieces)]
        }
        pieces, text = list(scores), "".join(rng.choices("ab ", k=40))
        model = PieceModel(
            {piece: n for n, piece in enumerate(pieces)}, scores, [], merges=False
        )
        best_scores = [0.0]
        for end in range(1, len(text) + 1):
            suffixes = (piece for piece in pieces if text.endswith(piece, 0, end))
            best_scores.append(
                max(best_scores[end - len(piece)] + scores[piece] for piece in suffixes)
            )
        segmentation = [
            pieces[piece_id] for piece_id in StreamingEncoder(model).stream(text)
        ]
        assert "".join(segmentation) == text
        assert sum(map(scores.get, segmentation)) == pytest.approx(best_scores[-1])


def test_edge_case_rows_and_empty_input(spark, model, library):
    texts = [
        None,
        "",
        " ",
        "  a   b  ",
        "<s>\t\r\n",
        "😀𝔘中文",
        "a▁b",
        "ab" * 50_000,
        " " * 99,
    ]
    docs = make_documents(spark, [(None, text) for text in texts * 2], "ids", "n_ids")
    rows = (
        with_piece_ids(docs, model)
        .withColumn("back", decode_piece_ids("ids", model))
        .collect()
    )
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert (row.back, row.n_ids) == (row.text or "", len(row.ids))
        assert row.ids == library.encode(row.back) or "▁" in row.text
    assert with_piece_ids(make_documents(spark, []), model).collect() == []


def test_encoder_is_freed_without_garbage_collection(model):
    encoder = StreamingEncoder(model)
    encoder.encode_words([" word"])
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None


def test_large_batch_is_chunked_without_changing_ids(model, library):
    texts = [generate_text(seed, 1000, variety=20_000) for seed in range(600)]
    chunks = list(encode_texts(pa.array(texts), model))
    assert (
        max(chunk.nbytes for chunk in chunks)
        < 4 * 2**20
        < sum(chunk.nbytes for chunk in chunks) / 3
    )
    assert (
        pa.concat_arrays(chunks)
        .field("ids")
        .equals(pa.array(library.encode(texts), pa.list_(pa.int32())))
    )


def test_decode_handles_null_control_and_invalid_ids(spark, model):
    id_lists = [None, [1, model.ids[" a"], None, -5, 10**6, 2], [model.byte_ids[0xFF]]]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    assert [
        row[0] for row in ids_df.select(decode_piece_ids("ids", model)).collect()
    ] == ["", "a", "�"]
