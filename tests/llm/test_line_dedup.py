"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from random import Random

import pytest

from edgemeter.llm.line_dedup import find_duplicate_lines, with_unique_lines
from tests.llm.support import make_documents, generate_text
from tests.support.results import assert_rows


def distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_duplicate_lines_match_brute_force(spark, max_edits):
    rng, alphabet = Random(max_edits), "abcé😀"
    base_lines = [
        rng.choices(alphabet, k=size) for size in (1, 3, 5, 8, 17, 32, 33, 50)
    ]

    def generate_line() -> str:
        characters = list(rng.choice(base_lines))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(characters) + 1)
            inserted = rng.choices(alphabet, k=rng.randrange(2))
            characters[position : position + rng.randrange(2)] = inserted
        return "".join(characters)

    docs = [[generate_line() for _ in range(4)] for _ in range(35)]
    lines = [
        ((doc_id, line_no), text)
        for doc_id, doc in enumerate(docs)
        for line_no, text in enumerate(doc)
        if text
    ]
    expected = []
    for index, (line_key, text) in enumerate(lines):
        for earlier_key, earlier_text in sorted(
            lines[:index], key=lambda line: line[1] != text
        ):
            if (
                abs(len(text) - len(earlier_text)) <= max_edits
                and distance(text, earlier_text) <= max_edits
            ):
                expected.append((*line_key, *earlier_key, distance(text, earlier_text)))
                break
    rows = [(doc_id, "\n".join(doc)) for doc_id, doc in enumerate(docs)]
    assert_rows(find_duplicate_lines(make_documents(spark, rows), max_edits), *expected)


def test_edge_case_rows(spark):
    long_text = generate_text(0, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "page 1\n\n \nbody\n\npage 1\n"),
        (None, "body\nunnamed"),
    ]
    rows += [(4, "twice\npage 2"), (4, "twice\npage 2"), (5, "page 22"), (6, long_text)]
    rows += [(7, f"{long_text[:70_000]}{long_text[70_001:]}\nlast")]
    deduplicated = with_unique_lines(
        make_documents(spark, rows, "removal", "key", "n_lines")
    )
    assert_rows(
        deduplicated.select("doc_id", "text", "n_lines", "n_removed"),
        *[
            (1, "", 0, 0),
            (2, "", 0, 0),
            (3, "page 1\n\n \nbody\n\n", 7, 1),
            (5, "", 1, 1),
        ],
        *[(None, "unnamed", 2, 1), (4, "twice", 2, 1), (4, "twice", 2, 1)],
        *[(6, long_text, 1, 0), (7, "last", 2, 1)],
    )
    assert_rows(deduplicated.select("removal", "key").distinct(), ("removal", "key"))


def test_empty_input(spark):
    assert with_unique_lines(make_documents(spark, [])).collect() == []
