"""Test that the automaton agrees with a brute-force n-gram search and maps matches to spans in the original text."""

import pytest

from quadrel.frames import create_literal_df
from quadrel.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support.compare import assert_rows, get_physical_plan

BENCHMARK_SCHEMA = "item_id long, text string"


def compute_expected_contamination(text: str | None, items: list[tuple]) -> tuple:
    def tokenize(raw_text: str | None) -> list[bytes]:
        return [word.encode().lower() for word in split_words(raw_text)]

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if split_words(item_text)
    ):
        size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + size]) in ngrams
        ):
            matched_positions.update(range(start, start + size))
            matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_item_ids - {None}),
    )


@pytest.mark.parametrize("automaton_bytes", [4 << 20, 1_000])
def test_single_and_multi_pass_results_match_brute_force(spark, automaton_bytes):
    passage = generate_text(7, 30).split()
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[5:20])),
        (9, "Ba de"),
        (3, "x"),
        (None, "it s"),
        (4, "É"),
    ]
    items += [(5, None), (6, "?!"), (3, "x"), (7, "go " * 12)]
    texts = [
        " ".join(passage[:9]),
        "; ".join(passage[3:18]).upper(),
        f"xx {' '.join(passage)} x",
        "go " * 25,
        "é É",
    ]
    rows = make_edge_case_documents() + list(enumerate(texts, start=100))
    benchmark = create_literal_df(spark, items, BENCHMARK_SCHEMA)
    results = find_contamination(
        documents(spark, rows), benchmark, automaton_bytes=automaton_bytes
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert (row.n_words, row.n_hit, row["items"]) == compute_expected_contamination(
            row.text, items
        )
        assert (
            sum(len(split_words(row.text[span.start : span.end])) for span in row.spans)
            == row.n_hit
        )


def test_question_and_answer_spans_map_to_original_text(spark):
    benchmark = create_literal_df(
        spark,
        [("q1", "Who wrote it?", "Zoë did")],
        "name string, question string, answer string",
    )
    text = "\U0001f3ac  WHO,\n wrote -- it... maybe; zoë   DID."
    docs = documents(spark, [(1, text)])
    row = find_contamination(
        docs, benchmark, item_id="name", item_texts=["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHO,\n wrote -- it",
        "zoë   DID",
    ]
    assert row["items"] == ["q1"]


def test_preserves_clean_rows_without_shuffle(spark):
    docs = create_literal_df(
        spark,
        [(1, "a leak here", 5), (2, "leaky", 6), (3, None, 7)],
        "id int, text string, n_hit int",
    )
    clean_df = drop_contaminated(
        docs, create_literal_df(spark, [(1, "leak")], BENCHMARK_SCHEMA)
    )
    assert "Exchange" not in get_physical_plan(clean_df)
    assert_rows(clean_df, [(2, "leaky", 6), (3, None, 7)])
    assert (
        drop_contaminated(docs, create_literal_df(spark, [], BENCHMARK_SCHEMA)).count()
        == 3
    )
