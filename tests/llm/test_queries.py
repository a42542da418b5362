"""Test the queries and the corpus pipeline on sample, edge-case and empty tables."""

import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quadrel.frames import create_literal_df
from quadrel.llm import plain_sql, queries
from quadrel.llm.pieces import read_tokenizer
from quadrel.workspace import materialize_as_parquet
from tests.llm.support import (
    TABLE_SCHEMAS,
    brute_force_jaccard_components,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_similarity_joins import (
    brute_force_cosine_components,
    apply_random_edits,
)
from tests.support.compare import assert_rows
from tests.support.data import read_rows

QUERIES = [
    queries.token_records,
    queries.near_duplicate_classes,
    queries.benchmark_contamination,
    queries.repeated_lines,
    queries.language_predictions,
    queries.personal_data_surrogates,
    queries.quality_resample,
    queries.embedding_duplicates,
    queries.bpe_round_trip,
    queries.secret_spans,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    documents = [
        (doc_id, text, "aa" if i % 3 else None)
        for i, (doc_id, text) in enumerate(make_edge_case_documents())
    ]
    benchmark = [
        (1, generate_text(3, 25)),
        (1, "x"),
        (None, "two spaces"),
        (12, None),
        (2, generate_text(3, 11)),
    ]
    labels = [
        (11, 1, 0),
        (11, 1, None),
        (12, 1, 0),
        (12, 1, 1),
        (None, 1, 0),
        (4, None, None),
        (999, 0, 0),
    ]
    rows = [row for row in documents if len(row[1] or "") < 100_000]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=rows,
        benchmark=benchmark,
        labels=labels,
    )


@pytest.fixture(params=["given", "odd_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


def read_document_texts(data_dir: str) -> list[tuple]:
    return [
        (row["doc_id"], row["text"] or "") for row in read_rows(data_dir, "documents")
    ]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def compute_token_digests(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_tokenizer("word_bpe_49k.json"))
    digests = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        digests.append(
            (
                doc_id,
                len(ids),
                sha256(packed(ids)).hexdigest(),
                sha256(decoded).hexdigest(),
            )
        )
    return digests


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_all_null_rows_are_retained_by_queries_and_dropped_by_pipeline(
    spark, tmp_path, query
):
    data_dir = write_corpus(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, [(), ()]))
    assert len(query(spark, data_dir).collect()) == (
        0 if query is corpus_pipeline.run else 2
    )


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.repeated_lines]
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    result = query(spark, corpus_dir)
    expected = connection.execute(getattr(plain_sql, query.__name__.upper()))
    assert result.columns == [column[0] for column in expected.description]
    assert_rows(result, expected.fetchall())


def test_token_records_match_reference_tokenizer(spark, given):
    tokenizer = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    rows = sorted(read_document_texts(given))
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in rows
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(packed(ids)))
        for (doc_id, ids), offset in zip(ids_by_doc.items(), offsets)
    ]
    assert_rows(queries.token_records(spark, given), expected)


def test_bpe_round_trip_matches_reference_tokenizer(spark, corpus_dir):
    assert_rows(
        queries.bpe_round_trip(spark, corpus_dir),
        compute_token_digests(read_document_texts(corpus_dir)),
    )


def test_near_duplicates_match_brute_force(spark, given):
    actual_df = queries.near_duplicate_classes(spark, given).select(
        "doc_id", "n_links", "class_id"
    )
    assert_rows(actual_df, brute_force_jaccard_components(read_document_texts(given)))


def test_embedding_duplicates_match_brute_force(spark, given):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_rows(given, "embeddings")
    ]
    assert_rows(
        queries.embedding_duplicates(spark, given),
        brute_force_cosine_components(rows, 0.93),
    )


def test_predicts_language_of_held_out_documents(spark, given):
    languages = {row["doc_id"]: row["lang"] for row in read_rows(given, "documents")}
    rows = queries.language_predictions(spark, given).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in languages
    }
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 20),
            "held" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "seen",
        )
        for doc_id in range(40)
    ]
    predictions = queries.language_predictions(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert {row.lang_pred for row in predictions} == {"seen"}


def test_only_texts_with_pii_are_modified(spark, given):
    originals = dict(read_document_texts(given))
    rows = queries.personal_data_surrogates(spark, given).collect()
    assert sorted(row.doc_id for row in rows) == sorted(originals)
    assert all(
        (row.text != originals[row.doc_id]) == (row.n_entities > 0) for row in rows
    )
    assert any("example.com" in text for text in originals.values())
    assert not any("example.com" in row.text for row in rows)


def test_resample_prefers_high_quality_documents(spark, given):
    selected = {
        row.doc_id: row.selected
        for row in queries.quality_resample(spark, given).collect()
    }
    labels = read_rows(given, "labels")
    assert (
        np.mean(
            [
                selected[row["doc_id"]]
                for row in labels
                if row["quality"] and not row["toxic"]
            ]
        )
        >= 0.9
    )
    assert (
        np.mean([selected[row["doc_id"]] for row in labels if not row["quality"]])
        <= 0.2
    )
    assert np.mean([selected[row["doc_id"]] for row in labels if row["toxic"]]) <= 0.4


def test_resample_excludes_only_low_quality_documents_when_labels_overrepresent_them(
    spark, tmp_path
):
    high_quality = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(300)]
    # Deliberately corrupted texts.
    low_quality = [
        (doc_id, generate_text(doc_id, 150).upper().replace(" ", "!! "))
        for doc_id in range(300, 360)
    ]
    labels = [(doc_id, int(doc_id < 300), 0) for doc_id in range(240, 360)]
    resampled_df = queries.quality_resample(
        spark,
        write_corpus(tmp_path, documents=high_quality + low_quality, labels=labels),
    )
    assert sorted(row.doc_id for row in resampled_df.collect() if row.selected) == list(
        range(300)
    )


def test_edge_case_labels_determine_sample_fraction(spark, odd_corpus):
    rows = queries.quality_resample(spark, odd_corpus).collect()
    assert len(rows) == len(read_document_texts(odd_corpus)) and sum(
        row.selected for row in rows
    ) == round(len(rows) / 3)


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = "all rights are reserved"
    original = generate_text(1, 200)
    leaked_text = generate_text(2, 15)
    texts = [
        f"{original}\n{footer}",
        f"{generate_text(3, 80)}\n{footer}",
        apply_random_edits(original, 1, 1),
        f"{generate_text(4, 80)} {leaked_text}",
    ]
    documents = [
        (doc_id, text, "aa")
        for doc_id, text in enumerate([*texts, "12 34", None, generate_text(5, 80)])
    ]
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=documents, benchmark=[(1, leaked_text)])
    )
    assert_rows(
        result.drop("ids"),
        compute_token_digests(
            [(0, texts[0]), (1, generate_text(3, 80)), (6, generate_text(5, 80))]
        ),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, odd_corpus, name, stage
):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in make_edge_case_documents()
    ] + [(50, generate_text(9, 30), "aa", "s", 1)]
    docs = with_conflicting_columns(
        create_literal_df(spark, rows, TABLE_SCHEMAS["documents"])
    )
    result = materialize_as_parquet(stage(spark, docs, odd_corpus))
    n_dropped = {"language_id": 7, "jaccard_join": 4, "decontamination": 5}.get(name, 0)
    assert result.count() == len(rows) - n_dropped
    if name != "bpe":
        assert result.dtypes == docs.dtypes
        assert (
            result.select("score", "n_lines", "row", "`with.dot`").distinct().count()
            == 1
        )
    if name == "line_dedup":
        assert result.filter("n_chars = length(text)").count() == len(rows)
