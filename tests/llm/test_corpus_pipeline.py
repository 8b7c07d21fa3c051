"""Stage-by-stage pipeline tests on a corpus with an injected test case for each stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from marketlens.llm.recipe import PACKING_VOCABULARY
from marketlens.sources.workspace import SHUFFLE_CLEANUP_SETTING, materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, reference_token_ids, random_text

FOOTER = "Sent from the made-up site of the first source"
SHARED = random_text(12, 500)
CLEAN_DOCS = {doc_id: random_text(100, doc_id) for doc_id in range(2, 42)}
INJECTED_DOCS = {
    100: "too short",
    101: "again and " * 60,
    102: CLEAN_DOCS[2],
    103: f"{random_text(80, 103)}\n{SHARED}",
    104: f"{SHARED}!\n{random_text(80, 104)}",
    105: f"{CLEAN_DOCS[3]} with a longer ending",
    106: f"{CLEAN_DOCS[4]} {random_text(12, 106)}",
}


@pytest.fixture(scope="module")
def outputs(spark) -> dict[str, list]:
    rows = [
        (n, f"{text}\n{FOOTER}", "a") if n % 2 else (n, text, "b")
        for n, text in CLEAN_DOCS.items()
    ]
    rows += [
        *((doc_id, text, "b") for doc_id, text in INJECTED_DOCS.items()),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, "unused"), name)
        stage_outputs[name] = docs.collect()
    return stage_outputs


def texts_by_doc_id(rows: list) -> dict:
    assert all(row.n_chars == len(row.text) and row.kept == "kept" for row in rows)
    return {
        row.doc_id: row.text
        for row in rows
        if row.doc_id in CLEAN_DOCS or row.doc_id in INJECTED_DOCS
    }


def test_quality_rules_drop_low_quality_docs_and_strip_footer(outputs):
    retained = {doc_id: text for doc_id, text in INJECTED_DOCS.items() if doc_id > 101}
    assert texts_by_doc_id(outputs["quality_rules"]) == CLEAN_DOCS | retained


def test_line_dedup_drops_duplicate_doc_and_near_duplicate_line(outputs):
    retained = {
        103: INJECTED_DOCS[103],
        104: random_text(80, 104),
        106: INJECTED_DOCS[106],
    }
    assert texts_by_doc_id(outputs["line_dedup"]) == CLEAN_DOCS | retained


def test_jaccard_join_drops_near_duplicate_doc(outputs):
    assert texts_by_doc_id(outputs["jaccard_join"]) == CLEAN_DOCS | {
        103: INJECTED_DOCS[103],
        104: random_text(80, 104),
    }


def test_mixing_samples_each_input_row_at_most_twice(outputs):
    row_counts = Counter(outputs["mixing"])
    assert (
        set(row_counts) <= set(outputs["jaccard_join"])
        and max(row_counts.values()) == 2
    )


def test_packing_preserves_token_counts(outputs):
    actual, expected = Counter(), Counter()
    for segment in outputs["packing"]:
        actual[segment.doc_id] += segment.length
    for row in outputs["mixing"]:
        expected[row.doc_id] += (
            len(reference_token_ids(row.text, PACKING_VOCABULARY)) + 1
        )
    assert actual == expected


def test_line_dedup_drops_entire_near_duplicate_with_edits_in_several_paragraphs(spark):
    # Generate synthetic paragraphs, then replace one word in every other paragraph.
    paragraphs = [random_text(60, seed).split() for seed in range(6)]
    original = "\n".join(map(" ".join, paragraphs))
    for words in paragraphs[::2]:
        words[30] = "REPLACED"
    near_duplicate = "\n".join(map(" ".join, paragraphs))
    docs = documents(spark, [(1, original, "a"), (2, near_duplicate, "b")])
    cleaned = corpus_pipeline.remove_repeated_lines(spark, docs, "unused")
    assert [(row.doc_id, row.text) for row in cleaned.collect()] == [(1, original)]


def test_line_dedup_preserves_null_and_blank_texts(spark):
    docs = documents(spark, EDGE_CASE_ROWS[:3])
    cleaned = corpus_pipeline.remove_repeated_lines(spark, docs, "unused")
    assert set(cleaned.collect()) == set(docs.collect())


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_line_dedup_receives_each_text_once(spark, monkeypatch):
    captured_rows = []
    deduplicate = corpus_pipeline.deduplicate_lines

    def deduplicate_spy(df):
        captured_rows.extend(df.collect())
        return deduplicate(df)

    monkeypatch.setattr(corpus_pipeline, "deduplicate_lines", deduplicate_spy)
    docs = documents(spark, [(1, "the only line", "a")])
    assert (
        corpus_pipeline.remove_repeated_lines(spark, docs, "").collect()
        == docs.collect()
    )
    assert str(captured_rows).count("the only line") == 1


def test_pipeline_enables_shuffle_cleanup_and_restores_session_config(
    spark, monkeypatch, tmp_path
):
    def stage(session, docs, data_dir):
        return docs.selectExpr(
            f"'{session.conf.get(SHUFFLE_CLEANUP_SETTING)}' AS setting"
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("stage", stage)])
    spark.range(1).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).first().setting == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
