import corpus_pipeline
from cartlake.sinks.scratch import materialize
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    assign_doc_ids,
    random_text,
    apply_random_edits,
    write_corpus,
)
from tests.llm.test_packing import assert_valid_packing

PASSAGE = random_text(60, 9)

# The email address is fake.
TEXTS = {
    1: random_text(300, 1),
    2: random_text(300, 1),
    3: apply_random_edits(random_text(300, 1), 3, 0),
    4: f"{random_text(100, 4)}({PASSAGE})",
    5: f"{random_text(100, 5)}[{PASSAGE}]",
    6: f"{random_text(100, 6)} jo@example.com",
    7: PASSAGE,
    8: random_text(100, 8).replace(" ", " | "),
    9: random_text(30_000, 10),
} | assign_doc_ids(EDGE_CASE_TEXTS)
EXPECTED_TEXTS = {
    1: TEXTS[1],
    4: TEXTS[4],
    5: f"{random_text(100, 5)}[]",
    6: f"{random_text(100, 6)} [EMAIL]",
    9: TEXTS[9],
}


def test_each_stage_processes_previous_stage_output(spark):
    docs_df = make_documents_df(
        spark, [*TEXTS.items(), (1, TEXTS[1]), (None, random_text(100, 11))]
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(
            [
                row["doc_id"]
                for row in docs_df.select("doc_id").orderBy("doc_id").collect()
            ]
        )
    assert ids_by_stage == [
        [None, 1, 1, 2, 3, 4, 5, 6, 7, 9],
        [1, 4, 5, 6, 7, 9],
        [1, 4, 5, 6, 9],
        [1, 4, 5, 6, 9],
    ]
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(docs_df).items()
    } == EXPECTED_TEXTS


def test_run_packs_cleaned_documents(spark, tmp_path):
    assert_valid_packing(
        corpus_pipeline.run(spark, write_corpus(tmp_path, TEXTS)).toArrow().to_pylist(),
        EXPECTED_TEXTS,
    )


def test_run_on_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).collect() == []
