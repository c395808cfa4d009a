from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from fieldmarts.llm import jobs
from fieldmarts.llm.sentence_pieces import PieceModel, decode_documents
from fieldmarts.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    make_document_rows,
    make_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
    collect_without_conflicts,
    write_corpus,
)
from tests.support import list_checkpoint_tables

JOBS = {name: getattr(jobs, name) for name in jobs.__all__} | {
    "pipeline": corpus_pipeline.run
}


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, tmp_path):
    menu = generate_random_text("menu", 90)
    notice = generate_random_text("notice", 10)
    story = generate_random_text("story", 70)
    question = generate_random_text("question", 20)
    rows = [
        *make_document_rows([generate_random_text(n, 70) for n in range(3)]),
        *make_document_rows(
            [f"{menu}\n{generate_random_text(n, 5)}" for n in range(100, 125)],
            100,
            source="thin",
        ),
        *[
            {
                "doc_id": n,
                "source": str(n),
                "text": f"{generate_random_text(n, 70)}\n{notice}",
            }
            for n in range(200, 205)
        ],
        *[
            {
                "doc_id": n,
                "source": str(n),
                "text": f"{story}\n{generate_random_text(n, 3)}",
            }
            for n in range(300, 305)
        ],
        *make_document_rows(
            [
                generate_random_text("copied", 900),
                generate_random_text("copied", 900).upper() + " more",
            ],
            400,
        ),
        *make_document_rows(
            [f"{generate_random_text(500, 70)} {question.title()}"], 500
        ),
        *make_edge_case_rows(),
    ]
    dropped_ids_by_stage = {
        "quality_rules": [*range(100, 125), *range(9000, 9007)],
        "line_dedup": [301, 302, 303, 304],
        "simhash_near_dedup": [401, 9100],
        "benchmark_decontamination": [500],
    }
    corpus_dir = write_corpus(tmp_path, benchmark=[{"item_id": 1, "text": question}])
    input_df = docs = with_conflicting_columns(
        make_dataframe(spark, rows), "kept", "removed_lines", "contaminated"
    )
    expected_ids = [row["doc_id"] for row in rows]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        for doc_id in dropped_ids_by_stage[name]:
            expected_ids.remove(doc_id)
        retained_rows = collect_without_conflicts(docs)
        assert docs.dtypes == input_df.dtypes
        assert sorted(str(row["doc_id"]) for row in retained_rows) == sorted(
            map(str, expected_ids)
        )

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    decoded_by_id = {
        row["doc_id"]: row
        for row in collect_without_conflicts(
            decode_documents(encoded_df, PieceModel.load())
        )
    }
    assert set(decoded_by_id) == set(expected_ids) and all(
        row["round_trip"] and row["kept"] == "mine" for row in decoded_by_id.values()
    )
    assert [decoded_by_id[n]["text"] for n in (0, 200, 201)] == [
        generate_random_text(0, 70),
        f"{generate_random_text(200, 70)}\n{notice}",
        generate_random_text(201, 70),
    ]
    assert decoded_by_id[201]["n_chars"] == len(generate_random_text(201, 70))


def test_run_cleans_up_intermediate_checkpoints(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        documents=make_document_rows(
            [
                generate_random_text(0, 70),
                generate_random_text(1, 70),
                generate_random_text(0, 70),
                "too short",
            ]
        ),
    )
    existing_checkpoints = list_checkpoint_tables(spark)
    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    assert len(list_checkpoint_tables(spark) - existing_checkpoints) == 1
    assert sorted((row.doc_id, row.round_trip) for row in encoded_df.collect()) == [
        (0, True),
        (1, True),
    ]
    assert jobs.read_corpus_table(spark, corpus_dir).count() == 4


@pytest.mark.parametrize("name", JOBS)
def test_jobs_handle_empty_tables_and_null_rows(spark, tmp_path_factory, name):
    empty_corpus_dir = write_corpus(tmp_path_factory.mktemp("nothing"))
    other_tables = dict.fromkeys(("benchmark", "labels", "conversations"), [{}, {}])
    null_corpus_dir = write_corpus(
        tmp_path_factory.mktemp("nulls"),
        documents=[{}, {}, *make_document_rows(EDGE_CASE_TEXTS[:3])],
        **other_tables,
    )
    with ThreadPoolExecutor() as pool:
        results = list(
            pool.map(
                lambda corpus_dir: JOBS[name](spark, corpus_dir).collect(),
                [empty_corpus_dir, null_corpus_dir],
            )
        )
    assert list(map(len, results)) == [
        0,
        {"chat_transcripts": 1, "pipeline": 0}.get(name, 5),
    ]
