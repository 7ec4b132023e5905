import pytest
from pyspark.sql.functions import collect_list

import corpus_pipeline
from tests.llm.support import documents, generate_text
from tests.support import make_df

EXTRA_COLUMNS_DDL = ", source string, n_chars bigint"
PASSAGE = generate_text(100, 25)
FOOTER = generate_text(101, 20)
ESSAY = generate_text(102, 3000)


def write_folder(spark, data_dir, texts):
    input_rows = [
        (doc_id, text, "a.example", len(text or "")) for doc_id, text in texts
    ]
    schema = f"doc_id bigint, text string{EXTRA_COLUMNS_DDL}"
    make_df(spark, input_rows, schema).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_df(spark, [(0, PASSAGE)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return input_rows


def test_each_stage_removes_expected_documents(spark, tmp_path):
    texts = [(n, f"{generate_text(n, 80)}\n{FOOTER}") for n in range(8)]
    texts += [
        texts[7],
        (None, generate_text(9, 80)),
        (10, "too short"),
        (11, None),
        (12, texts[3][1]),
    ]
    texts += [
        (13, ESSAY),
        (14, ESSAY + " end"),
        (15, f"{generate_text(15, 60)} {PASSAGE}"),
    ]
    docs_df = documents(spark, write_folder(spark, tmp_path, texts), EXTRA_COLUMNS_DDL)
    expected_dtypes = docs_df.dtypes
    remaining_ids = [doc_id for doc_id, _ in texts]
    removed_ids_by_stage = {
        "quality_rules": [10, 11],
        "line_dedup": [12],
        "near_dedup": [7, 14],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(spark, docs_df, str(tmp_path))
        retained_rows = docs_df.collect()
        for doc_id in removed_ids_by_stage.get(name, [15]):
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert sorted((row[0] for row in retained_rows), key=str) == sorted(
            remaining_ids, key=str
        )
        assert all(row[3] == len(row[1]) for row in retained_rows)
        docs_df = documents(
            spark, [row[:4] for row in retained_rows], EXTRA_COLUMNS_DDL
        )
    assert [row[0] for row in retained_rows if FOOTER in row[1]] == [0]
    packed_df = corpus_pipeline.packing(spark, docs_df, str(tmp_path))
    assert {row.doc_id for row in packed_df.collect()} == set(remaining_ids)


@pytest.mark.parametrize(
    "texts", [[], [(1, generate_text(1, 60)), (2, generate_text(1, 60)), (3, "")]]
)
def test_run_cleans_up_intermediate_checkpoints(spark, tmp_path, texts, stored_steps):
    write_folder(spark, tmp_path, texts)
    checkpoints_before = stored_steps()
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.agg(collect_list("doc_id")).first()[0] == [1] * bool(texts)
    assert len(stored_steps() - checkpoints_before) == 1
