"""Test that each pipeline stage applies to the previous stage's output. The email address in the data is synthetic."""

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from filinglens.scratch import get_scratch_root
from filinglens.sources.files import FileSystemPath
from tests.build import arrow, frame
from tests.compare import collect_sorted
from tests.llm.corpus import replace_words, reference_token_ids, generate_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_stages_apply_in_order_and_preserve_clean_documents(spark, tmp_path):
    clean_text = generate_text(1, 300)
    passage = generate_text(2, 80)
    rows = [
        (1, clean_text),
        (2, replace_words(clean_text, [100])),
        (3, f"{generate_text(3, 100)} {passage}"),
        (4, f"{passage} {generate_text(4, 100)}"),
        (5, passage),
        (6, f"{generate_text(6, 60)} jo@example.org"),
        (6, f"{generate_text(6, 60)} jo@example.org"),
        (7, "spam and eggs " * 50),
        (8, None),
        (9, generate_text(9, 3000)),
        (None, generate_text(10, 60)),
    ]
    docs_df = frame(
        spark,
        f"{DOCUMENTS_SCHEMA}, row int, component_id int, kept int, place int",
        rows,
    )
    expected_dtypes = docs_df.dtypes
    doc_ids_by_stage = {}
    for stage_name, stage_fn in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage_input_df = docs_df
        stage_fn(spark, docs_df, str(tmp_path)).write.parquet(
            str(tmp_path / stage_name)
        )
        docs_df = spark.read.parquet(str(tmp_path / stage_name))
        doc_ids_by_stage[stage_name] = [
            doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id")
        ]

    assert doc_ids_by_stage["quality_rules"] == [None, 1, 2, 3, 4, 5, 6, 6, 9]
    assert doc_ids_by_stage["near_duplicates"] == [None, 1, 3, 4, 5, 6, 9]
    assert (
        doc_ids_by_stage["substring_dedup"]
        == doc_ids_by_stage["pii"]
        == [None, 1, 3, 4, 6, 9]
    )
    expected_texts = [
        generate_text(10, 60),
        clean_text,
        rows[2][1],
        generate_text(4, 100),
        f"{generate_text(6, 60)} [EMAIL]",
        generate_text(9, 3000),
    ]
    assert [
        row[1:] for row in collect_sorted(stage_input_df, "doc_id", "text", "n_chars")
    ] == [(text, len(text)) for text in expected_texts]
    packed_ids = b"".join(
        ids for *_, ids in collect_sorted(docs_df, "doc_id", "piece", "ids")
    )
    assert np.frombuffer(packed_ids, "<u4").tolist() == sum(
        reference_token_ids(expected_texts, 0), []
    )


def test_substring_dedup_retains_only_the_passages_scratch_table(spark, tmp_path):
    passage = generate_text(1, 80)
    unique_text = generate_text(2, 100)
    scratch_dir = FileSystemPath(spark, get_scratch_root(spark))

    def list_scratch_tables() -> set[str]:
        return {name for name in scratch_dir.names() if not name.startswith("rdd-")}

    tables_before = list_scratch_tables()
    docs_df = frame(
        spark, DOCUMENTS_SCHEMA, [(1, passage), (2, f"{passage} {unique_text}")]
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, docs_df, str(tmp_path)
    )
    assert tables_before <= list_scratch_tables()
    assert [
        name.rsplit("-", 1)[0] for name in list_scratch_tables() - tables_before
    ] == ["passages"]
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (1, passage),
        (2, unique_text),
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(arrow(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
