"""End-to-end pipeline tests on a synthetic corpus with content for every stage to remove."""

import corpus_pipeline
from haulcast.session import create_lookup_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    replace_words,
)


def test_each_stage_removes_expected_content(spark, tmp_path):
    footer = "This footer stands below several of the documents."
    passage = generate_text(500, 60)
    texts = {i: generate_text(i, 200) for i in range(60)}
    texts |= {i: generate_text(i, 200).replace(" ", "$$$ ") for i in range(60, 100)}
    texts |= {1: f"{texts[1]}\n{footer}", 2: f"{texts[2]}\n{footer[1:]}"}
    texts |= {
        3: f"{texts[3]}:{passage}",
        4: f"{texts[4]};{passage}",
        100: texts[5],
        101: replace_words(texts[6], 0, 2),
    }
    rows = [(i, text, "en", "web", len(text)) for i, text in texts.items()]
    docs_df = create_lookup_table(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs_df.coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = create_lookup_table(
        spark, [(i, int(i < 60)) for i in range(10, 90)], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    expected = {i: text for i, text in texts.items() if not 60 <= i < 100}
    changes = [
        {},
        {2: generate_text(2, 200), 100: None},
        {101: None},
        {3: f"{generate_text(3, 200)}:", 4: f"{generate_text(4, 200)};"},
    ]
    for (name, _), change in zip(corpus_pipeline.STAGES, changes):
        expected = {i: text for i, text in (expected | change).items() if text}
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_df.dtypes == docs_df.dtypes
        assert sorted(map(tuple, stage_df.collect())) == [
            (i, text, "en", "web", len(text)) for i, text in expected.items()
        ]
    assert {segment.doc_id for segment in packed_df.collect()} == set(expected)


def test_stages_preserve_edge_case_rows_and_accept_empty_input(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    empty_df.write.parquet(f"{tmp_path}/documents.parquet")
    create_lookup_table(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

    rows = [*enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)]), (None, "no id")]
    docs_df = make_documents_df(spark, [*rows, rows[3]])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_rows = stage(spark, docs_df, str(tmp_path)).collect()
        assert set(map(tuple, output_rows)) == {
            (*row, *CONFLICTING_COLUMNS) for row in rows
        }
        assert len(output_rows) == len(rows) + (name != "near_dedup")
