import corpus_pipeline
from funnelmart.operators.frames import derive
from funnelmart.session import save
from tests.comparing import rows
from tests.llm.corpora import (
    make_documents_df,
    generate_words,
    text,
    with_edge_case_rows,
)

BENCHMARK_QUESTION = generate_words(1, 14)


def _tables(spark, folder, records) -> str:
    docs_df = derive(
        make_documents_df(spark, records),
        n_chars="bigint(length(text))",
        lang="IF(doc_id = 0, 'en', NULL)",
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    make_documents_df(spark, [(1, text(BENCHMARK_QUESTION))], "item_id").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    body = generate_words(2, 200)
    footer = text(generate_words(3, 8))
    texts = [
        f"{text(body)}\n{footer}",
        "buy now " * 40,
        f"{text(body)}\n{footer}",
        text(body[:100], ["with", "a", "change"], body[100:]),
        text(generate_words(4, 50), BENCHMARK_QUESTION),
        f"{text(generate_words(5, 60))}\n{footer}!",
    ]
    folder = _tables(spark, tmp_path, list(enumerate(texts)))
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES, ([2, 3, 4, 5], [3, 4, 5], [4, 5], [5])
    ):
        docs_df = save(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes and [
            doc_id for doc_id, *_ in rows(docs_df)
        ] == [0, *expected_ids]
    without_footer = text(generate_words(5, 60))
    assert rows(docs_df, "doc_id", "text", "n_chars", "lang") == [
        (0, texts[0], len(texts[0]), "en"),
        (5, without_footer, len(without_footer), None),
    ]


def test_multiline_near_duplicates_and_stubs_are_not_packed(spark, tmp_path):
    lines = [generate_words(20 + n, 30) for n in range(12)]
    near_duplicate = [
        [*line[:15], "altogether", *line[16:]] if n % 4 == 0 else line
        for n, line in enumerate(lines)
    ]
    partial_overlap = [lines[0], generate_words(40, 90)]
    stub = [lines[1], generate_words(41, 8)]
    texts = [
        "\n".join(map(text, doc_lines))
        for doc_lines in (lines, near_duplicate, partial_overlap, stub)
    ]
    folder = _tables(spark, tmp_path, list(enumerate(texts)))
    assert set(rows(corpus_pipeline.run(spark, folder), "doc_id")) == {(0,), (2,)}

    # Deduplication must use the input DataFrame, not the stored documents with the same IDs.
    unrelated_df = make_documents_df(
        spark, [(0, text(generate_words(50, 60))), (1, text(generate_words(51, 60)))]
    )
    assert (
        corpus_pipeline.remove_near_duplicates(spark, unrelated_df, folder).count() == 2
    )


def test_each_stage_handles_edge_case_rows_independently(spark, tmp_path):
    folder = _tables(spark, tmp_path, with_edge_case_rows([]))
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    all_ids = {0, 1, 2, 3, 4, 5, 9001, 9002}
    ids_per_stage = [
        {doc_id for (doc_id,) in rows(stage(spark, docs_df, folder), "doc_id")}
        for _, stage in corpus_pipeline.STAGES
    ]
    assert ids_per_stage == [{5, 9001, None}, *[all_ids] * 4]


def test_empty_corpus_returns_no_packed_rows(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, _tables(spark, tmp_path, []))
    assert packed_df.collect() == [] and {
        "doc_id",
        "ids_crc32",
        "sequence_id",
        "offset",
    } <= set(packed_df.columns)
