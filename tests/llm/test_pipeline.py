"""Test the pipeline end to end, and behaviour common to all operators, with synthetic cases."""

import random

import numpy as np
from pyspark.sql.functions import lit, unhex

import corpus_pipeline
from caseloom import cli
from caseloom.llm import __main__ as command_line
from caseloom.llm import jobs
from caseloom.llm.warc_derivatives import build_derivatives
from caseloom.session import materialize, run_concurrently, create_small_df
from tests.llm.corpus import (
    create_documents_df,
    encode_with_reference_tokenizer,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import collect_column

TABLE_JOBS = [
    job for job in cli.jobs([jobs]).values() if job is not jobs.convert_web_archives
]


def write_tables(spark, data_dir, docs_df, benchmark_items=()):
    tables = {
        "documents": docs_df,
        "benchmark": create_small_df(
            spark, list(enumerate(benchmark_items)), "item_id long, text string"
        ),
        "labels": create_small_df(spark, [], "doc_id long, quality int, toxic int"),
        "pages": create_small_df(spark, [], "page_id long, url string"),
    }
    for table_name, df in tables.items():
        df.write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(5)
    texts = {100 + i: generate_text(rng, rng.randint(150, 900)) for i in range(120)}
    benchmark_item = generate_text(rng, 30)
    unique_text = generate_text(rng, 200)
    injected_texts = {
        301: generate_text(rng, 300).replace(" ", "$$$ "),
        302: texts[100],
        303: " ".join(texts[101].upper().split()).lower().replace(". ", ".\n"),
        304: f"{generate_text(rng, 200)} {benchmark_item}",
        305: f"{unique_text}\n{texts[102]}",
    }
    edge_case_rows = [row for row in make_edge_case_rows() if row[0] != -5]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*(texts | injected_texts).items(), *edge_case_rows])
    )
    data_dir = write_tables(spark, tmp_path, docs_df, [benchmark_item])

    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage.append(
            set(collect_column(docs_df, "doc_id"))
            - set(collect_column(filtered_df, "doc_id"))
        )
        docs_df = filtered_df
    assert dropped_ids_by_stage == [{301, *range(13)}, {302}, {303, None}, {304}]

    texts |= {305: unique_text, 50: dict(edge_case_rows)[50]}
    token_bytes_by_doc = dict.fromkeys(texts, b"")
    for segment in records(corpus_pipeline.run(spark, data_dir).orderBy("start")):
        token_bytes_by_doc[segment["doc_id"]] += segment["ids"]
    expected = [
        [*ids, 0]
        for ids in encode_with_reference_tokenizer("byte_bpe_50k.json", texts.values())
    ]
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in token_bytes_by_doc.values()
    ] == expected


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, create_documents_df(spark, []))
    count_tasks = [
        lambda job=job: job(spark, data_dir).count()
        for job in [*TABLE_JOBS, corpus_pipeline.run]
    ]
    assert run_concurrently(spark, count_tasks) == [0] * 10
    assert build_derivatives(create_small_df(spark, [], "record binary")).isEmpty()


def test_invalid_utf8_is_decoded_as_replacement_character(spark, tmp_path):
    invalid_utf8 = unhex(lit("61ff2062")).cast("string")
    data_dirs = [
        write_tables(
            spark,
            tmp_path / name,
            create_documents_df(spark, [(1, "")]).withColumn("text", text_col),
        )
        for name, text_col in {
            "damaged": invalid_utf8,
            "replaced": lit("a\ufffd b"),
        }.items()
    ]
    for job in (
        jobs.count_document_tokens,
        jobs.pack_documents,
        jobs.find_benchmark_overlaps,
    ):
        actual, expected = (
            to_sorted_tuples(job(spark, data_dir)) for data_dir in data_dirs
        )
        assert actual == expected


def test_job_runs_from_cli(spark, sample_dir, capsys):
    command_line.main(
        ["count_document_tokens", sample_dir, "--token-limit", "0", "--show", "1"]
    )
    assert "true|" in capsys.readouterr().out
