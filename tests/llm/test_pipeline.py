"""Tests that each stage removes only the rows it targets. The toxic term is a made-up word."""

import random
from collections import Counter

import corpus_pipeline
from tallyhouse.storage.scratch import stage
from tests.llm.corpora import (
    documents,
    mutate_text,
    normalize_rows,
    edge_case_rows,
    prose,
)


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = prose(rng, 25)
    clean = [prose(rng, 100) for _ in range(200)]
    toxic = [f"{prose(rng, 40)} grumf {prose(rng, 40)}" for _ in range(60)]
    near_duplicates = [
        mutate_text(rng, text, n % 2) for n, text in enumerate(clean[:20])
    ]
    contaminated = [f"{prose(rng, 50 + n)} {benchmark_text}" for n in range(10)]
    contents = [*clean, *toxic, *near_duplicates, *contaminated]
    rows = [
        (n, text, "abc"[n % 3]) for n, text in enumerate(contents)
    ] + edge_case_rows()
    write_tables(
        spark,
        tmp_path,
        rows,
        [(n, int(n >= 200)) for n in range(250)],
        [(0, benchmark_text)],
    )

    docs, ids_by_stage = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    input_dtypes = docs.dtypes
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, str(tmp_path)), name)
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    edge_case_ids = [doc_id for doc_id, _ in normalize_rows(edge_case_rows())]
    assert ids_by_stage["toxicity"] == Counter(
        [*range(200), *range(260, 290), *edge_case_ids]
    )
    assert ids_by_stage["near_dedup"] == Counter(
        {*range(200), *range(280, 290), *edge_case_ids}
    )
    assert ids_by_stage["decontamination"] == Counter({*range(200), *edge_case_ids})
    assert ids_by_stage["mixing"].keys() <= ids_by_stage["decontamination"].keys()
    assert max(ids_by_stage["mixing"].values()) == 2
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]


def test_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
