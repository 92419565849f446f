"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import documents, random_text, add_conflicting_columns
from tollkeep.llm.queries import TOKENIZER_FILE, read_table
from tollkeep.runtime import create_small_dataframe, materialize


def write_corpus(spark, data_dir, rows, labels, benchmark_items):
    docs = add_conflicting_columns(
        documents(spark, rows),
        "document",
        "fingerprint",
        "grade",
        "findings",
        "length",
        "count",
    )
    docs.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_small_dataframe(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 30)
    essay = random_text(rng, 3000)
    long_text = " ".join(f"w{i}" for i in range(60_000))
    clean = {doc_id: random_text(rng, 40) for doc_id in range(200)}
    toxic = {doc_id: f"{random_text(rng, 40)} you oaf" for doc_id in range(200, 240)}
    edge_cases = {
        300: essay,
        301: essay,
        302: f"{essay} end",
        303: f"{random_text(rng, 90)} {benchmark_text}",
        304: "user=ada token=madeup00",
    }
    edge_cases |= {305: None, 306: "", 307: long_text, None: "no id at all"}
    rows = [*clean.items(), *toxic.items(), *edge_cases.items(), (0, clean[0])]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(230)]
    data_dir = write_corpus(spark, tmp_path, rows, labels, [(1, benchmark_text)])

    docs = read_table(spark, data_dir, "documents")
    removed_ids = []
    texts = dict(rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_texts, schema = texts, docs.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        output_rows = docs.collect()
        texts = {row.doc_id: row.text for row in output_rows}
        removed_ids.append(previous_texts.keys() - texts.keys())
        assert docs.dtypes == schema and all(
            row.n_chars == len(row.text) for row in output_rows if row.text
        )
    assert removed_ids == [set(toxic), {301, 302, 306}, {303}, set()] and len(
        output_rows
    ) == len(texts)
    assert texts.items() - dict(rows).items() == {
        (304, "user=[REDACTED] token=[REDACTED]")
    }

    token_bytes = dict.fromkeys(texts, b"")
    for chunk in (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).orderBy("piece").collect()
    ):
        token_bytes[chunk.doc_id] += chunk.ids
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    for doc_id, text in texts.items():
        assert np.frombuffer(token_bytes[doc_id], "<u4").tolist() == [
            *tokenizer.encode(text or "").ids,
            0,
        ]


def test_empty_corpus_produces_empty_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        [
            "corpus_pipeline",
            write_corpus(spark, tmp_path, [], [], []),
            f"{tmp_path}/out",
        ],
    )
    corpus_pipeline.main()
    packed_df = spark.read.parquet(f"{tmp_path}/out")
    assert packed_df.collect() == [] and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
