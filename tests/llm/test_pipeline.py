"""End-to-end tests for the corpus pipeline, using the sample documents plus injected edge cases."""

import os
import subprocess
import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import lit

import corpus_pipeline
from tillwise.llm import piece_codec, queries
from tillwise.llm.__main__ import main
from tillwise.llm.piece_model import PieceModel
from tillwise.llm.tasks import materialize_to_storage
from tillwise.llm.token_counts import TokenCounter
from tillwise.runtime import create_literal_df

JUNK, NULL, EMPTY, ABUSE, COPY, NEAR_COPY, REPEATED = range(-7, 0)


def test_each_stage_filters_expected_documents(spark, corpus, corpus_documents):
    labels = pd.read_parquet(f"{corpus}/labels.parquet").set_index("doc_id")
    clean_texts = corpus_documents.text[
        labels.query("quality == 1 and toxic == 0").index
    ]
    longest_text = clean_texts[clean_texts.str.len().idxmax()]
    reversed_text = " ".join(reversed(clean_texts.iloc[0].split()))
    # The noisy and toxic texts are synthetic test data.
    injected = {
        JUNK: reversed_text.replace(" ", "### "),
        NULL: None,
        EMPTY: "",
        ABUSE: f"{reversed_text} you stupid idiot",
    }
    injected |= {COPY: longest_text, NEAR_COPY: f"{longest_text} the"}
    injected_df = create_literal_df(
        spark,
        [*injected.items(), *[(REPEATED, reversed_text)] * 3],
        "doc_id bigint, text string",
    )
    docs_df = queries.read(spark, corpus, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("score", "terms", "size", "weight", "count")}
    )

    stage_dfs, id_counts = [docs_df], {}
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_to_storage(stage(spark, stage_dfs[-1], corpus)))
        id_counts[name] = Counter(
            row.doc_id for row in stage_dfs[-1].select("doc_id").collect()
        )
    *_, mixed_df, encoded_df = stage_dfs
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])

    assert {doc_id for doc_id in id_counts["quality"] if doc_id < 0} == {
        ABUSE,
        COPY,
        NEAR_COPY,
        REPEATED,
    }
    assert {doc_id for doc_id in id_counts["toxicity"] if doc_id < 0} == {
        COPY,
        NEAR_COPY,
        REPEATED,
    }
    assert set(clean_texts.index) <= set(id_counts["toxicity"])
    assert {doc_id for doc_id in id_counts["near_duplicates"] if doc_id < 0} == {
        COPY,
        REPEATED,
    }
    assert set(id_counts["near_duplicates"].values()) == {1}
    assert clean_texts.str.len().idxmax() not in id_counts["near_duplicates"]
    assert set(id_counts["mixing"]) < set(id_counts["near_duplicates"])
    assert 1 < max(id_counts["mixing"].values()) <= 3
    assert id_counts["encoding"] == id_counts["mixing"]
    decoded_df = piece_codec.decode(encoded_df, PieceModel.load()).select(
        *mixed_df.columns
    )
    assert decoded_df.exceptAll(mixed_df).isEmpty()


def test_empty_corpus_produces_empty_output(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        queries.read(spark, corpus, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (encoded_df.count(), "token_ids" in encoded_df.columns) == (0, True)


def test_cli_writes_report(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr("tillwise.llm.__main__.build_session", lambda master: spark)
    main(["main_texts", corpus, "--output-path", str(tmp_path)])
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == queries.read(spark, corpus, "pages").count()
    )


def test_pickled_model_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys, pyarrow; counter = pickle.load(sys.stdin.buffer); "
        "print(counter.count(pyarrow.array(['Hello world']))[0], 'tillwise' in sys.modules)"
    )
    options = {
        "cwd": tmp_path,
        "env": os.environ | {"PYTHONPATH": ""},
        "capture_output": True,
        "check": True,
    }
    pickled_model = cloudpickle.dumps(TokenCounter(PieceModel.load()))
    assert (
        subprocess.run(
            [sys.executable, "-c", script], input=pickled_model, **options
        ).stdout.strip()
        == b"[2] False"
    )
