"""The stages on the landed documents."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.cases import odd
from zonepulse.llm import decontamination, personal_data
from zonepulse.llm.tables import documents, saved
from zonepulse.sources.tables import read_table


def test_each_stage_takes_effect(spark):
    base_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = documents(spark, base_dir)
    columns, rows = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, base_dir), "stage")
        rows.append(docs.count())
        if name != "source mix":
            assert docs.columns == columns
            assert docs.filter("n_chars <> length(text)").isEmpty()
        if name == "benchmark passages":
            leaks = decontamination.find(docs, read_table(spark, base_dir, "benchmark"))
            assert leaks.filter("size(hits) > 0").isEmpty()
        if name == "personal data":
            assert personal_data.find(docs).filter("n_email + n_ip + n_card + n_phone > 0").isEmpty()
    assert rows[0] > rows[1] > rows[2] >= rows[3] == rows[4] > rows[0] / 2


def test_stages_take_odd_and_missing_rows(spark):
    base_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for docs in (odd(spark), odd(spark).limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = saved(stage(spark, docs, base_dir), "stage")
