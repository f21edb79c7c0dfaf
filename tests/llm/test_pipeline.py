import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stage(spark, docs, folder)
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        sizes.append(docs.count())
        assert docs.join(before, "doc_id", "left_anti").count() == 0
        if name != "pieces":
            assert docs.columns == first.columns
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.7 * sizes[0]
    assert docs.filter("not lossless").count() == 0


#: Names that the stages use for columns of their own.
CLASHES = ("id", "row", "label", "score", "hits", "items", "fingerprint", "component_id", "secrets", "rules", "found", "pieces", "held_out", "spot", "__secrets")


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    """Documents with nulls in every column, blank and repeated texts, a long text and clashing columns."""
    source, path = f"{os.environ['TEST_DATA_DIR']}/sf0.001", f"{tmp_path_factory.mktemp('odd')}"
    table = spark.read.parquet(f"{source}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    texts = {9_000_001: None, 9_000_002: "", 9_000_003: " \n", 9_000_004: "word " * 60_000, 9_000_005: "the same short text", 9_000_006: "the same short text"}
    added = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    odd = added.select(*[F.col(c) if c in added.columns else F.lit(None).cast(table.schema[c].dataType).alias(c) for c in table.columns])
    docs = table.unionByName(odd).select("*", *[F.lit("kept").alias(c) for c in CLASHES if c not in table.columns])
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_take_odd_rows_and_clashing_columns(spark, odd_folder, tmp_path):
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, odd_folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "pieces":
            assert docs.columns == columns
            assert docs.filter("secrets <> 'kept' or id <> 'kept'").count() == 0
    left = {r["doc_id"]: r for r in docs.filter("doc_id > 9000000").collect()}
    # Texts without words share one fingerprint, and so do equal texts: the smallest id of each group stays.
    assert sorted(left) == [9_000_001, 9_000_004, 9_000_005]
    assert docs.filter("not lossless").count() == 0


def test_stages_take_an_empty_table(spark, odd_folder, tmp_path):
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_folder)
        assert docs.count() == 0
