import os

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def documents(spark):
    """The small document table with odd rows added: null, empty and blank texts,
    repeated texts, a column that clashes with names used inside the operators."""
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").select("doc_id", "text", "n_chars")
    copy = table.filter("doc_id % 40 = 3").select((F.col("doc_id") + 1_000_000).alias("doc_id"), "text", "n_chars")
    odd = spark.createDataFrame(
        [(2_000_000, None, None), (2_000_001, "", 0), (2_000_002, " \n\t ", 4), (2_000_003, "Ein Wort", 8), (2_000_004, "ß" * 70_000, 70_000), (2_000_005, "\x00 a.b!\x00", 8)],
        table.schema,
    )
    return table.unionByName(copy).unionByName(odd).withColumn("id", F.lit("clash")).coalesce(3).cache()


@pytest.fixture(scope="session")
def texts(documents):
    return {r["doc_id"]: r["text"] for r in documents.collect()}
