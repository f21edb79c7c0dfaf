"""The corpus operators applied to a folder of tables.

Each function takes a session and the folder that holds ``documents``, ``labels``,
``embeddings``, ``pages`` and ``benchmark`` as Parquet, runs one operator over the
whole table with its production settings and returns one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drillyard.llm import backoff, decontaminate, epsilon_grid, phrases, pieces, quality, repeats, secrets, shards, simhash, toxicity, url_rules
from drillyard.llm.labelled import held_out


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _decided(score: Column, threshold: float) -> Column:
    return (score >= threshold).cast("int")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out (its label was kept from
    training), score, predicted (1 from a score of 0.3) and the offending sentences."""
    documents = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(documents, _table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", _decided(F.col("score"), toxicity.THRESHOLD).alias("predicted"), "offending"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out (its label was kept from
    training), score and predicted (1 from a score of 0.7)."""
    documents = _table(spark, folder, "documents")
    scored = quality.score_quality(documents, quality.fit_quality(documents, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", _decided(F.col("score"), quality.THRESHOLD).alias("predicted"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by fingerprints of three-word
    shingles that differ in two bits at most: doc_id, fingerprint (hex) and
    component_id, the smallest doc_id of the group."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark texts in every document: doc_id, n_words, n_hit (words inside
    occurrences), n_items, items_sha256 (digest of the item ids, sorted as strings
    and comma-joined) and contaminated."""
    found = decontaminate.find_benchmark(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")).withColumn(
        "contaminated", F.col("n_hit") > 0
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: doc_id, n_assign, n_access, n_hex, base_sha256
    (digest of the rules' spans) and spans (all, random strings included), each span
    as kind:start:end."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.with_secrets(documents, secrets.train_ratios(secrets.samples_by_rules(documents)))
    named = F.array(*[F.lit(k) for k in secrets.KINDS])

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", F.get(named, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))))

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{secrets.KINDS[kind]}")

    rules = F.filter("secrets", lambda x: x["kind"] < 3)
    return found.select("doc_id", count(0), count(1), count(2), F.sha2(joined(rules), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of every vector within its label, from a cosine of 0.98:
    vec_id, n_links, component_id and kept (the smallest id of its group)."""
    found = epsilon_grid.near_duplicate_vectors(_table(spark, folder, "embeddings"), least_cosine=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


HOST_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL: page_id, host, path, rule (the host rule that
    fits best, else null) and verdict (its own, else by the words of the host)."""
    rules = [url_rules.host_rule(*r) for r in HOST_RULES] + [url_rules.word_rule("block", w) for w in url_rules.BLOCKED_WORDS]
    judged = url_rules.judge_urls(_table(spark, folder, "pages"), rules)
    return judged.select("page_id", "host", "path", F.when(F.col("rank") > 0, F.col("rule")).alias("rule"), "verdict")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as subword pieces, by a segmentation sampled from its id:
    doc_id, pieces, n_pieces and lossless (decoding gave back the text). The model is
    read from the folder that TOKENIZER_DIR names."""
    encoded = pieces.encode_documents(_table(spark, folder, "documents"), pieces.load_vocabulary(pieces.default_model()))
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "lossless")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 bytes or more that a document with a smaller id holds too: doc_id,
    n_bytes, n_removed, n_spans and kept_sha256 (digest of the bytes that are left)."""
    left = repeats.remove_repeats(_table(spark, folder, "documents"), length=50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Trigram stupid-backoff score of every document under counts from all of them:
    doc_id, n_words, log_score and perplexity."""
    return backoff.backoff_scores(_table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal size: doc_id, size (bytes of the
    text and 16), text_crc32, law (``bytes``: what the shards share evenly), shard, slot, and
    grown_shard (null, as a further shard would move every cut)."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = shards.cut_into_shards(documents, shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language, from 100
    occurrences: lang, rank, phrase, a, l, r, n and score."""
    return phrases.collocations(phrases.count_phrases(_table(spark, folder, "documents"), min_count=100), most=2000)
