"""The text operators with their production settings over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulmo.llm import quality as discriminant
from pulmo.llm.edit_fingerprints import compare_edits
from pulmo.llm.hilbert_shards import hilbert_shards
from pulmo.llm.jaccard_join import similar_groups
from pulmo.llm.mixing import mix_sources, word_count
from pulmo.llm.nearest_vectors import nearest_vectors
from pulmo.llm.personal_data import FORMS, fit_personal_data, personal_spans
from pulmo.llm.packing import number_sequences, split_documents
from pulmo.llm.secrets import KINDS, fit_random_strings, labelled_strings, secret_spans
from pulmo.llm.source_audit import source_divergences
from pulmo.llm.tables import write_once
from pulmo.llm.toxicity import fit_toxicity, labelled_texts, toxicity_scores
from pulmo.llm.url_rules import judge_urls

TOKENIZER = "byte_bpe_50k.json"
# Hosts and paths whose verdict is settled, and from which the verdicts of the others are learnt.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold for held-out accuracy, from its key alone."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % folds


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts along a Hilbert curve of source, language and length."""
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "n_chars", (F.octet_length(data) + 16).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"))
    cut = hilbert_shards(docs, ["source", "lang", "n_chars"], shards=40, ties=["doc_id", "text_crc32"])
    return cut.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"), "curve", "source", "lang", "n_chars")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit-sensitive fingerprints of all documents and of their edited texts, and how alike they are."""
    return compare_edits(_table(spark, data_dir, "documents"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of all documents in which the sources weigh 5, 2 and 1 in turn."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(docs, "source", "size", ties=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by cosine."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0).select(
        F.col("query_id").cast("long"), "rank", "vec_id", "score")


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 90 percent of common three-word shingles, with the smallest key of their group."""
    return similar_groups(_table(spark, data_dir, "documents"), words=3, percent=90)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from four fifths of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = _fold(5) == 0
    labelled = labelled_texts(docs, labels.where(~held_out).withColumnRenamed("toxic", "label"))
    scored = toxicity_scores(docs.select("doc_id", "text"), fit_toxicity(labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s.kind, s.start.cast("string"), s.end.cast("string"))))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: spans of known forms, and random strings beside them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_random_strings(labelled_strings(docs))
    found = docs.select("doc_id", secret_spans(F.col("text"), model).alias("found"))
    known = F.filter("found", lambda s: s.kind != "random")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(_joined(known), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learnt from two thirds of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = _fold(3) == 1
    known = write_once(discriminant.with_statistics(docs, ["doc_id"]))
    model = discriminant.fit_quality(known.join(
        labels.where(~held_out).select("doc_id", F.col("quality").alias("label")), "doc_id"))
    score = model.score() if model else F.lit(0.5)
    return known.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the URL of every page, by listed rules or by rules mined from what these decide."""
    judged = judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in token sequences of power-of-two lengths up to 2048."""
    pieces = split_documents(_table(spark, data_dir, "documents"), tokenizer_path())
    digests = pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    return number_sequences(digests).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the terms that stand out in each."""
    return source_divergences(_table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: known forms, and what the trained span classifier adds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(F.col("text"), fit_personal_data(docs)).alias("found"))
    known = F.filter("found", lambda s: s.kind.isin(*FORMS))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in FORMS], F.sha2(_joined(known), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"))
