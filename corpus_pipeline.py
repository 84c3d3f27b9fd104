"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those that it keeps, with
the same columns and a key of each row; the last returns packed pieces with that key. Rows are told
apart by it, so ids may repeat or be null, as in merged corpora. ``run`` writes every stage's
documents as Parquet to a new shared folder and reads them again for the next.

Null and empty texts have the usual toxicity and fail the quality rules, as do all texts of fewer than
50 words. Long texts are judged, compared and packed whole. Of equal texts the one with the smallest id
stays, null ids last; of those with equal ids, the one with the smallest key. Empty tables stay empty.
Further columns are kept, whatever their names, up to packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rareclass.llm.ngram_join import link_near_duplicates
from rareclass.llm.outliers import judge_texts
from rareclass.llm.packing import pack_documents
from rareclass.llm.queries import tokenizer_definition
from rareclass.llm.toxicity import fit_toxicity, score_toxicity
from rareclass.session import fresh_run_dir
from rareclass.tables import read_table


def _keyed(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a unique key, written once so that it stays the same, and its column.

    A mark in the schema tells the key from a column of the documents that has its name.
    """
    for field in docs.schema:
        if field.metadata.get("row_key"):
            return docs, field.name
    key, path = "pipeline_row", f"{fresh_run_dir(spark, 'pipeline_rows')}/rows"
    while key in docs.columns:
        key += "_"
    docs.withColumn(key, F.monotonically_increasing_id().alias(key, metadata={"row_key": True})).write.parquet(path)
    return spark.read.parquet(path), key


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity network, trained on the labelled ones, rejects."""
    docs, key = _keyed(spark, docs)
    scores = score_toxicity(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")), id_col=key)
    return docs.join(scores.where("score < 0.5"), key, "left_semi")


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    docs, key = _keyed(spark, docs)
    return docs.join(judge_texts(docs, fresh_run_dir(spark, "pipeline_quality"), id_col=key).where("kept"), key, "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    docs, key = _keyed(spark, docs)
    ranked = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key")).alias("rank"), "text")
    groups = link_near_duplicates(ranked, fresh_run_dir(spark, "pipeline_duplicates"), id_col="rank")
    return docs.join(groups.where("rank.key = component_id.key").select(F.col("rank.key").alias(key)), key, "left_semi")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    docs, key = _keyed(spark, docs)
    pieces = pack_documents(docs.select(F.struct("doc_id", F.col(key).alias("key")).alias("row"), "text"),
                            tokenizer_definition("word_bpe_49k.json"), 2048, 1, id_col="row", slice_bytes=2 << 20)
    return pieces.select("row.doc_id", F.col("row.key").alias("row_key"), *pieces.columns[1:])


STAGES = [("toxicity", drop_toxic), ("quality rules", drop_outliers), ("n-gram Jaccard join", drop_near_duplicates),
          ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a base folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
