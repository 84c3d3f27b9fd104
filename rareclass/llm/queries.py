"""The operators applied to the standard tables ``documents``, ``pages``, ``embeddings`` and
``labels`` of a base folder, each over the whole table with production parameters.

The tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names, on the driver;
their content travels to the tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rareclass.llm.backoff_lm import score_texts
from rareclass.llm.byte_pair import encode_texts
from rareclass.llm.language import identify_language, language_profiles
from rareclass.llm.nearest import top_inner_products
from rareclass.llm.ngram_join import link_near_duplicates
from rareclass.llm.outliers import judge_texts
from rareclass.llm.packing import pack_documents
from rareclass.llm.projected_neighbours import nearest_by_projection
from rareclass.llm.token_files import read_token_files, write_token_files
from rareclass.llm.toxicity import fit_toxicity, score_toxicity
from rareclass.llm.url_filter import judge_urls
from rareclass.session import fresh_run_dir
from rareclass.tables import read_table

#: Site rules: what is allowed or blocked by host and path.
SITE_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/")]


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts of the documents a row is in, from its id's CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(0)) % folds


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles overlap by 85 percent or more."""
    return link_near_duplicates(read_table(spark, base_dir, "documents"), fresh_run_dir(spark, "near_duplicates"),
                                width=4, percent=85)


def byte_pair_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    coded = encode_texts(read_table(spark, base_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"), decoded=True)
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents look ordinary for their language and source."""
    return judge_texts(read_table(spark, base_dir, "documents"), fresh_run_dir(spark, "quality"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages predicted from profiles that four fifths of the labelled documents teach."""
    docs = read_table(spark, base_dir, "documents")
    profiles = language_profiles(docs.where(fold("doc_id", 5) != 0))
    held_out = docs.select(F.col("doc_id").alias("id"), "text")
    return identify_language(held_out, profiles, id_col="id").select(
        F.col("id").alias("doc_id"), (fold("id", 5) == 0).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents packed into training sequences of 2,048 tokens."""
    pieces = pack_documents(read_table(spark, base_dir, "documents"), tokenizer_definition("word_bpe_49k.json"), 2048, 1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages allowed or blocked by the site rules and by what they teach about URLs."""
    return judge_urls(read_table(spark, base_dir, "pages"), SITE_RULES)


def token_file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token files written from all documents in order of their id, and read back."""
    folder = fresh_run_dir(spark, "token_files")
    write_token_files(read_table(spark, base_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"), folder, 0)
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth embedding, in 1/256 steps."""
    vectors = read_table(spark, base_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.when(finite, F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))))
    return top_inner_products(vectors.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0)


def approximate_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty best inner products found for every twentieth embedding."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_by_projection(vectors, F.col("vec_id") % 20 == 0, fresh_run_dir(spark, "neighbours"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probabilities of all documents under a model learned from six sevenths of them."""
    docs = read_table(spark, base_dir, "documents")
    scores = score_texts(docs, docs.where(fold("doc_id", 7) != 2), fresh_run_dir(spark, "language_model"))
    return scores.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(fold("doc_id", 5) != 0)))
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
