"""Jobs over a data folder: each applies one text operation to a whole table."""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.decontamination import benchmark_hits
from cobuy.llm.languages import fit_languages, predict_languages
from cobuy.llm.mixing import mix_plan
from cobuy.llm.near_duplicates import near_duplicates
from cobuy.llm.personal_data import FORMATS, personal_data, span_list
from cobuy.llm.sharding import into_shards
from cobuy.llm.source_audit import source_divergence
from cobuy.llm.substrings import without_repeats
from cobuy.llm.token_files import read_token_files, write_token_files
from cobuy.llm.toxicity import fit_toxicity, score_toxicity
from cobuy.llm.vector_codes import compress_vectors
from cobuy.llm.vectors import nearest_vectors
from cobuy.llm.web_pages import page_texts
from cobuy.operators.joins import maybe_broadcast
from cobuy.sources.tables import read_table
from cobuy.sources.workspace import new_run_dir

SHARDS = 40
# Bytes that a stored row takes besides its text.
ROW_BYTES = 16
TOXIC_FROM = 0.7
TOKENIZER = "byte_bpe_50k.json"
# Ends each document in token files.
END_ID = 2


def _fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the checksum of its id as text decides."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(-1))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of sources takes from each document, repeats counted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_plan(docs).select("doc.doc_id", "size", "source_size", "target",
                                 (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, by shingles of four words, and whether it is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in 40 shards of near equal bytes; equal texts stay together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("same"))
    dealt = into_shards(docs, F.col("size"), F.col("same"), F.col("doc_id"), SHARDS)
    return dealt.select("doc.doc_id", "doc.size", "doc.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and a digest of the items concerned."""
    found = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words cut from each document because an earlier one has the passage, and a digest of the rest."""
    cut = without_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return page_texts(read_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of them is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    grammar = fit_toxicity(docs, labels.where(_fold("doc_id", 3) != 1))
    return score_toxicity(docs, grammar).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs, _fold("doc_id", 5) != 0)
    found = predict_languages(docs.select("doc_id", "text"), model).withColumn("doc_id", F.col("doc.doc_id"))
    return found.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed formats, their digest, and all spans."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, (name, *_) in enumerate(FORMATS)]
    return found.select("doc_id", *counts, F.sha2(span_list("base"), 256).alias("base_sha256"), span_list("spans").alias("spans"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's token ids lie in the token files, and their checksum, as read back from the files.

    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.
    """
    folder = new_run_dir(spark, "token_ids")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, folder, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER}", END_ID)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def source_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the terms that mark each source."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code of 16 bytes with its error, the error of all vectors of its label, and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(str(x) for x in books.reshape(-1)).encode()).hexdigest()
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(2**63 - 1).cast("decimal(38,0)")).cast("long")
    labels = codes.groupBy(F.col("label").alias("same")).agg(total.alias("label_error"))
    return codes.join(maybe_broadcast(labels), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
