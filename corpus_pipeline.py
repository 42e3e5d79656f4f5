"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before kept. Stages are written as Parquet and read again, so a lost
executor repeats one stage at most. Input columns other than those a stage
names pass through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.decontamination import benchmark_hits
from cobuy.llm.languages import UNKNOWN, fit_languages, predict_languages
from cobuy.llm.mixing import mix_plan, mixed
from cobuy.llm.near_duplicates import near_duplicates
from cobuy.llm.sharding import into_shards
from cobuy.sources.tables import read_table
from cobuy.sources.workspace import new_run_dir

SHARDS = 40
# A document goes when more than this share of its words is benchmark text.
MOST_OVERLAP = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in some language, also when no labels tell which; only those without text or letters go."""
    model = fit_languages(docs, F.lit(True))
    return predict_languages(docs, model).where(
        (F.col("lang_pred") != UNKNOWN) | F.col("doc.text").rlike(r"\p{L}")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("dropped")).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col("dropped"), "left_anti")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages from texts; documents that are mostly such passages go. Other texts stay as they are."""
    others = tuple(c for c in docs.columns if c.lower() != "text")
    found = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"), carry=others)
    size = F.when(F.col("n_hit") > 0, F.length("clean_text").cast("long")).otherwise(F.col("doc.n_chars"))
    columns = [(F.col("clean_text") if c not in others else size if c.lower() == "n_chars" else F.col("doc")[c]).alias(c)
               for c in docs.columns]
    return found.where(F.col("n_hit") <= MOST_OVERLAP * F.col("n_words")).select(columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target shares."""
    return mixed(mix_plan(docs))


def shard_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal documents into shards of near equal bytes; adds ``shard`` and ``slot``, replacing columns so named."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    dealt = into_shards(docs, size, F.col("text"), F.col("doc_id"), SHARDS)
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return dealt.select(*[F.col("doc")[c].alias(c) for c in names], "shard", "slot")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", cut_benchmark_passages),
    ("mix", mix_sources),
    ("shards", shard_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the sharded corpus."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
