"""Prepare the documents of a folder for training: filter, clean, deduplicate, mix, tokenize.

Every stage takes (spark, docs, folder) and returns the documents it leaves, with their
columns; the last returns tokens. ``run`` writes each stage's result to the cluster's
shared folder and reads it back, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm import queries
from coursepulse.llm.bpe import tokenize
from coursepulse.llm.line_dedup import drop_shared_lines
from coursepulse.llm.mixing import mix_sources
from coursepulse.llm.near_dedup import near_duplicates
from coursepulse.llm.storage import stored
from coursepulse.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon, learned from the folder's labels, finds unlikely to be toxic."""
    lexicon = queries.toxicity_lexicon(spark, docs, queries.table(spark, sf_dir, "labels"))
    return score_toxicity(docs, lexicon).where("toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with each line that ten or more of them share in the first of these alone.

    A document of which nothing is left is dropped: other documents keep all its lines.
    """
    cleaned = drop_shared_lines(spark, docs, min_documents=10, keep_first_by="doc_id")
    cleaned = cleaned.where((F.col("n_dropped") == 0) | F.col("text").rlike(queries.WORD))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the lowest id of each group of near duplicates, and all others."""
    repeated = near_duplicates(spark, docs).where("not kept").select("doc_id").distinct()
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mix_sources(spark, docs, queries.cycled_weights, F.regexp_count("text", F.lit(queries.WORD)))
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's BPE ids, and the text they decode to."""
    return tokenize(spark, docs).select("doc_id", "lang", "source", "n_tokens", "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("source mixing", mix),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
