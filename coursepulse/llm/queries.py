"""The corpus operators applied to the tables of a folder: (spark, folder) to a DataFrame."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.llm.bpe import tokenize
from coursepulse.llm.fingerprint import Fingerprint, edit_with_next, with_next
from coursepulse.llm.html_wrapper import extract_text
from coursepulse.llm.license_scan import scan_licenses
from coursepulse.llm.line_dedup import drop_shared_lines
from coursepulse.llm.mixing import mix_sources
from coursepulse.llm.near_dedup import near_duplicates
from coursepulse.llm.ngram_join import join_similar
from coursepulse.llm.quality_rules import clean_lines
from coursepulse.llm.secret_scan import scan_secrets, span_list
from coursepulse.llm.token_alignment import align_tokens
from coursepulse.llm.toxicity import Lexicon, learn_lexicon, score_toxicity

WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more documents share."""
    docs = drop_shared_lines(spark, table(spark, sf_dir, "documents").select("doc_id", "text"), min_documents=10)
    return docs.select("doc_id", "n_lines", "n_dropped", digest(F.col("text")).alias("kept_sha256"))


def cycled_weights(sources: DataFrame) -> DataFrame:
    """Weights 3, 1, 2 and so on, by the sources' order; the table has one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, (3.0, 1.0, 2.0))), (place - 1) % 3 + 1))


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes, no source more than twice."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(spark, docs, cycled_weights, F.regexp_count("text", F.lit(WORD)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of documents on two-word shingles."""
    return near_duplicates(spark, table(spark, sf_dir, "documents"), width=2, threshold=80)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_lexicon(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> Lexicon:
    """The lexicon learned from at most ``max_rows`` labelled documents, without the held-out fifth."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", "toxic")
    return learn_lexicon(spark, docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), max_rows)


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labelled ones."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_lexicon(spark, docs, table(spark, sf_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as BPE tokens and back."""
    docs = tokenize(spark, table(spark, sf_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_tokens", digest(F.col("ids")).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents stay after line-first cleaning, and the measures behind it."""
    docs = clean_lines(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of secrets in every document."""
    docs = scan_secrets(table(spark, sf_dir, "documents").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return docs.select("doc_id", of(0).alias("n_assign"), of(1).alias("n_access"), of(2).alias("n_hex"),
                       digest(span_list(F.col("known"))).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License statements in every document."""
    return scan_licenses(table(spark, sf_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")


FINGERPRINTS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                "near_edited double, near_next double")


def _compare_fingerprints(rows):
    kept = []
    for doc_id, text, following in rows:
        edited = edit_with_next(text, following)
        own, other, after = map(Fingerprint.of, (text, edited, following))
        kept.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), str(own), str(other), own.likeness(other), own.likeness(after)))
        if len(kept) == 1000:
            yield _fingerprint_batch(kept)
            kept = []
    yield _fingerprint_batch(kept)


def _fingerprint_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = [part.split()[0] for part in FINGERPRINTS.split(",")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_next(spark, docs, "doc_id", _compare_fingerprints, FINGERPRINTS)


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page."""
    pages = extract_text(spark, table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    docs = align_tokens(spark, table(spark, sf_dir, "documents").select("doc_id", "text"))
    groups = F.when(F.col("n_links") == 0, "").otherwise(digest(F.col("groups")))
    return docs.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                       groups.alias("groups_sha256"))


def ngram_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by their four-word n-grams."""
    return join_similar(spark, table(spark, sf_dir, "documents"), width=4, threshold=85)
