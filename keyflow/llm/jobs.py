"""The corpus operators run over landed tables, each returning a compact report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.fill_in_middle import fill_in_middle, restored
from keyflow.llm.language import fit_languages, predict_languages
from keyflow.llm.near_duplicates import near_duplicates
from keyflow.llm.ngram_join import join_similar
from keyflow.llm.packing import pack_documents
from keyflow.llm.pieces import encode_documents
from keyflow.llm.quality_rules import fit_rules, judge_quality
from keyflow.llm.repeated_passages import without_repeats
from keyflow.llm.secrets import STRONG, find_secrets
from keyflow.llm.url_filter import Rule, judge_urls
from keyflow.llm.vector_search import nearest_vectors
from keyflow.llm.weak_labels import fit_quality, score_quality
from keyflow.llm.whitening import whitened_components

#: Which parts of the crawled domains to allow and to block.
URL_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 1024 tokens."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                            keep_ids=False)
    return pieces.drop("ids")


def piece_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    encoded = encode_documents(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the base and the learnt rules."""
    docs = _table(spark, tables_dir, "documents")
    judged = judge_quality(docs, fit_rules(docs, _table(spark, tables_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def identified_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from two thirds of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.expr("coalesce(crc32(cast(cast(doc_id as string) as binary)) % 3 = 1, false)")
    model = fit_languages(docs.where(~held_out))
    # doc_id alone decides the fold, so it is taken from the result
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, learnt without labels."""
    docs = _table(spark, tables_dir, "documents")
    return score_quality(docs, fit_quality(docs)[1])


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL, by rule or else by the links of its host."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding among all others."""
    return nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many credentials every document holds, and where."""
    found = find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def joined(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    counts = [F.expr(f"cast(size(filter(base_spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in STRONG]
    return found.select("doc_id", *counts, F.sha2(joined("base_spans"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, on pairs of words."""
    return near_duplicates(_table(spark, tables_dir, "documents"), width=2)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document also stands elsewhere, and a digest of the rest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def joined_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents linked by runs of five words that they have in common."""
    return join_similar(_table(spark, tables_dir, "documents"))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document with its middle moved to the end, and of the text restored from that."""
    found = fill_in_middle(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's place along the eight strongest components of them all."""
    return whitened_components(_table(spark, tables_dir, "embeddings"))
