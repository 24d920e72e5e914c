"""Corpus jobs: each reads whole tables of a data folder and returns one row per item with the operator's verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.expressions import WORD
from salesmart.llm.language import identify_languages
from salesmart.llm.language_model import score_texts
from salesmart.llm.mixing import words_taken
from salesmart.llm.near_duplicates import near_duplicate_groups
from salesmart.llm.nearest import quantized, top_products
from salesmart.llm.packing import pack_documents
from salesmart.llm.quality import judge_quality
from salesmart.llm.ranked_search import rank_documents
from salesmart.llm.repeated_passages import remove_repeated_passages
from salesmart.llm.token_counts import count_tokens
from salesmart.llm.url_rules import judge_urls
from salesmart.llm.warc import archived

PAGE_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return count_tokens(_table(spark, data_dir, "documents")).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every document and whether it stays in the corpus."""
    return judge_quality(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_common_words")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by target weight takes."""
    return words_taken(_table(spark, data_dir, "documents"))


def judged_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or else by trees trained on the urls that rules judge."""
    return judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), PAGE_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the largest inner product for every hundredth one."""
    vectors = quantized(_table(spark, data_dir, "embeddings"))
    return top_products(vectors.where("vec_id % 100 = 0"), vectors)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, linked from a similarity of 85 percent."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), percent=85)


def passage_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because a passage of 20 words occurred earlier, and a digest of the rest."""
    kept = F.array_join(F.regexp_extract_all(F.coalesce("kept_text", F.lit("")), F.lit(f"({WORD})")), " ")
    return remove_repeated_passages(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the other third is marked as held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    return identify_languages(documents.drop("lang"), documents.where("not held_out")).select(
        "doc_id", "held_out", "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its WARC record has it after a round trip through archives."""
    return archived(_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a language model and by word counts, learned from nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return score_texts(documents, documents.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def item_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for the words of each benchmark item."""
    return rank_documents(_table(spark, data_dir, "benchmark"), _table(spark, data_dir, "documents"))
