"""Ready-made jobs over the corpus tables of a folder, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.alignment import align_tokens, count_links
from ledgerline.llm.licences import scan_licences
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_copies import link_near_copies
from ledgerline.llm.packing import pack, token_pieces
from ledgerline.llm.repeated_text import remove_repeated_passages
from ledgerline.llm.search import nearest_vectors
from ledgerline.llm.sharding import shard_documents
from ledgerline.llm.subwords import MergeVocabulary, decode_ids, encode_texts
from ledgerline.llm.toxicity import learn_toxicity, score_toxicity
from ledgerline.llm.url_rules import host_words, judge_urls
from ledgerline.llm.workspace import Workspace

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
VOCABULARY = "piece_bpe_32k.model"

#: Sites to leave out, and parts of them to keep after all.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Words in host names that mark spam and adult sites.
JUNK_HOST_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "xxx")


def _documents(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select(*columns)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document what is left of its bytes after cutting 50-byte strings of earlier documents."""
    cut = remove_repeated_passages(spark, _documents(spark, sf_dir, "doc_id", "text"))
    return cut.select("doc_id", "n_bytes",
                      (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens.

    The folder with the tokenizer file defaults to the TOKENIZER_DIR environment variable.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(_documents(spark, sf_dir, "doc_id", "text"), os.path.join(folder, TOKENIZER))
    digest = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(spark, digest)


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingle count and near-copy component of every document."""
    return link_near_copies(spark, _documents(spark, sf_dir, "doc_id", "text"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources with weights 1, 2, 3 in turn takes from each document."""
    mixed = mix_sources(spark, _documents(spark, sf_dir, "doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = _documents(spark, sf_dir, "doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    scored = score_toxicity(spark, documents, learn_toxicity(spark, documents, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, with their place in the shard."""
    sharded, _ = shard_documents(spark, _documents(spark, sf_dir, "doc_id", "text"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth id, among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(spark, vectors, F.col("vec_id") % 100 == 0)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(spark, pages, URL_RULES, host_words(JUNK_HOST_WORDS)).select("page_id", "host", "path", "rule", "verdict")


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence that each document states, if any."""
    return scan_licences(spark, _documents(spark, sf_dir, "doc_id", "text"))


def aligned_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a merge-type tokenizer line up in every document.

    The folder with the tokenizer files defaults to the TOKENIZER_DIR environment variable.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned, links = align_tokens(spark, _documents(spark, sf_dir, "doc_id", "text"), os.path.join(folder, BYTE_TOKENIZER),
                                  MergeVocabulary.load(os.path.join(folder, VOCABULARY)))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = count_links(aligned.withColumn("groups_sha256", digest).drop("groups"), links)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def subword_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document under a merge-type vocabulary, and hashes of its ids and decoded text.

    The folder with the vocabulary file defaults to the TOKENIZER_DIR environment variable.
    """
    vocabulary = MergeVocabulary.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = encode_texts(_documents(spark, sf_dir, "doc_id", "text"), vocabulary)
    # stored in between, so that a task needs one Python worker and not two
    decoded = decode_ids(Workspace(spark, "subwords").write(encoded, "ids"), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
