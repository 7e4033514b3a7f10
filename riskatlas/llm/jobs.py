"""Jobs over a folder of corpus tables; each takes (spark, tables_dir) and returns a DataFrame.

Tables: documents (doc_id, text, lang, source), labels (doc_id, quality),
embeddings (vec_id, embedding) and pages (page_id, url).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.llm import line_dedup, lm_scoring, mixing, ngram_join, packing, quality_rules, secret_scan, sharding, simhash, topk_search, url_filter
from riskatlas.sources.tables import read_table


def dedup_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier passage."""
    return line_dedup.dedup_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_removed")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether the base rule and the learned rules keep it."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return quality_rules.judge_quality(docs, labels).select(*columns)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible global shuffle over eight shards."""
    digests = sharding.document_digests(read_table(spark, tables_dir, "documents"))
    placed = sharding.assign_shards(digests, ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def pack_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's token pieces in sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mixture of one and a half times the corpus takes."""
    sizes = mixing.store(mixing.document_sizes(read_table(spark, tables_dir, "documents")), "document-sizes")
    mixed = mixing.plan_mix(sizes).apply(sizes)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def scan_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known forms, their digest, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(secret_scan.joined(F.col("base")), 256)
    spans = secret_scan.joined(F.col("spans"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), digest.alias("base_sha256"), spans.alias("spans"))


# Sites whose pages are wanted or not wanted whatever their paths and names suggest.
SITE_RULES = (
    url_filter.site_rule("com", "/", "allow"),
    url_filter.site_rule("example.com", "/en/", "block"),
    url_filter.site_rule("www.example.com", "/en/", "allow"),
    url_filter.site_rule("net", "/es/", "block"),
    url_filter.site_rule("net", "/fr/", "block"),
)


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page, by site rules first and patterns of unwanted pages next."""
    return url_filter.filter_urls(read_table(spark, tables_dir, "pages"), (*SITE_RULES, *url_filter.UNWANTED))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, by integer inner product."""
    vectors = topk_search.integer_vectors(read_table(spark, tables_dir, "embeddings"))
    return topk_search.search(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, named by its smallest doc_id."""
    return ngram_join.near_copy_groups(read_table(spark, tables_dir, "documents"))


def group_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, and the group of documents whose fingerprints nearly agree."""
    found = simhash.fingerprint_groups(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; every seventh document by a checksum of its id is held out of training."""
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    half = F.when(checksum % 7 != 2, F.floor(checksum / 7) % 2)
    scored = lm_scoring.score_texts(read_table(spark, tables_dir, "documents"), half)
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scored.select("doc_id", (checksum % 7 == 2).alias("held_out"), *columns)
