"""The corpus operators with production settings, over a folder of tables.

Every function takes a session and the folder that holds `documents`, `pages`,
`labels` and `benchmark`, and returns a row per document, page or piece.
Tokenizer files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm import contamination, divergence, exact, language, line_dedup, packing, quality, sharding, simhash, tokens, toxicity, warc
from lakelayers.llm.stored import store
from lakelayers.sinks.storage import work_dir
from lakelayers.sources.tables import read_table

SHARDS = 24
#: Id of <|endoftext|> in the tokenizer file below.
END_OF_TEXT = 49407


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Put documents into shards of nearly equal bytes, each row with its place in the shard.

    A row counts its UTF-8 bytes plus 8. Two versions of the slot map are stored:
    one dealt before sizes are known, and one edited to balance the bytes.
    """
    docs = read_table(spark, base, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = store(rows.withColumn("slot", sharding.slot_of(F.col("doc_id"))), "document-sizes")
    weights = store(sharding.slot_weights(rows), "slot-weights")
    maps = work_dir(spark, "shard-maps")
    sharding.save_map(sharding.first_map(spark, SHARDS), maps, 1)
    sharding.save_map(sharding.rebalance(sharding.load_map(spark, maps, 1), weights, SHARDS), maps, 2)
    placed = sharding.assign(rows, sharding.load_map(spark, maps, 2), weights, F.struct("doc_id", "text_crc32"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"),
    )


def _page_id(record: str) -> Column:
    return F.regexp_extract(record, r"(\d+)>$", 1).cast("long")


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to web archives, equal ones as revisits, and read the archives back."""
    pages = read_table(spark, base, "pages")
    records = pages.select(
        F.format_string("<urn:page:%d>", "page_id").alias("record_id"), F.col("page_id").alias("order"),
        F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"),
    )
    path = work_dir(spark, "archive")
    warc.write_archive(records, path, segment_bytes=1 << 15)
    return warc.read_archive(spark, path).select(
        _page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        _page_id("refers_to").alias("refers_to"), "complete",
    )


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Group documents whose 4-word-shingle SimHashes are linked at up to 4 differing bits."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"), shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def exact_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Which of the documents that are equal apart from white space stays."""
    found = exact.exact_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Store all documents as flat token files and count each document's tokens from the files."""
    path = work_dir(spark, "token-files")
    tokens.write_token_files(read_table(spark, base, "documents"), path, tokenizer_file(), END_OF_TEXT)
    return tokens.token_counts(spark, path, END_OF_TEXT).select(F.col("name").cast("long").alias("doc_id"), "n_tokens")


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Give every piece of every document its place in sequences of at most 2048 tokens."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    pieces = packing.cut(docs, tokenizer_file(), capacity=2048, end_id=0)
    pieces = store(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack(pieces, capacity=2048, order=F.struct("doc_id", "piece"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score documents as toxic, toxic in good prose (worth redacting) and toxic in junk (worth dropping)."""
    labels = read_table(spark, base, "labels").select(
        "doc_id", "toxic", (F.col("toxic") * F.col("quality")).alias("toxic_prose"), (F.col("toxic") * (1 - F.col("quality"))).alias("toxic_junk")
    )
    scored = toxicity.score_toxicity(read_table(spark, base, "documents").select("doc_id", "text"), labels, ["toxic", "toxic_prose", "toxic_junk"])
    return scored.select(
        "doc_id", (F.col("toxic") >= 0.5).alias("is_toxic"), F.col("toxic").alias("p_toxic"),
        F.col("toxic_prose").alias("p_toxic_prose"), F.col("toxic_junk").alias("p_toxic_junk"),
    )


def documents_without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the later copies of passages of 50 words and more."""
    return line_dedup.drop_repeated_passages(read_table(spark, base, "documents").select("doc_id", "text"), min_words=50)


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document lie in benchmark passages of 10 words, and of which items."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, read_table(spark, base, "benchmark"), window=10)
    items = F.array_sort(F.array_distinct(F.expr("filter(matches.item_id, i -> i IS NOT NULL)")))
    return found.withColumn("items", items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def held_out(doc_id: str = "doc_id", parts: int = 3, part: int = 1) -> Column:
    """One of so many parts of the documents, by id, whose labels no model may learn from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts == part


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents for quality with a model fitted on labels outside the held-out third."""
    labels = read_table(spark, base, "labels").where(~held_out())
    scored = quality.score_quality(read_table(spark, base, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Find the language and its spans in all documents with a model fitted outside the held-out quarter."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    unseen = held_out(parts=4, part=2)
    found = language.identify_languages(docs.select("doc_id", "text"), language.fit_languages(docs.where(~unseen)))
    return found.select(
        "doc_id", unseen.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"), F.col("language.spans").alias("spans")
    )


def source_audit(spark: SparkSession, base: str) -> DataFrame:
    """Which sources of each language differ most in wording, and the ten terms that set each one apart."""
    return divergence.source_divergence(read_table(spark, base, "documents"), min_docs=10, top=10)
