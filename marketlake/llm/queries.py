"""Queries that run each operator with standard settings on a directory of tables, given ``(spark, data_dir)``."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    jaccard,
    language,
    main_text,
    mixing,
    packing,
    quality,
    search,
    sharding,
    token_counts,
    warc,
)
from marketlake.llm.pigeonhole import Similarity
from marketlake.llm.rows import with_duplicate_index
from marketlake.session import materialize_as_parquet, create_scratch_dir
from marketlake.sources.tables import spread, table_path

CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = mixing.round_robin_weights(1, 2, 3)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spread(spark.read.parquet(table_path(data_dir, name)))


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _utf8_length(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% ``held_out`` split."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus(spark, data_dir).withColumn("held_out", is_held_out)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, quality score and filter decision."""
    scored = quality.score_quality(read_corpus(spark, data_dir))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return scored.select(*leading_cols, *scored.drop(*leading_cols).columns)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size. ``slot`` is the position within the shard."""
    doc_metadata = sharding.with_size_and_checksum(read_corpus(spark, data_dir)).select(
        "doc_id", "size", "text_crc32"
    )
    records = materialize_as_parquet(with_duplicate_index(doc_metadata))
    identity = (*sharding.IDENTITY_COLUMNS, "copy")
    shard_map = sharding.rebalance(
        records, sharding.ShardMapStore(spark, create_scratch_dir(spark)), 8, identity
    )
    return sharding.assign_shards(records, shard_map, identity).selectExpr(
        *doc_metadata.columns,
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS INT) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and how many characters fit."""
    model_path = _tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", _utf8_length("text").alias("n_bytes")
    )
    return token_counts.count_prefix_tokens(docs, model_path).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.max_prefix_length(F.col("prefix_tokens"), CONTEXT_TOKENS).alias(
            "chars_within_limit"
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    pages = main_text.extract_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, with at most three epochs per source."""
    size = mixing.count_words(F.col("text")).alias("size")
    sizes = materialize_as_parquet(
        read_corpus(spark, data_dir).select("doc_id", "source", size)
    )
    mixed = mixing.mix_sources(sizes, SOURCE_WEIGHTS, F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return jaccard.find_similar_groups(
        read_corpus(spark, data_dir), Similarity(width=4, threshold=0.85)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches for every 50th embedding by inner product, quantised to 8 fractional bits."""
    vector = search.quantise(F.col("embedding"), 256, strict=True)
    embeddings = read_corpus(spark, data_dir, "embeddings").withColumn("vector", vector)
    return search.top_k_search(
        embeddings.filter(F.col("vec_id") % 50 == 0), embeddings, k=5
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, normalise the archives, and summarise the records read back."""
    scratch_dir = create_scratch_dir(spark)
    warc.write_archives(
        read_corpus(spark, data_dir, "pages"),
        f"{scratch_dir}/monolithic",
        datetime.now(UTC),
    )
    report = warc.normalise_archives(
        spark, f"{scratch_dir}/monolithic", f"{scratch_dir}/seekable"
    )
    if damaged := report.filter("damage IS NOT NULL").first():
        raise OSError(f"{damaged.source} is damaged: {damaged.damage}")
    return warc.describe_captures(
        warc.read_records(warc.read_index(spark, f"{scratch_dir}/seekable"))
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 1024-token sequences and return each piece with its token ``ids`` and their checksum."""
    pieces = packing.pack_documents(
        docs, _tokenizer_path("byte_bpe_50k.json", tokenizer_dir), separator=0
    )
    leading_cols = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        *leading_cols, *pieces.drop(*leading_cols).columns
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return training_pieces(
        spark.read.parquet(table_path(data_dir, "documents")), tokenizer_dir
    ).drop("ids")
