"""Predefined jobs that apply each operator to the ``documents`` or ``embeddings`` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from refinery.llm.documents import word_count
from refinery.llm.jaccard_join import JaccardJoin
from refinery.llm.language_id import identify_languages, train_language_model
from refinery.llm.line_dedup import remove_repeated_lines
from refinery.llm.mixing import assign_schedules_round_robin, plan_curriculum
from refinery.llm.neighbours import nearest_neighbours
from refinery.llm.pieces import encode_pieces, load_vocabulary
from refinery.llm.secret_rules import RULE_KINDS
from refinery.llm.secret_scan import label_by_rules, scan_secrets, train_secret_model
from refinery.llm.sharding import assign_shards, shard_names
from refinery.llm.suffix_dedup import remove_repeated_substrings
from refinery.llm.top_k import quantized_rows, top_k_search
from refinery.sources.scratch import materialize

# Start and end weights for training, averaging 5, 2 and 1. The mix shifts from high-weight to low-weight sources.
CURRICULUM = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
SHARDS = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 inner-product neighbours of every 100th embedding, quantized in steps of 1/1024."""
    vectors = quantized_rows(
        read_table(spark, data_dir, "embeddings"), 1024, "vec_id", "embedding"
    )
    return top_k_search(
        vectors.filter(col("id") % 100 == 0), vectors, 10
    ).withColumnRenamed("id", "vec_id")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per rule, a hash of those matches, and all secrets as ``kind:start:end``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(docs, train_secret_model(label_by_rules(docs))).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split. The rest are marked ``held_out``."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot and one of ``SHARDS`` shards."""
    return assign_shards(read_table(spark, data_dir, "documents"), shard_names(SHARDS))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of three or more lines from each document and add its line counts."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes under ``CURRICULUM``, ordered by first training position."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_curriculum(
        sizes,
        assign_schedules_round_robin(sizes, CURRICULUM),
        size=col("size"),
        keys=["doc_id", "size"],
    )
    sampled_words = col("size") * size("positions")
    mix = plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "positions",
    )
    return mix.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin.of(read_table(spark, data_dir, "documents")).groups()


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier substrings of 100+ bytes, and a hash of the remainder."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        (octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into sampled SentencePiece ids and verify the round trip."""
    return tokenized(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def tokenized(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Replace ``text`` with its sampled ``piece_ids``, ``n_pieces`` and a ``lossless`` round-trip flag."""
    encoded = encode_pieces(docs, load_vocabulary(model_file), verify=True)
    return encoded.withColumn(
        "n_pieces", coalesce(array_size("piece_ids"), lit(0)).cast("long")
    ).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 5 cosine neighbours of every 50th embedding, using the Hilbert curve index."""
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .toDF("id", "vector")
    )
    return nearest_neighbours(
        vectors.filter(col("id") % 50 == 0), vectors, 5
    ).withColumnRenamed("id", "vec_id")
