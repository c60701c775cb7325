"""Queries that run each operator on a full table in a corpus directory, reducing texts to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm import chat
from wardhouse.llm.alignment import TokenAligner, score_links
from wardhouse.llm.embedding_dedup import link_similar_vectors
from wardhouse.llm.frames import utf8_bytes, read_corpus_table, working_tables
from wardhouse.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    generate_layout_examples,
)
from wardhouse.llm.language_id import fit_languages, identify_languages
from wardhouse.llm.mixing import MixConfig, mix_sources
from wardhouse.llm.near_dedup import SimilarityConfig, group_near_duplicates
from wardhouse.llm.passage_dedup import remove_repeated_passages
from wardhouse.llm.quality import evaluate_quality
from wardhouse.llm.sharding import assign_shards
from wardhouse.llm.tokenization import Tokenizer
from wardhouse.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from wardhouse.llm.whitening import fit_whitening, identity_error, whiten

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)

# DuckDB query for the columns of `document_quality` that do not depend on the fitted estimates.
BASE_QUALITY_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER following || ' ' || lead(word, 2) OVER following AS triple
    FROM placed WINDOW following AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, count(DISTINCT place + step) AS n
    FROM (FROM windows WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, triple) > 1),
         range(3) AS steps(step)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (row_no)
"""


def similar_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group embeddings that have the same label and a cosine similarity of at least 0.98."""
    return link_similar_vectors(
        read_corpus_table(spark, corpus_dir, "embeddings"), threshold=0.98
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(
        read_corpus_table(spark, corpus_dir, "pages"),
        fit_extractor(generate_layout_examples(spark)),
    )
    return extracted_df.select("page_id", "url", "text", "n_chars")


def formatted_chat_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed back from the output."""
    formatted_df = chat.format_conversations(turns_df).select(
        "conv_id",
        chat.parse_turns(F.col("text")).alias("turns"),
        F.array_join(
            chat.extract_loss_texts(F.col("text"), F.col("loss_spans")), ""
        ).alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return formatted_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def is_held_out(folds: int = 4, fold: int = 2) -> Column:
    """Return whether `doc_id` hashes to the fold excluded from training (a quarter of the IDs by default)."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def train_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the corpus labels, excluding the held-out quarter."""
    labels_df = read_corpus_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, corpus_dir, "documents"), labels_df)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document for toxicity."""
    scored_df = score_toxicity(
        read_corpus_table(spark, corpus_dir, "documents"),
        train_toxicity_model(spark, corpus_dir),
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Evaluate each document's quality against the base rules and relative to its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = evaluate_quality(read_corpus_table(spark, corpus_dir, "documents"))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents whose 5-word shingles overlap by at least 85%."""
    return group_near_duplicates(
        read_corpus_table(spark, corpus_dir, "documents"), SimilarityConfig(percent=85)
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size."""
    docs_df = read_corpus_table(spark, corpus_dir, "documents").withColumn(
        "text_crc32", F.crc32(utf8_bytes("text"))
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs_df, shards=24).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode each document with the multilingual vocabulary and decode the token IDs back to text."""
    return (
        Tokenizer(spark)
        .round_trip(read_corpus_table(spark, corpus_dir, "documents"))
        .select(
            "doc_id",
            (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
            F.sha2("packed_ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove every byte covered by a 100-byte substring that occurs earlier in the corpus."""
    return remove_repeated_passages(
        read_corpus_table(spark, corpus_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Mix the sources according to `TRAINING_MIX` and report the number of words used from each document."""
    return mix_sources(
        read_corpus_table(spark, corpus_dir, "documents"), TRAINING_MIX
    ).usage()


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the two thirds that are not held out."""
    docs_df = read_corpus_table(spark, corpus_dir, "documents").withColumn(
        "held_out", is_held_out(folds=3, fold=1)
    )
    predictions_df = identify_languages(
        docs_df, fit_languages(docs_df.filter(~F.col("held_out")))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def token_alignment(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links using corpus-wide counts."""
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    aligned_df = TokenAligner(spark).align(
        read_corpus_table(spark, corpus_dir, "documents"),
        [*count_cols, "id_pairs", "groups"],
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    scored_df = score_links(
        aligned_df.select("doc_id", *count_cols, "id_pairs", digest)
    )
    return scored_df.select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def whitened_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Quantize the embeddings (step 1/64, offset 1,000,000) and whiten them along the top 16 principal components.

    The model is fitted on the deduplicated integer vectors. The output has one row per embedding and component.
    An embedding with a value too large for an exact integer is treated as non-finite. `deviation` is the exact
    squared distance from the mean multiplied by n squared, or null if that overflows a long.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * 64)
    quantized_df = (
        read_corpus_table(spark, corpus_dir, "embeddings")
        .filter(F.forall(scaled, lambda x: F.abs(x) < 2**52))
        .select(
            "vec_id",
            F.transform(scaled, lambda x: F.floor(x) + 1_000_000).alias("embedding"),
        )
    )
    with working_tables() as write_table:
        distinct_df = write_table(quantized_df.select("embedding").distinct())
        model = fit_whitening(distinct_df, components=16)
        error = identity_error(distinct_df, model)
        exploded_df = distinct_df.filter(
            F.size("embedding") == model.dimensions
        ).select(F.posexplode("embedding"))
        sums = [
            total
            for _, total in sorted(
                exploded_df.groupBy("pos").agg(F.try_sum("col")).collect()
            )
        ]
    n = F.lit(model.count).cast("long")
    zero = F.lit(0).cast("long")
    diffs = F.zip_with(
        "embedding",
        _array_literal(sums, "long"),
        lambda x, total: F.try_subtract(F.try_multiply(n, x), total),
    )
    deviation = F.aggregate(
        diffs, zero, lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff))
    )
    whitened_df = whiten(quantized_df, model).withColumn("deviation", deviation)
    return whitened_df.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(_array_literal(model.explained.tolist(), "double"), "pos").alias(
            "explained"
        ),
        F.lit(error).alias("identity_error"),
    )


def _array_literal(values: list, element_type: str) -> Column:
    return F.lit(values).cast(f"array<{element_type}>")
