"""Five-stage pipeline that converts raw documents into training tokens.

Each stage consumes the previous stage's output. All but the last preserve the input columns, including
extra ones; stages that modify the text recompute `n_chars` if that column exists. Texts are never
truncated, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.frames import materialize, read_corpus_table
from wardhouse.llm.mixing import mix_sources
from wardhouse.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from wardhouse.llm.passage_dedup import deduplicate_passages
from wardhouse.llm.queries import TRAINING_MIX, train_toxicity_model
from wardhouse.llm.tokenization import Tokenizer
from wardhouse.llm.toxicity import drop_toxic
from wardhouse.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    The score depends only on the full text, so duplicate rows get the same result. Null and empty texts
    are scored by the bias term alone, so they are kept unless most labelled texts are toxic.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (at least 80% overlap of full-text 5-word shingles).

    Texts without words, including nulls, are not clustered and are always kept. Duplicate rows are
    reduced to one, and null ids sort last.
    """
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte passage that occurred earlier, and drop documents that become empty.

    Null, empty and short texts are unchanged. Null ids sort last, and duplicate rows get the same removals.
    """
    return _refresh_char_count(deduplicate_passages(docs, length=100))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, emitting a document once per epoch that samples from it.

    If a block ends mid-document, the row contains only the sampled words. Texts without words are
    dropped. Null is treated as its own source, and duplicate rows are counted separately.
    """
    return _refresh_char_count(mix_sources(docs, TRAINING_MIX).documents(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's full text with `token_ids` and `n_tokens`, overwriting columns with those names.

    Null and empty texts produce no tokens. All rows are kept, including duplicates.
    """
    encoded_df = Tokenizer(spark).encode(docs)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Turn a corpus into training tokens.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
