"""Test each stage of the corpus pipeline. The documents and their toxic marker word are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.made_up import (
    to_multiset,
    replace_random_words,
    create_df,
    random_text,
    with_conflicting_columns,
)
from wardhouse.llm.frames import materialize
from wardhouse.llm.tokenization import Tokenizer

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, texts, labels):
    rows = [
        (
            doc_id,
            text,
            None,
            ["a", "b", None][(doc_id or 0) % 3],
            text and len(text) or None,
        )
        for doc_id, text in texts
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "score", "kept", "n_removed", "size"
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return docs


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    passage = random_text(-1_000, 60)
    clean = {doc_id: random_text(doc_id, 80) for doc_id in range(200)} | {
        300: None,
        301: "",
        None: random_text(302, 20_000),
    }
    clean[400] = f"{random_text(400, 80)}.{passage}"
    toxic = {doc_id: f"{random_text(doc_id, 80)} blorf" for doc_id in range(200, 260)}
    duplicates = {500: clean[1], 501: replace_random_words(clean[2], 1, 1)}
    texts = [
        *(clean | toxic | duplicates).items(),
        (3, clean[3]),
        (401, f"{random_text(401, 80)}!{passage}"),
    ]
    docs = write_corpus(
        spark,
        tmp_path,
        texts,
        [(doc_id, int(doc_id in toxic)) for doc_id in range(260)],
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    _, non_toxic, near_deduped, passage_deduped, mixed, tokens = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert to_multiset(non_toxic, "doc_id", "text") == Counter(
        row for row in texts if row[0] not in toxic
    )
    assert to_multiset(near_deduped, "doc_id", "text") == Counter(
        [*clean.items(), texts[-1]]
    )
    assert to_multiset(passage_deduped, "doc_id", "text") == Counter(
        [*clean.items(), (401, f"{random_text(401, 80)}!")]
    )
    words_before, words_after = (
        sum(len((row.text or "").split()) for row in df.collect())
        for df in (passage_deduped, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 2
    assert all(
        row.n_chars == len(row.text) and row.size == row.n_removed == "extra"
        for row in mixed.collect()
    )
    decoded = Tokenizer(spark).decode(tokens).selectExpr("doc_id", "string(decoded)")
    assert to_multiset(decoded) == to_multiset(mixed, "doc_id", "text")


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.isEmpty() and tokens.columns[-2:] == ["token_ids", "n_tokens"]
