"""Tests for the corpus queries and the pipeline, run against data folders."""

from collections import Counter

import pytest

import corpus_pipeline
from hazecast.llm import queries, queries_sql
from hazecast.session import run_concurrently, create_local_df
from tests.builders import write_data_folder
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import documents, generate_text

DOCUMENT_FIELDS = "lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

# Expected leading columns of each query's output schema.
EXPECTED_SCHEMAS = {
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.near_duplicate_classes: "doc_id:bigint,class_id:bigint,n_links:bigint,kept:boolean",
    queries.packed_pieces: (
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,"
        "offset:bigint"
    ),
    queries.exact_duplicates: (
        "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string"
    ),
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.mixing_rates: "doc_id:bigint,n_tokens:bigint,posteriors:map<string,double>,rate:double",
    queries.license_matches: "doc_id:bigint,licenses:array<string>",
    queries.repeated_passages: (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    ),
    queries.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
}


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.url_verdicts])
def test_query_matches_reference_sql(spark, small_data, query):
    statement = getattr(queries_sql, query.__name__.upper())
    assert_same_rows(query(spark, small_data), run_sql(statement, small_data))


def test_empty_tables_return_empty_results_with_expected_schema(spark, tmp_path):
    folder = write_data_folder(
        tmp_path,
        documents=documents(spark, [], DOCUMENT_FIELDS),
        labels=create_local_df(spark, [], LABELS_SCHEMA),
        embeddings=create_local_df(
            spark, [], "vec_id long, embedding array<float>, label int"
        ),
        pages=create_local_df(spark, [], "page_id long, url string, html string"),
    )

    def check(*query_fns) -> None:
        for query_fn in query_fns:
            result = query_fn(spark, folder)
            columns = EXPECTED_SCHEMAS.get(
                query_fn, EXPECTED_SCHEMAS[queries.packed_pieces]
            )
            assert result.schema.simpleString().startswith(f"struct<{columns}")
            assert result.collect() == []

    run_concurrently(
        spark, lambda: check(*EXPECTED_SCHEMAS), lambda: check(corpus_pipeline.run)
    )


def test_held_out_documents_do_not_leak_into_training(spark, tmp_path):
    # The synthetic toxic word, the toxic label and the second language label occur only in
    # held-out documents.
    splits = (
        spark.range(300)
        .selectExpr("id AS doc_id")
        .select("doc_id", queries.held_out())
        .collect()
    )
    rows = [
        (
            n,
            generate_text(30, n) + " zorgle" * held_out,
            "secret" if held_out else "north",
            "",
            0,
        )
        for n, held_out in splits
    ]
    folder = write_data_folder(
        tmp_path,
        documents=documents(spark, rows, DOCUMENT_FIELDS),
        labels=create_local_df(
            spark, [(n, 1, int(held_out)) for n, held_out in splits], LABELS_SCHEMA
        ),
    )
    assert 40 < sum(held_out for _, held_out in splits) < 80
    assert queries.toxicity_scores(spark, folder).where("predicted = 1").isEmpty()
    assert (
        queries.document_languages(spark, folder)
        .where("lang_pred != 'north'")
        .isEmpty()
    )


def write_bilingual_corpus(spark, tmp_path, num_english: int, num_german: int):
    """Write equal-length, high-quality documents, English first. Return them and their folder."""
    languages = [("north", "en")] * num_english + [("east", "de")] * num_german
    rows = [
        (n, generate_text(100, n, text_lang), lang, None, None)
        for n, (text_lang, lang) in enumerate(languages)
    ]
    docs = documents(spark, rows, DOCUMENT_FIELDS)
    labels = create_local_df(
        spark, [(n, 1, 0) for n in range(len(rows))], LABELS_SCHEMA
    )
    return docs, write_data_folder(tmp_path, documents=docs, labels=labels)


@pytest.mark.parametrize("german, spread", [(100, 0), (20, 12)])
def test_pipeline_takes_largest_sample_allowed_by_weights(
    spark, tmp_path, german, spread
):
    docs, folder = write_bilingual_corpus(spark, tmp_path, 200, german)
    lang_counts = Counter(
        row.lang for row in corpus_pipeline.mix_sources(spark, docs, folder).collect()
    )
    assert lang_counts == {"de": german, "en": pytest.approx(2 * german, abs=spread)}


def test_underrepresented_domain_is_upsampled_to_target_weight(spark, tmp_path):
    _, folder = write_bilingual_corpus(spark, tmp_path, 290, 10)
    rates = [
        row.rate
        for row in queries.mixing_rates(spark, folder).orderBy("doc_id").collect()
    ]
    assert rates == pytest.approx([200 / 290] * 290 + [10] * 10, rel=0.01)


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    languages = {"en": "north", "de": "south"}
    lang_codes = ["en"] * 240 + ["de"] * 60
    rows = [
        (n, generate_text(120, n, languages[lang]), lang)
        for n, lang in enumerate(lang_codes)
    ]
    rows += [
        (300, None, "en"),
        (301, "12 34", None),
        (302, rows[0][1].replace("s", "S"), "en"),
    ]
    rows += [
        rows[1],
        (303, rows[2][1] + " more", "en"),
        (None, generate_text(120, 999), "en"),
    ]
    docs = documents(spark, [(*row, None, None) for row in rows], DOCUMENT_FIELDS)
    labels = create_local_df(
        spark, [(n, 1, 0) for n in range(0, 300, 2)], LABELS_SCHEMA
    )
    stage_inputs = []

    def spy_on(stage):
        def run(spark, input_df, folder):
            assert input_df.schema.simpleString() == docs.schema.simpleString()
            stage_inputs.append(Counter(row.doc_id for row in input_df.collect()))
            return stage(spark, input_df, folder)

        return run

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, documents=docs, labels=labels)
    )

    dropped_ids = [
        set(before - after) for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert dropped_ids[:3] == [{300, 301}, {0, 1}, {303, None}]
    mixed_ids = stage_inputs[-1]
    assert max(mixed_ids.values()) == 1 and 160 < len(mixed_ids) < 200
    assert set(range(240, 300)) <= set(mixed_ids)
    assert sum(240 <= doc_id < 300 for doc_id in mixed_ids) / len(
        mixed_ids
    ) == pytest.approx(1 / 3, abs=0.06)
    assert Counter(row.doc_id for row in packed.collect()) == mixed_ids


def test_pipeline_with_custom_weights_packs_long_text_without_truncation(
    spark, tmp_path
):
    texts = [generate_text(60, n) for n in range(40)] + [generate_text(250_000, 40)]
    rows = [(n, text, "north", None, None) for n, text in enumerate(texts)]
    labels = create_local_df(spark, [(n, 1, 0) for n in range(40)], LABELS_SCHEMA)
    folder = write_data_folder(
        tmp_path, documents=documents(spark, rows, DOCUMENT_FIELDS), labels=labels
    )
    packed = corpus_pipeline.run(spark, folder, weights={"north": 1}, token_share=1.0)
    unfiltered = queries.packed_pieces(spark, folder)
    assert_same_rows(*(df.drop("sequence_id", "offset") for df in (packed, unfiltered)))
