import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from farelane.llm import corpus, packing
from farelane.workspace import materialize
from tests.builders import read_dataset
from tests.llm.builders import (
    mutate_text,
    generate_text,
    make_text_df,
    add_conflicting_columns,
)


def write_data_dir(output_dir, schema_dir, **rows_by_table):
    for name in ("documents", "labels"):
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted(large_data):
    """Return clean texts from another corpus, with synthetic defects injected for each stage."""
    labels = read_dataset(large_data, "labels")
    clean_ids = {
        row["doc_id"] for row in labels if (row["quality"], row["toxic"]) == (1, 0)
    }
    docs = [
        d for d in read_dataset(large_data, "documents") if d["doc_id"] in clean_ids
    ]
    docs = [
        d
        for d in docs
        if d["lang"] == "en" and d["doc_id"] > 5000 and d["n_chars"] > 3000
    ]
    clean, toxic_base, duplicate_base, prefix, suffix, shared_passage = (
        " ".join(d["text"].split()[100:300]) for d in docs[:6]
    )
    return {
        -1: clean,
        -2: f"{toxic_base} idiot moron stupid",
        -3: "### ".join(clean.upper().split()),
        -4: mutate_text(duplicate_base, 1, 1),
        -5: duplicate_base,
        -6: f"{prefix} {shared_passage}",
        -7: f"{shared_passage} {suffix}",
        -8: None,
        -9: "",
    }


def test_pipeline_applies_every_stage(spark, sample_data, planted, tmp_path):
    injected_docs = [
        {"doc_id": doc_id, "text": text, "lang": "en"}
        for doc_id, text in planted.items()
    ]
    docs = read_dataset(sample_data, "documents") + injected_docs
    data_dir = write_data_dir(
        tmp_path,
        sample_data,
        documents=docs,
        labels=read_dataset(sample_data, "labels"),
    )

    chunks = corpus_pipeline.run(spark, data_dir).collect()
    tokenizer = Tokenizer.from_file(
        corpus.get_tokenizer_path(packing.DEFAULT_TOKENIZER)
    )
    decoded_words = {
        row.doc_id: tokenizer.decode(
            memoryview(row.token_ids).cast("I").tolist()[:-1]
        ).split()
        for row in chunks
        if row.doc_id < 0
    }
    assert decoded_words == {
        -1: planted[-1].split(),
        -5: planted[-5].split(),
        -6: planted[-6].split()[:200],
        -7: planted[-7].split()[200:],
    }
    assert len({row.doc_id for row in chunks}) > 0.6 * len(docs)


def test_stages_preserve_schema_on_empty_input(spark, small_data, tmp_path):
    data_dir = write_data_dir(tmp_path, small_data)
    docs_df = add_conflicting_columns(
        corpus.read_documents(spark, data_dir), "score", "kept", "n_words", "others"
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert (result_df.dtypes, result_df.count()) == (docs_df.dtypes, 0)
    assert pack_stage(spark, docs_df, data_dir).collect() == []


def test_passage_removal_drops_only_documents_with_all_words_removed(spark, small_data):
    texts = [generate_text(1, 40), f"{generate_text(1, 40)} rest", None, " "]
    docs_df = make_text_df(spark, texts).selectExpr(
        "*", "7L AS n_chars", "'stray' AS n_removed"
    )
    rows = corpus_pipeline.cut_repeated_passages(spark, docs_df, small_data).collect()
    assert sorted(map(tuple, rows)) == [
        (1, "rest", 4, "stray"),
        (2, None, None, "stray"),
        (3, " ", 1, "stray"),
    ]
