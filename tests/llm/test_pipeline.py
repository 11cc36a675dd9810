import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tests.llm.corpus import replace_random_words, junk, prose
from tieout.llm.queries import WORD_VOCABULARY
from tieout.llm.tables import read_table
from tieout.llm.vocabulary import resolve_tokenizer_path
from tieout.storage import checkpoint_to_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}
CLEAN_DOCS = [
    (prose(n, 20 + 9 * n, lang), lang) for n in range(30) for lang in ("en", "de")
]
JUNK_DOCS = [(junk(n), "en") for n in range(30)]
# Synthetic prose with letters substituted so that it matches none of the known languages.
UNKNOWN_LANGUAGE_TEXT = prose(99).translate(str.maketrans("theringoa", "jxzqjxzqb"))
EDGE_CASE_DOCS = [
    (UNKNOWN_LANGUAGE_TEXT, None),
    CLEAN_DOCS[58],
    (replace_random_words(CLEAN_DOCS[59][0], 1, 2), None),
    (prose(98, 4000), None),
]


def write_corpus(spark, data_dir, texts, labels):
    doc_rows = [
        (doc_id, text, lang, "made up", len(text))
        for doc_id, (text, lang) in enumerate(texts)
    ]
    for name, rows in (("documents", doc_rows), ("labels", labels)):
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def corpus(spark, tmp_path):
    labels = [
        (n, int(n < len(CLEAN_DOCS)), 0)
        for n in range(len(CLEAN_DOCS + JUNK_DOCS))
        if n % 5
    ]
    return write_corpus(
        spark, tmp_path, CLEAN_DOCS + JUNK_DOCS + EDGE_CASE_DOCS, labels
    )


def test_each_stage_drops_only_expected_documents(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    edge_cases_df = docs_df.filter("doc_id < 2").withColumn(
        "doc_id", F.nullif("doc_id", F.lit(0))
    )
    conflicting_cols = dict.fromkeys(
        ["score", "lang_pred", "component_id", "id", "row"], F.lit("x")
    )
    docs_df, stage_id_counts = (
        docs_df.union(edge_cases_df).withColumns(conflicting_cols),
        [],
    )
    for _, stage in STAGES[:-1]:
        columns, docs_df = docs_df.columns, checkpoint_to_table(
            stage(spark, docs_df, corpus)
        )
        assert docs_df.columns == columns
        stage_id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    clean_ids = [*range(60), None, 93]
    assert stage_id_counts == [
        Counter([*clean_ids, 1, 90, 91, 92]),
        Counter([*clean_ids, 1, 91, 92]),
        Counter(clean_ids),
    ]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))
    texts = docs_df.select("doc_id", "text").collect()
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in texts
    }
    chunks = STAGES[-1][1](spark, docs_df, corpus).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
        assert chunk.offset + chunk.length <= 2048


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [], [])).collect() == []
