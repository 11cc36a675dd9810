import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import MULTI_PARTITION_CONF, documents, prose
from tieout.llm import queries
from tieout.llm.packing import (
    OpenWindows,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from tieout.llm.vocabulary import resolve_tokenizer_path
from tieout.session import session_settings


def test_place_selects_best_fit_window():
    rng, windows, free_space = random.Random(1), OpenWindows(100), []
    for length in rng.choices(range(1, 101), k=2000):
        best_fit = min((space for space in free_space if space >= length), default=100)
        window_idx, offset = windows.place(length)
        free_space += [100] * (window_idx == len(free_space))
        assert free_space[window_idx] == best_fit == 100 - offset
        free_space[window_idx] -= length
    with pytest.raises(ValueError):
        windows.place(101)


def test_sequences_contain_each_token_once_with_low_padding(spark):
    path = resolve_tokenizer_path(queries.WORD_VOCABULARY)
    texts = [None, "", "a " * 63, "a " * 64, prose(0, 5000)]
    texts += [prose(n, n % 40) for n in range(300)]
    rows = [*enumerate(texts), (7, texts[7]), (None, "nameless")]
    docs_df = spark.createDataFrame(rows, "doc_id int, text string").withColumn(
        "length", F.lit("x")
    )
    with session_settings(spark, MULTI_PARTITION_CONF):
        chunks_df = tokenize_and_chunk(docs_df.coalesce(2), path, 1, 64).withColumn(
            "offset", F.lit("x")
        )
        packed_df = pack_chunks(chunks_df, 64, pieces_per_shard=250)
        sequences = assemble_sequences(packed_df, 0, 64).collect()
        repacked_df = pack_chunks(packed_df.repartition(5), 64, pieces_per_shard=250)
    sequence_tokens = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    }
    assert sorted(sequence_tokens) == list(range(len(sequence_tokens))) and {
        *map(len, sequence_tokens.values())
    } == {64}

    tokenizer = Tokenizer.from_file(path)
    expected = Counter(
        (doc_id, start, len(ids), *ids[start : start + 64])
        for doc_id, ids in (
            (key, [*tokenizer.encode(text or "").ids, 1]) for key, text in rows
        )
        for start in range(0, len(ids), 64)
    )
    assert expected == Counter(
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            *sequence_tokens[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    )
    assert sum(sum(row.lengths) for row in sequences) > 0.98 * 64 * len(sequence_tokens)
    assert repacked_df.exceptAll(packed_df).isEmpty()


def test_packs_longest_chunks_first(spark):
    chunks_df = spark.createDataFrame(
        list(enumerate([2, 3, 4, 5, 6, 10])), "doc_id int, length int"
    )
    layout = (
        pack_chunks(chunks_df, 10).select("sequence_id", "offset", "length").collect()
    )
    assert sorted(layout) == [
        (0, 0, 10),
        (1, 0, 6),
        (1, 6, 4),
        (2, 0, 5),
        (2, 5, 3),
        (2, 8, 2),
    ]


def test_builds_training_sequences_from_tokenizer_url(spark):
    path = Path(resolve_tokenizer_path(queries.WORD_VOCABULARY)).resolve()
    text = prose(1, lang="fr")
    docs_df = documents(spark, [None, text])
    (row,) = queries.build_training_sequences(docs_df, path.parent.as_uri()).collect()
    ids = [*Tokenizer.from_file(str(path)).encode(text).ids, 1, 1]
    assert np.frombuffer(row.ids, "<u4").tolist() == ids + [0] * (2048 - len(ids))
    assert row.lengths == [len(ids) - 1, 1]


def test_empty_input_produces_no_chunks(spark):
    assert queries.build_packing_layout(documents(spark, [])).collect() == []
