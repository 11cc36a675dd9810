"""Test encoding, decoding and token counts against the tokenizers library."""

import hashlib
import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import collect_column, documents, prose, read_sample_table
from tieout.llm import bpe, queries, vocabulary
from tieout.llm.batches import sizes_to_offsets
from tieout.llm.merge_trees import BpeMerger
from tieout.llm.token_counts import count_merges, count_tokens
from tieout.llm.vocabulary import resolve_tokenizer_path

# Synthetic fragments that exercise every type of token boundary when concatenated.
FRAGMENTS = [
    *"a Z the ing 's 'll 'S ' . , ! ## _ / < | > 7 42 é É ß ǅ İ Σ ς я 中 ٣ ½ 😀 ͺ".split(),
    *" \t\n\r\x0b\x0c\x1c\x00\x85\xa0\u2003\u3000\u200b\u0301\u0338\u1100\u1161\ufeff\ufffd",
    *[" "] * 8,
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"],
]


def generate_edge_case_texts():
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(4000)
    ]
    long_word = "".join(rng.choices("aeth", k=20_000))
    return [
        None,
        "",
        *random_texts,
        long_word,
        " " * 5000 + "x",
        prose(1, 30_000),
        prose(2),
        prose(2),
    ]


@pytest.fixture(params=[queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY])
def path(request):
    return resolve_tokenizer_path(request.param)


def test_encode_decode_and_count_match_reference_tokenizer(spark, path):
    tokenizer = Tokenizer.from_file(path)
    texts = generate_edge_case_texts()
    conflicting_cols = dict.fromkeys(["ids", "decoded", "n_tokens"], F.lit("old"))
    rows = documents(spark, texts).withColumns(conflicting_cols)
    rows = sorted(
        count_tokens(bpe.decode(bpe.encode(rows, path), path), path).collect()
    )
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.n_tokens) == (ids, len(ids)), repr(row.text)
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, path):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(path)
    id_lists = [rng.choices([*range(300), 50_256, 99_999], k=6) for _ in range(300)]
    ids_df = spark.createDataFrame(
        list(enumerate([*id_lists, None, [None, -5, 64]])),
        "doc_id int, ids array<bigint>",
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_column(bpe.decode(ids_df.coalesce(1), path), "decoded") == [
        *expected,
        "",
        "a",
    ]


def test_handles_empty_input_and_invalid_utf8(spark):
    path = resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    assert count_tokens(bpe.encode(documents(spark, []), path), path).collect() == []
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        bpe.round_trip(invalid_utf8_df, path).select("decoded").first()[0] == "a\ufffdb"
    )


def test_full_cache_does_not_change_token_ids(monkeypatch, path):
    monkeypatch.setattr(vocabulary, "REMEMBERED", 20)
    encode = bpe.make_encoder(Path(path).read_text())
    tokenizer = Tokenizer.from_file(path)
    for text in map(prose, (1, 2, 1)):
        assert encode(pa.array([text])).to_pylist() == [tokenizer.encode(text).ids]


@pytest.mark.parametrize("n_words", [5, 1000])
def test_tree_and_heap_merge_leftmost_lowest_rank_pair(n_words):
    rng = random.Random(n_words)
    rules = rng.sample([(left, right) for left in range(8) for right in range(8)], 30)
    ranks = {pair: rank for rank, pair in enumerate(rules)}
    merged_ids = rng.choices(range(8), k=30)

    def naive_merge(word):
        while candidates := [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(word))
            if pair in ranks
        ]:
            rank, pos = min(candidates)
            word = [*word[:pos], merged_ids[rank], *word[pos + 2 :]]
        return word

    words = [rng.choices(range(8), k=rng.randint(1, 40)) for _ in range(n_words)]
    tokens, offsets = BpeMerger(ranks, merged_ids).merge(
        np.hstack(words), sizes_to_offsets([*map(len, words)])
    )
    assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == [
        *map(naive_merge, words)
    ]
    nested_ranks = {
        left: {b: rank for (a, b), rank in ranks.items() if a == left}
        for left in range(8)
    }
    for word in words:
        assert len(word) - count_merges(word, nested_ranks, merged_ids) == len(
            naive_merge(word)
        )


def test_rejects_tokenizer_without_word_splitting(spark, tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(queries.BYTE_VOCABULARY)).read_text()
    )
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level words"):
        bpe.encode(documents(spark, []), str(tmp_path / "other.json"))


def test_report_hashes_and_counts_match_reference_tokenizer(spark, sample_dir):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    names = queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY
    word_tokenizer, byte_tokenizer = (
        Tokenizer.from_file(resolve_tokenizer_path(name)) for name in names
    )
    round_trips, counts = [], []
    for row in read_sample_table(sample_dir, "documents").to_pylist():
        ids = word_tokenizer.encode(row["text"]).ids
        count = len(byte_tokenizer.encode(row["text"]))
        texts = " ".join(map(str, ids)), word_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        round_trips.append((row["doc_id"], len(ids), *map(hash_text, texts)))
        counts.append((row["doc_id"], len(row["text"].encode()), count, count > 512))
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        round_trips
    )
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == sorted(counts)
