import random
import re

from pyspark.sql import functions as F

from tests.llm.corpus import collect_column, documents, prose
from tieout.llm import queries
from tieout.llm.licenses import LICENSE_NAMES, Notice, scan_licenses


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (pattern_char != text_char),
                )
            )
    return min(row)


def test_seed_filter_finds_all_notices_within_max_edit_distance(spark):
    rng = random.Random(1)
    pattern = "all rights reserved"

    def generate_misspelled_notice():
        """Generate a notice with random character edits and optional surrounding text."""
        chars = list(pattern)
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "x", "é", " "])
        prefix, suffix = rng.choices(["", " a b "], k=2)
        return " ".join((prefix + "".join(chars) + suffix).split())

    texts = [generate_misspelled_notice() for _ in range(1000)]
    actual = collect_column(
        scan_licenses(documents(spark, texts), [Notice("x", pattern, 2)]), "matches"
    )
    for text, matches in zip(texts, actual):
        distance = substring_edit_distance(pattern, text)
        assert [match.edits for match in matches] == [distance] * (distance <= 2), text


def test_match_offsets_index_into_original_text(spark):
    notice = "MOZILLA\n *  Pubic Licence"
    text = f"😀 é, {prose(1, 30_000)} -- {notice}!"
    docs_df = documents(spark, [text, text, None, "", " .. "]).withColumn(
        "matches", F.lit("old")
    )
    rows = sorted(scan_licenses(docs_df).collect())
    assert [row.n_words for row in rows] == [30_005, 30_005, 0, 0, 0]
    assert [len(row.matches) for row in rows] == [1, 1, 0, 0, 0]
    (match,) = rows[0].matches
    assert (match.label, match.word, match.edits) == ("mpl", 30_002, 2)
    assert text[match.start : match.end] == notice
    assert scan_licenses(documents(spark, [])).collect() == []


def test_license_mentions_counts_all_exact_matches(spark, tmp_path):
    rng = random.Random(2)
    vocabulary = "MIT submit apache License license licenses licenseé public general-public".split()
    texts = [
        "".join(
            word + rng.choice(" _\n(\xa0") for word in rng.choices(vocabulary, k=20)
        )[:-1]
        for _ in range(300)
    ]
    documents(spark, [*texts, None]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.license_mentions(spark, str(tmp_path)).collect())
    for text, row in zip([*texts, ""], rows, strict=True):
        tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        matches = [
            (pos, name.label)
            for pos in range(len(tokens))
            for name in LICENSE_NAMES
            if tokens[pos : pos + len(name.wording.split())] == name.wording.split()
        ]
        first_last_positions = (
            (matches[0][0], matches[-1][0]) if matches else (None, None)
        )
        labels = sorted({label for _, label in matches})
        assert row[1:6] == (
            len(tokens),
            len(matches),
            *first_last_positions,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (
            row.score == 1 or not matches
        )
