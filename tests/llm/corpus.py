"""Small corpora that are made up for the tests, and ways to hand them to Spark."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tieout.crosscheck import build_crosscheck_sql

SYLLABLES = {
    "en": "th er ing tion wh ea ly ed".split(),
    "de": "sch ung keit ver ü ein pf ß".split(),
    "fr": "eau oi ment è eux que ç ier".split(),
}
STOP_WORDS = {"en": "the of and is", "de": "der die und ist", "fr": "le la et est"}
# Split small inputs across multiple partitions and Arrow batches to mimic large inputs.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def prose(seed, words=80, lang="en"):
    """Generate sentences that mix synthetic words with the language's stop words."""
    rng = random.Random(f"{seed} {lang}")

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(STOP_WORDS[lang].split())
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))

    return " ".join(
        generate_word() + "." * (rng.random() < 0.1) for _ in range(words)
    ).capitalize()


def junk(seed):
    """Generate low-quality text that is all caps, symbol-heavy or repetitive."""
    words = prose(seed).split()
    variants = "!! ".join(words).upper(), "### ".join(words), " ".join(words[:3] * 30)
    return variants[seed % 3]


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` random words with tokens from a small vocabulary shared by all edits."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"new{rng.randrange(3)}"
    return " ".join(words)


def documents(spark, texts):
    """Create a DataFrame of ``doc_id`` and ``text``, with sequential ids starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(2)


def collect_column(df, column, sort_key="doc_id"):
    """Collect a column's values, ordered by ``sort_key``."""
    return [
        value
        for _, value in sorted(
            df.select(sort_key, column).collect(), key=lambda r: r[0]
        )
    ]


def run_crosscheck_sql(name, **tables):
    """Run the named cross-check SQL against the given Arrow tables."""
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return connection.sql(build_crosscheck_sql(name)).to_arrow_table()


def read_sample_table(data_dir, name) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))
