import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_column
from tieout.llm.boosting import BoostingSettings, fit_trees
from tieout.llm.queries import URL_RULES
from tieout.llm.url_filter import (
    Rule,
    SuffixStats,
    apply_rules,
    fit_url_model,
    classify_urls,
    lexical_features,
)


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.ORG/es/1?q=/x": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "x://com/de/y://org/": ("com", "/de/y://org/", "com/de/", "block"),
        "http://É.com/fr/\n": ("É.com", "/fr/\n", "com/fr/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://example.org:80/": ("example.org:80", "/", None, None),
        "example.org/es/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        pages(spark, expected).withColumn("host", F.lit(1)), URL_RULES
    )
    assert {row.url: row[2:] for row in result_df.collect()} == expected
    tied_rules = [Rule("block", "b", "/cd"), Rule("allow", "a.b")]
    assert (
        apply_rules(pages(spark, ["x://a.b/cd"]), tied_rules).first().verdict == "block"
    )


def test_lexical_features(spark):
    url = "x://a-b.c.net:1/d/e.html?f=2&g#h&i"
    features = lexical_features(F.col("url"), SuffixStats({"net": (0.25, 0.75)}, 0.1))
    url_row, null_url_row = sorted(
        pages(spark, [url, None]).withColumns(features).drop("url").collect()
    )
    char_freqs = [url.count(character) / len(url) for character in set(url)]
    assert url_row.asDict() == pytest.approx(
        {
            **{
                "page_id": 0,
                "length": 34,
                "host_length": 11,
                "path_length": 9,
                "host_depth": 3,
            },
            **{
                "path_depth": 2,
                "host_hyphens": 1,
                "digit_ratio": 2 / 34,
                "parameters": 2,
            },
            **{"extension_length": 4, "suffix_length": 3, "suffix_share": 0.25},
            "suffix_blocked_share": 0.75,
            "entropy": -sum(freq * math.log2(freq) for freq in char_freqs),
        }
    )
    assert null_url_row[1:] == (0,) * 10 + (0.1, 0, 0)


def test_decision_stump_uses_best_split_and_newton_step(spark):
    df, x = spark.range(8), F.col("id")
    settings = BoostingSettings(trees=1, depth=1, learning_rate=1.0)
    (tree,) = fit_trees(df, [x % 2, x, x], x >= 4, settings).trees
    # Each leaf has four rows with |gradient| = 0.5 and Hessian = 0.25, so |step| = 2 / (1 + 1).
    assert (tree.splits, tree.values) == ({1: (1, 3.5)}, {1: 0.0, 2: -1.0, 3: 1.0})


def test_classifies_held_out_urls_without_python_udfs_or_shuffle(spark, capsys):
    rng = random.Random(1)

    def generate_labeled_url():
        depth = rng.randrange(1, 6)
        num_params = rng.randrange(4)
        suffix = rng.choice(["test", "example", "invalid"])
        url = (
            f"http://h{rng.randrange(999)}.{suffix}{'/p' * depth}?{'a=1&' * num_params}"
        )
        return url, (
            "block" if suffix == "invalid" or depth > 3 and num_params > 1 else "allow"
        )

    labeled_urls = [generate_labeled_url() for _ in range(600)] + [
        (None, "allow"),
        ("x", None),
    ]
    train_df = spark.createDataFrame(labeled_urls, "url string, verdict string")
    model = fit_url_model(train_df, BoostingSettings(trees=3))
    urls, true_labels = zip(*(generate_labeled_url() for _ in range(200)))
    test_df = pages(
        spark, [*urls, "x://ok.invalid/", None, "x://a.invalid/" + "q" * 100_000]
    )
    result_df = classify_urls(test_df, [Rule("allow", "ok.invalid")], model)
    assert collect_column(result_df, "verdict", "page_id") == [
        *true_labels,
        "allow",
        "allow",
        "block",
    ]
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_allows_urls_without_training_data(spark):
    model = fit_url_model(apply_rules(pages(spark, []), []))
    assert classify_urls(pages(spark, ["x://y/"] * 2), [], model).select(
        "verdict"
    ).collect() == [
        ("allow",),
        ("allow",),
    ]
    assert classify_urls(pages(spark, []), [], model).collect() == []
