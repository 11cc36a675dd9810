from collections import Counter, defaultdict
from functools import reduce
from itertools import product
from operator import xor

import pytest
from tests.helpers import (
    to_row_multiset,
    expected,
    fact,
    feed_row,
    collect_records,
    write_tables,
)
from tieout.diagnostics.leftovers import leftover_pairing
from tieout.diagnostics.split_lines import (
    _build_bundles,
    _expand_bundles_to_lots,
    split_line_matching,
)
from tieout.plans.rules import BY_KEY, KEY, METRICS

SEARCH = ("Search", "Generic")


def test_matches_known_split_lines(spark, tmp_path):
    feed = [
        feed_row("H01", (3, 3, 100)),
        *[feed_row("H02", (1, 1, amount)) for amount in (10, 20, 70)],
        *[feed_row("H03", (1, 1, 50))] * 3,
        *[feed_row("H04", (2, 2, 70)), feed_row("H04", (1, 1, 31), 6)],
        feed_row("H04", (1, 1, 9), label=SEARCH),
        *[feed_row("H05", (1, 1, 40)), feed_row("H06", (1, 1, 40))],
        *[feed_row("H07", (1, 1, amount)) for amount in range(100, 130)],
    ]
    facts = [
        *[fact(1, (1, 1, amount)) for amount in ("33.33", "33.33", "33.34")],
        *[fact(2, (2, 2, 55), 7, SEARCH), fact(2, (1, 1, 45), 7, SEARCH)],
        fact(3, (1, 1, 50), 8),
        *[
            fact(4, (1, 1, 50), 4),
            fact(4, (1, 1, 40), 7, SEARCH),
            fact(4, (1, 1, 11), 7),
        ],
        *[fact(5, (1, 1, 40), 9), fact(6, (2, 1, 40), 6)],
        fact(7, (1, 1, 117), 6),
    ]
    input_dir = write_tables(tmp_path, feed_rows=feed, property_facts=facts)
    line_counts = Counter()
    for row in collect_records(split_line_matching(spark, input_dir)):
        line_counts[row["hotelCode"], row["method"]] += row["num_lines"]
    assert line_counts == {
        ("H01", "same_key"): 4,
        ("H02", "two_keys"): 5,
        ("H03", "moved_line"): 2,
        ("H03", "open"): 2,
        ("H04", "bundles"): 5,
        ("H04", "open"): 1,
        ("H05", "open"): 2,
        ("H06", "open"): 2,
        ("H07", "moved_line"): 2,
        ("H07", "open"): 29,
    }


def test_finds_match_groups_among_thousands_of_unrelated_lines(spark, tmp_path):
    brand = ("Meta", "Core Brand")
    noise = [feed_row("H01", (1, 1, 1000 + n), 3 + n % 5, SEARCH) for n in range(5000)]
    feed = [
        feed_row("H01", (2, 2, 100), 5, SEARCH),
        feed_row("H01", (1, 1, "10.004"), 4, SEARCH),
    ]
    facts = [
        fact(1, (1, 1, 40), 6),
        fact(1, (1, 1, 60), 7),
        fact(1, (1, 1, "10.006"), 5, brand),
    ]
    # A one-cent difference is outside the tolerance.
    facts.append(fact(1, (1, 1, "1000.01"), 3, brand))
    input_dir = write_tables(tmp_path, feed_rows=noise + feed, property_facts=facts)
    rows = collect_records(split_line_matching(spark, input_dir))
    assert len(rows) == 5006
    assert {
        float(row["revenue"]): row["method"] for row in rows if row["match_id"]
    } == {
        **dict.fromkeys([100, 40, 60], "bundles"),
        **dict.fromkeys([10.004, 10.006], "moved_line"),
    }


def test_unmatched_lines_are_returned_once_and_match_groups_balance(spark, awkward_dir):
    net_line_counts = Counter()
    groups = defaultdict(list)
    for row in collect_records(split_line_matching(spark, awkward_dir)):
        row["signed_lines"] = row["num_lines"] * (1 if row["side"] == "feed" else -1)
        net_line_counts[tuple(row[name] for name in (*KEY, *METRICS))] += row[
            "signed_lines"
        ]
        if row["match_id"] is not None:
            groups[row["site_id"], row["hotelCode"], row["match_id"]].append(row)

    unmatched_rows = to_row_multiset(expected(awkward_dir, "reconcile_lines"))
    assert net_line_counts == {
        row[:8]: row[8] - row[9] for row in unmatched_rows if any(row[5:8])
    }
    assert len({rows[0]["method"] for rows in groups.values()}) == 4
    for rows in groups.values():
        dates = [row["date"] for row in rows]
        assert {row["side"] for row in rows} == {"feed", "warehouse"}
        assert (max(dates) - min(dates)).days <= 3
        for metric in METRICS:
            assert (
                abs(sum(row["signed_lines"] * row[metric] for row in rows))
                < BY_KEY.tolerance
            )


@pytest.mark.parametrize("max_days", [0, 3])
def test_bundles_from_daily_totals_cover_each_date_range_once(spark, max_days):
    keys = [
        (1, "A"),
        (1, "A"),
        (1, "B"),
        (2, "B"),
        (3, "A"),
        (4, "A"),
        (5, "B"),
        (11, "A"),
    ]
    lots = {2**i: key for i, key in enumerate(keys)}
    lot_groups = {(lot,) for lot in lots}
    for start_day, span, channels in product(
        range(12), range(max_days + 1), ["A", "B", "AB"]
    ):
        days = range(start_day, start_day + span + 1)
        lot_groups.add(
            tuple(
                lot
                for lot, (day, name) in lots.items()
                if day in days and name in channels
            )
        )
    lot_groups.discard(())

    rows = [(lot, *key) for lot, key in lots.items()]
    lots_df = spark.createDataFrame(
        rows, "lot long, number int, channelName string"
    ).selectExpr(
        *["*", "1L site_id", "'H' hotelCode", "true in_feed", "'' subChannelName"],
        *[
            "date_from_unix_date(number) date",
            *[f"lot {diff_col}" for diff_col in BY_KEY.differences],
        ],
    )
    bundles_df = _build_bundles(lots_df, max_days)
    assert to_row_multiset(
        bundles_df.select("id", "size", "revenue_diff", "first", "last")
    ) == Counter(
        (
            reduce(xor, group),
            len(group),
            sum(group),
            lots[group[0]][0],
            lots[group[-1]][0],
        )
        for group in lot_groups
    )
    expanded_df = _expand_bundles_to_lots(
        lots_df, bundles_df.selectExpr("*", "id match_id", "size lots")
    )
    expected_rows = Counter(
        (reduce(xor, group), lot) for group in lot_groups for lot in group
    )
    assert to_row_multiset(expanded_df.select("match_id", "lot")) == expected_rows
