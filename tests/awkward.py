"""Small tables, made up for the tests, that are dense in collisions, ties and corrupted text."""

import json
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tests.helpers import hotel
from tieout.sources.report_model import DIMENSIONS, FIELDS

START_DATE = date(2024, 1, 18)
# Two sites share a company group, and one has no data.
SITES = [(136, 28), (137, 28), (141, 31), (245, 77)]
CHANNELS = ["Search", "Meta", "search", "Meta ", "Straße", "SEO", "seo", "", None]
SUB_CHANNELS = [
    "Core Brand",
    "CoreBrand",
    "Brand + Prop",
    "Brand+Prop",
    "Brand  Prop",
    ' Été, "late"\\',
    "two\r\nlines\rand\nmore",
    "😀" + "long " * 300,
    "",
    None,
]
HOTELS = [
    hotel(1, "AB-101", "Inn", market="North", strMarket="North Area"),
    hotel(2, "AB101", "Lodge", formerCode="OLD-1"),
    hotel(3, "CD-202", "Inn ", "CAN", formerCode="CD-202"),
    hotel(4, "EF-303", 21, formerCode="OLD-2"),
    hotel(5, "GH-404", "[Suites]"),
    hotel(6, "IJ-505", {"name": "Inn"}),
    hotel(7, "KL-606", ["Inn"], formerCode=["OLD-1"]),
    hotel(8, None, True, formerCode="OLD-9"),
    hotel(9, "", None, formerCode=""),
    hotel(10, "MN-707", "inn", "usa "),
    hotel(11, "OP-808", "Inn", "MEX"),
    hotel(12, "QR-909", 'Ünn "É"'),
    hotel(13, "QR-908", "Inn", formerCode=1234),
    hotel(14, "OLD-2", "Inn", None, formerCode="OLD-3"),
    hotel(15, "OLD-3", "Inn", None, formerCode="EF303"),
    hotel(16, "ab-101 ", "INN"),
    (17, "ST-111", None, "USA", '{"enterprise": {"brand": "Cut"}, "roo'),
    (18, "UV-222", None, "USA", '{"enterprise": {"brand": "Trailing"}} x'),
    (19, "WX-333", None, "USA", '{"brand": "Outside", "enterprise": "text"}'),
    (20, "YZ-444", None, "USA", None),
    (21, "ZZ-555", None, "USA", '[{"enterprise": {"brand": "Nested"}}]'),
    (22, "ZZ-556", None, "USA", ""),
]
# Alternate hotel codes used by the feed, by hotel key.
FEED_CODES = {4: "OLD-2", 12: "qr-990 ", 13: "QR-98"}
INVALID_NUMBERS = [
    "n/a",
    "NaN",
    "inf",
    "1,204.50",
    "",
    "1e30",
    "١٢",
    "0x10",
    "1d",
    "\x001",
    None,
]
INVALID_DATES = [
    "2024-02-30",
    "2024-2-05",
    "02/05/2024",
    "2024-02-05T00",
    "2024-02-05\n",
    "",
    None,
]
# Arrival delays from the start of the business day, including values at and just past the cutoffs.
ARRIVAL_DELAYS = [
    *[
        timedelta(hours=hours)
        for hours in (-3, 24, 27, 27, 27, 27, 30, 75, 198, 24 * 33)
    ],
    *[timedelta(hours=hours, microseconds=1) for hours in (30, 75, 198)],
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "[]",
    '{"headers": ["a"], "data": [[1]',
    '{"headers": ["a"], "data": []} {}',
    '{"Headers": ["a"], "data": []}',
    '{"headers": null, "data": 1}',
    '{"headers": ["a", 1], "data": []}',
    '{"headers": ["a", null], "data": []}',
    '{"headers": "a", "data": []}',
    '{"headers": ["a"]}',
    '{"headers": ["a"], "data": [null]}',
    '{"headers": ["a", "b"], "data": [[1, 2], [3]]}',
    '{"headers": [], "data": [[], [1]]}',
]


def generate_edge_case_tables(seed=0):
    """Generate rows for the input tables, keyed by table name."""
    rng = random.Random(seed)
    feed_rows, fact_rows = [], []
    for _ in range(1500):
        feed_row, fact_row = _generate_record_pair(rng)
        feed_rows += _corrupt_feed_row(rng, feed_row)
        fact_rows += _corrupt_fact_row(rng, fact_row)
    # Simulate a duplicate load of one day's facts.
    fact_rows += [
        fact_row for fact_row in fact_rows if fact_row["fact_date"] == date(2024, 1, 20)
    ]
    rng.shuffle(feed_rows)
    rng.shuffle(fact_rows)
    requests = [
        _generate_request(rng, request_id, feed_rows) for request_id in range(110)
    ]
    duplicate_requests = rng.sample(requests, 10)
    return {
        "feed_rows": feed_rows,
        "property_facts": fact_rows,
        "hotels": HOTELS,
        "channels": [
            (n, rng.choice([28, 28, 31, None]), c) for n, c in enumerate(CHANNELS)
        ],
        "sub_channels": [
            (n, rng.choice([0, 1, None]), s) for n, s in enumerate(SUB_CHANNELS)
        ],
        "sites": SITES,
        "run_triggers": _generate_triggers(rng),
        "report_requests": requests
        + [{**r, "request_id": 200 + r["request_id"]} for r in duplicate_requests],
        "report_responses": _generate_responses(rng, feed_rows),
        "orders": [(key, _random_price(rng)) for key in range(40)],
        "lineitem": [
            (
                rng.randrange(5, 50),
                _random_price(rng),
                _random_rate(rng),
                _random_rate(rng),
            )
            for _ in range(70)
        ],
    }


def _sample_skewed_index(rng, size):
    """Sample an index in ``[0, size)``, skewed toward low values."""
    return int(size * rng.random() ** 3)


def _generate_record_pair(rng):
    hotel_key, hotel_code, *_ = HOTELS[_sample_skewed_index(rng, len(HOTELS))]
    site_id, group_id = rng.choice([SITES[0]] * 5 + SITES[1:3] + [(299, 99)])
    fact_date = START_DATE + timedelta(rng.randrange(48))
    channel_id = _sample_skewed_index(rng, len(CHANNELS))
    sub_channel_id = _sample_skewed_index(rng, len(SUB_CHANNELS))
    bookings = rng.choice([0, 1, 1, 2, -1])
    revenue = bookings * Decimal(rng.choice(["10", "100", "100", "110", "90", "105.5"]))
    midnight = datetime.combine(fact_date, time())
    # One hotel's feed dates are a day late, and another's revenue is scaled from mid-February on.
    feed_date = fact_date + timedelta(hotel_key == 5)
    feed_revenue = (
        revenue * Decimal("1.35")
        if hotel_key == 3 and fact_date > date(2024, 2, 11)
        else revenue
    )
    feed_row = {
        "site_id": site_id,
        "publisher": "other_publishers",
        "report_date": feed_date.isoformat(),
        "hotel_id": FEED_CODES.get(hotel_key, hotel_code),
        "hotel_chain": rng.choice(["Inn"] * 8 + ["Lodge", "", None]),
        "hotel_country": "MX" if hotel_key == 7 else "US",
        "channel": "Advance",
        "placement": CHANNELS[channel_id],
        "sub_placement": SUB_CHANNELS[sub_channel_id],
        "search_type": rng.choice(["map", "Meta", None]),
        "transactions": str(bookings),
        "custom_integer_3": rng.choice(["{}", " {}\t", "{}.0", "{}0e-1"]).format(
            2 * bookings
        ),
        "profit": str(feed_revenue),
        "custom_decimal_4": str(
            revenue * rng.choice([1, 1, Decimal("1.05"), Decimal("1.04")])
        ),
        **{
            name: rng.choice(["1.5", "4", "x"])
            for name in ("rank_avg", "true_rank_avg")
        },
        "received_at": midnight + rng.choice(ARRIVAL_DELAYS),
    }
    fact_row = {
        "fact_date": fact_date,
        "hotel_key": hotel_key,
        "enterprise_channel_id": channel_id,
        "enterprise_sub_channel_id": sub_channel_id,
        "site_company_group_id": group_id,
        "funding_source": rng.choice(["Brand", "brand ", None]),
        "transactions": bookings,
        "room_nights": 2 * bookings,
        "revenue": revenue,
        "consumed_revenue": revenue,
        "loaded_at": midnight + rng.choice(ARRIVAL_DELAYS),
    }
    return feed_row, fact_row


def _corrupt_feed_row(rng, row):
    revenue_delta = Decimal(
        rng.choice(["0.005", "0.0099994", "0.0099995", "0.01", "1", "-0.5"])
    )
    faults = [
        {"profit": str(Decimal(row["profit"]) + revenue_delta)},
        {"profit": "12345678901234567.891234"},
        {rng.choice(FIELDS): rng.choice(INVALID_NUMBERS)},
        {"report_date": rng.choice(INVALID_DATES)},
        {rng.choice(DIMENSIONS): None},
        {"sub_placement": rng.choice(["Core-Brand", "#other"])},
        {"placement": "STRASSE"},
        {"publisher": rng.choice(["hpa", "trivago"])},
        {"channel": "advance"},
    ]
    corrupted = {**row, **rng.choice(faults)} if rng.random() < 0.15 else row
    redelivered = {
        **corrupted,
        "received_at": corrupted["received_at"] + timedelta(rng.choice([0, 9])),
    }
    return rng.choices([[corrupted], [], [corrupted, redelivered]], [30, 1, 1])[0]


def _corrupt_fact_row(rng, row):
    nullable_columns = [name for name in row if name != "loaded_at"]
    faults = [
        {rng.choice(nullable_columns): None},
        {rng.choice(nullable_columns[1:4]): -1},
    ]
    corrupted = {**row, **rng.choice(faults)} if rng.random() < 0.05 else row
    reversal = {name: -row[name] for name in ("transactions", "room_nights", "revenue")}
    cancelled = {**row, **reversal, "loaded_at": row["loaded_at"] + timedelta(2)}
    restored = {**row, "loaded_at": row["loaded_at"] + timedelta(4)}
    outcomes = [
        [corrupted],
        [],
        [corrupted, corrupted],
        [corrupted, cancelled, restored],
    ]
    return rng.choices(outcomes, [40, 1, 1, 2])[0]


def _generate_triggers(rng):
    base_time = datetime(2024, 2, 20, 6)
    events = [
        (site_id, base_time + timedelta(day_offset))
        for site_id, _ in SITES
        for day_offset in rng.sample(range(14), 5)
    ]
    events += [
        events[0],
        (events[1][0], events[1][1] + timedelta(microseconds=1)),
        (136, datetime(2024, 2, 23)),
        (141, datetime(2024, 4, 20, 12)),
        (None, base_time),
        (299, base_time),
    ]
    triggers = [(trigger_id, *event) for trigger_id, event in enumerate(events)]
    return triggers + triggers[:3]


def _generate_request(rng, request_id, feed_rows):
    def generate_filter():
        field = rng.choice(DIMENSIONS + ("hotel_id",) * 4)
        operation = rng.choice(["in", "!="])
        operation = "=" if rng.random() < 0.2 else operation
        values = [
            row[field] or ""
            for row in rng.sample(feed_rows, 5 if operation == "in" else 1)
        ]
        value = ",".join(values)
        return {
            "field": field,
            "operation": operation,
            "value": value,
            "or_group": "AND",
        }

    start = START_DATE + timedelta(rng.randrange(20))
    request = {
        "request_id": request_id,
        "site_id": rng.choice([136, 136, 136, 141, 299]),
        "publisher": rng.choice(
            ["other_publishers", "other_publishers", "hpa", "trivago"]
        ),
        "fields": rng.choices(FIELDS, k=3),
        "dimensions": rng.choice([None, [], *[rng.choices(DIMENSIONS, k=3)] * 4]),
        "filters": rng.choice(
            [
                None,
                [],
                [generate_filter()],
                [generate_filter(), generate_filter()],
                [generate_filter(), generate_filter(), generate_filter()],
            ]
        ),
        "start_date": start.isoformat(),
        "end_date": (start + timedelta(rng.randrange(25))).isoformat(),
    }
    faults = [
        {rng.choice(["site_id", "publisher", "fields"]): None},
        {rng.choice(["start_date", "end_date"]): rng.choice(INVALID_DATES)},
        {"end_date": "2023-12-31"},
        {"fields": rng.choice([[], ["Profit"], ["profit", None], ["pos_avg"]])},
        {"dimensions": rng.choice([[None], ["placement "], ["search_type"]])},
        {
            "filters": [
                rng.choice(
                    [
                        None,
                        {
                            **generate_filter(),
                            rng.choice(list(generate_filter())): None,
                        },
                    ]
                )
            ]
        },
        {
            "filters": [
                {
                    **generate_filter(),
                    **rng.choice([{"or_group": "OR"}, {"operation": "like"}]),
                }
            ]
        },
    ]
    return {**request, **rng.choice(faults)} if rng.random() < 0.3 else request


def _generate_response_body(rng, feed_rows):
    column_names = [
        *DIMENSIONS,
        *FIELDS,
        "search_type",
        "true_rank_avg",
        "pos_avg",
        "Profit",
    ]
    headers = rng.sample(column_names, 15) + rng.choice([[], [], ["profit"]])
    non_string_values = [
        True,
        False,
        [1, "a"],
        {"b": 1, "a": None},
        12.5,
        100.0,
        -3,
        10**20,
    ]
    rows = [
        [
            feed_row.get(name) if rng.random() < 0.97 else rng.choice(non_string_values)
            for name in headers
        ]
        + rng.choice([[], [], ["extra"]])
        for feed_row in feed_rows
    ]
    labels = {name: rng.choice([name.title(), 7, None]) for name in headers[:9]}
    labels = rng.choice([labels, labels, None, ["Label"]])
    return json.dumps({"headers": headers, "pretty_headers": labels, "data": rows})


def _generate_responses(rng, feed_rows):
    responses = []
    for _ in range(160):
        start = START_DATE + timedelta(rng.randrange(0, 36, 3))
        request_window = (
            rng.randrange(-2, 50),
            start,
            start + timedelta(rng.choice([-1, 2, 2, 8])),
        )
        base_body = _generate_response_body(
            rng, rng.sample(feed_rows, rng.randrange(6)) * rng.choice([1, 1, 2])
        )
        for _ in range(rng.choice([1, 1, 2, 3])):
            alternate_body = rng.choice(
                [
                    _generate_response_body(rng, feed_rows[:2]),
                    rng.choice(MALFORMED_BODIES),
                ]
            )
            fetched_at = datetime(2024, 3, 1) + timedelta(
                minutes=10 * rng.randrange(40), microseconds=rng.choice([0, 0, 1])
            )
            status = rng.choice([200] * 8 + [399, 400, 503, None])
            body = rng.choice([base_body, base_body, alternate_body])
            responses.append(
                (len(responses), *request_window, fetched_at, status, body)
            )
    responses += rng.sample(responses, 25)
    rng.shuffle(responses)
    return responses


def _random_price(rng):
    edge_cases = [
        None,
        float("nan"),
        float("inf"),
        1e12,
        -2.675,
        999_999_999_999.99,
        1.005,
    ]
    return rng.choice([100.0] * 6 + edge_cases)


def _random_rate(rng):
    return rng.choice([0.0] * 6 + [0.045, -0.005, 100.0, 99.99, None, float("nan")])
