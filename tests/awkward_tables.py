"""Small random input tables, sampled from small pools of values so that edge cases co-occur.

All data is synthetic, and the malformed JSON and CSV text is intentional.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from hustings import schemas
from hustings.schemas import Table
from tests.rows import ad, label, page, poll

FUNDERS = [
    *[None] * 3,
    *["Oak Trust"] * 4,
    "",
    "oak trust",
    "Oak Trust ",
    "Oak Trust Ltd",
    "Oak Trvst",
    "Élm Café",
    "Elm Cafe",
    "ｅｌｍ ｃａｆｅ",
    '"Ash", North\\South',
    "\U0001d518nion",
    "None",
    "Friends of the long and winding road that leads to the old polling station",
    "Friends of the long and winding road that leads to the ol polling stations",
]
BODIES = [
    None,
    "",
    "None",
    " Vote for better schools ",
    "Vote for better schools",
    "vote for better schools, 4 better buses!",
    'Say "no",\r\nto cuts\rand\nto \\ waste \\',
    "Głos każdego 社区 👉 sąsiada się liczy",
    *(f"We will fund {thing} for every town" for thing in "abcdefghijkl"),
]
CAPTIONS = [
    None,
    "",
    " HTTPS://WWW.Oak.example/act?x=1 ",
    "oak.example:8080",
    "www.example",
    "http://https://elm.example",
    "news.oak.example#top",
    "oak..example",
    "oak.example\n",
    "Add your name",
]
DAYS = [
    "08-20",
    "08-24",
    "08-25",
    "08-31",
    "09-02",
    "11-02",
    "11-30",
    "12-03",
    "12-12",
    "12-13",
]
BOUNDS = [None, 0, 99, 100, 700, 4999, 5000, 10000]
CURRENCIES = [*["GBP"] * 5, "USD", "USD", "EUR", "XTS", "gbp", None]
PARTIES = [None, None, "labour", "green", "green", "Labour", ""]
STANCES = [None, "leave", "remain", "remain "]
TERMS = ["vote", "Vote", "schools", "clean air", ""]
SHARES = [0.0, 0.05, 0.1, 0.45, 0.9, 1.0]
AD_IDS = [*range(1, 120), 2**63 - 1]
STORED_POLLS = range(28, 36)
LANDED_POLLS = range(36, 43)


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate edge-case rows for all input tables, respecting key and not-null constraints."""
    rng = Random(seed)
    ads = [_random_ad(rng, ad_id) for ad_id in AD_IDS if rng.random() < 0.85]
    regions = _random_audiences(rng, region=["Wales", "England", "wales"])
    demographics = _random_audiences(
        rng, age=["18-24", "65+"], gender=["female", "male", "unknown"]
    )
    return {
        schemas.ADS: ads,
        schemas.PUBLISHED_ADS: _random_published_ads(rng, ads),
        schemas.AD_REGIONS: regions,
        schemas.AD_DEMOGRAPHICS: demographics,
        schemas.AD_KEYWORDS: [
            {"ad_id": ad_id, "keyword": term, **_random_write_metadata(rng)}
            for ad_id in AD_IDS
            for term in rng.sample(TERMS, rng.choice([0, 1, 1, 2, 3]))
        ],
        schemas.SIGHTING_LOG: [
            {"batch_id": rng.choice([27, *STORED_POLLS]), "ad_id": rng.choice(AD_IDS)}
            for _ in range(700)
        ],
        schemas.POLL_BATCHES: _random_polls(rng),
        schemas.ARCHIVE_PAGES: _random_pages(rng, ads, regions, demographics),
        schemas.EXCHANGE_RATES: _random_rates(rng),
        schemas.RATE_RESPONSES: _random_rate_responses(rng),
        schemas.FUNDER_AFFILIATIONS: [
            label(rng.choice(FUNDERS), rng.choice(PARTIES), rng.choice(STANCES))
            for _ in range(14)
        ],
        schemas.LABEL_SHEET: _random_label_sheet(rng),
        schemas.PLATFORM_DOWNLOADS: _random_downloads(rng),
    }


def _random_timestamp(rng: Random, null_probability: float) -> datetime | None:
    time_of_day = rng.choice(["00:00:00", "23:59:59.999999"])
    timestamp = datetime.fromisoformat(f"2019-{rng.choice(DAYS)}T{time_of_day}")
    return None if rng.random() < null_probability else timestamp


def _random_write_metadata(rng: Random) -> dict:
    return {"batch_id": rng.choice(STORED_POLLS), "uploaded": rng.random() < 0.6}


def _random_ad(rng: Random, ad_id: int) -> dict:
    return ad(
        ad_id,
        creation_time=_random_timestamp(rng, 0.1),
        creative_body=rng.choice(BODIES),
        creative_link_caption=rng.choice(CAPTIONS),
        creative_link_description=rng.choice([None, None, ""]),
        creative_link_title=rng.choice([None, "Join", "null"]),
        delivery_start_time=_random_timestamp(rng, 0.05),
        delivery_stop_time=_random_timestamp(rng, 0.5),
        currency=rng.choice(CURRENCIES),
        page_id=rng.choice(
            [None, "9", "10", *map(str, range(100, 160, 1 + ad_id % 9))]
        ),
        page_name=rng.choice([None, "Oak", "Elm", ""]),
        funding_entity=rng.choice(FUNDERS),
        **{name: rng.choice(BOUNDS) for name in schemas.BOUNDS},
        capture_date_time=_random_timestamp(rng, 0),
        active=rng.choice([True, True, None, False]),
        became_inactive=_random_timestamp(rng, 0.3),
        **_random_write_metadata(rng),
    )


def _random_published_ads(rng: Random, ads: list[dict]) -> list[dict]:
    rows_by_key = {}
    for row in [*ads, *(_random_ad(rng, rng.choice(AD_IDS)) for _ in range(50))]:
        overrides = rng.choice(
            [{}, {}, {"batch_id": 27}, {"active": None}, {"batch_id": 36}]
        )
        if rng.random() < 0.9:
            published_row = row | overrides
            rows_by_key[published_row["id"], published_row["batch_id"]] = published_row
    rows = list(rows_by_key.values())
    return rows + rng.choices(rows, k=20)


def _random_audiences(rng: Random, **dimensions: list[str]) -> list[dict]:
    return [
        {
            "ad_id": ad_id,
            "list_pos": position,
            **{name: rng.choice(values) for name, values in dimensions.items()},
            "percentage": rng.choice(SHARES),
            **_random_write_metadata(rng),
        }
        for ad_id in AD_IDS
        for position in range(rng.choice([0, 1, 2, 4]))
    ]


def _random_polls(rng: Random) -> list[dict]:
    overrides = [
        *[{}] * 6,
        {"end_time": None},
        {"active_only": False},
        {"search_terms": None},
        {"search_terms": ["vote", "vote", None, "schools", "clean air"]},
    ]
    missing_id = rng.choice(LANDED_POLLS)
    ids = (
        batch_id
        for batch_id in [*STORED_POLLS, *LANDED_POLLS, 43]
        if batch_id != missing_id
    )
    return [poll(batch_id, **rng.choice(overrides)) for batch_id in ids]


def _to_archive_entry(row: dict, regions: list[dict], demographics: list[dict]) -> dict:
    """Convert a stored ad to the entry the archive would return if the ad were unchanged."""

    def build_distribution(rows: list[dict], *fields: str) -> list[dict]:
        ad_shares = (share for share in rows if share["ad_id"] == row["id"])
        return [{field: str(share[field]) for field in fields} for share in ad_shares]

    time_cols = ("creation_time", "delivery_start_time", "delivery_stop_time")
    return {
        "ad_snapshot_url": f"https://archive.example/?id={row['id']}&view=full",
        **{f"ad_{name}": row[name] for name in schemas.CREATIVE},
        **{
            f"ad_{name}": f"{row[name]:%Y-%m-%dT%H:%M:%S}+0100"
            for name in time_cols
            if row[name]
        },
        **{
            name: row[name]
            for name in ("currency", "page_id", "page_name", "funding_entity")
        },
        **{
            name: {
                "lower_bound": row[f"{name}_lower"],
                "upper_bound": row[f"{name}_upper"],
            }
            for name in ("spend", "impressions")
        },
        "region_distribution": build_distribution(regions, "region", "percentage"),
        "demographic_distribution": build_distribution(
            demographics, "age", "gender", "percentage"
        ),
    }


def _mutate_entry(rng: Random, entry: dict) -> dict | int | None:
    invalid_regions = [
        {"region": "Wales"},
        {"region": "Wales", "percentage": "NaN"},
        None,
        "Wales",
    ]
    mutations = [
        *[{}] * 12,
        {"ad_delivery_stop_time": "2019-12-05T00:30:00-0500"},
        {"ad_delivery_start_time": "2019-02-30T10:00:00+0000"},
        {"spend": {"lower_bound": "5000", "upper_bound": ">5k"}},
        {"spend": "unknown"},
        {"impressions": {"lower_bound": 1.5, "upper_bound": "99999999999999999999"}},
        {"funding_entity": rng.choice([*FUNDERS, "Newcomer"])},
        {"page_name": "Renamed", "page_id": 9},
        {"region_distribution": entry["region_distribution"][::-1]},
        {"region_distribution": [*invalid_regions, *entry["region_distribution"]]},
        {"demographic_distribution": None},
        {"publisher_platforms": rng.choice([[], ["CHAT", "CHAT"], ["feed"], [None]])},
        {
            "ad_snapshot_url": rng.choice(
                ["?id=5", "?page_id=7&id=5&", f"?id={2**63}&", None]
            )
        },
    ]
    return (
        rng.choice([None, 5]) if rng.random() < 0.02 else entry | rng.choice(mutations)
    )


def _random_pages(
    rng: Random, ads: list[dict], regions: list[dict], demographics: list[dict]
) -> list[dict]:
    extra_ads = [_random_ad(rng, ad_id) for ad_id in rng.sample(AD_IDS, 25)]
    entries = [
        _to_archive_entry(row, regions, demographics) for row in [*ads[::2], *extra_ads]
    ]
    edge_case_bodies = [
        None,
        "",
        "<html>Bad gateway</html>",
        "[]",
        "{}",
        '{"data": {}}',
        '{"data": []} and more',
        '{"error": "busy"}',
        json.dumps({"data": entries[:2]})[:-1],
        {"error": {"message": "Slow down"}, "data": entries[:1]},
        {
            "error": None,
            "data": entries[:1],
            "paging": {"next": "https://archive.example/2"},
        },
    ]
    pages = []
    for batch_id in LANDED_POLLS:
        fault_rate = rng.choice([0, 0, 0.4])
        for number in range(0, 100_000, 9_001):
            sampled_entries = [
                entries[0],
                *rng.choices(entries, k=rng.choice([0, 3, 9])),
            ]
            data = [_mutate_entry(rng, entry) for entry in sampled_entries]
            body = rng.choice(edge_case_bodies) if rng.random() < fault_rate else data
            request = rng.choice([{}, {}, {}, {"country": "IE"}, {"ad_status": "ALL"}])
            term = rng.choice(["vote", *TERMS])
            crawl = {
                "search_term": term,
                "crawl_id": TERMS.index(term) * 2 + number % 2,
            }
            pages.append(page(batch_id, number, body, **crawl, **request))
    pages += rng.choices(pages, k=12)
    rng.shuffle(pages)
    return pages


def _random_rates(rng: Random) -> list[dict]:
    return [
        {
            "currency": currency,
            "rate_date": date(2019, 8, 28) + timedelta(days=offset),
            "gbp_value": rng.choice([1.0, 1.25, 1.25, 2.0, 0.0, -1.0]),
        }
        for currency in ("GBP", "USD", "EUR")
        for offset in range(100)
        if rng.random() < 0.7
    ]


def _random_rate_responses(rng: Random) -> list[dict]:
    values = [1.5, "1.75", 2, 0, -1, None, "n/a", "Infinity", True, {"bid": 1}]
    days = [
        "2019-11-29",
        "2019-11-30",
        "2019-12-03",
        "2019-12-05",
        "2019-12-06",
        "soon",
    ]

    def random_rates_json() -> str:
        rates = {
            day: {code: rng.choice(values) for code in ("USD", "usd")} for day in days
        }
        return json.dumps({"rates": rates | {"2019-12-04": rng.choice([None, 3, []])}})

    bodies = [None, "", '{"error": "quota"}', '{"rates": []}', random_rates_json()[:-1]]
    bodies += [random_rates_json() for _ in range(5)]
    rows = [
        {
            "fetch_id": index,
            "fetched_at": datetime(2019, 12, 5, index % 2 * 23),
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]
    return rows + rows[-2:]


def _random_label_sheet(rng: Random) -> list[dict]:
    def quote_field(field: str | None) -> str:
        return '"' + (field or "").replace('"', '""') + '"'

    lines = [
        "1,Looks like data,green,leave",
        "",
        "7,Too short,green",
        '7,"Unclosed,green,leave',
        '7,Stray " quote,green,leave',
        '7,"After"wards,green,leave',
        '7,Bad note,green,leave,"unclosed',
        '7,"Two\nlines",snp,,"a ""note"", too"',
        "7,Back\\slash\\,,neutral,,,",
        ",,,",
    ]
    for _ in range(16):
        party = rng.choice(PARTIES) or ""
        stance = rng.choice(STANCES)
        lines.append(
            f"12,{quote_field(rng.choice(FUNDERS))},{party},{quote_field(stance)}"
        )
    return [
        {"line_no": 3 + 2 * index, "line": line} for index, line in enumerate(lines)
    ][::-1]


def _random_downloads(rng: Random) -> list[dict]:
    def random_field(*values: str) -> str:
        return rng.choice([*values[:2] * 8, *values])

    def random_line(platform: str) -> str:
        record_id = random_field("a", "b", "")
        currency = random_field("GBP", "USD", "XTS", "")
        advertiser = random_field(
            "OAK TRUST", '"Two\nlines, ""too"""', "", '"Unclosed', 'Stray"'
        )
        spend = random_field("12", "0.50", "-1", "1.", " 1", "1e3", "")
        if platform == "search":
            week = random_field(
                "2019-11-24", "2019-12-08", "2019-02-30", "2019-1-05", "24/11/2019", ""
            )
            return ",".join([record_id, advertiser, week, currency, spend])
        days = (
            "24/11/2019",
            "04/12/2019",
            "01/01/2020",
            "31/11/2019",
            "4/12/2019",
            "",
            "",
        )
        impressions = random_field("1000", "", "1.5", "9" * 20)
        return ",".join(
            [
                record_id,
                currency,
                spend,
                impressions,
                random_field(*days),
                random_field(*days),
                advertiser,
            ]
        )

    platforms = rng.choices(["search", "video", "Video"], [8, 8, 1], k=90)
    return [
        {
            "line_no": 3 * index,
            "platform": platform,
            "downloaded_on": date(2019, 12, rng.choice([3, 10])),
            "line": random_field(
                random_line(platform), random_line(platform) + ",a note", "a,short", ""
            ),
        }
        for index, platform in enumerate(platforms)
    ]
