"""Generate small input tables made up almost entirely of edge-case values.

All data, including the malformed JSON, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from platerank.scoring.staging import PRICE_LEVELS
from platerank.serving.choices import CATEGORIES
from platerank.sources.schemas import ARRAY_FIELDS, TRACKED_FIELDS
from tests.support import make_observation, place, make_response, weekly_run_ts

# Includes IDs that differ only in case or whitespace, and two that sort differently in UTF-16.
IDS = ["p", "P", "p ", "～", "\U0001f600", "o'brien", *(f"p{i}" for i in range(50))]
LABELS = [
    "North",
    "North",
    "North",
    "NORTH",
    "North ",
    "Époque",
    "ÉPOQUE",
    "",
    "\U0001f600",
]

HOURS = [
    "Monday: 11:30 AM – 2:30 PM, 5:00 – 10:00 PM",
    "Monday: 12:00 – 3:00 PM",
    "Sunday: 10:00 PM - 2:00 AM",
    "Saturday: 12:00 AM - 12:00 AM",
    "\tFriday: Open 24 hours\xa0\n",
    "Friday: Open 24 hours, 1:00 - 2:00 PM",
    "Tuesday: 9:10 - 9:50 AM",
    "Tuesday: 13:00 PM - 2:00 PM",
    "Tuesday: 9:00 AM - 5:00 PM, later",
    "monday: 9:00 AM - 5:00 PM",
    "Thursday: Closed",
    "Wed  9-5",
    "Wed \t: late: ask",
    ": early",
    " Monday: ",
    "",
]

VALUES = {
    "name": [
        "Café Luz",
        "CAFÉ  LUZ!",
        "Cafe Luz",
        'The "Q"\\\n',
        "食堂 🌱",
        "!!",
        " ",
        "",
        None,
    ],
    "rating": [1.0, 3.6, 4.0, 4.005, 4.1, 4.1, 4.2, 4.2525, 4.5, 5.0, None],
    "review_count": [0, 1, 29, 30, 99, 99, 320, 999, 9999, 10**15, None],
    "price_level": [
        *PRICE_LEVELS,
        "PRICE_LEVEL_FREE",
        "price_level_moderate",
        "",
        None,
    ],
    "website": ["https://a.example/?q='1'", "", None],
    "photo_url": ["places/a/photos/1", "places/a/photos/2", " ", "", None],
    "address": ["1 Main St", "1 MAIN ST.", "", None],
    "types": [
        ["cafe", "food"],
        ["food", "cafe", "cafe"],
        ["hamburger_restaurant", "bar", "food"],
        ["CAFÉ", "100\\", "a%b"],
        ["sushi"],
        [""],
        [],
        None,
    ],
    "hours": [HOURS[:3], HOURS[2:8], HOURS[6:], HOURS[:1] * 2, [], None],
}

# Cluster points around (0, 0), the default for missing coordinates, the antimeridian and the pole.
CENTRES = [(0.0, 0.0), (10.0, 179.9999), (89.9995, 0.0)]

BAD_ARRAYS = [
    '["a"',
    '["a"] x',
    '["a"]["b"]',
    "['a']",
    '["a", 1]',
    "[null]",
    "{}",
    "Open",
    "",
]
BAD_OBJECTS = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    '{"rating": 4',
    '{"rating": 4} x',
    "{}{}",
]
EDGE_CASE_BODIES = [
    *BAD_OBJECTS,
    " ",
    "{}",
    "<html></html>",
    '[{"places": []}]',
    '{"places": null}',
    '{"places": "none"}',
    '{"places": "[]"}',
    '{"places": {"id": "p"}}',
    '{"Places": [{"id": "p"}]}',
    '{"places": [{"id": "p"}]}}',
    "{'places': [{'id': 'p'}]}",
    '{"places": [7, {"id": "p", "photos": [null], "location": null}, [], {"id": ""}, {}]}',
]

# Timestamps at and just before each cutoff, at a month boundary, in a DST gap, and late.
TIMES = [
    *(
        datetime.fromisoformat(cutoff) - timedelta(microseconds=offset_us)
        for cutoff in (
            "2024-01-09",
            "2024-01-09 12:00",
            "2024-06-01",
            "2024-06-07",
            "2024-06-28",
        )
        for offset_us in (0, 1)
    ),
    datetime(2023, 7, 9),
    datetime(2024, 1, 31, 8),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 8, 23, 59),
    None,
]


def generate_edge_case_tables(seed=0):
    """Return rows for all ten input tables, keyed by table name."""
    rng = random.Random(seed)
    places = [
        place(i, **_random_values(rng), ingested_at=rng.choice(TIMES[:-1]))
        for i in IDS[:48]
    ]
    state = [
        {
            **(row if rng.random() < 0.7 else _mutate_row(rng, row)),
            "hash": "x",
            "last_seen": weekly_run_ts(9),
        }
        for row in [*places[4:], place("gone", **_random_values(rng))]
    ]
    tables = {
        "search_areas": [(7 - 3 * i, rng.choice(LABELS)) for i in range(5)],
        "search_types": [(5, "bar"), (-1, "restaurant"), (2, "bar")],
        "cuisine_terms": [
            (term,) for term in ("cafe", "Café", "BURGER", "s_shi", "\\", "a%d", "")
        ],
        "raw_restaurants": places,
        "raw_restaurant_photos": [
            (i, "places/a/photos/1", weekly_run_ts(9)) for i in rng.sample(IDS, 30)
        ],
        "restaurant_hashes": state,
    }
    tables_allowing_duplicates = {
        "search_responses": _random_responses(rng),
        "place_snapshots": _random_observations(rng, state),
        "cdc_events": [_random_event(rng, i) for i in range(400)],
        "recommendation_requests": [_random_request(rng, i) for i in range(300)],
    }
    for name, rows in tables_allowing_duplicates.items():
        tables[name] = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(tables[name])
    return tables


def _random_values(rng):
    lat, lng = rng.choice(CENTRES)
    if rng.random() < 0.8:
        lat = min(lat + rng.gauss(0, 0.001), 90)
        lng = (lng + rng.gauss(180, 0.001)) % 360 - 180
    return {
        **{name: rng.choice(options) for name, options in VALUES.items()},
        "lat": None if rng.random() < 0.05 else lat,
        "lng": None if rng.random() < 0.05 else lng,
        "neighborhood": rng.choice([*LABELS, None]),
    }


def _mutate_row(rng, row):
    name, value = rng.choice(list(_random_values(rng).items()))
    return {**row, name: value}


def _random_json_encoding(rng, value):
    return json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _random_result(rng):
    values = _random_values(rng)
    result = {
        "displayName": {"text": values["name"], "languageCode": "en"},
        "rating": values["rating"],
        "userRatingCount": values["review_count"],
        "priceLevel": values["price_level"],
        "formattedAddress": values["address"],
        "types": values["types"],
        "location": {"latitude": values["lat"], "longitude": values["lng"]},
        "regularOpeningHours": {"weekdayDescriptions": values["hours"]},
        "photos": [{"name": values["photo_url"]}, {"name": "second"}][
            : rng.randrange(3)
        ],
        "websiteUri": values["website"],
    }
    sampled_fields = {
        name: value for name, value in result.items() if rng.random() < 0.85
    }
    return (
        {"id": rng.choice([*IDS, "", None]), **sampled_fields}
        if rng.random() < 0.95
        else None
    )


def _random_responses(rng):
    sizes = [0, 19, 20, 21, *(rng.randrange(1, 4) for _ in range(30))]
    bodies = [
        _random_json_encoding(
            rng, {"places": [_random_result(rng) for _ in range(size)]}
        )
        for size in sizes
    ]
    return [
        make_response(
            response_id,
            run=rng.randrange(3),
            request_seq=rng.randrange(8),
            body=body,
            error=rng.choice(["timeout", ""]) if response_id % 13 == 12 else None,
            neighborhood=rng.choice([*LABELS, f"Area {response_id}"]),
            included_type=rng.choice(["bar", "Bar", "restaurant"]),
            received_at=rng.choice(TIMES[:-1]),
        )
        for response_id, body in enumerate(bodies + EDGE_CASE_BODIES)
    ]


def _random_observations(rng, state):
    latest_by_id = {row["place_id"]: row for row in state}
    rows = []
    for run in (3, 4, 5, 7, 8, 9, 10, 12):
        for place_id in rng.choices(IDS[::2], k=30):
            values = latest_by_id.get(place_id) or _random_values(rng)
            latest_by_id[place_id] = values = (
                _mutate_row(rng, values) if rng.random() < 0.6 else values
            )
            fields = {name: values[name] for name in (*TRACKED_FIELDS, "lat", "lng")}
            for name in ARRAY_FIELDS:
                is_malformed = rng.random() < 0.1
                fields[name] = (
                    rng.choice(BAD_ARRAYS)
                    if is_malformed
                    else _random_json_encoding(rng, fields[name])
                )
            observation_id = rng.randrange(10**12)
            neighborhood = values["neighborhood"] or ""
            rows.append(
                make_observation(
                    observation_id, run, place_id, neighborhood=neighborhood, **fields
                )
            )
    return rows


def _image(rng):
    if rng.random() < 0.15:
        return rng.choice(BAD_OBJECTS)
    values = _random_values(rng)
    image = {name: values[name] for name in rng.sample(TRACKED_FIELDS, 8)}
    if rng.random() < 0.3:
        image["rating"] = rng.choice([4, "4.1", "NaN", "4d", "", True, [4]])
        image["review_count"] = rng.choice([12.5, "12.49", 30.0, "many"])
    if rng.random() < 0.2:
        image = {"earlier": {"rating": 2.0}, "Rating": 3.0, **image}
    text = _random_json_encoding(rng, image)
    return (
        text.replace('"rating": 4', '"r\\u0061ting": 4') if rng.random() < 0.1 else text
    )


def _random_event(rng, index):
    return {
        "event_id": f"{rng.choice(IDS[:5])}{index}",
        "place_id": rng.choice([*IDS, *["p"] * 25, "unknown", None]),
        "change_type": rng.choice(
            [*["UPDATE"] * 12, *["INSERT"] * 4, "update", "DELETE", None]
        ),
        "old_value": _image(rng),
        "new_value": _image(rng),
        "detected_at": rng.choice(TIMES),
    }


def _random_request(rng, request_id):
    def choose_or_blank(*options):
        return rng.choice(options) if rng.random() < 0.45 else rng.choice([None, ""])

    return {
        "request_id": request_id,
        "requested_at": weekly_run_ts(0) + timedelta(seconds=request_id),
        "category": choose_or_blank(
            *(category.name for category in CATEGORIES), "new_spots"
        ),
        "neighborhood": choose_or_blank(*LABELS, "nowhere", "n%"),
        "cuisine": choose_or_blank(
            "CAFE", "café", "s_shi", "%", "_", "0\\", '","', "(a.*", "'", " bar"
        ),
        "price": choose_or_blank(
            "1", "2", "002", "0", "-1", "2.0", " 2", "2\n", "٢", "9" * 50
        ),
        "row_limit": rng.choice([None, -1, 0, 1, 3, 3, 5, 2**31 - 1]),
    }
