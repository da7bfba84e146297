"""Generate a small dataset in which nearly every row is an edge case.

All data, including the malformed JSON and corrupt lines, is synthetic. Values are sampled from
short lists so that ties, duplicates and exact window boundaries are common, and stream timestamps
are out of order.
"""

import json
from datetime import UTC, datetime, timedelta
from random import Random

START_TIME = datetime(2025, 3, 1, 12, tzinfo=UTC)
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

USER_IDS = [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 5_000_000_001, 2**63 - 1]
RATING_VALUES = [-1.0, 0.5, 2.0, 3.0, 3.25, 3.5, 3.5, 4.0, 4.0, 4.5, 5.0, 10.0]
GENRES = [
    "Drama",
    "drama",
    "Comedy",
    "Comedy ",
    "Action",
    "Émigré",
    "",
    "(no genres listed)",
]
TITLES = [
    "Harbor Lights (1995)",
    "Long Road, The (1999)",
    "Long Road, THE (2015)",
    "Zero Hour (2001)",
    "Café Noir (1984) (2003)",
    "Cafe Noir",
    f"{NO_BREAK_SPACE}Salt Ferry,\tLes (1960){NO_BREAK_SPACE}",
    'A "Quoted", Back\\slash (2006–2007)',
    "100% Wool_Socks (2020)",
    "千の夜 (2001)",
    "Moon 🌙 Rise (0042)",
    "Two\nLines (1977)",
    "x" * 600,
    "",
    None,
    *[f"Reel {number} ({1950 + number})" for number in range(30)],
]
CATALOG_IDS = [*range(len(TITLES) - 1), 6_000_000_001]
MOVIE_IDS = [*CATALOG_IDS, 900, 901]
PAGE_TITLES = [
    "Harbor Lights",
    "HARBOR LIGHTS (FILM) ",
    "The Long Road (2015 film)",
    "Zero Hour (2001 American film)",
    "Zero Hour (2001 French film)",
    "Zero Hour (British film) (film)",
    "Zero Hour (film) (British film)",
    f"Les Salt Ferry{NO_BREAK_SPACE}(film){NO_BREAK_SPACE}",
    " Unknown (Film)\t",
    "unknown (film)",
    "千の夜",
    "Reel 7",
    None,
    7,
]
KEYWORDS = [
    *[
        "ROAD",
        " road\t",
        "z_ro",
        "cafe",
        "CAFÉ",
        "é",
        "e",
        "%",
        "_",
        "%%_",
        "_" * 30,
        "100%",
    ],
    *[
        "\\",
        "k\\s",
        '"',
        "(19",
        ".",
        "[a]",
        "o%o%o",
        "n _ r",
        "🌙",
        "two_lines",
        "x" * 601,
        "夜",
    ],
    *["", NO_BREAK_SPACE, None, "\N{COMBINING ACUTE ACCENT}", "no such movie", "l_s"],
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "ping",
    "{}",
    '{"movieId": 1',
    '{"movieId": 1} and more',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    rng = Random(seed)
    return {
        "movies": _generate_movies(rng),
        "ratings": _generate_ratings(rng),
        "rating_lines": _generate_rating_lines(rng),
        "movie_links": _generate_links(rng),
        "poster_replies": _generate_responses(rng),
        "topic_messages": _generate_messages(rng),
        "feed_lines": _generate_feed_lines(rng),
        "user_factors": _generate_factors(rng, USER_IDS[:1] + USER_IDS[4:]),
        "movie_factors": _generate_factors(rng, MOVIE_IDS[:1] + MOVIE_IDS[5:]),
        "batch_lists": _generate_batch_recommendations(rng),
        "speed_rows": _generate_speed_layer_rows(rng),
        "page_requests": _generate_requests(rng),
    }


def _random_timestamp(rng: Random) -> datetime:
    jitter_micros = rng.choice([0, 0, 0, 1, -1, 999_999, 1_000_000])
    return START_TIME + timedelta(hours=rng.randrange(20), microseconds=jitter_micros)


def _random_user_id(rng: Random) -> int:
    return 0 if rng.random() < 1 / 3 else rng.choice(USER_IDS)


def _random_movie_id(rng: Random) -> int:
    return 0 if rng.random() < 1 / 5 else rng.choice(MOVIE_IDS)


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.05 else value


def _to_maybe_corrupt_json(rng: Random, fields: dict) -> str:
    """Serialize the fields to JSON, occasionally dropping one or giving it the wrong type."""
    if rng.random() < 0.2:
        corrupt_key = rng.choice(list(fields))
        corrupt_value = rng.choice([None, "7", 4.0, True, [1], {corrupt_key: 1}, ...])
        fields = {
            k: v
            for k, v in (fields | {corrupt_key: corrupt_value}).items()
            if v is not ...
        }
    return json.dumps(fields)


def _generate_movies(rng: Random) -> list[tuple]:
    return [
        (
            movie_id,
            title,
            _maybe_null(rng, "|".join(rng.choices(GENRES, k=rng.randrange(1, 5)))),
            rng.choice([None, None, "", f"https://img.example/held/{movie_id}.jpg"]),
        )
        for movie_id, title in zip(CATALOG_IDS, TITLES)
    ]


def _generate_ratings(rng: Random) -> list[tuple]:
    timestamps = [
        -1,
        0,
        1_577_836_799,
        1_577_836_800,
        1_700_000_000,
        253_402_300_799,
        253_402_300_800,
    ]
    random_ratings = [
        (_random_user_id(rng), _random_movie_id(rng), rng.choice(RATING_VALUES))
        for _ in range(300)
    ]
    rows = [
        tuple(_maybe_null(rng, value) for value in (*row, rng.choice(timestamps)))
        for row in random_ratings
    ]
    for movie_id, count in [(0, 2500), (1, 1000), (3, 1200), (6, 990), (900, 1100)]:
        rows += [
            (
                _random_user_id(rng),
                movie_id,
                rng.choice(RATING_VALUES),
                rng.choice(timestamps[2:5]),
            )
            for _ in range(count)
        ]
    return rows


def _generate_rating_lines(rng: Random) -> list[tuple]:
    lines = [None, "", "userId,movieId,rating,timestamp", '"1","2","3.5",""']
    lines += ["1,2,3.,4", "1,2,.5,4"]
    lines += [
        "1,2,3",
        "1,2,3,4,5",
        " 1,2,3,4",
        '"1,2",3,4',
        '""1"",2,3,4',
        "-1,2,3,4",
        "1,2,3,4\n",
    ]
    lines += [
        "1" * 19 + ",2,3,4",
        "1" * 18 + ",002,-0.5,",
        "١,2,3,4",
        "1,2,1e1,4",
        "1,2,,4",
    ]
    timestamps = ["", 0, 1_700_000_000, 253_402_300_800]
    lines += [
        f"{rng.randrange(12)},{_random_movie_id(rng)},{rng.choice(RATING_VALUES)},{rng.choice(timestamps)}"
        for _ in range(150)
    ]
    return [
        (index, f"part_{index // 100}.csv", line) for index, line in enumerate(lines)
    ]


def _generate_links(rng: Random) -> list[tuple]:
    templates = ["{}", "{}", "{}", "\t{} ", NO_BREAK_SPACE, ""]
    external_ids = [
        _maybe_null(rng, rng.choice(templates).format(rng.randrange(30)))
        for _ in range(90)
    ]
    return [
        (index, rng.choice(MOVIE_IDS), "0001", external_id)
        for index, external_id in enumerate(external_ids)
    ]


def _generate_responses(rng: Random) -> list[tuple]:
    bodies = ['{"poster_path": "/a.jpg"}', '{"poster_path": "/é.jpg"}'] * 4
    bodies += [
        '{"poster_path": ""}',
        '{"poster_path": 3}',
        '{"x": {"poster_path": "/n"}}',
        *MALFORMED_PAYLOADS,
    ]
    statuses = [200, 200, 200, 200, 404, 429, 429, 500, None]
    return [
        (
            index,
            str(rng.randrange(28)),
            rng.choice(statuses),
            rng.choice([None, 0, 4]),
            body,
        )
        for index, body in enumerate(rng.choices(bodies, k=90))
    ]


def _generate_messages(rng: Random) -> list[tuple]:
    messages = []
    for _ in range(500):
        sent_at = int(_random_timestamp(rng).timestamp())
        rating_event = {
            "userId": _random_user_id(rng),
            "movieId": _random_movie_id(rng),
            "rating": rng.choice(RATING_VALUES),
        }
        type_fields = rng.choice(
            [
                {"event_type": "trending"},
                {"event_type": "rating", "source": "wikipedia"},
            ]
        )
        trending_event = {
            "movieId": _random_movie_id(rng),
            "title": rng.choice(TITLES[:12]),
            "timestamp": sent_at,
            **type_fields,
        }
        new_message = (
            rng.choice([None, "", "k"]),
            _to_maybe_corrupt_json(rng, rng.choice([rating_event, trending_event])),
        )
        malformed_message = (rng.choice([None, ""]), rng.choice(MALFORMED_PAYLOADS))
        messages.append(
            rng.choices(
                [
                    new_message,
                    malformed_message,
                    rng.choice(messages[:8] or [new_message]),
                ],
                [7, 1, 2],
            )[0]
        )
    return [
        (index * 7, _random_timestamp(rng), *message)
        for index, message in enumerate(messages)
    ]


def _generate_feed_lines(rng: Random) -> list[tuple]:
    lines = []
    for _ in range(300):
        record = {
            "wiki": rng.choice(["enwiki"] * 6 + ["dewiki", "ENWIKI"]),
            "namespace": rng.choice([0] * 6 + [1]),
            "type": rng.choice(["edit", "edit", "new", "log"]),
            "title": rng.choice(PAGE_TITLES),
            "user": rng.choice(["Editor1", "Editor2", "Bot"]),
        }
        payload = (
            rng.choice(MALFORMED_PAYLOADS)
            if rng.random() < 0.1
            else _to_maybe_corrupt_json(rng, record)
        )
        template = rng.choice(
            ["data: {}"] * 6
            + ["data:{}", f"{NO_BREAK_SPACE}data:\t{{}}\r", "DATA: {}", "{}"]
        )
        lines.append(_maybe_null(rng, template.format(payload)))
    return [
        (index * 3, _random_timestamp(rng), line) for index, line in enumerate(lines)
    ]


def _generate_factors(rng: Random, ids: list[int]) -> list[tuple]:
    vectors = [[rng.randrange(6) / 4 for _ in range(3)] for _ in ids]
    vectors[1], vectors[2] = [0.0] * 3, vectors[3]
    return list(zip(ids, vectors))


def _generate_batch_recommendations(rng: Random) -> list[tuple]:
    valid_rows = [
        (1, rank, CATALOG_IDS[rank], 5 - rank // 2 / 10, START_TIME)
        for rank in range(1, 21)
    ]
    ranks_by_user = {
        0: range(1, 31),
        2: range(1, 4),
        3: range(2, 60, 2),
        4: [25],
        USER_IDS[-1]: [-1, 0, 9000],
    }
    ages = [timedelta(0)] * 9 + [timedelta(days=1), timedelta(days=1, microseconds=1)]
    scores = [None, float("nan"), *RATING_VALUES]

    def generate_entry() -> tuple:
        return (
            _random_movie_id(rng),
            rng.choice(scores),
            _maybe_null(rng, START_TIME - rng.choice(ages)),
        )

    return valid_rows + [
        (user_id, rank, *generate_entry())
        for user_id, ranks in ranks_by_user.items()
        for rank in ranks
    ]


def _generate_speed_layer_rows(rng: Random) -> list[tuple]:
    def generate_cells(length: int) -> list[dict]:
        names = [f"rec:{index}" for index in range(length)]
        names += [
            "rec:02",
            "rec:" + "9" * 25,
            "rec:updated_at",
            "rec:",
            "rec:-1",
            "meta:0",
        ]
        rng.shuffle(names)
        return [{"name": name, "content": generate_content()} for name in names]

    def generate_content() -> str | None:
        entry = {
            "movie_id": _random_movie_id(rng),
            "title": rng.choice(TITLES[:12]),
            "score": rng.choice(RATING_VALUES),
        }
        return (
            rng.choice(MALFORMED_PAYLOADS)
            if rng.random() < 0.15
            else _to_maybe_corrupt_json(rng, entry)
        )

    lengths = {
        "0": 30,
        "2": 3,
        "5": 4,
        "77": 25,
        "007": 2,
        "-3": 2,
        "9" * 20: 2,
        "__TRENDING__": 55,
    }
    return [
        ("1", []),
        *[(key, generate_cells(length)) for key, length in lengths.items()],
    ]


def _generate_requests(rng: Random) -> list[tuple]:
    routes = ["/recommend", "/api/recommend", "/"]
    requests = [
        (rng.choice(routes), _maybe_null(rng, _random_user_id(rng)), "road")
        for _ in range(120)
    ]
    requests += [("/search", None, keyword) for keyword in KEYWORDS]
    rows = [
        (index, _random_timestamp(rng), *request)
        for index, request in enumerate(requests)
    ]
    return rows + rng.sample(rows, 20)
