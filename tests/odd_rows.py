"""Synthetic edge-case rows appended to the test tables."""

from datetime import UTC, datetime
from itertools import cycle

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\N{NO-BREAK SPACE}\N{EM SPACE}\r\n\x85",
    "No  description\N{NO-BREAK SPACE}provided.",
    " SHORTSALE. ",
    "shortsale",
    "a unit separator\x1fis not white space, nor is a\N{ZERO WIDTH SPACE}zero width space",
    'Quotes "inside", a backslash \\, a pair \\" and\r\nline\nbreaks,\rplain.',
    "3 bedrooms, 2.25 bath, 2,448 square foot, three-car garage or a 2 car garage, two-story with one story wing.",
    "é4 br, 5 bd and 2.75ba; 12000 sf. Garage for 37. 1.25 stories. Built in 19980, built 1650.",
    "1,234,567 sq. ft. and "
    + "9" * 400
    + " beds, 0 baths, 00012 unit fourplex on 1.5 acre, open-concept",
    "New roof 2015. "
    + "x" * 60
    + " Completion 2031 or 2039, but 2040 is no year, nor is 1799 or _1990.",
    "New construction with an updated plan, " + "y" * 50 + " ready in 2025.",
    "finish" + "🏡" * 38 + " 1987",
    "finish" + "🏡" * 39 + " 1987",
    "1987 " + "🏡" * 38 + "finish",
    "whirlpool, fireplaces, walk-in closets, 𝒜pool, deck𝒜, 🏡patio🏡, _hoa, granite², mountain views",
    "In-ground pools, a lake viewing deck and a mountain view; sold as is.",
    "Buyer to [Redacted Name] verify. Buyer to verify 2.5 acres. Copyright 2024 nobody. Equal housing opportunity",
    "cafe\N{COMBINING ACUTE ACCENT} ﬁreplace ½ bath ٣ beds １２３ 光采好，近公园。",
    "Circa 1890 Century-Old colonial, built in 1890. 1200 sq ft.1300 sf, 900 SQ. FT. Half bath, 2.5 baths, half bath",
    "A word. " * 6000
    + "Only the very end has a fireplace and 7 bedrooms, built in 1911.",
    *[" ".join(["word"] * count) for count in (11, 12, 24, 25, 120, 121)],
]

EDGE_CASE_NUMBERS = [
    "3",
    " +3.0\t",
    "3.",
    ".5",
    "3e0",
    "-0",
    "0",
    "-1",
    "1e999",
    "1e-999",
    "NaN",
    "inf",
    "Infinity",
    "2d",
    "2f",
    "0x10",
    "1,450",
    "1_000",
    "$5",
    "٣",
    ".",
    "e5",
    "",
    "\N{NO-BREAK SPACE}",
    "4\n",
    "1699.9",
    "1700",
    "2035",
    "2035.5",
]

_EDGE_CASE_TYPES = [
    "All",
    None,
    "",
    " Condo ",
    "LAND",
    "missing",
    "UNKNOWN",
    "houseboat",
    "single_family",
]
_NUMBER_FIELDS = (
    "list_price",
    "sqft",
    "stories",
    "beds",
    "baths",
    "garage",
    "year_built",
)
_SOURCE_FIELDS = {"source_dataset": "odd-folder", "source_file": "odd.csv"}
_BASE_LINE_ID = 9_000_000_000

_END_OF_FEBRUARY = datetime(2026, 2, 28, 23, 59, 59, tzinfo=UTC)
_START_OF_MARCH = datetime(2026, 3, 1, tzinfo=UTC)

_LISTINGS = [
    {
        "record_id": record_id,
        "state": state,
        "type": property_type,
        "text": text,
        "list_price": price,
        "beds": beds,
        **_SOURCE_FIELDS,
    }
    for record_id, text, state, property_type, price, beds in zip(
        range(_BASE_LINE_ID, _BASE_LINE_ID + 99),
        EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[3:10],
        cycle(["All", "Oddland"]),
        cycle(_EDGE_CASE_TYPES),
        cycle([250_000.0, None, 1.0, 0.0, 420_000.5]),
        cycle([None, 3.0, None]),
    )
] + [
    {
        "record_id": -1,
        "state": "Lonely",
        "text": "The only listing here has no price.",
        **_SOURCE_FIELDS,
    }
]

_RAW_LISTING_FIELDS = [
    *[
        {"text": text, "type": property_type, "seen_at": _START_OF_MARCH}
        for text, property_type in zip(EDGE_CASE_TEXTS, cycle(_EDGE_CASE_TYPES))
    ],
    *[
        {
            "text": "Numbers.",
            "seen_at": _END_OF_FEBRUARY,
            **dict.fromkeys(_NUMBER_FIELDS, value),
        }
        for value in EDGE_CASE_NUMBERS
    ],
    {"text": "Copied later.", "beds": "3", "seen_at": _END_OF_FEBRUARY},
    {"text": " Copied  later.", "beds": "3.0", "seen_at": None},
    {"text": "Reworded later.", "seen_at": _END_OF_FEBRUARY},
    {"text": "REWORDED later.", "seen_at": _START_OF_MARCH},
    {"text": "Status differs.", "sale_status": "", "seen_at": _START_OF_MARCH},
    {"text": "Status differs.", "sale_status": None, "seen_at": _START_OF_MARCH},
]
_RAW_LISTINGS = [
    {"line_id": _BASE_LINE_ID + offset, **_SOURCE_FIELDS, **fields}
    for offset, fields in enumerate(_RAW_LISTING_FIELDS)
]

EDGE_CASE_ROWS = {
    "listings": _LISTINGS,
    "archived_listings": [
        {**row, "cluster_id": cluster_id}
        for row, cluster_id in zip(_LISTINGS, cycle([70, 71, None]))
    ]
    + [{"record_id": -2, "state": "Lonely", "cluster_id": -5}],
    "raw_listings": _RAW_LISTINGS + _RAW_LISTINGS[6:10] * 2,
    "attribute_guesses": [
        {"record_id": _BASE_LINE_ID, "mode": mode, "target": target, "fold": "fill"}
        | {"structured_guess": structured_guess, "text_guess": text_guess}
        for mode, target, structured_guess, text_guess in [
            ("analysis_safe", "beds", -0.3, 2.5),
            ("analysis_safe", "beds", -0.3, 2.5),
            ("analysis_safe", "baths", 2.25, 2.75),
            ("analysis_safe", "sqft", 1e12, -5.0),
            ("price_model_safe", "beds", None, 2.0),
            ("other_mode", "beds", 1.0, 2.0),
            ("analysis_safe", "pool_size", 1.0, 2.0),
        ]
    ],
    "search_requests": [
        {"request_id": 1001, "query_text": "pool", "top_k": 0},
        {"request_id": 1002, "query_text": "the", "top_k": 1500},
        {"request_id": 1003, "record_id": _BASE_LINE_ID, "query_text": "pool"},
        {"request_id": 1004, "query_text": "a b c"},
    ],
    "amenity_phrases": [
        {"phrase": "", "amenity": "has_nothing", "whole_word": False},
        {"phrase": "Sauna", "amenity": "has_nothing", "whole_word": False},
        {"phrase": "sq. ft.", "amenity": "has_area", "whole_word": True},
        {"phrase": "[redacted", "amenity": "has_redaction", "whole_word": True},
        {"phrase": "mountain", "amenity": "has_mountain", "whole_word": True},
        {"phrase": "lake vie", "amenity": "has_mountain", "whole_word": True},
    ],
    "hint_phrases": [
        {"rule_no": -1, "target": "beds", "phrase": "2.25 ", "token": "hint_first"}
    ],
    "state_info": [
        {"state": "Oddland", "fips": 123},
        {"state": "Lonely", "abbr": "LO"},
    ],
}


def make_listing_rows(texts) -> list[dict]:
    return [
        {"record_id": record_id, "state": "Oddland", "text": text, **_SOURCE_FIELDS}
        for record_id, text in enumerate(texts)
    ]


def make_download_file_row(
    file_id: int, file_name: str, content: bytes, day: int = 1
) -> dict:
    """Build a row for the download_files table."""
    return {
        "file_id": file_id,
        "source_dataset": "odd",
        "source_file": file_name,
        "fetched_at": datetime(2026, 1, day, tzinfo=UTC),
        "file_bytes": content,
    }
