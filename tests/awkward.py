"""Generate a small snapshot of edge cases. All data is synthetic, and much of it is intentionally malformed."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from newsweir.sources import schemas

THEMES = [
    "MINING_COPPER",
    "GENERAL_OFFICIAL",
    "NATURE_WATER",
    "GENERAL_CRISIS",
    "NATURE_GLACIER",
    "nature_water",
    "X",
]
ORGANIZATIONS = [
    "Minera Torvalque",
    "MINERA TORVALQUE",
    " Minera \t Torvalque",
    "Minera Torvalqe",
    "Banco Zelmirano",
]
ORGANIZATIONS += [
    "Fundación Sol",
    "Fundación Sol",
    "Fundacion Sol",
    "澜朔岚矿业",
    "𝟚 Norte",
    "Ａ Norte",
    " ",
]
PERSONS = [
    "Ilvarax Quenzor",
    "ilvarax quenzor",
    "Minera Torvalque",
    "Ñato Peña",
    "Nato Pena",
]
OUTLETS = ["diarioquelmar.cl.example"] * 4 + [
    "a.club.example",
    "b.CL.example",
    "c.example",
    "cl.example",
    "d.cl",
]
OUTLETS += ["", None]
DAYS = [
    "2015-01-31",
    "2015-02-01",
    "2017-10-15",
    "2018-12-31",
    "2019-01-01",
    "2019-12-31",
    "2020-01-01",
    "2020-04-01",
]
DAYS += [
    "2020-05-01",
    "2020-05-20",
    "2020-06-03",
    "2020-06-09",
    "2020-06-10",
    "2020-06-17",
    "2020-06-18",
    "2020-07-01",
]
BAD_DATES = [
    "",
    "20190230101500",
    "20200101240000",
    "20200101235960",
    "00000101000000",
    " 20200101000000",
    "2020010",
]
TONES = [
    "-1.5,2,3",
    "0",
    " 2.50 ,1",
    "+.5e1",
    "1e20",
    "NaN",
    "1.5f,2",
    "",
    ",3",
    "3\n,1",
    "٣",
    None,
]
LOCATIONS = [
    "1#Tonmetun#CI#CI##-33#-68#CI#10",
    "4#Town#QB#QB01#7#1.5#-.5#CI# 7 ",
    "3#Up, Down#QE#QE#7#17#.25#6#QE#88",
]
LOCATIONS += [
    "1#X",
    "4.0##QC###NaN#1e30##99999999999",
    "#",
    "5#R#QD#QD02##1#2#QD02#12\n",
    "",
]
AMOUNTS = [
    "1000,tons of copper, fine,55",
    "-5,bad,1",
    "1.2.3,x,9",
    "7,,3",
    "7,a\nb,3",
    "7,x,3\n",
    "7,3",
    "",
]
AMOUNTS += ["100000000000000000000,stars,2147483648"]
OFFSETS = [",12", ",7", ",1,2", "", ",-4", ", 5", ",9\n", ",99999999999"]
QUOTES = [
    "1|12|said|water rights",
    "5|3||a|b#9|2|x|𝟚 water rights\nwater rightswater rights",
    "#",
    "7|8",
    "x|1|2|3",
]
QUOTES += ['0|099999999999999999999||"\\\t', "Water Rights", "", None, None]


class _RowGenerator(random.Random):
    def some(self, values, max_count):
        return self.choices(values, k=self.randint(0, max_count))

    def maybe(self, value, probability=0.85):
        return value if self.random() < probability else None

    def text_list(self, values):
        return self.maybe(
            ";".join(
                value + self.choice(OFFSETS) for value in self.some([*values, ""], 4)
            )
        )

    def raw_row(self):
        day = date.fromisoformat(self.choice(DAYS))
        is_high_error_day = day in (date(2019, 12, 31), date(2020, 6, 9))
        raw_date = (
            f"{day - timedelta(days=self.choice([0, 0, 0, 1, 400, -1])):%Y%m%d}003000"
        )
        record_id = (
            "hot"
            if self.random() < 1 / 3
            else self.choice(["", *(f"id{n}" for n in range(110, 260))])
        )
        return {
            "gkgrecordid": (
                self.maybe(record_id) if day == date(2020, 6, 9) else record_id
            ),
            "date": (
                self.choice(BAD_DATES)
                if self.random() < (0.4 if is_high_error_day else 0.01)
                else self.maybe(raw_date)
            ),
            "sourcecollectionidentifier": self.choice(["1", "2", "", None]),
            "sourcecommonname": self.choice(OUTLETS),
            "documentidentifier": self.maybe(
                f"https://page.example/{self.randint(0, 40)}"
            ),
            "v2tone": self.choice(TONES),
            "v2themes": self.choice([self.text_list(THEMES), "A,1", "B,1", ";", ""]),
            "v2organizations": self.choice([self.text_list(ORGANIZATIONS), None]),
            "v2persons": self.choice([self.text_list(PERSONS), None]),
            "v2locations": self.maybe(";".join(self.some(LOCATIONS, 3)), 0.6),
            "amounts": self.maybe(";".join(self.some(AMOUNTS, 3))),
            "quotations": self.choice(QUOTES),
            "allnames": self.text_list(PERSONS),
            "ingest_date": day,
        }

    def mentions(self, **field_choices):
        entries = [
            {field: self.choice(values) for field, values in field_choices.items()}
            for _ in range(4)
        ]
        return self.maybe(self.some([*entries, None], 6))

    def article(self, index):
        start = self.choice(
            [
                datetime(2015, 3, 1),
                datetime(2017, 10, 12),
                datetime(2019, 6, 25),
                datetime(2020, 5, 1),
            ]
        )
        offsets = [0, 100, 200, 400, 401, -2147483648, 2147483647, None]
        return {
            "gkg_record_id": f"id{index}",
            "published_at": self.maybe(
                start + timedelta(hours=self.choice([0, 0, 0.5, 72, 144, 216.01, 720])),
                0.9,
            ),
            "media_type": self.choice(["1", "2", "", None]),
            "media_outlet": self.choice(OUTLETS),
            "url": self.choice(
                [f"https://page.example/{self.randint(0, 40)}"] * 4 + ["", None]
            ),
            "tone_avg": self.maybe(
                Decimal(self.choice(["0", "0", "0.1", "-3.25", "7", f"-1.{index}"]))
            ),
            "tone_raw": self.choice(TONES),
            "theme_codes": self.some([*THEMES, "", None], 8),
            "organization_names": self.some([*ORGANIZATIONS, "", None], 3),
            "person_names": self.some([*PERSONS, "", None], 3),
            "location_mentions": self.mentions(
                location_type=[1, 4, 4, 5, None],
                name=["Town", "town", "", None],
                country_code=["CI", "CI", "ci", "QB", "", None],
                adm1_code=["CI03", "CI03", "CI04", "", None],
                lat=[*map(Decimal, ["-0.5", "-90", "90", "90.01"]), None],
                long=[*map(Decimal, ["-0.5", "0", "180", "-181"]), None],
                feature_id=["1", "2", "", None],
                char_offset=offsets,
            ),
            "mentioned_amounts": self.mentions(
                amount=[*map(Decimal, ["0", "1.5", "7", "99999999999999999999"]), None],
                object=["dollars", " Dollars ", "AÑOS", "\ttons", " ", "", None],
                char_offset=offsets,
            ),
            "mentioned_quotes": self.choice(QUOTES),
            "additional_names": self.mentions(
                name=["Ana", "Bo", "", None], char_offset=offsets
            ),
            "loaded_at": datetime(2020, 5, self.randint(1, 9), 1, 2, 3, 456789),
            "extraction_batch_id": "historico",
        }

    def long_article(self, index):
        names = [f"N{self.randint(0, 999)}" for _ in range(150)]
        offsets = [self.randint(0, 400) * 100 for _ in range(300)]
        return self.article(index) | {
            "theme_codes": [*names, "X", None],
            "organization_names": [*names, "Minera Torvalque"],
            "person_names": [*names, ""],
            "mentioned_amounts": [
                {"amount": Decimal(1), "object": "x", "char_offset": pos}
                for pos in offsets[:150]
            ],
            "additional_names": [
                {"name": name, "char_offset": pos}
                for name, pos in zip([*names[1:], ""], offsets[150:])
            ],
        }

    def search(self, search_id):
        conditions = {
            "all_themes": self.some([*THEMES, "", None], 2),
            "any_organizations": self.some([*ORGANIZATIONS, "", None], 5),
            "any_persons": self.some([*PERSONS, None], 4),
            "country_code": self.choice(["CI", "QB", ""]),
            "media_outlet": self.choice(OUTLETS),
            "from_day": self.choice([date(2017, 10, 15), date(2019, 7, 1)]),
            "to_day": self.choice([date(2017, 10, 18), date(2020, 5, 4)]),
        }
        return {"search_id": search_id} | {
            name: self.maybe(value, 0.3) for name, value in conditions.items()
        }

    def attempt(self, attempt_id):
        return {
            "attempt_id": attempt_id,
            "granularity": self.choice(["month", "day", "day", "week"]),
            "batch_start": date.fromisoformat(self.choice(DAYS[4:10])),
            "status": self.choice(["done", "error", "error", "running"]),
            "rows_loaded": self.maybe(attempt_id, 0.7),
            "processed_at": datetime(2020, 6, self.randint(1, 4)),
        }


def generate_edge_case_tables(seed=0):
    """Generate rows for all nine snapshot tables, keyed by table name."""
    rng = _RowGenerator(seed)
    feed = [rng.raw_row() for _ in range(400)]
    attempts = [rng.attempt(attempt_id) for attempt_id in range(50)]
    processed_at = datetime(2020, 5, 19, 8)
    rules = [("mining", "theme", "MINING_COPPER")] * 2 + [
        ("mining", "organization", "Minera Torvalque")
    ]
    rules += [
        ("water/air 'ñ'", "theme", "NATURE_WATER"),
        ("water/air 'ñ'", "theme", ""),
        ("", "theme", "X"),
    ]
    rules += [
        ("007", "organization", "澜朔岚矿业"),
        ("007", "organization", "Nobody"),
        ("007", "theme", None),
    ]
    rules += [
        ("people", "person", "Ilvarax Quenzor"),
        ("mining", "organization", "NATURE_WATER"),
    ]
    return {
        "news_feed": feed + feed[:40],
        "staging_batch": [
            {name: row[name] for name in schemas.RAW_COLUMNS}
            for row in feed[::3] + feed[:9]
        ],
        "stored_articles": [
            *map(rng.article, range(150)),
            *map(rng.long_article, range(150, 152)),
        ],
        "article_reviews": [
            (n, f"id{rng.randint(0, 170)}", rng.choice(["a", "b", "", None]))
            for n in range(150)
        ],
        "batch_control": [
            (date(2017, 10, 1), "done", 5, processed_at),
            (date(2018, 12, 1), "running", 3, processed_at),
            (date(2019, 12, 1), "error", 7, processed_at),
            (date(2020, 1, 15), "done", 1, processed_at),
            (date(2020, 5, 1), "done", 2, processed_at),
        ],
        "daily_control": [
            (date(2019, 12, 31), "error", 0, processed_at),
            (date(2020, 5, 1), "DONE", 4, processed_at),
            (date(2020, 6, 3), "done", 4, processed_at),
            (date(2020, 6, 9), "error", 6, processed_at),
        ],
        "batch_attempts": attempts + attempts[:10],
        "category_rules": rules,
        "saved_searches": [rng.search(search_id) for search_id in range(120)],
    }
