"""Small random tables made up mostly of edge cases: ties, duplicates, nulls and malformed JSON.

All data is synthetic, including the personal details and corrupted text.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

RUN_DATES = [date(2023, 10, 1), date(2023, 10, 2), date(2023, 10, 4)]

_MAX_BIGINT = 2**63 - 1
_TIMESTAMPS = [
    None,
    datetime(2022, 12, 31, 23, 59, 59, 999_999),
    datetime(2023, 1, 1, 6, 5),
    datetime(2023, 1, 1, 6, 5, 0, 1),
    datetime(2023, 1, 1, 6, 5, 30),
    datetime(2023, 1, 1, 6, 6),
    datetime(2023, 1, 2),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 12, 3, 10),
    datetime(2023, 4, 1),
    datetime(2023, 6, 30, 12),
    datetime(2023, 7, 1),
]
_INVALID_ARRAYS = [
    None,
    "",
    " \n",
    "-1",
    "null",
    '"[]"',
    '{"id": 1}',
    '[{"id": 1}',
    '[{"id": "1',
    "[{'id': 1}]",
    "<html>",
]
_INVALID_INTEGERS = [
    None,
    "",
    "n/a",
    "12.5",
    " 3",
    "3\n",
    "+3",
    "٣",
    "-",
    _MAX_BIGINT + 1,
    True,
]
_TEXTS = [None, "", " ", "a", "A", "é", "é", "Ж", "～", "😀", 'say "a\\b"\n']
_STATUSES = [
    "AC",
    "AC",
    "AC",
    "AR",
    "EX",
    "RE",
    "WK",
    "WK",
    "ac",
    "АС",
    "😀😀",
    "AC ",
    "DRAFT",
    "W" * 25,
    None,
]
_CODES = [
    None,
    "",
    "007",
    "7",
    7,
    " 7",
    "D-1",
    "9" * 19,
    "x" * 20 + "a",
    "x" * 20 + "b",
    *map(str, range(100, 140)),
]
_ON_CHECK_VALUES = ["verified", "verified", "Verified", "in_work", "-1", "x" * 21, None]
_LEVELS = ["bachelor", "bachelor", "master", "master ", "specialist", "q" * 21, None]
_EMAILS = [f"m{number}@x.example" for number in range(150)]
_PLAN_IDS = [1, 1, 1, 1, 1, 1, -2, _MAX_BIGINT, -_MAX_BIGINT - 1, *range(2, 16)]
_UNIT_IDS = [1, 1, 1, -_MAX_BIGINT - 1, *range(2, 8)]


class _EdgeCaseGenerator(Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.variants = {}

    def some(self, factory, max_size):
        return [
            factory() if self.random() > 0.04 else None
            for _ in range(self.randint(0, max_size))
        ]

    def identifier(self, choices):
        if self.random() < 0.08:
            return self.choice(_INVALID_INTEGERS)
        number = self.choice(choices)
        return self.choice([number, number, number, str(number), str(number).zfill(4)])

    def members(self, **fields):
        pairs = [pair for pair in fields.items() if self.random() > 0.03]
        if self.random() < 0.1:
            pairs = [("ID", {"id": 9, "wp_in_academic_plan": "😀"}), *reversed(pairs)]
        return dict(pairs)

    def nested(self, array):
        return (
            array
            if self.random() > 0.12
            else self.choice([None, -1, "", "[]", "-1", {"id": 1}])
        )

    def text(self, value):
        if self.random() < 0.1:
            return self.choice(_INVALID_ARRAYS)
        json_options = self.choice(
            [{}, {"separators": (",", ":"), "ensure_ascii": False}, {"indent": 1}]
        )
        return self.choice(["", "", "\n "]) + json.dumps(value, **json_options)

    def programme(self):
        wp_id = self.identifier([1, 1, 1, _MAX_BIGINT, *range(-1, 60)])
        status = self.choice(_STATUSES)
        return self.members(
            id=wp_id if status != "RE" else self.randrange(60),
            discipline_code=self.choice(_CODES),
            title=self.choice(_TEXTS),
            description=self.choice(_TEXTS),
            status=status,
        )

    def editor_fields(self):
        return {
            "username": self.choice(["u", "u", "v", "😀" * 50, "u" * 51, None]),
            "first_name": self.choice(_TEXTS),
            "last_name": self.choice(["l", None]),
            "email": self.choice(
                [None, " ", "é@x.example", "É@x.example", " M1@X.example", *_EMAILS]
            ),
            "isu_number": self.choice(
                [None, "", "1234567", " 5", *map(str, range(150))]
            ),
        }

    def editor(self):
        return self.members(
            id=self.identifier([1, 1, 1, *range(25)]), **self.editor_fields()
        )

    def unit_programme(self):
        return self.members(
            id=self.identifier([1, 1, 1, *range(30)]),
            title=self.choice(_TEXTS),
            discipline_code=self.choice(_CODES),
            editors=self.nested(self.some(self.editor, 3)),
        )

    def level(self):
        year = self.identifier([2022, 2023, 2023, 2023, 2024, 2**31])
        return self.members(year=year, qualification=self.choice(_LEVELS))

    def topics(self):
        if self.random() < 0.3:
            return self.choice(["[]", "[]", "[ ]", " []\n"])
        return self.text(
            self.some(
                lambda: self.members(id=self.identifier([1, 1, *range(40)]), name="t"),
                3,
            )
        )

    def variant(self, kind, key, factory):
        """Pick one of two values cached per id, so that many versions are identical."""
        if (kind, key) not in self.variants:
            self.variants[kind, key] = [factory(), factory()]
        return self.choice(self.variants[kind, key])

    def plan(self, key):
        def make_variant():
            fields = self.some(
                lambda: self.members(ap_isu_id=self.identifier(range(8)), title="f"), 3
            )
            return self.nested(fields), self.nested(self.some(self.programme, 8))

        fields, programmes = self.variant("plan", key, make_variant)
        return fields, (
            programmes[::-1]
            if isinstance(programmes, list) and self.random() < 0.2
            else programmes
        )

    def unit(self, key):
        return self.variant(
            "unit",
            key,
            lambda: (
                self.choice(_TEXTS),
                self.nested(self.some(self.unit_programme, 9)),
            ),
        )

    def detail(self, key):
        def make_variant():
            workload = self.choice([240, 240, 120, -1, None])
            return (
                self.choice([-1, None, *range(5)]),
                self.choice(_ON_CHECK_VALUES),
                workload,
                self.nested(self.some(self.level, 4)),
            )

        return self.variant("detail", key, make_variant)

    def log(self, ids, size, make_values):
        versions = []
        for _ in range(size):
            key = self.choice(ids)
            update_ts = self.choice(
                _TIMESTAMPS[self.choice([0, 1, 1]) : 2 + (key or 0) * 10 % 11]
            )
            versions.append((key, *make_values(key), update_ts))
        return versions + self.sample(versions, size // 8)

    def fetches(self, size):
        """Yield (fetch id, run date, fetch time) tuples. Many timestamps tie, and ids are not in time order."""
        for fetch_id in self.sample(range(1, 10 * size), size):
            run_date = self.choice(RUN_DATES)
            delay = timedelta(seconds=self.choice([0, 1, 60, 3600, 7200, 7201]))
            yield fetch_id, run_date, datetime(
                run_date.year, run_date.month, run_date.day, 1
            ) + delay

    def page(self):
        def make_record():
            key = self.choice([*_PLAN_IDS, 90, 91])
            fields, programmes = self.plan(key)
            plan_id = self.identifier([key])
            return self.members(
                id=plan_id,
                academic_plan_in_field_of_study=fields,
                wp_in_academic_plan=programmes,
            )

        count = self.identifier([-15, 0, 3, 10, 11, 25])
        return self.text(
            self.members(count=count, results=self.nested(self.some(make_record, 6)))
        )

    def unit_list(self):
        def make_record():
            key = self.choice([*_UNIT_IDS, 90])
            title, programmes = self.unit(key)
            return self.members(
                id=self.identifier([key]), title=title, work_programs=programmes
            )

        return self.text(self.some(make_record, 5))

    def detail_body(self, key):
        study_field, on_check, workload, levels = self.detail(key)
        document = self.members(
            id=self.identifier([key, key, key, key, 2]),
            ap_isu_id=study_field,
            on_check=on_check,
            laboriousness=workload and self.identifier([workload] * 9 + [2**31]),
            academic_plan_in_field_of_study=levels,
        )
        return self.text(document)


def generate_edge_case_tables(seed):
    """Return the rows of all ten input tables, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    choice = generator.choice

    def make_unit_values(key):
        title, programmes = generator.unit(key)
        return title, generator.text(programmes)

    def make_detail_values(key):
        *values, levels = generator.detail(key)
        return *values, generator.text(levels)

    def choose_code():
        return choice([code for code in _CODES if not isinstance(code, int)])

    requested_ids = [choice([*_PLAN_IDS, 90, 99]) for _ in range(120)]
    return {
        "stg_work_programs": generator.log(
            _PLAN_IDS, 80, lambda key: map(generator.text, generator.plan(key))
        ),
        "stg_su_wp": generator.log(_UNIT_IDS, 40, make_unit_values),
        "stg_up_detail": generator.log([*_PLAN_IDS[:-2], 80], 70, make_detail_values),
        "stg_wp_detail": generator.log(
            [None, *[1] * 12, *range(-1, 25)],
            160,
            lambda key: (
                *generator.variant(
                    "text", key, lambda: (choose_code(), "t", choice(_TEXTS))
                ),
                choice(_STATUSES),
            ),
        ),
        "landed_pages": [
            (
                fetch_id,
                run_date,
                choice(range(12)),
                choice(range(4)),
                fetched_at,
                generator.page(),
            )
            for fetch_id, run_date, fetched_at in generator.fetches(50)
        ],
        "landed_units": [
            (*fetch, generator.unit_list()) for fetch in generator.fetches(20)
        ],
        "landed_plan_details": [
            (fetch_id, run_date, key, fetched_at, generator.detail_body(key))
            for (fetch_id, run_date, fetched_at), key in zip(
                generator.fetches(len(requested_ids)), requested_ids, strict=True
            )
        ],
        "dds_editors": [
            (key, *generator.editor_fields().values()) for key in range(15, 30)
        ],
        "dds_wp_markup": [
            (
                choice([None, 1, *range(70)]),
                choose_code(),
                generator.topics(),
                generator.topics(),
            )
            for _ in range(70)
        ],
        "dds_up_selection": [
            (choice([None, *range(8)]), choice(["2022", "2022", " 2022", None]))
            for _ in range(10)
        ],
    }
