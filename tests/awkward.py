"""Small test tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed keys, row images and JSON.
IDs and timestamps are drawn from small pools to produce key collisions, timestamp ties and changes
that fall exactly on the jobs' time boundaries.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from rowtrail.examples import APRIL, EXPORT_TIME, MAY, REPORT_START, RESTORE_TIME
from rowtrail.sources import tables as t

IDS = [-3, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10_000, 2**53 + 1]
TEXTS = [
    *(
        "Ann",
        "ann",
        "Ann ",
        "",
        " ",
        "Иван",
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "e\N{COMBINING ACUTE ACCENT}",
    ),
    *('O\'Neil \\ "x"', "a,b", "two\nlines\n"),
    *(
        "amount=5",
        "x, amount=7",
        "x, status_code=45",
        "x, qty=1, created_at=2025-01-01 00:00:00",
    ),
    *("\U0001f600" * 50, "\U0001f600" * 100, "x" * 101, "x" * 200, "x" * 201),
]
AMOUNTS = [
    Decimal(text)
    for text in "0 .5 -.5 .10 -.10 2.50 100 952.39 999.99 1000 1200.30 1500 1800 -4 9e15".split()
]
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 15, 250_000)
BOUNDARY_TIMES = [
    *(
        DST_GAP_TIME,
        APRIL,
        MAY,
        RESTORE_TIME,
        REPORT_START,
        REPORT_START + timedelta(minutes=5),
    ),
    *(
        EXPORT_TIME - timedelta(seconds=30),
        EXPORT_TIME - timedelta(seconds=10),
        EXPORT_TIME,
    ),
]
TIMES = [
    boundary + timedelta(microseconds=offset)
    for boundary in BOUNDARY_TIMES
    for offset in (-1, 0, 1)
]
ROW_TIMES = [*TIMES, datetime(1969, 12, 31, 23, 59, 59, 500_000)]
REQUEST_TIMES = [
    DST_GAP_TIME,
    *(
        datetime(2025, 6, 4) + timedelta(seconds=offset / 3)
        for offset in range(-20, 20)
    ),
]

KEY_TEXTS = [
    *map(str, IDS * 3),
    "007",
    "-0",
    " 7",
    "7\n",
    "+7",
    "7.0",
    "٧",
    "",
    "tmp-1",
    str(2**63),
    None,
]
FIELD_TEXTS = {
    t.TEXT: TEXTS,
    t.LONG: [*map(str, IDS), "", " 5", "05", "5.0", "-", str(2**63)],
    t.MONEY: [
        "150",
        "12.5",
        ".5",
        "-.5",
        "0",
        "",
        "1.005",
        "-1.005",
        "1e3",
        "-",
        "5 ",
        "9" * 17,
    ],
    t.TIME: [
        "2025-03-09 02:30:15",
        str(MAY),
        "",
        "2025-03",
        "2025-02-30 00:00:00",
        f"{MAY}.5",
    ],
}
DOCUMENTS = [
    *(
        '{"k": 7}',
        '{"k": -12, "b": 1, "a": {"k": 2}, "b": 2}',
        r'{"k": "a\"é\n"}',
        '{"k": "true"}',
        '{"k": ""}',
    ),
    *(
        '{"k": true}',
        '{"k": 1.5}',
        '{"k": 1e2}',
        '{"k": null}',
        '{"k": [1]}',
        '{"K": 1, "": 2}',
    ),
    *(" {} ", r'{"\u006b": 3}'),
    *(
        "[]",
        "7",
        "",
        "{",
        "{'k': 1}",
        '{"k": 1} x',
        '{"k": 1}]',
        '{"k": 1}, {}',
        '{"k": 01}',
        '{"k": "a\nb"}',
        None,
    ),
]

SCHEMAS = ["DEV", "PROD", "PROD2", "ДЕВ", "EMPTY"]
OBJECTS = [*"ABCDEFGHIJKL", "a", "T $", "Я", chr(0xFFEE), "\U0001f600"]
SOURCES = [
    *(
        [],
        ["BEGIN NULL; END;\n"],
        ["procedure p(x NUMBER) IS\n", None, "BEGIN NULL; END \t\r\n"],
        [None],
    ),
    *(
        [' \nPROCEDURE  "My ( proc" AS $1 \\ END;'],
        ["PROCEDURE p"],
        ["PROCEDURES x;"],
        ["-- PROCEDURE p\n", "END"],
    ),
]


def generate_edge_case_tables(seed):
    """Generate rows for every exported table, keyed by table spec."""
    gen = _EdgeCaseGenerator(seed)
    return {
        **gen.stored(),
        **gen.logs(),
        **gen.requests(),
        **gen.catalog(),
        **gen.warehouse(),
    }


class _EdgeCaseGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.12 else self.choice(values)

    def some(self, values, fraction=0.7):
        return [value for value in values if self.random() < fraction]

    def delivered(self, rows):
        """Simulate unordered, at-least-once delivery by duplicating some rows and shuffling the result."""
        with_duplicates = rows + self.some(rows, 0.15) + rows[:1] * 5
        return self.sample(with_duplicates, len(with_duplicates))

    def value(self, field):
        pools = {t.LONG: IDS, t.TEXT: TEXTS, t.MONEY: AMOUNTS, t.TIME: ROW_TIMES}
        pool = [10, 20, 45] if field.name == "status_code" else pools[field.type]
        return self.choice(pool) if field.required else self.maybe(pool)

    def stored(self):
        return {
            spec: [
                {spec.key: key, **{f.name: self.value(f) for f in spec.value_fields}}
                for key in self.some(IDS)
            ]
            for spec in (*t.SHOP_SPECS, *t.SCHOOL_SPECS)
        }

    def image(self, spec):
        text = ", ".join(
            f"{field.name}={self.choice(FIELD_TEXTS[field.type])}"
            for field in spec.value_fields
        )
        return self.maybe([text] * 5 + [text[: self.randrange(len(text))]])

    def logs(self):
        audit_rows = []
        for audit_id in self.sample(range(1000), 240):
            spec = self.choice(t.SHOP_SPECS)
            name = self.choice([spec.name] * 10 + [spec.name.lower()])
            key = self.choice(KEY_TEXTS)
            audit_rows.append(
                (
                    audit_id,
                    name,
                    key,
                    self.image(spec),
                    self.choice("IIIUUUDDMd"),
                    self.choice(TIMES),
                )
            )
        actions = ["INSERT", "UPDATE", "UPDATE", "DELETE"] * 3 + ["update", "MERGE"]
        typed_rows = []
        for log_id in self.sample(range(1000), 150):
            old_id, old_name, old_group = (
                self.maybe(IDS),
                self.maybe(TEXTS),
                self.maybe(IDS),
            )
            new_id, new_name, new_group = (
                old if self.random() < 0.6 else self.maybe(pool)
                for old, pool in ((old_id, IDS), (old_name, TEXTS), (old_group, IDS))
            )
            metadata = (
                self.choice(TIMES),
                self.maybe(["ROSTER_SYNC"] * 6 + ["roster_sync", "CLERK"]),
            )
            images = (old_id, new_id, old_name, new_name, old_group, new_group)
            typed_rows.append((log_id, self.choice(actions), *images, *metadata))
        return {t.AUDIT_LOG: self.delivered(audit_rows), t.STUDENTS_LOG: typed_rows}

    def requests(self):
        request_rows = []
        for request_id in self.sample(range(1000), 500):
            spec = self.choice(t.SHOP_SPECS + t.SCHOOL_SPECS)
            cols = self.some([field.name for field in spec.settable_fields], 0.8)
            request_rows.append(
                {
                    "request_id": request_id,
                    "requested_at": self.choice(REQUEST_TIMES),
                    "user_name": self.maybe(["CLERK", "ROSTER_SYNC"]),
                    "query_type": self.choice(
                        ["INSERT", "insert", "UPDATE", "Update", "DELETE"] * 5
                        + ["MERGE", None]
                    ),
                    "table_name": self.choice(
                        [spec.name, spec.name.lower()] * 12 + [f"{spec.name} ", None]
                    ),
                    "set_columns": self.choice(
                        [cols] * 12 + [cols * 2, [*cols, None], [*cols, "NAME"], None]
                    ),
                    **{
                        field.name: self.value(field)
                        for field in t.CHANGE_REQUESTS.fields[6:]
                    },
                }
            )
        return {t.CHANGE_REQUESTS: self.delivered(request_rows)}

    def column(self, name):
        sizes = (self.choice([1, 22]), self.maybe([5, 10]), self.maybe([0, 2]))
        data_type = self.maybe(["NUMBER", "VARCHAR2", "CHAR", ""])
        return (name, self.maybe([1, 2, 3, 10]), data_type, *sizes, self.maybe("YN"))

    def source(self):
        texts = self.maybe(SOURCES)
        return (
            texts
            and [
                {"line": self.maybe([line, line, 1]), "text": text}
                for line, text in enumerate(texts)
            ][::-1]
        )

    def catalog(self):
        base_columns = [
            self.column(name) for name in ("ID", "A", "A1", "A:", "b", "Я", "Z")
        ]
        table_columns = {name: self.some(base_columns, 0.85) for name in OBJECTS}
        objects = [(owner, owner, "SCHEMA") for owner in SCHEMAS]
        columns = []
        constraints = []
        owners = [*SCHEMAS[:-1], "UNLISTED"]
        for owner in owners:
            for name in OBJECTS:
                objects += [
                    (owner, name, kind)
                    for kind in self.some(["TABLE"]) + self.some(["VIEW"], 0.2)
                ]
                objects += [
                    (owner, name, kind, self.source())
                    for kind in self.some(["PROCEDURE", "FUNCTION"], 0.4)
                ]
                drifted = [
                    column if self.random() < 0.95 else self.column(column[0])
                    for column in table_columns[name]
                ]
                columns += [
                    (owner, name, *column)
                    for column in self.maybe([self.some(drifted, 0.98)]) or []
                ]
                for index, kind in enumerate(
                    self.some("P", 0.9) + self.some("URRC", 0.6)
                ):
                    target = (
                        self.maybe([owner] * 12 + owners),
                        f"{self.choice(OBJECTS)}_{self.choice('00001')}",
                    )
                    key_columns = self.maybe([["ID"], ["b", "A"], [], ["A", None]])
                    constraints.append(
                        (owner, f"{name}_{index}", name, kind, *target, key_columns)
                    )
        schema_pairs = [(dev.lower(), prod) for dev in SCHEMAS for prod in SCHEMAS]
        schema_pairs += [
            ("DEV", "PROD"),
            ("DEV", None),
            ("UNLISTED", "PROD"),
            ("DEV ", "nowhere"),
        ]
        return {
            t.SCHEMA_PAIRS: [
                (pair_id, *pair) for pair_id, pair in enumerate(schema_pairs)
            ],
            t.CATALOG_OBJECTS: self.delivered(objects),
            t.CATALOG_COLUMNS: self.delivered(columns),
            t.CATALOG_CONSTRAINTS: self.delivered(constraints),
        }

    def warehouse(self):
        salaries = [50_000.0, 0.0, -0.01, 1234.56, float("nan"), float("inf"), None]
        salary_cases = [
            (percent, salary) for percent in (10, 0, -1, None) for salary in salaries
        ]
        return {
            t.ACCOUNTS: [(key, *values) for key, values in enumerate(salary_cases)],
            t.LINE_ITEMS: self.delivered(
                [(key, self.maybe([1.5, -2.0])) for key in IDS * 2]
            ),
            t.EVENTS: self.delivered(list(enumerate(DOCUMENTS))),
        }
