"""A small synthetic test dataset covering every edge case that the tables allow.

Values are sampled from short lists, so nulls, ties, duplicates and boundary values are common.
Each table is skewed, with one hot key holding about a third of its rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.support import to_line_rows

HOT_SUBJECT = 7_000_000_000
HOT_ADMISSION = 20_000_000_000
HOT_SPECIMEN = 40_000_000_000
SUBJECTS = [-3, 0, 7, 2**63 - 1, *range(HOT_SUBJECT + 1, HOT_SUBJECT + 130)]
ADMISSIONS = range(HOT_ADMISSION + 1, HOT_ADMISSION + 150)
LAB_TEST_IDS = range(1, 15)

CODES = [
    "4019",
    "0389",
    "389",
    "E785",
    "e785",
    " E785",
    "",
    "Z79",
    "é1",
    "𝒜1",
    "Ａ1",
    "LONGCODE123",
]
TITLES = [
    "Alpha",
    "alpha",
    "Beta, with comma",
    'Say "gamma"',
    "",
    " ",
    "Δέλτα",
    "{braces} 100%",
]
SERVICES = ["MED", "MED", "SURG", "med", "", "unassigned", None]
NON_NUMERIC_VALUES = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "<0.5",
    "<12.25",
    "4.1d",
]
NON_NUMERIC_VALUES += [
    "1,4.2",
    "0x1p3",
    ".",
    "-",
    "1e",
    "\t4",
    "4\n",
    "٤",
    "1_0",
    "hemolysed",
]
EDGE_CASE_NUMBERS = [
    "5.",
    ".5",
    " 4.0 ",
    "+4",
    "4",
    "4e0",
    "-0",
    "0",
    "-1.5E-1",
    "1e-999",
    "004.50",
]

# The second date is the start of daylight saving time in North America, which skips an hour.
DAYS = [
    datetime(2149, 12, 31),
    datetime(2150, 3, 8),
    datetime(2150, 12, 31),
    datetime(2151, 2, 28),
]
DAYS += [datetime(2153, 6, 1), datetime(1969, 12, 31)]

ID_TEXTS = ["7", "007", "8", "7000000001", "9" * 20, "", " 7", "7a", "-7", "٧", '"12"']
AGE_TEXTS = [
    "0",
    "120",
    "121",
    "-1",
    "-0",
    "+030",
    " 45\xa0",
    "21.0",
    "",
    "abc",
    "9" * 25,
    "-007",
]
DOD_TEXTS = ["", "", " ", "2150-02-28", "2150-02-30", "2150-2-3", "soon"]
DOD_TEXTS += ['"2151-01-01"', "0001-01-01"]
STAY_HEADER = (
    "subject_id,hadm_id,stay_id,first_careunit,last_careunit,intime,outtime,los"
)


def tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all twelve tables, keyed by table name."""
    draw = _RandomDataGenerator(seed)
    return {
        "patients": draw.rows(160, _generate_patient),
        "diagnoses_icd": draw.rows(700, _generate_diagnosis),
        "d_icd_diagnoses": draw.rows(18, _generate_dictionary_entry),
        "labevents": _generate_lab_results(draw),
        "d_labitems": _generate_lab_tests(draw),
        "drgcodes": draw.rows(60, _generate_drg_record),
        "procedures_icd": draw.rows(60, _generate_procedure),
        "services": draw.rows(260, _generate_transfer),
        "patient_lines": _generate_feed(draw, "patients", 70, _generate_patient_fields),
        "diagnosis_lines": _generate_feed(
            draw, "diagnoses_icd", 120, _generate_diagnosis_fields
        ),
        "lookup_lines": _generate_feed(
            draw, "d_icd_diagnoses", 12, _generate_lookup_fields
        ),
        "folder_lines": _generate_drop_folder(draw),
    }


class _RandomDataGenerator(random.Random):
    def one_of(self, *values):
        return self.choice(values)

    def skewed(self, hot_value, other_values):
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def or_null(self, value):
        return None if self.random() < 0.07 else value

    def time(self) -> datetime | None:
        """Return a timestamp within a microsecond of a half-hour boundary, or occasionally None."""
        offset = timedelta(minutes=30 * self.randrange(60))
        offset += timedelta(microseconds=self.one_of(0, 0, 0, 1, -1))
        return self.or_null(self.skewed(DAYS[1], DAYS) + offset)

    def day(self) -> date:
        return self.choice(DAYS).date() + timedelta(days=self.randrange(-1, 2))

    def with_copies(self, rows: list) -> list:
        rows = [
            *rows,
            *self.choices(rows, k=len(rows) // 10),
            *[rows[0]] * (len(rows) // 10),
        ]
        self.shuffle(rows)
        return rows

    def rows(self, count: int, generate_row) -> list:
        return self.with_copies([generate_row(self) for _ in range(count)])


def _generate_patient(draw: _RandomDataGenerator) -> tuple:
    return (
        draw.skewed(HOT_SUBJECT, SUBJECTS),
        draw.one_of("M", "F", "M", "F", "m", " F", "", None),
        draw.one_of(None, -1, 0, 120, 121, 299, *draw.sample(range(18, 95), 12)),
        draw.or_null(2150),
        draw.one_of("2008 - 2010", "", None),
        draw.day() if draw.random() < 0.4 else None,
    )


def _generate_admission_key(draw: _RandomDataGenerator) -> tuple[int, int]:
    """Generate a (subject id, admission id) pair, occasionally with a mismatched subject."""
    admission_id = draw.skewed(HOT_ADMISSION, ADMISSIONS)
    subject_id = (
        HOT_SUBJECT if admission_id == HOT_ADMISSION else SUBJECTS[admission_id % 90]
    )
    return draw.choice(SUBJECTS) if draw.random() < 0.05 else subject_id, admission_id


def _generate_diagnosis(draw: _RandomDataGenerator) -> tuple:
    code = draw.skewed(CODES[0], CODES)
    version = draw.one_of("9", "10", "9", "10", " 9", "11")
    return tuple(
        map(
            draw.or_null,
            [*_generate_admission_key(draw), draw.randrange(1, 9), code, version],
        )
    )


def _generate_dictionary_entry(draw: _RandomDataGenerator) -> tuple:
    return (
        draw.choice(CODES),
        draw.one_of("9", "10", "9", "10", "11"),
        draw.one_of(None, *TITLES),
    )


def _generate_drg_record(draw: _RandomDataGenerator) -> tuple:
    drg_type = draw.one_of("FLAT", "GRADED", None)
    severity = draw.one_of(None, 1, 4)
    return (
        *_generate_admission_key(draw),
        drg_type,
        draw.one_of("007", "7"),
        draw.one_of(None, *TITLES),
        severity,
        None,
    )


def _generate_procedure(draw: _RandomDataGenerator) -> tuple:
    procedure_date = draw.or_null(draw.day())
    return (
        *_generate_admission_key(draw),
        draw.one_of(1, 2, None),
        procedure_date,
        draw.choice(CODES),
        "9",
    )


def _generate_transfer(draw: _RandomDataGenerator) -> tuple:
    return (
        *_generate_admission_key(draw),
        draw.time(),
        draw.choice(SERVICES),
        draw.choice(SERVICES),
    )


def _generate_lab_tests(draw: _RandomDataGenerator) -> list[tuple]:
    labels = [
        "Potassium",
        "Sodium",
        "Sodium",
        "sodium",
        None,
        "POTASSIUM, urine",
        "",
        "pH",
        "Iron",
    ]
    return [
        (test_id, label, draw.or_null("Blood"), None)
        for test_id, label in zip(LAB_TEST_IDS, labels)
    ]


def _generate_lab_value(
    draw: _RandomDataGenerator, test_id: int, latent_factor: float
) -> str | None:
    if test_id == 7:
        return "0.1"
    if test_id == 8 or draw.random() < 0.12:
        return draw.choice(NON_NUMERIC_VALUES)
    if draw.random() < 0.08:
        return draw.choice(EDGE_CASE_NUMBERS)
    outlier_scale = draw.one_of(4, 30, -200, 1e6) if draw.random() < 0.04 else 1
    return (
        f"{(4 + test_id * latent_factor / 10 + draw.gauss(0, 0.3)) * outlier_scale:.2f}"
    )


def _generate_lab_results(draw: _RandomDataGenerator) -> list[tuple]:
    results = []
    for specimen_index in range(1, 260):
        subject_id, admission_id = _generate_admission_key(draw)
        collected_at = draw.time()
        latent_factor = draw.gauss(0, 1)
        specimen_id = draw.skewed(HOT_SPECIMEN, [HOT_SPECIMEN + specimen_index])
        for test_id in [1, 2, *draw.sample(LAB_TEST_IDS, draw.randrange(1, 6))]:
            delay = timedelta(hours=draw.one_of(-1, 0, 1, 24, 25, 47, 48, 400))
            stored_at = draw.or_null(
                (collected_at or DAYS[0]).replace(hour=0, minute=0, second=0) + delay
            )
            results.append(
                (
                    draw.randrange(4000),
                    subject_id,
                    draw.or_null(admission_id),
                    specimen_id,
                    test_id,
                    draw.one_of(None, None, "DR1", ""),
                    collected_at,
                    stored_at,
                    _generate_lab_value(draw, test_id, latent_factor),
                    draw.one_of("mg", "mg", "µg", "unknown", None),
                    draw.one_of(
                        None, None, None, 'two\nlines, "quoted"', " padded ", "\\"
                    ),
                )
            )
    return draw.with_copies(results)


def _generate_patient_fields(draw: _RandomDataGenerator) -> list[str]:
    subject_id = draw.one_of(str(draw.choice(SUBJECTS)), draw.choice(ID_TEXTS))
    gender = draw.one_of("M", "F", "M", "F", "m", "\tf ", "", "x", '"M"')
    age = draw.one_of(str(draw.randrange(100)), draw.choice(AGE_TEXTS))
    return [
        subject_id,
        gender,
        age,
        "2150",
        draw.one_of("x", '"a, b"'),
        draw.choice(DOD_TEXTS),
    ]


def _generate_diagnosis_fields(draw: _RandomDataGenerator) -> list[str]:
    subject_id = draw.one_of(str(draw.choice(SUBJECTS)), draw.choice(ID_TEXTS))
    return [subject_id, "", "x", *_generate_lookup_fields(draw)[:2]]


def _generate_lookup_fields(draw: _RandomDataGenerator) -> list[str]:
    title = draw.choice(TITLES)
    version = draw.one_of("9", "10", "9", "10", "9", '"10"', " 9", "10\xa0", "", "1:1")
    quoted_title = '"' + title.replace('"', '""') + '"'
    return [draw.one_of(" ", *CODES), version, draw.one_of(title, quoted_title)]


def _generate_csv_line(draw: _RandomDataGenerator, fields: list[str]) -> str:
    """Join the fields into a CSV line, corrupting about one line in six."""
    line = ",".join(fields)
    if draw.random() < 5 / 6:
        return line
    return draw.one_of(
        "", " ", ",".join(fields[:-1]), f"{line},extra", f'"{line}', f"{line},"
    )


def _generate_feed(
    draw: _RandomDataGenerator, stem: str, lines_per_file: int, generate_fields
) -> list[tuple]:
    def generate_lines() -> list[str]:
        return draw.with_copies(
            [
                _generate_csv_line(draw, generate_fields(draw))
                for _ in range(lines_per_file)
            ]
        )

    header = "a,b,c,d,e,f"
    return to_line_rows(
        {
            f"{stem}_21500101.csv": [header],
            f"{stem}_21500102.csv": [header, *generate_lines(), header],
            f"{stem}_21500103 (ü, 50%+).csv": [f"\ufeff{header}", *generate_lines()],
            f"{stem}_21500104.csv": generate_lines(),
        }
    )


def _generate_stay_fields(draw: _RandomDataGenerator) -> list[str]:
    timestamps = ["2150-03-08 02:30:00"] * 8 + [
        "NA",
        "2150-02-30 00:00:00",
        "2150-01-01 24:00:00",
    ]
    timestamps += ["2150-01-01", "2150-01-01T00:00:00", "2150-01-01 00:00:00.5"]
    return [
        *(draw.one_of("1", "2", "NULL", draw.choice(ID_TEXTS)) for _ in range(3)),
        *draw.choices(["MICU", '"Cardiac, surgical"', " ", "None"], k=2),
        *draw.choices(timestamps, k=2),
        draw.one_of("1.5", "1.5", "2e1", "", " 1", "1e999", "long"),
    ]


def _generate_drop_folder(draw: _RandomDataGenerator) -> list[tuple]:
    def generate_dataset(
        header: str, num_rows: int, *value_pools: list[str]
    ) -> list[str]:
        lines = [",".join(map(draw.choice, value_pools)) for _ in range(num_rows)]
        return [header, *lines, "", lines[0].rpartition(",")[0]]

    ids = [str(number) for number in range(1, 40)]
    null_markers = ["", "NA", '"NA"', "null", "#N/A", "<NA>"]
    stay_lines = [",".join(_generate_stay_fields(draw)) for _ in range(80)]
    return to_line_rows(
        {
            "icustays_1.csv": [STAY_HEADER, *stay_lines, "", "1,2", STAY_HEADER],
            "icustays_2.csv": [STAY_HEADER, f"{stay_lines[0]},wider"],
            "icustays_1, copy.csv": [STAY_HEADER, stay_lines[0]],
            "orders.csv": generate_dataset(
                "subject_id,order_id,dose,code,given,nothing,fluid",
                150,
                ids,
                [*ids, "order_id", *null_markers],
                ["1", "-2.5", "1e3", ".5", *ids, *null_markers],
                ["007", "7"],
                ["TRUE", "false", *null_markers],
                null_markers,
                [" NA", "na", "1"],
            ),
            "order_items.csv": [
                "order_id,drug_itemid",
                *(f"{n},{int(n) % 5}" for n in ids[:30]),
            ],
            "drugs.csv": generate_dataset(
                'drug_itemid,"maker_id",maker_id', 5, ids, ["1", "2"], ids
            ),
            "makers.csv": ["maker_id,huge,é", "1," + "9" * 30 + ",𝒜", "2,+0,x"],
            "island.csv": ["Subject_ID,icd_code,lonely_id ", "1,A,1"],
            "no_keys.csv": ["a,,a", ",,"],
            "header_only.csv": ["subject_id,a_id"],
            "no_header.csv": ["", "1,2"],
            "notes.txt": ["subject_id", "1"],
            "upper.CSV": ["subject_id", "1"],
        }
    )
