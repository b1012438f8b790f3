"""Generate a synthetic registry dominated by edge cases: nulls, empty strings, duplicates, orphans and skewed keys.

Values are sampled from small pools to make ties and collisions frequent. Some JSON is intentionally malformed.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

from tests.builders import study

SKEWED_TRIAL_ID = "NCT001"
TRIAL_IDS = [f"NCT{number:03d}" for number in range(1, 150)] + ["", "nct001", " NCT002"]
STATUSES = ["COMPLETED"] * 4 + ["TERMINATED", "RECRUITING"] * 2
STATUSES += [
    "ACTIVE_NOT_RECRUITING",
    "NOT_YET_RECRUITING",
    "WITHDRAWN",
    "SUSPENDED",
    "completed",
    "",
    None,
]
PHASES = ["PHASE2", "PHASE2", "PHASE3", "PHASE3", "PHASE4", "NA", "phase3", "", None]
INTERVENTION_TYPES = [
    "DRUG",
    "BIOLOGICAL",
    "RADIATION",
    "PROCEDURE",
    "UNKNOWN",
    "",
    None,
]
TREATMENTS = ["Alpha", "Alpha", " alpha\u00a0", "Béta", "BÉTA", "Gamma", " ", "", None]
SPONSOR_CLASSES = ["INDUSTRY", "INDUSTRY", "OTHER", "NIH", 'a "b", c\n', "", None]
SPONSORS = [
    "Acme",
    "Acme Inc",
    "ACME, Ltd.",
    "Acne",
    "Acmes",
    "Cme",
    "Ácme",
    "Ac\U00020000me",
    "Amce",
    "A",
    "B",
]
SPONSORS += [
    "Inc.",
    "Co Ltd",
    "State U",
    "State  U;",
    "\tState U\u2003",
    "Acme .",
    "...",
    "Old Lab",
    "",
]
CONDITIONS = [
    "Lung Cancer",
    "lung cancer",
    "Cancer, Lung",
    "Lung Lung Cancer",
    "LC",
    "Liver-Carcinoma",
    "BC",
    "ZZ",
]
CONDITIONS += [
    "Breast CANCER",
    " LC",
    " ",
    "--",
    "Mélanome",
    "\uffee",
    "\U0001f9ec",
    "a|b",
    "",
]
COUNTRIES = ["United States"] * 4 + [
    "UNITED STATES",
    "France",
    "Côte",
    "\uffee",
    "\U0001f30d",
    "",
    None,
]
PLACES = ["North", "South", "north", "É", "", None]
EDGE_CASE_STRINGS = [
    'say "no", twice',
    "a\nb",
    "a\r\nb",
    "a\rb",
    " padded ",
    "back\\slash\\",
    '\\"',
    '"',
    '""',
    "#1",
    "null",
]
EDGE_CASE_STRINGS += [
    "Slow accrual, slow ACCRUAL.",
    "slow\naccrual (≥3)",
    "décision du comité",
    "\n",
    ",",
    "\t",
    "",
    None,
]
DATE_STRINGS = ["2015-06-15", "2012-6", "2020", "2023-06- 5", "0001", "1582-10-10"]
DATE_STRINGS += ["2023-02-30", " 2023", "0000", "", None]
DATES = [
    date(2009, 12, 31),
    date(2010, 1, 1),
    date(2012, 2, 29),
    date(2015, 6, 1),
    date(2015, 6, 2),
    date(2018, 3, 9),
]
DATES += [date(2021, 12, 31), date(2022, 1, 1), date(2025, 12, 31), date(2026, 1, 1)]
DATES += [date(1, 1, 1), date(9999, 12, 31), None]
ENROLLMENTS = [-5, 0, 1, 25, 100, 10_000, 10_001, 2**31 - 1, None]

# The 30 days after this timestamp span the end of daylight saving time in the test time zone.
BASE_TIMESTAMP = datetime(2025, 10, 20, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)
TIMESTAMPS = [
    BASE_TIMESTAMP + timedelta(hours=hours) + offset * ONE_MICROSECOND
    for hours in (0, 24, 720)
    for offset in (-1, 0, 1)
]


class _RandomDataGenerator(random.Random):
    def trial_id(self):
        return (
            SKEWED_TRIAL_ID
            if self.random() < 1 / 3
            else self.choice([*TRIAL_IDS, "NCT900", "NCT901"])
        )

    def some(self, generate_entry, max_length):
        """Return a list of up to `max_length` generated entries. An entry, or the list itself, is occasionally null."""
        entries = [
            generate_entry() if self.random() < 0.9 else None
            for _ in range(self.randint(0, max_length))
        ]
        return entries if self.random() < 0.9 else None

    def sponsor(self):
        return self.choice([*SPONSORS, "New Lab", "New Lab.", None]), self.choice(
            SPONSOR_CLASSES
        )

    def site(self):
        site_fields = {
            key: self.choice(PLACES) for key in ("facility", "city", "state", "status")
        }
        return {
            **site_fields,
            "country": self.choice(COUNTRIES) if self.random() < 0.99 else "x" * 101,
        }

    def study(self):
        if self.random() < 0.06:
            return self.choice(
                [
                    None,
                    {},
                    {"protocolSection": {}},
                    study(None),
                    study(""),
                    study("N" * 21),
                ]
            )
        record = study(
            self.trial_id(),
            title=self.choice(EDGE_CASE_STRINGS),
            status=self.choice(STATUSES),
            start=self.choice(DATE_STRINGS),
            end=self.choice(DATE_STRINGS),
            phases=self.some(lambda: self.choice(PHASES), 3),
            enrollment=self.choice(ENROLLMENTS),
            interventions=self.some(
                lambda: (self.choice(INTERVENTION_TYPES), self.choice(TREATMENTS)), 4
            ),
            lead=self.sponsor(),
            collaborators=self.some(self.sponsor, 3),
            conditions=self.some(lambda: self.choice([*CONDITIONS, "New cancer"]), 4),
            sites=self.some(self.site, 4),
            **self.choice(
                [{}, {"hasResults": None}, {"hasResults": True}, {"hasResults": False}]
            ),
        )
        if self.random() < 0.2:
            record["protocolSection"][
                self.choice(sorted(record["protocolSection"]))
            ] = None
        return record

    def element(self):
        """Return a study as a raw JSON array element, which may also have type mismatches."""
        if self.random() < 0.8:
            return self.study()
        nct_id = self.trial_id()
        return self.choice(
            [
                7,
                "text",
                [study(nct_id)],
                json.dumps(study(nct_id)),
                study(nct_id, enrollment=self.choice(["12", 1.5, 2**31, True])),
                study(nct_id, conditions="Lung Cancer"),
                study(nct_id, sites=[3]),
                study(nct_id, hasResults="true"),
                study(
                    nct_id,
                    conditions=[12, True],
                    extra=self.choice([1, "1", "{}", [], None, False]),
                ),
                study(41),
                {"protocolSection": []},
            ]
        )

    def document(self, value):
        text = json.dumps(
            value, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        corrupt_variants = [
            text[: len(text) // 2],
            text + " x",
            text + text,
            "",
            "null",
            '{"message": "busy"}',
            "[]",
        ]
        return text if self.random() < 0.8 else self.choice(corrupt_variants)


def _generate_stored_tables(rng):
    trials = [
        (
            nct_id,
            *(
                rng.choice(pool)
                for pool in (
                    EDGE_CASE_STRINGS,
                    EDGE_CASE_STRINGS,
                    STATUSES,
                    PHASES,
                    PLACES,
                    ENROLLMENTS,
                    DATES,
                    DATES,
                    DATES,
                )
            ),
            *(
                rng.choice(pool)
                for pool in (
                    EDGE_CASE_STRINGS,
                    [True, False, None],
                    INTERVENTION_TYPES,
                    TREATMENTS,
                )
            ),
        )
        for nct_id in TRIAL_IDS[1:]
    ]
    trials.append(
        (
            SKEWED_TRIAL_ID,
            "",
            None,
            "RECRUITING",
            "PHASE3",
            None,
            50,
            date(2015, 6, 1),
            date(2022, 1, 1),
        )
    )

    def sample_foreign_key(names):
        return 3 if rng.random() < 1 / 3 else 3 * rng.randint(1, len(names) + 1)

    roles = ["LEAD", "LEAD", "COLLABORATOR", "lead"]
    site_pools = (PLACES, PLACES, PLACES, COUNTRIES, PLACES)
    return {
        "trials": trials,
        "sponsors": [
            (3 * n, name, rng.choice(SPONSOR_CLASSES))
            for n, name in enumerate(SPONSORS, 1)
        ],
        "conditions": [(3 * n, name) for n, name in enumerate(CONDITIONS, 1)],
        "locations": [
            (
                2 * n,
                rng.trial_id() if rng.random() < 0.95 else None,
                *map(rng.choice, site_pools),
            )
            for n in range(600)
        ],
        "trial_sponsors": [
            (rng.trial_id(), sample_foreign_key(SPONSORS[:-3]), rng.choice(roles))
            for _ in range(600)
        ]
        + [("NCT002", 999, "LEAD"), ("NCT003", 999, "COLLABORATOR")],
        "trial_conditions": [
            (rng.trial_id(), sample_foreign_key(CONDITIONS)) for _ in range(700)
        ],
    }


def _generate_request_log(rng):
    log = []
    for run_id in range(-1, 25):
        for page_no in range(rng.choice([0, 1, 1, 1, 2]), rng.randint(2, 7)):
            for attempt in rng.sample([1, 2, 3], rng.choice([0, 1, 2, 2, 2, 3, 3, 3])):
                envelope = {
                    "studies": (
                        rng.some(rng.element, 6)
                        if rng.random() < 0.9
                        else rng.choice(["[1]", {}, 3])
                    ),
                    "nextPageToken": rng.choice(["next"] * 9 + ["", None]),
                    "totalCount": rng.choice([12, 2**40, "12", 1.5, None]),
                }
                body = rng.document(
                    {
                        key: value
                        for key, value in envelope.items()
                        if rng.random() < 0.95
                    }
                )
                row = (
                    run_id,
                    page_no,
                    attempt,
                    BASE_TIMESTAMP,
                    None,
                    rng.choice([200] * 6 + [503, None]),
                    body,
                )
                log += [row] * rng.choice([1, 1, 2])
    return log


def _generate_removal_requests(rng):
    keys_by_entity = {
        "trial": TRIAL_IDS[1:40] + ["NCT900", "", None],
        "sponsor": SPONSORS,
        "condition": CONDITIONS,
    }
    entities = rng.choices(
        ["trial"] * 6 + ["sponsor", "condition", "Trial", None], k=40
    )
    requests = [
        (
            request_id,
            rng.choice(TIMESTAMPS),
            entity,
            rng.choice(keys_by_entity.get(entity, TRIAL_IDS)),
        )
        for request_id, entity in enumerate(entities)
    ]
    return [*requests, *requests[:10], (99, BASE_TIMESTAMP, "trial", SKEWED_TRIAL_ID)]


def generate_messy_registry(seed):
    """Generate rows in random order for all ten tables of a data folder."""
    rng = _RandomDataGenerator(seed)
    page_names = [f"page_{number:04d}.json" for number in [*range(1, 25), 9999, 10000]]
    page_names += [
        "page_.json",
        "page_a b+c%20.json",
        "PAGE_1.json",
        "page_1.json.bak",
        "old_page_1.json",
    ]
    pages = [
        (
            name,
            rng.choice(TIMESTAMPS),
            rng.document([rng.element() for _ in range(rng.randint(1, 14))]),
        )
        for name in page_names
    ]
    rows_by_table = {
        **_generate_stored_tables(rng),
        "studies": [
            (7 * n - 50, rng.choice([*TIMESTAMPS, None]), rng.study())
            for n in range(400)
        ],
        "page_files": [*pages, ("page_0000.json", BASE_TIMESTAMP, "")],
        "api_responses": _generate_request_log(rng),
        "removals": _generate_removal_requests(rng),
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table
