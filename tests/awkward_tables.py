"""Synthetic tables with edge cases in nearly every row and skewed keys shared by a third of the rows."""

import math
import random
from datetime import date, datetime, timedelta

from cohortwatch.operators.ingest import HEADER
from tests.helpers import request_body, read_table_rows, make_treatment, write_tables

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
EDGE_CASE_TEXTS = [
    None,
    "",
    "nan",
    "All",
    " a",
    "A",
    "é",
    "é",
    "～",
    "\U0001f9a0",
    'x,"y"\r\n\\z',
]

TREATMENT_CHOICES = {
    "patient_id": [None, "", "P1", "P2", "P3"],
    "age": [None, math.nan, -1.0, 0.5, 30.0, 65.0, 66.0, 999.0],
    "gender": ["Female", "Male", None, "nan"],
    "region": ["Region_Delta", "Region_Cape", *EDGE_CASE_TEXTS],
    "hospital_id": ["HOSP_001", "HOSP_002", *EDGE_CASE_TEXTS],
    "infection_type": ["Blood", "long " * 600, None],
    "bacterial_strain": ["E. coli", "MRSA", "MRSA ", None, ""],
    "antibiotic": ["Amoxicillin", "Vancomycin", "～", "\U0001f9a0", None],
    "dosage_mg": [None, math.nan, 250.0, 500.0, 500000.0],
    "duration_days": [None, math.nan, 3.0, 7.0, 7.0, 14.0],
    "treatment_date": [
        None,
        *(
            date(2021, 12, 1) + timedelta(days)
            for days in (0, 1, 29, 30, 31, 59, 60, 800)
        ),
    ],
    "resistance_status": [
        "Resistant",
        "Sensitive",
        "Sensitive",
        "resistant",
        "Pending",
        None,
    ],
}

CSV_LINE = "P1,40,Female,Region_Cape,HOSP_001,Blood,MRSA,Vancomycin,500.0,7,2022-03-01,Resistant,Recovered"
CSV_LINES = [
    HEADER,
    "",
    " ",
    CSV_LINE,
    CSV_LINE,
    CSV_LINE + ",",
    "," * 12,
    CSV_LINE.replace(",", ";"),
    CSV_LINE.replace("Blood", '"Bone, ""deep"""'),
    CSV_LINE.replace("Blood", '"unclosed'),
    CSV_LINE.replace("Recovered", '"unclosed, at the end'),
    CSV_LINE.replace(",40,", ',"NA",'),
    CSV_LINE.replace(",40,", ", +4e1 ,"),
    CSV_LINE.replace(",7,", ",7d,").replace("03-01", "02-30"),
    CSV_LINE.replace("2022-03-01", "2022-02-30"),
    CSV_LINE.replace("2022-03-01", "2022-3-1"),
]

REQUEST_BODIES = [
    None,
    "",
    "null",
    "{}",
    f"[{request_body()}]",
    request_body()[:-1],
    request_body() + " trailing",
    request_body().replace('"', "'"),
    request_body(""),
    request_body(),
    request_body(),
    request_body('"Age":5'),
    request_body('"Age":NaN'),
    request_body(Age=" 7e1 ", Month="4", Year=2022.0, DayOfWeek=True),
    request_body(Age=None, Gender=1, Month=2.5, Year="soon"),
    request_body(Region="All", Hospital_ID="", Rolling_Hosp_Abx_Usage_30d=0),
    request_body(Region="é", Antibiotic="unlisted", Extra={"Age": None}),
    request_body(Rolling_Region_Res_Rate_30d=0.5, Bacterial_Strain="E. coli"),
]


def _generate_treatments(rng, record_ids):
    hot_key = {
        "region": "Region_Delta",
        "hospital_id": "HOSP_001",
        "antibiotic": "Amoxicillin",
    }
    rows = []
    for record_id in record_ids:
        values = {
            name: rng.choice(choices) for name, choices in TREATMENT_CHOICES.items()
        }
        if rng.random() < 1 / 3:
            values |= hot_key | {"treatment_date": date(2021, 12, 30)}
        rows.append(make_treatment(record_id, **values))
    return rows


def _generate_feed(rng, existing_ids):
    record_ids = (
        rng.choices([*existing_ids[:60], *range(10_000, 10_030)], k=150)
        + [existing_ids[0]] * 70
    )
    deliveries = [
        {"delivery_id": delivery_id, "updated_at": datetime(2024, 1, rng.randint(1, 3))}
        | row
        for delivery_id, row in enumerate(_generate_treatments(rng, record_ids))
    ]
    return deliveries + rng.sample(deliveries, 30)


def _generate_scored_cases(rng):
    cases = [
        {
            "case_id": case_id,
            "run_name": rng.choice(["", "a/b=c", "é" * 400, "trial"]),
            "model": rng.choice(["gradient_boosted_trees", "", 'the "other"']),
            "label": rng.choice([0.0, 0.0, 1.0, None, math.nan]),
            "prediction": rng.choice([0.0, 1.0]),
            "probability": rng.choice(
                [None, math.nan, 0.0, 0.3, 0.6, 1.0, rng.random()]
            ),
        }
        for case_id in range(400)
    ]
    single_class_case = cases[0] | {
        "run_name": "one class",
        "model": "gradient_boosted_trees",
        "label": 0.0,
    }
    return [
        *cases,
        *cases[:20],
        single_class_case,
        cases[0] | {"run_name": "no labels", "label": None},
    ]


def write_edge_case_tables(output_dir, model_data_dir):
    """Write the edge-case tables to ``output_dir``, copying the deployed model from ``model_data_dir``."""
    rng = random.Random(7)
    record_ids = [*rng.sample(range(-500, 500), 400), 2**62, 2**62 + 1]
    undated_treatment = make_treatment(
        600, region="Undated", hospital_id="Undated", treatment_date=None
    )
    timestamps = [
        datetime(2021, 12, 1),
        datetime(2021, 12, 30, 23, 59, 59),
        datetime(2022, 3, 13, 2, 30),
    ]
    requests = [
        {
            "request_id": request_id,
            "received_at": timestamps[request_id // len(REQUEST_BODIES)],
            "request_body": body,
        }
        for request_id, body in enumerate(REQUEST_BODIES * len(timestamps))
    ]
    lines = [
        {
            "line_id": line_id,
            "file_name": "ab"[line_id % 2],
            "line_no": line_id // 2 + 1,
            "line_text": text,
        }
        for line_id, text in enumerate(CSV_LINES)
    ]
    return write_tables(
        output_dir,
        treatments=[*_generate_treatments(rng, record_ids), undated_treatment],
        treatment_feed=_generate_feed(rng, record_ids),
        treatment_lines=lines,
        scoring_requests=requests,
        scored_cases=_generate_scored_cases(rng),
        served_features=read_table_rows(model_data_dir, "served_features"),
        served_trees=read_table_rows(model_data_dir, "served_trees"),
    )
