"""The declared schemas, keys and relationships of the hospital tables."""

LINES_SCHEMA = "file_name string, line_no bigint, line string"

STORED_TABLES = {
    "patients": """
        subject_id bigint, gender string, anchor_age int, anchor_year int,
        anchor_year_group string, dod date""",
    "diagnoses_icd": """
        subject_id bigint, hadm_id bigint, seq_num int, icd_code string, icd_version string""",
    "d_icd_diagnoses": "icd_code string, icd_version string, long_title string",
    "labevents": """
        labevent_id bigint, subject_id bigint, hadm_id bigint, specimen_id bigint, itemid bigint,
        order_provider_id string, charttime timestamp_ntz, storetime timestamp_ntz,
        valuenum string, valueuom string, comments string""",
    "d_labitems": "itemid bigint, label string, fluid string, category string",
    "drgcodes": """
        subject_id bigint, hadm_id bigint, drg_type string, drg_code string, description string,
        drg_severity int, drg_mortality int""",
    "procedures_icd": """
        subject_id bigint, hadm_id bigint, seq_num int, chartdate date, icd_code string,
        icd_version string""",
    "services": """
        subject_id bigint, hadm_id bigint, transfertime timestamp_ntz, prev_service string,
        curr_service string""",
}

# The same code can identify different diagnoses in ICD-9 and ICD-10.
DIAGNOSIS_KEY = ["icd_code", "icd_version"]

EXPECTED_KEYS = {
    "patients": ["subject_id"],
    "diagnoses_icd": ["hadm_id", "seq_num"],
    "d_icd_diagnoses": DIAGNOSIS_KEY,
    "labevents": ["labevent_id"],
    "d_labitems": ["itemid"],
    "drgcodes": ["hadm_id", "drg_type"],
    "procedures_icd": ["hadm_id", "seq_num"],
    "services": ["hadm_id", "transfertime"],
}

# (child table, parent table, join keys)
RELATIONSHIPS = [
    ("diagnoses_icd", "patients", ["subject_id"]),
    ("labevents", "patients", ["subject_id"]),
    ("drgcodes", "patients", ["subject_id"]),
    ("procedures_icd", "patients", ["subject_id"]),
    ("services", "patients", ["subject_id"]),
    ("labevents", "d_labitems", ["itemid"]),
    ("diagnoses_icd", "d_icd_diagnoses", DIAGNOSIS_KEY),
]

# Allowed field values.
GENDERS = ("M", "F")
ICD_VERSIONS = ("9", "10")
MIN_AGE, MAX_AGE = 0, 120
