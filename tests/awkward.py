"""Edge-case rows for every input table. All names, text and malformed records are synthetic."""

import json
import math
from datetime import datetime

BOM = "\N{BYTE ORDER MARK}"
NBSP = "\N{NO-BREAK SPACE}"
MARCH, APRIL = "1711929599999.0", "1711929600000"

TERMS = {
    "strong_bio_industry": ["biotech", "biotech research"],
    "weak_bio_industry": ["public health"],
    "bio_job": ["genom", "genomics", "gmp", "oncology"],
    "computational_job": ["python", "sas", "c++", "machine learning", "remote  data"],
    "strong_title": ["informatics", "bioinformatics"],
    "company_bio": ["pharma", "biotech", "vaccines"],
    "company_computational": ["big data"],
    "exclude_title": ["warehouse", " rn ", "café"],
    "core_evidence": ["omics", " ai "],
    "business_title": ["finance", "assistant", "erp", "hr "],
    "service_title": ["medical assistant", "nurse"],
    "ai_ml": ["rag", " ai ", "machine learning"],
    "data_science": ["statistic"],
    "comp_bio": ["omics", "genomics"],
    "biotech_domain": ["gmp", "omics"],
    "tools": ["sql", "nosql", ".net", "python"],
    "stop_words": ["the", "and", "in", "of"],
}
RULES = [
    ("science_taxonomy", "genomics", "Omics", 2),
    ("science_taxonomy", "python", "Digital", 2),
    ("science_taxonomy", "gmp", None, 1),
    ("science_taxonomy", "oncology", "Cancer", None),
    ("work_taxonomy", "scientist", "All", 7),
    ("work_taxonomy", "lead", "Oversight", 1),
]


def make_posting(job_id, company_id, title, description, **extra):
    return dict(
        job_id=job_id,
        company_id=company_id,
        title=title,
        description=description,
        **extra,
    )


POSTINGS = [
    make_posting(
        1, 10, "Bioinformatics Scientist", "Genomics in Python", normalized_salary=9e4
    ),
    make_posting(
        2, 10, "Analyst", "Python3, SAS and IND/NDA; AGENDA Ind.", listed_time=MARCH
    ),
    make_posting(3, 10, "RN Oncology", None, company_name="b ", listed_time=APRIL),
    make_posting(
        4, 10, "Oncology RN Lead", "", company_name="B", original_listed_time=MARCH
    ),
    make_posting(
        5, 11, "CAFÉ Lead", "GMP\r\nwork\rand\n", original_listed_time=APRIL + "\n"
    ),
    make_posting(6, None, None, None, listed_time="0", original_listed_time="0"),
    make_posting(
        7, 99, "Clerk", "Kansas enrollment", skills_desc="gmp, machine", listed_time="7"
    ),
    make_posting(
        8, 12, f"{NBSP}\t", "c++ remote", listed_time="7", original_listed_time="9" * 13
    ),
    make_posting(
        9, 13, "Life", 'science "quoted", back\\slash\\', normalized_salary=math.nan
    ),
    make_posting(
        10, 13, "life  science", "NA", location="None", normalized_salary=math.inf
    ),
    make_posting(
        -1,
        11,
        "#1 研究 🚀",
        "_llm llm_ éllmé\x1cthe a of 42",
        original_listed_time="1" * 14,
    ),
    make_posting(
        2**63 - 1,
        2**63 - 1,
        '"',
        "Pharmacy " + "x " * 40_000 + "NLP",
        normalized_salary=0.1,
    ),
]

HEADER = "job_id,agent_row_id,ai_manual_label,ai_role,ai_confidence"
LABEL_FILES = {
    "returned/batch_10.csv": f"{HEADER}\n1,a,Core,Data,0.9\n2,b,Core,,high\n,c,Exclude,,.5\n",
    "returned/batch_2.csv": (
        f'{BOM}"ai_manual_label",job_id\r\nExclude,1.0\r\n\r\n"Co""re",x\r\nCore,1'
    ),
    "returned/[x] 50% é.csv": f'{HEADER},ai_notes\n3,a, Core{NBSP},"a,\r\nb"c,0.90,None\n4\n""\n',
    "returned/_hidden.csv": 'job_id,job_id,ai_role\n5,6,lone\rreturn\n1234567890123456789,,a"b\\\n',
    "returned/.csv": f"\n\n{HEADER}",
    "returned/empty.csv": "",
    "returned/blank.csv": f"{BOM}\r\n\n",
    "returned/cut.csv": f'{HEADER}\n1,2,3,4,5,6\n1,"never closed\n',
    "returned/wide.csv": f"{HEADER}\n" + "9,,Core\n" * 5 + "9,,,,,\n",
    "returned/late cut.csv": f"{HEADER}\n" + "9,,Core\n" * 5 + '"',
    "returned/upper.CSV": f"{HEADER}\n1,z,Unsure\n",
    "returned/old/batch_2.csv": f"{HEADER}\n1,z,Unsure\n",
    "returned/LOG": "not a table",
    "review/a.csv": (
        "qc_final_label,final_label,final_intensity,qc_final_role,job_id\nCore,,1,R,7.0\nx\n"
    ),
    "review/b.csv": "final_label,qc_notes\nCore,n\n",
    "review/c.csv": '"',
    "batch_2.csv": "é",
}

REVIEWED_LABELS = [
    (
        1,
        "A",
        "Finance Lead",
        "budgets and sql",
        "Core",
        "Core",
        "2.0",
        "Money",
        None,
        "0.9",
        "No",
    ),
    (
        2,
        "a",
        "Finance Lead",
        "economics, NoSQL",
        " Core",
        "Core",
        "1.05",
        "Data",
        "ok",
        "0.90",
    ),
    (
        3,
        None,
        "Medical Assistant",
        "clinic",
        None,
        "Core",
        None,
        None,
        None,
        None,
        f"{NBSP}FALSE",
    ),
    (4, "", "Head of HR", None, "Exclude", "Core", "3", "All", "", "All", "0.0"),
    (
        5,
        "A",
        "Night Nurse",
        "",
        "Exclude",
        "Core ",
        " 1",
        " Care ",
        'a\r\n"b"',
        "High",
        "nan",
    ),
    (6, "A", None, None, "Adjacent", "Adjacent", "high", "Bench", None, "high", ""),
    (7, "A ", "Nurse", "AI", "core", "Core", "2..00", "Data", None, "0.9", "Yes"),
    (
        8,
        "#",
        "Bench Lead",
        "sql and budgets",
        "Core",
        "Adjacent",
        "1.5",
        "a\nb",
        None,
        "`.`",
        "0",
    ),
    (
        77,
        "A",
        "Storage",
        "clinic\x1fbudgets",
        "Core",
        "core",
        "0.0",
        "Data",
        None,
        "0.9",
        "None",
    ),
    (78, "A", "Clerk", "x", "Core", None, "0", "Data", None, "0.9", "no"),
]

REQUEST_BODIES = [
    json.dumps({"title": f" Data{NBSP} Lead", "description": "a\r\nb 🚀"}),
    "{}",
    '{"title": " ", "client": {"title": 3}}',
    '{"Title": "x"}',
    '{"title": null}',
    '{"description": ["a"]}',
    '[{"title": "x"}]',
    "null",
    '{"title": "cut',
    "",
    None,
]
# 02:30 on this date falls in the DST gap of the test session's time zone.
SENT_AT = datetime(2024, 3, 10, 2, 30)
REQUESTS = [
    (request_id, SENT_AT.replace(hour=request_id % 3 + 1), body)
    for request_id, body in enumerate(REQUEST_BODIES)
]

# Bridge table rows with an unmatched or null foreign key.
ORPHAN_SKILLS = [(2, "a"), (3, None), (None, "A")]
ORPHAN_INDUSTRIES = [(6, 3238), (55, 12), (None, 12)]

TABLES = {
    "postings": POSTINGS,
    "companies": [
        (10, "Ten", "Pharma and big data", "x", "NA", "0"),
        (10, "Ten", "Pharma and big data", "x", "NA", "0"),
        (10, "Ten", None),
        (10, "Other ten", "A shop"),
        (11, None, ""),
        (14, "No postings", "biotech"),
    ],
    "job_skills": [(1, "A"), (1, "B"), (1, "A"), (7, "L"), (8, "D"), *ORPHAN_SKILLS],
    "skills": [
        ("A", "b"),
        ("B", "B"),
        ("L", "Learning; fast"),
        ("D", "Data"),
        ("N", None),
    ],
    "job_industries": [
        (1, 12),
        (1, 12),
        (1, 15),
        (3, 7),
        (4, 7),
        (7, 12),
        *ORPHAN_INDUSTRIES,
    ],
    "industries": [(12, "Biotech Research"), (15, None), (7, "Public Health")],
    "company_industries": [(10, None), (12, "Vaccines"), (None, "biotech")],
    "company_specialities": [
        (12, ""),
        (12, " pharma"),
        (12, "biotech; 🚀"),
        (12, "ｚ"),
        (11, None),
    ],
    "lexicon_terms": [(name, term) for name, terms in TERMS.items() for term in terms]
    + RULES,
    "batch_files": [
        (path, datetime(2024, 5, 21 - index, 23, 59), content)
        for index, (path, content) in enumerate(LABEL_FILES.items())
    ],
    "reviewed_labels": REVIEWED_LABELS,
    "predict_requests": REQUESTS + REQUESTS[:2] + REQUESTS[-1:] * 3,
}
