"""Small HR test tables in which nearly every row is an edge case.

All names and values are synthetic, and much of the text is deliberately malformed.
"""

from datetime import UTC, date, datetime
from math import inf, nan

INT_MAX = 2147483647
LONG_TEXT = "very long\n" * 400

MONDAY = datetime(2024, 11, 4, 23, 59, 59, 999000, UTC)
TUESDAY = datetime(2024, 11, 5, tzinfo=UTC)
PRE_EPOCH = datetime(1969, 12, 31, 23, 59, 59, 500000, UTC)

DEPARTMENTS = [
    (1, "Ledger", "Norvessa", 1000000),
    (2, "ledger", "Norvessa", 0),
    (5, "Équipe", "Saint-Orvèle", INT_MAX),
    (7, "Unknown", "*", INT_MAX),
    (9, "Unstaffed", "", -5),
]

EMPLOYEES = [
    (1, "Ana", "ML Engineer", date(2015, 1, 1), 60000, 1, False),
    (2, "Ben", "  data analyst ", date(2024, 12, 31), 200000, 1, False),
    (3, None, None, None, None, 2, True),
    (4, "Dee", "Data Analyst", date(2020, 6, 15), 59999, 2, True),
    (5, "Eli", "\tML engineer\xa0", date(2014, 12, 31), 70001, 1, True),
    (6, "Fay", "Chef", date(2020, 6, 15), 80002, None, True),
    (7, None, "Pilot", date(2025, 1, 2), 200001, 2, None),
    (8, "Hal", "front-end dev", date(2018, 3, 1), 65000, 2, False),
    (9, "", "Data Analyst", date(2018, 3, 1), 90000, 1, False),
    (10, " ANA\n", "qa 2nd-line|x| y", date(2015, 1, 1), INT_MAX, 10, False),
    (11, "Unknown", " \n", date(2018, 3, 1), -INT_MAX - 1, 5, None),
    (12, "unknown ", "试验lead o'neil", date(2018, 3, 1), 70000, 7, True),
    (13, LONG_TEXT, LONG_TEXT, date(1, 1, 1), 190000, 5, False),
    (14, "Жанна", "department_name", date(9999, 12, 31), 0, 5, True),
    (15, "Ivo", "Dtaa Analyst", date(2020, 6, 15), 69999, 1, False),
    (16, "Jo", "INTEGRATEUR a.b`c", date(2020, 6, 15), 199999, 1, False),
    (-17, "Kit", "integrateur", date(1500, 3, 1), None, None, False),
    (2**40, "Lev", "Data Analyst", date(2016, 2, 29), 45000, 1, True),
]

PROJECTS = [
    (1, "Atlas", "Research", date(2020, 1, 1), date(2020, 12, 31), 1000),
    (2, "atlas", " research\t", date(2020, 12, 31), None, 0),
    (4, "Backwards", "r&d", date(2021, 1, 1), date(2014, 12, 31), -1),
    (7, "Busy", "Upkeep", date(2021, 1, 1), date(2025, 1, 1), INT_MAX),
    (8, LONG_TEXT, "", date(2025, 1, 1), date(9999, 12, 31), 2001),
    (20, "Idle", "Upkeep", date(2024, 12, 31), date(2024, 12, 31), 1),
]

EMPLOYEE_PROJECTS = [
    (1, 1, "Lead"),
    (1, 2, None),
    (1, 7, " lead "),
    (1, 8, ""),
    (2, 7, None),
    (3, 7, "Member"),
    (4, 4, "Lead"),
    (6, 1, None),
    (6, 7, "lead"),
    (6, 99, "Lead"),
    (99, 1, "Aide"),
]

DEPARTMENT_BATCH = [
    (30, 1, MONDAY, "Ledger", "Eskadell", 3),
    (10, 1, MONDAY, "Ledger", "Quillmark", 1),
    (20, 1, None, "Ledger ", "", -INT_MAX - 1),
    (20, 1, None, "Ledger ", "", -INT_MAX - 1),
    (5, 2, MONDAY, "Legal", "Refused", 1),
    (50, 2, MONDAY, "Oversized", "Refused", INT_MAX + 1),
    (60, 3, TUESDAY, None, None, None),
    (70, 4, TUESDAY, "Legal", "Zephmoor", INT_MAX),
    (80, 4, TUESDAY, "ledger", "Norvessa", 0),
    (90, 5, TUESDAY, "Ledger ", "Zephmoor", 9),
]

EMPLOYEE_BATCH = [
    (
        19,
        1,
        MONDAY,
        100,
        "Mo",
        "late correction",
        "2021-03-16",
        "90000",
        1,
        True,
        "portal",
    ),
    (
        11,
        1,
        MONDAY,
        1,
        "Ana",
        "ML Engineer",
        "2015-01-01T08:30:00",
        "59999.5",
        99,
        None,
        "portal",
    ),
    (
        12,
        1,
        MONDAY,
        101,
        " mo ",
        " data ANALYST",
        " 2021-03-15 ",
        " +81.25e3 ",
        None,
        None,
        None,
    ),
    (
        12,
        1,
        MONDAY,
        101,
        " mo ",
        " data ANALYST",
        " 2021-03-15 ",
        " +81.25e3 ",
        None,
        None,
        None,
    ),
    (13, 1, TUESDAY, 102, None, None, None, None, 2, True, "Unknown"),
    (14, 1, TUESDAY, 3 * INT_MAX, "Big", "x", "2021/03/15", "1e10", 2, False, "portal"),
    (
        15,
        1,
        None,
        4 * INT_MAX,
        "Bigger",
        "x",
        "15.03.2021",
        "-1e10",
        2,
        False,
        "portal",
    ),
    (
        16,
        1,
        PRE_EPOCH,
        -3 * INT_MAX,
        "Small",
        "",
        "04/03/2021",
        "-2.5",
        5,
        False,
        "Portal",
    ),
    (
        17,
        1,
        MONDAY,
        INT_MAX,
        "Exact",
        "x",
        "15/03/2021",
        "2147483647.4",
        5,
        False,
        "portal",
    ),
    (20, 2, MONDAY, None, "No id", "Chef", "20210315", "81,250", 99, True, "sheets"),
    (21, 2, MONDAY, 103, "Nia", "Chef", "2021", "81250f", 1, False, "sheets"),
    (
        30,
        3,
        TUESDAY,
        104,
        "Oz",
        "Chef",
        "2021-02-30",
        "NaN",
        3 * INT_MAX,
        False,
        "sheets",
    ),
    (31, 3, TUESDAY, 2, "Ben", "Pilot", "0000-01-01", "1e999", 2, True, "sheets"),
    (
        40,
        4,
        TUESDAY,
        103,
        "MO",
        "Chef",
        "2021-03-16 23:59:59",
        "70000.9",
        1,
        False,
        "sheets",
    ),
    (41, 4, TUESDAY, 104, "Oz", "Chef", "", "70003.2", 1, False, "sheets"),
    (
        42,
        4,
        TUESDAY,
        105,
        "Pia",
        "Chef",
        "2021-03-15 24:00:00",
        "200000.2",
        1,
        True,
        "sheets",
    ),
    (43, 4, TUESDAY, 106, "Quin", "Chef", "2021-03-15\n", "81250\n", 7, True, "sheets"),
    (50, 5, MONDAY, 107, "Rae", "Chef", "1582-10-10", ".5", 1, True, ""),
    (51, 5, MONDAY, 108, "Sol", "Chef", "２０２１-03-15", "８１２５０", 1, True, ""),
    (60, 6, TUESDAY, 109, "Tam", "Chef", "2025-01-01", "000060000.", 1, True, "portal"),
    (61, 6, TUESDAY, 8, "Hal", "front-end dev", "pending", "", None, False, "portal"),
    (
        62,
        6,
        TUESDAY,
        2**40,
        "Lev",
        "Data Analyst",
        "2016-02-29",
        "45000",
        1,
        True,
        "portal",
    ),
    (70, 7, TUESDAY, 110, "Uma", "Chef", "2021-03-15", "70000", 10, False, "portal"),
    (20, 2, MONDAY, None, "No id", "Chef", "20210315", "81,250", 99, True, "sheets"),
    (
        10,
        1,
        MONDAY,
        100,
        "Mo",
        "qa engineer",
        "2021-03-15",
        "8.125E+04",
        5,
        False,
        "portal",
    ),
    (
        12,
        1,
        MONDAY,
        101,
        " mo ",
        " data ANALYST",
        " 2021-03-15 ",
        " +81.25e3 ",
        None,
        None,
        None,
    ),
]

PROJECT_BATCH = [
    (15, 1, MONDAY, "Atlas", "Research", "2020-01-01", "pending", "1000"),
    (
        10,
        1,
        MONDAY,
        "Atlas",
        "Research",
        "2020-01-01T08:30:00",
        " 2020-12-31 ",
        "999.5",
    ),
    (11, 1, MONDAY, "Atlas", "Research", "2020-01-01", None, "1000"),
    (11, 1, MONDAY, "Atlas", "Research", "2020-01-01", None, "1000"),
    (12, 1, MONDAY, "Atlas", "Research", "2020-01-01", "", "1e3"),
    (20, 2, None, None, None, None, None, None),
    (21, 2, MONDAY, "Comet", "Refused", "2022-01-01", None, "5"),
    (30, 3, TUESDAY, "Huge", "Upkeep", "2021", None, "2147483647.5"),
    (31, 3, TUESDAY, "Wordy", "Upkeep", "", None, "81k"),
    (40, 4, TUESDAY, "", "", "2022-01-01", "2021-01-01", "-2147483648.4"),
    (41, 4, TUESDAY, "Comet", "Upkeep", "2022-01-01", None, "-0.5"),
    (42, 4, TUESDAY, "Atlas ", "Upkeep", "2022-01-01", None, "0"),
    (43, 4, TUESDAY, "Idle", "Upkeep", "2024-12-31", "2024-12-31", "1"),
    (20, 2, None, None, None, None, None, None),
    (13, 1, MONDAY, "Atlas", "Research", "2020-01-01", "2020-12-31", "1000"),
]

ASSIGNMENT_BATCH = [
    (13, 1, MONDAY, 2, 1, "Second"),
    (11, 1, MONDAY, 1, 1, "Already stored"),
    (40, 4, TUESDAY, 110, 7, "Sent before the employee"),
    (20, 2, None, None, None, "No ids"),
    (21, 2, MONDAY, 3, 1, "Refused first"),
    (30, 3, TUESDAY, 3, 1, "Accepted later"),
    (30, 3, TUESDAY, 3, 1, "Accepted later"),
    (41, 4, TUESDAY, 3 * INT_MAX, 7, "Oversized"),
    (51, 5, PRE_EPOCH, 100, 7, "New hire"),
    (60, 6, TUESDAY, 555, 21, "Unknown to all"),
    (61, 6, TUESDAY, 555, 7, "Never arrives"),
    (62, 6, TUESDAY, 100, 21, "Names a generated id"),
    (20, 2, None, None, None, "No ids"),
    (10, 1, MONDAY, 2, 1, None),
    (39, 4, TUESDAY, 110, 7, "Late and earlier"),
]

LEGACY_EMPLOYEES = [
    (1, "Ana", "Chef", date(2015, 1, 1), 60000.5, 1),
    (2, "", "Chef", None, nan, None),
    (3, None, "chef", date(1970, 1, 1), None, 2),
    (4, "NaN", None, date(2020, 1, 1), -10.5, 2),
    (5, "Eli", None, date(2020, 1, 1), 3e9, 2),
    (6, "Fay", "Pilot", date(2020, 1, 1), inf, 2),
    (7, "Gus", "Pilot", date(2020, 1, 1), -inf, 2),
    (8, "Hal", "Pilot", date(2020, 1, 1), 70000.49, 2),
]

JOB_TITLES = [
    ("Data Analyst", "Insight"),
    ("DATA ANALYST", "Shouting"),
    ("ML Engineer", "Insight"),
    ("Intégrateur", "Operations"),
    ("Chief", "Leadership"),
    ("Chefs", "Kitchen"),
    ("QA", "Quality"),
]


def _make_upload_row(
    row_seq,
    employee_id,
    start_date,
    department_id,
    project_id,
    role=None,
    sender="north",
):
    employee_fields = "Wen", "Chef", start_date, "7.00005e4", department_id, None
    return (
        row_seq,
        row_seq // 10,
        MONDAY,
        employee_id,
        *employee_fields,
        project_id,
        role,
        sender,
    )


EMPLOYEE_UPLOADS = [
    _make_upload_row(12, "5e2", "16/3/2021", "2", "7.0", "Second"),
    _make_upload_row(10, " 0500", "04/03/2021", "#1", "6.5", "First"),
    _make_upload_row(
        11, "1", "03/15/2021", "99", "+20", "New pair of a stored employee"
    ),
    _make_upload_row(
        11, "1", "03/15/2021", "99", "+20", "New pair of a stored employee"
    ),
    _make_upload_row(
        11, "1", "03/15/2021", "99", "+20", "New pair of a stored employee"
    ),
    _make_upload_row(13, "1.4", "pending", None, "1", "Stored pair"),
    _make_upload_row(20, "abc", "17/03/2021 08:30:00", "1", None),
    _make_upload_row(21, "501", None, "1", "1", "Refused with its batch"),
    _make_upload_row(30, "502", None, "1", "tbd"),
    _make_upload_row(40, "503", None, "1", "1e30"),
    _make_upload_row(50, "504", None, "3", None),
    _make_upload_row(60, "1e30", " 04/03/2021 ", "4.5", None, sender=None),
    _make_upload_row(61, "-2.5", "20210315", "2", "2", sender="south"),
]

ACQUIRED_DEPARTMENTS = [
    (1, 1, "Without a location", None, 1),
    (2, 1, "Legal", "Eskadell", 1),
    (3, 1, "Repeats an id", "Eskadell", 2),
    (4, 2, "Ledger", "Quillmark", 3),
    (5, 3, "Legal", "Zephmoor", 4),
    (6, None, "Without an id", "Zephmoor", 5),
    (7, 4, None, "Zephmoor", None),
]

ACQUIRED_EMPLOYEES = [
    (1, 1, "Not Ana", None, None, 5, 1, None),
    (2, 600, "Of a department that is set aside", None, None, None, 4, True),
    (3, 600, "Xia", "chef", date(1970, 1, 1), -1, 3, True),
    (4, 600, "Repeats an id", None, None, None, 1, True),
    (5, 601, "Yul", None, None, None, None, None),
    (6, None, "Without an id", None, None, None, 2, False),
]

ACQUIRED_PROJECTS = [
    (1, 7, "Atlas", "First", date(2021, 1, 1), date(2021, 2, 2), 1),
    (2, 8, "Atlas", "Last", date(2022, 1, 1), None, 2),
    (3, 1, "Atlas ", "New", date(2022, 1, 1), None, 3),
    (4, 2, "Without a start", "New", None, None, 4),
]

ACQUIRED_EMPLOYEE_PROJECTS = [
    (1, 1, 8, "Stored under another id"),
    (2, 600, 8, "First"),
    (3, 600, 7, "Merges with the first"),
    (4, 600, 8, "Repeats a pair"),
    (5, 601, 1, None),
    (6, 2, 1, "Employee is only in our store"),
    (7, 601, 2, "Project is set aside"),
    (8, None, None, None),
]

TABLES = {
    "departments": DEPARTMENTS,
    "employees": EMPLOYEES,
    "projects": PROJECTS,
    "employee_projects": EMPLOYEE_PROJECTS,
    "department_batch": DEPARTMENT_BATCH,
    "employee_batch": EMPLOYEE_BATCH,
    "project_batch": PROJECT_BATCH,
    "assignment_batch": ASSIGNMENT_BATCH,
    "legacy_employees": LEGACY_EMPLOYEES,
    "job_titles": JOB_TITLES,
    "employee_uploads": EMPLOYEE_UPLOADS,
    "acquired_departments": ACQUIRED_DEPARTMENTS,
    "acquired_employees": ACQUIRED_EMPLOYEES,
    "acquired_projects": ACQUIRED_PROJECTS,
    "acquired_employee_projects": ACQUIRED_EMPLOYEE_PROJECTS,
}
