"""Tests for graph, edit-distance, interval, outlier and date-format operators against brute force."""

import random
from datetime import date, timedelta
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from rostermill.core.literals import create_literal_df
from rostermill.operators.components import find_linked_groups
from rostermill.operators.date_layouts import infer_dates
from rostermill.operators.fuzzy import find_fuzzy_matches
from rostermill.operators.intervals import overlap_counts
from rostermill.operators.outliers import clip_outliers
from rostermill.plans.parsing import coerce_date, infer_date_layouts
from tests.support import assert_same_rows


def edit_distance(a, b):
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


def merge_overlapping_sets(sets):
    groups = []
    for members in sets:
        overlapping = [group for group in groups if group & members]
        groups = [group for group in groups if not group & members] + [
            members.union(*overlapping)
        ]
    return groups


def test_connected_components_handle_long_chains_hubs_and_random_links(spark):
    rng = random.Random(11)
    chain = [{i, i + 1} for i in range(600)]
    hub = [set(range(1000, 1500))]
    random_sets = [
        set(rng.sample(range(-400, -1), rng.randint(1, 3))) for _ in range(150)
    ]
    sets = chain + hub + random_sets
    rows = [(member, value) for value, members in enumerate(sets) for member in members]

    components_df = find_linked_groups(
        create_literal_df(spark, rows + rows, "id long, value int"), "id", ["value"]
    )

    expected_groups = [
        group for group in merge_overlapping_sets(sets) if len(group) > 1
    ]
    assert_same_rows(
        components_df,
        [(id_, min(group), len(group)) for group in expected_groups for id_ in group],
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark, limit):
    rng = random.Random(limit)

    def generate_words(count):
        return {
            "".join(rng.choices("abé😀", k=rng.randrange(10))) for _ in range(count)
        }

    texts = generate_words(400)
    entries = generate_words(60)
    matches_df = find_fuzzy_matches(
        create_literal_df(spark, zip([*texts, *texts, None]), "text string"),
        "text",
        create_literal_df(spark, zip(entries), "entry string"),
        "entry",
        limit,
    )
    pairs = (
        (text, entry, edit_distance(text, entry))
        for text, entry in product(texts, entries)
    )
    assert_same_rows(matches_df, [pair for pair in pairs if pair[2] <= limit])


def test_overlap_counts_match_brute_force_daily_counts(spark):
    rng = random.Random(2)
    days = [date(2020, 1, 1) + timedelta(i) for i in range(25)]
    end_dates = [None, *days]
    rows = [
        (rng.randrange(60), rng.choice(days), rng.choice(end_dates)) for _ in range(200)
    ]

    expected = []
    for key in {row_key for row_key, *_ in rows}:
        intervals = [
            (start, end or date.max) for row_key, start, end in rows if row_key == key
        ]
        counts = [sum(start <= day <= end for start, end in intervals) for day in days]
        peak_date = days[counts.index(max(counts))] if max(counts) else None
        expected.append((key, len(intervals), counts[12], max(counts), peak_date))
    df = create_literal_df(spark, rows, "key int, first date, last date")
    assert_same_rows(overlap_counts(df, ["key"], "first", "last", days[12]), expected)


@pytest.mark.parametrize("hot", ["false", "true", "key IS NULL"])
def test_overlap_counts_handle_nulls_and_duplicates_with_and_without_hot_keys(
    spark, hot
):
    jan_1, jan_2, jan_3 = (date(2020, 1, day) for day in (1, 2, 3))
    rows = [
        *[(None, jan_1, None)] * 2,
        (None, None, jan_2),
        (1, jan_3, jan_3),
        (1, jan_1, jan_2),
        (2, jan_3, jan_1),
        (3, None, jan_3),
        (4, None, None),
    ]
    df = create_literal_df(spark, rows, "key int, first date, last date")
    assert_same_rows(
        overlap_counts(df, ["key"], "first", "last", jan_2, F.expr(hot)),
        [
            (None, 2, 2, 2, jan_1),
            (1, 2, 1, 1, jan_1),
            (2, 1, 0, 0, None),
            (3, 0, 0, None, None),
        ],
    )
    assert overlap_counts(df.limit(0), ["key"], "first", "last", jan_2).isEmpty()


def compute_exact_clipped_stats(values):
    retained, passes = values, 0
    while len(retained) > 1:
        mean = Fraction(sum(retained), len(retained))
        variance = sum((value - mean) ** 2 for value in retained) / (len(retained) - 1)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if inliers == retained:
            break
        retained, passes = inliers, passes + 1
    return (
        len(values),
        len(retained),
        passes,
        min(retained),
        max(retained),
        sum(retained) / len(retained),
    )


def test_outlier_clipping_matches_exact_arithmetic(spark):
    rng = random.Random(4)
    groups = {
        "one per pass": [0] * 20 + [4**power for power in range(15)],
        "exactly three deviations": [0] * 17 + [-1, 1],
        "exactly three, with a root that rounds down": [100000] * 17 + [50840, 149160],
        "just over three": [100000] * 17 + [50840, 149161],
        "as far apart as can be": [0] * 17 + [1 - 2**31, 2**31 - 1],
        "close together and huge": [2**31 - 1 - offset for offset in [0, 1] * 20 + [9]],
        "heavy tails": [
            int(100 * rng.paretovariate(1)) * rng.choice([-1, 1]) for _ in range(500)
        ],
        "alone": [5],
        None: [7, 7, 7],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("nulls", None)
    ]
    clipped_df = clip_outliers(
        create_literal_df(spark, rows, "key string, x int"), "x", ["key"]
    )
    assert_same_rows(
        clipped_df,
        [(key, *compute_exact_clipped_stats(values)) for key, values in groups.items()],
    )


def test_date_format_is_inferred_per_source(spark):
    expected = [
        ("europe", "15/03/2021", date(2021, 3, 15), "dd/MM/yyyy", "certain", 1.0),
        ("europe", "16/3/2021 08:30", date(2021, 3, 16), "dd/MM/yyyy", "certain", 1.0),
        ("europe", "17/03/2021", date(2021, 3, 17), "dd/MM/yyyy", "certain", 1.0),
        ("europe", "03/18/2021", date(2021, 3, 18), "MM/dd/yyyy", "certain", 1.0),
        ("europe", "04/03/2021", date(2021, 3, 4), "dd/MM/yyyy", "inferred", 0.75),
        ("america", "03/15/2021", date(2021, 3, 15), "MM/dd/yyyy", "certain", 1.0),
        ("america", "04/03/2021", date(2021, 4, 3), "MM/dd/yyyy", "inferred", 1.0),
        ("america", "March 5, 2021", date(2021, 3, 5), "MMMM dd, yyyy", "certain", 1.0),
        ("mixed", "15/03/2021", date(2021, 3, 15), "dd/MM/yyyy", "certain", 1.0),
        ("mixed", "16/03/2021", date(2021, 3, 16), "dd/MM/yyyy", "certain", 1.0),
        ("mixed", "03/17/2021", date(2021, 3, 17), "MM/dd/yyyy", "certain", 1.0),
        ("mixed", "04/03/2021", date(2021, 3, 4), "dd/MM/yyyy", "guessed", 2 / 3),
        (None, "04/03/2021", date(2021, 4, 3), "MM/dd/yyyy", "guessed", 0.5),
        (None, "05.05.2021", date(2021, 5, 5), "MM.dd.yyyy", "certain", 1.0),
        (None, "5-OCT-2021", date(2021, 10, 5), "dd-MMM-yyyy", "certain", 1.0),
        (None, " 20210315 ", date(2021, 3, 15), "yyyyMMdd", "certain", 1.0),
        (None, "2021-02-30", None, None, "unreadable", None),
        (None, "2021", None, None, "unreadable", None),
        (None, "", None, None, "unreadable", None),
        (None, None, None, None, "missing", None),
    ]
    df = create_literal_df(
        spark, [row[:2] for row in expected], "source string, text string"
    )
    assert_same_rows(infer_dates(df, "text", ["source"]), expected)


def test_majority_format_is_used_below_confidence_threshold(spark):
    date_strings = ["15/03/2021"] * 74 + ["03/15/2021"] * 26 + ["04/03/2021"]
    df = create_literal_df(
        spark, [("office", text) for text in date_strings], "source string, text string"
    )
    [row] = infer_dates(df, "text", ["source"]).filter("text = '04/03/2021'").collect()
    assert (row.parsed_date, row.status, row.confidence) == (
        date(2021, 3, 4),
        "guessed",
        0.74,
    )


def test_inferred_formats_parse_all_dates_that_declared_formats_parse(
    spark, sample_data
):
    both_feeds_df = infer_date_layouts(spark, sample_data)
    inferred_rows = both_feeds_df.filter("table_name = 'employee_batch'").collect()
    declared_rows = coerce_date(spark, sample_data).collect()
    assert len(inferred_rows) == len(declared_rows)

    inferred_by_seq = {row.row_seq: row for row in inferred_rows}
    for row in declared_rows:
        inferred_row = inferred_by_seq[row.row_seq]
        if row.start_date and inferred_row.parsed_date != row.start_date:
            # The sample mixes dd/MM/yyyy and MM/dd/yyyy, so some dates are ambiguous.
            assert (
                inferred_row.layout == "dd/MM/yyyy" and inferred_row.status != "certain"
            )
    unparsed_count = sum(row.parsed_date is None for row in inferred_rows)
    assert unparsed_count < sum(row.start_date is None for row in declared_rows)
