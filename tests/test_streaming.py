"""Streams end in the same state however their rows are ordered, cut, repeated or interrupted."""

import random
from pathlib import Path

import pytest
from pyspark import StorageLevel

from rostermill.core.parallel import map_concurrently
from rostermill.core.scratch import materialize
from rostermill.hr.schema import ASSIGNMENT_BATCH, EMPLOYEE_BATCH, PROJECT_BATCH
from rostermill.operators import joins
from rostermill.plans.loading import upsert_projects
from rostermill.sources import store as store_module
from rostermill.sources.store import Store
from rostermill.streaming import jobs
from rostermill.streaming.increments import (
    Increment,
    process_available,
    union_feeds,
    replay_feed,
    start,
    read_feed_stream,
)
from rostermill.streaming.loads import (
    AssignmentInserts,
    EmployeeInserts,
    ProjectUpserts,
)
from rostermill.streaming.reports import (
    DailyIssueCounts,
    EmployeePreprocessor,
    LiveSalaries,
)
from tests import awkward
from tests.support import assert_same_rows, collect_sorted_rows, write_data, write_file

JOBS = [
    jobs.stream_insert_employees,
    jobs.stream_upsert_projects,
    jobs.stream_insert_assignments,
    jobs.stream_prepare_employees,
    jobs.stream_daily_issue_counts,
    jobs.stream_salary_by_department_position,
]
parametrize_jobs = pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)


def collect_job_output(job, result, root):
    """A job's rows, without ids that depend on arrival, and the rows it has quarantined."""
    rows = result.drop("project_id") if job is jobs.stream_upsert_projects else result
    store = Store(result.sparkSession, root)
    quarantines = [
        store.report(table.name).read() for table in Path(root).glob("*_quarantine")
    ]
    return [row for frame in (rows, *quarantines) for row in frame.collect()]


def make_employee_row(
    row_seq, employee_id, position="Chef", salary="70000", department_id=1
):
    """A made-up feed row."""
    return (
        row_seq,
        1,
        None,
        employee_id,
        "Vi",
        position,
        None,
        salary,
        department_id,
        False,
        None,
    )


class LandingZone:
    """A folder in which feed files land one at a time."""

    def __init__(self, spark, folder, spec):
        self.folder, self.spec = folder / spec.name, spec
        self.folder.mkdir()
        self.stream = read_feed_stream(spark, str(self.folder), spec)

    def deliver(self, *rows):
        write_file(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet", self.spec, rows
        )


@pytest.fixture(scope="module")
def unbroken(spark, awkward_data, tmp_path_factory):
    """Each job's outcome when it reads the awkward feeds as they are, without a stop."""
    roots = {job: tmp_path_factory.mktemp(job.__name__) for job in JOBS}

    def run(job):
        return job, collect_job_output(
            job, job(spark, awkward_data, roots[job]), roots[job]
        )

    return dict(map_concurrently(spark, run, JOBS))


@pytest.fixture
def store(spark, tmp_path, awkward_data):
    return Store(spark, tmp_path / "out", awkward_data)


@parametrize_jobs
def test_order_cuts_and_repeats_do_not_matter(spark, unbroken, tmp_path, job):
    stored = {
        name: rows
        for name, rows in awkward.TABLES.items()
        if not name.endswith("_batch")
    }
    chance, pieces = random.Random(job.__name__), {}
    for spec in (EMPLOYEE_BATCH, PROJECT_BATCH, ASSIGNMENT_BATCH):
        rows = awkward.TABLES[spec.name] + chance.sample(awkward.TABLES[spec.name], 8)
        chance.shuffle(rows)
        pieces[spec.name] = {
            f"{number}.parquet": rows[number::4] for number in range(4)
        }
    shuffled = write_data(tmp_path / "data", **stored, **pieces)

    result = job(spark, shuffled, tmp_path / "out")
    assert_same_rows(collect_job_output(job, result, tmp_path / "out"), unbroken[job])


@parametrize_jobs
def test_stream_stopped_after_every_write_ends_like_an_unbroken_one(
    spark, awkward_data, unbroken, tmp_path, run_with_stops, job
):
    resumed = run_with_stops(lambda: job(spark, awkward_data, tmp_path))
    assert_same_rows(collect_job_output(job, resumed, tmp_path), unbroken[job])


def test_each_bad_row_is_quarantined_once_with_its_reasons(unbroken):
    def quarantined(job):
        return sorted(
            (row.row_seq, row.reason) for row in unbroken[job] if "reason" in row
        )

    assert quarantined(jobs.stream_insert_employees) == [
        (20, "null_employee_id"),
        (30, "unknown_department"),
        (70, "unknown_department"),
    ]
    assert quarantined(jobs.stream_upsert_projects) == [
        (
            20,
            "project_name missing, project_type missing, start_date missing, budget missing",
        ),
        (30, "start_date unreadable, budget out_of_range"),
        (31, "start_date unreadable, budget unreadable"),
    ]
    assert quarantined(jobs.stream_insert_assignments) == [
        (20, "employee_id missing, project_id missing"),
        (60, "project_id unknown"),
        (62, "project_id unknown"),
    ]


def test_single_file_is_replayed_in_several_increments(store, awkward_data):
    sizes = []
    stream = replay_feed(store, awkward_data, EMPLOYEE_BATCH)
    process_available(
        store, "count", stream, lambda increment: sizes.append(increment.rows.count())
    )
    assert len(sizes) == 3 and sum(sizes) == len(awkward.EMPLOYEE_BATCH)


@pytest.mark.parametrize("files", [1, 2, 3, 10])
def test_feed_is_replayed_alike_however_its_files_are_cut_and_typed(
    spark, store, tmp_path, files
):
    rows = [(seq, 1, None, f"P{seq}", "", "2020-01-01", None, seq) for seq in range(30)]
    numeric_budget = PROJECT_BATCH.with_columns(budget="bigint")
    for number in range(files):
        path = tmp_path / "project_batch.parquet" / f"{number}.parquet"
        write_file(path, numeric_budget, rows[number::files])

    seen = []
    stream = replay_feed(store, tmp_path, PROJECT_BATCH, increment_rows=7)
    process_available(
        store,
        "collect",
        stream,
        lambda increment: seen.append(increment.rows.collect()),
    )
    assert sorted(map(len, seen)) == [2, 7, 7, 7, 7]
    assert_same_rows(sum(seen, []), [(*row[:-1], str(row[-1])) for row in rows])


def test_landed_files_are_taken_in_increments_of_bounded_bytes(spark, store, tmp_path):
    landing = LandingZone(spark, tmp_path, EMPLOYEE_BATCH)
    sizes = []
    for row_seq in range(3):
        landing.deliver(make_employee_row(row_seq, 500))
    stream = read_feed_stream(
        spark, str(landing.folder), EMPLOYEE_BATCH, increment_bytes=1
    )
    process_available(
        store, "count", stream, lambda increment: sizes.append(increment.rows.count())
    )
    assert sizes == [1, 1, 1]


def test_late_streamed_row_does_not_overwrite_a_batch_load(spark, tmp_path):
    def data(row_seq, name="Atlas"):
        row = (row_seq, 1, None, name, "", "2020-01-01", None, str(row_seq))
        return write_data(tmp_path / str(row_seq), project_batch=[row])

    upsert_projects(spark, data(50), tmp_path / "out")
    upsert_projects(spark, data(60, "Other"), tmp_path / "out")
    projects = jobs.stream_upsert_projects(spark, data(10), tmp_path / "out")
    assert collect_sorted_rows(projects.select("project_name", "budget")) == [
        ("Atlas", 50),
        ("Other", 60),
    ]


def test_scratch_space_does_not_grow_with_the_increments(spark, store, awkward_data):
    scratch = Path(spark.conf.get("spark.checkpoint.dir"), "rostermill")
    sizes = []

    def use_scratch(increment):
        map_concurrently(spark, materialize, [increment.rows, increment.rows])
        sizes.append(len(list(scratch.glob("*/scratch-*"))))

    process_available(
        store,
        "scratch",
        replay_feed(store, awkward_data, EMPLOYEE_BATCH, 1),
        use_scratch,
    )
    assert len(sizes) > 20 and len(set(sizes)) == 1


def test_running_query_lets_a_late_earlier_row_win(spark, store, tmp_path):
    landing = LandingZone(spark, tmp_path, EMPLOYEE_BATCH)
    inserts = EmployeeInserts(store)
    query = start(
        store, "inserts", landing.stream, inserts, interval="100 milliseconds"
    )
    winners = []
    try:
        for row_seq in (20, 30, 10):
            landing.deliver(make_employee_row(row_seq, 500))
            query.processAllAvailable()
            winners += collect_sorted_rows(
                inserts.employees.read().select("source_row_seq").dropna()
            )
    finally:
        query.stop()
    assert winners == [(20,), (20,), (10,)]


def test_project_ids_never_change_and_late_rows_never_overwrite(spark, store, tmp_path):
    landing = LandingZone(spark, tmp_path, PROJECT_BATCH)
    upserts = ProjectUpserts(store)

    def send(*rows):
        sent = (
            (seq, 1, None, name, "", "2020-01-01", None, str(seq)) for seq, name in rows
        )
        landing.deliver(*sent)
        process_available(store, "upserts", landing.stream, upserts)
        touched = upserts.projects.read().filter("source_row_seq IS NOT NULL")
        return collect_sorted_rows(
            touched.select("project_name", "project_id", "budget")
        )

    assert send((50, "New")) == [("New", 21, 50)]
    assert send((40, "New"), (10, "Newer")) == [("New", 21, 50), ("Newer", 22, 10)]
    assert send((60, "New"), (5, "Busy")) == [
        ("Busy", 7, 5),
        ("New", 21, 60),
        ("Newer", 22, 10),
    ]


def test_assignment_waits_until_its_employee_arrives(spark, store, tmp_path):
    pairs, people = (
        LandingZone(spark, tmp_path, spec)
        for spec in (ASSIGNMENT_BATCH, EMPLOYEE_BATCH)
    )
    both = union_feeds(assignments=pairs.stream, employees=people.stream)
    inserts = AssignmentInserts(store)

    def state():
        process_available(store, "inserts", both, inserts)
        roles = (
            inserts.assignments.read()
            .filter("employee_id = 500")
            .select("role_on_project")
        )
        return inserts.pairs.read().first().status, collect_sorted_rows(roles)

    pairs.deliver((20, 1, None, 500, 7, "Sent second"))
    assert state() == ("waiting", [])
    people.deliver(make_employee_row(1, 500))
    assert state() == ("released", [("Sent second",)])
    pairs.deliver((10, 1, None, 500, 7, "Sent first"))
    assert state() == ("released", [("Sent first",)])


@pytest.mark.parametrize(
    ("threshold", "broadcast_keys", "reads"),
    [("10m", 100, 1), ("-1", -1, 1), ("-1", 100, 3)],
    ids=["small tables", "large tables and feed", "large tables and small feed"],
)
def test_assignment_feeds_are_read_once_and_again_only_for_a_shared_broadcast(
    store, awkward_data, configure, monkeypatch, threshold, broadcast_keys, reads
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    both = union_feeds(
        assignments=replay_feed(store, awkward_data, ASSIGNMENT_BATCH),
        employees=replay_feed(store, awkward_data, EMPLOYEE_BATCH),
    )
    query = start(store, "inserts", both, AssignmentInserts(store))
    query.awaitTermination()
    read = sum(progress.numInputRows for progress in query.recentProgress)
    assert read == reads * (len(awkward.ASSIGNMENT_BATCH) + len(awkward.EMPLOYEE_BATCH))


def test_increment_is_cached_on_disk_and_freed_even_after_a_failure(spark):
    increment = Increment(
        spark.range(3).selectExpr("id AS row_seq", "'x' AS unused"), "step"
    )
    with pytest.raises(InterruptedError), increment.cached("row_seq") as cached:
        assert collect_sorted_rows(cached.rows) == [(0,), (1,), (2,)]
        assert cached.rows.storageLevel == StorageLevel.DISK_ONLY
        raise InterruptedError("stopped by the test")
    assert cached.rows.storageLevel == StorageLevel.NONE


def test_assignment_inserts_take_nulls_repeats_and_empty_deliveries(
    spark, store, tmp_path
):
    pairs, people = (
        LandingZone(spark, tmp_path, spec)
        for spec in (ASSIGNMENT_BATCH, EMPLOYEE_BATCH)
    )
    both = union_feeds(assignments=pairs.stream, employees=people.stream)
    inserts = AssignmentInserts(store)
    # Made up for the test: employee 2 is stored, 500 arrives later and 501 never does.
    ids = [(None, 7), (2, None), (2, 7), (2, 1), (2, 1), (500, 7), (501, 7)]
    sent = [(row_seq, 1, None, *pair, None) for row_seq, pair in enumerate(ids)]
    hires = [
        make_employee_row(1, None),
        make_employee_row(2, 500),
        make_employee_row(2, 500),
    ]
    for landing, rows in (
        (pairs, []),
        (pairs, sent * 2),
        (people, hires),
        (pairs, sent),
    ):
        landing.deliver(*rows)
        process_available(store, "inserts", both, inserts)

    assert collect_sorted_rows(inserts.pairs.read()) == [
        (2, 1, None, 3, "inserted"),
        (500, 7, None, 5, "released"),
        (501, 7, None, 6, "waiting"),
    ]
    written = inserts.assignments.read().filter("source_row_seq IS NOT NULL")
    assert collect_sorted_rows(written) == [(2, 1, None, 3), (500, 7, None, 5)]
    assert collect_sorted_rows(inserts.quarantine.read()) == [
        (*sent[0], "employee_id missing"),
        (*sent[1], "project_id missing"),
    ]


def test_correction_moves_an_employee_and_empties_their_cell(spark, store, tmp_path):
    landing = LandingZone(spark, tmp_path, EMPLOYEE_BATCH)
    salaries = LiveSalaries(store)

    def send(row):
        landing.deliver(row)
        process_available(store, "salaries", landing.stream, salaries)
        cells = salaries.report.read().filter("department_name = 'Unstaffed'")
        return collect_sorted_rows(
            cells.select("position", "employee_count", "avg_salary")
        )

    assert send(make_employee_row(10, 500, "baker", "70000.1", 9)) == [
        ("Baker", 1, 70000.1)
    ]
    assert send(make_employee_row(30, 500, "pilot", "5", 9)) == [("Pilot", 1, None)]
    assert send(make_employee_row(20, 500, "baker", "80000", 9)) == [("Pilot", 1, None)]
    assert send(make_employee_row(40, 500, "pilot", "80000", None)) == []


def test_long_stream_is_compacted_without_changing_its_result(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_LIVE_PARTS", 2)
    landing = LandingZone(spark, tmp_path, EMPLOYEE_BATCH)
    salaries = LiveSalaries(store)
    for row_seq in (20, 40, 30, 50, 10):
        landing.deliver(
            make_employee_row(row_seq, 500, "baker", str(70000 + row_seq), 9)
        )
        process_available(store, "salaries", landing.stream, salaries)

    assert salaries.records.superseded_folders()
    cells = salaries.report.read().filter("department_name = 'Unstaffed'")
    assert collect_sorted_rows(cells.select("employee_count", "avg_salary")) == [
        (1, 70050.0)
    ]


def test_stream_that_lost_its_checkpoint_counts_no_row_twice(spark, store, tmp_path):
    landing = LandingZone(spark, tmp_path, EMPLOYEE_BATCH)
    counts = DailyIssueCounts(store)
    landing.deliver(*awkward.EMPLOYEE_BATCH[:10])
    process_available(store, "first-checkpoint", landing.stream, counts)
    landing.deliver(*awkward.EMPLOYEE_BATCH[10:])
    process_available(store, "new-checkpoint", landing.stream, counts)

    dated = {
        row_seq for row_seq, _, entered_at, *_ in awkward.EMPLOYEE_BATCH if entered_at
    }
    assert sum(day.row_count for day in counts.days.read().collect()) == len(dated)


def test_fitted_statistics_survive_a_restart_with_other_employees(
    spark, store, small_data
):
    fitted = EmployeePreprocessor(store).fitted
    assert EmployeePreprocessor(Store(spark, store.root, small_data)).fitted == fitted
    assert EmployeePreprocessor(Store(spark, None, small_data)).fitted != fitted
