import datetime
import itertools
import re

import pytest
from pyspark.errors import StreamingQueryException

from loanloom.jobs.decisions import train_model
from loanloom.models.forest import Forest, ForestSpec
from loanloom.schema import TABLE_SCHEMAS
from loanloom.streaming.applications import ApplicationDecisions, InterestQuotes
from loanloom.streaming.replay import read_parquet_stream
from loanloom.streaming.reports import (
    AmountHistogram,
    DailyEmployerShare,
    DailyModelMetrics,
    IndustryRanking,
)
from tests.compare import assert_same_rows
from tests.rows import (
    HEADER,
    make_delivery,
    make_df,
    make_line,
    make_loan,
    prediction,
    make_submission,
    write_parquet_file,
)

JAN_1 = datetime.date(2026, 1, 1)
JAN_2 = datetime.date(2026, 1, 2)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Stream rows through a job and return its result, optionally crashing after a given step and restarting."""
    input_dir = tmp_path / "inbox"
    file_ids = itertools.count()
    input_dir.mkdir()

    def run_batch(job, table, rows, crash_after=None):
        write_parquet_file(table, rows, input_dir / f"{next(file_ids)}.parquet")
        stream_df = read_parquet_stream(spark, str(input_dir), TABLE_SCHEMAS[table])
        if crash_after:
            original_step = getattr(job, crash_after)

            def crash(*args):
                original_step(*args)
                raise InterruptedError

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(job, crash_after, crash)
                job.catch_up(stream_df)
        job.catch_up(stream_df)
        return job.result().collect()

    return run_batch


@pytest.fixture
def home(tmp_path):
    return str(tmp_path / "job")


def test_industry_ranking_updates_after_each_batch(spark, feed, home):
    job = IndustryRanking(spark, home)
    assert job.result().collect() == []
    assert feed(
        job, "loan_lines", make_delivery(1, HEADER, make_line(), make_line())
    ) == [("mining", 2, 1)]
    second_batch = make_delivery(
        2, make_line(industry=""), make_line(industry=""), make_line(industry="art")
    )
    actual = feed(job, "loan_lines", second_batch, crash_after="commit")
    assert_same_rows(actual, [("mining", 2, 1), (None, 2, 1), ("art", 1, 3)])


def test_resume_fails_if_commits_exist_without_checkpoint(spark, feed, home):
    job = InterestQuotes(spark, home)
    job.commit(job.result(), 0)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        feed(job, "loan_applications", [make_submission(1, 7)])


@pytest.mark.parametrize("step", ["write", "commit", "tidy"])
def test_submission_is_quoted_exactly_once_despite_duplicates_and_crashes(
    spark, feed, home, step
):
    job = InterestQuotes(spark, home, fold_after=2)
    first = make_submission(1, 7)
    second = make_submission(2, 7, total_loan=None)
    assert feed(job, "loan_applications", [first, first]) == [(1, 7, 7, 3846.0)]
    feed(job, "loan_applications", [first, second], crash_after=step)
    assert_same_rows(
        feed(job, "loan_applications", [first, second]),
        [(1, 7, 7, 3846.0), (2, 7, 7, None)],
    )


def test_deduplicates_across_batches_with_same_timestamp(
    spark, tmp_path, home, monkeypatch
):
    def get_offset_path(batch_id):
        return tmp_path / "job" / "checkpoint" / "offsets" / str(batch_id)

    def crash(*_):
        raise InterruptedError

    input_dir = tmp_path / "inbox"
    job = InterestQuotes(spark, home)
    input_dir.mkdir()
    write_parquet_file(
        "loan_applications", [make_submission(1, 7)], input_dir / "0.parquet"
    )
    stream_df = read_parquet_stream(
        spark, str(input_dir), TABLE_SCHEMAS["loan_applications"]
    )
    job.catch_up(stream_df)
    write_parquet_file(
        "loan_applications",
        [make_submission(1, 7), make_submission(2, 7)],
        input_dir / "1.parquet",
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(job, "write", crash)
        job.catch_up(stream_df)

    # Batch 1 is in the offset log and will be replayed. Give it batch 0's timestamp to simulate a clock rollback.
    timestamp_pattern = re.compile(r'"batchTimestampMs":\d+')
    get_offset_path(1).write_text(
        timestamp_pattern.sub(
            timestamp_pattern.search(get_offset_path(0).read_text())[0],
            get_offset_path(1).read_text(),
        )
    )
    get_offset_path(1).with_name(".1.crc").unlink()
    job.catch_up(stream_df)
    assert sorted(row.submission_id for row in job.result().collect()) == [1, 2]


def test_deduplicates_across_batches_within_one_run(spark, tmp_path, home):
    input_dir = tmp_path / "inbox"
    job = InterestQuotes(spark, home)
    input_dir.mkdir()
    for index in range(6):
        write_parquet_file(
            "loan_applications",
            [make_submission(0, 7), make_submission(index, 7)],
            input_dir / f"{index}.parquet",
        )
    reader = spark.readStream.schema(TABLE_SCHEMAS["loan_applications"]).option(
        "maxFilesPerTrigger", 2
    )
    job.catch_up(reader.parquet(str(input_dir)))
    assert job.commits.numbers() == [0, 1, 2]
    assert sorted(row.submission_id for row in job.result().collect()) == list(range(6))


@pytest.mark.parametrize("step", ["write", "commit"])
def test_histogram_applies_amendments_and_ignores_stale_submissions(
    spark, feed, home, step
):
    job = AmountHistogram(spark, home, fold_after=2)
    initial_rows = [
        make_submission(1, 7, submitted=5, total_loan=500.0),
        make_submission(2, 8, submitted=None, total_loan=None),
    ]
    assert_same_rows(
        feed(job, "loan_applications", initial_rows),
        [("[0,1000)", 0, 1), ("other", None, 1)],
    )
    amended_rows = [
        make_submission(3, 7, submitted=5, total_loan=2000.0),
        make_submission(0, 8, submitted=1, total_loan=2500.0),
    ]
    assert feed(job, "loan_applications", amended_rows, crash_after=step) == [
        ("[2000,3000)", 2000, 2)
    ]
    stale_rows = [
        *initial_rows,
        make_submission(9, 7, submitted=4),
        make_submission(10, 8, submitted=None),
    ]
    assert feed(job, "loan_applications", stale_rows) == [("[2000,3000)", 2000, 2)]


def test_late_submission_updates_only_its_event_date(spark, feed, home):
    job = DailyEmployerShare(spark, home)
    on_time_rows = [
        make_submission(1, 1, received=24),
        make_submission(2, 2, submitted=24),
        make_submission(3, 3, submitted=None),
    ]
    feed(job, "loan_applications", on_time_rows)
    late_row = make_submission(4, 4, submitted=23, received=2000, employer_type=None)
    actual = feed(
        job, "loan_applications", [*on_time_rows, late_row], crash_after="commit"
    )
    expected_updates = [(JAN_1, "usual", 1, 0, 0.5), (JAN_1, None, 1, 1, 0.5)]
    assert_same_rows(
        actual,
        [*expected_updates, (JAN_2, "usual", 1, 0, 1.0), (None, "usual", 1, 0, 1.0)],
    )
    assert_same_rows(
        job.commits.read_latest("rows", job.schema).drop("batch_id").collect(),
        expected_updates,
    )


def test_late_and_duplicate_predictions_count_toward_their_event_date(
    spark, feed, home
):
    job = DailyModelMetrics(spark, home)
    feed(job, "loan_scores", [prediction(1, 0.9, 1), prediction(2, 0.5, 0, scored=30)])
    actual = feed(
        job,
        "loan_scores",
        [prediction(1, 0.9, 1), prediction(3, 0.1, 1)],
        crash_after="commit",
    )
    assert_same_rows(
        actual,
        [("oak", JAN_1, 2, 0, 1, 0, 2 / 3, 0.8), ("oak", JAN_2, 0, 0, 0, 1, 1.0, 0.0)],
    )


def test_streaming_decisions_are_pinned_to_one_model_and_match_batch_scores(
    spark, feed, home, tmp_path
):
    loans_df = make_df(
        spark,
        "loans",
        [make_loan(n, industry="ab"[n % 2], is_default=n % 2) for n in range(60)],
    )
    model_path = str(tmp_path / "model")
    other_model_path = str(tmp_path / "other")
    train_model(loans_df, ForestSpec(("industry", "f0"), trees=3, depth=2), model_path)
    forest = Forest.load(spark, model_path)
    rows = [
        make_submission(1, 1, industry="a"),
        make_submission(2, 2, industry="b"),
        make_submission(3, 3, f0=None),
    ]

    feed(ApplicationDecisions(spark, home, model_path), "loan_applications", rows[:2])
    stream_rows = sorted(
        feed(ApplicationDecisions(spark, home, model_path), "loan_applications", rows)
    )
    assert [row.decision for row in stream_rows] == ["approve", "decline", "review"]
    batch_rows = sorted(
        forest.score(make_df(spark, "loan_applications", rows)).collect()
    )
    assert [row.score for row in stream_rows] == [row.score for row in batch_rows]

    forest.save(spark, other_model_path)
    with pytest.raises(ValueError, match="another model"):
        ApplicationDecisions(spark, home, other_model_path)


def test_decisions_use_saved_cutoff_and_reject_model_retrained_at_same_path(
    spark, feed, home, tmp_path
):
    loans_df = make_df(
        spark, "loans", [make_loan(n, is_default=int(n % 4 == 0)) for n in range(200)]
    )
    model_path = tmp_path / "model"
    spec = ForestSpec(("f0",), trees=3, depth=1, cutoff=0.1)
    train_model(loans_df, spec, str(model_path))
    (decision_row,) = feed(
        ApplicationDecisions(spark, home, str(model_path)),
        "loan_applications",
        [make_submission(1, 1)],
    )
    assert decision_row.score < 0.5 and decision_row.decision == "decline"

    archived_path = model_path.rename(tmp_path / "archived")
    train_model(loans_df, spec, str(model_path))
    with pytest.raises(ValueError, match="another model"):
        ApplicationDecisions(spark, home, str(model_path))
    assert ApplicationDecisions(spark, home, str(archived_path)).result().count() == 1
