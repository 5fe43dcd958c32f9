"""Test that only jobs, not operators, set the session's Arrow batch size."""

from feedpulse.llm import jobs
from feedpulse.llm.periodic_runs import collapse_periodic_runs
from tests.llm.corpus import make_documents_df

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_size_is_set_only_by_jobs_when_unset(spark, small_dir):
    spark.conf.set(ARROW_BATCH_BYTES_KEY, "16m")
    jobs.periodic_runs(spark, small_dir)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "16m"

    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    collapse_periodic_runs(make_documents_df(spark, [(1, "a b")])).collect()
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None
    jobs.periodic_runs(spark, small_dir)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "4m"
