"""The physical plans keep the properties that matter at scale."""

from repopulse.plans import batches, running, sightings


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_language_filter_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(batches.batch_recent_pushes(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "language" in line]
    assert scans and all("PushedFilters: [" in line and "In(language," in line for line in scans)
    assert all("description" not in line for line in scans)


def test_top_k_is_trimmed_before_the_shuffle(spark, small_dir):
    plan = running.top_words(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    text = running.top_words(spark, small_dir)._jdf.queryExecution().toString()
    assert "Partial" in text and "Final" in text


def test_first_sightings_aggregate_before_the_shuffle(spark, small_dir):
    text = sightings.first_seen(spark, small_dir)._jdf.queryExecution().toString()
    assert "partial_min" in text
