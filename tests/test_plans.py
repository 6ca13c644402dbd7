"""Physical plans of the main jobs: no Python evaluation, pruned scans."""

from vectorloom.plans import baskets, evaluation, exploration, sessions
from vectorloom.session import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_roll_up_and_vectors_stay_in_the_jvm(spark, sf001):
    clicks = read_table(spark, sf001, "web_sessions")
    for df in (
        sessions.session_rollup(clicks),
        sessions.session_vectors(spark, clicks).vectors,
        baskets.basket_features(spark, read_table(spark, sf001, "trip_lines"))[0],
        evaluation.run_log_loss(spark, sf001),
    ):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(exploration.visit_weekday(spark, sf001))
    assert "ReadSchema: struct<visit_number:bigint,weekday:string>" in plan or (
        "visit_number" in plan and "department_description" not in plan
    )


def test_filter_reaches_the_scan(spark, sf001):
    plan = _plan(exploration.known_department_lines(spark, sf001))
    assert "PushedFilters: [IsNotNull(department_description), Not(EqualTo(department_description,NULL))]" in plan


def test_session_vectors_need_no_move_or_cache_of_words(spark, sf001):
    plan = _plan(sessions.session_vectors(spark, read_table(spark, sf001, "web_sessions")).vectors)
    assert "Exchange" not in plan and "InMemoryTableScan" not in plan


def test_vectors_are_joined_to_profiles_unsorted(spark, sf001):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    vectors = sessions.saved_session_vectors(spark, sf001)
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = _plan(sessions.profile_vectors(read_table(spark, sf001, "user_profiles"), vectors))
    finally:
        spark.conf.set(threshold, before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_visit_vectors_read_receipt_lines_once(spark, sf001):
    plan = _plan(baskets.basket_features_unlabelled_job(spark, sf001))
    assert "visit_word_counts" in plan and "department_description" not in plan
