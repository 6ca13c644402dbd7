"""Model jobs over the small tables: rows, labels and probabilities they promise."""

import math

from vectorloom.plans import baskets, exploration, sessions
from vectorloom.session import read_table


def _train_labels(spark, folder):
    lines = baskets.kept_lines(read_table(spark, folder, "trip_lines"))
    return {str(r[0]) for r in lines.select("trip_type").distinct().collect()}


def test_holdout_report(spark, sf001):
    row = baskets.basket_holdout_job(spark, sf001).first()
    visits = baskets.kept_lines(read_table(spark, sf001, "trip_lines")).select("visit_number").distinct().count()
    assert row["n_train"] + row["n_holdout"] == visits and 0 < row["n_holdout"] < row["n_train"]
    assert 0 <= row["accuracy"] <= 1 and row["log_loss"] > 0


def test_duration_quantiles(spark, sf001):
    values = [r["secs_elapsed"] for r in read_table(spark, sf001, "web_sessions").where("secs_elapsed is not null").select("secs_elapsed").collect()]
    for row in exploration.duration_quantiles(spark, sf001).collect():
        share, value = row[0], row[1]
        below, upto = sum(v < value for v in values) / len(values), sum(v <= value for v in values) / len(values)
        assert below - 0.02 <= share <= upto + 0.02


def test_session_vectors_in_long_form(spark, sf001):
    slots = sessions.session_vector_slots(spark, sf001)
    counts = {r["user_id"]: r["value"] for r in slots.where("slot = 4050").collect()}
    assert counts == {r[0]: r[1] for r in read_table(spark, sf001, "web_sessions").groupBy("user_id").count().collect()}
    assert slots.where("value <= 0").isEmpty()
