"""Later deliveries of records, and models that challenge the served one."""

import pytest
from pyspark.sql import functions as F

from hirelake.operators.cleaning import silver_candidates
from hirelake.plans import champions
from hirelake.sources.inputs import read_input
from tests.conftest import data_dir


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_only_a_better_model_replaces_the_served_one(spark, monkeypatch):
    people = silver_candidates(read_input(spark, data_dir("odd"), "bronze_candidates"))
    # Logistic regression alone, to save time.
    fit = champions.models_for
    monkeypatch.setattr(champions, "models_for", lambda split: fit(split, ("logistic_regression",)))
    split = champions.ML.stratified_split(champions.ML.training_rows(people))
    _, key = champions.models_for(split)
    champions.serve(spark, key, "logistic_regression", "t_champion")
    champions.serve(spark, key, "logistic_regression", "t_champion")
    assert spark.table("t_champion.served_models").count() == 1

    def figure(values):
        given = iter(values)

        def evaluated(model, test):
            return test.agg(F.count("*").alias("n")).withColumns({k: F.lit(next(given)).cast("double") if k == "roc_auc" else F.lit(0.5) for k in ("accuracy", "roc_auc", "f1")})

        return evaluated

    even = F.crc32("candidate_id") % 2 == 0
    # Figures made up for the test: served first, then the new model.
    for run, values, served, places in (("tie", (0.9, 0.9), True, 1), ("none", (None, 0.9), True, 1), ("better", (0.8, 0.9), False, 2)):
        monkeypatch.setattr(champions, "evaluate", figure(values))
        rows = champions.retrain_champion(spark, people.filter(even), people.filter(~even), "t_champion", run).collect()
        assert [r["contender"] for r in rows if r["is_champion"]] == ["served" if served else "logistic_regression"]
        assert len({r["n_test"] for r in rows}) == 1 and rows[0]["n_test"] > 0
        assert spark.table("t_champion.served_models").count() == places
    again = champions.retrain_champion(spark, people.filter(even), people.filter(~even), "t_champion", "better")
    assert again.count() == 2 and spark.table("t_champion.served_models").count() == 2
    assert spark.table("t_champion.champion_contests").count() == 6
    now, before = champions.served_model(spark, "t_champion"), champions.served_model(spark, "t_champion", 1)
    assert now.stages[-1].coefficients != before.stages[-1].coefficients
