import pytest
from hirelake.operators import ml as ML
from hirelake.plans import governance, hiring
from tests.conftest import data_dir
from tests.reference import rows


def test_table_function_equals_dataframe_function(spark):
    base = data_dir("odd")
    sql_rows = governance.get_candidate(spark, base, "C0000000001").collect()
    df_rows = governance.get_candidate_frame(spark, base, "C0000000001").collect()
    assert rows(sql_rows) == rows(df_rows)


def test_top_candidates_zero_gives_no_rows(spark):
    assert governance.get_top_candidates(spark, data_dir("odd"), top_n=0).count() == 0


def test_completeness_laws(spark):
    r = hiring.completeness_counts(spark, data_dir("odd")).first()
    assert r.interviewed + r.not_interviewed == r.total
    assert r.training_eligible <= r.interviewed


def test_funnel_law(spark):
    for r in hiring.hiring_funnel_by_job(spark, data_dir("odd")).collect():
        assert r.not_scored + r.pending + r.decided == r.applicants
