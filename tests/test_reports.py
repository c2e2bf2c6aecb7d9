"""Review reports against their SQL, on regular tables and on those with NULLs and repeated rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import oracle
from textlens.plans import reports


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (reports.distinctive_class_terms, reports.DISTINCTIVE_CLASS_TERMS_SQL),
    (reports.vocabulary_drift, reports.VOCABULARY_DRIFT_SQL),
    (reports.threshold_report, reports.THRESHOLD_REPORT_SQL),
    (reports.misclassified_terms, reports.MISCLASSIFIED_TERMS_SQL),
    (reports.title_sentiment, reports.TITLE_SENTIMENT_SQL),
])
def test_report_matches_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    oracle.assert_same(job(spark, data), data, sql)


def test_drift_shares_add_up_and_side_tables_agree(spark, data_dir, tmp_path):
    out = str(tmp_path / "drift")
    drift = reports.vocabulary_drift(spark, data_dir, out)
    total = drift.agg(F.sum("train_share").alias("train"), F.sum("test_share").alias("test")).first()
    assert total.train == pytest.approx(1) and total.test == pytest.approx(1)
    largest = [abs(r.drift) for r in spark.read.parquet(f"{out}/largest_drift").collect()]
    assert len(largest) == 25 and max(largest) == drift.agg(F.max(F.abs("drift"))).first()[0]
    covered = spark.read.parquet(f"{out}/coverage").first()
    assert 0 < covered.test <= covered.train < 1
