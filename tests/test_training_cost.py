"""Guard against increases in Spark job count, since per-job overhead dominates small training runs."""

from labelwright.plans import mappers
from tests.support import spark_work


def test_train_from_csv_job_count_is_bounded(spark, data_root):
    with spark_work(spark) as metrics:
        mappers.train_from_csv(spark, str(data_root / "sf0.001"))
    assert 0 < metrics["jobs"] <= 77
