"""The late-delivery classifier scores every line and holds up on held-out orders.

Only order-time features are used, so the score is compared with the
constant predictor of the training late rate: on held-out orders it must be
calibrated to that rate and lose clearly less than that predictor does.
"""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from orderstar.plans.model import model_input, run_late_delivery_model, score_lines, train_late_delivery_model
from orderstar.sources.extract import read_extract, read_source


def test_model_scores_all_lines_and_matches_base_rate_on_held_out(spark, data_root):
    extract = read_extract(spark, f"{data_root}/sf0.1")
    data = model_input(extract, read_source(spark, f"{data_root}/sf0.1", "order_dispatch")).cache()
    model = train_late_delivery_model(data)
    scored = score_lines(model, data).cache()
    assert scored.count() == extract.count()
    assert {r.split for r in scored.select("split").distinct().collect()} == {"train", "test"}
    assert scored.where("late_risk_score < 0 OR late_risk_score > 1").count() == 0

    base = scored.where("split = 'train'").agg(F.avg("late_delivery_risk")).first()[0]
    test = scored.where("split = 'test'")
    eps = 1e-12

    def log_loss(p):
        y = F.col("late_delivery_risk")
        return F.avg(-(y * F.log(F.greatest(p, F.lit(eps))) + (1 - y) * F.log(F.greatest(1 - p, F.lit(eps)))))

    row = test.agg(F.avg("late_risk_score").alias("mean_score"), F.avg("late_delivery_risk").alias("rate"),
                   log_loss(F.col("late_risk_score")).alias("model_loss"),
                   log_loss(F.lit(base)).alias("base_loss")).first()
    assert abs(row.mean_score - base) < 0.02
    assert abs(row.rate - base) < 0.03
    assert row.model_loss < row.base_loss - 0.01
    assert math.isfinite(row.model_loss)


def test_model_trains_after_staging_load_in_the_same_session(spark, small_dir, scratch_dir):
    from orderstar.sources.csv_lines import load_staging
    from orderstar.sources.extract import read_csv_lines
    from orderstar.sources.tables import TableStore

    load_staging(read_csv_lines(spark, small_dir), TableStore(spark, database="load_model", root=scratch_dir))
    data = model_input(read_extract(spark, small_dir), read_source(spark, small_dir, "order_dispatch"))
    assert score_lines(train_late_delivery_model(data), data).count() == data.count()


def test_scores_read_the_stored_lines(spark, small_dir):
    scored = run_late_delivery_model(spark, small_dir)
    assert scored.count() == read_extract(spark, small_dir).count()
    # One file set, and no second join with the dispatch plans.
    assert all("late_delivery_lines" in name for name in scored.inputFiles())
