"""Learned models beat their feature-blind baselines on held-out orders."""

from __future__ import annotations

from emporium.plans import predictive


def _metrics(df):
    return {r.metric: r.value for r in df.collect()}


def test_late_delivery_model_beats_chance(spark, mid_dir):
    from pyspark.ml import PipelineModel

    from emporium.operators.features import late_delivery_features
    from emporium.plans.models import WarehouseModels

    result = predictive.late_delivery_model(spark, mid_dir)
    m = _metrics(result)
    assert m["test_rows"] > 0 and m["train_rows"] > m["test_rows"]
    assert m["test_auc"] > 0.7
    model = PipelineModel.load(result.first().saved_at)
    w = WarehouseModels(spark, mid_dir)
    features = late_delivery_features(w.orders, w.items, w.payments, w.customers, w.sellers, w.products)
    assert model.transform(features.limit(5)).select("probability").count() == 5


def test_review_score_model_beats_mean(spark, mid_dir):
    m = _metrics(predictive.review_score_model(spark, mid_dir))
    assert m["test_rows"] > 0
    assert m["test_rmse"] < 0.95 * m["baseline_rmse"]


def test_holdout_split_is_stable(spark, small_dir):
    from emporium.operators.features import holdout_flag
    from emporium.plans.core import fct_orders

    fct = fct_orders(spark, small_dir).select("order_id")
    a = fct.where(holdout_flag("order_id")).collect()
    b = fct.repartition(7).where(holdout_flag("order_id")).collect()
    assert sorted(a) == sorted(b)
    assert 0 < len(a) < fct.count()
