"""Price models with one and two features train, reload and score."""

import pytest

from propcast.operators import models


@pytest.mark.parametrize("features", [("area_sqm",), ("area_sqm", "price_per_sqm")])
def test_price_model_scores_with_its_own_features(spark, tmp_path, features):
    rows = spark.range(200).selectExpr(
        "20.0 + id AS area_sqm", "IF(id % 50 = 0, NULL, 100000.0 + 100 * id) AS price_per_sqm", "(20.0 + id) / 10 AS price_millions"
    )
    model = models.load_model(models.save_model(models.fit_price_regressor(rows, features), f"{tmp_path}/model"))
    scored = models.predict_prices(model, rows)
    assert scored.where("predicted_price IS NULL").count() == (4 if len(features) == 2 else 0)
    assert scored.selectExpr("avg(abs(predicted_price - price_millions))").first()[0] < 1
