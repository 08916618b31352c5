from pyspark.sql.functions import col, expr

from nightrate.models import forest


def test_scattered_predictions_are_shuffled_once_before_partial_aggregation(spark):
    df = spark.range(12).selectExpr(
        "id % 2 AS listing_id", "id div 2 AS tree", "id AS verdict"
    )
    keys = expr("tree div 3 AS ensemble"), "listing_id"
    measures = {"total": col("verdict"), "first": expr("IF(tree = 0, verdict, NULL)")}
    totals = forest._merge_into_totals(
        df.filter("tree < 2"), None, keys, measures, scattered=True
    )
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("partial_sum") < plan.index(
        "Exchange"
    )

    totals = forest._merge_into_totals(
        df.filter("tree >= 2"), totals, keys, measures, scattered=True
    )
    expected = [(0, 0, 6, 0), (0, 1, 9, 1), (1, 0, 24, None), (1, 1, 27, None)]
    assert sorted(totals.collect()) == expected
