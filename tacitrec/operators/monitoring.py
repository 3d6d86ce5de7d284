"""Daily drift metrics for a saved model, computed from deduplicated view reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tacitrec.operators.factors import FactorModel
from tacitrec.operators.interactions import PAIR_KEY, has
from tacitrec.operators.joins import join_skewed
from tacitrec.operators.scoring import score


def daily_coverage(reports: DataFrame, model: FactorModel) -> DataFrame:
    """Count reports per ``day``, broken down into scorable, missing-id and cold-start cases."""
    flagged = reports.filter(has("viewed_at"))
    for side, factors in ("user", model.users), ("item", model.items):
        ids = factors.table.select("id", F.lit(True)).toDF(
            f"{side}_id", f"known_{side}"
        )
        flagged = join_skewed(flagged, ids, f"{side}_id", "left").fillna(
            {f"known_{side}": False}
        )
    has_ids = has(*PAIR_KEY)
    known_user = F.col("known_user")
    known_item = F.col("known_item")
    return flagged.groupBy(F.to_date("viewed_at").alias("day")).agg(
        F.count("*").alias("reports"),
        F.count_if(~has_ids).alias("missing_id"),
        F.count_if(known_user & known_item).alias("scorable"),
        F.count_if(has_ids & ~known_user & known_item).alias("cold_user"),
        F.count_if(has_ids & known_user & ~known_item).alias("cold_item"),
        F.count_if(has_ids & ~known_user & ~known_item).alias("cold_both"),
    )


def daily_error_sums(reports: DataFrame, model: FactorModel) -> DataFrame:
    """Sum scores and squared errors per ``day``. The results are additive across batches."""
    scored = score(reports.filter(has("viewed_at", "view_count")), model)
    return scored.groupBy(F.to_date("viewed_at").alias("day")).agg(
        F.count("*").alias("reports"),
        F.sum("score").alias("score_sum"),
        F.sum(F.pow(F.col("view_count") - F.col("score"), 2)).alias(
            "squared_error_sum"
        ),
    )


def daily_error(error_sums: DataFrame) -> DataFrame:
    """Compute ``(day, reports, mean_score, rmse)`` from the output of :func:`daily_error_sums`."""
    return error_sums.select(
        "day",
        "reports",
        (F.col("score_sum") / F.col("reports")).alias("mean_score"),
        F.sqrt(F.col("squared_error_sum") / F.col("reports")).alias("rmse"),
    )
