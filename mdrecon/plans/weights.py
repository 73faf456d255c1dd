"""Net-weight plausibility jobs over the target material master."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.functions.numbers import as_number
from mdrecon.operators import weights as W
from mdrecon.plans.suite import TYPED_MARA_SQL
from mdrecon.sources.tables import MigrationTables

OUTLIER_MIN_ROWS = 20
OUTLIER_THRESHOLD = 5.0

# Expected-weight model: the most specific attribute combination with enough training rows
# wins; a weight off by at least a factor of ten from its expectation is implausible.
MODEL_LEVELS = (("mtart", "matkl", "meins"), ("mtart", "meins"), ("mtart",))
MODEL_MIN_ROWS = 20
IMPLAUSIBLE_FACTOR = 10.0


def weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target weights far from the typical weight of materials with the same type and unit,
    by a robust score (distance from the group's lower median in median absolute
    deviations)."""
    mara = MigrationTables(spark, data_dir).mara
    used = mara.where(
        F.col("ntgew").isNotNull() & (F.col("ntgew") > 0)
        & F.col("mtart").isNotNull() & F.col("meins").isNotNull()
    ).select("matnr", "mtart", "meins", "ntgew")
    return W.robust_outliers(used, ["mtart", "meins"], "ntgew", OUTLIER_MIN_ROWS,
                             OUTLIER_THRESHOLD).select(
        "matnr", "mtart", "meins", "ntgew", "group_median", "robust_score"
    )


WEIGHT_OUTLIERS_SQL = f"""
WITH used AS (SELECT matnr, mtart, meins, ntgew FROM {TYPED_MARA_SQL}
              WHERE ntgew IS NOT NULL AND ntgew > 0 AND mtart IS NOT NULL AND meins IS NOT NULL),
med AS (SELECT mtart, meins, quantile_disc(ntgew, 0.5) AS m FROM used GROUP BY mtart, meins
        HAVING count(*) >= {OUTLIER_MIN_ROWS}),
mad AS (SELECT u.mtart, u.meins, quantile_disc(abs(u.ntgew - med.m), 0.5) AS d
        FROM used u JOIN med USING (mtart, meins) GROUP BY u.mtart, u.meins)
SELECT u.matnr, u.mtart, u.meins, u.ntgew, med.m AS group_median,
       (u.ntgew - med.m) / mad.d AS robust_score
FROM used u JOIN med USING (mtart, meins) JOIN mad USING (mtart, meins)
WHERE mad.d > 0 AND abs(u.ntgew - med.m) > {OUTLIER_THRESHOLD} * mad.d
"""


def expected_weights(train: DataFrame, score: DataFrame) -> DataFrame:
    """Score target materials against weights learned from the source extract.

    ``train`` has ``mtart, matkl, meins, weight`` (positive weights); ``score`` has the target
    columns. Adds ``expected_weight``, ``model_level``, ``log10_ratio`` and ``implausible``.
    """
    scored = W.hierarchical_expectation(train, score, MODEL_LEVELS, "weight", MODEL_MIN_ROWS)
    ratio = F.log10(F.col("ntgew") / F.col("expected"))
    return scored.select(
        *score.columns,
        F.col("expected").alias("expected_weight"),
        "model_level",
        ratio.alias("log10_ratio"),
        (F.abs(ratio) >= F.lit(math.log10(IMPLAUSIBLE_FACTOR))).alias("implausible"),
    )


def weight_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the expected net weight of a material from its type, group and unit in the source
    extract (as the old system held it), and flag target weights the model finds implausible.

    Training rows are the source rows whose weight text reads as a positive number. Every
    target material with a positive weight is scored; one row per target row.
    """
    t = MigrationTables(spark, data_dir)
    train = t.src_mara.select(
        "mtart", "matkl", "meins", as_number("ntgew").alias("weight")
    ).where(F.col("weight") > 0)
    score = t.mara.where(F.col("ntgew") > 0).select("matnr", "mtart", "matkl", "meins",
                                                    "ntgew")
    return expected_weights(train, score)
