"""Where defects come from: materials that changed their number, and what failing rows share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.functions.numbers import as_number
from mdrecon.functions.text import words_of
from mdrecon.operators import patterns, similarity
from mdrecon.operators.reconcile import missing_key_groups
from mdrecon.plans.reconciliation import DESCRIPTION_WIDTH
from mdrecon.plans.suite import TYPED_MARA_SQL, as_number_sql
from mdrecon.sources.tables import MigrationTables

MIN_SIMILARITY = 0.5
PATTERN_COLUMNS = ("mtart", "mbrsh", "matkl", "meins", "batch_id")


def renumbered_materials(spark: SparkSession, data_dir: str,
                         min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Source materials that seem lost, with the target material of unknown origin whose descriptions
    share the most words with theirs: it may be the same material under another number."""
    t = MigrationTables(spark, data_dir)

    def described(own: DataFrame, other: DataFrame, texts: DataFrame) -> DataFrame:
        alone = missing_key_groups(own, other, ["matnr"]).select("matnr")
        return similarity.word_sets(texts.join(alone, "matnr", "left_semi"), "matnr",
                                    words_of("maktx", DESCRIPTION_WIDTH))

    lost = described(t.src_mara, t.mara, t.src_makt)
    unknown = described(t.mara, t.src_mara, t.makt)
    return similarity.best_matches(lost, unknown, "matnr", min_similarity).select(
        F.col("matnr").alias("source_matnr"), F.col("match").alias("target_matnr"),
        "similarity", "equally_similar")


def _word_sets_sql(own: str, other: str, texts: str) -> str:
    return f"""
SELECT matnr, list_distinct(flatten(list(string_split_regex(
  lower(substring(nfc_normalize(maktx), 1, {DESCRIPTION_WIDTH})), '[\\s\\p{{Z}}]+')))) AS w
FROM {texts} WHERE maktx IS NOT NULL AND matnr IN (SELECT matnr FROM {own} WHERE matnr IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM {other} o WHERE o.matnr = {texts}.matnr)
GROUP BY matnr"""


RENUMBERED_MATERIALS_SQL = f"""
WITH s AS (SELECT matnr, list_filter(w, lambda x: x <> '') AS w
           FROM ({_word_sets_sql('src_mara', 'mara', 'src_makt')})),
t AS (SELECT matnr, list_filter(w, lambda x: x <> '') AS w
      FROM ({_word_sets_sql('mara', 'src_mara', 'makt')})),
p AS (SELECT s.matnr AS source_matnr, t.matnr AS target_matnr,
             len(list_intersect(s.w, t.w)) AS common, len(s.w) + len(t.w) AS both_sizes
      FROM s, t WHERE len(s.w) > 0 AND len(t.w) > 0),
q AS (SELECT source_matnr, target_matnr, common / (both_sizes - common) AS similarity FROM p),
b AS (SELECT source_matnr, max(similarity) AS similarity FROM q GROUP BY source_matnr
      HAVING max(similarity) >= {MIN_SIMILARITY})
SELECT q.source_matnr, min(q.target_matnr) AS target_matnr, q.similarity,
       count(*) AS equally_similar
FROM q JOIN b ON q.source_matnr = b.source_matnr AND q.similarity = b.similarity
GROUP BY q.source_matnr, q.similarity
"""


def flagged_materials(src_mara: DataFrame, mara: DataFrame) -> DataFrame:
    """The source rows with a boolean ``failed``: their material never arrived, or arrived at least
    once with another weight."""
    weights = (mara.where(F.col("matnr").isNotNull()).groupBy("matnr")
               .agg(F.min("ntgew").alias("lightest"), F.max("ntgew").alias("heaviest"),
                    F.lit(True).alias("arrived")))
    weight = as_number("ntgew")
    differs = (weight != F.col("lightest")) | (weight != F.col("heaviest"))
    failed = F.col("arrived").isNull() | F.coalesce(differs, F.lit(False))
    named = src_mara.where(F.col("matnr").isNotNull()).join(weights, "matnr", "left")
    nameless = src_mara.where(F.col("matnr").isNull()).withColumn("failed", F.lit(True))
    return named.withColumn("failed", failed).select(nameless.columns).unionByName(nameless)


def failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of material attributes and extract wave that many lost or altered source rows
    have in common, with how much more often than average such rows fail."""
    t = MigrationTables(spark, data_dir)
    return patterns.failure_patterns(flagged_materials(t.src_mara, t.mara), PATTERN_COLUMNS, "failed")


FAILURE_PATTERNS_SQL = f"""
WITH r AS (
  SELECT {', '.join(f"'{c}=' || {c} AS {c}" for c in PATTERN_COLUMNS)},
    NOT EXISTS (SELECT 1 FROM mara t WHERE t.matnr = s.matnr)
    OR EXISTS (SELECT 1 FROM {TYPED_MARA_SQL} t
               WHERE t.matnr = s.matnr AND t.ntgew <> {as_number_sql('s.ntgew')}) AS failed
  FROM src_mara s),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE failed) AS f FROM r),
c AS (SELECT list_sort(list_filter([{', '.join(PATTERN_COLUMNS)}], lambda x: x IS NOT NULL)) AS pattern,
             count(*) AS total_rows, count(*) FILTER (WHERE failed) AS failed_rows
      FROM r GROUP BY CUBE ({', '.join(PATTERN_COLUMNS)})
      HAVING {' AND '.join(f'(grouping({c}) = 1 OR {c} IS NOT NULL)' for c in PATTERN_COLUMNS)}
         AND {' + '.join(f'grouping({c})' for c in PATTERN_COLUMNS)} < {len(PATTERN_COLUMNS)})
SELECT pattern, total_rows, failed_rows, (failed_rows / total_rows) / (a.f / a.n) AS lift
FROM c, a WHERE failed_rows > 0 AND 100 * failed_rows >= a.f
"""
