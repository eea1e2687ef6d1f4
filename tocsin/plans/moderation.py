"""Jobs on moderators' decisions and on how comments change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.functions.text import clean_text
from tocsin.operators.corpus import distinct_comments
from tocsin.operators.decisions import precedents, standing_decisions
from tocsin.operators.keyword import keyword_predict
from tocsin.plans.sql_text import clean_sql, distinct_comments_sql, flag_sql
from tocsin.session import fresh_folder
from tocsin.sources.lexicon import load_lexicon
from tocsin.sources.tables import (
    read_comments,
    read_incoming,
    read_lexicon_lines,
    read_model_predictions,
    read_moderator_decisions,
)


def reposts_of_removed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments that repeat a text whose latest earlier decision was to remove it.

    Texts are compared by the SHA-256 of their cleaned form, so none is shuffled.
    """
    text = clean_text("comment_text")
    keyed = read_comments(spark, data_dir).select("comment_id", "posted_at", F.when(text != "", F.sha2(text, 256)).alias("key"))
    posts = distinct_comments(keyed).filter("key is not null")
    decisions = read_moderator_decisions(spark, data_dir)
    found = precedents(posts, decisions.join(posts.select("comment_id", "key"), "comment_id"))
    removed = found.filter("precedent.decision = 'removed'").select(
        "comment_id", F.col("precedent.decision_id").alias("precedent_id"), F.col("precedent.comment_id").alias("removed_comment_id")
    )
    own = standing_decisions(decisions).select("comment_id", F.col("decision").alias("own_decision"))
    return removed.join(own, "comment_id", "left")


_DECISIONS_SQL = "(SELECT DISTINCT ON (decision_id) * FROM moderator_decisions)"
REPOSTS_OF_REMOVED_TEXT_SQL = f"""
WITH c AS MATERIALIZED (SELECT comment_id, posted_at, {clean_sql('comment_text')} AS text FROM {distinct_comments_sql()}),
     d AS MATERIALIZED (SELECT d.*, text FROM {_DECISIONS_SQL} d JOIN c USING (comment_id) WHERE text <> ''),
     found AS (
        SELECT c.comment_id, d.decision_id, d.comment_id AS removed_comment_id, d.decision
        FROM c JOIN d ON d.text = c.text AND d.comment_id <> c.comment_id AND d.decided_at < c.posted_at
        QUALIFY row_number() OVER (PARTITION BY c.comment_id ORDER BY d.decided_at DESC, d.decision_id DESC) = 1)
SELECT comment_id, decision_id AS precedent_id, removed_comment_id, own.decision AS own_decision
FROM found LEFT JOIN (
    SELECT comment_id, decision FROM {_DECISIONS_SQL}
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY decided_at DESC, decision_id DESC) = 1) own USING (comment_id)
WHERE found.decision = 'removed'
"""


def filters_versus_moderators(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the keyword filter and each stored model agree with moderators: counts,
    Cohen's kappa, and the hours that removed comments would have been online less."""
    decided = standing_decisions(read_moderator_decisions(spark, data_dir))
    raw = read_comments(spark, data_dir).select("comment_id", "posted_at", clean_text("comment_text").alias("text"))
    flagged = distinct_comments(keyword_predict(raw, load_lexicon(read_lexicon_lines(spark, data_dir), ["core"])).drop("text"))
    hours = (F.unix_micros("first_removed") - F.unix_micros("posted_at")) / 3_600_000_000
    judged = decided.join(flagged, "comment_id").select(
        "comment_id", "prediction", (F.col("decision") == "removed").cast("int").alias("removed"), F.coalesce(hours, F.lit(0.0)).alias("hours")
    )
    stored = read_model_predictions(spark, data_dir).select("model_name", "comment_id", "prediction").dropDuplicates(["model_name", "comment_id"])
    verdicts = judged.withColumn("filter", F.lit("keyword")).unionByName(
        stored.withColumnRenamed("model_name", "filter").join(judged.drop("prediction"), "comment_id")
    )

    def both(prediction: int, removed: int):
        return (F.col("prediction") == prediction) & (F.col("removed") == removed)

    counts = verdicts.groupBy("filter").agg(
        F.count("*").alias("n_decided"),
        F.count_if(both(1, 1)).alias("both_removed"),
        F.count_if(both(1, 0)).alias("only_filter"),
        F.count_if(both(0, 1)).alias("only_moderator"),
        F.count_if(both(0, 0)).alias("both_kept"),
        F.coalesce(F.sum(F.when(both(1, 1), F.col("hours"))), F.lit(0.0)).alias("hours_saved"),
    )
    n = F.col("n_decided").cast("double")
    agreed = (F.col("both_removed") + F.col("both_kept")) / n
    by_filter, by_moderator = (F.col("both_removed") + F.col(c) for c in ("only_filter", "only_moderator"))
    chance = (by_filter / n) * (by_moderator / n) + (1 - by_filter / n) * (1 - by_moderator / n)
    return counts.withColumn("kappa", F.when(chance < 1, (agreed - chance) / (1 - chance))).select(
        "filter", "n_decided", "both_removed", "only_filter", "only_moderator", "both_kept", "kappa", "hours_saved"
    )


FILTERS_VERSUS_MODERATORS_SQL = f"""
WITH c AS (SELECT comment_id, posted_at, {flag_sql(clean_sql('comment_text'))} AS prediction FROM {distinct_comments_sql()}),
     d AS (SELECT comment_id, arg_max(decision, (decided_at, decision_id)) = 'removed' AS removed,
                  min(decided_at) FILTER (WHERE decision = 'removed') AS first FROM {_DECISIONS_SQL} GROUP BY comment_id),
     judged AS (SELECT *, coalesce((epoch_us(first) - epoch_us(posted_at)) / 3.6e9, 0) AS hours FROM c JOIN d USING (comment_id)),
     v AS (SELECT 'keyword' AS filter, prediction, removed, hours FROM judged UNION ALL
           SELECT model_name, p.prediction, removed, hours
           FROM (SELECT DISTINCT ON (model_name, comment_id) * FROM model_predictions) p JOIN judged USING (comment_id)),
     n AS (SELECT filter, count(*) AS n, count(*) FILTER (WHERE prediction = 1 AND removed) AS tp,
                  count(*) FILTER (WHERE prediction = 1 AND NOT removed) AS fp, count(*) FILTER (WHERE prediction = 0 AND removed) AS fn,
                  count(*) FILTER (WHERE prediction = 0 AND NOT removed) AS tn,
                  coalesce(sum(hours) FILTER (WHERE prediction = 1 AND removed), 0.0) AS hours FROM v GROUP BY filter),
     e AS (SELECT *, (tp + fp) / n * ((tp + fn) / n) + (1 - (tp + fp) / n) * (1 - (tp + fn) / n) AS chance FROM n)
SELECT filter, n, tp, fp, fn, tn, CASE WHEN chance < 1 THEN ((tp + tn) / n - chance) / (1 - chance) END, hours FROM e
"""


def comment_edit_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each comment with the period in which it held.

    ``turned_toxic`` marks versions that the keyword list flags after one that it
    did not. The order of deliveries plays no part.
    """
    stored = distinct_comments(read_comments(spark, data_dir).select("comment_id", "comment_text", "ingested_at"))
    arrived = read_incoming(spark, data_dir).select("comment_id", "comment_text", "arrived_at").dropDuplicates(["comment_id", "arrived_at"])
    versions = stored.select("comment_id", "comment_text", F.lit("stored").alias("source"), F.col("ingested_at").alias("valid_from")).unionByName(
        arrived.select("comment_id", "comment_text", F.lit("incoming").alias("source"), F.col("arrived_at").alias("valid_from"))
    )
    versions = versions.withColumn("text", clean_text("comment_text")).drop("comment_text")
    flagged = keyword_predict(versions, load_lexicon(read_lexicon_lines(spark, data_dir), ["core"]))
    order = Window.partitionBy("comment_id").orderBy("valid_from", F.desc("source"))
    history = flagged.select(
        "comment_id",
        F.row_number().over(order).alias("version_no"),
        "source",
        "text",
        "prediction",
        "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
        ((F.col("prediction") == 1) & (F.lag("prediction", 1, 1).over(order) == 0)).alias("turned_toxic"),
    )
    path = out_dir or fresh_folder(spark, "comment-history")
    history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


COMMENT_EDIT_HISTORY_SQL = f"""
WITH v AS (SELECT comment_id, 'stored' AS source, comment_text, ingested_at AS valid_from FROM {distinct_comments_sql()} UNION ALL
           SELECT comment_id, 'incoming', comment_text, arrived_at FROM (SELECT DISTINCT ON (comment_id, arrived_at) * FROM incoming_comments)),
     f AS (SELECT *, {clean_sql('comment_text')} AS text, {flag_sql(clean_sql('comment_text'))} AS prediction FROM v)
SELECT comment_id, row_number() OVER w AS version_no, source, text, prediction, valid_from, lead(valid_from) OVER w AS valid_to,
       prediction = 1 AND coalesce(lag(prediction) OVER w = 0, false) AS turned_toxic
FROM f WINDOW w AS (PARTITION BY comment_id ORDER BY valid_from, source DESC)
"""
