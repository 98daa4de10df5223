"""Predict approval probability so that at-risk programmes can be followed up early.

All scores are out-of-fold: programmes are split into five folds by id, and each fold is scored by
a logistic regression trained without its labels, with no leakage through features. No feature uses
a status, a timestamp or a version count.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    log1p,
    pmod,
    signum,
    struct,
    trim,
    try_divide,
    when,
)

from snapmart.concurrency import run_concurrently
from snapmart.functions.json_text import parse_array
from snapmart.functions.measures import is_approved
from snapmart.operators.joins import salted_join
from snapmart.sources.logs import explode_unit_editors
from snapmart.sources.scratch import ScratchDirectory
from snapmart.sources.warehouse import Warehouse, read_table
from snapmart.tables import MARKUP, PROGRAMME_LOG, UNIT_LOG, Table

logger = logging.getLogger(__name__)

NUM_FOLDS = 5

SCORES = Table(
    "cdm_approval_scores",
    {"wp_id": "bigint", "fold": "int", "approved": "boolean", "score": "double"},
)
QUALITY_METRICS = Table(
    "cdm_approval_quality",
    {
        "programmes": "bigint",
        "approved_share": "double",
        "mean_score": "double",
        "area_under_roc": "double",
    },
)

_PEER_GROUPS = ("unit", "editor")

# Number of programmes at which a unit's or editor's observed approval rate gets a weight of 0.5.
_PEER_SMOOTHING_WEIGHT = 8

_NUM_ROC_THRESHOLDS = 10_000


def _build_programme_features(programme_log: DataFrame, markup: DataFrame) -> DataFrame:
    """Assign each programme a label and a fold, and derive features from its first annotation and its markup."""
    length = coalesce(F.length(trim("description")), lit(0)).alias("length")
    first_length = F.min(struct(col("update_ts").isNull(), "update_ts", length))[
        "length"
    ]
    programmes = (
        programme_log.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            bool_or(is_approved()).alias("approved"),
            signum(first_length).alias("has_annotation"),
            log1p(first_length).alias("annotation_length"),
        )
    )
    topic_flags = (
        signum(F.max(array_size(parse_array(name, ["id"])))).alias(f"has_{name}")
        for name in ("prerequisites", "outcomes")
    )
    return (
        programmes.join(markup.groupBy("id").agg(*topic_flags), "id", "left")
        .withColumn("fold", pmod("id", lit(NUM_FOLDS)).cast("int"))
        .withColumnRenamed("id", "wp_id")
    )


def _replicate_per_fold(df: DataFrame) -> DataFrame:
    return df.withColumn("held_out", explode(lit(list(range(NUM_FOLDS)))))


def _build_peer_features(programmes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Build target-encoded unit and editor features for each programme and held-out fold.

    To prevent target leakage, the rates exclude peers in both the model's held-out fold and the
    programme's own fold, so a training row's features never include its own label.
    """
    members = salted_join(
        memberships, programmes.select("wp_id", "fold", "approved"), ["wp_id"]
    )
    in_fold = [col("fold") == fold for fold in range(NUM_FOLDS)]
    group_counts = members.groupBy("kind", "group_id").agg(
        array(*(count_if(condition) for condition in in_fold)).alias("peers"),
        array(*(count_if(condition & col("approved")) for condition in in_fold)).alias(
            "approved_peers"
        ),
    )

    def sum_out_of_fold(counts_column: str) -> Column:
        return sum(
            when(in_fold[fold] | (col("held_out") == fold), 0).otherwise(
                col(counts_column)[fold]
            )
            for fold in range(NUM_FOLDS)
        )

    rates = {
        name: sum_out_of_fold(name)
        / (sum_out_of_fold("peers") + _PEER_SMOOTHING_WEIGHT)
        for name in ("peers", "approved_peers")
    }
    mean_rates = (
        avg(when(col("kind") == kind, col(name))).alias(f"{kind}_{name}")
        for kind in _PEER_GROUPS
        for name in rates
    )
    with_rates = _replicate_per_fold(
        salted_join(members, group_counts, ["kind", "group_id"])
    ).withColumns(rates)
    return with_rates.groupBy("wp_id", "held_out").agg(*mean_rates)


def _get_peer_group_memberships(unit_log: DataFrame) -> DataFrame:
    groups = (
        struct(lit(kind).alias("kind"), col(f"{kind}_id").alias("group_id"))
        for kind in _PEER_GROUPS
    )
    return (
        explode_unit_editors(unit_log, keep_empty=True)
        .select("wp_id", inline(array(*groups)))
        .dropna()
        .distinct()
    )


def _score_fold(examples: DataFrame, fold: int) -> DataFrame:
    fold_examples = examples.filter(col("held_out") == fold)
    train_df = fold_examples.filter(col("fold") != fold)
    test_df = fold_examples.filter(col("fold") == fold)
    train_count, approved_count = train_df.agg(count("*"), count_if("approved")).first()
    if approved_count in (0, train_count):
        # With fewer than two classes to train on, fall back to the Laplace-smoothed approval rate.
        return test_df.select(
            "wp_id",
            "fold",
            "approved",
            lit((approved_count + 1) / (train_count + 2)).alias("score"),
        )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        train_df.withColumn("label", col("approved").cast("int"))
    )
    return model.transform(test_df).select(
        "wp_id", "fold", "approved", vector_to_array("probability")[1].alias("score")
    )


def evaluate_held_out_scores(scores: DataFrame) -> DataFrame:
    """Aggregate scores into one `QUALITY_METRICS` row. ROC AUC is approximated using 10,000 thresholds."""
    score_bins = scores.groupBy(
        floor(col("score") * _NUM_ROC_THRESHOLDS).alias("level")
    ).agg(
        count_if("approved").alias("hits"),
        count_if(~col("approved")).alias("misses"),
        F.sum("score").alias("scores"),
    )
    programme_count = F.sum("hits") + F.sum("misses")
    concordant_pairs = F.sum(col("hits") * (col("misses_so_far") - col("misses") / 2))
    return score_bins.withColumn(
        "misses_so_far", F.sum("misses").over(Window.orderBy("level"))
    ).agg(
        coalesce(programme_count, lit(0)).alias("programmes"),
        try_divide(F.sum("hits"), programme_count).alias("approved_share"),
        try_divide(F.sum("scores"), programme_count).alias("mean_score"),
        try_divide(
            concordant_pairs, F.sum("hits").cast("double") * F.sum("misses")
        ).alias("area_under_roc"),
    )


def score_programmes(
    warehouse: Warehouse,
    programme_log: DataFrame,
    markup: DataFrame,
    unit_log: DataFrame,
) -> None:
    """Publish out-of-fold approval probabilities to `SCORES` and their evaluation metrics to `QUALITY_METRICS`."""
    spark = warehouse.spark
    with ScratchDirectory(spark) as scratch, warehouse.job("score_programmes") as job:
        programmes, memberships = run_concurrently(
            spark,
            partial(scratch.save, _build_programme_features(programme_log, markup)),
            partial(scratch.save, _get_peer_group_memberships(unit_log)),
        )
        features_df = _replicate_per_fold(programmes).join(
            _build_peer_features(programmes, memberships), ["wp_id", "held_out"], "left"
        )
        feature_columns = [
            name
            for name in features_df.columns
            if name not in (*SCORES.columns, "held_out")
        ]
        examples = scratch.save(features_df.fillna(0.0)).withColumn(
            "features", array_to_vector(array(*feature_columns))
        )
        fold_scores = run_concurrently(
            spark, *(partial(_score_fold, examples, fold) for fold in range(NUM_FOLDS))
        )
        scores = job.replace(SCORES, reduce(DataFrame.union, fold_scores)).result()
        metrics = job.replace(
            QUALITY_METRICS, evaluate_held_out_scores(scores)
        ).result()
    logger.info("held-out quality of the approval model: %s", metrics.first().asDict())


def approval_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each programme's approval probability with a model trained on the other folds."""
    warehouse = Warehouse(spark)
    score_programmes(
        warehouse,
        *(
            read_table(spark, folder, table)
            for table in (PROGRAMME_LOG, MARKUP, UNIT_LOG)
        ),
    )
    return warehouse.read(SCORES)
