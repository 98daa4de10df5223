"""Warehouse tables for the four dashboard cards, computed from the detail layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, left, lit, try_divide

from snapmart.operators.joins import salted_join
from snapmart.plans.marts import cards
from snapmart.sources.warehouse import Warehouse
from snapmart.tables import PLANS, PROGRAMMES, STATES, Table

_TIME_LABEL_COLUMNS = {"grain": "string", "time_interval": "string"}

# Each card's last three columns are its denominator, its numerator and their ratio.
VERIFIED_CARD = Table(
    "cdm_verified_plan_share",
    {"plan_rows": "bigint", "verified": "bigint", "ratio": "double"},
)
WRONG_LOAD_CARD = Table(
    "cdm_wrong_credit_load_share",
    {"plan_rows": "bigint", "wrong": "bigint", "ratio": "double"},
)
APPROVED_CARD = Table(
    "cdm_approved_share_trend",
    {
        **_TIME_LABEL_COLUMNS,
        "total_count_disc": "bigint",
        "count_ac_status": "bigint",
        "ac_status_share": "double",
    },
)
ANNOTATION_CARD = Table(
    "cdm_annotation_share_trend",
    {
        **_TIME_LABEL_COLUMNS,
        "total_count_annotations": "bigint",
        "count_completed_annotations": "bigint",
        "annotation_share": "double",
    },
)
CARDS = (VERIFIED_CARD, WRONG_LOAD_CARD, APPROVED_CARD, ANNOTATION_CARD)


def _get_latest_listings(programmes_df: DataFrame) -> DataFrame:
    """Pre-aggregate for both trend cards: keep the latest timestamp per programme, state and description prefix.

    The first character is enough to tell whether a description is filled in. Rows with a null timestamp
    are grouped separately because they take precedence on the cards.
    """
    description_prefix = left("wp_description", lit(1))
    is_null_ts = col("update_ts").isNull()
    return (
        programmes_df.groupBy(
            "wp_id",
            "wp_status",
            description_prefix.alias("description"),
            is_null_ts.alias("untimed"),
        )
        .agg(F.max("update_ts").alias("update_ts"))
        .drop("untimed")
    )


def publish_cards(warehouse: Warehouse) -> None:
    """Overwrite all four cards atomically so that the dashboard never mixes data from two loads."""
    plans_df = warehouse.read(PLANS)
    programmes_df = warehouse.read(PROGRAMMES)
    state_codes_df = warehouse.read(STATES).select(
        col("id").alias("wp_status"), col("cop_state").alias("status")
    )
    with warehouse.job("publish_cards") as job:
        listings_df = job.share(_get_latest_listings(programmes_df))
        with_status_df = salted_join(
            listings_df, state_codes_df, ["wp_status"], spread_by=["wp_id", "update_ts"]
        )
        job.replace(APPROVED_CARD, cards.approved_trend_card(with_status_df))
        job.replace(ANNOTATION_CARD, cards.annotation_trend_card(listings_df))
        job.replace(VERIFIED_CARD, cards.verified_card(plans_df))
        job.replace(WRONG_LOAD_CARD, cards.wrong_load_card(plans_df))


def _summarise_card(warehouse: Warehouse, card: Table) -> DataFrame:
    *_, total_column, count_column, _ = card.columns
    return warehouse.read(card).agg(
        lit(card.name.removeprefix("cdm_")).alias("card"),
        coalesce(F.max(total_column), lit(0)).alias("total"),
        coalesce(F.max(count_column), lit(0)).alias("hits"),
    )


def summarise_cards(warehouse: Warehouse) -> DataFrame:
    """Return `total`, `hits` and `ratio` for each published card, using the grand totals for trend cards."""
    summary_df = reduce(
        DataFrame.union, (_summarise_card(warehouse, card) for card in CARDS)
    )
    return summary_df.withColumn("ratio", try_divide("hits", "total"))
