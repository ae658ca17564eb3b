"""Predict the probability that a bar closes above the previous close, from earlier bars in its series."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum

from barwright.analytics.returns import build_price_histories
from barwright.functions.times import time_literal
from barwright.models.logistic import fit_probability, log_odds
from barwright.scale.scratch import materialize
from barwright.scale.sequences import RunningAggregate
from barwright.schemas import BAR_KEY

# Prior weight, in moves. A series' own continuation rate dominates only after many more moves than this.
_PRIOR_MOVES = 30


def _build_examples(bars: DataFrame) -> DataFrame:
    """Build an example per bar with two predecessors: its label, lagged move signs and running continuation counts."""

    def compute_move_signs(window: WindowSpec) -> dict[str, Column]:
        closes = [F.lag("close", lag).over(window) for lag in range(4)]
        return {
            f"move_{lag}": signum(closes[lag] - closes[lag + 1]).cast("int")
            for lag in range(3)
        }

    sign_product = col("move_0") * col("move_1")
    histories = (
        build_price_histories(bars)
        .neighbours(compute_move_signs, before=3)
        .running(
            n_turns=RunningAggregate("sum", F.abs(sign_product), include_current=False),
            n_continued=RunningAggregate(
                "sum", (sign_product > 0).cast("int"), include_current=False
            ),
        )
    )
    examples = histories.rows.dropna(subset=["move_1"]).fillna({"move_2": 0})
    return examples.withColumn("went_up", col("move_0") > 0).drop("close", "move_0")


def predict_direction(bars: DataFrame, train_before: datetime) -> DataFrame:
    """Train on bars before `train_before` and return `p_up` with the actual outcome for each held-out bar."""
    last_move = col("move_1")
    features = {
        "last_move": last_move,
        "was_flat": last_move == 0,
        "was_frozen": (last_move == 0) & (col("move_2") == 0),
        "move_before": col("move_2"),
        "habit": 2
        * last_move
        * log_odds(col("n_continued"), col("n_turns"), 0.5, _PRIOR_MOVES),
    }
    examples = materialize(_build_examples(bars))
    is_training = col("ts") < time_literal(train_before)
    p_up = fit_probability(examples.filter(is_training), "went_up", features)
    return examples.filter(~is_training).select(*BAR_KEY, "went_up", p_up.alias("p_up"))
