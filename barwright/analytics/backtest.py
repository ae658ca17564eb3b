"""Backtest a breakout strategy with a trailing stop on every series.

The strategy is path-dependent, but a hot series can still be split into blocks: the only state carried across a block
boundary is the position, either flat or open with its running peak. A higher peak can only move the block's first exit
earlier, to one of the block's new lows. The first pass therefore computes each block's end state for those few start
states. Chaining the results gives each block's actual start state, and a second pass simulates all blocks in parallel.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from barwright.analytics.returns import build_price_histories
from barwright.scale.joins import lookup_join
from barwright.scale.scratch import materialize
from barwright.scale.sequences import BLOCK, RunningAggregate, build_series_sequences
from barwright.scale.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCK_KEY = ["series_id", BLOCK]

# The state before a bar is an open position's peak close or one of these sentinels. A pending buy has no peak yet.
_BUYING, _FLAT, _SELLING = 0.0, -1.0, -2.0


class _Block:
    """Simulates the strategy over consecutive bars of one series."""

    def __init__(self, bars: pa.Table, stop_ratio: float):
        self.bars = bars.sort_by("ordinal")
        self.stop = stop_ratio
        self.closes, self.breaks_out = (
            self.bars["close"].to_pylist(),
            self.bars["breaks_out"].to_pylist(),
        )

    def states(self, state: float, start_idx: int = 0) -> Iterator[tuple[int, float]]:
        """Yield (index, state) before each bar from `start_idx` onward, and after the last bar."""
        for idx in range(start_idx, len(self.closes)):
            yield idx, state
            if state < _BUYING:
                state = _BUYING if self.breaks_out[idx] else _FLAT
            else:
                peak = max(state, self.closes[idx])
                state = _SELLING if self.closes[idx] < self.stop * peak else peak
        yield len(self.closes), state

    def outcomes(self) -> pa.Table:
        """Return the end states for a flat start, a pending buy, and a position stopped out at each new low."""
        end_states: dict[tuple[int, float], float] = {}

        def get_end_state(state: float, start_idx: int = 0) -> float:
            # Paths converge quickly, so memoize end states and stop at the first step already visited.
            path = []
            for step in self.states(state, start_idx):
                if step in end_states:
                    break
                path.append(step)
            end_states.update(dict.fromkeys(path, end_states.get(step, step[1])))
            return end_states[step]

        # Even a position with no prior peak exits by this bar, so later lows can be ignored.
        max_exit_idx = next(
            (idx for idx, state in self.states(_BUYING) if state == _SELLING),
            len(self.closes),
        )
        lows, low_indices = np.unique(
            np.minimum.accumulate(self.closes[:max_exit_idx]), return_index=True
        )
        row = {name: self.bars[name][:1] for name in _BLOCK_KEY}
        from_held = [
            get_end_state(_BUYING),
            *(get_end_state(_SELLING, int(idx) + 1) for idx in low_indices),
        ]
        return pa.table(
            {
                **row,
                "from_flat": [get_end_state(_FLAT)],
                "lows": [lows],
                "from_held": [from_held],
            }
        )

    def executions(self) -> pa.Table:
        """Return the bars at which a buy or sell is executed."""
        states = np.array(
            [state for _, state in self.states(self.bars["start"][0].as_py())]
        )[:-1]
        flagged = self.bars.select(
            ["series_id", "ts", "close", "ordinal"]
        ).append_column("buys", [states == _BUYING])
        return flagged.filter((states == _BUYING) | (states == _SELLING))


def _resolve_start_states(outcomes: pa.Table, stop_ratio: float) -> pa.Table:
    """Chain one series' block outcomes to get the actual start state of each block."""
    outcomes = outcomes.sort_by(BLOCK)
    starts = [_FLAT]
    for block in outcomes.to_pylist()[:-1]:
        n_lows_below_stop = np.searchsorted(block["lows"], stop_ratio * starts[-1])
        starts.append(
            block["from_flat"]
            if starts[-1] < _BUYING
            else block["from_held"][n_lows_below_stop]
        )
    return outcomes.select(_BLOCK_KEY).append_column("start", [starts])


def _simulate_executions(
    blocked: DataFrame, is_hot: Column | None, stop_ratio: float
) -> DataFrame:
    with_start = blocked.withColumn("start", lit(_FLAT))
    if is_hot is not None:
        key_schema = f"series_id long, {BLOCK} int"
        schema = f"{key_schema}, from_flat double, lows array<double>, from_held array<double>"
        outcomes = (
            blocked.filter(is_hot)
            .groupBy(*_BLOCK_KEY)
            .applyInArrow(lambda b: _Block(b, stop_ratio).outcomes(), schema)
        )
        starts = outcomes.groupBy("series_id").applyInArrow(
            lambda blocks: _resolve_start_states(blocks, stop_ratio),
            f"{key_schema}, start double",
        )
        with_start = blocked.join(starts, _BLOCK_KEY, "left").fillna({"start": _FLAT})
    schema = (
        "series_id long, ts timestamp_ntz, close double, ordinal long, buys boolean"
    )
    return with_start.groupBy(*_BLOCK_KEY).applyInArrow(
        lambda bars: _Block(bars, stop_ratio).executions(), schema
    )


def backtest_breakout_strategy(
    bars: DataFrame, lookback: int = 20, stop_ratio: float = 0.95
) -> DataFrame:
    """Backtest each series on its positive closes and return its trades, numbered by `trade_no`.

    A close above the previous `lookback` closes is a buy signal. A close below `stop_ratio` times the peak since entry
    is a sell signal. Signals are executed at the next close. An open position has a null exit, and its `n_bars` and
    `growth` are measured up to the series' last bar. Transaction costs are ignored.
    """

    def breakout_signal(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-lookback, -1)
        return {
            "breaks_out": (count("*").over(frame) == lookback)
            & (col("close") > F.max("close").over(frame))
        }

    histories = (
        build_price_histories(bars)
        .neighbours(breakout_signal, before=lookback)
        .running(ordinal=RunningAggregate("sum", lit(1)))
    )
    blocked = materialize(histories.blocked)
    executions = materialize(
        _simulate_executions(
            blocked, histories.hot.matches() if histories.hot else None, stop_ratio
        )
    )

    bar = struct("ordinal", "ts", "close")
    numbered = (
        build_series_sequences(executions)
        .running(trade_no=RunningAggregate("sum", col("buys").cast("long")))
        .rows
    )
    trades = numbered.groupBy("series_id", "trade_no").agg(
        F.min(bar).alias("entry"), F.max(when(~col("buys"), bar)).alias("exit")
    )
    last_bars = materialize(blocked.groupBy("series_id").agg(F.max(bar).alias("last")))
    end_bar = coalesce("exit", "last")
    return lookup_join(trades, last_bars, ["series_id"], spread=["trade_no"]).select(
        "series_id",
        "trade_no",
        *[
            col(side)[name].alias(f"{side}_{name}")
            for side in ("entry", "exit")
            for name in ("ts", "close")
        ],
        (end_bar["ordinal"] - col("entry.ordinal")).alias("n_bars"),
        (end_bar["close"] / col("entry.close")).alias("growth"),
    )
