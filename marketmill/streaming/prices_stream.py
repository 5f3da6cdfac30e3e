"""Streaming price board: every ticker's 24-hour change kept current as quotes arrive.

Spark keeps each ticker's state in the stream's checkpoint. It holds the points from which a later
price change can still be computed: the first one, those of the ticker's last 24 hours and the
newest one before them. It is therefore bounded by the quote rate, not by the length of the history.
Each task first reduces its own rows to such points, so a ticker with very many rows sends few.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketmill import schemas
from marketmill.operators.series import DAY_HOURS, EPOCH, change_columns, price_points
from marketmill.session import ship_package
from marketmill.streaming.common import publish, published, read_stream, run_available

SPAN = DAY_HOURS * 3_600_000_000
POINTS = "ticker string, at long, id long, price double"
STATE = "at array<long>, id array<long>, price array<double>"
PRICES = "ticker string, current double, base double, has_base boolean"
BOARD = "ticker string, current_price double, base_price double, has_24h boolean, delta_rub double, delta_pct double"


def needed_points(points: pd.DataFrame) -> pd.DataFrame:
    """Of each ticker's points, those that can still be its first, current or base price, in order of time.

    Later rows only move the current price forward, so of the points 24 hours before it or earlier
    just the newest can become the base.
    """
    points = points.sort_values(["ticker", "at", "id"], ignore_index=True)
    old = points["at"] <= points.groupby("ticker")["at"].transform("max") - SPAN
    newest_old = ~points["ticker"].where(old).duplicated(keep="last")
    return points[~old | newest_old | ~points.duplicated("ticker")]


def reduce_points(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The needed points of all ``frames`` of a task."""
    held = None
    for frame in frames:
        held = needed_points(frame if held is None else pd.concat([held, frame]))
    if held is not None:
        yield held


def track_ticker(key: tuple[str], frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new points to a ticker's state; give its current and base price."""
    names = ["at", "id", "price"]
    stored = [pd.DataFrame(dict(zip(names, state.get, strict=True))).assign(ticker=key[0])] if state.exists else []
    for held in reduce_points([*stored, *frames]):
        state.update(tuple(held[name].tolist() for name in names))
        old = held[held["at"] <= held["at"].iloc[-1] - SPAN]
        base = held["price"].iloc[0] if old.empty else old["price"].iloc[-1]
        yield pd.DataFrame({"ticker": [key[0]], "current": [held["price"].iloc[-1]], "base": [base], "has_base": [not old.empty]})


def current_board(spark: SparkSession, out: str) -> DataFrame:
    """The live price board as of the last processed micro-batch."""
    return _board_before(spark, out, None)


def _board_before(spark: SparkSession, out: str, batch_id: int | None) -> DataFrame:
    return published(spark, os.path.join(out, "price_board"), spark.createDataFrame([], BOARD).schema, batch_id)


def stream_price_change_24h(spark: SparkSession, quotes_path: str, out: str, checkpoint: str,
                            max_files: int | None = None, once: bool = True):
    """Keep every ticker's 24-hour price change current from a stream of quote rows.

    Each micro-batch replaces the board by one with the new rows of the tickers it touched.
    """
    ship_package(spark)
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("parsed_at"))
    points = price_points(read_stream(spark, quotes_path, schemas.QUOTES, max_files)).select("ticker", micros.alias("at"), "id", "price")
    prices = points.mapInPandas(reduce_points, POINTS).groupBy("ticker").applyInPandasWithState(
        track_ticker, PRICES, STATE, "update", GroupStateTimeout.NoTimeout
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("ticker", *change_columns(F.col("current"), F.col("base"), F.col("has_base"))).persist()
        unchanged = _board_before(spark, out, batch_id).join(changed, "ticker", "left_anti")
        publish(unchanged.unionByName(changed), os.path.join(out, "price_board"), batch_id)
        changed.unpersist()

    return run_available(prices, handle, checkpoint, output_mode="update", once=once, name="price-board")
