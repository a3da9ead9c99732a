"""The live rating feed without events that were sent again.

An event is held for the deliveries in which a resend of it is dropped, and then
forgotten, so the state is as large as the last few deliveries, not as the feed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from reelhouse.sources.catalog import ensure_database, table_location
from reelhouse.streaming.live import read_parquet_stream

FEED_COLUMNS = ("arrival", "delivery", "userId", "movieId", "rating", "ts")
FEED_SCHEMA = "arrival bigint, delivery bigint, userId bigint, movieId bigint, rating double, ts bigint"
EVENT = "userId bigint, movieId bigint, rating double, ts bigint"
KEPT_DELIVERIES = 4
# Events are compared in groups by hash, as a call for each event costs far more
# than the comparison. The groups stand in the checkpoint: keep their number.
GROUPS = 1024
# Deliveries stand in for event time: one lasts a second.
DELIVERY_MS = 1000


def without_resends(feed: DataFrame, kept: int = KEPT_DELIVERIES) -> DataFrame:
    """The events of a stream that no equal event preceded in the same delivery
    or one of the ``kept`` before it, whether that one was dropped or not.

    Events are equal in user, movie, rating and time, nulls included. Deliveries
    must come in order. One that comes more than ``kept`` deliveries late is left
    out, as what it would be compared with may be forgotten.
    """

    def pass_on(_key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        events, deliveries = state.get if state.exists else ([], [])
        known = pd.DataFrame({"event": events, "delivery": deliveries}).astype({"delivery": "int64"})
        found = pd.concat([known, pd.concat(list(rows)).sort_values("arrival")], ignore_index=True)
        newest, never = int(found["delivery"].max()), int(found["delivery"].min()) - kept - 1
        last = found.groupby("event", sort=False)["delivery"].shift(fill_value=never)
        passed = found[(found["delivery"] - last > kept) & (found.index >= len(known))]
        recent = found[len(known):].groupby("event")["delivery"].max()
        recent = pd.concat([known.set_index("event")["delivery"].drop(recent.index, errors="ignore"), recent])
        recent = recent[recent >= newest - kept]
        state.update((recent.index.tolist(), recent.tolist()))
        state.setTimeoutTimestamp((newest + kept + 1) * DELIVERY_MS)
        yield pd.DataFrame({"arrival": passed["arrival"].astype("int64"), "delivery": passed["delivery"], "event": passed["event"]})

    # The values travel as one text, which keeps nulls and whole numbers apart.
    event = F.to_json(F.struct("userId", "movieId", "rating", "ts"))
    timed = feed.select("arrival", "delivery", event.alias("event"), F.timestamp_seconds("delivery").alias("came"))
    grouped = (
        timed.withColumn("group", F.pmod(F.xxhash64("event"), F.lit(GROUPS)))
        .withWatermark("came", f"{kept + 1} seconds").groupBy("group")
    )
    passed = grouped.applyInPandasWithState(
        pass_on, "arrival bigint, delivery bigint, event string", "events array<string>, deliveries array<bigint>", "append",
        GroupStateTimeout.EventTimeTimeout)
    return passed.select("arrival", "delivery", F.from_json("event", EVENT).alias("e")).select("arrival", "delivery", "e.*")


def pass_new_events(spark: SparkSession, landing_dir: str, table: str, checkpoint_location: str) -> DataFrame:
    """Append the new events of all files that arrived in ``landing_dir`` since
    the last run to the table's folder, exactly once; return all so far."""
    if "." in table:
        ensure_database(spark, table.split(".")[0])
    path = table_location(spark, table)
    stream = read_parquet_stream(spark, landing_dir, StructType.fromDDL(FEED_SCHEMA))
    query = (
        without_resends(stream).writeStream.outputMode("append").format("parquet").option("path", path)
        .option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(path).select(*FEED_COLUMNS)
