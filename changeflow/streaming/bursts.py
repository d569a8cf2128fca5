"""Alerts for pages edited by several users within a short time window."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE, period_index
from changeflow.functions.events import all_not_null, is_bot
from changeflow.operators.joins import join_on_keys
from changeflow.operators.ordered import BlockedOrder
from changeflow.operators.parse import POSITION_COLUMNS, parse_fields
from changeflow.operators.throttle import throttle
from changeflow.schemas import LONG, STRING, TIMESTAMP, struct_of
from changeflow.sources.batch_tables import BatchTable
from changeflow.sources.keyed import KeyedTable
from changeflow.sources.scratch import materialize, materialize_with_metric
from changeflow.streaming.job import ARRIVAL_ORDER, MicroBatchJob, require_arrival_order

_PAGE_KEYS = ["wiki", "title"]

_ALERT_SCHEMA = struct_of(
    {"wiki": STRING, "title": STRING, "alert_at": TIMESTAMP, "editors": LONG}
)

# Each row holds a user's latest edit of a page or, if user is null, the page's latest alert.
_STATE_SCHEMA = struct_of(
    {"wiki": STRING, "title": STRING, "user": STRING, "arrival": LONG}
)


class PageBurstAlerts(MicroBatchJob):
    """Appends to ``alerts`` when a page has enough editors in a sliding window, with a cooldown.

    All times are arrival times. A batch that is more than ``slack_seconds`` out of order with
    earlier batches is rejected. A page's state is evicted once its last edit has left the window
    and its cooldown (``quiet_seconds``) has ended.
    """

    order = ARRIVAL_ORDER

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_editors: int = 3,
        span_seconds: int = 5 * MINUTE,
        quiet_seconds: int = HOUR,
        slack_seconds: int = 0,
    ):
        super().__init__(folder)
        self.alerts = BatchTable(spark, f"{folder}/alerts", _ALERT_SCHEMA)
        self.remembered = KeyedTable.for_state(
            spark, f"{folder}/remembered", _STATE_SCHEMA
        )
        self._slack_seconds = slack_seconds
        self._min_editors = min_editors
        self._span = span_seconds * MICROS_PER_SECOND
        self._quiet = quiet_seconds * MICROS_PER_SECOND

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.alerts.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrival = F.unix_micros("broker_time").alias("arrival")
        return (
            parse_fields(
                stream,
                [*_PAGE_KEYS, "user", "type", "bot"],
                keep=[arrival, *POSITION_COLUMNS],
            )
            .where(
                (F.col("type") == "edit")
                & ~is_bot()
                & all_not_null(*_PAGE_KEYS, "user")
            )
            .drop("type", "bot")
        )

    def process(self, batch_df: DataFrame, batch: str) -> None:
        if batch in self.remembered.applied():
            return
        state = self.remembered.read()
        past_alerts = state.where(F.col("user").isNull())
        past_edits = state.where(F.col("user").isNotNull())
        is_new = F.col("offset_no").isNotNull()
        arrival = F.col("arrival")
        metrics = [
            F.min(F.when(is_new, arrival)),
            F.max(F.when(~is_new, arrival)),
            F.max(arrival),
        ]
        edits, (*arrival_bounds, max_arrival) = materialize_with_metric(
            _union(batch_df, past_edits), F.array(*metrics)
        )
        require_arrival_order(*arrival_bounds, self._slack_seconds)

        bursts = self._outside_quiet_time(self._crowds(edits), past_alerts)
        alerts = materialize(throttle(bursts, _PAGE_KEYS, "arrival", self._quiet))
        self.alerts.append(
            alerts.withColumn("alert_at", F.timestamp_micros("arrival")), batch
        )

        ttl = F.when(F.col("user").isNull(), self._quiet).otherwise(self._span)
        unexpired = _union(edits, past_alerts, alerts).where(
            F.lit(max_arrival) - F.col("arrival") < ttl
        )
        next_state = unexpired.groupBy(*_PAGE_KEYS, "user").agg(
            F.max("arrival").alias("arrival")
        )
        self.remembered.replace(next_state, batch)

    def _crowds(self, edits: DataFrame) -> DataFrame:
        """Return the page and arrival time of new edits whose window meets the editor threshold."""
        new_edits = edits.where(F.col("offset_no").isNotNull()).drop("user")
        deltas = _union(
            new_edits.withColumn("step", F.lit(0)), self._comings_and_goings(edits)
        )
        order = BlockedOrder(
            _PAGE_KEYS, self._period(), ["arrival", *POSITION_COLUMNS, F.desc("step")]
        )
        return (
            order.running_sum(deltas, F.col("step"), "editors")
            .where((F.col("step") == 0) & (F.col("editors") >= self._min_editors))
            .groupBy(*_PAGE_KEYS, "arrival")
            .agg(F.min("editors").alias("editors"))
        )

    def _comings_and_goings(self, edits: DataFrame) -> DataFrame:
        """Emit a ``step`` of 1 when an editor becomes active on a page, and -1 on expiry.

        An editor cannot expire within one window-length period, so edits are first aggregated
        to one row per page, editor and period. A -1 step has a null partition and offset, so it
        sorts before any edit with the same arrival time.
        """
        intervals = edits.groupBy(
            *_PAGE_KEYS, "user", self._period().alias("period")
        ).agg(
            F.min(F.struct("arrival", *POSITION_COLUMNS)).alias("first"),
            (F.max("arrival") + self._span).alias("expiry"),
        )
        editor_window = Window.partitionBy(*_PAGE_KEYS, "user").orderBy("period")
        overlaps_previous = F.lag("expiry").over(editor_window) > F.col("first.arrival")
        overlaps_next = F.lead("first.arrival").over(editor_window) < F.col("expiry")
        flagged = intervals.withColumns(
            {"was_there": overlaps_previous, "stays_on": overlaps_next}
        )

        is_start = F.col("step") == 1
        is_redundant = F.when(is_start, F.col("was_there")).otherwise(F.col("stays_on"))
        step_time = F.when(is_start, F.col("first.arrival")).otherwise(F.col("expiry"))
        return (
            flagged.withColumn("step", F.explode(F.lit([1, -1])))
            .where(~is_redundant.eqNullSafe(True))
            .select(
                *_PAGE_KEYS,
                "step",
                step_time.alias("arrival"),
                *[
                    F.when(is_start, F.col("first")[name]).alias(name)
                    for name in POSITION_COLUMNS
                ],
            )
        )

    def _outside_quiet_time(
        self, bursts: DataFrame, past_alerts: DataFrame
    ) -> DataFrame:
        cooldowns = past_alerts.select(
            *_PAGE_KEYS, (F.col("arrival") + self._quiet).alias("quiet_until")
        )
        return (
            join_on_keys(bursts, cooldowns, _PAGE_KEYS, "left")
            .where(
                F.col("quiet_until").isNull()
                | (F.col("arrival") >= F.col("quiet_until"))
            )
            .drop("quiet_until")
        )

    def _period(self) -> Column:
        return period_index(F.col("arrival"), self._span)


def _union(df: DataFrame, *others: DataFrame) -> DataFrame:
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df
