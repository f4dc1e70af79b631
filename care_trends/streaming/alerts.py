"""Alerts for organisations whose 12-hour waits exceed their own previous peak."""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from care_trends.schema import MONTHLY_DATA
from care_trends.session import register_pickle_by_value
from care_trends.storage import Folder
from care_trends.streaming.runner import FileStreamSource, append_to_table

register_pickle_by_value(__name__)

_STATE_SCHEMA = "peak long, peak_period string"
_ALERT_COLUMNS = {
    "org_code": "string",
    "period": "string",
    "twelve_plus": "long",
    "previous_peak": "long",
    "previous_peak_period": "string",
}


def alert_on_record_waits(feed: FileStreamSource, work: Folder) -> DataFrame:
    """Append alerts to ``work/alerts`` from a stream of monthly rows that arrive in period order.

    The state holds one peak per org code, and a micro-batch updates only the codes it contains.
    """
    alert_schema = ", ".join(map(" ".join, _ALERT_COLUMNS.items()))
    alerts = (
        feed.stream(MONTHLY_DATA)
        .where("twelve_plus IS NOT NULL")
        .select("org_code", "period", "twelve_plus")
        .groupBy("org_code")
        .applyInPandasWithState(
            _update_peak_state,
            alert_schema,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return append_to_table(alerts, feed, work / "progress", work / "alerts")


def _update_peak_state(
    code: tuple[str], batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    # An org code has one row per period, so this in-memory sort is bounded by the number of months.
    reports = sorted(
        row for pdf in batches for row in zip(pdf["period"], pdf["twelve_plus"])
    )
    peak, alerts = state.getOption, []
    for period, waits in reports:
        if peak is None or waits > peak[0]:
            if peak is not None and waits > 0:
                alerts.append((*code, period, waits, *peak))
            peak = (waits, period)
    state.update(peak)
    if alerts:
        yield pd.DataFrame(alerts, columns=list(_ALERT_COLUMNS))
