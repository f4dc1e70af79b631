"""Jobs that update stored figures, unlike the insert-only regular load.

Both jobs overwrite only the affected periods, and neither modifies the organisation table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from care_trends.jobs.batch import staged_batch
from care_trends.operators.dedup import first_per_key, unseen
from care_trends.operators.lines import filter_valid_lines
from care_trends.operators.revisions import find_changed_rows
from care_trends.operators.series import select_indicators
from care_trends.schema import MONTHLY_DATA, MONTHLY_KEY
from care_trends.sources.releases import LOAD_ORDER, LineSource, Release
from care_trends.sources.store import Store
from care_trends.storage import checkpoint


def apply_revisions(
    store: Store, source: LineSource, releases: Sequence[Release]
) -> DataFrame:
    """Upsert the latest published line for each key into the monthly table.

    Returns the changed keys, each with an ``outcome`` of inserted or updated.
    """
    with staged_batch(source, releases, keep_last=True) as batch:
        batch.set_aside_malformed(store.quarantine)
        latest = batch.valid.selectExpr(*MONTHLY_DATA.names)
        changes = checkpoint(find_changed_rows(latest, store.monthly_in(batch.periods)))
    affected_periods = [
        row.period for row in changes.select("period").distinct().collect()
    ]
    if affected_periods:
        unchanged_rows = unseen(
            store.monthly_in(affected_periods), changes, MONTHLY_KEY
        )
        store.replace_periods(unchanged_rows.unionByName(changes.drop("outcome")))
    return changes.select(*MONTHLY_KEY, "outcome")


def reload_periods(
    store: Store, source: LineSource, releases: Sequence[Release], first: str, last: str
) -> None:
    """Overwrite the periods from ``first`` to ``last`` inclusive with the result of a fresh load.

    Periods with no valid lines in ``releases`` are left unchanged.
    """
    if first > last:
        raise ValueError(f"the range {first} to {last} runs backwards")
    valid_lines = filter_valid_lines(source.parsed_lines(releases))
    in_range = valid_lines.filter(col("period").between(first, last))
    lines = in_range.selectExpr(*MONTHLY_DATA.names, *LOAD_ORDER)
    deduplicated = checkpoint(first_per_key(lines, MONTHLY_KEY, LOAD_ORDER))
    source.confirm_unchanged(releases)
    store.replace_periods(deduplicated)


def compare_periods(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarise a repair per period: rows before, after and removed, and the new total."""
    before_keys = before.selectExpr(*MONTHLY_KEY, "true AS was_stored")
    return (
        before_keys.join(select_indicators(after), list(MONTHLY_KEY), "full")
        .groupBy("period")
        .agg(
            expr("count(was_stored) AS rows_before"),
            expr("count(emergency_sum) AS rows_after"),
            expr("count_if(emergency_sum IS NULL) AS rows_removed"),
            expr("sum(emergency_sum) AS emergency_sum"),
        )
    )
