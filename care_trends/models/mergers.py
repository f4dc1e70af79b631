"""Identify the successors of organisations that stopped reporting.

An organisation is classified as *recoded* if a new code with the same name, the same region and a
similar size starts reporting when it stops. It is *merged* if, at that time, another organisation
in its region shows a sharp, sustained increase that roughly matches the lost activity, per
department type and in admissions. Otherwise it is assumed to have *closed*. This includes two cases
that the data cannot distinguish from coincidence: a new code with a new name, and a merger into an
organisation more than about four times as large.
"""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    lead,
    least,
    lit,
    log,
    md5,
    nullifzero,
    struct,
    to_json,
    width_bucket,
    zeroifnull,
)

from care_trends.functions.measures import department_total
from care_trends.models.national import NationalPath
from care_trends.operators.dedup import first_per_key
from care_trends.operators.joins import salted_join
from care_trends.operators.lineage import connected_components
from care_trends.operators.places import join_by_position
from care_trends.operators.series import select_dated_indicators, select_indicators
from care_trends.schema import DEPARTMENTS
from care_trends.storage import checkpoint

# Links with a confidence below this threshold are flagged as doubtful.
MIN_CONFIDENCE = 0.5

# The successor may itself skip the first month after the closure.
MAX_HANDOVER_MONTHS = 2

# The columns that make up an organisation's activity vector.
_ATTENDANCE_COLUMNS = [f"att_{department}" for department in DEPARTMENTS]
_ACTIVITY = [*_ATTENDANCE_COLUMNS, "emergency_sum"]

# Relative increases below this threshold are treated as normal variation.
_MIN_INCREASE = 0.15

# Sizes are binned in steps of 10%; the radius allows a gain of about half to twice the loss.
_SIZE_BIN_WIDTH = math.log(1.1)
_SIZE_BIN_RADIUS = 8

# Additive smoothing for both sizes, so that a few patients cannot decide a match.
_SIZE_SMOOTHING = 20

# The match score (``fit``) is the odds against coincidence. The base odds apply to a perfect match
# with a new code of the same name, and with a sharp increase, i.e. at least _SHARP_INCREASE of the
# new level. Smaller increases are much more common. The spreads are the differences in log size and
# in case mix that reduce the odds by a factor of e.
_SAME_NAME_ODDS = 50
_INCREASE_ODDS = 12
_SHARP_INCREASE = 0.4
_SIZE_SPREAD = 0.3
_MIX_SPREAD = 0.25
_MIN_MATCH_SCORE = 0.6

_BLOCKING_KEYS = ["parent_org", "month", "size_bin"]
_CANDIDATE_KEY = ["successor_code", "from_period"]


def find_successors(monthly: DataFrame, organisation: DataFrame) -> DataFrame:
    """Return one row per code that stopped reporting, with its ``outcome`` and any successor.

    ``n_candidates`` counts all plausible successors, including those matched to other closures.
    ``confidence``, from 0 to 1, weighs the link against those candidates, other closures competing
    for the same successor, and coincidence. Links flagged ``is_doubtful`` need manual review.
    """
    reports = select_dated_indicators(monthly, *_ATTENDANCE_COLUMNS).withColumn(
        "seen", nullifzero(department_total("att"))
    )
    trend = NationalPath.fit(reports, col("seen"))
    events = checkpoint(
        _find_change_points(trend.attach(reports)).join(
            organisation, "org_code", "left"
        )
    )
    closures = events.filter(f"is_last AND month < {trend.active_since}")

    openings = _index_openings_by_month(events.filter("previous_month IS NULL"))
    increases = _index_increases_by_month(events.filter("is_rise"))
    proposals = checkpoint(
        _propose_recodings(closures, openings).union(
            _propose_mergers(closures, increases)
        )
    )
    candidate_cols = ("cell", *_CANDIDATE_KEY, "successor_name", "attendances_gained")
    candidates = openings.select(*candidate_cols).union(
        increases.select(*candidate_cols)
    )
    successors = reduce(DataFrame.union, _match_in_rounds(proposals, candidates))
    closure_totals = proposals.groupBy("org_code").agg(
        F.sum("n_vacancies").alias("n_candidates"),
        expr("sum(n_vacancies * fit) AS all_fits"),
    )
    cell_totals = proposals.groupBy("cell").agg(F.sum("fit").alias("all_claims"))
    links = salted_join(successors, cell_totals, ["cell"])
    confidence = expr("fit / (greatest(all_fits, all_claims) + 1)")
    outcomes = closures.join(links, "org_code", "left").join(
        closure_totals, "org_code", "left"
    )
    return outcomes.select(
        "org_code",
        "org_name",
        "parent_org",
        col("period").alias("last_period"),
        coalesce("outcome", lit("closed")).alias("outcome"),
        "successor_code",
        "successor_name",
        "from_period",
        (_total_attendances("recent") * exp("national")).alias("attendances_lost"),
        "attendances_gained",
        zeroifnull("n_candidates").alias("n_candidates"),
        confidence.alias("confidence"),
        (confidence < MIN_CONFIDENCE).alias("is_doubtful"),
    )


def series_across_mergers(monthly: DataFrame, successors: DataFrame) -> DataFrame:
    """Aggregate both indicators per surviving code and period, including all predecessors.

    Rows that include a predecessor get the minimum link ``confidence`` of their connected component.
    """
    links = checkpoint(
        successors.filter("successor_code IS NOT NULL").selectExpr(
            "org_code AS node", "successor_code AS other", "confidence"
        )
    )
    nodes = checkpoint(connected_components(links).join(links, "node", "left"))
    # Links only point forward in time, so each component has one code without a successor.
    components = nodes.groupBy("component").agg(
        expr("min(node) FILTER (WHERE other IS NULL) AS survivor"),
        F.min("confidence").alias("confidence"),
    )
    predecessors = nodes.filter("other IS NOT NULL").selectExpr(
        "node AS org_code", "component"
    )
    return (
        select_indicators(monthly)
        .join(salted_join(predecessors, components, ["component"]), "org_code", "left")
        .groupBy(coalesce("survivor", "org_code").alias("org_code"), "period")
        .agg(
            count("*").alias("n_codes"),
            F.sum("emergency_sum").alias("emergency_sum"),
            F.sum("twelve_plus").alias("twelve_plus"),
            expr("coalesce(min(confidence), 1) AS confidence"),
        )
        .withColumn("is_doubtful", col("confidence") < MIN_CONFIDENCE)
    )


def _find_change_points(reports: DataFrame) -> DataFrame:
    """Return each code's first and last reports and any sharp increases, flagging sustained ones.

    ``before``, ``recent`` and ``after`` hold the median activity, adjusted for the national trend,
    over the three reports preceding, ending at and starting at the current one.
    """
    org_window = Window.partitionBy("org_code").orderBy("month")

    def value_at(offset: int, column: str) -> Column:
        return lead(column, offset).over(org_window)

    detrend_factor = exp(-col("national"))
    detrended = reports.select(
        "org_code",
        "period",
        "month",
        "national",
        (col("seen") * detrend_factor).alias("seen"),
        array(*(col(name) * detrend_factor for name in _ACTIVITY)).alias("activity"),
    )
    min_ratio = 1 + _MIN_INCREASE
    change_points = detrended.withColumns(
        {
            "previous_month": value_at(-1, "month"),
            "is_last": value_at(1, "month").isNull(),
            "jumps": col("seen")
            > min_ratio * coalesce(value_at(-1, "seen"), value_at(-2, "seen")),
            "reports": array(
                *(value_at(offset, "activity") for offset in range(-3, 3))
            ),
        }
    ).filter("previous_month IS NULL OR is_last OR jumps")
    with_medians = change_points.withColumns(
        {
            "before": _median_activity("slice(reports, 1, 3)"),
            "recent": _median_activity("slice(reports, 2, 3)"),
            "after": _median_activity("slice(reports, 4, 3)"),
        }
    )
    is_sustained = _total_attendances("after") > min_ratio * greatest(
        _total_attendances("before"), lit(0)
    )
    is_rise = expr("jumps AND NOT is_last") & is_sustained
    return with_medians.withColumn("is_rise", is_rise).drop("reports", "activity")


def _median_activity(reports_sql: str) -> Column:
    """Compute the element-wise lower median of an array of activity vectors, ignoring nulls."""
    medians = []
    for index in range(len(_ACTIVITY)):
        sorted_values = f"array_sort(array_compact(transform({reports_sql}, report -> report[{index}])))"
        medians.append(
            expr(
                f"coalesce(get({sorted_values}, int((size({sorted_values}) - 1) / 2)), 0)"
            )
        )
    return array(*medians)


def _activity_columns(activity_col: str) -> list[Column]:
    return [expr(f"{activity_col}[{index}]") for index in range(len(_ACTIVITY))]


def _total_attendances(activity_col: str) -> Column:
    return expr(
        " + ".join(
            f"{activity_col}[{index}]" for index in range(len(_ATTENDANCE_COLUMNS))
        )
    )


def _log_size(activity_col: str) -> Column:
    return log(_total_attendances(activity_col) + _SIZE_SMOOTHING)


def _size_bin(activity_col: str) -> Column:
    return floor(_log_size(activity_col) / _SIZE_BIN_WIDTH)


def _candidate_columns(gain_col: str) -> list[Column]:
    return [
        col("org_code").alias("successor_code"),
        col("org_name").alias("successor_name"),
        col("period").alias("from_period"),
        (_total_attendances(gain_col) * exp("national")).alias("attendances_gained"),
    ]


def _assign_cells(candidates: DataFrame, attribute_col: str) -> DataFrame:
    """Add ``cell``, a hash of the blocking keys and ``attribute_col`` shared by equivalent candidates."""
    return candidates.withColumn(
        "cell", md5(to_json(struct(*_BLOCKING_KEYS, attribute_col)))
    )


def _index_openings_by_month(openings: DataFrame) -> DataFrame:
    """Explode each new code into one row per month in which its predecessor may have last reported."""
    exploded = openings.filter("org_name IS NOT NULL").select(
        "parent_org",
        "org_name",
        expr(f"explode(sequence(month - {MAX_HANDOVER_MONTHS}, month - 1)) AS month"),
        _size_bin("after").alias("size_bin"),
        *_candidate_columns("after"),
    )
    return _assign_cells(exploded, "org_name")


def _index_increases_by_month(increases: DataFrame) -> DataFrame:
    """Explode each increase into one row per possible closure month since the previous report."""
    total_gain = _total_attendances("gain")
    sharpness = total_gain / _total_attendances("after")
    shares = [sharpness, *(gain / total_gain for gain in _activity_columns("gain"))]
    share_bins = (width_bucket(share, lit(-0.05), lit(1.05), 11) for share in shares)
    months_sql = (
        f"sequence(greatest(previous_month, month - {MAX_HANDOVER_MONTHS}), month - 1)"
    )
    exploded = increases.withColumn(
        "gain", expr("zip_with(after, before, (a, b) -> a - b)")
    ).select(
        "parent_org",
        explode(expr(months_sql)).alias("month"),
        _size_bin("gain").alias("size_bin"),
        array(*share_bins).alias("mix"),
        *_candidate_columns("gain"),
        sharpness.alias("sharpness"),
        "gain",
    )
    return _assign_cells(exploded, "mix")


def _explode_nearby_bins(closures: DataFrame) -> DataFrame:
    """Explode each closure into one row per size bin within ``_SIZE_BIN_RADIUS`` of its ``own_bin``."""
    projected = closures.select("org_code", "parent_org", "org_name", "month", "recent")
    bins = expr(
        f"explode(sequence(own_bin - {_SIZE_BIN_RADIUS}, own_bin + {_SIZE_BIN_RADIUS}))"
    )
    return projected.withColumn("own_bin", _size_bin("recent")).withColumn(
        "size_bin", bins
    )


def _build_match_proposals(pairs: DataFrame, outcome: str, score: Column) -> DataFrame:
    proposals = pairs.select(
        "org_code", "cell", "n_vacancies", F.round(score, 9).alias("fit")
    )
    return proposals.filter(col("fit") >= _MIN_MATCH_SCORE).withColumn(
        "outcome", lit(outcome)
    )


def _propose_recodings(closures: DataFrame, openings: DataFrame) -> DataFrame:
    """Score each closure against the cells of new codes with the same name and a similar size."""
    join_keys = [*_BLOCKING_KEYS, "org_name"]
    cells = openings.groupBy("cell", *join_keys).agg(count("*").alias("n_vacancies"))
    size_diff = expr("abs(size_bin - own_bin)") * _SIZE_BIN_WIDTH
    score = _SAME_NAME_ODDS * exp(-size_diff / _SIZE_SPREAD)
    return _build_match_proposals(
        salted_join(_explode_nearby_bins(closures), cells, join_keys), "recoded", score
    )


def _propose_mergers(closures: DataFrame, increases: DataFrame) -> DataFrame:
    """Score each closure against the cells whose gain matches its lost activity.

    Binning bounds the number of cells compared per closure, regardless of the size of its region.
    """
    cells = increases.groupBy("cell", *_BLOCKING_KEYS).agg(
        count("*").alias("n_vacancies"),
        avg("sharpness").alias("sharpness"),
        array(*map(avg, _activity_columns("gain"))).alias("gain"),
    )
    log_gain = _log_size("gain")
    log_loss = _log_size("recent")
    share_diffs = (
        gain / exp(log_gain) - loss / exp(log_loss)
        for gain, loss in zip(_activity_columns("gain"), _activity_columns("recent"))
    )
    distance = (
        F.abs(log_gain - log_loss) / _SIZE_SPREAD
        + reduce(hypot, share_diffs) / _MIX_SPREAD
    )
    sharpness_weight = least(col("sharpness") / _SHARP_INCREASE, lit(1)) ** 4
    pairs = salted_join(
        _explode_nearby_bins(closures).drop("org_name"), cells, _BLOCKING_KEYS
    )
    return _build_match_proposals(
        pairs, "merged", _INCREASE_ODDS * sharpness_weight * exp(-distance)
    )


def _match_in_rounds(
    proposals: DataFrame, candidates: DataFrame
) -> Iterator[DataFrame]:
    """Greedily match closures to candidates one-to-one, avoiding an all-pairs comparison.

    In each round, every closure selects its best cell, preferring recodings to mergers, and the
    cell's candidates are assigned to the highest-scoring closures. Unmatched closures try their
    next-best cell in the following round, until no proposals remain.
    """
    while True:
        prioritised = proposals.selectExpr(
            "*", "struct(outcome = 'merged', -fit, org_code, cell) AS merit"
        )
        best_proposals = first_per_key(prioritised, ["org_code"], ["merit"])
        pairs = join_by_position(
            best_proposals, candidates, ["cell"], col("merit"), struct(*_CANDIDATE_KEY)
        )
        # Deduplicate: a candidate indexed under two months may have been matched in both.
        matched = checkpoint(first_per_key(pairs, _CANDIDATE_KEY, ["merit"]))
        yield matched
        candidates = checkpoint(candidates.join(matched, _CANDIDATE_KEY, "left_anti"))
        unmatched = proposals.join(matched, "org_code", "left_anti")
        proposals = checkpoint(
            unmatched.join(candidates.select("cell").distinct(), "cell", "left_semi")
        )
        if proposals.isEmpty():
            return
