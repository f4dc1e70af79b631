"""PII detection by bootstrapping from seeds, based on Snowball (Agichtein and Gravano, 2000).

Fixed rules find the seed entities, and their context words induce lexical patterns such as
``contact: _``. Patterns and the instances in their slots form a bipartite graph that is scored
iteratively: known instances raise a pattern's confidence, accepted patterns propagate it to
identifiers that no rule matches, and those in turn support further patterns.
"""

import logging
from dataclasses import dataclass
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from care_trends.llm.arrays import sliced_udf
from care_trends.llm.frames import (
    ROW_KEY,
    ascii_lower,
    join_documents,
    stored,
    unique_column_name,
)
from care_trends.llm.pii_contexts import count_slots, find_mentions
from care_trends.llm.pii_rules import BASE_RULES, SECRET
from care_trends.llm.pii_values import find_slot_values, find_value_mentions
from care_trends.operators.joins import lookup_join

logger = logging.getLogger(__name__)

DISCOVERED_KIND = "identifier"
PII_KINDS = (*BASE_RULES, SECRET, DISCOVERED_KIND)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for pattern bootstrapping.

    A pattern's confidence is its selectivity times its precision. Selectivity is the corpus-wide
    fraction of its slots that hold a seed or candidate rather than an ordinary word. Precision is
    ``known / (known + unknown_weight * unknown + 1)`` over its distinct instances, each counted as
    known in proportion to its own confidence. An instance inherits the confidence of its best
    pattern, so confidence decays with distance from the seeds, which limits semantic drift.

    Any other word in an accepted pattern's slot also becomes a candidate if at least
    ``min_slot_share`` of its occurrences are in such slots. This excludes ordinary words.
    """

    min_confidence: float = 0.7
    unknown_weight: float = 0.1
    max_rounds: int | None = None
    min_slot_share: float = 0.1


@dataclass(frozen=True)
class ExtractionResult:
    """The PII spans and accepted patterns extracted from a corpus.

    ``spans`` has one row per document with PII: an array of ``kind``, ``start`` and ``end`` (in code
    points), sorted by start and then in ``PII_KINDS`` order. Spans from different rules may
    overlap. ``patterns`` holds the ``label`` and ``confidence`` of each accepted pattern.
    """

    spans: DataFrame
    patterns: DataFrame

    def attach(self, docs: DataFrame, name: str = "spans") -> DataFrame:
        """Add each row's spans as column ``name``. Null or PII-free texts get an empty array."""
        joined = join_documents(
            docs.drop(name), self.spans.withColumnRenamed("spans", name), "left"
        )
        return joined.withColumn(name, coalesce(name, array()))


def extract_personal_data(
    docs: DataFrame,
    known_values: DataFrame | None = None,
    rules: BootstrapConfig = BootstrapConfig(),
) -> ExtractionResult:
    """Extract PII spans from all documents.

    Each ``value`` in ``known_values``, such as a patient number, is an additional seed. Duplicate
    texts do not increase a pattern's precision. Once an identifier is known, all of its
    occurrences are tagged.
    """
    mentions = stored(find_mentions(docs))
    seeds = mentions.filter("kind IS NOT NULL").select("instance")
    values = docs.sparkSession.range(0).select(lit("").alias("value"))
    if known_values is not None:
        normalised = known_values.select(trim(ascii_lower("value")).alias("value"))
        values = stored(normalised.filter("value != ''").distinct())
        mentions = _add_value_mentions(docs, mentions, values)
        seeds = seeds.union(values.select(xxhash64("value")))
    seeds = stored(seeds.distinct().withColumn("confidence", lit(1.0)))
    while True:
        instances, patterns = _bootstrap(
            _build_pattern_graph(docs, mentions, rules), seeds, rules
        )
        if patterns.isEmpty():
            break
        new_values = stored(
            find_slot_values(docs, patterns, rules.min_slot_share).subtract(values)
        )
        if new_values.isEmpty():
            break
        mentions = _add_value_mentions(docs, mentions, new_values)
        values = values.union(new_values)

    candidates = mentions.filter("kind IS NULL").select(
        *ROW_KEY, "start", "end", "instance"
    )
    discovered = lookup_join(candidates, instances, ["instance"]).withColumn(
        "kind", lit(DISCOVERED_KIND)
    )
    columns = (*ROW_KEY, "kind", "start", "end")
    detections = (
        mentions.filter("kind IS NOT NULL")
        .select(*columns)
        .union(discovered.select(*columns))
    )
    kind_order = array_position(lit(list(PII_KINDS)), col("kind")).alias("order")
    sorted_spans = sort_array(collect_set(struct("start", kind_order, "kind", "end")))
    spans = transform(sorted_spans, lambda span: span.dropFields("order")).alias(
        "spans"
    )
    return ExtractionResult(
        stored(detections.groupBy(*ROW_KEY).agg(spans)), patterns.drop("pattern")
    )


def redact_personal_data(
    docs: DataFrame,
    known_values: DataFrame | None = None,
    rules: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``<EMAIL>``, keeping all rows and columns.

    Overlapping spans are merged under the first one's tag, and ``n_chars`` is recomputed if
    present. Rows with a null or PII-free text are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    annotated = extract_personal_data(docs, known_values, rules).attach(docs, spans_col)
    text_to_redact = when(size(spans_col) > 0, make_valid_utf8("text"))
    redacted = sliced_udf(_redact_texts, "string")(text_to_redact, spans_col)
    replacements = {"text": redacted, "n_chars": length(redacted)}
    updates = {
        key: coalesce(value, key)
        for key, value in replacements.items()
        if key in docs.columns
    }
    return annotated.withColumns(updates).drop(spans_col)


def _add_value_mentions(
    docs: DataFrame, mentions: DataFrame, values: DataFrame
) -> DataFrame:
    value_hashes = values.select(xxhash64("value").alias("instance"))
    return mentions.unionByName(
        stored(
            lookup_join(find_value_mentions(docs, values), value_hashes, ["instance"])
        )
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    """Build pattern-instance edges, pruning patterns that can never reach ``min_confidence``."""
    edges = stored(
        mentions.select("instance", inline("patterns"))
        .groupBy("pattern", "instance")
        .agg(F.count("*").alias("n_mentions"), F.min("label").alias("label"))
    )
    supported_patterns = stored(
        edges.groupBy("pattern")
        .agg(
            F.sum("n_mentions").alias("n_mentions"),
            expr("count(*) / (count(*) + 1) AS best"),
        )
        .filter(col("best") >= rules.min_confidence)
    )
    selective_patterns = (
        count_slots(docs, supported_patterns)
        .withColumn(
            "selectivity", col("n_mentions") / greatest("n_slots", "n_mentions")
        )
        .filter(col("selectivity") * col("best") >= rules.min_confidence)
        .select("pattern", "selectivity")
    )
    return stored(
        lookup_join(edges.drop("n_mentions"), selective_patterns, ["pattern"])
    )


def _bootstrap(
    edges: DataFrame, seeds: DataFrame, rules: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Iterate until no new instance is found, and return the known instances and accepted patterns.

    Logs a warning if ``max_rounds`` is reached before convergence.
    """
    instances, n_known = seeds, seeds.count()
    patterns = _select_accepted_patterns(edges, instances, rules)
    for _ in islice(count(), rules.max_rounds):
        propagated = lookup_join(edges, patterns.drop("label"), ["pattern"]).select(
            *seeds.columns
        )
        instances = stored(
            seeds.union(propagated)
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
        n_previous, n_known = n_known, instances.count()
        if n_known == n_previous:
            break
        patterns = _select_accepted_patterns(edges, instances, rules)
    else:
        logger.warning(
            "stopped at max_rounds=%d: identifiers may be unmarked", rules.max_rounds
        )
    return instances, patterns


def _select_accepted_patterns(
    edges: DataFrame, instances: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    known = coalesce(F.sum("confidence"), lit(0))
    precision = known / (known + rules.unknown_weight * (F.count("*") - known) + 1)
    # Round so that floating-point summation order cannot flip a pattern that is on the threshold.
    confidence = F.round(F.max("selectivity") * precision, 9)
    return stored(
        lookup_join(edges, instances, ["instance"], "left")
        .groupBy("pattern")
        .agg(F.min("label").alias("label"), confidence.alias("confidence"))
        .filter(col("confidence") >= rules.min_confidence)
    )


def _redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [text and _redact(text, text_spans) for text, text_spans in pairs], pa.string()
    )


def _redact(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
