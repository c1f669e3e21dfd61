"""Detect and redact PII: email addresses, IP addresses, payment cards and phone numbers.

High-recall patterns generate candidate spans, which may overlap. Boosted trees score each candidate
on its format and context, and a calibrated threshold per kind selects the spans to redact. Spans in
a standard format that pass validation are always selected. Detection is a single row-level SQL
expression, so it needs neither a shuffle nor a Python UDF.

A null text has no spans and stays null. Only ``text`` is read, so duplicate rows get the same
result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, desc, expr

from wayfare.llm.boosting import BoostedTrees, fit_trees
from wayfare.llm.pii_candidates import (
    FEATURES,
    KINDS,
    candidates_sql,
    let_sql,
    prefix_scan_sql,
)
from wayfare.llm.training import fit_logistic, sigmoid

# Maximum number of feature patterns whose counts are used for fitting. The most frequent are kept.
MAX_PATTERNS = 100_000

_KIND_NAMES_SQL = f"array{KINDS}"


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree PII model with calibration (intercept, slope) and a threshold per kind."""

    trees: BoostedTrees
    calibration: Sequence[float]
    thresholds: Sequence[float]

    def detect(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``spans``: ``kind``, ``start``, ``end``, ``certain`` and ``probability``.

        Spans are sorted by position. A span nested in another is dropped unless it is ``certain``.
        """
        intercept, slope = self.calibration
        margin = self.trees.sql([f"c.features[{i}]" for i in range(len(FEATURES))])
        scored = f"""transform({candidates_sql("text")}, c -> named_struct(
            'start', c.start, 'reach', -c.`end`, 'doubtful', NOT c.certain, 'kind', c.kind,
            'probability', 1 / (1 + exp(-({intercept!r}D + {slope!r}D * ({margin}))))))"""
        thresholds = ", ".join(f"{threshold!r}D" for threshold in self.thresholds)
        selected = f"""sort_array(filter(
            {scored}, s -> NOT s.doubtful OR s.probability >= array({thresholds})[s.kind]))"""
        outermost = f"""transform(
            filter(selected, (s, i) -> NOT s.doubtful OR i = 0 OR -s.reach > covered[i - 1]),
            s -> named_struct(
                'kind', {_KIND_NAMES_SQL}[s.kind], 'start', s.start, 'end', -s.reach,
                'certain', NOT s.doubtful, 'probability', s.probability))"""
        spans = _with_running_max_end("transform(selected, s -> -s.reach)", outermost)
        return docs.withColumn("spans", expr(let_sql("selected", selected, spans)))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Run :meth:`detect` and replace each span in ``text`` with a placeholder like ``<EMAIL>``.

        Overlapping spans share one placeholder. The offsets still refer to the original text.
        """
        # UTF-32 uses four bytes per code point, so slicing needs no scan from the start.
        slice_template = (
            "decode(substring(wide, 4 * {0} + 1, 4 * ({1} - {0})), 'UTF-32')"
        )
        prev_end = "coalesce(get(covered, i - 1), 0)"
        redacted = f"""concat(
            array_join(transform(spans, (s, i) -> if(
                s.start < {prev_end}, '',
                concat({slice_template.format(prev_end, "s.start")}, '<', upper(s.kind), '>'))), ''),
            {slice_template.format("array_max(covered)", "length(text)")})"""
        redacted = let_sql(
            "wide",
            "encode(text, 'UTF-32')",
            _with_running_max_end("spans.`end`", redacted),
        )
        return self.detect(docs).withColumn(
            "text", expr(f"if(size(spans) > 0, {redacted}, text)")
        )


def fit_detector(
    annotated: DataFrame, precision: float = 0.99, max_patterns: int = MAX_PATTERNS
) -> PiiDetector:
    """Fit a detector on ``text`` and its ground-truth ``spans`` (``kind``, ``start``, ``end``).

    A third of the texts is held out to calibrate the probabilities. Each kind uses the lowest
    threshold of at least 0.5 at which its held-out spans reach ``precision``. If there is none,
    only ``certain`` spans are detected for that kind.
    """
    is_positive = f"""exists(spans, s ->
        s.kind = {_KIND_NAMES_SQL}[c.kind] AND s.start = c.start AND s.`end` = c.`end`)"""
    pattern_counts = (
        annotated.selectExpr(
            "text", "spans", f"explode_outer({candidates_sql('text')}) AS c"
        )
        .groupBy(
            expr("int(pmod(xxhash64(text), 3) = 0)").alias("held_out"), "c.features"
        )
        .agg(count_if(expr(is_positive)).alias("positives"), count("c").alias("total"))
        .filter("total > 0")
        .orderBy(desc("total"), "features", "held_out")
        .take(max_patterns)
    )
    rows = [
        (row.held_out, row.positives, row.total, *row.features)
        for row in pattern_counts
    ]
    table = np.array(rows, int).reshape(len(rows), 3 + len(FEATURES))
    training = table[table[:, 0] == 0]
    held_out = table[table[:, 0] == 1]
    trees = fit_trees(training[:, 3:], training[:, 1], training[:, 2])

    positives = held_out[:, 1]
    totals = held_out[:, 2]
    patterns = held_out[:, 3:]
    margins = trees.margins(patterns)
    intercept, slope = fit_logistic(margins, positives, totals, penalty=0.1).tolist()
    probabilities = sigmoid(intercept + slope * margins)
    kinds = patterns[:, list(FEATURES).index("kind")]

    def find_threshold(kind: int) -> float:
        for percent in range(50, 100):
            selected = (kinds == kind) & (probabilities >= percent / 100)
            if (
                selected.any()
                and positives[selected].sum() >= precision * totals[selected].sum()
            ):
                return percent / 100
        return 2.0

    return PiiDetector(
        trees, (intercept, slope), [find_threshold(kind) for kind in range(len(KINDS))]
    )


def _with_running_max_end(ends: str, body: str) -> str:
    """Build SQL that evaluates ``body`` with ``covered`` bound to the running max of ``ends``."""
    running_max = prefix_scan_sql("reaches", "greatest(x, y)")
    return let_sql("reaches", ends, let_sql("covered", running_max, body))
