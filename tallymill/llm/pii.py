"""Detect and redact PII using candidate spans and gradient-boosted trees.

High-recall patterns generate overlapping candidate spans. Those validated by a strict rule are always accepted.
The rest are scored on format and context, and accepted if their calibrated probability reaches the threshold for
their kind. The trees are compiled to SQL, so a corpus is processed in one scan, with no Python UDFs or shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallymill.llm.boosting import (
    Tree,
    fit_boosted_trees,
    calibrate,
    build_margin_sql,
    predict_margins,
)
from tallymill.llm.corpus import get_unused_column_name
from tallymill.llm.learning import sigmoid
from tallymill.llm.pii_candidates import FEATURES, PII_KINDS, candidate_spans_sql
from tallymill.llm.spans import let_sql, running_max_end_sql, replace_spans_sql
from tallymill.operators.reuse import with_column_evaluated_once

_TEXT_SQL = "coalesce(string(text), '')"


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with a linear calibration of their margin and a probability threshold per PII kind."""

    trees: Sequence[Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def spans_sql(self, text: str) -> str:
        """Build the SQL expression that ``with_personal_data`` uses to detect spans."""
        margin = build_margin_sql(
            self.trees, [f"found.features[{index}]" for index in range(len(FEATURES))]
        )
        probability = f"if(found.is_proven, 1D, 1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D))))"
        # Field order sorts spans with the same start: longest first, then rule-validated, then most probable.
        scored = f"""transform({candidate_spans_sql(text)}, found -> named_struct(
            'start', found.start, 'shortness', -found.end, 'is_guess', NOT found.is_proven,
            'doubt', 1 - {probability}, 'kind', found.kind, 'end', found.end
        ))"""
        threshold_cases = " ".join(
            f"WHEN '{kind}' THEN {threshold!r}D"
            for kind, threshold in self.thresholds.items()
        )
        is_accepted = f"NOT span.is_guess OR 1 - span.doubt >= CASE span.kind {threshold_cases} END"
        accepted = f"sort_array(filter({scored}, span -> {is_accepted}))"
        uncovered = (
            "filter(taken, (span, turn) -> NOT span.is_guess OR span.end > reach[turn])"
        )
        selected = let_sql(
            "taken", accepted, let_sql("reach", running_max_end_sql("taken"), uncovered)
        )
        return f"""transform({selected}, span -> named_struct(
            'kind', span.kind, 'start', span.start, 'end', span.end,
            'is_proven', NOT span.is_guess, 'probability', 1 - span.doubt
        ))"""


def train_detector(
    examples: DataFrame,
    min_precision: float = 0.98,
    max_candidates: int = 50_000,
    num_trees: int = 40,
    depth: int = 5,
) -> PiiDetector:
    """Train a detector on rows of ``text`` labeled with the ``spans`` (kind, start, end) of all their PII.

    The trees are fitted on a hash-based sample of at most ``max_candidates`` spans that no rule validates. A quarter
    of the texts is held out for calibration and to pick, per kind, the lowest threshold of at least 0.5 that reaches
    ``min_precision``. If none does, such as when a kind has no examples, only its rule-validated spans are accepted.
    """
    matches_label = "exists(spans, span -> span.kind = found.kind AND span.start = found.start AND span.end = found.end)"
    sample = (
        examples.selectExpr(
            "xxhash64(text) AS lot",
            "spans",
            f"explode({candidate_spans_sql(_TEXT_SQL)}) AS found",
        )
        .filter("NOT found.is_proven")
        .selectExpr(
            "lot",
            "found.kind",
            "found.features",
            f"coalesce({matches_label}, false) AS label",
        )
        .orderBy("lot", "features", "label")
        .take(max_candidates)
    )
    features = np.array([row.features for row in sample], int).reshape(
        -1, len(FEATURES)
    )
    labels, kinds = np.array([row.label for row in sample], bool), np.array(
        [row.kind for row in sample], str
    )
    is_holdout = np.array([row.lot % 4 == 0 for row in sample], bool)

    trees = fit_boosted_trees(
        features[~is_holdout], labels[~is_holdout], num_trees, depth
    )
    margins, labels, kinds = (
        predict_margins(trees, features[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    slope, intercept = calibrate(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _find_precision_threshold(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in PII_KINDS
    }
    return PiiDetector(trees, slope, intercept, thresholds)


def with_personal_data(
    docs: DataFrame, detector: PiiDetector, output_col: str = "spans"
) -> DataFrame:
    """Add or replace ``output_col``, an array of (``kind``, ``start``, ``end``, ``is_proven``, ``probability``).

    Spans are sorted by start, with offsets in code points and exclusive ends. All rule-validated spans are returned,
    even if they overlap. Any other span is dropped if covered by a longer one, or by an equally long one with a
    higher probability. Null and empty texts have no spans, and texts are scanned without truncation. Rows are
    processed independently, regardless of id. Extra columns pass through, and empty input returns no rows.
    """
    temp_col = get_unused_column_name(docs, f"{output_col}_found")
    return (
        with_column_evaluated_once(docs, temp_col, expr(detector.spans_sql(_TEXT_SQL)))
        .withColumn(output_col, col(temp_col))
        .drop(temp_col)
    )


def with_redacted_text(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, preserving null texts and everything else."""
    spans_col = get_unused_column_name(docs, "spans")
    redacted = replace_spans_sql(
        "string(text)", spans_col, "'[' || upper(span.kind) || ']'"
    )
    return (
        with_personal_data(docs, detector, spans_col)
        .withColumn("text", expr(redacted))
        .drop(spans_col)
    )


def _find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    unreachable_threshold = 2.0
    for threshold in (0.5, *np.unique(probabilities[probabilities > 0.5]).tolist()):
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return threshold
    return unreachable_threshold
