"""Detect personally identifiable information (PII) with weak supervision, without labelled examples.

See Ratner et al., "Data Programming" (NeurIPS 2016). Labeling functions (labelers) vote on every candidate span in the
corpus. Expectation-maximization estimates each labeler's reliability from their agreement, which turns the votes into
soft labels. A logistic regression classifier is trained on those labels, using the votes plus features that no labeler
uses, and makes the final prediction.

All text processing uses Spark built-in functions. Training needs only the candidate count for each combination of votes
and features, a table whose size is independent of the corpus size. Detection requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm import spans
from marketmill.llm.pii_labelers import (
    LABELERS,
    MODEL_PATTERNS,
    RULE_PATTERNS,
    Form,
    Mention,
    passes_rule,
)
from marketmill.llm.runtime import whole_text
from marketmill.operators.grouping import alias_columns

RULE_KINDS = tuple(RULE_PATTERNS)
KINDS = (*RULE_PATTERNS, *MODEL_PATTERNS)

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.9
PRIOR_VOTES = 20

# Soft label for a candidate on which every labeler abstains.
ABSTAIN_PROBABILITY = 0.1

_CONTEXT_CHARS = 40
_ITERATIONS = 100


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler reliabilities and logistic regression weights for the votes, mention features and PII kinds."""

    reliabilities: Mapping[str, float]
    weights: tuple[float, ...]

    def accepts(self, features: Column) -> Column:
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda value, weight: value * weight
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term) > 0


def _mention_features(mention: Mention) -> list[Column]:
    return [
        F.length(mention.value) > 16,
        mention.value.rlike(r"^\d++$"),
        mention.before.rlike(r"[:=]\s*+\z"),
        mention.before.rlike(r"(?:^|[.!?] |\n)\z"),
    ]


def _build_feature_vector(fixed_width_text: Column, candidate: Column) -> Column:
    """Return a candidate's labeler votes, followed by its binary mention features and one-hot encoded kind."""
    start, end = candidate["start"], candidate["end"]
    before = spans.between(fixed_width_text, start - _CONTEXT_CHARS, start)
    after = spans.between(fixed_width_text, end, end + _CONTEXT_CHARS)

    def featurize(parts: Column) -> Column:
        mention = Mention(candidate["kind"], parts[0], parts[1], parts[2])
        flags = [*_mention_features(mention), *[mention.kind == kind for kind in KINDS]]
        return F.array(
            *[labeler(mention) for labeler in LABELERS],
            *[flag.cast("int") for flag in flags]
        )

    return spans.bind_once(
        F.array(
            spans.between(fixed_width_text, start, end), F.lower(before), F.lower(after)
        ),
        featurize,
    )


def _find_pattern_matches(
    text: Column,
    patterns: Mapping[str, Form],
    is_valid: Callable[[str, Column], Column],
) -> Column:
    def find_matches(kind: str) -> Column:
        return spans.find_spans(
            text,
            patterns[kind].pattern,
            lambda match: F.when(is_valid(kind, match), kind),
        )

    matches_by_hint = defaultdict(list)
    for kind, pattern in patterns.items():
        matches_by_hint[pattern.hint].append(find_matches(kind))
    return F.concat(
        *[
            F.when(text.rlike(hint), F.concat(*matches)).otherwise(spans.empty_spans())
            for hint, matches in matches_by_hint.items()
        ]
    )


def _featurize_candidates(text: Column, patterns: Mapping[str, Form]) -> Column:
    """Return an array of each candidate's `span` and feature vector (`evidence`), or null if there are none."""

    def featurize(candidates: Column) -> Column:
        def build_structs(fixed_width_text: Column) -> Column:
            return F.transform(
                candidates,
                lambda span: F.struct(
                    *alias_columns(
                        span=span,
                        evidence=_build_feature_vector(fixed_width_text, span),
                    )
                ),
            )

        return F.when(
            F.size(candidates) > 0,
            spans.bind_once(spans.encode_fixed_width(text), build_structs),
        )

    return spans.bind_once(
        _find_pattern_matches(text, patterns, lambda *_: F.lit(True)), featurize
    )


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train the classifier on candidates from each document's full text. With no candidates, it rejects every span."""
    candidates = spans.bind_once(
        whole_text(),
        lambda text: _featurize_candidates(text, RULE_PATTERNS | MODEL_PATTERNS),
    )
    feature_counts = sorted(
        docs.select(F.inline(candidates)).groupBy("evidence").count().collect()
    )
    if not feature_counts:
        return SpanClassifier(
            {labeler.__name__: PRIOR_RELIABILITY for labeler in LABELERS}, (0.0,)
        )
    features, counts = (np.array(column, float) for column in zip(*feature_counts))
    votes = features[:, : len(LABELERS)]
    reliabilities = estimate_reliabilities(votes, counts)
    soft_labels = np.where(
        votes.any(axis=1), _sigmoid(votes @ _logit(reliabilities)), ABSTAIN_PROBABILITY
    )

    # Regularize toward the weighted vote, so the classifier stays close to it where examples are sparse.
    prior = np.zeros(features.shape[1])
    prior[: len(LABELERS)], prior[-len(KINDS) :] = _logit(reliabilities), -1
    weights = _fit_logistic(features, soft_labels, counts, prior)
    labeler_names = [labeler.__name__ for labeler in LABELERS]
    return SpanClassifier(
        dict(zip(labeler_names, reliabilities.tolist())), tuple(weights.tolist())
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by EM over vote patterns and their counts."""
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_ITERATIONS):
        posterior = _sigmoid(votes @ _logit(reliabilities))[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        estimates = (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ np.abs(votes) + PRIOR_VOTES
        )
        reliabilities = estimates.clip(0.5, 0.999)
    return reliabilities


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Minimize cross-entropy on soft targets by damped Newton steps, with a unit Gaussian prior centered on `prior`."""
    weights = prior.copy()
    for _ in range(_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + weights - prior
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(features @ step).max())
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def detect_pii_spans(text: Column, classifier: SpanClassifier) -> Column:
    """Return a struct of valid rule matches (`by_rule`) and classifier spans not contained in them (`by_model`)."""

    def detect(full_text: Column) -> Column:
        def add_model_spans(rule_spans: Column) -> Column:
            candidates = _featurize_candidates(full_text, MODEL_PATTERNS)
            accepted = F.filter(
                candidates, lambda candidate: classifier.accepts(candidate["evidence"])
            )
            model_spans = spans.drop_contained_spans(
                F.coalesce(accepted["span"], spans.empty_spans()), rule_spans
            )
            return F.struct(*alias_columns(by_rule=rule_spans, by_model=model_spans))

        return spans.bind_once(
            _find_pattern_matches(full_text, RULE_PATTERNS, passes_rule),
            add_model_spans,
        )

    return spans.bind_once(text, detect)


def find_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return each row's `doc_id` and the PII spans in its full text, as `by_rule` and `by_model`.

    The rules detect email addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone
    numbers, and are never overridden. The classifier adds obfuscated email addresses, national phone numbers, social
    security and bank account numbers, dates of birth, street addresses and names.

    Null text is treated as empty and has no spans. Duplicate rows and rows with null ids are scanned normally. Other
    columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", detect_pii_spans(whole_text(), classifier).alias("found")
    ).select("doc_id", "found.*")


def redact_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace PII in `text` with a placeholder for its kind, such as `[EMAIL]`, preserving all rows and columns."""
    detections = detect_pii_spans(whole_text(), classifier)
    pii_spans = spans.bind_once(
        detections, lambda detected: F.concat(detected["by_rule"], detected["by_model"])
    )
    return spans.with_updated_text(
        docs,
        spans.redact(
            whole_text(), pii_spans, lambda kind: F.format_string("[%S]", kind)
        ),
    )
