"""Toxicity scoring with a weighted lexicon, matched against normalised text using an Aho-Corasick automaton.

A term is a whole word, a phrase, or a stem with a trailing ``*``. A text's *rate* is its weighted match count
per hundred words. Its score is ``1 - exp(-rate)``, the probability that at least one match is actually toxic.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log

from tallymill.llm.batches import Columns, summarize_partitions, with_batch_columns
from tallymill.llm.corpus import document_key, get_labelled_texts, text_or_empty
from tallymill.llm.folding import fold, to_skeleton, strip_accents
from tallymill.llm.words import WordBatch
from tallymill.scratch import ScratchTable

# Everyday English phrases in which a common insult is harmless.
ALLOWED_PHRASES = (
    "circus clown*",
    "clown fish",
    "dumb luck",
    "dumb waiter*",
    "garbage collect*",
    "garbage truck*",
    "guinea pig*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collect*",
)
# Smoothing added to every word count so that a single match does not inflate the score of a short text.
_EXTRA_WORDS = 50
_SHORTEST_STEM = 3
_LONGEST_STEM = 10
_LONGEST_WORD = 40
_LEAST_TEXTS, _LEAST_WAYS, _LEAST_LIFT = 3, 3, 4
_PENALTY = 0.1
_FITTING_STEPS = 400
_LEAST_WEIGHT = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Positive term ``weights``, an allowlist of phrases that suppress matches, and the rate of a text with no matches."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWED_PHRASES
    base_rate: float = 0.0

    def densities(self, text: str) -> dict[str, float]:
        """Return each term's match count per hundred words. Unaccented terms also match accented text."""
        if not self.weights:
            return {}
        normalised = to_skeleton(text)
        matches = set()
        allowed_positions = set()
        for variant in {normalised, strip_accents(normalised)}:
            for end, (length, terms) in self._automaton.iter(variant):
                # Every pattern starts with a leading space, whose offset identifies the match.
                start = end - length + 1
                matches.update((start, term) for term in terms)
                if not terms:
                    allowed_positions.update(range(start, end))
        counts = Counter(
            term for start, term in sorted(matches) if start not in allowed_positions
        )
        word_count = normalised.count(" ") - 1
        return {
            term: 100 * count / (word_count + _EXTRA_WORDS)
            for term, count in counts.items()
        }

    def score(self, densities: Mapping[str, float]) -> float:
        rate = self.base_rate + sum(
            self.weights[term] * density for term, density in densities.items()
        )
        return float(1 - np.exp(-rate))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Build an automaton mapping each pattern to ``(length, terms)``. Allowlisted phrases have no terms."""
        automaton = ahocorasick.Automaton()
        for term in self.weights:
            pattern = _term_to_pattern(term)
            automaton.add_word(
                pattern, (len(pattern), (*automaton.get(pattern, (0, ()))[1], term))
            )
        for pattern in map(_term_to_pattern, self.exceptions):
            automaton.add_word(pattern, (len(pattern), ()))
        automaton.make_automaton()
        return automaton


def _term_to_pattern(term: str) -> str:
    return to_skeleton(term).rstrip() if term.endswith("*") else to_skeleton(term)


def with_toxicity_score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the matched ``terms``, ordered by first occurrence.

    A null or empty text is scored from the base rate alone. Texts are never truncated, and rows are scored
    independently, regardless of id. Other columns are preserved unless an output column replaces them, and
    empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> Columns:
        batch_densities = [lexicon.densities(text) for text in texts.to_pylist()]
        return [lexicon.score(densities) for densities in batch_densities], [
            list(densities) for densities in batch_densities
        ]

    return with_batch_columns(
        docs, [text_or_empty()], "score double, terms array<string>", score_batch
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    allowed_phrases: Sequence[str] = ALLOWED_PHRASES,
    max_texts: int = 20_000,
) -> Lexicon:
    """Learn terms and weights from the ``docs`` whose ``doc_id`` has a ``label`` (1 for toxic) in ``labels``.

    Candidate words and stems are selected from all labelled texts, with no limit on their number.
    Their weights are fitted on up to ``max_texts`` texts, sampled by hash. Null and conflicting labels
    are ignored, and the lexicon is empty if there are no toxic examples.
    """
    terms = _find_candidate_terms(get_labelled_texts(docs, labels))
    candidate_lexicon = Lexicon(dict.fromkeys(terms, 1.0), allowed_phrases)
    term_ids = {term: i for i, term in enumerate(terms)}

    def match_terms(texts: pa.Array) -> Columns:
        batch_densities = [
            candidate_lexicon.densities(text) for text in texts.to_pylist()
        ]
        return [[term_ids[term] for term in row] for row in batch_densities], [
            list(row.values()) for row in batch_densities
        ]

    schema = "terms array<int>, densities array<double>"
    matched_df = with_batch_columns(
        get_labelled_texts(docs, labels, max_texts), [col("text")], schema, match_terms
    )
    sample_df = (
        matched_df.select(document_key().alias("doc"), "label", "terms", "densities")
        .orderBy("doc")
        .limit(max_texts)
    )
    weights, base_rate = _fit_weights(sample_df.drop("doc").toArrow(), len(terms))
    selected_weights = {
        term: weight
        for term, weight in zip(terms, weights.tolist())
        if weight >= _LEAST_WEIGHT
    }
    return Lexicon(selected_weights, allowed_phrases, base_rate)


def _find_candidate_terms(labelled_docs: DataFrame) -> list[str]:
    """Return words and stems with high lift in toxic texts, ranked by toxic count times log lift, highest first.

    Each word is counted once per text. A stem must have several distinct continuations in toxic texts;
    otherwise it is just an overly broad pattern for a single word.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for label in (0, 1):
                texts = (
                    batch["text"].filter(pc.equal(batch["label"], label)).to_pylist()
                )
                words = WordBatch(pa.array(map(fold, texts), pa.string()))
                doc_frequencies = words.text_counts()
                yield words.distinct, doc_frequencies * label, doc_frequencies * (
                    1 - label
                )

    sum_exprs = {
        name: expr(f"coalesce(sum({name}), 0)").alias(name)
        for name in ("toxic", "clean")
    }
    partial_counts_df = summarize_partitions(
        labelled_docs.select("text", "label"),
        "word string, toxic bigint, clean bigint",
        count_partition,
    )
    word_counts = ScratchTable(
        partial_counts_df.filter(F.length("word") <= _LONGEST_WORD)
        .groupBy("word")
        .agg(*sum_exprs.values()),
        **sum_exprs,
    )

    stems_df = (
        word_counts.rows.withColumn(
            "size", expr(f"explode(sequence({_SHORTEST_STEM}, {_LONGEST_STEM}))")
        )
        .filter("size <= length(word)")
        .groupBy(
            expr("left(word, size) || '*' AS term"),
            expr("substring(word, size + 1, 1)"),
        )
        .agg(*sum_exprs.values())
        .groupBy("term")
        .agg(*sum_exprs.values(), expr("count_if(toxic > 0) AS ways"))
        .filter(col("ways") >= _LEAST_WAYS)
        .drop("ways")
    )
    lift = (
        col("toxic")
        / (col("clean") + 1)
        * ((word_counts.measured["clean"] + 1) / (word_counts.measured["toxic"] + 1))
    )
    candidates_df = stems_df.union(word_counts.rows).filter(
        (col("toxic") >= _LEAST_TEXTS) & (lift >= _LEAST_LIFT)
    )
    scored_terms = candidates_df.select(
        "term", (col("toxic") * log(lift)).alias("evidence")
    ).toArrow()
    return scored_terms.sort_by([("evidence", "descending"), ("term", "ascending")])[
        "term"
    ].to_pylist()


def _fit_weights(sample: pa.Table, num_terms: int) -> tuple[np.ndarray, float]:
    """Fit the term weights and base rate by maximum likelihood, with an L1 penalty on the weights.

    Multiplicative updates, based on the ratio of toxic to clean gradient contributions, keep the weights positive.
    A term that only co-occurs with stronger terms adds no signal, so the penalty drives its weight to zero.
    """
    is_toxic = sample["label"].to_numpy() == 1
    row_indexes = np.repeat(
        np.arange(len(sample)), pc.list_value_length(sample["terms"]).to_numpy()
    )
    term_ids, densities = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("terms", "densities")
    )
    penalised_clean_grad = (
        np.bincount(term_ids, densities * ~is_toxic[row_indexes], num_terms) + _PENALTY
    )

    weights, base_rate = np.full(num_terms, 0.1), 0.01
    for _ in range(_FITTING_STEPS):
        rates = base_rate + np.bincount(
            row_indexes, weights[term_ids] * densities, len(sample)
        )
        toxic_rate_grad = is_toxic / np.expm1(np.minimum(rates, 50))
        weights *= (
            np.clip(
                np.bincount(
                    term_ids, toxic_rate_grad[row_indexes] * densities, num_terms
                )
                / penalised_clean_grad,
                0.1,
                10,
            )
            ** 0.2
        )
        base_rate *= (
            (toxic_rate_grad.sum() + 0.01 / base_rate) / ((~is_toxic).sum() + 1)
        ) ** 0.2
    return weights, float(base_rate)
