"""Tests for toxicity scoring. All insults and their obfuscated variants are synthetic."""

import math
import random
import re
from itertools import product

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.toxicity import Lexicon, learn_lexicon, with_toxicity_score
from tests.comparing import assert_rows
from tests.llm.corpora import (
    VERY_LONG_TEXT,
    collect_by_text,
    labels,
    make_numbered_documents,
    prose,
)

LEXICON = Lexicon(
    {
        "idiot": 1.0,
        "loser": 1.0,
        "stupid*": 0.5,
        "trash": 2.0,
        "shut up": 1.0,
        "bête": 1.0,
    }
)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!!", ["idiot"]),
        ("1d10t and 1o$3r", ["idiot", "loser"]),
        ("id!ot tr@sh $tupidity", ["idiot", "trash", "stupid*"]),
        ("\u0456d\u0456\u043et TR\u0391SH", ["idiot", "trash"]),
        ("ｉｄｉｏｔ \U0001d425oser", ["idiot", "loser"]),
        ("id\u200bi\u00adot lóse\u0336r", ["idiot", "loser"]),
        ("shut,\n  up", ["shut up"]),
        ("be\u0302te", ["bête"]),
        ("bete closer idiotic trashy", []),
        ("the trash can is idiot-proof", []),
        ("trash in a tr4sh can", ["trash"]),
    ],
)
def test_matches_obfuscated_terms_and_ignores_benign_uses(text, terms):
    assert list(LEXICON.densities(text)) == terms


def test_automaton_counts_match_per_term_regex_search():
    rng = random.Random(0)
    patterns = {"ka": r"ka\b", "kami*": "kami", "ne ru": r"ne ru\b", "ka*": "ka"}
    lexicon = Lexicon(dict.fromkeys(patterns, 1.0))
    for _ in range(20):
        text = prose(rng, 950)
        counts = {
            term: len(re.findall(rf"\b(?={pattern})", text))
            for term, pattern in patterns.items()
        }
        assert lexicon.densities(text) == pytest.approx(
            {term: n / 10 for term, n in counts.items() if n}
        )


def test_score_depends_on_term_weight_per_hundred_words():
    def score(text: str) -> float:
        return LEXICON.score(LEXICON.densities(text))

    assert score("trash stupid " + "so " * 48) == pytest.approx(1 - math.exp(-2.5))
    assert (
        score("so " * 10_000 + "trash") < 0.05 < 0.7 < score("trash") and score("") == 0
    )


def test_learns_toxic_words_and_stems_but_not_cooccurring_words(spark):
    rng = random.Random(1)

    def make_toxic_text() -> str:
        return f"{prose(rng, 100)} {' '.join(rng.choice(['blarg', f'zxq{prose(rng, 1)}']) for _ in range(3))}"

    texts = [
        *[prose(rng, 100) for _ in range(200)],
        *[make_toxic_text() for _ in range(40)],
        *[f"{make_toxic_text()} blarg quux"] * 20,
    ]
    label_rows = [
        *[(doc_id, int(doc_id >= 200)) for doc_id in range(260)],
        (None, 1),
        (0, None),
    ]
    lexicon = learn_lexicon(
        make_numbered_documents(spark, texts), labels(spark, label_rows)
    )
    assert {term for term, weight in lexicon.weights.items() if weight > 0.5} == {
        "blarg",
        "zxq*",
    }
    assert lexicon.score(lexicon.densities(f"{prose(rng, 60)} ZXQnew")) >= 0.7


def test_learns_rare_toxic_terms_among_many_frequent_terms(spark):
    rng = random.Random(2)
    toxic_terms = ["".join(letters) for letters in product("bcdfghjkmnpqx", repeat=3)]
    toxic_texts = [*toxic_terms * 3, *toxic_terms[:2100]]
    texts = [*toxic_texts, *[prose(rng, 100) for _ in range(300)]]
    label_rows = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))
    ]
    lexicon = learn_lexicon(
        make_numbered_documents(spark, texts), labels(spark, label_rows)
    )
    num_learned = sum(
        lexicon.score(lexicon.densities(term)) >= 0.7 and term in lexicon.weights
        for term in toxic_terms
    )
    assert num_learned == len(toxic_terms)


def test_per_class_recall_on_held_out_sample_documents(
    spark, sample_dir, sample_labels
):
    predictions = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(sample_labels, "doc_id")
        .collect()
    )
    for label, min_recall in ((0, 0.99), (1, 0.8)):
        assert (
            np.mean(
                [row.predicted == label for row in predictions if row.toxic == label]
            )
            >= min_recall
        )


def test_edge_case_rows(odd_docs):
    last_word = VERY_LONG_TEXT.rpartition(" ")[2]
    scored_df = with_toxicity_score(
        odd_docs, Lexicon({last_word: 1.0, "same": 1.0}, base_rate=0.01)
    )
    scores = collect_by_text(scored_df, "score")
    assert (
        scores[None]
        == scores[""]
        == scores["one id"]
        == pytest.approx(1 - math.exp(-0.01))
    )
    assert scores[""] < scores[VERY_LONG_TEXT] < 0.7 < scores["twice the same row"]


def test_empty_input_yields_empty_lexicon(spark, no_docs, odd_docs):
    lexicon = learn_lexicon(no_docs, labels(spark, []))
    assert (
        not lexicon.weights
        and max(
            collect_by_text(with_toxicity_score(odd_docs, lexicon), "score").values()
        )
        < 0.1
    )
    assert_rows(with_toxicity_score(no_docs, lexicon), [])
