"""Test stemming against examples of each rule, and stem counts against a brute-force reference."""

from collections import Counter

import pytest

from refinery.functions.stems import stem, stem_words
from refinery.operators.terms import count_stems
from refinery.plans.text import review_stem_vocabulary
from refinery.plans.text_sql import REVIEW_TEXT_TOKENS
from tests.support import assert_rows_equal, fetch_sql_rows

# word:stem pairs, grouped by the algorithm step they exercise.
EXAMPLES = {
    "short words": "a:a as:as is:is ies:i sss:sss",
    "plurals": "caresses:caress ponies:poni ties:ti caress:caress cats:cat noodles:noodl",
    "verb endings": "feed:feed agreed:agre plastered:plaster bled:bled motoring:motor sing:sing booked:book",
    "after verb endings": "conflated:conflat troubled:troubl sized:size hopping:hop falling:fall hissing:hiss "
    "fizzed:fizz failing:fail filing:file snowing:snow",
    "final y": "happy:happi sky:sky enjoy:enjoi syzygy:syzygi",
    "double suffixes": "relational:relat conditional:condit rational:ration valenci:valenc hesitanci:hesit "
    "digitizer:digit conformabli:conform radicalli:radic differentli:differ vileli:vile analogousli:analog "
    "predication:predic operator:oper feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous "
    "formaliti:formal sensitiviti:sensit sensibiliti:sensibl generalizations:gener oscillators:oscil",
    "no later rules": "possibly:possibli incredibly:incredibli apology:apologi",
    "derivations": "triplicate:triplic formative:form formalize:formal electriciti:electr electrical:electr "
    "goodness:good",
    "endings": "revival:reviv allowance:allow inference:infer airliner:airlin adjustable:adjust defensible:defens "
    "irritant:irrit replacement:replac dependent:depend adoption:adopt opinion:opinion communism:commun "
    "activate:activ homologous:homolog effective:effect bowdlerize:bowdler element:element",
    "tidying": "probate:probat rate:rate cease:ceas controll:control roll:roll the:the",
}


def compute_expected_stem_counts(token_lists):
    term_counts = Counter(
        term for tokens in token_lists for term in tokens or [] if term
    )
    doc_counts = Counter(
        term_stem
        for tokens in token_lists
        for term_stem in {stem(term) for term in tokens or [] if term}
    )
    forms_by_stem = {}
    for term in sorted(term_counts, key=lambda term: (-term_counts[term], term)):
        forms_by_stem.setdefault(stem(term), []).append(term)
    return [
        (
            term,
            term_stem,
            term_counts[term],
            sum(term_counts[form] for form in forms),
            doc_counts[term_stem],
            forms[0],
        )
        for term_stem, forms in forms_by_stem.items()
        for term in forms
    ]


@pytest.mark.parametrize("step", EXAMPLES)
def test_stem_follows_porter_rules(step):
    expected = dict(example.split(":") for example in EXAMPLES[step].split())
    assert {word: stem(word) for word in expected} == expected


def test_stem_words_preserves_order_and_nulls(spark):
    df = spark.createDataFrame(
        [(None,), ([],), (["cats", None, "", "y" * 5000 + "s"],)], "words array<string>"
    )
    assert_rows_equal(
        df.coalesce(1).select(stem_words("words")),
        [(None,), ([],), (["cat", None, "", "y" * 4999 + "i"],)],
    )


def test_count_stems_counts_rows_once_per_stem_and_breaks_ties_alphabetically(spark):
    token_lists = [
        ["booking", "booked", ""],
        ["booking", "booked", ""],
        ["books"],
        [""],
        [],
        None,
    ]
    counts_df = count_stems(
        spark.createDataFrame(
            [(tokens,) for tokens in token_lists], "words array<string>"
        ),
        "words",
    )
    term_counts = {"booking": 2, "booked": 2, "books": 1}
    assert_rows_equal(
        counts_df,
        [(term, "book", count, 5, 3, "booked") for term, count in term_counts.items()],
    )


def test_stem_vocabulary_covers_all_tokens(spark, data_dir):
    vocabulary_df = review_stem_vocabulary(spark, data_dir)
    assert vocabulary_df.columns == [
        "term",
        "stem",
        "term_count",
        "stem_count",
        "stem_reviews",
        "usual_form",
    ]
    assert_rows_equal(
        vocabulary_df,
        compute_expected_stem_counts(
            [tokens for *_, tokens in fetch_sql_rows(data_dir, REVIEW_TEXT_TOKENS)]
        ),
    )
