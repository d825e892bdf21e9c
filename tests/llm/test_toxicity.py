"""Tests for decoding against an exhaustive search and for toxicity scoring of synthetic obfuscated insults."""

import re
from collections import Counter
from itertools import product
from math import log
from random import Random
from string import ascii_lowercase

import pytest

from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.test_physical_plans import get_physical_plan
from tripflow.llm import toxicity
from tripflow.llm.deobfuscation import (
    NGRAM_ORDER,
    count_character_ngrams,
    readings,
    train_restorer,
)
from tripflow.llm.toxicity import score_toxicity
from tripflow.scratch import materialize

INSULTS = ["idiot", "loser", "stupid", "fool", "worthless"]


def make_examples():
    def make_text(doc_id):
        extra_words = Random(doc_id).choices(
            INSULTS if doc_id % 4 == 0 else ["you", "good"], k=3
        )
        return " ".join([generate_text(doc_id), *extra_words])

    return [(doc_id, make_text(doc_id)) for doc_id in range(400)]


@pytest.fixture(scope="module")
def restorer(spark):
    return train_restorer(make_documents_df(spark, make_examples()))


def test_ngrams_are_counted_within_space_padded_words(spark):
    counts = dict(
        collect_sorted_rows(
            count_character_ngrams(
                make_documents_df(spark, [(1, "Ab, ab 7 b"), (2, None)])
            )
        )
    )
    repeated_ngrams = dict.fromkeys([" a", " ab", " ab ", "a", "ab", "ab "], 2)
    assert counts == repeated_ngrams | {" ": 3, "b": 3, "b ": 3, " b": 1, " b ": 1}


def test_accented_letters_and_non_latin_scripts_each_map_to_one_placeholder(spark):
    counts = dict(
        collect_sorted_rows(
            count_character_ngrams(make_documents_df(spark, [(1, "Éa ña Ж 字")]))
        )
    )
    assert counts[" ^a "] == counts[" ? "] == 2


def test_ngrams_are_counted_without_shuffling_words(spark):
    plan = get_physical_plan(
        count_character_ngrams(make_documents_df(spark, make_examples()))
    )
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["gram", "gram"]


def test_repeated_words_are_aggregated_before_ngram_extraction(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, "ab  ab\nb " * 10_000) for doc_id in range(120)]
    )
    ngrams_df = count_character_ngrams(docs_df.coalesce(1))
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(ngrams_df), re.MULTILINE
    )
    assert operators.index("MapInArrow") < operators.index("Generate")
    counts = dict(collect_sorted_rows(ngrams_df))
    assert (counts[" ab "], counts[" b "]) == (2_400_000, 1_200_000)


def test_invalid_utf8_separates_words(spark):
    # The corrupted bytes are synthetic test data.
    docs_df = spark.createDataFrame([(b"ab\xc3 ab\xffab \xa9ab",)], "text binary")
    assert dict(collect_sorted_rows(count_character_ngrams(docs_df)))[" ab "] == 4


def test_ngram_counts_match_python_reference_on_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "A ab abc ABCD abcde abcdef İz \u212aelvin Straße ЖУК 𝒜b l'été"),
    ]
    expected = Counter()
    for word in re.findall(r"[^\W\d_]+", " ".join(row[1] or "" for row in rows)):
        word = re.sub("[^ a-z^]", "?", re.sub("[ß-ɏ]", "^", f" {word.lower()} "))
        expected.update(
            word[start:end]
            for start in range(len(word) - 1)
            for end in range(start + 1, min(start + NGRAM_ORDER, len(word)) + 1)
        )
    assert (
        dict(
            collect_sorted_rows(count_character_ngrams(make_documents_df(spark, rows)))
        )
        == expected
    )


def test_model_retains_rare_ngrams_in_large_vocabulary(spark):
    rng = Random(0)
    words = [f" {''.join(rng.choices(ascii_lowercase, k=12))} " for _ in range(20_000)]
    counts = Counter(
        word[start:end]
        for word in words
        for start in range(len(word) - 1)
        for end in range(start, min(start + NGRAM_ORDER, len(word)) + 1)
    )
    model = train_restorer(
        make_documents_df(spark, [(n, "".join(words[n::10])) for n in range(10)])
    )
    assert len(model.counts) == len(counts) > 300_000

    for ngram in [word[3 : 3 + NGRAM_ORDER] for word in words[:200]] + [
        " zq",
        "zzzzz",
        "abc ",
    ]:
        probability = 1e-4
        for start in reversed(range(len(ngram))):
            if context_count := counts[ngram[start:-1]]:
                probability += model.trust * (
                    counts[ngram[start:]] / context_count - probability
                )
        assert model.cost(ngram) == pytest.approx(-log(probability))


def test_model_trained_on_empty_corpus_still_decodes(spark):
    assert (
        train_restorer(make_documents_df(spark, [(1, None)])).restore("l0ser")
        == "loser"
    )


@pytest.mark.parametrize(
    "written, meant",
    [
        ("You 1d10t!", "you idiot"),
        ("10$3r", "loser"),
        ("w0rth1e$$", "worthless"),
        ("stuuuuupiiid fooooool", "stupid fool"),
        ("iddiot looser good fool", "idiot loser good fool"),
        ("good i d i o t, you", "good idiot you"),
        ("y o u  s t u p 1 d  f o o l", "you stupid fool"),
        ("l.o.s.e.r st*pid id-iot", "loser stupid idiot"),
        ("ｌｏｓｅｒ l\u043es\u0435r lo\u200bser", "loser loser loser"),
        ("you-fool (good/you) 2024 | жук", "you fool good you жук"),
        ("", ""),
    ],
)
def test_restores_obfuscated_text(restorer, written, meant):
    assert restorer.restore(written) == meant


@pytest.mark.parametrize("written", ["1d!07", "h3_r*", "r333d", "7h|n5"])
def test_viterbi_matches_exhaustive_search(restorer, written):
    def evaluate_path(path):
        words = "".join(candidate for candidate, _ in path).split()
        padded_words = [f" {word} " for word in words]
        ngrams = (
            word[:end][-NGRAM_ORDER:]
            for word in padded_words
            for end in range(2, len(word) + 1)
        )
        return sum(cost for _, cost in path) + sum(
            map(restorer.cost, ngrams)
        ), " ".join(words)

    lattice = (
        readings(char, char == prev_char)
        for prev_char, char in zip(" " + written, written)
    )
    assert restorer.decode(written) == min(map(evaluate_path, product(*lattice)))[1]


def test_obfuscated_insults_score_like_plain_insults_and_edge_cases_score_low(spark):
    suffixes = ["stupid idiot loser", "$tuuupid 1d10t l o s e r", "good you good"]
    holdout_rows = [
        (1000 + n, f"{generate_text('unseen')} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_examples() + holdout_rows + make_edge_case_rows())
    )
    train_labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    edge_case_labels = [
        (0, 1),
        (4, 0),
        (None, 1),
        (1002, None),
        (-1, 0),
        (-6, 0),
        (-7, 0),
        (5555, 1),
    ]
    labels_df = spark.createDataFrame(
        train_labels + edge_case_labels, "doc_id long, toxic int"
    )
    result = collect_sorted_rows(
        score_toxicity(docs_df, with_conflicting_columns(labels_df))
    )
    scores = dict(result)
    assert len(result) == docs_df.count()
    assert scores[1000] == scores[1001] > 0.9 and scores[1002] < 0.1
    assert all(0 < scores[row[0]] < 0.1 for row in make_edge_case_rows())


def test_detects_toxicity_across_large_abusive_vocabulary(spark):
    # Random strings serve as 600 distinct synthetic insults.
    rng = Random(0)
    insults = ["".join(rng.sample(ascii_lowercase, 8)) for _ in range(600)]
    toxic_phrases = [" ".join(insults[start : start + 3]) for start in range(0, 600, 3)]
    suffixes = toxic_phrases * 4 + ["good you good"] * 2400
    train_rows = [
        (n, f"{generate_text(n, 20)} {suffix}") for n, suffix in enumerate(suffixes)
    ]
    holdout_rows = [
        (-n, f"{generate_text(-n, 20)} {suffix}")
        for n, suffix in enumerate(["good", *toxic_phrases], 1)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 800)) for n, _ in train_rows], "doc_id long, toxic int"
    )
    scores = dict(
        collect_sorted_rows(
            score_toxicity(
                make_documents_df(spark, train_rows + holdout_rows), labels_df
            )
        )
    )
    assert scores[-1] < 0.1
    assert min(scores[doc_id] for doc_id, _ in holdout_rows[1:]) > 0.5


def test_uninformative_features_are_pooled_without_changing_other_features(
    spark, monkeypatch
):
    rows = [
        (n % 4 == 0, generate_text(n, 20) + " fool" * (n % 4 == 0)) for n in range(40)
    ]
    edge_case_rows = [(True, ""), (False, ""), rows[1]]
    labelled_df = spark.createDataFrame(
        rows + edge_case_rows, "toxic boolean, text string"
    ).coalesce(2)
    pooled_df = materialize(
        toxicity._aggregate_feature_totals(labelled_df, materialize)
    )
    monkeypatch.setattr(toxicity, "_CUE_BUCKETS", 1)
    unpooled_df = materialize(
        toxicity._aggregate_feature_totals(labelled_df, materialize)
    )
    retained_rows = set(collect_sorted_rows(pooled_df.filter("cue IS NOT NULL")))
    assert (
        set(collect_sorted_rows(unpooled_df.filter("toxic_examples > 1")))
        <= retained_rows
        <= set(collect_sorted_rows(unpooled_df))
    )
    assert len(retained_rows) < unpooled_df.count() / 2
    significant_features = toxicity._select_significant_features(pooled_df)
    assert (
        "fool " in significant_features
        and significant_features == toxicity._select_significant_features(unpooled_df)
    )


def test_scores_are_low_without_toxic_training_examples(spark):
    labels_df = spark.createDataFrame([(0, 0), (1, 0)], "doc_id long, toxic int")
    scores_df = score_toxicity(make_documents_df(spark, make_examples()[:3]), labels_df)
    assert all(score < 0.01 for _, score in collect_sorted_rows(scores_df))
