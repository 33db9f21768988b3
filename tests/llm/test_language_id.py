import random
import unicodedata
from functools import reduce
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from aquagrade.llm.crf import ChainModel, Sequences, forward_backward
from aquagrade.llm.crf_training import L2_PENALTY, pack_batch, compute_objective
from aquagrade.llm.jobs import document_languages
from aquagrade.llm.language_id import tag_languages, train_language_tagger
from tests.comparing import collect_as_map, collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_document,
    is_held_out,
    make_documents,
    generate_text,
    table,
    split_words,
)

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": ("sch", "ung", "ka", "ei", "ber", "lo", "ach", "ü"),
    "cc": ("но", "ва", "ски", "ра", "ти", "го"),
}


@pytest.fixture(scope="module")
def tagger(session):
    """Train a tagger on a sample of 90 documents from a corpus skewed toward one language."""
    rng = random.Random(1)
    langs = ["aa"] * 2000 + ["bb"] * 30 + ["cc"] * 10
    rows = [
        make_document(n, generate_text(rng, 60, LANGUAGES[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    rows += [
        make_document(None, None, "dd"),
        make_document(None, "", "dd"),
        make_document(None, "unlabelled", None),
        rows[-1],
    ]
    return train_language_tagger(
        table(session, rows, ["turn", "count"]), sample_size=90
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = rng.normal(0, 2, (12, 3))
    transitions = rng.normal(0, 1, (3, 3))
    marginals = []
    transition_counts = np.zeros((3, 3))
    log_partition = 0.0
    for sequence_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(sequence_scores)))
        weights = np.exp(
            [
                sum(
                    sequence_scores[position, label]
                    for position, label in enumerate(path)
                )
                + sum(transitions[label_pair] for label_pair in pairwise(path))
                for path in paths
            ]
        )
        log_partition += np.log(weights.sum())
        marginals.append(np.zeros_like(sequence_scores))
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[-1][range(len(sequence_scores)), list(path)] += probability
            for label_pair in pairwise(path):
                transition_counts[label_pair] += probability

    posterior = forward_backward(scores, lengths, transitions)
    assert np.allclose(posterior.marginals, np.vstack(marginals))
    assert np.allclose(posterior.transitions, transition_counts)
    assert posterior.log_partition == pytest.approx(log_partition)


def compute_label_sequence_probabilities(
    scores: list[np.ndarray], transitions: np.ndarray
) -> dict[tuple, float]:
    """Return the probability of every label sequence, given each word's per-label scores."""
    paths = list(product(range(len(transitions)), repeat=len(scores)))
    emission_scores = [
        sum(word_scores[label] for word_scores, label in zip(scores, path, strict=True))
        for path in paths
    ]
    transition_scores = [
        sum(transitions[label_pair] for label_pair in pairwise(path)) for path in paths
    ]
    weights = np.exp(np.add(emission_scores, transition_scores, dtype=float))
    return dict(zip(paths, weights / weights.sum(), strict=True))


def test_aggregated_loss_and_gradient_match_brute_force(session):
    rng = np.random.default_rng(1)
    features = rng.integers(0, 6, (5, 4, 2))
    labels = rng.integers(0, 3, (5, 4))
    word_ids = np.arange(4)
    batches = [
        pack_batch(
            Sequences(
                np.array([4]),
                word_ids,
                4,
                word_ids.repeat(2),
                sequence_features.ravel(),
            ),
            path,
        )
        for sequence_features, path in zip(features, labels, strict=True)
    ]

    def compute_reference_loss(weights: np.ndarray) -> float:
        model = ChainModel.view_of(weights)
        loss = L2_PENALTY * (weights**2).sum() / 2
        for sequence_features, path in zip(features, labels, strict=True):
            scores = [
                model.weights[:, word_features].sum(axis=1)
                for word_features in sequence_features
            ]
            loss -= np.log(
                compute_label_sequence_probabilities(scores, model.transitions)[
                    tuple(path)
                ]
            )
        return loss

    weights = rng.normal(size=(3, 6 + 3))
    batches_df = session.createDataFrame(pa.Table.from_batches(batches)).repartition(3)
    loss, gradient, _ = compute_objective(batches_df, weights)
    perturbed_losses = [
        compute_reference_loss(weights + delta)
        for delta in 1e-6 * np.eye(27).reshape(27, 3, 9)
    ]
    assert loss == pytest.approx(compute_reference_loss(weights))
    assert np.allclose(
        gradient.ravel(),
        (perturbed_losses - compute_reference_loss(weights)) / 1e-6,
        atol=1e-4,
    )


def test_score_equals_expected_fraction_of_letters(session, tagger):
    lexicon = dict(zip(*(array.tolist() for array in tagger.lexicon), strict=True))

    def hash_features(word: str) -> list[int]:
        feature_groups = [[chr(lexicon[word])] if word in lexicon else []]
        for size in range(1, 5):
            ngrams = [
                word[start : start + size] for start in range(len(word) - size + 1)
            ]
            feature_groups += [ngrams[:1], ngrams[-1:], ngrams][: 3 if size < 4 else 2]
        hash_inputs = (
            [*map(ord, ngram), group_id, 0]
            for group_id, group in enumerate(feature_groups)
            for ngram in group
        )
        return [
            reduce(lambda acc, x: acc * 0x9E3779B97F4A7C15 + x, values) % 2**64 >> 46
            for values in hash_inputs
        ]

    texts = ["Kalo, 12 ei ново", "ka", "lo-ka sa ü schung ti"]
    for row in collect_rows(
        tag_languages(table(session, make_documents(texts)), tagger)
    ):
        normalized_words = [
            "".join(
                char for char in word.lower() if unicodedata.category(char)[0] in "LM"
            )
            for word in split_words(row["text"])
        ]
        scores = [
            tagger.chain.weights[:, hash_features(word)].sum(axis=1)
            for word in normalized_words
        ]
        letter_counts = np.zeros(len(tagger.languages))
        for path, probability in compute_label_sequence_probabilities(
            scores, tagger.chain.transitions
        ).items():
            np.add.at(
                letter_counts,
                list(path),
                [probability * len(word) for word in normalized_words],
            )
        assert row["lang_pred"] == tagger.languages[letter_counts.argmax()]
        assert row["score"] == pytest.approx(
            letter_counts.max() / letter_counts.sum(), abs=1e-4
        )


def test_breaks_ties_alphabetically(session, tagger):
    zero_weight_tagger = tagger._replace(
        chain=ChainModel(*map(np.zeros_like, tagger.chain))
    )
    tagged_df = tag_languages(
        table(session, make_documents(["schung eiber"])), zero_weight_tagger
    )
    assert collect_as_map(tagged_df, "lang_pred", "score") == {
        "aa": pytest.approx(1 / 3)
    }


def test_learns_from_words_in_middle_of_long_texts(session):
    rng = random.Random(5)
    digits = "1234567890" * 20_000
    texts = {
        lang: f"{digits} {generate_text(rng, 80, syllables)} {digits}"
        for lang, syllables in LANGUAGES.items()
    }
    tagger = train_language_tagger(
        table(session, [make_document(1, texts[lang], lang) for lang in texts])
    )
    held_out_rows = [
        make_document(2, generate_text(rng, 30, syllables), lang)
        for lang, syllables in LANGUAGES.items()
    ]
    tagged_df = tag_languages(table(session, held_out_rows), tagger)
    assert collect_as_map(tagged_df, "lang", "lang_pred") == {
        lang: lang for lang in LANGUAGES
    }


def test_labels_code_switched_text_per_word(session, tagger):
    rng = random.Random(2)
    segments = [("aa", 20), ("bb", 50), ("cc", 6), ("aa", 12)]
    text = " ".join(
        generate_text(rng, n_words, LANGUAGES[lang]) for lang, n_words in segments
    )
    (row,) = collect_rows(tag_languages(table(session, make_documents([text])), tagger))
    assert [span["lang"] for span in row["spans"]] == [lang for lang, _ in segments]
    assert np.allclose(
        [span["first_word"] for span in row["spans"]], [0, 20, 70, 76], atol=1
    )
    assert row["lang_pred"] == "bb"
    assert 0.45 < row["score"] < 0.7


def test_transitions_resolve_ambiguous_word_from_context(session, tagger):
    texts = [
        f"{context} kalo {context}"
        for context in ("rensa mortu delva", "schung eiber achü")
    ]
    spans = collect_as_map(
        tag_languages(table(session, make_documents(texts)), tagger), "doc_id", "spans"
    )
    assert spans == {
        0: [{"lang": "aa", "first_word": 0, "n_words": 7}],
        1: [{"lang": "bb", "first_word": 0, "n_words": 7}],
    }


def test_tags_edge_case_rows_and_long_text_without_truncation(session, tagger):
    rng = random.Random(3)
    long_text = (
        f"{generate_text(rng, 60_000)} {generate_text(rng, 140_000, LANGUAGES['cc'])}"
    )
    rows = make_documents(
        [None, "", " \n", "12 + 3 = 15 😀 ́", long_text, "Schung!" * 5000]
    )
    rows += [make_document(None, "BEREI, ungach", None, None)] * 2
    tagged_rows = collect_rows(
        tag_languages(table(session, rows, ["score", "spans", "row"]), tagger)
    )
    assert len(tagged_rows) == len(rows)
    assert {row["doc_id"]: row["lang_pred"] for row in tagged_rows} == {
        **dict.fromkeys(range(4), "und"),
        4: "cc",
        5: "bb",
        None: "bb",
    }
    for row in tagged_rows:
        assert 0 <= row["score"] <= 1
        assert (
            (row["lang_pred"] == "und") == (row["score"] == 0) == (row["spans"] == [])
        )


def test_handles_empty_training_set_and_empty_input(session):
    untrained_tagger = train_language_tagger(table(session, []))
    tagged_df = tag_languages(
        table(session, make_documents(["some words"])), untrained_tagger
    )
    assert collect_as_map(tagged_df, "lang_pred", "score") == {"und": 0.0}
    assert collect_rows(tag_languages(table(session, []), untrained_tagger)) == []


def test_held_out_accuracy(session, supplied, supplied_docs):
    rows = collect_rows(document_languages(session, supplied))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: is_held_out(doc_id) for doc_id in supplied_docs
    }
    held_out_rows = [row for row in rows if row["held_out"]]
    is_correct = [
        row["lang_pred"] == supplied_docs[row["doc_id"]]["lang"]
        for row in held_out_rows
    ]
    assert np.mean(is_correct) > 0.97


def test_held_out_labels_do_not_leak_into_training(session, tmp_path):
    rng = random.Random(4)
    langs = ["cc" if is_held_out(doc_id) else "aa" for doc_id in range(60)]
    rows = [
        make_document(n, generate_text(rng, 30, LANGUAGES[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    table(session, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert set(
        collect_as_map(document_languages(session, str(tmp_path)), "lang_pred", "score")
    ) == {"aa"}
