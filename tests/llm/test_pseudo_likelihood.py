import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aquagrade.llm import pseudo_likelihood as scoring
from aquagrade.llm import window_network
from aquagrade.llm.jobs import pseudo_likelihood
from aquagrade.llm.pseudo_likelihood import (
    N_SHAPES,
    MaskedModel,
    score_pseudo_likelihood,
    shard_corpus,
    hash_tokens,
    train_masked_model,
)
from aquagrade.llm.weight_tables import average_replicas, pack_rows, unpack_rows
from aquagrade.llm.window_network import (
    FAN_OUT,
    GROUP_SIZE,
    ROW_WIDTH,
    WindowNetwork,
    count_branch_choices,
    untrained_rows,
)
from tests.comparing import collect_as_map, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    is_held_out,
    make_documents,
    table,
    split_words,
)

N_SYMBOLS = 5003
COMMON_TEXTS = [" ".join(f"b{k}y" for k in range(700))] * 20


def build_sharded_corpus(session, rows, conflicting_columns=()):
    return shard_corpus(table(session, rows, conflicting_columns))


def generate_patterned_text(rng: random.Random, n_phrases: int = 30) -> str:
    """Generate phrases whose first word needs right context to predict and whose second needs left."""
    return " ".join(
        f"open{k} shut{k} and then" for k in rng.choices(range(20), k=n_phrases)
    )


def unpack_ids_and_weights(packed_df) -> tuple[np.ndarray, np.ndarray]:
    rows = unpack_rows(packed_df.toArrow()["records"].combine_chunks())
    return rows["id"], rows["weights"]


@pytest.fixture(scope="module")
def patterned_docs(session):
    rng = random.Random(0)
    texts = [*(generate_patterned_text(rng) for _ in range(200)), None, ""]
    return table(session, make_documents(texts), ["turn"])


@pytest.fixture(scope="module")
def model(patterned_docs):
    return train_masked_model(shard_corpus(patterned_docs, shard_bytes=11_000))


@pytest.fixture(scope="module")
def prose_model(session, supplied_docs):
    train_rows = [
        row for doc_id, row in supplied_docs.items() if not is_held_out(doc_id)
    ]
    return train_masked_model(build_sharded_corpus(session, train_rows))


def build_untrained_network(noise: float) -> WindowNetwork:
    row_ids, branch_counts = count_branch_choices(
        np.arange(N_SYMBOLS), 100_000 // np.arange(1, N_SYMBOLS + 1)
    )
    rows = untrained_rows(row_ids, branch_counts)
    rows += np.random.default_rng(0).normal(0, noise, rows.shape)
    return WindowNetwork(row_ids, rows)


def build_reference_scorer(model: MaskedModel, word_counts: Counter):
    """Return a function that sums a text's per-word log probabilities in double precision."""
    row_ids, weights = unpack_ids_and_weights(model.weights)
    rows = dict(zip(row_ids.tolist(), weights.astype(float), strict=True))
    root = window_network._ROOT_ROW
    shared_weights = np.concatenate([rows[row_id] for row_id in range(root + 1, 0)])
    hidden_layer, query_layer, branch_layers = window_network._unpack_layers(
        shared_weights
    )
    symbol_by_token = collect_as_map(model.vocabulary.words, "token", "symbol")
    shape_counts = Counter()
    for token, n in zip(
        hash_tokens(pa.array(word_counts)).tolist(), word_counts.values(), strict=True
    ):
        shape_counts[token % N_SHAPES] += n * (n < 20)

    def get_symbol_and_probability(word: str) -> tuple[int, float]:
        (token,) = hash_tokens(pa.array([word])).tolist()
        if word_counts[word] >= 20:
            return symbol_by_token[token], 1.0
        shape = token % N_SHAPES
        return model.vocabulary.shape_symbols[shape], (word_counts[word] or 0.01) / (
            shape_counts[shape] + 1
        )

    def get_group_embeddings(symbol: int) -> np.ndarray:
        return rows[symbol // GROUP_SIZE][:-GROUP_SIZE].reshape(GROUP_SIZE, -1)

    def softmax(logits: np.ndarray) -> np.ndarray:
        return np.exp(logits) / np.exp(logits).sum()

    def score(text: str) -> float:
        words = [get_symbol_and_probability(word) for word in split_words(text)]
        total = 0.0
        padding = [np.full(query_layer.shape[1], 0.5)] * 2
        embeddings = [
            *padding,
            *(get_group_embeddings(symbol)[symbol % GROUP_SIZE] for symbol, _ in words),
            *padding,
        ]
        for position, (symbol, probability) in enumerate(words):
            hidden = np.tanh(
                np.hstack([embeddings[position + offset] for offset in (0, 1, 3, 4)])
                @ hidden_layer
            )
            logits = (
                get_group_embeddings(symbol) @ (hidden @ query_layer)
                + rows[symbol // GROUP_SIZE][-GROUP_SIZE:]
            )
            probability *= softmax(logits)[symbol % GROUP_SIZE]
            path = [divmod(symbol // GROUP_SIZE, FAN_OUT)]
            while node := path[0][0]:
                path.insert(0, ((node - 1) // FAN_OUT, FAN_OUT + (node - 1) % FAN_OUT))
            for layer, (node, branch) in zip(branch_layers, path, strict=False):
                gate = rows[root - node][: len(hidden)]
                priors = rows[root - node][-2 * FAN_OUT :]
                probability *= softmax(hidden * (gate if node else 1) @ layer + priors)[
                    branch
                ]
            total += math.log(probability)
        return total

    return score


def test_masked_symbol_does_not_leak_and_probabilities_sum_to_one():
    network = build_untrained_network(noise=0.3)
    windows = np.tile([7, 0, 900, 33], (N_SYMBOLS, 1))
    windows[:, 1] = range(N_SYMBOLS)
    log_probs = network.log_probabilities(
        network.lay_out(windows.ravel(), np.full(N_SYMBOLS, 4))
    )
    assert np.exp(log_probs[1::4]).sum() == pytest.approx(1, abs=1e-4)


def test_predicts_unigram_distribution_when_shared_layers_are_zero():
    network = build_untrained_network(noise=0)
    counts = 100_000 // np.arange(1, N_SYMBOLS + 1)
    network.shared[:] = 0
    log_probs = network.log_probabilities(
        network.lay_out(np.arange(N_SYMBOLS), [N_SYMBOLS])
    )
    assert np.allclose(log_probs, np.log(counts / counts.sum()), atol=1e-4)


def test_gradient_matches_finite_differences():
    network = build_untrained_network(noise=0.3)
    windows = network.lay_out(
        np.random.default_rng(1).integers(0, N_SYMBOLS, 44), [20, 24]
    )
    layers = (network.shared, network.vectors, network.gates)
    initial_layers = [layer.copy() for layer in layers]
    shared_gradient, sparse_gradients = network.gradient(windows)
    network.shared -= shared_gradient
    for sparse_gradient in sparse_gradients:
        sparse_gradient.descend(np.ones(len(sparse_gradient.entries), np.float32))
    gradients = [
        initial - layer for initial, layer in zip(initial_layers, layers, strict=True)
    ]

    def compute_perturbed_loss(layer_index: int, step_size: float) -> float:
        for layer, initial in zip(layers, initial_layers, strict=True):
            layer[:] = initial
        layers[layer_index][:] += (
            step_size * gradients[layer_index] / np.linalg.norm(gradients[layer_index])
        )
        return -network.log_probabilities(windows).sum(dtype=float)

    for layer_index, gradient in enumerate(gradients):
        loss_delta = compute_perturbed_loss(
            layer_index, 0.003
        ) - compute_perturbed_loss(layer_index, -0.003)
        assert loss_delta / 0.006 == pytest.approx(np.linalg.norm(gradient), rel=0.02)


def test_averages_row_replicas_across_batches(session):
    row_ids = np.array([5] * 25_000 + [-3, 8, 8])
    rng = np.random.default_rng(0)
    values = rng.random((len(row_ids), ROW_WIDTH))
    replica_weights = rng.random(len(row_ids))
    batch_indices = np.array_split(np.arange(len(row_ids)), 50)
    batches = [
        pack_rows(row_ids[indices], values[indices], replica_weights[indices], 4)
        for indices in batch_indices
    ]
    ids, means = unpack_ids_and_weights(
        average_replicas(session.createDataFrame(pa.Table.from_batches(batches)), 4)
    )
    expected = [
        np.average(values[row_ids == row_id], 0, replica_weights[row_ids == row_id])
        for row_id in ids
    ]
    assert ids.tolist() == [-3, 5, 8]
    assert np.allclose(means, expected)


def test_log_probabilities_match_reference_scorer(session, prose_model, supplied_docs):
    train_texts = (
        row["text"] for doc_id, row in supplied_docs.items() if not is_held_out(doc_id)
    )
    score = build_reference_scorer(
        prose_model, Counter(word for text in train_texts for word in split_words(text))
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in list(supplied_docs.values())[:25]),
    ]
    scored_df = score_pseudo_likelihood(
        build_sharded_corpus(session, make_documents(texts)), prose_model
    )
    expected = dict(enumerate(map(score, texts)))
    assert collect_as_map(scored_df, "doc_id", "log_probability") == pytest.approx(
        expected, rel=1e-5
    )


def test_task_receives_only_weights_for_words_in_its_shard(session, prose_model):
    corpus = build_sharded_corpus(session, make_documents(["the and of"]))
    lexicons = scoring._build_lexicons(corpus, prose_model.vocabulary)
    shard_inputs_df = scoring._gather_shard_inputs(
        corpus, lexicons, prose_model, corpus.shards
    )
    received_ids, _ = unpack_ids_and_weights(
        shard_inputs_df.selectExpr("weights AS records").dropna()
    )
    all_ids, _ = unpack_ids_and_weights(prose_model.weights)
    assert 0 < sum(received_ids >= 0) <= 3 < 50 < sum(all_ids >= 0)


def test_word_probabilities_sum_to_symbol_probability(session):
    """Unseen words share a total pseudo-count of 1, and each is assigned 0.01 of it."""
    texts = ["a1z a2z a2z", "a3z a3z a3z", *COMMON_TEXTS]
    model = train_masked_model(build_sharded_corpus(session, make_documents(texts)))
    corpus = build_sharded_corpus(session, make_documents(["a1z", "a2z", "a3z", "a4z"]))
    scores = collect_as_map(
        score_pseudo_likelihood(corpus, model), "doc_id", "log_probability"
    )
    symbol = model.vocabulary.shape_symbols[
        model.vocabulary.shape_totals == 1 + 2 + 3 + 1
    ]
    network = WindowNetwork(*unpack_ids_and_weights(model.weights))
    (shape_log_prob,) = network.log_probabilities(network.lay_out(symbol, [1]))
    conditional_probs = np.exp([scores[n] - shape_log_prob for n in range(4)])
    assert conditional_probs @ [1, 1, 1, 100] == pytest.approx(1, abs=1e-4)


def test_rare_words_with_same_shape_keep_separate_counts(session):
    word_counts = {f"a{k}z": 1 + k % 3 for k in range(6000)}
    texts = [
        *(word for word, n in word_counts.items() for _ in range(n)),
        *COMMON_TEXTS,
    ]
    corpus = build_sharded_corpus(
        session, [make_document(None, text) for text in texts]
    )
    scored_rows = collect_rows(
        score_pseudo_likelihood(corpus, train_masked_model(corpus))
    )
    assert len(scored_rows) == len(texts)
    single_word_rows = [row for row in scored_rows if row["text"] in word_counts]
    assert (
        np.ptp(
            [
                row["log_probability"] - math.log(word_counts[row["text"]])
                for row in single_word_rows
            ]
        )
        < 1e-4
    )


def test_distinguishes_thousands_of_same_shape_words_by_context(session):
    n_pairs = 2000
    pairs = [f"a{k}z b{k}y" for k in range(n_pairs)]
    # Synthetic negatives: replace each second word with another of the same shape and count.
    negative_pairs = [f"a{k}z b{(k + 1) % n_pairs}y" for k in range(n_pairs)]
    model = train_masked_model(
        build_sharded_corpus(session, make_documents(pairs * 20 + ["seldom"] * 19))
    )
    scored_df = score_pseudo_likelihood(
        build_sharded_corpus(session, make_documents(pairs + negative_pairs)), model
    )
    scores = collect_as_map(scored_df, "doc_id", "log_probability")
    assert np.mean([scores[k] > scores[n_pairs + k] + 1 for k in range(n_pairs)]) > 0.95
    assert model.vocabulary.words.filter("symbol IS NOT NULL").count() == 2 * n_pairs


def test_predicts_held_out_text_from_bidirectional_context(session, model):
    """With one-sided context, every fourth word has 20 candidates, so perplexity is at least 2.1."""
    rng = random.Random(1)
    words = generate_patterned_text(rng).split()
    texts = [
        " ".join(words),
        " ".join(rng.sample(words, len(words))),
        "wholly unseen words",
    ]
    scored_df = score_pseudo_likelihood(
        build_sharded_corpus(session, make_documents(texts)), model
    )
    perplexity = collect_as_map(scored_df, "doc_id", "pseudo_perplexity")
    assert perplexity[0] < 1.3
    assert 20 < perplexity[1] < perplexity[2] < math.inf


def test_training_is_independent_of_partitioning(patterned_docs, model):
    retrained_model = train_masked_model(
        shard_corpus(patterned_docs.repartition(7), shard_bytes=11_000)
    )
    assert len(retrained_model.corpus.shards) > 1 + 8
    assert np.allclose(
        unpack_ids_and_weights(retrained_model.weights)[1],
        unpack_ids_and_weights(model.weights)[1],
        atol=1e-3,
    )


def test_trains_on_and_scores_edge_case_rows_and_long_text(session):
    texts = [*EDGE_CASE_TEXTS, generate_patterned_text(random.Random(2), 150_000)]
    rows = [*make_documents(texts), *[make_document(None, "one", None, None)] * 2]
    corpus = build_sharded_corpus(
        session, rows, ["n_tokens", "shard", "row", "text_hash"]
    )
    scored_rows = collect_rows(
        score_pseudo_likelihood(corpus, train_masked_model(corpus))
    )
    assert len(scored_rows) == len(rows)
    assert (
        len(
            {
                round(row["log_probability"], 3)
                for row in scored_rows
                if row["text"] == "one"
            }
        )
        == 1
    )
    for row in scored_rows:
        assert row["n_tokens"] == len(split_words(row["text"]))
        if row["n_tokens"]:
            mean_log_prob = row["log_probability"] / row["n_tokens"]
            assert (
                1 < row["pseudo_perplexity"] == pytest.approx(math.exp(-mean_log_prob))
            )
            assert (row["pseudo_perplexity"] < 1.3) == (row["text"] == texts[-1])
        else:
            assert (row["log_probability"], row["pseudo_perplexity"]) == (0, None)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_corpus_without_words(session, texts):
    corpus = build_sharded_corpus(session, make_documents(texts))
    scored_df = score_pseudo_likelihood(corpus, train_masked_model(corpus))
    assert [row["n_tokens"] for row in collect_rows(scored_df)] == [0] * len(texts)


def test_job_scores_all_supplied_documents_without_truncation(
    session, supplied, supplied_docs
):
    n_tokens = collect_as_map(
        pseudo_likelihood(session, supplied), "doc_id", "n_tokens"
    )
    assert n_tokens == {
        doc_id: len(split_words(row["text"])) for doc_id, row in supplied_docs.items()
    }


def test_held_out_prose_scores_higher_than_shuffled_text(
    session, supplied_docs, prose_model
):
    rng = random.Random(3)
    held_out_docs = [
        split_words(row["text"])
        for doc_id, row in supplied_docs.items()
        if is_held_out(doc_id)
    ]
    held_out_docs = [words for words in held_out_docs if len(words) >= 20]
    orderings = [
        ordering
        for words in held_out_docs
        for ordering in (words, rng.sample(words, len(words)))
    ]
    corpus = build_sharded_corpus(session, make_documents(map(" ".join, orderings)))
    scores = collect_as_map(
        score_pseudo_likelihood(corpus, prose_model), "doc_id", "log_probability"
    )
    assert (
        np.mean([scores[n] > scores[n + 1] for n in range(0, len(orderings), 2)]) > 0.95
    )
