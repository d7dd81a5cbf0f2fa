"""Tests for toxicity scoring. All offensive text in this module is synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hireloom.llm import queries
from hireloom.llm.toxicity import ToxicityModel
from hireloom.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    dense_features,
    term_counts,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_sample_columns,
    make_random_words,
)
from tests.support import records, to_sorted_tuples


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Train a model to flag the invented insult `grobnik`, using data with missing and duplicate labels."""
    rng = random.Random(0)
    rows = [
        (i, " ".join(make_random_words(rng, i % 40, 50) + ["Grobnik,"] * (i % 4 == 1)))
        for i in range(400)
    ]
    label_rows = [(i, int(i % 4 == 1)) for i in range(400)] + [
        (1, 0),
        (900, 0),
        (901, None),
        (None, 1),
        (5000, 1),
    ]
    return ToxicityModel.fit(
        documents(spark, rows + EDGE_CASE_DOCUMENTS), labels(spark, label_rows), trees=5
    )


def test_features_match_hand_computed_values():
    lexicon = Lexicon(
        pa.array(["grobnik", "meh", "grobn*"]),
        np.array([[0.9, 0.0], [0.4, 0.0], [0.8, 0.0]]),
    )
    texts = pa.array(
        ["YOU 1d10t!! a b c d e f Grobnik, meh", "grobnik you", "stuuupid", None]
    )
    feature_rows = dense_features(texts, lexicon, np.array([0, 1, 0, 0]))
    toxic, zero_weights, single_insult, null_text = (
        dict(zip(FEATURES, row)) for row in feature_rows
    )
    assert toxic == pytest.approx(
        dict.fromkeys(FEATURES, 0.1)
        | {"lexicon_density": 0.13, "distinct_strong_words": 1, "strongest_word": 0.9}
        | {"stem_density": 0.08, "strongest_stem": 0.8}
    )
    assert (zero_weights["lexicon_density"], zero_weights["second_person_density"]) == (
        0,
        0.5,
    )
    assert (
        single_insult["obfuscated_insult_rate"],
        single_insult["second_person_proximity"],
    ) == (1, 0)
    assert not any(null_text.values())


def test_features_and_term_counts_match_reference_implementation():
    term_weights = {"grobnik": 0.9, "meh": 0.4, "half": 0.5, "grobn*": 0.8}
    normalized_forms = {
        "1d10t": "idiot",
        "YOU": "you",
        "Grobnik,": "grobnik",
        "meh?": "meh",
        "gr0bnik!": "grobnik",
    }
    normalized_forms |= {
        word: word for word in ("a", "b", "c", "half", "jerk", "grobnost")
    }
    rng = random.Random(2)
    token_lists = [
        rng.choices(list(normalized_forms), k=rng.randint(1, 30)) for _ in range(200)
    ]
    texts = pa.array(" ".join(tokens).replace(", ", ",") for tokens in token_lists)
    lexicon = Lexicon(
        pa.array(list(term_weights)),
        np.array([[weight] for weight in term_weights.values()]),
    )
    doc_frequencies = Counter()
    for tokens, row in zip(
        token_lists, dense_features(texts, lexicon, np.zeros(200, int))
    ):
        words = [normalized_forms[token] for token in tokens]
        weights, stem_weights = [term_weights.get(word, 0) for word in words], [
            term_weights.get(f"{word[:5]}*", 0) for word in words
        ]
        offensive_indices = [
            i
            for i, word in enumerate(words)
            if word in ("idiot", "jerk") or weights[i] >= 0.5
        ]
        counts = {
            "insult_density": words.count("idiot") + words.count("jerk"),
            "lexicon_density": sum(weights),
            "strong_lexicon_density": sum(weight >= 0.5 for weight in weights),
            "stem_density": sum(stem_weights),
            "second_person_density": words.count("you"),
            "second_person_proximity": sum(
                "you" in words[max(i - 5, 0) : i + 6] for i in offensive_indices
            ),
            "capitals_rate": tokens.count("YOU"),
            "punctuation_rate": sum(token[-1] in "!?" for token in tokens),
            "obfuscation_rate": sum("0" in token for token in tokens),
            "obfuscated_insult_rate": sum("0" in tokens[i] for i in offensive_indices),
        }
        expected = {name: count / len(tokens) for name, count in counts.items()}
        expected |= {
            "strongest_word": max(weights),
            "strongest_stem": max(stem_weights),
        }
        expected["distinct_strong_words"] = len({"grobnik", "half"} & set(words))
        assert dict(zip(FEATURES, row)) == pytest.approx(expected)
        doc_frequencies.update({*words, *(f"{word[:5]}*" for word in words)})
    assert {
        row["term"]: row["texts"]
        for row in term_counts(texts, np.zeros(200, int)).to_pylist()
    } == doc_frequencies


def test_classifies_texts_without_spaces(spark):
    rng, rows = random.Random(1), []
    for i in range(900):
        words = [
            *make_random_words(rng, 20, 50),
            "grobnik" if i % 4 == 1 else "w1",
            *make_random_words(rng, 20, 50),
        ]
        cjk_text = "".join(
            chr(0x4E00 + int(word[1:])) if word[0] == "w" else "笨蛋" for word in words
        )
        rows.append((i, [",".join(words), "".join(words), cjk_text][i % 3]))
    docs_df = documents(spark, rows)
    model = ToxicityModel.fit(
        docs_df, labels(spark, [(i, int(i % 4 == 1)) for i in range(750)]), trees=5
    )
    retained_counts = Counter(
        (i % 3, i % 4 == 1)
        for (i,) in to_sorted_tuples(
            model.drop_toxic(docs_df.filter("doc_id >= 750")), "doc_id"
        )
    )
    assert all(
        retained_counts[variant, True] == 0 and retained_counts[variant, False] >= 35
        for variant in range(3)
    )


def test_toxicity_threshold_is_inclusive(spark):
    assert [
        ToxicityModel(base_rate).drop_toxic(documents(spark, [(1, "a")])).count()
        for base_rate in (0.29, 0.3)
    ] == [1, 0]


def test_scores_every_row_and_preserves_columns(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (1, "w1 w2 gr0bnik w3"), (2, "w1 w2 w3")]
    )
    scored_df = model.score(docs_df)
    assert sorted(scored_df.columns) == sorted(docs_df.columns)
    scores = to_sorted_tuples(scored_df, "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) + 2 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score >= 0.3] == [1]
    assert dict(scores)[900] == dict(scores)[901]
    assert to_sorted_tuples(model.drop_toxic(docs_df)) == to_sorted_tuples(
        docs_df.filter("doc_id IS DISTINCT FROM 1")
    )
    assert records(model.score(documents(spark, []))) == []


def test_save_load_round_trip_preserves_scores(spark, model, output):
    docs_df = documents(spark, [(1, "w1 grobnik"), (2, "w1 w2")])
    for i, original in enumerate([model, ToxicityModel(0.25)]):
        original.save(spark, f"{output}/{i}")
        assert to_sorted_tuples(
            ToxicityModel.load(spark, f"{output}/{i}").score(docs_df)
        ) == to_sorted_tuples(original.score(docs_df))


@pytest.mark.parametrize("marks, score", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, marks, score):
    docs_df = documents(spark, [(1, "some text")])
    assert to_sorted_tuples(
        ToxicityModel.fit(docs_df, labels(spark, marks)).score(docs_df), "score"
    ) == [(score,)]


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = records(queries.toxicity_scores(spark, data_dir))
    labels_by_id = dict(read_sample_columns(data_dir, "labels", "doc_id", "toxic"))
    assert sorted((row["doc_id"],) for row in rows) == sorted(
        read_sample_columns(data_dir, "documents", "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    held_out_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    y_true, y_pred, y_score = np.array(
        [(labels_by_id[r["doc_id"]], r["predicted"], r["score"]) for r in held_out_rows]
    ).T
    assert y_true[y_pred == 1].mean() > 0.9 and y_pred[y_true == 1].mean() > 0.9
    assert np.mean((y_score - y_true) ** 2) < 0.02
