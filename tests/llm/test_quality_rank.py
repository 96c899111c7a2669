"""The preference model on made-up good and poor texts."""

import random

import numpy as np
import pytest

from stockyard.llm import quality_rank

WORDS = "the river runs past old stone houses while people talk about weather and boats in small towns".split()


def made_up(rng, good):
    """Sentences, or one of three kinds of junk."""
    words = [rng.choice(WORDS) for _ in range(rng.randint(30, 90))]
    if good:
        return ". ".join(" ".join(words[i : i + 9]).capitalize() for i in range(0, len(words), 9)) + "."
    return rng.choice([" ".join(w.upper() + "!!" for w in words), " | ".join(words), " ".join([words[0]] * len(words))])


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = [(made_up(rng, i % 4 > 0), int(i % 4 > 0), 1) for i in range(240)]
    rows += [(None, 0, 1), ("", 0, 1), (rows[1][0], 1, 1), ("no label", None, 1), ("other label", 7, 1), ("a " * 200_000, 0, 1)]
    return spark.createDataFrame(rows, "text string, quality int, features int")


def test_unseen_texts_are_told_apart(spark, labelled):
    model = quality_rank.train(labelled)
    rng = random.Random(9)
    fresh = [(int(i % 3 > 0), made_up(rng, i % 3 > 0)) for i in range(200)]
    right = [(model.score(text) >= 0.5) == (label == 1) for label, text in fresh]
    assert np.mean(right) > 0.97
    scores = labelled.select(quality_rank.quality(model).alias("s")).toPandas().s
    assert scores.between(0, 1).all() and model.score(None) == model.score("") == model.score(" \n")
    assert labelled.limit(0).select(quality_rank.quality(model)).count() == 0
    described = quality_rank.described(labelled.select("text")).select(quality_rank.described_quality(model).alias("s"))
    assert np.allclose(np.sort(described.toPandas().s), np.sort(scores))


def test_every_row_takes_part_in_pairs_of_both_kinds(spark):
    rows = [(int(i < 5), i, [float(i)]) for i in range(12)]
    pairs = quality_rank.preference_pairs(spark.createDataFrame(rows, "quality int, key long, features array<float>"), 5).collect()
    seen = set()
    for p in pairs:
        gap = p.difference[0] if p.label == 1 else -p.difference[0]
        assert -11 <= gap <= -1  # good rows have features 0 to 4, poor ones 5 to 11
        seen.add(gap)
    assert len(pairs) == 35 and len(seen) > 5


def test_one_kind_of_label_gives_even_scores(spark, labelled):
    model = quality_rank.train(labelled.where("quality = 1"))
    assert model.score("anything") == 0.5
    assert quality_rank.train(labelled.limit(0)).score(None) == 0.5


def test_every_labelled_row_is_learned_from(spark, monkeypatch):
    """Made-up short texts, 30,000 of them, all different."""
    rows = spark.range(30_000).selectExpr("concat(if(id % 3 > 0, 'Fair words ', 'JUNK! '), id) AS text", "int(id % 3 > 0) AS quality")
    learned = []
    pairs_of = quality_rank.preference_pairs

    def watched(described, *rest):
        learned.append(described.count())
        return pairs_of(described, *rest)

    monkeypatch.setattr(quality_rank, "preference_pairs", watched)
    model = quality_rank.train(rows)
    assert learned == [30_000]
    assert model.score("Fair words 7") > 0.5 > model.score("JUNK! 7")
