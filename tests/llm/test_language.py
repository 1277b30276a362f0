"""Languages and their spans: against plain dynamic programming, and on sentences made up for the test."""

import zlib

import numpy as np
import pytest

from bankflow.llm import language
from tests.conftest import data_dir

WORDS = {
    "da": "og ikke det er en hun havde været meget glad for sin nye cykel da vinteren kom".split(),
    "it": "il gatto dorme sulla sedia della cucina mentre fuori piove forte e nessuno esce".split(),
    "ru": "кошка спит на старом стуле пока за окном идёт дождь и никто не выходит".split(),
    "uk": "кішка спить на старому стільці поки за вікном іде дощ і ніхто не виходить".split(),
}


def sentence(lang, seed, n=12):
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], n))


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(sentence(lang, i), lang) for lang in WORDS for i in range(30)] + [(None, "da"), ("ukendt", None), ("", "it")]
    return spark.createDataFrame(rows, "text string, lang string")


def plain_best(scores, penalty):
    best, ways = scores[0].copy(), []
    for row in scores[1:]:
        reach = best[:, None] - penalty * (1 - np.eye(len(row)))
        ways.append(reach.argmax(axis=0))
        best = reach.max(axis=0) + row
    return best.max()


@pytest.mark.parametrize("piece", [64, 3, 1])
def test_sequences_score_best(monkeypatch, piece):
    monkeypatch.setattr(language, "PIECE_WORDS", piece)
    rng = np.random.default_rng(piece)
    sizes = [0, 1, 2, 200, 0, 7, 64, 65, 0]
    scores = rng.normal(scale=3, size=(sum(sizes), 4))
    scores[rng.random(scores.shape) < 0.2] = -np.inf
    scores[:, 1] = np.where(np.isinf(scores).all(axis=1), 0, scores[:, 1])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    states = language.best_sequence(scores, bounds, 2.5)
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        if low < high:
            own = states[low:high]
            reached = scores[np.arange(low, high), own].sum() - 2.5 * np.count_nonzero(np.diff(own))
            assert reached == pytest.approx(plain_best(scores[low:high], 2.5))


def test_mixed_texts_fall_into_spans(spark, made_up):
    model = language.fit_languages(made_up)
    assert model.languages == ["da", "it", "ru", "uk"]
    parts = [("it", sentence("it", 100)), ("ru", sentence("ru", 101, 30)), ("da", sentence("da", 102))]
    text = "1. " + " — ".join(part for _, part in parts) + "!"
    found = spark.createDataFrame([(text,)], "text string").select(language.language_of("text", model).alias("f")).first().f
    assert [(s.lang, text[s.start : s.end]) for s in found.spans] == parts
    assert found.lang_pred == "ru" and 0.3 < found.score < 0.7


def test_scripts_leave_only_their_languages(made_up):
    model = language.fit_languages(made_up)
    (cyrillic, _, _), (latin, _, _), (greek, score, _) = model.identify(["ффф", "zzz", "λόγος"], 12.0)
    assert cyrillic in ("ru", "uk") and latin in ("da", "it")
    assert greek in model.languages and score < 0.5


def test_odd_texts(spark, made_up):
    model = language.fit_languages(made_up)
    texts = [None, "", "12 %% \n", "é", "İstanbul İ", "\x00", "katten og det " * 200_000, "x" * 2_000_000, "og", "og"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    found = [r.f for r in rows.select("id", language.language_of("text", model).alias("f")).orderBy("id").collect()]
    assert [(f.lang_pred, f.score, f.spans) for f in found[:3]] == [("und", 0.0, [])] * 3
    assert found[5].lang_pred == "und" and all(f.lang_pred in model.languages for f in (*found[3:5], *found[6:]))
    assert found[6].lang_pred == "da" and found[6].spans[-1].end == len(texts[6]) - 1
    assert found[8] == found[9]
    untaught = language.fit_languages(made_up.limit(0))
    assert rows.select(language.language_of("text", untaught)["lang_pred"]).distinct().collect() == [("und",)]
    assert rows.limit(0).select(language.language_of("text", model)).count() == 0


def test_held_out_documents(spark):
    folder = data_dir("sf0.01")
    found = language.identify_documents(spark, folder)
    assert found.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    rows = found.join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text"), "doc_id").collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    judged = [r.lang == r.lang_pred for r in rows if r.held_out and r.lang and any(map(str.isalpha, r.text or ""))]
    assert len(judged) > 200 and np.mean(judged) > 0.98
