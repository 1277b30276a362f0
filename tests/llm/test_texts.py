"""Text operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bankflow.llm import mixing, ngram_join, packing, quality, secrets, toxicity, token_counts

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD_TEXTS = [None, "", " \t\n", "one", "É ü 漢字 🙂 <|endoftext|>", "a b c d e", "word " * 30_000, "x" * 5_000, "a\u00a0b\u2003c"]


def documents(spark, texts, sources=None):
    sources = sources or ["s"] * len(texts)
    rows = [(i, t, None, s, None) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, DOCS)


def some_words(rng, n, words=400):
    return [f"w{rng.randrange(words)}" for _ in range(n)]


# N-gram join


def brute_force_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        before = list(group)
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, None, "", "one", "A B C D E"]
    base, passage = some_words(rng, 60), some_words(rng, 50)
    for _ in range(60):  # copies that differ in a few words, around the limit
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(60)] = f"new{rng.random()}"
        texts.append(" ".join(copy))
    for _ in range(20):  # a common passage alone links nothing
        texts.append(" ".join(some_words(rng, rng.randrange(10, 80)) + passage))
    found = ngram_join.group_similar(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_ngrams, r.component_id) for r in found} == brute_force_groups(texts)


def test_frequent_columns_are_spread_and_groups_stay_the_same(spark, monkeypatch):
    """A passage and a text that very many documents share don't gather in one block."""
    rng = random.Random(4)
    passage, copied = some_words(rng, 40), some_words(rng, 30)
    texts = [" ".join(some_words(rng, rng.randrange(5, 60)) + passage) for _ in range(60)]
    texts += [" ".join([*copied, *rng.choices("ab", k=rng.randrange(4))]) for _ in range(60)]
    docs = documents(spark, texts)
    monkeypatch.setattr(ngram_join, "BLOCK_ENTRIES", 500)
    found = ngram_join.group_similar(docs).collect()
    assert {r.doc_id: (r.n_ngrams, r.component_id) for r in found} == brute_force_groups(texts)

    frequent = ngram_join.frequent_ngrams(ngram_join.ngram_sets(docs, sampled=F.lit(True)))
    assert set(ngram_join.ngram_hashes(" ".join(passage))) <= set(frequent)
    sizes = {}
    for r in ngram_join.matrix_entries(docs, 16, frequent).collect():
        sizes[r.block] = sizes.get(r.block, 0) + len(r.low) // 4
    assert max(sizes.values()) < 3 * sum(sizes.values()) / 16


def test_one_of_each_group_stays_and_rows_without_id_too(spark):
    rows = [(3, "a b c d e f", 1), (1, "A b c d e f", 2), (2, "", 3), (None, "a b c d e f", 4), (5, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id int")
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.component_id for r in kept.collect()) == [2, 3, 4, 5]
    assert ngram_join.keep_one_of_each(docs.limit(0)).count() == 0


def test_one_of_the_rows_that_share_id_and_text_stays(spark):
    same, other = "a b c d e f", "g h i j k l"
    rows = [(1, same), (1, same), (1, other), (2, ""), (2, ""), (2, None), (3, ""), (4, same), (None, same), (None, same)]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    expected = [(1, same), (1, other), (2, ""), (2, None), (3, ""), (None, same), (None, same)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))


# Secrets. All credentials here are made up for the test.

ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def brute_force_spans(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def test_fixed_patterns_equal_regular_expressions(spark):
    parts = [
        "token", "TOKEN=", "password: ", "api_key='", "apikey\" = ", "abc", "abcdef", "secret:token: hunter22", "🙂", " ", "\n",
        "AKIA", "AKIA" + "Q7" * 8, "0a1b2c3d" * 3, "f" * 23, "ſecret=abcdefg", "é", "=", "passwd=short;",
    ]
    rng = random.Random(2)
    texts = [*ODD_TEXTS, *("".join(rng.choices(parts, k=12)) for _ in range(300))]
    found = {r.doc_id: r.base for r in secrets.find_secrets(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [(s.start, s.kind, s.end) for s in found[i]] == brute_force_spans(text or ""), text


def test_secrets_are_counted_by_kind(spark, tmp_path):
    # made up for this test
    texts = ["AKIA" + "Q7" * 8, "token=hunter22 password=hunter23 AKIA" + "Q7" * 8, "0a1b2c3d" * 4, "token=" + "0a1b2c3d" * 4, None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = secrets.scan_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in found] == [(0, 1, 0), (2, 1, 0), (0, 0, 1), (1, 0, 1), (0, 0, 0)]


def test_tokens_count_when_one_owner_holds_them(spark):
    live, example = "Zx9kQ2mN7pL4vB8cR1tY6w", "Ab3dE5gH7jK9mN1pQ3sT5v"
    texts = [f"key {live} end", *[f"see {example} in {i}" for i in range(3)], None]
    docs = documents(spark, texts, ["a", "a", "b", None, None])
    found = {r.doc_id: [s.value for s in r.added] for r in secrets.find_secrets(docs).collect()}
    assert found == {0: [live], 1: [], 2: [], 3: [], 4: []}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked == {0: "key [secret] end", **dict(enumerate(texts[1:], 1))}


def test_overlapping_secrets_are_masked_once(spark):
    docs = documents(spark, ["🙂 token=" + "0a1b2c3d" * 4 + "! AKIA" + "Q7" * 8])
    assert secrets.mask_secrets(docs).first().text == "🙂 [secret]! [secret]"


def test_a_text_with_very_many_secrets_is_masked_whole(spark):
    texts = ["".join(f"é{i} password=hunter{i} " for i in range(n)) for n in (256, 50_000)]
    docs = documents(spark, texts)
    masked = [r.text for r in secrets.mask_secrets(docs).orderBy("doc_id").collect()]
    assert masked == ["".join(f"é{i} [secret] " for i in range(n)) for n in (256, 50_000)]


@pytest.mark.parametrize("sources", [["a"] * 16, ["a", "b"] * 8])
def test_copies_of_a_document_do_not_hide_its_token(spark, sources):
    live, example = "Zx9kQ2mN7pL4vB8cR1tY6w", "Ab3dE5gH7jK9mN1pQ3sT5v"
    texts = [*[f"key {live} end"] * 8, *[f"see {example} in {i}" for i in range(8)]]
    found = secrets.find_secrets(documents(spark, texts, sources)).collect()
    assert {r.doc_id: [s.value for s in r.added] for r in found} == {i: [live] if i < 8 else [] for i in range(16)}


def test_rows_without_id_and_repeated_rows_are_masked_once(spark):
    live = "Zx9kQ2mN7pL4vB8cR1tY6w"
    rows = [(None, "password=hunter22", "a"), *[(7, f"key {live}", "a")] * 3, (None, f"my {live}", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert sorted(r.text for r in secrets.mask_secrets(docs).collect()) == ["[secret]", *["key [secret]"] * 3, "my [secret]"]
    assert sorted(len(r.added) for r in secrets.find_secrets(docs).collect()) == [0, 1, 1, 1, 1]


# Mixing


def brute_force_targets(sizes, weights=(3, 1, 2)):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        rate = left / sum(weight[s] for s in free)
        over = [s for s in free if rate * weight[s] > 2 * sizes[s]]
        if not over:
            return full | {s: rate * weight[s] for s in free}
        for s in over:
            full[s] = 2 * sizes[s]
            left -= full[s]


def test_mix_takes_each_sources_target(spark):
    rng = random.Random(3)
    sources = [rng.choice(["a", "a", "a", "é", "Z", "tiny", None]) if i % 50 else "empty" for i in range(600)]
    texts = [" ".join(some_words(rng, 0 if s == "empty" else 3 if s == "tiny" else rng.randrange(200))) for s in sources]
    texts[1] = "long " * 9_000
    mix = mixing.mix_sources(documents(spark, texts, sources))
    taken = {r.doc_id: r.taken for r in mix.blocks.groupBy("doc_id").agg(F.sum("words").alias("taken")).collect()}
    rows = mix.documents.collect()
    assert all(r.size == len((texts[r.doc_id] or "").split()) for r in rows) and len(rows) == 600
    targets = {r.source: r.target for r in rows}
    assert targets == pytest.approx(brute_force_targets({r.source: r.source_size for r in rows}))
    for source, target in targets.items():
        got = sum(taken.get(r.doc_id, 0) for r in rows if r.source == source)
        assert abs(got - target) <= 1
    assert all(taken.get(r.doc_id, 0) <= 2 * r.size for r in rows)
    again = mixing.mix_sources(documents(spark, texts, sources).repartition(7)).blocks
    assert sorted(again.collect()) == sorted(mix.blocks.collect())


def test_mix_takes_rows_without_id_and_repeated_rows_once_each(spark, tmp_path):
    rows = [(None, "n " * 40, "a"), (None, "m " * 60, "a"), *[(7, "r " * 50, "a")] * 4, (8, "s " * 100, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = mixing.mix_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and sum(r.taken for r in found) == 600
    assert all(r.size <= r.taken <= 2 * r.size for r in found)
    mixed = [r.text[0] for r in mixing.mixed_documents(docs, share=1.0).collect()]
    assert sorted(mixed) == sorted("nmrrrrs")


def test_mix_of_nothing(spark):
    docs = documents(spark, [None, "", " "], [None, "a", "b"])
    assert mixing.mix_sources(docs).blocks.count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


# Classifiers: made-up words stand for offensive ones


def labelled_documents(spark, toxic):
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(500):
        sentences = [" ".join(some_words(rng, 8)) for _ in range(rng.randrange(1, 8))]
        label = i % 4 == 0
        if toxic and label:
            sentences[rng.randrange(len(sentences))] += f" grumbl{rng.choice(['e', 'ed', 'ing'])}"
        elif not toxic and not label:
            sentences = ["%%% " + s.replace(" ", " ### ") for s in sentences]
        texts.append(". ".join(sentences))
        labels.append((i, int(label)))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id bigint, label int")


def test_toxicity_of_documents_not_learnt_from(spark):
    docs, labels = labelled_documents(spark, toxic=True)
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 5 != 0"))
    found = docs.where("doc_id % 5 = 0").select("doc_id", "text", toxicity.toxicity_of("text", model).alias("f")).collect()
    assert sum((r.f.score >= 0.5) == (r.doc_id % 4 == 0) for r in found) / len(found) > 0.95
    located = [r.text[s.start : s.end] for r in found if r.doc_id % 4 == 0 for s in r.f.offending]
    assert sum("grumbl" in s for s in located) / len(located) > 0.9


def test_toxic_features_are_the_same_however_rows_are_dealt(spark):
    docs, labels = labelled_documents(spark, toxic=True)
    whole, dealt = (toxicity.fit_toxicity(docs.repartition(n), labels) for n in (1, 60))
    assert whole.weights.keys() == dealt.weights.keys()


def test_classifiers_take_odd_texts_and_missing_labels(spark):
    odd = documents(spark, ODD_TEXTS)
    none = spark.createDataFrame([], "doc_id bigint, label int")
    docs, labels = labelled_documents(spark, toxic=True)
    for model in (toxicity.fit_toxicity(odd, none), toxicity.fit_toxicity(docs, labels)):
        scores = odd.select(toxicity.toxicity_of("text", model)["score"]).collect()
        assert len(scores) == len(ODD_TEXTS) and all(0 <= s[0] < 0.5 for s in scores)
    assert toxicity.drop_toxic(odd.limit(0), none).columns == odd.columns
    stats = odd.select(quality.statistics_of("text").alias("stats"))
    assert all(np.isfinite(r.stats).all() for r in stats.collect())
    assert {r[0] for r in stats.select(quality.quality_of("stats", {})).collect()} == {0.5}


def test_quality_of_documents_not_learnt_from(spark):
    docs, labels = labelled_documents(spark, toxic=False)
    stats = docs.select("doc_id", quality.statistics_of("text").alias("stats"))
    classes = quality.fit_discriminant(quality.class_moments(stats.join(labels.where("doc_id % 5 != 0"), "doc_id")))
    found = stats.where("doc_id % 5 = 0").select("doc_id", quality.quality_of("stats", classes).alias("score")).collect()
    assert sum((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in found) / len(found) > 0.95


def test_long_harmless_texts_stay_clean():
    model = toxicity.ToxicityModel({"vile": 12.0, "rather": 0.0}, -6.0)
    harmless = "This goes on and on. It says little, rather.\n"
    assert model.score(harmless * 10_000) == pytest.approx(model.score("This."))
    text = harmless * 10_000 + "How vile! " + harmless
    assert model.score(text) > 0.9
    assert [text[s["start"] : s["end"]] for s in model.offending(text, 0.5)] == ["How vile!"]


# Packing and token counts


def test_pieces_put_every_document_together_again(spark):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, *(" ".join(some_words(rng, int(rng.expovariate(0.01)))) for _ in range(300))]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = documents(spark, texts).repartition(3)
    pieces = packing.pack_documents(docs, sequence_tokens=256, open_windows=4).collect()
    for i, text in enumerate(texts):
        own = sorted((p.start, bytes(p.ids), p.doc_tokens) for p in pieces if p.doc_id == i)
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(p[1] for p in own) == ids.tobytes() and {p[2] for p in own} == {len(ids)}
        lengths = [len(p[1]) // 4 for p in own]
        assert [p[0] for p in own] == [sum(lengths[:k]) for k in range(len(own))]
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + len(p.ids) // 4
    assert max(sequences.values()) == 256
    assert sum(sequences.values()) > 0.95 * 256 * len(sequences)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_texts_of_millions_of_blanks_are_packed(spark):
    texts = ["so " + " " * 2_000_000 + "late", "\n" * 1_500_000, "so"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(documents(spark, texts)).collect()
    for i, text in enumerate(texts):
        own = b"".join(ids for _, ids in sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == i))
        assert own == np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4").tobytes()


@pytest.mark.parametrize("block_tokens", [1, 7, 1_000])
def test_separators_split_files_whatever_the_blocks(spark, tmp_path, block_tokens):
    rng = np.random.default_rng(6)
    files = {"empty": [], "open": [5, 9, 0, 9, 9, 4, 4], "none": [3] * 20, "one": [9], "long": rng.integers(0, 12, 500)}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    listed = token_counts.list_token_files(spark, str(tmp_path))
    rows = token_counts.count_document_tokens(listed, 9, block_tokens=block_tokens).collect()
    for name, ids in files.items():
        found = sorted((r.number, r.start, r.tokens, r.closed) for r in rows if r.path.endswith(f"/{name}"))
        expected, start = [], 0
        for at, token in enumerate(ids):
            if token == 9:
                expected.append((len(expected), start, at - start, True))
                start = at + 1
        if start < len(ids):
            expected.append((len(expected), start, len(ids) - start, False))
        assert found == expected
