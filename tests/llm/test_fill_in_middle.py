"""Rearranged texts against a plain rebuild with regular expressions, on made-up rows."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from bankflow.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [
    None, "", " ", "\n\t \r", "a", " a", "a ", "one two", "  one\ttwo  three \n", "größe ñandú 漢字 😀 end", "a < b <S <P", "holds <M> itself",
    "no break space\x1cunit", "x" * 5_000, "word " * 3_000, "ends in <", "<<<< <", "one two", "one two",
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plainly(key, text):
    """(n, form, output, prefix_chars, middle_chars) of one text, by slices of its list of units."""
    text = text or ""
    units = UNIT.findall(text)
    digest = sha(f"42:{key}")
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", text, None, None
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@pytest.mark.parametrize("block_bytes", [1 << 20, 7])
def test_batches_equal_slices_and_restore(block_bytes, monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(fim, "BLOCK_BYTES", block_bytes)
    texts = [t or "" for t in TEXTS if "<M>" not in (t or "")] * 3
    form = np.array([("plain", "psm", "spm")[i % 3] if t else "plain" for i, t in enumerate(sorted(texts))], dtype=object)
    draws = np.column_stack([np.arange(len(texts)) * 7, np.arange(len(texts)) * 11])
    # A slice of a longer array, as a reader may hand it over
    arrow = pa.array(["before", *sorted(texts), "after"]).slice(1, len(texts))
    made = fim.arrange(arrow, form, draws, fim.Markers())
    for text, kind, (one, two), got in zip(sorted(texts), form, draws, made.to_pylist(), strict=True):
        units = UNIT.findall(text)
        low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
        wanted = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[kind]
        assert (got["n"], got["output"]) == (len(units), wanted)
        assert (got["prefix_chars"], got["middle_chars"]) == ((None, None) if kind == "plain" else (len(prefix), len(middle)))
    assert fim.restore(made.field("output"), form, fim.Markers()).to_pylist() == sorted(texts)


def test_documents_equal_a_plain_rebuild(spark, tmp_path):
    rows = [(i, TEXTS[i % len(TEXTS)], None) for i in range(10 * len(TEXTS))]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    wanted = {}
    for key, text, _ in rows:
        n, form, output, prefix, middle = plainly(key, text)
        wanted[key] = (key, n, form, prefix, middle, sha(output), sha(text or ""))
    found = fim.arrange_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert {r.doc_id: tuple(r) for r in found.collect()} == wanted
    assert {form for _, _, form, *_ in wanted.values()} == {"plain", "psm", "spm"}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c", "x", 1), (None, "a b c", "x", 1), (5, "d e", None, None)], "id string, body string, form string, N int")
    found = fim.fill_in_middle(docs, text="body", key="id", percent=100)
    assert found.columns == ["id", "body", "n", "form", "output", "prefix_chars", "middle_chars"]
    assert found.count() == 3 and found.distinct().count() == 2
    restored = found.withColumn("restored", fim.restored_text("output", "form"))
    assert restored.where(F.col("restored") != F.col("body")).count() == 0
    assert fim.fill_in_middle(docs.limit(0), text="body", key="id").count() == 0
    with pytest.raises(ValueError, match="overlap"):
        fim.Markers(prefix="<a<", suffix="<b>")


def test_very_long_texts(spark):
    docs = spark.range(4).select(F.col("id").alias("doc_id"), F.concat(F.lit("Anfang "), F.expr("repeat(' ', 2000000)"), F.expr("repeat('ä b ', 500000)")).alias("text"))
    found = fim.fill_in_middle(docs, percent=100).withColumn("restored", fim.restored_text("output", "form"))
    assert found.where((F.col("restored") == F.col("text")) & (F.col("n") == 1_000_002)).count() == 4
