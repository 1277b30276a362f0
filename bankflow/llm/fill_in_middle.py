"""Fill-in-the-middle training texts, made by moving whole spans of bytes.

A text is cut in three and its parts are put in another order behind markers,
so that a model learns to write the middle from both sides. All texts of a
batch lie in one byte array. Within a part, every byte moves by the same number
of places, so an array that holds only the differences between neighbouring
moves, summed up, tells each byte its new place. Scattering the bytes there
builds the outputs; gathering them from there restores the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankflow.llm.columns import packed, unpacked

#: Bytes moved at a time; bounds the memory for places, whatever a text's length.
BLOCK_BYTES = 1 << 20
SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
PLAIN, PSM, SPM = "plain", "psm", "spm"
ARRANGED = "n bigint, output string, prefix_chars bigint, middle_chars bigint"


@dataclass(frozen=True)
class Markers:
    """Strings before the three parts. A text that holds one of them stays as it is.

    No marker may end with the beginning of a marker, or it could be found too early.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        every = self.encoded()
        if any(not a or a[-k:] == b[:k] for a in every for b in every for k in range(1, len(a) + (a != b))):
            raise ValueError(f"markers that overlap: {self}")

    def encoded(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.suffix.encode(), self.middle.encode()


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of strings without nulls, and where each string begins and the last one ends."""
    _, offsets, data = strings.buffers()
    if not len(strings) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    kind = np.int64 if pa.types.is_large_string(strings.type) else np.int32
    bounds = np.frombuffer(offsets, kind)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def as_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The strings between neighbouring bounds, without copying the bytes."""
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def unit_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where units end: words with the blanks before them, and blanks at the end of a text."""
    space = SPACE[data]
    ends = ~space
    ends[:-1] &= space[1:]
    ends[bounds[1:][np.diff(bounds) > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def places(starts: np.ndarray, moves: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Per block of positions 0 to `size`, their new places, if what begins at `starts` moves by `moves`."""
    changes = np.diff(moves, prepend=0)
    move = 0
    for low in range(0, size, BLOCK_BYTES):
        high = min(low + BLOCK_BYTES, size)
        first, last = np.searchsorted(starts, [low, high])
        place = np.zeros(high - low, np.int64)
        np.add.at(place, starts[first:last] - low, changes[first:last])
        place[0] += move
        np.cumsum(place, out=place)
        move = int(place[-1])
        place += np.arange(low, high)
        yield slice(low, high), place


def layout(sizes: np.ndarray, form: np.ndarray, markers: Markers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place of each part, place of each part's marker, bounds of the outputs) for parts of `sizes`.

    Columns are prefix, middle and suffix. A plain text is one prefix without a marker.
    """
    prefix, suffix, middle = map(len, markers.encoded())
    moved = form != PLAIN
    first = np.where(moved, np.where(form == SPM, suffix + sizes[:, 2], 0), 0)
    place = np.empty_like(sizes)
    place[:, 0] = first + prefix * moved
    place[:, 2] = np.where(form == SPM, suffix, place[:, 0] + sizes[:, 0] + suffix * moved)
    place[:, 1] = sizes[:, 0] + sizes[:, 2] + (prefix + suffix + middle) * moved
    bounds = np.concatenate([[0], np.cumsum(place[:, 1] + sizes[:, 1])])
    place += bounds[:-1, None]
    return place, place - np.array([prefix, middle, suffix]), bounds


def arrange(texts: pa.Array, form: np.ndarray, draws: np.ndarray, markers: Markers) -> pa.Array:
    """Cut and reorder a batch of texts; `draws` (n, 2) choose the two cuts of each."""
    data, bounds = string_bytes(texts)
    ends = unit_ends(data, bounds)
    before = np.searchsorted(ends, bounds, side="right")
    n = np.diff(before)
    chosen = np.sort(draws % (n[:, None] + 1), axis=1)
    all_ends = np.concatenate([[0], ends])
    cuts = np.where(chosen > 0, all_ends[before[:-1, None] + chosen], bounds[:-1, None])
    plain = form == PLAIN
    cuts[plain] = bounds[1:][plain, None]
    starts = np.column_stack([bounds[:-1], cuts])
    pieces = np.append(starts.ravel(), len(data))
    sizes = np.diff(pieces).reshape(-1, 3)
    place, marked, out_bounds = layout(sizes, form, markers)
    out = np.empty(out_bounds[-1], np.uint8)
    for block, place_of in places(starts.ravel(), (place - starts).ravel(), len(data)):
        out[place_of] = data[block]
    prefix, suffix, middle = markers.encoded()
    for column, marker in enumerate((prefix, middle, suffix)):
        out[marked[~plain, column, None] + np.arange(len(marker))] = np.frombuffer(marker, np.uint8)
    chars = pc.utf8_length(as_strings(data, pieces)).to_numpy(zero_copy_only=False).reshape(-1, 3).astype(np.int64)
    return pa.StructArray.from_arrays(
        [pa.array(n), as_strings(out, out_bounds), pa.array(chars[:, 0], mask=plain), pa.array(chars[:, 1], mask=plain)],
        ["n", "output", "prefix_chars", "middle_chars"],
    )


def restore(outputs: pa.Array, form: np.ndarray, markers: Markers) -> pa.Array:
    """The texts that `arrange` made `outputs` from."""
    data, bounds = string_bytes(outputs)
    whole = data.tobytes()
    prefix, suffix, middle = markers.encoded()
    found = np.zeros((len(form), 3), np.int64)
    sizes = np.zeros((len(form), 3), np.int64)
    for i, (kind, low, high) in enumerate(zip(form, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if kind == PLAIN:
            found[i], sizes[i, 0] = low, high - low
            continue
        head, tail = (suffix, prefix) if kind == SPM else (prefix, suffix)
        second = whole.index(tail, low + len(head))
        third = whole.index(middle, second + len(tail))
        one, two = (low + len(head), second - low - len(head)), (second + len(tail), third - second - len(tail))
        (found[i, 0], sizes[i, 0]), (found[i, 2], sizes[i, 2]) = (two, one) if kind == SPM else (one, two)
        found[i, 1], sizes[i, 1] = third + len(middle), high - third - len(middle)
    pieces = np.concatenate([[0], np.cumsum(sizes.ravel())])
    text = np.empty(pieces[-1], np.uint8)
    for block, place_of in places(pieces[:-1], found.ravel() - pieces[:-1], len(text)):
        text[block] = data[place_of]
    return as_strings(text, pieces[::3])


def _forms(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=object)


def restored_text(output: str, form: str, markers: Markers = Markers()) -> Column:
    """The text behind an output of `fill_in_middle`, from the output and its form alone."""

    @F.arrow_udf("string")
    def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return restore(outputs, _forms(forms), markers)

    return restored(F.col(output), F.col(form))


def fill_in_middle(
    docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 42, percent: int = 50, spm_percent: int = 80, markers: Markers = Markers()
) -> DataFrame:
    """Add to each row its text in a form for learning to fill in the middle.

    Added columns, which replace columns of the same name: `output`; `form`
    (plain, psm: prefix, suffix, middle, or spm: suffix, prefix, middle); `n`,
    the text's units, at which it can be cut; `prefix_chars` and
    `middle_chars`, null for plain texts. About `percent` of the texts are
    rearranged, `spm_percent` of these as spm. Cuts and forms follow from the
    seed and the key alone, so rows with one key are cut alike, and reruns
    agree. Null texts count as empty and a null key as an empty string. Empty
    texts and those that hold a marker stay plain.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    value = F.col("value")
    kept = (value == "") | (draws[2] % 100 >= percent)
    for marker in (markers.prefix, markers.suffix, markers.middle):
        kept = kept | value.contains(marker)
    form = F.when(kept, PLAIN).when(draws[3] % 100 < spm_percent, SPM).otherwise(PSM)

    @F.arrow_udf(ARRANGED)
    def arranged(texts: pa.Array, forms: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        cuts = np.column_stack([first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)])
        return arrange(texts, _forms(forms), cuts, markers)

    rows = packed(docs, value=text, **{key: key}).withColumn("value", F.coalesce("value", F.lit("")))
    moved = rows.select("row", form.alias("form"), arranged(value, form, draws[0], draws[1]).alias("moved"))
    return unpacked(moved.select("row", "form", "moved.*"), "n", "form", "output", "prefix_chars", "middle_chars")


def arrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged, with checksums of its output and of the text restored from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form").cast("binary"), 256).alias("restored_sha256"),
    )
