"""Token counts per document in flat token files without an index.

The files are bare arrays of token ids in which a separator id ends each
document. Blocks of a file are searched side by side, a vector at a time. A
prefix scan over one summary row per block then tells each block where the
document began that runs into it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankflow.llm.scratch import save

BLOCK_TOKENS = 4 << 20


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length) of every file in a folder, without reading the files."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def find_separators(blocks: DataFrame, separator: int, id_type: str, block_tokens: int) -> DataFrame:
    """Positions just after each separator, per (path, block): adds `ends`.

    The last block of a file also ends the document that no separator closes.
    """
    width = np.dtype(id_type).itemsize

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                begin, total = row.block * block_tokens, row.length // width
                system, path = fs.FileSystem.from_uri(row.path)
                with system.open_input_file(path) as file:
                    data = file.read_at(min(block_tokens, total - begin) * width, begin * width)
                ids = np.frombuffer(data, id_type)
                ends = np.flatnonzero(ids == separator) + (begin + 1)
                is_open = begin + len(ids) == total and ids[-1] != separator
                yield pd.DataFrame(
                    {
                        "path": [row.path],
                        "block": [row.block],
                        "ends": [np.append(ends, total) if is_open else ends],
                        "is_open": [is_open],
                    }
                )

    return blocks.mapInPandas(search, "path string, block bigint, ends array<bigint>, is_open boolean")


def count_document_tokens(
    files: DataFrame, separator: int, id_type: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Documents of flat token files: (path, number, start, tokens, closed).

    `files` has (path, length in bytes). `number` counts the documents of a
    file from 0, `start` is the position of the first token and `tokens` leaves
    out the separator. Two separators in a row enclose an empty document.
    Tokens after the last separator are a document with `closed` false. Empty
    files have no documents; a broken id at the end of a file is left out.
    """
    width = np.dtype(id_type).itemsize
    blocks = (
        files.where(F.col("length") >= width)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.expr(f"(length div {width} - 1) div {block_tokens}"))))
        .select("path", "length", F.col("block").cast("bigint").alias("block"))
        .repartition("path", "block")
    )
    found = save(find_separators(blocks, separator, id_type, block_tokens), "separators")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "block", F.size("ends").alias("n"), F.element_at("ends", -1).alias("last")).where("n > 0")
    carried = carried.select(
        "path",
        "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("carry"),
    )
    ends = found.join(carried, ["path", "block"]).select(
        "path", "before", "carry", "ends", "is_open", F.posexplode("ends").alias("at", "end")
    )
    start = F.when(F.col("at") == 0, F.col("carry")).otherwise(F.expr("ends[at - 1]"))
    closed = ~(F.col("is_open") & (F.col("at") == F.size("ends") - 1))
    return ends.select(
        "path",
        (F.col("before") + F.col("at")).alias("number"),
        start.alias("start"),
        (F.col("end") - start - closed.cast("int")).alias("tokens"),
        closed.alias("closed"),
    )
