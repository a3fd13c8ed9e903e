"""Fill-in-the-middle training texts: documents cut in three and put into another order.

A text is seen as units, each a word with the white space before it. Cuts are ranks among the units.
An indexable skip list turns a rank into a place in the text: the links of each lane carry how
many units and how many code points they pass, and a search goes down from the widest lane.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.textscan import slices
from kassa.sources.tables import table_path

SPACE = r"[\x20\x09-\x0D]"
UNIT = re.compile(rf"{SPACE}*[^\x20\x09-\x0D]+|{SPACE}+")
PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
#: Per cent of documents that are cut, and of those, per cent that begin with the suffix.
CUT, SUFFIX_FIRST = 50, 80
#: Links of one lane that a link of the next passes.
FAN = 16


class SkipList:
    """Places in a text by unit rank. A lane is two arrays: units and code points that each of its links passes."""

    def __init__(self, text: str):
        ends = np.fromiter((m.end() for m in UNIT.finditer(text)), np.int64)
        self.units = len(ends)
        self.lanes = [(np.ones(len(ends), np.int64), np.diff(ends, prepend=0))]
        while len(self.lanes[-1][0]) > FAN:
            firsts = np.arange(0, len(self.lanes[-1][0]), FAN)
            self.lanes.append(tuple(np.add.reduceat(widths, firsts) for widths in self.lanes[-1]))

    def place(self, rank: int) -> int:
        """Code points before the unit of this rank, from 0; the length of the text if there are no more units."""
        passed = place = link = 0
        for units, points in reversed(self.lanes):
            link *= FAN
            while link < len(units) and passed + units[link] <= rank:
                passed += int(units[link])
                place += int(points[link])
                link += 1
        return place


def rearranged(text: str, draws: tuple[int, int, int, int]) -> tuple[str, int, str, int | None, int | None]:
    """The text to train on, its number of units, its form, and code points of prefix and middle (None if plain).

    Four draws decide: two for the cuts, one for whether to cut, one for the order.
    """
    index = SkipList(text)
    if not text or draws[2] % 100 >= CUT or any(mark in text for mark in MARKS):
        return text, index.units, "plain", None, None
    first, last = sorted(index.place(draw % (index.units + 1)) for draw in draws[:2])
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if draws[3] % 100 < SUFFIX_FIRST:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", index.units, "spm", first, last - first
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", index.units, "psm", first, last - first


def infilling_texts(df: DataFrame, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """name, text (rearranged), n (units), form, prefix_chars and middle_chars of each row.

    The draws are the first four groups of eight hexadecimal digits of the SHA-256 of ``seed:id``, so a rerun
    gives the same texts. Texts that hold a mark stay plain, since they couldn't be told apart later. Null counts as
    empty, and a null id as an empty one; rows that share an id are cut alike.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = df.select(F.col(id_col).alias("name"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), key.alias("draws"))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                draws = [tuple(int(digits[k : k + 8], 16) for k in range(0, 32, 8)) for digits in part["draws"].to_pylist()]
                made = zip(*map(rearranged, part["text"].to_pylist(), draws))
                columns = [pa.array(values, t) for values, t in zip(made, (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([part["name"], *columns], ["name", "text", "n", "form", "prefix_chars", "middle_chars"])

    name = rows.schema["name"].dataType.simpleString()
    return rows.mapInArrow(rearrange, f"name {name}, text string, n bigint, form string, prefix_chars bigint, middle_chars bigint")


def restored(text: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(text, "|".join(MARKS))
    first, second, middle = (F.get(parts, k) for k in (1, 2, 3))
    return F.when(form == "spm", F.concat(second, middle, first)).when(form == "psm", F.concat(first, middle, second)).otherwise(text)


def document_infillings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut, with digests of the text to train on and of the original rebuilt from it."""
    made = infilling_texts(spark.read.parquet(table_path(data_dir, "documents")))
    digests = F.sha2("text", 256).alias("output_sha256"), F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256")
    return made.select(F.col("name").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", *digests)
