"""Parse web pages into documents and split documents into overlapping chunks. Neither step requires a shuffle."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode

from tidemill.functions import html
from tidemill.functions.batches import iter_text_slices, release_memory

# Chunk size and overlap in characters, and separators in priority order: paragraphs, lines, words, characters.
CHUNK_SIZE = 1000
CHUNK_OVERLAP = 200
SEPARATORS = ("\n\n", "\n", " ", "")

# Characters with the Unicode White_Space property. str.isspace() matches four additional control characters.
WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


def load_pages(pages: DataFrame) -> DataFrame:
    """Extract each page's ``source``, ``title``, ``language`` and visible ``text``, including menus and footers."""
    html_col = col("html")
    return pages.withColumn("html", html.strip_hidden_content("html")).select(
        "page_id",
        col("url").alias("source"),
        html.title(html_col).alias("title"),
        html.language(html_col).alias("language"),
        html.text(html_col).alias("text"),
    )


def split_into_chunks(
    documents: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Explode ``text`` into one row per chunk with a zero-based ``chunk_no``, preserving the other columns."""
    if not 0 <= overlap < size:
        raise ValueError("The overlap must be smaller than the chunk size")

    def split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_text_slices(texts):
                chunk_lists = [
                    split_text(text or "", size, overlap)
                    for text in texts[batch_slice].to_pylist()
                ]
                yield pa.array(chunk_lists, pa.list_(pa.string()))
            release_memory()

    chunks = posexplode(arrow_udf(split_batches, "array<string>")("text")).alias(
        "chunk_no", "text"
    )
    return documents.select(
        *[name for name in documents.columns if name != "text"], chunks
    )


def split_text(
    text: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> list[str]:
    """Recursively split text on the coarsest separators that keep chunks within ``size`` characters.

    Adjacent chunks share whole segments totalling at most ``overlap`` characters. Chunks are stripped of
    surrounding whitespace, and empty chunks are dropped.
    """
    trimmed_chunks = (
        chunk.strip(WHITE_SPACE)
        for chunk in _split_text(text, size, overlap, SEPARATORS)
    )
    return [chunk for chunk in trimmed_chunks if chunk]


def _split_text(
    text: str, size: int, overlap: int, separators: Sequence[str]
) -> Iterator[str]:
    if len(text) <= size:
        yield text
        return
    separator, *finer_separators = (
        candidate for candidate in separators if candidate in text
    )
    offsets = _cuts(text, separator)
    start = end = 0
    while end < len(offsets) - 1:
        if offsets[end + 1] - offsets[end] >= size:
            yield from _split_text(
                text[offsets[end] : offsets[end + 1]], size, overlap, finer_separators
            )
            start = end = end + 1
        else:
            start = bisect_left(
                offsets, max(offsets[end] - overlap, offsets[end + 1] - size), start
            )
            end = bisect_right(offsets, offsets[start] + size) - 1
            yield text[offsets[start] : offsets[end]]


def _cuts(text: str, separator: str) -> Sequence[int]:
    """Return candidate split offsets: the start of the text, each separator position and the end of the text."""
    if not separator:
        return range(len(text) + 1)
    first_length, *remaining_lengths = map(len, text.split(separator))
    return [
        0,
        *accumulate(
            (len(separator) + length for length in remaining_lengths),
            initial=first_length,
        ),
    ]
