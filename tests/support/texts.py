"""Naive reference implementations of HTML text extraction, chunking and feature hashing."""

import hashlib
import math
from html.parser import HTMLParser
from itertools import groupby

from tests.support.tables import read_dataset

WHITESPACE = "\t\n\v\f\r \x85\xa0     \u3000" + "".join(map(chr, range(0x2000, 0x200B)))


class PageParser(HTMLParser):
    def __init__(self, markup):
        super().__init__()
        self.text = self.title = self.language = self._inside = None
        if markup is not None:
            self.text = ""
            self.feed(markup)
            self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            self.language = dict(attrs).get("lang")
        elif tag in ("script", "style"):
            self._inside = tag
        elif tag == "title" and self.title is None:
            self._inside, self.title = tag, ""

    def handle_endtag(self, tag):
        if tag == self._inside:
            self._inside = None

    def handle_data(self, data):
        if self._inside == "title":
            self.title += data
        if self._inside in (None, "title"):
            self.text += data


def reference_chunks(text, size=1000, overlap=200, separators=("\n\n", "\n", " ", "")):
    text = text or ""
    separator_index = next(
        i for i, separator in enumerate(separators) if separator in text
    )
    separator = separators[separator_index]
    first, *rest = text.split(separator) if separator else ["", *text]
    chunks, buffer = [], []
    for segment in [first, *(separator + part for part in rest)]:
        if len(segment) >= size and separator:
            chunks += [
                "".join(buffer),
                *reference_chunks(
                    segment, size, overlap, separators[separator_index + 1 :]
                ),
            ]
            buffer = []
            continue
        if len("".join(buffer) + segment) > size:
            chunks.append("".join(buffer))
            while (
                len("".join(buffer)) > overlap or len("".join(buffer) + segment) > size
            ):
                del buffer[0]
        buffer.append(segment)
    return [
        chunk.strip(WHITESPACE)
        for chunk in [*chunks, "".join(buffer)]
        if chunk.strip(WHITESPACE)
    ]


def reference_embedding(text):
    if text is None:
        return None
    counts = [0] * 256
    for is_word, characters in groupby(
        text.lower(), lambda character: character.isalpha() or character.isdecimal()
    ):
        if is_word:
            counts[hashlib.md5("".join(characters).encode()).digest()[0]] += 1
    norm = math.sqrt(sum(count * count for count in counts)) or 1.0
    return [count / norm for count in counts]


def reference_page_chunks(data_dir):
    rows = []
    for row in read_dataset(data_dir, "pages"):
        page = PageParser(row["html"])
        for chunk_index, text in enumerate(reference_chunks(page.text)):
            rows.append(
                (
                    row["page_id"],
                    chunk_index,
                    row["url"],
                    page.title,
                    page.language,
                    text,
                    reference_embedding(text),
                )
            )
    return sorted(rows)
