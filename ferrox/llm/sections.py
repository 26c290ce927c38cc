"""Token counts of parts of a text, from one encoding of the whole text.

The tokenizer reports which characters each token covers. These spans are joined to the
spans of the sections; a token that reaches over a section's end is given to one section
by a stated rule, so the counts of a text always add up to its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrox.llm.encoding import encoder, slices, tokenizer_file
from ferrox.llm.workers import send_package
from ferrox.tables import load

RULES = ("first", "most")  # the section of a token's first character, or of most of them


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones
    for themselves, the others for the remaining bytes in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class SpanEncoder:
    """Character spans of the tokens of texts.

    The tokens of a byte-level tokenizer that drops white space cover all other
    characters in order, so the bytes of each token tell its place. Texts where that
    doesn't add up, as some letters change their length in lower case, are encoded with
    the library's own offsets.
    """

    def __init__(self, path: str):
        self.encoder = encoder(path)
        tokenizer, byte_of = self.encoder.tokenizer, _byte_of()
        self.first_bytes = np.zeros(len(self.encoder.ends_word), np.int64)  # characters that begin in a token
        self.goes_on = np.zeros(len(self.encoder.ends_word), np.int64)  # 1 if it begins inside a character
        added = tokenizer.get_added_tokens_decoder()
        for token, i in tokenizer.get_vocab().items():
            data = [0] * len(token) if i in added else [byte_of.get(c, 0) for c in token.removesuffix("</w>")]
            self.first_bytes[i] = sum(b & 0xC0 != 0x80 for b in data)
            self.goes_on[i] = bool(data) and data[0] & 0xC0 == 0x80

    def _own_offsets(self, text: str) -> np.ndarray:
        found = self.encoder.tokenizer.encode(text, add_special_tokens=False).offsets
        return np.array(found, np.int64).reshape(-1, 2)

    def spans(self, texts: pa.Array) -> list[np.ndarray]:
        """For each text a row (first character, end) for each token."""
        if not self.encoder.by_word:
            return [self._own_offsets(text) for text in texts.to_pylist()]
        ids, counts = self.encoder.encode(texts)
        places, upto = visible_characters(texts)
        ends = np.cumsum(self.first_bytes[ids])
        both = np.stack([ends - self.first_bytes[ids] - self.goes_on[ids], ends - 1], axis=1)
        grows = pc.match_substring(texts, "\u0130").to_pylist()  # the letter that is two in lower case
        found, at, before = [], 0, 0
        for i, n in enumerate(counts):
            after = int(ends[at + n - 1]) if n else before
            if after - before == upto[i + 1] - upto[i] and not grows[i]:
                found.append(places[both[at:at + n] - before + upto[i]] + [0, 1])
            else:
                found.append(self._own_offsets(texts[i].as_py()))
            at, before = at + n, after
        return found


def visible_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where in its text each character is that is no ASCII white space, and how many
    there are before each text and in all."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    bounds = offsets - offsets[0]
    begins = (data & 0xC0) != 0x80
    chars = np.concatenate([[0], np.cumsum(begins)])  # characters before each byte
    visible = np.flatnonzero(begins & (data != 32) & ((data < 9) | (data > 13)))
    upto = np.searchsorted(visible, bounds)
    return chars[visible] - np.repeat(chars[bounds[:-1]], np.diff(upto)), upto


def allocate(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Section number of each token, and whether it crosses a bound. Section i starts at
    character ``bounds[i]`` and ends where the next one starts; with rule ``most``, a tie goes to
    the earlier section."""
    first = np.searchsorted(bounds, starts, "right") - 1
    last = np.maximum(first, np.searchsorted(bounds, ends - 1, "right") - 1)
    crossing = last > first
    if rule == "most":
        for i in np.flatnonzero(crossing):
            inside = np.diff([starts[i], *bounds[first[i] + 1:last[i] + 1], ends[i]])
            first[i] += int(np.argmax(inside))
    return first, crossing


_ENCODERS: dict[str, SpanEncoder] = {}


def section_tokens(docs: DataFrame, tokenizer: str, rule: str = "first") -> DataFrame:
    """Tokens of each section of ``docs`` (doc_id, text, sections).

    ``sections`` is an array of (name, end) in text order; a section starts where the one
    before it ends, and what follows the last one is the section ``rest``. Returns
    doc_id, section_no, section, n_tokens and n_crossing (tokens among them that another
    section shares) for each section, those without tokens included. Null texts and
    sections count as empty, and ends that go back or lie beyond the text are moved to
    the nearest place that fits. Repeated rows are counted each on its own.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    send_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _ENCODERS:
            _ENCODERS[tokenizer] = SpanEncoder(tokenizer)
        spans = _ENCODERS[tokenizer]
        for batch in batches:
            at = 0
            for part in slices(batch.column("text").fill_null("")):
                rest = batch.slice(at, len(part))
                at += len(part)
                rows = []
                for doc, sections, chars, tokens in zip(
                        rest.column("doc_id").to_pylist(), rest.column("sections").to_pylist(),
                        pc.utf8_length(part).to_pylist(), spans.spans(part)):
                    sections = [s for s in sections or [] if s is not None]
                    bounds = np.maximum.accumulate([0, *(min(s["end"] or 0, chars) for s in sections), chars])
                    section, crossing = allocate(*tokens.T, bounds[:-1], rule)
                    n = len(bounds) - 1
                    rows += zip([doc] * n, range(n), [*(s["name"] for s in sections), "rest"],
                                np.bincount(section, minlength=n).tolist(),
                                np.bincount(section, crossing, n).astype(int).tolist())
                types = (pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["doc_id", "section_no", "section", "n_tokens", "n_crossing"])

    return docs.select(F.col("doc_id").cast("long"), "text", "sections").mapInArrow(
        count, "doc_id long, section_no int, section string, n_tokens long, n_crossing long")


def document_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the first sentence, of the rest of the first line, and of the other lines
    of all documents."""
    docs = load(spark, tables_dir, "documents")
    length = F.length("text")
    upto = lambda pattern: F.coalesce(F.nullif(F.regexp_instr("text", F.lit(pattern)), F.lit(0)), length)
    line = upto("\n")
    sections = F.array(F.struct(F.lit("first sentence").alias("name"), F.least(upto("[.!?]"), line).alias("end")),
                       F.struct(F.lit("first line").alias("name"), line.alias("end")))
    return section_tokens(docs.select("doc_id", "text", sections.alias("sections")), tokenizer_file("word_bpe_49k.json"))
