"""Token counts of whole texts; huge texts are encoded in overlapping windows that are spliced again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmpflow.llm.library_encoding import LibraryEncoder, library_encoder
from gmpflow.llm.words import grouped, utf8

#: Characters of a window, and of its first overlap with the next.
WINDOW, OVERLAP = 1 << 15, 256


def _starts(encoder: LibraryEncoder, text: str, at: int, end: int) -> np.ndarray:
    """Where in ``text`` the tokens of one window start."""
    offsets = encoder.tokenizer.encode(text[at:end], add_special_tokens=False).offsets
    return np.array([a for a, _ in offsets], dtype=np.int64) + at


def _stable(text: str, at: int) -> bool:
    """Whether the tokenizer parts the text here whatever else surrounds it: before a single space between words."""
    return text[at] == " " and at > 0 and not text[at - 1].isspace() and at + 1 < len(text) and not text[at + 1].isspace()


def spliced_count(encoder: LibraryEncoder, text: str, window: int = WINDOW, overlap: int = OVERLAP) -> int:
    """The number of tokens of a long text, with only a window of it encoded at a time.

    Each window starts ``overlap`` characters before the last one ends. Where both have a
    token start at a place that is stable in any context, counting changes over from one
    to the next. Without such a place the overlap is widened, at most to the last change;
    the new window then covers all that is not yet counted and replaces the old one.
    """
    counted, begin, end = 0, 0, min(window, len(text))
    tokens = _starts(encoder, text, begin, end)
    while end < len(text):
        width, new_end = overlap, min(len(text), end + max(window, end - begin))
        while True:
            at = max(begin, end - width)
            following = _starts(encoder, text, at, new_end)
            common = np.intersect1d(tokens[tokens > at], following)
            change = begin if at == begin else next((p for p in common.tolist() if _stable(text, p)), None)
            if change is not None:
                break
            width *= 4
        counted += int(np.searchsorted(tokens, change) - np.searchsorted(tokens, begin))
        tokens, begin, end = following, change, new_end
    return counted + len(tokens) - int(np.searchsorted(tokens, begin))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Counts equal those of the ``tokenizers`` library without added special tokens, truncation
    or padding; ``tokenizer`` is the JSON file of a byte-level BPE tokenizer at a path that every
    executor has. ``over_limit`` tells whether a text has more than ``limit`` tokens. Null texts
    count as empty. Rows are independent, so repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        for batch in batches:
            done = 0
            for raw in grouped(utf8(batch.column("text")), 4 << 20):
                texts = [t.decode() for t in raw]
                short = iter(np.diff(encoder.encode([r for r, t in zip(raw, texts) if len(t) <= window])[1]).tolist())
                counts = np.array([next(short) if len(t) <= window else spliced_count(encoder, t, window) for t in texts])
                columns = [pa.array(map(len, raw), pa.int64()), pa.array(counts, pa.int64()), pa.array(counts > limit)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, len(texts)), *columns], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])
                done += len(texts)

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
