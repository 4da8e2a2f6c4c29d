"""Texts rearranged for fill-in-the-middle training, and their restoration.

A text is cut at two line ends into prefix, middle and suffix; the middle
moves to the end and markers name the parts, so that a model learns to write
what stands between them. Texts of a batch lie behind one another in a single
buffer. Where a part begins, the distance that its bytes move changes; summed
up, these changes give every byte its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import document_text, texts_for_python
from marketlake.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FORMS = ("plain", "psm", "spm")
SEED, CUT_PERCENT, SUFFIX_FIRST_PERCENT = 7, 100, 50
# Bytes moved at a time; their places take eight times as much memory.
SLICE = 1 << 20
LINE_END = ord("\n")


def places(starts: np.ndarray, moves: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Where each of ``size`` bytes goes, slice by slice; bytes from ``starts[i]`` on move by ``moves[i]``.

    ``starts`` ascend from zero; of parts that start together all but the last are empty.
    """
    changes = np.diff(moves, prepend=0)
    for begin in range(0, size, SLICE):
        end = min(begin + SLICE, size)
        first, last = np.searchsorted(starts, [begin, end])
        steps = np.zeros(end - begin, np.int64)
        np.add.at(steps, starts[first:last] - begin, changes[first:last])
        steps[0] += moves[first - 1] if first else 0
        yield slice(begin, end), np.cumsum(steps) + np.arange(begin, end)


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a binary column, and where each text starts; the last start is their end."""
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def _texts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(pa.binary())


def _line_cuts(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of lines of each text, and the ends of as many lines as the smaller and the larger draw say."""
    starts, ends = bounds[:-1], bounds[1:]
    breaks = np.flatnonzero(data == LINE_END)
    first, last = np.searchsorted(breaks, starts), np.searchsorted(breaks, ends)
    unfinished = (ends > starts) & ((first == last) | (np.append(breaks, -1)[last - 1] != ends - 1))
    lines = last - first + unfinished
    taken = np.sort(draws % (lines + 1), axis=0)
    # The extra entry only keeps the places of texts without line breaks valid.
    line_ends = np.append(breaks + 1, 0)
    cuts = [np.where(k == 0, starts, np.where(k > last - first, ends, line_ends[np.minimum(first + k, last) - 1]))
            for k in taken]
    return lines, *cuts


def _characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[int]:
    return [int(np.count_nonzero((data[a:b] & 0xC0) != 0x80)) for a, b in zip(starts, ends)]


def rearrange(docs: DataFrame, seed: int = SEED, cut_percent: int = CUT_PERCENT,
              suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Move the middle of every whole text of ``docs`` (``doc_id``, ``text``) behind its suffix.

    Returns ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. ``cut_percent`` of the texts are cut; of
    these, ``suffix_first_percent`` have form ``spm`` (suffix, prefix, middle),
    the others ``psm``. Cuts and forms follow from ``seed`` and the id alone, so
    reruns agree. Texts that are null, empty or hold a marker stay ``plain``: as
    they are, without part lengths. Equal rows get equal outputs, rows without
    an id share one draw, and an empty table gives no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(marker))
    form = F.when((F.col("text") == "") | marked | (draws[2] % 100 >= cut_percent), 0).when(
        draws[3] % 100 < suffix_first_percent, 2).otherwise(1)
    heads = np.frombuffer((PREFIX + SUFFIX + MIDDLE).encode(), np.uint8)
    width = len(PREFIX)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, bounds = _joined(batch.column(4))
            draw, forms = np.stack([batch.column(i).to_numpy() for i in (1, 2)]), batch.column(3).to_numpy()
            lines, one, two = _line_cuts(data, bounds, draw)
            cut, starts, ends = forms > 0, bounds[:-1], bounds[1:]
            one, two = np.where(cut, one, ends), np.where(cut, two, ends)
            out_bounds = bounds + np.append(0, np.cumsum(cut * len(heads)))
            prefix, middle, suffix = one - starts, two - one, ends - two
            suffix_first = forms == 2
            at = out_bounds[:-1] + np.where(cut, width, 0)
            to_prefix = at + np.where(suffix_first, suffix + width, 0)
            to_suffix = at + np.where(suffix_first, 0, prefix + width)
            to_middle = at + prefix + suffix + 2 * width
            out = np.empty(out_bounds[-1], np.uint8)
            parts = np.stack([starts, one, two], axis=1).ravel()
            moves = np.stack([to_prefix - starts, to_middle - one, to_suffix - two], axis=1).ravel()
            for part, to in places(parts, moves, len(data)):
                out[to] = data[part]
            for marker, to in enumerate((to_prefix, to_suffix, to_middle)):
                out[to[cut, None] - width + np.arange(width)] = heads[marker * width:(marker + 1) * width]
            names = pa.array(np.array(FORMS, object)[forms], pa.string())
            sizes = [pa.array(_characters(data, a, b), pa.int64(), mask=~cut) for a, b in ((starts, one), (one, two))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lines), names, *sizes, _texts(out, out_bounds).cast(pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    texts = docs.select(F.col("doc_id").cast("long"), document_text().alias("text")).withColumn("digest", digest)
    return texts_for_python(texts, "doc_id", draws[0], draws[1], form.cast("long"), F.col("text").cast("binary")).mapInArrow(
        move, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def _parts(text: bytes, form: str) -> tuple[tuple[int, int], ...]:
    """Start and end of prefix, middle and suffix in a rearranged text, found by its markers."""
    if form == FORMS[0]:
        return (0, len(text)), (len(text), len(text)), (len(text), len(text))
    second, width = (SUFFIX if form == "psm" else PREFIX).encode(), len(PREFIX)
    turn = text.index(second, width)
    last = text.index(MIDDLE.encode(), turn + width)
    one, two = (width, turn), (turn + width, last)
    return (one, (last + width, len(text)), two) if form == "psm" else (two, (last + width, len(text)), one)


def restore(moved: DataFrame) -> DataFrame:
    """Add ``restored``, the text before its rearrangement, to rows that have ``form`` and ``output``.

    Nothing but these two columns is used; all others stay as they are. A null
    output is empty.
    """
    kept = [name for name in moved.columns if name != "restored"]
    schema = ", ".join(f"`{name}` {moved.schema[name].dataType.simpleString()}" for name in kept)
    at_form, at_output = kept.index("form"), kept.index("output")

    def move_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, bounds = _joined(batch.column(at_output).fill_null("").cast(pa.binary()))
            spans = np.array([_parts(data[a:b].tobytes(), form) for a, b, form in zip(
                bounds, bounds[1:], batch.column(at_form).to_pylist())])
            sizes = spans[:, :, 1] - spans[:, :, 0]
            ends = np.cumsum(sizes.ravel())
            starts = ends - sizes.ravel()
            out = np.empty(ends[-1], np.uint8)
            for part, source in places(starts, (spans[:, :, 0] + bounds[:-1, None]).ravel() - starts, len(out)):
                out[part] = data[source]
            texts = _texts(out, np.append(0, ends[2::3])).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*kept, "restored"])

    return texts_for_python(moved, *kept).mapInArrow(move_back, f"{schema}, restored string")


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, part lengths and hashes of all documents rearranged, and of the texts restored from them."""
    return restore(rearrange(read_table(spark, data_dir, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias(
            "output_sha256"), F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"))
