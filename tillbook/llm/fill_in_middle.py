"""Fill-in-the-middle (FIM) transform: move a text's middle to the end to train infilling (Bavarian et al. 2022).

Split points are reported in code points but applied as byte offsets. Batches are never decoded: a sparse index of
multibyte characters converts between the two, and the segments are zero-copy views of the batch's buffer.
"""

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    conv,
    get,
    lit,
    make_valid_utf8,
    sha2,
    split,
    struct,
    substring,
    transform,
    when,
)

from tillbook.llm.multibyte_index import MultibyteIndex
from tillbook.llm.texts import null_to_empty, slices, utf8

PLAIN, PSM, SPM = "plain", "psm", "spm"

_FIM_SCHEMA = (
    "n_units long, prefix_chars long, middle_chars long, form string, output string"
)
_FIM_COLUMNS = [column.split()[0] for column in _FIM_SCHEMA.split(", ")]


@dataclass(frozen=True)
class FimConfig:
    """Settings for the FIM transform.

    `percent` of the texts are split at `unit` boundaries, and `spm_percent` of those use suffix-prefix-middle order.
    `markers` are the sentinel tokens that precede the prefix, the suffix and the middle.
    """

    unit: Literal["line", "char"] = "line"
    percent: int = 100
    spm_percent: int = 50
    seed: int = 7
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self):
        if self.unit not in ("line", "char"):
            raise ValueError("the unit is 'line' or 'char'")
        first_chars = {marker[:1] for marker in self.markers}
        has_prefix_conflict = sum(
            marker.startswith(other)
            for marker in self.markers
            for other in self.markers
        ) > len(self.markers)
        if has_prefix_conflict or any(
            first_chars & set(marker[1:]) for marker in self.markers
        ):
            raise ValueError(
                "no marker may start with another, or hold a marker's first character further on"
            )


def fill_in_middle(docs: DataFrame, settings: FimConfig = FimConfig()) -> DataFrame:
    """Apply FIM to each whole text, adding `n_units`, `form`, `prefix_chars`, `middle_chars` and `output`.

    Both split points and the form are derived from a hash of the seed and `doc_id`, so results are consistent
    across reruns and duplicate rows; a null id is treated as empty. Equal split points give an empty middle. Texts
    that are null, empty, not sampled or contain a marker stay `plain`, with null lengths. Invalid UTF-8 is replaced
    with U+FFFD. A very long text needs a few times its size in memory. There is no shuffle, and each input row
    produces exactly one output row.
    """
    text = make_valid_utf8(null_to_empty("text"))
    digest = sha2(
        concat(lit(f"{settings.seed}:"), null_to_empty(col("doc_id").cast("string"))),
        256,
    )
    random_ints = [
        conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]
    is_plain = reduce(
        or_,
        map(text.contains, settings.markers),
        (text == "") | (random_ints[2] % 100 >= settings.percent),
    )
    form = (
        when(is_plain, PLAIN)
        .when(random_ints[3] % 100 < settings.spm_percent, SPM)
        .otherwise(PSM)
    )

    def apply_fim(texts: pa.Array, forms: pa.Array, random_pairs: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts, "form": forms, "lots": random_pairs})
        return pa.concat_arrays(
            [_apply_fim_to_batch(chunk, settings) for chunk in slices([batch], 1 << 20)]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call for each use of its result.
    fim_result = arrow_udf(apply_fim, _FIM_SCHEMA).asNondeterministic()(
        text, form, array(*random_ints[:2])
    )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in _FIM_COLUMNS
    ]
    transformed = docs.select(struct("*").alias("doc"), fim_result.alias("cut"))
    return transformed.select(
        *(col("doc")[name].alias(name) for name in passthrough_cols), "cut.*"
    )


def restore_original_text(
    output: Column, form: Column, settings: FimConfig = FimConfig()
) -> Column:
    """Reconstruct the original text from a FIM `output` and its `form`."""
    segments = split(output, "|".join(map(re.escape, settings.markers)))

    def reassemble(parts: Column) -> Column:
        first, second, middle = (get(parts, i) for i in (1, 2, 3))
        return when(form == PSM, concat(first, middle, second)).otherwise(
            concat(second, middle, first)
        )

    return when(form == PLAIN, output).otherwise(
        transform(array(segments), reassemble)[0]
    )


def _apply_fim_to_batch(batch: pa.RecordBatch, settings: FimConfig) -> pa.StructArray:
    data, offsets = utf8(batch["text"])
    index = MultibyteIndex(data)
    char_offsets = index.to_chars(offsets)
    random_pairs = batch["lots"].flatten().to_numpy().reshape(-1, 2)
    if settings.unit == "line":
        line_starts = np.union1d(np.flatnonzero(data == ord("\n")) + 1, offsets)
        n_units, line_splits = _sample_split_points(
            np.searchsorted(line_starts, offsets), random_pairs
        )
        byte_splits = line_starts[line_splits]
        char_splits = index.to_chars(byte_splits)
    else:
        n_units, char_splits = _sample_split_points(char_offsets, random_pairs)
        byte_splits = index.to_bytes(char_splits)

    is_plain = pc.equal(batch["form"], PLAIN)
    lengths = np.diff(np.column_stack([char_offsets[:-1], char_splits])).T
    lengths = [
        pa.array(length, mask=is_plain.to_numpy(zero_copy_only=False))
        for length in lengths
    ]
    fim_texts = _concat_segments(
        data, offsets, byte_splits, pc.equal(batch["form"], SPM), settings.markers
    )
    output = pc.if_else(is_plain, batch["text"].cast(pa.string()), fim_texts)
    return pa.StructArray.from_arrays(
        [pa.array(n_units), *lengths, batch["form"], output], _FIM_COLUMNS
    )


def _sample_split_points(
    unit_offsets: np.ndarray, random_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's unit count and its two split points, as unit offsets from the start of the batch."""
    n_units = np.diff(unit_offsets)
    return n_units, unit_offsets[:-1, None] + np.sort(
        random_pairs % (n_units[:, None] + 1)
    )


def _concat_segments(
    data: np.ndarray,
    offsets: np.ndarray,
    byte_splits: np.ndarray,
    is_spm: pa.Array,
    markers: tuple,
) -> pa.Array:
    bounds = np.append(
        np.column_stack([offsets[:-1], byte_splits]), offsets[-1]
    ).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    prefix, suffix, middle = (
        pc.binary_join_element_wise(marker, segments[i::3], "")
        for marker, i in zip(markers, (0, 2, 1))
    )
    first = pc.if_else(is_spm, suffix, prefix)
    second = pc.if_else(is_spm, prefix, suffix)
    return pc.binary_join_element_wise(first, second, middle, "")
