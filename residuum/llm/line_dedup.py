"""Remove blocks of lines that also appear in an earlier document.

Overlapping documents are detected by shared line hashes. Only lines rare enough to be distinctive
are used, with length as the proxy for rarity; a shorter line is hashed together with the lines that
follow it. Documents sharing a hash are paired only with the earliest of them, so a passage found in
a million documents produces about a million pairs. Each pair is then aligned by patience diff on
its line hashes, which avoids shuffling any text.

A single short line can match by chance, so it is treated as boilerplate only if it appears in many
documents. Document frequencies are counted over the whole corpus, without generating pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from residuum.functions.columns import column
from residuum.llm.arrays import from_list_array, to_struct
from residuum.llm.batches import map_columns, map_texts
from residuum.llm.documents import (
    join_document_results,
    document_key,
    temp_column_name,
    sanitize_text,
)
from residuum.llm.patience import align
from residuum.operators.joins import lookup_join, skew_join
from residuum.sources.scratch import materialize

MIN_BLOCK_CHARS = 20
BOILERPLATE_MIN_DOCS = 10

_LINE_SUMMARY_FIELDS = {
    "numbers": "int",
    "sizes": "int",
    "hashes": "long",
    "rare_hashes": "long",
}


def _hash_line(line: str) -> int:
    return xxh3_64_intdigest(line.encode()) - 2**63


def outline(text: str, min_chars: int) -> tuple[list[int], ...]:
    """Return the line numbers, lengths and hashes of non-blank lines, and the distinct rare hashes.

    A rare hash covers the shortest run from a given line with at least ``min_chars`` characters.
    """
    lines = {
        line_number: stripped
        for line_number, line in enumerate(text.split("\n"))
        if (stripped := line.strip())
    }
    contents = list(lines.values())
    lengths = list(map(len, contents))
    hashes = list(map(_hash_line, contents))
    rare_hashes, end, window_chars = set(), 0, 0
    for start in range(len(contents)):
        while window_chars < min_chars and end < len(contents):
            window_chars = window_chars + lengths[end]
            end = end + 1
        if window_chars >= min_chars:
            rare_hashes.add(
                hashes[start]
                if end == start + 1
                else _hash_line("\n".join(contents[start:end]))
            )
        window_chars -= lengths[start]
    return list(lines), lengths, hashes, list(rare_hashes)


def find_common_lines(
    target: Sequence[int], lengths: Sequence[int], source: Sequence[int], min_chars: int
) -> list[int]:
    """Return the ``target`` indices in matching blocks of at least ``min_chars`` characters.

    A single alignment preserves line order on both sides, so it misses moved blocks. Unmatched
    lines are therefore realigned until none of them appears in ``source``. Reversing ``source``
    after each pass keeps the number of passes low regardless of block order.
    """
    shared_hashes = set(target).intersection(source)
    source_indices = [
        index for index, line in enumerate(source) if line in shared_hashes
    ]
    pending = [index for index, line in enumerate(target) if line in shared_hashes]
    source_lines = [source[index] for index in source_indices]
    duplicate_indices = set()
    while pending:
        matched, aligned_blocks = set(), []
        for a, b in align([target[index] for index in pending], source_lines):
            if pending[a] not in matched:
                block = _expand_matching_block(
                    target, source, pending[a], source_indices[b]
                )
                matched.update(block)
                aligned_blocks.append(block)
        blocks = {tuple(target[block.start : block.stop]) for block in aligned_blocks}
        for block in chain(aligned_blocks, _find_block_occurrences(target, blocks)):
            matched.update(block)
            if sum(lengths[block.start : block.stop]) >= min_chars:
                duplicate_indices.update(block)
        pending = [index for index in pending if index not in matched]
        source_indices, source_lines = source_indices[::-1], source_lines[::-1]
    return sorted(duplicate_indices)


def _expand_matching_block(
    target: Sequence[int], source: Sequence[int], target_index: int, source_index: int
) -> range:
    """Expand an aligned pair to the longest run of matching lines, as a range in ``target``."""
    start = target_index
    end = target_index + 1
    offset = source_index - target_index
    while (
        min(start, start + offset) > 0
        and target[start - 1] == source[start - 1 + offset]
    ):
        start -= 1
    while (
        end < min(len(target), len(source) - offset)
        and target[end] == source[end + offset]
    ):
        end += 1
    return range(start, end)


def _find_block_occurrences(
    lines: Sequence[int], blocks: set[tuple[int, ...]]
) -> Iterator[range]:
    """Yield each block's non-overlapping occurrences in ``lines``. Different blocks may overlap."""
    indices_by_line = defaultdict(list)
    for index, line in enumerate(lines):
        indices_by_line[line].append(index)
    for block in blocks:
        end = 0
        for start in indices_by_line[block[0]]:
            if start >= end and tuple(lines[start : start + len(block)]) == block:
                end = start + len(block)
                yield range(start, end)


def _to_python_lists(lists: pa.Array) -> list[list[int]]:
    values, offsets = from_list_array(lists)
    flat = values.tolist()
    return [flat[start:end] for start, end in pairwise(offsets.tolist())]


def _build_line_summaries(
    docs: DataFrame, key: Column, text: str, min_chars: int
) -> DataFrame:
    def summarize_batch(texts: pa.Array) -> pa.StructArray:
        field_values = zip(
            *(outline(text, min_chars) for text in texts.to_numpy(zero_copy_only=False))
        )
        arrow_types = {"int": pa.list_(pa.int32()), "long": pa.list_(pa.int64())}
        fields = zip(_LINE_SUMMARY_FIELDS.items(), field_values)
        return to_struct(
            **{
                name: pa.array(values, arrow_types[dtype])
                for (name, dtype), values in fields
            }
        )

    schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _LINE_SUMMARY_FIELDS.items()
    )
    summary = map_texts(summarize_batch, sanitize_text(text), schema).alias("outline")
    summaries = docs.select(key.alias("document"), summary).select(
        "document", "outline.*"
    )
    return materialize(summaries.withColumn("row", F.monotonically_increasing_id()))


def _find_candidate_pairs(summaries: DataFrame) -> DataFrame:
    """Pair each ``row`` with the earlier ``source`` rows in which its rare hashes first appear."""
    postings = summaries.select(
        "row", "document", F.explode("rare_hashes").alias("hash")
    )
    hash_stats = postings.groupBy("hash").agg(
        F.min(F.struct("document", "row")).alias("first"), F.count("*").alias("holders")
    )
    shared_hashes = materialize(hash_stats.where("holders > 1").select("hash", "first"))
    duplicates = lookup_join(postings, shared_hashes, "hash", "inner").where(
        "document > first.document"
    )
    return materialize(
        duplicates.select("row", F.col("first.row").alias("source")).distinct()
    )


def _find_short_boilerplate(
    summaries: DataFrame, min_chars: int, min_docs: int
) -> DataFrame:
    """Return the ``document`` and ``line`` of frequent short lines outside their first document."""
    lines = summaries.select(
        "document", F.inline(F.arrays_zip("numbers", "sizes", "hashes"))
    )
    short_lines = lines.toDF("document", "line", "size", "hash").where(
        F.col("size") < min_chars
    )
    docs_by_hash = short_lines.select("hash", "document").distinct().groupBy("hash")
    hash_stats = docs_by_hash.agg(
        F.min("document").alias("first"), F.count("*").alias("holders")
    )
    frequent_hashes = materialize(
        hash_stats.where(F.col("holders") >= min_docs).select("hash", "first")
    )
    duplicates = lookup_join(short_lines, frequent_hashes, "hash", "inner").where(
        "document > first"
    )
    return duplicates.select("document", "line")


def find_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_chars: int = MIN_BLOCK_CHARS,
    min_docs: int = BOILERPLATE_MIN_DOCS,
) -> DataFrame:
    """Return each affected ``document`` key with the zero-based numbers of ``lines`` to remove."""
    if min_chars < 1:
        raise ValueError("min_chars must be positive")

    def align_pairs(*lists: pa.Array) -> pa.Array:
        results = []
        for line_numbers, lengths, target, source in zip(*map(_to_python_lists, lists)):
            indices = find_common_lines(target, lengths, source, min_chars)
            blank_ranges = (
                range(line_numbers[a] + 1, line_numbers[b])
                for a, b in pairwise(indices)
                if b == a + 1
            )
            results.append(
                [line_numbers[index] for index in indices]
                + [n for gap in blank_ranges for n in gap]
            )
        return pa.array(results, pa.list_(pa.int32()))

    summaries = _build_line_summaries(
        docs, document_key(id_column, text), text, min_chars
    )
    sources = summaries.select(
        F.col("row").alias("source"), F.col("hashes").alias("source_hashes")
    )
    # Join the source hashes last to avoid reshuffling those of heavily duplicated documents.
    pairs = materialize(
        _find_candidate_pairs(summaries).join(summaries.drop("rare_hashes"), "row")
    )
    pairs = skew_join(pairs, sources, "source", right_is_even=True)
    lines = map_columns(
        align_pairs, ["numbers", "sizes", "hashes", "source_hashes"], "array<int>"
    )
    lines_to_remove = pairs.select(
        "document", F.explode_outer(lines).alias("line")
    ).dropna(subset="line")
    lines_to_remove = lines_to_remove.union(
        _find_short_boilerplate(summaries, min_chars, min_docs)
    )
    return materialize(
        lines_to_remove.groupBy("document").agg(F.collect_set("line").alias("lines"))
    )


def remove_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_chars: int = MIN_BLOCK_CHARS,
    report: str | None = "lines_removed",
    min_docs: int = BOILERPLATE_MIN_DOCS,
) -> DataFrame:
    """Remove blocks of lines that also appear in a document with a smaller ID.

    A block must have at least ``min_chars`` characters. A shorter line also qualifies if it appears
    in at least ``min_docs`` documents.

    Comparison ignores leading and trailing whitespace and skips blank lines. Blank lines are only
    removed from between two removed lines. The first occurrence of every line is kept.

    All rows are returned. If ``report`` is set, the number of removed lines is written to that
    column, overwriting it if it exists. A text can end up empty. Null and empty texts are left
    unchanged, and long texts are aligned without truncation. Null IDs sort last, and ties on ID are
    broken by text hash. Duplicate rows count as one document: they get the same result and are not
    deduplicated against each other. Empty input gives an empty result.
    """
    result_column = temp_column_name()
    repeated_lines = find_repeated_lines(docs, id_column, text, min_chars, min_docs)
    joined = join_document_results(
        docs, document_key(id_column, text), repeated_lines, result_column
    )
    lines_to_remove = F.col(result_column)["lines"]

    def remove_lines(lines: Column) -> Column:
        lines_to_keep = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), lines_to_remove
        )
        return F.array_join(
            F.transform(lines_to_keep, lambda line_number: lines[line_number]), "\n"
        )

    deduplicated_text = F.transform(
        F.array(F.split(sanitize_text(text), "\n")), remove_lines
    )[0]
    updates = {
        text: F.when(lines_to_remove.isNull(), column(text)).otherwise(
            deduplicated_text
        )
    }
    if report:
        updates[report] = F.coalesce(F.array_size(lines_to_remove), F.lit(0))
    return joined.withColumns(updates).drop(result_column)
