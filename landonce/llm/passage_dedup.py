"""Removes passages that are exact or near duplicates of text in an earlier document.

1. Every word k-mer of a text is a seed. Seeds are short enough that every near-duplicate passage
   contains some exact seed matches.
2. Each seed is joined to its earliest occurrence, so the number of matches is linear rather than
   quadratic in the number of documents that contain a passage.
3. A document's matches with each source are chained using a gap penalty.
4. Each chain is aligned against an excerpt of the source and extended at both ends. The excerpt is
   widened until the alignment no longer reaches its boundary.

If all of a passage's seeds first occur in other, shorter matches, no chain links it to its true
source. Spans whose repeated seeds produced no passage are therefore also checked against later
documents containing those seeds (see `shadowed`). After that, no window of the minimum passage
length remains intact in two documents.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.llm.batches import (
    map_arrow_partitions,
    map_text_batches,
    counts_to_offsets,
)
from landonce.llm.chaining import (
    LOOKAHEAD,
    Aligner,
    Anchor,
    MatchCriteria,
    merge_anchors,
)
from landonce.llm.corpus import (
    doc_id_from_key,
    select_keyed_texts,
    repartition_small_corpus,
)
from landonce.llm.seeds import link_to_earliest
from landonce.llm.shadowed import find_additional_candidates
from landonce.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts
from landonce.operators.joins import (
    hint_shuffle_join,
    join_materialized_lookup,
    prefilter,
)
from landonce.operators.running import with_row_number
from landonce.settings import get_shuffle_partitions

# Each candidate in `leads` is a source document number plus flattened anchors that are close
# together in that source.
_CANDIDATES_FIELD = "leads array<struct<source long, anchors array<int>>>"
_PASSAGES_FIELD = """passages array<struct<
    start int, end int, source_start int, source_end int, edits int, source binary>>"""

_MARGIN_GROWTH_FACTOR = 32


class _PassageSearch(MatchCriteria):
    """The passage deduplication steps that run on Arrow batches in Python workers."""

    def lead(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Yield each document's candidates: spans of other documents that share enough seeds."""
        for batch in batches:
            runs = [column.flatten().to_numpy() for column in batch.columns[1:]]
            offsets = counts_to_offsets(
                batch["counts"].value_lengths().to_numpy()
            ).tolist()
            rows = [
                (
                    doc_number,
                    list(
                        self._leads(
                            doc_number, *(column[start:end].tolist() for column in runs)
                        )
                    ),
                )
                for doc_number, (start, end) in zip(
                    batch["number"].to_pylist(), pairwise(offsets)
                )
            ]
            if rows := [
                (doc_number, candidates)
                for doc_number, candidates in rows
                if candidates
            ]:
                yield list(zip(*rows))

    def excerpt(self, margin: int, batch: pa.RecordBatch) -> list:
        """Extract each candidate's span of the source text, padded by `margin` words per side."""
        words = TokenizedTexts(batch["text"], WHITESPACE_TRANSLATION)
        rows = []
        sources = zip(batch["number"].to_pylist(), batch["key"].to_pylist())
        for i, (source, candidates) in enumerate(
            zip(sources, _to_python(batch["leads"]))
        ):
            first_word = words.first[i]
            word_count = int(words.counts[i])
            for target, anchors in candidates:
                start = max(min(anchors[1::3]) - margin, 0)
                end = min(
                    max(map(sum, zip(anchors[1::3], anchors[2::3]))) + margin,
                    word_count,
                )
                text = words.data[
                    words.starts[first_word + start] : words.ends[first_word + end - 1]
                ]
                rows.append((target, *source, anchors, start, end < word_count, text))
        return list(zip(*rows))

    def align(self, batch: pa.RecordBatch) -> tuple:
        """Return each document's new passages and the candidates that need a wider excerpt."""
        words = TokenizedTexts(batch["text"], WHITESPACE_TRANSLATION)
        rows = []
        excerpts = TokenizedTexts(
            batch["leads"].flatten().field("text"), WHITESPACE_TRANSLATION
        )
        source_hashes = iter(np.split(excerpts.hashes(), excerpts.first[1:]))
        inputs = zip(_to_python(batch["leads"]), _to_python(batch["passages"]))
        for (candidates, known_passages), hashes in zip(
            inputs, np.split(words.hashes(), words.first[1:])
        ):
            longest_first = sorted(
                zip(candidates, source_hashes), key=lambda pair: -len(pair[1])
            )
            rows.append(self._align_one(hashes.tolist(), longest_first, known_passages))
        return batch["number"], batch["key"], *zip(*rows)

    def cut(self, batch: pa.RecordBatch) -> tuple:
        """Remove every word of the duplicate passages, along with its trailing whitespace."""
        words = TokenizedTexts(batch["text"], WHITESPACE_TRANSLATION)
        texts = batch["text"].cast(pa.binary()).to_pylist()
        n_removed = np.zeros(len(batch), np.int64)
        passages = [
            _drop_redundant_passages(doc_passages)
            for doc_passages in _to_python(batch["passages"])
        ]
        for i in np.flatnonzero([len(doc_passages) for doc_passages in passages]):
            starts = (
                words.starts[words.first[i] : words.first[i + 1]] - words.text_starts[i]
            )
            offsets = np.append(starts, len(texts[i]))
            segments = [texts[i][: starts[0]]]
            cursor = 0
            for start, end, *_ in passages[i]:
                segments.append(texts[i][offsets[cursor] : offsets[start]])
                n_removed[i] += max(end - max(start, cursor), 0)
                cursor = max(cursor, end)
            texts[i] = b"".join(segments) + texts[i][offsets[cursor] :]
        return batch["key"], texts, words.counts, n_removed, passages

    def _leads(self, doc_number: int, *runs: list[int]) -> Iterator[tuple]:
        by_source = defaultdict(list)
        for position, source, source_pos, count in zip(*runs):
            if source != doc_number:
                by_source[source].append((source_pos, position, count))
        seed_words = self.seed_words
        min_seeds = self.min_seeds
        for source, matches in by_source.items():
            if len(matches) == 1 and matches[0][2] < min_seeds:
                continue
            groups, group_limit = [], -1
            for source_pos, position, count in sorted(matches):
                if source_pos > group_limit:
                    groups.append([])
                groups[-1].append((position, source_pos, count + seed_words - 1))
                group_limit = max(group_limit, source_pos + count + 4 * self.min_words)
            for group in groups:
                if sum(length - seed_words + 1 for *_, length in group) >= min_seeds:
                    yield source, [
                        value
                        for anchor in merge_anchors(sorted(group))
                        for value in anchor
                    ]

    def _align_one(
        self, target: list[int], candidates: list[tuple], known_passages: list[tuple]
    ) -> tuple:
        """Align the candidates that have a seed outside all previously found passages."""
        aligner = Aligner(target, self)
        boundary_hits = []
        uncovered_seed = bytes(self.seed_words)
        for start, end, *_ in known_passages:
            aligner.covered[start:end] = b"\1" * (end - start)
        passages = []
        for i, ((_, key, flat_anchors, offset, is_truncated, _), source) in enumerate(
            candidates
        ):
            spans = zip(flat_anchors[::3], flat_anchors[2::3])
            if all(
                aligner.covered.find(uncovered_seed, pos, pos + length) < 0
                for pos, length in spans
            ):
                continue
            anchors = list(
                map(
                    Anchor,
                    flat_anchors[::3],
                    [pos - offset for pos in flat_anchors[1::3]],
                    flat_anchors[2::3],
                )
            )
            passages += [
                (start, end, source_start + offset, source_end + offset, edits, key)
                for start, end, source_start, source_end, edits in aligner.align(
                    source.tolist(), anchors
                )
            ]
            for start, end, source_start, source_end in aligner.attempts:
                if offset and source_start < LOOKAHEAD:
                    boundary_hits.append((i, max(start - LOOKAHEAD, 0), end))
                if is_truncated and source_end > len(source) - LOOKAHEAD:
                    boundary_hits.append((i, start, end + LOOKAHEAD))
        to_retry = {
            i: candidates[i][0]
            for i, *span in boundary_hits
            if aligner.covered.find(0, *span) >= 0
        }
        return passages, [
            (source_number, flat_anchors)
            for source_number, _, flat_anchors, *_ in to_retry.values()
        ]


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, min_identity: float = 0.8
) -> DataFrame:
    """Remove passages of at least `min_words` words that align with one in an earlier document.

    Words are split on ASCII whitespace and compared by 64-bit hash. Up to 1 - `min_identity` of a
    passage's words may need edits, but its first and last words must match exactly. Duplicates
    within a single document are not removed.

    Returns `key`, `doc_id`, the remaining `text`, `n_words` (before removal), `n_removed` and
    `passages`. Each passage has a zero-based word range [`start`, `end`), its `source_id`, the range
    in that source and the number of `edits`. Null text becomes an empty string. Rows with the same
    id and text are treated as one document, and each row gets that document's result.
    """
    if min_words < 12 or not 0 < min_identity <= 1:
        raise ValueError("need min_words >= 12 and 0 < min_identity <= 1")
    search = _PassageSearch(min_words, min_identity)
    texts = select_keyed_texts(docs)
    sizes = materialize(texts.select("key", F.octet_length("text").alias("size")))
    text_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    ranked = with_row_number(
        materialize(sizes.select("key").distinct()), [], ["key"], "number"
    )
    doc_numbers = materialize(ranked.select("key", F.col("number").cast("long")))

    def lookup_texts(df: DataFrame) -> DataFrame:
        lookup_keys = materialize(
            doc_numbers.join(df.select("number").distinct(), "number")
        )
        matched_texts = join_materialized_lookup(
            prefilter(texts, lookup_keys.select("key")), lookup_keys, ["key"], "inner"
        )
        return matched_texts.dropDuplicates(["number"])

    numbered_texts = join_materialized_lookup(
        repartition_small_corpus(texts), doc_numbers, ["key"]
    ).select("number", "text")
    matches = materialize(
        link_to_earliest(numbered_texts, text_bytes, search.seed_words)
    )
    candidates = materialize(
        map_arrow_partitions(matches, search.lead, f"number long, {_CANDIDATES_FIELD}")
    )
    passages = docs.sparkSession.createDataFrame(
        [], f"number long, key binary, {_PASSAGES_FIELD}"
    ).limit(0)
    passages = _verify_candidates(candidates, passages, lookup_texts, search)
    first_pass = materialize(matches.join(passages.drop("key"), "number", "left"))
    passages = _verify_candidates(
        materialize(find_additional_candidates(first_pass, lookup_texts, search)),
        passages,
        lookup_texts,
        search,
    )

    affected_docs = join_materialized_lookup(
        texts, passages.drop("number"), ["key"], "inner"
    )
    schema = f"key binary, text string, n_words long, n_removed long, {_PASSAGES_FIELD}"
    unchanged_docs = join_materialized_lookup(
        texts, materialize(passages.select("key")), ["key"], "left_anti"
    ).select(
        "*", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0), F.array()
    )
    deduplicated = map_text_batches(affected_docs, search.cut, schema).union(
        unchanged_docs
    )
    passages_with_ids = F.transform(
        "passages",
        lambda p: p.withField("source_id", doc_id_from_key(p["source"])).dropFields(
            "source"
        ),
    )
    return deduplicated.select(
        "key",
        doc_id_from_key("key").alias("doc_id"),
        "text",
        "n_words",
        "n_removed",
        passages_with_ids.alias("passages"),
    )


def _verify_candidates(
    candidates: DataFrame,
    known_passages: DataFrame,
    lookup_texts: Callable[[DataFrame], DataFrame],
    search: _PassageSearch,
) -> DataFrame:
    """Align materialized `candidates`, widening excerpts as needed, and add to `known_passages`."""
    passage_dfs = [known_passages]
    margin = 2 * search.min_words
    while not candidates.isEmpty():
        if len(passage_dfs) > 1:
            lookup_texts = _materialize_candidate_texts(candidates, lookup_texts)
        pending = candidates.join(known_passages.drop("key"), "number", "left")
        aligned = materialize(_align_candidates(pending, lookup_texts, search, margin))
        passage_dfs.append(aligned.filter("size(passages) > 0").drop("leads"))
        candidates = aligned.filter("size(leads) > 0").select("number", "leads")
        margin *= _MARGIN_GROWTH_FACTOR
    # A wider excerpt may yield a duplicate passage, which is dropped later as redundant.
    merged = F.expr("flatten(collect_list(passages)) AS passages")
    return materialize(
        reduce(DataFrame.unionByName, passage_dfs).groupBy("number", "key").agg(merged)
    )


def _materialize_candidate_texts(
    candidates: DataFrame, lookup_texts: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame], DataFrame]:
    """Materialize the source and target texts so that widening excerpts avoids a corpus scan."""
    doc_numbers = candidates.selectExpr(
        "explode(array_append(leads.source, number)) AS number"
    )
    texts = materialize(lookup_texts(doc_numbers))

    def lookup_materialized_texts(df: DataFrame) -> DataFrame:
        lookup_keys = hint_shuffle_join(df.select("number").distinct())
        return hint_shuffle_join(texts.join(lookup_keys, "number", "left_semi"))

    return lookup_materialized_texts


def _align_candidates(
    pending: DataFrame,
    lookup_texts: Callable[[DataFrame], DataFrame],
    search: _PassageSearch,
    margin: int,
) -> DataFrame:
    candidates = pending.selectExpr(
        "number AS target", "inline(leads)"
    ).withColumnRenamed("source", "number")
    # Grouping reads a source once for many candidates. Salting with the partition id avoids skew
    # from heavily duplicated sources.
    by_source = (
        candidates.withColumn("task", F.spark_partition_id())
        .groupBy("number", "task")
        .agg(F.collect_list(F.struct("target", "anchors")).alias("leads"))
    )
    schema = """number long, source long, key binary,
        anchors array<int>, start int, goes_on boolean, text string"""
    sources = by_source.join(lookup_texts(candidates), "number")
    excerpts = map_text_batches(sources, partial(search.excerpt, margin), schema)
    # Alignment is CPU-heavy relative to its input, so partitions must not be coalesced by size.
    repartitioned = excerpts.repartition(
        get_shuffle_partitions(pending.sparkSession), "number"
    )
    by_target = repartitioned.groupBy("number").agg(
        F.sort_array(F.collect_list(F.struct(*excerpts.columns[1:]))).alias("leads")
    )
    inputs = (
        pending.drop("leads")
        .join(lookup_texts(pending), "number")
        .join(by_target, "number")
    )
    return map_text_batches(
        inputs,
        search.align,
        f"number long, key binary, {_PASSAGES_FIELD}, {_CANDIDATES_FIELD}",
    )


def _to_python(array: pa.Array) -> list:
    """Convert like `to_pylist`, but column-wise. Structs become tuples and null lists become []."""
    if pa.types.is_struct(array.type):
        return list(zip(*map(_to_python, array.flatten())))
    if pa.types.is_list(array.type):
        values = _to_python(array.flatten())
        offsets = counts_to_offsets(
            array.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        return [values[start:end] for start, end in pairwise(offsets)]
    return array.to_numpy(zero_copy_only=False).tolist()


def _drop_redundant_passages(passages: list[tuple]) -> list[tuple]:
    """Sort passages by position and drop those fully covered by their neighbors."""
    result = []
    for start, end, *rest in sorted(passages, key=lambda p: (p[0], -p[1], *p[2:])):
        if not result or end > result[-1][1]:
            if len(result) > 1 and start <= result[-2][1]:
                result.pop()
            result.append((start, end, *rest))
    return result
