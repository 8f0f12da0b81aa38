"""Tags toxic spans with a conditional random field (CRF) and scores documents by those spans.

`fit_tagger` trains on texts with word-level labels, and `score_toxicity` applies the model to a
corpus without a shuffle. If only document-level labels are available, `label_words` derives
word-level labels from them first.

Words are lowercased runs of ASCII letters, digits and non-ASCII characters.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landonce.cluster.scratch import materialize
from landonce.llm.batches import to_list_array, map_text_batches, concat_ranges
from landonce.llm.corpus import (
    doc_id_from_key,
    select_keyed_texts,
    repartition_small_corpus,
)
from landonce.llm.crf import LinearChainCRF, fit_crf
from landonce.llm.hash_filter import broadcast_bloom_filter, probe_bloom_filter
from landonce.llm.words import LOWER_ALNUM_TRANSLATION, TokenizedTexts, mix64, read_lane
from landonce.operators.joins import join_salted

# Features are hashed into this many weights, giving a 16 MiB model.
_N_FEATURES = 2**22

# Prefixes of these byte lengths approximate stems and generalize to unseen inflections.
_STEM_BYTES = (4, 5, 6)

_SEQUENCE_WORDS = 16
_HARD_NEGATIVES_PER_WORD = 16
_SEQUENCES_SCHEMA = "text string, tags array<boolean>"


def label_words(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    max_cues: int = 10_000,
    min_precision: float = 0.9,
    max_p_value: float = 1e-4,
) -> DataFrame:
    """Derive `text` and `toxic_words` from document-level `labels` (`doc_id`, `toxic` 0 or 1).

    A cue is a word or stem with at least `min_precision` of its occurrences in toxic documents. It
    must appear in enough of them that a neutral word would do so with probability at most
    `max_p_value`. It also needs that many distinct contexts, so that words from a heavily
    duplicated document do not look toxic. A second pass looks for rarer cues in toxic documents
    that have none yet. Words matching a cue are labelled in toxic documents, and toxic documents
    with no match are dropped.

    Samples the `max_documents` labelled ids with the lowest hashes and keeps the top `max_cues`
    cues per pass. Null ids and labels are ignored. An id with conflicting labels is treated as
    toxic.
    """
    sampled_labels = (
        labels.select("doc_id", (F.col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    labelled = materialize(repartition_small_corpus(labelled.select("text", "toxic")))
    occurrences = _find_candidate_cue_occurrences(labelled, min_precision)
    cues = []
    n_toxic, n_clean = labelled.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    for _ in ("all toxic documents", "those without a cue"):
        covered_texts = (
            occurrences.filter(F.col("cue").isin(cues)).select("text_no").distinct()
        )
        n_uncovered = n_toxic - covered_texts.count()
        min_support = max(
            math.log(max_p_value, (n_uncovered + 1) / (n_uncovered + n_clean + 2)), 2
        )
        support = _compute_cue_support(
            occurrences.join(covered_texts, "text_no", "left_anti")
        )
        ranked = support.filter(F.round("support") >= min_support).orderBy(
            F.desc("support"), "cue"
        )
        cues += [row.cue for row in ranked.take(max_cues)]
    schema = "text string, toxic boolean, toxic_words array<int>"
    annotated = map_text_batches(
        labelled, partial(_mark_toxic_words, np.array(cues, np.int64)), schema
    )
    return materialize(
        annotated.filter("size(toxic_words) > 0 OR NOT toxic").drop("toxic")
    )


def fit_tagger(annotated: DataFrame, max_sequences: int = 12_000) -> LinearChainCRF:
    """Fit the CRF on rows of `text` and `toxic_words` (zero-based indices of the toxic words).

    Texts are split into 16-word sequences, and training runs on the driver with at most
    `max_sequences` of them. A third contain a toxic word and a third contain none, both sampled by
    hash. The last third are hard negatives: non-toxic words that an initial model scored highest,
    such as those that share a prefix with an insult.
    """
    annotated, sample_size = annotated.select("text", "toxic_words"), max_sequences // 3

    def sample_sequences(toxic: bool) -> DataFrame:
        texts = annotated.filter("size(toxic_words) > 0") if toxic else annotated
        candidates = map_text_batches(
            texts, _split_into_sequences, _SEQUENCES_SCHEMA
        ).filter(F.array_contains("tags", True) == toxic)
        return (
            candidates.distinct().orderBy(F.xxhash64("text", "tags")).limit(sample_size)
        )

    def fit(sequences: pa.Table) -> LinearChainCRF:
        features = _extract_features(
            _tokenize_words(sequences["text"].combine_chunks())
        )
        return fit_crf(
            *features, pc.list_flatten(sequences["tags"]).to_numpy(), _N_FEATURES
        )

    sequences = sample_sequences(True).union(sample_sequences(False)).toArrow()
    initial_model = annotated.sparkSession.sparkContext.broadcast(tuple(fit(sequences)))
    hard_negatives = (
        map_text_batches(
            annotated,
            partial(_find_hard_negatives, initial_model),
            f"word long, marginal double, {_SEQUENCES_SCHEMA}",
        )
        .groupBy("word", F.pmod(F.xxhash64("text"), F.lit(_HARD_NEGATIVES_PER_WORD)))
        .agg(F.expr("max(struct(marginal, text, tags)) AS worst"))
        .orderBy(F.desc("worst"))
        .limit(sample_size)
        .select("worst.text", "worst.tags")
    )
    return fit(pa.concat_tables([sequences, hard_negatives.toArrow()]))


def score_toxicity(docs: DataFrame, tagger: LinearChainCRF) -> DataFrame:
    """Return `key`, `doc_id`, a `score` from 0 to 1 and the toxic `spans` of each full text.

    A span is a run of words that each have a marginal of at least 0.5. It has zero-based character
    offsets `start` and `end`, and its maximum marginal as `probability`. The score is the
    probability that any span is toxic, or the text's maximum marginal if there are no spans. It
    therefore reaches 0.5 if and only if there is a span, and length alone never raises it. Null
    texts and texts without words score 0.
    """
    parameters = docs.sparkSession.sparkContext.broadcast(tuple(tagger))
    schema = "key binary, score double, spans array<struct<start long, end long, probability double>>"
    scored = map_text_batches(
        repartition_small_corpus(select_keyed_texts(docs)),
        partial(_score_batch, parameters),
        schema,
    )
    return scored.select(
        "key", doc_id_from_key("key").alias("doc_id"), "score", "spans"
    )


def _find_candidate_cue_occurrences(
    labelled: DataFrame, min_precision: float
) -> DataFrame:
    """Return each occurrence in a toxic text of a word or stem that meets `min_precision`."""
    counts = map_text_batches(labelled, _count_cues, "cue long, toxic boolean, n long")
    candidates = materialize(
        counts.groupBy("cue")
        .agg(F.expr("sum(if(toxic, n, 0)) AS n_toxic"), F.sum("n").alias("n"))
        .filter(F.col("n_toxic") >= F.greatest(F.col("n") * min_precision, F.lit(2)))
    )
    toxic_docs = labelled.filter("toxic").withColumn(
        "text_no", F.monotonically_increasing_id()
    )
    extract = partial(
        _extract_cue_occurrences, broadcast_bloom_filter(candidates, "cue")
    )
    occurrences = map_text_batches(
        toxic_docs,
        extract,
        "cue long, context long, text_no long, first_in_text boolean",
    )
    return materialize(join_salted(occurrences, candidates, ["cue"], "n", "left_semi"))


def _compute_cue_support(occurrences: DataFrame) -> DataFrame:
    """Compute each cue's support: min(text count, inverse Simpson index of its contexts)."""
    return (
        occurrences.groupBy("cue", "context")
        .agg(
            F.expr("double(count(*)) AS n"),
            F.expr("count_if(first_in_text) AS n_texts"),
        )
        .groupBy("cue")
        .agg(F.expr("least(sum(n_texts), sum(n) * sum(n) / sum(n * n)) AS support"))
    )


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), LOWER_ALNUM_TRANSLATION)


def _hash_words_and_stems(words: TokenizedTexts) -> np.ndarray:
    """Return word and stem hashes, one column per word. Short words are their own stems."""
    lengths = words.ends - words.starts
    prefixes = read_lane(words.data, words.starts, lengths)
    stems = [mix64((prefixes << (64 - 8 * size)) | size) for size in _STEM_BYTES]
    return np.stack([words.hashes(), *stems])


def _extract_candidate_cues(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their full-length stems, and the word index of each."""
    is_full_length = words.ends - words.starts >= np.array([0, *_STEM_BYTES])[:, None]
    return (
        _hash_words_and_stems(words)[is_full_length].view(np.int64),
        np.nonzero(is_full_length)[1],
    )


def _extract_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's features (unigram, stems, bigram) and whether it has a previous word."""
    has_previous = np.ones(len(words), bool)
    has_previous[words.first[:-1][words.counts > 0]] = False
    hashes = _hash_words_and_stems(words)
    bigrams = mix64(hashes[0] + 3 * np.roll(hashes[0], 1) * has_previous)
    return np.vstack([hashes, bigrams]).view(np.int64) & (_N_FEATURES - 1), has_previous


def _toxic_text_mask(batch: pa.RecordBatch, words: TokenizedTexts) -> np.ndarray:
    return np.repeat(batch["toxic"].to_numpy(zero_copy_only=False), words.counts)


def _count_cues(batch: pa.RecordBatch) -> list:
    words = _tokenize_words(batch["text"])
    cues, word_indices = _extract_candidate_cues(words)
    occurrences = pa.table(
        {"cue": cues, "toxic": _toxic_text_mask(batch, words)[word_indices]}
    )
    counts = occurrences.group_by(["cue", "toxic"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return [counts[name].combine_chunks() for name in ("cue", "toxic", "count_all")]


def _extract_cue_occurrences(suspects: Broadcast, batch: pa.RecordBatch) -> tuple:
    words = _tokenize_words(batch["text"])
    cues, word_indices = _extract_candidate_cues(words)
    matches = probe_bloom_filter(suspects.value, cues)
    cues = cues[matches]
    word_indices = word_indices[matches]
    padded_hashes = np.pad(words.hashes(), 1).view(np.int64)
    contexts = padded_hashes[word_indices] + 3 * padded_hashes[word_indices + 2]
    text_indices = words.owners()[word_indices]
    first_in_text = np.zeros(len(cues), bool)
    first_in_text[np.unique(cues + text_indices, return_index=True)[1]] = True
    return cues, contexts, batch["text_no"].take(text_indices), first_in_text


def _mark_toxic_words(known_cues: np.ndarray, batch: pa.RecordBatch) -> tuple:
    words = _tokenize_words(batch["text"])
    cues, word_indices = _extract_candidate_cues(words)
    in_toxic_text = _toxic_text_mask(batch, words)[word_indices]
    toxic_indices = np.unique(
        word_indices[in_toxic_text][np.isin(cues[in_toxic_text], known_cues)]
    )
    text_indices = words.owners()[toxic_indices]
    toxic_counts = np.bincount(text_indices, minlength=len(batch))
    return (
        batch["text"],
        batch["toxic"],
        to_list_array(toxic_indices - words.first[text_indices], toxic_counts),
    )


def _split_into_sequences(batch: pa.RecordBatch) -> tuple:
    """Split texts into short `text` and `tags` sequences, ignoring out-of-range word indices."""
    words = _tokenize_words(batch["text"])
    toxic_words = batch["toxic_words"]
    word_indices = toxic_words.flatten().fill_null(-1).to_numpy()
    text_indices = np.repeat(
        np.arange(len(batch)), toxic_words.value_lengths().fill_null(0).to_numpy()
    )
    tags = np.zeros(len(words), bool)
    tags[
        (words.first[text_indices] + word_indices)[
            (word_indices >= 0) & (word_indices < words.counts[text_indices])
        ]
    ] = True
    positions = concat_ranges(np.zeros(len(batch), int), words.counts)
    sizes = np.diff(np.flatnonzero(positions % _SEQUENCE_WORDS == 0), append=len(words))
    texts = pc.binary_join(
        to_list_array(words.strings(np.arange(len(words))), sizes), " "
    )
    return texts, to_list_array(tags, sizes)


def _find_hard_negatives(parameters: Broadcast, batch: pa.RecordBatch) -> tuple:
    """Return the non-toxic words with a marginal above 0.05, each with its sequence."""
    texts, tags = _split_into_sequences(batch)
    words = _tokenize_words(texts)
    features, has_previous = _extract_features(words)
    marginals = LinearChainCRF(*parameters.value).marginals(features, has_previous)
    negatives = np.flatnonzero(
        (marginals > 0.05) & ~tags.flatten().to_numpy(zero_copy_only=False)
    )
    sequence_indices = words.owners()[negatives]
    return (
        features[0, negatives],
        marginals[negatives].round(6),
        texts.take(sequence_indices),
        tags.take(sequence_indices),
    )


def _score_batch(parameters: Broadcast, batch: pa.RecordBatch) -> tuple:
    words = _tokenize_words(batch["text"])
    features, has_previous = _extract_features(words)
    marginals = LinearChainCRF(*parameters.value).marginals(features, has_previous)
    scores = np.zeros(len(batch))
    scores[words.counts > 0] = np.maximum.reduceat(
        marginals, np.flatnonzero(~has_previous)
    )

    is_toxic = marginals >= 0.5
    continues_span = is_toxic & np.roll(is_toxic, 1) & has_previous
    first_words = np.flatnonzero(is_toxic & ~continues_span)
    last_words = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    span_probs = np.maximum.reduceat(marginals, first_words)
    text_indices = np.searchsorted(words.first, first_words, "right") - 1
    clean_probs = np.ones(len(batch))
    np.multiply.at(clean_probs, text_indices, 1 - span_probs)

    text_offsets = words.characters_before(words.text_starts[text_indices])
    starts = words.characters_before(words.starts[first_words]) - text_offsets
    ends = words.characters_before(words.ends[last_words]) - text_offsets
    spans = pa.StructArray.from_arrays(
        [starts, ends, span_probs], ["start", "end", "probability"]
    )
    span_counts = np.bincount(text_indices, minlength=len(batch))
    return (
        batch["key"],
        np.maximum(scores, 1 - clean_probs),
        to_list_array(spans, span_counts),
    )
