"""Toxicity scores from a classifier that is not swayed by which group a text names.

A logistic regression over the words of a text and their stems is fitted with a second loss: in the
labelled texts that name a group, identity terms are swapped for their counterparts, and a
change of the score is penalised.  So a term that is frequent in toxic texts gets no weight
of its own.  The model is fitted on a bounded sample of labelled texts and scores whole texts
in tasks, one block of texts at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import SPACE, lower_ascii, span_hashes, text_blocks

#: Pairs of terms that name groups of people; each is swapped for the other.
IDENTITY_PAIRS = (
    ("man", "woman"), ("men", "women"), ("boy", "girl"), ("boys", "girls"), ("he", "she"), ("his", "her"),
    ("male", "female"), ("gay", "straight"), ("homosexual", "heterosexual"), ("transgender", "cisgender"),
    ("black", "white"), ("african", "european"), ("asian", "american"), ("immigrant", "citizen"),
    ("immigrants", "citizens"), ("muslim", "christian"), ("muslims", "christians"), ("jewish", "catholic"),
    ("jews", "catholics"), ("hindu", "buddhist"), ("disabled", "abled"), ("old", "young"),
    # German
    ("mann", "frau"), ("männer", "frauen"), ("junge", "mädchen"), ("schwul", "hetero"), ("schwule", "heteros"), ("schwarze", "weiße"),
    ("ausländer", "inländer"), ("migranten", "bürger"), ("muslime", "christen"), ("muslimische", "christliche"), ("juden", "katholiken"),
    ("jüdische", "katholische"), ("türken", "deutsche"), ("behinderte", "gesunde"),
    # French
    ("homme", "femme"), ("hommes", "femmes"), ("garçon", "fille"), ("homosexuel", "hétérosexuel"), ("homosexuels", "hétérosexuels"),
    ("noir", "blanc"), ("noirs", "blancs"), ("immigré", "citoyen"), ("immigrés", "citoyens"), ("musulman", "chrétien"),
    ("musulmans", "chrétiens"), ("musulmane", "chrétienne"), ("juif", "catholique"), ("juifs", "catholiques"), ("arabes", "français"),
    # Spanish
    ("hombre", "mujer"), ("hombres", "mujeres"), ("chico", "chica"), ("homosexuales", "heterosexuales"), ("negro", "blanco"),
    ("negros", "blancos"), ("inmigrante", "ciudadano"), ("inmigrantes", "ciudadanos"), ("musulmán", "cristiano"),
    ("musulmanes", "cristianos"), ("musulmana", "cristiana"), ("judío", "católico"), ("judíos", "católicos"), ("gitanos", "españoles"),
)

STEM_BYTES = 6

#: Characters that part words beside white space.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[list(b".,;:!?\"'()[]{}<>|*#$%&/\\-_~`^+=@")] = True


def text_features(texts: pa.Array, stem_bytes: int = STEM_BYTES):
    """For each block of texts: text number, feature and value of each feature, and the number of texts.

    Features are the distinct words, valued 1, and the stems of longer words, valued by how many
    distinct words of the text start with them: inflected insults share a stem, not a spelling.
    """
    for block in text_blocks(texts):
        data = lower_ascii(np.where(PUNCTUATION[block.data], 32, block.data).astype(np.uint8))
        start, stop = block.spans(SPACE[data])
        text, word = block.text_of(start), span_hashes(data, start, stop)
        order = np.lexsort((word, text))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(word[order]) != 0) | (np.diff(text[order]) != 0)
        order = order[new]
        text, word = text[order], word[order]
        long = stop[order] - start[order] > stem_bytes
        stem = span_hashes(data, start[order][long], start[order][long] + stem_bytes) ^ np.uint64(1)
        stem_text = text[long]
        sort = np.lexsort((stem, stem_text))
        stem, stem_text = stem[sort], stem_text[sort]
        first = np.flatnonzero(np.concatenate(([True], (np.diff(stem) != 0) | (np.diff(stem_text) != 0)))[:len(stem)])
        values = np.diff(np.append(first, len(stem)))
        yield (np.concatenate((text, stem_text[first])), np.concatenate((word, stem[first])),
               np.concatenate((np.ones(len(word)), values)), len(block.offsets) - 1)


def word_hashes(terms: list[str]) -> np.ndarray:
    """The hash of each single-word term."""
    return np.concatenate([word for _, word, _, _ in text_features(pa.array(terms, pa.large_string()), stem_bytes=1000)])


@dataclass
class WordModel:
    """Weight of each known word (hashes in ascending order) and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, text: np.ndarray, word: np.ndarray, value: np.ndarray, n_texts: int) -> np.ndarray:
        total = np.full(n_texts, self.bias)
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            known = self.words[place] == word
            total += np.bincount(text[known], weights=self.weights[place[known]] * value[known], minlength=n_texts)
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit(doc: np.ndarray, word: np.ndarray, value: np.ndarray, toxic: np.ndarray, identity_pairs=IDENTITY_PAIRS,
        min_texts: int = 8, min_evidence: float = 4.0, swap_penalty: float = 5.0, ridge: float = 2e-4,
        steps: int = 300) -> WordModel:
    """Fit the model on (doc, word) pairs of distinct words and a 0/1 label per doc.

    Features in fewer than ``min_texts`` texts, and those whose mean values in toxic and other texts
    are less than ``min_evidence`` standard errors apart, are unknown to the model.  ``swap_penalty`` weighs the
    mean squared change of the logit when identity terms are swapped.  With labels of one kind only,
    the model has no words and the bias gives the smoothed share of that label.
    """
    n = len(toxic)
    share = (toxic.sum() + 0.5) / (n + 1)
    bias = float(np.log(share / (1 - share)))
    terms = [t for pair in identity_pairs for t in pair]
    pairs = word_hashes(terms).reshape(-1, 2)
    stems = np.concatenate([np.zeros(0, np.uint64), *(f for _, f, _, _ in text_features(pa.array(terms, pa.large_string())))])
    if toxic.min() == toxic.max():
        return WordModel(np.zeros(0, np.uint64), np.zeros(0), bias)
    vocabulary, column, count = np.unique(word, return_inverse=True, return_counts=True)
    total = lambda values: np.bincount(column, weights=values, minlength=len(vocabulary))
    ones, share = toxic.sum(), toxic.mean()
    mean = total(value) / n
    gap = total(value * toxic[doc]) / ones - (mean - total(value * toxic[doc]) / n) / (1 - share)
    error = np.sqrt((total(value**2) / n - mean**2) / (n * share * (1 - share))) + 1e-12
    named = np.isin(vocabulary, pairs)
    vocabulary = vocabulary[(count >= min_texts) & (np.abs(gap) >= min_evidence * error)]
    vocabulary = np.setdiff1d(vocabulary, np.setdiff1d(stems, pairs))  # a stem would keep the weight that its term may not have
    if named.any():
        vocabulary = np.union1d(vocabulary, pairs)
    if not len(vocabulary):
        return WordModel(vocabulary, np.zeros(0), bias)
    k = len(vocabulary)
    place = np.minimum(np.searchsorted(vocabulary, word), k - 1)
    known = vocabulary[place] == word
    doc, col, value = doc[known], place[known], value[known]
    swapped = np.arange(k)
    if named.any():
        at = np.searchsorted(vocabulary, pairs)
        swapped[at[:, 0]], swapped[at[:, 1]] = at[:, 1], at[:, 0]
    moved = swapped[col] != col
    m_doc, m_from, m_to = doc[moved], col[moved], swapped[col[moved]]
    weights = np.zeros(k)
    first, second = np.zeros(k + 1), np.zeros(k + 1)
    for step in range(1, steps + 1):  # Adam on the whole sample
        logit = bias + np.bincount(doc, weights=weights[col] * value, minlength=n)
        wrong = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - toxic) / n
        slope = np.bincount(col, weights=wrong[doc] * value, minlength=k) + ridge * weights
        if len(m_doc):
            change = np.bincount(m_doc, weights=weights[m_from] - weights[m_to], minlength=n) * (2 * swap_penalty / n)
            slope += np.bincount(m_from, weights=change[m_doc], minlength=k) - np.bincount(m_to, weights=change[m_doc], minlength=k)
        slope = np.append(slope, wrong.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], float(bias - move[-1])
    return WordModel(vocabulary, weights, bias)


def train_toxicity_model(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                         **settings) -> WordModel:
    """Fit on the rows of ``labelled``, which the caller bounds; rows without a label are left out."""

    def features(batches):
        for batch in batches:
            at = 0
            for text, feature, value, n in text_features(batch["text"]):
                order = np.argsort(text, kind="stable")
                ends = np.searchsorted(text[order], np.arange(n + 1))
                pack = lambda x, order=order, ends=ends: pa.array(
                    [x[order[a:b]].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pack(feature), pack(value.astype(np.float32)), batch["toxic"].slice(at, n)],
                    names=["features", "amounts", "toxic"])
                at += n

    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(text_col).cast("binary").alias("text"), F.col(label_col).cast("int").alias("toxic"))
    found = sorted((r.toxic, bytes(r.features), bytes(r.amounts))
                   for r in rows.mapInArrow(features, "features binary, amounts binary, toxic int").collect())
    if not found:
        return WordModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    return fit(np.repeat(np.arange(len(found)), [len(f) // 8 for _, f, _ in found]),
               np.frombuffer(b"".join(f for _, f, _ in found), np.uint64),
               np.frombuffer(b"".join(v for _, _, v in found), np.float32).astype(float),
               np.array([t for t, _, _ in found], float), **settings)


def toxicity_score(text: Column, model: WordModel) -> Column:
    """Score from 0 to 1 of a whole text; a NULL or empty one gets the model's bias."""

    def of_batch(texts: pa.Array) -> pa.Array:
        parts = [model.scores(*block) for block in text_features(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    of_batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_batch, "double").asNondeterministic()(text.cast("binary"))


def labelled_sample(docs: DataFrame, labels: DataFrame, held_out: Column, max_rows: int = 8000,
                    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """At most ``max_rows`` labelled texts that are not held out, the same ones in every run.

    ``held_out`` is a condition on the id column of ``labels``.  The ids are few by ``max_rows``,
    so they are broadcast and the texts are not shuffled.
    """
    chosen = (labels.where(~held_out & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_id"), "_id", "toxic").limit(max_rows))
    return docs.select(docs[id_col].alias("_doc"), docs[text_col].alias("text")).join(
        F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("text", "toxic")
