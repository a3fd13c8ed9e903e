"""Language identification by a linear-chain conditional random field over words.

Every word gets scores for each language from its beginnings and endings, its letter trigrams,
the word itself and a lexicon; learned transitions say how often writers switch language. The
forward-backward algorithm turns both into a probability per word, so text that changes
language half-way is labelled word by word. A document's language is the one with most of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.llm.textscan import mix64, returning_memory, slices, text_bytes, word_hashes, word_spans
from kassa.sources.tables import table_path

#: Everything but letters separates words here; bytes of letters beyond ASCII are all 128 or above.
_NO_LETTER = np.ones(256, np.bool_)
_NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

BUCKETS = 1 << 17
CHAIN = 64
#: Labelled documents of each language that a model is fitted to, the same ones in every run.
SAMPLE_DOCUMENTS = 300
UNDETERMINED = "und"


class WordTagger:
    """The random field: ``weights`` by feature and language, ``moves`` from language to language."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        n = len(languages)
        self.weights = np.zeros((BUCKETS + n, n), np.float32)
        self.moves = np.zeros((n, n), np.float32)
        self.lexicon, self.lexicon_language = np.empty(0, np.uint64), np.empty(0, np.int64)

    def features(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers of the words one after another, and where each word's begin."""
        length, n = ends - starts, len(starts)
        fixed = [words]
        for k in (1, 2, 3):
            fixed.append(word_hashes(data, starts, np.minimum(starts + k, ends), seed=2 * k))
            fixed.append(word_hashes(data, np.maximum(ends - k, starts), ends, seed=2 * k + 1))
        grams = np.maximum(length - 2, 0)
        count = grams + len(fixed) + 1
        begin = np.cumsum(count) - count
        out = np.empty(int(count.sum()), np.int64)
        for k, hashes in enumerate(fixed):
            out[begin + k] = hashes % np.uint64(BUCKETS)
        out[begin + len(fixed)] = self._known(words)
        at = np.repeat(starts - (np.cumsum(grams) - grams), grams) + np.arange(int(grams.sum()))
        three = data[at].astype(np.uint64) | data[at + 1].astype(np.uint64) << np.uint64(8) | data[at + 2].astype(np.uint64) << np.uint64(16)
        place = np.repeat(begin + len(fixed) + 1 - (np.cumsum(grams) - grams), grams) + np.arange(len(at))
        out[place] = mix64(three + np.uint64(1 << 40)) % np.uint64(BUCKETS)
        return out, begin

    def _known(self, words: np.ndarray) -> np.ndarray:
        """The lexicon's feature for each word; for one it doesn't have, the word's own feature again."""
        own = (words % np.uint64(BUCKETS)).astype(np.int64)
        if not len(self.lexicon):
            return own
        where = np.minimum(np.searchsorted(self.lexicon, words), len(self.lexicon) - 1)
        return np.where(self.lexicon[where] == words, BUCKETS + self.lexicon_language[where], own)

    def scores(self, features: np.ndarray, begin: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.weights[features], begin) if len(begin) else np.empty((0, len(self.languages)), np.float32)

    def passes(self, scores: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Forward and backward messages of all chains at once (chain, word, language), with the factors they come from."""
        seen, move = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(self.moves)
        ahead, back = np.empty_like(seen), np.ones_like(seen)
        ahead[:, 0] = seen[:, 0] / seen[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, seen.shape[1]):
            now = (ahead[:, t - 1] @ move) * seen[:, t]
            ahead[:, t] = now / now.sum(axis=1, keepdims=True)
        for t in range(seen.shape[1] - 2, -1, -1):
            now = (seen[:, t + 1] * back[:, t + 1]) @ move.T
            back[:, t] = np.where(valid[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1)
        return seen, move, ahead, back

    def chances(self, scores: np.ndarray, valid: np.ndarray) -> np.ndarray:
        _, _, ahead, back = self.passes(scores, valid)
        both = ahead * back
        return both / both.sum(axis=2, keepdims=True)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text the share of its words in each language; NaN without words."""
        data, offsets = text_bytes(texts)
        data = _LOWER[data]
        starts, ends, first = word_spans(data, offsets, _NO_LETTER)
        words = word_hashes(data, starts, ends)
        _, one, of = np.unique(words, return_index=True, return_inverse=True)
        scores = self.scores(*self.features(data, starts[one], ends[one], words[one]))
        # Chains of up to CHAIN words that don't cross texts.
        size = np.diff(first)
        chains = -(-size // CHAIN)
        text = np.repeat(np.arange(len(size)), chains)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(chains) - chains, chains)
        at = (first[:-1][text] + nth * CHAIN)[:, None] + np.arange(CHAIN)
        valid = at < first[1:][text][:, None]
        total = np.zeros((len(size), len(self.languages)))
        if len(text):
            chance = self.chances(scores[of[np.minimum(at, len(words) - 1)]], valid) * valid[:, :, None]
            np.add.at(total, text, chance.sum(axis=1))
        with np.errstate(invalid="ignore"):
            return total / size[:, None]


def fit(texts: pa.Array, languages: list[str], steps: int = 60, rate: float = 0.15, decay: float = 1e-4, run: int = 16) -> WordTagger:
    """Fit a tagger to whole labelled texts by maximum likelihood.

    Runs of ``run`` words of shuffled documents are chained together, so that the model sees
    changes of language and learns transitions that aren't certain.
    """
    model = WordTagger(sorted(set(languages)))
    n = len(model.languages)
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    starts, ends, first = word_spans(data, offsets, _NO_LETTER)
    if n < 2 or len(starts) < CHAIN:
        return model
    label = np.repeat(np.searchsorted(model.languages, languages), np.diff(first))
    words = word_hashes(data, starts, ends)
    distinct, one, of, count = np.unique(words, return_index=True, return_inverse=True, return_counts=True)
    by_language = np.bincount(of * n + label, minlength=len(distinct) * n).reshape(-1, n)
    common = (count >= 3) & (by_language.max(axis=1) >= 0.8 * count)
    model.lexicon, model.lexicon_language = distinct[common], by_language[common].argmax(axis=1)
    features, begin = model.features(data, starts[one], ends[one], distinct)

    order = np.random.default_rng(1).permutation(len(words) // run)
    order = order[: len(order) - len(order) % (CHAIN // run)]
    if not len(order):
        return model
    at = (order[:, None] * run + np.arange(run)).reshape(-1, CHAIN)
    of, label = of[at], label[at]
    valid, truth = np.ones(at.shape, np.bool_), np.eye(n, dtype=np.float32)[label]
    steps_seen = np.zeros((n, n))
    np.add.at(steps_seen, (label[:, :-1], label[:, 1:]), 1)

    by_feature = np.argsort(features, kind="stable")
    owner = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(features))))[by_feature]
    used, edge = np.unique(features[by_feature], return_index=True)
    squares, move_squares = np.full((len(used), n), 1e-8, np.float32), np.full((n, n), 1e-8)
    for _ in range(steps):
        seen, move, ahead, back = model.passes(model.scores(features, begin)[of], valid)
        both = ahead * back
        miss = truth - both / both.sum(axis=2, keepdims=True)
        flat = of.ravel()
        by_word = np.stack([np.bincount(flat, miss[:, :, k].ravel(), len(begin)) for k in range(n)], axis=1).astype(np.float32)
        slope = np.add.reduceat(by_word[owner], edge) / at.size - decay * model.weights[used]
        squares += slope**2
        model.weights[used] += rate * slope / np.sqrt(squares)
        later = seen[:, 1:] * back[:, 1:]
        norm = np.einsum("cti,ij,ctj->ct", ahead[:, :-1], move, later)
        pairs = move * np.einsum("cti,ctj->ij", ahead[:, :-1] / norm[:, :, None], later)
        slope = (steps_seen - pairs) / at.size - decay * model.moves
        move_squares += slope**2
        model.moves += (rate * slope / np.sqrt(move_squares)).astype(np.float32)
    return model


def fit_on_sample(labelled: DataFrame, per_language: int = SAMPLE_DOCUMENTS) -> WordTagger:
    """Fit to the ``per_language`` documents of each language that a hash of their ids puts first; columns name, text, language."""
    names = labelled.select("name", "language", F.xxhash64("name").alias("order")).distinct()
    first = names.withColumn("n", F.row_number().over(Window.partitionBy("language").orderBy("order", "name"))).filter(F.col("n") <= per_language)
    rows = labelled.join(F.broadcast(first.select("name", "language")), ["name", "language"]).orderBy("name").select("text", "language").toArrow()
    return fit(rows["text"].combine_chunks(), rows["language"].to_pylist())


def predict(df: DataFrame, model: WordTagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """name, language and score (the language's share of the words, 0 to 1) of each whole text.

    A text that is null or has no letter is undetermined, with score 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shares = shared.value.shares(part["text"])
                found = part["letters"].to_numpy(zero_copy_only=False) & ~np.isnan(shares).any(axis=1) if shares.shape[1] else np.zeros(len(shares), np.bool_)
                best = np.where(found, np.nan_to_num(shares).argmax(axis=1), -1) if shares.shape[1] else np.full(len(shares), -1)
                languages = [*shared.value.languages, UNDETERMINED]
                score = np.where(found, np.nan_to_num(shares).max(axis=1, initial=0), 0.0).clip(0, 1)
                yield pa.RecordBatch.from_arrays([part["name"], pa.array([languages[k] for k in best.tolist()]), pa.array(score)], ["name", "language", "score"])

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters")
    name_type = df.schema[id_col].dataType.simpleString()
    return df.select(F.col(id_col).alias("name"), F.col(text_col).alias("text"), letters).mapInArrow(run, f"name {name_type}, language string, score double")


def held_out(name) -> F.Column:
    """Whether a document is kept back for judging the model: a quarter of them, by checksum of the id."""
    return F.coalesce(F.crc32(name.cast("string")) % 4 == 2, F.lit(False))


def _fit_on_documents(docs: DataFrame) -> WordTagger:
    known = docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    return fit_on_sample(known.select(F.col("doc_id").alias("name"), "text", F.col("lang").alias("language")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = predict(docs, _fit_on_documents(docs))
    return found.select(F.col("name").alias("doc_id"), held_out(F.col("name")).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def drop_undetermined(df: DataFrame) -> DataFrame:
    """Documents without those that are in no language: null texts and texts without a letter.

    Where ``lang`` is null it becomes the predicted language.
    """
    model = df.sparkSession.sparkContext.broadcast(_fit_on_documents(df))
    at, lang = df.columns.index("text"), df.columns.index("lang")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shares = model.value.shares(part.column(at))
                letters = part.column(part.num_columns - 1).to_numpy(zero_copy_only=False)
                spoken = letters & (np.nan_to_num(shares).sum(axis=1) > 0) if shares.shape[1] else letters
                columns = part.columns[:-1]
                if shares.shape[1]:
                    best = pa.array([model.value.languages[k] for k in np.nan_to_num(shares).argmax(axis=1).tolist()], columns[lang].type)
                    columns[lang] = pc.coalesce(columns[lang], best)
                yield pa.RecordBatch.from_arrays(columns, part.schema.names[:-1]).filter(pa.array(spoken))

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return df.select("*", letters.alias("_letters")).mapInArrow(returning_memory(keep), df.schema)
