"""Language of texts that may mix languages, span by span.

A word's script narrows the languages it can be in. Among these, each word is scored by its
character trigrams, and the best labelling of the whole text is found with a penalty for every
switch of language, so a borrowed word doesn't break a span but a passage does.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.texts import documents, text_function

#: First code point of each range of letters, and its script; other letters between are "other".
SCRIPTS = (
    (0x0041, "latin"), (0x0250, "other"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"),
    (0x0A00, "other"), (0x0B80, "tamil"), (0x0C00, "other"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
)
SCRIPT_STARTS = [start for start, _ in SCRIPTS]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
#: Hashed trigrams that the model tells apart, and the cost of a switch in nats.
BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
#: A language is a candidate for a script that holds this share of its letters.
SCRIPT_SHARE = 0.01
BLOCK = 256
UNKNOWN = "und"

SPAN = T.StructType(
    [T.StructField("lang", T.StringType()), T.StructField("first_word", T.IntegerType()), T.StructField("words", T.IntegerType())]
)
FOUND = T.StructType(
    [T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(SPAN))]
)


def vocabulary(texts: list[list[bytes]]) -> tuple[list[str], np.ndarray]:
    """The letters of each distinct word, lower case, and the index of every word of the texts."""
    words = [word for text in texts for word in text]
    index = dict(zip(dict.fromkeys(words), range(len(words)), strict=False))
    return ["".join(filter(str.isalpha, w.decode().lower())) for w in index], np.array([index[w] for w in words], np.int64)


def trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of words between marks, and how many each word has."""
    data = [b"^" + w.encode() + b"$" for w in words]
    lengths = np.array([len(d) for d in data], np.int64)
    codes = np.frombuffer(b"".join(data) + b"  ", np.uint8).astype(np.uint32)
    mixed = (codes[:-2] << np.uint32(16) | codes[1:-1] << np.uint32(8) | codes[2:]) * np.uint32(2654435761)
    inside = np.ones(len(mixed), bool)
    ends = np.cumsum(lengths)
    inside[ends - 1] = inside[ends - 2] = False
    return (mixed >> np.uint32(16))[inside].astype(np.int64), lengths - 2


def script_of(word: str) -> int:
    """Number of the script of a word's first letter; -1 for a word without letters."""
    return SCRIPT_NAMES.index(SCRIPTS[max(0, bisect_right(SCRIPT_STARTS, ord(word[0])) - 1)][1]) if word else -1


@dataclass
class Model:
    """``log_p`` by trigram and language, and ``candidates`` by script and language."""

    langs: list[str]
    log_p: np.ndarray
    candidates: np.ndarray


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Count trigrams and scripts per language over all texts with a language.

    The counts are bounded by the number of languages, not by the corpus. Rows whose text or
    language is null teach nothing.
    """

    def count(batches):
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            by_lang: dict[str, list[list[bytes]]] = {}
            for value, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by_lang.setdefault(name, []).append(value.split())
            for name, texts in by_lang.items():
                words, ids = vocabulary(texts)
                if words:
                    n = np.bincount(ids, minlength=len(words))
                    grams, sizes = trigrams(words)
                    scripts = np.array([script_of(w) for w in words])
                    letters = n * np.array([len(w) for w in words])
                    both = np.concatenate(
                        [
                            np.bincount(grams, np.repeat(n, sizes), BUCKETS),
                            np.bincount(scripts[scripts >= 0], letters[scripts >= 0], len(SCRIPT_NAMES)),
                        ]
                    )
                    held[name] = held.get(name, 0) + both
        for name, counts in held.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([name] * len(at), pa.string()), "slot": at, "n": counts[at].astype(np.int64)}
            )

    rows = docs.select(F.col(text).cast("binary").alias("text"), F.col(lang).cast("string").alias("lang"))
    counted = rows.where("text IS NOT NULL AND lang IS NOT NULL").mapInArrow(count, "lang string, slot long, n long")
    held = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(held.lang.unique())
    counts = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(langs)))
    counts[held.slot, held.lang.map({name: i for i, name in enumerate(langs)})] = held.n
    grams, scripts = counts[:BUCKETS], counts[BUCKETS:]
    log_p = np.log((grams + 0.5) / (grams.sum(0) + 0.5 * BUCKETS))
    return Model(langs, log_p.astype(np.float32), scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1))


def word_scores(words: list[str], model: Model) -> np.ndarray:
    """Log likelihood of each word per language, against the best; 0 where nothing can be told."""
    grams, sizes = trigrams(words)
    starts = np.cumsum(sizes) - sizes
    # A word without letters has no trigram; the row that closes the array stands in for it.
    rows = np.concatenate([model.log_p[grams], np.zeros((1, len(model.langs)), np.float32)])
    scores = np.add.reduceat(rows, starts, axis=0)
    scripts = np.array([script_of(w) for w in words])
    allowed = model.candidates[scripts]
    known = (scripts >= 0) & allowed.any(1)
    scores = np.where(allowed, scores, scores.min(1, keepdims=True) - 4 * SWITCH_PENALTY)
    scores -= scores.max(1, keepdims=True)
    scores[~known | (sizes == 0)] = 0
    return scores


def best_labels(scores: np.ndarray, lengths: Sequence[int], penalty: float) -> np.ndarray:
    """Viterbi labelling of the words of several texts: highest sum of scores less switches.

    Texts are cut into blocks, and all blocks advance together for every language that may hold
    before them. The blocks of a text are then joined in order, and their paths traced back.
    """
    n = scores.shape[1]
    blocks = [
        (start + at, min(BLOCK, length - at), at == 0)
        for start, length in zip(np.cumsum(lengths) - lengths, lengths, strict=True)
        for at in range(0, length, BLOCK)
    ]
    if not blocks:
        return np.zeros(0, np.int64)
    firsts, sizes = np.array([b[0] for b in blocks]), np.array([b[1] for b in blocks])
    steps = int(sizes.max())
    best = np.where(np.eye(n, dtype=bool), 0.0, -np.inf)[None].repeat(len(blocks), 0)
    came = np.zeros((steps, len(blocks), n, n), np.int8 if n < 128 else np.int32)
    languages = np.arange(n)
    for step in range(steps):
        live = step < sizes
        top = best.argmax(2)
        switched = np.take_along_axis(best, top[..., None], 2) - penalty
        stays = best >= switched
        came[step] = np.where(stays, languages, top[..., None])
        gained = np.where(live[:, None], scores[np.minimum(firsts + step, len(scores) - 1)], 0)
        best = np.where(live[:, None, None], np.where(stays, best, switched) + gained[:, None], best)
    before, ends = np.zeros(len(blocks), np.int64), np.zeros(len(blocks), np.int64)
    reached, entry = np.zeros(n), np.zeros((len(blocks), n), np.int64)
    for k, (_, _, first) in enumerate(blocks):
        total = (np.zeros(n) if first else reached)[:, None] + best[k]
        entry[k] = total.argmax(0)
        reached = total.max(0)
        ends[k] = reached.argmax()
    for k in range(len(blocks) - 1, -1, -1):
        if k + 1 < len(blocks) and not blocks[k + 1][2]:
            ends[k] = before[k + 1]
        before[k] = entry[k, ends[k]]
    labels, state, every = np.zeros(len(scores), np.int64), ends.copy(), np.arange(len(blocks))
    for step in range(steps - 1, -1, -1):
        live = step < sizes
        labels[(firsts + step)[live]] = state[live]
        state = np.where(live, came[step, every, before, state], state)
    return labels


def spans_of(labels: np.ndarray, langs: list[str]) -> list[dict]:
    starts = np.flatnonzero(np.diff(labels, prepend=-1))
    ends = np.append(starts[1:], len(labels))
    return [{"lang": langs[labels[a]], "first_word": int(a), "words": int(b - a)} for a, b in zip(starts, ends, strict=True)]


def language(text: Column, model: Model, spark: SparkSession, penalty: float = SWITCH_PENALTY) -> Column:
    """Struct column of a text's main ``lang``, its ``score`` and the ``spans`` of all languages.

    The main language covers most letters; the score is its share of them. Spans count words from
    0 and cover the text. A text that is null or has no letter is ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    def setup():
        model = shared.value

        def find(texts: list[bytes | None]) -> pa.Array:
            split = [(t or b"").split() for t in texts]
            words, ids = vocabulary(split)
            lengths = [len(s) for s in split]
            letters = np.array([len(w) for w in words], np.int64)[ids] if words else np.zeros(0, np.int64)
            usable = bool(words) and bool(model.langs)
            labels = best_labels(word_scores(words, model)[ids], lengths, penalty) if usable else letters
            found, at = [], 0
            for length in lengths:
                own, weight = labels[at : at + length], letters[at : at + length]
                at += length
                if not usable or not weight.sum():
                    found.append({"lang": UNKNOWN, "score": 0.0, "spans": []})
                    continue
                shares = np.bincount(own, weight, len(model.langs)) / weight.sum()
                top = int(shares.argmax())
                found.append({"lang": model.langs[top], "score": float(shares[top]), "spans": spans_of(own, model.langs)})
            return pa.array(found, arrow_found())

        return find

    return text_function(FOUND, setup)(text)


def arrow_found() -> pa.DataType:
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())])
    return pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth, by a checksum of the id, on which accuracy can be measured.
    """
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn(docs.where(~F.coalesce(held_out, F.lit(True))))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model, spark).alias("found"))
    spans = F.transform("found.spans", lambda s: F.concat_ws(":", s["lang"], s["first_word"], s["words"]))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", F.array_join(spans, ",").alias("spans")
    )
