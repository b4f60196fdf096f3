"""Quality rules with a character n-gram language model.

A modified Kneser-Ney model per language is counted by Spark over all documents that read like
prose by simple rules. Characters fall into 64 classes, and every n-gram is kept. The models are
cut into parts by the last character but one, which an n-gram shares with all shorter ones and
contexts that its probability asks for; a task holds one part at a time. A document is kept if its perplexity lies within its language's band: junk is
harder to predict than prose, machine-made repetition easier.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.texts import SLICE_BYTES, checkpointed, documents, slices, text_function

ORDER = 5
BITS = 6
#: Longest n-grams in one part of the models, unless a single character before the last has more.
MOST_NGRAMS = 1 << 22
#: N-grams of texts that are looked up together, which bounds the memory for it.
LOOKED_UP = 1 << 16
SYMBOLS = b"#*$%&|<>"
#: Bands in half interquartile ranges of log perplexity, below and above a language's median.
BAND = (8.0, 15.0)
LEAST_SPREAD = 0.01

STATS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField("log_perplexity", T.DoubleType())]
)


def character_classes() -> bytes:
    """Class of each byte, as a translation table: letters apart, other kinds together."""
    table = bytearray(256)
    for byte in range(256):
        char = chr(byte)
        if "a" <= char <= "z":
            table[byte] = 1 + byte - ord("a")
        elif "A" <= char <= "Z":
            table[byte] = 27 + byte % 4
        elif "0" <= char <= "9":
            table[byte] = 31
        elif char in ".,!?'\"-:;()/":
            table[byte] = 32 + ".,!?'\"-:;()/".index(char)
        elif byte >= 192:
            table[byte] = 63
        elif byte >= 128:
            table[byte] = 46 + byte % 16
        elif byte > 32:
            table[byte] = 45 if char == "|" else 44
    return bytes(table)


CLASSES = character_classes()


def ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of the texts, latest character lowest, and each text's length.

    Characters before a text's start are of class 0, as white space is.
    """
    gap = bytes(ORDER - 1)
    classes = np.frombuffer(gap + gap.join(t.translate(CLASSES) + gap for t in texts), np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    codes = classes[: len(classes) - len(gap)].astype(np.uint32)
    for start in range(1, ORDER):
        codes <<= np.uint32(BITS)
        codes |= classes[start : start + len(codes)]
    inside = np.ones(len(codes), bool)
    ends = np.cumsum(lengths + 2 * len(gap)) - 2 * len(gap)
    for k in range(2 * len(gap)):
        inside[(ends + k)[ends + k < len(codes)]] = False
    return codes[inside], lengths


def add_counts(held: tuple[np.ndarray, np.ndarray] | None, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the n-grams of a slice of text to sorted (n-gram, count) arrays."""
    codes = np.sort(codes)
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, int)
    grams, counts = codes[starts], np.diff(np.append(starts, len(codes)))
    if held is None:
        return grams, counts
    both, place = np.unique(np.concatenate([held[0], grams]), return_inverse=True)
    return both, np.bincount(place, np.concatenate([held[1], counts]), len(both)).astype(np.int64)


def reads_like_prose(text: bytes, least_words: int) -> bool:
    """Whether a text may teach the model: enough words and hardly a symbol in them."""
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return 100 * symbols <= len(text) and len(text.split()) >= least_words


def count_ngrams(docs: DataFrame, text: str, lang: str, least_words: int) -> DataFrame:
    """``lang``, ``gram``, ``n``: n-grams of all prose-like texts, summed map-side first."""

    def count(batches):
        held: dict[str | None, tuple[np.ndarray, np.ndarray]] = {}
        for texts, langs in (part for batch in batches for part in slices(batch.columns)):
            by_lang: dict[str | None, list[bytes]] = {}
            for value, name in zip(texts, langs, strict=True):
                if value and reads_like_prose(value, least_words):
                    by_lang.setdefault(name, []).append(value)
            for name, own in by_lang.items():
                held[name] = add_counts(held.get(name), ngrams(own)[0])
        for name, (grams, counts) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(grams), pa.string()), pa.array(grams, pa.int64()), pa.array(counts, pa.int64())],
                names=["lang", "gram", "n"],
            )

    rows = docs.select(F.col(text).cast("binary").alias("text"), F.col(lang).cast("string").alias("lang"))
    counted = rows.mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class Level:
    """One order of a language's model, as arrays sorted by packed n-gram."""

    grams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values in a sorted array, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def discounts(seen: Sequence[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more.

    ``seen`` tells how many n-grams have a count of 1, 2, 3 and 4.
    """
    once, twice, thrice, four = seen
    y = once / (once + 2 * twice) if once and twice else 0.5
    pairs = zip((1, 2, 3), (once, twice, thrice), (twice, thrice, four), strict=True)
    return np.array([0.0, *(min(max(k - (k + 1) * y * b / a if a else k * y, 0.05), k - 0.05) for k, a, b in pairs)])


def log_probability(levels: list[Level], codes: np.ndarray) -> np.ndarray:
    """Log probability of each n-gram's last character after the others, by the given orders."""
    if not levels:
        return np.full(len(codes), -BITS * np.log(2), np.float32)
    level, order = levels[-1], len(levels)
    codes = codes & np.uint32((1 << BITS * order) - 1)
    place, seen = find(level.grams, codes)
    result = level.log_p[place] if len(level.log_p) else np.zeros(len(codes), np.float32)
    missed = np.flatnonzero(~seen)
    if len(missed):
        place, seen = find(level.contexts, codes[missed] >> np.uint32(BITS))
        backoff = np.where(seen, level.log_backoff[place], 0) if len(level.contexts) else 0
        result[missed] = log_probability(levels[:-1], codes[missed]) + backoff
    return result


def train(counts: list[tuple[np.ndarray, np.ndarray]], seen: dict[int, Sequence[int]] | None = None) -> list[Level]:
    """Kneser-Ney levels from sorted n-grams and their counts, order 1 first.

    ``seen`` has for an order what ``discounts`` asks for, where ``counts`` are only a part.
    """
    levels: list[Level] = []
    for order, (grams, n) in enumerate(counts, 1):
        own_seen = [int((n == k).sum()) for k in (1, 2, 3, 4)]
        cut = discounts((seen or {}).get(order, own_seen))[np.minimum(n, 3)]
        contexts, starts = np.unique(grams >> np.uint32(BITS), return_index=True)
        total = np.add.reduceat(n, starts) if len(n) else n
        backoff = np.add.reduceat(cut, starts) / total if len(n) else cut
        own = np.searchsorted(contexts, grams >> np.uint32(BITS))
        p = (n - cut) / total[own] + backoff[own] * np.exp(log_probability(levels, grams))
        levels.append(Level(grams, np.log(p).astype(np.float32), contexts, np.log(backoff).astype(np.float32)))
    return levels


def shorter(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & np.uint32((1 << BITS * order) - 1)


def before_last(grams: np.ndarray) -> np.ndarray:
    """The last character but one, by which n-grams are dealt to parts."""
    return (grams >> np.uint32(BITS)) & np.uint32((1 << BITS) - 1)


@dataclass
class Models:
    """A model per language, null included, in parts that are held one at a time.

    ``part_of`` has for each language the part of each character before the last.
    """

    part_of: dict[str | None, np.ndarray]
    parts: list[Broadcast[dict[str | None, list[Level]]]]

    def part(self, k: int) -> dict[str | None, list[Level]]:
        held = self.parts[k]
        value = held.value
        if len(self.parts) > 1 and held._path:
            del held._value  # or the process would keep every part that it has read
        return value

    def log_probabilities(self, codes: dict[str | None, np.ndarray]) -> dict[str | None, np.ndarray]:
        """Log probability of each n-gram's last character, for the n-grams of each language."""
        result = {name: np.zeros(len(own), np.float32) for name, own in codes.items()}
        part_of = {name: np.zeros(len(own), np.uint16) for name, own in codes.items()}
        for name, own in codes.items():
            for start in range(0, len(own), LOOKED_UP):
                part_of[name][start : start + LOOKED_UP] = self.part_of[name][before_last(own[start : start + LOOKED_UP])]
        for k in np.unique(np.concatenate([np.zeros(0, np.uint16), *map(np.unique, part_of.values())])):
            levels = self.part(k)
            for name, own in codes.items():
                for start in range(0, len(own), LOOKED_UP):
                    here = start + np.flatnonzero(part_of[name][start : start + LOOKED_UP] == k)
                    if len(here):
                        result[name][here] = log_probability(levels[name], own[here])
        return result


def summed_up(counted: DataFrame) -> tuple[dict, dict]:
    """Counts of single characters per language, and how many longer n-grams have a count of 1 to 4.

    Orders below the highest count in how many longer n-grams theirs occur, as Kneser-Ney asks.
    """
    rows = None
    for order in range(ORDER, 0, -1):
        if order < ORDER:
            gram = F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1))
            counted = counted.groupBy("lang", gram.alias("gram")).agg(F.count("*").alias("n"))
        few = counted.where("n <= 4").groupBy("lang", F.col("n").alias("gram")).agg(F.count("*").alias("n"))
        own = (few if order > 1 else counted).select(F.lit(order).alias("order"), "lang", "gram", "n")
        rows = own if rows is None else rows.union(own)
    single: dict[str | None, dict[int, int]] = {}
    seen: dict[str | None, dict[int, list[int]]] = {}
    for order, name, key, n in rows.collect():
        if order == 1:
            single.setdefault(name, {})[key] = n
        else:
            seen.setdefault(name, {k: [0] * 4 for k in range(2, ORDER + 1)})[order][key - 1] = n
    return single, seen


def language_models(docs: DataFrame, text: str, lang: str, least_words: int) -> Models:
    """A model per value of ``lang``, null included, of all its n-grams."""
    counted = checkpointed(count_ngrams(docs, text, lang, least_words))
    single, seen = summed_up(counted)
    before = F.shiftright("gram", BITS).bitwiseAND(F.lit((1 << BITS) - 1))
    sizes = {(r.lang, r.before): r["count"] for r in counted.groupBy("lang", before.alias("before")).count().collect()}
    part_of = {name: np.zeros(1 << BITS, np.uint16) for name in single}
    part = size = 0
    for name, parts in part_of.items():
        for char in range(1 << BITS):
            more = sizes.get((name, char), 0)
            if size and size + more > MOST_NGRAMS:
                part, size = part + 1, 0
            parts[char], size = part, size + more
    models = Models(part_of, [])
    for k in range(part + 1 if single else 0):
        within = F.lit(False)
        for name, parts in part_of.items():
            chars = np.flatnonzero(parts == k)
            if len(chars):
                within |= F.col("lang").eqNullSafe(F.lit(name)) & before.between(int(chars[0]), int(chars[-1]))
        held = counted.where(within).select("lang", "gram", "n").toArrow()
        names, grams, n = held["lang"].to_pandas(), held["gram"].to_numpy().astype(np.uint32), held["n"].to_numpy()
        trained = {}
        for name in (name for name, parts in part_of.items() if k in parts):
            own = np.flatnonzero(names == name if name is not None else names.isna())
            own = own[np.argsort(grams[own])]
            counts = [(grams[own], n[own])]
            for order in range(ORDER - 1, 1, -1):
                counts.insert(0, np.unique(shorter(counts[0][0], order), return_counts=True))
            chars = np.array(sorted(single[name]), np.uint32)
            counts.insert(0, (chars, np.array([single[name][c] for c in chars.tolist()])))
            trained[name] = train(counts, seen.get(name))
        models.parts.append(docs.sparkSession.sparkContext.broadcast(trained))
    return models


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of three that occur twice or more in the text."""
    if len(words) < 4:
        return 0
    index = dict(zip(dict.fromkeys(words), range(len(words)), strict=False))
    ids = np.array([index[w] for w in words], np.int64)
    if len(index) == len(words):
        return 0
    pairs = np.unique(ids[:-1] * len(index) + ids[1:], return_inverse=True)[1]
    _, window, n = np.unique(pairs[:-1] * len(index) + ids[2:], return_inverse=True, return_counts=True)
    again = n[window] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def text_stats(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in them, symbols, repeated lines, and words in repeated windows."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def score_documents(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    into: str = "quality",
    least_words: int = 50,
    most_repeated: int = 50,
    band: tuple[float, float] = BAND,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a struct column ``into`` of text statistics, ``log_perplexity`` and verdicts.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated`` percent of
    them in repeated windows of three. ``kept``: not so, and the perplexity lies within the band of
    the document's language. A null text has no words and fails; null is a language of its own.
    A language without a model keeps what passes the base rules. The columns in ``keep``, by
    default all, and repeated rows stay; a column already named ``into`` is replaced. Rows are
    scored once and held in the checkpoint folder while the bands are measured.
    """
    models = language_models(docs, text, lang, least_words)

    def setup():
        def stats(texts: list[bytes | None], langs: list[str | None]) -> pa.Array:
            rows = [text_stats(t or b"") for t in texts]
            perplexity = np.full(len(texts), np.nan)
            rows_of: dict[str | None, list[int]] = {}
            for i, name in enumerate(langs):
                if texts[i] and name in models.part_of:
                    rows_of.setdefault(name, []).append(i)
            found = {name: ngrams([texts[i] for i in own]) for name, own in rows_of.items()}
            p = models.log_probabilities({name: codes for name, (codes, _) in found.items()})
            for name, (_, lengths) in found.items():
                sums = np.add.reduceat(p[name], np.cumsum(lengths) - lengths, dtype=np.float64)
                perplexity[rows_of[name]] = -sums / lengths
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
            return pa.StructArray.from_arrays([*columns, pa.array(perplexity, from_pandas=True)], names=STATS.names)

        return stats

    # Each call reads every part of the models, so only a single part allows for small calls.
    size = SLICE_BYTES if len(models.parts) > 1 else SLICE_BYTES // 8
    kept = [c for c in (docs.columns if keep is None else keep) if c != into]
    measured = checkpointed(
        docs.select(
            F.struct(*kept).alias("row"),
            F.col(lang).cast("string").alias("lang"),
            text_function(STATS, setup, size)(F.col(text), F.col(lang).cast("string")).alias("stats"),
        )
    )
    stats = F.col("stats")
    failed = (stats.n_words < least_words) | (100 * stats.n_repeat_words > most_repeated * stats.n_words)
    quartiles = F.percentile_approx("stats.log_perplexity", F.array(*map(F.lit, (0.25, 0.5, 0.75))), F.lit(10_000))
    bands = measured.where(~failed).groupBy(F.col("lang").alias("of")).agg(quartiles.alias("q"))
    spread = F.greatest((F.col("q")[2] - F.col("q")[0]) / 2, F.lit(LEAST_SPREAD))
    off = (stats.log_perplexity - F.col("q")[1]) / spread
    inside = F.coalesce(off.between(-band[0], band[1]), F.lit(True))
    return measured.join(F.broadcast(bands), F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "row.*",
        F.struct("stats.*", failed.alias("base_failed"), (~failed & inside).alias("kept")).alias(into),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    scored = score_documents(documents(spark, data_dir), keep=["doc_id"]).select("doc_id", "quality.*")
    return scored.select(*[c for c in scored.columns if c != "log_perplexity"], "log_perplexity")
