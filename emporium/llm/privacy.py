"""Personal data in texts, and the terms around it that give it away.

E-mail and IP addresses, card and phone numbers are found by pattern. These are the protected
entities. A term can reveal one even when the entity itself is blanked out: a name
that hardly occurs without a certain phone number tells the number. How much it tells is estimated
from the texts in which both occur. Terms that leave too little open are treated like the entity.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from emporium.llm.texts import WORD, checkpointed, documents, text_function

KINDS = ("email", "ip", "card", "phone")
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
WORDS = re.compile(WORD)
PUNCTUATION = ".,;:!?()[]{}\"'"
#: Most slots of the table that tells which terms to look for: 32 megabytes of bits. More terms than that
#: share slots, which costs lookups in vain but changes no result.
MOST_SLOT_BITS = 28
#: Appended to a term for its second slot.
AGAIN = b"+"
#: Different words whose terms a task remembers before it starts anew.
MOST_WORDS = 1 << 19

SPAN = "struct<kind:string,start:int,end:int>"
ARROW_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
ARROW_PLACE = pa.struct([("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
ARROW_HELD = pa.struct([("entities", pa.list_(pa.string())), ("terms", pa.list_(pa.string()))])
ARROW_FOUND = pa.struct([("spans", pa.list_(ARROW_SPAN)), ("places", pa.list_(ARROW_PLACE))])


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right: the longest mailbox before an @ and a domain with a dot after it."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in MAILBOX:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(free, at + 1))
    return found


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by start and then by kind."""
    found = [("email", *span) for span in emails(text)]
    if DIGIT.search(text):
        for m in ADDRESS.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split(".")):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def bare(word: str) -> str:
    return word.strip(PUNCTUATION)


def term_of(word: str) -> str:
    """A word as a term: without punctuation around it, in lower case."""
    return bare(word).lower()


def has_letter(term: str) -> bool:
    return term.isalpha() or any(map(str.isalpha, term))


class Terms(dict):
    """The term of each word, given as UTF-8, or None if it isn't ``wanted``; worked out when the word first occurs."""

    def __init__(self, wanted: Callable[[str], bool]):
        self.wanted = wanted

    def __missing__(self, word: bytes) -> str | None:
        if len(self) >= MOST_WORDS:
            self.clear()
        term = term_of(word.decode())
        self[word] = found = term if self.wanted(term) else None
        return found

    def among(self, text: bytes) -> set[str]:
        """The different wanted terms of a text."""
        found = set(map(self.__getitem__, set(text.split())))
        found.discard(None)
        return found


def term_places(text: str, spans: list[tuple[str, int, int]], terms: Terms) -> list[tuple[str, int, int]]:
    """(term, start, end) of each word that is in ``terms`` and no part of an entity."""
    found, taken = [], iter(sorted((a, b) for _, a, b in spans))
    start, end = next(taken, (len(text), len(text)))
    covered = 0
    for m in WORDS.finditer(text):
        word = m.group()
        term = terms[word.encode()]
        if term is None:
            continue
        a = m.start() + len(word) - len(word.lstrip(PUNCTUATION))
        b = a + len(bare(word))
        while start < b:
            covered = max(covered, end)
            start, end = next(taken, (len(text), len(text)))
        if covered <= a < b:
            found.append((term, a, b))
    return found


def holder_reader() -> Callable[[list[bytes | None]], pa.Array]:
    """Entities and terms of each text that holds an entity, null for the others."""
    terms = Terms(has_letter)

    def read(texts: list[bytes | None]) -> pa.Array:
        held = []
        for value in texts:
            text = (value or b"").decode()
            spans = entities(text)
            names = {f"{kind}:{text[a:b].lower()}" for kind, a, b in spans}
            told = {term for term, _, _ in term_places(text, spans, terms)} if spans else ()
            held.append({"entities": sorted(names), "terms": sorted(told)} if spans else None)
        return pa.array(held, ARROW_HELD)

    return read


def slot_table(terms: DataFrame) -> bytes:
    """A bit for each slot that one of the ``terms`` falls in: two a term, of 32 or more."""
    slots = 1 << min(MOST_SLOT_BITS, max(20, (32 * terms.count()).bit_length()))
    term, slot = F.col("term").cast("binary"), F.col("slot")
    both = F.array(*[F.crc32(t) % slots + 1 for t in (term, F.concat(term, F.lit(AGAIN)))])
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    parts = terms.select(F.explode(both).alias("slot")).groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(bits)
    table = bytearray(slots // 8)
    for row in parts.collect():
        start = (row.part - 1) * len(row.bits)
        table[start : start + len(row.bits)] = row.bits
    return bytes(table)


def in_table(table: bytes) -> Callable[[str], bool]:
    slots = 8 * len(table)

    def marked(code: int) -> bool:
        slot = code % slots
        return bool(table[slot >> 3] >> (slot & 7) & 1)

    def held(term: str) -> bool:
        code = zlib.crc32(term.encode())
        return marked(code) and marked(zlib.crc32(AGAIN, code))

    return held


def frequency_elsewhere(docs: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """``term``, ``elsewhere``: number of texts without any entity that hold it, for all ``terms`` and perhaps others."""
    shared = docs.sparkSession.sparkContext.broadcast(slot_table(terms))

    def count(batches):
        terms = Terms(in_table(shared.value))
        for batch in batches:
            seen: Counter[str] = Counter()
            for value in batch.column(0):
                whole = value.as_py() or b""
                if not entities(whole.decode()):
                    seen.update(terms.among(whole))
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["term", "n"])

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(count, "term string, n long")
    return counted.groupBy("term").agg(F.sum("n").alias("elsewhere"))


def places_of(held: DataFrame, column: str) -> DataFrame:
    return held.select("id", F.explode(column).alias("name"))


def name_classes(held: DataFrame, column: str) -> DataFrame:
    """``name``, ``n`` texts and ``class`` of the names in an array column.

    Names found in exactly the same texts are one class. What occurs in one text only is thus one
    class, and later steps pair classes rather than names.
    """
    marks = (F.bit_xor(F.xxhash64("id")).alias("mark"), F.bit_xor("id").alias("other_mark"))
    names = places_of(held, column).groupBy("name").agg(F.count("*").alias("n"), *marks)
    return names.select("name", "n", F.xxhash64("n", "mark", "other_mark").alias("class"))


def texts_of(names: DataFrame, held: DataFrame, column: str) -> DataFrame:
    """``id``, ``class`` and ``n`` for each text of each class."""
    return places_of(held, column).join(names.groupBy("class", "n").agg(F.min("name").alias("name")), "name").drop("name")


def disclosing_terms(docs: DataFrame, text: str, uncertainty: float) -> DataFrame:
    """``term`` of each that gives an entity away.

    Of ``n`` texts with a term, ``k`` hold the entity as well. The chance that a further one does is
    put at k / (n + 1), which trusts few texts less than many. The term discloses the entity if that leaves at
    most ``uncertainty`` bits open, and if it tells at least as many bits about it. Equal texts with an
    entity count once, as a copy proves nothing more.
    """
    holder = text_function(from_arrow_type(ARROW_HELD), holder_reader)(F.col(text))
    holders = docs.select(F.xxhash64(text).alias("id"), holder.alias("held")).where("held IS NOT NULL")
    held = checkpointed(holders.groupBy("id").agg(F.first("held").alias("held")).select("id", "held.*"))
    terms = checkpointed(name_classes(held, "terms"))
    elsewhere = frequency_elsewhere(docs, text, terms.select(F.col("name").alias("term"))).withColumnRenamed("term", "name")
    terms = terms.join(elsewhere, "name", "left").withColumn("all", F.col("n") + F.coalesce("elsewhere", F.lit(0)))
    # Common words go here, as no entity can be in enough of their texts.
    terms = checkpointed(terms.where(-F.log2(F.col("n") / (F.col("all") + 1)) <= uncertainty))
    entity_names = checkpointed(name_classes(held, "entities"))
    entity_texts = texts_of(entity_names, held, "entities").select("id", F.col("class").alias("entity"), F.col("n").alias("holders"))
    met = texts_of(terms, held, "terms").select("id", "class").join(entity_texts, "id")
    together = met.groupBy("class", "entity", "holders").agg(F.count("*").alias("k"))
    chance = F.col("k") / (F.col("all") + 1)
    told = F.log2(chance * F.lit(float(docs.count())) / F.col("holders"))
    disclosing = terms.join(together, "class").where((-F.log2(chance) <= uncertainty) & (told >= uncertainty))
    return disclosing.select(F.col("name").alias("term")).distinct()


def find_private(
    docs: DataFrame,
    text: str = "text",
    into: str = "private",
    uncertainty: float = 1.0,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add an array column ``into`` of ``kind``, ``start`` and ``end`` of all that is to be sanitised.

    A term that gives an entity away is marked wherever it stands, also in texts without the entity.
    With one bit of ``uncertainty`` that is a term whose texts hold the entity at least as likely as not;
    one seen in a single text, along with an entity, leads straight to it and goes too. With 0.6 bits it
    takes two different texts.
    Offsets count characters, the end is exclusive; spans are sorted by start, then in the order of
    ``KINDS``, terms last. A null text has none. The columns in ``keep``, by default all, and repeated
    rows stay; a column already named ``into`` is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != into]
    telling = checkpointed(disclosing_terms(docs, text, uncertainty))
    shared = docs.sparkSession.sparkContext.broadcast(slot_table(telling))

    def setup() -> Callable[[list[bytes | None]], pa.Array]:
        telling = in_table(shared.value)
        terms = Terms(lambda term: telling(term) and has_letter(term))

        def find(texts: list[bytes | None]) -> pa.Array:
            found = []
            for value in texts:
                whole = (value or b"").decode()
                spans = entities(whole)
                places = term_places(whole, spans, terms) if terms.among(value or b"") else []
                found.append({
                    "spans": [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans],
                    "places": [dict(zip(("term", "start", "end"), p, strict=True)) for p in places],
                })
            return pa.array(found, ARROW_FOUND)

        return find

    find = text_function(from_arrow_type(ARROW_FOUND), setup)
    found = docs.select(F.struct(*kept).alias("row"), find(F.col(text)).alias("found"))
    found = checkpointed(found.withColumn("id", F.monotonically_increasing_id()))
    places = found.select("id", F.explode("found.places").alias("place")).select("id", "place.*")
    span = F.struct(F.lit("term").alias("kind"), "start", "end")
    terms = places.join(telling, "term").groupBy(F.col("id").alias("of")).agg(F.collect_list(span).alias("terms"))
    rank = F.create_map(*[x for k, kind in enumerate((*KINDS, "term")) for x in (F.lit(kind), F.lit(k))])
    spans = F.concat("found.spans", F.coalesce("terms", F.array().cast(f"array<{SPAN}>")))
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], rank[s["kind"]], s["end"], s["kind"].alias("kind"))))
    ordered = F.transform(keyed, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(terms, F.col("id") == F.col("of"), "left").select("row.*", ordered.alias(into))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""

    def blank(texts: list[bytes | None], found: list[list[dict] | None]) -> pa.Array:
        done = []
        for value, spans in zip(texts, found, strict=True):
            if value is None:
                done.append(None)
                continue
            whole, parts, at = value.decode(), [], 0
            for span in spans or ():
                if span["start"] >= at:
                    parts += [whole[at : span["start"]], f"[{span['kind']}]"]
                at = max(at, span["end"])
            done.append("".join([*parts, whole[at:]]))
        return pa.array(done, pa.string())

    return text_function(T.StringType(), lambda: blank)(text, spans)


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of what the patterns find, all spans."""
    spans = F.col("private")
    counts = [F.size(F.filter(spans, of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    patterns = F.filter(spans, lambda s: s["kind"] != "term")
    found = find_private(documents(spark, data_dir), keep=["doc_id"])
    return found.select("doc_id", *counts, F.sha2(listed(patterns), 256).alias("base_sha256"), listed(spans).alias("spans"))
