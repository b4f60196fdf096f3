"""Remove lines that nearly repeat an earlier line anywhere in the corpus.

An exact set-similarity join on the words of lines. Two sets with a Jaccard similarity at or above
the threshold share one of their rarest words, so each line is posted under a short prefix of
its words in order of rarity. Lines that meet there are compared by length, by the place of the
shared word and by a bit set of their words before the words themselves are compared.

Equal lines are one entry from the start. To spare a large group of similar lines from
meeting in pairs, each line is first compared with a few earlier lines that share certain two words:
what matches there is settled and looks no further, though later lines may still match it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.texts import documents, stored

#: The table of word counts that decides rarity has 2 ** SLOT_BITS slots; words in one share its count.
SLOT_BITS = 15
#: Sets of at least this many words are compared by 128 parity bits, shorter ones by 64.
LONG_SET = 60
#: Words of the table of bits that tells which sets are in a pair.
TABLE_WORDS = 1 << 15
#: How many sets back, among those with the same key, a set is compared besides the earliest one.
STEPS_BACK = (1, 2)
OTHER_SPACE = "\t\r\x0b\x0c"


def spaced(text: Column) -> Column:
    """The text with spaces for other white space within lines."""
    has_other = text.contains("\t") | text.contains("\r") | text.contains("\x0b") | text.contains("\x0c")
    return F.when(has_other, F.translate(text, OTHER_SPACE, " " * 4)).otherwise(text)


def lines_of(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc``, ``line``, ``content`` of every line, words apart by single or repeated spaces."""
    return docs.select(F.col(doc_id).alias("doc"), F.posexplode(F.split(spaced(F.col(text)), "\n")).alias("line", "content"))


def slot_of(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - SLOT_BITS).cast("int")


def rarity_table(text: DataFrame) -> Column:
    """Array of a size for each slot of words: the logarithm of how often they occur.

    It decides only the order of words, so sharing a slot costs time but never a match.
    """
    words = text.select(F.explode(F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")).alias("word"))
    counts = words.groupBy(slot_of(F.xxhash64("word")).alias("slot")).count()
    size = F.round(3 * F.log2("count")).cast("int")
    rows = counts.groupBy(F.shiftright("slot", 6).alias("row")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("slot") % 64, size))).alias("sizes")
    )
    listed = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda k: F.coalesce(F.try_element_at("sizes", k), F.lit(0)).cast("string"))
    table = [",".join("0" * 64)] * (1 << SLOT_BITS - 6)
    for row in rows.select("row", F.array_join(listed, ",").alias("listed")).collect():
        table[row.row] = row.listed
    return F.split(F.lit(",".join(table)), ",").cast("array<int>")


def ordered_words(content: Column, rarity: Column) -> Column:
    """32-bit hashes of a line's distinct words, rarest first."""
    low = F.lit((1 << 32) - 1)
    hashed = F.array_distinct(F.transform(F.array_remove(F.split(content, " "), ""), lambda w: F.xxhash64(w)))

    def key(word: Column) -> Column:
        size = F.get(rarity, slot_of(word)).cast("long")
        return F.shiftleft(size, 32).bitwiseOR(word.bitwiseAND(low))

    return F.transform(F.sort_array(F.transform(hashed, key)), lambda k: (k.bitwiseAND(low) - (1 << 31)).cast("int"))


def may_match(threshold: float, first_shared: bool, other: str = "b") -> Column:
    """Filters on two entries ``a`` and ``other`` that meet at a shared word.

    The overlap that the threshold asks for must fit what follows the shared word in either set, and
    no more bits may differ than words do. If the word need not be the first that they share, as
    many more as come before it may be shared too. The bits come first, as they rule out most pairs.
    """
    (n_a, place_a), (n_b, place_b) = unpacked("a"), unpacked(other)
    overlap = F.ceil(threshold / (1 + threshold) * (n_a + n_b) - 1e-9)
    room = F.least(n_a - place_a, n_b - place_b)
    if not first_shared:
        room = room + F.least(place_a, place_b)
    most = n_a + n_b - 2 * overlap
    differ = F.col("a.bits").bitwiseXOR(F.col(f"{other}.bits"))
    upper = F.col("a.upper").bitwiseXOR(F.col(f"{other}.upper"))
    finer = F.bit_count(differ.bitwiseXOR(upper)) + F.bit_count(upper)
    few = F.bit_count(differ) <= (1 - threshold) / (1 + threshold) * (n_a + n_b) + 1e-6
    return few & (room >= overlap) & (F.bit_count(differ) <= most) & ((F.least(n_a, n_b) < LONG_SET) | (finer <= most))


def with_parity(sets: DataFrame) -> DataFrame:
    """Add ``bits`` and ``upper``: each word flips one bit, so two sets differ in no more bits than words.

    ``bits`` has 64 bits for all words. In long sets, where most of these would differ by chance
    no more often than the threshold allows, ``upper`` has those of one half of the words, which
    splits ``bits`` into 128.
    """
    bits = F.expr("aggregate(words, 0L, (bits, w) -> bits ^ shiftleft(1L, w & 63))")
    upper = F.expr("aggregate(words, 0L, (bits, w) -> bits ^ shiftleft(cast((w >> 6) & 1 as bigint), w & 63))")
    return sets.withColumns({"bits": bits, "upper": F.when(F.size("words") >= LONG_SET, upper).otherwise(F.lit(0))})


def bit_table(entries: DataFrame) -> Column:
    """Array of 64-bit words with a bit for each entry, of fixed size however many there are."""
    place, _ = entry_bit(F.col("entry"))
    bit = F.expr("shiftleft(1L, cast(entry & 63 as int))")
    words = entries.groupBy(place.cast("long").alias("id")).agg(F.bit_or(bit).alias("bits"))
    every = entries.sparkSession.range(TABLE_WORDS).join(words, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    in_order = F.sort_array(F.collect_list(F.struct("id", "bits")))
    return every.agg(F.transform(in_order, lambda word: word["bits"])).scalar()


def entry_bit(entry: Column) -> tuple[Column, Column]:
    return F.shiftrightunsigned(entry, 49).cast("int"), entry.bitwiseAND(F.lit(63)).cast("int")


def similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``entry`` of the later one in each pair whose word sets reach the threshold.

    ``known`` and ``other_known`` tell which sets of a pair are known to have an earlier match; a
    pair that could only find that again is left out. Words are fetched for the sets in the table
    of bits only, which holds all that are in a pair.
    """
    pairs = stored(pairs)
    place, bit = entry_bit(F.col("entry"))
    table = bit_table(pairs.select("entry").union(pairs.select("other")))
    words = sets.select("entry", "words", "first").where(F.getbit(F.get(table, place), bit) == 1)
    a, b = words.alias("a"), words.alias("b")
    is_later = F.col("a.first") > F.col("b.first")
    is_new = (is_later & ~F.col("p.known")) | ((F.col("a.first") < F.col("b.first")) & ~F.col("p.other_known"))
    shared = F.size(F.array_intersect("a.words", "b.words"))
    enough = shared >= threshold / (1 + threshold) * (F.size("a.words") + F.size("b.words")) - 1e-9
    held = pairs.alias("p").join(a, F.col("p.entry") == F.col("a.entry"))
    held = held.join(b, (F.col("p.other") == F.col("b.entry")) & is_new & enough)
    return stored(held.select(F.when(is_later, F.col("a.entry")).otherwise(F.col("b.entry")).alias("entry")).distinct())


def prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """The sets with their number of words and their prefix instead of all words."""
    n = F.size("words")
    length = n - F.ceil(threshold * n - 1e-9).cast("int") + 1
    return sets.withColumns({"n": n, "prefix": F.slice("words", 1, length)}).drop("words")


def post(sets: DataFrame) -> DataFrame:
    """A row for each set and each word of its prefix, with what the filters need.

    ``shape`` holds the place of the word and the number of words, to keep the rows small. ``word``
    holds the word and, in its lower half, the one in front of it, 0 for the first one.
    """
    held = sets.select("*", F.posexplode("prefix").alias("place", "word"))
    before = F.when(F.col("place") > 0, F.get("prefix", F.col("place") - 1)).otherwise(0).cast("long")
    word = F.shiftleft(F.col("word").cast("long"), 32).bitwiseOR(before.bitwiseAND(F.lit((1 << 32) - 1)))
    held = held.withColumn("word", word)
    shape = F.shiftleft(F.col("place").cast("long"), 32).bitwiseOR(F.col("n"))
    return held.withColumn("shape", shape).drop("n", "prefix")


def unpacked(side: str) -> tuple[Column, Column]:
    """Number of words and place of the shared word of one side of a pair."""
    shape = F.col(f"{side}.shape")
    low = F.lit((1 << 31) - 1)
    return shape.bitwiseAND(low), F.shiftright(shape, 32).bitwiseAND(low)


def matches_equal_only(threshold: float) -> Column:
    """Whether a set is so small that one more or less word takes it below the threshold."""
    n = F.size("words")
    return n < threshold * (n + 1) - 1e-9


def leader_keys(threshold: float) -> Column:
    """Keys of a set under which it is compared with a few earlier sets.

    Two words each, the lowest or highest by hash: similar sets mostly share them whatever words
    differ, and other sets hardly ever do, however common the words are. A set that only an equal
    one can match has all its words as its key; other sets of one word have none. ``by_hash`` holds the
    words in ascending order.
    """
    by_hash = F.col("by_hash")
    pairs = [(1, 2), (-2, -1), (1, -1), (2, -2)]
    keys = [F.xxhash64(F.try_element_at(by_hash, F.lit(i)), F.try_element_at(by_hash, F.lit(j))) for i, j in pairs]
    return F.when(matches_equal_only(threshold), F.array(F.xxhash64(by_hash))).when(F.size("words") > 1, F.array(*keys))


def near_earlier(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of each set with the earliest one under the same key and with those just before it."""
    keyed = sets.withColumn("by_hash", F.sort_array("words"))
    a = F.struct("entry", F.size("words").cast("long").alias("shape"), "bits", "upper").alias("a")
    keyed = keyed.select("first", a, F.explode(leader_keys(threshold)).alias("key"))
    in_order = Window.partitionBy("key").orderBy("first")
    others = {"leader": F.first("a").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))}
    others |= {f"back_{k}": F.lag("a", k).over(in_order) for k in STEPS_BACK}
    met = keyed.withColumns(others).where(F.col("back_1").isNotNull())
    found = [F.when(may_match(threshold, False, name), F.col(f"{name}.entry")) for name in others]
    met = met.select(F.col("a.entry").alias("entry"), F.explode(F.array(*found)).alias("other"))
    return met.where("entry != other").distinct()


def repeated_entries(sets: DataFrame, threshold: float) -> DataFrame:
    """``entry`` of each set of words that is similar to one with an earlier first line."""
    pair = (F.col("a.entry").alias("entry"), F.col("b.entry").alias("other"))
    known = (F.lit(False).alias("known"), F.lit(False).alias("other_known"))
    settled = similar(near_earlier(sets, threshold).select("*", *known), sets, threshold)
    state = settled.withColumn("settled", F.lit(1))
    marked = sets.where(~matches_equal_only(threshold)).withColumn("doc", F.col("first.doc"))
    marked = prefixes(marked, threshold).drop("first").join(state, "entry", "left")
    # The top bit of ``shape`` marks what is settled; two settled sets needn't be compared.
    mark = F.when(F.col("settled").isNull(), F.lit(0)).otherwise(F.lit(-(1 << 63)))
    posts = post(marked.withColumn("mark", mark).drop("settled")).drop("place")
    posts = posts.withColumn("shape", F.col("shape").bitwiseOR(F.col("mark"))).drop("mark")
    # A pair is of use if its later set has no match yet.
    a_open, b_open = F.col("a.shape") >= 0, F.col("b.shape") >= 0
    a_later, b_later = (F.coalesce(F.col(f"{x}.doc") >= F.col(f"{y}.doc"), F.lit(True)) for x, y in ("ab", "ba"))
    is_open = (a_open & a_later) | (b_open & b_later)
    # Sets that also share the word in front have met there already.
    (_, place_a), (_, place_b) = unpacked("a"), unpacked("b")
    is_first = (F.col("a.word") != F.col("b.word")) | (place_a == 0) | (place_b == 0)
    met = posts.alias("a").join(posts.alias("b"), F.shiftright("a.word", 32) == F.shiftright("b.word", 32))
    met = met.where((F.col("a.entry") < F.col("b.entry")) & may_match(threshold, True) & is_first & is_open)
    known = ((F.col("a.shape") < 0).alias("known"), (F.col("b.shape") < 0).alias("other_known"))
    return settled.union(similar(met.select(*pair, *known).distinct(), sets, threshold)).distinct()


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8
) -> DataFrame:
    """Remove each line similar to an earlier one, by document id and then by place in the text.

    Similarity is that of the sets of words, whatever their size. Blank lines stay, as they only set
    paragraphs apart. Rows, also those left without text, other
    columns and null texts stay as they are; rows with the same id and line are one document and
    don't repeat each other. Null ids come first.
    """
    lines = lines_of(docs, doc_id, text)
    place, entry = F.struct("doc", "line"), F.xxhash64("content").alias("entry")
    words = ordered_words(F.col("content"), rarity_table(docs.select(spaced(F.col(text)).alias("text"))))
    # Equal lines are one entry before anything is compared.
    sets = lines.select("doc", "line", entry, words.alias("words")).groupBy("entry").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.first("words").alias("words")
    )
    sets = sets.where(F.size("words") > 0).withColumn("repeats", F.col("first") != F.col("last")).drop("last")
    sets = stored(with_parity(sets))
    again = repeated_entries(sets.drop("repeats"), threshold).withColumn("again", F.lit(True))
    verdicts = sets.select("entry", "first", "repeats").join(again, "entry", "left").where("again OR repeats")
    gone = lines.select("doc", "line", entry).join(verdicts, "entry").where(
        F.col("again").isNotNull() | (place != F.col("first"))
    )
    by_doc = stored(gone.groupBy(F.col("doc").alias("of")).agg(F.collect_set(F.struct("line", "entry")).alias("gone")))
    held = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc"), F.col(text).alias("content"))
    held = held.join(by_doc, F.col("doc").eqNullSafe(F.col("of")), "left")
    left = F.when(F.col("gone").isNull(), F.col("content")).otherwise(without_lines("content", "gone"))
    return held.select(*[left.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def without_lines(text: str, gone: str) -> Column:
    """The text less the lines in an array of their numbers and entries."""

    def stays(content: Column, line: Column) -> Column:
        return ~F.array_contains(gone, F.struct(line.alias("line"), F.xxhash64(spaced(content)).alias("entry")))

    return F.array_join(F.filter(F.split(text, "\n"), stays), "\n")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier one."""
    return drop_repeated_lines(documents(spark, data_dir)).select("doc_id", "text")
