"""Fuzzy deduplication of text lines, in DataFrame operations alone.

Lines are compared in lower case, without the white space around them. Equal ones are one line from the start. Each
distinct line draws some of its words by seeded hashes, long words more often, so that alike lines mostly draw the same.
Lines that agree in all draws of one band are candidates. They are linked if they also agree in enough other draws and
their edit similarity is high: that of their letters, or for long lines that of their words. Of each connected group, only
the first occurrence stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crosstally.llm.common import stored, table
from crosstally.llm.groups import connected_groups

#: Share of characters that two lines have in common after the fewest edits.
EDIT_SIMILARITY = 0.8
#: Lines of which one is longer are compared word by word: the cost of comparing letters grows with the square of a length.
LETTERS = 400
#: Bands of three draws each. Two lines that differ in whole words and are just similar enough have 2/3 of the letters of all
#: their words in common. They agree in each draw with that probability, and in all draws of some band with 0.94. Nearly
#: all of those agree in ``AGREEING`` draws in all; most lines that meet by chance agree in fewer.
BANDS = 8
DRAWS = [f"d{k}" for k in range(3 * BANDS)]
AGREEING = 11
#: Lines of a group that a line outside it is compared with before it is compared with all.
MEMBERS_TRIED = 2
#: Rows that are sent to every executor, at most: places of candidate lines, or documents that lose lines. More are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``line_no`` and normalised ``text`` of all lines that have a letter or digit."""
    rows = docs.select(F.col(id_column).alias("id"), F.posexplode(F.split(F.col(text_column).cast("string"), "\n")).alias("line_no", "text"))
    return rows.where(F.col("id").isNotNull() & F.rlike("text", F.lit(r"[\p{L}\p{N}]"))).withColumn("text", F.lower(F.trim("text")))


def _distinct(lines: DataFrame) -> DataFrame:
    """Each different ``line`` (a hash of its text) with a key for each band, and what there is ``about`` it: size and draws.

    A draw is the least hash of a word for one seed, divided by the length of the word, so that a word is drawn about as
    often as it has letters. Words are rows here: the minima then compile to one loop, and equal lines meet in it early.
    """
    texts = lines.select(F.xxhash64("text").alias("line"), F.length("text").alias("size"), "text")
    words = texts.select("line", "size", F.explode(F.split(F.replace("text", F.lit("\t"), F.lit(" ")), " ")).alias("word")).where("word <> ''")
    hashed = words.select("line", "size", F.xxhash64("word").alias("h"), (F.lit(1 << 20) / F.length("word")).cast("long").alias("share"))
    # each hash serves two draws
    seeded = hashed.select("line", "size", "share", *(F.xxhash64("h", F.lit(k)).alias(f"h{k}") for k in range(len(DRAWS) // 2)))
    halves = [half for k in range(len(DRAWS) // 2) for half in (F.shiftrightunsigned(f"h{k}", 33), F.col(f"h{k}").bitwiseAND(0x7FFFFFFF))]
    least = [F.min(F.shiftright(half * F.col("share"), 20).cast("int")).alias(name) for half, name in zip(halves, DRAWS, strict=True)]
    drawn = seeded.groupBy("line").agg(F.max("size").alias("size"), *least)
    keys = F.array(*(F.xxhash64(F.lit(k), *DRAWS[3 * k : 3 * k + 3]) for k in range(BANDS)))
    signs = [_signs(DRAWS[k : k + 6]).alias(f"signs{k // 6}") for k in range(0, len(DRAWS), 6)]
    return drawn.select("line", keys.alias("keys"), F.struct("size", *signs).alias("about"))


def _signs(draws: list[str]) -> Column:
    """The lowest byte of each of six draws, in one number."""
    return reduce(lambda a, b: a.bitwiseOR(b), (F.shiftleft(F.col(d).cast("long").bitwiseAND(255), 8 * k) for k, d in enumerate(draws)))


def _agreeing(one: Column, other: Column) -> Column:
    """How many of six bytes are equal: adding 127 to the low bits of a byte sets its highest bit unless they are 0."""
    low, unlike = F.lit(0x7F7F7F7F7F7F), one.bitwiseXOR(other)
    return 6 - F.bit_count((unlike.bitwiseAND(low) + low).bitwiseOR(unlike).bitwiseAND(F.lit(0x808080808080)))


def _could_be_alike(one: str, other: str) -> Column:
    """Whether enough draws agree, and lengths are near enough: each character more is an edit."""
    sizes = F.col(one)["size"], F.col(other)["size"]
    agreeing = reduce(lambda a, b: a + b, (_agreeing(F.col(one)[f"signs{k}"], F.col(other)[f"signs{k}"]) for k in range(len(DRAWS) // 6)))
    return (F.abs(sizes[0] - sizes[1]) <= (1 - EDIT_SIMILARITY) * F.greatest(*sizes) + 1e-9) & (agreeing >= AGREEING)


def _met(lines: DataFrame) -> DataFrame:
    """``key``, ``line`` and ``lead`` of the lines that share a band with others, and whether line and lead are ``near``."""
    keyed = lines.select("line", F.explode("keys").alias("key"))
    met = keyed.withColumn("lead", F.min("line").over(Window.partitionBy("key"))).where("line <> lead")
    leads = lines.select(F.col("line").alias("lead"), F.col("about").alias("lead_about"))
    found = met.join(lines.select("line", "about"), "line").join(leads, "lead")
    return found.select("key", "line", "lead", "about", _could_be_alike("about", "lead_about").alias("near"))


def _apart(pairs: DataFrame, groups: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` whose ends ``a`` and ``b`` are not known to be of one group, with the ``root`` of each end."""
    for end in (a, b):
        pairs = pairs.join(groups.select(F.col("id").alias(end), F.col("root").alias(f"{end}_root")), end, "left")
        pairs = pairs.withColumn(f"{end}_root", F.coalesce(f"{end}_root", end))
    return pairs.where(F.col(f"{a}_root") != F.col(f"{b}_root"))


def _across(met: DataFrame, groups: DataFrame, every_line: bool) -> DataFrame:
    """Pairs of the lines outside the group of their lead with lines of the same band in other groups that could be like them.

    That is every such line, or else only a few of each group that has several lines in the band.
    """
    outside = _apart(met, groups, "line", "lead").select("key", "line", "about", F.col("line_root").alias("root"))
    others = met.join(outside.select("key").distinct(), "key", "left_semi").select("key", F.col("line").alias("id"), "about")
    others = others.join(groups, "id", "left").select("key", F.coalesce("root", "id").alias("other_root"), F.struct("id", "about").alias("other"))
    if not every_line:
        others = others.where(F.col("other_root") != F.col("other.id"))
        others = others.groupBy("key", "other_root", F.pmod("other.id", F.lit(MEMBERS_TRIED))).agg(F.min("other").alias("other"))
    others = others.select("key", "other_root", F.col("other.id").alias("other"), F.col("other.about").alias("other_about"))
    met_there = outside.join(others, "key").where((F.col("root") != F.col("other_root")) & _could_be_alike("about", "other_about"))
    return met_there.select(F.least("line", "other").alias("a"), F.greatest("line", "other").alias("b")).distinct()


def _comparable(lines: DataFrame) -> DataFrame:
    """``line`` with its ``letters`` and, for lines that may be compared by them, ``words``: one character for each word."""
    size = F.length("text")
    codes = F.transform(F.split("text", r"\s+"), lambda w: F.lpad(F.hex(F.xxhash64(w).bitwiseAND(0x7FFF)), 4, "0"))
    words = F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")
    return lines.select(F.xxhash64("text").alias("line"), F.when(size <= LETTERS, F.col("text")).alias("letters"), F.when(size > EDIT_SIMILARITY * LETTERS - 1, words).alias("words"))


def _alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` that have the edit similarity."""
    one = texts.select(F.col("line").alias("a"), F.struct("letters", "words").alias("one"))
    other = texts.select(F.col("line").alias("b"), F.struct("letters", "words").alias("other"))
    part = F.when(F.col("one.letters").isNull() | F.col("other.letters").isNull(), "words").otherwise("letters")
    chosen = lambda side: F.when(part == "words", F.col(f"{side}.words")).otherwise(F.col(f"{side}.letters"))
    met = pairs.join(one, "a").join(other, "b").select("a", "b", chosen("one").alias("x"), chosen("other").alias("y"))
    most = F.floor((1 - EDIT_SIMILARITY) * F.greatest(F.length("x"), F.length("y")) + 1e-9).cast("int")
    # the cost grows with the edits allowed, and most alike lines need few: allow all only where few don't do
    within = lambda edits: F.call_function("levenshtein", F.col("x"), F.col("y"), edits) >= 0
    return met.where(within(F.least(most, F.lit(8))) | within(most)).select("a", "b")


def _places_of(lines: DataFrame, places: DataFrame) -> DataFrame:
    """``id`` and ``line_no`` of one occurrence of each of ``lines``."""
    return places.join(lines, "line").groupBy("line").agg(F.min(F.struct("id", "line_no")).alias("place")).select("place.*")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after ``links`` have connected some of them."""
    bridges = _apart(links, groups, "a", "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
    joined = stored(connected_groups(bridges), "joined-groups").select(F.col("id").alias("root"), F.col("root").alias("top"))
    new = joined.join(groups.select("root").distinct(), "root", "left_anti").select(F.col("root").alias("id"), F.col("top").alias("root"))
    return groups.join(joined, "root", "left").select("id", F.coalesce("top", "root").alias("root")).unionByName(new)


def _groups(lines: DataFrame, places: DataFrame) -> DataFrame:
    """``id`` and ``root`` of all lines that are connected by alike lines of one band.

    Every line is compared with one lead first, then with its other leads and with a few lines of each larger group in
    its bands, unless they are known to be of its own group. Only lines that are still outside the group of a lead are compared
    with all lines of other groups in that band. So large groups of alike lines take a few comparisons a line, and no two
    groups with a link between them stay apart.
    """
    met = stored(_met(stored(_distinct(lines), "distinct-lines")), "line-bands")
    ends = met.select(F.explode(F.array("line", "lead")).alias("line")).distinct()
    wanted = _small_side(stored(_places_of(ends, places), "wanted-lines"))
    texts = stored(_comparable(lines.join(wanted, ["id", "line_no"])).dropDuplicates(["line"]), "line-texts")
    near = stored(met.where("near").select(F.col("lead").alias("a"), F.col("line").alias("b")).distinct(), "near-leads")
    first = stored(_alike(near.groupBy("b").agg(F.min("a").alias("a")), texts), "line-links")
    # a lead has a smaller hash than its lines, so these links are trees: two steps up mostly reach the top
    up = first.select(F.col("b").alias("id"), F.col("a").alias("root"))
    above = up.select(F.col("id").alias("root"), F.col("root").alias("above"))
    tops = up.join(above, "root", "left").select("id", F.coalesce("above", "root").alias("root"))
    tops = stored(tops, "line-tops")
    tried = near.groupBy("b").agg(F.min("a").alias("a"))
    more = _apart(near, tops, "a", "b").select("a", "b").unionByName(_across(met, tops, every_line=False)).distinct()
    more = stored(more.join(tried, ["a", "b"], "left_anti"), "line-pairs")
    groups = stored(connected_groups(first.unionByName(_alike(more, texts))), "line-groups")
    rest = _across(met, groups, every_line=True).join(more.unionByName(tried.select("a", "b")), ["a", "b"], "left_anti")
    return _merged(groups, _alike(stored(rest, "line-pairs"), texts))


def _small_side(rows: DataFrame) -> DataFrame:
    """``rows``, which are stored, marked for a broadcast if there are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``line_no`` (from 0) of every line that repeats an earlier one, exactly or nearly.

    Earlier means a smaller id, or the same one and further up. Lines without letters and digits never repeat.
    Rows without text or id have no lines here.
    """
    lines = _lines(docs, id_column, text_column)
    places = stored(lines.select("id", "line_no", F.xxhash64("text").alias("line")), "line-places")
    groups = _groups(lines, places).withColumnRenamed("id", "line")
    grouped = places.join(groups, "line", "left").select("id", "line_no", F.coalesce("root", "line").alias("root"))
    first = grouped.groupBy("root").agg(F.min(F.struct("id", "line_no")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    return grouped.join(first, "root").where(F.struct("id", "line_no") != F.col("kept")).select("id", "line_no")


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every repeated line taken out of its text; ``lines_removed`` counts them.

    All other columns and all rows stay. Rows that share an id lose the same lines, by their number.
    """
    gone = repeated_lines(docs, id_column, text_column).groupBy("id").agg(F.array_sort(F.collect_set("line_no")).alias("gone"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs[id_column].alias("id"))
    found = rows.join(_small_side(stored(gone, "repeated-lines")), "id", "left")
    lines = F.split(F.col("row")[text_column].cast("string"), "\n")
    # what stands between one removed line and the next
    edges = F.concat(F.array(F.lit(-1)), "gone", F.array(F.size(lines)))
    between = F.transform(
        F.arrays_zip(F.slice(edges, 1, F.size("gone") + 1).alias("a"), F.slice(edges, 2, F.size("gone") + 1).alias("b")),
        lambda e: F.slice(lines, e["a"] + 2, F.greatest(e["b"] - e["a"] - 1, F.lit(0))),
    )
    text = F.when(F.col("gone").isNull(), F.col("row")[text_column]).otherwise(F.array_join(F.flatten(between), "\n"))
    return found.select(F.col("row").withField(text_column, text).alias("row"), F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines. ``n_chars``, where there is one, follows the text; rows left without any text go."""
    lost, row = F.col("lines_removed") > 0, F.col("row")
    if "n_chars" in docs.columns:
        length = F.length("row.text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.when(lost, length).otherwise(F.col("row.n_chars")))
    return without_repeated_lines(docs).where(~lost | (F.trim("row.text") != "")).select(row.alias("row")).select("row.*")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, the ``text`` of every document without repeated lines, and how many it lost."""
    found = without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "row.text", "lines_removed")
