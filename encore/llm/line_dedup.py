"""Drop lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are compared in lower case without white space at their ends. Equal ones
are one line from the start. Every distinct line gets a MinHash signature of
its longer windows of bytes, and lines that agree in a whole band of it are
tied to the smallest of the band. Windows are long enough that unlike lines
seldom share a band, also in a large corpus. Four bits of each minimum tell
apart most lines that met by chance; only the others' texts are read again, and
verified by their shingles' exact Jaccard similarity. Connected components join
what is similar. Where the lines of a band are then still in several components,
all pairs across them are compared in blocks, in the same steps. Where a line is
in many pairs, parity bits of the shingle sets first give a lower bound of two
lines' difference. The first line of each component stays. All of it is SQL
expressions and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.staging import Stage, free_name, read

#: Bytes of a shingle.
SHINGLE = 5
#: Lines of fewer bytes lose exact repeats only. Below ``ALONE``, or without letters, they are left alone: brackets, rules, short answers.
SHORTEST, ALONE = 20, 12
#: Bytes of a window. Unlike lines share few of them, so two equal minima tell as much as five would of short shingles.
WINDOW = 13
#: Minima of a signature, and the two that make up each band. They differ in the first bit, so that one seldom stands in for the other.
#: Lines in 0.8 of whose shingles agree share a band with a probability of about 0.98.
MINIMA, BANDS = 16, [(i, i ^ other) for other in (15, 10) for i in range(8)]
#: Windows of a line whose hashes are low enough to count, on average.
SAMPLED = 32
#: Four bits of every minimum are kept. So many of these may differ before two lines of a band count as unlike:
#: 6 are usual at a similarity of 0.8, and 13 for unlike lines.
MOST_APART = 10
#: Windows that one row lists at a time.
STRETCH = 1 << 16
#: Lines of one band that are compared with each other, or with as many others, at once.
BLOCK = 1024
#: Pairs that one task compares exactly.
PAIRS = 2000
#: 64-bit words of a line's parity bits.
WORDS = 16
#: Hashes of a line's shingles. The outer function reads the line once; else it would be copied for every shingle.
SHINGLES = f"transform(array(line), whole -> transform(sequence(1, octet_length(whole) - {SHINGLE - 1}), i -> xxhash64(substring(whole, i, {SHINGLE}))))[0]"


def lines_of(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, pos, line_id, line) of every line that may be dropped."""
    docs = docs.select("doc_id", F.lower("text").alias("text"), F.xxhash64("doc_id", "text").alias("row_key"))  # beside posexplode they would be made for each line
    lines = docs.select("doc_id", "row_key", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    spaces = " or ".join(f"{f}(line, '{c}')" for f in ("startswith", "endswith") for c in (" ", "\\t", "\\r"))
    lines = lines.withColumn("line", F.expr(f"if({spaces}, btrim(line, ' \\t\\r'), line)")).where(  # btrim is slow, and few lines need it
        f"octet_length(line) >= {SHORTEST} or (octet_length(line) >= {ALONE} and line rlike '\\\\p{{L}}')")
    return lines.withColumn("line", F.col("line").cast("binary")).withColumn("line_id", F.xxhash64("line"))


def signatures(lines: DataFrame) -> DataFrame:
    """(line_id, bands, sketch): a key for each band of each distinct line, and four bits of each minimum.

    The first four bits of a window's hash name the minimum it counts for; it
    stands in for others that have no window. Only low hashes can be minima, so
    the others are left out before rows are grouped. Lines that repeat
    themselves have few different windows, and keep all.
    """
    low = (1 << 28) - 1
    repeats = " or ".join(f"contains(substring(line, octet_length(line) div {part} + 2), substring(line, octet_length(line) div {part} + 1, {WINDOW}))" for part in (2, 4))
    most = f"if(octet_length(line) <= {SAMPLED} or {repeats}, {low}, cast({SAMPLED * low}L div octet_length(line) as int))"
    last = f"greatest(1, octet_length(line) - {WINDOW - 1})"
    at = lines.selectExpr("line_id", "line", f"{most} as most", f"explode(sequence(1, {last}, {STRETCH})) as start")
    at = at.selectExpr("line_id", "line", "most", f"explode(sequence(start, least({last}, start + {STRETCH - 1}))) as i")
    windows = at.selectExpr("line_id", "most", f"hash(substring(line, i, {WINDOW})) as x").where(f"(x & {low}) <= most")
    mins = [F.expr(f"min(x ^ {(k << 28) - (k >> 3 << 32)})").alias(f"m{k}") for k in range(MINIMA)]
    bands = [F.xxhash64(F.lit(n), f"m{i}", f"m{j}") for n, (i, j) in enumerate(BANDS)]
    sketch = " | ".join(f"shiftleft(cast(m{k} & 15 as long), {4 * k})" for k in range(MINIMA))
    return windows.groupBy("line_id").agg(*mins).select("line_id", F.array(*bands).alias("bands"), F.expr(sketch).alias("sketch"))


def band_members(signed: DataFrame) -> DataFrame:
    """(band_key, a, before, line_id): the smallest line of each band, and each of the others with the one before it."""
    keys = signed.select("line_id", F.explode("bands").alias("band_key"))
    band = Window.partitionBy("band_key").orderBy("line_id")
    return keys.select("band_key", F.min("line_id").over(band).alias("a"), F.lag("line_id").over(band).alias("before"), "line_id").where("a <> line_id")


def seem_alike() -> str:
    """A condition on two lines' sketches, with endings a and b, that nearly all similar lines meet."""
    apart = "(sketch_a ^ sketch_b)"
    ones = int("1" * MINIMA, 16)
    return f"bit_count(({' | '.join(f'shiftright({apart}, {k})' for k in range(4))}) & {ones}) <= {MOST_APART}"


def texts_of(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """(line_id, line) of the distinct ``ids`` (line_id). A bitmap of them, two bytes for each, keeps most other lines out of the join."""
    words = ids.count() // 4 + 1
    word = F.expr(f"pmod(shiftright(line_id, 6), {words}L)")
    marks = ids.groupBy(word.alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(line_id & 63 as int)))").alias("marks"))
    likely = lines.select("line_id", "line", word.alias("word")).join(F.broadcast(marks), "word").where("bit_get(marks, cast(line_id & 63 as int)) = 1")
    return likely.select("line_id", "line").join(ids, "line_id").groupBy("line_id").agg(F.first("line").alias("line"))


def parity_bits(texts: DataFrame) -> DataFrame:
    """(line_id, n, w0, w1, ...): how many different shingles each line has, and the parity of their number in each slot."""
    slots = texts.selectExpr("line_id", f"explode(array_distinct({SHINGLES})) as x").selectExpr(
        "line_id", f"pmod(x, {WORDS}) as word", "shiftleft(1L, cast(pmod(shiftright(x, 8), 64) as int)) as bit")
    return slots.groupBy("line_id").agg(F.count("*").alias("n"), *[F.expr(f"bit_xor(if(word = {k}, bit, 0L))").alias(f"w{k}") for k in range(WORDS)])


def may_be_similar(similarity: float) -> str:
    """A condition on two lines' parity bits and counts, with endings a and b, that holds for all similar lines."""
    apart = " + ".join(f"bit_count(w{w}_a ^ w{w}_b)" for w in range(WORDS))
    return f"{apart} <= {(1 - similarity) / (1 + similarity)}D * (n_a + n_b) + 0.001D"


def side(frame: DataFrame, end: str, same: Sequence[str] = ()) -> DataFrame:
    """``frame`` as one side of pairs: line_id is named ``end``, and the other columns end in it, but for those in ``same``."""
    return frame.select(*[F.col(c).alias(c if c in same else end if c == "line_id" else f"{c}_{end}") for c in frame.columns])


def exactly_similar(pairs: DataFrame, texts: DataFrame, similarity: float, stage: Stage, name: str) -> DataFrame:
    """The rows of ``pairs`` (a, b, and any other columns) whose lines have at least this Jaccard similarity."""
    pairs = pairs.repartition(pairs.count() // PAIRS + 1)  # few bytes, much work
    sets = pairs.join(side(texts, "a"), "a").join(side(texts, "b"), "b").select(
        *pairs.columns, *[F.expr(SHINGLES.replace("line", f"line_{end}")).alias(f"set_{end}") for end in ("a", "b")])
    both = sets.select(*pairs.columns, F.size(F.array_union("set_a", "set_b")).alias("either"), F.size(F.array_intersect("set_a", "set_b")).alias("both"))
    both = stage.save(both, name)  # a filter right here would compute the sets again
    return both.where(F.col("both") >= similarity * F.col("either")).select(*pairs.columns)


def similar_in_order(members: DataFrame, bits: DataFrame, lines: DataFrame, similarity: float, stage: Stage) -> DataFrame:
    """Similar pairs (a, b) of a line of a band with its smallest one or with the one before it: few pairs, which join most of what is similar."""
    pairs = members.select("a", F.col("line_id").alias("b")).unionByName(members.where("a <> before").select(F.col("before").alias("a"), F.col("line_id").alias("b")))
    pairs = stage.save(pairs.distinct().join(side(bits, "a"), "a").join(side(bits, "b"), "b").where(seem_alike()).select("a", "b"), "pairs")
    ids = stage.save(pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct(), "pair_lines")
    texts = stage.save(texts_of(lines, ids), "pair_texts")
    if pairs.count() > 2 * ids.count():  # a line's parity bits take as long as an exact comparison
        parity = stage.save(parity_bits(texts), "pair_parity")
        possible = pairs.join(side(parity, "a"), "a").join(side(parity, "b"), "b").where(may_be_similar(similarity))
        pairs = stage.save(possible.select("a", "b"), "possible_pairs")
    return exactly_similar(pairs, texts, similarity, stage, "compared")


def similar_across(members: DataFrame, roots: DataFrame, bits: DataFrame, lines: DataFrame, similarity: float, stage: Stage) -> DataFrame:
    """Links (a, b) between the roots of components that have similar lines in one band of ``members``.

    Each line has been compared with the smallest of its band, which is left
    out here, and with its neighbours. All other pairs are looked at, but only
    those that the parity bits leave possible are written: unlike lines of one
    form may fill a band.
    """
    rooted = members.join(roots, members.line_id == roots.node, "left").select("band_key", "line_id", F.coalesce("root", "line_id").alias("root"))
    mixed = stage.save(rooted.groupBy("band_key").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).where("low < high and n > 2").select(
        "band_key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "mixed")
    block = F.expr("cast(pmod(xxhash64(line_id), blocks) as int)")
    dealt = stage.save(rooted.join(mixed, "band_key").join(bits, "line_id").withColumn("block", block), "mixed_members")
    each = side(dealt, "a").withColumn("other", F.explode(F.expr("sequence(0, blocks_a - 1)")))
    alike = F.expr(f"band_key_a = band_key_b and other = block_b and root_a <> root_b and {seem_alike()}")
    ids = stage.save(each.join(side(dealt, "b"), alike, "left_semi").select(F.col("a").alias("line_id")).distinct(), "mixed_lines")
    texts = stage.save(texts_of(lines, ids), "mixed_texts")
    parity = stage.save(parity_bits(texts), "mixed_parity")
    dealt = stage.save(dealt.join(parity, "line_id"), "dealt")
    tiles = dealt.select("*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    tile = ["band_key", "low", "high"]
    one, two = (side(tiles.where(f"block = {own}").select(*tile, "root", *bits.columns, *parity.columns[1:]), end, tile) for own, end in (("low", "a"), ("high", "b")))
    close = one.join(two, tile).where(f"root_a <> root_b and (low < high or a < b) and {seem_alike()} and {may_be_similar(similarity)}")
    close = close.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.least("root_a", "root_b").alias("low"), F.greatest("root_a", "root_b").alias("high"))
    found = exactly_similar(stage.save(close.distinct(), "mixed_pairs"), texts, similarity, stage, "compared_across")
    return found.select(F.col("low").alias("a"), F.col("high").alias("b"))


def similar_lines(lines: DataFrame, stage: Stage, similarity: float = 0.8) -> DataFrame:
    """(node, root) of every distinct line that similar lines, of at least this Jaccard similarity, tie to a smaller line_id.

    Small sides of joins are written first: their size is then known when the
    join is planned, and the large side need not be shuffled.
    """
    signed = stage.save(signatures(lines), "signatures")
    bits = signed.drop("bands")
    members = stage.save(band_members(signed), "members")
    roots = components(similar_in_order(members, bits, lines, similarity, stage), stage, "tied")
    above = components(similar_across(members, roots, bits, lines, similarity, stage), stage, "joined")
    lifted = roots.join(above.toDF("root", "top"), "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    return lifted.unionByName(above)


def dedup_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with repeated lines dropped from ``text``, and n_lines and n_dropped.

    The line that stays is the one of the smallest doc_id, null first, and
    then the earliest. Rows equal in doc_id and text count as one document,
    so none of them loses lines to another. A null text has no lines. Columns
    that are already named n_lines or n_dropped are replaced.
    """
    stage = Stage(docs.sparkSession, "dedup_lines")
    docs = docs.drop("n_lines", "n_dropped")
    lines = stage.save(lines_of(docs), "lines")  # read four times, and slow to make
    places = lines.select("line_id", F.struct("doc_id", "row_key", "pos").alias("place"))
    roots = similar_lines(lines.where(F.octet_length("line") >= SHORTEST), stage, similarity)
    places = places.join(roots, places.line_id == roots.node, "left").select(F.coalesce("root", "line_id").alias("root"), "place")
    kept = places.groupBy("root").agg(F.min("place").alias("kept"), F.max("place").alias("last")).where("kept < last").select("root", "kept")
    gone = places.join(kept, "root").where("place <> kept").select("place.*").distinct()

    key, id, dropped, parts = (free_name(docs, n) for n in ("row_key", "gone_id", "gone_lines", "text_lines"))
    gone = stage.save(gone.groupBy(F.col("row_key").alias(key), F.col("doc_id").alias(id)).agg(F.collect_set("pos").alias(dropped)), "gone")
    left = docs.withColumn(key, F.xxhash64("doc_id", "text")).join(gone, [key], "left").where(
        f"`{dropped}` is null or doc_id <=> `{id}`")
    rest = F.expr(f"filter(`{parts}`, (line, i) -> not array_contains(`{dropped}`, i))")
    text = F.when(F.col(dropped).isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    return left.withColumn(parts, F.split("text", "\n")).select(
        *[text.alias(c) if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce(F.size(parts), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(dropped), F.lit(0)).cast("long").alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    return dedup_lines(read(spark, folder, "documents").select("doc_id", "text"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines; documents of which nothing is left go, and ``n_chars`` is counted again."""
    row = free_name(docs, "row")
    cleaned = dedup_lines(docs.select("doc_id", "text", F.struct(*docs.columns).alias(row)))
    cleaned = cleaned.where("n_dropped = 0 or text rlike '\\\\S'")
    counted = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col(f"{row}.n_chars")) if "n_chars" in docs.columns else None
    return cleaned.select(*[
        F.col("text") if c == "text" else counted.cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(f"{row}.{c}")
        for c in docs.columns])
