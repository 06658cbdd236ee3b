"""Find secrets in texts, with a random forest that removes false positives.

Every long word-like run of letters, digits and the signs of base 64 is a
candidate, and so is whatever is assigned to a secret's name. The forest sees its length, how often its characters change kind,
how much of it common words cover, what kinds of words stand around it and
what the document's path looks like. It learns from labelled findings; where
there are none, from those that plain rules decide beyond doubt.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.staging import Stage, read

SHORTEST = 16
#: An equals sign before more of a value assigns it and is no padding.
CANDIDATE = f"[A-Za-z0-9+/_-]{{{SHORTEST},}}+(?:={{1,2}}(?![\\w+/=\"'-]))?"
#: Where a name begins: after anything but a letter, or with a capital after a small letter.
NAME_START = "(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
#: Names that a secret is given, and names of things that only look like one.
SECRET_NAMES = "pass(?:word|wd|phrase)?|pwd|secret|token|api_?key|key|auth|credentials?|bearer"
OTHER_NAMES = "sha[0-9]*|md5|commit|digest|checksum|hash|uuid|id|version|etag"
WORD = "[A-Z]?[a-z]+|[A-Z]+"
#: An assignment after a name, which may be in quotes or brackets.
SIGN = "[\\\\\"'\\]]{0,3} ?(?::=|=>|[=:]{1,3}) ?"
ASSIGNED = f"(?i:{SECRET_NAMES}){SIGN}"
#: An assigned value: up to its closing quote, or else to a space, a quote that ends it or the next assignment.
VALUE = "(?<=[=:>\\\\ \"'])(?:" + "|".join([
    f"(?<={ASSIGNED}\\\\[\"'])[^\"'\\\\]++",
    *[f"(?<={ASSIGNED}{q})(?!{q})[^{q}\\\\]*+(?:\\\\(?s:.)[^{q}\\\\]*+)*+" for q in "\"'"],
    f"(?<={ASSIGNED})(?![=:>\\\\\"'])(?:(?![&,;][\"'\\w.\\[\\]-]*[=:]|[\"'](?!\\w))\\S)+(?<![,;)}}\\]>])"]) + ")"
#: A value whose closing quote is not in the same word.
UNCLOSED = f"{ASSIGNED}(?:\"[^\"]*|'[^']*)$"
#: What stands between candidates, and the next one.
NEXT = f"\\G((?s:.*?))({VALUE}|{CANDIDATE})"
#: Words in which a closing quote is looked for.
QUOTED_WORDS = 1000
#: Directory and file names under which secrets are mostly made up.
SAMPLE_PATHS = "test|example|sample|mock|fixture|spec|demo|docs?"
#: Formats that only issued keys have.
ISSUED = "^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abps]-|^sk_live_"
FEATURES = ("size", "changes", "digit_share", "upper_share", "sign_share", "word_share", "named", "named_otherwise", "assigned",
            "quoted", "plain_before", "plain_after", "path_depth", "sample_path")


def sql_text(value: str) -> str:
    """``value`` as a literal of SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, path, pos, nth, value, before, after): each candidate with the text before it and the next word.

    ``before`` goes back to the candidate before in the same word; the first
    one's has the two words before as well. ``pos`` counts words from 0, and
    ``nth`` the candidates of a word.
    """
    words = docs.select("doc_id", F.col("source").cast("string").alias("path"), F.split(F.translate("text", "\n\r\t", "   "), " ").alias("words"))
    words = words.withColumn("words", F.expr("filter(transform(words, (word, i) -> struct(i as pos, word)), w -> w.word <> '')")).where("size(words) > 0")
    near = "concat_ws(' ', get(words, i - 2).word, get(words, i - 1).word, words[i].word)"
    sign = " or ".join(f"coalesce(contains(get(words, i - {k}).word, '{sign}'), false)" for k in (0, 1) for sign in "=:")
    likely = f"filter(sequence(0, size(words) - 1), i -> length(words[i].word) >= {SHORTEST} or (({sign}) and {near} rlike '(?i){SECRET_NAMES}'))"
    rest = f"if({near} rlike {sql_text(UNCLOSED)}, array_join(slice(words, i + 2, {QUOTED_WORDS}).word, ' '), '')"
    found = words.selectExpr("doc_id", "path", f"explode(transform({likely}, i -> struct(words[i].pos as pos, words[i].word as word, {rest} as rest,"
                             " concat_ws(' ', get(words, i - 2).word, get(words, i - 1).word) as before, get(words, i + 1).word as after))) as c")
    # The name and sign that the words before end with, and the rest of a quoted value, are read together with the word.
    found = found.select("doc_id", "path", "c.*").withColumns({
        "name": F.regexp_extract("before", f"(?i:{SECRET_NAMES})(?:{SIGN}[\"']?|[\\\\\"'\\]]{{0,3}})$", 0),
        "quote": F.regexp_extract(F.concat_ws(" ", "before", "word"), f"{ASSIGNED}([\"'])(?:(?!\\1).)*$", 1)})
    found = found.withColumn("lead", F.when(F.col("name") != "", F.concat("name", F.lit(" "))).otherwise("")).withColumn("word", F.expr(
        "concat(lead, word, if(quote <> '' and contains(rest, quote), concat(' ', substring_index(rest, quote, 1)), ''))"))
    found = found.withColumns({name: F.regexp_extract_all("word", F.lit(NEXT), F.lit(group)) for group, name in ((1, "gaps"), (2, "values"))})
    found = found.withColumn("gaps", F.expr("transform(gaps, (gap, i) -> if(i = 0, substring(gap, length(lead) + 1), gap))"))
    found = found.select("doc_id", "path", "pos", "before", "after", F.expr(
        "posexplode(transform(values, (value, i) -> struct(value, gaps[i] as gap, get(values, i - 1) as last)))").alias("nth", "v"))
    before = F.when(F.col("nth") == 0, F.concat_ws(" ", "before", "v.gap")).otherwise(F.concat("v.last", "v.gap"))
    return found.select("doc_id", "path", "pos", "nth", "v.value", before.alias("before"), "after")


def common_words(docs: DataFrame, most: int = 300) -> list[str]:
    """The most frequent words of 3 to 8 ASCII letters over all texts, ties in alphabetical order."""
    words = docs.select(F.explode(F.split(F.lower("text"), " ")).alias("word")).where("length(word) between 3 and 8")
    counted = words.groupBy("word").count().where("word rlike '^[a-z]+$'")
    return [r.word for r in counted.orderBy(F.desc("count"), "word").limit(most).collect()]


def describe(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the columns FEATURES; no part of a value's text itself is one."""
    share = lambda pattern: f"regexp_count(value, '{pattern}') / length(value)"
    covered = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    return found.withColumns({
        "size": F.length("value").cast("double"),
        "changes": F.expr(share("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]|(?<=[^a-zA-Z0-9])[a-zA-Z0-9]")),
        "digit_share": F.expr(share("[0-9]")), "upper_share": F.expr(share("[A-Z]")), "sign_share": F.expr(share("[^a-zA-Z0-9]")),
        "word_share": 1 - F.length(F.regexp_replace(F.lower("value"), covered, "")) / F.length("value"),
        "named": F.expr(f"before rlike '{NAME_START}(?i:{SECRET_NAMES})\\\\W*$'").cast("double"),
        "named_otherwise": F.expr(f"before rlike '{NAME_START}(?i:{OTHER_NAMES})\\\\W*$'").cast("double"),
        "assigned": F.expr("before rlike '[=:]\\\\W*$'").cast("double"),
        "quoted": F.expr("before rlike '[\"\\']$'").cast("double"),
        "plain_before": F.expr("before rlike '[a-z]{2,}[.,;]? ?$'").cast("double"),
        "plain_after": F.expr("coalesce(after rlike '^[a-z]{2,}', false)").cast("double"),
        "path_depth": F.expr("coalesce(regexp_count(path, '/'), 0)").cast("double"),
        "sample_path": F.expr(f"coalesce(path rlike '(?i)(^|[/_.-])({SAMPLE_PATHS})s?([/_.-]|$)', false)").cast("double"),
    })


def certain_labels(found: DataFrame) -> DataFrame:
    """Described candidates that rules decide beyond doubt, with ``label`` 1 for secrets and 0 for others."""
    mixed = "digit_share between 0.1 and 0.9 and value rlike '[A-Za-z]'"
    return found.withColumn("label", F.expr(f"""case
        when value rlike '{ISSUED}' or (named = 1 and assigned = 1 and {mixed}) then 1.0
        when digit_share = 1 or value rlike '^({WORD})(?:[_/-]({WORD}))*+$' or named_otherwise = 1 or value rlike '^(.)\\\\1+$' then 0.0 end""")).where("label is not null")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, most: int = 50_000, threshold: float = 0.5) -> DataFrame:
    """Every candidate of ``docs`` (doc_id, source, text) with its probability of being a secret.

    Returns doc_id, pos (the word's number), nth (the candidate's in it), value_sha256, shown (the first
    four characters), size, probability and is_secret; the values themselves
    are not repeated. ``labelled`` (doc_id, pos, nth, label) has earlier findings,
    where a missing column nth stands for each word's first candidate; without
    the table, ``certain_labels`` are learned. The forest is fitted to at
    most about ``most`` of either class, chosen by a hash. With examples of
    one class only, all get that class; with none, 0.5. Null and empty texts
    have no candidates.
    """
    stage = Stage(docs.sparkSession, "find_secrets")
    docs = docs.select("doc_id", "source", F.col("text").cast("string").alias("text"))
    described = stage.save(describe(candidates(docs), common_words(docs)), "candidates")
    known = certain_labels(described) if labelled is None else described.join(
        labelled.select("doc_id", "pos", F.col("nth") if "nth" in labelled.columns else F.lit(0).alias("nth"), F.col("label").cast("double").alias("label")),
        ["doc_id", "pos", "nth"])
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    if len(sizes) < 2:
        scored = described.withColumn("probability", F.lit(float(next(iter(sizes), 0.5))))
    else:
        share = F.create_map(*[F.lit(float(v)) for label, n in sizes.items() for v in (label, min(1.0, most / n))])
        chosen = known.where(F.pmod(F.xxhash64("doc_id", "pos", "nth", "value"), F.lit(1 << 20)) / (1 << 20) < share[F.col("label")])
        forest = RandomForestClassifier(numTrees=40, maxDepth=7, seed=1, featureSubsetStrategy="sqrt")
        model = forest.fit(assembled.transform(chosen).select("features", "label"))
        scored = model.transform(assembled.transform(described)).withColumn("probability", vector_to_array("probability")[1])
    return scored.select(
        "doc_id", "pos", "nth", F.sha2("value", 256).alias("value_sha256"), F.left("value", F.lit(4)).alias("shown"),
        F.col("size").cast("int").alias("size"), "probability", (F.col("probability") >= threshold).alias("is_secret"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates for secrets in every document, scored."""
    return find_secrets(read(spark, folder, "documents"))
