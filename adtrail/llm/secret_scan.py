"""Finding secrets in texts through a trigram index.

Every rule is a regular expression.  Most rules cannot match without certain words, so a
document is a candidate only if it holds all trigrams of one of those words.  An inverted index
of just these trigrams gives the candidates: postings are counted per document and word.  Each
rule then runs over its candidates' whole texts; a rule without a mandatory word runs over all.

A null text counts as empty and has no secrets.  Rows whose id repeats are each searched on
their own text; a null id is an id like any other.  Spans count code points, end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as parts
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.common import table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# A private key from its first line to its END line; where that is missing, to its last line of
# base64.  Repeats are possessive: the JVM runs them in a loop, others would nest a call each.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"(?:[^-]++|-{1,4}+(?!-))*+-{5,}END [A-Z ]*PRIVATE KEY-----|"
    r"(?:[\r\n]++(?:Proc-Type|DEK-Info):[^\r\n]*+)*+"
    r"(?:[^A-Za-z0-9+/=]{1,16}[A-Za-z0-9+/=]{40,}+)*+"
    r"""(?:(?:\r?\n|\\n)[A-Za-z0-9+/=]++(?![^\r\n"'\\]))?)""")
# Formats that issuers publish for their keys.
ISSUED_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + ISSUED_RULES

SPANS = "array<struct<start:bigint,rule:int,end:bigint,kind:string>>"


def mandatory_words(pattern: str) -> list[str]:
    """Lower-case words of three letters or more of which every match of ``pattern`` holds one;
    empty when there are none.  The set whose shortest word is longest is chosen."""
    found: list[list[str]] = [[]]

    def finish(words: list[str]) -> list[str]:
        if min(map(len, words)) > max(2, min(map(len, found[0]), default=0)):
            found[0] = sorted({w.lower() for w in words})
        return [""]

    def spelled(items: list) -> list[str] | None:
        """All strings that ``items`` match, or None if they are not a few literals."""
        words = [""]
        for kind, value in items:
            if kind is parts.LITERAL:
                more = [chr(value)]
            elif kind is parts.SUBPATTERN:
                more = spelled(value[3])
            elif kind is parts.BRANCH:
                options = [spelled(branch) for branch in value[1]]
                more = None if None in options else sum(options, [])
            elif kind is parts.MAX_REPEAT and value[:2] == (0, 1):
                more = spelled(value[2])
                more = more and ["", *more]
            else:
                more = None
            if more is None:
                return None
            words = [w + m for w in words for m in more]
        return words

    words = [""]
    for item in parser.parse(pattern):
        more = spelled([item])
        words = finish(words) if more is None else [w + m for w in words for m in more]
    finish(words)
    return found[0]


def trigrams(word: str) -> list[str]:
    return sorted({word[i:i + 3] for i in range(len(word) - 2)})


def postings(documents: DataFrame, wanted: list[str]) -> DataFrame:
    """The inverted index of the ``wanted`` trigrams: ``(trigram, doc_id)``, case ignored."""
    found = F.array_compact(F.array(*[F.when(F.col("low").contains(t), t) for t in wanted]))
    # Lower case is made in a step of its own, once for all trigrams.
    low = documents.select("doc_id", F.lower("text").alias("low"))
    return low.select("doc_id", found.alias("found")).select(
        "doc_id", F.explode_outer("found").alias("trigram")).filter("trigram is not null")


def candidate_rules(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(doc_id, rules)``: for each document, the kinds one of whose words it may hold."""
    terms = [(rule.kind, word, len(trigrams(word)), trigram) for rule in rules
             for word in mandatory_words(rule.pattern) for trigram in trigrams(word)]
    index = postings(documents, sorted({t[3] for t in terms})).distinct()
    queries = documents.sparkSession.createDataFrame(
        terms, "kind string, word string, needed int, trigram string")
    # The terms are a constant of the rules, a few dozen rows.
    return (index.join(F.broadcast(queries), "trigram")
            .groupBy("doc_id", "kind", "word").agg(F.count("*").alias("n"),
                                                   F.first("needed").alias("needed"))
            .filter("n = needed")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("rules")))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Where ``rule`` matches: the lengths of the matches and of the texts between them add up
    to the places."""
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    matches = F.arrays_zip(
        F.slice(between, 1, F.size(between) - 1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(item["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("rule"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        return F.struct(end.cast("long").alias("at"), F.when(
            F.length(item["value"]) >= rule.least,
            F.concat(state["spans"], F.array(span).cast(SPANS))).otherwise(
                state["spans"]).alias("spans"))

    return F.aggregate(matches, F.struct(F.lit(0).cast("long").alias("at"),
                                         F.array().cast(SPANS).alias("spans")),
                       step, lambda state: state["spans"])


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with ``secrets``: spans by start, then by the rules' order.  A column of
    that name is replaced."""
    documents = documents.drop("secrets", "_rules")
    candidates = candidate_rules(documents.select("doc_id", "text"), rules).select(
        F.col("doc_id").alias("_doc_id"), F.col("rules").alias("_rules"))
    joined = documents.join(
        candidates, documents["doc_id"].eqNullSafe(candidates["_doc_id"]), "left")
    found = []
    for order, rule in enumerate(rules):
        holds = F.col("text").rlike(rule.pattern)
        if mandatory_words(rule.pattern):
            holds = F.array_contains("_rules", rule.kind) & holds
        found.append(F.when(holds, _spans(F.col("text"), rule, order))
                     .otherwise(F.array().cast(SPANS)))
    return joined.withColumn("secrets", F.array_sort(F.concat(*found))).drop("_rules", "_doc_id")


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with each stretch of overlapping spans replaced by ``mask``."""

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        gap = F.substring(text, (state["at"] + 1).cast("int"),
                          (span["start"] - state["at"]).cast("int"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], gap, F.lit(mask))).otherwise(
                state["out"]).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    return F.aggregate(secrets, start, step, lambda state: F.concat(
        state["out"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts and a digest for the base rules, and all spans."""
    found = find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [_count_of(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES]
    base = F.filter("secrets", lambda s: s["rule"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
